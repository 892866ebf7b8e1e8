"""Keeping a stored warehouse up to date with the raw rows that arrive.

:func:`~lodestar.plans.warehouse.build_warehouse` cleans all raw rows each
time.  A :class:`WarehouseRefresh` cleans new ones only: it merges them into the
silver tables, writes the tables whose sources changed as new versions, and
reports per table what that changed.
"""

from __future__ import annotations

import datetime as _dt
import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.config import DEFAULT_AS_OF
from lodestar.plans import gold as G
from lodestar.plans.incremental import CampaignMerge, ContactMerge, HoldingsMerge
from lodestar.plans.warehouse import full_refresh
from lodestar.sources.raw import CAMPAIGNS, HOLDINGS, INTERACTIONS
from lodestar.streaming.batches import BatchLog
from lodestar.versions import committed_versions

#: What identifies a row of each stored table.
TABLE_KEYS = {
    "silver_holdings": ("customer_id", "product_id"),
    "silver_campaigns": ("campaign_id",),
    "silver_interactions": ("customer_id", "campaign_id"),
    "dim_calendar": ("date_key",),
    "dim_campaign": ("campaign_id",),
    "dim_product": ("product_id",),
    "dim_customer": ("customer_id",),
    "fact_campaign_interaction": ("campaign_id", "customer_id"),
    "fact_product_acquisition": ("product_id", "customer_id"),
}


def keyed_changes(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: keys ``inserted``, ``updated`` (another column differs),
    ``deleted`` and ``unchanged`` between two states of a table.  NULL equals
    NULL, in keys and in other columns."""
    others = [c for c in before.columns if c not in keys]
    row = lambda side: F.struct(F.lit(True).alias("there"), *others).alias(side)
    both = before.select(F.struct(*keys).alias("key"), row("old")).join(after.select(F.struct(*keys).alias("key"), row("new")), "key", "full")
    old, new = F.col("old.there").isNotNull(), F.col("new.there").isNotNull()
    same = F.col("old").eqNullSafe(F.col("new"))
    return both.agg(
        F.count_if(new & ~old).alias("inserted"), F.count_if(old & new & ~same).alias("updated"), F.count_if(old & ~new).alias("deleted"), F.count_if(same).alias("unchanged")
    )


class WarehouseRefresh:
    """The nine tables of a warehouse below ``out``, and what they were merged from.

    The last step of a refresh notes which version of each table it left, and
    how far each source was merged.  A refresh that is stopped before that is
    made up for by the next one, whose report then covers both.
    """

    def __init__(self, spark: SparkSession, out: str, raw: dict[str, DataFrame], as_of: _dt.date = DEFAULT_AS_OF):
        self.spark, self.out, self.as_of = spark, out, as_of
        merges = {HOLDINGS: HoldingsMerge, CAMPAIGNS: CampaignMerge, INTERACTIONS: ContactMerge}
        self.merges = {name: merge(spark, os.path.join(out, "merged", name), raw[name].schema) for name, merge in merges.items()}
        state = spark.createDataFrame([], "name string, state string").schema
        self.notes = BatchLog(spark, os.path.join(out, "refreshes"), state)

    def refresh(self, raw: dict[str, DataFrame]) -> DataFrame:
        """Merge the rows of ``raw`` that are new and bring all tables up to
        date.  Returns (table_name, inserted, updated, deleted, unchanged) for
        each; without new rows, nothing is written."""
        noted = {row.name: row.state for row in self.notes.latest(["name"]).collect()}
        merged = {name: f"{merge.merge(raw[name])} {self.as_of}" for name, merge in self.merges.items()}
        changed = {name for name in merged if noted.get(name) != merged[name]}
        if changed:
            self._write(changed)
        versions = {name: committed_versions(self.spark, os.path.join(self.out, name))[-1] for name in TABLE_KEYS}
        if changed:
            self.notes.write(self.spark.createDataFrame(list({**merged, **versions}.items()), self.notes.schema), self.notes.last_batch() + 1)
        return reduce(DataFrame.unionByName, [self._changes(name, noted.get(name), versions[name]) for name in TABLE_KEYS])

    def _write(self, changed: set[str]) -> None:
        """New versions of the tables that follow from changed sources."""
        store = lambda name, table, sort_by=None: full_refresh(table, os.path.join(self.out, name), sort_by)
        if CAMPAIGNS in changed:
            campaigns = store("silver_campaigns", self.merges[CAMPAIGNS].table())
            store("dim_campaign", G.dim_campaign(campaigns))
        if HOLDINGS in changed:
            holdings = store("silver_holdings", self.merges[HOLDINGS].table())
            calendar = store("dim_calendar", G.dim_calendar(holdings, self.as_of))
            store("dim_product", G.dim_product(holdings))
            store("dim_customer", G.dim_customer(holdings))
            store("fact_product_acquisition", G.fact_product_acquisition(holdings, calendar), "acquisition_date_key")
        if INTERACTIONS in changed:
            store("silver_interactions", self.merges[INTERACTIONS].table())
        if {INTERACTIONS, HOLDINGS} & changed:
            contacts, calendar = self._read("silver_interactions"), self._read("dim_calendar")
            store("fact_campaign_interaction", G.fact_campaign_interaction(contacts, calendar), "sent_date_key")

    def _read(self, name: str, version: str | None = None) -> DataFrame:
        path = os.path.join(self.out, name)
        return self.spark.read.parquet(os.path.join(path, version or committed_versions(self.spark, path)[-1]))

    def _changes(self, name: str, old: str | None, new: str) -> DataFrame:
        after = self._read(name, new)
        if old == new:
            zero = F.lit(0).cast("bigint")
            counts = after.agg(zero.alias("inserted"), zero.alias("updated"), zero.alias("deleted"), F.count("*").alias("unchanged"))
        else:
            counts = keyed_changes(self._read(name, old) if old else after.limit(0), after, TABLE_KEYS[name])
        return counts.select(F.lit(name).alias("table_name"), "inserted", "updated", "deleted", "unchanged")
