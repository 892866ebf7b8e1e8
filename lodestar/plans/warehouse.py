"""Writing the warehouse: raw tables -> silver -> gold, one job per layer.

Each layer is written whole, as a new version, to its own folder and read back, so
the next layer starts from stored files: the lineage is cut at every layer,
a lost executor only recomputes from the last stored layer, and reruns with
the same input and run date leave identical tables.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.config import CORRECTED, DEFAULT_AS_OF, CleaningRules
from lodestar.plans import gold as G
from lodestar.plans import silver as S
from lodestar.sources.raw import CAMPAIGNS, HOLDINGS, INTERACTIONS
from lodestar.versions import read_latest, write_version

SILVER_TABLES = ("silver_holdings", "silver_campaigns", "silver_interactions")
DIMENSIONS = ("dim_calendar", "dim_campaign", "dim_product", "dim_customer")
FACTS = ("fact_campaign_interaction", "fact_product_acquisition")


def full_refresh(df: DataFrame, path: str, sort_by: str | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` by writing a new version
    (older versions are kept, never deleted) and return the stored table.
    ``sort_by`` orders rows inside each file (no shuffle), so Parquet
    row-group statistics let range filters on that column skip data."""
    if sort_by:
        df = df.sortWithinPartitions(sort_by)
    return df.sparkSession.read.parquet(write_version(df, path))


def write_silver(raw: dict[str, DataFrame], out: str, rules: CleaningRules = CORRECTED) -> dict[str, DataFrame]:
    """Build and store the three silver tables; returns them as stored."""
    built = {
        "silver_holdings": S.silver_holdings(raw[HOLDINGS], rules),
        "silver_campaigns": S.silver_campaigns(raw[CAMPAIGNS], rules),
        "silver_interactions": S.silver_interactions(raw[INTERACTIONS], rules),
    }
    return {n: full_refresh(df, os.path.join(out, n)) for n, df in built.items()}


def write_gold(silver: dict[str, DataFrame], out: str, as_of: _dt.date = DEFAULT_AS_OF, literal: bool = False) -> G.Gold:
    """Build and store the four dimensions, then the two facts (which look
    dates up in the stored calendar); returns the stored gold tables."""
    h, c, i = silver["silver_holdings"], silver["silver_campaigns"], silver["silver_interactions"]
    stored = {}
    stored["dim_calendar"] = full_refresh(G.dim_calendar(h, as_of, literal=literal), os.path.join(out, "dim_calendar"))
    stored["dim_campaign"] = full_refresh(G.dim_campaign(c), os.path.join(out, "dim_campaign"))
    stored["dim_product"] = full_refresh(G.dim_product(h), os.path.join(out, "dim_product"))
    stored["dim_customer"] = full_refresh(G.dim_customer(h), os.path.join(out, "dim_customer"))
    cal = stored["dim_calendar"]
    stored["fact_campaign_interaction"] = full_refresh(
        G.fact_campaign_interaction(i, cal), os.path.join(out, "fact_campaign_interaction"), sort_by="sent_date_key"
    )
    stored["fact_product_acquisition"] = full_refresh(
        G.fact_product_acquisition(h, cal), os.path.join(out, "fact_product_acquisition"), sort_by="acquisition_date_key"
    )
    return G.Gold(**stored)


def read_gold(spark: SparkSession, out: str) -> G.Gold:
    """The stored gold tables of a warehouse folder."""
    return G.Gold(**{n: read_latest(spark, os.path.join(out, n)) for n in DIMENSIONS + FACTS})


def build_warehouse(
    raw: dict[str, DataFrame], out: str, as_of: _dt.date = DEFAULT_AS_OF, rules: CleaningRules = CORRECTED, literal: bool = False
) -> DataFrame:
    """Raw tables to all nine stored silver and gold tables under ``out``.
    Returns (table_name, row_count) of every stored table, counted from the
    stored files."""
    silver = write_silver(raw, out, rules)
    gold = write_gold(silver, out, as_of, literal=literal)
    tables = {**silver, **gold.tables()}
    order = SILVER_TABLES + DIMENSIONS + FACTS
    parts = [tables[n].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n in order]
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    return out_df
