"""Incremental merges of newly loaded raw rows into stored silver tables.

Batches are load days.  One call merges all days that are not merged yet, in
one set of Spark jobs, and stores what every single day changed: each stored
row carries the ``day`` from which it holds.  So the table can be read as it
stood after any day, and catching up after a year costs no loop of a job per
day.

Each call is one batch of :class:`~lodestar.streaming.batches.BatchLog`
tables.  The changed rows are written last; a call stopped before that is
repeated under the same number, and lines merged before are skipped, so stops
and reruns leave the same table.

A merge only recomputes what its days can change:

* campaigns: the campaigns that the new rows name;
* holdings: the customers that new rows name, and the one whose ID goes to rows
  of the same name and birth date (a new row can bring a smaller ID, or wait for
  one), whatever the number of customers that share both.  The global channel
  mode is applied when the table is read, so a mode that changes with a day
  reaches every row it fills.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.config import CORRECTED, PRODUCT_CATALOGUE, CleaningRules
from lodestar.functions.text import upper_text
from lodestar.operators.cleanse import Order, dedupe_lines, delete_where, keep_first
from lodestar.operators.impute import fill_from_group, fill_global_mode
from lodestar.plans.silver import (
    CAMPAIGN_SILVER_COLUMNS,
    DEMOGRAPHICS,
    HOLDING_SILVER_COLUMNS,
    LATEST_ACQUISITION,
    campaign_history,
    sentinel_amount,
    typed_campaigns,
    typed_holdings,
)
from lodestar.session import materialize
from lodestar.streaming.batches import BatchLog
from lodestar.streaming.contacts import SilverContacts

LINE = ["src_file", "src_line"]
NEWEST = [Order("day", descending=True), Order("batch", descending=True)]
PERSON = ["_name", "_born"]


class _Loads:
    """How many raw rows of each load day have been merged.

    Only days whose count has changed are read again, so a merge costs what
    arrived, and rows that arrive late under an old load time aren't missed."""

    def __init__(self, spark: SparkSession, root: str):
        self.log = BatchLog(spark, root, T.StructType([T.StructField("loaded", T.DateType()), T.StructField("rows", T.LongType())]))

    def pending(self, raw: DataFrame, batch: int) -> DataFrame | None:
        """Rows of ``raw`` from days with rows that no earlier batch has merged; None if there are none."""
        loaded = F.to_date("loaded_at")
        counts = raw.groupBy(loaded.alias("loaded")).agg(F.count("*").alias("rows"))
        self.log.write(counts.join(self.log.latest(["loaded"], before=batch), ["loaded", "rows"], "left_anti"), batch)
        days = sorted(row.loaded for row in self.log.read_batch(batch).collect())
        if not days:
            return None
        since, until = (F.lit(str(d)).cast("timestamp_ntz") for d in (days[0], days[-1] + _dt.timedelta(1)))
        return raw.filter((F.col("loaded_at") >= since) & (F.col("loaded_at") < until) & loaded.isin(days))


def _unmerged(pending: DataFrame, lines: BatchLog, batch: int) -> DataFrame:
    """One raw row per delivered line that no earlier batch holds."""
    return dedupe_lines(pending).join(lines.read(before=batch).select(*LINE), LINE, "left_anti")


def _until(stored: DataFrame, day: _dt.date | None) -> DataFrame:
    return stored if day is None else stored.filter(F.col("day") <= F.lit(day))


class CampaignMerge:
    """Upserts campaign versions; each campaign shows its winning version."""

    def __init__(self, spark: SparkSession, root: str, raw_schema: T.StructType, rules: CleaningRules = CORRECTED):
        self.rules = rules
        typed = typed_campaigns(spark.createDataFrame([], raw_schema), rules).schema
        self.loads = _Loads(spark, os.path.join(root, "loads"))
        self.lines = BatchLog(spark, os.path.join(root, "lines"), typed)
        self.versions = BatchLog(spark, os.path.join(root, "campaigns"), T.StructType([*typed.fields, T.StructField("day", T.DateType())]))

    def merge(self, raw: DataFrame) -> int:
        """Merge rows that are new; returns the number of the last merge that found any."""
        batch = self.versions.last_batch() + 1
        pending = self.loads.pending(raw, batch)
        if pending is None:
            return batch - 1
        self.lines.write(typed_campaigns(_unmerged(pending, self.lines, batch), self.rules), batch)
        new = self.lines.read_batch(batch)
        stored = keep_first(self.versions.read(before=batch), ["campaign_id"], NEWEST).select(*new.columns)
        touched = stored.join(new.select("campaign_id").distinct(), "campaign_id", "left_semi")
        self.versions.write(campaign_history(touched.unionByName(new)).withColumnRenamed("known_from", "day"), batch)
        return batch

    def table(self, day: _dt.date | None = None) -> DataFrame:
        """Silver campaigns as they stood after ``day`` (the last one merged)."""
        return keep_first(_until(self.versions.read(), day), ["campaign_id"], NEWEST).select(*CAMPAIGN_SILVER_COLUMNS)


def _owners(lines: DataFrame) -> DataFrame:
    """The smallest customer ID of each person in ``lines`` over time: valid from
    the load day ``since`` to the one before ``until``; ``before`` was valid until then.

    Each person has at most one row per load day here, however many customers
    share its name and birth date."""
    daily = lines.groupBy(*PERSON, F.col("_loaded").alias("since")).agg(F.min("customer_id").alias("customer_id"))
    days = Window.partitionBy(*PERSON).orderBy("since")
    earlier = F.min("customer_id").over(days.rowsBetween(Window.unboundedPreceding, -1))
    smaller = daily.withColumn("before", earlier).filter(F.col("before").isNull() | (F.col("customer_id") < F.col("before")))
    return smaller.withColumn("until", F.lead("since").over(days))


class HoldingsMerge:
    """Keeps silver holdings current, one customer at a time."""

    def __init__(self, spark: SparkSession, root: str, raw_schema: T.StructType, rules: CleaningRules = CORRECTED):
        self.rules = rules
        typed = typed_holdings(spark.createDataFrame([], raw_schema), rules).schema
        self.loads = _Loads(spark, os.path.join(root, "loads"))
        self.lines = BatchLog(spark, os.path.join(root, "lines"), typed)
        fields = [typed[c] for c in HOLDING_SILVER_COLUMNS]
        self.rows = BatchLog(spark, os.path.join(root, "rows"), T.StructType([*fields, T.StructField("day", T.DateType()), T.StructField("gone", T.BooleanType())]))

    def merge(self, raw: DataFrame) -> int:
        """Merge rows that are new; returns the number of the last merge that found any."""
        batch = self.rows.last_batch() + 1
        pending = self.loads.pending(raw, batch)
        if pending is None:
            return batch - 1
        self.lines.write(typed_holdings(_unmerged(pending, self.lines, batch), self.rules), batch)
        lines = self.lines.read().filter((F.col("batch") <= batch) & F.col("product_id").isin(list(PRODUCT_CATALOGUE)))
        lines = lines.withColumns({"_name": upper_text("customer_name"), "_born": F.col("date_of_birth"), "_loaded": F.to_date("loaded_at")})
        known, has_person = F.col("customer_id").isNotNull(), F.col("_name").isNotNull() & F.col("_born").isNotNull()

        # Rows without an ID go to the smallest ID that their person had on the day.
        owners = materialize(_owners(lines.filter(known & has_person)), "owners")
        new = lines.filter(F.col("batch") == batch).select("customer_id", *PERSON, F.col("_loaded").alias("day"))
        now = (F.col("since") <= F.col("day")) & F.coalesce(F.col("day") < F.col("until"), F.lit(True))
        events = new.select(*PERSON, "day", known.alias("known")).distinct()
        # A row without an ID changes its owner's holdings; one with an ID, if it takes over the person, those of the owner before, too.
        held_now = events.join(owners.withColumnRenamed("customer_id", "owner"), PERSON).filter(now)
        taken = F.col("since") == F.col("day")
        through_person = held_now.filter(~F.col("known") | taken).select(F.explode(F.array("owner", F.when(taken, F.col("before")))).alias("customer_id"), "day")
        changed = new.select("customer_id", "day").unionByName(through_person).filter(known)
        changed = materialize(changed.distinct(), "changed")
        owned = materialize(changed.join(owners, "customer_id").filter(now).select(*PERSON, "day", "customer_id"), "owned")

        # A day's best row per product is all that later days need of it.
        own = lines.filter(known).join(changed.select("customer_id").distinct(), "customer_id", "left_semi")
        own = keep_first(own.drop("batch", *PERSON), ["customer_id", "product_id", "_loaded"], LATEST_ACQUISITION)
        lent = lines.filter(~known & has_person).join(owned.select(*PERSON).distinct(), PERSON, "left_semi")
        lent = keep_first(lent.drop("batch", "customer_id"), [*PERSON, "product_id", "_loaded"], LATEST_ACQUISITION)
        held = own.join(changed, "customer_id").unionByName(lent.join(owned, PERSON).drop(*PERSON)).filter("_loaded <= day")
        kept = keep_first(held, ["customer_id", "product_id", "day"], LATEST_ACQUISITION)
        filled = fill_from_group(kept.withColumn("_version", F.struct("customer_id", "day")), "_version", DEMOGRAPHICS)

        # A customer left without rows gets a marker, so that its older rows stop counting.
        rows = materialize(filled.select(*HOLDING_SILVER_COLUMNS, "day", F.lit(False).alias("gone")), "merged")
        gone = changed.join(rows, ["customer_id", "day"], "left_anti").withColumn("gone", F.lit(True))
        self.rows.write(rows.unionByName(gone, allowMissingColumns=True), batch)
        return batch

    def table(self, day: _dt.date | None = None) -> DataFrame:
        """Silver holdings as they stood after ``day`` (the last one merged):
        each customer's newest rows, the global channel mode applied, sentinel
        amounts dropped."""
        stored = _until(self.rows.read(), day)
        newest = stored.groupBy("customer_id").agg(F.max(F.struct("day", "batch")).alias("at")).select("customer_id", "at.*")
        current = stored.join(newest, ["customer_id", "day", "batch"], "left_semi").filter(~F.col("gone"))
        moded = fill_global_mode(current.select(*HOLDING_SILVER_COLUMNS), "preferred_channel")
        return delete_where(moded, sentinel_amount()).select(*HOLDING_SILVER_COLUMNS)


class ContactMerge:
    """Keeps clean contacts current; only contacts that new rows name are visited."""

    def __init__(self, spark: SparkSession, root: str, raw_schema: T.StructType):
        self.loads = _Loads(spark, os.path.join(root, "loads"))
        self.silver = SilverContacts(spark, root, raw_schema)

    def merge(self, raw: DataFrame) -> int:
        """Merge rows that are new; returns the number of the last merge that found any."""
        batch = self.silver.kept.last_batch() + 1
        pending = self.loads.pending(raw, batch)
        if pending is None:
            return batch - 1
        self.silver.update(pending, batch)
        return batch

    def table(self) -> DataFrame:
        return self.silver.table()
