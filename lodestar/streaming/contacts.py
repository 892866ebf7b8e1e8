"""Streaming jobs over arriving raw contact rows.

Each job reads landed contact files as a Structured Streaming source and
keeps its tables current through ``foreachBatch``: every micro-batch first
drops lines already seen in earlier batches (a delivered line counts once,
with its first load), then updates only the keys and campaigns the batch
touches.  Outputs are :class:`~lodestar.streaming.batches.BatchLog` tables,
so a stop and restart from the checkpoint replays the unfinished batch and
overwrites its folder: nothing is lost or counted twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.functions.dates import parse_date_text
from lodestar.functions.numbers import percent_1dp
from lodestar.functions.text import clean_upper
from lodestar.operators.cleanse import dedupe_lines, keep_first
from lodestar.operators.impute import fill_group_mode
from lodestar.plans.silver import INTERACTION_SILVER_COLUMNS, LATEST_SEND, typed_interactions
from lodestar.config import CORRECTED
from lodestar.streaming.batches import BatchLog, file_stream, run_to_end
from lodestar.streaming.latest_sends import CHANGES, keyed_state, latest_sends

LINE = ["src_file", "src_line"]
KEYS = ["customer_id", "campaign_id"]


def contact_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw contact rows arriving as Parquet files under ``path``."""
    return file_stream(spark, path, files_per_batch)


class SeenLines:
    """The delivered lines emitted so far, as a batch log of raw rows."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.log = BatchLog(spark, root, schema)

    def admit(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the batch's lines not seen in earlier batches,
        each once with its earliest load in the batch.  Stored lines are sorted
        by file, so that a batch only reads those of the files it names."""
        candidates = dedupe_lines(batch)
        first, last = batch.agg(F.min("src_file"), F.max("src_file")).first()
        seen = self.log.read(before=batch_id).filter(F.col("src_file").between(first, last)).select(*LINE)
        self.log.write(candidates.join(seen, LINE, "left_anti").sortWithinPartitions(*LINE), batch_id)
        return self.log.read_batch(batch_id)


def _start(df: DataFrame, handler, checkpoint: str) -> None:
    q = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_to_end(q)


def dedupe_contacts(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Emit each delivered contact line the first time it arrives; later
    copies, however late, are dropped.  Returns every emitted row."""
    stream = contact_stream(spark, source, files_per_batch)
    lines = SeenLines(spark, os.path.join(root, "lines"), stream.schema)
    _start(stream, lines.admit, os.path.join(root, "_checkpoint"))
    return lines.log.read().drop("batch")


def daily_sends(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Event-time send counts per (campaign, send day) over arriving lines.

    A repeated line counts once, however late it comes: each micro-batch is
    checked against the stored lines of the files it names, and the counts of
    its new lines are stored beside those of earlier batches.  No day ever
    closes, since one misdated line in the future would otherwise drop every
    later line of the real days.  What a batch adds to the counts is bounded by
    its campaigns and days.

    Returns the count of every (campaign, day) so far."""
    used = contact_stream(spark, source, files_per_batch).select(*LINE, "loaded_at", "Campaign_ID", "Sent_Date")
    lines = SeenLines(spark, os.path.join(root, "lines"), used.schema)
    fields = [("campaign_id", T.StringType()), ("sent_date", T.DateType()), ("sends", T.LongType())]
    counts = BatchLog(spark, os.path.join(root, "daily"), T.StructType([T.StructField(*f) for f in fields]))
    sent = parse_date_text("Sent_Date", CORRECTED.date_layouts).alias("sent_date")
    days = ["campaign_id", "sent_date"]

    def count(batch: DataFrame, batch_id: int) -> None:
        sends = lines.admit(batch, batch_id).select(clean_upper("Campaign_ID").alias("campaign_id"), sent).dropna()
        counts.write(sends.groupBy(*days).agg(F.count("*").alias("sends")), batch_id)

    _start(used, count, os.path.join(root, "_checkpoint"))
    return counts.read().groupBy(*days).agg(F.sum("sends").alias("sends"))


class SilverContacts:
    """Keeps the clean contact table current from arriving raw lines.

    ``kept`` holds, per (customer, campaign), the latest send seen so far.  A
    batch only revisits the contacts it touches.  Missing promotion types are
    filled when the table is read, since any new row can change a campaign's mode.
    """

    def __init__(self, spark: SparkSession, root: str, raw_schema: T.StructType):
        self.lines = SeenLines(spark, os.path.join(root, "lines"), raw_schema)
        self.kept = BatchLog(spark, os.path.join(root, "kept"), typed_interactions(spark.createDataFrame([], raw_schema)).schema)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch."""
        new = typed_interactions(self.lines.admit(batch, batch_id)).filter(
            F.col("customer_id").isNotNull() & F.col("campaign_id").isNotNull()
        )
        current = self.kept.latest(KEYS, before=batch_id).join(new.select(*KEYS).distinct(), KEYS, "left_semi")
        self.kept.write(keep_first(current.unionByName(new), KEYS, LATEST_SEND), batch_id)

    def table(self) -> DataFrame:
        contacts = self.kept.latest(KEYS).select(*INTERACTION_SILVER_COLUMNS)
        return fill_group_mode(contacts, "campaign_id", "promotion_type")


def _stored_changes(spark: SparkSession, source: str, root: str, files_per_batch: int | None, also=None) -> BatchLog:
    """Run the stream of changed contacts to its end; each batch is stored,
    then given to ``also`` with its number."""
    changes = BatchLog(spark, os.path.join(root, "changes"), spark.createDataFrame([], CHANGES).schema)

    def store(batch: DataFrame, batch_id: int) -> None:
        changes.write(batch, batch_id)
        if also:
            also(changes.read_batch(batch_id), batch_id)

    with keyed_state(spark):
        stream = latest_sends(contact_stream(spark, source, files_per_batch)).writeStream.outputMode("update")
        run_to_end(stream.foreachBatch(store).option("checkpointLocation", os.path.join(root, "_checkpoint")).trigger(availableNow=True).start())
    return changes


def contacts_to_silver(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Upsert arriving contacts into the clean contact table; returns it.

    A batch stores the contacts that it changed.  Missing promotion types are
    filled when the table is read, since any new row can change a campaign's mode."""
    contacts = _stored_changes(spark, source, root, files_per_batch).latest(KEYS)
    return fill_group_mode(contacts.select(*INTERACTION_SILVER_COLUMNS), "campaign_id", "promotion_type")


def running_click_through(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Contacts, clicks and click-through per campaign over the clean view
    of every contact seen so far.  A changed contact adds the difference to
    what it replaces, so a batch reads no contact but its own."""
    ratios = BatchLog(spark, os.path.join(root, "ratios"), spark.createDataFrame([], "campaign_id string, contacts bigint, clicks bigint, click_through_ratio decimal(4,1)").schema)
    clicked = lambda c: F.coalesce(F.col(c) == "yes", F.lit(False)).cast("bigint")

    def count(changed: DataFrame, batch_id: int) -> None:
        new = changed.select("campaign_id", (~F.col("replaced")).cast("bigint").alias("contacts"), (clicked("click_status") - clicked("replaced_status")).alias("clicks"))
        campaigns = new.select("campaign_id").distinct()
        old = ratios.latest(["campaign_id"], before=batch_id).join(campaigns, "campaign_id", "left_semi").select(new.columns)
        totals = old.unionByName(new).groupBy("campaign_id").agg(F.sum("contacts").alias("contacts"), F.sum("clicks").alias("clicks"))
        ratios.write(totals.withColumn("click_through_ratio", percent_1dp("clicks", "contacts")), batch_id)

    _stored_changes(spark, source, root, files_per_batch, count)
    return ratios.latest(["campaign_id"])
