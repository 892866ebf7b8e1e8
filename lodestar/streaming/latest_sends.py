"""The latest send per customer and campaign, held as keyed state.

Spark's state store keeps the lines of each contact, so a micro-batch costs
what it brings, however many contacts there are.  The query writes just the
contacts that changed.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.dates import epoch_micros
from lodestar.plans.silver import typed_interactions

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Columns of the table of changes: the contact, and what it replaced.
CHANGES = (
    "customer_id string, campaign_id string, promotion_type string, sent_date date, click_status string, click_date date, "
    "replaced boolean, replaced_status string"
)
KEYS = ["customer_id", "campaign_id"]


def _first_loads(lines: Column) -> Column:
    """The earliest load of each line in ``lines``, which are sorted by file,
    number and load time.  A line that is delivered again so can't overtake
    one of the same day that was loaded after it."""
    same = lambda a, b: (a.src_file == b.src_file) & (a.src_line == b.src_line)
    return F.filter(lines, lambda line, i: (i == 0) | ~same(line, F.get(lines, i - 1)))


def _winner(lines: Column) -> Column:
    """The line with the latest day (NULL last), of several the one that was
    loaded last, then the first by file and number; NULL without lines."""
    ranked = lambda line: F.struct(
        line.day.isNull().alias("undated"), (-line.day).alias("day"), (-line.loaded).alias("loaded"), line.src_file, line.src_line,
        line.promotion_type.alias("promotion_type"), line.click_status.alias("click_status"), line.clicked.alias("clicked"),
    )
    return F.array_min(F.transform(_first_loads(lines), ranked))


def latest_sends(stream: DataFrame) -> DataFrame:
    """Contacts of arriving raw lines that a micro-batch added or replaced (see CHANGES).

    Each line is held with the time of the micro-batch that brought it: without
    the lines of this one, the state is what it was before."""
    typed = typed_interactions(stream).filter(F.col("customer_id").isNotNull() & F.col("campaign_id").isNotNull())
    line = F.struct(
        "src_file", "src_line", epoch_micros("loaded_at").alias("loaded"), F.unix_date("sent_date").alias("day"),
        "promotion_type", "click_status", F.unix_date("click_date").alias("clicked"), F.current_timestamp().alias("arrived"),
    )
    held = typed.select(*KEYS, line.alias("line")).groupBy(*KEYS).agg(F.sort_array(F.collect_set("line")).alias("lines"))
    earlier = F.filter("lines", lambda line: line.arrived != F.current_timestamp())
    # The array makes Spark judge a contact once, not again for each column that is read of it.
    judged = F.array(F.struct(_winner(F.col("lines")).alias("now"), _winner(earlier).alias("before")))
    shown = lambda side: F.struct(*[side[c] for c in ("day", "loaded", "promotion_type", "click_status", "clicked")])
    differs = lambda c: c.before.isNull() | ~shown(c.now).eqNullSafe(shown(c.before))
    changed = held.select(*KEYS, F.inline(F.filter(judged, differs)))
    return changed.select(
        *KEYS, "now.promotion_type", F.date_from_unix_date(-F.col("now.day")).alias("sent_date"), "now.click_status",
        F.date_from_unix_date("now.clicked").alias("click_date"), F.col("before").isNotNull().alias("replaced"), F.col("before.click_status").alias("replaced_status"),
    )


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside use a state store that need not fit into memory."""
    before = spark.conf.get(PROVIDER, None)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(PROVIDER, before) if before else spark.conf.unset(PROVIDER)
