"""What was known when: customer attributes by day, and figures as first reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.config import CORRECTED, CleaningRules
from lodestar.functions.numbers import percent_1dp
from lodestar.functions.text import title_case
from lodestar.operators.cleanse import Order, delete_where, keep_first, order_key
from lodestar.plans.silver import LATEST_SEND, Store, holdings_stages, sentinel_amount, typed_interactions
from lodestar.session import materialize

CUSTOMER_ATTRIBUTES = ("city", "gender", "marital_status", "preferred_channel")
NEWEST_LOAD = [Order("loaded_at", descending=True), Order("src_file"), Order("src_line")]


def customer_history(raw: DataFrame, rules: CleaningRules = CORRECTED, store: Store = materialize) -> DataFrame:
    """A row per customer and unbroken run of days on which city, gender,
    marital status and preferred channel stayed the same.

    ``raw`` holds delivered holdings rows.  From the day that a customer's
    first row was loaded, an attribute has the newest value loaded so far; days
    before its first value take that one, and an attribute without any is
    NULL.  ``valid_to`` is the run's last day, NULL while it lasts.  Customers
    without a clean holding are left out.

    Rows are reduced to one per customer and load day before the shuffle, so
    the windows see a customer's load days, however many rows a day brought.
    """
    stages = holdings_stages(raw, rules, store)
    clean = delete_where(stages.kept, sentinel_amount()).select("customer_id").distinct()
    rows = stages.recovered.join(clean, "customer_id", "left_semi").withColumn("day", F.to_date("loaded_at"))
    newest = order_key(rows, NEWEST_LOAD)
    days = rows.groupBy("customer_id", "day").agg(*[F.min_by(c, F.when(F.col(c).isNotNull(), newest)).alias(c) for c in CUSTOMER_ATTRIBUTES])

    by_day = Window.partitionBy("customer_id").orderBy("day")
    so_far, later = (by_day.rowsBetween(*ends) for ends in ((Window.unboundedPreceding, 0), (0, Window.unboundedFollowing)))
    known = lambda c: title_case(F.coalesce(F.last(c, ignorenulls=True).over(so_far), F.first(c, ignorenulls=True).over(later))).alias(c)
    held = days.select("customer_id", "day", F.struct(*map(known, CUSTOMER_ATTRIBUTES)).alias("held"))
    runs = held.withColumn("before", F.lag("held").over(by_day)).filter(~F.col("held").eqNullSafe(F.col("before")))
    return runs.select(
        title_case("customer_id").alias("customer_id"),
        F.col("day").alias("valid_from"),
        F.date_sub(F.lead("day").over(by_day), 1).alias("valid_to"),
        *[F.col(f"held.{c}").alias(c) for c in CUSTOMER_ATTRIBUTES],
    )


def click_through_restatements(raw: DataFrame, lines: DataFrame, rules: CleaningRules = CORRECTED) -> DataFrame:
    """Each send month's contacts, clicks and click-through as known at the end
    of every month in which rows were loaded.

    ``raw`` holds all delivered contact rows, ``lines`` each line once with its
    first load.  A customer's contact by a campaign counts in the month of the
    latest send known by then, so that figures may fall.  Months without
    contacts known by then have no row.

    A pair of customer and campaign keeps its latest send of each load month,
    and only what that changes in the figures is added up; nothing is computed
    anew for each month end.
    """
    month_end = F.last_day(F.to_date("loaded_at"))
    typed = typed_interactions(lines, rules).filter("customer_id IS NOT NULL AND campaign_id IS NOT NULL")
    pair = ["customer_id", "campaign_id"]
    monthly = keep_first(typed.withColumn("known_at", month_end), [*pair, "known_at"], LATEST_SEND)
    by_load = Window.partitionBy(*pair).orderBy("known_at")
    send = F.struct(F.trunc("sent_date", "month").alias("month"), F.coalesce(F.col("click_status") == "yes", F.lit(False)).cast("int").alias("click"))
    latest = monthly.select(*pair, "known_at", F.min_by(send, order_key(monthly, LATEST_SEND)).over(by_load).alias("new"))
    moves = latest.withColumn("old", F.lag("new").over(by_load)).filter(~F.col("new").eqNullSafe(F.col("old")))
    signed = F.explode(F.array(F.struct(F.lit(1).alias("n"), F.col("new").alias("send")), F.struct(F.lit(-1).alias("n"), F.col("old").alias("send"))))
    changes = moves.select("known_at", signed.alias("c")).filter("c.send.month IS NOT NULL").groupBy(F.col("c.send.month").alias("month"), "known_at")
    changes = changes.agg(F.sum("c.n").alias("contacts"), F.sum(F.col("c.n") * F.col("c.send.click")).alias("clicks"))

    by_month = Window.partitionBy("month").orderBy("known_at")
    totals = changes.select(
        "month", "known_at", F.lead("known_at").over(by_month).alias("until"), *[F.sum(c).over(by_month).alias(c) for c in ("contacts", "clicks")]
    )
    ends = raw.filter("loaded_at IS NOT NULL").agg(F.collect_set(month_end)).scalar()
    held = totals.filter("contacts > 0").withColumn("end", F.explode(ends)).filter("end >= known_at AND (until IS NULL OR end < until)")
    return held.select("month", F.col("end").alias("known_at"), "contacts", "clicks", percent_1dp("clicks", "contacts").alias("click_through_ratio"))
