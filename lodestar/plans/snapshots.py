"""Periodic snapshot facts: what held at the end of each month."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.config import DEFAULT_AS_OF


def fact_customer_month(holdings: DataFrame, interactions: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """A row per holding customer and month from January to the month of
    ``as_of``: contacts and clicks sent in the month, products acquired in it,
    and products and balance held at its end.

    Contacts and holdings become dated changes, which are added up per customer
    and month; earlier acquisitions count as changes of January.  Running sums
    over a customer's few months then give what was held, so that holdings are
    never joined with months."""
    first = as_of.replace(month=1, day=1)
    until = F.last_day(F.lit(as_of))
    month = lambda day: F.trunc(day, "month")

    empty = holdings.select("customer_id").distinct().select("customer_id", F.explode(F.sequence(F.lit(first), month(F.lit(as_of)), F.expr("INTERVAL 1 MONTH"))).alias("month"), F.lit(1).alias("held"))
    acquired = holdings.filter(F.col("acquisition_date") <= until).select(
        "customer_id",
        month(F.greatest("acquisition_date", F.lit(first))).alias("month"),
        (F.col("acquisition_date") >= F.lit(first)).cast("int").alias("acquired"),
        F.lit(1).alias("products"),
        F.col("total_account_balance").alias("balance"),
    )
    sent = interactions.filter(F.col("sent_date").between(F.lit(first), until)).select(
        "customer_id", month("sent_date").alias("month"), F.lit(1).alias("contact"), F.coalesce(F.col("click_status") == "yes", F.lit(False)).cast("int").alias("click")
    )
    changes = empty.unionByName(acquired, allowMissingColumns=True).unionByName(sent, allowMissingColumns=True)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    monthly = changes.groupBy("customer_id", "month").agg(F.max("held").alias("held"), *map(total, ("contact", "click", "acquired", "products")), F.sum("balance").alias("balance"))

    so_far = Window.partitionBy("customer_id").orderBy("month")
    return monthly.filter("held = 1").select(
        "customer_id",
        "month",
        F.col("contact").alias("contacts"),
        F.col("click").alias("clicks"),
        F.col("acquired").alias("products_acquired"),
        F.sum("products").over(so_far).alias("products_held"),
        F.sum("balance").over(so_far).cast("decimal(22,2)").alias("balance_held"),
    )
