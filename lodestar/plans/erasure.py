"""Erasing people from a stored warehouse and from the raw tables it is built from."""

from __future__ import annotations

import datetime as _dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.config import CORRECTED, DEFAULT_AS_OF, CleaningRules
from lodestar.functions.text import upper_text
from lodestar.plans.silver import holder_columns
from lodestar.plans.warehouse import DIMENSIONS, FACTS, SILVER_TABLES, build_warehouse, full_refresh
from lodestar.sources.raw import CAMPAIGNS, HOLDINGS, INTERACTIONS
from lodestar.versions import committed_versions, read_latest

RAW = (HOLDINGS, CAMPAIGNS, INTERACTIONS)


def store_warehouse(raw: dict[str, DataFrame], out: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Store the raw tables below ``out``, and the warehouse built from them;
    returns the row counts of the warehouse's tables."""
    return build_warehouse({name: full_refresh(raw[name], os.path.join(out, name)) for name in RAW}, out, as_of)


def erase_holders(rows: DataFrame, requests: DataFrame, rules: CleaningRules = CORRECTED) -> DataFrame:
    """Raw holdings ``rows`` without those of the requested customers.

    A row without a usable customer ID goes, too, if a requested customer has
    its name (in any case) and birth date: the warehouse would give it that
    customer's ID again.  Rows with and without an ID are matched apart, so
    that those without don't meet in one task as a NULL key."""
    customer, name, born = holder_columns(rules)
    asked = requests.select(F.col("customer_id").alias("_customer")).distinct()
    marked = rows.withColumns({"_customer": customer, "_name": upper_text(name), "_born": born})
    named, unnamed = marked.filter("_customer IS NOT NULL"), marked.filter("_customer IS NULL")
    people = named.join(asked, "_customer", "left_semi").select("_name", "_born").dropna().distinct()
    kept = named.join(asked, "_customer", "left_anti").unionByName(unnamed.join(people, ["_name", "_born"], "left_anti"))
    return kept.select(rows.columns)


def erase_contacts(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Raw contact ``rows`` without those of the requested customers."""
    asked = requests.select(F.col("customer_id").alias("_customer")).distinct()
    return rows.withColumn("_customer", F.upper(F.trim("Customer_ID"))).join(asked, "_customer", "left_anti").select(rows.columns)


def erase_customers(spark: SparkSession, out: str, requests: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Erase customers from everything that :func:`store_warehouse` stored below ``out``.

    ``requests`` has a column customer_id, with IDs as the warehouse writes
    them.  Both raw tables that name customers lose their rows, and the
    warehouse is built again from what remains, since values filled in for
    other customers may rest on erased rows.  Returns (table_name, rows_before,
    rows_after).  Requests that match nothing, or nothing any more, write
    nothing.  A run that was stopped is completed by the next one.

    Tables are replaced by new versions.  Whoever keeps the folder must delete
    the older ones, which still hold the erased rows, to complete an erasure.
    """
    read = lambda name: read_latest(spark, os.path.join(out, name))
    names = (HOLDINGS, INTERACTIONS, *SILVER_TABLES, *DIMENSIONS, *FACTS)
    before = {name: read(name) for name in names}
    left = {HOLDINGS: erase_holders(before[HOLDINGS], requests), INTERACTIONS: erase_contacts(before[INTERACTIONS], requests)}
    newest = lambda name: committed_versions(spark, os.path.join(out, name))[-1]
    stopped = newest(FACTS[-1]) < max(newest(name) for name in left)  # raw tables are written first, facts last
    if stopped or any(table.count() < before[name].count() for name, table in left.items()):
        for name, table in left.items():
            full_refresh(table, os.path.join(out, name))
        build_warehouse({name: read(name) for name in RAW}, out, as_of)
    count = lambda table, name, into: table.agg(F.count("*").alias(into)).withColumn("table_name", F.lit(name))
    rows = [count(before[name], name, "rows_before").join(count(read(name), name, "rows_after"), "table_name") for name in names]
    return reduce(DataFrame.unionByName, rows)
