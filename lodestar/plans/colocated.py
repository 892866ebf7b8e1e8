"""Gold tables stored by customer, so that they join without a shuffle."""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lodestar.plans.gold import Gold
from lodestar.versions import new_stamp

#: Tables with a customer_id, which all are dealt into the same buckets.
BY_CUSTOMER = ("dim_customer", "fact_campaign_interaction", "fact_product_acquisition")


def store_by_customer(gold: Gold, out: str, buckets: int) -> Gold:
    """Write the tables with a customer in ``buckets`` files each, by a hash of
    the customer, as new versions below ``out``; returns ``gold`` with these.

    Reports over the result join facts and customers bucket by bucket, with no
    exchange on either side.  That pays off where such reports run often: each
    saves a shuffle of the contact fact.  Choose ``buckets`` so that one of the
    largest table fits a task; all tables need the same number.
    """
    stored = {}
    for name in BY_CUSTOMER:
        table = getattr(gold, name)
        at = f"{name}_{new_stamp()}"
        dealt = table.repartition(buckets, "customer_id").write.bucketBy(buckets, "customer_id").sortBy("customer_id")
        dealt.option("path", os.path.join(out, name, at)).format("parquet").saveAsTable(at)
        stored[name] = table.sparkSession.table(at)
    return replace(gold, **stored)


def open_by_customer(spark: SparkSession, folder: str, buckets: int) -> DataFrame:
    """A table that another session stored in ``folder`` this way.  Files don't
    say how they were dealt, so the session's catalogue is told."""
    schema = spark.read.parquet(folder).schema
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    name, path = f"opened_{new_stamp()}", folder.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (customer_id) SORTED BY (customer_id) INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(name)
