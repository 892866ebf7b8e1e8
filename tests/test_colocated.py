"""Tables stored by customer join without an exchange, with the same result."""

from __future__ import annotations

import os
import re
import tempfile

import pytest

from lodestar import jobs
from lodestar.plans import kpis
from lodestar.plans.colocated import open_by_customer, store_by_customer
from lodestar.plans.gold import Gold
from tests.compare import spark_rows


@pytest.fixture
def large_joins(spark):
    """As for tables too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.adaptive.enabled", True)


def _shuffles_by_customer(df):
    return re.findall(r"hashpartitioning\(customer_id", df._jdf.queryExecution().executedPlan().toString())


def test_facts_and_customers_join_without_an_exchange(spark, data_dir, large_joins):
    built = jobs.gold_tables(spark, os.path.join(data_dir, "odd"))
    plain = Gold(**{name: getattr(built, name) for name in Gold.__dataclass_fields__})
    out = tempfile.mkdtemp(prefix="buckets-")
    stored = store_by_customer(plain, out, 4)
    got = kpis.click_through_by_segment(stored)
    assert not _shuffles_by_customer(got) and _shuffles_by_customer(kpis.click_through_by_segment(plain))
    assert spark_rows(got) == spark_rows(kpis.click_through_by_segment(plain))

    folders = {name: os.path.join(out, name, os.listdir(os.path.join(out, name))[0]) for name in ("dim_customer", "fact_product_acquisition")}
    customers, acquired = (open_by_customer(spark, folder, 4) for folder in folders.values())
    joined = acquired.join(customers, "customer_id")
    assert not _shuffles_by_customer(joined) and joined.count() == plain.fact_product_acquisition.count()
