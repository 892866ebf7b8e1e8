"""Reusable table operators on small made-up rows."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

from lodestar.operators import cleanse as C
from lodestar.sources.raw import append_conformed, create_table, inline_lookup
from lodestar.versions import read_latest


def test_rows_without_a_usable_key_are_dropped(spark):
    df = spark.createDataFrame([("P001",), ("NaN",), ("42",), (None,)], "product_id string")
    assert [r.product_id for r in C.drop_invalid_keys(df, "product_id").collect()] == ["P001"]


def test_table_sinks(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="sink-"), "t")
    empty = create_table(spark, path, "id string, amount decimal(12,2)")
    assert empty.count() == 0
    append_conformed(spark.createDataFrame([("x", "1.50")], "id string, amount string"), path, empty.schema)
    assert read_latest(spark, path).first().amount == Decimal("1.50")
    assert create_table(spark, path, empty.schema).count() == 0 and read_latest(spark, path).count() == 0
    assert inline_lookup(spark, ["nan", "error"]).count() == 2
