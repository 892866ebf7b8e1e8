"""A refreshed warehouse equals one built anew, and reports what changed."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from lodestar.plans.refresh import TABLE_KEYS, WarehouseRefresh, keyed_changes
from lodestar.plans.warehouse import build_warehouse
from lodestar.sources.raw import INTERACTIONS, read_raw_tables
from lodestar.versions import committed_versions, read_latest
from tests.compare import spark_rows


def test_keyed_changes_treat_null_as_a_value(spark):
    schema = "a string, b int, v int"
    before = spark.createDataFrame([("x", 1, 5), ("x", None, 5), (None, None, None), ("gone", 1, 1), ("z", 1, None)], schema)
    after = spark.createDataFrame([("x", 1, 6), ("x", None, 5), (None, None, None), ("new", 1, 1), ("z", 1, 0)], schema)
    assert tuple(keyed_changes(before, after, ["a", "b"]).first()) == (1, 2, 1, 2)


def _plain_changes(old, new, keys):
    """The same from rows on the driver."""
    side = lambda df: {tuple(r[k] for k in keys): tuple(r) for r in df.collect()}
    a, b = side(old), side(new)
    both = a.keys() & b.keys()
    same = sum(a[k] == b[k] for k in both)
    return len(b.keys() - a.keys()), len(both) - same, len(a.keys() - b.keys()), same


def test_refreshes_equal_a_new_build(spark, data_dir):
    raw = read_raw_tables(spark, os.path.join(data_dir, "odd"))
    root = tempfile.mkdtemp(prefix="refresh-")
    out, built, rebuilt = (os.path.join(root, name) for name in ("out", "built", "rebuilt"))
    early = {name: rows.filter(F.col("loaded_at") < F.lit("2025-10-01").cast("timestamp_ntz")) for name, rows in raw.items()}
    build_warehouse(early, built)
    build_warehouse(raw, rebuilt)

    warehouse = WarehouseRefresh(spark, out, raw)
    first = {r.table_name: r for r in warehouse.refresh(early).collect()}
    for name in TABLE_KEYS:
        stored = read_latest(spark, os.path.join(out, name))
        assert spark_rows(stored) == spark_rows(read_latest(spark, os.path.join(built, name))), name
        assert tuple(first[name])[1:] == (stored.count(), 0, 0, 0)

    changes = {r.table_name: r for r in warehouse.refresh(raw).collect()}
    for name, keys in TABLE_KEYS.items():
        old, new = (read_latest(spark, os.path.join(folder, name)) for folder in (built, rebuilt))
        assert spark_rows(read_latest(spark, os.path.join(out, name))) == spark_rows(new), name
        assert tuple(changes[name])[1:] == _plain_changes(old, new, keys), name

    # Nothing new: no table gets another version.
    versions = {name: committed_versions(spark, os.path.join(out, name)) for name in TABLE_KEYS}
    assert all((r.inserted, r.updated, r.deleted) == (0, 0, 0) for r in warehouse.refresh(raw).collect())
    assert versions == {name: committed_versions(spark, os.path.join(out, name)) for name in TABLE_KEYS}


def test_a_row_that_arrives_late_under_an_old_load_time_is_merged(spark, data_dir):
    raw = read_raw_tables(spark, os.path.join(data_dir, "odd"))
    few = {name: rows.filter(F.to_date("loaded_at") < dt.date(2025, 3, 1)) for name, rows in raw.items()}
    warehouse = WarehouseRefresh(spark, os.path.join(tempfile.mkdtemp(prefix="late-"), "out"), raw)
    held_back = few[INTERACTIONS].filter("src_line % 7 = 0")
    warehouse.refresh({**few, INTERACTIONS: few[INTERACTIONS].filter("src_line % 7 != 0")})
    assert not held_back.isEmpty()
    changes = {r.table_name: r for r in warehouse.refresh(few).collect()}
    assert changes["silver_interactions"].inserted > 0 and changes["silver_holdings"].inserted == 0
    built = os.path.join(tempfile.mkdtemp(prefix="late-"), "built")
    build_warehouse(few, built)
    for name in ("silver_interactions", "fact_campaign_interaction"):
        assert spark_rows(read_latest(spark, os.path.join(warehouse.out, name))) == spark_rows(read_latest(spark, os.path.join(built, name)))
