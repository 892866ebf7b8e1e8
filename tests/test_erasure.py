"""Erased customers are gone from every stored table, and stay gone."""

from __future__ import annotations

import os

from lodestar.plans.erasure import erase_customers, erase_holders, store_warehouse
from lodestar.plans.warehouse import DIMENSIONS, FACTS, SILVER_TABLES, build_warehouse, full_refresh
from lodestar.sources.raw import read_raw_tables
from lodestar.versions import committed_versions, read_latest
from tests.compare import spark_rows


def test_rows_without_an_id_go_with_their_person(spark):
    # People made up for the test.
    rows = [
        (1, "C000000007", "Ann Weiß", "1/2/1990"),
        (2, " c000000007 ", None, None),
        (3, "nan", "ANN WEIẞ", "1990-02-01"),
        (4, None, "Ann Weiß", None),
        (5, None, "Ann Weiß", "2/2/1990"),
        (6, "C000000008", "Ann Weiß", "1/2/1990"),
        (7, None, None, "1/2/1990"),
        (8, "C000000017", "Bob", "error"),
        (9, None, "Bob", "error"),
    ]
    holdings = spark.createDataFrame(rows, "src_line bigint, CustomerID string, CustomerName string, dob string")
    asked = spark.createDataFrame([("C000000007",), ("C000000007",), ("C000000017",), ("C000000027",)], "customer_id string")
    left = erase_holders(holdings, asked)
    assert left.columns == holdings.columns
    assert sorted(r.src_line for r in left.collect()) == [4, 5, 6, 7, 9]
    assert erase_holders(holdings, asked.limit(0)).count() == len(rows)


def test_erased_warehouse_equals_one_built_without_the_customers(spark, data_dir, tmp_path):
    raw, out = read_raw_tables(spark, os.path.join(data_dir, "odd")), str(tmp_path / "stored")
    store_warehouse(raw, out)
    asked = read_latest(spark, f"{out}/silver_interactions")
    asked = spark.createDataFrame(asked.select("customer_id").filter("customer_id LIKE '%7'").distinct().collect(), "customer_id string")
    ids = {r.customer_id for r in asked.collect()}
    report = {r.table_name: (r.rows_before, r.rows_after) for r in erase_customers(spark, out, asked).collect()}
    assert report["interaction_rows"][0] == raw["interaction_rows"].count()
    contacts = [r for r in spark_rows(raw["interaction_rows"]) if (r[0] or "").strip().upper() not in ids]
    assert raw["interaction_rows"].columns[0] == "Customer_ID"
    assert spark_rows(read_latest(spark, f"{out}/interaction_rows")) == contacts and 0 < len(contacts) < report["interaction_rows"][0]

    remaining = {name: read_latest(spark, f"{out}/{name}") for name in raw}
    build_warehouse(remaining, str(tmp_path / "anew"))
    for name in (*SILVER_TABLES, *DIMENSIONS, *FACTS):
        stored = read_latest(spark, f"{out}/{name}")
        assert spark_rows(stored) == spark_rows(read_latest(spark, str(tmp_path / "anew" / name)))
        assert stored.count() == report[name][1]
        if "customer_id" in stored.columns:
            assert not ids & {r.customer_id for r in stored.select("customer_id").collect()}

    versions = committed_versions(spark, f"{out}/holding_rows")
    again = erase_customers(spark, out, asked).collect()
    assert all(r.rows_before == r.rows_after == report[r.table_name][1] for r in again)
    assert committed_versions(spark, f"{out}/holding_rows") == versions

    full_refresh(read_latest(spark, f"{out}/holding_rows"), f"{out}/holding_rows")  # as a run leaves it that stops before the warehouse
    built = committed_versions(spark, f"{out}/dim_customer")
    erase_customers(spark, out, asked)
    assert len(committed_versions(spark, f"{out}/dim_customer")) == len(built) + 1
