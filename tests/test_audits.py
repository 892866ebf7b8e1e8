"""Profiles and audits on small made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from lodestar import jobs
from lodestar.operators.impute import fill_group_mode
from lodestar.sources.raw import HOLDING_COLUMNS

LOADED = dt.datetime(2025, 6, 1)


def holding(product="P001", customer=None, name=None, born=None, acquired="1/2/2025", balance="10.00", **fields):
    given = {"ProductID": product, "CustomerID": customer, "CustomerName": name, "dob": born, "AcquisitionDate": acquired, "TotalAccountBalance": balance, **fields}
    return [given.get(c) for c in HOLDING_COLUMNS]


HOLDINGS = [
    holding("P001", "C000000001", "Ann Ek", "1/1/1990", "1/2/2025", PreferredChannel="App", city="Oslo", gender="Female"),
    holding("P001", "C000000001", "ANN EK", "1990-1-1", "2/2/2025", PreferredChannel="Email", city="nan"),
    holding("P002", None, "ann ek", "1/1/1990", "31/2/2025", city="Bergen"),
    holding("P002", "C000000002", "Ann Ek", "01-01-1990", "soon", PreferredChannel="Email"),
    holding("P003", None, "Bo", None),
    holding("P009", "C000000003", "Cy", "1/1/1980", "1/2/2025 9:30"),
    holding("P003", "C000000004", "Di", "2/1/1980", "2025/2/1", balance="-9999"),
]
CONTACTS = [("c000000001 ",)] * 1999 + [("C000000001",), ("C000000002",), ("C000000003",), ("C000000003",), ("nan",), (None,)]
LINES = [
    ("f", 1, "any,header"), ("f", 2, ",".join("x" * 15)), ("f", 3, "\r"), ("f", 4, 'a,"b,c",d\r'), ("f", 5, ",".join("x" * 16)),
    ("f", 6, '"' + "," * 20 + '"' + ",x" * 14), ("f", 7, 'a,"b,c,d'), ("g", 1, ""), ("g", 2, '""' * 25_000),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("audits"))
    text = lambda columns: ", ".join(f"{c} string" for c in columns)
    landed = "src_file string, src_line bigint, loaded_at timestamp"
    rows = [(*row, "h.csv", i + 2, LOADED) for i, row in enumerate(HOLDINGS)]
    rows.append((*HOLDINGS[0], "h.csv", 2, LOADED + dt.timedelta(days=3)))  # a line that was loaded again
    tables = {
        "holding_rows": (rows, f"{text(HOLDING_COLUMNS)}, {landed}"),
        "campaign_rows": ([("SAV000001", None, "30/2/2025", None, None, None, "c.csv", 2, LOADED)], f"{text(['CampaignID', 'Name', 'LaunchDate', 'Budget', 'Channel', 'Status'])}, {landed}"),
        "interaction_rows": (
            [(c, "SAV000001", None, " 1/2/2025 ", None, None, "i.csv", i + 2, LOADED) for i, (c,) in enumerate(CONTACTS)],
            f"{text(['Customer_ID', 'Campaign_ID', 'Promotion_Type', 'Sent_Date', 'Click_Status', 'Click_Date'])}, {landed}",
        ),
        "feed_lines": (LINES, "file string, line_no bigint, text string"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_malformed_feed_lines(spark, folder):
    assert rows(jobs.feed_malformed_lines(spark, folder)) == Counter([("f", 3, 0, "empty"), ("f", 4, 3, "short"), ("f", 5, 16, "long"), ("f", 7, 2, "short"), ("g", 2, 1, "short")])


def test_date_layouts(spark, folder):
    assert rows(jobs.date_format_profile(spark, folder)) == Counter([
        ("holding_rows", "AcquisitionDate", "d/M/yyyy", 5, 1), ("holding_rows", "AcquisitionDate", "d/M/yyyy H:mm", 1, 0),
        ("holding_rows", "AcquisitionDate", "yyyy/M/d", 1, 0), ("holding_rows", "AcquisitionDate", "other", 1, 1),
        ("holding_rows", "dob", "d/M/yyyy", 5, 0), ("holding_rows", "dob", "yyyy-M-d", 1, 0), ("holding_rows", "dob", "d-M-yyyy", 1, 0),
        ("campaign_rows", "LaunchDate", "d/M/yyyy", 1, 1), ("interaction_rows", "Sent_Date", "d/M/yyyy", len(CONTACTS), 0),
    ])


def test_attribute_conflicts(spark, folder):
    # Names agree once upper-cased, and the junk city is no value.
    assert rows(jobs.customer_attribute_conflicts(spark, folder)) == Counter([("C000000001", "preferred_channel", 2, ("app", "email"))])


def test_identity_clusters(spark, folder):
    ann = [("h.csv", line, "C000000001", 4, 2) for line in (2, 3, 4, 5)]
    alone = [("h.csv", 6, None, 1, 0), ("h.csv", 7, "C000000003", 1, 1), ("h.csv", 8, "C000000004", 1, 1)]
    assert rows(jobs.customer_identity_clusters(spark, folder)) == Counter(ann + alone)


def test_rejected_holdings(spark, folder):
    assert rows(jobs.holdings_rejects(spark, folder)) == Counter([
        ("h.csv", 2, "superseded", "P001", "C000000001"), ("h.csv", 6, "no_customer", "P003", None),
        ("h.csv", 7, "bad_product", "P009", "C000000003"), ("h.csv", 8, "sentinel_amount", "P003", "C000000004"),
    ])


def test_imputation(spark, folder):
    # Kept: lines 3 and 4 (one customer), 5 and 8.  Line 4 takes its channel from line 3, line 8 from all.
    assert rows(jobs.imputation_audit(spark, folder)) == Counter([
        ("customer_name", 4, 0, 0, 0), ("preferred_channel", 2, 1, 1, 0), ("city", 1, 1, 0, 2), ("gender", 0, 0, 0, 4), ("marital_status", 0, 0, 0, 4),
    ])


def test_heavy_customers(spark, folder):
    # Keyed rows: 2,003, so a share of 0.001 is a little over two rows.
    assert rows(jobs.approx_heavy_customers(spark, folder)) == Counter([("C000000001", 2000)])


def test_modes_of_a_hot_key(spark):
    sends = [("hot", None, i) for i in range(500)] + [("hot", "sms", 0), ("hot", "app", 0), ("hot", "app", 1), ("b", None, 0), (None, None, 0)]
    filled = fill_group_mode(spark.createDataFrame(sends, "k string, v string, i int"), "k", "v")
    assert Counter((r.k, r.v) for r in filled.collect()) == Counter({("hot", "app"): 502, ("hot", "sms"): 1, ("b", None): 1, (None, None): 1})
