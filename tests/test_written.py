"""The literal legacy-rule variants on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lodestar.config import CUSTOMER_ID_PATTERN
from lodestar.plans import gold as G
from lodestar.plans import written as W
from lodestar.sources.raw import HOLDING_COLUMNS

H_SCHEMA = ", ".join(f"{c} string" for c in HOLDING_COLUMNS) + ", src_file string, src_line long, loaded_at timestamp_ntz"


def _h(cid, acq, gender="Other", bal="10.50", line=2):
    return ("P001", "x", "y", acq, cid, "Ann", bal, "1.00", "App", "1/1/1990", "Oslo", gender, "5.00", "1/1/2020", "Single", "f", line, dt.datetime(2025, 1, 1))


def test_holdings_as_written_quirks(spark):
    rows = [_h("C000000001", "8/3/2025 15:01", line=2), _h("C000000001", "29/4/2025 12:02", line=3), _h("C000000002", "24/8/2025 15:54", gender="Male")]
    out = {r.customer_id: r for r in W.holdings_as_written(spark.createDataFrame(rows, H_SCHEMA), CUSTOMER_ID_PATTERN).collect()}
    # text ordering keeps '8/3/2025 15:01' (it sorts after '29/...'), read month-first
    assert out["C000000001"].acquisition_date == dt.date(2025, 8, 3)
    # month-first timed layout cannot read day 24 as a month
    assert out["C000000002"].acquisition_date is None
    # 'other' is junk for gender, cents are rounded away
    assert out["C000000001"].gender is None and str(out["C000000001"].total_account_balance) == "11.00"


def test_legacy_ids_have_three_digits(spark):
    rows = [_h("C000000001", "8/3/2025"), _h("C123", "8/3/2025")]
    rows[0] = rows[0][:5] + ("Bo",) + rows[0][6:]
    assert [r.customer_id for r in W.holdings_as_written(spark.createDataFrame(rows, H_SCHEMA)).collect()] == ["C123"]


def test_calendar_as_written_flags_and_names(spark):
    h = spark.createDataFrame([(dt.date(2025, 9, 1),)], "date_of_birth date")
    cal = {r.full_date: r for r in G.dim_calendar(h, dt.date(2025, 9, 30), literal=True).collect()}
    monday, sunday = cal[dt.date(2025, 9, 1)], cal[dt.date(2025, 9, 7)]
    assert monday.is_weekend and not sunday.is_weekend
    assert monday.month_name == "Monday" and monday.day_name == "September"
    right = {r.full_date: r for r in G.dim_calendar(h, dt.date(2025, 9, 30)).collect()}
    assert right[dt.date(2025, 9, 7)].is_weekend and not right[dt.date(2025, 9, 1)].is_weekend
    assert right[dt.date(2025, 9, 1)].day_name == "Monday" and right[dt.date(2025, 9, 1)].day_of_week == 1
    assert len(right) == 30 + 365


def test_customer_dimension_as_written_can_repeat_customers(spark):
    rows = [("C000000001", "ann", "oslo", dt.date(1990, 1, 1)), ("C000000001", "ann", "bergen", dt.date(1990, 1, 1))]
    h = spark.createDataFrame(rows, "customer_id string, customer_name string, city string, date_of_birth date").withColumns(
        {c: F.lit(None).cast(t) for c, t in [("total_account_balance", "decimal(12,2)"), ("total_liabilities", "decimal(12,2)"), ("preferred_channel", "string"),
                                             ("gender", "string"), ("income", "decimal(12,2)"), ("join_date", "date"), ("marital_status", "string")]}
    )
    assert W.dim_customer_as_written(h).count() == 2
    assert G.dim_customer(h).count() == 1
