"""Column expressions on small hand-written rows, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lodestar.config import AGE_BANDS, CORRECTED
from lodestar.functions import (
    age_band,
    completed_years,
    date_key,
    divide_half_up,
    parse_amount,
    parse_date_text,
    percent_1dp,
    title_case,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_title_case(spark):
    got = one_col(spark, ["app, sms", "email,app", "TERM credit card", "c000000123", None, "", "é-ñu"], title_case)
    assert got == ["App, Sms", "Email,App", "Term Credit Card", "C000000123", None, "", "É-Ñu"]


def test_day_first_dates(spark):
    vals = ["24/8/2025 15:54", "6/9/2025 8:43", "2025-03-13", "2025/10/25", "28-05-2022", " 1/7/2025 ",
            "31/2/2025", "2025", "1/7/25", "10/10/2025 25:00", "10/10/2025 10:61", None, "junk", "1/12/1960"]
    got = one_col(spark, vals, lambda c: parse_date_text(c, CORRECTED.date_layouts))
    assert got == [dt.date(2025, 8, 24), dt.date(2025, 9, 6), dt.date(2025, 3, 13), dt.date(2025, 10, 25),
                   dt.date(2022, 5, 28), dt.date(2025, 7, 1), None, None, None, None, None, None, None,
                   dt.date(1960, 12, 1)]


def test_layouts_that_accept_the_same_text_are_tried_in_order(spark):
    vals = ["3/4/2025", "3/14/2025", "14/3/2025", "14/14/2025", "2025-2-29", "3/4/2025\n"]
    got = one_col(spark, vals, lambda c: parse_date_text(c, ("d/M/yyyy", "M/d/yyyy", "yyyy-M-d")))
    assert got == [dt.date(2025, 4, 3), dt.date(2025, 3, 14), dt.date(2025, 3, 14), None, None, None]


def test_month_first_literal_layouts(spark):
    from lodestar.config import AS_WRITTEN

    got = one_col(spark, ["24/8/2025 15:54", "6/9/2025 8:43"], lambda c: parse_date_text(c, AS_WRITTEN.date_layouts))
    assert got == [None, dt.date(2025, 6, 9)]


def test_amounts(spark):
    vals = ["139,314.00", "10.50", " 1,000 ", "NaN", "Infinity", "-9999", "999999999", None, "abc", "1e3"]
    got = one_col(spark, vals, lambda c: parse_amount(c))
    assert got[:4] == [Decimal("139314.00"), Decimal("10.50"), Decimal("1000.00"), None]
    assert got[4] is None and got[5] == Decimal("-9999.00") and got[6] == Decimal("999999999.00")
    assert got[7] is None and got[8] is None
    no_cents = one_col(spark, ["10.50"], lambda c: parse_amount(c, scale=0))
    assert no_cents == [Decimal("11.00")]


def test_percent_rounds_exact_quotient(spark):
    df = spark.createDataFrame([(23, 80), (0, 5), (1, 3), (2, 3), (5, 0), (1, 8)], "p long, w long")
    got = [r[0] for r in df.select(percent_1dp("p", "w")).collect()]
    assert got == [Decimal("28.8"), Decimal("0.0"), Decimal("33.3"), Decimal("66.7"), None, Decimal("12.5")]


def test_divide_half_up(spark):
    df = spark.createDataFrame([(Decimal("10.00"), 3), (Decimal("0.05"), 2), (Decimal("-0.05"), 2), (None, 2), (Decimal("1.00"), 0)], "n decimal(12,2), d long")
    got = [r[0] for r in df.select(divide_half_up("n", "d", 2, 14)).collect()]
    assert got == [Decimal("3.33"), Decimal("0.03"), Decimal("-0.03"), None, None]


def test_completed_years_and_bands(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29),), (dt.date(2000, 9, 30),), (dt.date(2000, 10, 1),), (None,)], "d date")
    as_of = dt.date(2025, 9, 30)
    ages = [r[0] for r in df.select(completed_years("d", as_of)).collect()]
    assert ages == [25, 25, 24, None]
    leap = [r[0] for r in df.select(completed_years("d", dt.date(2025, 2, 28))).collect()]
    assert leap[0] == 24
    bands = [r[0] for r in df.select(age_band(completed_years("d", as_of), AGE_BANDS)).collect()]
    assert bands == ["25-34", "25-34", "<25", None]


def test_date_key(spark):
    got = one_col(spark, [dt.date(2025, 1, 5), None], date_key, "date")
    assert got == [20250105, None]
