"""Dashboard tiles on a small made-up star schema, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal as D

import pytest

from lodestar.plans import analytics as A
from lodestar.plans import kpis as K
from lodestar.plans.gold import Gold

A_ROW = (35, "Female", D("100.00"), 5, "Single")  # 35 on the run date itself
B_ROW = (34, "Male", D("300.00"), 0, "Married")  # a day short of 35 and of one year
UNKNOWN = (None,) * 5


@pytest.fixture(scope="module")
def gold(spark):
    customers = [
        ("A", "Oslo", "Female", D("100.00"), 19900930, 20200101, "Single"),
        ("B", "Oslo", "Male", D("300.00"), 19901001, 20241001, "Married"),
        ("C", None, "Female", None, None, None, None),
        ("D", "Bergen", "Male", D("50.00"), 20010101, 20250930, "Single"),
    ]
    held = [
        ("A", "P001", 20250101), ("A", "P002", None), ("A", "P003", 20250930), ("B", "P003", 20241231),
        ("C", "P003", 20251001), ("C", "P001", 20250301), ("X", "P001", 20250302), ("X", "P002", 20250302),
    ]
    sends = [("A", "S", "Yes"), ("B", "S", "No"), ("C", "S", None), ("A", "T", "Yes"), ("X", "T", "Yes"), ("D", "U", "No")]
    return Gold(
        dim_calendar=None,
        dim_campaign=spark.createDataFrame([("S", "Save"), ("T", "Term")], "campaign_id string, campaign_name string"),
        dim_product=spark.createDataFrame([("P001", "Term Deposit"), ("P002", "Savings Account"), ("P003", "Term Credit Card")], "product_id string, product_type string"),
        dim_customer=spark.createDataFrame(customers, "customer_id string, city string, gender string, income decimal(12,2), date_of_birth_key int, join_date_key int, marital_status string"),
        fact_campaign_interaction=spark.createDataFrame(sends, "customer_id string, campaign_id string, click_status string"),
        fact_product_acquisition=spark.createDataFrame(held, "customer_id string, product_id string, acquisition_date_key int"),
    )


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_acquisitions(gold):
    cards = [(dt.date(2025, 9, 30), "Oslo"), (dt.date(2024, 12, 31), "Oslo"), (dt.date(2025, 10, 1), None)]
    others = [(dt.date(2025, 1, 1), "Oslo"), (None, "Oslo"), (dt.date(2025, 3, 1), None), *[(dt.date(2025, 3, 2), None)] * 2]
    assert rows(K.card_acquisitions(gold)) == Counter(cards)
    assert rows(K.acquisitions_by_date_city(gold)) == Counter(cards + others)
    assert rows(K.card_acquisitions_ytd(gold)) == Counter([(1,)])
    assert rows(K.card_acquisitions_ytd(gold, literal=True)) == Counter([(3,)])
    assert rows(K.product_type_count(gold)) == Counter([(0,)])
    assert rows(K.product_type_count(gold, "Savings Account")) == Counter([(2,)])


def test_profiles(gold):
    assert rows(K.card_holder_profile(gold)) == Counter([("A", *A_ROW), ("B", *B_ROW), ("C", None, "Female", None, None, None)])
    assert {r.customer_duration for r in K.card_holder_profile(gold, literal=True).collect()} == {35, 34, None}
    assert rows(K.upgrader_profile(gold)) == Counter([("A", *A_ROW), ("X", *UNKNOWN)])
    assert rows(K.upgrader_profile(gold, with_city=True)) == Counter([("A", *A_ROW[:3], "Oslo", *A_ROW[3:]), ("X", *UNKNOWN, None)])
    assert rows(K.clicker_profile(gold)) == Counter([("S", "Save", "A", *A_ROW), ("T", "Term", "A", *A_ROW), ("T", "Term", "X", *UNKNOWN)])


def test_click_through(gold):
    assert rows(K.click_status_by_customer(gold)) == Counter([("A", "Yes"), ("A", "Yes"), ("B", "No"), ("C", None), ("X", "Yes"), ("D", "No")])
    assert rows(K.click_through_by_campaign(gold)) == Counter([("S", "Save", D("33.3")), ("T", "Term", D("100.0")), ("U", None, D("0.0"))])
    assert rows(K.click_through_by_campaign(gold, literal=True)) == Counter([("Save", D("33.3")), ("Term", D("100.0")), (None, None)])
    assert rows(K.click_through_by_segment(gold)) == Counter([
        ("Female", "35-44", "Single", 2, 2, D("100.0")), ("Male", "25-34", "Married", 1, 0, D("0.0")), ("Female", None, None, 1, 0, D("0.0")),
        ("Male", "<25", "Single", 1, 0, D("0.0")), (None, None, None, 1, 1, D("100.0")),
    ])


def test_cities(spark, gold):
    assert rows(K.income_by_city(gold)) == Counter([("Oslo", 2, 200.0, 200.0), ("Bergen", 1, 50.0, 50.0), (None, 1, None, None)])
    low, high = D("100.00"), D("300.00")
    assert rows(K.approx_income_quantiles_by_city(gold)) == Counter([("Oslo", 2, low, low, high, high), ("Bergen", 1, *[D("50.00")] * 4)])
    clicks = [("a", "S"), ("b", "S"), ("a", "V"), ("a", "U"), ("a", "T"), ("C", "S"), ("X", "S")]
    sends = spark.createDataFrame([(c, k, "yes") for c, k in clicks] + [("d", "S", "no")], "customer_id string, campaign_id string, click_status string")
    assert rows(K.top_campaigns_per_city(sends, gold)) == Counter([("Oslo", 1, "S", 2), ("Oslo", 2, "T", 1), ("Oslo", 3, "U", 1)])


def test_product_affinity(spark):
    held = spark.createDataFrame([("A", "P001"), ("A", "P002"), ("B", "P001"), ("C", "P001"), ("C", "P002"), ("D", "P003")], "customer_id string, product_id string")
    got = {(r.antecedent, r.consequent): (r.support, r.confidence, r.lift) for r in A.product_affinity(held).collect()}
    assert got == {("P001", "P002"): pytest.approx((1 / 2, 2 / 3, 4 / 3)), ("P002", "P001"): pytest.approx((1 / 2, 1, 4 / 3))}
