"""Uplift on made-up customers, with and without an effect."""

from __future__ import annotations

import datetime as dt
import random

from lodestar.plans.uplift import campaign_uplift, customer_strata

HOLDING = "customer_id string, product_id string, acquisition_date date, date_of_birth date, gender string, marital_status string, income double"
CONTACT = "customer_id string, campaign_id string, sent_date date"


def _tables(spark, seed=4):
    """Young customers buy three times as often and are contacted four times as
    often.  'noise' changes nothing; 'works' sells to every fifth it contacts."""
    rng = random.Random(seed)
    start, holdings, contacts, caused = dt.date(2025, 1, 1), [], [], 0
    for i in range(6000):
        young = i % 2 == 0
        person = (dt.date(2003 if young else 1960, 1, 1), "female", "single", 50000.0)
        name = f"C{i}"
        holdings.append((name, "P001", dt.date(2020, 1, 1), *person))
        for product in ("P002", "P003", "P004"):
            if rng.random() < (0.6 if young else 0.2):
                holdings.append((name, product, start + dt.timedelta(rng.randrange(270)), *person))
        for campaign in ("noise", "works"):
            if rng.random() < (0.4 if young else 0.1):
                sent = start + dt.timedelta(rng.randrange(30, 200))
                contacts.append((name, campaign, sent))
                if campaign == "works" and rng.random() < 0.2:
                    caused += 1
                    holdings.append((name, "P005", sent + dt.timedelta(rng.randint(1, 30)), *person))
    return spark.createDataFrame(holdings, HOLDING), spark.createDataFrame(contacts, CONTACT), caused


def test_uplift_finds_a_planted_effect_and_none_in_noise(spark):
    holdings, contacts, caused = _tables(spark)
    got = {r.campaign_id: r for r in campaign_uplift(holdings, contacts).collect()}
    assert got["noise"].low < 0 < got["noise"].high
    assert 0 < got["works"].low < caused < got["works"].high
    assert abs(got["works"].uplift - caused) < 0.25 * caused


def test_expected_equals_counting_controls_one_by_one(spark):
    holdings, contacts, _ = _tables(spark, seed=9)
    few = holdings.filter("substr(customer_id, 3) < '12'")
    got = {r.campaign_id: r for r in campaign_uplift(few, contacts).collect()}
    stratum = {r.customer_id: r.stratum for r in customer_strata(few).collect()}
    bought = {}
    for r in few.collect():
        bought.setdefault(r.customer_id, []).append(r.acquisition_date)
    sends = {}
    for r in contacts.collect():
        if r.customer_id in stratum:
            sends.setdefault(r.campaign_id, {})[r.customer_id] = r.sent_date
    soon = lambda c, day: sum(0 < (b - day).days <= 30 for b in bought[c])
    for campaign, sent in sends.items():
        controls = {}
        for c in stratum.keys() - sent.keys():
            controls.setdefault(stratum[c], []).append(c)
        expected = sum(sum(soon(c, day) for c in controls[stratum[who]]) / len(controls[stratum[who]]) for who, day in sent.items())
        assert got[campaign].contacted == len(sent) and got[campaign].acquired == sum(soon(*x) for x in sent.items())
        assert abs(got[campaign].expected - expected) < 1e-6


def test_without_contacts_there_is_no_row(spark):
    holdings, contacts, _ = _tables(spark)
    assert campaign_uplift(holdings, contacts.limit(0)).count() == 0
