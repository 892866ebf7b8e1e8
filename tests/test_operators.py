"""Table operators on small built inputs, checked against brute force."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from lodestar.operators.cleanse import Order, dedupe_lines, keep_first
from lodestar.operators.graph import connected_components
from lodestar.operators.impute import fill_from_group, fill_global_mode, fill_group_mode, recover_key


def test_dedupe_lines_keeps_earliest_copy(spark):
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    rows = [("a", "f", 2, t2), ("a", "f", 2, t1), ("a", "f", 2, t1), ("b", "f", 3, t2), ("b", "g", 3, t1)]
    df = spark.createDataFrame(rows, "v string, src_file string, src_line long, loaded_at timestamp_ntz")
    got = sorted(tuple(r) for r in dedupe_lines(df).collect())
    assert got == [("a", "f", 2, t1), ("b", "f", 3, t2), ("b", "g", 3, t1)]


def test_dedupe_lines_sorts_by_a_hash_before_file_names(spark):
    rows = [("a", "f", 2, dt.datetime(2025, 1, 1)), ("b", None, 2, dt.datetime(2025, 1, 1)), ("b", None, 2, dt.datetime(2025, 1, 2))]
    lines = dedupe_lines(spark.createDataFrame(rows, "v string, src_file string, src_line long, loaded_at timestamp_ntz"))
    sorts = re.findall(r"Sort \[(\w+)#", lines._jdf.queryExecution().executedPlan().toString())
    assert sorts and "src_file" not in sorts
    assert sorted(tuple(r)[0] for r in lines.collect()) == ["a", "b"]


def test_keep_first_orders_nulls_last_and_ties(spark):
    rows = [("k", None, 5, "f1"), ("k", dt.date(2025, 3, 1), 1, "f2"), ("k", dt.date(2025, 3, 1), 2, "f3"),
            ("k", dt.date(2025, 3, 1), 2, "f0"), ("m", None, 1, "z"), (None, dt.date(2024, 1, 1), 1, "n")]
    df = spark.createDataFrame(rows, "k string, d date, t int, f string")
    order = [Order("d", descending=True), Order("t", descending=True), Order("f")]
    got = sorted((tuple(r) for r in keep_first(df, ["k"], order).collect()), key=str)
    assert got == sorted([("k", dt.date(2025, 3, 1), 2, "f0"), ("m", None, 1, "z"), (None, dt.date(2024, 1, 1), 1, "n")], key=str)


def test_keep_first_descending_text_puts_null_first(spark):
    rows = [("k", "8/3/2025"), ("k", "29/4/2025"), ("k", None), ("j", "8/3/2025"), ("j", "8/3/2025 1"), ("i", "ab"), ("i", "abc")]
    df = spark.createDataFrame(rows, "k string, d string")
    got = dict(keep_first(df, ["k"], [Order("d", descending=True, nulls_last=False)]).collect())
    assert got == {"k": None, "j": "8/3/2025 1", "i": "abc"}
    got2 = dict(keep_first(df.filter("d IS NOT NULL"), ["k"], [Order("d", descending=True)]).collect())
    assert got2["k"] == "8/3/2025"


def test_recover_key(spark):
    rows = [(1, None, "ANN", dt.date(1990, 1, 1)), (2, "C2", "ann", dt.date(1990, 1, 1)), (3, "C1", "Ann", dt.date(1990, 1, 1)),
            (4, None, "Bob", dt.date(1980, 1, 1)), (5, None, None, dt.date(1990, 1, 1)), (6, "C9", "Bob", None)]
    df = spark.createDataFrame(rows, "id int, cid string, name string, dob date")
    out = recover_key(df, "cid", [F.upper("name"), F.col("dob")], flag="rec")
    got = {r.id: (r.cid, r.rec) for r in out.collect()}
    assert got == {1: ("C1", True), 2: ("C2", False), 3: ("C1", False), 4: (None, False), 5: (None, False), 6: ("C9", False)}


def test_fill_from_group_and_modes(spark):
    rows = [("c1", None, "x"), ("c1", "b", None), ("c1", "a", None), ("c2", None, None), (None, None, "y")]
    df = spark.createDataFrame(rows, "k string, v string, w string")
    filled = fill_from_group(df, "k", ["v"], provenance=True)
    got = sorted((r.k or "", r.v, r._filled_v) for r in filled.collect())
    assert got == [("", None, False), ("c1", "a", False), ("c1", "a", True), ("c1", "b", False), ("c2", None, False)]
    rows = [("c1", "x"), ("c1", "y"), ("c1", "y"), ("c1", None), ("c2", None), ("c3", "q"), ("c3", "p"), ("c3", None)]
    df = spark.createDataFrame(rows, "k string, v string")
    got = sorted((r.k, r.v) for r in fill_group_mode(df, "k", "v").collect() if r.v is not None or r.k == "c2")
    assert ("c1", "y") in got and ("c2", None) in got and got.count(("c3", "p")) == 2
    g = fill_global_mode(spark.createDataFrame([("a",), ("b",), ("b",), ("a",), (None,)], "v string"), "v")
    assert sorted(r.v for r in g.collect()) == ["a", "a", "a", "b", "b"]


def test_connected_components_matches_union_find(spark):
    random.seed(5)
    verts = [f"v{i}" for i in range(60)]
    edges = [(random.choice(verts), random.choice(verts)) for _ in range(45)] + [("v1", "v2"), ("v2", "v3"), ("v3", "v4")]
    parent = {v: v for v in verts}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for v in verts:
        comp.setdefault(find(v), []).append(v)
    want = {v: min(members) for members in comp.values() for v in members}
    e = spark.createDataFrame(edges, "a string, b string")
    v = spark.createDataFrame([(x,) for x in verts], "v string")
    got = {r.v: r.label for r in connected_components(e, v).collect()}
    assert got == want


def test_audience_overlap_matches_brute_force(spark):
    from itertools import combinations

    from lodestar.plans.analytics import campaign_audience_overlap

    random.seed(9)
    rows = [(f"C{random.randint(0, 40)}", f"K{random.randint(0, 7)}") for _ in range(300)]
    df = spark.createDataFrame(rows, "customer_id string, campaign_id string")
    aud = {}
    for c, k in rows:
        aud.setdefault(k, set()).add(c)
    want = {}
    for a, b in combinations(sorted(aud), 2):
        s = len(aud[a] & aud[b])
        if s:
            want[(a, b)] = (s, s / len(aud[a] | aud[b]))
    got = {(r.campaign_a, r.campaign_b): (r.shared, r.jaccard) for r in campaign_audience_overlap(df).collect()}
    assert got.keys() == want.keys()
    for k, (s, j) in want.items():
        assert got[k][0] == s and abs(got[k][1] - j) < 1e-12


def test_attribution_matches_brute_force(spark):
    from lodestar.plans.analytics import click_to_acquisition_attribution

    random.seed(4)
    base = dt.date(2025, 1, 1)
    holds = [(f"C{c}", f"P00{p}", base + dt.timedelta(days=random.randint(0, 90))) for c in range(12) for p in range(1, 4)]
    holds.append(("C1", "P009", None))
    clicks = [(f"C{random.randint(0, 11)}", f"K{random.randint(0, 9)}", random.choice(["yes", "no", None]),
               base + dt.timedelta(days=random.randint(-20, 90))) for _ in range(120)]
    h = spark.createDataFrame(holds, "customer_id string, product_id string, acquisition_date date")
    i = spark.createDataFrame(clicks, "customer_id string, campaign_id string, click_status string, click_date date")
    got = {(r.customer_id, r.product_id): (r.campaign_id, r.click_date, r.days_to_acquire) for r in click_to_acquisition_attribution(h, i).collect()}
    want = {}
    for c, p, d in holds:
        if d is None:
            continue
        cands = [(k, cd) for cc, k, st, cd in clicks if cc == c and st == "yes" and 0 <= (d - cd).days <= 30]
        if cands:
            best = max(cd for _, cd in cands)
            k = min(k for k, cd in cands if cd == best)
            want[(c, p)] = (k, best, (d - best).days)
    assert got == want


def test_acquisition_funnel_matches_brute_force(spark):
    from lodestar.plans.analytics import acquisition_funnel

    random.seed(12)
    base = dt.date(2025, 3, 1)
    holds = [(f"C{random.randint(0, 15)}", base + dt.timedelta(days=random.randint(0, 60))) for _ in range(30)] + [("C99", None)]
    contacts = {}
    for _ in range(80):
        key = (f"C{random.randint(0, 15)}", f"K{random.randint(0, 4)}")
        contacts[key] = (random.choice(["yes", "no", None]), base + dt.timedelta(days=random.randint(-10, 60)))
    i = spark.createDataFrame([(c, k, s, d) for (c, k), (s, d) in contacts.items()], "customer_id string, campaign_id string, click_status string, click_date date")
    h = spark.createDataFrame(holds, "customer_id string, acquisition_date date")
    got = {r.campaign_id: (r.contacted, r.clickers, r.converters) for r in acquisition_funnel(h, i).collect()}
    want = {}
    for k in {k for _, k in contacts}:
        rows = [(c, s, d) for (c, kk), (s, d) in contacts.items() if kk == k]
        clickers = {c for c, s, d in rows if s == "yes"}
        conv = {c for c, s, d in rows if s == "yes" and d is not None and any(hc == c and ad is not None and 0 <= (ad - d).days <= 30 for hc, ad in holds)}
        want[k] = (len({c for c, _, _ in rows}), len(clickers), len(conv))
    assert got == want


def test_connected_components_long_chain(spark):
    n = 200
    edges = [(f"v{i:04d}", f"v{i + 1:04d}") for i in range(n - 1)]
    e = spark.createDataFrame(edges, "a string, b string")
    v = spark.createDataFrame([(f"v{i:04d}",) for i in range(n)] + [("lonely",)], "v string")
    got = {r.v: r.label for r in connected_components(e, v).collect()}
    assert all(got[f"v{i:04d}"] == "v0000" for i in range(n)) and got["lonely"] == "lonely"


def test_campaign_roi_by_channel_matches_brute_force(spark):
    from decimal import ROUND_HALF_UP, Decimal

    from lodestar.plans.analytics import campaign_roi_by_channel

    camps = [("A", Decimal("100.00"), "app, sms"), ("B", Decimal("10.00"), "sms"), ("C", None, "email,email, "), ("D", Decimal("7.00"), None)]
    contacts = [("c1", "A", "yes"), ("c2", "A", "no"), ("c3", "B", "yes"), ("c4", "B", None), ("c5", "D", "yes"), ("c6", "Z", "yes")]
    c = spark.createDataFrame(camps, "campaign_id string, budget decimal(12,2), channel string")
    i = spark.createDataFrame(contacts, "customer_id string, campaign_id string, click_status string")
    got = {r.channel: (r.campaigns, r.budget, r.contacts, r.clicks, r.cost_per_click) for r in campaign_roi_by_channel(i, c).collect()}
    cents = lambda x: x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    assert got["app"] == (1, Decimal("50.00"), 2, 1, Decimal("50.00"))
    assert got["sms"] == (2, Decimal("60.00"), 4, 2, Decimal("30.00"))
    assert got["email"] == (1, None, 0, 0, None)
    assert got[None] == (1, Decimal("7.00"), 1, 1, cents(Decimal("7.00")))
