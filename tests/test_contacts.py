"""Reports on contacts, against plain Python on small made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import pytest

from lodestar.plans import analytics as A
from lodestar.plans import quality as Q
from lodestar.plans import silver as S


@pytest.mark.parametrize("campaigns,customers", [(12, 300), (50_000, 400)])
def test_audience_overlap(spark, campaigns, customers):
    draw = random.Random(3)
    audience = {f"K{c}": {f"C{draw.randrange(campaigns):05d}" for _ in range(draw.choice([1, 2, 5, 60]))} for c in range(customers)}
    rows = [(k, c) for k, held in audience.items() for c in held]
    sizes = Counter(c for _, c in rows)
    shared = Counter(pair for held in audience.values() for pair in itertools.combinations(sorted(held), 2))
    got = A.campaign_audience_overlap(spark.createDataFrame(rows, "customer_id string, campaign_id string")).collect()
    assert {(r.campaign_a, r.campaign_b): (r.shared, r.jaccard) for r in got} == {(a, b): (n, n / (sizes[a] + sizes[b] - n)) for (a, b), n in shared.items()}
    assert len(got) == len(shared)


def test_churn_signals(spark):
    draw = random.Random(5)
    day = lambda n: dt.date(2025, 1, 1) + dt.timedelta(n)
    rows = []
    for i in range(600):
        status = draw.choices(["yes", "no", None], [1, 6, 2])[0]
        sent = draw.choice([None, *map(day, range(6))])
        rows.append((draw.choice([None, *"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghij"]), draw.choice([None, "S", "T", "U"]), sent, status, draw.choice("fg"), i, dt.datetime(2025, 3, draw.choice([1, 2]))))
    expected = set()
    for who in {r[0] for r in rows} - {None}:
        sends = [r for r in rows if r[0] == who and r[1] and r[2]]
        sends.sort(key=lambda r: (-r[2].toordinal(), -r[6].toordinal(), r[4], r[5]))
        clicks = [i for i, r in enumerate(sends) if r[3] == "yes"]
        if clicks and clicks[0] >= 5:
            expected.add((who, len(sends), len(clicks), sends[clicks[0]][2], sends[0][2], clicks[0]))
    schema = "customer_id string, campaign_id string, sent_date date, click_status string, src_file string, src_line long, loaded_at timestamp_ntz"
    got = A.customer_churn_signals(spark.createDataFrame(rows, schema))
    assert got.columns == ["customer_id", "sends", "clicks", "last_clicked_send", "last_send", "unclicked_since"]
    assert expected and {tuple(r) for r in got.collect()} == expected


def test_terms_as_known_on_the_send_day(spark):
    # The version loaded on day 5 launches earlier, so it never wins; day 9's does.
    version = lambda launch, load, status: ("S", "n", launch and dt.date(2025, 1, launch), None, "app", status, "f", load, dt.datetime(2025, 2, load, 8))
    typed = "campaign_id string, name string, launch_date date, budget decimal(12,2), channel string, status string, src_file string, src_line long, loaded_at timestamp_ntz"
    history = S.campaign_history(spark.createDataFrame([version(None, 2, "draft"), version(7, 3, "active"), version(6, 5, "paused"), version(8, 9, "completed")], typed))
    sent = {"a": 1, "b": 2, "c": 3, "d": 6, "e": 9, "f": 20, "g": None}
    contacts = [(k, "S", v and dt.date(2025, 2, v)) for k, v in sent.items()] + [("h", "unknown", dt.date(2025, 2, 9))]
    got = A.contact_terms_as_sent(spark.createDataFrame(contacts, "customer_id string, campaign_id string, sent_date date"), history).collect()
    assert {r.customer_id: r.status for r in got} == {"a": None, "b": "draft", "c": "active", "d": "active", "e": "completed", "f": "completed", "g": None, "h": None}
    assert len(got) == len(contacts)


def test_quality_of_an_empty_table(spark):
    got = Q.raw_column_quality({"t": spark.createDataFrame([], "a string, b string, src_file string")}).collect()
    assert sorted(tuple(r) for r in got) == [("t", "a", 0, 0, 0, 0, 0), ("t", "b", 0, 0, 0, 0, 0)]
