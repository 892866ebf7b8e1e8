"""The choice of campaigns against sets in plain Python."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from lodestar.plans.analytics import campaigns_to_keep


def choose(rows, most):
    responders = {}
    for customer, campaign, status in rows:
        if status == "yes":
            responders.setdefault(campaign, set()).add(customer)
    everyone, kept, out = set().union(*responders.values()), set(), []
    while len(out) < most:
        best = min(responders, key=lambda c: (-len(responders[c] - kept), c), default=None)
        if best is None or responders[best] <= kept:
            break
        new = responders[best] - kept
        kept |= new
        share = (Decimal(100 * len(kept)) / len(everyone)).quantize(Decimal("0.1"), ROUND_HALF_UP)
        out.append((len(out) + 1, best, len(responders[best]), len(new), share))
    return out


def test_campaigns_to_keep(spark):
    rng = random.Random(12)
    rows = [(f"C{rng.randrange(60)}", f"K{int(rng.random() ** 2 * 30)}", rng.choice(["yes", "no", None])) for _ in range(500)]
    contacts = spark.createDataFrame([*rows, *rows[:40]], "customer_id string, campaign_id string, click_status string")
    for most in (3, 20):
        assert sorted(map(tuple, campaigns_to_keep(contacts, most).collect())) == choose(rows, most)
    assert campaigns_to_keep(contacts.filter("click_status = 'no'")).count() == 0
