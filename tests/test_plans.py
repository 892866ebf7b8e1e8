"""Physical plans of the report jobs stay on the scalable path: no
row-at-a-time Python UDF, no Cartesian product or nested-loop join, no
window over the whole table."""

from __future__ import annotations

import inspect
import os
import re

import pytest

from lodestar import jobs

STATEFUL = {
    "build_warehouse", "build_warehouse_as_written", "land_holdings_feed_incremental", "merge_campaign_versions",
    "merge_holdings_increment", "stream_dedupe_interactions", "stream_daily_sends_by_campaign",
    "stream_interactions_to_silver", "stream_click_through_by_campaign", "stream_holdings_feed_ingest",
    "click_propensity_model", "customer_segments", "customer_identity_clusters",
}
REPORTS = sorted(
    n for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if f.__module__ == "lodestar.jobs" and not n.startswith("_") and n not in STATEFUL
    and list(inspect.signature(f).parameters)[:2] == ["spark", "base"] and n not in ("raw_tables", "silver_tables", "gold_tables")
)
BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("name", REPORTS)
def test_plan_is_scalable(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in BANNED:
        assert op not in plan, f"{name}: {op}"
    for m in re.finditer(r"Window \[.*?\], \[(.*?)\]", plan):
        assert m.group(1).strip(), f"{name}: window without partitioning"
