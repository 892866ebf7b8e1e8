"""Streaming jobs fed in several micro-batches, with restarts, must end
with exactly the tables the batch jobs build from the same rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from lodestar.operators.cleanse import dedupe_lines
from lodestar.plans.silver import silver_interactions
from lodestar.plans.analytics import campaign_scorecard
from lodestar.streaming import contacts as SC
from lodestar.streaming.latest_sends import latest_sends
from tests.compare import spark_rows

SCHEMA = (
    "Customer_ID string, Campaign_ID string, Promotion_Type string, Sent_Date string, "
    "Click_Status string, Click_Date string, src_file string, src_line long, loaded_at timestamp_ntz"
)


def _contacts():
    """Made-up contact lines: copies, a redelivered file, junk keys, a late
    newer send and a campaign whose promotion-type mode changes late."""
    t = lambda d: dt.datetime(2025, 1, d, 9, 0)
    rows = [
        ("C000000001", "CC000001", "App", "3/1/2025", "YES", "4/1/2025", "f1", 2, t(3)),
        ("C000000001", "CC000001", "App", "3/1/2025", "YES", "4/1/2025", "f1", 2, t(3)),
        ("c000000002 ", " cc000001", None, "5/1/2025 10:30", "no", None, "f1", 3, t(5)),
        ("C000000003", "SAV000000", "SMS", "6/1/2025", "N", None, "f1", 4, t(6)),
        ("NaN", "SAV000000", "SMS", "6/1/2025", "YES", None, "f1", 5, t(6)),
        ("C000000001", "CC000001", "App", "3/1/2025", "YES", "4/1/2025", "f1", 2, t(20)),
        ("C000000001", "CC000001", "Push", "18/1/2025", "yes", "19/1/2025", "f2", 2, t(21)),
        ("C000000004", "CC000001", "push", "19/1/2025", "YES", "2025-01-20", "f2", 3, t(21)),
        ("C000000005", "CC000001", "Push", "31/2/2025", "unknown", None, "f2", 4, t(22)),
        ("C000000003", "SAV000000", None, "2/1/2025", "YES", None, "f3", 2, t(28)),
    ]
    return rows


def _land(spark, rows, folder, chunks):
    """Write the rows as one Parquet file per chunk, in arrival order."""
    for i, part in enumerate(chunks):
        spark.createDataFrame([rows[j] for j in part], SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        os.utime(folder)


def test_contact_streams_match_batch(spark):
    rows = _contacts()
    src = tempfile.mkdtemp(prefix="landing-")
    landed = os.path.join(src, "contacts")
    _land(spark, rows, landed, [[0, 1, 2], [3, 4, 5], [6, 7], [8, 9]])
    raw = spark.createDataFrame(rows, SCHEMA)

    root = tempfile.mkdtemp(prefix="stream-")
    got = SC.dedupe_contacts(spark, landed, os.path.join(root, "d"), files_per_batch=1)
    assert spark_rows(got) == spark_rows(dedupe_lines(raw))

    got = SC.contacts_to_silver(spark, landed, os.path.join(root, "s"), files_per_batch=1)
    want = silver_interactions(raw)
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)

    got = SC.running_click_through(spark, landed, os.path.join(root, "c"), files_per_batch=1)
    camp = spark.createDataFrame([], "campaign_id string, name string, launch_date date, budget decimal(12,2), channel string, status string")
    want = campaign_scorecard(silver_interactions(raw), camp).select("campaign_id", "contacts", "clicks", "click_through_ratio")
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)

    got = SC.daily_sends(spark, landed, os.path.join(root, "n"), files_per_batch=2)
    assert sorted((r.campaign_id, str(r.sent_date), r.sends) for r in got.collect()) == [
        ("CC000001", "2025-01-03", 1), ("CC000001", "2025-01-05", 1), ("CC000001", "2025-01-18", 1),
        ("CC000001", "2025-01-19", 1), ("SAV000000", "2025-01-02", 1), ("SAV000000", "2025-01-06", 2),
    ]


def test_contact_stream_restarts_without_loss_or_repeat(spark):
    rows = _contacts()
    src = tempfile.mkdtemp(prefix="landing-")
    landed = os.path.join(src, "contacts")
    root = os.path.join(tempfile.mkdtemp(prefix="stream-"), "s")
    _land(spark, rows, landed, [[0, 1, 2], [3, 4]])
    SC.contacts_to_silver(spark, landed, root, files_per_batch=1)
    # nothing new: a rerun changes nothing
    first = spark_rows(SC.contacts_to_silver(spark, landed, root, files_per_batch=1))
    assert first == spark_rows(silver_interactions(spark.createDataFrame(rows[:5], SCHEMA)))
    _land(spark, rows, landed, [[5, 6, 7, 8, 9]])
    got = SC.contacts_to_silver(spark, landed, root, files_per_batch=1)
    want = silver_interactions(spark.createDataFrame(rows, SCHEMA))
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)


def test_replayed_batch_is_idempotent(spark):
    raw = spark.createDataFrame(_contacts(), SCHEMA)
    lines = SC.SeenLines(spark, os.path.join(tempfile.mkdtemp(prefix="seen-"), "lines"), raw.schema)
    lines.admit(raw.limit(4), 0)
    lines.admit(raw, 1)
    lines.admit(raw, 1)  # the same batch replayed after a failure
    assert spark_rows(lines.log.read().drop("batch")) == spark_rows(dedupe_lines(raw))


def test_daily_sends_restart_counts_each_line_once(spark):
    rows = _contacts()
    src = tempfile.mkdtemp(prefix="landing-")
    landed = os.path.join(src, "contacts")
    root = os.path.join(tempfile.mkdtemp(prefix="stream-"), "n")
    _land(spark, rows, landed, [[0, 1, 2], [3, 4]])
    SC.daily_sends(spark, landed, root, files_per_batch=1)
    _land(spark, rows, landed, [[5, 6, 7], [8, 9]])
    SC.daily_sends(spark, landed, root, files_per_batch=1)
    got = SC.daily_sends(spark, landed, root, files_per_batch=1)  # nothing new
    assert sorted((r.campaign_id, str(r.sent_date), r.sends) for r in got.collect()) == [
        ("CC000001", "2025-01-03", 1), ("CC000001", "2025-01-05", 1), ("CC000001", "2025-01-18", 1),
        ("CC000001", "2025-01-19", 1), ("SAV000000", "2025-01-02", 1), ("SAV000000", "2025-01-06", 2),
    ]


def test_future_date_closes_no_day(spark):
    rows = _contacts()
    future = ("C000000009", "CC000001", "App", "1/1/2052", "NO", None, "f0", 2, dt.datetime(2025, 1, 1))
    landed = os.path.join(tempfile.mkdtemp(prefix="landing-"), "contacts")
    _land(spark, [future, *rows], landed, [[0], [1, 2, 3], [4, 5, 6, 7, 8, 9, 10]])
    got = SC.daily_sends(spark, landed, os.path.join(tempfile.mkdtemp(prefix="stream-"), "n"), files_per_batch=1)
    assert sum(r.sends for r in got.collect()) == 8


def test_contacts_are_judged_without_a_python_call_per_key(spark):
    landed = os.path.join(tempfile.mkdtemp(prefix="landing-"), "contacts")
    _land(spark, _contacts(), landed, [range(10)])
    plan = latest_sends(SC.contact_stream(spark, landed))._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" in plan and "Python" not in plan and "PySpark" not in plan


def test_a_contact_is_judged_once(spark):
    """Finding a contact's winning line costs a sort of its lines, so no column may repeat it."""
    plan = latest_sends(spark.createDataFrame(_contacts(), SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array_min(") == 2  # now, and before the batch


def test_a_line_counts_as_it_first_came(spark):
    """Made-up line that is delivered again with a later send date and another
    status: its first load counts, as in the batch table."""
    t = lambda d: dt.datetime(2025, 1, d, 9, 0)
    first = ("C000000001", "CC000001", "App", "3/1/2025", "no", None, "f1", 2, t(3))
    rows = [first, ("C000000001", "CC000001", "App", "9/1/2025", "yes", None, "f1", 2, t(9))]
    landed = os.path.join(tempfile.mkdtemp(prefix="landing-"), "contacts")
    _land(spark, rows, landed, [[0], [1]])
    got = SC.contacts_to_silver(spark, landed, os.path.join(tempfile.mkdtemp(prefix="stream-"), "s"))
    assert spark_rows(got) == spark_rows(silver_interactions(spark.createDataFrame(rows, SCHEMA)))
