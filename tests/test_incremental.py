"""Daily merges must leave exactly the batch-built silver table, after each
day and after reruns."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from lodestar.plans import incremental as INC
from lodestar.plans.silver import silver_campaigns, silver_holdings, silver_interactions
from lodestar.sources.raw import HOLDING_COLUMNS
from tests.compare import spark_rows

H_SCHEMA = ", ".join(f"{c} string" for c in HOLDING_COLUMNS) + ", src_file string, src_line long, loaded_at timestamp_ntz"


def _h(pid, cid, name, dob, channel, day, line, acq="1/3/2025", bal="1,000.00", gender="Female"):
    t = dt.datetime(2025, 6, day, 8, 0)
    return (pid, "x", "y", acq, cid, name, bal, "10.00", channel, dob, "Oslo", gender, "50,000.00", "1/1/2020", "Single", f"f{day}", line, t)


def _holdings():
    """Made-up holdings: an ID-less row recovered first by one customer,
    then by a smaller ID arriving later; a sentinel balance; a redelivery;
    the global channel mode flipping on the last day."""
    return [
        _h("P001", "C000000009", "Ann Lee", "1/1/1990", "Email", 1, 2),
        _h("P002", None, "ANN LEE", "1/1/1990", None, 1, 3),
        _h("P003", "C000000005", "Bo", "2/2/1980", "App", 2, 2, bal="-9999"),
        _h("P001", "C000000005", "Bo", "2/2/1980", None, 2, 3),
        _h("P004", "C000000001", "ann lee", "1/1/1990", "SMS", 3, 2),
        _h("P001", "C000000009", "Ann Lee", "1/1/1990", "Email", 4, 2),
        _h("P005", "C000000007", "Cy", "3/3/1970", "App", 5, 2),
        _h("P002", "C000000007", "Cy", "3/3/1970", "App", 5, 3, acq="2/3/2025"),
        _h("P002", "C000000008", None, None, None, 5, 4),
    ]


def _days(raw):
    return [r.d for r in raw.select(F.to_date("loaded_at").alias("d")).distinct().orderBy("d").collect()]


def _root():
    return os.path.join(tempfile.mkdtemp(prefix="merge-"), "t")


def test_holdings_merge_day_by_day(spark):
    raw = spark.createDataFrame(_holdings(), H_SCHEMA)
    merger = INC.HoldingsMerge(spark, _root(), raw.schema)
    for day in _days(raw):
        upto = raw.filter(F.to_date("loaded_at") <= day)
        merger.merge(raw.filter(F.to_date("loaded_at") == day))
        assert spark_rows(merger.table()) == spark_rows(silver_holdings(upto)), day
    # rerunning a merged day changes nothing
    merger.merge(raw.filter(F.to_date("loaded_at") == _days(raw)[2]))
    assert spark_rows(merger.table()) == spark_rows(silver_holdings(raw))


def test_one_call_merges_every_day(spark):
    raw = spark.createDataFrame(_holdings(), H_SCHEMA)
    merger = INC.HoldingsMerge(spark, _root(), raw.schema)
    merger.merge(raw)
    for day in _days(raw):
        assert spark_rows(merger.table(day)) == spark_rows(silver_holdings(raw.filter(F.to_date("loaded_at") <= day))), day


def test_namesakes_do_not_change_with_each_other(spark):
    """Made-up customers who share a name and birth date: a new one only changes
    its own rows, and those of the one who had the rows without an ID."""
    ids = [5, 7, 3, *range(10, 27)]
    rows = [_h("P001", f"C{i:09d}", "Ann Lee", "1/1/1990", "App", day, 2) for day, i in enumerate(ids, 1)]
    rows += [_h("P002", None, "ANN LEE", "1/1/1990", "App", day, 3) for day in (1, 9)]
    raw = spark.createDataFrame(rows, H_SCHEMA)
    merger = INC.HoldingsMerge(spark, _root(), raw.schema)
    merger.merge(raw)
    for day in _days(raw)[::3]:
        assert spark_rows(merger.table(day)) == spark_rows(silver_holdings(raw.filter(F.to_date("loaded_at") <= day))), day
    assert merger.rows.read().select("customer_id", "day").distinct().count() == len(ids) + 2


def test_holdings_of_a_year(spark, data_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "sf0.001", "holding_rows.parquet"))
    merger, days = INC.HoldingsMerge(spark, _root(), raw.schema), _days(raw)
    half = raw.filter(F.to_date("loaded_at") <= days[len(days) // 2])
    merger.merge(half)
    # a stop after the lines were stored, before the changed rows were
    merger.lines.write(merger.lines.read().drop("batch").limit(0), merger.rows.last_batch() + 1)
    merger.merge(raw)
    for day in (days[20], days[len(days) // 2], days[-30], days[-1]):
        assert spark_rows(merger.table(day)) == spark_rows(silver_holdings(raw.filter(F.to_date("loaded_at") <= day))), day


def test_campaign_merge(spark, data_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "odd", "campaign_rows.parquet"))
    merger, days = INC.CampaignMerge(spark, _root(), raw.schema), _days(raw)
    merger.merge(raw.filter(F.to_date("loaded_at") <= days[len(days) // 3]))
    merger.merge(raw)
    merger.merge(raw)
    for day in days[::10] + days[-1:]:
        assert spark_rows(merger.table(day)) == spark_rows(silver_campaigns(raw.filter(F.to_date("loaded_at") <= day))), day


def test_a_contact_merge_stores_only_contacts_that_are_named(spark):
    """Made-up contacts of one campaign: the third changes how the first one's
    missing promotion type is filled, but only its own row is stored."""
    columns = "Customer_ID string, Campaign_ID string, Promotion_Type string, Sent_Date string, Click_Status string, Click_Date string, src_file string, src_line long, loaded_at timestamp_ntz"
    kinds = [None, "sms", "app", "app"]
    rows = [(f"C00000000{i}", "CC000001", kind, "3/1/2025", "no", None, f"f{i}", 2, dt.datetime(2025, 1, 4 + i)) for i, kind in enumerate(kinds)]
    root, raw = _root(), spark.createDataFrame(rows, columns)
    merger = INC.ContactMerge(spark, root, raw.schema)
    for part in (raw.filter("src_file < 'f2'"), raw):
        merger.merge(part)
        assert spark_rows(merger.table()) == spark_rows(silver_interactions(part))
    stored = spark.read.option("recursiveFileLookup", True).parquet(root + "/kept")
    assert stored.count() == 4 and sorted(os.listdir(root)) == ["kept", "lines", "loads"]
