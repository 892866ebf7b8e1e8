"""Delivered CSV files read as bronze text rows."""

from __future__ import annotations

import os
import tempfile

from lodestar.sources.raw import CAMPAIGN_COLUMNS, describe_columns, list_landing_files, load_raw, read_raw_csv, row_count_audit


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write(text)


def test_read_raw_csv_by_position(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    # Made-up campaign deliveries: quoted commas, doubled quotes, CRLF ends,
    # quoted empty and NULL fields, a short row, a long row, no final newline.
    _write(folder, "campaigns.csv",
           'CampaignID,Name,LaunchDate,Budget,Channel,Status\r\n'
           'SAV1,"Save, more",6/12/2024,"10,000.00","email,app",Active\r\n'
           'CC1,"The ""best"" card",,NULL,"",  Paused \r\n'
           'UPG1,Short\r\n'
           'TD1,Long,1/1/2025,5,sms,Draft,extra,fields')
    df = read_raw_csv(spark, folder, CAMPAIGN_COLUMNS)
    rows = {r.CampaignID: r for r in df.collect()}
    assert rows["SAV1"].Name == "Save, more" and rows["SAV1"].Budget == "10,000.00" and rows["SAV1"].Channel == "email,app"
    assert rows["CC1"].Name == 'The "best" card' and rows["CC1"].LaunchDate is None and rows["CC1"].Budget is None
    assert rows["CC1"].Channel is None and rows["CC1"].Status == "  Paused "
    assert rows["UPG1"].Name == "Short" and rows["UPG1"].Status is None
    assert rows["TD1"].Status == "Draft"
    assert set(df.columns) >= {"src_file", "loaded_at"}
    stored = load_raw(spark, folder, CAMPAIGN_COLUMNS, os.path.join(tempfile.mkdtemp(prefix="bronze-"), "campaign_rows"))
    assert {r.CampaignID: r.src_line for r in stored.collect()} == {"SAV1": 2, "CC1": 3, "UPG1": 4, "TD1": 5}
    listing = list_landing_files(spark, folder).collect()
    assert len(listing) == 1 and listing[0].length > 0


def test_large_files_are_split_and_keep_their_line_numbers(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    for name, rows in (("a.csv", 5000), ("b.csv", 3)):
        _write(folder, name, "CampaignID,Name\n" + "".join(f"{name}{i},name {i}\n" for i in range(2, rows + 2)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    try:
        assert read_raw_csv(spark, folder, CAMPAIGN_COLUMNS, multi_line=False).rdd.getNumPartitions() > 4
        stored = load_raw(spark, folder, CAMPAIGN_COLUMNS, os.path.join(tempfile.mkdtemp(prefix="bronze-"), "campaign_rows"), multi_line=False)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert stored.count() == 5003 and stored.filter("CampaignID != concat(substring_index(src_file, '/', -1), src_line)").isEmpty()


def test_audits_on_empty_and_describe(spark):
    empty = spark.createDataFrame([], "a string, b long")
    full = spark.createDataFrame([("x", 1), ("x", 1)], "a string, b long")
    got = {r.table_name: r.row_count for r in row_count_audit({"e": empty, "f": full}).collect()}
    assert got == {"e": 0, "f": 2}
    d = [tuple(r) for r in describe_columns({"f": full}).collect()]
    assert d == [("f", "a", 1, "string"), ("f", "b", 2, "bigint")]
