"""Loading the delivered files that aren't loaded yet into typed tables."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.config import CORRECTED, JUNK_TOKENS
from lodestar.functions.dates import parse_date_text
from lodestar.functions.numbers import parse_amount
from lodestar.sources.raw import CAMPAIGNS, FILE_COLUMNS, HOLDINGS, INTERACTIONS, append_conformed, create_table, inline_lookup, list_landing_files, read_raw_csv
from lodestar.versions import committed_versions, new_stamp, path_exists, read_latest

DATES = {HOLDINGS: ("AcquisitionDate", "dob", "joinDate"), CAMPAIGNS: ("LaunchDate",), INTERACTIONS: ("Sent_Date", "Click_Date")}
AMOUNTS = {HOLDINGS: ("TotalAccountBalance", "TotalLiabilities", "income"), CAMPAIGNS: ("Budget",), INTERACTIONS: ()}


def typed_schema(name: str) -> str:
    """Columns of a source's typed table: the delivered ones, the file, the
    run that loaded it, and how many of the row's values could not be read."""
    kind = lambda c: "date" if c in DATES[name] else "decimal(12,2)" if c in AMOUNTS[name] else "string"
    return ", ".join([*(f"{c} {kind(c)}" for c in FILE_COLUMNS[name]), "src_file string", "run string", "unread_values int"])


def _typed(rows: DataFrame, name: str, junk: Column) -> DataFrame:
    """Dates and amounts read; one that can't be read becomes NULL and is counted, unless it is junk."""
    read = {c: parse_date_text(c, CORRECTED.date_layouts) for c in DATES[name]} | {c: parse_amount(c) for c in AMOUNTS[name]}
    meant = lambda c: F.col(c).isNotNull() & ~F.array_contains("_junk", F.lower(F.trim(c)))
    unread = sum(F.when(meant(c) & value.isNull(), 1).otherwise(0) for c, value in read.items())
    return rows.withColumn("_junk", junk).withColumn("unread_values", unread).withColumns(read)


def load_waiting_files(spark: SparkSession, landing: str, out: str) -> DataFrame:
    """Append the CSV files below ``landing/<bronze table>`` that aren't loaded
    yet to the typed tables ``out/<bronze table>``, which are created if missing.

    Returns a row per file in the folder: ``table_name``, ``src_file`` (its path
    below the table's folder), ``waiting`` (this run loaded it), ``rows_loaded``
    and ``unread_values`` (dates and amounts that are neither missing nor junk,
    but not readable).

    The tables themselves say which files are loaded, so a run that is
    stopped is made up for by the next, and a run without new files writes
    nothing.  Files are expected complete: one that grows later isn't read again.
    """
    run = new_stamp()
    junk = inline_lookup(spark, JUNK_TOKENS).agg(F.collect_set("value")).scalar()
    return reduce(DataFrame.unionByName, [_load(spark, name, os.path.join(landing, name), os.path.join(out, name), run, junk) for name in FILE_COLUMNS])


def _load(spark: SparkSession, name: str, folder: str, table: str, run: str, junk: Column) -> DataFrame:
    if not committed_versions(spark, table):
        create_table(spark, table, typed_schema(name))
    stored = read_latest(spark, table)
    root = spark._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath() + "/"
    below = lambda path: F.substring_index(path, root, -1).alias("src_file")
    files = list_landing_files(spark, folder).select("path", below(F.col("path"))) if path_exists(spark, folder) else spark.createDataFrame([], "path string, src_file string")
    waiting = [row.path for row in files.join(stored, "src_file", "left_anti").collect()]
    if waiting:
        rows = read_raw_csv(spark, waiting, FILE_COLUMNS[name])
        named = rows.withColumn("src_file", below(F.url_decode(F.replace("src_file", F.lit("+"), F.lit("%2B"))))).withColumn("run", F.lit(run))
        append_conformed(_typed(named, name, junk), table, stored.schema)
    loaded = read_latest(spark, table).groupBy("src_file").agg(F.max("run").alias("run"), F.count("*").alias("rows"), F.sum("unread_values").alias("unread"))
    return files.join(loaded, "src_file", "left").select(
        F.lit(name).alias("table_name"),
        "src_file",
        F.coalesce(F.col("run") == run, F.lit(True)).alias("waiting"),
        F.coalesce("rows", F.lit(0)).alias("rows_loaded"),
        F.coalesce("unread", F.lit(0)).alias("unread_values"),
    )
