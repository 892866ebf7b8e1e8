"""Bronze sources: the landed raw tables, delivered CSV files and their listing.

The bronze layer keeps every delivered field as text, by position, with three
landing columns (``src_file``, ``src_line``, ``loaded_at``).
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.session import materialize
from lodestar.versions import committed_versions, write_version

HOLDING_COLUMNS = (
    "ProductID", "ProductType", "ProductName", "AcquisitionDate", "CustomerID", "CustomerName",
    "TotalAccountBalance", "TotalLiabilities", "PreferredChannel", "dob", "city", "gender",
    "income", "joinDate", "maritalStatus",
)
CAMPAIGN_COLUMNS = ("CampaignID", "Name", "LaunchDate", "Budget", "Channel", "Status")
LANDING = ("src_file", "src_line", "loaded_at")
INTERACTION_COLUMNS = ("Customer_ID", "Campaign_ID", "Promotion_Type", "Sent_Date", "Click_Status", "Click_Date")

HOLDINGS, CAMPAIGNS, INTERACTIONS, FEED = "holding_rows", "campaign_rows", "interaction_rows", "feed_lines"
RAW_TABLES = (HOLDINGS, CAMPAIGNS, INTERACTIONS)

FILE_COLUMNS = {HOLDINGS: HOLDING_COLUMNS, CAMPAIGNS: CAMPAIGN_COLUMNS, INTERACTIONS: INTERACTION_COLUMNS}


def text_schema(columns: Sequence[str]) -> T.StructType:
    """All-text schema for a delivered file, fields in file order."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A stored table ``<base>/<name>.parquet`` (or a folder of that name)."""
    path = os.path.join(base, f"{name}.parquet")
    return spark.read.parquet(path)


def read_raw_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The three bronze tables by name."""
    return {n: read_table(spark, base, n) for n in RAW_TABLES}


def read_raw_csv(
    spark: SparkSession, path: str | list[str], columns: Sequence[str], null_tokens: Sequence[str] = ("", "NULL"), landed: bool = False, multi_line: bool = True
) -> DataFrame:
    """Delivered CSV files as text by position: one header line skipped,
    optional double quotes honoured (doubled quotes and line breaks inside),
    short rows padded with NULL and long rows cut.  Both ``null_tokens`` become
    NULL, quoted or not (the reader's own ``nullValue`` takes a single token).
    Adds ``src_file`` and ``loaded_at``; files that were exported from a bronze
    table (``landed``) bring their own landing columns.  No schema inference.

    With ``multi_line``, a quoted field may hold line breaks, so one task reads
    a whole file.  Without it, a large file is split between tasks.
    """
    df = (
        spark.read.schema(text_schema([*columns, *LANDING] if landed else columns))
        .option("header", True)
        .option("multiLine", multi_line)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    fields = [F.when(~F.col(c).isin(list(null_tokens)), F.col(c)).alias(c) for c in columns]
    if landed:
        return df.select(*fields, "src_file", F.col("src_line").cast("bigint"), F.col("loaded_at").cast("timestamp_ntz"))
    return df.select(*fields, F.input_file_name().alias("src_file"), F.localtimestamp().alias("loaded_at"))


def load_raw(spark: SparkSession, path: str, columns: Sequence[str], target: str, landed: bool = False, multi_line: bool = True) -> DataFrame:
    """Load delivered CSV files into a stored bronze table (as a new version
    of it) and return the stored table.  Bad records never stop the load: short rows
    are padded, long rows cut, every field kept as text.  ``src_line`` numbers a
    file's records from 2, after its header; ``landed`` files bring theirs."""
    rows = read_raw_csv(spark, path, columns, landed=landed, multi_line=multi_line)
    if not landed:
        # A task reads a part of a file in order, so the part's rows have consecutive ids.
        rows = materialize(rows.select("*", F.col("_metadata.file_block_start").alias("_part"), F.monotonically_increasing_id().alias("_id")), "landed")
        parts = rows.groupBy("src_file", "_part").agg(F.min("_id").alias("_first"), F.count("*").alias("_rows"))
        before = Window.partitionBy("src_file").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        parts = parts.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        rows = rows.join(parts, ["src_file", "_part"]).withColumn("src_line", F.col("_id") - F.col("_first") + F.col("_before") + 2)
    return spark.read.parquet(write_version(rows.select(*columns, *LANDING), target))


def list_landing_files(spark: SparkSession, path: str) -> DataFrame:
    """Files waiting in a landing folder: path, size and modification time.
    The file contents are never read (the content column is pruned)."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path", "length", "modificationTime")
    )


def describe_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Column names, positions (from 1) and Spark simple type names of each
    table, read from the schemas alone: no data rows are scanned."""
    spark = next(iter(tables.values())).sparkSession
    rows = [
        (name, f.name, i + 1, f.dataType.simpleString())
        for name, df in tables.items()
        for i, f in enumerate(df.schema.fields)
    ]
    schema = "table_name string, column_name string, position int, data_type string"
    return spark.createDataFrame(rows, schema)


def row_count_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """``UNION ALL`` of one (table_name, row_count) row per table; an empty
    table gives 0 (a global count always yields one row)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows, unchanged."""
    return df.limit(n)


def create_table(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Create an empty table with a declared schema at ``path``, or replace the
    one there (its earlier versions stay on disk)."""
    return spark.read.parquet(write_version(spark.createDataFrame([], schema), path))


def append_conformed(df: DataFrame, path: str, schema: T.StructType) -> None:
    """Append ``df`` to the current version of the table at ``path`` after
    casting each column, by name, to the target type; a value that does not fit
    fails the write."""
    current = os.path.join(path, committed_versions(df.sparkSession, path)[-1])
    df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]).write.mode("append").parquet(current)


def inline_lookup(spark: SparkSession, values: Sequence[str], name: str = "value") -> DataFrame:
    """A small literal table of values (for semi-joins against long lists)."""
    return spark.createDataFrame([(v,) for v in values], f"{name} string")
