"""Data-quality profiles of the bronze tables and audits of the silver build.

Profiles read every raw row once per table in a single aggregate where
possible; column-wise statistics are computed over an unpivoted
(column, value) view so the plan does not grow a branch per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.config import JUNK_TOKENS, PRODUCT_CATALOGUE
from lodestar.functions.dates import layout_matches, parse_date_text, parse_layout
from lodestar.functions.text import is_junk, upper_text
from lodestar.plans.silver import DEMOGRAPHICS, HoldingStages, sentinel_amount

DATE_LAYOUTS = ("d/M/yyyy H:mm", "d/M/yyyy", "yyyy-M-d", "yyyy/M/d", "d-M-yyyy")
DATE_COLUMNS = {
    "holding_rows": ("AcquisitionDate", "dob", "joinDate"),
    "campaign_rows": ("LaunchDate",),
    "interaction_rows": ("Sent_Date", "Click_Date"),
}
BUSINESS_KEYS = {
    "holding_rows": ("CustomerID", "ProductID"),
    "campaign_rows": ("CampaignID",),
    "interaction_rows": ("Customer_ID", "Campaign_ID"),
}


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _melt(df: DataFrame, cols) -> DataFrame:
    """(column_name, value) rows for the listed text columns."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
    return df.select(F.inline(pairs))


def raw_column_quality(tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw text column (landing file name excluded): rows, NULLs, junk
    values, padded values and exact distinct values."""
    parts = []
    for name, df in tables.items():
        cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string" and f.name != "src_file"]
        long = _melt(df, cols)
        v = F.col("value")
        stats = long.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(v.isNull()).alias("nulls"),
            F.count_if(v.isNotNull() & is_junk(v, JUNK_TOKENS)).alias("junk"),
            F.count_if(v.isNotNull() & (v != F.trim(v))).alias("padded"),
            F.count_distinct(v).alias("distinct_values"),
        )
        # An empty table still has its columns.
        listed = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string").join(stats, "column_name", "left")
        parts.append(listed.fillna(0).select(F.lit(name).alias("table_name"), "*"))
    return _union_all(parts)


def date_format_profile(tables: dict[str, DataFrame], columns=DATE_COLUMNS) -> DataFrame:
    """Layouts found in each raw date column and how many of each are not
    real dates ('other' values are all invalid)."""
    parts = []
    for name, cols in columns.items():
        long = _melt(tables[name], cols).filter(F.col("value").isNotNull())
        v = F.col("value")
        layout = None
        parsed = None
        for lay in DATE_LAYOUTS:
            m = layout_matches(v, lay)
            layout = F.when(m, F.lit(lay)) if layout is None else layout.when(m, F.lit(lay))
            parsed = F.when(m, parse_layout(v, lay)) if parsed is None else parsed.when(m, parse_layout(v, lay))
        tagged = long.select("column_name", layout.otherwise(F.lit("other")).alias("layout"), parsed.alias("_d"))
        stats = tagged.groupBy("column_name", "layout").agg(
            F.count(F.lit(1)).alias("values"), F.count_if(F.col("_d").isNull()).alias("invalid")
        )
        parts.append(stats.select(F.lit(name).alias("table_name"), "column_name", "layout", "values", "invalid"))
    return _union_all(parts)


def duplicate_profile(tables: dict[str, DataFrame], keys=BUSINESS_KEYS) -> DataFrame:
    """Exact repeats, redelivered lines and repeated business keys per table.

    Rows equal in file, line and load time are identical, so distinct whole
    rows are distinct (file, line, load time) triples: one aggregate per
    line gives every row-level figure, a second per business key the rest.
    """
    parts = []
    for name, df in tables.items():
        knames = [f"_k{i}" for i in range(len(keys[name]))]
        lines = df.groupBy("src_file", "src_line").agg(
            F.count(F.lit(1)).alias("_copies"),
            F.count_distinct("loaded_at").alias("_loads"),
            *[F.min(F.upper(F.trim(F.col(k)))).alias(n) for k, n in zip(keys[name], knames)],
        )
        per_key = lines.groupBy(*knames).agg(F.count(F.lit(1)).alias("_lines"))
        key_groups = per_key.agg(F.count(F.lit(1))).scalar()
        repeated = per_key.agg(F.count_if(F.col("_lines") >= 2)).scalar()
        stats = lines.agg(
            F.sum("_copies").alias("rows"),
            F.sum("_loads").alias("_distinct"),
            F.count_if(F.col("_loads") > 1).alias("redelivered"),
            F.count(F.lit(1)).alias("distinct_lines"),
        )
        parts.append(
            stats.select(
                F.lit(name).alias("table_name"),
                F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
                F.coalesce(F.col("rows") - F.col("_distinct"), F.lit(0)).cast("long").alias("exact_repeats"),
                F.col("redelivered").cast("long"),
                F.col("distinct_lines").cast("long"),
                key_groups.cast("long").alias("key_groups"),
                repeated.cast("long").alias("repeated_keys"),
            )
        )
    return _union_all(parts)


def landing_file_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, delivered file): rows, distinct lines, first and last load
    time, and whether any line was loaded more than once.  Lines are
    aggregated first, then files, so a huge file is combined map-side."""
    parts = []
    for name, df in tables.items():
        per_line = df.groupBy("src_file", "src_line").agg(
            F.count(F.lit(1)).alias("_rows"),
            F.min("loaded_at").alias("_first"),
            F.max("loaded_at").alias("_last"),
            F.count_distinct("loaded_at").alias("_loads"),
        )
        per_file = per_line.groupBy("src_file").agg(
            F.sum("_rows").alias("rows"),
            F.count(F.lit(1)).alias("lines"),
            F.min("_first").alias("first_loaded_at"),
            F.max("_last").alias("last_loaded_at"),
            F.max(F.col("_loads") > 1).alias("redelivered"),
        )
        parts.append(per_file.select(F.lit(name).alias("table_name"), "src_file", F.col("rows").cast("long"), "lines", "first_loaded_at", "last_loaded_at", "redelivered"))
    return _union_all(parts)


def late_arrival_report(holdings: DataFrame, interactions: DataFrame, layouts=DATE_LAYOUTS) -> DataFrame:
    """Rows by lateness bucket: load date minus the business date the row
    carries (acquisition date; the later of send and click date)."""
    h = holdings.select(F.lit("holding_rows").alias("table_name"), parse_date_text("AcquisitionDate", layouts).alias("_d"), "loaded_at")
    sent = parse_date_text("Sent_Date", layouts)
    click = parse_date_text("Click_Date", layouts)
    i = interactions.select(F.lit("interaction_rows").alias("table_name"), F.greatest(sent, click).alias("_d"), "loaded_at")
    lag = F.datediff(F.to_date("loaded_at"), F.col("_d"))
    bucket = (
        F.when(F.col("_d").isNull(), "no_date")
        .when(lag <= 0, "same_day")
        .when(lag <= 6, "1-6")
        .when(lag <= 29, "7-29")
        .otherwise("30+")
    )
    return h.unionByName(i).groupBy("table_name", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))


# --------------------------------------------------------------------------- silver audits


def holdings_rejects(stages: HoldingStages) -> DataFrame:
    """Every delivered holdings line that does not reach silver, with the
    first reason: unknown product, no customer after recovery, superseded by
    another row of its customer and product, or a sentinel amount."""
    line = ["src_file", "src_line"]
    typed = stages.typed
    bad = typed.filter(~F.coalesce(F.col("product_id").isin(list(PRODUCT_CATALOGUE)), F.lit(False))).select(*line, F.lit("bad_product").alias("reason"))
    lost = stages.recovered.filter(F.col("customer_id").isNull()).select(*line, F.lit("no_customer").alias("reason"))
    keyed = stages.recovered.filter(F.col("customer_id").isNotNull()).select(*line)
    superseded = keyed.join(stages.kept.select(*line), line, "left_anti").select(*line, F.lit("superseded").alias("reason"))
    sentinel = stages.imputed.filter(F.coalesce(sentinel_amount(), F.lit(False))).select(*line, F.lit("sentinel_amount").alias("reason"))
    rejects = bad.unionByName(lost).unionByName(superseded).unionByName(sentinel)
    raw = stages.lines.select(*line, "ProductID", "CustomerID")
    return rejects.join(raw, line, "left").select(*line, "reason", "ProductID", "CustomerID")


def interaction_rejects(stages: dict[str, DataFrame]) -> DataFrame:
    """Every delivered contact line that does not become a silver row: a
    missing key after cleaning, or superseded by a later send."""
    line = ["src_file", "src_line"]
    typed = stages["typed"]
    missing = typed.filter(F.col("customer_id").isNull() | F.col("campaign_id").isNull()).select(*line, F.lit("missing_key").alias("reason"))
    superseded = stages["keyed"].select(*line).join(stages["kept"].select(*line), line, "left_anti").select(*line, F.lit("superseded").alias("reason"))
    raw = stages["lines"].select(*line, "Customer_ID", "Campaign_ID")
    return missing.unionByName(superseded).join(raw, line, "left").select(*line, "reason", "Customer_ID", "Campaign_ID")


def key_recovery_audit(stages: HoldingStages) -> DataFrame:
    """How customer IDs of valid-product lines fared: valid, recovered from
    name and birth date, or lost.  One aggregate, then unpivoted, so every
    outcome is listed even with no rows."""
    r = stages.recovered
    counts = r.agg(
        F.count_if(F.col("customer_id").isNotNull() & ~F.col("_recovered")).alias("valid"),
        F.count_if(F.col("_recovered")).alias("recovered"),
        F.count_if(F.col("customer_id").isNull()).alias("lost"),
    )
    return counts.select(F.expr("stack(3, 'valid', valid, 'recovered', recovered, 'lost', lost) AS (outcome, rows)"))


def imputation_audit(stages: HoldingStages) -> DataFrame:
    """For each demographic attribute of the deduplicated holdings (before the
    sentinel drop): values present, filled from the customer's rows, filled
    from the global channel mode, and still missing."""
    kept, imp = stages.kept, stages.imputed
    aggs = []
    for c in DEMOGRAPHICS:
        filled = F.col(f"_filled_{c}")
        mode = F.col("_mode_preferred_channel") if c == "preferred_channel" else F.lit(False)
        aggs += [
            F.count_if(F.col(c).isNotNull() & ~filled & ~mode).alias(f"{c}__present"),
            F.count_if(filled).alias(f"{c}__from_customer"),
            F.count_if(mode).alias(f"{c}__from_mode"),
            F.count_if(F.col(c).isNull()).alias(f"{c}__still_null"),
        ]
    row = imp.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("attribute"),
            F.col(f"{c}__present").alias("present"),
            F.col(f"{c}__from_customer").alias("from_customer"),
            F.col(f"{c}__from_mode").alias("from_mode"),
            F.col(f"{c}__still_null").alias("still_null"),
        )
        for c in DEMOGRAPHICS
    ]
    return row.select(F.inline(F.array(*structs)))


def customer_attribute_conflicts(typed: DataFrame, max_samples: int = 5) -> DataFrame:
    """Customers whose demographic attributes disagree across their rows:
    number of distinct values and the first few, sorted (names compared
    upper-cased, dates as ISO text).

    Distinct (customer, attribute, value) triples are aggregated first; the
    sample list then keeps the smallest few per group with a group-limited
    window, which trims each group map-side before its shuffle."""
    attrs = {
        "customer_name": upper_text("customer_name"),
        "preferred_channel": F.col("preferred_channel"),
        "city": F.col("city"),
        "gender": F.col("gender"),
        "marital_status": F.col("marital_status"),
        "date_of_birth": F.date_format("date_of_birth", "yyyy-MM-dd"),
        "join_date": F.date_format("join_date", "yyyy-MM-dd"),
    }
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), e.alias("value")) for a, e in attrs.items()])
    long = typed.filter(F.col("customer_id").isNotNull()).select("customer_id", F.inline(pairs)).filter(F.col("value").isNotNull())
    distinct = long.distinct()
    counts = distinct.groupBy("customer_id", "attribute").agg(F.count(F.lit(1)).cast("int").alias("distinct_values")).filter(
        F.col("distinct_values") >= 2
    )
    w = Window.partitionBy("customer_id", "attribute").orderBy("value")
    firsts = distinct.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= max_samples)
    samples = firsts.groupBy("customer_id", "attribute").agg(F.array_sort(F.collect_list("value")).alias("sample_values"))
    return counts.join(samples, ["customer_id", "attribute"], "left").select("customer_id", "attribute", "distinct_values", "sample_values")
