"""The legacy warehouse rules' literal behaviour, for side-by-side checks.

The corrected builders in :mod:`lodestar.plans.silver` follow the intent of
each cleaning step.  These reproduce what those rules literally do:
deduplication on raw, untrimmed keys ordered by the raw date text (NULL
first), month-first timed dates, amounts read without cents, 'other' nulled
for every label including gender, format-less date parsing for campaigns and
contacts, and a customer dimension made unique only by ``DISTINCT``.  Customer
IDs must have three digits, so no row of deliveries with nine-digit IDs is kept.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.config import AS_WRITTEN, PRODUCT_CATALOGUE
from lodestar.functions.dates import date_key, parse_date_text
from lodestar.functions.numbers import parse_amount
from lodestar.functions.text import matches_fully, title_case, upper_text
from lodestar.operators.cleanse import Order, delete_where, drop_invalid_keys, keep_first, map_codes, patch_by_key
from lodestar.operators.impute import fill_from_group, fill_global_mode, fill_group_mode, recover_key
from lodestar.plans import gold as G
from lodestar.plans.silver import CAMPAIGN_SILVER_COLUMNS, HOLDING_SILVER_COLUMNS, INTERACTION_SILVER_COLUMNS, sentinel_amount
from lodestar.plans.warehouse import DIMENSIONS, FACTS, SILVER_TABLES, full_refresh
from lodestar.sources.raw import CAMPAIGNS, HOLDINGS, INTERACTIONS

# Layouts a format-less date parse accepts.
FORMATLESS_LAYOUTS = ("yyyy-M-d", "M/d/yyyy")
RULES = AS_WRITTEN


def _latest_by_text(raw: DataFrame, keys: list[str], date_col: str) -> DataFrame:
    """ROW_NUMBER() = 1 per raw key, ordered by the date text descending with
    NULL first; remaining ties go to the smallest other raw values."""
    rest = [c for c in raw.columns if c not in keys and c != date_col]
    order = [Order(date_col, descending=True, nulls_last=False)] + [Order(c) for c in rest]
    return keep_first(raw, keys, order)


def _junk_null(c: str, tokens=RULES.junk_tokens) -> Column:
    return F.when(~F.coalesce(F.lower(F.col(c)).isin(list(tokens)), F.lit(False)), F.col(c))


def holdings_as_written(raw: DataFrame, customer_id_pattern: str = RULES.customer_id_pattern) -> DataFrame:
    """Literal silver holdings.  The legacy pattern accepts 'C' and three digits
    only; pass :data:`~lodestar.config.CUSTOMER_ID_PATTERN` to keep today's IDs."""
    lay = RULES.date_layouts
    d = _latest_by_text(raw, ["CustomerID", "ProductID"], "AcquisitionDate")
    t = d.select(
        F.trim("ProductID").alias("product_id"),
        parse_date_text("AcquisitionDate", lay).alias("acquisition_date"),
        F.col("CustomerID").alias("customer_id"),
        F.trim("CustomerName").alias("customer_name"),
        parse_amount("TotalAccountBalance", RULES.amount_scale).alias("total_account_balance"),
        parse_amount("TotalLiabilities", RULES.amount_scale).alias("total_liabilities"),
        F.lower(F.trim("PreferredChannel")).alias("preferred_channel"),
        parse_date_text("dob", lay).alias("date_of_birth"),
        F.lower(F.trim("city")).alias("city"),
        F.lower(F.trim("gender")).alias("gender"),
        parse_amount("income", RULES.amount_scale).alias("income"),
        parse_date_text("joinDate", lay).alias("join_date"),
        F.lower(F.trim("maritalStatus")).alias("marital_status"),
    )
    t = drop_invalid_keys(t, "product_id")
    pid = F.col("product_id")
    t = t.withColumns({"product_type": map_codes(pid, PRODUCT_CATALOGUE, 0), "product_name": map_codes(pid, PRODUCT_CATALOGUE, 1)})
    t = t.withColumn("customer_id", F.when(matches_fully("customer_id", customer_id_pattern), F.col("customer_id")))
    t = recover_key(t, "customer_id", [upper_text("customer_name"), F.col("date_of_birth")])
    t = t.filter(F.col("customer_id").isNotNull())
    t = t.withColumns({c: _junk_null(c) for c in ("customer_name", "preferred_channel", "city", "gender", "marital_status")})
    t = fill_from_group(t, "customer_id", ["customer_name", "preferred_channel"])
    t = fill_global_mode(t, "preferred_channel")
    t = fill_from_group(t, "customer_id", ["city", "gender", "marital_status"])
    t = delete_where(t, sentinel_amount())
    return t.select(*HOLDING_SILVER_COLUMNS)


def campaigns_as_written(raw: DataFrame) -> DataFrame:
    d = _latest_by_text(raw.drop("src_file", "src_line", "loaded_at"), ["CampaignID"], "LaunchDate")
    t = d.select(
        F.col("CampaignID").alias("campaign_id"),
        F.trim("Name").alias("name"),
        parse_date_text("LaunchDate", FORMATLESS_LAYOUTS).alias("launch_date"),
        parse_amount("Budget", RULES.amount_scale).alias("budget"),
        F.lower(F.trim("Channel")).alias("channel"),
        F.lower(F.trim("Status")).alias("status"),
    )
    types = {"launch_date": "date", "budget": "decimal(12,2)", "channel": "string"}
    return patch_by_key(t, "campaign_id", RULES.campaign_patches, types).select(*CAMPAIGN_SILVER_COLUMNS)


def interactions_as_written(raw: DataFrame) -> DataFrame:
    d = _latest_by_text(raw.drop("src_file", "src_line", "loaded_at"), ["Customer_ID", "Campaign_ID"], "Sent_Date")
    t = d.select(
        F.trim("Customer_ID").alias("customer_id"),
        F.upper(F.trim("Campaign_ID")).alias("campaign_id"),
        F.lower(F.trim("Promotion_Type")).alias("promotion_type"),
        parse_date_text("Sent_Date", FORMATLESS_LAYOUTS).alias("sent_date"),
        F.lower(F.trim("Click_Status")).alias("click_status"),
        parse_date_text("Click_Date", FORMATLESS_LAYOUTS).alias("click_date"),
    )
    t = t.withColumns({c: _junk_null(c) for c in ("customer_id", "campaign_id", "promotion_type", "click_status")})
    t = t.filter(F.col("customer_id").isNotNull() & F.col("campaign_id").isNotNull())
    return fill_group_mode(t, "campaign_id", "promotion_type").select(*INTERACTION_SILVER_COLUMNS)


def silver_as_written(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "silver_holdings": holdings_as_written(raw[HOLDINGS]),
        "silver_campaigns": campaigns_as_written(raw[CAMPAIGNS]),
        "silver_interactions": interactions_as_written(raw[INTERACTIONS]),
    }


def silver_as_written_union(raw: dict[str, DataFrame]) -> DataFrame:
    """All three literal silver tables in one frame: table name and the row
    as JSON text (dates ISO, decimals exact)."""
    parts = [df.select(F.lit(n).alias("table_name"), F.to_json(F.struct(*df.columns)).alias("row")) for n, df in silver_as_written(raw).items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def dim_customer_as_written(holdings: DataFrame) -> DataFrame:
    """``SELECT DISTINCT`` over per-row labels with window totals: customers
    whose rows disagree get several rows."""
    w = Window.partitionBy(F.trim("customer_id"))
    return holdings.select(
        title_case(F.trim("customer_id")).alias("customer_id"),
        title_case(F.trim("customer_name")).alias("customer_name"),
        F.round(F.sum("total_account_balance").over(w), 2).cast("decimal(12,2)").alias("total_assets"),
        F.round(F.sum("total_liabilities").over(w), 2).cast("decimal(12,2)").alias("total_liabilities"),
        title_case(F.trim("preferred_channel")).alias("preferred_channel"),
        date_key("date_of_birth").alias("date_of_birth_key"),
        title_case(F.trim("city")).alias("city"),
        title_case(F.trim("gender")).alias("gender"),
        F.round(F.avg("income").over(w), 2).cast("decimal(12,2)").alias("income"),
        date_key("join_date").alias("join_date_key"),
        title_case(F.trim("marital_status")).alias("marital_status"),
    ).distinct()


def build_warehouse_as_written(raw: dict[str, DataFrame], out: str, as_of: _dt.date) -> DataFrame:
    """Literal silver and gold, stored under ``out``; returns row counts."""
    silver = {n: full_refresh(df, os.path.join(out, n)) for n, df in silver_as_written(raw).items()}
    h, c, i = silver["silver_holdings"], silver["silver_campaigns"], silver["silver_interactions"]
    stored = {
        "dim_calendar": full_refresh(G.dim_calendar(h, as_of, literal=True), os.path.join(out, "dim_calendar")),
        "dim_campaign": full_refresh(G.dim_campaign(c), os.path.join(out, "dim_campaign")),
        "dim_product": full_refresh(G.dim_product(h), os.path.join(out, "dim_product")),
        "dim_customer": full_refresh(dim_customer_as_written(h), os.path.join(out, "dim_customer")),
    }
    cal = stored["dim_calendar"]
    stored["fact_campaign_interaction"] = full_refresh(G.fact_campaign_interaction(i, cal), os.path.join(out, "fact_campaign_interaction"))
    stored["fact_product_acquisition"] = full_refresh(G.fact_product_acquisition(h, cal), os.path.join(out, "fact_product_acquisition"))
    tables = {**silver, **stored}
    parts = [tables[n].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n in SILVER_TABLES + DIMENSIONS + FACTS]
    res = parts[0]
    for p in parts[1:]:
        res = res.unionByName(p)
    return res
