"""Gold layer: the star schema (four dimensions, two facts) over silver.

Dimensions and facts are lazy DataFrames; :mod:`lodestar.plans.warehouse`
stores them.  Calendar keys are ``yyyymmdd`` integers everywhere.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.config import DEFAULT_AS_OF
from lodestar.functions.dates import date_key
from lodestar.functions.numbers import checked_decimal, divide_half_up
from lodestar.functions.text import title_case

CALENDAR_COLUMNS = (
    "date_key", "full_date", "day_of_week", "week_of_year", "date_month", "date_year",
    "is_weekend", "month_name", "day_name",
)


def _plus_one_year(as_of: _dt.date) -> _dt.date:
    try:
        return as_of.replace(year=as_of.year + 1)
    except ValueError:  # 29 February -> 28 February, like add_months
        return as_of.replace(year=as_of.year + 1, day=28)


def dim_calendar(holdings: DataFrame, as_of: _dt.date = DEFAULT_AS_OF, literal: bool = False) -> DataFrame:
    """One row per day from the earliest birth date in ``holdings`` to one
    year after ``as_of``, both included; empty when there is no birth date.

    The bounds are one global aggregate; the days come from exploding a
    ``sequence`` of that single row, guarded so a start after the end gives
    no rows.  The table is bounded by the date range, not by the data.

    ``literal`` reproduces the legacy rules: only Monday flagged as a
    weekend, and month and day names swapped by a positional insert.
    """
    end = _plus_one_year(as_of)
    bounds = holdings.agg(F.min("date_of_birth").alias("start")).withColumn("end", F.lit(end))
    days = bounds.filter(F.col("start").isNotNull() & (F.col("start") <= F.col("end"))).select(
        F.explode(F.sequence("start", "end")).alias("full_date")
    )
    d = F.col("full_date")
    dow = (F.dayofweek(d) - 1).cast("int")  # 0 Sunday .. 6 Saturday
    month_name = F.date_format(d, "MMMM")
    day_name = F.date_format(d, "EEEE")
    weekend = dow.isin(0, 6) if not literal else dow.isin(1, 7)
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        dow.alias("day_of_week"),
        F.weekofyear(d).cast("int").alias("week_of_year"),
        F.month(d).cast("int").alias("date_month"),
        F.year(d).cast("int").alias("date_year"),
        weekend.alias("is_weekend"),
        (day_name if literal else month_name).alias("month_name"),
        (month_name if literal else day_name).alias("day_name"),
    )


def dim_campaign(campaigns: DataFrame) -> DataFrame:
    """Campaign dimension: ``name`` renamed, launch date keyed (no calendar
    lookup), budget widened to decimal(18,2), channel and status title-cased."""
    return campaigns.select(
        "campaign_id",
        F.col("name").alias("campaign_name"),
        date_key("launch_date").alias("launch_date_key"),
        F.col("budget").cast("decimal(18,2)").alias("budget"),
        title_case("channel").alias("channel"),
        title_case("status").alias("status"),
    )


def dim_product(holdings: DataFrame) -> DataFrame:
    """Distinct title-cased (id, type, name) of the products customers hold."""
    return holdings.select(
        title_case(F.trim("product_id")).alias("product_id"),
        title_case(F.trim("product_type")).alias("product_type"),
        title_case(F.trim("product_name")).alias("product_name"),
    ).distinct()


def dim_customer(holdings: DataFrame) -> DataFrame:
    """One row per customer: summed balances and liabilities (an overflow of
    decimal(12,2) fails the job), mean income rounded half up to cents, the
    smallest title-cased value of each label and the smallest birth and join
    dates as keys.  A grouped aggregate, so conflicting attributes can never
    produce a second row and a large customer is combined map-side."""
    cid = title_case(F.trim("customer_id")).alias("customer_id")
    agg = (
        holdings.groupBy(cid)
        .agg(
            F.min(title_case(F.trim("customer_name"))).alias("customer_name"),
            F.sum("total_account_balance").alias("_assets"),
            F.sum("total_liabilities").alias("_liab"),
            F.min(title_case(F.trim("preferred_channel"))).alias("preferred_channel"),
            F.min("date_of_birth").alias("_dob"),
            F.min(title_case(F.trim("city"))).alias("city"),
            F.min(title_case(F.trim("gender"))).alias("gender"),
            F.sum("income").alias("_income_sum"),
            F.count("income").alias("_income_n"),
            F.min("join_date").alias("_join"),
            F.min(title_case(F.trim("marital_status"))).alias("marital_status"),
        )
    )
    return agg.select(
        "customer_id",
        "customer_name",
        checked_decimal("_assets", 12, 2, "total_assets").alias("total_assets"),
        checked_decimal("_liab", 12, 2, "total_liabilities").alias("total_liabilities"),
        "preferred_channel",
        date_key("_dob").alias("date_of_birth_key"),
        "city",
        "gender",
        divide_half_up("_income_sum", "_income_n", 2, 12).alias("income"),
        date_key("_join").alias("join_date_key"),
        "marital_status",
    )


def calendar_key(d: Column | str, calendar: DataFrame) -> Column:
    """The calendar's key for date ``d``: NULL when ``d`` is NULL or outside
    the calendar.  The calendar has no gaps, so the lookup is a range test
    against its two bounds (scalar subqueries over a bounded table) instead
    of a join: no shuffle and no broadcast of the fact side."""
    d = F.col(d) if isinstance(d, str) else d
    lo = calendar.agg(F.min("full_date")).scalar()
    hi = calendar.agg(F.max("full_date")).scalar()
    return F.when((d >= lo) & (d <= hi), date_key(d))


def fact_campaign_interaction(interactions: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per clean contact, with calendar keys for the send and click
    dates and title-cased promotion type and click status."""
    return interactions.select(
        "campaign_id",
        "customer_id",
        calendar_key("sent_date", calendar).alias("sent_date_key"),
        calendar_key("click_date", calendar).alias("click_date_key"),
        title_case(F.trim("promotion_type")).alias("promotion_type"),
        title_case(F.trim("click_status")).alias("click_status"),
    )


def fact_product_acquisition(holdings: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per clean holding with the calendar key of its acquisition."""
    return holdings.select(
        title_case(F.trim("product_id")).alias("product_id"),
        title_case(F.trim("customer_id")).alias("customer_id"),
        calendar_key("acquisition_date", calendar).alias("acquisition_date_key"),
    )


@dataclass
class Gold:
    """The six gold tables."""

    dim_calendar: DataFrame
    dim_campaign: DataFrame
    dim_product: DataFrame
    dim_customer: DataFrame
    fact_campaign_interaction: DataFrame
    fact_product_acquisition: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return dict(self.__dict__)


def build_gold(holdings: DataFrame, campaigns: DataFrame, interactions: DataFrame, as_of: _dt.date = DEFAULT_AS_OF, literal: bool = False) -> Gold:
    """All six gold tables from the three silver tables, lazily."""
    cal = dim_calendar(holdings, as_of, literal=literal)
    return Gold(
        dim_calendar=cal,
        dim_campaign=dim_campaign(campaigns),
        dim_product=dim_product(holdings),
        dim_customer=dim_customer(holdings),
        fact_campaign_interaction=fact_campaign_interaction(interactions, cal),
        fact_product_acquisition=fact_product_acquisition(holdings, cal),
    )
