"""Dashboard metrics over the gold star schema.

Each function takes the :class:`~lodestar.plans.gold.Gold` tables (stored or
lazily built) and returns the rows behind one dashboard tile.  The product
dimension is bounded by the catalogue (at most one row per product code), so
it is broadcast; the customer and campaign dimensions grow with the data and
are left to adaptive execution, which broadcasts them only when their
measured size is small and otherwise shuffles and splits skewed keys.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.config import AGE_BANDS, CARD_PRODUCT_TYPE, DEFAULT_AS_OF, UPGRADE_PRODUCTS
from lodestar.functions.dates import age_band, completed_years, key_to_date
from lodestar.functions.numbers import percent_1dp
from lodestar.operators.stats import exact_median, join_null_safe
from lodestar.plans.gold import Gold


def _acquisitions_with_type(gold: Gold) -> DataFrame:
    return gold.fact_product_acquisition.join(
        F.broadcast(gold.dim_product.select("product_id", "product_type")), "product_id", "left"
    )


def _city(gold: Gold) -> DataFrame:
    return gold.dim_customer.select("customer_id", "city")


def card_acquisitions(gold: Gold, product_type: str = CARD_PRODUCT_TYPE) -> DataFrame:
    """(full_date, city) of every acquisition of the card product; repeats kept."""
    acq = _acquisitions_with_type(gold).filter(F.col("product_type") == product_type)
    return acq.join(_city(gold), "customer_id", "left").select(
        key_to_date("acquisition_date_key").alias("full_date"), "city"
    )


def acquisitions_by_date_city(gold: Gold) -> DataFrame:
    """(full_date, city) of every acquisition of any product; repeats kept."""
    return gold.fact_product_acquisition.join(_city(gold), "customer_id", "left").select(
        key_to_date("acquisition_date_key").alias("full_date"), "city"
    )


def card_acquisitions_ytd(
    gold: Gold, as_of: _dt.date = DEFAULT_AS_OF, product_type: str = CARD_PRODUCT_TYPE, literal: bool = False
) -> DataFrame:
    """Number of card acquisitions from 1 January of ``as_of``'s year through
    ``as_of``.  ``literal`` applies no date filter, as the legacy tile did."""
    acq = _acquisitions_with_type(gold).filter(F.col("product_type") == product_type)
    if not literal:
        # Keys order like their dates, so the window is an integer range the
        # Parquet scan of a stored fact can use to skip row groups.
        first = as_of.year * 10000 + 101
        last = as_of.year * 10000 + as_of.month * 100 + as_of.day
        acq = acq.filter(F.col("acquisition_date_key").between(first, last))
    return acq.agg(F.count(F.lit(1)).alias("acquisitions"))


def product_type_count(gold: Gold, product_type: str = "Credit Card") -> DataFrame:
    """Number of acquisitions whose product type equals ``product_type``
    exactly (case-sensitive), whatever their date."""
    acq = _acquisitions_with_type(gold).filter(F.col("product_type") == product_type)
    return acq.agg(F.count(F.lit(1)).alias("acquisitions"))


def profile(cohort: DataFrame, gold: Gold, as_of: _dt.date = DEFAULT_AS_OF, with_city: bool = False, literal: bool = False) -> DataFrame:
    """Demographic profile of a cohort of customer IDs: age and tenure in
    completed years at ``as_of``, gender, income, marital status (and city).
    Customers missing from the customer dimension get NULLs.  ``literal``
    computes tenure from the birth date, as the legacy tiles did."""
    cols = ["customer_id", "date_of_birth_key", "gender", "income", "join_date_key", "marital_status"]
    if with_city:
        cols.append("city")
    joined = cohort.join(gold.dim_customer.select(*cols), "customer_id", "left")
    age = completed_years(key_to_date("date_of_birth_key"), as_of)
    tenure = age if literal else completed_years(key_to_date("join_date_key"), as_of)
    out = [F.col(c) for c in cohort.columns if c != "customer_id"]
    out += [F.col("customer_id"), age.alias("age"), F.col("gender"), F.col("income")]
    if with_city:
        out.append(F.col("city"))
    out += [tenure.alias("customer_duration"), F.col("marital_status")]
    return joined.select(*out)


def card_holders(gold: Gold, product_type: str = CARD_PRODUCT_TYPE) -> DataFrame:
    return _acquisitions_with_type(gold).filter(F.col("product_type") == product_type).select("customer_id").distinct()


def card_holder_profile(gold: Gold, as_of: _dt.date = DEFAULT_AS_OF, literal: bool = False) -> DataFrame:
    """Profile of every distinct customer holding the card product."""
    return profile(card_holders(gold), gold, as_of, literal=literal)


def upgraded_customers(gold: Gold, products=UPGRADE_PRODUCTS) -> DataFrame:
    """Customers holding every product in ``products`` (in any order).

    A grouped count of the wanted products per customer instead of a self
    join: each customer has at most one row per product, so nothing is
    multiplied, and the aggregate is combined map-side."""
    facts = gold.fact_product_acquisition.filter(
        F.col("customer_id").isNotNull() & F.col("product_id").isin(list(products))
    )
    return (
        facts.groupBy("customer_id")
        .agg(*[F.max(F.col("product_id") == p).alias(f"_has{i}") for i, p in enumerate(products)])
        .filter(" AND ".join(f"_has{i}" for i in range(len(products))))
        .select("customer_id")
    )


def upgrader_profile(gold: Gold, as_of: _dt.date = DEFAULT_AS_OF, with_city: bool = False) -> DataFrame:
    """Profile of the upgraded customers (optionally with city after income)."""
    return profile(upgraded_customers(gold), gold, as_of, with_city=with_city)


def click_status_by_customer(gold: Gold) -> DataFrame:
    """(customer_id, click_status) of every contact fact row."""
    return gold.fact_campaign_interaction.select("customer_id", "click_status")


def _campaign_clicks(gold: Gold) -> DataFrame:
    f = gold.fact_campaign_interaction
    return f.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count_if(F.col("click_status") == "Yes").alias("clicks"),
    )


def click_through_by_campaign(gold: Gold, literal: bool = False) -> DataFrame:
    """Clicked contacts as a percentage of all contacts per campaign, rounded
    half up to one decimal; unknown campaigns keep a NULL name.  ``literal``
    returns only name and ratio, NULL when a campaign has no click."""
    agg = _campaign_clicks(gold).join(gold.dim_campaign.select("campaign_id", "campaign_name"), "campaign_id", "left")
    ratio = percent_1dp("clicks", "contacts")
    if literal:
        return agg.select("campaign_name", F.when(F.col("clicks") > 0, ratio).alias("click_through_ratio"))
    return agg.select("campaign_id", "campaign_name", ratio.alias("click_through_ratio"))


def clicker_profile(gold: Gold, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Profile of each distinct clicking (customer, campaign), with the name."""
    clicks = (
        gold.fact_campaign_interaction.filter(F.col("click_status") == "Yes")
        .select("customer_id", "campaign_id")
        .distinct()
        .join(gold.dim_campaign.select("campaign_id", "campaign_name"), "campaign_id", "left")
    )
    prof = profile(clicks, gold, as_of)
    return prof.select("campaign_id", "campaign_name", "customer_id", "age", "gender", "income", "customer_duration", "marital_status")


def click_through_by_segment(gold: Gold, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Click-through by (gender, age band, marital status) of the contacted
    customer; unknown customers form the all-NULL segment."""
    cust = gold.dim_customer.select(
        "customer_id",
        "gender",
        "marital_status",
        age_band(completed_years(key_to_date("date_of_birth_key"), as_of), AGE_BANDS).alias("age_band"),
    )
    facts = gold.fact_campaign_interaction.select("customer_id", "click_status")
    seg = facts.join(cust, "customer_id", "left")
    agg = seg.groupBy("gender", "age_band", "marital_status").agg(
        F.count(F.lit(1)).alias("contacts"), F.count_if(F.col("click_status") == "Yes").alias("clicks")
    )
    return agg.select("gender", "age_band", "marital_status", "contacts", "clicks", percent_1dp("clicks", "contacts").alias("click_through_ratio"))


def acquisitions_rollup_city_product(gold: Gold) -> DataFrame:
    """Acquisition counts by (city, product type) with city, type and grand
    subtotals.  ``cube`` gives the four groupings in one aggregate; the
    grouping id tells a subtotal from a NULL city or type."""
    acq = _acquisitions_with_type(gold).join(_city(gold), "customer_id", "left")
    agg = acq.cube("city", "product_type").agg(F.count(F.lit(1)).alias("acquisitions"), F.grouping_id().alias("_g"))
    level = (
        F.when(F.col("_g") == 0, "city_type").when(F.col("_g") == 1, "city").when(F.col("_g") == 2, "type").otherwise("all")
    )
    return agg.select(level.alias("level"), "city", "product_type", "acquisitions")


def age_gender_distribution(gold: Gold, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customers per (age band, gender) and their share of all customers.
    The total is a scalar subquery, not an unpartitioned window."""
    cust = gold.dim_customer
    total = cust.agg(F.count(F.lit(1))).scalar()
    band = age_band(completed_years(key_to_date("date_of_birth_key"), as_of), AGE_BANDS)
    agg = cust.groupBy(band.alias("age_band"), "gender").agg(F.count(F.lit(1)).alias("customers"))
    return agg.select("age_band", "gender", "customers", (F.col("customers") / total).cast("double").alias("share"))


def income_by_city(gold: Gold) -> DataFrame:
    """Customers, mean and exact median income per city (NULL city a group)."""
    cust = gold.dim_customer
    base = cust.groupBy("city").agg(
        F.count(F.lit(1)).alias("customers"),
        (F.sum("income").cast("double") / F.count("income")).alias("mean_income"),
    )
    med = exact_median(cust, "city", "income")
    return join_null_safe(base, med, ["city"], "left").select(
        "city", "customers", "mean_income", F.col("median").cast("double").alias("median_income")
    )


def approx_income_quantiles_by_city(gold: Gold, accuracy: int = 10000) -> DataFrame:
    """Approximate income quartiles and 90th percentile per city.  Each value
    is an actual income whose rank is within n/accuracy of the target; the
    sketch is merged map-side, so a large city is never gathered in one task."""
    cust = gold.dim_customer.filter(F.col("city").isNotNull() & F.col("income").isNotNull())
    q = F.percentile_approx("income", [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = cust.groupBy("city").agg(F.count(F.lit(1)).alias("customers"), q.alias("_q"))
    return agg.select(
        "city",
        "customers",
        *[F.col("_q")[i].cast("decimal(12,2)").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])],
    )


def top_cities_per_product(gold: Gold, k: int = 3) -> DataFrame:
    """The ``k`` cities with most distinct holders of each product type."""
    acq = _acquisitions_with_type(gold).join(_city(gold), "customer_id", "inner").filter(F.col("city").isNotNull())
    holders = acq.select("product_type", "city", "customer_id").distinct().groupBy("product_type", "city").agg(
        F.count(F.lit(1)).alias("holders")
    )
    w = Window.partitionBy("product_type").orderBy(F.desc("holders"), F.asc("city"))
    ranked = holders.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("product_type", F.col("rank").cast("int"), "city", "holders")


def top_campaigns_per_city(interactions: DataFrame, gold: Gold, k: int = 3) -> DataFrame:
    """The ``k`` campaigns with most clicks among customers of each city.
    Clicks are counted per (customer, campaign) first, then per city: both
    aggregates combine map-side, and the ranking window only sees counts."""
    clicks = (
        interactions.filter(F.col("click_status") == "yes")
        .groupBy(F.upper("customer_id").alias("_cid"), "campaign_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    cities = gold.dim_customer.select(F.upper("customer_id").alias("_cid"), "city").filter(F.col("city").isNotNull())
    per_city = clicks.join(cities, "_cid", "inner").groupBy("city", "campaign_id").agg(F.sum("_n").alias("clicks"))
    w = Window.partitionBy("city").orderBy(F.desc("clicks"), F.asc("campaign_id"))
    ranked = per_city.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("city", F.col("rank").cast("int"), "campaign_id", F.col("clicks").cast("long"))
