"""Runnable jobs: one function per report or table, each taking a Spark
session and the folder holding the landed raw tables
(``<base>/<table>.parquet``) and returning a DataFrame.

Jobs compose the layer builders lazily, so a report reads only the raw
columns it needs and Catalyst plans the whole chain at once.  Jobs that
store tables (the warehouse build, incremental loaders) write below the
session's shared checkpoint folder and return what they stored.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.config import CORRECTED, DEFAULT_AS_OF, JUNK_TOKENS, CleaningRules
from lodestar.operators.cleanse import dedupe_lines
from lodestar.plans import analytics as A
from lodestar.plans import gold as G
from lodestar.plans import identity, kpis as K
from lodestar.plans import incremental as INC
from lodestar.plans import models as MD
from lodestar.plans import quality as Q
from lodestar.plans import silver as S
from lodestar.plans import history, privacy, snapshots, uplift
from lodestar.plans import written as W
from lodestar.plans.warehouse import build_warehouse as _build_warehouse
from lodestar.plans.warehouse import full_refresh
from lodestar.session import fresh_subdir, materialize
from lodestar.sources import feed
from lodestar.streaming import contacts as SC
from lodestar.streaming import feed as SF
from lodestar.sources.raw import CAMPAIGNS, FEED, HOLDINGS, INTERACTIONS, describe_columns, preview, read_raw_tables, read_table, row_count_audit


# --------------------------------------------------------------------------- layer helpers


def raw_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The three bronze tables under ``base``."""
    return read_raw_tables(spark, base)


class _Silver:
    """The silver tables of one job, each built on first use and stored once
    in the shared checkpoint folder, so every later branch of the job's plan
    (gold tables, scalar subqueries, joins) reads stored rows instead of
    re-running the cleaning chain."""

    def __init__(self, spark: SparkSession, base: str, rules: CleaningRules = CORRECTED):
        self.spark, self.base, self.rules, self._done = spark, base, rules, {}

    def _get(self, name: str, build, table: str) -> DataFrame:
        if name not in self._done:
            self._done[name] = materialize(build(read_table(self.spark, self.base, table), self.rules), f"silver-{table}")
        return self._done[name]

    @property
    def holdings(self) -> DataFrame:
        return self._get("h", S.silver_holdings, HOLDINGS)

    @property
    def campaigns(self) -> DataFrame:
        return self._get("c", S.silver_campaigns, CAMPAIGNS)

    @property
    def interactions(self) -> DataFrame:
        return self._get("i", S.silver_interactions, INTERACTIONS)


def silver_tables(spark: SparkSession, base: str, rules: CleaningRules = CORRECTED) -> dict[str, DataFrame]:
    """The three silver tables of ``base``, each stored once for the job."""
    s = _Silver(spark, base, rules)
    return {"silver_holdings": s.holdings, "silver_campaigns": s.campaigns, "silver_interactions": s.interactions}


class _Gold:
    """Gold tables over stored silver, each built on first use, so a report
    only pays for the silver tables it reads.  Dimensions are cheap
    aggregates of stored silver and stay lazy."""

    def __init__(self, spark: SparkSession, base: str, as_of: _dt.date = DEFAULT_AS_OF):
        self.silver, self.as_of, self._done = _Silver(spark, base), as_of, {}

    def _get(self, name: str, build):
        if name not in self._done:
            self._done[name] = build()
        return self._done[name]

    @property
    def dim_calendar(self) -> DataFrame:
        return self._get("cal", lambda: G.dim_calendar(self.silver.holdings, self.as_of))

    @property
    def dim_product(self) -> DataFrame:
        return self._get("prod", lambda: G.dim_product(self.silver.holdings))

    @property
    def dim_campaign(self) -> DataFrame:
        return self._get("camp", lambda: G.dim_campaign(self.silver.campaigns))

    @property
    def dim_customer(self) -> DataFrame:
        return self._get("cust", lambda: G.dim_customer(self.silver.holdings))

    @property
    def fact_campaign_interaction(self) -> DataFrame:
        return self._get("fci", lambda: G.fact_campaign_interaction(self.silver.interactions, self.dim_calendar))

    @property
    def fact_product_acquisition(self) -> DataFrame:
        return self._get("fpa", lambda: G.fact_product_acquisition(self.silver.holdings, self.dim_calendar))


def gold_tables(spark: SparkSession, base: str, as_of: _dt.date = DEFAULT_AS_OF) -> _Gold:
    """The gold tables of the raw tables under ``base``, built on demand."""
    return _Gold(spark, base, as_of)


# --------------------------------------------------------------------------- bronze


def _stored(table: DataFrame, name: str, root: str | None) -> DataFrame:
    """Replace the table ``name`` below ``root`` (a new shared folder unless
    given) and return it as stored."""
    return full_refresh(table, os.path.join(root or fresh_subdir(table.sparkSession, "tables"), name))


def parse_holdings_feed(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Delivered holdings files decoded into bronze text rows by position."""
    return _stored(feed.decode_lines(read_table(spark, base, FEED)), "holding_rows", root)


def feed_malformed_lines(spark: SparkSession, base: str) -> DataFrame:
    """Delivered lines whose field count is not the schema's 15."""
    return feed.malformed_lines(read_table(spark, base, FEED))


def landing_file_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Every delivered file behind the bronze tables, with counts and load times."""
    return Q.landing_file_inventory(read_raw_tables(spark, base))


def bronze_row_count_audit(spark: SparkSession, base: str) -> DataFrame:
    """Row counts of the three bronze tables."""
    return row_count_audit(read_raw_tables(spark, base))


def describe_raw_columns(spark: SparkSession, base: str) -> DataFrame:
    """Column names, positions and types of the raw tables (schemas only)."""
    names = (HOLDINGS, CAMPAIGNS, INTERACTIONS, FEED)
    return describe_columns({n: read_table(spark, base, n) for n in names})


def preview_raw_rows(spark: SparkSession, base: str) -> DataFrame:
    """A handful of raw contact rows."""
    return preview(read_table(spark, base, INTERACTIONS), 5)


def interactions_exactly_once(spark: SparkSession, base: str) -> DataFrame:
    """Raw contact rows with repeats and redeliveries removed: each delivered
    line once, with its first load."""
    return dedupe_lines(read_table(spark, base, INTERACTIONS))


# --------------------------------------------------------------------------- silver


def clean_holding_values(spark: SparkSession, base: str) -> DataFrame:
    """Every raw holdings row typed and standardised (repeats kept)."""
    return S.typed_holdings(read_table(spark, base, HOLDINGS))


def silver_holdings(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Clean holdings: one row per customer and product, keys repaired, demographics imputed, sentinel amounts dropped."""
    return _stored(S.silver_holdings(read_table(spark, base, HOLDINGS)), "silver_holdings", root)


def silver_campaigns(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Clean campaigns: the latest version of each campaign, typed and normalised."""
    return _stored(S.silver_campaigns(read_table(spark, base, CAMPAIGNS)), "silver_campaigns", root)


def silver_interactions(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Clean contacts: the latest send per customer and campaign, promotion type imputed per campaign."""
    return _stored(S.silver_interactions(read_table(spark, base, INTERACTIONS)), "silver_interactions", root)


def holdings_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Raw holdings lines that do not reach silver, with the first reason."""
    return Q.holdings_rejects(S.holdings_stages(read_table(spark, base, HOLDINGS), store=materialize))


def interaction_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Raw contact lines that do not reach silver, with the reason."""
    return Q.interaction_rejects(S.interactions_stages(read_table(spark, base, INTERACTIONS), store=materialize))


def key_recovery_audit(spark: SparkSession, base: str) -> DataFrame:
    """How holdings customer IDs fared: valid, recovered from name and birth date, or lost."""
    return Q.key_recovery_audit(S.holdings_stages(read_table(spark, base, HOLDINGS)))


def imputation_audit(spark: SparkSession, base: str) -> DataFrame:
    """How each missing demographic value was filled: from the customer's rows, the global mode, or not at all."""
    return Q.imputation_audit(S.holdings_stages(read_table(spark, base, HOLDINGS), store=materialize))


def raw_column_quality(spark: SparkSession, base: str) -> DataFrame:
    """Missing, junk, padded and distinct values of every raw text column."""
    return Q.raw_column_quality(read_raw_tables(spark, base))


def date_format_profile(spark: SparkSession, base: str) -> DataFrame:
    """Date layouts found in each raw date column and how many values are not real dates."""
    return Q.date_format_profile(read_raw_tables(spark, base))


def duplicate_profile(spark: SparkSession, base: str) -> DataFrame:
    """Exact repeats, redelivered lines and repeated business keys per raw table."""
    return Q.duplicate_profile(read_raw_tables(spark, base))


def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows by how late they were loaded after the business date they carry."""
    raw = read_raw_tables(spark, base)
    return Q.late_arrival_report(raw[HOLDINGS], raw[INTERACTIONS])


def customer_attribute_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Customers whose demographics disagree across their holdings rows, per attribute."""
    return Q.customer_attribute_conflicts(S.typed_holdings(read_table(spark, base, HOLDINGS)))


def customer_identity_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Raw holdings lines grouped transitively by shared customer ID or equal name and birth date."""
    return identity.customer_identity_clusters(S.typed_holdings(dedupe_lines(read_table(spark, base, HOLDINGS))))


# --------------------------------------------------------------------------- gold


def dim_calendar(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The calendar dimension: every day from the earliest birth date to a year after the run date."""
    return _stored(G.dim_calendar(S.silver_holdings(read_table(spark, base, HOLDINGS)), DEFAULT_AS_OF), "dim_calendar", root)


def dim_calendar_as_written(spark: SparkSession, base: str) -> DataFrame:
    """The calendar with the legacy weekend flag and swapped names."""
    return G.dim_calendar(S.silver_holdings(read_table(spark, base, HOLDINGS)), DEFAULT_AS_OF, literal=True)


def dim_campaign(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The campaign dimension with launch date key and presentation-case labels."""
    return _stored(G.dim_campaign(S.silver_campaigns(read_table(spark, base, CAMPAIGNS))), "dim_campaign", root)


def dim_product(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The product dimension: distinct products customers hold, in presentation case."""
    return _stored(G.dim_product(S.silver_holdings(read_table(spark, base, HOLDINGS))), "dim_product", root)


def dim_customer(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The customer dimension: one row per customer with summed balances and mean income."""
    return _stored(G.dim_customer(S.silver_holdings(read_table(spark, base, HOLDINGS))), "dim_customer", root)


def fact_campaign_interaction(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The contact fact: one row per clean contact with calendar keys."""
    return _stored(gold_tables(spark, base).fact_campaign_interaction, "fact_campaign_interaction", root)


def fact_product_acquisition(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The acquisition fact: one row per clean holding with a calendar key."""
    return _stored(gold_tables(spark, base).fact_product_acquisition, "fact_product_acquisition", root)


def fact_customer_month(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The monthly customer fact: activity and holdings of each customer in every month of the year to date."""
    s = _Silver(spark, base)
    return _stored(snapshots.fact_customer_month(s.holdings, s.interactions, DEFAULT_AS_OF), "fact_customer_month", root)


def build_warehouse(spark: SparkSession, base: str, out: str | None = None, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Raw tables through silver to the gold star schema, every table
    stored (below the shared folder unless ``out`` is given); returns the
    row count of each stored table."""
    out = out or fresh_subdir(spark, "warehouse")
    return _build_warehouse(read_raw_tables(spark, base), out, as_of)


def build_warehouse_as_written(spark: SparkSession, base: str, out: str | None = None, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The whole build with the legacy rules applied literally."""
    out = out or fresh_subdir(spark, "warehouse-as-written")
    return W.build_warehouse_as_written(read_raw_tables(spark, base), out, as_of)


def silver_as_written(spark: SparkSession, base: str) -> DataFrame:
    """The three silver tables as the legacy rules build them, as one
    table: a ``table_name`` column and each table's row as JSON text."""
    return W.silver_as_written_union(read_raw_tables(spark, base))


# --------------------------------------------------------------------------- dashboard


def card_acquisitions(spark: SparkSession, base: str) -> DataFrame:
    """Date and customer city of every credit card acquisition."""
    return K.card_acquisitions(gold_tables(spark, base))


def card_acquisitions_ytd(spark: SparkSession, base: str) -> DataFrame:
    """Credit card acquisitions from 1 January to the run date."""
    return K.card_acquisitions_ytd(gold_tables(spark, base), DEFAULT_AS_OF)


def card_acquisitions_ytd_as_written(spark: SparkSession, base: str) -> DataFrame:
    """The legacy year-to-date card count, which applies no date filter."""
    return K.card_acquisitions_ytd(gold_tables(spark, base), DEFAULT_AS_OF, literal=True)


def card_holder_profile(spark: SparkSession, base: str) -> DataFrame:
    """Age, gender, income, tenure and marital status of every card holder."""
    return K.card_holder_profile(gold_tables(spark, base), DEFAULT_AS_OF)


def card_holder_profile_as_written(spark: SparkSession, base: str) -> DataFrame:
    """The legacy card holder profile, where tenure repeats the age."""
    return K.card_holder_profile(gold_tables(spark, base), DEFAULT_AS_OF, literal=True)


def click_status_by_customer(spark: SparkSession, base: str) -> DataFrame:
    """Click status of every contact by customer."""
    return K.click_status_by_customer(gold_tables(spark, base))


def click_through_by_campaign(spark: SparkSession, base: str) -> DataFrame:
    """Clicked contacts as a percentage of all contacts, per campaign."""
    return K.click_through_by_campaign(gold_tables(spark, base))


def click_through_as_written(spark: SparkSession, base: str) -> DataFrame:
    """The legacy click-through tile: name and ratio, NULL without clicks."""
    return K.click_through_by_campaign(gold_tables(spark, base), literal=True)


def clicker_profile(spark: SparkSession, base: str) -> DataFrame:
    """Profile of each customer who clicked, per campaign."""
    return K.clicker_profile(gold_tables(spark, base), DEFAULT_AS_OF)


def acquisitions_by_date_city(spark: SparkSession, base: str) -> DataFrame:
    """Date and customer city of every product acquisition."""
    return K.acquisitions_by_date_city(gold_tables(spark, base))


def upgraded_customers(spark: SparkSession, base: str) -> DataFrame:
    """Customers holding both the savings account and the term deposit."""
    return K.upgraded_customers(gold_tables(spark, base))


def upgrader_profile(spark: SparkSession, base: str) -> DataFrame:
    """Profile of the upgraded customers."""
    return K.upgrader_profile(gold_tables(spark, base), DEFAULT_AS_OF)


def upgrader_profile_city(spark: SparkSession, base: str) -> DataFrame:
    """Profile, with city, of the upgraded customers."""
    return K.upgrader_profile(gold_tables(spark, base), DEFAULT_AS_OF, with_city=True)


def product_type_count(spark: SparkSession, base: str) -> DataFrame:
    """Acquisitions of the product type labelled exactly 'Credit Card'."""
    return K.product_type_count(gold_tables(spark, base), "Credit Card")


def click_through_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """Click-through by gender, age band and marital status."""
    return K.click_through_by_segment(gold_tables(spark, base), DEFAULT_AS_OF)


def acquisitions_rollup_city_product(spark: SparkSession, base: str) -> DataFrame:
    """Acquisitions by city and product type with subtotals and a grand total."""
    return K.acquisitions_rollup_city_product(gold_tables(spark, base))


def age_gender_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Customers by age band and gender, with their share of all customers."""
    return K.age_gender_distribution(gold_tables(spark, base), DEFAULT_AS_OF)


def anonymous_customer_extract(spark: SparkSession, base: str) -> DataFrame:
    """Customers without identifiers, none in a group of fewer than five."""
    return privacy.anonymous_extract(materialize(gold_tables(spark, base).dim_customer, "customers"), DEFAULT_AS_OF)


def income_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Customers, mean and median income per city."""
    return K.income_by_city(gold_tables(spark, base))


def approx_income_quantiles_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Approximate income quartiles and 90th percentile per city."""
    return K.approx_income_quantiles_by_city(gold_tables(spark, base))


def top_cities_per_product(spark: SparkSession, base: str) -> DataFrame:
    """The three cities with most holders of each product type."""
    return K.top_cities_per_product(gold_tables(spark, base))


def top_campaigns_per_city(spark: SparkSession, base: str) -> DataFrame:
    """The three campaigns with most clicks among each city's customers."""
    gold = gold_tables(spark, base)
    return K.top_campaigns_per_city(gold.silver.interactions, gold)


# --------------------------------------------------------------------------- marketing analytics


def _interactions(spark: SparkSession, base: str) -> DataFrame:
    """Clean contacts of ``base`` as a lazy plan."""
    return S.silver_interactions(read_table(spark, base, INTERACTIONS))


def _holdings(spark: SparkSession, base: str) -> DataFrame:
    """Clean holdings of ``base``, stored once for the job."""
    return _Silver(spark, base).holdings


def _contacts(spark: SparkSession, base: str) -> DataFrame:
    """Clean contacts without their promotion types, as a lazy plan."""
    return S.latest_contacts(read_table(spark, base, INTERACTIONS))


def campaign_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Reach, contacts, clicks, click-through, budget and cost per click per campaign."""
    return A.campaign_scorecard(_contacts(spark, base), S.silver_campaigns(read_table(spark, base, CAMPAIGNS)))


def click_through_by_promotion_type(spark: SparkSession, base: str) -> DataFrame:
    """Click-through per promotion type."""
    return A.click_through_by_promotion_type(_interactions(spark, base))


def click_through_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Contacts, clicks and click-through per send month."""
    return A.click_through_by_month(_contacts(spark, base))


def response_latency_by_campaign(spark: SparkSession, base: str) -> DataFrame:
    """Days from send to click per campaign, counting clicks dated before their send."""
    return A.response_latency_by_campaign(_contacts(spark, base))


def campaign_audience_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Shared customers and Jaccard index of every two campaigns with a common customer."""
    return A.campaign_audience_overlap(_contacts(spark, base))


def customer_churn_signals(spark: SparkSession, base: str) -> DataFrame:
    """Customers who used to click but left each of their last five sends unclicked."""
    sends = S.typed_interactions(dedupe_lines(read_table(spark, base, INTERACTIONS)))
    return A.customer_churn_signals(materialize(sends, "sends"))


def contact_fatigue_curve(spark: SparkSession, base: str) -> DataFrame:
    """Click-through by the number of sends a customer had received in the 30 days before."""
    return A.contact_fatigue_curve(S.typed_interactions(dedupe_lines(read_table(spark, base, INTERACTIONS))))


def campaign_uplift(spark: SparkSession, base: str) -> DataFrame:
    """Acquisitions that each campaign's contacts caused, beyond those of comparable customers."""
    s = _Silver(spark, base)
    return uplift.campaign_uplift(s.holdings, s.interactions, DEFAULT_AS_OF)


def contact_terms_as_sent(spark: SparkSession, base: str) -> DataFrame:
    """Each clean contact with its campaign's terms as known on the send day."""
    versions = S.typed_campaigns(dedupe_lines(read_table(spark, base, CAMPAIGNS)))
    return A.contact_terms_as_sent(_contacts(spark, base), S.campaign_history(versions))


def click_to_acquisition_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Each acquisition attributed to the customer's latest click in the 30 days before it."""
    s = _Silver(spark, base)
    return A.click_to_acquisition_attribution(s.holdings, s.interactions)


def campaign_daily_contacts_rolling(spark: SparkSession, base: str) -> DataFrame:
    """Daily contacts per campaign with trailing seven-day totals and running clicks."""
    return A.campaign_daily_contacts_rolling(_contacts(spark, base))


def promotion_mix_by_campaign(spark: SparkSession, base: str) -> DataFrame:
    """Contacts per campaign pivoted by promotion type."""
    return A.promotion_mix_by_campaign(_interactions(spark, base))


def customer_360(spark: SparkSession, base: str) -> DataFrame:
    """One row per customer with products, balance and campaign engagement."""
    s = _Silver(spark, base)
    return A.customer_360(s.holdings, s.interactions)


def product_holding_matrix(spark: SparkSession, base: str) -> DataFrame:
    """One row per customer with a flag per catalogue product."""
    return A.product_holding_matrix(_holdings(spark, base))


def product_pair_holders(spark: SparkSession, base: str) -> DataFrame:
    """Customers holding each pair of products."""
    return A.product_pair_holders(_holdings(spark, base))


def product_affinity(spark: SparkSession, base: str) -> DataFrame:
    """Support, confidence and lift between products."""
    return A.product_affinity(_holdings(spark, base))


def next_best_product(spark: SparkSession, base: str) -> DataFrame:
    """The product that each customer lacks and holders of theirs most often have."""
    return A.next_best_product(_holdings(spark, base))


def daily_acquisitions_rolling(spark: SparkSession, base: str) -> DataFrame:
    """Daily acquisitions per product with trailing 7- and 30-day totals."""
    return A.daily_acquisitions_rolling(_holdings(spark, base))


def tenure_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Customers by join year with products held and card uptake."""
    return A.tenure_cohorts(_holdings(spark, base))


def unknown_references(spark: SparkSession, base: str) -> DataFrame:
    """Contacts naming campaigns or customers the other tables do not know."""
    s = _Silver(spark, base)
    return A.unknown_references(s.interactions, s.campaigns, s.holdings)


def stratified_contact_sample(spark: SparkSession, base: str) -> DataFrame:
    """A reproducible 1% sample of clean contacts, stratified by campaign."""
    return A.stratified_contact_sample(_interactions(spark, base), 0.01)


# --------------------------------------------------------------------------- approximate


def approx_campaign_reach(spark: SparkSession, base: str) -> DataFrame:
    """Distinct customers per campaign.  Clean contacts have one row per customer
    and campaign, so the cheapest estimate, a count of rows, is exact."""
    rows = F.count(F.lit(1))
    return _contacts(spark, base).groupBy("campaign_id").agg(rows.alias("reach_estimate"), rows.alias("contacts"))


def approx_heavy_customers(spark: SparkSession, base: str, share: float = 0.001) -> DataFrame:
    """Customers receiving at least ``share`` of all keyed raw contact rows.
    The per-customer counts are combined map-side, so the shuffle carries at
    most one partial count per customer per task; the threshold is a scalar
    subquery over the same counts.  Counts are exact."""
    raw = read_table(spark, base, INTERACTIONS)
    key = F.upper(F.trim("Customer_ID"))
    keyed = raw.select(F.when(~F.lower(F.trim("Customer_ID")).isin(list(JUNK_TOKENS)), key).alias("customer_id")).filter(
        F.col("customer_id").isNotNull()
    )
    counts = keyed.groupBy("customer_id").agg(F.count(F.lit(1)).alias("est_rows"))
    n = counts.agg(F.sum("est_rows")).scalar()
    return counts.filter(F.col("est_rows") >= n * F.lit(share))


# --------------------------------------------------------------------------- streaming and incremental loads


def _table_path(base: str, name: str) -> str:
    """Path of the landed table ``name`` under ``base``."""
    return os.path.join(base, f"{name}.parquet")


def stream_dedupe_interactions(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Arriving contact lines, each emitted once (first load); restartable."""
    return SC.dedupe_contacts(spark, _table_path(base, INTERACTIONS), root or fresh_subdir(spark, "stream-dedupe"))


def stream_daily_sends_by_campaign(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Event-time daily sends per campaign from arriving contact lines."""
    return SC.daily_sends(spark, _table_path(base, INTERACTIONS), root or fresh_subdir(spark, "stream-daily-sends"))


def stream_interactions_to_silver(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The clean contact table kept current from arriving contact lines."""
    return SC.contacts_to_silver(spark, _table_path(base, INTERACTIONS), root or fresh_subdir(spark, "stream-silver"))


def stream_click_through_by_campaign(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Running contacts, clicks and click-through per campaign."""
    out = SC.running_click_through(spark, _table_path(base, INTERACTIONS), root or fresh_subdir(spark, "stream-ctr"))
    return out.select("campaign_id", "contacts", "clicks", "click_through_ratio")


def stream_holdings_feed_ingest(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Delivered holdings files decoded into the bronze table as they land."""
    return SF.ingest_feed(spark, _table_path(base, FEED), root or fresh_subdir(spark, "stream-feed"))


def land_holdings_feed_incremental(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Restartable loader of delivered holdings files: each run adds only
    lines not yet loaded, so a rerun with nothing new changes nothing."""
    return SF.load_feed(spark, read_table(spark, base, FEED), root or fresh_subdir(spark, "feed-loader"))


def merge_campaign_versions(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Upsert the campaign versions of each load day not merged yet into the
    stored campaign table; returns the table after the last day."""
    raw = read_table(spark, base, CAMPAIGNS)
    merger = INC.CampaignMerge(spark, root or fresh_subdir(spark, "merge-campaigns"), raw.schema)
    merger.merge(raw)
    return merger.table()


def merge_holdings_increment(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Merge the holdings rows of each load day not merged yet into stored
    silver holdings; returns the table after the last day."""
    raw = read_table(spark, base, HOLDINGS)
    merger = INC.HoldingsMerge(spark, root or fresh_subdir(spark, "merge-holdings"), raw.schema)
    merger.merge(raw)
    return merger.table()


# --------------------------------------------------------------------------- models


def click_propensity_model(spark: SparkSession, base: str) -> DataFrame:
    """Click probability of every clean contact from a model trained on
    earlier contacts (held-out AUC included)."""
    s = _Silver(spark, base)
    return MD.click_propensity(s.holdings, s.interactions, DEFAULT_AS_OF)


def customer_segments(spark: SparkSession, base: str) -> DataFrame:
    """K-means marketing segments of the holding customers."""
    return MD.customer_segments(_Silver(spark, base).holdings, 5, DEFAULT_AS_OF)


def acquisition_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Contacted, clicking and converting customers per campaign."""
    s = _Silver(spark, base)
    return A.acquisition_funnel(s.holdings, s.interactions)


def campaign_roi_by_channel(spark: SparkSession, base: str) -> DataFrame:
    """Budget, contacts, clicks and cost per click per campaign channel."""
    s = _Silver(spark, base)
    return A.campaign_roi_by_channel(s.interactions, s.campaigns)


def dim_customer_history(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The history of customers' attributes, stored as the table's new contents
    (below the shared folder unless ``out`` is given)."""
    runs = history.customer_history(read_table(spark, base, HOLDINGS))
    return full_refresh(runs, out or fresh_subdir(spark, "customer-history"))


def click_through_restatements(spark: SparkSession, base: str) -> DataFrame:
    """How each month's click-through changed after it was first reported."""
    raw = read_table(spark, base, INTERACTIONS)
    return history.click_through_restatements(raw, dedupe_lines(raw))


def campaigns_to_keep(spark: SparkSession, base: str) -> DataFrame:
    """The twenty campaigns that together keep the most responding customers."""
    return A.campaigns_to_keep(S.latest_contacts(read_table(spark, base, INTERACTIONS)))
