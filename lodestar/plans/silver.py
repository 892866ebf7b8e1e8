"""Silver layer: typed, cleaned, deduplicated tables built from bronze rows.

Each builder is a lazy chain of DataFrame transforms.  The ``*_stages``
functions expose the intermediate steps so quarantine and audit reports can
be derived from exactly the same plan the silver table comes from.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.config import BALANCE_SENTINELS, CORRECTED, LIABILITY_SENTINELS, PRODUCT_CATALOGUE, CleaningRules
from lodestar.functions.dates import parse_date_text
from lodestar.functions.numbers import parse_amount
from lodestar.functions.text import is_junk, matches_fully, upper_text
from lodestar.operators.cleanse import Order, dedupe_lines, delete_where, keep_first, map_codes, order_key
from lodestar.operators.impute import fill_from_group, fill_global_mode, fill_group_mode, recover_key

HOLDING_SILVER_COLUMNS = (
    "product_id", "acquisition_date", "customer_id", "customer_name", "total_account_balance",
    "total_liabilities", "preferred_channel", "date_of_birth", "city", "gender", "income",
    "join_date", "marital_status", "product_type", "product_name",
)
CAMPAIGN_SILVER_COLUMNS = ("campaign_id", "name", "launch_date", "budget", "channel", "status")
INTERACTION_SILVER_COLUMNS = ("customer_id", "campaign_id", "promotion_type", "sent_date", "click_status", "click_date")
DEMOGRAPHICS = ("customer_name", "preferred_channel", "city", "gender", "marital_status")
LANDING = ("src_file", "src_line", "loaded_at")
Store = Callable[[DataFrame, str], DataFrame]


def _lazy(df: DataFrame, name: str) -> DataFrame:
    return df


def _latest(date: str) -> list[Order]:
    """Latest business date first (NULL last), then latest load, then file and line."""
    return [Order(date, descending=True), Order("loaded_at", descending=True), Order("src_file"), Order("src_line")]


LATEST_ACQUISITION, LATEST_LAUNCH, LATEST_SEND = _latest("acquisition_date"), _latest("launch_date"), _latest("sent_date")


def _label(c: str, rules: CleaningRules, lower: bool = True, other_is_junk: bool = True) -> Column:
    """Trimmed (and lower-cased) label; NULL when junk or, if asked, 'other'."""
    text = F.trim(F.col(c))
    tokens = list(rules.junk_tokens) + (["other"] if other_is_junk and rules.other_is_junk else [])
    value = F.lower(text) if lower else text
    return F.when(~F.coalesce(F.lower(text).isin(tokens), F.lit(False)), value)


# --------------------------------------------------------------------------- holdings


def holder_columns(rules: CleaningRules = CORRECTED) -> tuple[Column, Column, Column]:
    """Customer ID, name and birth date of a raw holdings row; NULL where unusable."""
    customer = F.upper(F.trim(F.col("CustomerID")))
    return F.when(matches_fully(customer, rules.customer_id_pattern), customer), _label("CustomerName", rules, lower=False), parse_date_text("dob", rules.date_layouts)


def typed_holdings(raw: DataFrame, rules: CleaningRules = CORRECTED) -> DataFrame:
    """Every raw holdings row typed and standardised, one output row per input
    row: IDs trimmed and upper-cased (customer IDs must match the configured
    pattern), labels trimmed and lower-cased with junk nulled, day-first dates
    parsed, comma amounts read as decimals, product type and name taken from
    the catalogue.  Landing columns pass through unchanged."""
    customer, name, born = holder_columns(rules)
    layouts = rules.date_layouts
    keep_other = rules.gender_keeps_other
    return raw.select(
        F.upper(F.trim(F.col("ProductID"))).alias("product_id"),
        parse_date_text("AcquisitionDate", layouts).alias("acquisition_date"),
        customer.alias("customer_id"),
        name.alias("customer_name"),
        parse_amount("TotalAccountBalance", rules.amount_scale).alias("total_account_balance"),
        parse_amount("TotalLiabilities", rules.amount_scale).alias("total_liabilities"),
        _label("PreferredChannel", rules).alias("preferred_channel"),
        born.alias("date_of_birth"),
        _label("city", rules).alias("city"),
        _label("gender", rules, other_is_junk=not keep_other).alias("gender"),
        parse_amount("income", rules.amount_scale).alias("income"),
        parse_date_text("joinDate", layouts).alias("join_date"),
        _label("maritalStatus", rules).alias("marital_status"),
        map_codes(F.upper(F.trim(F.col("ProductID"))), PRODUCT_CATALOGUE, 0).alias("product_type"),
        map_codes(F.upper(F.trim(F.col("ProductID"))), PRODUCT_CATALOGUE, 1).alias("product_name"),
        *LANDING,
    )


def sentinel_amount(balance: str = "total_account_balance", liabilities: str = "total_liabilities") -> Column:
    """True for a placeholder balance or liability amount (NULL stays NULL)."""
    return F.col(balance).isin(list(BALANCE_SENTINELS)) | F.col(liabilities).isin(list(LIABILITY_SENTINELS))


@dataclass
class HoldingStages:
    """Intermediate tables of the holdings build, in step order."""

    lines: DataFrame  # one raw row per delivered line
    typed: DataFrame  # typed lines
    recovered: DataFrame  # valid products, customer id recovered where possible (_recovered flag)
    kept: DataFrame  # one row per (customer, product)
    imputed: DataFrame  # demographics filled (provenance flags), before the sentinel drop
    silver: DataFrame  # final table


def holdings_stages(raw: DataFrame, rules: CleaningRules = CORRECTED, store: Store = _lazy) -> HoldingStages:
    """The holdings build step by step.

    1. one row per delivered line (earliest load); 2. type; 3. drop unknown
    products; 4. recover missing customer IDs from rows with the same
    upper-cased name and birth date; 5. drop rows still without an ID;
    6. keep the latest acquisition per customer and product; 7. fill missing
    demographics from the customer's other rows, then the channel from the
    global mode; 8. drop sentinel balances and liabilities.

    A report that reads several steps passes ``store`` (such as
    :func:`lodestar.session.materialize`), which keeps the results of steps 1,
    4 and 6, so that no later one runs them again.
    """
    lines = store(dedupe_lines(raw), "holding-lines")
    typed = typed_holdings(lines, rules)
    valid = typed.filter(F.col("product_id").isin(list(PRODUCT_CATALOGUE)))
    recovered = recover_key(
        valid, "customer_id", [upper_text("customer_name"), F.col("date_of_birth")], flag="_recovered"
    )
    recovered = store(recovered, "recovered-holdings")
    keyed = recovered.filter(F.col("customer_id").isNotNull())
    kept = store(keep_first(keyed, ["customer_id", "product_id"], LATEST_ACQUISITION), "kept-holdings")
    filled = fill_from_group(kept, "customer_id", DEMOGRAPHICS, provenance=True)
    imputed = fill_global_mode(filled, "preferred_channel", provenance=True)
    silver = delete_where(imputed, sentinel_amount()).select(*HOLDING_SILVER_COLUMNS)
    return HoldingStages(lines, typed, recovered, kept, imputed, silver)


def silver_holdings(raw: DataFrame, rules: CleaningRules = CORRECTED) -> DataFrame:
    """One clean row per customer and product (see :func:`holdings_stages`)."""
    return holdings_stages(raw, rules).silver


# --------------------------------------------------------------------------- campaigns


def typed_campaigns(raw: DataFrame, rules: CleaningRules = CORRECTED) -> DataFrame:
    """Campaign rows typed: ID trimmed and upper-cased, name trimmed, channel
    and status trimmed and lower-cased (inner text kept), launch date and
    budget parsed; junk dates, budgets and channels become NULL."""
    return raw.select(
        F.upper(F.trim(F.col("CampaignID"))).alias("campaign_id"),
        F.trim(F.col("Name")).alias("name"),
        parse_date_text("LaunchDate", rules.date_layouts).alias("launch_date"),
        F.when(~is_junk("Budget", rules.junk_tokens), parse_amount("Budget", rules.amount_scale)).alias("budget"),
        F.when(~is_junk("Channel", rules.junk_tokens), F.lower(F.trim(F.col("Channel")))).alias("channel"),
        F.lower(F.trim(F.col("Status"))).alias("status"),
        *LANDING,
    )


def campaigns_stages(raw: DataFrame, rules: CleaningRules = CORRECTED) -> dict[str, DataFrame]:
    lines = dedupe_lines(raw)
    typed = typed_campaigns(lines, rules)
    kept = keep_first(typed, ["campaign_id"], LATEST_LAUNCH)
    return {"lines": lines, "typed": typed, "kept": kept, "silver": kept.select(*CAMPAIGN_SILVER_COLUMNS)}


def silver_campaigns(raw: DataFrame, rules: CleaningRules = CORRECTED) -> DataFrame:
    """One clean row per campaign: its latest version by launch date (NULLs
    last), then by load time, then by file and line."""
    return campaigns_stages(raw, rules)["silver"]


def campaign_history(typed: DataFrame) -> DataFrame:
    """Which version of a campaign wins after each load day that brought one:
    the rows of ``typed`` with ``known_from``, the day from which they hold.
    A campaign has at most one row per load day, so its window stays small."""
    daily = keep_first(typed.withColumn("known_from", F.to_date("loaded_at")), ["campaign_id", "known_from"], LATEST_LAUNCH)
    so_far = Window.partitionBy("campaign_id").orderBy("known_from")
    row = F.struct(*[c for c in typed.columns if c != "campaign_id"])
    won = daily.select("campaign_id", "known_from", F.min_by(row, order_key(daily, LATEST_LAUNCH)).over(so_far).alias("won"))
    return won.select("campaign_id", "won.*", "known_from")


# --------------------------------------------------------------------------- interactions


def typed_interactions(raw: DataFrame, rules: CleaningRules = CORRECTED) -> DataFrame:
    """Contact rows typed: IDs trimmed and upper-cased, promotion type and
    click status trimmed and lower-cased, junk (and 'other') nulled in all
    four, send and click dates parsed."""
    tokens = list(rules.junk_tokens) + ["other"]

    def clean(c: str, upper: bool) -> Column:
        t = F.trim(F.col(c))
        return F.when(~F.coalesce(F.lower(t).isin(tokens), F.lit(False)), F.upper(t) if upper else F.lower(t))

    return raw.select(
        clean("Customer_ID", True).alias("customer_id"),
        clean("Campaign_ID", True).alias("campaign_id"),
        clean("Promotion_Type", False).alias("promotion_type"),
        parse_date_text("Sent_Date", rules.date_layouts).alias("sent_date"),
        clean("Click_Status", False).alias("click_status"),
        parse_date_text("Click_Date", rules.date_layouts).alias("click_date"),
        *LANDING,
    )


def interactions_stages(raw: DataFrame, rules: CleaningRules = CORRECTED, store: Store = _lazy) -> dict[str, DataFrame]:
    """The contacts build step by step; ``store`` as in :func:`holdings_stages`."""
    lines = store(dedupe_lines(raw), "contact-lines")
    typed = typed_interactions(lines, rules)
    keyed = typed.filter(F.col("customer_id").isNotNull() & F.col("campaign_id").isNotNull())
    kept = keep_first(keyed, ["customer_id", "campaign_id"], LATEST_SEND)
    silver = fill_group_mode(kept.select(*INTERACTION_SILVER_COLUMNS), "campaign_id", "promotion_type")
    return {"lines": lines, "typed": typed, "keyed": keyed, "kept": kept, "silver": silver}


def latest_contacts(raw: DataFrame, rules: CleaningRules = CORRECTED) -> DataFrame:
    """:func:`silver_interactions` for reports that don't read promotion types:
    the same rows, without the search for missing types."""
    return interactions_stages(raw, rules)["kept"].select(*[c for c in INTERACTION_SILVER_COLUMNS if c != "promotion_type"])


def silver_interactions(raw: DataFrame, rules: CleaningRules = CORRECTED) -> DataFrame:
    """One clean contact per customer and campaign: the latest send (NULL
    dates last, then latest load, then file and line), with a missing
    promotion type filled from the campaign's most frequent type."""
    return interactions_stages(raw, rules)["silver"]
