"""Independent DuckDB SQL for reports whose result plain SQL can state.

The SQL files sit beside the plans (``lodestar/plans/sql``) and read the raw
tables registered as views under their own names.  A file may name another
file's query as ``<<name>>`` (inlined as a subquery) and title-case a
column as ``<<tc:column>>``.  Tests run them over the same Parquet files and compare
with the Spark jobs.
"""

from __future__ import annotations

import re
from importlib import resources

NAMES = (
    "bronze_row_count_audit",
    "interactions_exactly_once",
    "clean_holding_values",
    "silver_interactions",
    "silver_campaigns",
    "silver_holdings",
    "dim_customer",
    "click_through_by_campaign",
    "card_holder_profile",
    "upgraded_customers",
    "campaign_scorecard",
    "dim_calendar",
    "fact_product_acquisition",
    "click_through_by_month",
    "response_latency_by_campaign",
    "promotion_mix_by_campaign",
    "customer_360",
    "product_pair_holders",
    "landing_file_inventory",
    "key_recovery_audit",
    "tenure_cohorts",
    "holdings_rejects",
    "interaction_rejects",
    "raw_column_quality",
    "late_arrival_report",
    "duplicate_profile",
    "daily_acquisitions_rolling",
    "campaign_daily_contacts_rolling",
    "click_through_by_promotion_type",
    "unknown_references",
    "product_holding_matrix",
    "age_gender_distribution",
    "top_cities_per_product",
    "acquisitions_rollup_city_product",
    "contact_fatigue_curve",
    "fact_customer_month",
    "anonymous_customer_extract",
    "next_best_product",
    "dim_customer_history",
    "click_through_restatements",
)

# Title case: lower-case, then upper-case the first character and every
# character after one that is neither a letter nor a digit.
_TITLE = (
    "array_to_string(list_transform(range(1, length(lower({c})) + 1), "
    "lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substr(lower({c}), i - 1, 1), '[\\p{{L}}\\p{{N}}]') "
    "THEN upper(substr(lower({c}), i, 1)) ELSE substr(lower({c}), i, 1) END), '')"
)


def _read(name: str) -> str:
    text = resources.files("lodestar.plans").joinpath("sql", f"{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def sql(name: str) -> str:
    """The oracle SQL of ``name`` with every referenced query inlined."""
    text = _read(name)
    text = re.sub(r"<<tc:(\w+)>>", lambda m: _TITLE.format(c=m.group(1)), text)
    return re.sub(r"<<(\w+)>>", lambda m: sql(m.group(1)), text)


def all_sql() -> dict[str, str]:
    return {n: sql(n) for n in NAMES}
