"""Column-level building blocks (pure expressions, no jobs)."""

from lodestar.functions.dates import (
    age_band,
    completed_years,
    date_key,
    key_to_date,
    layout_matches,
    parse_date_text,
    parse_layout,
)
from lodestar.functions.numbers import checked_decimal, divide_half_up, parse_amount, percent_1dp
from lodestar.functions.text import clean_lower, clean_upper, is_junk, matches_fully, null_if_junk, title_case

__all__ = [
    "age_band",
    "checked_decimal",
    "clean_lower",
    "clean_upper",
    "completed_years",
    "date_key",
    "divide_half_up",
    "is_junk",
    "key_to_date",
    "layout_matches",
    "matches_fully",
    "null_if_junk",
    "parse_amount",
    "parse_date_text",
    "parse_layout",
    "percent_1dp",
    "title_case",
]
