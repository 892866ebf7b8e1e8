"""Business constants and the two cleaning presets.

Every domain-specific value the pipeline relies on lives here, so operators
stay generic and a data team can change a rule in one place.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field, replace

# Run date used by the gold layer and the KPIs when the caller gives none.
# Ages, tenures and the calendar's upper bound are computed against it.
DEFAULT_AS_OF = _dt.date(2025, 9, 30)

# Values that mean "no data" in a delivered text field, compared after
# trimming and lower-casing.  A NULL field is missing as well.
JUNK_TOKENS = ("", "null", "nan", "undefined", "unknown", "error", "???", "-9999", "999999999")

# Product catalogue: product id -> (product type, product name), lower case.
PRODUCT_CATALOGUE = {
    "P001": ("term deposit", "saver premium"),
    "P002": ("savings account", "saver basic"),
    "P003": ("term credit card", "rewards plus"),
    "P004": ("term home loan", "variable home loan"),
    "P005": ("term premium account", "membership premium"),
}

# A valid customer id: 'C' followed by exactly nine digits.
CUSTOMER_ID_PATTERN = r"^C[0-9]{9}$"

# Amounts that mark a placeholder rather than a real balance or liability.
BALANCE_SENTINELS = (-9999,)
LIABILITY_SENTINELS = (-9999, 999999999)

# Promotion types with their own column in the promotion mix pivot.
PROMOTION_TYPES = ("app", "sms", "social", "email", "push")

# Age bands used by segment reports: (label, lowest age, highest age).
AGE_BANDS = (
    ("<25", None, 24),
    ("25-34", 25, 34),
    ("35-44", 35, 44),
    ("45-54", 45, 54),
    ("55-64", 55, 64),
    ("65+", 65, None),
)

# Products that together mark an "upgraded" customer.
UPGRADE_PRODUCTS = ("P002", "P001")

# Product type of the credit card in the product dimension.
CARD_PRODUCT_TYPE = "Term Credit Card"


@dataclass(frozen=True)
class CleaningRules:
    """Parameters of the silver layer.

    ``corrected`` (the default) follows the documented intent of each step;
    ``as_written`` reproduces what the legacy warehouse rules literally
    do, quirks included, for side-by-side comparison.
    """

    # Day-first layouts, with optional time, are tried before anything else.
    date_layouts: tuple[str, ...] = ("d/M/yyyy H:mm", "d/M/yyyy", "yyyy-M-d", "yyyy/M/d", "d-M-yyyy")
    junk_tokens: tuple[str, ...] = JUNK_TOKENS
    # Extra tokens nulled in the text attributes; gender keeps 'other'.
    other_is_junk: bool = True
    gender_keeps_other: bool = True
    customer_id_pattern: str = CUSTOMER_ID_PATTERN
    amount_scale: int = 2
    campaign_patches: dict = field(default_factory=dict)


CORRECTED = CleaningRules()

# The legacy rules: month-first timed dates, text ordering of "latest",
# raw-key deduplication, no cents, 'other' nulled for every attribute
# including gender, format-less parsing of campaign and contact dates, and
# fixed patches for three campaigns.  Customer IDs have three digits there, so
# nine-digit ones are rejected.
AS_WRITTEN = replace(
    CORRECTED,
    date_layouts=("yyyy-M-d", "yyyy/M/d", "d/M/yyyy", "d-M-yyyy", "M/d/yyyy H:mm"),
    junk_tokens=("nan", "999999999", "-9999", "???", "undefined", "unknown", "other", "error"),
    gender_keeps_other=False,
    customer_id_pattern=r"^C[0-9]{3}$",
    amount_scale=0,
    campaign_patches={
        "CC2025": {"launch_date": "2025-01-05"},
        "SAV2025": {"launch_date": "2024-12-25"},
        "UPG2025": {"budget": "57839.00", "channel": "app, sms"},
    },
)
