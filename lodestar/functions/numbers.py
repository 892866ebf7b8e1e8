"""Column expressions for amounts and exact decimal ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(c: Column | str, scale: int = 2, precision: int = 12) -> Column:
    """Amount text such as ``139,314.00`` as ``decimal(precision, 2)``.

    Thousands commas are removed and the text is read as a decimal, never as
    a double, so ``NaN`` and ``Infinity`` are rejected and cents stay exact.
    ``scale`` is the number of decimals kept while reading (0 rounds cents
    away).  Non-numbers and values too large for the type give NULL.
    """
    text = F.regexp_replace(F.trim(_col(c)), ",", "")
    return text.try_cast(f"decimal(38,{scale})").try_cast(f"decimal({precision},2)")


def checked_decimal(c: Column | str, precision: int, scale: int, what: str) -> Column:
    """Cast to ``decimal(precision, scale)``, failing the job on overflow
    whatever the ANSI setting, so an oversized sum is never silently NULL."""
    c = _col(c)
    limit = F.lit(10 ** (precision - scale)).cast(f"decimal({precision - scale + 1},0)")
    return (
        F.when(
            c.isNotNull() & (F.abs(c) >= limit),
            F.raise_error(F.lit(f"{what} does not fit decimal({precision},{scale})")),
        )
        .otherwise(c)
        .cast(f"decimal({precision},{scale})")
    )


def floor_div(a: Column, b: Column) -> Column:
    """Exact integer division of non-negative longs (``a - a mod b`` is a
    multiple of ``b``, so the quotient is exact)."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def percent_1dp(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` rounded half up to one decimal, computed exactly
    with integers: a decimal or double quotient can land on the wrong side of
    a .x5 boundary (23 of 80 must give 28.8).  NULL when ``whole`` is 0."""
    p, w = _col(part).cast("long"), _col(whole).cast("long")
    tenths = F.when(w > 0, floor_div(p * 2000 + w, w * 2))
    return (tenths.cast("decimal(20,0)") / F.lit(10)).cast("decimal(4,1)")


def divide_half_up(num: Column | str, den: Column | str, scale: int, precision: int) -> Column:
    """``num / den`` rounded half up (ties away from zero) to ``scale``
    decimals, exactly.  ``num`` is a decimal with at most ``scale`` decimals,
    ``den`` a positive count.  NULL when ``den`` is 0 or either is NULL."""
    units = (_col(num) * F.lit(10**scale)).cast("decimal(38,0)").cast("long")
    d = _col(den).cast("long")
    q = floor_div(F.abs(units) * 2 + d, d * 2)
    signed = F.when(units < 0, -q).otherwise(q)
    return F.when(d > 0, (signed.cast("decimal(38,0)") / F.lit(10**scale)).cast(f"decimal({precision},{scale})"))
