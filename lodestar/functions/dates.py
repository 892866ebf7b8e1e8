"""Column expressions for date text, date keys and ages.

Delivered dates come in several layouts.  A layout such as ``d/M/yyyy H:mm``
accepts a fixed set of text shapes (day, month and hour take one or two
digits, the year four, minutes two); the numbers of a matching text are
re-assembled into ISO order and validated strictly by a cast, so an
impossible day such as 31/2/2025 becomes NULL instead of rolling over.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout tokens: (role, allowed digit counts).
_TOKENS = {
    "yyyy": ("year", (4,)),
    "dd": ("day", (2,)),
    "d": ("day", (1, 2)),
    "MM": ("month", (2,)),
    "M": ("month", (1, 2)),
    "HH": ("hour", (2,)),
    "H": ("hour", (1, 2)),
    "mm": ("minute", (2,)),
}

_TOKEN = re.compile("yyyy|dd|d|MM|M|HH|H|mm|.")


def compile_layout(layout: str) -> tuple[list[str], list[str]]:
    """A layout like ``d/M/yyyy H:mm`` as (every text shape it accepts, with
    each digit written as 9; the roles of its numbers in order)."""
    shapes, roles = [""], []
    for tok in _TOKEN.findall(layout):
        if tok in _TOKENS:
            role, widths = _TOKENS[tok]
            roles.append(role)
            shapes = [s + "9" * w for s in shapes for w in widths]
        else:
            shapes = [s + tok for s in shapes]
    return shapes, roles


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _shape(text: Column) -> Column:
    return F.regexp_replace(text, "[0-9]", "9")


def layout_matches(c: Column | str, layout: str) -> Column:
    """True when the trimmed text has the shape of ``layout``."""
    shapes, _ = compile_layout(layout)
    return _shape(F.trim(_col(c))).isin(shapes)


def _time_pattern(role: str, widths: tuple[int, ...]) -> str:
    if role == "minute":
        return "[0-5][0-9]"
    return "(?:[01]?[0-9]|2[0-3])" if 1 in widths else "(?:[01][0-9]|2[0-3])"


def _layout_pattern(layout: str) -> tuple[str, list[str]]:
    """A layout as a regular expression whose groups are the parts of the date;
    the roles of its groups in order.  Impossible times of day don't match."""
    pattern, roles = "", []
    for tok in _TOKEN.findall(layout):
        role, widths = _TOKENS.get(tok, (None, ()))
        if role is None:
            pattern += re.escape(tok)
        elif role in ("hour", "minute"):
            pattern += _time_pattern(role, widths)
        else:
            roles.append(role)
            pattern += f"([0-9]{{{min(widths)},{max(widths)}}})"
    return pattern, roles


def _read_any(c: Column, layouts: Sequence[str]) -> Column:
    """Date of a text in one of ``layouts``, of which no two accept the same text."""
    patterns, roles = zip(*[_layout_pattern(layout) for layout in layouts])
    groups = list(enumerate(sum(roles, []), 1))
    # Groups of layouts that don't match are empty, and so are all of an unreadable text.
    iso = "-".join("".join(f"${i}" for i, r in groups if r == role) for role in ("year", "month", "day"))
    return F.regexp_replace(c, rf"(?s)^(?: *(?:{'|'.join(patterns)}) *|.*)\z", iso).try_cast("date")


def parse_layout(c: Column | str, layout: str) -> Column:
    """Date of the trimmed text read with ``layout``; NULL on any other shape
    or an impossible date or time of day.  The time of day is dropped."""
    return _read_any(_col(c), [layout])


def parse_date_text(c: Column | str, layouts: Sequence[str]) -> Column:
    """The first layout that reads the text wins; NULL when none does.

    Layouts that accept different texts share one regular expression, which
    puts the numbers into ISO order, so that a value costs one pass."""
    runs, taken = [[]], set()
    for layout in layouts:
        shapes = set(compile_layout(layout)[0])
        if taken & shapes:
            runs.append([])
            taken = set()
        runs[-1].append(layout)
        taken |= shapes
    return F.coalesce(*[_read_any(_col(c), run) for run in runs])


def date_key(d: Column | str) -> Column:
    """``yyyymmdd`` integer key of a date; NULL for NULL."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_to_date(k: Column | str) -> Column:
    """Inverse of :func:`date_key`."""
    k = _col(k)
    return F.make_date(
        (k / 10000).cast("int"), ((k % 10000) / 100).cast("int"), (k % 100).cast("int")
    )


def completed_years(d: Column | str, as_of: _dt.date | Column) -> Column:
    """Whole years from ``d`` to ``as_of``: the year difference, less one when
    the anniversary has not yet come.  NULL in gives NULL out; a 29 February
    birthday completes its year on 1 March in non-leap years."""
    d = _col(d)
    a = F.lit(as_of) if isinstance(as_of, _dt.date) else as_of
    not_yet = (F.month(a) * 100 + F.dayofmonth(a)) < (F.month(d) * 100 + F.dayofmonth(d))
    return (F.year(a) - F.year(d) - not_yet.cast("int")).cast("int")


def age_band(age: Column | str, bands) -> Column:
    """Label of the band holding ``age``; NULL for NULL."""
    age = _col(age)
    expr = None
    for label, lo, hi in bands:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (age >= lo)
        if hi is not None:
            cond = cond & (age <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(age.isNotNull(), expr)


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970 of a timestamp without zone, independent of the
    session time zone (used to order and negate load times)."""
    return F.timestamp_diff("MICROSECOND", F.lit(_dt.datetime(1970, 1, 1)).cast("timestamp_ntz"), _col(ts))
