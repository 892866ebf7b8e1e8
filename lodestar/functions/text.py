"""Column expressions for delivered text: junk detection, trimming, title case."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodestar.config import JUNK_TOKENS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_junk(c: Column | str, tokens: Iterable[str] = JUNK_TOKENS) -> Column:
    """True when the trimmed, lower-cased value is a junk token; False for NULL."""
    return F.coalesce(F.lower(F.trim(_col(c))).isin(list(tokens)), F.lit(False))


def null_if_junk(c: Column | str, tokens: Iterable[str] = JUNK_TOKENS) -> Column:
    """The value itself, or NULL when it is a junk token."""
    c = _col(c)
    return F.when(~is_junk(c, tokens), c)


def clean_lower(c: Column | str, tokens: Iterable[str] = JUNK_TOKENS) -> Column:
    """Trimmed, lower-cased text; NULL when junk."""
    c = F.lower(F.trim(_col(c)))
    return F.when(~c.isin(list(tokens)), c)


def clean_upper(c: Column | str, tokens: Iterable[str] = JUNK_TOKENS) -> Column:
    """Trimmed, upper-cased text; NULL when junk."""
    raw = F.trim(_col(c))
    return F.when(~F.lower(raw).isin(list(tokens)), F.upper(raw))


def matches_fully(c: Column | str, pattern: str) -> Column:
    """Whole-value regex match.  ``rlike`` matches substrings, so the pattern
    must be anchored; a trailing ``$`` would also accept a final newline, so
    ``\\z`` is used instead."""
    p = pattern
    if not p.startswith("^"):
        p = "^" + p
    if p.endswith("$"):
        p = p[:-1]
    return _col(c).rlike(p + r"\z")


def upper_text(c: Column | str) -> Column:
    """Upper case that keeps one letter per letter: the sharp s becomes the
    capital sharp s (U+1E9E) instead of 'SS', so a name typed in capitals
    ('AẞYSPE') equals the same name in mixed case ('Aßyspe') upper-cased."""
    return F.upper(F.replace(_col(c), F.lit("ß"), F.lit("ẞ")))


def title_case(c: Column | str) -> Column:
    """Lower-case the text, then upper-case its first character and every
    letter that follows a character that is neither a letter nor a digit
    ('app, sms' gives 'App, Sms'; 'email,app' gives 'Email,App').

    Spark's ``initcap`` only breaks on blanks, so the text is split after
    every delimiter, each piece capitalised, and the pieces joined again —
    all JVM-side higher-order functions, no Python.
    """
    lowered = F.lower(_col(c))
    pieces = F.split(lowered, r"(?<=[^\p{L}\p{N}])")
    capped = F.transform(pieces, lambda p: F.concat(upper_text(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
    return F.when(lowered.isNotNull(), F.array_join(capped, ""))
