"""Key recovery and imputation operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Partitions over which the rows of one key spread when they look up its mode.
MODE_SPREAD = 16


def salted_lookup(
    df: DataFrame, lookup: DataFrame, left_on: Sequence[Column], right_on: Sequence[str], needs: Column, spread: int = 1
) -> DataFrame:
    """Left join ``lookup`` onto the rows where ``needs`` holds, in a single
    pass over ``df``.

    Rows that need no lookup get NULL join keys plus a salt hashed from the
    whole row, so they spread over all partitions instead of hashing into
    the one partition every NULL key would share; they never match.  Rows
    that need the lookup carry one of ``spread`` salts and the lookup side is
    repeated for each, so a hot key's rows meet in that many partitions.
    """
    names = [f"_lk{i}" for i in range(len(left_on))]
    needs = F.coalesce(needs, F.lit(False))
    row = F.xxhash64(*[F.col(c) for c in df.columns])
    salt = F.when(needs, F.pmod(row, F.lit(spread))).otherwise(row)
    salts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(spread - 1).cast("long")))
    left = df.withColumns({n: F.when(needs, e) for n, e in zip(names, left_on)}).withColumn("_salt", salt)
    right = lookup.select(*[F.col(r).alias(n) for r, n in zip(right_on, names)], *[c for c in lookup.columns if c not in right_on]).withColumn("_salt", salts)
    return left.join(right, on=names + ["_salt"], how="left").drop(*names, "_salt")


def recover_key(df: DataFrame, key: str, match_on: Sequence[Column], flag: str | None = None) -> DataFrame:
    """Fill a NULL ``key`` with the smallest key of the rows that agree on all
    ``match_on`` expressions (none of them NULL).

    Donors are aggregated first (one row per match value, combined map-side)
    and joined once onto the rows that need a key (:func:`salted_lookup`).
    With ``flag`` set, a boolean column says whether the key was recovered.
    """
    names = [f"_m{i}" for i in range(len(match_on))]
    can_match = F.lit(True)
    for e in match_on:
        can_match = can_match & e.isNotNull()
    donors = (
        df.filter(F.col(key).isNotNull() & can_match)
        .select(*[e.alias(n) for e, n in zip(match_on, names)], F.col(key))
        .groupBy(*names)
        .agg(F.min(key).alias("_donor"))
    )
    needs = F.col(key).isNull() & can_match
    out = salted_lookup(df, donors, match_on, names, needs)
    cols = {key: F.coalesce(F.col(key), F.col("_donor"))}
    if flag:
        cols[flag] = F.col(key).isNull() & F.col("_donor").isNotNull()
    return out.withColumns(cols).drop("_donor")


def fill_from_group(df: DataFrame, key: str, cols: Sequence[str], provenance: bool = False) -> DataFrame:
    """Fill each NULL in ``cols`` with the smallest non-NULL value of the same
    ``key``; rows with a NULL key are left alone.

    Meant for tables already reduced to a bounded number of rows per key (a
    customer has at most one row per catalogue product), so one window over
    the key partitions costs a single shuffle and no join.  With
    ``provenance`` a ``_filled_<col>`` flag marks values that were filled.
    """
    w = Window.partitionBy(key)
    out = {}
    for c in cols:
        group_min = F.when(F.col(key).isNotNull(), F.min(c).over(w))
        out[c] = F.coalesce(F.col(c), group_min)
        if provenance:
            out[f"_filled_{c}"] = F.col(c).isNull() & group_min.isNotNull()
    return df.withColumns(out)


def most_frequent(df: DataFrame, col: str) -> DataFrame:
    """One-row DataFrame holding the most frequent non-NULL value of ``col``,
    ties to the smallest (empty when every value is NULL)."""
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .count()
        .orderBy(F.desc("count"), F.asc(col))
        .limit(1)
        .select(col)
    )


def fill_global_mode(df: DataFrame, col: str, provenance: bool = False) -> DataFrame:
    """Fill NULLs of ``col`` with its most frequent non-NULL value, counted
    per row.  The mode is a scalar subquery: a tiny grouped count, no join."""
    mode = most_frequent(df, col).scalar()
    out = {col: F.coalesce(F.col(col), mode)}
    if provenance:
        out[f"_mode_{col}"] = F.col(col).isNull() & mode.isNotNull()
    return df.withColumns(out)


def group_modes(df: DataFrame, key: str, col: str) -> DataFrame:
    """Per ``key``, the most frequent non-NULL ``col``, ties to the smallest.

    Counting (key, value) pairs is a map-side-combined aggregate, so a hot
    key costs one partial count per task; the ranking window then runs over
    the small counted table only."""
    counts = df.filter(F.col(key).isNotNull() & F.col(col).isNotNull()).groupBy(key, col).count()
    w = Window.partitionBy(key).orderBy(F.desc("count"), F.asc(col))
    return counts.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select(key, F.col(col).alias("_mode"))


def fill_group_mode(df: DataFrame, key: str, col: str) -> DataFrame:
    """Fill a NULL ``col`` with its key's most frequent value; a key with no
    value stays NULL.  Only rows that need the mode look it up, each key's in
    MODE_SPREAD parts."""
    modes = group_modes(df, key, col)
    needs = F.col(col).isNull() & F.col(key).isNotNull()
    out = salted_lookup(df, modes, [F.col(key)], [key], needs, MODE_SPREAD)
    return out.withColumn(col, F.coalesce(F.col(col), F.col("_mode"))).drop("_mode")
