"""Row-level cleansing operators: line deduplication, keep-latest, deletes.

Every operator is a DataFrame -> DataFrame function; none triggers a job.
In-place ``UPDATE``/``DELETE`` statements of a warehouse become projections
and null-safe filters that Catalyst fuses into one stage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.functions.dates import epoch_micros

LANDING = ("src_file", "src_line", "loaded_at")


def dedupe_lines(df: DataFrame, line: Sequence[str] = ("src_file", "src_line"), loaded: str = "loaded_at") -> DataFrame:
    """One row per delivered file line, the copy with the earliest load time.

    Copies of a line loaded at the same time are identical, so taking the
    minimum of a struct that starts with the load time keeps one whole copy.
    This is an aggregate, not a window: the map side already collapses the
    copies it sees, so a file delivered many times never piles up in one task.
    Rows are sorted for it, by a hash of the line first: names of delivered
    files start alike, so comparing them for each pair of rows takes far longer.
    """
    others = [c for c in df.columns if c not in line and c != loaded]
    best = F.min(F.struct(F.col(loaded), *[F.col(c) for c in others])).alias("_best")
    return df.groupBy(F.xxhash64(*line), *line).agg(best).select(
        *[F.col(f"_best.{c}").alias(c) if c not in line else F.col(c) for c in df.columns]
    )


@dataclass(frozen=True)
class Order:
    """One term of an ordering: column, descending?, NULLs last?"""

    column: str
    descending: bool = False
    nulls_last: bool = True


def _string_desc_key(c: Column) -> Column:
    """A key whose ascending order is the descending order of the string:
    negated code points closed by a terminator above every negated value."""
    chars = F.split(c, "")
    neg = F.transform(F.filter(chars, lambda x: F.length(x) > 0), lambda x: -F.ascii(x))
    return F.concat(neg, F.array(F.lit(1)))


def _ascending_key(df: DataFrame, o: Order) -> list[Column]:
    c = F.col(o.column)
    dtype = df.schema[o.column].dataType
    if not o.descending:
        key = c
    elif isinstance(dtype, (T.DateType,)):
        key = -F.unix_date(c)
    elif isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        key = -epoch_micros(c.cast("timestamp_ntz"))
    elif isinstance(dtype, T.StringType):
        key = _string_desc_key(c)
    elif isinstance(dtype, T.BooleanType):
        key = ~c
    else:
        key = -c
    # In an ascending sort a False flag comes first: NULLs last means the
    # flag is "is NULL", NULLs first means "is not NULL".
    flag = c.isNull() if o.nulls_last else c.isNotNull()
    return [flag, key]


def order_key(df: DataFrame, order: Sequence[Order]) -> Column:
    """A struct that is smallest on the first row of ``df`` under ``order``."""
    return F.struct(*[k for o in order for k in _ascending_key(df, o)])


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Order]) -> DataFrame:
    """One row per key: the first row under ``order`` (a ROW_NUMBER() = 1
    filter), written as a minimum-by aggregate over an ordering struct.

    The aggregate combines rows map-side before the shuffle, so a key that
    holds a large share of the table costs one row per map task instead of
    one task holding the whole group.  NULL keys form one group.
    """
    cols = list(df.columns)
    payload = F.struct(*[F.col(c) for c in cols if c not in keys])
    best = F.min_by(payload, order_key(df, order)).alias("_best")
    return df.groupBy(*keys).agg(best).select(
        *[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in cols]
    )


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """``DELETE WHERE p``: rows where ``p`` is NULL are kept, as in SQL."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def map_codes(code: Column | str, mapping: dict, position: int) -> Column:
    """Attribute number ``position`` of the mapping entry for ``code``;
    NULL for an unknown code.  The mapping is a small literal table."""
    code = F.col(code) if isinstance(code, str) else code
    expr = None
    for k, vals in mapping.items():
        expr = F.when(code == k, F.lit(vals[position])) if expr is None else expr.when(code == k, F.lit(vals[position]))
    return expr


def patch_by_key(df: DataFrame, key: str, patches: dict, types: dict) -> DataFrame:
    """Overwrite chosen cells for chosen keys, even when not NULL."""
    if not patches:
        return df
    out = {}
    for c in {c for p in patches.values() for c in p}:
        expr = F.col(c)
        for k, p in patches.items():
            if c in p:
                expr = F.when(F.col(key) == k, F.lit(p[c]).cast(types[c])).otherwise(expr)
        out[c] = expr
    return df.withColumns(out)


def drop_invalid_keys(df: DataFrame, col: str, tokens: Sequence[str] = ("undefined", "nan", "error")) -> DataFrame:
    """Delete rows whose key is NULL, one of ``tokens`` in any case, or a
    number."""
    c = F.col(col)
    return delete_where(df, c.isNull() | F.lower(c).isin(list(tokens)) | c.try_cast("decimal(38,10)").isNotNull())
