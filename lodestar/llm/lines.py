"""Remove lines that many documents repeat, with levelled sorted runs of line hashes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.session import materialize

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BLANKS = " \t\n\v\f\r"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z, and nothing else, lower-cased."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def line_keys(text: Column, min_chars: int) -> Column:
    """Per line a 16-byte hash of its key: blanks stripped at both ends, A-Z
    lower-cased.  Lines whose key is shorter than ``min_chars`` get null."""
    keys = F.transform(F.split(ascii_lower(text), "\n"), lambda line: F.btrim(line, F.lit(_BLANKS)))
    return F.transform(keys, lambda key: F.when(F.length(key) >= min_chars, F.unhex(F.md5(key))))


class LineRuns:
    """How many documents hold each line, and the largest id among them, kept
    as sorted runs on levels.

    A batch adds one run to the first level.  Once a level has ``fanout``
    runs, they are merged into one run of the next, so that a line is
    rewritten once a level, and a lookup reads few runs.
    """

    def __init__(self, fanout: int = 4):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def add(self, batch: DataFrame) -> None:
        """``batch``: a row (line, id) for each distinct line of each document."""
        run = _sorted_run(batch.groupBy("line").agg(F.count("*").alias("docs"), F.max("id").alias("last")))
        for level in self.levels:
            level.append(run)
            if len(level) < self.fanout:
                return
            run = _sorted_run(_merged(level))
            level.clear()
        self.levels.append([run])

    def repeated(self, min_docs: int) -> DataFrame:
        """Lines that at least ``min_docs`` documents hold, over all runs."""
        runs = [run for level in self.levels for run in level]
        return _merged(runs).filter(F.col("docs") >= min_docs)


def _merged(runs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, runs).groupBy("line").agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))


def _sorted_run(lines: DataFrame) -> DataFrame:
    return materialize(lines.sortWithinPartitions("line"), "line-run")


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold,
    except in the document with the largest id among them; ``n_lines`` (before)
    and ``n_dropped`` are added, or replace columns of these names.

    Lines are compared by key, see line_keys; shorter ones always stay.  A
    null text becomes empty, which is one empty line.  Every row counts as a
    document, repeated rows too, and all rows with the largest id keep the
    line.  A row with a null id counts, but loses nothing.

    Documents go into the runs in ``batches``.  Counts are complete only
    after the last one, so all lines are joined with the runs then, and each
    document takes the positions of its dropped lines.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("version"), line_keys(text, min_chars).alias("lines"))
    keyed = materialize(keyed.filter(F.exists("lines", lambda line: line.isNotNull())), "line-keys")
    runs = LineRuns()
    for i in range(batches):
        batch = keyed.filter(F.pmod(F.xxhash64("id"), F.lit(batches)) == i)
        runs.add(batch.select("id", F.explode(F.array_compact(F.array_distinct("lines"))).alias("line")))
    repeated = materialize(runs.repeated(min_docs), "repeated-lines")

    placed = keyed.select("id", "version", F.posexplode("lines").alias("position", "line")).filter("line IS NOT NULL")
    lost = placed.join(repeated, (placed.line == repeated.line) & (placed.id < repeated.last), "left_semi")
    lost = materialize(lost.groupBy("id", "version").agg(F.collect_set("position").alias("lost")), "lost-lines")

    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("row_id"), text.alias("old"))
    found = rows.join(lost, (F.col("row_id") == F.col("id")) & (F.xxhash64("old") == F.col("version")), "left")
    lines = F.split("old", "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "lost")
    new = {
        text_col: F.when(F.col("lost").isNull(), F.col("old")).otherwise(F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n")),
        "n_lines": F.size(lines).cast("bigint"),
        "n_dropped": F.coalesce(F.size("lost"), F.lit(0)).cast("bigint"),
    }
    return found.select(*(new.pop(c, F.col("row")[c]).alias(c) for c in docs.columns), *(v.alias(k) for k, v in list(new.items())))
