"""Exact duplicates: counting quotient filters find repeated fingerprints,
and only the texts behind those are compared in full."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.session import materialize

#: Fingerprints that a task gathers before it sends its filters on, and that a merged region holds on average.
BATCH, REGION = 1 << 20, 1 << 21
_FILTER = "region int, quotient_bits int, occupied binary, remainders binary, counts binary"


def build_filter(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """A counting quotient filter of sorted, distinct 64-bit fingerprints.

    The upper bits, the quotient, are not stored: ``occupied`` has the number
    of slots of each quotient, and slots hold the lower bits, the remainder,
    in order, with a count.  There are about as many quotients as slots.
    """
    bits = max(1, len(fingerprints).bit_length() - 1)
    quotients = (fingerprints >> np.uint64(64 - bits)).astype(np.int64)
    return bits, np.bincount(quotients, minlength=1 << bits).astype(np.uint32), fingerprints & np.uint64((1 << (64 - bits)) - 1), counts


def read_filter(bits: int, occupied: np.ndarray, remainders: np.ndarray) -> np.ndarray:
    """The fingerprints of a filter, in order."""
    return np.repeat(np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits), occupied) | remainders


def merge_counts(fingerprints: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct fingerprints of several filters; the counts of equal ones are added up."""
    keys = np.concatenate(fingerprints)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(np.concatenate(counts)[order], first)


def _build(regions: int) -> Callable:
    """Filters of a partition's fingerprints, one for each region of their range."""

    def filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(batch.column(0).to_numpy().view(np.uint64))
            if sum(map(len, held)) >= BATCH:
                yield flush(held)
                held = []
        if sum(map(len, held)):
            yield flush(held)

    def flush(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(held), return_counts=True)
        region = ((keys >> np.uint64(32)) * np.uint64(regions) >> np.uint64(32)).astype(np.int32)
        cuts = np.concatenate([[0], np.flatnonzero(region[1:] != region[:-1]) + 1, [len(region)]])
        rows = [(int(region[a]), *build_filter(keys[a:b], counts[a:b])) for a, b in zip(cuts[:-1], cuts[1:])]
        columns = [[x if isinstance(x, int) else x.tobytes() for x in column] for column in zip(*rows)]
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[2:])],
            ["region", "quotient_bits", "occupied", "remainders", "counts"],
        )

    return filters


def _repeated(filters: pa.Table) -> pa.Table:
    """Fingerprints that a region's merged filters count more than once."""
    rows = filters.to_pylist()
    keys, counts = merge_counts(
        [read_filter(r["quotient_bits"], np.frombuffer(r["occupied"], np.uint32), np.frombuffer(r["remainders"], np.uint64)) for r in rows],
        [np.frombuffer(r["counts"], np.int64) for r in rows],
    )
    return pa.table({"fingerprint": keys[counts > 1].view(np.int64)})


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A row per document: its id, the id that stays of its group of identical
    texts (the largest: ``keep_id``), the ``group_size``, whether the row is
    ``kept``, and the SHA-256 of its text.

    A null text counts as empty.  Ids may repeat: every row with the id that
    stays is kept.  Null ids are smaller than all others; a group that has no
    other keeps all its rows.  Other columns are ignored.

    Hot groups are counted before each shuffle, and texts that occur once are
    never shuffled.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    regions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), docs.count() // REGION)
    prints = docs.select(F.xxhash64("text").alias("fingerprint"))
    filters = prints.mapInArrow(_build(regions), _FILTER)
    repeated = materialize(filters.groupBy("region").applyInArrow(_repeated, "fingerprint bigint"), "repeated")

    suspects = docs.join(repeated, F.xxhash64("text") == F.col("fingerprint"), "left_semi")
    same = suspects.groupBy("text").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")).filter("group_size > 1")
    groups = materialize(same.select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"), "groups")

    found = docs.select("id", F.sha2("text", 256).alias("text_sha256")).join(groups, "text_sha256", "left")
    alone = F.col("group_size").isNull()
    return found.select(
        F.col("id").alias(id_col),
        F.when(alone, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (alone | F.col("keep_id").isNull() | F.coalesce(F.col("id") == F.col("keep_id"), F.lit(False))).alias("kept"),
        "text_sha256",
    )
