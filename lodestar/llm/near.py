"""Near-duplicate documents by fast similarity sketches, banding and exact verification."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.words import WHITE_SPACE, byte_values, hash_runs, hash_words, mix, slices
from lodestar.operators.graph import component_labels
from lodestar.session import materialize

#: Two documents at the threshold share each band with a probability of BAND_SHARED
#: at most, and share none of all bands with one of MISSED at most.
BAND_SHARED, MISSED = 0.325, 2e-7
#: Documents, and shingles, that one block of a cluster holds on average at most.
BLOCK_DOCS, BLOCK_SHINGLES = 128, 1 << 20

_VALUES = byte_values(WHITE_SPACE)
_EMPTY = np.uint64(2**64 - 1)


def banding(similarity: int) -> tuple[int, int]:
    """(bands, rows): into how many bands of how many coordinates sketches are
    cut, for a threshold in percent.  Thresholds above 85 are banded like 85."""
    least = min(similarity, 85) / 100
    rows = math.ceil(math.log(BAND_SHARED, least))
    return math.ceil(math.log(MISSED, 1 - least**rows)), rows


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(bounds, hashes): the sorted distinct shingles of text ``i`` are
    ``hashes[bounds[i]:bounds[i + 1]]``.  A text of fewer words than ``width``
    has one shingle, all its words; one without words has none."""
    edges, words = hash_words(texts, _VALUES)
    runs = hash_runs(words, width)
    sets = []
    for a, b in zip(edges[:-1], edges[1:]):
        if b - a >= width:
            own = np.sort(runs[a : b - width + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            sets.append(hash_runs(words[a:b], int(b - a)) if b > a else np.empty(0, np.uint64))
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)])
    return bounds, np.concatenate([np.empty(0, np.uint64), *sets])


def sketch(bounds: np.ndarray, shingles: np.ndarray, size: int) -> np.ndarray:
    """Fast similarity sketches, one row of ``size`` coordinates per set that isn't empty.

    In each of the first ``size`` rounds every shingle falls into one random
    bin; in round ``size + j`` all fall into bin ``j``, so that every bin
    fills.  A bin keeps the smallest value of the first round that reached it,
    and a set stops once its bins are full.  Two sets agree on a coordinate
    with a probability equal to their Jaccard similarity.
    """
    counts = np.diff(bounds)
    out = np.full((len(counts), size), _EMPTY)
    open_sets = np.flatnonzero(counts)
    for turn in range(2 * size):
        if not len(open_sets):
            break
        if turn == 0 or len(open_sets) < len(set_counts):
            set_counts = counts[open_sets]
            own = np.repeat(open_sets, set_counts)
            begins = np.cumsum(set_counts) - set_counts
            at = np.arange(len(own)) + np.repeat(bounds[open_sets] - begins, set_counts)
            values = shingles[at]
        h = mix(values + np.uint64((turn + 1) * 0xD1342543DE82EF95 % 2**64))
        ranked = (h >> np.uint64(12)) | np.uint64(turn << 52)
        if turn < size:
            bins = ((h & np.uint64(0xFFFFFFFF)) * np.uint64(size)) >> np.uint64(32)
            np.minimum.at(out.reshape(-1), own * size + bins.astype(np.int64), ranked)
        else:
            column = out[open_sets, turn - size]
            out[open_sets, turn - size] = np.minimum(column, np.minimum.reduceat(ranked, begins))
        open_sets = open_sets[(out[open_sets] == _EMPTY).any(axis=1)]
    return out[counts > 0]


def _signatures(width: int, bands: int, rows: int) -> Callable:
    """Per text: its number of shingles, two hashes of the whole set, and a key per band."""

    @F.arrow_udf("n bigint, set_a bigint, set_b bigint, bands array<bigint>")
    def signatures(texts: pa.Array) -> pa.Array:
        parts = []
        for some in slices(texts):
            bounds, shingles = shingle_sets(some, width)
            counts = np.diff(bounds)
            full = counts > 0
            begins = bounds[:-1][full]
            set_a = np.zeros(len(counts), np.uint64)
            set_b = set_a.copy()
            keys = np.empty((0, bands), np.uint64)
            if full.any():
                set_a[full] = np.add.reduceat(mix(shingles), begins)
                set_b[full] = np.add.reduceat(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), begins)
                sketches = sketch(bounds, shingles, bands * rows).reshape(-1, bands, rows)
                keys = np.tile(np.arange(bands, dtype=np.uint64), (len(sketches), 1))
                for r in range(rows):
                    keys = mix(keys + sketches[:, :, r])
            ends = np.concatenate([[0], np.cumsum(full) * bands]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1).view(np.int64)))
            parts.append(pa.StructArray.from_arrays([pa.array(counts), pa.array(set_a.view(np.int64)), pa.array(set_b.view(np.int64)), lists], ["n", "set_a", "set_b", "bands"]))
        return pa.concat_arrays(parts)

    return signatures


def _sets(width: int) -> Callable:
    @F.arrow_udf("array<bigint>")
    def sets(texts: pa.Array) -> pa.Array:
        parts = []
        for some in slices(texts):
            bounds, shingles = shingle_sets(some, width)
            parts.append(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(shingles.view(np.int64))))
        return pa.concat_arrays(parts)

    return sets


def _overlaps(bounds: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of every two of a few sets, as a matrix."""
    n = len(bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(bounds))
    order = np.argsort(shingles, kind="stable")
    ranked, owner = shingles[order], owner[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1  # a shingle of one set adds nothing
    column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
    out = np.zeros((n, n))
    step = max(1, (1 << 22) // n)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, [at, at + step])
        has = np.zeros((n, step), np.float32)
        has[owner[a:b], column[a:b] - at] = 1
        out += has @ has.T
    return out


def _links(similarity: int) -> Callable:
    """Within each unit (two blocks of a cluster), a star for every group of linked documents."""

    def links(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cluster", "ascending"), ("i", "ascending"), ("j", "ascending"), ("v", "ascending")]).combine_chunks()
        keys = np.stack([table[c].to_numpy() for c in ("cluster", "i", "j")])
        cuts = np.concatenate([[0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1, [table.num_rows]])
        ids = table["v"].to_numpy()
        sets = table["shingles"].combine_chunks()
        sets = sets.chunk(0) if isinstance(sets, pa.ChunkedArray) else sets
        edges, values = sets.offsets.to_numpy(), sets.values.to_numpy()
        found = [np.empty((0, 2), np.int64)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            bounds = edges[a : b + 1]
            both = _overlaps(bounds - bounds[0], values[bounds[0] : bounds[-1]])
            n = np.diff(bounds)
            linked = 100 * both >= similarity * (n[:, None] + n[None, :] - both)
            np.fill_diagonal(linked, True)
            root = np.arange(b - a)
            while True:
                near = np.where(linked, root[None, :], b - a).min(axis=1)
                near = near[near]
                if (near == root).all():
                    break
                root = near
            found.append(np.stack([ids[a:b], ids[a:b][root]], axis=1)[root != np.arange(b - a)])
        found = np.concatenate(found)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return links


def near_duplicates(docs: DataFrame, similarity: int = 85, width: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents that chains of near-duplicate links connect.

    Words are separated by ASCII white space, with A-Z lower-cased; a
    document's set holds its distinct runs of ``width`` words.  Two documents
    are linked if their sets' Jaccard similarity is at least ``similarity``
    percent (1 to 100).  Returns a row per input row: the id, ``n_shingles``,
    ``component_id`` (the smallest id that links reach) and ``kept`` (true on
    the row that stands for its group).

    Documents with equal sets are merged first, by a combined minimum.  The
    others meet in band buckets; buckets only propose clusters, whose members
    are then compared once, by their whole sets, in blocks spread over tasks,
    so that no pair is written out, and none of a cluster is skipped.

    Null, empty and blank texts are linked with nothing.  A row with a null id
    is linked with nothing, has a null component and is kept.  Rows that share
    an id count as one document.  Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("bigint").alias("v"), F.col(text_col).alias("text"))
    seen = materialize(docs.select("v", _signatures(width, *banding(similarity))("text").alias("s")).select("v", "s.*"), "sketches")
    usable = seen.filter("v IS NOT NULL AND n > 0")
    least = usable.groupBy("set_a", "set_b").agg(F.min(F.struct("v", "n", "bands")).alias("first"))
    classes = materialize(least.select("set_a", "set_b", "first.*"), "classes")

    banded = classes.select("v", F.explode("bands").alias("bucket"))
    hubs = materialize(banded.groupBy("bucket").agg(F.min("v").alias("hub"), F.max("v").alias("last")).filter("hub < last").select("bucket", "hub"), "hubs")
    near = banded.join(hubs, "bucket").filter("v != hub").select(F.col("v").alias("a"), F.col("hub").alias("b"))
    clusters = materialize(component_labels(near).join(classes.select("v", "n"), "v"), "clusters")

    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("n") / BLOCK_SHINGLES))
    sizes = materialize(clusters.groupBy("label").agg(blocks.cast("int").alias("blocks"), F.sum("n").alias("shingles")), "sizes")
    total = sizes.agg(F.coalesce(F.sum(F.col("shingles") * F.col("blocks")), F.lit(0))).first()[0]
    packs = max(8 * int(spark.conf.get("spark.sql.shuffle.partitions")), total // BLOCK_SHINGLES)
    members = clusters.join(sizes, "label").select("v", F.col("label").alias("cluster"), "blocks", _spread(F.col("v"), F.col("blocks")).alias("block"))
    whole = docs.join(members, "v").select("v", "cluster", "blocks", "block", _sets(width)("text").alias("shingles"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    units = whole.select("v", "cluster", "block", "shingles", other).select(
        "v", "cluster", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "shingles"
    )
    packed = units.groupBy(_spread(F.struct("cluster", "i", "j"), F.lit(packs)).alias("pack"))
    links = packed.applyInArrow(_links(similarity), "a bigint, b bigint")

    labels = materialize(component_labels(links), "components")
    named = classes.join(labels, "v", "left").select("set_a", "set_b", F.coalesce("label", "v").alias("component"))
    found = seen.join(materialize(named, "named"), ["set_a", "set_b"], "left")
    component = F.when(F.col("v").isNotNull(), F.coalesce("component", "v"))
    return found.select(
        F.col("v").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(F.col("v") == component, F.lit(True)).alias("kept")
    )


def _spread(key: Column, over: Column) -> Column:
    return F.pmod(F.xxhash64(key), over).cast("int")
