"""Find passages of benchmark items in documents by winnowed fingerprints.

Both sides keep the smallest hash of FINGERPRINT_WORDS-word runs in every
sliding window, which guarantees that any shared passage of ``window`` words
shares a fingerprint.  Fingerprints are joined, and each one found is extended
to the windows around it, which are compared word by word.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.words import NOT_ALPHANUMERIC, byte_values, hash_runs, hash_words, mix, slices
from lodestar.session import materialize

FINGERPRINT_WORDS = 5
#: Benchmark text that tasks hold at once.  A larger benchmark is taken in as
#: many passes over the documents as it needs.
PASS_BYTES = 64 << 20

_VALUES = byte_values(NOT_ALPHANUMERIC)
_FOUND = "n_words bigint, hits array<struct<start:int,end:int>>, items array<string>"


def winnow(runs: np.ndarray, width: int) -> np.ndarray:
    """Positions of the values that are smallest in any ``width`` consecutive ones."""
    n = len(runs) - width + 1
    if n <= 0:
        return np.empty(0, np.int64)
    least = runs[:n].copy()
    for i in range(1, width):
        np.minimum(least, runs[i : i + n], out=least)
    chosen = np.zeros(len(runs), bool)
    for i in range(width):
        chosen[i : i + n] |= runs[i : i + n] == least
    return np.flatnonzero(chosen)


@dataclass
class Runs:
    """Distinct word runs of items: sorted hashes, one place of each, and the set of items that hold it."""

    known: np.ndarray
    places: np.ndarray
    groups: np.ndarray
    owners: list[np.ndarray]


@dataclass
class Fingerprints:
    """Items' words in one array, the fingerprints of those that have whole
    windows, and the runs that count as a find by their width."""

    names: list[str]
    words: np.ndarray
    prints: np.ndarray
    runs: dict[int, Runs]


def fingerprints(names: list[str], texts: list[str | None], window: int) -> Fingerprints:
    """Items of fewer than ``window`` words have no fingerprints; all their words are one run."""
    edges, words = hash_words(pa.array(texts, pa.string()), _VALUES)
    sizes = np.diff(edges)
    k = min(FINGERPRINT_WORDS, window)
    grams = hash_runs(words, k)
    long = [a + winnow(grams[a : b - k + 1], window - k + 1) for a, b in zip(edges[:-1], edges[1:]) if b - a >= window]
    prints = np.unique(grams[np.concatenate(long)]) if long else np.empty(0, np.uint64)
    runs = {}
    for width in np.unique(np.minimum(sizes[sizes > 0], window)).tolist():
        own = np.flatnonzero(sizes >= window if width == window else sizes == width)
        counts = sizes[own] - width + 1
        starts = np.arange(counts.sum()) + np.repeat(edges[own] - np.cumsum(counts) + counts, counts)
        runs[width] = _distinct_runs(hash_runs(words, width)[starts], starts, np.repeat(own, counts))
    return Fingerprints(names, words, prints, runs)


def _distinct_runs(runs: np.ndarray, starts: np.ndarray, own: np.ndarray) -> Runs:
    order = np.argsort(runs, kind="stable")
    runs, starts, own = runs[order], starts[order], own[order]
    new = np.concatenate([[True], runs[1:] != runs[:-1]])
    once = new | np.concatenate([[True], own[1:] != own[:-1]])
    runs, starts, own, new = runs[once], starts[once], own[once], new[once]
    begins = np.flatnonzero(new)
    sets = np.add.reduceat(mix(own.astype(np.uint64) + np.uint64(1)), begins)
    _, first, groups = np.unique(sets, return_index=True, return_inverse=True)
    ends = np.append(begins[1:], len(runs))
    return Runs(runs[begins], starts[begins], groups.astype(np.int32), [own[begins[i] : ends[i]] for i in first])


def _occurrences(words: np.ndarray, edges: np.ndarray, item: Fingerprints, window: int) -> tuple[np.ndarray, list[set[int]]]:
    """How many found runs cover each word more than the word before it, and each text's items.

    A joined fingerprint is extended to the windows around it, and each window
    is looked up once, however often it or its words repeat on either side.
    """
    cover, items = np.zeros(len(words) + 1, np.int64), [set() for _ in edges[1:]]
    for width, known in item.runs.items():
        starts = _near_fingerprints(words, item.prints, window) if width == window else np.arange(max(0, len(words) - width + 1))
        text = np.searchsorted(edges, starts, "right") - 1
        inside = starts + width <= edges[text + 1]
        starts, text = starts[inside], text[inside]
        at, found = _look_up(known.known, hash_runs(words, width)[starts])
        starts, text, at = starts[found], text[found], at[found]
        same = np.ones(len(starts), bool)
        for i in range(width):
            same &= words[starts + i] == item.words[known.places[at] + i]
        starts, text, at = starts[same], text[same], at[same]
        cover += np.bincount(starts, minlength=len(cover)) - np.bincount(starts + width, minlength=len(cover))
        for t, group in np.unique(np.stack([text, known.groups[at]]), axis=1).T.tolist():
            items[t].update(known.owners[group].tolist())
    return cover, items


def _near_fingerprints(words: np.ndarray, prints: np.ndarray, window: int) -> np.ndarray:
    """Starts of the windows that hold a fingerprint of an item."""
    k = min(FINGERPRINT_WORDS, window)
    grams, n = hash_runs(words, k), len(words) - window + 1
    if n <= 0:
        return np.empty(0, np.int64)
    at = winnow(grams, window - k + 1)
    at = at[_look_up(prints, grams[at])[1]]
    change = np.bincount(np.maximum(at - (window - k), 0), minlength=n + 1) - np.bincount(np.minimum(at + 1, n), minlength=n + 1)
    return np.flatnonzero(np.cumsum(change)[:n])


def _look_up(known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value stands in sorted ``known``, and whether it does."""
    if not len(known):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return at, known[at] == values


def _search(load: Callable[[], Fingerprints], window: int) -> Callable:
    @F.arrow_udf(_FOUND)
    def search(texts: pa.Array, before: pa.Array) -> pa.Array:
        item, parts, done = load(), [], 0
        for some in slices(texts):
            edges, words = hash_words(some, _VALUES)
            cover, own = _occurrences(words, edges, item, window)
            items = [{item.names[x] for x in found} for found in own]
            earlier = before.slice(done, len(some))
            for i in np.flatnonzero(earlier.is_valid().to_numpy(zero_copy_only=False)).tolist():
                row = earlier[i].as_py()
                items[i].update(row["items"])
                for hit in row["hits"]:
                    cover[edges[i] + hit["start"]] += 1
                    cover[edges[i] + hit["end"]] -= 1
            parts.append(pa.StructArray.from_arrays(
                [pa.array(np.diff(edges)), _spans(cover, edges), pa.array([sorted(names) for names in items], pa.list_(pa.string()))],
                ["n_words", "hits", "items"],
            ))
            done += len(some)
        return pa.concat_arrays(parts)

    return search


def _spans(cover: np.ndarray, edges: np.ndarray) -> pa.Array:
    """Each text's longest runs of covered words, counted from its own first word."""
    hit = np.cumsum(cover)[:-1] > 0
    first, last = hit.copy(), hit.copy()
    first[1:] &= ~hit[:-1]
    last[:-1] &= ~hit[1:]
    cuts = edges[1:-1][(edges[1:-1] > 0) & (edges[1:-1] < len(hit))]
    first[cuts], last[cuts - 1] = hit[cuts], hit[cuts - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    base = edges[np.searchsorted(edges, start, "right") - 1]
    spans = pa.StructArray.from_arrays([pa.array((x - base).astype(np.int32)) for x in (start, end)], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(start, edges).astype(np.int32)), spans)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text", into: str = "found") -> DataFrame:
    """``docs`` with a column ``into``: the number of words, the merged word
    spans (``hits``, end exclusive) that occur in benchmark items, and the
    sorted ids of those ``items``.

    Words are runs of digits, letters and non-ASCII characters; A-Z are
    lower-cased.  A span is a run of at least ``window`` words of an item; an
    item of fewer words must occur whole.  Null and empty texts have no words,
    on either side, and match nothing; an item with a null id is named "".
    ``benchmark`` has columns item_id and text.  An existing column ``into``
    is replaced, all others stay as they are.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").filter("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = int(size // PASS_BYTES) + 1
    found: Column = F.lit(None).cast(f"struct<{_FOUND.replace(' bigint', ':bigint').replace(' array', ':array')}>")
    for i in range(passes):
        some = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).toArrow()
        prints = spark.sparkContext.broadcast(fingerprints(some["item_id"].to_pylist(), some["text"].to_pylist(), window))
        docs = docs.withColumn(into, _search(lambda held=prints: held.value, window)(F.col(text_col), found))
        if i + 1 < passes:
            docs = materialize(docs, "benchmark-pass")
        found = F.col(into)
    return docs
