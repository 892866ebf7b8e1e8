"""Byte-level BPE with published rank files: texts to token ids and back."""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.llm.words import slices

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Distinct pieces whose ids a worker remembers before it starts afresh.
REMEMBERED = 200_000
#: Bytes of new pieces that are merged together; a longer piece is merged by itself.
MERGED_BYTES = 1 << 20
#: Bytes of texts that are encoded at a time, about.
ENCODED_BYTES = 1 << 23


class RankQueue:
    """Positions by merge rank.

    Each rank has a bucket; a bitmap marks the ranks in use, 256 to a word,
    and another one the words in use, so two find-first-set steps lead to the
    lowest rank, however many entries wait.
    """

    def __init__(self) -> None:
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.words: dict[int, int] = {}
        self.top = 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        if not len(ranks):
            return
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        for rank, a, b in zip(ranks[cuts[:-1]].tolist(), cuts[:-1], cuts[1:]):
            if rank in self.buckets:
                self.buckets[rank].append(positions[a:b])
            else:
                self.buckets[rank] = [positions[a:b]]
                self.words[rank >> 8] = self.words.get(rank >> 8, 0) | 1 << (rank & 255)
                self.top |= 1 << (rank >> 8)

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank and its positions in order; the queue must not be empty."""
        high = (self.top & -self.top).bit_length() - 1
        word = self.words[high]
        low = word & -word
        rank = high << 8 | low.bit_length() - 1
        self.words[high] = word ^ low
        if word == low:
            self.top ^= 1 << high
        bucket = self.buckets.pop(rank)
        return rank, bucket[0] if len(bucket) == 1 else np.unique(np.concatenate(bucket))


class Merger:
    """Merges pieces of text into tokens: in each, the adjacent pair of lowest
    rank first, the leftmost of equals."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {
            ranks[token[:i]] << 32 | ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the tokens that pairs merge into, -1 for none."""
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.merged[at], -1)

    def __call__(self, pieces: list[bytes], singly: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all pieces in one array, and how many each piece has.

        All pieces lie in one linked list of tokens, by the position of their
        first byte, and share one queue, so each of its steps merges a rank
        everywhere at once.  An entry whose pair has changed since is stale
        and skipped.  Merging a rank everywhere equals going from left to right
        unless it forms a pair of lower rank; pieces where that happens are
        done again ``singly``, one merge at a time.
        """
        edges = np.cumsum([0, *map(len, pieces)])
        end = int(edges[-1])
        token = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        after, before = np.arange(1, end + 1), np.arange(-1, end - 1)
        after[edges[1:] - 1], before[edges[:-1]] = end, end
        pair = np.full(end + 1, -1)
        inner = np.flatnonzero(after < end)
        pair[inner] = self._rank(token[inner], token[inner + 1])
        alive = np.ones(end, bool)
        queue, again = RankQueue(), set()
        inner = inner[pair[inner] >= 0]
        queue.push(pair[inner], inner)
        while queue.top:
            rank, at = queue.pop()
            at = at[pair[at] == rank]
            if singly and len(at) > 1:
                queue.push(np.full(len(at) - 1, rank), at[1:])
                at = at[:1]
            if (pair[after[at]] == rank).any():
                at = at[_alternate(at.tolist(), after[at].tolist())]
            if not len(at):
                continue
            gone = after[at]
            token[at], after[at], pair[gone], alive[gone] = rank, after[gone], -1, False
            follows = after[at] < end
            before[after[at][follows]] = at[follows]
            pair[at] = -1
            changed = np.unique(np.concatenate([at[follows], before[at][before[at] < end]]))
            new = self._rank(token[changed], token[after[changed]])
            pair[changed] = new
            changed, new = changed[new >= 0], new[new >= 0]
            queue.push(new, changed)
            if not singly and (new < rank).any():
                again.update((np.searchsorted(edges, changed[new < rank], "right") - 1).tolist())
        starts = np.flatnonzero(alive)
        bounds = np.searchsorted(starts, edges)
        ids, counts = token[starts], np.diff(bounds)
        if again:
            parts = np.split(ids, bounds[1:-1])
            for i in again:
                parts[i], counts[i : i + 1] = self([pieces[i]], singly=True)
            ids = np.concatenate(parts)
        return ids, counts


def _alternate(at: list[int], after: list[int]) -> list[int]:
    """Indexes of pairs that are left if each merge, from left to right, takes its right half away."""
    taken, gone = [], -1
    for i, (first, second) in enumerate(zip(at, after)):
        if first != gone:
            taken.append(i)
            gone = second
    return taken


class _Encoder:
    """Ids of texts; distinct pieces are numbered, and new ones merged together."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.merger, self.split = ranks, Merger(ranks), regex.compile(SPLIT).findall
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = defaultdict(lambda: len(self.numbers))
        self.ids, self.bounds = np.empty(0, np.int32), np.zeros(1, np.int64)

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *map(self.some, slices(texts, ENCODED_BYTES))])

    def some(self, texts: pa.Array) -> pa.Array:
        """Ids of a few megabytes of texts.  What is remembered is bounded between them."""
        if len(self.numbers) > REMEMBERED:
            self._forget()
        found = []
        for text in texts.to_pylist():
            pieces = self.split(text or "")
            found.append(np.fromiter(map(self.numbers.__getitem__, pieces), np.int32, len(pieces)))
        self._merge_new()
        sizes = np.diff(self.bounds)
        ends = np.cumsum([0, *(int(sizes[f].sum()) for f in found)]).astype(np.int32)
        ids = np.empty(ends[-1], np.int32)
        for a, b, pieces in zip(ends[:-1], ends[1:], found):
            count = sizes[pieces]
            ids[a:b] = self.ids[np.arange(b - a) + np.repeat(self.bounds[pieces] - np.cumsum(count) + count, count)]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))

    def _merge_new(self) -> None:
        new = [piece.encode() for piece in islice(self.numbers, len(self.bounds) - 1, None)]
        ids = np.array([self.ranks.get(piece, -1) for piece in new], np.int64)
        counts, split = np.ones(len(new), np.int64), np.flatnonzero(ids < 0)
        sizes = np.cumsum([0, *(len(new[i]) for i in split)])
        cuts = np.unique(np.searchsorted(sizes, np.arange(MERGED_BYTES, sizes[-1], MERGED_BYTES)))
        merged = [np.empty(0, np.int64)]
        for some in np.split(split, cuts):
            own, counts[some] = self.merger([new[i] for i in some])
            merged.append(own)
        ids = np.repeat(ids, counts)
        ids[ids < 0] = np.concatenate(merged)
        self.ids = np.concatenate([self.ids, ids]).astype(np.int32)
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(counts)])


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """A rank file: per line a token in base64 and its rank."""
    lines = (line.value.split() for line in spark.read.text(path).collect() if line.value)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


_HELD: list[_Encoder] = []


def _held_encoder(ranks: dict[bytes, int]) -> _Encoder:
    """The worker's encoder, which stays from task to task."""
    if not _HELD or _HELD[0].ranks is not ranks:
        _HELD[:] = [_Encoder(ranks)]
    return _HELD[0]


def encoder(spark: SparkSession, ranks: dict[bytes, int]) -> Callable[[Column], Column]:
    """A column function from texts to array<int>, the ids of each whole text.

    The text is cut into pieces by SPLIT and each piece is merged by itself.
    No string stands for a special token.  Null and empty texts have no ids.
    """
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _held_encoder(shared.value)(texts)

    return encode


def _token_bytes(ranks: dict[bytes, int]) -> pa.Array:
    """The bytes of each token, by id."""
    tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return pa.array(tokens, pa.binary())


def _decoded(tokens: pa.Array, ids: pa.Array) -> pa.Array:
    lists = pc.fill_null(ids, pa.scalar([], ids.type))
    return pc.binary_join(pa.ListArray.from_arrays(lists.offsets, tokens.take(lists.values)), b"")


def decoder(spark: SparkSession, ranks: dict[bytes, int]) -> Callable[[Column], Column]:
    """A column function from ids to the bytes that they stand for; null has none."""
    shared = spark.sparkContext.broadcast(ranks)
    made: list[pa.Array] = []

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        if not made:
            made.append(_token_bytes(shared.value))
        return _decoded(made[0], ids)

    return decode


def round_trip(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text") -> DataFrame:
    """``docs`` with two more columns: the ``ids`` of each whole text, as
    :func:`encoder` gives them, and the bytes that they are ``decoded`` to.

    A text is encoded once for both, and a task holds the results of some
    megabytes of texts at a time."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    added = [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.BinaryType())]

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tokens = _held_encoder(shared.value), _token_bytes(shared.value)
        for batch in batches:
            at = 0
            for texts in slices(batch.column(text_col), ENCODED_BYTES):
                own = batch.slice(at, len(texts))
                at += len(texts)
                ids = encoder.some(texts)
                yield pa.RecordBatch.from_arrays([*own.columns, ids, _decoded(tokens, ids)], [*own.schema.names, "ids", "decoded"])

    return docs.mapInArrow(both, T.StructType([*docs.schema.fields, *added]))
