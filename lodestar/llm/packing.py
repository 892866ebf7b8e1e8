"""Training sequences packed from examples, under several limits at once."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.bpe import SPLIT
from lodestar.llm.words import slices

#: Examples, and tokens, that a task chooses from at a time.
WAITING, WAITING_TOKENS = 4096, 1 << 22


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most: tokens, segments (examples or parts of
    them), and tokens that bear loss."""

    tokens: int = 2048
    segments: int = 128
    learned: int = 2048


class _Waiting:
    """Examples that wait for a place, with their sizes in a matrix that has a
    row for each limit and a column for each example."""

    def __init__(self, limits: Limits):
        self.limits = np.array(astuple(limits), np.int64)
        self.sizes = np.zeros((3, WAITING))
        self.total = np.zeros(3)
        self.parts: list = [None] * WAITING
        self.free = list(range(WAITING))

    def __len__(self) -> int:
        return WAITING - len(self.free)

    def full(self) -> bool:
        return not self.free or bool(self.total[0] > WAITING_TOKENS)

    def add(self, part: tuple) -> None:
        """Let ``part`` (id, ids, mask, start, total) wait."""
        at = self.free.pop()
        self.parts[at] = part
        self.sizes[:, at] = _size(part)
        self.total += self.sizes[:, at]

    def take(self, at: int) -> tuple:
        self.total -= self.sizes[:, at]
        self.sizes[:, at] = 0
        self.free.append(at)
        return self.parts[at]

    def choose(self, room: np.ndarray) -> int:
        """The example whose sizes have the largest dot product with the room
        left, of those that fit; -1 if none does.  Sizes and room count as
        shares of the limits, weighted by how much of each is in demand."""
        tokens, segments, learned = self.sizes
        fits = (tokens <= room[0]) & (segments <= room[1]) & (learned <= room[2])
        scores = (self.total * room / self.limits**2) @ self.sizes * fits
        best = int(scores.argmax())
        return best if scores[best] > 0 else -1


def _size(part: tuple) -> tuple[int, int, int]:
    """Tokens, segments and tokens that bear loss."""
    _, ids, mask, *_ = part
    return len(ids), 1, len(ids) if mask is None else int(np.count_nonzero(mask))


def _head(part: tuple, room: np.ndarray) -> int:
    """How many tokens of ``part`` fit into ``room``."""
    _, ids, mask, *_ = part
    if mask is None:
        return min(len(ids), int(room[0]), int(room[2]))
    return min(int(room[0]), int(np.searchsorted(np.cumsum(mask), room[2], "right")))


def _cut(part: tuple, n: int) -> tuple[tuple, tuple]:
    """The first ``n`` tokens of a part, and the others."""
    key, ids, mask, start, total = part
    return (key, ids[:n], mask if mask is None else mask[:n], start, total), (key, ids[n:], mask if mask is None else mask[n:], start + n, total)


def _fill(waiting: _Waiting, cut: bool) -> list[tuple]:
    """The parts of one sequence, in the order in which they were chosen."""
    room, chosen = waiting.limits.copy(), []
    while len(waiting) and room.min() > 0:
        at = waiting.choose(room) if room[1] > 1 or not cut else -1
        if at < 0:
            if not cut:
                break
            at = int(waiting.sizes[0].argmax())
        part = waiting.take(at)
        if (_size(part) > room).any():
            part, rest = _cut(part, _head(part, room))
            waiting.add(rest)
            if not len(part[1]):  # its next token bears loss, for which there is no room
                break
        room -= _size(part)
        chosen.append(part)
    return chosen


def _halves(parts: list[tuple], limit: int) -> Iterator[list[tuple]]:
    """A sequence that isn't full, cut into ones as long as powers of two."""
    left = sum(len(part[1]) for part in parts)
    while left and left < limit:
        size, now = 1 << (left.bit_length() - 1), []
        left -= size
        while size:
            part = parts.pop(0)
            if len(part[1]) > size:
                part, rest = _cut(part, size)
                parts.insert(0, rest)
            size -= len(part[1])
            now.append(part)
        yield now
    if parts:
        yield parts


def _parts(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The examples of a batch, each in one part."""
    lists, masks = batch.column("ids"), batch.column("mask")
    edges, ids = lists.offsets.to_pylist(), lists.values.to_numpy()
    for i, key in enumerate(batch.column("id").to_pylist()):
        own = ids[edges[i] : edges[i + 1]] if lists[i].is_valid else ids[:0]
        mask = masks[i].values.to_numpy(zero_copy_only=False).astype(bool) if masks.null_count < len(masks) and masks[i].is_valid else None
        yield key, own.copy(), mask, 0, len(own)


def _packer(limits: Limits, cut: bool) -> Callable:
    """Sequences of a partition's examples (id, ids, mask)."""

    def sequences(waiting: _Waiting) -> list[list[tuple]]:
        parts = _fill(waiting, cut)
        return list(_halves(parts, limits.tokens)) if cut else [parts]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, done, kind = _Waiting(limits), [], None
        for batch in batches:
            kind = batch.schema.field("id").type
            for part in _parts(batch):
                while cut and len(part[1]) and _head(part, waiting.limits) < len(part[1]):
                    whole, part = _cut(part, _head(part, waiting.limits))
                    done += _halves([whole], limits.tokens)
                if len(part[1]):
                    if not cut and _head(part, waiting.limits) < len(part[1]):
                        raise ValueError(f"example {key} is longer than a sequence")
                    waiting.add(part)
                while waiting.full():
                    done += sequences(waiting)
                if len(done) >= 1024:
                    yield _rows(done, kind)
                    done = []
        while len(waiting):
            done += sequences(waiting)
        if done:
            yield _rows(done, kind)

    return packed


def _rows(sequences: list[list[tuple]], kind: pa.DataType) -> pa.RecordBatch:
    """A row per sequence: its token ids, and where each segment came from."""
    parts = [part for parts in sequences for part in parts]
    lengths = np.array([len(part[1]) for part in parts], np.int64)
    ends = np.cumsum([0, *map(len, sequences)])
    cuts = np.concatenate([[0], np.cumsum(lengths)])
    begins = np.repeat(cuts[ends[:-1]], np.diff(ends))
    sums = [zlib.crc32(np.ascontiguousarray(part[1], "<u4")) for part in parts]
    columns = {
        "id": pa.array([part[0] for part in parts], kind),
        "start": pa.array([part[3] for part in parts], pa.int64()),
        "length": pa.array(lengths),
        "offset": pa.array(cuts[:-1] - begins),
        "total": pa.array([part[4] for part in parts], pa.int64()),
        "crc32": pa.array(sums, pa.int64()),
    }
    segments = pa.StructArray.from_arrays(list(columns.values()), list(columns))
    ids = pa.array(np.concatenate([part[1] for part in parts]).astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [pa.ListArray.from_arrays(pa.array(cuts[ends].astype(np.int32)), ids), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), segments)],
        ["ids", "segments"],
    )


def pack_examples(examples: DataFrame, limits: Limits = Limits(), cut: bool = False, id_col: str = "id", ids_col: str = "ids", mask_col: str | None = None) -> DataFrame:
    """Sequences that together hold every token of ``examples`` once.

    An example has an id, an array of token ids and, if ``mask_col`` is given,
    an array of booleans as long, true where a token bears loss (all do if it
    is null).  Returns ``sequence_id``, ``ids`` and ``segments``: an array of
    (id, start, length, offset, total, crc32), where ``length`` of an example's
    ``total`` tokens, from ``start`` on, lie at ``offset``; crc32 covers them as
    little-endian 32-bit numbers.

    Each task packs the examples of its partition.  A sequence takes, of some
    thousands that wait, the one whose sizes have the largest dot product with
    the room left under each limit, until none fits.  So tokens, segments and
    loss run out together.  With ``cut``, examples may then be cut: a sequence
    is filled up with a part of a long one, examples longer than a sequence
    are spread over several, and one that can't be filled, such as a task's last,
    is cut into sequences as long as powers of two, which need no padding.  Without it, a
    longer example is an error.

    Examples with a null or empty array have no segment.  Ids may be null or
    repeat; segments of each row are cut from it alone.  Other columns are
    ignored.
    """
    mask = F.col(mask_col) if mask_col else F.lit(None)
    given = examples.select(F.col(id_col).alias("id"), F.col(ids_col).cast("array<int>").alias("ids"), mask.cast("array<boolean>").alias("mask"))
    segment = f"struct<id:{given.schema['id'].dataType.simpleString()},start:bigint,length:bigint,offset:bigint,total:bigint,crc32:bigint>"
    packed = given.mapInArrow(_packer(limits, cut), f"ids array<int>, segments array<{segment}>")
    return packed.select(F.monotonically_increasing_id().alias("sequence_id"), "ids", "segments")


def tokenizer(spark: SparkSession, ranks: dict[bytes, int], end: int) -> Callable[[Column], Column]:
    """A column function from texts to their token ids, each followed by ``end``.

    No string stands for a special token.  Null and empty texts have ``end`` alone.
    """
    shared = spark.sparkContext.broadcast(ranks)
    made: list[tiktoken.Encoding] = []

    def encode(text: str) -> list[np.ndarray]:
        try:
            return [made[0].encode_to_numpy(text, disallowed_special=())]
        except ValueError:  # a run of white space too long for its pattern matcher
            return [made[1].encode_to_numpy(piece, disallowed_special=()) for piece in regex.findall(SPLIT, text)]

    @F.arrow_udf("array<int>")
    def tokens(texts: pa.Array) -> pa.Array:
        if not made:
            for pattern in (SPLIT, r"[\s\S]+"):  # the second takes a text as one piece
                made.append(tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=shared.value, special_tokens={}))
        found, ends, last = [], [0], np.array([end], np.uint32)
        for some in slices(texts):
            for text in some.to_pylist():
                found += [*encode(text or ""), last]
                ends.append(len(found))
        sizes = np.concatenate([[0], np.cumsum([len(f) for f in found], dtype=np.int64)])
        return pa.ListArray.from_arrays(pa.array(sizes[ends].astype(np.int32)), pa.array(np.concatenate([np.empty(0, np.uint32), *found]).astype(np.int32)))

    return tokens
