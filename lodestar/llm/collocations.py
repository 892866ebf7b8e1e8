"""Phrases whose words occur together more often than apart, mined from word suffix trees."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.words import byte_values, hash_runs, hash_words, mix, slices, text_bytes
from lodestar.session import materialize

#: Bytes between words, and those that phrases don't cross.
BLANKS, BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
#: Prefixes are counted by a hash of SLOT_BITS, in regions; FILTER_BITS say which may be frequent.
SLOT_BITS, FILTER_BITS, REGIONS = 32, 27, 1024
#: Prefixes that a task gathers before it sends their counts on.
GATHERED = 1 << 22
#: Distinct suffixes that a task counts before it sends them on.
COUNTED = 1 << 19
#: Leaves of one group of subtrees, on average, at most.
GROUP = 1 << 20
#: Parts into which a language's phrases are dealt to find the first ones.
DEALT = 64

_VALUES = byte_values(BLANKS + BREAKS)
_BREAK = np.isin(np.arange(256), list(BREAKS))
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


class Words:
    """The words of some texts: hashes (which differ between languages), and
    how many words each has from itself to the end of its piece."""

    def __init__(self, texts: pa.Array, languages: np.ndarray):
        bounds, hashes = hash_words(texts, _VALUES)
        self.text = np.repeat(np.arange(len(texts)), np.diff(bounds))
        self.language = mix(languages.view(np.uint64))[self.text]
        self.hashes = hashes + self.language
        edges, data = text_bytes(texts)
        self.data = data[edges[0] : edges[-1]]
        inside = np.concatenate([[False], _VALUES[self.data] != 0, [False]])
        begins = np.zeros(len(inside), bool)
        begins[edges - edges[0] + 1] = True
        self.starts = np.flatnonzero(inside[1:] & (~inside[:-1] | begins[1:]))
        self.ends = np.flatnonzero(inside[:-1] & (~inside[1:] | begins[1:]))
        piece = np.cumsum(_BREAK[self.data], dtype=np.int64)[self.starts] + self.text
        cuts = np.concatenate([np.flatnonzero(piece[1:] != piece[:-1]) + 1, [len(piece)]])
        self.reach = np.repeat(cuts, np.diff(cuts, prepend=0)) - np.arange(len(piece))

    def runs(self, width: int) -> np.ndarray:
        """A hash of the ``width`` words from each word on; only those within its reach count."""
        out = np.zeros(len(self.hashes), np.uint64)
        out[: max(0, len(out) - width + 1)] = hash_runs(self.hashes, width)
        return out


class Frequent:
    """Which prefixes may occur often enough: never wrong about one that does."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def __call__(self, runs: np.ndarray) -> np.ndarray:
        bit = runs >> np.uint64(64 - FILTER_BITS)
        return (self.bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, pa.Array]]:
    """The words of some megabytes of texts at a time, and the texts' languages."""
    for batch in batches:
        at = 0
        for texts in slices(batch.column("text")):
            own = batch.slice(at, len(texts))
            at += len(texts)
            yield Words(texts, own.column("language").to_numpy()), own.column("lang")


def _prefix_counts(widths: tuple[int, ...], shorter: Callable | None) -> Callable:
    """How often prefixes of some widths occur in a partition, by region of their slots."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for words, _ in _each(batches):
            for width in widths:
                may = words.reach >= width
                if shorter:
                    often = shorter()(words.runs(width - 1))
                    may[:-1] &= often[:-1] & often[1:]
                held.append((words.runs(width)[may] >> np.uint64(64 - SLOT_BITS)).astype(np.uint32))
            if sum(map(len, held)) >= GATHERED:
                yield flush(held)
                held = []
        if sum(map(len, held)):
            yield flush(held)

    def flush(held: list[np.ndarray]) -> pa.RecordBatch:
        slots, found = np.unique(np.concatenate(held), return_counts=True)
        region = slots // np.uint32((1 << SLOT_BITS) // REGIONS)
        cuts = np.concatenate([[0], np.flatnonzero(region[1:] != region[:-1]) + 1, [len(region)]])
        found = found.astype(np.uint32)
        parts = list(zip(cuts[:-1], cuts[1:]))
        columns = [pa.array([x[a:b].tobytes() for a, b in parts], pa.binary()) for x in (slots, found)]
        return pa.RecordBatch.from_arrays([pa.array(region[cuts[:-1]].astype(np.int32)), *columns], ["region", "slots", "counts"])

    return counts


def _frequent_bits(least: int) -> Callable:
    """A bit for each few slots of a region: whether one of them was counted ``least`` times.
    Rows come sorted by region, so one region's counts are held at a time."""
    size = (1 << SLOT_BITS) // REGIONS

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, totals = -1, np.zeros(size, np.int64)

        def done() -> pa.RecordBatch:
            often = (totals >= least).reshape(-1, 1 << (SLOT_BITS - FILTER_BITS)).any(axis=1)
            return pa.RecordBatch.from_arrays([pa.array([now], pa.int32()), pa.array([np.packbits(often, bitorder="little").tobytes()])], ["region", "bits"])

        for batch in batches:
            for region, slots, counts in zip(*(column.to_pylist() for column in batch.columns)):
                if region != now:
                    if now >= 0:
                        yield done()
                    now = region
                    totals[:] = 0
                totals[np.frombuffer(slots, np.uint32) - np.uint32(region * size)] += np.frombuffer(counts, np.uint32)
        if now >= 0:
            yield done()

    return bits


def _frequent(texts: DataFrame, least: int, widths: tuple[int, ...], shorter: Callable | None = None) -> Callable:
    """A function for tasks that gives the filter of frequent prefixes.  It is
    broadcast, and has 16 MB whatever the input."""
    spark = texts.sparkSession
    counts = texts.mapInArrow(_prefix_counts(widths, shorter), "region int, slots binary, counts binary")
    spread = counts.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "region").sortWithinPartitions("region")
    bits = np.zeros((REGIONS, (1 << FILTER_BITS) // 8 // REGIONS), np.uint8)
    for row in spread.mapInArrow(_frequent_bits(least), "region int, bits binary").collect():
        bits[row.region] = np.frombuffer(row.bits, np.uint8)
    shared = spark.sparkContext.broadcast(bits.reshape(-1))
    return lambda: Frequent(shared.value)


def _leaves(depth: int, pairs: Callable, triples: Callable) -> Callable:
    """Suffixes of a partition's texts with their counts: from each word on, as
    many words as may form a frequent phrase."""

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, int] = {}
        names: list[tuple[str, bytes]] = []
        for words, lang in _each(batches):
            if not len(words.hashes):
                continue
            length = lengths(words)
            keys = words.language.copy()
            for width in range(1, depth + 1):
                own = length == width
                keys[own] = words.runs(width)[own]
            keys, first, found = np.unique(keys, return_index=True, return_counts=True)
            lower, langs = words.data.tobytes().translate(_LOWER), lang.to_pylist()
            for key, n, at in zip(keys.tolist(), found.tolist(), first.tolist()):
                if key in counts:
                    counts[key] += n
                else:
                    counts[key] = n
                    size = length[at]
                    names.append((langs[words.text[at]], lower[words.starts[at] : words.ends[at + size - 1]] if size else b""))
            if len(counts) > COUNTED:
                yield rows(counts, names)
                counts, names = {}, []
        if counts:
            yield rows(counts, names)

    def lengths(words: Words) -> np.ndarray:
        """How many words from each one on may form a frequent phrase."""
        often = triples()(words.runs(3)) & (words.reach >= 3)
        length = pairs()(words.runs(1)).astype(np.int64)
        length[(length == 1) & (words.reach >= 2) & pairs()(words.runs(2))] = 2
        for width in range(3, depth + 1):
            more = np.zeros(len(length), bool)
            more[: len(more) - width + 3] = often[width - 3 :]
            length[(length == width - 1) & more] = width
        return length

    def rows(counts: dict[int, int], names: list[tuple[str, bytes]]) -> pa.RecordBatch:
        suffixes = [name.split() for _, name in names]
        flat = pa.array([word for suffix in suffixes for word in suffix], pa.binary()).cast(pa.string(), safe=False)
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, suffixes)]).astype(np.int32)), flat)
        langs = pa.array([lang for lang, _ in names], pa.string())
        return pa.RecordBatch.from_arrays([langs, lists, pa.array(list(counts.values()), pa.int64())], ["lang", "words", "n"])

    return leaves


def _subtrees(depth: int, least: int) -> Callable:
    """Counts of tree nodes, from sorted leaves.

    Leaves below a node lie together, so its count is one sum.  A node at
    either end of a batch may go on in the next one: its part is returned
    however small it is, as are the roots, which count all words of a language.
    """

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            lang, lists, counts = (batch.column(name) for name in ("lang", "words", "n"))
            sizes = pc.list_value_length(lists).to_numpy()
            codes = lists.flatten().dictionary_encode().indices.to_numpy()
            path = np.full((len(sizes), depth + 1), -1, np.int64)
            path[:, 0] = lang.dictionary_encode().indices.to_numpy()
            path[:, 1:][np.arange(depth) < sizes[:, None]] = codes
            new = np.ones(path.shape, bool)
            new[1:] = np.logical_or.accumulate(path[1:] != path[:-1], axis=1)
            for level in range(depth + 1):
                begins = np.flatnonzero(new[:, level])
                total = np.add.reduceat(counts.to_numpy(), begins)
                wanted = (total >= least) | (level == 0)
                wanted[[0, -1]] = True
                wanted &= sizes[begins] >= level
                rows = pa.array(begins[wanted])
                names = pc.list_slice(lists.take(rows), 0, level) if level else pa.array([[]] * len(rows), lists.type)
                yield pa.RecordBatch.from_arrays([lang.take(rows), names, pa.array(total[wanted])], ["lang", "words", "n"])

    return nodes


def frequent_phrases(docs: DataFrame, least: int = 100, depth: int = 5, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, words, n) for every run of 1 to ``depth`` words that occurs at
    least ``least`` times in a language's texts, and for each language a row
    without words that counts all of them.

    Words are separated by blanks, with A-Z lower-cased; runs don't cross
    punctuation (``.,;:!?``) or line ends.  A null language is ``und``; null
    and empty texts have no words.  Other columns are ignored.

    The runs are nodes of a tree of word suffixes, cut off at ``depth``, which
    is built in groups:

    1. Prefixes of one, two and three words are counted by hash.  A longer one
       can only be frequent if these are, so suffixes end where they aren't.
    2. Suffixes are counted where they are found, and sorted into groups of
       neighbouring prefixes, as many as fit the memory of a task.  A prefix
       too frequent for one group is split between longer ones.
    3. Each group builds its subtrees by itself; their nodes' counts are sums
       over leaves.  The few nodes on the edge of two groups are added up.
    """
    spark = docs.sparkSession
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("language"), F.col(text_col).alias("text"))
    pairs = _frequent(texts, least, (1, 2))
    triples = _frequent(texts, least, (3,), pairs)
    kind = "lang string, words array<string>, n bigint"
    leaves = materialize(texts.mapInArrow(_leaves(depth, pairs, triples), kind), "suffixes")
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), leaves.count() // GROUP)
    grouped = leaves.repartitionByRange(groups, "lang", "words").sortWithinPartitions("lang", "words")
    nodes = grouped.mapInArrow(_subtrees(depth, least), kind).groupBy("lang", "words").agg(F.sum("n").alias("n"))
    return nodes.filter((F.col("n") >= least) | (F.size("words") == 0))


def collocations(docs: DataFrame, least: int = 100, depth: int = 5, top: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The phrases of each language whose parts are most attached to each other.

    Phrases are those of :func:`frequent_phrases` with two words or more.  Cut
    in two, a phrase that occurs ``a`` times has parts that occur ``l`` and
    ``r`` times; its score is 1000 * a * n / (l * r), rounded down, for ``n``
    words in all: 1000 if the parts met by chance.  The cut with the lowest
    score counts, the first of equal ones.  A phrase that only occurs inside a
    longer one is left out.

    Returns the first ``top`` of each language by score, then by ``a``, then
    by name: lang, rank, phrase, a, l, r, n, score.
    """
    nodes = materialize(frequent_phrases(docs, least, depth, text_col, lang_col), "phrases")
    words, size = F.col("words"), F.size("words")
    totals = nodes.filter(size == 0).select("lang", F.col("n").alias("total"))
    counted = lambda part, count: nodes.select("lang", words.alias(part), F.col("n").alias(count))

    phrases = nodes.filter(size > 1).select("lang", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cut = phrases.withColumns({"left": F.slice("words", 1, F.col("k")), "right": F.slice("words", F.col("k") + 1, depth)})
    parts = cut.join(counted("left", "l"), ["lang", "left"]).join(counted("right", "r"), ["lang", "right"]).join(totals, "lang")
    exact = {name: F.col(name).cast("decimal(16,0)") for name in ("a", "l", "r", "total")}
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * exact["a"] * exact["total"], exact["l"] * exact["r"])
    scored = parts.select("lang", "words", "a", F.struct(score.alias("score"), "k", "l", "r", F.col("total").alias("n")).alias("cut"))

    inner = F.explode(F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1)))
    inside = nodes.filter(size > 2).select("lang", inner.alias("words"), F.col("n").alias("longer"))
    best = scored.unionByName(inside, allowMissingColumns=True).groupBy("lang", "words").agg(F.max("a").alias("a"), F.min("cut").alias("cut"), F.max("longer").alias("longer"))
    kept = best.filter("longer IS NULL OR longer < a").select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.n", "cut.score")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    dealt = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(DEALT))).orderBy(*order)
    first = kept.withColumn("rank", F.row_number().over(dealt)).filter(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
