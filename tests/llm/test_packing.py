"""Packing on small made-up examples."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestar.llm import bpe, packing, queries
from lodestar.llm.packing import Limits


def examples(spark, rows, parts=3):
    data = [(i, ids, mask, "x") for i, (ids, mask) in enumerate(rows)]
    return spark.createDataFrame(data, "id bigint, ids array<int>, mask array<boolean>, segments string").repartition(parts)


def some_rows(seed, longest, masked):
    rng = random.Random(seed)
    rows = []
    for _ in range(400):
        n = rng.choice([rng.randint(1, longest), rng.randint(1, 5)])
        rows.append(([rng.randrange(1 << 31) for _ in range(n)], [rng.random() < 0.4 for _ in range(n)] if masked else None))
    return rows + [([], None), (None, None)]


@pytest.mark.parametrize("cut, masked", [(False, False), (False, True), (True, False), (True, True)])
def test_sequences_hold_every_token_once_within_all_limits(spark, cut, masked):
    limits = Limits(64, 6, 30 if masked else 64)
    rows = some_rows(3, 200 if cut else 40, masked)
    if masked and not cut:
        rows = [(ids, mask) for ids, mask in rows if not mask or sum(mask) <= 30]
    packed = packing.pack_examples(examples(spark, rows), limits, cut, mask_col="mask").collect()
    found = {}
    for row in packed:
        at = learned = 0
        for s in row.segments:
            ids = row.ids[s.offset : s.offset + s.length]
            assert s.offset == at and s.total == len(rows[s.id][0])
            assert s.crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
            found.setdefault(s.id, []).append((s.start, ids))
            mask = rows[s.id][1]
            learned += s.length if mask is None else sum(mask[s.start : s.start + s.length])
            at += s.length
        assert at == len(row.ids) <= limits.tokens and len(row.segments) <= limits.segments and learned <= limits.learned
    whole = {i: sum((ids for _, ids in sorted(parts)), []) for i, parts in found.items()}
    assert whole == {i: ids for i, (ids, _) in enumerate(rows) if ids}
    assert len({row.sequence_id for row in packed}) == len(packed)
    if not cut:
        assert all(len(parts) == 1 for parts in found.values())
    if cut:
        assert all((n := len(row.ids)) & (n - 1) == 0 for row in packed)


def test_the_example_that_fits_the_room_best_goes_first():
    """Against the largest dot product, computed example by example."""
    rng = random.Random(1)
    limits = Limits(100, 8, 50)
    waiting = packing._Waiting(limits)
    sizes = {}
    for i in range(60):
        n = rng.randint(1, 90)
        mask = np.arange(n) < rng.randint(0, min(n, 50))
        waiting.add((i, np.zeros(n, np.int32), mask, 0, n))
        sizes[i] = (n, 1, int(mask.sum()))
    demand = [sum(s[d] for s in sizes.values()) / limit for d, limit in enumerate((100, 8, 50))]
    for room in ([100, 8, 50], [40, 3, 10], [5, 1, 0], [1, 1, 0]):
        score = lambda s: sum(w * s[d] / limit * room[d] / limit for d, (w, limit) in enumerate(zip(demand, (100, 8, 50))))
        fit = {i: score(s) for i, s in sizes.items() if all(a <= b for a, b in zip(s, room))}
        at = waiting.choose(np.array(room))
        assert (at < 0) == (not fit)
        if fit:
            assert fit[waiting.parts[at][0]] == pytest.approx(max(fit.values()))


def test_too_long_an_example_is_an_error_unless_cut(spark):
    with pytest.raises(Exception, match="longer than a sequence"):
        packing.pack_examples(examples(spark, [([1] * 100, None)]), Limits(64)).collect()


def test_no_examples(spark):
    assert packing.pack_examples(examples(spark, [])).count() == 0


def test_tokens_equal_those_of_the_merge_queue(spark):
    ranks = bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    texts = ["Hello  world's été\n\n 12", "<|endoftext|>", "x" * 5000, "a" + " " * 1_000_000 + "b", "", None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    both = docs.select(packing.tokenizer(spark, ranks, 1)(F.col("text")).alias("a"), bpe.encoder(spark, ranks)(F.col("text")).alias("b"))
    for row in both.collect():
        assert row.a == [*row.b, 1]


def test_packed_documents(spark, data_dir):
    parts = queries.packed_documents(spark, f"{data_dir}/odd").toPandas()
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    assert set(parts.doc_id) == {r.doc_id for r in docs.select("doc_id").collect()}
    lengths = parts.groupby("sequence_id").length.sum()
    assert lengths.max() <= 2048 and ((lengths & (lengths - 1)) == 0).all()
    ordered = parts.sort_values(["doc_id", "start"]).groupby("doc_id")
    assert ((ordered.length.cumsum() - parts.length) == parts.start).all()
    assert (ordered.length.sum() == ordered.doc_tokens.first()).all()
