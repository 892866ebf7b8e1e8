"""Phrases against plain counts, on made-up texts."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from lodestar.llm import collocations, queries

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_counts(rows, depth=5):
    counts, total = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for k in range(1, depth + 1):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    return counts, total


def plain(rows, least, top=2000):
    """Rows of the result, by definition."""
    counts, total = plain_counts(rows)
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = collections.Counter()
        for p, a in phrases.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i : i + k]] = max(inside[p[i : i + k]], a)
        found = []
        for p, a in phrases.items():
            if inside[p] < a:
                cuts = [(1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


def frame(spark, rows):
    return spark.createDataFrame([(t, lang, 1) for lang, t in rows], "text string, lang string, n int").repartition(5)


def some_rows(seed, n=300):
    rng = random.Random(seed)
    vocabulary = ["The", "of", "new", "york", "été", "a\0b", "\0", "\x01c", "日本", "x-1", "it's"]
    weights = [30, 20, 8, 8, 5, 2, 2, 2, 4, 3, 1]
    text = lambda: "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for w in rng.choices(vocabulary, weights, k=rng.randint(0, 60)))
    rows = [(rng.choice(["en", "en", "de", None, ""]), text()) for _ in range(n)]
    return rows + [("en", None), ("en", ""), ("en", " .. "), ("fr", "New York is new. " * 40), ("en", "one two three four five six " * 30)]


@pytest.mark.parametrize("least, top", [(5, 2000), (20, 2000), (5, 12)])
def test_collocations_equal_plain_counts(spark, least, top):
    rows = some_rows(least)
    got = collocations.collocations(frame(spark, rows), least, top=top).collect()
    assert sorted(map(tuple, got)) == plain(rows, least, top)


def test_subtrees_in_many_small_groups(spark, monkeypatch):
    """Counts add up where groups and batches end between leaves of one node."""
    monkeypatch.setattr(collocations, "GROUP", 50)
    rows = some_rows(7)
    counts, total = plain_counts(rows)
    want = {(lang, p): n for lang, f in counts.items() for p, n in f.items() if n >= 9} | {(lang, ()): n for lang, n in total.items() if n}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        got = collocations.frequent_phrases(frame(spark, rows), 9).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {(r.lang, tuple(r.words)): r.n for r in got} == want and len(got) == len(want)


def test_suffixes_are_counted_in_parts(monkeypatch):
    """However often a task sends its counts on, they add up."""
    monkeypatch.setattr(collocations, "COUNTED", 40)
    rows = [(lang or "und", text or "") for lang, text in some_rows(3, 60)]
    batches = [pa.record_batch({"lang": pa.array([lang]), "language": pa.array([int.from_bytes(lang.encode())]), "text": pa.array([text])}) for lang, text in rows]
    everything = lambda: lambda runs: np.ones(len(runs), bool)
    parts = list(collocations._leaves(5, everything, everything)(iter(batches)))
    got = collections.Counter()
    for row in (row for part in parts for row in part.to_pylist()):
        got[row["lang"], tuple(row["words"])] += row["n"]
    want = collections.Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text.translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            want.update((lang, tuple(words[i : i + 5])) for i in range(len(words)))
    assert len(parts) > 3 and got == want


def test_counts_beyond_64_bits_score_exactly(spark, monkeypatch):
    """Made-up counts whose products pass 64 bits."""
    a, n, x, y = 3 * 10**12 + 7, 9 * 10**15 + 1, 5 * 10**12 + 3, 4 * 10**12 + 9
    nodes = [("en", ["p", "q"], a), ("en", ["p"], x), ("en", ["q"], y), ("en", [], n)]
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: spark.createDataFrame(nodes, "lang string, words array<string>, n bigint"))
    row = collocations.collocations(spark.createDataFrame([], "text string, lang string")).first()
    assert row.score == 1000 * a * n // (x * y)


def test_no_texts(spark):
    assert collocations.collocations(frame(spark, [])).count() == 0


def test_phrases_of_documents(spark, data_dir):
    rows = [(r.lang, r.text) for r in spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("lang", "text").collect()]
    got = queries.phrase_collocations(spark, f"{data_dir}/odd").collect()
    assert sorted(map(tuple, got)) == plain(rows, 100) and len(got) > 10
