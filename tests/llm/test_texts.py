"""Text operators against brute-force versions, on small made-up rows."""

from __future__ import annotations

import collections
import random
import re

import pytest
from pyspark.sql import functions as F

from lodestar.llm import decontaminate, exact, lines, near, secrets, toxicity

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def frame(spark, texts, first_id=0):
    """Documents, with columns whose names clash with those of results."""
    rows = [(first_id + i, text, "x", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, kept string, lost int")


def sentence(rng, n):
    return " ".join(rng.choice(["Alpha", "beta", "été", "gamma,", "DELTA", "x1"]) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [sentence(rng, n) for n in (60, 90, 200)]
    near_copies = [" ".join(w if rng.random() > 0.02 else "new" for w in b.split()) for b in base for _ in range(12)]
    return [*base, *near_copies, base[0].lower(), base[0], base[0], None, "", " \t", "one two", "ONE  two", "a b c d e", sentence(rng, 3000)]


@pytest.mark.parametrize("similarity", [100, 85, 80, 55])
def test_near_duplicates_equal_all_pairs(spark, texts, similarity):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near.near_duplicates(frame(spark, texts), similarity).collect()}
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= similarity * len(a | b):
                    root[i] = min(root[i], root[j])
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}
    assert len(set(root)) < len(texts) - 5


def test_banding_finds_links_at_the_threshold():
    assert near.banding(85) == (40, 7)
    for percent in range(1, 100):
        bands, rows = near.banding(percent)
        assert (1 - (percent / 100) ** rows) ** bands <= 2e-7 and 2 * bands * rows < 1 << 12


def test_near_duplicates_without_rows_or_ids(spark):
    assert near.near_duplicates(frame(spark, [])).count() == 0
    rows = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (7, "a b c d e f")], "doc_id bigint, text string")
    assert sorted(near.near_duplicates(rows).collect(), key=str) == sorted([(None, 2, None, True), (None, 2, None, True), (7, 2, 7, True)], key=str)


@pytest.mark.parametrize("pass_bytes", [1 << 20, 300])
def test_benchmark_passages_equal_search_by_windows(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(decontaminate, "PASS_BYTES", pass_bytes)
    rng = random.Random(2)
    items = [*(" ".join(rng.choices("abcdefgh", k=n)) for n in (30, 12, 10, 9, 5, 4)), "", None, "Alpha, beta!"]
    docs = [" ".join(rng.choices("abcdefgh", k=80)) + " " + (items[i % 6] or "") for i in range(40)] + [None, "", "ALPHA-beta x", items[0] * 3]
    found = decontaminate.find_benchmark(frame(spark, docs), spark.createDataFrame(list(enumerate(items)), "item_id int, text string"))
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    for row in found.collect():
        words, hit, names = split(row.text), set(), set()
        for name, item in enumerate(map(split, items)):
            width = min(10, len(item))
            windows = {tuple(item[i : i + width]) for i in range(len(item) - width + 1)} if item else set()
            for i in range(len(words) - width + 1):
                if tuple(words[i : i + width]) in windows:
                    hit.update(range(i, i + width))
                    names.add(str(name))
        assert row.found["n_words"] == len(words)
        assert {i for a, b in row.found.hits for i in range(a, b)} == hit
        assert row.found["items"] == sorted(names)


def test_benchmark_passages_of_repeated_words(spark):
    zeros = "0 " * 1_000_000
    items = [(1, "0 " * 100_000), (2, "0 1 " * 50_000), (3, "0 " * 9), (4, "0 " * 9 + "2")]
    docs = [zeros, "x " + "1 0 " * 200_000 + "x", "0 " * 8, "0 " * 9, "0 " * 9, zeros + "2 3"]
    found = decontaminate.find_benchmark(frame(spark, docs), spark.createDataFrame(items, "item_id int, text string"))
    got = {r.doc_id: (r.found["n_words"], [tuple(h) for h in r.found.hits], r.found["items"]) for r in found.collect()}
    assert got == {
        0: (1_000_000, [(0, 1_000_000)], ["1", "3"]),
        1: (400_002, [(1, 400_001)], ["2"]),
        2: (8, [], []),
        3: (9, [(0, 9)], ["3"]),
        4: (9, [(0, 9)], ["3"]),
        5: (1_000_002, [(0, 1_000_001)], ["1", "3", "4"]),
    }


def test_benchmark_search_without_rows(spark):
    none = spark.createDataFrame([], "item_id int, text string")
    assert decontaminate.find_benchmark(frame(spark, []), none).count() == 0
    some = decontaminate.find_benchmark(frame(spark, ["a b", None]), none).select("found.*").collect()
    assert sorted(tuple(r) for r in some) == [(0, [], []), (2, [], [])]


def test_exact_duplicates(spark, texts):
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact.exact_duplicates(frame(spark, texts)).collect()}
    groups = collections.defaultdict(list)
    for i, text in enumerate(texts):
        groups[text or ""].append(i)
    assert got == {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    assert exact.exact_duplicates(frame(spark, [])).count() == 0


def test_filters_merge_without_loss():
    import numpy as np

    rng = np.random.default_rng(1)
    halves = [np.unique(rng.integers(0, 2**64, 500, np.uint64) >> np.uint64(s), return_counts=True) for s in (0, 0, 58)]
    kept = [exact.build_filter(*half) for half in halves]
    read = [exact.read_filter(*f[:3]) for f in kept]
    assert all((a == b[0]).all() for a, b in zip(read, halves))
    keys, counts = exact.merge_counts(read, [f[3] for f in kept])
    expected = collections.Counter()
    for values, n in halves:
        expected.update(dict(zip(values.tolist(), n.tolist())))
    assert dict(zip(keys.tolist(), counts.tolist())) == dict(expected) and (np.diff(keys) > 0).all()


def test_repeated_lines(spark):
    license_line, other = "Permission is hereby granted to anybody, É!", "a line of forty characters or more, rarely seen"
    docs = [f" {license_line.upper().replace('é', 'É')}\t\nown {i}\n{license_line}" for i in range(6)] + [other + "\n" + other] * 4 + ["short\nshort", "", None, license_line]
    rows = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in lines.drop_repeated_lines(frame(spark, docs)).collect()}
    key = lambda line: line.strip(" \t\n\v\f\r").translate(LOWER)
    holders = collections.defaultdict(set)
    for i, text in enumerate(docs):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    for i, text in enumerate(docs):
        old = (text or "").split("\n")
        kept = [x for x in old if len(key(x)) < 40 or len(holders[key(x)]) < 5 or i == max(holders[key(x)])]
        assert rows[i] == ("\n".join(kept), len(old), len(old) - len(kept))
    assert sum(r[2] for r in rows.values()) == 12


def test_line_runs_compact(spark):
    runs = lines.LineRuns(fanout=2)
    for i in range(5):
        runs.add(spark.createDataFrame([(i, "every"), (i, f"own {i}")], "id int, line string"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert [tuple(r) for r in runs.repeated(5).collect()] == [("every", 5, 4)]


def test_secrets(spark):
    # All credentials here are made up for the test.
    texts = [
        'é😀 password = "hunter22" token=abc secret:secret:abcdef', "AKIA" + "ABCD" * 4 + " " + "AKIA123", "x" + "0123456789abcdef" * 2,
        "key Zx9Qw3Er7Ty1Ui5Op0As here, not 123e4567-e89b-12d3-a456-426614174000", "", None, "plain words only",
    ]
    got = {r.doc_id: [(s.start, s.end, s.kind) for s in r.secrets] for r in secrets.find_secrets(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        expected = []
        for rank, (kind, pattern, group, least) in enumerate(secrets.FORMS):
            expected += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text or "", re.A) if len(m[group]) >= least]
        assert [s for s in got[i] if s[2] != "entropy"] == [(a, b, kind) for a, _, b, kind in sorted(expected)]
    assert [s for s in got[3]] == [(4, 24, "entropy")]


@pytest.mark.parametrize("symbols", ["0123456789ABCDEF", "abcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", secrets.SYMBOLS[:-4], secrets.SYMBOLS])
def test_random_strings_of_each_class_are_found(spark, symbols):
    # Random strings, made up for the test, stand for keys.
    rng = random.Random(6)
    keys = ["".join(rng.choices(symbols, k=20 + i % 3 * 4)) for i in range(900)]
    keys = [k for k in keys if re.search("[0-9]", k) and re.search("[A-Za-z]", k)]
    found = secrets.find_secrets(frame(spark, keys)).filter("exists(secrets, s -> s.kind = 'entropy')").count()
    assert found >= 0.98 * len(keys)


def test_joined_words_are_no_secrets(spark):
    names = ["/posts/2024/best-laptops-for-students", "/item/123e4567-e89b-12d3-a456-426614174000", "Battle_of_the_River_1945", "getCustomerAccountName2"]
    assert secrets.find_secrets(frame(spark, names)).filter("size(secrets) > 0").count() == 0


def test_window_entropy(spark):
    import math

    rng = random.Random(3)
    values = ["".join(rng.choices(secrets.SYMBOLS[: rng.randrange(1, 60)], k=rng.randrange(20, 50))) for _ in range(40)]
    got = spark.createDataFrame([(v,) for v in values], "v string").select(secrets.window_entropy(F.col("v"))).collect()
    entropy = lambda w: -sum(n / 20 * math.log2(n / 20) for n in collections.Counter(w).values())
    assert [r[0] for r in got] == pytest.approx([max(entropy(v[i : i + 20]) for i in range(len(v) - 19)) for v in values])


def test_toxicity_finds_changed_insults(spark):
    # Made-up words stand for insults.
    rng = random.Random(4)
    insults, syllables = ["blorgnak", "snirfelt", "quazdrip"], ["ta", "ren", "mo", "sil", "vek", "or", "un", "ti"]
    plain = lambda n: ["".join(rng.choices(syllables, k=rng.randrange(1, 5))) for _ in range(n)]
    labelled = [(" ".join(plain(40) + ([rng.choice(insults)] * (i % 4 == 0)) + plain(9)), int(i % 4 == 0)) for i in range(400)]
    model = toxicity.train(spark.createDataFrame([*labelled, (None, 0), ("no label", None)], "text string, toxic int"))
    tests = [" ".join(plain(30) + [w] + plain(5)) for w in ("BLORGNAK", "blor.gnak", "snirfeltt", "quazdrips")] + [" ".join(plain(60)) for _ in range(20)] + ["", None]
    rows = frame(spark, tests)
    scores = [r.score for r in rows.select("doc_id", model.score(spark, F.col("text")).alias("score")).orderBy("doc_id").collect()]
    assert min(scores[:4]) >= 0.7 > max(scores[4:])
    assert not toxicity.train(spark.createDataFrame([("a b c", 0)], "text string, toxic int")).weights.any()


@pytest.mark.parametrize(
    ("insults", "syllables"),
    [
        (["жлопник", "снирфель", "квадрюк"], ["та", "рен", "мо", "сил", "век", "ор", "ун", "ти"]),
        (["चमगूड़ा", "खिलपट", "झटूकर"], ["ता", "रे", "मो", "सि", "वे", "नी", "पु", "ल"]),
        (["zog", "qif", "wux"], ["ta", "ren", "mo", "sil", "vek", "or", "un", "ti"]),
    ],
)
def test_toxicity_of_other_scripts_and_short_words(spark, insults, syllables):
    # Made-up words stand for insults.
    rng = random.Random(7)
    known = syllables + [a + b for a in syllables for b in syllables]
    plain = lambda n: rng.choices(known, k=n)
    labelled = [(" ".join([*plain(40), *[rng.choice(insults)] * (i % 4 == 0), *plain(9)]), int(i % 4 == 0)) for i in range(400)]
    model = toxicity.train(spark.createDataFrame(labelled, "text string, toxic int"))
    tests = [" ".join([*plain(30), word.upper() + "!", *plain(5)]) for word in insults] + [" ".join(plain(60)) for _ in range(20)]
    rows = frame(spark, tests).select("doc_id", model.score(spark, F.col("text")).alias("score")).orderBy("doc_id")
    scores = [r.score for r in rows.collect()]
    assert min(scores[:3]) >= 0.7 > max(scores[3:])


def test_copies_do_not_bend_the_toxicity_curve(spark):
    # Made-up words stand for insults.
    labelled = [(f"word{i % 50} other{i} {'blorgnak' if i % 4 == 0 else 'plain'}", int(i % 4 == 0)) for i in range(200)]
    once, often = (toxicity.train(spark.createDataFrame(labelled + labelled[:1] * n, "text string, toxic int")) for n in (0, 3000))
    assert (often.slope, often.middle) == pytest.approx((once.slope, once.middle), rel=1e-3)


def test_secrets_of_very_long_texts(spark):
    """A made-up image in base64 and a list of hashes, each in one text."""
    rng = random.Random(8)
    image = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=100_000))
    hashes = "\n".join(f"{rng.getrandbits(128):032x}" for _ in range(10_000))
    found = {r.doc_id: r.secrets for r in secrets.find_secrets(frame(spark, [image, hashes, ""])).collect()}
    assert (0, 100_000) in {(s.start, s.end) for s in found[0]}
    assert [(s.start, s.end) for s in found[1] if s.kind == "hex"] == [(33 * i, 33 * i + 32) for i in range(10_000)]
    assert found[2] == []
