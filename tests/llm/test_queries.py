"""Every report of the text and page jobs, whole rows, against plain Python."""

from __future__ import annotations

import base64
import collections
import hashlib
import os
import re

import pytest

import corpus_pipeline
from lodestar.llm import bpe, queries, secrets

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")


@pytest.fixture(scope="module")
def odd(data_dir) -> str:
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def texts(spark, odd) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def rows(df) -> dict:
    """Rows by their first column, without it; no id comes twice."""
    found = df.collect()
    out = {r[0]: tuple(r)[1:] for r in found}
    assert len(out) == len(found)
    return out


def test_secret_scan(spark, odd, texts):
    forms = {
        "assign": (r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 2, 6),
        "access": (r"AKIA[A-Z0-9]+", 0, 20),
        "hex": (r"[0-9a-f]+", 0, 24),
    }
    got = rows(queries.secret_scan(spark, odd))
    assert got.keys() == texts.keys() and [f[0] for f in secrets.FORMS] == list(forms)
    for i, text in texts.items():
        spans = [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, (form, group, least)) in enumerate(forms.items()) for m in re.finditer(form, text, re.A) if len(m[group]) >= least]
        known = [s[2] for s in sorted(spans)]
        assert got[i][:4] == (*(sum(s.startswith(kind) for s in known) for kind in forms), sha256(",".join(known)))
        assert [s for s in got[i][4].split(",") if s and not s.startswith("entropy")] == known


def test_benchmark_overlap(spark, odd, texts):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    holders = collections.defaultdict(set)
    for item in spark.read.parquet(f"{odd}/benchmark.parquet").collect():
        words = split(item.text)
        width = min(10, len(words))
        for i in range(len(words) - width + 1 if words else 0):
            holders[tuple(words[i : i + width])].add(str(item.item_id))
    got = rows(queries.benchmark_overlap(spark, odd))
    for i, text in texts.items():
        words, hit, items = split(text), set(), set()
        for width in {len(w) for w in holders}:
            for at in range(len(words) - width + 1):
                own = holders.get(tuple(words[at : at + width]))
                if own:
                    hit.update(range(at, at + width))
                    items |= own
        assert got.pop(i) == (len(words), len(hit), len(items), sha256(",".join(sorted(items))), bool(hit))
    assert not got


def test_token_round_trip(spark, odd, texts):
    import tiktoken
    from tiktoken.load import load_tiktoken_bpe

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=load_tiktoken_bpe(path), special_tokens={})
    want = {i: library.encode_ordinary(text) for i, text in texts.items()}
    assert rows(queries.token_round_trip(spark, odd)) == {i: (len(ids), sha256(",".join(map(str, ids))), sha256(texts[i])) for i, ids in want.items()}


def test_repeated_lines(spark, odd, texts):
    key = lambda line: line.strip(" \t\n\v\f\r").translate(LOWER)
    holders = collections.defaultdict(set)
    for i, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(i)
    want = {}
    for i, text in texts.items():
        old = text.split("\n")
        kept = [line for line in old if len(key(line)) < 40 or len(holders[key(line)]) < 5 or i == max(holders[key(line)])]
        want[i] = len(old), len(old) - len(kept), sha256("\n".join(kept))
    assert rows(queries.repeated_lines(spark, odd)) == want
    assert any(n for _, n, _ in want.values())


def test_archived_pages(spark, odd):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{odd}/pages.parquet").collect()}
    last = {html: i for i, html in sorted(pages.items())}
    digest = lambda html: base64.b32encode(hashlib.sha1(html).digest()).decode()
    want = {i: (len(h), digest(h), "response" if last[h] == i else "revisit", None if last[h] == i else last[h]) for i, h in pages.items()}
    assert rows(queries.archived_pages(spark, odd)) == want


def test_url_verdicts(spark, odd):
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]
    got = rows(queries.url_verdicts(spark, odd))
    for page in spark.read.parquet(f"{odd}/pages.parquet").collect():
        address = re.search(r"://([^/?#]*)([^?#]*)", page.url or "")
        host, path = (address[1].translate(LOWER), address[2]) if address else ("", "")
        fits = [(len(h + p), h + p, verdict) for verdict, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        found = got.pop(page.page_id)
        assert found[:2] == (host, path)
        assert found[2:] == max(fits)[1:] if fits else found[2] is None
    assert not got


def test_identical_documents(spark, odd, texts):
    groups = collections.defaultdict(list)
    for i, text in texts.items():
        groups[text].append(i)
    want = {i: (max(groups[text]), len(groups[text]), i == max(groups[text]), sha256(text)) for i, text in texts.items()}
    assert rows(queries.identical_documents(spark, odd)) == want


def test_similar_documents(spark, odd, texts):
    sets, holders = {}, collections.defaultdict(set)
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER))
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
        for shingle in sets[i]:
            holders[shingle].add(i)
    component = {}
    for first in sorted(texts):
        waiting = [] if first in component else [first]
        while waiting:
            i = waiting.pop()
            if i not in component:
                component[i] = first
                shared = collections.Counter(j for shingle in sets[i] for j in holders[shingle])
                waiting += [j for j, n in shared.items() if 100 * n >= 85 * (len(sets[i]) + len(sets[j]) - n)]
    assert rows(queries.similar_documents(spark, odd)) == {i: (len(sets[i]), component[i], component[i] == i) for i in texts}


def test_reports_and_stages_without_rows(spark, odd, tmp_path):
    for name in TABLES:
        spark.read.parquet(f"{odd}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    reports = [
        queries.secret_scan, queries.benchmark_overlap, queries.token_round_trip, queries.repeated_lines, queries.url_verdicts, queries.archived_pages,
        queries.identical_documents, queries.similar_documents, queries.toxicity_scores, queries.phrase_collocations, queries.embedding_clusters, queries.packed_documents,
    ]
    for report in reports:
        assert report(spark, str(tmp_path)).count() == 0, report.__name__
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0, name
