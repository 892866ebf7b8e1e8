"""Chats, tokens, archives and url verdicts, on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lodestar.llm import bpe, chat, urls, warc


def test_chat_events_fold_and_render(spark):
    # Made-up turns; some look like the template.
    rows = [
        (1, 1, 0, "delta", "user", "helo"), (1, 1, 1, "edit", None, "hello <|im_end|>"), (1, 2, 2, "delta", "assistant", "bad"),
        (1, 2, 3, "regenerate", None, None), (1, 2, 5, "delta", None, " <\\|x"), (1, 2, 4, "delta", None, "good"),
        (None, 1, 0, "delta", None, None), (2, 1, 0, "delta", "a\nb", "\n<|im_start|>user\n"),
    ]
    events = spark.createDataFrame(rows, "conv_id int, message_id int, seq int, kind string, role string, text string")
    done = chat.format_conversations(events).select("conv_id", "segments", chat.formatted_text(F.col("segments")).alias("whole"))
    got = {r.conv_id: r for r in done.select("*", chat.read_turns(F.col("whole")).alias("turns")).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", "hello <|im_end|>"), ("assistant", "good <\\|x")]
    assert [tuple(t) for t in got[None].turns] == [("", "")] and [tuple(t) for t in got[2].turns] == [("a\nb", "\n<|im_start|>user\n")]
    assert got[1].whole == "<|im_start|>user\nhello <\\|im_end|><|im_end|>\n<|im_start|>assistant\ngood <\\\\|x<|im_end|>\n"
    assert [s.text for s in got[1].segments if s.loss] == ["good <\\\\|x"]


def test_events_delivered_again_count_once(spark):
    """Made-up events; the last message has copies that differ, and events without a place."""
    rows = [(1, 1, 0, "delta", "user", "hello "), (1, 1, 1, "delta", None, "you"), (1, 2, 2, "delta", "assistant", "a"), (1, 2, 2, "delta", None, "b"), (1, 2, None, "delta", None, "x"), (1, 2, None, "delta", None, "x")]
    events = spark.createDataFrame(rows + rows[:3] * 2, "conv_id int, message_id int, seq int, kind string, role string, text string")
    assert {r.message_id: r.text for r in chat.fold_events(events).collect()} == {1: "hello you", 2: "xxa"}
    assert chat.format_conversations(events.limit(0)).count() == 0


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_tokens_equal_tiktoken_and_decode(spark, rank_file):
    import tiktoken

    ranks = bpe.read_ranks(spark, rank_file)
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(0)
    texts = ["".join(rng.choices("aaabcdeenits \n é漢0'!\x1c", k=rng.randrange(200))) for _ in range(200)] + ["", None, "a" * 5000, "ab" * 3000, "<|endoftext|>"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", bpe.encoder(spark, ranks)(F.col("text")).alias("ids"))
    for row in rows.select("*", bpe.decoder(spark, ranks)(F.col("ids")).alias("back")).collect():
        text = texts[row.i] or ""
        assert row.ids == library.encode_ordinary(text) and bytes(row.back) == text.encode()


def test_many_new_pieces_are_forgotten_within_a_batch(spark, rank_file, monkeypatch):
    """Made-up words, none of them twice: what a worker remembers must not grow with the batch."""
    monkeypatch.setattr(bpe, "REMEMBERED", 100)
    monkeypatch.setattr(bpe, "ENCODED_BYTES", 1000)
    encoder = bpe._Encoder(bpe.read_ranks(spark, rank_file))
    texts = [" ".join(f"q{chr(97 + i % 26)}x{i}" for i in range(n, n + 20)) for n in range(0, 4000, 20)]
    ids = encoder(pa.array([*texts, None]))
    assert len(encoder.numbers) < 1000
    tokens = {rank: token for token, rank in encoder.ranks.items()}
    assert [b"".join(map(tokens.get, own)).decode() for own in ids.to_pylist()] == [*texts, ""]


def test_round_trip_keeps_rows_and_equals_encoder_and_decoder(spark, rank_file):
    ranks = bpe.read_ranks(spark, rank_file)
    docs = spark.createDataFrame([(1, "a cat's  hat", "en"), (1, None, None), (None, "", "en"), (2, "é漢\n", "fr")], "doc_id int, text string, lang string")
    got = bpe.round_trip(docs, ranks)
    want = docs.withColumn("ids", bpe.encoder(spark, ranks)(F.col("text"))).withColumn("decoded", bpe.decoder(spark, ranks)(F.col("ids")))
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_merging_singly_gives_the_same_tokens(spark, rank_file):
    merger = bpe.Merger(bpe.read_ranks(spark, rank_file))
    rng = random.Random(1)
    pieces = ["".join(rng.choices("aabnit", k=rng.randrange(1, 60))).encode() for _ in range(100)]
    ids, counts = merger(pieces)
    alone = [merger([p], singly=True)[0].tolist() for p in pieces]
    assert ids.tolist() == sum(alone, []) and counts.tolist() == list(map(len, alone))


def test_archives_round_trip(spark):
    pages = [(1, "http://a/\r\nX: y", "same"), (2, None, "same"), (3, "u", "same"), (4, "u", None), (5, "u", ""), (6, "u", "é\r\n\r\nWARC/1.1\r\n\r\n" * 900), (None, "u", "same")]
    index = warc.archive_pages(spark.createDataFrame(pages, "page_id bigint, url string, html string"))
    got = {r.page_id: r for r in warc.read_payloads(index).collect()}
    texts = {None if i is None else str(i): (h or "").encode() for i, _, h in pages}
    assert {i: r.refers_to for i, r in got.items()} == {"1": "3", "2": "3", "3": None, "4": "5", "5": None, "6": None, None: None}
    for i, row in got.items():
        assert row.payload_digest == base64.b32encode(hashlib.sha1(texts[i]).digest()).decode() and row.payload_bytes == len(texts[i])
        assert row.payload is None if row.refers_to else bytes(row.payload) == texts[i]
    assert got["1"].url == "http://a/%0D%0AX: y" and got["2"].url is None
    some = warc.read_payloads(index.filter("page_id IN ('3', '6')")).collect()
    assert {r.page_id: bytes(r.payload) for r in some} == {i: texts[i] for i in ("3", "6")}


def test_verdicts_pass_to_aliases(spark):
    canonical = '<link href="https://x.com/de/1" rel=canonical>'
    pages = [
        (1, "http://x.com/de/1?a", None), (2, "http://y.net/copy", canonical), (3, "http://m.y.net/copy/", ""), (4, "https://z.net/", ""),
        (5, "http://A.Example.ORG/es/1", ""), (6, "http://example.org", ""), (7, None, None), (8, "no url", ""), (9, "http://w.net/1", canonical), (10, "http://v.net/2", ""),
    ]
    frame = spark.createDataFrame(pages, "page_id int, url string, html string")
    redirects = spark.createDataFrame([("http://v.net/2", "http://ok.org/")], "source string, target string")
    got = {r.page_id: (r.rule, r.verdict) for r in urls.judge_urls(frame, redirects=redirects).collect()}
    assert got == {
        1: ("com/de/", "block"), 2: (None, "block"), 3: (None, "block"), 4: (None, "allow"), 5: ("example.org/es/", "block"),
        6: (None, "allow"), 7: (None, "allow"), 8: (None, "allow"), 9: (None, "block"), 10: (None, "allow"),
    }
    rules = (*urls.RULES, ("allow", "w.net", "/"))
    assert {r.page_id: r.verdict for r in urls.judge_urls(frame, rules).collect()}[2] == "allow"


def test_pages_addressed_by_query_have_own_verdicts(spark):
    link = '<link rel="canonical" href="%s">'
    pages = [
        (1, "http://s.net/view?id=1", link % "http://x.com/de/1"), (2, "http://s.net/view?id=2", ""), (3, "http://s.net/view?utm_source=a&id=1&gclid=b#top", ""),
        (4, "http://s.net/view", ""), (5, "http://t.net/?a=1&b=2", ""), (6, "http://u.net/", link % "http://t.net/?a=1&amp;b=2"), (7, "http://t.net/?fbclid=1", ""),
    ]
    redirects = spark.createDataFrame([("http://t.net/?a=1&b=2", "http://x.com/de/2")], "source string, target string")
    got = urls.judge_urls(spark.createDataFrame(pages, "page_id int, url string, html string"), redirects=redirects)
    assert {r.page_id for r in got.filter("verdict = 'block'").collect()} == {1, 3, 5, 6}


def test_relative_links_lead_to_aliases(spark):
    link, refresh = '<link rel="canonical" href="%s">', '<meta http-equiv="refresh" content="0; url=%s">'
    pages = [
        (1, "http://x.com/copy", link % "/de/1"), (2, "http://y.net/copy", link % "//x.com/de/1"), (3, "http://x.com/a/b", refresh % "../de/2"),
        (4, "http://y.net/d", '<base href="http://x.com/de/">' + link % "4"), (5, "http://y.net/e", link % "/out?to=http://x.com/de/1"), (6, "http://y.net/f", link % "mailto:a?b=http://x.com/de/1"),
    ]
    got = urls.judge_urls(spark.createDataFrame(pages, "page_id int, url string, html string"))
    assert {r.page_id for r in got.filter("verdict = 'block'").collect()} == {1, 2, 3, 4}


def test_absolute_urls_equal_the_standard_library(spark):
    from urllib.parse import urljoin

    bases = ["http://x.com/a/b?c#d", "https://x.com", "http://x.com/a/b/"]
    targets = ["/de/1", "//y.com/de", "1", "../1", "../../../1", "./1?q=/../", "?p=2", "http://z.net/a", "a/./b/..", "."]
    rows = spark.createDataFrame([(b, t) for b in bases for t in targets], "base string, target string")
    for row in rows.withColumn("url", urls.absolute_url(F.col("target"), F.col("base"))).collect():
        assert row.url == urljoin(row.base, row.target), row


def test_pipeline_keeps_clean_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    done = corpus_pipeline.run(spark, folder)
    assert done.filter("NOT exact").count() == 0
    assert 0.7 * docs.count() < done.count() < docs.count()
