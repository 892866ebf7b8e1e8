"""Web pages as WARC archives, and selective reads of them through an index."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.session import fresh_subdir, materialize

#: Ranges of records that lie closer together than this are read at once, up to READ_BYTES.
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20
_HEAD_BYTES = 4 << 10
_INDEX = "path string, offset bigint, length bigint, record_type string, page_id string, refers_to string, url string, payload_digest string, payload_bytes bigint"


def sha1_base32(data: Column) -> Column:
    """The SHA-1 of ``data`` in upper-case base32: five hex digits are four of base32."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """One record per page (page_id, url, html) into new files below ``folder``.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with
    the largest page_id is stored as response; the others become revisit
    records that refer to it and hold no payload.  A null html is an empty
    payload.  Line breaks of a url are percent-encoded, a null url is left
    out.  Rows that share the largest page_id are all responses, and so is a
    row with a null page_id.  Other columns are ignored.

    Spark's text writer puts the records, which end in two line breaks, into
    the files, so a lost task leaves nothing behind.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), sha1_base32(html).alias("digest"), F.octet_length(html).alias("bytes"))
    same = rows.filter(F.col("bytes") >= min_bytes).groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("pages"))
    holders = materialize(same.filter("pages > 1").select("digest", "holder"), "payload-holders")
    rows = rows.join(holders, "digest", "left")
    revisit = F.coalesce((F.col("page_id") < F.col("holder")) & (F.col("bytes") >= min_bytes), F.lit(False))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", url), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("X-Payload-Length", F.col("bytes")),
        F.when(revisit, F.concat(line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), "holder", F.lit(">"))), line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", F.octet_length("block")),
        F.lit("\r\n"),
    )
    rows.withColumn("block", block).select(F.concat(head, "block").alias("value")).write.option("lineSep", "\r\n\r\n").text(folder)


def _open(path: str) -> pa.NativeFile:
    system, name = pa.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    return system.open_input_file(name)


def _field(head: bytes, name: bytes) -> str | None:
    found = re.search(rb"\r\n" + name + rb": (.*?)\r\n", head, re.S)
    return found[1].decode() if found else None


def _headers(path: str) -> Iterator[dict]:
    """An index row per record; payloads are skipped, not read."""
    with _open(path) as file:
        at, size = 0, file.size()
        while at < size:
            head, more = b"", _HEAD_BYTES
            while b"\r\n\r\n" not in head:
                file.seek(at)
                head, more = file.read(more), more * 2
            head = head[: head.index(b"\r\n\r\n") + 2]
            length = len(head) + 2 + int(_field(head, b"Content-Length"))
            page = lambda name: (_field(head, name) or "")[len("<urn:page:") : -1] or None
            yield {
                "path": path, "offset": at, "length": length, "record_type": _field(head, b"WARC-Type"), "page_id": page(b"WARC-Record-ID"),
                "refers_to": page(b"WARC-Refers-To"), "url": _field(head, b"WARC-Target-URI"),
                "payload_digest": _field(head, b"WARC-Payload-Digest")[len("sha1:") :], "payload_bytes": int(_field(head, b"X-Payload-Length")),
            }
            at += length + 4


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Where each record of the archives below ``folder`` lies, with its url and digest.

    Stored before any record is read, so that selections only touch the index.
    """
    files = spark.read.format("binaryFile").load(folder).filter("length > 0").select("path")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = list(_headers(path))
                yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    return materialize(files.repartition(max(1, files.count())).mapInArrow(scan, _INDEX), "archive-index")


SCHEMA = pa.schema([(name, {"string": pa.string(), "bigint": pa.int64()}[kind]) for name, kind in (c.split() for c in _INDEX.split(", "))])


def read_payloads(records: DataFrame) -> DataFrame:
    """The selected index rows with their ``payload``; a revisit's is null.

    Rows are sorted by file and offset, and neighbours are fetched with one
    ranged read.
    """
    spans = records.repartitionByRange("path", "offset").sortWithinPartitions("path", "offset")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, at = batch.to_pylist(), 0
            while at < len(rows):
                first, end = rows[at], at + 1
                while end < len(rows) and rows[end]["path"] == first["path"] and _near(first, rows[end - 1], rows[end]):
                    end += 1
                with _open(first["path"]) as file:
                    file.seek(first["offset"])
                    data = file.read(rows[end - 1]["offset"] + rows[end - 1]["length"] - first["offset"])
                for row in rows[at:end]:
                    record = data[row["offset"] - first["offset"] :][: row["length"]]
                    row["payload"] = record.split(b"\r\n\r\n", 2)[2] if row["record_type"] == "response" else None
                yield pa.RecordBatch.from_pylist(rows[at:end], SCHEMA.append(pa.field("payload", pa.binary())))
                at = end

    return spans.mapInArrow(fetch, f"{_INDEX}, payload binary")


def _near(first: dict, last: dict, row: dict) -> bool:
    return row["offset"] - last["offset"] - last["length"] <= GAP_BYTES and row["offset"] + row["length"] - first["offset"] <= READ_BYTES


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``pages`` as archives, by default to a new shared folder, and return their index."""
    folder = folder or fresh_subdir(pages.sparkSession, "archives")
    write_archives(pages, folder)
    return index_archives(pages.sparkSession, folder)
