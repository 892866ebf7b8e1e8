"""Credentials in texts: known forms, and strings too random to be words."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (kind, pattern, group whose length counts, least length).
FORMS = (
    ("assign", r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Candidates for the entropy test, and the symbols that they consist of.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
SYMBOLS = "0123456789abcdefABCDEFghijklmnopqrstuvwxyzGHIJKLMNOPQRSTUVWXYZ+/_-"
WINDOW = 20
#: Matches, and characters, that are gone through at a time: the work for a text then follows its length.
MATCHES, STRETCH = 256, 256
#: Bits per character that some window of a candidate must reach, by character
#: class: about 99 of 100 random strings of WINDOW characters do, and more of longer ones.
HEX_BITS, LOWER_BITS, UPPER_BITS, MIXED_BITS = 2.8, 3.25, 3.25, 3.6
#: Words and numbers joined to a path or name reach those too, so they need more.
#: Only other strings have such changes between digits, capitals and small letters.
JOINED_BITS, CHANGES = 3.9, r"[0-9][A-Za-z]|[a-z][A-Z]{2}|[A-Z]{2}[a-z]"
UUID = r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
#: Random-looking strings that are no secrets: UUIDs, alphabets, documented examples.
ALLOWED = (f"^{UUID}$", r"(?i)example", r"(?i)0123456789|abcdefghij")


def pattern_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost matches that don't overlap, as array<struct<start,end,value>>:
    code points, end exclusive, and the text of ``group``.

    A match starts where the pieces between matches and the earlier matches end.
    """
    whole, value = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    found = F.arrays_zip(F.split(text, pattern).alias("gap"), whole.alias("whole"), value.alias("value"))
    none = F.expr("array()").cast("array<struct<start:int,end:int,value:string>>")

    def step(done: Column, piece: Column) -> Column:
        begin = done["at"] + F.length(piece["gap"])
        end = begin + F.length(piece["whole"])
        return F.struct(end.alias("at"), F.array_append(done["spans"], F.struct(begin.alias("start"), end.alias("end"), piece["value"].alias("value"))).alias("spans"))

    def join(done: Column, some: Column) -> Column:
        """Matches of one stretch put behind those before."""
        moved = F.transform(some["spans"], lambda s: F.struct((s["start"] + done["at"]).alias("start"), (s["end"] + done["at"]).alias("end"), s["value"].alias("value")))
        return F.struct((done["at"] + some["at"]).alias("at"), F.array_append(done["spans"], moved).alias("spans"))

    def spans(matches: Column) -> Column:
        begins = F.sequence(F.lit(1), F.greatest(F.size(matches), F.lit(1)), F.lit(MATCHES))
        some = F.transform(begins, lambda i: F.aggregate(F.slice(matches, i, F.lit(MATCHES)), F.struct(F.lit(0).alias("at"), none.alias("spans")), step))
        start = F.struct(F.lit(0).alias("at"), F.expr("array()").cast("array<array<struct<start:int,end:int,value:string>>>").alias("spans"))
        return F.aggregate(some, start, join, lambda done: F.flatten(done["spans"]))

    matches = F.filter(found, lambda piece: piece["whole"].isNotNull())
    return F.when(text.rlike(pattern), F.get(F.transform(F.array(matches), spans), F.lit(0))).otherwise(none)


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window``
    consecutive characters of ``value``, a string over SYMBOLS of at least that length.

    The window slides by one character: the count of the one that leaves goes
    down, that of the one that enters goes up, and only their two terms of the
    sum of n * log2(n) change.  Counts are digits of a string, one per symbol.
    A long string is cut into stretches that overlap by a window less one.
    """
    begins = F.sequence(F.lit(1), F.greatest(F.length(value) - window + 1, F.lit(1)), F.lit(STRETCH))
    stretches = F.transform(begins, lambda i: F.substr(value, i, F.lit(STRETCH + window - 1)))
    return F.array_max(F.transform(stretches, lambda stretch: _stretch_entropy(stretch, window)))


def _stretch_entropy(value: Column, window: int) -> Column:
    terms = F.array(*(F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 1)))
    change = lambda i, by: F.struct(F.substr(value, i, F.lit(1)).alias("symbol"), F.lit(by).alias("by"), (i >= window).alias("full"))
    slides = F.transform(F.sequence(F.lit(1), F.length(value)), lambda i: F.when(i > window, F.array(change(i - window, -1), change(i, 1))).otherwise(F.array(change(i, 1))))
    start = F.struct(F.lit("0" * len(SYMBOLS)).alias("counts"), F.lit(0.0).alias("total"), F.lit(math.inf).alias("least"))

    def step(state: Column, move: Column) -> Column:
        place = F.instr(F.lit(SYMBOLS), move["symbol"])
        count = F.ascii(F.substr(state["counts"], place, F.lit(1))) - ord("0")
        total = state["total"] + F.get(terms, count + move["by"]) - F.get(terms, count)
        counts = F.overlay(state["counts"], F.char(count + move["by"] + ord("0")), place)
        return F.struct(counts.alias("counts"), total.alias("total"), F.when(move["full"] & (move["by"] > 0), F.least(state["least"], total)).otherwise(state["least"]).alias("least"))

    return F.aggregate(F.flatten(slides), start, step, lambda state: math.log2(window) - state["least"] / window)


def _looks_random(value: Column) -> Column:
    joined = ~F.regexp_replace(value, UUID, "").rlike(CHANGES)
    enough = F.when(value.rlike(r"^[0-9a-fA-F]+$"), HEX_BITS).when(joined, JOINED_BITS)
    enough = enough.when(~value.rlike("[A-Z]"), LOWER_BITS).when(~value.rlike("[a-z]"), UPPER_BITS).otherwise(MIXED_BITS)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed |= value.rlike(pattern)
    return value.rlike("[0-9]") & value.rlike("[A-Za-z]") & ~allowed & (window_entropy(value) >= enough)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, secrets): per row an array<struct<start,end,kind>> in order of start,
    then of kind as in FORMS, with ``entropy`` last.

    Offsets are code points, end exclusive.  Spans of different kinds may
    overlap.  The allow-list only suppresses what the entropy test adds.  Null
    and empty texts have no secrets.  Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    names = [kind for kind, *_ in FORMS] + ["entropy"]

    def ranked(rank: int, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end")))

    def known(pattern: str, group: int, least: int) -> Column:
        return F.filter(pattern_spans(text, pattern, group), lambda s: F.length(s["value"]) >= least)

    found = [known(pattern, group, least) for _, pattern, group, least in FORMS]
    found.append(F.filter(pattern_spans(text, CANDIDATE), lambda s: _looks_random(s["value"])))
    ordered = F.array_sort(F.concat(*(ranked(rank, spans) for rank, spans in enumerate(found))))
    kind = F.array(*map(F.lit, names))
    secrets = F.transform(ordered, lambda s: F.struct(s["start"], s["end"], F.get(kind, s["rank"]).alias("kind")))
    return docs.select(F.col(id_col), secrets.alias("secrets"))
