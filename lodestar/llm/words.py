"""Word and shingle hashes of whole texts, computed on Arrow buffers with numpy.

A text is never turned into Python strings: its UTF-8 bytes are mapped
through a table that also folds A-Z onto a-z, and every word becomes one
64-bit hash.  Equal words have equal hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: ASCII bytes that are neither digits nor letters.
NOT_ALPHANUMERIC = bytes(b for b in range(0x80) if not chr(b).isalnum())


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values(separators: bytes) -> np.ndarray:
    """A value per byte: 0 for separators, the same one for a letter's two ASCII cases."""
    values = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[list(separators)] = 0
    return values


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    if len(_POWERS.get(base, ())) < n:
        factors = np.full(max(n, CHUNK_BYTES + 4096), base, np.uint64)
        factors[0] = 1
        _POWERS[base] = np.multiply.accumulate(factors)
    return _POWERS[base][:n]


def slices(texts: pa.Array, limit: int = 4 * CHUNK_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of about ``limit`` bytes, at least one row each."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + limit, "right")))
        yield texts.slice(at, end - at)
        at = end


def hash_words(texts: pa.Array, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bounds, hashes): the words of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``.

    A null text has no words.  Memory beyond the result follows CHUNK_BYTES
    or the longest word, not the longest text.
    """
    edges, data = text_bytes(texts)
    starts, hashes, at = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], int(edges[0])
    while at < edges[-1]:
        end = _word_end(data, at + CHUNK_BYTES, edges, values)
        v = values[data[at:end]]
        in_word = v != 0
        first = in_word.copy()
        first[1:] &= ~in_word[:-1]
        inside = edges[np.searchsorted(edges, at) : np.searchsorted(edges, end)] - at
        first[inside] = in_word[inside]
        begin = np.flatnonzero(first)
        if len(begin):
            sums = np.add.reduceat(v * _powers(_BASE, len(v)), begin)
            hashes.append(mix(sums * _powers(_BASE_INVERSE, len(v))[begin]))
            starts.append(begin + at)
        at = end
    return np.searchsorted(np.concatenate(starts), edges), np.concatenate(hashes)


def _word_end(data: np.ndarray, at: int, edges: np.ndarray, values: np.ndarray) -> int:
    """The first position from ``at`` on that does not lie inside a word."""
    if at >= edges[-1]:
        return int(edges[-1])
    stop = int(edges[np.searchsorted(edges, at)])
    while at < stop:
        found = np.flatnonzero(values[data[at : min(stop, at + 4096)]] == 0)
        if len(found):
            return at + int(found[0])
        at += 4096
    return stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(edges, data): the UTF-8 bytes of text ``i`` are ``data[edges[i]:edges[i + 1]]``; a null has none."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return edges, np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)


def hash_runs(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` consecutive words; the caller skips runs that cross texts."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.full(n, width, np.uint64)
    for i in range(width):
        out = out * np.uint64(_BASE) + words[i : i + n]
    return mix(out)
