"""Toxic texts by a subsequence string kernel, which also finds insults with
letters replaced, left out or put between."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.words import CHUNK_BYTES, mix, slices, text_bytes

#: The kernel compares subsequences of ORDER letters that span at most SPAN; each letter of the span costs DECAY.
#: Both ends of a word count as letters, so that words of two letters have one. Each weighs
#: EDGE_SHARE, so that longer words with something put before or after them stay similar.
ORDER, SPAN, DECAY, EDGE_SHARE = 4, 6, 0.7, 0.2
#: Labelled texts that a model is fitted on at most, about; and words: landmarks, toxic and clean examples.
TRAINING_TEXTS, LANDMARKS, TOXIC_WORDS, CLEAN_WORDS = 20_000, 256, 600, 12_000

_OFFSETS = [(0, *rest) for rest in combinations(range(1, SPAN), ORDER - 1)]
#: Subsequences are hashed to so many bits.
_CODE_BITS = 22
_CODES = 1 << _CODE_BITS
_LEAST_NORM = (EDGE_SHARE**2 * DECAY**ORDER) ** 2
_FACTOR, _EDGE = np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B)


def _letters() -> np.ndarray:
    """A hash per code point: letters of all scripts, the same for both cases,
    and digits and signs as the letters that they stand in for; 0 for the rest,
    accents that are written on their own included."""
    same = np.zeros(0x32001, np.uint64)
    for point in range(0x80, 0x20000):
        if unicodedata.category(chr(point))[0] in "LMN" and not 0x300 <= point < 0x370:
            same[point] = ord(chr(point).lower()[0])
    same[0x20000:-1] = np.arange(0x20000, len(same) - 1)
    for i in range(26):
        same[ord("a") + i] = same[ord("A") + i] = ord("a") + i
    for sign, letter in zip("013457$@", "oieastsa"):
        same[ord(sign)] = ord(letter)
    return np.where(same > 0, mix(same) >> np.uint64(32) | np.uint64(1), np.uint64(0)).astype(np.uint32)


_LETTERS = _letters()
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _letters_at(data: np.ndarray) -> np.ndarray:
    """The hash of the letter whose UTF-8 form begins at each byte, else 0."""
    letters = _LETTERS[:256][data]
    letters[data >= 0x80] = 0
    lead = np.flatnonzero(data >= 0xC0)
    for least, most, more in ((0xC0, 0xDF, 1), (0xE0, 0xEF, 2), (0xF0, 0xF7, 3)):
        at = lead[(data[lead] >= least) & (data[lead] <= most)]
        point = data[at].astype(np.int32) - least
        for i in range(1, more + 1):
            point = point << 6 | data[np.minimum(at + i, len(data) - 1)] & 0x3F
        letters[at] = _LETTERS[np.minimum(point, len(_LETTERS) - 1)]
    return letters


def _words(edges: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(letters, word, starts, at): the letters of all texts without signs between
    them and with an edge at both ends of each word, the number of the word that
    each belongs to, the first of each word, and its position in ``data``."""
    data = data[edges[0] : edges[-1]]
    new = _SPACE[data]
    new[edges[1:-1][edges[1:-1] < edges[-1]] - edges[0]] = True
    letters = _letters_at(data)
    real = np.flatnonzero(letters)
    word = np.cumsum(new, dtype=np.int32)[real]
    starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]])) if len(word) else np.empty(0, np.int64)
    number = np.arange(len(starts))
    word = np.repeat(number, np.diff(starts, append=len(word)))
    marked = np.full(len(word) + 2 * len(starts), _EDGE)
    marked[np.arange(len(word)) + 2 * word + 1] = letters[real]
    return marked, np.repeat(number, np.diff(starts, append=len(word)) + 2), starts + 2 * number, real[starts] + edges[0]


def _subsequences(letters: np.ndarray, word: np.ndarray):
    """Codes and weights of the subsequences that begin at each letter, one offset pattern at a time; weight 0 where the word ends first."""
    n, share = len(letters), np.where(letters == _EDGE, np.float32(EDGE_SHARE), np.float32(1))
    for offsets in _OFFSETS:
        code, last = letters[: max(0, n - offsets[-1])].copy(), offsets[-1]
        for offset in offsets[1:]:
            code = code * _FACTOR + letters[offset : offset + len(code)]
        weight = share[: len(code)] * share[last:] * (word[last:] == word[: len(code)])
        yield code * _FACTOR >> np.uint32(32 - _CODE_BITS), weight * np.float32(DECAY ** (last + 1))


def word_margins(edges: np.ndarray, data: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position, margin) of every word: the model's weights of its subsequences, over their norm."""
    letters, word, starts, at = _words(edges, data)
    if not len(starts):
        return at, np.empty(0, np.float32)
    total, norm = np.zeros(len(letters), np.float32), np.zeros(len(letters), np.float32)
    for code, weight in _subsequences(letters, word):
        total[: len(code)] += weights[code] * weight
        norm[: len(code)] += weight * weight
    norm = np.add.reduceat(norm, starts)
    return at, np.add.reduceat(total, starts) / np.sqrt(np.maximum(norm, np.float32(_LEAST_NORM)))


def _features(words: list[str], codes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(codes, matrix): a row of normalised kernel features per word, for the given codes or all that occur."""
    edges, data = text_bytes(pa.array(words, pa.string()))
    letters, word, _, at = _words(edges, data)
    rows = (np.searchsorted(edges, at, "right") - 1)[word]
    found = [(rows[: len(code)][weight > 0], code[weight > 0], weight[weight > 0]) for code, weight in _subsequences(letters, word)]
    row, code, weight = map(np.concatenate, zip(*found))
    norm = np.sqrt(np.maximum(np.bincount(row, weight**2, len(words)), _LEAST_NORM))
    codes = np.unique(code) if codes is None else codes
    column = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
    known = codes[column] == code
    matrix = np.zeros((len(words), len(codes)), np.float32)
    np.add.at(matrix, (row[known], column[known]), weight[known])
    return codes, matrix / norm[:, None].astype(np.float32)


def fit_svm(features: np.ndarray, signs: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Weights, the last one for a constant, of a linear SVM with squared hinge loss, by Newton steps."""
    x = np.concatenate([features, np.ones((len(features), 1))], axis=1)
    w = np.zeros(x.shape[1])
    for _ in range(50):
        wrong = signs * (x @ w) < 1
        a = x[wrong] * cost[wrong, None]
        new = np.linalg.solve(np.eye(len(w)) * 0.5 + a.T @ x[wrong], a.T @ signs[wrong])
        if np.allclose(new, w, atol=1e-6):
            break
        w = (w + new) / 2 if _ > 20 else new
    return w


@dataclass
class ToxicityModel:
    """Weights of letter subsequences, and the curve from a text's worst word to a score."""

    weights: np.ndarray
    slope: float = 0.0
    middle: float = 0.0

    def worst_word(self, spark: SparkSession, text: Column) -> Column:
        """The highest margin of any word; -10 for a text without words."""
        shared = spark.sparkContext.broadcast(self.weights)

        @F.arrow_udf("double")
        def worst(texts: pa.Array) -> pa.Array:
            parts = []
            for some in slices(texts, CHUNK_BYTES):  # the kernel needs some hundred bytes for each letter
                edges, data = text_bytes(some)
                at, margins = word_margins(edges, data, shared.value)
                top = np.full(len(some), -10.0)
                np.maximum.at(top, np.searchsorted(edges, at, "right") - 1, margins)
                parts.append(pa.array(top))
            return pa.concat_arrays(parts)

        return worst(text)

    def score(self, spark: SparkSession, text: Column) -> Column:
        """From 0 to 1, higher for texts that are likelier toxic.  Null and empty texts score near 0."""
        return 1 / (1 + F.exp((self.middle - self.worst_word(spark, text)) * self.slope))


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit a model to texts with label 1 (toxic) or 0; rows without a label are left out.

    Labels hold for texts, not words.  So toxic words are searched first: those
    found in toxic texts almost only, each time the one that explains most of
    what the words before it leave unexplained, so that words which merely
    share a copied text with an insult are not taken.  An SVM on Nyström
    features (kernel values with landmark words, whitened) then tells them
    from words of clean texts.  In the end, a logistic curve is fitted to the
    worst words of the texts.

    About TRAINING_TEXTS texts, drawn by a hash of their content, are used;
    copies of a text with the same label count once.
    Without toxic texts in the data, every text scores 0.
    """
    spark = labelled.sparkSession
    rows = labelled.filter(F.col(label_col).isin(0, 1)).select(F.coalesce(text_col, F.lit("")).alias("text"), F.col(label_col).cast("int").alias("toxic"))
    share = min(1.0, TRAINING_TEXTS / max(1, rows.count()))
    rows = rows.select("text", "toxic", F.xxhash64("text").alias("key")).filter(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < int(share * 1_000_000))
    tokens = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}][\p{L}\p{M}\p{N}]{1,39}"), F.lit(0)))
    words = rows.dropDuplicates(["key"]).select("key", "toxic", F.explode(tokens).alias("word"))
    counts = words.groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("all"))
    suspects = counts.filter("bad >= 3 AND bad >= 0.9 * all").orderBy(F.desc("bad"), "word").limit(10 * TOXIC_WORDS)
    pairs = words.filter("toxic = 1").join(F.broadcast(suspects.select("word")), "word").select("word", "key").toPandas()
    toxic = _explaining(pairs["word"].to_numpy(), pairs["key"].to_numpy())
    if not toxic:
        return ToxicityModel(np.zeros(_CODES, np.float32), 1.0, 100.0)
    clean = counts.filter("bad = 0 OR bad < 0.3 * all").orderBy(F.xxhash64("word")).limit(CLEAN_WORDS).toPandas()["word"].tolist()
    model = ToxicityModel(_fit_words(toxic, clean))
    worst = rows.dropDuplicates(["key", "toxic"]).select("toxic", model.worst_word(spark, F.col("text")).alias("worst")).toPandas()
    model.slope, model.middle = _fit_curve(worst["worst"].to_numpy(), worst["toxic"].to_numpy())
    return model


def _explaining(words: np.ndarray, texts: np.ndarray) -> list[str]:
    """Words in the order of the texts that they explain; a text counts half as much after each word found in it."""
    names, word = np.unique(words.astype(str), return_inverse=True)
    text = np.unique(texts, return_inverse=True)[1]
    order = np.argsort(word, kind="stable")
    groups = np.split(text[order], np.flatnonzero(np.diff(word[order])) + 1) if len(word) else []
    open_share, chosen = np.ones(len(texts)), []
    gains = np.array([float(len(g)) for g in groups])
    while len(chosen) < TOXIC_WORDS and len(gains):
        best = int(gains.argmax())
        gain = open_share[groups[best]].sum()
        if gain < gains[best]:  # it fell since it was last summed up
            gains[best] = gain
            continue
        if gain < 0.5:
            break
        chosen.append(str(names[best]))
        open_share[groups[best]] /= 2
        gains[best] = -1
    return chosen


def _fit_words(toxic: list[str], clean: list[str]) -> np.ndarray:
    landmarks = toxic[:LANDMARKS]
    codes, base = _features(landmarks)
    values, vectors = np.linalg.eigh(base @ base.T)
    whiten = vectors[:, values > 1e-4] / np.sqrt(values[values > 1e-4])
    kernel = [_features(some, codes)[1] @ base.T for some in (toxic, *(clean[i : i + 1000] for i in range(0, len(clean), 1000)))]
    signs = np.concatenate([np.ones(len(toxic)), -np.ones(len(clean))])
    cost = np.where(signs > 0, 10.0, 1.0)
    svm = fit_svm(np.concatenate(kernel) @ whiten, signs, cost)
    weights = np.zeros(_CODES, np.float32)
    weights[codes] = (whiten @ svm[:-1]) @ base
    return weights


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and middle of the logistic curve that fits labels ``y`` best, by damped Newton steps."""
    design = np.stack([np.maximum(x, -2), np.ones(len(x))], axis=1)
    target = np.where(y > 0, (y.sum() + 1) / (y.sum() + 2), 1 / (len(y) - y.sum() + 2))
    loss = lambda w: np.logaddexp(0, design @ w).sum() - target @ (design @ w) + 1e-3 * w @ w
    w = np.array([1.0, 0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -500, 500)))
        slope = design.T @ (p - target) + 2e-3 * w
        step = np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + 2e-3 * np.eye(2), slope)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:
            step /= 2
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), float(-w[1] / w[0])
