"""Language identification with error-correcting output codes.

Every language gets a binary codeword. For each bit, one classifier over hashed
byte n-grams tells the languages with a 1 from those with a 0; its weights are
log-odds of n-gram frequencies that Spark counts over all labelled documents.
A text's bits are decoded to the codeword with the least logistic loss, so a few
wrong bits do no harm, and a close second codeword marks the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import with_text_columns
from .words import ALPHANUMERIC, ASCII_LOWER, KEEP, chunks, eight_bytes, text_bytes

UNDETERMINED = "und"
NGRAMS = (2, 3)


def codewords(classes: int) -> np.ndarray:
    """One row of -1 and 1 for each class.

    Up to six classes get the exhaustive code, more get rows of a Hadamard matrix:
    in both, any two codewords differ in half of the bits.
    """
    if classes <= 6:
        bits = np.arange(1, max(2, 1 << max(classes - 1, 0)))
        code = np.array([(bits >> c) & 1 for c in range(classes)]).reshape(classes, -1)
    else:
        size = 1 << int(classes).bit_length()
        code = np.array([[(a & b).bit_count() & 1 for b in range(size)] for a in range(1, classes + 1)])
        code = np.unique(code[:, code.any(axis=0) & ~code.all(axis=0)], axis=1)
    return code * 2 - 1


def _ngrams(texts: pa.Array, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, the bucket at each byte and the offsets of the texts."""
    data, offsets = text_bytes(texts)
    letters = np.where(ALPHANUMERIC[data] & ~((data >= 48) & (data <= 57)), ASCII_LOWER[data], np.uint8(32))
    windows = eight_bytes(letters)[: len(letters)]
    for n in NGRAMS:
        grams = ((windows & KEEP[n]) * np.uint64(0x9E3779B97F4A7C15 + 2 * n)) >> np.uint64(40)
        grams = (grams % np.uint64(buckets - 1) + np.uint64(1)).astype(np.int32)
        grams[letters == 32] = 0  # bucket 0 weighs nothing
        for left in range(1, n):  # nor does what would reach into the next text
            grams[(offsets[1:] - left)[np.diff(offsets) >= left]] = 0
        yield grams, offsets


@dataclass
class LanguageModel:
    """Languages, their codewords and each bit's weight for every n-gram bucket."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> list:
        """Language, score and ambiguity of each text."""
        if not self.languages or not len(texts):
            return [[UNDETERMINED] * len(texts), [0.0] * len(texts), [True] * len(texts)]
        margins, seen = np.zeros((len(self.weights), len(texts))), np.zeros(len(texts))
        for grams, offsets in _ngrams(texts, self.weights.shape[1]):
            full = np.flatnonzero(np.diff(offsets))
            if len(full):
                seen[full] += np.add.reduceat((grams > 0).astype(np.int64), offsets[full])
                for bit, weights in enumerate(self.weights):
                    margins[bit, full] += np.add.reduceat(weights[grams], offsets[full], dtype=np.float64)
        # n-grams of one text depend on each other: evidence grows with the root of their number
        margins /= np.sqrt(np.maximum(seen, 1))
        loss = np.logaddexp(0, -self.code[:, :, None] * margins[None]).sum(axis=1)
        odds = np.exp(loss.min(axis=0) - loss)
        odds /= odds.sum(axis=0)
        best, ranked = odds.argmax(axis=0), np.sort(odds, axis=0)
        second = ranked[-2] if len(ranked) > 1 else np.zeros(len(texts))
        lettered = np.array([any(map(str.isalpha, t or "")) for t in texts.to_pylist()])
        names = [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)]
        return [names, np.where(lettered, ranked[-1], 0.0), ~lettered | (ranked[-1] < 2 * second)]


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", buckets: int = 1 << 15) -> LanguageModel:
    """Learns from every row with a text and a language.

    Only a table of languages by n-gram buckets reaches the driver. Without labelled
    rows the model knows no language and calls every text undetermined.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for part in chunks(batches, "text"):
            names = np.array(part.column("lang").to_pylist(), dtype=object)
            for name in sorted(set(names)):
                own = part.column("text").take(pa.array(np.flatnonzero(names == name)))
                total = totals.setdefault(name, np.zeros(buckets, dtype=np.int64))
                for grams, _ in _ngrams(own, buckets):
                    total += np.bincount(grams, minlength=buckets)
        for name, total in totals.items():
            used = np.flatnonzero(total[1:]) + 1
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(total[used])], names=["lang", "bucket", "n"])

    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    counts = rows.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((0, buckets), dtype=np.float32))
    table = np.full((len(languages), buckets), 0.5)
    table[counts["lang"].map({name: i for i, name in enumerate(languages)}), counts["bucket"]] += counts["n"]
    shares, code = table / table.sum(axis=1, keepdims=True), codewords(len(languages))
    weights = np.zeros((code.shape[1], buckets), dtype=np.float32)
    for bit in range(code.shape[1]):
        one, zero = code[:, bit] > 0, code[:, bit] < 0
        if one.any() and zero.any():
            weights[bit] = np.log(shares[one].mean(axis=0) / shares[zero].mean(axis=0))
    weights[:, 0] = 0
    return LanguageModel(languages, code, weights)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """`docs` with lang_pred, score (0 to 1) and ambiguous.

    A null text or one without a letter is `und` with score 0. Columns of `docs`
    with these names are replaced.
    """
    return with_text_columns(docs, "lang_pred string, score double, ambiguous boolean", model.predict, text)
