"""Toxicity scores from a sparse linear model over hashed word n-grams and skip-grams.

The model is a logistic regression fitted by FTRL-proximal: every coordinate has its own
learning rate, and the L1 term leaves most weights at zero, so the weights are small enough
to travel with the scoring tasks. Words enter whole and by their first letters, which
relates inflected forms.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tributary.llm.words import U64, joined, lowered, mix, span_hashes, text_blocks, word_spans


@dataclass(frozen=True)
class Ftrl:
    """Fitting parameters. ``max_rows`` bounds the labelled rows that one task fits on."""

    max_rows: int = 20_000
    bits: int = 20
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 5.0
    l2: float = 0.1
    passes: int = 6


@dataclass(frozen=True)
class Weights:
    """The non-zero weights by feature number; feature 2 ** bits is the constant."""

    bits: int
    index: np.ndarray
    value: np.ndarray

    def dense(self) -> np.ndarray:
        out = np.zeros((1 << self.bits) + 1, np.float64)
        out[self.index] = self.value
        return out


def features(data: np.ndarray, offsets: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of each text, with repeats, and each text's first one.

    Punctuation at a word's ends is cut off. Features are words, first five bytes of longer words,
    word pairs, and pairs with one word skipped.
    """
    data = lowered(data)
    starts, ends, first = word_spans(data, offsets)
    letter = (data >= 128) | ((data >= 97) & (data <= 122)) | ((data >= 48) & (data <= 57))
    for _ in range(3):
        ends = np.where((ends - starts > 1) & ~letter[ends - 1], ends - 1, ends)
        starts = np.where((ends - starts > 1) & ~letter[np.minimum(starts, len(data) - 1)], starts + 1, starts)
    word = span_hashes(data, starts, ends)
    stem = span_hashes(data, starts, np.minimum(ends, starts + 5))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    kinds, owners = [word, mix(stem + U64(1))], [text, text]
    for gap in (1, 2):
        same = text[gap:] == text[:-gap]
        kinds.append(joined(word[:-gap][same], word[gap:][same] + U64(gap)))
        owners.append(text[gap:][same])
    every, owner = np.concatenate(kinds), np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return ((every >> U64(64 - bits)).astype(np.int64)[order],
            np.searchsorted(owner[order], np.arange(len(offsets))))


def model_rows(texts: pa.Array, bits: int) -> Iterator[np.ndarray]:
    """The distinct features of each text, and the constant."""
    constant = np.array([1 << bits])
    for _, data, offsets in text_blocks(texts):
        found, first = features(data, offsets, bits)
        yield from (np.concatenate([np.unique(found[a:b]), constant]).astype(np.int32) for a, b in zip(first, first[1:]))


def fit(batches: Iterable[pa.RecordBatch], p: Ftrl) -> Weights | None:
    """Fit on the rows (text, toxic) in their order, ``passes`` times; None without rows.

    Only features are kept, so texts are held one batch at a time.
    """
    rows: list[np.ndarray] = []
    labels: list[int] = []
    for batch in batches:
        rows += model_rows(batch.column("text"), p.bits)
        labels += batch.column("toxic").to_pylist()
    if not rows:
        return None
    z, n = np.zeros((1 << p.bits) + 1), np.zeros((1 << p.bits) + 1)

    def weights(i: np.ndarray | slice) -> np.ndarray:
        zi = z[i]
        return np.where(np.abs(zi) <= p.l1, 0.0,
                        -(zi - np.sign(zi) * p.l1) / ((p.beta + np.sqrt(n[i])) / p.alpha + p.l2))

    for _ in range(p.passes):
        for i, label in zip(rows, labels):
            w = weights(i)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            before = n[i]
            after = before + gradient * gradient
            z[i] += gradient - (np.sqrt(after) - np.sqrt(before)) / p.alpha * w
            n[i] = after
    final = weights(slice(None))
    kept = np.flatnonzero(final)
    return Weights(p.bits, kept, final[kept])


def train(documents: DataFrame, labels: DataFrame, params: Ftrl = Ftrl()) -> Weights:
    """Fit the weights on the documents (doc_id, text) that ``labels`` (doc_id, toxic) marks 0 or 1.

    One task fits on at most ``max_rows`` documents, chosen by a hash of their id. Of repeated ids the
    smallest text counts. Without any labelled document the weights are empty and every score is 0.5.
    """
    total = labels.count()
    share = int(min(1.0, params.max_rows / max(total, 1)) * (1 << 30))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1 << 30))
    chosen = labels.where(chance <= share).select("doc_id", "toxic").orderBy(chance, "doc_id").limit(params.max_rows)
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id", "toxic").agg(F.min("text").alias("text")))

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = fit(batches, params)
        if w:
            yield pa.RecordBatch.from_arrays([pa.array(w.index, pa.int64()), pa.array(w.value, pa.float64())], ["index", "value"])

    found = (rows.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id")
             .mapInArrow(fitted, "index long, value double").toPandas())
    return Weights(params.bits, found["index"].to_numpy(np.int64), found["value"].to_numpy(np.float64))


def score(text: Column, weights: Weights) -> Column:
    """The probability, from the whole text, that it is toxic. NULL counts as empty."""
    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        dense = weights.dense()
        out = np.full(len(texts), dense[-1])
        for row, data, offsets in text_blocks(texts):
            found, first = features(data, offsets, weights.bits)
            for k, (a, b) in enumerate(zip(first, first[1:])):
                out[row + k] += dense[np.unique(found[a:b])].sum()
        return pa.array(1 / (1 + np.exp(-np.clip(out, -35, 35))))

    return probability(text)


def held_out(doc_id: Column) -> Column:
    """A third of the ids, never used for fitting (NULL ids are not held out)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def toxicity_labels(labels: DataFrame) -> DataFrame:
    """One label per document outside the held-out third; toxic if any of several labels says so."""
    return (labels.where("toxic in (0, 1) and doc_id is not null").where(~held_out(F.col("doc_id")))
            .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))


def judge_toxicity(documents: DataFrame, labels: DataFrame, threshold: float = 0.7, params: Ftrl = Ftrl()) -> DataFrame:
    """Score every document of (doc_id, text, ...) by a model fitted on ``labels`` (doc_id, toxic).

    Returns doc_id, held_out, score and predicted (1 from ``threshold`` on), one row per document,
    repeated ones included.
    """
    weights = train(documents, toxicity_labels(labels), params)
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text"), weights).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def without_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.7, params: Ftrl = Ftrl()) -> DataFrame:
    """The documents that score below ``threshold``, every column kept."""
    weights = train(documents, toxicity_labels(labels), params)
    return documents.where(score(F.col("text"), weights) < threshold)
