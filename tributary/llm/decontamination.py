"""Benchmark passages in training documents, by SimHash over windows of an item's size.

Every window of a document that is as long as a benchmark item gets a 64-bit fingerprint.
Fingerprints are cut into eight bytes: two that differ in at most ``RADIUS`` bits differ in
at most two bits in one of the bytes, so a table per byte finds all of them. Candidates
are then compared on their weighted word shingles.

A window without any shingle of the benchmark can't be similar to an item and is skipped.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from tributary.llm.words import U64, mix, shingles, span_hashes, text_blocks, word_spans

RADIUS = 23
BLOCK_BYTES = 4_000_000
FINGERPRINT_ROWS = 4096


@dataclass(frozen=True)
class Item:
    item_id: int
    n_words: int
    shingles: np.ndarray


def text_shingles(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (row, shingle hashes in order, word count) of every text; letter case doesn't count."""
    for row, data, offsets in text_blocks(pc.utf8_lower(texts)):
        starts, ends, first = word_spans(data, offsets)
        found, begin = shingles(span_hashes(data, starts, ends), first, words)
        for k, (a, b) in enumerate(zip(begin, begin[1:])):
            yield row + k, found[a:b], int(first[k + 1] - first[k])


def fingerprints(found: np.ndarray, weight: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """SimHash of ``length`` shingles from each of ``starts``."""
    bits = np.unpackbits(mix(found.copy()).view(np.uint8).reshape(-1, 8), axis=1).astype(np.int64)
    sums = np.zeros((len(found) + 1, 64), np.int64)
    np.cumsum((2 * bits - 1) * weight[:, None], axis=0, out=sums[1:])
    return np.packbits(sums[starts + length] > sums[starts], axis=1).view(U64).ravel()


class Benchmark:
    """Items of one length class each, with their fingerprints and byte tables."""

    def __init__(self, rows: list[tuple[int, str]], words: int):
        self.words = words
        parsed = text_shingles(pa.array([t for _, t in rows], pa.large_string()), words)
        self.items = [Item(rows[k][0], n, s) for k, s, n in parsed if n]
        held = Counter(int(h) for item in self.items for h in np.unique(item.shingles))
        self.known = np.array(sorted(held), U64)
        #: A shingle weighs less the more items hold it. Whole numbers keep sums exact in any order.
        self.weight = np.array([max(1, round(1000 / held[int(h)])) for h in self.known], np.int64)
        self.by_length: dict[int, tuple[list[Item], np.ndarray]] = {}
        self.holds: dict[int, np.ndarray] = {}
        for n in {item.n_words for item in self.items}:
            same = [item for item in self.items if item.n_words == n]
            prints = np.array([fingerprints(i.shingles, self.weights(i.shingles), np.array([0]), len(i.shingles))[0] for i in same], U64)
            self.by_length[n] = same, prints
            self.holds[n] = np.isin(self.known, np.concatenate([item.shingles for item in same]))

    def at(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = np.minimum(np.searchsorted(self.known, found), len(self.known) - 1)
        return place, self.known[place] == found

    def weights(self, found: np.ndarray) -> np.ndarray:
        place, hit = self.at(found)
        return np.where(hit, self.weight[place], 1000)

    def near(self, prints: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (window, item) whose fingerprints differ in at most ``RADIUS`` bits."""
        share = RADIUS // 8
        bytes_of = lambda x: x.view(np.uint8).reshape(-1, 8)
        values = np.arange(256, dtype=np.uint8)
        candidates = np.zeros((len(prints), len(items)), bool)
        for k in range(8):
            table = np.bitwise_count(values[:, None] ^ bytes_of(items)[None, :, k]) <= share
            candidates |= table[bytes_of(prints)[:, k]]
        window, item = np.nonzero(candidates)
        close = np.bitwise_count(prints[window] ^ items[item]) <= RADIUS
        return window[close], item[close]

    def similarity(self, a: np.ndarray, b: np.ndarray) -> float:
        """Weighted Jaccard similarity of the distinct shingles."""
        both, either = np.intersect1d(a, b), np.union1d(a, b)
        return float(self.weights(both).sum() / self.weights(either).sum())

    def matches(self, found: np.ndarray, n_words: int, threshold: float) -> dict[int, tuple[float, int]]:
        """Per item found in a text: the best similarity and the word at which that window starts."""
        out: dict[int, tuple[float, int]] = {}
        if not len(found) or not len(self.known):
            return out
        place, known = self.at(found)
        every = np.flatnonzero(known)
        if not len(every):
            return out
        weight = self.weights(found)
        for n, (items, prints) in self.by_length.items():
            length = len(items[0].shingles)
            hits = every[self.holds[n][place[every]]]
            if n > n_words or not len(hits):
                continue
            covered = np.zeros(len(found) + 1, np.int64)
            np.add.at(covered, np.maximum(hits - length + 1, 0), 1)
            np.add.at(covered, hits + 1, -1)
            starts = np.flatnonzero(np.cumsum(covered)[: len(found) - length + 1] > 0)
            for part in range(0, len(starts), FINGERPRINT_ROWS):
                some = starts[part: part + FINGERPRINT_ROWS]
                low, high = some[0], some[-1] + length
                windows = fingerprints(found[low:high], weight[low:high], some - low, length)
                for w, i in zip(*self.near(windows, prints)):
                    at, item = int(some[w]), items[i]
                    score = self.similarity(found[at: at + length], item.shingles)
                    if score >= threshold and (score, -at) > (out.get(item.item_id, (0.0, 0))[0], -out.get(item.item_id, (0.0, 0))[1]):
                        out[item.item_id] = score, at
        return out


def benchmark_blocks(benchmark: DataFrame, words: int) -> Iterator[Benchmark]:
    """The benchmark in blocks small enough to travel with the tasks; one for ordinary sizes."""
    usable = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    size = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    for k in range(blocks):
        rows = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).orderBy("item_id", "text").collect()
        yield Benchmark([(r.item_id, r.text) for r in rows], words)


def find_benchmark(documents: DataFrame, benchmark: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Benchmark items (item_id, text) found in documents (doc_id, text, ...).

    Returns doc_id, item_id, similarity and first_word of the best window, one row per document and item; clean
    documents have none. NULL and empty texts, and texts shorter than an item, hold nothing. Repeated rows
    repeat their findings. Other columns are ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, item_id long, similarity double, first_word long"

    def search(items: Benchmark) -> DataFrame:
        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(row, item, score, at) for row, s, n in text_shingles(batch.column(1), items.words)
                        for item, (score, at) in sorted(items.matches(s, n, threshold).items())]
                row, item, score, at = zip(*rows) if rows else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row, pa.int64())), pa.array(item, pa.int64()), pa.array(score, pa.float64()),
                     pa.array(at, pa.int64())], ["doc_id", "item_id", "similarity", "first_word"])
        return documents.select("doc_id", "text").mapInArrow(found, schema)

    parts = [search(items) for items in benchmark_blocks(benchmark, words)]
    return reduce(DataFrame.unionByName, parts) if parts else documents.sparkSession.createDataFrame([], schema)


def is_clean(text: Column, items: Benchmark, threshold: float) -> Column:
    """Whether a text holds none of the items."""
    @F.arrow_udf("boolean")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([not items.matches(s, n, threshold) for _, s, n in text_shingles(texts, items.words)], pa.bool_())

    return clean(text)


def without_benchmark(documents: DataFrame, benchmark: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item, every column kept; their texts aren't shuffled."""
    for items in benchmark_blocks(benchmark, words):
        documents = documents.where(is_clean(F.col("text"), items, threshold))
    return documents
