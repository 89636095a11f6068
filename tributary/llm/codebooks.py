"""Vectors as short codes: each part of a vector becomes the number of its nearest codebook entry.

Components are integers, so codebooks and errors are exact however the rows are dealt out. Distances
between a few fixed pivots and all parts are taken once. In each round, the distances between pivots and
codebook entries then bound how near an entry can be to a part: entries are compared in the order of
that bound, and those that can't be nearest are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from tributary.llm.storage import stored
from tributary.llm.vectors import matrix, sound_vectors

SCALE = 1024
#: Components beyond this count as this, so that squared distances fit in 64 bits.
LARGEST = 1 << 26
PIVOTS = 8
ROWS_AT_ONCE = 1024


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances from each point to each pivot, in single precision."""
    return np.sqrt(np.stack([squared(points, p) for p in pivots], axis=-1)).astype(np.float32)


def choose_pivots(entries: np.ndarray) -> np.ndarray:
    """Entries far from each other: each next one has the largest sum of distances to those before."""
    chosen, total = [0], np.sqrt(squared(entries, entries[0]))
    while len(chosen) < min(PIVOTS, len(entries)):
        chosen.append(int(total.argmax()))
        total += np.sqrt(squared(entries, entries[chosen[-1]]))
        total[chosen] = -1
    return entries[chosen]


def nearest(points: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, entry_to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest entry, the first of equally near ones, and the squared distance."""
    bounds = np.zeros((len(points), len(entries)), np.float32)
    for k in range(to_pivots.shape[1]):
        np.maximum(bounds, np.abs(to_pivots[:, k, None] - entry_to_pivots[:, k]), out=bounds)
    rounding = np.float32(2.0 ** -21) * (to_pivots.max(axis=1) + entry_to_pivots.max())
    first = np.argpartition(bounds, min(8, len(entries)) - 1, axis=1)[:, :8]
    best = np.sqrt(squared(points[:, None], entries[first]).min(axis=1).astype(float))
    rows, candidates = np.nonzero(bounds <= (best + rounding)[:, None])
    found = squared(points[rows], entries[candidates])
    least = np.minimum.reduceat(found, np.searchsorted(rows, np.arange(len(points))))
    ties = np.flatnonzero(found == least[rows])
    ties = ties[np.diff(rows[ties], prepend=-1) > 0]
    return candidates[ties], least


class Codebooks:
    """The entries of all parts: an array by part, entry and position."""

    def __init__(self, entries: np.ndarray, pivots: np.ndarray):
        self.entries, self.pivots = entries, pivots
        self.to_pivots = np.stack([distances(e, p) for e, p in zip(entries, pivots)])

    def assign(self, batch: pa.RecordBatch) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield rows, their parts, the nearest entry of each part and its squared distance, block by block."""
        parts, pivots = len(self.entries), self.pivots.shape[1]
        whole = matrix(batch.column("whole"), np.int64).reshape(batch.num_rows, parts, -1)
        known = matrix(batch.column("to_pivots"), np.float32).reshape(batch.num_rows, parts, pivots)
        for row in range(0, batch.num_rows, ROWS_AT_ONCE):
            rows = slice(row, row + ROWS_AT_ONCE)
            found = [nearest(whole[rows, p], known[rows, p], self.entries[p], self.to_pivots[p]) for p in range(parts)]
            yield rows, whole[rows], np.stack([n for n, _ in found], axis=1), np.stack([d for _, d in found], axis=1)


def moved(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Codebooks whose entries are the floored means of the parts nearest to them; unused entries stay."""
    parts, size, width = books.entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * size, width), np.int64), np.zeros(parts * size, np.int64)
        for batch in batches:
            for _, points, entry, _ in books.assign(batch):
                to = (entry + np.arange(parts) * size).ravel()
                np.add.at(sums, to, points.reshape(-1, width))
                counts += np.bincount(to, minlength=parts * size)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"entry": used, "n": counts[used], "total": pa.array(list(sums[used]), pa.list_(pa.int64()))})

    sums = (vectors.mapInArrow(add_up, "entry long, n long, total array<long>").select("entry", "n", F.posexplode("total").alias("place", "total"))
            .groupBy("entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")))
    entries = books.entries.copy()
    for r in sums.collect():                            # at most one row for each number in the codebooks
        entries[r["entry"] // size, r["entry"] % size, r["place"]] = r["total"] // r["n"]
    return Codebooks(entries, books.pivots)


def compress_vectors(vectors: DataFrame, parts: int = 4, size: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Codes of the vectors of (vec_id, embedding, label, ...), and the codebooks, by part, entry and position.

    Returns vec_id, label, code (two hex digits for each of the ``parts``) and error (the squared distances
    between parts and entries, added up). Components are floor(1024 x). The codebooks start as the parts of the
    ``size`` smallest vec_ids, NULL last, repeated rows each on their own, and move ``rounds`` times.

    Vectors that are NULL, empty, of another length than that of the smallest vec_id, or that hold NULL or
    non-finite components are dropped; so are all if their length can't be divided by ``parts``. Other columns are ignored.
    """
    spark, id_type = vectors.sparkSession, vectors.schema["vec_id"].dataType.simpleString()
    floored = lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int")
    whole = sound_vectors(vectors, "vec_id", "label").where(F.size("embedding") % parts == 0).select(
        "vec_id", "label", F.transform("embedding", floored).alias("whole"))
    start = whole.orderBy(F.col("vec_id").asc_nulls_last(), "whole").limit(size).toArrow()
    coded = f"vec_id {id_type}, label {vectors.schema['label'].dataType.simpleString()}, code string, error long"
    if not start.num_rows:
        return spark.createDataFrame([], coded), np.zeros((parts, 0, 0), np.int64)
    entries = matrix(start["whole"], np.int64).reshape(start.num_rows, parts, -1).transpose(1, 0, 2)
    pivots = np.stack([choose_pivots(e) for e in entries])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch.column("whole"), np.int64).reshape(batch.num_rows, parts, -1)
            known = np.stack([distances(points[:, p], pivots[p]) for p in range(parts)], axis=1)
            yield batch.append_column("to_pivots", pa.array(list(known.reshape(batch.num_rows, parts * pivots.shape[1])), pa.list_(pa.float32())))

    measured = stored(whole.mapInArrow(measure, T.StructType([*whole.schema, T.StructField("to_pivots", T.ArrayType(T.FloatType()))])), "parts")
    books = Codebooks(entries, pivots)
    for _ in range(rounds):
        books = moved(measured.select("whole", "to_pivots"), books)
    digits = np.array([f"{k:02x}" for k in range(size)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, entry, error in books.assign(batch):
                part = batch.slice(rows.start, len(entry))
                yield pa.RecordBatch.from_arrays([part.column("vec_id"), part.column("label"), pa.array(["".join(r) for r in digits[entry]], pa.string()),
                                                  pa.array(error.sum(axis=1))], ["vec_id", "label", "code", "error"])

    return measured.mapInArrow(encode, coded), books.entries
