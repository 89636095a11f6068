"""Removing byte strings that repeat, as a suffix array would find them, by bucket refinement.

A repeated string of 100 bytes is looked for among its own kind only. First, every such
string goes to the bucket of one of its 24-byte grams, the one with the smallest hash, so
equal strings always share a bucket and neighbouring strings mostly do. Buckets with a
single run of strings hold no repeats and are done. In the others, strings are told apart
by the identifiers of later offsets: the identifier of 2n bytes is made from that of n
bytes and the one n bytes on, which doubles the depth with each step.

Runs of neighbouring strings travel together as one piece of text, so a byte is moved a
few times at most, not once for every string that covers it.

A bucket of very many runs, such as those of a phrase found in most documents, is dealt out in
parts. Each part finds its own repeats; the strings that are new to their part are then
compared by identifier over all parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from tributary.llm.storage import stored
from tributary.llm.words import U64, joined, mix, text_blocks

LENGTH = 100
GRAM = 24
PLACE_BITS = 24
PIECE_BYTES = 1 << 23
BLOCK_BYTES = 1 << 19
PART_RUNS = 1 << 16
SPAN_COLUMNS = ["place", "start", "stop", "bucket", "string"]


def identifiers(data: np.ndarray, longest: int) -> dict[int, np.ndarray]:
    """Identifiers of the 8, 16, 32 and 64 bytes from every offset on, as far as ``longest``."""
    padded = np.concatenate([data, np.zeros(7, np.uint8)])
    ids = {8: mix(np.ndarray((len(data),), "<u8", padded, strides=(1,)).copy())}
    depth = 8
    while depth * 2 <= longest:
        ids[depth * 2] = joined(ids[depth][:-depth], ids[depth][depth:]) if len(data) > depth else ids[depth][:0]
        depth *= 2
    return ids


def string_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bucket, first, last): runs of 100-byte strings, by start, that share a gram; none crosses two texts."""
    empty = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return empty, empty, empty
    ids = identifiers(data, 16)
    grams = joined(ids[16][: len(data) - GRAM + 1], ids[8][16: len(data) - GRAM + 17])
    keys = (grams >> U64(PLACE_BITS) << U64(PLACE_BITS)) | np.arange(len(grams), dtype=U64)
    width = 1
    while width * 2 <= LENGTH - GRAM + 1:
        keys = np.minimum(keys[:-width], keys[width:])
        width *= 2
    count = len(data) - LENGTH + 1
    rest = LENGTH - GRAM + 1 - width
    chosen = (np.minimum(keys[:count], keys[rest: rest + count]) & U64((1 << PLACE_BITS) - 1)).astype(np.int64)
    inside = np.zeros(len(data) + 1, np.int32)
    long = np.diff(offsets) >= LENGTH
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - LENGTH + 1, -1)
    starts = np.flatnonzero(np.cumsum(inside)[:count] > 0)
    if not len(starts):
        return empty, empty, empty
    cut = np.flatnonzero((np.diff(starts) > 1) | (np.diff(chosen[starts]) != 0)
                         | (np.diff(np.searchsorted(offsets, starts, "right")) != 0))
    first, last = starts[np.concatenate([[0], cut + 1])], starts[np.concatenate([cut, [len(starts) - 1]])]
    return grams[chosen[first]].view(np.int64), first, last


def text_pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A block of texts as it is, or one very long text in pieces that share no 100-byte string."""
    if len(data) <= 2 * PIECE_BYTES:
        yield 0, data, offsets
        return
    for at in range(0, len(data) - LENGTH + 1, PIECE_BYTES):
        piece = data[at: at + PIECE_BYTES + LENGTH - 1]
        yield at, piece, np.array([0, len(piece)])


def bucketed_runs(texts: DataFrame) -> DataFrame:
    """(bucket, place, first, last) of every text (place, text)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column(0).to_numpy()
            for row, data, offsets in text_blocks(batch.column(1), BLOCK_BYTES):
                for at, piece, borders in text_pieces(data, offsets):
                    bucket, first, last = string_runs(piece, borders)
                    text = np.searchsorted(borders[1:], first, "right")
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(bucket), pa.array(places[row + text]), pa.array(first - borders[text] + at), pa.array(last - borders[text] + at)],
                        ["bucket", "place", "first", "last"])

    return texts.mapInArrow(cut, "bucket long, place long, first long, last long")


def run_texts(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Cut the bytes of each run out of its text."""
    text, runs = batch.column("text").cast(pa.large_binary()), batch.column("runs")
    owner = np.repeat(np.arange(len(batch)), np.diff(runs.offsets.to_numpy()))
    flat = runs.flatten()
    bucket, first, last, part = (flat.field(k) for k in range(4))
    _, offsets, data = text.buffers()
    offsets = np.frombuffer(offsets, np.int64)[text.offset:]
    data = np.frombuffer(data, np.uint8)
    sizes = last.to_numpy() - first.to_numpy() + LENGTH
    ends = np.concatenate([[0], np.cumsum(sizes)])
    bytes_at = np.arange(ends[-1]) + np.repeat(offsets[owner] + first.to_numpy() - ends[:-1], sizes)
    pieces = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data[bytes_at])])
    return pa.RecordBatch.from_arrays([bucket, part, pa.array(batch.column("place").to_numpy()[owner]), first, pieces],
                                      ["bucket", "part", "place", "first", "bytes"])


def later_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From runs sorted by bucket, part, place and start: the bytes (from, to) that strings seen before cover.

    Where a bucket has several parts, each string that is new to its part follows too, with its identifier.
    """
    open_bucket, seen = None, np.zeros(0, U64)
    for whole in batches:
        own, parts, places, firsts = (whole.column(k).to_numpy() for k in range(4))
        buckets = joined(own.view(U64), parts.astype(U64))
        for row, data, offsets in text_blocks(whole.column(4), BLOCK_BYTES):
            ids = identifiers(data, 64)
            count = len(data) - LENGTH + 1
            string = joined(joined(ids[64][:count], ids[32][64: 64 + count]), ids[8][92: 92 + count])
            per_run = np.diff(offsets) - LENGTH + 1
            run = np.repeat(np.arange(len(per_run)), per_run)
            start = np.arange(len(run)) + np.repeat(offsets[:-1] - np.concatenate([[0], np.cumsum(per_run)[:-1]]), per_run)
            bucket = buckets[row + run]
            name = joined(string[start], bucket)
            _, first_seen = np.unique(name, return_index=True)
            again = np.ones(len(name), bool)
            again[first_seen] = False
            if bucket[0] == open_bucket:
                same = bucket == open_bucket
                again[same] |= np.isin(name[same], seen)
            else:
                seen = seen[:0]
            ending = np.unique(name[bucket == bucket[-1]])
            seen = np.union1d(seen, ending) if bucket[-1] == open_bucket else ending
            open_bucket = bucket[-1]
            repeats = np.flatnonzero(again)
            if len(repeats):
                cut = np.flatnonzero((np.diff(repeats) > 1) | (np.diff(run[repeats]) != 0))
                low, high = repeats[np.concatenate([[0], cut + 1])], repeats[np.concatenate([cut, [len(repeats) - 1]])]
                r = run[low]
                shift = firsts[row + r] - offsets[r]
                none = pa.nulls(len(r), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(places[row + r]), pa.array(start[low] + shift),
                                                  pa.array(start[high] + shift + LENGTH), none, none], SPAN_COLUMNS)
            new = np.flatnonzero(~again & (parts[row + run] > 0))
            if len(new):
                r = run[new]
                at = start[new] + firsts[row + r] - offsets[r]
                yield pa.RecordBatch.from_arrays([pa.array(places[row + r]), pa.array(at), pa.array(at + LENGTH), pa.array(own[row + r]),
                                                  pa.array(string[start[new]].view(np.int64))], SPAN_COLUMNS)


def in_order(documents: DataFrame) -> DataFrame:
    """(place, doc_id, text), where place orders the documents: the doc_id itself if all differ."""
    own = documents.select("doc_id", "text")
    counted = own.agg(F.count("*").alias("n"), F.count("doc_id").alias("ids"), F.countDistinct("doc_id").alias("kinds")).first()
    if counted.n == counted.ids == counted.kinds:
        return own.withColumn("place", F.col("doc_id").cast("long"))
    return stored(own.orderBy(F.col("doc_id").asc_nulls_last(), "text").withColumn("place", F.monotonically_increasing_id()), "ordered")


def shared_runs(ordered: DataFrame, part_runs: int) -> DataFrame:
    """(place, runs): each text's runs of strings whose bucket holds more than one run.

    A run's part is 0 if its bucket stays whole, else one of as many as give about ``part_runs`` runs each.
    """
    parts = F.ceil(F.col("n") / part_runs)
    part = F.when(parts == 1, 0).otherwise(1 + F.pmod(F.xxhash64("place", "first"), parts)).cast("int")
    return (bucketed_runs(ordered.select("place", "text")).withColumn("n", F.count("*").over(Window.partitionBy("bucket"))).where("n > 1")
            .groupBy("place").agg(F.collect_list(F.struct("bucket", "first", "last", part.alias("part"))).alias("runs")))


def compared_runs(ordered: DataFrame, runs: DataFrame) -> DataFrame:
    """What ``later_strings`` finds in all buckets."""
    cut = lambda batches: (run_texts(b) for b in batches if len(b))
    pieces = (ordered.select("place", "text").join(runs, "place").select("place", "text", "runs")
              .mapInArrow(cut, "bucket long, part int, place long, first long, bytes binary"))
    return (pieces.repartition("bucket", "part").sortWithinPartitions("bucket", "part", "place", "first")
            .mapInArrow(later_strings, "place long, start long, stop long, bucket long, string long"))


def repeated_spans(compared: DataFrame) -> DataFrame:
    """(place, start, stop) of bytes covered by 100-byte strings that also start earlier; spans may overlap.

    Of the strings that are new to their part, at most one a part is the same, so no group is large here.
    """
    turn = F.row_number().over(Window.partitionBy("bucket", "string").orderBy("place", "start"))
    later = compared.where("string is not null").withColumn("turn", turn).where("turn > 1")
    span = ["place", "start", "stop"]
    return compared.where("string is null").select(*span).unionByName(later.select(*span))


def remove_repeats(documents: DataFrame, part_runs: int = PART_RUNS) -> DataFrame:
    """Remove every byte of (doc_id, text, ...) covered by a 100-byte string that also starts earlier.

    Earlier means a smaller doc_id, or an earlier start in the same document. Returns doc_id, n_bytes, n_removed,
    n_spans (maximal removed runs), kept_sha256 and kept, the remaining bytes. A NULL text is empty. Documents with
    equal or NULL ids, which come last, are ordered by text. Other columns are ignored. A task compares about
    ``part_runs`` runs of one bucket at a time.
    """
    ordered = in_order(documents)
    runs = stored(shared_runs(ordered, part_runs), "runs")
    spans = repeated_spans(stored(compared_runs(ordered, runs), "repeats"))
    removed = spans.groupBy("place").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    kind = documents.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text").cast(pa.large_binary()), batch.column("spans")):
                text, kept, at, gone, runs = text.as_py() or b"", [], 0, 0, 0
                end = -1
                for span in spans.as_py() or ():
                    if span["start"] > end:
                        kept.append(text[at: span["start"]])
                        runs += 1
                    if span["stop"] > end:
                        gone += span["stop"] - max(end, span["start"])
                        end = at = span["stop"]
                left = b"".join(kept) + text[at:]
                rows.append((len(text), gone, runs, hashlib.sha256(left).hexdigest(), left))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())))],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return (ordered.join(removed, "place", "left").select("doc_id", "text", "spans")
            .mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"))
