"""Passages that repeat across documents, wherever they begin and end.

Similar ones are found by MinHash over paragraphs, which are lines of at least 50 words, and over pieces
of about that size. Pieces are cut where the words themselves say so, whatever the lines, so a
passage inside a long line or over several short ones is cut alike in all its copies. The minhashes are
cut into bands chosen for high recall. Blocks that collide in a band are compared on their full
shingle sets, and of each group of similar ones the first in the corpus stays.

Equal ones are found to the word: every run of 50 words is looked for among the runs that share the
smallest of their 8-word grams, and only runs whose gram occurs again are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from tributary.llm.components import components
from tributary.llm.neardup import Banding, in_blocks, key_links, links_between, signatures
from tributary.llm.storage import stored
from tributary.llm.substrings import in_order
from tributary.llm.words import U64, joined, lowered, span_hashes, text_blocks, word_spans

GRAM = 8
BANDS_AT_ONCE = 8
MOST = U64(2**64 - 1)


def tuned_bands(similarity: float, recall: float, rows: int) -> Banding:
    """The fewest bands of ``rows`` minhashes that find a pair of this similarity with probability ``recall``."""
    return Banding(math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows)), rows)


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words, by first word."""
    count = max(len(words) - n + 1, 0)
    out, at, size, power = np.zeros(count, U64), 0, 1, words
    while size <= n and count:
        if n & size:
            out = joined(out, power[at: at + count])
            at += size
        power = joined(power[:-size], power[size:])
        size *= 2
    return out


def least_within(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values, by the first of them."""
    count, size = max(len(values) - width + 1, 0), 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:count], values[width - size: width - size + count])


def piece_bounds(words: np.ndarray, first: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, stop) of overlapping pieces of at least ``min_words`` words, cut at the locally smallest hashes."""
    reach = max(min_words // 2, 1)
    follower = np.append(words[1:], U64(0))[: len(words)]
    follower[first[1:][np.diff(first) > 0] - 1] = 0
    words = joined(words, follower)                               # so that no common word makes all cuts
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.arange(len(words)) + reach * (text + 1)
    spaced = np.full(len(words) + reach * len(first), MOST)       # no text sees its neighbours
    spaced[at] = words
    least = least_within(spaced, reach)
    cuts = np.flatnonzero((words < least[at - reach]) & (words <= least[at + 1])) if len(words) else at
    cuts = np.union1d(cuts, first)
    stop = np.searchsorted(cuts, cuts + min_words)
    whole = stop < len(cuts)
    start, stop = cuts[whole], cuts[stop[whole]]
    inside = stop <= first[np.searchsorted(first, start, "right")] if len(start) else whole[:0]
    return start[inside], stop[inside]


def line_starts(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first word of every line of all texts, and each text's first line (one more entry at the end)."""
    breaks = np.flatnonzero(data == 10)
    counts = 1 + np.bincount(np.searchsorted(offsets, breaks, "right") - 1, minlength=len(offsets) - 1)
    begin = np.concatenate([[0], np.cumsum(counts)])
    opens = np.zeros(begin[-1], bool)
    opens[begin[:-1]] = True
    at = np.empty(begin[-1], np.int64)
    at[opens], at[~opens] = offsets[:-1], breaks + 1
    return np.searchsorted(starts, at), begin


def blocks(texts: DataFrame, min_words: int, words: int, bands: Banding) -> DataFrame:
    """(place, start, stop, n_shingles, node, collections) of all paragraphs and pieces; start and stop count the text's words.

    Of equal ones in a batch, only the first has collections.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, met = batch.column(0).to_numpy(), np.zeros(0, np.int64)
            for row, data, offsets in text_blocks(batch.column(1)):
                starts, ends, first = word_spans(data, offsets)
                lines, _ = line_starts(data, offsets, starts)
                low, high = piece_bounds(span_hashes(lowered(data), starts, ends), first, min_words)
                lines = np.append(lines, len(starts))
                long = np.flatnonzero(np.diff(lines) >= min_words)
                spans = np.unique(np.stack([np.concatenate([low, lines[long]]), np.concatenate([high, lines[long + 1]])], 1), axis=0)
                if len(spans):
                    low, high = spans.T
                    text = np.searchsorted(first, low, "right") - 1
                    raw = data.tobytes()
                    found = [pa.array(places[row + text]), pa.array(low - first[text]), pa.array(high - first[text])]
                    for at, sizes, nodes, collections in signatures(pa.array([raw[a:b] for a, b in zip(starts[low], ends[high - 1])], pa.binary()), words, bands):
                        names = nodes.to_numpy()
                        again = np.ones(len(nodes), bool)
                        again[np.unique(names, return_index=True)[1]] = False
                        again |= np.isin(names, met)
                        met = np.union1d(met, names)
                        yield pa.RecordBatch.from_arrays(
                            [*(c.slice(at, len(nodes)) for c in found), sizes, nodes, collections.take(pa.array(np.arange(len(nodes)), mask=again))],
                            ["place", "start", "stop", "n_shingles", "node", "collections"])

    return texts.select("place", "text").mapInArrow(
        cut, "place long, start long, stop long, n_shingles long, node long, collections array<long>")


def cut_out(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``wanted`` passages (place, start, stop, node, root, blocks, block) with their text."""
    names = ["node", "root", "blocks", "block"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds, flat = np.concatenate([[0], np.cumsum(batch.column(1).value_lengths().to_numpy())]), batch.column(1).flatten()
            for row, data, offsets in text_blocks(batch.column(0)):
                starts, ends, first = word_spans(data, offsets)
                mine = flat.slice(bounds[row], bounds[row + len(offsets) - 1] - bounds[row])
                begin = np.repeat(first[:-1], np.diff(bounds[row: row + len(offsets)]))
                low, high = (begin + mine.field(c).to_numpy() for c in ("start", "stop"))
                raw = data.tobytes()
                passages = pa.array([raw[a:b] for a, b in zip(starts[low], ends[high - 1])], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*(mine.field(c) for c in names), passages], [*names, "text"])

    by_text = wanted.groupBy("place").agg(F.collect_list(F.struct("start", "stop", *names)).alias("wanted"))
    return texts.select("place", "text").join(by_text, "place").select("text", "wanted").mapInArrow(
        cut, "node long, root long, blocks int, block int, text string")


def similar_spans(texts: DataFrame, min_words: int, words: int, percent: int, bands: Banding) -> DataFrame:
    """Every paragraph or piece that has a similar one elsewhere, as ``repeats`` returns them.

    Minhashes are by far the largest part, so they are dropped once all candidates are known, and a few bands are looked through at a time.
    """
    found = blocks(texts, min_words, words, bands).persist(StorageLevel.DISK_ONLY)
    spans = stored(found.drop("collections"), "passages")
    sets, links = found.where("collections is not null"), []
    for k in range(0, bands.collections, BANDS_AT_ONCE):
        keys = F.transform(F.slice("collections", k + 1, BANDS_AT_ONCE), lambda c, i: F.xxhash64(i + k, c))
        links.append(stored(key_links(sets, keys), "candidate-links"))
    found.unpersist(blocking=True)
    grouped = stored(spans.join(components(reduce(DataFrame.unionByName, links)), "node"), "candidates")
    # Where all passages of a group overlap in one text, none is elsewhere.
    apart = grouped.groupBy("root").agg(F.min("place").alias("low"), F.max("place").alias("high"), F.max("start").alias("start"), F.min("stop").alias("stop"))
    members = (grouped.join(apart.where("low < high or start >= stop").select("root"), "root")
               .groupBy("node", "root").agg(F.first("n_shingles").alias("n_shingles"), F.min(F.struct("place", "start", "stop")).alias("at"))
               .select("node", "root", "n_shingles", "at.*"))
    roots = components(links_between(cut_out(texts, in_blocks(stored(members, "members"))), words, percent))
    return repeats(stored(spans.join(roots, "node", "left").select(F.coalesce("root", "node").alias("name"), "place", "start", "stop"), "similar"))


def repeats(named: DataFrame) -> DataFrame:
    """The spans (name, place, start, stop) whose name has others than its first and what overlaps that.

    Returns place, start, stop, kept_place and shift, which leads from a word to its like in the first span.
    """
    first = named.groupBy("name").agg(F.min(F.struct("place", "start", "stop")).alias("kept"), F.max(F.struct("place", "start")).alias("last"))
    first = stored(first.where((F.col("last.place") > F.col("kept.place")) | (F.col("last.start") >= F.col("kept.stop"))).select("name", "kept"), "first-places")
    own = (F.col("place") == F.col("kept.place")) & (F.col("start") > F.col("kept.start")) & (F.col("start") < F.col("kept.stop"))
    return named.join(first, "name").where(~own).select(
        "place", "start", "stop", F.col("kept.place").alias("kept_place"), (F.col("kept.start") - F.col("start")).alias("shift"))


def equal_spans(texts: DataFrame, min_words: int) -> DataFrame:
    """Every run of words, ``min_words`` at least, that occurs elsewhere too, as ``repeats`` returns them."""
    gram = min(GRAM, min_words)

    def bucketed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column(0).to_numpy()
            for row, data, offsets in text_blocks(batch.column(1)):
                data = lowered(data)
                starts, ends, first = word_spans(data, offsets)
                least = least_within(run_hashes(span_hashes(data, starts, ends), gram), min_words - gram + 1)
                text = np.searchsorted(first, np.arange(len(least)), "right") - 1
                at = np.flatnonzero(np.arange(len(least)) + min_words <= first[text + 1])
                if len(at):
                    cut = np.flatnonzero((np.diff(text[at]) != 0) | (np.diff(least[at]) != 0))
                    low, high = at[np.concatenate([[0], cut + 1])], at[np.concatenate([cut, [len(at) - 1]])]
                    own = text[low]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(least[low].view(np.int64)), pa.array(places[row + own]), pa.array((low - first[own]).astype(np.int32)),
                         pa.array((high - first[own]).astype(np.int32))], ["bucket", "place", "low", "high"])

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, runs = batch.column(0).to_numpy(), batch.column(2)
            bounds, flat = np.concatenate([[0], np.cumsum(runs.value_lengths().to_numpy())]), runs.flatten()
            lows, highs = flat.field(0).to_numpy(), flat.field(1).to_numpy()
            for row, data, offsets in text_blocks(batch.column(1)):
                data = lowered(data)
                starts, ends, first = word_spans(data, offsets)
                names = run_hashes(span_hashes(data, starts, ends), min_words)
                mine = slice(bounds[row], bounds[row + len(offsets) - 1])
                low, sizes = lows[mine].astype(np.int64), highs[mine].astype(np.int64) - lows[mine] + 1
                own = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds[row: row + len(offsets)]))
                start = np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
                own = np.repeat(own, sizes)
                yield pa.RecordBatch.from_arrays([pa.array(names[first[own] + start].view(np.int64)), pa.array(places[row + own]), pa.array(start)],
                                                 ["name", "place", "start"])

    runs = stored(texts.select("place", "text").mapInArrow(bucketed, "bucket long, place long, low int, high int"), "word-runs")
    # A run longer than a passage may repeat within itself.
    again = F.when(F.col("high") - F.col("low") >= min_words, 2).otherwise(1)
    shared = runs.groupBy("bucket").agg(F.sum(again).alias("n")).where("n > 1").select("bucket")
    wanted = runs.join(shared, "bucket").groupBy("place").agg(F.collect_list(F.struct("low", "high")).alias("runs"))
    found = stored(texts.select("place", "text").join(wanted, "place").select("place", "text", "runs")
                   .mapInArrow(named, "name long, place long, start long"), "equal")
    again = stored(repeats(found.withColumn("stop", F.col("start") + min_words)), "equal-places")
    return stored(merged(again, ["place", "kept_place", "shift"]), "equal-spans")


def merged(spans: DataFrame, group: list[str], rest: tuple[str, ...] = ()) -> DataFrame:
    """Overlapping spans of a group as one, with the ``rest`` of the first."""
    order = Window.partitionBy(*group).orderBy("start", "stop", *rest)
    reach = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    turn = F.sum(F.when(F.col("start") < F.col("reach"), 0).otherwise(1)).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (spans.withColumn("reach", reach).withColumn("turn", turn).groupBy(*group, "turn")
            .agg(F.min(F.struct("start", "stop", *rest)).alias("first"), F.max("stop").alias("stop"))
            .select(*group, "first.start", "stop", *(f"first.{c}" for c in rest)))


def lines_of(texts: DataFrame) -> DataFrame:
    """(place, doc_id, lines): the number of the first word of every line, and the number of words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                starts, _, first = word_spans(data, offsets)
                lines, begin = line_starts(data, offsets, starts)
                rows = [np.append(lines[a:b], end) - at for a, b, at, end in zip(begin, begin[1:], first, first[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(rows)), batch.column(2).slice(row, len(rows)), pa.array(rows, pa.list_(pa.int64()))],
                                                 ["place", "doc_id", "lines"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("place", "text", "doc_id").mapInArrow(count, f"place long, doc_id {kind}, lines array<long>")


def by_line(spans: DataFrame, lines: DataFrame) -> DataFrame:
    """The parts of each span (..., slack) in the lines it meets, and the line of the kept place that holds their like.

    Similarity alone doesn't tell whether the outermost ``slack`` words repeat, so lines that only those meet are left out.
    """
    part = lambda i: F.struct(i.alias("paragraph"), F.get("lines", i).alias("line"), F.greatest("start", F.get("lines", i)).alias("start"),
                              F.least("stop", F.get("lines", i + 1)).alias("stop"))
    met = F.filter(F.transform(F.sequence(F.lit(0), F.size("lines") - 2), part), lambda p: (p["start"] < p["stop"])
                   & (p["stop"] > F.col("start") + F.col("slack")) & (p["start"] < F.col("stop") - F.col("slack")))
    kept = lines.select(F.col("place").alias("kept_place"), F.col("doc_id").alias("kept_doc_id"), F.col("lines").alias("kept_lines"))
    middle = F.floor((F.col("p.start") + F.col("p.stop")) / 2) + F.col("shift")
    inside = F.greatest(F.lit(0), F.least(middle, F.element_at("kept_lines", -1) - 1))
    return (spans.join(lines, "place").withColumn("p", F.explode(met)).drop("lines").join(kept, "kept_place").select(
        "place", "doc_id", "p.*", "kept_place", "kept_doc_id", (F.size(F.filter("kept_lines", lambda x: x <= inside)) - 1).alias("kept_paragraph"),
        ((F.col("place") != F.col("kept_place")) | (F.col("shift") != 0)).alias("removed")))


def repeated_passages(documents: DataFrame, min_words: int = 50, words: int = 5, percent: int = 80,
                      recall: float = 0.9999, rows: int = 5) -> DataFrame:
    """Every passage of (doc_id, text, ...) that has an equal or similar one elsewhere, line by line.

    A passage has ``min_words`` words or more, in one line, a part of it or several. Returns doc_id, paragraph (line
    number from 0), n_words (of the passage in this line), kept_doc_id and kept_paragraph (where the passage comes first
    by doc_id and place), removed (false for that first one) and first_word (where the passage begins in the line, from 0).
    Capitals A-Z equal small letters. NULL, empty and short texts have no passages. A NULL doc_id sorts last. Repeated rows
    repeat their passages. Other columns are ignored.
    """
    texts = in_order(documents)
    lines = stored(lines_of(texts), "lines")
    similar = similar_spans(texts, min_words, words, percent, tuned_bands(percent / 100, recall, rows))
    slack = F.floor((F.col("stop") - F.col("start")) * (100 - percent) / 100)
    spans = similar.withColumn("slack", slack).unionByName(equal_spans(texts, min_words).withColumn("slack", F.lit(0).cast("long")))
    rest = ("kept_place", "kept_doc_id", "kept_paragraph")
    parts = merged(by_line(spans, lines), ["place", "doc_id", "paragraph", "line", "removed"], rest)
    # A first passage that is itself removed for another one is no longer kept.
    before = Window.partitionBy("place", "paragraph").orderBy("start", F.desc("removed")).rowsBetween(Window.unboundedPreceding, 0)
    gone = F.max(F.when(F.col("removed"), F.col("stop"))).over(before)
    return parts.withColumn("gone", F.coalesce(gone, F.lit(-1))).where(F.col("removed") | (F.col("stop") > F.col("gone"))).select(
        "doc_id", "paragraph", (F.col("stop") - F.col("start")).alias("n_words"), "kept_doc_id", "kept_paragraph", "removed",
        (F.col("start") - F.col("line")).alias("first_word"))
