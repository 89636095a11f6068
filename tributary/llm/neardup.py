"""Near-duplicate documents by MinHash with tensored banding.

A document has a few collections of minhashes. Its table keys are all pairs of collections,
so 16 collections of three minhashes fill 120 tables of six. Documents that share a key
become candidates. Candidates are gathered in blocks of bounded size and compared on their full
shingle sets, so every link is exact.

Equal shingle sets count as one node throughout, however many documents share them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from tributary.llm.components import components
from tributary.llm.storage import stored
from tributary.llm.words import U64, joined, lowered, mix, shingles, span_hashes, text_blocks, word_spans


@dataclass(frozen=True)
class Banding:
    """Keys are pairs of ``collections`` with ``rows`` minhashes each.

    At a similarity of 0.8 the default finds a given pair with a probability of 99.98 %. Larger
    corpora need more ``rows``, so that unrelated documents stay apart, and then more collections.
    """

    collections: int = 16
    rows: int = 3


BLOCK_SHINGLES = 4_000_000


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield (first row, sorted distinct shingle hashes of each text) block by block."""
    for row, data, offsets in text_blocks(texts):
        data = lowered(data)
        starts, ends, first = word_spans(data, offsets)
        found, begin = shingles(span_hashes(data, starts, ends), first, words)
        yield row, [np.unique(found[a:b]) for a, b in zip(begin, begin[1:])]


def set_id(shingle_set: np.ndarray) -> int:
    """A 64-bit name of the set itself."""
    total = mix(shingle_set ^ U64(0xA5A5A5A5A5A5A5A5)).sum(dtype=U64) + U64(len(shingle_set))
    return int(mix(np.array([total], U64)).view(np.int64)[0])


def signatures(texts: pa.Array, words: int, banding: Banding) -> Iterator[tuple[int, pa.Array, pa.Array, pa.Array]]:
    """Yield (first row, n_shingles, node, collections) block by block; texts without words have no node."""
    n = banding.collections * banding.rows
    seeds = mix(np.arange(1, 2 * n + 1, dtype=U64))
    flips, factors = seeds[:n], seeds[n:] | U64(1)
    for row, sets in shingle_sets(texts, words):
        sizes = np.array([len(s) for s in sets])
        full = np.flatnonzero(sizes)
        keys = np.zeros((len(full), banding.collections), U64)
        if len(full):
            every = np.concatenate(sets)
            first = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
            for k in range(n):
                least = np.minimum.reduceat((every ^ flips[k]) * factors[k], first)
                keys[:, k // banding.rows] = joined(keys[:, k // banding.rows], least)
        nodes = [set_id(s) if len(s) else None for s in sets]
        where = np.concatenate([[0], np.cumsum(np.where(sizes > 0, banding.collections, 0))]).astype(np.int32)
        yield (row, pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
               pa.ListArray.from_arrays(pa.array(where), pa.array(keys.ravel().view(np.int64))))


def signed(documents: DataFrame, words: int, banding: Banding) -> DataFrame:
    """(doc_id, n_shingles, node, collections); texts without words have no node."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, *found in signatures(batch.column(1), words, banding):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(found[0])), *found], ["doc_id", "n_shingles", "node", "collections"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        sign, f"doc_id {kind}, n_shingles long, node long, collections array<long>")


def tensored_keys(collections: int) -> Column:
    """A table key for every pair of a document's collections."""
    pair = lambda i, j: F.xxhash64(i, j, F.get("collections", i), F.get("collections", j))
    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(collections - 2)), lambda i: F.transform(
        F.sequence(i + 1, F.lit(collections - 1)), lambda j: pair(i, j))))


def key_links(sets: DataFrame, keys: Column) -> DataFrame:
    """(a, b): every set and the smallest one that shares a table key with it."""
    keyed = sets.select("node", F.explode(keys).alias("key"))
    leader = F.min("node").over(Window.partitionBy("key").orderBy("node").rowsBetween(Window.unboundedPreceding, 0))
    return keyed.select(F.col("node").alias("a"), leader.alias("b")).where("a <> b").distinct()


def candidate_groups(sets: DataFrame, keys: Column) -> DataFrame:
    """(node, root): sets that share a table key, directly or through others, have one root."""
    return components(key_links(sets, keys))


def links_within(left: list[tuple[int, np.ndarray]], right: list[tuple[int, np.ndarray]] | None, percent: int) -> list[tuple[int, int]]:
    """Links that join all similar sets of a block, or of two blocks.

    A pair is compared on its full sets unless other links join it already or it can't be similar:
    the sizes differ too much, or the sets' parity bits differ in more places than similar sets could.
    """
    items = left + (right or [])
    if right is None and len(items) == 2:               # most groups are pairs
        (a, s), (b, t) = items
        least, most = sorted((len(s), len(t)))
        similar = 100 * least >= percent * most and (100 + percent) * len(np.intersect1d(s, t, assume_unique=True)) >= percent * (least + most)
        return [(a, b)] if similar else []
    sizes = np.array([len(s) for _, s in items], np.int64)
    order = np.argsort(sizes, kind="stable")
    items, sizes, side = [items[i] for i in order], sizes[order], order >= len(left)
    bits = np.zeros((len(items), 64), U64)
    for k, (_, s) in enumerate(items):
        counts = np.bincount((s & U64(4095)).astype(np.int64), minlength=4096) & 1
        bits[k] = np.packbits(counts.astype(np.uint8)).view(U64)
    parent = np.arange(len(items))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return int(i)

    out = []
    for i in range(len(items)):
        end = int(np.searchsorted(sizes, sizes[i] * 100 // percent, "right"))
        near = np.arange(i + 1, end)
        if right is not None:
            near = near[side[near] != side[i]]
        # Sets with J >= p/100 differ in at most (100 - p) / (100 + p) of the sum of their sizes.
        differ = np.bitwise_count(bits[near] ^ bits[i]).sum(axis=1, dtype=np.int64)
        for j in near[differ * (100 + percent) <= (100 - percent) * (sizes[near] + sizes[i])]:
            if root(i) != root(int(j)):
                both = len(np.intersect1d(items[i][1], items[j][1], assume_unique=True))
                if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                    parent[root(int(j))] = root(i)
                    out.append((items[i][0], items[int(j)][0]))
    return out


def exact_links(documents: DataFrame, sets: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b): links between different sets, compared in full, that join all similar ones."""
    wanted = in_blocks(sets.join(groups, "node").select("node", "root", "n_shingles", F.col("doc_id").alias("_doc")))
    return links_between(documents.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("_doc"))), words, percent)


def in_blocks(members: DataFrame) -> DataFrame:
    """The members (node, root, n_shingles, ...) of all groups of two or more, and the block of its group that each is in.

    A group of candidates is dealt out to blocks of about ``BLOCK_SHINGLES`` shingles. Each pair of its
    blocks meets in one task, so no group is too large for a task.
    """
    blocks = (members.groupBy("root").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    return members.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))


def links_between(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b): links that join all similar sets of each group, from the texts (node, root, blocks, block, text) of its members.

    Groups are many and mostly small, so a task takes its groups one after another from one sorted stream.
    """
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda k: F.struct(F.least(k, "block").alias("x"), F.greatest(k, "block").alias("y")))
    dealt = texts.withColumn("pair", F.explode(pairs)).select("root", "pair.x", "pair.y", "block", "node", "text")

    def links(group: tuple[int, int, int], sides: dict[int, dict[int, np.ndarray]]) -> list[tuple[int, int]]:
        _, x, y = group
        return links_within(list(sides.get(x, {}).items()), None if x == y else list(sides.get(y, {}).items()), percent)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, sides = None, {}
        for batch in batches:
            found = []
            keys = list(zip(*(batch.column(c).to_pylist() for c in ("root", "x", "y"))))
            blocks, nodes = batch.column("block").to_pylist(), batch.column("node").to_pylist()
            for row, sets in shingle_sets(batch.column("text"), words):
                for k, s in enumerate(sets, row):
                    if keys[k] != group:
                        found += links(group, sides) if group else []
                        group, sides = keys[k], {}
                    if len(s) and set_id(s) == nodes[k]:        # another text under a repeated id is not this set
                        sides.setdefault(blocks[k], {})[nodes[k]] = s
            yield linked(found)
        yield linked(links(group, sides) if group else [])

    def linked(found: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([pair[k] for pair in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return dealt.repartition("root", "x", "y").sortWithinPartitions("root", "x", "y").mapInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80, banding: Banding = Banding()) -> DataFrame:
    """Group the documents of (doc_id, text, ...) whose shingle sets overlap by ``percent`` or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over links) and kept (doc_id is
    component_id), one row per document. Letters A-Z are lower-cased. A text of fewer than ``words`` words
    is one shingle. NULL, empty and blank texts are linked with nothing and kept. A NULL doc_id counts
    as the largest. Repeated rows are linked like any copies. Other columns are ignored.
    """
    signatures = stored(signed(documents, words, banding), "signatures")
    sets = stored(signatures.where("node is not null").groupBy("node")
                  .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                       F.first("collections").alias("collections")), "shingle-sets")
    groups = stored(candidate_groups(sets, tensored_keys(banding.collections)), "candidates")
    roots = components(exact_links(documents, sets, groups, words, percent))
    named = (sets.select("node", "doc_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    classes = named.join(smallest, "root").select("node", "component_id")
    return (signatures.select("doc_id", "n_shingles", "node").join(classes, "node", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def without_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group, every column kept: the first by doc_id, NULL last, and by a hash of the text.

    Rows are told apart by id and text, so NULL and repeated ids cost no other text its place. Rows without words all stay.
    """
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text"))
    rows = documents.select(F.struct("*").alias("own"), row.alias("row"))
    found = near_duplicates(rows.select(F.col("row").alias("doc_id"), "own.text"), words, percent).where("n_shingles > 0")
    marked = stored(found.groupBy(F.col("doc_id").alias("marked")).agg(F.first("kept").alias("kept"), F.count("*").alias("n"))
                    .where("not kept or n > 1").drop("n"), "near-duplicates")
    repeated = stored(marked.where("kept"), "repeated-rows")
    left = rows.join(marked, F.col("row") == F.col("marked"), "left_anti")
    once = rows.join(repeated, F.col("row") == F.col("marked"), "left_semi").dropDuplicates(["row"])
    return left.unionByName(once).select("own.*")
