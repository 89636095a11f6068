"""Mixing sources to target weights by blocks of fixed length.

The words of a source, document after document, are cut into blocks. Each source owes
the mix a number of blocks, its quota. A pseudorandom permutation deals all quotas out
over the places of the mix, so each output shard gets multinomial counts of the sources,
under the condition that the sources' totals are met. A source's draws walk through its
blocks by another permutation for each pass, so no block is drawn twice in one pass.
Draws and blocks then meet by index.

All of it is DataFrame expressions, and no value passes through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from tributary.llm.numbering import running_totals
from tributary.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 128
ROUNDS = 24
CHUNK = 1 << 14


def permuted(index: Column, size: Column, *seed: Column) -> Column:
    """A pseudorandom permutation of 0 .. size - 1, applied to ``index``.

    In each round a number pairs off with its mirror image about a random key, and a hash
    of the pair decides whether the two swap. Every round is its own inverse, so the whole
    is a permutation for any size, and nothing needs to be sorted or stored.
    """
    def swap(x: Column, turn: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(turn, *seed), size) - x, size)
        return F.when(F.xxhash64(F.greatest(x, mirror), turn, *seed) % 2 == 0, mirror).otherwise(x)

    return F.aggregate(F.array(*(F.lit(i) for i in range(ROUNDS))), index.cast("long"), swap)


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), passes: int = 3) -> DataFrame:
    """Add each source's target to (source, source_size), one row a source.

    Sources in code-point order, NULL last, take the weights in turn and share the total
    size. No target exceeds ``passes`` times its source; what is cut off goes to the others by
    weight. With sources ordered by the level at which they fill up, that common level
    follows from running sums.
    """
    every = Window.partitionBy(F.lit(0))
    by_name = every.orderBy(F.col("source").asc_nulls_last())
    filling = every.orderBy("_full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                          F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    cap = F.col("source_size") * float(passes)
    rest = lambda value: F.sum(value).over(every) - F.coalesce(F.sum(value).over(filling), F.lit(0.0))
    ranked = (sizes.withColumn("source_id", F.row_number().over(by_name)).withColumn("weight", weight)
              .withColumn("_full_at", cap / F.col("weight")))
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum(cap).over(filling), F.lit(0.0)))
             / rest(F.col("weight")))
    return (ranked.withColumn("_level", level)
            .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_full_at"), F.col("_level"))).over(every))
            .withColumn("target", F.least(cap, F.coalesce(F.col("_level") * F.col("weight"), cap)))
            .select("source_id", "source", "weight", "source_size", "target"))


def draws(targets: DataFrame, passes: int = 3, block_words: int = BLOCK_WORDS, shards: int = 64) -> DataFrame:
    """The mix's plan: one row per place, with its output shard, source and block."""
    blocks = F.ceil(F.col("source_size") / block_words)
    before = Window.partitionBy(F.lit(0)).orderBy("source_id").rowsBetween(Window.unboundedPreceding, -1)
    quotas = (targets.where("source_size > 0").withColumn("blocks", blocks)
              .withColumn("quota", F.least(F.round(F.col("target") * blocks / F.col("source_size")),
                                           blocks * passes).cast("long"))
              .withColumn("places", F.sum("quota").over(Window.partitionBy(F.lit(0))))
              .withColumn("first", F.coalesce(F.sum("quota").over(before), F.lit(0))).where("quota > 0"))
    chunks = quotas.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("quota") - 1) / CHUNK))))
    last = F.least(F.col("quota"), (F.col("chunk") + 1) * CHUNK) - 1
    turn = F.floor(F.col("draw") / F.col("blocks"))
    place = permuted(F.col("first") + F.col("draw"), F.col("places"), F.lit("place"))
    return (chunks.repartition("source_id", "chunk")
            .withColumn("draw", F.explode(F.sequence(F.col("chunk") * CHUNK, last)))
            .select(F.floor(place * shards / F.col("places")).cast("int").alias("mix_shard"), place.alias("place"),
                    "source_id", permuted(F.col("draw") % F.col("blocks"), F.col("blocks"), "source_id", turn).alias("block")))


def block_pieces(rows: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Cut rows with ``first_word`` and ``size`` at the block borders of their source."""
    first, last = F.col("first_word"), F.col("first_word") + F.greatest(F.col("size"), F.lit(1)) - 1
    block = F.explode(F.sequence(F.floor(first / block_words), F.floor(last / block_words)))
    start, end = F.greatest(first, F.col("block") * block_words), F.least(first + F.col("size"), (F.col("block") + 1) * block_words)
    return rows.withColumn("block", block).withColumn("words", F.greatest(end - start, F.lit(0)))


def mix_documents(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), passes: int = 3,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """How many words the mix takes from each document of (doc_id, text, source, ...).

    Returns doc_id, source, size (words), source_size, target (of the source) and taken, which
    counts repeats and never exceeds ``passes`` times the size. A NULL source is a source of its
    own. NULL, empty and blank texts have size 0 and give nothing. Repeated rows count as documents
    of their own. Other columns are ignored.
    """
    sized = stored(documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                                    .cast("long").alias("size"), F.xxhash64("text").alias("_text")), "mix-sizes")
    targets = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, passes),
                     "mix-targets")
    known = (sized.join(targets.select(F.col("source").alias("_source"), "source_id", "source_size", "target"),
                        F.col("source").eqNullSafe(F.col("_source"))).drop("_source"))
    rows = running_totals(known, "source_id", ["doc_id", "size", "_text"], {"first_word": F.col("size"), "row": F.lit(1)})
    times = draws(targets, passes, block_words).groupBy("source_id", "block").agg(F.count("*").alias("times"))
    return (block_pieces(rows, block_words).join(times, ["source_id", "block"], "left")
            .groupBy("source_id", "row", "doc_id", "source", "size", "source_size", "target")
            .agg(F.sum(F.col("words") * F.coalesce("times", F.lit(0))).cast("long").alias("taken"))
            .select("doc_id", "source", "size", "source_size", "target", "taken"))


def mixed(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), passes: int = 3) -> DataFrame:
    """The documents as often as the mix takes them, every column kept.

    A document of which the mix takes 2.3 times its words comes twice, and a third time with a
    probability of 0.3 that a hash of its id decides. NULL, empty and blank texts are left out. Repeated rows come
    equally often, as the one of them that the mix takes most.
    """
    share = F.col("taken") / F.col("size")
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    copies = (mix_documents(documents, weights, passes).where("size > 0")
              .select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"),
                      (F.floor(share) + F.when(chance < share - F.floor(share), 1).otherwise(0)).cast("int").alias("_copies"))
              .groupBy("_id", "_source", "_size").agg(F.max("_copies").alias("_copies")).where("_copies > 0"))
    rows = documents.select(F.struct("*").alias("own"), F.regexp_count("text", F.lit(WORD)).cast("long").alias("size"))
    return (rows.join(copies, F.col("own.doc_id").eqNullSafe(F.col("_id")) & F.col("own.source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")))
            .select("own", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("own.*"))
