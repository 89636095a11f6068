"""Chat logs as training texts, one per conversation.

Chat services often log a conversation anew after each turn, so most logged conversations
are beginnings of longer ones. Every turn gets a hash of all turns up to it. A conversation
whose last hash is found before the end of another one is such a beginning and goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from tributary.llm.storage import stored

PREFIX = ["position", "hash_a", "hash_b"]


def with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Number each conversation's turns and add 128 bits of hash over all turns up to each."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    own = lambda seed: F.xxhash64("position", F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")), F.lit(seed))
    return (turns.withColumn("position", F.row_number().over(order))
            .withColumns({"hash_a": F.bit_xor(own(1)).over(so_far), "hash_b": F.bit_xor(own(2)).over(so_far),
                          "is_last": F.lead("position").over(order).isNull()}))


def rendered(role: Column, text: Column) -> Column:
    return F.concat(F.lit("<|im_start|>"), F.coalesce(role, F.lit("unknown")), F.lit("\n"), F.coalesce(text, F.lit("")),
                    F.lit("<|im_end|>\n"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render the maximal conversations of (conv_id, turn, role, text).

    Returns conv_id, n_turns and text. Of equal conversations the one with the smallest conv_id stays.
    Repeated rows count once; turns with equal numbers follow each other by role and text. A NULL role
    is written as "unknown", a NULL text as empty, and a NULL turn comes first. Rows without a conv_id belong
    to no conversation and are left out. Other columns are ignored.
    """
    own = turns.where("conv_id is not null").select("conv_id", "turn", "role", "text").distinct()
    hashed = stored(with_prefix_hashes(own).select("conv_id", "is_last", *PREFIX), "chat-prefixes")
    inner = hashed.where("not is_last").select(*PREFIX).distinct()
    kept = (hashed.where("is_last").groupBy(*PREFIX).agg(F.min("conv_id").alias("conv_id"))
            .join(inner, PREFIX, "left_anti").select("conv_id"))
    turn = F.struct("turn", F.col("role").alias("r"), F.col("text").alias("t"))
    return (own.join(kept, "conv_id", "left_semi").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.size("turns").alias("n_turns"),
                    F.array_join(F.transform("turns", lambda x: rendered(x["r"], x["t"])), "").alias("text")))
