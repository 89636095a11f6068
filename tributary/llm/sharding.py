"""Sharding by fixed virtual slots.

Every record hashes into one of a few thousand slots that never change. A stored map
says which shard holds each slot. When shard sizes drift apart, the map is edited, a
few slots move, and everything else stays where it is.

Slots come from a hash of the text, so equal texts share a shard. A slot that outweighs
a whole shard is split into parts, which come from the text as well. Only a text that outweighs a shard by
itself, with all its copies, is spread by record id.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tributary.llm.numbering import running_totals
from tributary.llm.storage import stored

SLOTS = 4096
PARTS = 64
SlotPart = tuple[int, int]


@dataclass(frozen=True)
class SlotMap:
    """Which shard holds each (slot, part). At most ``SLOTS`` + 2 * ``PARTS`` * shards entries.

    ``spread`` names the texts that outweigh a shard, of which there are fewer than shards.
    """

    version: int
    shards: int
    entries: dict[SlotPart, int] = field(default_factory=dict)
    spread: tuple[int, ...] = ()

    def rebalanced(self, sizes: dict[SlotPart, int], shards: int | None = None, tolerance: float = 0.001) -> SlotMap:
        """The next version: slots move from the heaviest shard to the lightest.

        Each move takes the slot nearest to half the gap, so few slots move. It ends when
        the gap is below ``tolerance`` of the mean shard or no slot is small enough.
        """
        shards = shards or self.shards
        held: dict[int, list[tuple[int, SlotPart]]] = defaultdict(list)
        for key, size in sizes.items():
            slot, _ = key
            held[self.entries.get(key, slot % shards) % shards].append((size, key))
        load = {s: sum(size for size, _ in held[s]) for s in range(shards)}
        enough = tolerance * sum(load.values()) / shards
        heaviest = [(-load[s], s) for s in load]
        heapq.heapify(heaviest)
        while heaviest:
            size, full = heapq.heappop(heaviest)
            if -size != load[full]:
                continue                                    # an outdated entry of the heap
            light = min(load, key=lambda s: (load[s], s))
            gap = load[full] - load[light]
            fitting = [x for x in held[full] if 0 < x[0] < gap]
            if gap <= enough or not fitting:
                break
            moved = min(fitting, key=lambda x: (abs(2 * x[0] - gap), x[1]))
            held[full].remove(moved)
            held[light].append(moved)
            load[full] -= moved[0]
            load[light] += moved[0]
            heapq.heappush(heaviest, (-load[full], full))
            heapq.heappush(heaviest, (-load[light], light))
        entries = {key: shard for shard, items in held.items() for _, key in items}
        return SlotMap(self.version + 1, shards, {**{k: v % shards for k, v in self.entries.items()}, **entries}, self.spread)

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [(self.version, self.shards, slot, part, shard, list(self.spread)) for (slot, part), shard in sorted(self.entries.items())]
        return spark.createDataFrame(rows, "version int, shards int, virtual_slot int, part int, shard int, spread array<long>")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Keep this version beside the earlier ones. An existing version is never replaced."""
        self.table(spark).coalesce(1).write.parquet(f"{folder}/version={self.version}")

    @staticmethod
    def load(spark: SparkSession, folder: str, version: int) -> SlotMap:
        rows = spark.read.parquet(f"{folder}/version={version}").collect()
        return SlotMap(version, rows[0].shards if rows else 1, {(r.virtual_slot, r.part): r.shard for r in rows}, tuple(rows[0].spread) if rows else ())


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text, and one for the record itself (NULL: 1)."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def slotted(records: DataFrame, *kept: Column) -> DataFrame:
    """``kept``, with each record's virtual slot, size, a second hash of its text and one of its id."""
    text = F.coalesce("text", F.lit(""))
    return records.select(*kept, F.pmod(F.xxhash64(text), F.lit(SLOTS)).cast("int").alias("virtual_slot"), text_bytes(F.col("text")).alias("size"),
                          F.xxhash64(text, F.lit("part")).alias("text_hash"), F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(PARTS)).cast("int").alias("id_part"))


def part_of(spread: tuple[int, ...]) -> Column:
    """A record's part of its slot: from its text, or from its id if the text is spread."""
    own = F.pmod("text_hash", F.lit(PARTS)).cast("int")
    return F.when(F.col("text_hash").isin(*spread), PARTS + F.col("id_part")).otherwise(own) if spread else own


def measured(records: DataFrame, shards: int) -> tuple[dict[SlotPart, int], tuple[int, ...]]:
    """Bytes per slot, by part where a slot is heavier than a mean shard; and the texts that are."""
    size = F.sum("size").alias("size")
    whole = {(r.virtual_slot, -1): r.size for r in records.groupBy("virtual_slot").agg(size).collect()}
    limit = sum(whole.values()) / shards
    heavy = [slot for (slot, _), n in whole.items() if n > limit]
    if not heavy:
        return whole, ()
    split = records.where(F.col("virtual_slot").isin(heavy))
    spread = tuple(sorted(r.text_hash for r in split.groupBy("text_hash").agg(size).where(F.col("size") > limit).collect()))
    parts = split.groupBy("virtual_slot", part_of(spread).alias("part")).agg(size).collect()
    return ({k: n for k, n in whole.items() if k[0] not in set(heavy)} | {(r.virtual_slot, r.part): r.size for r in parts}), spread


def placed(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``shard`` by looking up the map, which is small whatever the data's size."""
    table = slot_map.table(records.sparkSession).select("virtual_slot", "part", "shard")
    split = sorted({slot for slot, part in slot_map.entries if part >= 0})
    part = F.when(F.col("virtual_slot").isin(split), part_of(slot_map.spread)).otherwise(-1) if split else F.lit(-1)
    return records.withColumn("part", part).join(F.broadcast(table), ["virtual_slot", "part"])


def balanced_map(records: DataFrame, shards: int) -> SlotMap:
    """Version 1 deals the slots out in turn; version 2 edits it by the measured bytes."""
    sizes, spread = measured(records, shards)
    return SlotMap(1, shards, {key: key[0] % shards for key in sizes}, spread).rebalanced(sizes)


def shard_records(records: DataFrame, shards: int = 16, map_folder: str | None = None) -> DataFrame:
    """Place every record of (doc_id, text, ...) in a shard of near-equal bytes.

    Returns doc_id, size, text_crc32, virtual_slot, shard, slot (the record's place in its
    shard, from 0 without gaps) and map_version. NULL and empty texts count one byte. Repeated
    rows each keep a place. An empty table gives an empty result. Other columns are ignored.
    With ``map_folder``, the slot map is also kept there for later runs.
    """
    narrow = stored(slotted(records, F.col("doc_id"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")), "shards")
    slot_map = balanced_map(narrow, shards)
    if map_folder:
        slot_map.save(records.sparkSession, map_folder)
    return (running_totals(placed(narrow, slot_map), "shard", ["doc_id", "text_crc32", "size"], {"slot": F.lit(1)})
            .select("doc_id", "size", "text_crc32", "virtual_slot", "shard", "slot",
                    F.lit(slot_map.version).alias("map_version")))


def with_shard(records: DataFrame, shards: int = 16) -> DataFrame:
    """The records themselves, every column kept, with ``shard`` and ``virtual_slot``; the texts aren't shuffled.

    Columns that already have one of these two names are replaced. NULL and empty texts count one byte, repeated rows share a shard.
    """
    own = [c for c in records.columns if c not in ("shard", "virtual_slot")]
    slot_map = balanced_map(slotted(records), shards)
    return placed(slotted(records, F.struct(*own).alias("record")), slot_map).select("record.*", "shard", "virtual_slot")
