"""Shards of near-equal size through fixed virtual slots.

Records are hashed into thousands of slots, which never change. The bytes of each slot are
summed once, and a small versioned table says which shard a slot belongs to. Rebalancing, or
adding a shard, writes a new version of that table and moves whole slots, as few as needed.

Defined results: NULL texts count as empty, so every record has a size of at least one. A
record's slot depends on its id only: records with equal or NULL ids share a slot. An empty
table has shards without records.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.runtime import new_run_dir
from kiln.sources.tables import read_table

SLOTS = 4096
SHARDS = 8


def with_slots(documents: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes of the text plus one), ``text_crc32`` and
    ``virtual_slot`` of every record."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int").alias("virtual_slot"),
    )


def balanced(sizes: dict[int, int], shards: int, current: dict[int, int] | None = None) -> dict[int, int]:
    """Shard of every slot in ``sizes`` (bytes by slot).

    Slots keep their shard of ``current`` while it has room for its even share; the rest go,
    largest first, to the shard with the fewest bytes. Without ``current`` all are dealt so.
    """
    share, loads, placed = sum(sizes.values()) / shards, [0] * shards, {}
    largest_first = sorted(sizes, key=lambda slot: (-sizes[slot], slot))
    for slot in largest_first:
        shard = (current or {}).get(slot, shards)
        if shard < shards and loads[shard] + sizes[slot] <= share:
            placed[slot] = shard
            loads[shard] += sizes[slot]
    queue = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(queue)
    for slot in largest_first:
        if slot not in placed:
            load, shard = heapq.heappop(queue)
            placed[slot] = shard
            heapq.heappush(queue, (load + sizes[slot], shard))
    return placed


def latest_map(spark: SparkSession, path: str) -> tuple[int, dict[int, int]]:
    """Number and content of the newest version of the slot map at ``path``."""
    table = spark.read.parquet(path)
    version = table.agg(F.max("version")).first()[0]
    return version, {r.virtual_slot: r.shard for r in table.where(F.col("version") == version).collect()}


def write_map(slotted: DataFrame, path: str, shards: int = SHARDS, slots: int = SLOTS) -> int:
    """Write the next version of the slot map at ``path`` for the records in ``slotted`` and
    return its number. The first version deals all slots; later ones move as few as needed."""
    spark = slotted.sparkSession
    totals = slotted.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    found = {r.virtual_slot: (r.size_, r.n) for r in totals.withColumnRenamed("size", "size_").collect()}
    sizes = {slot: found.get(slot, (0, 0))[0] for slot in range(slots)}
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    exists = folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)
    version, current = latest_map(spark, path) if exists else (0, None)
    placed, first, rows = balanced(sizes, shards, current), [0] * shards, []
    for slot in range(slots):
        shard = placed[slot]
        rows.append((version + 1, slot, shard, first[shard]))
        first[shard] += found.get(slot, (0, 0))[1]
    table = spark.createDataFrame(rows, "version int, virtual_slot int, shard int, first long")
    table.coalesce(1).write.mode("append").parquet(path)
    return version + 1


def sharded(slotted: DataFrame, path: str, version: int) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's place in its shard counted from 0, by one
    version of the slot map. The map has one row per virtual slot, a few thousand."""
    slot_map = slotted.sparkSession.read.parquet(path).where(F.col("version") == version).drop("version")
    order = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    place = F.row_number().over(order) - 1
    return (
        slotted.withColumn("place", place)
        .join(F.broadcast(slot_map), "virtual_slot")
        .withColumn("slot", F.col("first") + F.col("place"))
        .drop("first", "place")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard, out of eight of near-equal bytes, and its place there."""
    slotted = with_slots(read_table(spark, data_dir, "documents"))
    path = new_run_dir(spark, "slot-map")
    version = write_map(slotted, path)
    return sharded(slotted, path, version).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
