"""Spread records over shards through fixed virtual slots.

A record's slot follows from its key alone and never changes.  Bytes are added up per slot,
and a small table maps slots to shards.  Rebalancing edits that table: it moves a few slots
and stores the result as a new version, so most records stay where they are.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridsight.session import path_exists

#: Slots of a new map.  Maps are held by the driver and sent to all tasks, so this is their size bound.
SLOTS = 8192


@dataclass(frozen=True)
class Load:
    """What a slot holds."""

    bytes: int = 0
    rows: int = 0


def slot_of(key: str | Column, n_slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_slots)).cast("int")


def slot_loads(records: DataFrame, n_slots: int = SLOTS) -> list[Load]:
    """Bytes and rows per slot of records with the columns virtual_slot and size."""
    sums = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
    loads = [Load()] * n_slots
    for row in sums:
        loads[row.virtual_slot] = Load(row.bytes or 0, row.rows)
    return loads


def first_map(loads: list[Load], n_shards: int) -> list[int]:
    """The shard of each slot: the heaviest slots first, each to the lightest shard."""
    shards = [0] * len(loads)
    lightest = [(0, 0, shard) for shard in range(n_shards)]
    for slot in sorted(range(len(loads)), key=lambda s: (-loads[s].bytes, s)):
        held, slots, shard = heapq.heappop(lightest)
        shards[slot] = shard
        heapq.heappush(lightest, (held + loads[slot].bytes, slots + 1, shard))
    return rebalanced(shards, loads, n_shards)


def rebalanced(shards: list[int], loads: list[Load], n_shards: int) -> list[int]:
    """An edited map: while it evens them out, a slot moves from the heaviest to the lightest shard."""
    shards = [shard % n_shards for shard in shards]
    held = [0] * n_shards
    members: list[set[int]] = [set() for _ in range(n_shards)]
    for slot, shard in enumerate(shards):
        held[shard] += loads[slot].bytes
        members[shard].add(slot)
    while True:
        heavy, light = max(range(n_shards), key=held.__getitem__), min(range(n_shards), key=held.__getitem__)
        gap = held[heavy] - held[light]
        movable = [s for s in members[heavy] if 0 < loads[s].bytes < gap]
        if not movable:
            return shards
        slot = min(movable, key=lambda s: (abs(2 * loads[s].bytes - gap), s))
        members[heavy].remove(slot)
        members[light].add(slot)
        held[heavy] -= loads[slot].bytes
        held[light] += loads[slot].bytes
        shards[slot] = light


def store_map(spark: SparkSession, path: str, version: int, shards: list[int], loads: list[Load]) -> DataFrame:
    """Write a map as ``{path}/version={version}`` and read it back; a version is never overwritten.

    ``first_position`` is the number of rows that a shard holds in its earlier slots.
    """
    filled: dict[int, int] = {}
    rows = []
    for slot, shard in enumerate(shards):
        rows.append((slot, shard, loads[slot].bytes, loads[slot].rows, filled.get(shard, 0)))
        filled[shard] = filled.get(shard, 0) + loads[slot].rows
    columns = "virtual_slot int, shard int, slot_bytes long, slot_rows long, first_position long"
    spark.createDataFrame(rows, columns).coalesce(1).write.parquet(f"{path}/version={version}")
    return load_map(spark, path, version)


def load_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{path}/version={version}")


def next_version(spark: SparkSession, path: str) -> int:
    version = 1
    while path_exists(spark, f"{path}/version={version}"):
        version += 1
    return version


def newest_map(spark: SparkSession, path: str) -> list[int]:
    """The shard of each slot in the last version that was written to its end; empty if there is none."""
    for version in range(next_version(spark, path) - 1, 0, -1):
        if path_exists(spark, f"{path}/version={version}/_SUCCESS"):
            return [row.shard for row in load_map(spark, path, version).orderBy("virtual_slot").collect()]
    return []


def place(records: DataFrame, slot_map: DataFrame, key: str) -> DataFrame:
    """Add each record's shard and its position there, counted from 0 without gaps.

    ``records`` has the columns virtual_slot and ``key``.  Positions go by slot and, inside
    a slot, by key; only one slot's keys are sorted at a time.
    """
    in_slot = Window.partitionBy("virtual_slot").orderBy(key)
    numbered = records.withColumn("_row", F.row_number().over(in_slot) - 1)
    placed = numbered.join(F.broadcast(slot_map.select("virtual_slot", "shard", "first_position")), "virtual_slot")
    return placed.withColumn("position", F.col("first_position") + F.col("_row")).drop("_row", "first_position")


def shard_documents(docs: DataFrame, map_path: str, n_shards: int, *, key: str = "doc_id", text: str = "text", n_slots: int = SLOTS) -> DataFrame:
    """(key, size, text_crc32, virtual_slot, shard, position) of every document.

    Shards hold nearly equal sums of ``size``, the bytes of a text and 16 more.  A null
    text has no bytes.  The newest map below ``map_path`` is edited to even out the shards,
    so most documents stay where they are, and stored as the next version; ``n_slots`` is
    only for the first one.  Equal keys share a slot; other columns are ignored.
    """
    stored = newest_map(docs.sparkSession, map_path)
    n_slots = len(stored) or n_slots
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16
    crc = F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary"))
    records = docs.select(key, size.alias("size"), crc.alias("text_crc32"), slot_of(key, n_slots).alias("virtual_slot"))
    loads = slot_loads(docs.select(size.alias("size"), slot_of(key, n_slots).alias("virtual_slot")), n_slots)
    shards = rebalanced(stored, loads, n_shards) if stored else first_map(loads, n_shards)
    slot_map = store_map(docs.sparkSession, map_path, next_version(docs.sparkSession, map_path), shards, loads)
    return place(records, slot_map, key)
