"""Shards of nearly equal size, through fixed virtual slots.

Each document hashes into one of a fixed number of slots by its text, so equal
texts travel together.  Only the bytes per slot are gathered, and a small slot map
says which shard holds which slot.  Rebalancing edits the map: it moves a few slots
and writes a new version, and every other document stays where it is.

A slot that outweighs a fair part of a shard (a text with very many copies) is
opened: its documents are dealt by id over several parts that are numbered side by side.
They share a shard, so copies stay together, unless the slot is too large for any one
shard; then each part has its own.  The map has one row per slot whatever the corpus, so
it is broadcast.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from reelflow.llm.texts import read_table
from reelflow.storage import ensure_checkpoint_dir, run_dir

SLOTS = 4096
#: A slot is opened when it holds more than this part of a shard's fair share.
OPEN_ABOVE = 0.25
#: How far above its fair share a shard may be before rebalancing moves slots.
TOLERANCE = 0.01
#: Bytes that a document takes besides its text.
ROW_BYTES = 8

MAP_SCHEMA = T.StructType([
    T.StructField("slot", T.IntegerType(), False),
    T.StructField("shards", T.ArrayType(T.IntegerType(), False), False),
    T.StructField("offsets", T.ArrayType(T.LongType(), False), False),
])


def _slot(text: Column) -> Column:
    return F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(SLOTS)).cast("int")


def _size(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def _part(doc_id: Column, parts: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id), parts).cast("int")


def balance(
    sizes: dict[tuple[int, int], int], n_shards: int, current: dict[tuple[int, int], int] | None = None
) -> dict[tuple[int, int], int]:
    """Choose a shard for each slot part: {(slot, part): shard}.

    Parts keep their shard in ``current`` unless it is gone or overfull; an
    overfull shard gives up its smallest parts.  The parts without a shard go, the
    largest first, to the shard that has least.
    """
    limit = sum(sizes.values()) / n_shards * (1 + TOLERANCE)
    loads, placed = [0] * n_shards, {}
    # Largest first, so that what no longer fits is small.
    order = sorted(sizes, key=lambda p: (-sizes[p], p))
    for part in order:
        shard = (current or {}).get(part, n_shards)
        if shard < n_shards and loads[shard] + sizes[part] <= limit:
            placed[part] = shard
            loads[shard] += sizes[part]
    heap = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(heap)
    for part in order:
        if part not in placed:
            load, placed[part] = heap[0]
            heapq.heapreplace(heap, (load + sizes[part], placed[part]))
    return placed


def plan_slots(sized: DataFrame, n_shards: int, current: DataFrame | None = None) -> DataFrame:
    """Make the slot map for rows of (doc_id, size, slot).

    Returns one row per slot: slot, and for each of its parts the shard and the
    number of rows that come before it in that shard.  With the ``current`` map,
    only slots that have to move do.
    """
    spark = sized.sparkSession
    # At most SLOTS rows reach the driver here, and below SLOTS + n_shards / OPEN_ABOVE.
    totals = {r.slot: r.size for r in sized.groupBy("slot").agg(F.sum("size").alias("size")).collect()}
    share = max(1.0, sum(totals.values()) / n_shards)
    fair = max(1.0, share * OPEN_ABOVE)
    old = {(r.slot, i): s for r in current.collect() for i, s in enumerate(r.shards)} if current is not None else {}
    kept_parts: dict[int, int] = {}
    for slot, part in old:
        kept_parts[slot] = max(kept_parts.get(slot, 1), part + 1)
    parts = {slot: max(kept_parts.get(slot, 1), -int(-size // fair)) for slot, size in totals.items()}
    n_parts = spark.createDataFrame(list(parts.items()) or [(0, 1)], "slot int, parts int")
    measured = (
        sized.join(F.broadcast(n_parts), "slot")
        .groupBy("slot", _part(F.col("doc_id"), F.col("parts")).alias("part"))
        .agg(F.sum("size").alias("size"), F.count("*").alias("n"))
        .collect()
    )
    counts = {(r.slot, r.part): r.n for r in measured}
    moves_with = {p: p if totals[p[0]] > share else (p[0], 0) for p in counts}
    weights = dict.fromkeys(moves_with.values(), 0)
    for r in measured:
        weights[moves_with[r.slot, r.part]] += r.size
    placed = balance(weights, n_shards, old)
    shard_of = {part: placed[unit] for part, unit in moves_with.items()}
    before, offsets = [0] * n_shards, {}
    for part in sorted(counts):
        offsets[part] = before[shard_of[part]]
        before[shard_of[part]] += counts[part]
    rows = []
    for slot in range(SLOTS):
        # Slots and parts without documents yet get a shard too, for later ones.
        own = [(slot, i) for i in range(parts.get(slot, kept_parts.get(slot, 1)))]
        beside = placed.get((slot, 0), slot % n_shards)
        shards = [shard_of.get(p, old[p] if old.get(p, n_shards) < n_shards and totals.get(slot, 0) > share else beside) for p in own]
        rows.append((slot, shards, [offsets.get(p, 0) for p in own]))
    return spark.createDataFrame(rows, MAP_SCHEMA)


def write_map(slot_map: DataFrame, path: str, version: int) -> DataFrame:
    """Store a version of the slot map and read it back; versions are never changed."""
    target = f"{path}/version={version}"
    slot_map.coalesce(1).write.mode("errorifexists").parquet(target)
    return slot_map.sparkSession.read.schema(MAP_SCHEMA).parquet(target)


def shard_documents(
    docs: DataFrame, n_shards: int, map_path: str, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Add ``shard`` (0 to n_shards - 1) to every document, without moving any text.

    A null text weighs as much as an empty one.  A column named shard is replaced.
    """
    sized = docs.select(F.col(doc_id).alias("doc_id"), _size(F.col(text)).alias("size"), _slot(F.col(text)).alias("slot"))
    slot_map = write_map(plan_slots(sized, n_shards), map_path, 1).select(
        F.col("slot").alias("_map_slot"), F.col("shards").alias("_map_shards")
    )
    shard = F.get("_map_shards", _part(F.col(doc_id), F.size("_map_shards")))
    return (
        docs.join(F.broadcast(slot_map), _slot(F.col(text)) == F.col("_map_slot"))
        .withColumn("shard", shard)
        .drop("_map_slot", "_map_shards")
    )


def shard_layout(spark: SparkSession, folder: str, n_shards: int = 24) -> DataFrame:
    """Where each document goes: its shard of nearly equal bytes and its place in it.

    ``slot`` numbers the rows of a shard from 0 without gaps; ``virtual_slot`` is
    the slot of the map.
    """
    ensure_checkpoint_dir(spark)
    text = F.col("text")
    rows = read_table(spark, folder, "documents").select(
        "doc_id", _size(text).alias("size"), _slot(text).alias("slot"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
    ).checkpoint()
    slot_map = write_map(plan_slots(rows, n_shards), run_dir(spark, "slot_map"), 1)
    placed = rows.join(F.broadcast(slot_map), "slot").withColumn("part", _part(F.col("doc_id"), F.size("shards")))
    place = F.expr("row_number() OVER (PARTITION BY slot, part ORDER BY doc_id, text_crc32)")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.get("shards", "part").alias("shard"),
        (F.get("offsets", "part") + place - 1).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        F.col("slot").alias("virtual_slot"),
    )
