"""Spread documents over shards of near equal bytes through fixed virtual slots.

Each record is hashed into one of a fixed number of virtual slots. Only the slots' byte and
row totals (a table of ``SLOTS`` rows, whatever the corpus size) decide where slots go, and a
versioned slot-to-shard map records it. Rebalancing edits that map: few slots move, records
never get another slot. All record-level work is DataFrame functions.
"""

from __future__ import annotations

from heapq import heapify, heapreplace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cabflow.llm.tables import read
from cabflow.session import new_work_dir
from cabflow.sources import lake

SLOTS = 4096


def with_slots(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32`` and the virtual
    slot. The text takes part in the hash, so ids that are null or repeat still spread."""
    return docs.select(
        F.col("doc_id"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(slots)).cast("int").alias("virtual_slot"),
    )


def slot_bytes(records: DataFrame, slots: int = SLOTS) -> list[int]:
    """Bytes per virtual slot: at most ``slots`` rows come to the driver."""
    totals = records.groupBy("virtual_slot").agg(F.sum("size")).collect()
    found = dict(map(tuple, totals))
    return [found.get(s, 0) for s in range(slots)]


def assign(sizes: list[int], shards: int) -> list[int]:
    """First version of a map: the largest slot goes to the shard with the fewest bytes."""
    heap = [(0, shard) for shard in range(shards)]
    heapify(heap)
    out = [0] * len(sizes)
    for slot in sorted(range(len(sizes)), key=lambda s: (-sizes[s], s)):
        filled, shard = heap[0]
        out[slot] = shard
        heapreplace(heap, (filled + sizes[slot], shard))
    return out


def rebalance(current: list[int], sizes: list[int], shards: int) -> list[int]:
    """Next version of a map for ``shards`` shards. Slots leave only shards that are gone or
    above the mean, largest fitting slots first, for the shard with the fewest bytes."""
    out, filled = list(current), [0] * shards
    mean = sum(sizes) / shards
    homeless = []
    for slot in sorted(range(len(sizes)), key=lambda s: (-sizes[s], s)):
        shard = out[slot]
        if shard < shards and filled[shard] + sizes[slot] <= mean:
            filled[shard] += sizes[slot]
        else:
            homeless.append(slot)
    for slot in homeless:
        shard = min(range(shards), key=lambda s: (filled[s], s))
        out[slot] = shard
        filled[shard] += sizes[slot]
    return out


def latest_map(spark: SparkSession, root: str) -> tuple[int, list[int]]:
    """Version and slots of the newest map under ``root``; version -1 if there is none."""
    versions = [int(n.split("=")[1]) for n in lake.list_names(spark, root) if n.startswith("version=")]
    # A version counts once its write is complete.
    done = [v for v in versions if lake.exists(spark, f"{root.rstrip('/')}/version={v}/_SUCCESS")]
    if not done:
        return -1, []
    rows = spark.read.parquet(f"{root.rstrip('/')}/version={max(done)}").orderBy("virtual_slot").collect()
    return max(done), [r["shard"] for r in rows]


def store_map(spark: SparkSession, root: str, version: int, current: list[int]) -> DataFrame:
    """Write one version of the map under ``root`` and return it: ``virtual_slot``, ``shard``."""
    table = spark.range(0, len(current), 1, 1).select(
        F.col("id").cast("int").alias("virtual_slot"),
        F.element_at(F.lit(current), (F.col("id") + 1).cast("int")).cast("int").alias("shard"),
    )
    path = f"{root.rstrip('/')}/version={version}"
    table.write.parquet(path)
    return spark.read.parquet(path)


def place(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's gapless position in its shard.

    Records are numbered inside their virtual slot, and the totals of the slots before it
    (one row per slot) give the offset; no task sees a whole shard."""
    before = W.partitionBy("shard").orderBy("virtual_slot").rowsBetween(W.unboundedPreceding, -1)
    counts = records.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.join(F.broadcast(slot_map), "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    inside = W.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (
        records.withColumn("_at", F.row_number().over(inside) - 1)
        .join(F.broadcast(offsets), "virtual_slot")
        .withColumn("slot", (F.col("_offset") + F.col("_at")).cast("bigint"))
        .drop("_at", "_offset")
    )


def shard_documents(docs: DataFrame, shards: int = 8, root: str | None = None) -> DataFrame:
    """Every row of ``docs`` with its shard (0 to ``shards`` - 1) and its position there.

    Shards get near equal bytes. If ``root`` holds a map already, its next version is an edit of
    the newest one, so that only the slots move that must; else it gets version 0. Null text has
    size 1, null and repeated ids are rows like others, texts may have any length, and an empty
    table gives an empty result."""
    spark = docs.sparkSession
    records = with_slots(docs)
    root, sizes = root or new_work_dir(spark, "slot-map"), slot_bytes(records)
    version, current = latest_map(spark, root)
    slot_map = store_map(spark, root, version + 1, rebalance(current, sizes, shards) if current else assign(sizes, shards))
    return place(records, slot_map)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of near equal bytes."""
    placed = shard_documents(read(spark, folder, "documents"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
