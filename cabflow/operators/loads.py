"""Keyed loads of the warehouse fact, expressed as set operations.

An upsert of batch B into target T on key K keeps the T rows whose whole K tuple
is absent from B and adds every B row (rows sharing a key inside B all stay).
Applying the deliveries of the monthly files one after another, in landing
order, therefore leaves each trip key with the rows of the latest delivery that
carried it; ``warehouse_fact`` computes that result in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.operators.cleaning import clean_trips
from cabflow.operators.joins import anti_join_keys
from cabflow.schemas import FACT_COLUMNS


def upsert_rows(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows whose key tuple is not in the batch, plus every batch row."""
    if not keys:
        return batch
    return anti_join_keys(target, batch, keys).unionByName(batch)


def deliveries(raw: DataFrame) -> DataFrame:
    """One row per delivery (source_file, landed_at) with ``is_first``, whether it is
    the file's earliest. Deliveries number a few per file, so this frame is small;
    it is computed by a partial aggregate, never by a window over a whole file."""
    pairs = raw.groupBy("source_file", "landed_at").agg(F.count(F.lit(1)).alias("rows"))
    first = pairs.groupBy("source_file").agg(F.min("landed_at").alias("_first"))
    return pairs.join(first, "source_file").select(
        "source_file", "landed_at", "rows", (F.col("landed_at") == F.col("_first")).alias("is_first")
    )


def split_first_and_later(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw rows of each file's first delivery, and of its later deliveries."""
    # One row per delivery: sent to every task, so that no trip is shuffled to find its own.
    flags = F.broadcast(deliveries(raw).select("source_file", "landed_at", "is_first"))
    tagged = raw.join(flags, ["source_file", "landed_at"])
    return (
        tagged.where(F.col("is_first")).drop("is_first"),
        tagged.where(~F.col("is_first")).drop("is_first"),
    )


def warehouse_fact(raw: DataFrame, ranges: int | None = None) -> DataFrame:
    """The warehouse fact that loading every delivery of ``raw`` in order produces: for each trip
    key, the rows of the latest delivery that carried it. It takes one shuffle, which with
    ``ranges`` deals the rows into that many ranges of the pickup time."""
    fact = clean_trips(raw, per_delivery=True, latest_delivery=True, ordered=ranges is not None, num_partitions=ranges)
    return fact.select(*FACT_COLUMNS)
