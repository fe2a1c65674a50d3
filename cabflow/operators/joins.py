"""Joins of the trip model.

No side is marked for broadcast: Spark compares the sides' bytes with its broadcast threshold,
again while the query runs, and splits skewed keys such as the airport zone where it shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Keys that are never NULL, so that plain equality (and its faster joins) will do.
NEVER_NULL = {"trip_key"}


def join_fact_dim(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str = "pickup_location_id",
    dim_key: str = "location_id",
    how: str = "inner",
) -> DataFrame:
    """Equi-join of fact rows to dimension rows on ``fact_key = dim_key``.

    A NULL fact key never matches; a key with two dimension rows yields two rows.
    """
    return fact.join(dim, fact[fact_key] == dim[dim_key], how)


def join_multi_key(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on several columns, keeping one copy of each key column."""
    return left.join(right, keys, how)


def anti_join_keys(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows whose whole key tuple is absent from the batch.

    The batch keys are de-duplicated first (map-side), so a batch with many rows
    per key ships each key once.
    """
    batch_keys = batch.select(*keys).dropDuplicates()
    if NEVER_NULL.issuperset(keys):
        return target.join(batch_keys, keys, "left_anti")
    cond = [target[k].eqNullSafe(batch_keys[k]) for k in keys]
    return target.join(batch_keys, cond, "left_anti")
