"""Approximate aggregates and reproducible sampling over clean trips.

* Distinct keys: a HyperLogLog sketch (``hll_sketch_agg``, Apache DataSketches)
  with 2^18 registers: relative standard error about 0.2%, so a 2% bound is ten
  deviations away. Sketches merge map-side; each group holds a fixed 128 KB
  register array whatever its size.
* Quantiles: ``percentile_approx`` (a mergeable quantile summary) with accuracy
  10,000, i.e. a rank error of at most n / 10,000.
* Heavy routes: pairs of zone ids form a bounded key space (zones squared), so
  exact counts with map-side aggregation cost no more than a sketch; the counts
  are then filtered at the 1% share.
* Sampling: a Bernoulli draw per row from a hash of the row, its copy number and
  the seed, so the same seed on the same rows keeps the same rows whatever the
  partitioning, and repeated rows are drawn separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.session import materialize

DISTINCT_LG_K = 18
QUANTILE_ACCURACY = 10_000


def approx_distinct_trip_keys(clean: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    return clean.groupBy("source_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.hll_sketch_estimate(F.hll_sketch_agg("trip_key", lg_k)).cast("double").alias("approx_keys"),
    )


def approx_fare_quantiles_per_zone(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx(F.col("fare_amount").cast("double"), [0.5, 0.9], accuracy)
    return (
        clean.where(F.col("pickup_location_id").isNotNull())
        .groupBy("pickup_location_id")
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
        .select("pickup_location_id", "trips", F.col("q")[0].alias("p50_fare"), F.col("q")[1].alias("p90_fare"))
    )


def approx_top_routes(clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Pairs carrying at least ``share`` of the trips with both ids known."""
    pairs = clean.where(F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull())
    counts = materialize(pairs.groupBy("pickup_location_id", "dropoff_location_id").agg(F.count(F.lit(1)).alias("c")))
    total = counts.agg(F.sum("c").alias("t")).first()["t"] or 0
    return counts.where(F.col("c") >= F.lit(share * total)).select(
        "pickup_location_id", "dropoff_location_id", F.col("c").cast("double").alias("est_trips")
    )


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, reproducibly.

    Equal rows are grouped (map-side first) to number their copies; copy i of a
    row is kept when a 64-bit hash of (row, i, seed) falls below the fraction.
    """
    cols = df.columns
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    copies = grouped.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_copy"))
    h = F.xxhash64(*[F.col(c) for c in cols], F.col("_copy"), F.lit(seed))
    # Map the hash to [0, 1): keep its low 53 bits as a fraction.
    u = (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))
    return copies.where(u < F.lit(fraction)).select(*cols)
