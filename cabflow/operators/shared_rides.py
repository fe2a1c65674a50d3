"""How many taxi rides could be saved if trips of one route that start close together shared a taxi."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROUTE = ["pickup_location_id", "dropoff_location_id"]


def _runs(rows: DataFrame, within: list[str], gap_seconds: int) -> DataFrame:
    """``rows`` (``first``, ``last`` pickup) with ``run``: the number of their chain inside each
    group, a chain being rows at most ``gap_seconds`` apart from the next."""
    order = Window.partitionBy(*within).orderBy("first")
    wait = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    starts = F.when(wait <= gap_seconds * 1_000_000, 0).otherwise(1)
    return rows.withColumn("_starts", starts).withColumn("run", F.sum("_starts").over(order)).drop("_starts")


def shared_ride_potential(trips: DataFrame, gap_seconds: int = 300, num_partitions: int | None = None) -> DataFrame:
    """Trips, shareable trips and saved rides per route.

    Two trips can share if they have the same pickup and dropoff zone and start at most
    ``gap_seconds`` apart. In a chain of n such trips, neighbours pair up, which saves n // 2
    rides, and no other pairing saves more. Rows with one trip key are one trip.

    Chains are found per route and day, so that a busy route is spread over many tasks. Only the
    first and the last chain of a day can go on in another day; those alone are then joined per
    route, at most two rows a day. ``num_partitions`` (default: the session's) bounds the trips that
    one task holds."""
    tasks = num_partitions or int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    day = [*ROUTE, "day"]
    known = trips.where(F.col(ROUTE[0]).isNotNull() & F.col(ROUTE[1]).isNotNull())
    starts = (
        known.select("trip_key", *ROUTE, "pickup_datetime")
        .repartition(tasks, "trip_key").dropDuplicates(["trip_key"])
        .select(*ROUTE, F.to_date("pickup_datetime").alias("day"), F.col("pickup_datetime").alias("first"))
        .repartition(tasks, *day).groupBy(*day, "first").agg(F.count(F.lit(1)).alias("n"))
        .select("*", F.col("first").alias("last"))
    )
    chains = _runs(starts, day, gap_seconds).groupBy(*day, "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n")
    )
    chains = chains.withColumn("_runs", F.max("run").over(Window.partitionBy(*day)))
    outer = (F.col("run") == 1) | (F.col("run") == F.col("_runs"))
    inner_n = F.when(~outer, F.col("n"))
    days = chains.groupBy(*day).agg(
        F.collect_list(F.when(outer, F.struct("first", "last", "n"))).alias("outer"),
        F.coalesce(F.sum(inner_n), F.lit(0)).alias("inner_trips"),
        F.coalesce(F.sum(F.when(inner_n > 1, inner_n)), F.lit(0)).alias("inner_shareable"),
        F.coalesce(F.sum(F.floor(inner_n / 2)), F.lit(0)).alias("inner_saved"),
    )
    # A day's inner chains are complete: their totals travel with the first of its outer ones.
    totals = [F.when(F.col("pos") == 0, F.col(c)).otherwise(0).alias(c) for c in ("inner_trips", "inner_shareable", "inner_saved")]
    edges = days.select("*", F.posexplode("outer").alias("pos", "chain")).select(*ROUTE, "chain.*", *totals)
    whole = _runs(edges, ROUTE, gap_seconds).groupBy(*ROUTE, "run").agg(
        F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in ("inner_trips", "inner_shareable", "inner_saved")]
    )
    return whole.groupBy(*ROUTE).agg(
        F.sum(F.col("n") + F.col("inner_trips")).cast("bigint").alias("trips"),
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0) + F.col("inner_shareable")).cast("bigint").alias("shareable_trips"),
        F.sum(F.floor(F.col("n") / 2) + F.col("inner_saved")).cast("bigint").alias("saved_rides"),
    )
