"""The five warehouse reports over the trip fact and the location dimension.

Each is a single grouped aggregate; Spark aggregates map-side first, so a hot
group (an airport zone, a popular weekday) costs one partial row per task before
the shuffle, not its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions import bucket_label, hour_bucket, hour_of_day, round_money, weekday_name
from cabflow.operators.joins import join_fact_dim

# Key columns of each report, used to store it in key order.
REPORT_KEYS = {
    "payment_count_per_type": ["payment_type"],
    "pickup_zone_count": ["zone"],
    "total_revenue_per_day": ["day"],
    "total_tips_per_2_hours": ["time_range"],
    "total_trip_per_day_and_hour": ["day", "hour"],
}


def payment_count_per_type(fact: DataFrame) -> DataFrame:
    """Trips per payment label; NULL is its own group."""
    return fact.groupBy("payment_type").agg(F.count(F.lit(1)).alias("count"))


def pickup_zone_count(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Trips per pickup zone name, over fact rows joined to the dimension."""
    joined = join_fact_dim(fact.select("pickup_location_id"), dim.select("location_id", "zone"))
    return joined.groupBy("zone").agg(F.count(F.lit(1)).alias("count"))


def total_revenue_per_day(fact: DataFrame, day_tz: str = "UTC") -> DataFrame:
    """Revenue per weekday of pickup (weekday shown in ``day_tz``), rounded half-even."""
    return (
        fact.select(weekday_name(F.col("pickup_datetime"), day_tz).alias("day"), "total_amount")
        .groupBy("day")
        .agg(round_money(F.sum(F.col("total_amount").cast("double"))).alias("total_revenue"))
    )


def total_tips_per_2_hours(fact: DataFrame, width: int = 2) -> DataFrame:
    """Number of tipped trips per two-hour band of the UTC pickup hour."""
    return (
        fact.where(F.col("tip_amount") > 0)
        .select(bucket_label(hour_bucket(F.col("pickup_datetime"), width), width).alias("time_range"))
        .groupBy("time_range")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def total_trip_per_day_and_hour(fact: DataFrame, day_tz: str = "UTC") -> DataFrame:
    """Trips per weekday (in ``day_tz``) and UTC hour of pickup."""
    return (
        fact.select(
            weekday_name(F.col("pickup_datetime"), day_tz).alias("day"),
            hour_of_day(F.col("pickup_datetime")).cast("int").alias("hour"),
        )
        .groupBy("day", "hour")
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )


TOTAL_KEYS = ["payment_type", "pickup_location_id", "day", "hour", "is_tipped"]


def trip_totals(fact: DataFrame, keys: tuple[str, ...] = (), day_tz: str = "UTC") -> DataFrame:
    """Trips and revenue per group that any of the five reports tells apart, and per ``keys``.
    There are at most a few hundred thousand groups, however many trips."""
    return (
        fact.select(
            *keys,
            "payment_type",
            "pickup_location_id",
            weekday_name(F.col("pickup_datetime"), day_tz).alias("day"),
            hour_of_day(F.col("pickup_datetime")).cast("int").alias("hour"),
            F.coalesce(F.col("tip_amount") > 0, F.lit(False)).alias("is_tipped"),
            F.col("total_amount").cast("double").alias("total_amount"),
        )
        .groupBy(*keys, *TOTAL_KEYS)
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
    )


def reports_from_totals(totals: DataFrame, dim: DataFrame) -> dict[str, DataFrame]:
    """The five reports as sums of ``trip_totals``."""
    trips = F.sum("trips")
    by_zone = join_fact_dim(totals.groupBy("pickup_location_id").agg(trips.alias("trips")), dim.select("location_id", "zone"))
    band = bucket_label(F.floor(F.col("hour") / 2).cast("int"), 2)
    return {
        "payment_count_per_type": totals.groupBy("payment_type").agg(trips.alias("count")),
        "pickup_zone_count": by_zone.groupBy("zone").agg(trips.alias("count")),
        "total_revenue_per_day": totals.groupBy("day").agg(round_money(F.sum("revenue")).alias("total_revenue")),
        "total_tips_per_2_hours": totals.where("is_tipped").groupBy(band.alias("time_range")).agg(trips.alias("count")),
        "total_trip_per_day_and_hour": totals.groupBy("day", "hour").agg(trips.alias("trip_count")),
    }


def all_reports(fact: DataFrame, dim: DataFrame, day_tz: str = "UTC") -> dict[str, DataFrame]:
    return {
        "payment_count_per_type": payment_count_per_type(fact),
        "pickup_zone_count": pickup_zone_count(fact, dim),
        "total_revenue_per_day": total_revenue_per_day(fact, day_tz),
        "total_tips_per_2_hours": total_tips_per_2_hours(fact),
        "total_trip_per_day_and_hour": total_trip_per_day_and_hour(fact, day_tz),
    }
