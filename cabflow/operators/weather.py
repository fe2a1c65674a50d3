"""Hourly pickups next to the weather.

Reports carry the time of observation and come about once an hour, some hours twice and some
not at all. They describe one city, so their number grows with time alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEATHER_COLUMNS = ["temperature_c", "precipitation_mm", "wind_kmh", "conditions"]


def pickups_per_hour(trips: DataFrame) -> DataFrame:
    """Trips per pickup zone and whole hour; trips without a zone are left out."""
    hour = F.date_trunc("hour", "pickup_datetime").alias("hour_start")
    return trips.where("pickup_location_id is not null").groupBy("pickup_location_id", hour).agg(F.count(F.lit(1)).alias("trips"))


def report_per_hour(weather: DataFrame) -> DataFrame:
    """The latest report of each hour that has one, its values taken together as they are."""
    hour = F.date_trunc("hour", F.col("observed_at").cast("timestamp")).alias("hour_start")
    latest = F.max_by(F.struct("observed_at", *WEATHER_COLUMNS), "observed_at").alias("report")
    return weather.groupBy(hour).agg(latest).select("hour_start", "report.*")


def every_hour_with_weather(trips: DataFrame, weather: DataFrame, first: Column, last: Column) -> DataFrame:
    """One row per zone with a trip and hour from ``first`` to ``last``, with the trips begun in it
    (0 for none) and the hour's latest report. Hours without a report have no weather."""
    counts = pickups_per_hour(trips)
    hours = F.explode(F.sequence(first, last, F.expr("interval 1 hour"))).alias("hour_start")
    grid = counts.select("pickup_location_id").distinct().select("pickup_location_id", hours)
    joined = grid.join(counts, ["pickup_location_id", "hour_start"], "left").join(report_per_hour(weather), "hour_start", "left")
    return joined.select("pickup_location_id", "hour_start", F.coalesce("trips", F.lit(0)).alias("trips"), *WEATHER_COLUMNS)


def report_known_before(weather: DataFrame, last: Column) -> DataFrame:
    """For each hour up to ``last``, the latest report made before it begins, however old.

    A report holds from the next whole hour to the hour after which the next one is known. The
    order over all hours is a window without partitions: one row per hour of weather."""
    reports = report_per_hour(weather)
    following = F.lead("hour_start").over(Window.orderBy("hour_start"))
    start = F.col("hour_start") + F.expr("interval 1 hour")
    held = reports.withColumns({"_from": start, "_to": F.coalesce(following, F.greatest(last, start))})
    return held.select(F.explode(F.sequence("_from", "_to", F.expr("interval 1 hour"))).alias("hour_start"), "observed_at", *WEATHER_COLUMNS)


def hours_with_known_weather(counts: DataFrame, weather: DataFrame) -> DataFrame:
    """``pickups_per_hour`` with the latest report known before each hour; an hour before the
    first report has none. Later reports never change an hour's row."""
    last = F.lit(counts.agg(F.max("hour_start")).first()[0]).cast("timestamp")
    columns = ["pickup_location_id", "hour_start", "trips", "observed_at", *WEATHER_COLUMNS]
    return counts.join(report_known_before(weather, last), "hour_start", "left").select(*columns)
