"""Analytic and data-quality jobs over the clean trips and the raw deliveries.

"Clean trips" here is the backfill of every landed month, computed in the same
plan (see ``trips.clean_backfill_frame``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.jobs.inputs import raw_trips, read_table, zone_lookup, zone_shapes
from cabflow.jobs.trips import clean_backfill_frame, dim_frame, warehouse_fact_frame
from cabflow.operators import analytics, approx, cleaning, deliveries, geo, graph, models, quality, shared_rides, weather, zones
from cabflow.schemas import DEFAULT_FIRST_MONTH, DEFAULT_LAST_MONTH
from cabflow.session import materialize, partitions_for


def revenue_by_month_and_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.revenue_by_month_and_zone(clean_backfill_frame(spark, data_dir))


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.borough_flow_matrix(clean_backfill_frame(spark, data_dir), dim_frame(spark, data_dir))


def tip_rate_by_hour_and_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.tip_rate_by_hour_and_payment(clean_backfill_frame(spark, data_dir))


def daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_trip_counts(clean_backfill_frame(spark, data_dir))


def fare_per_mile_by_ratecode(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.fare_per_mile_by_ratecode(clean_backfill_frame(spark, data_dir))


def airport_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.airport_trip_summary(clean_backfill_frame(spark, data_dir), zone_lookup(spark, data_dir))


def top_pickup_zones_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_pickup_zones_per_borough(clean_backfill_frame(spark, data_dir), dim_frame(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_routes(clean_backfill_frame(spark, data_dir))


def busiest_hour_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.busiest_hour_per_zone(clean_backfill_frame(spark, data_dir))


def zone_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.zone_month_growth(clean_backfill_frame(spark, data_dir), DEFAULT_FIRST_MONTH, DEFAULT_LAST_MONTH)


def rolling_7day_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rolling_7day_trips(clean_backfill_frame(spark, data_dir))


def trip_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.trip_duration_quantiles(clean_backfill_frame(spark, data_dir))


def vendor_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.vendor_monthly_summary(clean_backfill_frame(spark, data_dir))


def unmatched_pickup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.unmatched_pickup_trips(clean_backfill_frame(spark, data_dir), dim_frame(spark, data_dir))


def duplicate_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.duplicate_trip_keys(clean_backfill_frame(spark, data_dir))


def trips_with_zone_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.trips_with_zone_names(warehouse_fact_frame(spark, data_dir), dim_frame(spark, data_dir))


def trip_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.trip_stage_counts(raw_trips(spark, data_dir))


def monthly_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.monthly_quality_profile(raw_trips(spark, data_dir))


def late_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_trip_rows(raw_trips(spark, data_dir))


def rejected_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows, written to a quarantine table partitioned by source_month and
    read back."""
    from cabflow.session import new_work_dir
    from cabflow.sources import lake

    table = f"{new_work_dir(spark, 'lake')}/quarantine/yellow_taxi_trips"
    rejected = quality.rejected_trip_rows(raw_trips(spark, data_dir))
    lake.replace_table(spark, rejected, table, "source_month")
    return spark.read.schema(rejected.schema).parquet(table).select(
        "source_month", "reason", *[c for c in quality.RAW_COLUMNS]
    )


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.redelivery_changes(raw_trips(spark, data_dir))


def clean_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.clean_zone_lookup(zone_lookup(spark, data_dir))


def clean_zone_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.clean_zone_geometry(zone_shapes(spark, data_dir))


def reproject_zone_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.reproject_vertices(zone_shapes(spark, data_dir))


def zone_dimension_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    z = zones.clean_zone_lookup(zone_lookup(spark, data_dir), ordered=False)
    g = zones.clean_zone_geometry(zone_shapes(spark, data_dir), ordered=False)
    return zones.zone_dimension_gaps(z, g)


def approx_distinct_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_trip_keys(clean_backfill_frame(spark, data_dir))


def approx_fare_quantiles_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_fare_quantiles_per_zone(clean_backfill_frame(spark, data_dir))


def approx_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_routes(clean_backfill_frame(spark, data_dir))


def sample_trips_per_month(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    return approx.sample_rows(clean_backfill_frame(spark, data_dir), fraction, seed)


def zone_flow_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.pagerank(graph.trip_edges(clean_backfill_frame(spark, data_dir)))


def zone_trip_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.connected_components(graph.trip_edges(clean_backfill_frame(spark, data_dir)))


def zone_hops_from_airport(spark: SparkSession, data_dir: str, source: int = 132) -> DataFrame:
    return graph.hops_from(graph.trip_edges(clean_backfill_frame(spark, data_dir)), source)


def tip_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.tip_amount_model(clean_backfill_frame(spark, data_dir))


def fare_estimate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.fare_estimate_model(clean_backfill_frame(spark, data_dir))


def cash_payment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.cash_payment_classifier(clean_backfill_frame(spark, data_dir))


def zone_hour_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.zone_hour_demand_forecast(clean_backfill_frame(spark, data_dir))


def zone_kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.zone_kmeans_clusters(clean_backfill_frame(spark, data_dir), dim_frame(spark, data_dir))


def trip_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month since 2009 with whether its trip file has landed."""
    return deliveries.month_coverage(raw_trips(spark, data_dir))


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most trips under way at one moment of each date."""
    return analytics.peak_trips_in_progress(clean_backfill_frame(spark, data_dir))


def zone_hour_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hour of every pickup zone with its trips and its weather."""
    first = F.lit(DEFAULT_FIRST_MONTH).cast("timestamp")
    last = F.add_months(F.lit(DEFAULT_LAST_MONTH).cast("date"), 1).cast("timestamp") - F.expr("interval 1 hour")
    return weather.every_hour_with_weather(clean_backfill_frame(spark, data_dir), read_table(spark, data_dir, "hourly_weather"), first, last)


def demand_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly pickups per zone with the weather known before the hour."""
    counts = materialize(weather.pickups_per_hour(clean_backfill_frame(spark, data_dir)))
    return weather.hours_with_known_weather(counts, read_table(spark, data_dir, "hourly_weather"))


def dashboard_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.dashboard_subtotals(warehouse_fact_frame(spark, data_dir), dim_frame(spark, data_dir))


def shared_ride_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides that trips at the amounts of their last delivery could save by sharing."""
    raw = raw_trips(spark, data_dir)
    n = partitions_for(raw)
    # A trip's versions share their pickup time, so rows dealt by it need no other shuffle to be compared.
    latest = deliveries.latest_versions(raw.repartition(n, "tpep_pickup_datetime"))
    return shared_rides.shared_ride_potential(cleaning.clean_trips(latest, num_partitions=n), num_partitions=n)
