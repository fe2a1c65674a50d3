"""Jobs over raw trips: validity, decoding, keys, cleaning and the warehouse reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.jobs.inputs import raw_trips, zone_lookup, zone_shapes
from cabflow.operators import cleaning, loads, reports, zones
from cabflow.plans import monthly
from cabflow.schemas import DEFAULT_FIRST_MONTH, DEFAULT_LAST_MONTH
from cabflow.session import shared_dir

DEFAULT_MONTH = "2024-01-01"


def filter_valid_trips(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Raw rows of month M's file that pass the code, range and month-window rules."""
    return cleaning.filter_valid_trips(raw_trips(spark, data_dir), month)


def decode_trip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor, rate code and payment labels of every raw row."""
    return cleaning.decode_trip_codes(raw_trips(spark, data_dir))


def trip_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip keys of every valid raw row, each row judged against its file's month."""
    valid = cleaning.filter_valid_trips(raw_trips(spark, data_dir))
    return cleaning.with_trip_key(valid).select(
        "source_file",
        "landed_at",
        "VendorID",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "PULocationID",
        "DOLocationID",
        "passenger_count",
        "total_amount",
        "trip_key",
    )


def clean_trips_month_frame(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """One month of clean trips (all deliveries of the month's file), ordered by pickup."""
    return cleaning.clean_trips_month(raw_trips(spark, data_dir), month)


def clean_trips_drop_nulls(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """As the monthly cleaning, also dropping raw rows with any NULL field."""
    return cleaning.clean_trips_month(raw_trips(spark, data_dir), month, drop_nulls=True)


def clean_backfill_frame(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_FIRST_MONTH, end: str = DEFAULT_LAST_MONTH
) -> DataFrame:
    """Clean trips of every file month in [start, end], as computed by the backfill
    (not stored): the input of the analytic reports."""
    return cleaning.clean_trips(cleaning.rows_of_month_files(raw_trips(spark, data_dir), monthly.month_manifest(spark, start, end)))


def warehouse_fact_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse fact that loading every delivery in landing order produces."""
    return loads.warehouse_fact(raw_trips(spark, data_dir))


def dim_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location dimension built from the zone lookup and the zone shapes.

    It is checkpointed (to the shared checkpoint folder): the geometry work runs
    once, and the size check before a broadcast join counts stored rows.
    """
    z = zones.clean_zone_lookup(zone_lookup(spark, data_dir), ordered=False)
    g = zones.clean_zone_geometry(zone_shapes(spark, data_dir), ordered=False)
    shared_dir(spark)
    return zones.dim_locations(z, g).checkpoint(eager=True)


def payment_count_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_count_per_type(warehouse_fact_frame(spark, data_dir))


def pickup_zone_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.pickup_zone_count(warehouse_fact_frame(spark, data_dir), dim_frame(spark, data_dir))


def total_revenue_per_day(spark: SparkSession, data_dir: str, day_tz: str = "UTC") -> DataFrame:
    return reports.total_revenue_per_day(warehouse_fact_frame(spark, data_dir), day_tz)


def total_tips_per_2_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.total_tips_per_2_hours(warehouse_fact_frame(spark, data_dir))


def total_trip_per_day_and_hour(spark: SparkSession, data_dir: str, day_tz: str = "UTC") -> DataFrame:
    return reports.total_trip_per_day_and_hour(warehouse_fact_frame(spark, data_dir), day_tz)


def upsert_fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """First deliveries cleaned as the target; later deliveries cleaned as the batch;
    the upsert on trip_key, computed as a DataFrame."""
    first, later = loads.split_first_and_later(raw_trips(spark, data_dir))
    target = cleaning.clean_trips(first, per_delivery=True).select(*cleaning.FACT_COLUMNS)
    batch = cleaning.clean_trips(later, per_delivery=True).select(*cleaning.FACT_COLUMNS)
    return loads.upsert_rows(target, batch, ["trip_key"])



