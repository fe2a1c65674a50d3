"""Input tables of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.session import join, use_utc


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the session pinned to UTC."""
    use_utc(spark)
    return spark.read.parquet(join(data_dir, f"{name}.parquet"))


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trips")


def zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zone_lookup")


def zone_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zone_shapes")


def trip_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_csv_lines")
