"""Loads of many deliveries: foreign files, deliveries without clean rows, and the audit."""

import datetime as dt

from pyspark.sql import functions as F

from cabflow.jobs import lake_jobs, trips
from cabflow.plans import loading, monthly
from cabflow.sources import lake
from tests.rows import raw_frame, raw_row

ONE, TWO, THREE = (dt.datetime(2021, 3, day) for day in (1, 2, 3))


def delivery(landed_at, n, fare=12.0):
    """``n`` trips made up for the test; a negative fare makes them unclean."""
    return [raw_row(1, "00:15:56", "00:25:56", 1, 1.5, 1, "N", 130 + i, 205, 1, fare, 0.5, 2.0, 15.3, 0.0, landed_at=landed_at) for i in range(n)]


def load(spark, rows, folder):
    audit = loading.load_all_deliveries(spark, rows, f"{folder}/lake", f"{folder}/wh").drop("source_file")
    return [tuple(r)[1:] for r in audit.orderBy("landed_at").collect()]


def test_foreign_files_touch_no_month(spark, tmp_dir):
    raw = raw_frame(spark, delivery(ONE, 3))
    load(spark, raw, tmp_dir)
    for name in ("green_tripdata_2021-01.parquet", "notes.parquet", "yellow_tripdata_2021-01.parquet.bak"):
        load(spark, raw.withColumn("source_file", F.lit(name)).withColumn("landed_at", F.lit(TWO)), tmp_dir)
    assert lake.read_table(spark, monthly.table_path(f"{tmp_dir}/lake", monthly.FACT_TABLE)).count() == 3
    assert loading.load_delivery(spark, raw, "2021-02-01", f"{tmp_dir}/lake", f"{tmp_dir}/wh", ONE) == {}


def test_audit_adds_up_and_ends_at_the_warehouse_fact(spark, sf0001):
    audit = lake_jobs.monthly_load_audit(spark, sf0001).orderBy("landed_at", "source_file").collect()
    assert all(r["adds_up"] for r in audit)
    assert sum(r["input_rows"] for r in audit) == spark.read.parquet(f"{sf0001}/taxi_trips.parquet").count()
    assert audit[-1]["warehouse_rows"] == trips.warehouse_fact_frame(spark, sf0001).count()
    assert sum(r["replaced_rows"] for r in audit) > 0


def test_star_schema_keeps_its_columns(spark, sf0001):
    rows = lake_jobs.create_star_schema(spark, sf0001).collect()
    assert [r["column_name"] for r in rows if r["table_name"] == "fact_trips"] == trips.clean_backfill_frame(spark, sf0001).columns
    assert {(r["rows_created"], r["rows_emptied"]) for r in rows} == {(0, 0)}
    assert {r["rows_kept"] for r in rows if r["table_name"] == "fact_trips"} == {trips.clean_backfill_frame(spark, sf0001).count()}
