"""Upserts, partition replacement and backfill laws."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from cabflow.jobs import inputs
from cabflow.operators import cleaning
from cabflow.operators.loads import upsert_rows
from cabflow.plans import monthly
from cabflow.sources import lake

KV = "key int, value string"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_cases(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], KV)
    batch = spark.createDataFrame([(2, "x"), (3, "y")], KV)
    once = upsert_rows(target, batch, ["key"])
    assert rows(once) == [(1, "a"), (2, "x"), (3, "y")]
    assert rows(upsert_rows(once, batch, ["key"])) == [(1, "a"), (2, "x"), (3, "y")]
    dup = spark.createDataFrame([(2, "x"), (2, "y")], KV)
    assert rows(upsert_rows(target, dup, ["key"])) == [(1, "a"), (2, "x"), (2, "y")]
    empty = spark.createDataFrame([], KV)
    assert rows(upsert_rows(target, empty, ["key"])) == [(1, "a"), (2, "b")]
    pairs = spark.createDataFrame([(1, "b"), (2, "a")], KV)
    assert rows(upsert_rows(target, pairs, ["key", "value"])) == [(1, "a"), (1, "b"), (2, "a"), (2, "b")]
    assert rows(upsert_rows(target, spark.createDataFrame([(3, "y")], KV), [])) == [(3, "y")]


def test_replace_partitions(spark, tmp_dir):
    table = os.path.join(tmp_dir, "p")
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    schema = "v int, m date"
    lake.replace_partitions(spark, spark.createDataFrame([(1, d1), (2, d2)], schema), table, "m", [d1, d2])
    # Replace January only, from a frame that reads the table itself.
    jan = spark.read.parquet(table).where(F.col("m") == d1).select((F.col("v") + 10).alias("v"), "m")
    lake.replace_partitions(spark, jan, table, "m", [d1])
    assert rows(spark.read.parquet(table)) == [(2, d2), (11, d1)]
    # An empty month clears its partition.
    lake.replace_partitions(spark, spark.createDataFrame([], schema), table, "m", [d1])
    assert rows(spark.read.parquet(table)) == [(2, d2)]
    assert not any(n.startswith("_") for n in os.listdir(table))


def test_backfill_equals_union_of_months_and_reruns(spark, sf0001, tmp_dir):
    raw = inputs.raw_trips(spark, sf0001)
    out = monthly.backfill_trip_months(spark, raw, tmp_dir, "2023-12-01", "2024-02-01")
    singles = None
    for m in ("2023-12-01", "2024-01-01", "2024-02-01"):
        one = cleaning.clean_trips(raw, m)
        singles = one if singles is None else singles.unionByName(one)
    assert out.exceptAll(singles).count() == 0 and singles.exceptAll(out).count() == 0
    before = out.count()
    again = monthly.backfill_trip_months(spark, raw, tmp_dir, "2023-12-01", "2024-02-01")
    assert again.count() == before
    # A later single-month publish leaves the other months alone.
    monthly.publish_fact_month(spark, cleaning.clean_trips(raw, "2024-03-01"), tmp_dir, "2024-03-01")
    table = monthly.table_path(tmp_dir, monthly.FACT_TABLE)
    assert spark.read.parquet(table).where(F.col("source_month") < dt.date(2024, 3, 1)).count() == before


def test_ingest_fails_on_a_month_without_rows(spark, sf0001, tmp_dir):
    import pytest

    raw = inputs.raw_trips(spark, sf0001)
    with pytest.raises(ValueError, match="2019-01-01"):
        monthly.ingest_trip_months(spark, raw, tmp_dir, ["2024-01-01", "2019-01-01"])


def test_scan_reads_only_its_partition(spark, sf0001, tmp_dir):
    raw = inputs.raw_trips(spark, sf0001)
    monthly.ingest_trip_months(spark, raw, tmp_dir, ["2024-01-01", "2024-02-01"])
    df = monthly.scan_trip_month(spark, tmp_dir, "2024-01-01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(source_month" in plan and "2024-01-01" in plan
    assert df.where(F.col("source_month") != dt.date(2024, 1, 1)).count() == 0
    assert df.count() == raw.where(F.col("source_file") == "yellow_tripdata_2024-01.parquet").count()


def test_trip_stage_count_laws(spark, sf0001):
    from cabflow.operators import quality

    for r in quality.trip_stage_counts(inputs.raw_trips(spark, sf0001)).collect():
        assert r.raw_rows >= r.deduped_rows >= r.valid_rows == r.clean_rows
        assert r.deduped_rows >= r.no_null_rows


def test_month_manifest(spark):
    rows = monthly.month_manifest(spark, "2023-11-01", "2024-02-01").collect()
    assert [r.source_month for r in rows] == monthly.month_range("2023-11-01", "2024-02-01")
    assert [r.file_name for r in rows] == [
        "yellow_tripdata_2023-11.parquet",
        "yellow_tripdata_2023-12.parquet",
        "yellow_tripdata_2024-01.parquet",
        "yellow_tripdata_2024-02.parquet",
    ]
    assert rows[1].month_end == dt.date(2024, 1, 1)
