"""How often trips are shuffled and how they are computed, as tables grow."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from cabflow import session
from cabflow.functions.timeparts import file_month
from cabflow.jobs import analytics_jobs, trips
from cabflow.operators import cleaning, loads
from cabflow.plans import loading, monthly
from cabflow.schemas import FACT_COLUMNS
from tests.rows import SAMPLE, raw_frame, raw_row, sample_rows

FIRST, LATER = dt.datetime(2021, 2, 20), dt.datetime(2021, 3, 5)


@pytest.fixture()
def planned(spark):
    """Plans as they are before any part of them has run, without broadcasts chosen by size."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield lambda df, mode="simple": spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), mode)
    for k, v in before.items():
        spark.conf.set(k, v)


def delivered_twice(spark):
    """Three trips made up for the test, of which the second delivery repeats one."""
    return raw_frame(spark, [raw_row(*r, landed_at=FIRST) for r in SAMPLE] + [raw_row(*SAMPLE[1], landed_at=LATER)])


def test_trip_key_compiles(spark, planned):
    # The JVM only interprets methods of more than 8,000 bytes.
    plan = planned(raw_frame(spark, sample_rows()).select(cleaning.raw_trip_key()), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan)), default=0) < 8000


def test_first_and_later_deliveries_are_told_apart_without_a_shuffle_of_trips(spark, planned):
    first, later = loads.split_first_and_later(delivered_twice(spark))
    assert "BroadcastHashJoin" in planned(first)
    assert (first.count(), later.count()) == (3, 1)


def test_later_delivery_lands_compressed_like_the_first(spark, tmp_dir):
    raw = delivered_twice(spark)
    for landed in (FIRST, LATER):
        loading.land_delivery(spark, raw.where(F.col("landed_at") == F.lit(landed)), tmp_dir, "2021-01-01")
    files = [f for _, _, names in os.walk(monthly.table_path(tmp_dir, monthly.RAW_TABLE)) for f in names if f.endswith(".parquet")]
    assert len(files) > 1 and all(f.endswith(".zstd.parquet") for f in files)


def test_month_of_file_names(spark):
    months = {"2024-01": "2024-01-01", "2024-12": "2024-12-01", "2024-13": None, "20241-1": None, "2024-1 ": None, "2024/01": None, " 024-01": None}
    names = spark.createDataFrame([(f"yellow_tripdata_{m}.parquet", d) for m, d in months.items()], "name string, day string")
    assert names.where(~file_month(F.col("name")).cast("string").eqNullSafe(F.col("day"))).count() == 0


def test_rules_by_file_name_and_by_month_agree(spark):
    edges = [("2020-12-31", "2021-01-01"), ("2021-01-01", "2021-01-31"), ("2021-01-31", "2021-02-01"), ("2022-01-05", "2022-01-05")]
    raw = raw_frame(spark, [raw_row(*SAMPLE[0], day=a, dropoff_day=b) for a, b in edges])
    by_name, by_month = cleaning.filter_valid_trips(raw), cleaning.filter_valid_trips(raw, "2021-01-01")
    assert by_name.collect() == by_month.collect() and by_name.count() == 1


def test_months_of_a_backfill_are_looked_up_not_derived_per_trip(spark, planned, tmp_dir):
    edges = [("2020-12-31", "2021-01-01"), ("2021-01-01", "2021-01-31"), ("2021-01-31", "2021-02-01"), ("2021-02-01", "2021-02-01")]
    raw = raw_frame(spark, [raw_row(*SAMPLE[0], day=a, dropoff_day=b) for a, b in edges])
    raw.write.parquet(f"{tmp_dir}/taxi_trips.parquet")
    clean = trips.clean_backfill_frame(spark, tmp_dir, "2021-01-01", "2021-02-01")
    plan = planned(clean)
    assert "BroadcastHashJoin" in plan and "substring(source_file" not in plan
    assert clean.collect() == cleaning.clean_trips(raw).collect() and clean.count() == 1


def test_shared_rides_take_more_tasks_for_more_trips(spark, planned, tmp_dir, monkeypatch):
    raw = raw_frame(spark, sample_rows() * 5)
    raw.write.parquet(f"{tmp_dir}/taxi_trips.parquet")
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1)
    plan = planned(analytics_jobs.shared_ride_potential(spark, tmp_dir))
    dealt = re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), (\w+)", plan)
    # Only the first and last chains of each day, two rows at most, are dealt into a fixed number of tasks.
    assert [kind for _, kind in dealt].count("ENSURE_REQUIREMENTS") == 1
    assert {int(n) for n, kind in dealt if kind != "ENSURE_REQUIREMENTS"} == {15}
