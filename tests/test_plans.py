"""Physical plans: pushdown, pruning, broadcast joins and no Python on the trip path."""

from __future__ import annotations

from cabflow.jobs import analytics_jobs, trips


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_month_pushes_file_filter_and_stays_in_the_jvm(spark, sf0001):
    p = plan(trips.clean_trips_month_frame(spark, sf0001))
    assert "PushedFilters: [IsNotNull(source_file), EqualTo(source_file,yellow_tripdata_2024-01.parquet)]" in p
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p
    # One exchange: the range partitioning serves both the de-duplication and the sort.
    assert p.count("Exchange") == 1


def test_reports_broadcast_the_dimension(spark, sf0001):
    p = plan(trips.pickup_zone_count(spark, sf0001))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p


def test_scan_reads_only_needed_columns(spark, sf0001):
    p = plan(analytics_jobs.late_trip_rows(spark, sf0001))
    assert "ReadSchema: struct<source_file:string,VendorID:int" in p
    assert "landed_at" not in p.split("ReadSchema:")[1].split("\n")[0]
