"""Jobs that store tables or fit models: expected values and quality bounds."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabflow.jobs import analytics_jobs, lake_jobs, stream_jobs, trips
from cabflow.operators import loads, reports


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_refreshed_reports_hold_the_report_rows(spark, sf0001):
    counts = {r["report"]: r["row_count"] for r in lake_jobs.refresh_reports(spark, sf0001).collect()}
    names = ["payment_count_per_type", "pickup_zone_count", "total_revenue_per_day", "total_tips_per_2_hours", "total_trip_per_day_and_hour"]
    assert counts == {name: getattr(trips, name)(spark, sf0001).count() for name in names}


def test_table_summary(spark, sf0001):
    rows = {r["table_name"]: r for r in lake_jobs.table_summary(spark, sf0001).collect()}
    assert rows["fact_trips"]["row_count"] == trips.clean_backfill_frame(spark, sf0001).count()
    assert rows["dim_locations"]["row_count"] == trips.dim_frame(spark, sf0001).count()
    assert "source_month" in rows["fact_trips"]["column_names"] and rows["fact_trips"]["size_mb"] > 0


def test_clustered_fact_has_the_same_rows_in_disjoint_files(spark, sf0001):
    from pyspark.sql import functions as F

    stored = lake_jobs.cluster_fact_by_key(spark, sf0001)
    assert bag(stored) == bag(trips.warehouse_fact_frame(spark, sf0001))
    key = F.struct("pickup_datetime", "trip_key")
    files = stored.groupBy("_metadata.file_path").agg(F.min(key).alias("a"), F.max(key).alias("b")).orderBy("a").collect()
    assert all(x["b"] <= y["a"] for x, y in zip(files, files[1:], strict=False))


def test_appended_and_replaced_tables(spark, sf0001):
    clean = trips.clean_backfill_frame(spark, sf0001)
    appended = lake_jobs.append_fact_rows(spark, sf0001)
    assert bag(appended) == bag(clean.where("source_month in ('2024-01-01', '2024-02-01')").select(appended.columns))
    assert bag(lake_jobs.replace_dim_table(spark, sf0001)) == bag(trips.dim_frame(spark, sf0001))


def test_zone_names_and_unmatched_pickups(spark, sf0001):
    dim = {r["location_id"] for r in trips.dim_frame(spark, sf0001).collect()}
    fact = [r["pickup_location_id"] for r in trips.warehouse_fact_frame(spark, sf0001).collect()]
    assert analytics_jobs.trips_with_zone_names(spark, sf0001).count() >= len(fact)
    unmatched = analytics_jobs.unmatched_pickup_trips(spark, sf0001)
    assert not {r["pickup_location_id"] for r in unmatched.collect()} & dim


def test_streamed_zone_hours_equal_batch_counts(spark, sf0001):
    from pyspark.sql import functions as F

    hour = F.date_trunc("hour", "pickup_datetime")
    want = trips.clean_backfill_frame(spark, sf0001).groupBy("pickup_location_id", hour.alias("h")).count()
    found = stream_jobs.stream_zone_hour_counts(spark, sf0001)
    assert bag(found.select("pickup_location_id", "window_start", "trips")) == bag(want)


@pytest.mark.parametrize(
    "job,truth,guess,bound",
    [("tip_amount_model", "tip_amount", "predicted_tip", 0.8), ("fare_estimate_model", "fare_amount", "predicted_fare", 0.5)],
)
def test_regressions_beat_the_mean(spark, sf001, job, truth, guess, bound):
    rows = getattr(analytics_jobs, job)(spark, sf001).toPandas()
    error = np.abs(rows[truth] - rows[guess]).mean()
    assert error <= bound * np.abs(rows[truth] - rows[truth].mean()).mean()


def test_cash_classifier_ranks_cash_first(spark, sf001):
    rows = analytics_jobs.cash_payment_classifier(spark, sf001).toPandas()
    ranks = rows["cash_score"].rank()
    cash = rows["is_cash"] == 1
    area = (ranks[cash].sum() - cash.sum() * (cash.sum() + 1) / 2) / (cash.sum() * (~cash).sum())
    assert area >= 0.85


def test_reports_after_each_delivery(spark, sf0001):
    found = lake_jobs.report_history(spark, sf0001).collect()
    raw = spark.read.parquet(f"{sf0001}/taxi_trips.parquet")
    dim = trips.dim_frame(spark, sf0001)
    deliveries = sorted({(r["landed_at"], r["source_file"]) for r in found})
    assert len(deliveries) == raw.select("source_file", "landed_at").distinct().count()
    for landed_at, source_file in (deliveries[0], deliveries[-2], deliveries[-1]):
        shown = {(r["report"], r["group_1"], r["group_2"]): r["value"] for r in found if r["landed_at"] == landed_at}
        fact = loads.warehouse_fact(raw.where(F.col("landed_at") <= F.lit(landed_at)))
        want = {}
        for name, df in reports.all_reports(fact, dim).items():
            want |= {(name, r[0], str(r[1]) if len(r) > 2 else None): float(r[-1]) for r in df.collect()}
        assert shown == pytest.approx(want)
