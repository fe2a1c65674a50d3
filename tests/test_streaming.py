"""Streams over a small replayed table equal the batch results."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from cabflow.jobs import stream_jobs
from cabflow.operators import analytics, cleaning
from cabflow.operators.loads import warehouse_fact
from cabflow.streaming import trips_stream
from tests.rows import raw_frame, raw_row


def small_table(spark):
    first = dt.datetime(2021, 2, 20)
    later = dt.datetime(2021, 3, 5)
    rows = [raw_row(1, f"0{h}:15:56", f"0{h}:25:56", 1, 1.5, 1, "N", 130 + h, 205, 1, 12.0, 0.5, 2.0, 15.3, 0.0, landed_at=first)
            for h in range(6)]
    rows.append(rows[0])  # repeated within the first delivery
    rows.append(raw_row(1, "00:15:56", "00:25:56", 1, 1.5, 1, "N", 130, 205, 1, 12.0, 0.5, 2.0, 15.3, 0.0, landed_at=later))
    rows.append(raw_row(1, "00:15:56", "00:25:56", 1, 1.5, 1, "N", 130, 205, 1, 11.0, 0.5, 3.0, 16.3, 0.0, landed_at=later))
    rows.append(raw_row(1, "03:00:00", "03:10:00", 1, 1.5, 99, "N", 140, 205, 1, 12.0, 0.5, 2.0, 15.3, 0.0, landed_at=later))
    feb = "yellow_tripdata_2021-02.parquet"
    rows.append(raw_row(2, "10:00:00", "10:20:00", 2, 3.0, 1, "N", 132, 7, 2, 20.0, 0.5, 0.0, 23.3, 0.0,
                        day="2021-02-03", source_file=feb, landed_at=later))
    return raw_frame(spark, rows)


def patch_input(monkeypatch, spark, df):
    monkeypatch.setattr(stream_jobs, "raw_trips", lambda s, d: df)


def test_stream_clean_equals_backfill(spark, monkeypatch):
    raw = small_table(spark)
    patch_input(monkeypatch, spark, raw)
    streamed = stream_jobs.stream_clean_trips(spark, "unused")
    batch = cleaning.clean_trips(raw)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    assert streamed.count() == 8


def test_stream_daily_revenue_and_first_seen(spark, monkeypatch):
    raw = small_table(spark)
    patch_input(monkeypatch, spark, raw)
    daily = stream_jobs.stream_daily_revenue(spark, "unused")
    want = analytics.daily_trip_counts(cleaning.clean_trips(raw)).select("pickup_date", "trips", "revenue")
    assert daily.exceptAll(want).count() == 0 and want.exceptAll(daily).count() == 0
    seen = {r.trip_key: (r.first_landed_at, r.deliveries) for r in stream_jobs.stream_first_seen_trip_keys(spark, "unused").collect()}
    clean = cleaning.clean_trips(raw).where(F.col("pickup_location_id") == 130)
    twice = clean.where(F.col("tip_amount") == 2.0).select("trip_key").first()[0]
    corrected = clean.where(F.col("tip_amount") == 3.0).select("trip_key").first()[0]
    assert seen[twice] == (dt.datetime(2021, 2, 20), 2)
    assert seen[corrected] == (dt.datetime(2021, 3, 5), 1)


def test_stream_upsert_equals_ordered_loads(spark, monkeypatch):
    raw = small_table(spark)
    patch_input(monkeypatch, spark, raw)
    got = stream_jobs.stream_upsert_fact(spark, "unused")
    want = warehouse_fact(raw)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_empty_streams_give_empty_results(spark, monkeypatch):
    patch_input(monkeypatch, spark, raw_frame(spark, []))
    for job in ("stream_daily_revenue", "stream_first_seen_trip_keys", "stream_zone_hour_counts", "stream_late_rows_watermark"):
        assert getattr(stream_jobs, job)(spark, "unused").count() == 0


def test_first_seen_keys_need_no_state(spark, tmp_dir):
    raw = small_table(spark)
    raw.write.parquet(f"{tmp_dir}/landing")
    trips_stream.start_first_seen_stream(spark, f"{tmp_dir}/landing", f"{tmp_dir}/seen", f"{tmp_dir}/checkpoint").awaitTermination()
    assert "state" not in os.listdir(f"{tmp_dir}/checkpoint")
    found = trips_stream.first_seen_keys(spark.read.parquet(f"{tmp_dir}/seen"))
    # One trip came in both deliveries; its corrected row has another key.
    assert sorted(r["deliveries"] for r in found.collect()) == [1] * 7 + [2]
