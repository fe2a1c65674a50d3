"""Analytic reports against brute-force answers computed in Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from cabflow.jobs import trips
from cabflow.operators import analytics


def test_rolling_seven_days(spark):
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 1), dt.date(2024, 1, 3), dt.date(2024, 1, 9), dt.date(2024, 1, 12)]
    df = spark.createDataFrame([(dt.datetime.combine(d, dt.time(5)),) for d in days], "pickup_datetime timestamp")
    got = {r.pickup_date: (r.trips_on_day, r.trips_7d) for r in analytics.rolling_7day_trips(df).collect()}
    per_day = Counter(days)
    want = {}
    d = min(days)
    while d <= max(days):
        want[d] = (per_day[d], sum(per_day[d - dt.timedelta(days=k)] for k in range(7)))
        d += dt.timedelta(days=1)
    assert got == want


def test_month_growth_fills_months(spark, sf0001):
    clean = trips.clean_backfill_frame(spark, sf0001)
    out = analytics.zone_month_growth(clean, "2023-10-01", "2024-03-01")
    ids = clean.where(F.col("pickup_location_id").isNotNull()).select("pickup_location_id").distinct().count()
    assert out.count() == 6 * ids
    rows = {(r.pickup_location_id, r.source_month): r for r in out.collect()}
    counts = Counter(
        (r.pickup_location_id, r.source_month) for r in clean.where(F.col("pickup_location_id").isNotNull()).collect()
    )
    for (zone, month), r in rows.items():
        assert r.trips == counts[(zone, month)]
        if month == dt.date(2023, 10, 1):
            assert r.prev_trips is None and r.growth is None
        else:
            prev = counts[(zone, (month.replace(day=1) - dt.timedelta(days=1)).replace(day=1))]
            assert r.prev_trips == prev
            assert r.growth == (None if prev == 0 else (r.trips - prev) / prev)


def test_top_zones_per_borough(spark):
    clean = spark.createDataFrame(
        [(z,) for z, n in [(1, 5), (2, 5), (3, 7), (4, 1), (5, 2), (6, 3), (7, 9), (8, 4), (None, 50)] for _ in range(n)],
        "pickup_location_id int",
    )
    dim = spark.createDataFrame(
        [(i, "A" if i <= 6 else "B", f"Z{i}") for i in range(1, 9)] + [(8, "A", "Z8b")],
        "location_id int, borough string, zone string",
    )
    got = [(r.borough, r.rank, r.location_id, r.trips) for r in analytics.top_pickup_zones_per_borough(clean, dim).collect()]
    assert sorted(got) == [("A", 1, 3, 7), ("A", 2, 1, 5), ("A", 3, 2, 5), ("A", 4, 8, 4), ("A", 5, 6, 3), ("B", 1, 7, 9)]


def test_borough_flows_count_each_trip_once(spark, sf0001):
    clean = trips.clean_backfill_frame(spark, sf0001)
    dim = trips.dim_frame(spark, sf0001)
    total = analytics.borough_flow_matrix(clean, dim).agg(F.sum("trips")).first()[0]
    assert total == clean.count()
