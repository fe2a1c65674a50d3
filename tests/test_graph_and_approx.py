"""Graph iterations against brute-force answers; sketches and sampling bounds."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from cabflow.jobs import trips
from cabflow.operators import approx, graph

EDGES = [(1, 2, 5.0), (2, 3, 1.0), (3, 1, 2.0), (3, 3, 4.0), (4, 2, 1.0), (2, 5, 2.0), (6, 7, 1.0), (8, 8, 3.0)]


def edges(spark):
    return spark.createDataFrame(EDGES, "src int, dst int, w double")


def brute_pagerank(d=0.85):
    ids = sorted({e[0] for e in EDGES} | {e[1] for e in EDGES})
    ix = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for s, t, x in EDGES:
        if s != t:
            w[ix[s], ix[t]] += x
    out = w.sum(1)
    r = np.full(n, 1 / n)
    for _ in range(2000):
        new = np.full(n, (1 - d) / n)
        for i in range(n):
            new += d * r[i] * (w[i] / out[i] if out[i] > 0 else np.full(n, 1 / n))
        r = new
    return {v: r[ix[v]] for v in ids}


def test_pagerank_matches_power_iteration(spark):
    got = {r.location_id: r.rank for r in graph.pagerank(edges(spark)).collect()}
    want = brute_pagerank()
    assert set(got) == set(want)
    for k in want:
        assert math.isclose(got[k], want[k], rel_tol=1e-6)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)


def test_components(spark):
    got = {r.location_id: r.component_id for r in graph.connected_components(edges(spark)).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 6, 7: 6, 8: 8}


def test_hops(spark):
    got = {r.location_id: r.hops for r in graph.hops_from(edges(spark), 4).collect()}
    assert got == {4: 0, 2: 1, 3: 2, 5: 2, 1: 3}
    assert {r.location_id: r.hops for r in graph.hops_from(edges(spark), 99).collect()} == {99: 0}


def test_distinct_keys_within_two_percent(spark, sf001):
    clean = trips.clean_backfill_frame(spark, sf001)
    exact = {r[0]: r[1] for r in clean.groupBy("source_month").agg(F.countDistinct("trip_key")).collect()}
    for r in approx.approx_distinct_trip_keys(clean).collect():
        assert abs(r.approx_keys - exact[r.source_month]) <= 0.02 * exact[r.source_month]


def test_fare_quantiles_within_rank_error(spark, sf001):
    clean = trips.clean_backfill_frame(spark, sf001).where(F.col("pickup_location_id").isNotNull())
    fares = {}
    for r in clean.select("pickup_location_id", "fare_amount").collect():
        fares.setdefault(r[0], []).append(r[1])
    for r in approx.approx_fare_quantiles_per_zone(clean).collect():
        vals = sorted(fares[r.pickup_location_id])
        n = len(vals)
        slack = math.ceil(0.01 * n)
        for p, got in ((0.5, r.p50_fare), (0.9, r.p90_fare)):
            pos = math.ceil(p * n)
            window = vals[max(0, pos - 1 - slack): pos + slack]
            assert any(math.isclose(got, v, rel_tol=1e-6) for v in window)


def test_heavy_routes(spark):
    rows = [(1, 2)] * 30 + [(2, 1)] * 5 + [(3, 4)] * 1 + [(i, i + 1) for i in range(10, 74)]
    df = spark.createDataFrame(rows, "pickup_location_id int, dropoff_location_id int")
    got = {(r[0], r[1]): r[2] for r in approx.approx_top_routes(df, 0.05).collect()}
    assert got == {(1, 2): 30.0, (2, 1): 5.0}


def test_sample_is_reproducible_and_bounded(spark, sf001):
    clean = trips.clean_backfill_frame(spark, sf001)
    a = approx.sample_rows(clean, 0.01, 7)
    b = approx.sample_rows(clean.repartition(3), 0.01, 7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(clean).count() == 0
    counts = {r[0]: r[1] for r in clean.groupBy("source_month").count().collect()}
    for r in a.groupBy("source_month").count().collect():
        n = counts[r[0]]
        assert abs(r[1] - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99)


def test_repeated_rows_drawn_separately(spark):
    df = spark.createDataFrame([(1, "x")] * 4000, "a int, b string")
    kept = approx.sample_rows(df, 0.5, 3).count()
    assert 0 < kept < 4000


def test_trip_edges_are_counted_once(spark):
    trips_between = spark.createDataFrame([(1, 2), (1, 2), (2, None)], "pickup_location_id int, dropoff_location_id int")
    found = graph.trip_edges(trips_between)
    assert [tuple(r) for r in found.collect()] == [(1, 2, 2.0)]
    assert "Aggregate" not in found._jdf.queryExecution().optimizedPlan().toString()
