"""Reprojection and centroid cases with known answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cabflow.operators import geo, zones


def ring(*pts):
    return [{"x": float(x), "y": float(y)} for x, y in pts]


def square(x0, y0, x1, y1, clockwise=True):
    pts = [(x0, y0), (x0, y1), (x1, y1), (x1, y0), (x0, y0)]
    return ring(*(pts if clockwise else list(reversed(pts))))


def centroid(spark, rings):
    df = spark.createDataFrame([(rings, "EPSG:4326")], "geometry array<array<struct<x:double,y:double>>>, crs string")
    r = geo.with_centroid(df).first()
    return r.cx, r.cy


def test_square(spark):
    assert centroid(spark, [square(0, 0, 4, 4)]) == pytest.approx((2.0, 2.0))


def test_square_with_hole(spark):
    cx, cy = centroid(spark, [square(0, 0, 4, 4), square(1, 1, 2, 2, clockwise=False)])
    assert (cx, cy) == pytest.approx((61 / 30, 61 / 30))


def test_two_pieces(spark):
    assert centroid(spark, [square(0, 0, 2, 2), square(4, 0, 5, 1)]) == pytest.approx((1.7, 0.9))


def test_zero_area_is_null(spark):
    assert centroid(spark, [ring((0, 0), (1, 1), (0, 0))]) == (None, None)


def test_snyder_worked_example(spark):
    # Snyder (1987), p. 296: Clarke 1866, parallels 33 and 45 N, origin 23 N 96 W.
    lcc = geo.LambertConformalConic(6378206.4, 294.9786982, 33.0, 45.0, 23.0, -96.0, 0.0, 0.0)
    df = spark.createDataFrame([(1894410.9, 1564649.5)], "x double, y double")
    lon, lat = lcc.inverse(F.col("x"), F.col("y"))
    r = df.select(lon.alias("lon"), lat.alias("lat")).first()
    assert r.lon == pytest.approx(-75.0, abs=1e-6)
    assert r.lat == pytest.approx(35.0, abs=1e-6)


def test_state_plane_origin(spark):
    df = spark.createDataFrame([(1, 0, "EPSG:2263", [[{"x": 984250.0, "y": 0.0}]])],
                               "OBJECTID int, k int, crs string, geometry array<array<struct<x:double,y:double>>>")
    r = geo.reproject_vertices(df).first()
    assert r.longitude == pytest.approx(-74.0, abs=1e-9)
    assert r.latitude == pytest.approx(40.0 + 10.0 / 60.0, abs=1e-9)


def test_round_trip_against_forward_formula(spark):
    # Forward Lambert projection of a point in Manhattan, then back.
    p = geo.NY_LONG_ISLAND_FT
    lat, lon = math.radians(40.75), math.radians(-73.98)
    t = p._t(lat)
    rho = p.a * p.F * t ** p.n
    theta = p.n * (lon - p.lon0)
    x = (p.fe + rho * math.sin(theta)) / p.unit
    y = (p.fn + p.rho0 - rho * math.cos(theta)) / p.unit
    df = spark.createDataFrame([(1, "EPSG:2263", [[{"x": x, "y": y}]])],
                               "OBJECTID int, crs string, geometry array<array<struct<x:double,y:double>>>")
    r = geo.reproject_vertices(df).first()
    assert r.longitude == pytest.approx(-73.98, abs=1e-9)
    assert r.latitude == pytest.approx(40.75, abs=1e-9)


def test_other_crs_is_an_error(spark):
    df = spark.createDataFrame([(1, "EPSG:3857", [[{"x": 1.0, "y": 2.0}]])],
                               "OBJECTID int, crs string, geometry array<array<struct<x:double,y:double>>>")
    with pytest.raises(Exception, match="unsupported coordinate system"):
        geo.reproject_vertices(df).collect()


def test_dimension_joins_on_all_three_keys(spark):
    z = spark.createDataFrame([(1, "A", "One"), (2, "B", "Two"), (3, "C", "Three ")], "location_id int, borough string, zone string")
    g = spark.createDataFrame(
        [(1, "A", "One", 1.0, 2.0, 3.0, 4.0), (1, "A", "One", 1.0, 2.0, 5.0, 6.0), (2, "b", "Two", 1.0, 1.0, 1.0, 1.0),
         (3, "C", "Three", 1.0, 1.0, 1.0, 1.0)],
        "location_id int, borough string, zone string, shape_length float, shape_area float, longitude float, latitude float",
    )
    dim = zones.dim_locations(z, g)
    assert sorted(r.longitude for r in dim.collect()) == [3.0, 5.0]
    gaps = {r.location_id: r.reason for r in zones.zone_dimension_gaps(z, g).collect()}
    assert gaps == {2: "borough_differs", 3: "name_differs"}
    z4 = spark.createDataFrame([(4, "D", "Four")], "location_id int, borough string, zone string")
    assert zones.zone_dimension_gaps(z4, g).first().reason == "no_shape"
