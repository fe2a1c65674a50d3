"""Points in polygons against a test of every pair."""

import random

import pytest

from cabflow.operators.spatial import locate_points

SHAPES = "id int, geometry array<array<struct<x:double,y:double>>>"


def ring(*points):
    return [*points, points[0]]


def square(x, y, size):
    return ring((x, y), (x, y + size), (x + size, y + size), (x + size, y))


def zones():
    """Shapes made up for the test: a hole, two pieces, an overlap, copies and a jagged border."""
    rng = random.Random(5)
    jagged = ring(*((i * 1.0, rng.uniform(20, 30)) for i in range(60)), (59.0, 10.0), (0.0, 10.0))
    return [
        (1, [square(0.0, 0.0, 9.0), square(3.0, 3.0, 3.0)]),
        (2, [square(20.0, 0.0, 2.0), square(30.0, 0.0, 2.0)]),
        (3, [square(5.0, 5.0, 9.0)]),
        (3, [square(5.0, 5.0, 9.0)]),
        (3, [square(6.0, 6.0, 2.0)]),
        (4, [jagged]),
        (5, []),
        (6, None),
    ]


def inside(rings, x, y):
    n = 0
    for r in rings or []:
        n += sum((ay > y) != (by > y) and x < ax + (bx - ax) * (y - ay) / (by - ay) for (ax, ay), (bx, by) in zip(r, r[1:]))
    return n % 2 == 1


@pytest.mark.parametrize("cell_size", [None, 0.7, 1000.0])
def test_equals_testing_every_pair(spark, cell_size):
    rng = random.Random(7)
    points = [(i, rng.uniform(-5, 65), rng.uniform(-5, 35)) for i in range(3000)] + [(3000, None, 1.0), (3001, float("nan"), 1.0)]
    points += points[:50]
    shapes = spark.createDataFrame(zones(), SHAPES)
    found = locate_points(spark.createDataFrame(points, "n int, x double, y double"), shapes, cell_size=cell_size)
    want = []
    for n, x, y in points:
        ids = {i for i, rings in zones() if x is not None and inside(rings, x, y)}
        want += [(n, i) for i in ids or {-1}]
    assert sorted((r["n"], r["id"] or -1) for r in found.collect()) == sorted(want)


def test_no_shapes_and_no_points(spark):
    points = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    shapes = spark.createDataFrame(zones(), SHAPES)
    assert [r["id"] for r in locate_points(points, shapes.limit(0)).collect()] == [None]
    assert locate_points(points.limit(0), shapes).count() == 0


def test_points_are_not_shuffled(spark):
    points = spark.range(100).selectExpr("id n", "double(id) x", "1D y")
    plan = locate_points(points, spark.createDataFrame(zones(), SHAPES), cell_size=5.0)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
