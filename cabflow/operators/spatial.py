"""Find the polygons that hold each point, without testing every pair.

The polygons are cut along a square grid. What a grid cell needs to know about a polygon is
small: for most cells only that they lie inside, for those on its border also the edges that a
ray from a point in the cell to the right could cross. Each point then looks up one cell. The
cells grow with the polygons, not with the points, so Spark can send them to the points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Grid cells along the mean width and height of a polygon, unless a cell size is given.
CELLS_PER_POLYGON = 4


def polygon_edges(shapes: DataFrame, shape_id: str, rings: str) -> DataFrame:
    """``id``, ``shape`` and the ends of every edge that isn't level; copies of a shape count once."""
    one = shapes.select(F.col(shape_id).alias("id"), F.col(rings).alias("rings")).distinct()
    ring = one.select("id", F.xxhash64("rings").alias("shape"), F.explode("rings").alias("ring"))
    ends = F.arrays_zip(F.slice("ring", 1, F.size("ring") - 1).alias("a"), F.slice("ring", 2, F.size("ring") - 1).alias("b"))
    edge = ring.where(F.size("ring") > 1).select("id", "shape", F.explode(ends).alias("edge"))
    return edge.select("id", "shape", *(F.col(f"edge.{p}.{c}").alias(p + c) for p in "ab" for c in "xy")).where("ay <> by")


def mean_extent(edges: DataFrame) -> float:
    """Mean of the shapes' widths and heights (one row comes to the driver)."""
    boxes = edges.groupBy("id", "shape").agg(
        (F.max(F.greatest("ax", "bx")) - F.min(F.least("ax", "bx")) + F.max(F.greatest("ay", "by")) - F.min(F.least("ay", "by"))).alias("size")
    )
    return boxes.agg(F.avg("size") / 2).first()[0] or 1.0


def grid_cells(edges: DataFrame, size: float) -> DataFrame:
    """One row per grid cell that a shape touches: ``cell_x``, ``cell_y`` and its ``shapes``.

    A ray to the right from a point in the cell crosses every edge to the right that spans the
    cell's whole height; of these only the parity is kept. Edges that end at this height or lie
    in the cell are kept whole. Edges to the left never matter."""

    def cell(c: Column) -> Column:
        return F.floor(c / size)

    left = edges.groupBy("id", "shape").agg(F.min(cell(F.least("ax", "bx"))).alias("first_x"))
    low, high = F.least("ay", "by"), F.greatest("ay", "by")
    rows = edges.withColumn("cell_y", F.explode(F.sequence(cell(low), cell(high)))).join(left, ["id", "shape"])
    placed = rows.withColumn("cell_x", F.explode(F.sequence("first_x", cell(F.greatest("ax", "bx")))))
    spans = (low <= F.col("cell_y") * size) & (high > (F.col("cell_y") + 1) * size)
    beyond = F.col("cell_x") < cell(F.least("ax", "bx"))
    edge = F.when(~(spans & beyond), F.struct("ax", "ay", "bx", "by"))
    by_shape = placed.groupBy("cell_x", "cell_y", "id", "shape").agg(
        F.count_if(spans & beyond).alias("crossed"), F.collect_list(edge).alias("edges")
    )
    touched = by_shape.where((F.col("crossed") % 2 == 1) | (F.size("edges") > 0))
    return touched.groupBy("cell_x", "cell_y").agg(F.collect_list(F.struct("id", "crossed", "edges")).alias("shapes"))


def holds(shape: Column, x: Column, y: Column) -> Column:
    """Whether a ray from the point to the right crosses an odd number of the shape's edges."""

    def crossed(e: Column) -> Column:
        at = e["ax"] + (e["bx"] - e["ax"]) * (y - e["ay"]) / (e["by"] - e["ay"])
        return ((e["ay"] > y) != (e["by"] > y)) & (x < at)

    return (shape["crossed"] + F.size(F.filter(shape["edges"], crossed))) % 2 == 1


def locate_points(
    points: DataFrame, shapes: DataFrame, x: str = "x", y: str = "y", shape_id: str = "id", rings: str = "geometry", cell_size: float | None = None
) -> DataFrame:
    """``points`` with ``shape_id``: one row per point and distinct shape id that holds it, and one
    with NULL for a point in none.

    A shape holds a point that is inside an odd number of its rings, so holes are outside and
    separate pieces inside. A point on a border may fall to either side. Copies of a shape, or
    several shapes under one id, add no rows; points without coordinates are in no shape."""
    edges = polygon_edges(shapes, shape_id, rings)
    size = cell_size or mean_extent(edges) / CELLS_PER_POLYGON
    no_number = F.lit(None).cast("double")
    here = points.withColumns({f"_cell_{c}": F.floor(F.nanvl(F.col(at).cast("double"), no_number) / size) for c, at in (("x", x), ("y", y))})
    cells = grid_cells(edges, size).withColumnsRenamed({"cell_x": "_cell_x", "cell_y": "_cell_y", "shapes": "_shapes"})
    found = F.array_distinct(F.transform(F.filter("_shapes", lambda s: holds(s, F.col(x), F.col(y))), lambda s: s["id"]))
    return here.join(cells, ["_cell_x", "_cell_y"], "left").select(*points.columns, F.explode_outer(found).alias(shape_id))
