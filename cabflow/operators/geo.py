"""Polygon reprojection and centroids as Spark column math.

Zone polygons arrive as ``array<array<struct<x,y>>>`` (rings of vertices) with a
coordinate-system code. Supported codes:

* ``EPSG:2263`` -- NAD83 / New York Long Island state plane, US survey feet:
  Lambert conformal conic with two standard parallels on the GRS80 ellipsoid.
  The inverse projection follows Snyder, *Map Projections: A Working Manual*
  (USGS 1987), chapter 15, with the closed-form series of eq. 3-5 for the
  latitude, so no iteration is needed. NAD83 is taken as WGS84.
* ``EPSG:4326`` -- longitude/latitude degrees, passed through.

Any other code raises an error at run time.

The centroid is the area-weighted planar centroid over all rings of a row:
per edge ``c = x0*y1 - x1*y0``; ``cx = sum((x0+x1)*c) / (3*sum(c))`` and likewise
``cy``. Holes wind the other way, so their signed terms subtract. Vertices are
shifted by the row's first vertex first, to keep precision.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# EPSG:2263 parameters: GRS80 ellipsoid, standard parallels 41 deg 02' N and
# 40 deg 40' N, origin 40 deg 10' N 74 deg W, false easting 984,250 US survey
# feet, false northing 0; one US survey foot is 1200/3937 m.
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101
US_SURVEY_FOOT_M = 1200.0 / 3937.0
NY_LI_LAT1 = 41.0 + 2.0 / 60.0
NY_LI_LAT2 = 40.0 + 40.0 / 60.0
NY_LI_LAT0 = 40.0 + 10.0 / 60.0
NY_LI_LON0 = -74.0
NY_LI_FALSE_EASTING_FT = 984250.0
NY_LI_FALSE_NORTHING_FT = 0.0

SUPPORTED_CRS = ("EPSG:2263", "EPSG:4326")


class LambertConformalConic:
    """Constants of a two-parallel Lambert conformal conic projection (Snyder ch. 15)."""

    def __init__(self, a, inv_f, lat1, lat2, lat0, lon0, false_easting_m, false_northing_m, unit_m=1.0):
        f = 1.0 / inv_f
        self.a = a
        self.e2 = 2 * f - f * f
        self.e = math.sqrt(self.e2)
        self.lon0 = math.radians(lon0)
        self.fe = false_easting_m
        self.fn = false_northing_m
        self.unit = unit_m
        p1, p2, p0 = (math.radians(v) for v in (lat1, lat2, lat0))
        m1, m2 = self._m(p1), self._m(p2)
        t1, t2, t0 = self._t(p1), self._t(p2), self._t(p0)
        self.n = (math.log(m1) - math.log(m2)) / (math.log(t1) - math.log(t2)) if lat1 != lat2 else math.sin(p1)
        self.F = m1 / (self.n * t1**self.n)
        self.rho0 = a * self.F * t0**self.n
        e2 = self.e2
        e4, e6, e8 = e2 * e2, e2**3, e2**4
        # Series coefficients for latitude from the conformal latitude (Snyder eq. 3-5).
        self.k2 = e2 / 2 + 5 * e4 / 24 + e6 / 12 + 13 * e8 / 360
        self.k4 = 7 * e4 / 48 + 29 * e6 / 240 + 811 * e8 / 11520
        self.k6 = 7 * e6 / 120 + 81 * e8 / 1120
        self.k8 = 4279 * e8 / 161280

    def _m(self, phi):
        return math.cos(phi) / math.sqrt(1 - self.e2 * math.sin(phi) ** 2)

    def _t(self, phi):
        es = self.e * math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - es) / (1 + es)) ** (self.e / 2)

    def inverse(self, x: Column, y: Column) -> tuple[Column, Column]:
        """(longitude, latitude) in degrees of projected coordinates in file units."""
        sign = 1.0 if self.n > 0 else -1.0
        dx = x * F.lit(self.unit) - F.lit(self.fe)
        dy = F.lit(self.rho0) - (y * F.lit(self.unit) - F.lit(self.fn))
        rho = F.lit(sign) * F.sqrt(dx * dx + dy * dy)
        theta = F.atan2(F.lit(sign) * dx, F.lit(sign) * dy)
        t = F.pow(rho / F.lit(self.a * self.F), F.lit(1.0 / self.n))
        chi = F.lit(math.pi / 2) - F.lit(2.0) * F.atan(t)
        phi = (
            chi
            + F.lit(self.k2) * F.sin(F.lit(2.0) * chi)
            + F.lit(self.k4) * F.sin(F.lit(4.0) * chi)
            + F.lit(self.k6) * F.sin(F.lit(6.0) * chi)
            + F.lit(self.k8) * F.sin(F.lit(8.0) * chi)
        )
        lam = theta / F.lit(self.n) + F.lit(self.lon0)
        return F.degrees(lam), F.degrees(phi)


NY_LONG_ISLAND_FT = LambertConformalConic(
    GRS80_A,
    GRS80_INV_F,
    NY_LI_LAT1,
    NY_LI_LAT2,
    NY_LI_LAT0,
    NY_LI_LON0,
    NY_LI_FALSE_EASTING_FT * US_SURVEY_FOOT_M,
    NY_LI_FALSE_NORTHING_FT * US_SURVEY_FOOT_M,
    US_SURVEY_FOOT_M,
)


def to_wgs84(x: Column, y: Column, crs: Column) -> tuple[Column, Column]:
    """Longitude and latitude of a vertex given in ``crs``; other codes raise."""
    lon, lat = NY_LONG_ISLAND_FT.inverse(x.cast("double"), y.cast("double"))
    bad = F.raise_error(F.concat(F.lit("unsupported coordinate system: "), F.coalesce(crs, F.lit("NULL"))))
    out_lon = F.when(crs == "EPSG:2263", lon).when(crs == "EPSG:4326", x.cast("double")).otherwise(bad.cast("double"))
    out_lat = F.when(crs == "EPSG:2263", lat).when(crs == "EPSG:4326", y.cast("double")).otherwise(bad.cast("double"))
    return out_lon, out_lat


def reproject_rings(rings: Column, crs: Column) -> Column:
    """Every vertex of every ring converted to (x=longitude, y=latitude)."""

    def vertex(p: Column) -> Column:
        lon, lat = to_wgs84(p["x"], p["y"], crs)
        return F.struct(lon.alias("x"), lat.alias("y"))

    return F.transform(rings, lambda ring: F.transform(ring, vertex))


def reproject_vertices(shapes: DataFrame, id_col: str = "OBJECTID") -> DataFrame:
    """One row per vertex: id, ring_no, vertex_no (0-based), longitude, latitude.

    The explode keeps plain column math after it, so the projection runs inside
    whole-stage codegen.
    """
    rings = shapes.select(id_col, "crs", F.posexplode("geometry").alias("ring_no", "ring"))
    verts = rings.select(id_col, "crs", "ring_no", F.posexplode("ring").alias("vertex_no", "p"))
    lon, lat = to_wgs84(F.col("p.x"), F.col("p.y"), F.col("crs"))
    return verts.select(
        F.col(id_col),
        F.col("ring_no").cast("int").alias("ring_no"),
        F.col("vertex_no").cast("int").alias("vertex_no"),
        lon.alias("longitude"),
        lat.alias("latitude"),
    )


def polygon_centroid(rings: Column) -> Column:
    """Area-weighted planar centroid ``struct<x,y>`` of all rings; NULL for zero area.

    The edge terms are folded with ``aggregate``; the accumulator carries the
    shift vertex (the first vertex), so the lambdas refer to no outer column and
    the rings are evaluated once per row.
    """
    pairs = F.flatten(
        F.transform(
            rings,
            lambda r: F.zip_with(
                F.slice(r, 1, F.size(r) - 1),
                F.slice(r, 2, F.size(r) - 1),
                lambda a, b: F.struct(a["x"].alias("ax"), a["y"].alias("ay"), b["x"].alias("bx"), b["y"].alias("by")),
            ),
        )
    )
    zero = F.lit(0.0).cast("double")
    none = F.lit(None).cast("double")

    def fold(acc: Column, e: Column) -> Column:
        ox = F.coalesce(acc["ox"], e["ax"])
        oy = F.coalesce(acc["oy"], e["ay"])
        x0, y0 = e["ax"] - ox, e["ay"] - oy
        x1, y1 = e["bx"] - ox, e["by"] - oy
        c = x0 * y1 - x1 * y0
        return F.struct(
            ox.alias("ox"),
            oy.alias("oy"),
            (acc["c"] + c).alias("c"),
            (acc["sx"] + (x0 + x1) * c).alias("sx"),
            (acc["sy"] + (y0 + y1) * c).alias("sy"),
        )

    start = F.struct(none.alias("ox"), none.alias("oy"), zero.alias("c"), zero.alias("sx"), zero.alias("sy"))

    def finish(acc: Column) -> Column:
        denom = F.lit(3.0) * acc["c"]
        return F.struct(
            (acc["ox"] + F.try_divide(acc["sx"], denom)).alias("x"),
            (acc["oy"] + F.try_divide(acc["sy"], denom)).alias("y"),
        )

    return F.aggregate(pairs, start, fold, finish)


def with_centroid(shapes: DataFrame, geometry: str = "geometry", crs: str = "crs") -> DataFrame:
    """Add ``cx``/``cy``: the centroid, in degrees, of each row's reprojected rings."""
    cen = polygon_centroid(reproject_rings(F.col(geometry), F.col(crs)))
    return shapes.withColumn("_c", cen).select(*shapes.columns, F.col("_c.x").alias("cx"), F.col("_c.y").alias("cy"))
