"""Zone lookup and zone geometry cleaning, and the location dimension.

Both inputs are reference tables of a few hundred rows; their size does not grow
with the trip data. The joins still go through the checked-broadcast helper.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.operators.geo import with_centroid
from cabflow.operators.joins import join_multi_key
from cabflow.schemas import DIM_COLUMNS

DIM_KEYS = ["location_id", "borough", "zone"]


def clean_zone_lookup(raw: DataFrame, ordered: bool = True) -> DataFrame:
    """Drop repeated rows, then rows with any NULL (service_zone included), then
    service_zone; rename to location_id, borough, zone. Text is kept unchanged."""
    cleaned = (
        raw.select("LocationID", "Borough", "Zone", "service_zone")
        .dropDuplicates()
        .na.drop("any")
        .select(
            F.col("LocationID").cast("int").alias("location_id"),
            F.col("Borough").alias("borough"),
            F.col("Zone").alias("zone"),
        )
    )
    return cleaned.orderBy("location_id") if ordered else cleaned


def clean_zone_geometry(raw: DataFrame, ordered: bool = True) -> DataFrame:
    """One row per feature with its centroid in degrees and delivered length and area.

    Reprojection comes first, so the centroid is planar in degrees. Then
    geometry, crs and OBJECTID are dropped, repeated rows removed, rows with a
    NULL dropped, and the measures narrowed to float.
    """
    cleaned = (
        with_centroid(raw)
        .select("LocationID", "borough", "zone", "Shape_Leng", "Shape_Area", "cx", "cy")
        .dropDuplicates()
        .na.drop("any")
        .select(
            F.col("LocationID").cast("int").alias("location_id"),
            "borough",
            "zone",
            F.col("Shape_Leng").cast("float").alias("shape_length"),
            F.col("Shape_Area").cast("float").alias("shape_area"),
            F.col("cx").cast("float").alias("longitude"),
            F.col("cy").cast("float").alias("latitude"),
        )
    )
    return cleaned.orderBy("location_id") if ordered else cleaned


def dim_locations(zones: DataFrame, geometry: DataFrame) -> DataFrame:
    """Inner join of clean zones and clean geometry on id, borough and zone name."""
    return join_multi_key(zones, geometry, DIM_KEYS).select(*DIM_COLUMNS)


def zone_dimension_gaps(zones: DataFrame, geometry: DataFrame) -> DataFrame:
    """Distinct clean zones with no geometry row equal in id, borough and zone, with why."""
    z = zones.select(*DIM_KEYS).dropDuplicates()
    g = geometry.select(*DIM_KEYS).dropDuplicates()
    missing = z.join(g, DIM_KEYS, "left_anti")
    ids = g.select("location_id").distinct().withColumn("has_id", F.lit(True))
    id_zone = g.select("location_id", "zone").distinct().withColumn("has_id_zone", F.lit(True))
    return (
        missing.join(ids, "location_id", "left")
        .join(id_zone, ["location_id", "zone"], "left")
        .select(
            *DIM_KEYS,
            F.when(F.col("has_id").isNull(), F.lit("no_shape"))
            .when(F.col("has_id_zone"), F.lit("borough_differs"))
            .otherwise(F.lit("name_differs"))
            .alias("reason"),
        )
    )


def location_names(dim: DataFrame) -> DataFrame:
    """One (borough, zone) per location id: the smallest pair among its rows."""
    return dim.groupBy("location_id").agg(
        F.min(F.struct("borough", "zone")).alias("bz")
    ).select("location_id", F.col("bz.borough").alias("borough"), F.col("bz.zone").alias("zone"))
