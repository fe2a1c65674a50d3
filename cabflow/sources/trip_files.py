"""Published monthly trip files as raw trips.

The files carry only trip columns, and these differ between years in letter case, order and
number type. Files with equal columns are read together, whatever their number, and brought to
the raw columns by name; file name and modification time become ``source_file`` and
``landed_at``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabflow.functions.timeparts import file_month
from cabflow.schemas import RAW_COLUMNS, RAW_SCHEMA, RAW_TYPES


def _aligned(spark: SparkSession, schema: StructType, paths: list[str]) -> DataFrame:
    own = {c.lower(): c for c in schema.names}
    return spark.read.schema(schema).parquet(*paths).select(
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        *[F.col(f"`{own[c.lower()]}`").cast(RAW_TYPES[c]).alias(c) for c in RAW_COLUMNS],
    )


def read_trip_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw trips of the yellow trip files in a folder; files of other names are ignored. A file
    without one of the raw columns is an error that names both, raised before any row is read.

    A table that already has ``source_file`` and ``landed_at`` is returned as it is."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    name = F.element_at(F.split("path", "/"), -1)
    listed = files.select("path", name.alias("name")).where(file_month(F.col("name")).isNotNull()).orderBy("name", "path")
    groups: dict[str, tuple[StructType, list[str]]] = {}
    for r in listed.collect():
        schema = spark.read.parquet(r["path"]).schema
        missing = [c for c in RAW_COLUMNS if c.lower() not in map(str.lower, schema.names)]
        if missing:
            raise ValueError(f"{r['name']} has no column {', '.join(missing)}")
        groups.setdefault(schema.json(), (schema, []))[1].append(r["path"])
    if groups:
        return reduce(DataFrame.unionByName, [_aligned(spark, *group) for group in groups.values()])
    table = spark.read.parquet(path)
    if not {"source_file", "landed_at"}.issubset(table.columns):
        return spark.createDataFrame([], RAW_SCHEMA)
    return table
