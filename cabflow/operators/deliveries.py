"""What has been delivered: month coverage, and trips at the amounts of their last delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions.timeparts import file_month
from cabflow.schemas import RAW_COLUMNS

FIRST_MONTH = "2009-01-01"
#: Columns that a later delivery corrects; the others name the trip.
CORRECTED = ("tip_amount", "total_amount")

MONTH_COVERAGE_SQL = """
WITH landed AS (
  SELECT source_file, COUNT(DISTINCT landed_at) AS deliveries, COUNT(*) AS n, MAX(landed_at) AS last_landed_at
  FROM taxi_trips WHERE regexp_full_match(source_file, 'yellow_tripdata_[0-9]{4}-[0-9]{2}[.]parquet') GROUP BY 1
), months AS (
  SELECT CAST(unnest(generate_series(DATE '2009-01-01', (SELECT MAX(CAST(substr(source_file, 17, 7) || '-01' AS DATE)) FROM landed), INTERVAL 1 MONTH)) AS DATE) AS m
)
SELECT m AS source_month, 'yellow_tripdata_' || strftime(m, '%Y-%m') || '.parquet' AS file_name,
  CASE WHEN deliveries IS NULL THEN 'missing' WHEN deliveries = 1 THEN 'landed' ELSE 'redelivered' END AS status,
  COALESCE(deliveries, 0) AS deliveries, COALESCE(n, 0) AS "rows", last_landed_at
FROM months LEFT JOIN landed ON source_file = 'yellow_tripdata_' || strftime(m, '%Y-%m') || '.parquet'
"""


def month_coverage(raw: DataFrame) -> DataFrame:
    """One row per month from 2009 to the latest landed file: whether its file is missing,
    landed or landed again, with its deliveries and rows."""
    per_delivery = raw.groupBy("source_file", "landed_at").agg(F.count(F.lit(1)).alias("rows"))
    landed = (
        per_delivery.withColumn("source_month", file_month(F.col("source_file")))
        .where("source_month is not null")
        .groupBy("source_month")
        .agg(F.count("landed_at").alias("deliveries"), F.sum("rows").alias("rows"), F.max("landed_at").alias("last_landed_at"))
    )
    span = landed.agg(F.max("source_month").alias("last")).where("last is not null")
    months = span.select(F.explode(F.sequence(F.lit(FIRST_MONTH).cast("date"), "last", F.expr("interval 1 month"))).alias("source_month"))
    deliveries = F.coalesce("deliveries", F.lit(0))
    return months.join(landed, "source_month", "left").select(
        "source_month",
        F.concat(F.lit("yellow_tripdata_"), F.date_format("source_month", "yyyy-MM"), F.lit(".parquet")).alias("file_name"),
        F.when(deliveries == 0, "missing").when(deliveries == 1, "landed").otherwise("redelivered").alias("status"),
        deliveries.alias("deliveries"),
        F.coalesce("rows", F.lit(0)).alias("rows"),
        "last_landed_at",
    )


def latest_versions(raw: DataFrame) -> DataFrame:
    """Raw rows of each trip's last delivery. Rows of a file are one trip if they agree in all
    columns but tip and total; groups are as small as a trip's repeats."""
    trip = Window.partitionBy("source_file", *[c for c in RAW_COLUMNS if c not in CORRECTED])
    return raw.withColumn("_last", F.max("landed_at").over(trip)).where(F.col("landed_at").eqNullSafe(F.col("_last"))).drop("_last")
