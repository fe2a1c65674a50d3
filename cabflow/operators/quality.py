"""Data-quality views of the raw trip deliveries.

Counting repeats needs rows grouped by their full content; every function here
does that with one hash aggregate (partial aggregation first), or with a window
whose partitions are the tiny groups of equal rows, never a whole month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions import file_month
from cabflow.operators.cleaning import no_nulls, reject_reason, valid_trip_condition, with_source_month
from cabflow.operators.loads import deliveries
from cabflow.schemas import RAW_COLUMNS

__all__ = ["RAW_COLUMNS", "late_trip_rows", "monthly_quality_profile", "redelivery_changes", "rejected_trip_rows", "trip_stage_counts"]


def _n(cond) -> F.Column:
    """Sum of the group's copy counts over rows meeting ``cond``."""
    return F.coalesce(F.sum(F.when(cond, F.col("_copies"))), F.lit(0)).cast("bigint")


def trip_stage_counts(raw: DataFrame) -> DataFrame:
    """Per file month: raw rows, distinct rows, distinct rows without NULLs,
    distinct rows passing the rules, and clean rows (equal to the valid ones).

    One aggregate collapses equal rows (map-side first), a second, tiny one
    counts per month.
    """
    distinct = (
        with_source_month(raw)
        .groupBy("source_month", *RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .select("source_month", "_copies", no_nulls().alias("_no_null"), valid_trip_condition().alias("_valid"))
    )
    return distinct.groupBy("source_month").agg(
        F.sum("_copies").cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).cast("bigint").alias("deduped_rows"),
        F.count(F.when(F.col("_no_null"), 1)).cast("bigint").alias("no_null_rows"),
        F.count(F.when(F.col("_valid"), 1)).cast("bigint").alias("valid_rows"),
        F.count(F.when(F.col("_valid"), 1)).cast("bigint").alias("clean_rows"),
    )


def monthly_quality_profile(raw: DataFrame) -> DataFrame:
    """Per file month: rows, repeated rows and counts of each defect (repeats counted)."""
    grouped = (
        with_source_month(raw)
        .groupBy("source_month", *RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    c = F.col
    late = F.trunc(c("tpep_pickup_datetime").cast("date"), "month") != c("source_month")
    return grouped.groupBy("source_month").agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        _n(c("passenger_count").isNull()).alias("null_passenger_count"),
        _n(c("PULocationID").isNull()).alias("null_pickup_location"),
        _n(c("payment_type").isNull()).alias("null_payment_type"),
        _n(c("total_amount") < 0).alias("refund_rows"),
        _n(~F.coalesce(c("VendorID").between(1, 2), F.lit(False))).alias("bad_vendor"),
        _n(c("RatecodeID").isNotNull() & ~c("RatecodeID").between(1, 6)).alias("bad_ratecode"),
        _n(c("payment_type").isNotNull() & ~c("payment_type").between(1, 6)).alias("bad_payment"),
        _n(F.coalesce(late, F.lit(True))).alias("late_rows"),
    )


def late_trip_rows(raw: DataFrame) -> DataFrame:
    """Distinct raw rows whose pickup month differs from their file's month. The
    test runs before the de-duplication (it reads only de-duplication keys), so
    only the late rows are shuffled."""
    pickup_month = F.trunc(F.col("tpep_pickup_datetime").cast("date"), "month")
    rows = raw.select("source_file", *RAW_COLUMNS).withColumn("file_month", file_month(F.col("source_file")))
    late = rows.where(~F.coalesce(pickup_month == F.col("file_month"), F.lit(False))).dropDuplicates(
        ["source_file", *RAW_COLUMNS]
    )
    return late.select(
        "source_file",
        "file_month",
        pickup_month.alias("pickup_month"),
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "PULocationID",
        "total_amount",
    )


def rejected_trip_rows(raw: DataFrame) -> DataFrame:
    """Distinct raw rows of each file month that fail the rules, with the first
    rule broken. Failing rows are selected before the de-duplication."""
    tagged = with_source_month(raw).select("source_month", *RAW_COLUMNS)
    rejected = tagged.where(~valid_trip_condition()).dropDuplicates(["source_month", *RAW_COLUMNS])
    return rejected.select("source_month", reject_reason().alias("reason"), *RAW_COLUMNS)


def redelivery_changes(raw: DataFrame) -> DataFrame:
    """For each delivery that is not its file's first: rows, rows repeating an
    earlier delivery's row, new rows, and new rows that correct an earlier row
    (equal in every raw column except tip_amount and total_amount).

    Each comparison is a window over rows of equal content within one file; the
    window partitions are the small groups of equal rows.
    """
    rows = raw.select("source_file", "landed_at", *RAW_COLUMNS)
    same_row = Window.partitionBy("source_file", *RAW_COLUMNS)
    others = [c for c in RAW_COLUMNS if c not in ("tip_amount", "total_amount")]
    same_but_amounts = Window.partitionBy("source_file", *others)
    marked = rows.withColumn("_first_seen", F.min("landed_at").over(same_row)).withColumn(
        "_first_like", F.min("landed_at").over(same_but_amounts)
    )
    repeated = F.col("_first_seen") < F.col("landed_at")
    corrected = ~repeated & (F.col("_first_like") < F.col("landed_at"))
    per_delivery = marked.groupBy("source_file", "landed_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(repeated, 1)).alias("repeated_rows"),
        F.count(F.when(corrected, 1)).alias("corrected_rows"),
    )
    later = deliveries(raw).where(~F.col("is_first")).select("source_file", "landed_at")
    return per_delivery.join(later, ["source_file", "landed_at"]).select(
        "source_file",
        "landed_at",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("repeated_rows").cast("bigint").alias("repeated_rows"),
        (F.col("rows") - F.col("repeated_rows")).cast("bigint").alias("new_rows"),
        F.col("corrected_rows").cast("bigint").alias("corrected_rows"),
    )
