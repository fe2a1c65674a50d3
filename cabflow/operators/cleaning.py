"""Cleaning of raw trip rows into the fact shape.

Everything here is a declarative DataFrame transformation: the validity rules are
one conjunctive predicate (pushed into the scan where Parquet allows it), the
de-duplication is one hash aggregate with map-side partial aggregation, and the
projection is one ``select`` of built-in expressions kept inside whole-stage
codegen.

A row's month is the month of the file it was delivered in (``source_month``).
Rules for a month M:

* VendorID in 1..2 and RatecodeID in 1..6;
* pickup and dropoff both in [M, M + 1 month);
* passenger_count, trip_distance and the nine money columns >= 0 (NULL fails,
  NaN passes);
* NULL payment type, location ids or flag do not fail a row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions import (
    duration_minutes,
    file_month,
    month_end,
    payment_label,
    ratecode_label,
    trip_key,
    utc_instant,
    vendor_label,
)
from cabflow.schemas import CLEAN_COLUMNS, FACT_COLUMNS, MONEY_COLUMNS, RAW_COLUMNS

PICKUP_SECOND = "_pickup_second"
# The bounds of a row's month as timestamps, where they are known without deriving them per row.
MONTH_BOUNDS = ["_month_start", "_month_end"]
NON_NEGATIVE_COLUMNS = ["passenger_count", "trip_distance", *MONEY_COLUMNS]


def month_literal(month: str | dt.date) -> Column:
    """A month key 'YYYY-MM-01' (or a date) as a DATE literal."""
    if isinstance(month, dt.date):
        return F.lit(month)
    return F.lit(dt.date.fromisoformat(str(month)[:10]))


def file_name_for_month(month: str | dt.date, prefix: str = "yellow_tripdata_") -> str:
    """Landed file name of a month: yellow_tripdata_YYYY-MM.parquet."""
    d = month if isinstance(month, dt.date) else dt.date.fromisoformat(str(month)[:10])
    return f"{prefix}{d:%Y-%m}.parquet"


def with_source_month(df: DataFrame) -> DataFrame:
    """Tag raw rows with the first day of their file's month, unless already tagged."""
    if "source_month" in df.columns:
        return df
    return df.withColumn("source_month", file_month(F.col("source_file")))


def rows_of_month_files(raw: DataFrame, months: DataFrame) -> DataFrame:
    """Raw rows delivered in the files of ``months`` (``file_name``, ``source_month``, ``month_end``),
    tagged with ``source_month`` and the month's bounds.

    One lookup of the file name finds all three, which costs far less than reading the month from
    the name and computing its end for every row."""
    if "source_month" in raw.columns:
        return raw.join(F.broadcast(months.select("source_month")), "source_month", "left_semi")
    bounds = [F.col(c).cast("timestamp_ntz").alias(b) for c, b in zip(("source_month", "month_end"), MONTH_BOUNDS, strict=True)]
    return raw.join(F.broadcast(months.select(F.col("file_name").alias("source_file"), "source_month", *bounds)), "source_file")


# -- predicates ---------------------------------------------------------------


def code_in_range(col: str, lo: int, hi: int) -> Column:
    """lo <= col <= hi; NULL fails."""
    return F.coalesce(F.col(col).between(lo, hi), F.lit(False))


def in_month_window(col: str, month: Column) -> Column:
    """month <= col < month + 1 month, on the wall clock; NULL fails."""
    c = F.col(col)
    return F.coalesce((c >= month) & (c < month_end(month)), F.lit(False))


def non_negative(cols: Iterable[str]) -> Column:
    """Every column >= 0. NULL fails; NaN passes (NaN sorts above every number)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.coalesce(F.col(c) >= 0, F.lit(False))
    return cond


def valid_trip_condition(month: Column | None = None, bounds: list[str] | None = None) -> Column:
    """The cleaning rules for the file month ``month`` (default: the row's source_month, or the month
    between the columns ``bounds``)."""
    if bounds:
        start, end = map(F.col, bounds)
        times = [F.col(c) for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime")]
        in_month = F.coalesce((times[0] >= start) & (times[0] < end) & (times[1] >= start) & (times[1] < end), F.lit(False))
    elif month is None:
        # Naming source_month once matters: a filter derives it from the file name at each mention.
        picked_up, dropped_off = (F.trunc(c, "month") for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime"))
        in_month = F.coalesce((picked_up == dropped_off) & (picked_up == F.col("source_month")), F.lit(False))
    else:
        in_month = in_month_window("tpep_pickup_datetime", month) & in_month_window("tpep_dropoff_datetime", month)
    return code_in_range("VendorID", 1, 2) & code_in_range("RatecodeID", 1, 6) & in_month & non_negative(NON_NEGATIVE_COLUMNS)


def reject_reason(month: Column | None = None) -> Column:
    """First rule a raw row breaks for its month, or NULL when it passes."""
    m = F.col("source_month") if month is None else month
    return (
        F.when(~code_in_range("VendorID", 1, 2), F.lit("vendor"))
        .when(~code_in_range("RatecodeID", 1, 6), F.lit("ratecode"))
        .when(~in_month_window("tpep_pickup_datetime", m), F.lit("pickup_window"))
        .when(~in_month_window("tpep_dropoff_datetime", m), F.lit("dropoff_window"))
        .when(~non_negative(NON_NEGATIVE_COLUMNS), F.lit("negative_or_null"))
    )


def no_nulls(cols: Iterable[str] = RAW_COLUMNS) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


# -- row operators ------------------------------------------------------------


def filter_valid_trips(raw: DataFrame, month: str | dt.date | None = None) -> DataFrame:
    """Rows passing the rules; with ``month`` given, only rows of that month's file."""
    if month is None:
        tagged = with_source_month(raw)
        return tagged.where(valid_trip_condition()).select(*raw.columns)
    return rows_of_month_file(raw, month).where(valid_trip_condition(month_literal(month)))


def rows_of_month_file(raw: DataFrame, month: str | dt.date) -> DataFrame:
    """Rows delivered in month M's file. Uses ``source_month`` (partition pruning) when
    the input is the partitioned raw layer, else an equality on the file name that
    Parquet can use for row-group skipping."""
    if "source_month" in raw.columns:
        return raw.where(F.col("source_month") == month_literal(month))
    return raw.where(F.col("source_file") == F.lit(file_name_for_month(month)))


def decode_trip_codes(raw: DataFrame) -> DataFrame:
    """Raw codes with their labels; payment codes outside 1..6 read as 'Unknown'."""
    return raw.select(
        "source_file",
        "landed_at",
        "VendorID",
        "RatecodeID",
        "payment_type",
        vendor_label(F.col("VendorID")).alias("vendor"),
        ratecode_label(F.col("RatecodeID")).alias("ratecode"),
        payment_label(F.col("payment_type")).alias("payment_label"),
    )


def with_trip_key(raw: DataFrame) -> DataFrame:
    """Raw rows with their surrogate trip key."""
    return raw.withColumn("trip_key", raw_trip_key())


def raw_trip_key() -> Column:
    return trip_key(
        vendor_label(F.col("VendorID")),
        F.col("tpep_pickup_datetime"),
        F.col("PULocationID"),
        F.col("tpep_dropoff_datetime"),
        F.col("DOLocationID"),
        F.col("passenger_count"),
        F.col("total_amount"),
    )


def to_fact_shape(valid: DataFrame, extra: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Project valid raw rows (with source_month) into the 21 clean columns, plus
    any ``extra`` columns carried through unchanged."""
    f = F.col
    key = f("trip_key") if "trip_key" in valid.columns else raw_trip_key()
    pickup = f("pickup_datetime") if "pickup_datetime" in valid.columns else utc_instant(f("tpep_pickup_datetime"))
    return valid.select(
        key.alias("trip_key"),
        vendor_label(f("VendorID")).alias("vendor"),
        pickup.alias("pickup_datetime"),
        utc_instant(f("tpep_dropoff_datetime")).alias("dropoff_datetime"),
        f("passenger_count").cast("int").alias("passenger_count"),
        f("trip_distance").cast("float").alias("trip_distance"),
        duration_minutes(f("tpep_pickup_datetime"), f("tpep_dropoff_datetime")).alias("trip_duration"),
        f("PULocationID").cast("int").alias("pickup_location_id"),
        f("DOLocationID").cast("int").alias("dropoff_location_id"),
        ratecode_label(f("RatecodeID")).alias("ratecode"),
        payment_label(f("payment_type")).alias("payment_type"),
        f("fare_amount").cast("float").alias("fare_amount"),
        f("extra").cast("float").alias("extra"),
        f("mta_tax").cast("float").alias("mta_tax"),
        f("improvement_surcharge").cast("float").alias("improvement_surcharge"),
        f("tip_amount").cast("float").alias("tip_amount"),
        f("tolls_amount").cast("float").alias("tolls_amount"),
        f("total_amount").cast("float").alias("total_amount"),
        f("congestion_surcharge").cast("float").alias("congestion_surcharge"),
        f("Airport_fee").cast("float").alias("airport_fee"),
        f("source_month"),
        *[f(c) for c in extra],
    )


def clean_trips(
    raw: DataFrame,
    month: str | dt.date | None = None,
    *,
    drop_nulls: bool = False,
    ordered: bool = False,
    num_partitions: int | None = None,
    per_delivery: bool = False,
    latest_delivery: bool = False,
) -> DataFrame:
    """Clean raw trips into the 21-column clean shape.

    ``month`` restricts to one file month; otherwise every row is judged against
    its own file's month. Repeated rows (equal in the 19 raw columns within one
    file month, any delivery) are kept once; with ``per_delivery`` the repeats are
    judged within each delivery (source_file, landed_at), which are kept as columns. With
    ``latest_delivery`` too, a trip key keeps only the rows of the latest delivery that carried it.
    ``drop_nulls`` also drops rows with a NULL raw field. ``ordered`` returns rows sorted by pickup
    time, each partition holding a range of it.

    Plan: the rules run before the de-duplication (they depend only on the
    de-duplication keys, so the result is the same and less data is shuffled).
    With ``ordered``, rows are range-partitioned on (month, pickup) once; the
    de-duplication reuses that partitioning (duplicates share a pickup time), so
    the sort costs no second shuffle.
    """
    if month is not None:
        rows = rows_of_month_file(raw, month)
        rows = rows.select(*[c for c in ("source_file", "landed_at") if c in rows.columns], *RAW_COLUMNS)
        rows = rows.where(valid_trip_condition(month_literal(month)))
        scope: list[str] = []
    else:
        bounds = MONTH_BOUNDS if set(MONTH_BOUNDS).issubset(raw.columns) else None
        rows = with_source_month(raw).where(valid_trip_condition(bounds=bounds))
        scope = ["source_month"]
    if per_delivery:
        scope = [*scope, "source_file", "landed_at"]
    rows = rows.select(*scope, *RAW_COLUMNS)
    if drop_nulls:
        rows = rows.where(no_nulls())
    keys = [*scope, *RAW_COLUMNS]
    if ordered and not latest_delivery:
        order = [c for c in ("source_month",) if c in scope] + ["tpep_pickup_datetime"]
        # Without an explicit count the partitions follow spark.sql.shuffle.partitions
        # and adaptive execution may coalesce them.
        rows = rows.repartitionByRange(num_partitions, *order) if num_partitions else rows.repartitionByRange(*order)
        deduped = rows.dropDuplicates(keys).sortWithinPartitions(*order)
    else:
        # Nearly every row is distinct, so a map-side partial aggregate would not
        # shrink the data: shuffle first, then de-duplicate. The shuffle is on the
        # pickup time (a function of the raw columns, so adding it to the keys
        # changes nothing); grouping clean rows by it and other columns needs no
        # second one. The trip key, longer than all other columns together, is
        # computed after it. As the key covers the pickup second, rows dealt by that
        # second show the latest delivery of each key without another shuffle.
        pickup = utc_instant(F.col("tpep_pickup_datetime"))
        at = PICKUP_SECOND if latest_delivery else "pickup_datetime"
        rows = rows.withColumn(at, F.date_trunc("second", pickup) if latest_delivery else pickup)
        deal = rows.repartitionByRange if ordered else rows.repartition
        shuffled = deal(num_partitions, at) if num_partitions else deal(at)
        deduped = shuffled.dropDuplicates([*keys, at])
        if latest_delivery:
            same_key = Window.partitionBy(PICKUP_SECOND, "trip_key")
            last = deduped.withColumn("trip_key", raw_trip_key()).withColumn("_last", F.max("landed_at").over(same_key))
            deduped = last.where(F.col("landed_at") == F.col("_last"))
            if ordered:
                deduped = deduped.sortWithinPartitions("tpep_pickup_datetime")
    if month is not None:
        deduped = deduped.withColumn("source_month", month_literal(month))
    return to_fact_shape(deduped, [c for c in scope if c != "source_month"])


def clean_trips_month(raw: DataFrame, month: str | dt.date, *, drop_nulls: bool = False) -> DataFrame:
    """One month of clean trips, ordered by pickup time."""
    return clean_trips(raw, month, drop_nulls=drop_nulls, ordered=True)


def fact_columns(clean: DataFrame) -> DataFrame:
    """The 20 warehouse fact columns of a clean frame."""
    return clean.select(*FACT_COLUMNS)


__all__ = [
    "CLEAN_COLUMNS",
    "clean_trips",
    "clean_trips_month",
    "code_in_range",
    "decode_trip_codes",
    "fact_columns",
    "file_name_for_month",
    "filter_valid_trips",
    "in_month_window",
    "month_literal",
    "no_nulls",
    "non_negative",
    "reject_reason",
    "rows_of_month_file",
    "rows_of_month_files",
    "to_fact_shape",
    "valid_trip_condition",
    "with_source_month",
    "with_trip_key",
]
