"""Versions of the warehouse fact over time, and its comparison with a rebuild.

    <wh>/fact_trip_history/source_month=.../    every fact row ever inserted, with its validity
    <wh>/rebuild_differences/                   rows that only one side of the last comparison has
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.operators import cleaning
from cabflow.plans import loading
from cabflow.plans.warehouse import MONTH_COL, read_fact, wh_path, with_storage_month
from cabflow.schemas import FACT_COLUMNS, FACT_SCHEMA
from cabflow.session import store_rows
from cabflow.sources import lake

HISTORY = "fact_trip_history"
DIFFERENCES = "rebuild_differences"
PERIOD = [T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType())]
HISTORY_SCHEMA = T.StructType(FACT_SCHEMA.fields + PERIOD + [T.StructField(MONTH_COL, T.DateType())])
HISTORY_COLUMNS = [*FACT_COLUMNS, "valid_from", "valid_to"]


#: Trips picked up within so many seconds share one entry of ``_may_hold``.
SECONDS_PER_ENTRY = 10


def _may_hold(rows: DataFrame, batch: DataFrame) -> DataFrame:
    """``rows`` with ``_held``: false for nearly all rows whose trip key the batch lacks, true for all others.

    As the key covers the pickup second, 64 bits for every ten seconds tell most keys apart. These
    are at most 268,000 numbers a month, however many trips, so every task can have them."""
    entry = F.floor(F.unix_seconds("pickup_datetime") / SECONDS_PER_ENTRY).alias("_entry")
    bit = F.pmod(F.xxhash64("trip_key"), F.lit(64)).cast("int")
    mark = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    marks = batch.groupBy(entry).agg(F.bit_or(mark).alias("_marks"))
    held = F.coalesce(F.getbit("_marks", bit) == 1, F.lit(False)).alias("_held")
    return rows.select("*", entry).join(F.broadcast(marks), "_entry", "left").select(*rows.columns, held)


def _restated(stored: DataFrame, batch: DataFrame, landed_at: dt.datetime) -> DataFrame:
    """``stored`` and ``batch`` with new periods for the trip keys of the batch: a row is valid
    until the next delivery that holds its key. An earlier copy of the same delivery gives way.
    Rows that surely have no key of the batch are passed on without a shuffle."""
    marked = _may_hold(stored, batch)
    others = marked.where(~F.col("_held")).select(*HISTORY_SCHEMA.names)
    keys = batch.select("trip_key", F.lit(True).alias("_touched")).distinct()
    kept = marked.where("_held").drop("_held").join(keys, "trip_key", "left")
    kept = kept.where(F.col("_touched").isNull() | (F.col("valid_from") != F.lit(landed_at)))
    later = Window.partitionBy("trip_key").orderBy(F.unix_micros("valid_from")).rangeBetween(1, Window.unboundedFollowing)
    restated = (
        kept.unionByName(batch.withColumn("_touched", F.lit(True)))
        .withColumn("_next", F.min("valid_from").over(later))
        .withColumn("valid_to", F.when(F.col("_touched"), F.col("_next")).otherwise(F.col("valid_to")))
        .select(*HISTORY_SCHEMA.names)
    )
    return restated.unionByName(others)


def add_to_history(spark: SparkSession, clean: DataFrame, landed_at: dt.datetime, wh_root: str) -> None:
    """Add the clean rows of one delivery and end the rows that they replace.

    Only files that hold a trip key of the delivery are written again. Deliveries may come in any
    order, and adding one again changes nothing."""
    table = wh_path(wh_root, HISTORY)
    lake.create_table(spark, table, HISTORY_SCHEMA, MONTH_COL)
    lake.restore(spark, table)
    period = {"valid_from": F.lit(landed_at).cast("timestamp"), "valid_to": F.lit(None).cast("timestamp")}
    arrived = with_storage_month(clean).withColumns(period).select(*HISTORY_SCHEMA.names)
    staged = [lake.stage(arrived.sortWithinPartitions(MONTH_COL, "pickup_datetime"), table, MONTH_COL)]
    ready = False
    try:
        batch = spark.read.schema(HISTORY_SCHEMA).parquet(staged[0])
        months = [r[MONTH_COL] for r in batch.select(MONTH_COL).distinct().collect()]
        if not months:
            return
        # The trip key covers the pickup time, so all versions of a trip lie in one month.
        held = lake.read_table(spark, table, HISTORY_SCHEMA).where(F.col(MONTH_COL).isin(months))
        held = held.select("trip_key", F.col("_metadata.file_path").alias("file"))
        touched = held.join(batch.select("trip_key"), "trip_key", "left_semi").select("file").distinct()
        files = [r["file"] for r in touched.collect()]
        if files:
            rows = _restated(spark.read.schema(HISTORY_SCHEMA).option("basePath", table).parquet(*files), batch, landed_at)
            staged.append(lake.stage(rows.sortWithinPartitions(MONTH_COL, "pickup_datetime"), table, MONTH_COL))
            lake.remove(spark, staged.pop(0))
        ready = True
    finally:
        if not ready:
            lake.unstage(spark, table, staged)
    # From here on the staged files belong to the change, which may have to be completed later.
    lake.change_files(spark, staged, table, MONTH_COL, files)


def read_history(spark: SparkSession, wh_root: str) -> DataFrame:
    """Every version of every fact row: the fact columns, ``valid_from`` and ``valid_to``."""
    return lake.read_table(spark, wh_path(wh_root, HISTORY), HISTORY_SCHEMA).select(*HISTORY_COLUMNS)


def fact_as_of(spark: SparkSession, wh_root: str, moment: dt.datetime) -> DataFrame:
    """The warehouse fact as it stood at ``moment``."""
    t = F.lit(moment).cast("timestamp")
    valid = (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))
    return read_history(spark, wh_root).where(valid).select(*FACT_COLUMNS)


def load_history(spark: SparkSession, raw: DataFrame, wh_root: str) -> DataFrame:
    """Add every delivery of monthly trip files to the history, in landing order."""
    for source_file, landed_at in loading.deliveries_in_order(raw):
        month = loading.month_of_name(source_file)
        clean = cleaning.clean_trips(loading.delivery_rows(raw, month, landed_at), month, ordered=True)
        add_to_history(spark, clean, landed_at, wh_root)
    return read_history(spark, wh_root)


def compare_with_rebuild(spark: SparkSession, rebuilt: DataFrame, wh_root: str) -> DataFrame:
    """Compare the warehouse fact with ``rebuilt`` month by month, repeated rows counted.

    The differing rows are stored, each with the ``side`` that has it and how many ``copies`` it
    has beyond the other side. NULLs, NaNs and zeros of either sign equal each other."""
    sides = {"warehouse": read_fact(spark, wh_root), "rebuild": rebuilt.select(*FACT_COLUMNS)}
    month = F.trunc("pickup_datetime", "month").alias(MONTH_COL)
    # Hashing skips nulls, so which columns are null is hashed too. Hashes alone are shuffled; the
    # rows themselves are then looked up for those that differ.
    nulls = F.concat(*[F.isnull(c).cast("int").cast("string") for c in FACT_COLUMNS])
    hashes = {name: F.xxhash64(F.lit(name), nulls, *FACT_COLUMNS) for name in ("hash_1", "hash_2")}
    hashed = {name: rows.withColumns(hashes) for name, rows in sides.items()}
    signed = [rows.select(*hashes, F.lit(sign).alias("_n")) for rows, sign in zip(hashed.values(), (1, -1), strict=True)]
    surplus = signed[0].unionByName(signed[1]).groupBy(*hashes).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    surplus = store_rows(surplus, "surplus")
    found = [
        hashed[name].join(surplus.where(beyond), [*hashes]).dropDuplicates([*hashes])
        .select(*FACT_COLUMNS, month, F.lit(name).alias("side"), F.abs("_n").alias("copies"))
        for name, beyond in (("warehouse", "_n > 0"), ("rebuild", "_n < 0"))
    ]
    table = wh_path(wh_root, DIFFERENCES)
    lake.replace_table(spark, found[0].unionByName(found[1]), table)

    # The totals need no comparison of rows, so they come from narrow scans of both sides.
    counts = [rows.select(month, F.lit(name).alias("measure"), F.lit(1).cast("bigint").alias("n")) for name, rows in sides.items()]
    only = lake.read_table(spark, table).select(MONTH_COL, F.concat(F.lit("only_"), "side").alias("measure"), F.col("copies").alias("n"))
    total = {"warehouse_rows": "warehouse", "rebuilt_rows": "rebuild", "only_warehouse": "only_warehouse", "only_rebuilt": "only_rebuild"}
    measures = [F.coalesce(F.sum(F.when(F.col("measure") == m, F.col("n"))), F.lit(0)).alias(c) for c, m in total.items()]
    return counts[0].unionByName(counts[1]).unionByName(only).groupBy(MONTH_COL).agg(*measures)
