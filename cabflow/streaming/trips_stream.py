"""Structured Streaming over arriving trip deliveries.

Deliveries land as Parquet files in a landing folder; each stream reads new
files as they appear and keeps its progress in a checkpoint folder, so a stopped
stream restarted with the same checkpoint resumes where it stopped.

Sinks are written through ``foreachBatch`` so that a micro-batch replayed after
a failure overwrites exactly what its first attempt wrote: every sink table has
a ``batch_id`` partition level and is written with dynamic partition overwrite.

* ``clean`` stream: raw rows -> rules of their file month -> drop rows equal
  (over the 19 raw columns) to a row that arrived earlier for the same file
  month -> append to the clean fact, partitioned by source_month. The rows seen
  so far are kept in a "seen" table partitioned by file month, so a batch is
  compared only with the months it touches.
* tallies of the clean stream: hourly counts per zone and daily revenue of each
  batch, stored next to its clean rows; the current value is the sum over batches.
* windowed counts with a watermark over the clean fact folder.
* first-seen keys over the raw stream: earliest landing and number of
  deliveries per trip key, from the (key, landing) pairs that each batch stores.
* upsert stream: each batch's clean rows upserted into the warehouse fact.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.functions import round_money
from cabflow.operators.cleaning import (
    raw_trip_key,
    to_fact_shape,
    valid_trip_condition,
    with_source_month,
)
from cabflow.plans import warehouse
from cabflow.operators.loads import warehouse_fact
from cabflow.schemas import CLEAN_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from cabflow.sources import lake

DEDUP_KEYS = ["source_month", *RAW_COLUMNS]
#: Two hashes of the raw columns; rows that share both are equal.
ROW_HASHES = ["hash_1", "hash_2"]
STORED_CLEAN_SCHEMA = T.StructType(CLEAN_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])


def _overwrite_batch(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .options(partitionOverwriteMode="dynamic", **lake.COMPRESSION)
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def _ensure_dir(spark: SparkSession, path: str) -> None:
    fs, p = lake._path(spark, path)
    if not fs.exists(p):
        fs.mkdirs(p)


def raw_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    _ensure_dir(spark, landing)
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def with_row_hashes(rows: DataFrame) -> DataFrame:
    """Add ``ROW_HASHES``. Hashing skips nulls, so which columns are null is hashed too."""
    nulls = F.concat(*[F.isnull(c).cast("int").cast("string") for c in RAW_COLUMNS])
    return rows.withColumns({name: F.xxhash64(F.lit(name), nulls, *RAW_COLUMNS) for name in ROW_HASHES})


Tallies = dict[str, Callable[[DataFrame], DataFrame]]


def clean_stream_batch(
    spark: SparkSession, fact: str, seen: str, tallies: Tallies | None = None
) -> Callable[[DataFrame, int], None]:
    """The foreachBatch function of the clean stream. ``tallies`` maps folders to aggregates of
    a batch's clean rows; they are stored per batch too, so a replayed batch counts once."""
    seen_schema = T.StructType(
        with_source_month(spark.createDataFrame([], RAW_SCHEMA)).select(*DEDUP_KEYS).schema.fields
        + [T.StructField(c, T.LongType()) for c in [*ROW_HASHES, "batch_id"]]
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        valid = with_source_month(batch).where(valid_trip_condition()).select(*DEDUP_KEYS).dropDuplicates()
        valid = with_row_hashes(valid).persist()
        months = [r["source_month"] for r in valid.select("source_month").distinct().collect()]
        if months:
            earlier = (
                spark.read.schema(seen_schema)
                .parquet(seen)
                .where(F.col("source_month").isin(months) & (F.col("batch_id") < batch_id))
                .select("source_month", *ROW_HASHES)
            )
            new = valid.join(earlier, ["source_month", *ROW_HASHES], "left_anti")
        else:
            new = valid
        new = new.withColumn("batch_id", F.lit(batch_id).cast("long"))
        _overwrite_batch(new, seen, ["source_month", "batch_id"])
        stored = spark.read.schema(seen_schema).parquet(seen).where(F.col("batch_id") == batch_id)
        clean = to_fact_shape(stored, ["batch_id"])
        _overwrite_batch(clean, fact, ["source_month", "batch_id"])
        for path, build in (tallies or {}).items():
            _changes_sink(path)(build(clean), batch_id)
        valid.unpersist()

    _ensure_dir(spark, seen)
    return process


def start_clean_stream(
    spark: SparkSession, landing: str, fact: str, seen: str, checkpoint: str, tallies: Tallies | None = None
):
    """Start the clean stream; it stops by itself once the files present are done."""
    _ensure_dir(spark, fact)
    for path, build in (tallies or {}).items():
        _create_changes(build(spark.createDataFrame([], CLEAN_SCHEMA)), path)
    return (
        raw_stream(spark, landing)
        .writeStream.foreachBatch(clean_stream_batch(spark, fact, seen, tallies))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_clean_fact(spark: SparkSession, fact: str) -> DataFrame:
    """The clean fact the stream wrote: 21 columns."""
    return spark.read.schema(STORED_CLEAN_SCHEMA).parquet(fact).drop("batch_id")


def clean_fact_stream(spark: SparkSession, fact: str) -> DataFrame:
    """New rows of the clean fact, as a stream."""
    _ensure_dir(spark, fact)
    return spark.readStream.schema(STORED_CLEAN_SCHEMA).parquet(fact).drop("batch_id")


def _changes_sink(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        _overwrite_batch(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), path, ["batch_id"])

    return write


def _create_changes(rows: DataFrame, path: str) -> None:
    """A change table that can be read before its first batch."""
    schema = T.StructType(rows.schema.fields + [T.StructField("batch_id", T.LongType())])
    lake.create_table(rows.sparkSession, path, schema, "batch_id")


def summed(spark: SparkSession, tally: str, keys: list[str]) -> DataFrame:
    """Totals over all batches of a tally of the clean stream."""
    df = lake.read_table(spark, tally)
    values = [c for c in df.columns if c not in keys and c != "batch_id"]
    return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in values])


# -- aggregates over the clean stream ----------------------------------------


def zone_hour_counts(clean: DataFrame) -> DataFrame:
    """Pickups per zone and one-hour event-time window; no row is dropped as late."""
    return clean.groupBy("pickup_location_id", F.window("pickup_datetime", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("trips")
    ).select("pickup_location_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "trips")


def daily_revenue_running(clean: DataFrame) -> DataFrame:
    """Trips and unrounded revenue per pickup date (rounded when read)."""
    return clean.groupBy(F.to_date("pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(F.col("total_amount").cast("double")).alias("revenue_sum")
    )


def finish_daily_revenue(current: DataFrame) -> DataFrame:
    return current.select("pickup_date", "trips", round_money(F.col("revenue_sum")).alias("revenue"))


def windowed_counts_with_watermark(clean: DataFrame, delay: str = "1 day", width: str = "1 hour") -> DataFrame:
    """Pickups per zone and window, closing each window once the watermark (the
    latest pickup seen minus ``delay``) passes its end; rows older than the
    watermark are dropped."""
    return (
        clean.withWatermark("pickup_datetime", delay)
        .groupBy("pickup_location_id", F.window("pickup_datetime", width).alias("w"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .select(
            "pickup_location_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "trips"
        )
    )


def start_append_stream(agg: DataFrame, out: str, checkpoint: str):
    _create_changes(agg, out)
    return (
        agg.writeStream.outputMode("append")
        .foreachBatch(_changes_sink(out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# -- streams over raw deliveries ----------------------------------------------


def clean_rows_with_landing(raw: DataFrame) -> DataFrame:
    """Every valid raw row (no de-duplication) with its key and landing time."""
    return with_source_month(raw).where(valid_trip_condition()).select(
        raw_trip_key().alias("trip_key"), "landed_at"
    )


def start_first_seen_stream(spark: SparkSession, landing: str, sightings: str, checkpoint: str):
    """Store the trip keys of each batch with their landing times. No state is kept between
    batches, so a batch costs its own rows, however many keys came before."""
    _create_changes(clean_rows_with_landing(spark.createDataFrame([], RAW_SCHEMA)), sightings)
    return (
        clean_rows_with_landing(raw_stream(spark, landing))
        .writeStream.foreachBatch(_changes_sink(sightings))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def first_seen_keys(sightings: DataFrame) -> DataFrame:
    """Per trip key: earliest landing and the number of different landings it came in."""
    landings = F.collect_set("landed_at")
    return sightings.groupBy("trip_key").agg(
        F.min("landed_at").alias("first_landed_at"), F.size(landings).cast("bigint").alias("deliveries")
    )


def start_upsert_stream(spark: SparkSession, landing: str, wh_root: str, checkpoint: str):
    """Upsert each micro-batch's clean rows into the warehouse fact on trip_key.

    A batch may hold several deliveries; as if they were loaded one by one, each key keeps the
    rows of its latest. The upsert is idempotent, so a replayed batch leaves the same fact."""

    def process(batch: DataFrame, batch_id: int) -> None:
        warehouse.upsert_fact(spark, warehouse_fact(batch), wh_root)

    return (
        raw_stream(spark, landing)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
