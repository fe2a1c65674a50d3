"""Streaming jobs, run over the trip table replayed as arriving deliveries.

``replay_deliveries`` lands the deliveries of the trip table one at a time, in
landing order, in a landing folder, and after each one runs the given streams
until they have consumed everything present (``availableNow`` triggers). Every
run after the first restarts the streams from their checkpoints, so the replay
also exercises stop-and-resume.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.jobs.inputs import raw_trips
from cabflow.plans import loading, warehouse
from cabflow.session import new_work_dir
from cabflow.sources import lake
from cabflow.streaming import trips_stream as S


def replay_deliveries(spark: SparkSession, raw: DataFrame, landing: str, runs: list[Callable[[], object]]) -> None:
    """Land each delivery in landing order, then run every stream to completion. Without
    deliveries the streams run once over nothing."""
    for source_file, landed_at in loading.deliveries_in_order(raw) or [(None, None)]:
        delivery = raw.where((F.col("source_file") == source_file) & (F.col("landed_at") == F.lit(landed_at)))
        delivery.write.mode("append").parquet(landing)
        for start in runs:
            query = start()
            query.awaitTermination()


class StreamLayout:
    """Folders of one streaming run under the shared checkpoint location."""

    def __init__(self, spark: SparkSession):
        root = new_work_dir(spark, "stream")
        self.landing = f"{root}/landing"
        self.fact = f"{root}/clean/fact_trips"
        self.seen = f"{root}/clean/_seen_rows"
        self.checkpoints = f"{root}/checkpoints"
        self.out = f"{root}/out"
        self.warehouse = f"{root}/warehouse"


def _clean_run(spark: SparkSession, lay: StreamLayout):
    return lambda: S.start_clean_stream(spark, lay.landing, lay.fact, lay.seen, f"{lay.checkpoints}/clean")


def stream_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean fact after the whole table has streamed in."""
    lay = StreamLayout(spark)
    replay_deliveries(spark, raw_trips(spark, data_dir), lay.landing, [_clean_run(spark, lay)])
    return S.read_clean_fact(spark, lay.fact)


def _tallied(spark: SparkSession, data_dir: str, build, keys: list[str]) -> DataFrame:
    lay = StreamLayout(spark)
    tally = f"{lay.out}/tally"

    def run():
        return S.start_clean_stream(spark, lay.landing, lay.fact, lay.seen, f"{lay.checkpoints}/clean", {tally: build})

    replay_deliveries(spark, raw_trips(spark, data_dir), lay.landing, [run])
    return S.summed(spark, tally, keys)


def stream_zone_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per zone and hour after the whole table has streamed in."""
    return _tallied(spark, data_dir, S.zone_hour_counts, ["pickup_location_id", "window_start", "window_end"])


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per pickup date after the whole table has streamed in."""
    return S.finish_daily_revenue(_tallied(spark, data_dir, S.daily_revenue_running, ["pickup_date"]))


def stream_late_rows_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly pickups per zone, emitted once the watermark closes each window."""
    lay = StreamLayout(spark)
    out = f"{lay.out}/windowed_counts"

    def agg_run():
        agg = S.windowed_counts_with_watermark(S.clean_fact_stream(spark, lay.fact))
        return S.start_append_stream(agg, out, f"{lay.checkpoints}/windowed_counts")

    replay_deliveries(spark, raw_trips(spark, data_dir), lay.landing, [_clean_run(spark, lay), agg_run])
    return lake.read_table(spark, out).drop("batch_id")


def stream_first_seen_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """First landing and number of deliveries of each trip key after the whole table has streamed in."""
    lay = StreamLayout(spark)
    sightings = f"{lay.out}/sightings"

    def run():
        return S.start_first_seen_stream(spark, lay.landing, sightings, f"{lay.checkpoints}/first_seen")

    replay_deliveries(spark, raw_trips(spark, data_dir), lay.landing, [run])
    return S.first_seen_keys(lake.read_table(spark, sightings))


def stream_upsert_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse fact after upserting every micro-batch of the stream."""
    lay = StreamLayout(spark)

    def run():
        return S.start_upsert_stream(spark, lay.landing, lay.warehouse, f"{lay.checkpoints}/upsert")

    replay_deliveries(spark, raw_trips(spark, data_dir), lay.landing, [run])
    return warehouse.read_fact(spark, lay.warehouse)
