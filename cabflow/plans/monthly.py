"""Monthly lake jobs: landing raw files, publishing clean months, backfills.

Layout under a lake root::

    <lake>/raw/yellow_taxi_trips/source_month=YYYY-MM-01/    raw rows as delivered
    <lake>/clean/yellow_taxi_trips/source_month=.../          clean rows
    <lake>/gold/fact_trips/source_month=.../                  the published fact
    <lake>/rejected/trip_csv_lines/source_month=.../          CSV lines that could not be loaded

A month is the unit of replacement: each write replaces exactly the months it
names (see ``cabflow.sources.lake.replace_partitions``).
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators import cleaning
from cabflow.schemas import CLEAN_SCHEMA, DIM_SCHEMA, RAW_COLUMNS, RAW_TYPES
from cabflow.session import new_work_dir
from cabflow.sources import csv_lines, lake

RAW_TABLE = "raw/yellow_taxi_trips"
CLEAN_TABLE = "clean/yellow_taxi_trips"
FACT_TABLE = "gold/fact_trips"
DIM_TABLE = "gold/dim_locations"
REJECTED_LINES_TABLE = "rejected/trip_csv_lines"
BACKFILL_STATE = "_state/backfill"


def table_path(lake_root: str, table: str) -> str:
    return f"{lake_root.rstrip('/')}/{table}"


def month_manifest(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per month from ``start`` to ``end``: month key, end bound, file name."""
    months = F.explode(
        F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("interval 1 month"))
    ).alias("source_month")
    return spark.range(1).select(months).select(
        "source_month",
        F.add_months("source_month", 1).alias("month_end"),
        F.concat(F.lit("yellow_tripdata_"), F.date_format("source_month", "yyyy-MM"), F.lit(".parquet")).alias(
            "file_name"
        ),
    )


def month_range(start: str, end: str) -> list[dt.date]:
    """The month keys from ``start`` to ``end`` inclusive (driver-side, a handful)."""
    d = dt.date.fromisoformat(start[:10]).replace(day=1)
    last = dt.date.fromisoformat(end[:10]).replace(day=1)
    out = []
    while d <= last:
        out.append(d)
        d = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


def ingest_trip_months(spark: SparkSession, raw: DataFrame, lake_root: str, months: list[str]) -> DataFrame:
    """Land the listed months' trip rows unchanged in the raw layer, tagged with
    ``source_month``, replacing only those months. A listed month without rows is
    an error naming the month. Returns the landed months read back."""
    keys = [dt.date.fromisoformat(m[:10]) for m in months]
    tagged = cleaning.with_source_month(raw).where(F.col("source_month").isin(keys))
    present = {r["source_month"] for r in tagged.groupBy("source_month").count().collect()}
    missing = [k.isoformat() for k in keys if k not in present]
    if missing:
        raise ValueError(f"no trip rows for month(s): {', '.join(missing)}")
    table = table_path(lake_root, RAW_TABLE)
    lake.replace_partitions(spark, tagged, table, "source_month", keys)
    return lake.read_table(spark, table).where(F.col("source_month").isin(keys))


def scan_trip_month(spark: SparkSession, lake_root: str, month: str) -> DataFrame:
    """Rows of one month of the raw layer (partition-pruned to that directory)."""
    table = table_path(lake_root, RAW_TABLE)
    return lake.scan_partition(spark, table, "source_month", dt.date.fromisoformat(month[:10]))


def create_star_schema(spark: SparkSession, lake_root: str) -> dict[str, str]:
    """Create the published fact and the location dimension, typed and empty, where they are
    missing; the folder of each table."""
    fact, dim = table_path(lake_root, FACT_TABLE), table_path(lake_root, DIM_TABLE)
    lake.create_table(spark, fact, CLEAN_SCHEMA, "source_month")
    lake.create_table(spark, dim, DIM_SCHEMA)
    return {"fact_trips": fact, "dim_locations": dim}


def publish_fact_month(spark: SparkSession, clean_month: DataFrame, lake_root: str, month: str) -> None:
    """Replace month M of the published fact with ``clean_month``; an empty frame
    clears the month. Other months are untouched."""
    table = table_path(lake_root, FACT_TABLE)
    m = dt.date.fromisoformat(month[:10])
    lake.replace_partitions(spark, clean_month, table, "source_month", [m])
    if lake.exists(spark, lake.partition_dir(table, "source_month", m)):
        lake.record_output(spark, table, "fact_trips", f"source_month={m.isoformat()}")


def backfill_trip_months(
    spark: SparkSession,
    raw: DataFrame,
    lake_root: str,
    start: str,
    end: str,
    *,
    run_id: str | None = None,
    on_month_done=None,
) -> DataFrame:
    """Clean and publish every file month in [start, end] in one Spark job.

    Each row is judged against its own file's month. The months are written to
    staging together and then swapped in one by one; each swapped month is
    recorded in a small state file, so a run stopped part-way and started again
    with the same ``run_id`` redoes only the months not yet recorded. The state is
    cleared when the run finishes. Months outside the range are untouched.
    """
    months = month_range(start, end)
    state_file = table_path(lake_root, f"{BACKFILL_STATE}/{run_id or f'{start[:10]}_{end[:10]}'}.json")
    done = set(json.loads(lake.read_text(spark, state_file) or "[]"))
    todo = [m for m in months if m.isoformat() not in done]
    if todo:
        tagged = cleaning.rows_of_month_files(raw, month_manifest(spark, months[0].isoformat(), months[-1].isoformat()).where(F.col("source_month").isin(todo)))
        clean = cleaning.clean_trips(tagged, ordered=True)

        def record(m):
            done.add(m.isoformat())
            lake.write_text(spark, state_file, json.dumps(sorted(done)))
            if on_month_done is not None:
                on_month_done(m)

        lake.replace_partitions(spark, clean, table_path(lake_root, FACT_TABLE), "source_month", todo, on_done=record)
    lake.remove(spark, state_file)
    return read_fact_months(spark, lake_root, months)


def load_csv_months(spark: SparkSession, location: str, lake_root: str) -> DataFrame:
    """Clean and publish the months of the yellow CSV files in a folder; these months read back.

    All files of a month are cleaned together, and replace what was published for it; other months
    stay. Lines that can't be loaded are stored with the reason. Files without a month in their
    path are passed over."""
    lines = csv_lines.read_lines(spark, location, new_work_dir(spark, "csv-lines"))
    month = csv_lines.month_of_path(F.col("path")).alias("source_month")
    months = [r[0] for r in lines.select("path").distinct().select(month).distinct().where("source_month is not null").collect()]

    def of_months(rows: DataFrame) -> DataFrame:
        return rows.select("*", month).where(F.col("source_month").isNotNull())

    rejected = of_months(csv_lines.reject_trip_csv_lines(lines))
    lake.replace_partitions(spark, rejected, table_path(lake_root, REJECTED_LINES_TABLE), "source_month", months)
    raw = of_months(csv_lines.load_trip_csv(lines)).select("source_month", *[F.col(c).cast(RAW_TYPES[c]) for c in RAW_COLUMNS])
    clean = cleaning.clean_trips(raw, ordered=True)
    lake.replace_partitions(spark, clean, table_path(lake_root, FACT_TABLE), "source_month", months)
    return read_fact_months(spark, lake_root, months)


def read_fact_months(spark: SparkSession, lake_root: str, months: list[dt.date]) -> DataFrame:
    table = table_path(lake_root, FACT_TABLE)
    return lake.read_table(spark, table).where(F.col("source_month").isin(months))
