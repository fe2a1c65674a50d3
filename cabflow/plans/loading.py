"""The monthly load: one delivery of a monthly trip file, end to end.

A delivery is a (source_file, landed_at) pair. Loading it:

1. lands its rows unchanged in the raw layer's month partition, next to the
   month's other deliveries (a rerun replaces the same delivery's rows);
2. cleans them against the file's month (repeats judged within the delivery);
3. writes the clean month partition and makes it the published fact's month;
4. upserts the clean rows into the warehouse fact on trip_key.

Every step replaces what a previous attempt of the same delivery wrote, so a
rerun, or a restart after a stop at any step, ends with the same tables. Each run
reports the rows that every step stored, and can add them to an audit table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.timeparts import file_month
from cabflow.operators import cleaning, zones
from cabflow.plans import monthly, warehouse
from cabflow.sources import lake, landing
from cabflow.sources.shapefile import decode_archives
from cabflow.sources.trip_files import read_trip_files


def delivery_rows(raw: DataFrame, month: str, landed_at: dt.datetime | None = None) -> DataFrame:
    """Rows of month M's file; of one delivery when ``landed_at`` is given."""
    rows = raw.where(F.col("source_file") == F.lit(cleaning.file_name_for_month(month)))
    if landed_at is not None:
        rows = rows.where(F.col("landed_at") == F.lit(landed_at))
    return rows


def land_delivery(spark: SparkSession, rows: DataFrame, lake_root: str, month: str) -> None:
    """Put one delivery's rows in the raw month partition, keeping the month's other
    deliveries and replacing any earlier copy of this one.

    A new delivery is appended as new files in the month's folder (files appear
    when the write job commits), so landing costs the delivery's size, not the
    month's. Only when the delivery is already present (a rerun, or a job that
    died while committing) is the month rewritten, without the old copy.
    """
    m = dt.date.fromisoformat(month[:10])
    table = monthly.table_path(lake_root, monthly.RAW_TABLE)
    folder = lake.partition_dir(table, "source_month", m)
    tagged = rows.withColumn("source_month", F.lit(m))
    if not lake.exists(spark, folder):
        lake.replace_partitions(spark, tagged, table, "source_month", [m])
        return
    current = lake.scan_partition(spark, table, "source_month", m)
    # One row per delivery of this month's file: a handful, safe to broadcast.
    landed = rows.select("source_file", "landed_at").distinct()
    present = current.join(F.broadcast(landed), ["source_file", "landed_at"], "left_semi").limit(1).count() > 0
    if present:
        kept = current.join(F.broadcast(landed), ["source_file", "landed_at"], "left_anti")
        lake.replace_partitions(spark, kept.unionByName(tagged), table, "source_month", [m])
    else:
        rows.write.mode("append").options(**lake.COMPRESSION).parquet(folder)


def load_delivery(
    spark: SparkSession,
    raw: DataFrame,
    month: str,
    lake_root: str,
    wh_root: str,
    landed_at: dt.datetime | None = None,
) -> dict[str, int]:
    """Land, clean, publish and upsert one delivery of month M's file; without ``landed_at``,
    every delivery of it in ``raw``, in landing order. Returns the rows that each step of the
    last delivery stored. A delivery without clean rows leaves an empty month published and the
    warehouse as it was; one without any rows does nothing."""
    if landed_at is None:
        counts = {}
        for _, landed in deliveries_in_order(delivery_rows(raw, month)):
            counts = load_delivery(spark, raw, month, lake_root, wh_root, landed)
        return counts
    rows = delivery_rows(raw, month, landed_at)
    if rows.isEmpty():
        return {}
    land_delivery(spark, rows, lake_root, month)
    m = dt.date.fromisoformat(month[:10])
    raw_layer = monthly.table_path(lake_root, monthly.RAW_TABLE)
    landed = lake.scan_partition(spark, raw_layer, "source_month", m).where(F.col("landed_at") == F.lit(landed_at))
    clean = cleaning.clean_trips(landed.drop("source_month"), month, ordered=True)
    clean_table = monthly.table_path(lake_root, monthly.CLEAN_TABLE)
    lake.replace_partitions(spark, clean, clean_table, "source_month", [m])
    stored_clean = lake.scan_partition(spark, clean_table, "source_month", m)
    monthly.publish_fact_month(spark, stored_clean, lake_root, month)
    change = warehouse.upsert_fact(spark, stored_clean.select(*cleaning.FACT_COLUMNS), wh_root)
    published = lake.scan_partition(spark, monthly.table_path(lake_root, monthly.FACT_TABLE), "source_month", m)
    return {
        "input_rows": landed.count(),
        "clean_rows": stored_clean.count(),
        "published_rows": published.count(),
        "replaced_rows": change["replaced"],
        "upserted_rows": change["upserted"],
        "warehouse_rows": warehouse.read_fact(spark, wh_root).count(),
    }


def month_of_name(source_file: str) -> str:
    """The month key in the name of a monthly trip file."""
    return f"{source_file.removesuffix('.parquet')[-7:]}-01"


PAST_REPORTS_TABLE = "past_reports"
PAST_REPORTS_SCHEMA = "source_file string, landed_at timestamp, report string, group_1 string, group_2 string, value double"
AUDIT_TABLE = "load_audit"
AUDIT_SCHEMA = """source_file string, landed_at timestamp, input_rows bigint, clean_rows bigint, published_rows bigint,
    replaced_rows bigint, upserted_rows bigint, warehouse_rows bigint, adds_up boolean"""


def load_all_deliveries(spark: SparkSession, raw: DataFrame, lake_root: str, wh_root: str) -> DataFrame:
    """Load every delivery in ``raw``, in landing order, and return the audit of all loads so far.

    Files that aren't monthly yellow trip files are passed over. The audit table in the
    warehouse gets one row per run. ``adds_up`` says whether every clean row was published and
    upserted, and whether the warehouse grew by the rows inserted less those replaced."""
    table = warehouse.wh_path(wh_root, AUDIT_TABLE)
    lake.create_table(spark, table, AUDIT_SCHEMA)
    before = warehouse.read_fact(spark, wh_root).count()
    for source_file, landed_at in deliveries_in_order(raw):
        month = month_of_name(source_file)
        n = load_delivery(spark, raw, month, lake_root, wh_root, landed_at)
        whole = n["clean_rows"] == n["published_rows"] == n["upserted_rows"]
        grown = n["warehouse_rows"] == before - n["replaced_rows"] + n["upserted_rows"]
        before = n["warehouse_rows"]
        row = spark.createDataFrame([(source_file, landed_at, *n.values(), whole and grown)], AUDIT_SCHEMA)
        lake.append_table(row.coalesce(1), table)
    return lake.read_table(spark, table)


def load_with_reports(spark: SparkSession, raw: DataFrame, dim: DataFrame, lake_root: str, wh_root: str) -> DataFrame:
    """Load every delivery and bring the five stored reports up to date after each; what they
    showed after every delivery, as kept in the table of past reports."""
    table = warehouse.wh_path(wh_root, PAST_REPORTS_TABLE)
    lake.create_table(spark, table, PAST_REPORTS_SCHEMA)
    for source_file, landed_at in deliveries_in_order(raw):
        month = month_of_name(source_file)
        load_delivery(spark, raw, month, lake_root, wh_root, landed_at)
        warehouse.update_reports(spark, [dt.date.fromisoformat(month)], dim, wh_root)
        shown = warehouse.report_rows(spark, wh_root)
        delivery = F.lit(source_file).alias("source_file"), F.lit(landed_at).alias("landed_at")
        lake.append_table(shown.select(*delivery, *shown.columns).coalesce(1), table)
    return lake.read_table(spark, table)


def backfill_warehouse(
    spark: SparkSession, raw: DataFrame, lake_root: str, wh_root: str, start: str, end: str, run_id: str | None = None
) -> None:
    """Clean and publish the months in one job, then upsert them into the warehouse fact."""
    published = monthly.backfill_trip_months(spark, raw, lake_root, start, end, run_id=run_id)
    warehouse.upsert_fact(spark, published.select(*cleaning.FACT_COLUMNS), wh_root)


def load_dimension(spark: SparkSession, lookup_uri: str, shapes_uri: str, lake_root: str, wh_root: str) -> None:
    """Land the zone lookup CSV and the zipped zone shapefiles, build the location dimension from
    the landed copies, and upsert it into the warehouse."""
    lookup = spark.read.options(header="true").csv(landing.ingest_zone_lookup(spark, lookup_uri, lake_root))
    shapes = decode_archives(lake.read_table(spark, landing.ingest_zone_shapes(spark, shapes_uri, lake_root)))
    dim = zones.dim_locations(zones.clean_zone_lookup(lookup, ordered=False), zones.clean_zone_geometry(shapes, ordered=False))
    table = monthly.table_path(lake_root, "gold/dim_locations")
    lake.replace_table(spark, dim, table)
    warehouse.upsert_dim(spark, lake.read_table(spark, table), wh_root)


def deliveries_in_order(raw: DataFrame) -> list[tuple[str, dt.datetime]]:
    """The (source_file, landed_at) deliveries of monthly yellow trip files, in landing order.
    One row per delivery, so this list stays small however large the files are."""
    rows = raw.groupBy("source_file", "landed_at").count().where(file_month(F.col("source_file")).isNotNull())
    return [(r["source_file"], r["landed_at"]) for r in rows.orderBy("landed_at", "source_file").collect()]


def load_files_to_reports(spark: SparkSession, trips_uri: str, lookup_uri: str, shapes_uri: str, lake_root: str, wh_root: str) -> DataFrame:
    """From published trip and zone files to the five stored reports; their row counts."""
    load_all_deliveries(spark, read_trip_files(spark, trips_uri), lake_root, wh_root)
    load_dimension(spark, lookup_uri, shapes_uri, lake_root, wh_root)
    dim = lake.read_table(spark, warehouse.wh_path(wh_root, warehouse.DIM))
    return warehouse.refresh_reports(spark, warehouse.read_fact(spark, wh_root), dim, wh_root)
