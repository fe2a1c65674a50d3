"""Jobs that land, publish and load tables, returning what they stored.

Each job writes under a fresh folder of the shared checkpoint location (see
``cabflow.session.new_work_dir``) and returns the stored table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.jobs.inputs import raw_trips
from cabflow.jobs.trips import DEFAULT_MONTH, dim_frame
from cabflow.operators import cleaning, deliveries, loads
from cabflow.plans import history, loading, monthly, warehouse
from cabflow.schemas import CLEAN_COLUMNS, DEFAULT_FIRST_MONTH, DEFAULT_LAST_MONTH, FACT_COLUMNS
from cabflow.session import new_work_dir
from cabflow.sources import lake

SIX_MONTHS = [m.isoformat() for m in monthly.month_range(DEFAULT_FIRST_MONTH, DEFAULT_LAST_MONTH)]


def ingest_trip_months(spark: SparkSession, data_dir: str, months: list[str] | None = None) -> DataFrame:
    """Land the listed months (default the six months) in the raw layer."""
    root = new_work_dir(spark, "lake")
    return monthly.ingest_trip_months(spark, raw_trips(spark, data_dir), root, months or SIX_MONTHS)


def scan_trip_month(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Land the six months, then read month M alone from the raw layer."""
    root = new_work_dir(spark, "lake")
    monthly.ingest_trip_months(spark, raw_trips(spark, data_dir), root, SIX_MONTHS)
    return monthly.scan_trip_month(spark, root, month)


def clean_trips_month(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Clean month M, write it as the clean layer's month partition and return the
    stored rows in pickup order."""
    root = new_work_dir(spark, "lake")
    clean = cleaning.clean_trips_month(raw_trips(spark, data_dir), month)
    table = monthly.table_path(root, monthly.CLEAN_TABLE)
    m = monthly.month_range(month, month)
    lake.replace_partitions(spark, clean, table, "source_month", m)
    lake.record_output(spark, table, "clean_yellow_taxi_trips", f"source_month={m[0].isoformat()}")
    stored = lake.scan_partition(spark, table, "source_month", m[0]).select(*CLEAN_COLUMNS)
    return stored.orderBy("pickup_datetime")


def publish_fact_month(spark: SparkSession, data_dir: str, months: list[str] | None = None) -> DataFrame:
    """Publish each month's clean rows as its fact partition; the whole fact after."""
    root = new_work_dir(spark, "lake")
    raw = raw_trips(spark, data_dir)
    for m in months or SIX_MONTHS:
        monthly.publish_fact_month(spark, cleaning.clean_trips(raw, m, ordered=True), root, m)
    return spark.read.parquet(monthly.table_path(root, monthly.FACT_TABLE)).select(*CLEAN_COLUMNS)


def backfill_trip_months(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_FIRST_MONTH, end: str = DEFAULT_LAST_MONTH
) -> DataFrame:
    """Clean and publish [start, end] in one job; the published months read back."""
    root = new_work_dir(spark, "lake")
    out = monthly.backfill_trip_months(spark, raw_trips(spark, data_dir), root, start, end)
    return out.select(*CLEAN_COLUMNS)


def monthly_trip_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly load for every delivery in landing order; the warehouse fact after."""
    lake_root, wh_root = new_work_dir(spark, "lake"), new_work_dir(spark, "warehouse")
    loading.load_all_deliveries(spark, raw_trips(spark, data_dir), lake_root, wh_root)
    return warehouse.read_fact(spark, wh_root)


def monthly_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each run of the monthly load stored, and whether its steps add up."""
    lake_root, wh_root = new_work_dir(spark, "lake"), new_work_dir(spark, "warehouse")
    return loading.load_all_deliveries(spark, raw_trips(spark, data_dir), lake_root, wh_root)


def report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the five stored reports showed after each delivery."""
    lake_root, wh_root = new_work_dir(spark, "lake"), new_work_dir(spark, "warehouse")
    return loading.load_with_reports(spark, raw_trips(spark, data_dir), dim_frame(spark, data_dir), lake_root, wh_root)


def upsert_fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first deliveries as the warehouse fact, then upsert the later
    deliveries on trip_key; the stored fact after the upsert."""
    wh_root = new_work_dir(spark, "warehouse")
    first, later = loads.split_first_and_later(raw_trips(spark, data_dir))
    target = cleaning.clean_trips(first, per_delivery=True).select(*FACT_COLUMNS)
    batch = cleaning.clean_trips(later, per_delivery=True).select(*FACT_COLUMNS)
    warehouse.append_fact(spark, target, wh_root)
    warehouse.upsert_fact(spark, batch, wh_root)
    return warehouse.read_fact(spark, wh_root)


def append_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the clean rows of 2024-01 and then 2024-02 to an empty fact, keeping
    the 20 fact columns."""
    wh_root = new_work_dir(spark, "warehouse")
    warehouse.create_fact_table(spark, wh_root)
    raw = raw_trips(spark, data_dir)
    for m in ("2024-01-01", "2024-02-01"):
        warehouse.append_fact(spark, cleaning.clean_trips(raw, m), wh_root, FACT_COLUMNS)
    return warehouse.read_fact(spark, wh_root)


def build_dim_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the location dimension as an unpartitioned lake table, replacing the
    old one; the stored rows read back."""
    root = new_work_dir(spark, "lake")
    table = f"{root}/gold/dim_locations"
    lake.replace_table(spark, dim_frame(spark, data_dir), table)
    return spark.read.parquet(table)


def replace_dim_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dimension, then replace the warehouse dimension with a fresh build."""
    wh_root = new_work_dir(spark, "warehouse")
    warehouse.replace_dim(spark, dim_frame(spark, data_dir), wh_root)
    warehouse.replace_dim(spark, dim_frame(spark, data_dir), wh_root)
    return spark.read.parquet(warehouse.wh_path(wh_root, warehouse.DIM))


def cluster_fact_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the warehouse fact clustered by (pickup_datetime, trip_key)."""
    wh_root = new_work_dir(spark, "warehouse")
    table = warehouse.wh_path(wh_root, "fact_trips_clustered")
    fact = loads.warehouse_fact(raw_trips(spark, data_dir), ranges=int(spark.conf.get("spark.sql.shuffle.partitions")))
    warehouse.cluster_by_key(spark, fact, table, ["pickup_datetime", "trip_key"], in_ranges=True)
    return spark.read.parquet(table)


def refresh_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and store the five reports from the warehouse fact and dimension."""
    from cabflow.jobs.trips import warehouse_fact_frame

    wh_root = new_work_dir(spark, "warehouse")
    return warehouse.refresh_reports(spark, warehouse_fact_frame(spark, data_dir), dim_frame(spark, data_dir), wh_root)


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the fact and build the dimension, then summarize both stored tables."""
    root = new_work_dir(spark, "lake")
    monthly.backfill_trip_months(spark, raw_trips(spark, data_dir), root, DEFAULT_FIRST_MONTH, DEFAULT_LAST_MONTH)
    dim_table = f"{root}/gold/dim_locations"
    lake.replace_table(spark, dim_frame(spark, data_dir), dim_table)
    fact = lake.table_summary(spark, monthly.table_path(root, monthly.FACT_TABLE), "fact_trips")
    dim = lake.table_summary(spark, dim_table, "dim_locations")
    return fact.unionByName(dim)


def backfill_warehouse_fact(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_FIRST_MONTH, end: str = DEFAULT_LAST_MONTH
) -> DataFrame:
    """Load a range of months into a warehouse that the monthly loads have filled."""
    from cabflow.jobs.trips import warehouse_fact_frame

    lake_root, wh_root = new_work_dir(spark, "lake"), new_work_dir(spark, "warehouse")
    warehouse.append_fact(spark, warehouse_fact_frame(spark, data_dir), wh_root)
    loading.backfill_warehouse(spark, raw_trips(spark, data_dir), lake_root, wh_root, start, end)
    return warehouse.read_fact(spark, wh_root)


def correct_redelivered_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published fact with every trip once, at the amounts of its last delivery."""
    root = new_work_dir(spark, "lake")
    latest = deliveries.latest_versions(raw_trips(spark, data_dir))
    out = monthly.backfill_trip_months(spark, latest, root, DEFAULT_FIRST_MONTH, DEFAULT_LAST_MONTH)
    return out.select(*CLEAN_COLUMNS)


def fact_trip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of the warehouse fact's rows, with the time it was valid."""
    return history.load_history(spark, raw_trips(spark, data_dir), new_work_dir(spark, "warehouse"))


def warehouse_rebuild_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the fact grown by monthly loads differs from one rebuilt from all raw files."""
    lake_root, wh_root, rebuilt_root = (new_work_dir(spark, n) for n in ("lake", "warehouse", "rebuild"))
    raw = raw_trips(spark, data_dir)
    loading.load_all_deliveries(spark, raw, lake_root, wh_root)
    rebuilt = monthly.backfill_trip_months(spark, raw, rebuilt_root, DEFAULT_FIRST_MONTH, DEFAULT_LAST_MONTH)
    return history.compare_with_rebuild(spark, rebuilt, wh_root)


def create_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the fact and dimension tables, load them, create them again and empty them: the
    columns that the emptied tables show, with the rows found after each step."""
    root = new_work_dir(spark, "lake")

    def rows(tables: dict[str, str]) -> dict[str, int]:
        return {name: lake.read_table(spark, path).count() for name, path in tables.items()}

    tables = monthly.create_star_schema(spark, root)
    created = rows(tables)
    monthly.backfill_trip_months(spark, raw_trips(spark, data_dir), root, DEFAULT_FIRST_MONTH, DEFAULT_LAST_MONTH)
    lake.replace_table(spark, dim_frame(spark, data_dir), tables["dim_locations"])
    kept = rows(monthly.create_star_schema(spark, root))
    for path in tables.values():
        lake.clear_table(spark, path)
    emptied = rows(tables)
    columns = [
        (name, i, column, kind, created[name], kept[name], emptied[name])
        for name, path in tables.items()
        for i, (column, kind) in enumerate(lake.read_table(spark, path).dtypes, 1)
    ]
    schema = "table_name string, position int, column_name string, column_type string, rows_created bigint, rows_kept bigint, rows_emptied bigint"
    return spark.createDataFrame(columns, schema)
