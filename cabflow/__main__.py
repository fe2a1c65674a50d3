"""Command line entry points.

    python -m cabflow monthly-load --month 2024-01-01 --input <trip files> \
        --lake <lake root> --warehouse <warehouse root> [--landed-at <timestamp>]
    python -m cabflow backfill --start 2023-10-01 --end 2024-03-01 --input ... --lake ... \
        --warehouse ...
    python -m cabflow csv-load --input <folder of CSV files> --lake <lake root>
    python -m cabflow dimension --lookup <zone CSV> --shapes <folder of zipped shapefiles> \
        --lake ... --warehouse ...
    python -m cabflow reports --warehouse <warehouse root>
    python -m cabflow all --input <trip files> --lookup ... --shapes ... --lake ... --warehouse ...

Trip inputs are folders of published monthly files, or tables that carry source_file and
landed_at columns. The Spark session comes from the environment (spark-submit settings).
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from cabflow.plans import loading, monthly, warehouse
from cabflow.session import use_utc
from cabflow.sources import lake
from cabflow.sources.trip_files import read_trip_files


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cabflow")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("monthly-load", help="land, clean, publish and upsert one month's delivery")
    load.add_argument("--month", required=True)
    load.add_argument("--input", required=True)
    load.add_argument("--lake", required=True)
    load.add_argument("--warehouse", required=True)
    load.add_argument("--landed-at", default=None)
    back = sub.add_parser("backfill", help="clean and publish a range of months in one job")
    back.add_argument("--start", required=True)
    back.add_argument("--end", required=True)
    back.add_argument("--input", required=True)
    back.add_argument("--lake", required=True)
    back.add_argument("--warehouse", required=True)
    back.add_argument("--run-id", default=None)
    text = sub.add_parser("csv-load", help="clean and publish the months of CSV trip files")
    text.add_argument("--input", required=True)
    text.add_argument("--lake", required=True)
    dim = sub.add_parser("dimension", help="land the zone files and load the location dimension")
    for name in ("--lookup", "--shapes", "--lake", "--warehouse"):
        dim.add_argument(name, required=True)
    rep = sub.add_parser("reports", help="rebuild the five stored reports")
    rep.add_argument("--warehouse", required=True)
    rep.add_argument("--day-tz", default="UTC")
    everything = sub.add_parser("all", help="load all published files and rebuild the reports")
    for name in ("--input", "--lookup", "--shapes", "--lake", "--warehouse"):
        everything.add_argument(name, required=True)
    args = parser.parse_args(argv)

    spark = use_utc(SparkSession.builder.appName(f"cabflow-{args.command}").getOrCreate())
    if args.command == "monthly-load":
        landed = dt.datetime.fromisoformat(args.landed_at) if args.landed_at else None
        raw = read_trip_files(spark, args.input)
        loading.load_delivery(spark, raw, args.month, args.lake, args.warehouse, landed)
    elif args.command == "backfill":
        raw = read_trip_files(spark, args.input)
        loading.backfill_warehouse(spark, raw, args.lake, args.warehouse, args.start, args.end, args.run_id)
    elif args.command == "csv-load":
        monthly.load_csv_months(spark, args.input, args.lake).groupBy("source_month").count().orderBy("source_month").show()
    elif args.command == "dimension":
        loading.load_dimension(spark, args.lookup, args.shapes, args.lake, args.warehouse)
    elif args.command == "all":
        loading.load_files_to_reports(spark, args.input, args.lookup, args.shapes, args.lake, args.warehouse).show()
    else:
        fact = warehouse.read_fact(spark, args.warehouse)
        dim = lake.read_table(spark, warehouse.wh_path(args.warehouse, warehouse.DIM))
        warehouse.refresh_reports(spark, fact, dim, args.warehouse, args.day_tz).show()


if __name__ == "__main__":
    main()
