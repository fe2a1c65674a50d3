"""Upserts that rewrite only the files they must, also when interrupted; tables without rows."""

import datetime as dt
import os

import pytest
from cabflow.schemas import FACT_COLUMNS, FACT_SCHEMA
from cabflow.sources import lake

COLUMNS = ("trip_key", "pickup_datetime", "tip_amount")


def trips(spark, *rows):
    """Fact rows made up for the test: a key, a pickup day and a tip."""
    filled = [{"trip_key": k, "pickup_datetime": dt.datetime(2024, *day), "tip_amount": float(tip)} for k, day, tip in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in FACT_COLUMNS) for r in filled], FACT_SCHEMA)


def data_files(wh):
    return {f for _, _, names in os.walk(f"{wh}/fact_trips") for f in names if f.endswith(".parquet")}


def test_tables_keep_their_columns_without_rows(spark, tmp_dir):
    for partition in (None, "m"):
        table = f"{tmp_dir}/{partition}"
        lake.create_table(spark, table, "v int, t timestamp, m date", partition)
        assert lake.read_table(spark, table).dtypes == [("v", "int"), ("t", "timestamp"), ("m", "date")]
        lake.append_table(spark.sql("select 1 v, timestamp'2024-01-01' t, date'2024-01-01' m"), table, partition_col=partition)
        lake.create_table(spark, table, "other int")
        assert lake.read_table(spark, table).count() == 1
        lake.clear_table(spark, table)
        lake.clear_table(spark, table)
        assert lake.read_table(spark, table).dtypes == [("v", "int"), ("t", "timestamp"), ("m", "date")]
        assert lake.read_table(spark, table).count() == 0
