"""Writes that fail or are killed half-way keep the old rows readable."""

import datetime as dt

import pytest

from cabflow.functions import timeparts
from cabflow.operators import graph
from cabflow.sources import lake

JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def months(spark, *rows):
    return spark.createDataFrame(rows, "n int, month date")


def stored(spark, table):
    return sorted(r["n"] for r in lake.read_table(spark, table).collect())


@pytest.fixture()
def partitioned(spark, tmp_dir):
    table = f"{tmp_dir}/trips"
    lake.replace_partitions(spark, months(spark, (1, JAN), (2, FEB)), table, "month", [JAN, FEB])
    return table


@pytest.mark.parametrize("failing", [1, 2, 3, 4])
def test_failed_rename_keeps_every_month(spark, partitioned, monkeypatch, failing):
    plain, calls = lake.rename, []

    def rename(*args):
        calls.append(args)
        if len(calls) == failing:
            raise OSError("made to fail")
        plain(*args)

    new = months(spark, (10, JAN), (20, FEB))
    monkeypatch.setattr(lake, "rename", rename)
    with pytest.raises(OSError):
        lake.replace_partitions(spark, new, partitioned, "month", [JAN, FEB])
    assert stored(spark, partitioned) == ([1, 2] if failing < 3 else [2, 10])
    monkeypatch.setattr(lake, "rename", plain)
    lake.replace_partitions(spark, new, partitioned, "month", [JAN, FEB])
    assert stored(spark, partitioned) == [10, 20]


@pytest.mark.parametrize("killed", [[JAN], [JAN, FEB]])
def test_killed_swap_reads_on_and_is_restored(spark, partitioned, killed):
    for m in killed:
        lake.rename(spark, lake.partition_dir(partitioned, "month", m), lake.partition_dir(f"{partitioned}/_trash/run", "month", m))
    assert stored(spark, partitioned) == [1, 2]
    lake.replace_partitions(spark, months(spark, (20, FEB)), partitioned, "month", [FEB])
    assert stored(spark, partitioned) == [1, 20]


def test_killed_table_replacement(spark, tmp_dir):
    table = f"{tmp_dir}/zones"
    lake.replace_table(spark, spark.range(1).selectExpr("1 n"), table)
    lake.rename(spark, table, f"{tmp_dir}/_trash-zones-run")
    assert stored(spark, table) == [1] and lake.table_exists(spark, table)
    lake.replace_table(spark, lake.read_table(spark, table).selectExpr("n + 1 n"), table)
    assert stored(spark, table) == [2]


def test_only_yellow_files_have_a_month(spark):
    names = ["yellow_tripdata_2021-01.parquet", "green_tripdata_2021-01.parquet", "x_yellow_tripdata_2021-01.parquet", None]
    df = spark.createDataFrame([(n,) for n in names], "f string")
    assert [r[0] for r in df.select(timeparts.file_month(df.f)).collect()] == [dt.date(2021, 1, 1), None, None, None]


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(1500).selectExpr("id src", "id + 1 dst", "1D w")
    assert {r["component_id"] for r in graph.connected_components(edges).collect()} == {0}
