"""Shared steps of the operators: reading tables, storing intermediate results, row identity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.session import new_work_dir

#: Stands for a null id where rows are joined on it; smaller than every real id.
NO_ID = -(2**63)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back: later steps read the stored
    rows, whatever happens to the executors that computed them."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_or_lowest(doc_id: Column) -> Column:
    return F.coalesce(doc_id.cast("bigint"), F.lit(NO_ID))


def with_row_key(docs: DataFrame, *carried: Column) -> DataFrame:
    """``docs`` reduced to ``_id``, ``_hash``, ``_text`` and the ``carried`` columns. Id and text
    hash together name a row, so ids that repeat with other texts stay apart; fully equal rows
    share their result."""
    return docs.select(
        id_or_lowest(F.col("doc_id")).alias("_id"),
        F.xxhash64(F.col("text")).alias("_hash"),
        F.coalesce(F.col("text"), F.lit("")).alias("_text"),
        *carried,
    )


def real_id(column: Column) -> Column:
    return F.when(column != NO_ID, column)
