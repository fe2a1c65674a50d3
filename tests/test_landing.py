"""Landing reference files, typed CSV loads and column operators."""

from __future__ import annotations

import os

from pyspark.sql import types as T

from cabflow.schemas import RAW_COLUMNS, RAW_TYPES
from cabflow.sources import lake


def test_create_table_is_empty_and_typed(spark, tmp_dir):
    path = os.path.join(tmp_dir, "t")
    lake.create_table(spark, path, "k int, v string")
    lake.create_table(spark, path, "k int, v string")
    df = spark.read.parquet(path)
    assert df.count() == 0 and df.dtypes == [("k", "int"), ("v", "string")]
