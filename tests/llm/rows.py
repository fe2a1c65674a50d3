"""Small document tables for the operator tests; all texts are made up for the test."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"

ODD_TEXTS = [None, "", " ", "\n\n", "a", "ß", "日本語のテキスト", "x" * 5000, "word " * 3000, "tab\tand\r\nreturn", "\x00 nul", "á ë 👍🏽"]


def documents(spark, texts, first_id=0):
    """One document per text; ids count up from ``first_id``."""
    rows = [(first_id + i, t, None, None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def with_clashing_columns(docs):
    """Extra columns under names that the operators use inside."""
    from pyspark.sql import functions as F

    return docs.withColumns({c: F.lit("extra") for c in ("_id", "_hash", "_text", "key", "size", "shard", "score")})
