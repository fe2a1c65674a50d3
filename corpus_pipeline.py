"""Prepare a document corpus for language-model training, stage by stage.

Each stage takes ``(spark, docs, folder)``, works on all rows that the stage before kept and
returns a DataFrame; ``folder`` holds the tables of labels and of benchmark items. ``run``
writes every stage's result to the shared work folder and hands it to the next stage as read
from there, so a lost executor never costs more than the stage that runs.

In every stage a null text counts as empty: it is not toxic, repeats no line, has no near
duplicate, leaks nothing and has no tokens. Rows without an id are documents of their own if
their texts differ. Further columns pass through unchanged, whatever their names, and an empty
table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm import bpe, decontamination, jaccard_join, line_dedup, toxicity
from cabflow.llm.tables import id_or_lowest, read, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    packed = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    scored = toxicity.score(packed, read(spark, folder, "labels"))
    return scored.where(F.col("toxicity") < toxicity.THRESHOLD).select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines that many documents share out of all but the newest; ``n_chars`` follows."""
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("row")
    found = line_dedup.drop_repeated_lines(docs, others, F.col("text").isNull().alias("no_text"))
    text = F.when(~F.col("no_text"), F.col("_kept"))
    n_chars = F.when(F.col("_dropped") > 0, F.char_length("_kept").cast("bigint")).otherwise(F.col("row.n_chars"))
    changed = {"text": text, "n_chars": n_chars}
    return found.select(*(changed.get(c, F.col(f"row.{c}")).alias(c) for c in docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares four fifths of its
    five-word shingles. Rows with the same id and text are one document."""
    kept = jaccard_join.near_duplicates(docs).where("is_first").select("_id", "_hash")
    row = docs.select(F.struct(*docs.columns).alias("row"), id_or_lowest(F.col("doc_id")).alias("_id"), F.xxhash64("text").alias("_hash"))
    return row.join(kept, ["_id", "_hash"], "left_semi").dropDuplicates(["_id", "_hash"]).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a copy of a benchmark item, exact or edited. Rows with the same
    id and text are one document."""
    found = decontamination.leaks(docs, read(spark, folder, "benchmark"))
    leaking = found.select(id_or_lowest(F.col("doc_id")).alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    row = docs.select(F.struct(*docs.columns).alias("row"), id_or_lowest(F.col("doc_id")).alias("_id"), F.xxhash64("text").alias("_hash"))
    return row.join(leaking, ["_id", "_hash"], "left_anti").select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, with digests of the ids and of the text they decode to."""
    return bpe.round_trip(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-pair encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
