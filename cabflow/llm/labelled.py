"""Bounded samples of labelled documents for the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled rows that a classifier learns from, at most (in expectation, with little spread).
SAMPLE_ROWS = 20_000
#: Hash values that a sample takes its share of: so many that no share of a real table rounds to none.
SHARES = 10**15


def share_limit(wanted: int, rows: int) -> int:
    """The hash value, out of ``SHARES``, below which about ``wanted`` of ``rows`` fall."""
    return SHARES * wanted // rows


def held_out(doc_id: Column) -> Column:
    """One document in five is kept for measuring and never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def sampled(rows: DataFrame, key: str, max_rows: int = SAMPLE_ROWS) -> DataFrame:
    """All rows if there are ``max_rows`` or fewer, else those whose hashed key falls in the
    matching share. The same rows come out whatever the partitioning."""
    count = rows.count()
    if count <= max_rows:
        return rows
    share = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(SHARES))
    return rows.where(share < share_limit(max_rows, count))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, max_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``text`` and a double ``label`` (0 or 1) of a bounded sample of the labelled documents
    that are not held out. A document labelled more than once counts with its highest label.
    The sampled labels are few, so they travel to the texts and no text is shuffled."""
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max(label).cast("double").alias("label"))
    )
    return docs.select("doc_id", "text").join(F.broadcast(sampled(known, "doc_id", max_rows)), "doc_id").select("text", "label")
