"""Remove lines that many documents share, with levelled sorted runs of line hashes.

A *run* is a stored table of line keys, sorted by key hash: in how many documents of its
batches the key occurs, and the largest document id that holds it. Every batch of documents
adds one run at level 0. When a level holds ``fanout`` runs, they are merged into one run of
the next level, so a corpus of n batches keeps O(log n) runs and each key is rewritten
O(log n) times. The list of runs is stored with them, so the next batch can come in another
session: it adds its run, and a merge anti-join of its line hashes with all runs leaves the lines
that stay.

All steps are DataFrame functions. Line texts never leave the scan: only hashes are shuffled,
and a key that a third of all documents hold is counted per document first, then summed with
map-side partial sums.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.tables import id_or_lowest, read, real_id, stored, with_row_key
from cabflow.session import new_work_dir
from cabflow.sources import lake

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: ASCII white space, stripped at both ends of a line.
SPACE = " \t\n\x0b\x0c\r"
KEY = ["_k1", "_k2"]


def line_key(line: Column) -> Column:
    """The line without white space at its ends, with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACE)), UPPER, UPPER.lower())


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per document row and distinct key of at least ``min_chars`` code points:
    96 bits of hash and the positions of its lines. ``docs`` comes from ``with_row_key``."""
    lines = docs.select("_id", "_hash", F.posexplode(F.split("_text", "\n")).alias("_at", "_line"))
    keys = lines.select("_id", "_hash", "_at", line_key(F.col("_line")).alias("_key"))
    return keys.where(F.char_length("_key") >= min_chars).select(
        "_id", "_hash", "_at", F.xxhash64("_key").alias("_k1"), F.hash("_key").alias("_k2")
    )


class LineRuns:
    """The levelled runs of a growing corpus, kept under ``root``; those that are there already
    are taken up again. Every batch writes a new list of runs, and the latest counts: a batch that
    was stopped half-way can be added again."""

    def __init__(self, spark: SparkSession, root: str, fanout: int = 4):
        self.spark, self.root, self.fanout = spark, root.rstrip("/"), fanout
        lists = [int(n[5:-5]) for n in lake.list_names(spark, f"{self.root}/lists") if n.startswith("runs-") and n.endswith(".json")]
        self.batches = max(lists, default=0)
        self.levels: list[list[str]] = json.loads(lake.read_text(spark, self._list(self.batches)) or "[[]]")

    def _list(self, batches: int) -> str:
        return f"{self.root}/lists/runs-{batches}.json"

    def _write(self, run: DataFrame, level: int) -> None:
        name = f"level={level}/run-{uuid.uuid4().hex}"
        run.sortWithinPartitions(*KEY).write.parquet(f"{self.root}/{name}")
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(name)

    def add(self, lines: DataFrame) -> None:
        """Add one batch of ``line_hashes`` as a run. A document id belongs to one batch."""
        per_document = lines.groupBy(*KEY, "_id").agg(F.lit(1).alias("_one"))
        run = per_document.groupBy(*KEY).agg(F.count("_one").alias("_docs"), F.max("_id").alias("_keeper"))
        self._write(run, 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            merged = self._merged(self.levels[level])
            self._write(merged, level + 1)
            self.levels[level] = []
            level += 1
        self.batches += 1
        lake.write_text(self.spark, self._list(self.batches), json.dumps(self.levels))

    def _merged(self, names: list[str]) -> DataFrame:
        runs = self.spark.read.parquet(*(f"{self.root}/{name}" for name in names))
        return runs.groupBy(*KEY).agg(F.sum("_docs").alias("_docs"), F.max("_keeper").alias("_keeper"))

    def keys(self) -> DataFrame:
        """Every key of all runs with its document count and largest document id."""
        return self._merged([p for level in self.levels for p in level])


def id_ranges(docs: DataFrame, parts: int) -> list[DataFrame]:
    """``docs`` in ``parts`` equal ranges of document ids; null ids are in the first."""
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    if high is None:
        return [docs]
    doc_id, edges = F.col("doc_id"), [low + (high - low) * i // parts for i in range(1, parts)]
    first, last = docs.where(doc_id.isNull() | (doc_id <= edges[0])), docs.where(doc_id > edges[-1])
    return [first, *(docs.where((doc_id > a) & (doc_id <= b)) for a, b in zip(edges, edges[1:], strict=False)), last]


def without_repeated(rows: DataFrame, lines: DataFrame, runs: LineRuns, min_docs: int) -> DataFrame:
    """``rows`` (from ``with_row_key``) without those of their ``lines`` that ``min_docs`` documents
    of all ``runs`` hold, one with a larger id among them."""
    # Stored, so that the join reads both sides as they are and can split the rows of a hot line.
    repeated = stored(runs.keys().where(F.col("_docs") >= min_docs), "repeated-lines")
    dropped = (
        lines.join(repeated, KEY)
        .where(F.col("_id") < F.col("_keeper"))
        .groupBy("_id", "_hash")
        .agg(F.sort_array(F.collect_set("_at")).alias("_drop"))
    )
    split = rows.join(dropped, ["_id", "_hash"], "left").withColumn("_split", F.split("_text", "\n"))
    # What stays is the lines between one dropped line and the next, so each line is copied once.
    before, after = F.concat(F.array(F.lit(-1)), "_drop"), F.concat("_drop", F.array(F.size("_split")))
    kept = F.flatten(F.zip_with(before, after, lambda a, b: F.slice("_split", a + 2, b - a - 1)))
    return split.select(
        "_id",
        "_hash",
        F.size("_split").cast("bigint").alias("_lines"),
        F.coalesce(F.size("_drop"), F.lit(0)).cast("bigint").alias("_dropped"),
        F.when(F.col("_drop").isNull(), F.col("_text")).otherwise(F.array_join(kept, "\n")).alias("_kept"),
        *(c for c in rows.columns if c not in ("_id", "_hash", "_text")),
    )


def clean_batch(docs: DataFrame, runs: LineRuns, *carried: Column, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Add a new batch of documents to ``runs`` and return it as ``drop_repeated_lines`` would if
    it had seen this batch and all before it. A document belongs to one batch."""
    lines = stored(line_hashes(with_row_key(docs), min_chars), "lines")
    runs.add(lines)
    return without_repeated(with_row_key(docs, *carried), lines, runs, min_docs)


def drop_repeated_lines(
    docs: DataFrame, *carried: Column, min_chars: int = 20, min_docs: int = 3, batches: int = 4, fanout: int = 3
) -> DataFrame:
    """Per row of ``docs``: ``_id``, ``_hash``, ``_lines`` (count before), ``_dropped``, the
    remaining text ``_kept`` and the ``carried`` columns.

    A line goes if its key has ``min_chars`` code points or more, ``min_docs`` documents hold
    it, and a document with a larger id holds it too. The corpus is indexed in ``batches``
    ranges of document ids, one run each; only then are the counts final and the lines dropped.

    Null or empty text is one empty line and stays. Rows with the same id count as one
    document; a null id counts as the smallest. A text may have any number of lines; its lines
    are looked at once. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    root = new_work_dir(spark, "lines")
    runs = LineRuns(spark, f"{root}/runs", fanout)
    for k, batch in enumerate(id_ranges(docs, batches)):
        path = f"{root}/lines/batch={k}"
        line_hashes(with_row_key(batch), min_chars).write.parquet(path)
        runs.add(spark.read.parquet(path))
    lines = spark.read.parquet(f"{root}/lines").drop("batch")
    return without_repeated(with_row_key(docs, *carried), lines, runs, min_docs)


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts before and after removal, and a digest of what stays, per document."""
    out = drop_repeated_lines(read(spark, folder, "documents"))
    return out.select(
        real_id(F.col("_id")).alias("doc_id"),
        F.col("_lines").alias("n_lines"),
        F.col("_dropped").alias("n_dropped"),
        F.sha2("_kept", 256).alias("kept_sha256"),
    )
