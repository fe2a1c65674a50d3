"""Document quality from histogram gradient-boosted trees over text statistics.

Every text is reduced to a dozen statistics of its bytes and words. Spark ML grows the trees on
a bounded labelled sample (it bins each statistic into histograms); the trees are then laid out
in flat arrays, which numpy walks for a whole batch of documents at once.
"""

from __future__ import annotations

import re
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from cabflow.llm.labelled import SAMPLE_ROWS, held_out, training_rows
from cabflow.llm.tables import read, stored

THRESHOLD = 0.3

#: Byte classes whose shares of the text are statistics.
CLASSES = [b"0123456789", b" ", b"\n", b".,;:", b"!?", b"|", b"#$%&*+=<>@^_~\\/{}[]", bytes(range(32)), bytes(range(128, 256))]
CLASS_OF_BYTE = np.array([[b in c for c in CLASSES] for b in range(256)], float)


def statistics(text: str | None) -> np.ndarray:
    """Shares of byte classes, and of words that are distinct, repeat the word before them or
    are in capitals; word length and text length."""
    data = (text or "").encode()
    words = (text or "").split()
    n = max(1, len(words))
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ CLASS_OF_BYTE / max(1, len(data))
    repeats = sum(map(eq, words, islice(words, 1, None)))
    capitals = sum(map(str.isupper, words))
    return np.array([*shares, len(set(words)) / n**0.8, repeats / n, capitals / n, len(data) / n, np.log1p(len(data))])


@F.pandas_udf(ArrayType(DoubleType()))
def statistics_of(texts: pd.Series) -> pd.Series:
    return texts.map(statistics)


class FlatTrees:
    """Trees in arrays over all nodes: a node tests ``feature <= threshold`` and goes on at
    ``left`` or ``right``; a leaf leads to itself and holds its weighted ``value``."""

    def __init__(self, trees: list[str], weights: list[float]):
        self.nodes: list[list[float]] = []
        self.roots, self.depth = [], 0
        for text, weight in zip(trees, weights, strict=True):
            lines = iter(line.strip() for line in text.splitlines()[1:] if line.strip())
            self.roots.append(self._add(lines, weight, 0))
        feature, threshold, left, right, value = np.array(self.nodes).T
        self.feature, self.left, self.right = (x.astype(int) for x in (feature, left, right))
        self.threshold, self.value = threshold, value

    def _add(self, lines, weight: float, depth: int) -> int:
        """Append the subtree that the next lines of Spark's description hold."""
        line, at = next(lines), len(self.nodes)
        self.depth = max(self.depth, depth)
        self.nodes.append([0, 0, at, at, 0])
        if line.startswith("Predict"):
            self.nodes[at][4] = weight * float(line.split(":")[1])
        else:
            feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
            left = self._add(lines, weight, depth + 1)
            next(lines)
            self.nodes[at] = [int(feature), float(threshold), left, self._add(lines, weight, depth + 1), 0]
        return at

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        node = np.tile(self.roots, (len(rows), 1))
        for _ in range(self.depth):
            lower = np.take_along_axis(rows, self.feature[node], 1) <= self.threshold[node]
            node = np.where(lower, self.left[node], self.right[node])
        return 1 / (1 + np.exp(-2 * self.value[node].sum(1)))


def learn(training: DataFrame) -> FlatTrees | None:
    """Trees for ``training`` (``text``, ``label``); None if it lacks one of the two labels."""
    rows = training.select(array_to_vector(statistics_of("text")).alias("features"), "label")
    rows = stored(rows, "quality-statistics").coalesce(4).cache()
    try:
        if rows.select("label").distinct().count() < 2:
            return None
        model = GBTClassifier(maxIter=20, maxDepth=4, maxBins=64, stepSize=0.3, seed=7).fit(rows)
        return FlatTrees([t.toDebugString for t in model.trees], model.treeWeights)
    finally:
        rows.unpersist()


def score(docs: DataFrame, labels: DataFrame, corpus: DataFrame | None = None, max_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` with ``quality``, the probability (0 to 1) that a row's text is worth keeping.

    The trees learn from at most ``max_rows`` labelled rows of ``corpus`` (``docs`` if not
    given). Null text counts as empty, repeated rows get equal scores, and a column ``quality``
    that ``docs`` already has is replaced. Without both labels every score is 1."""
    trees = learn(training_rows(docs if corpus is None else corpus, labels, "quality", max_rows))
    if trees is None:
        return docs.withColumn("quality", F.lit(1.0))

    @F.pandas_udf("double")
    def quality(texts: pd.Series) -> pd.Series:
        return pd.Series(trees.probability(np.stack([statistics(t) for t in texts])) if len(texts) else [], dtype=float)

    return docs.withColumn("quality", quality("text"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents; ``held_out`` marks rows that the trees never learn from."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return score(docs, read(spark, folder, "labels")).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= THRESHOLD).cast("int").alias("predicted"),
    )
