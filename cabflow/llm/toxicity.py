"""Toxicity scores from a factorization machine over hashed terms.

Words are hashed into a fixed space. The terms most associated with the label are chosen from
their document counts (two fixed-size vectors), and a factorization machine learns a weight for
each and an interaction for every pair, which additive weights miss. Learning and scoring are
Spark ML: no Python runs on the executors.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, SQLTransformer, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.labelled import SAMPLE_ROWS, held_out, training_rows
from cabflow.llm.tables import read, stored

HASHED_TERMS = 1 << 18
#: Texts of one label, none a near copy of another, that must hold a term. A share of all rows
#: would leave out the words of smaller languages.
MIN_TEXTS = 3
ASSOCIATION = 30.0
THRESHOLD = 0.5

#: Smallest hashes of a text's runs of five words in three orders: near copies share most.
SKETCH = r"""transform(array(split(text, '\\s+')), words -> transform(array(transform(
    sequence(1, greatest(size(words) - 4, 1)), i -> xxhash64(slice(words, i, 5)))), runs -> transform(
    array(0L, 6148914691236517205L, 3689348814741910323L), turn -> array_min(transform(runs, run -> run ^ turn))))[0])[0]"""

WORDS = r"SELECT *, split(lower(coalesce(text, '')), '[^\\p{L}]+') AS words FROM __THIS__"


def informative(counts: dict[float, np.ndarray], rows: dict[float, int]) -> list[int]:
    """Hashed terms whose presence goes with the label: in at least ``MIN_TEXTS`` texts of either
    label and with a chi-squared statistic of at least ``ASSOCIATION``; the strongest if none."""
    a, b = counts[1.0], counts[0.0]
    c, d = rows[1.0] - a, rows[0.0] - b
    known = np.maximum(a, b) >= MIN_TEXTS
    chi = (rows[0.0] + rows[1.0]) * (a * d - b * c) ** 2 / np.maximum((a + b) * (c + d) * rows[0.0] * rows[1.0], 1) * known
    return np.flatnonzero(chi >= min(ASSOCIATION, chi.max())).tolist() if chi.any() else [0]


def without_near_copies(rows: DataFrame) -> DataFrame:
    """One of the ``rows`` of each label that share an entry of their ``sketch``. Terms of a text
    that was copied often would only retell which copies were labelled."""
    kept = rows.select("label", "digest", "sketch")
    for i in range(3):
        kept = kept.groupBy("label", F.col("sketch")[i]).agg(F.min(F.struct("digest", "sketch")).alias("first")).select("label", "first.*")
    return rows.join(kept, ["label", "digest"], "left_semi")


def learn(training: DataFrame) -> PipelineModel | None:
    """A model of ``training`` (``text``, ``label``); None if it lacks one of the two labels."""
    words = SQLTransformer(statement=WORDS)
    hashed = HashingTF(numFeatures=HASHED_TERMS, inputCol="words", outputCol="terms")
    texts = training.withColumn("text", F.coalesce("text", F.lit(""))).groupBy("text").agg(F.max("label").alias("label"))
    terms = hashed.transform(words.transform(texts))
    rows = stored(terms.select("terms", "label", F.xxhash64("text").alias("digest"), F.expr(SKETCH).alias("sketch")), "toxicity-terms")
    by_label = without_near_copies(rows).groupBy("label").agg(F.count(F.lit(1)), Summarizer.numNonZeros(F.col("terms"))).collect()
    if len(by_label) < 2:
        return None
    chosen = informative({r[0]: r[2].toArray() for r in by_label}, {r[0]: r[1] for r in by_label})
    slicer = VectorSlicer(inputCol="terms", outputCol="features", indices=chosen)
    machine = FMClassifier(factorSize=2, maxIter=60, stepSize=0.25, tol=0.0, seed=7)
    features = stored(slicer.transform(rows).select("features", "label").coalesce(1), "toxicity-features")
    model = machine.fit(features.cache())
    features.unpersist()
    return PipelineModel([words, hashed, slicer, model])


def score(docs: DataFrame, labels: DataFrame, corpus: DataFrame | None = None, max_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` with ``toxicity``, the probability (0 to 1) that a row's text is toxic.

    The model learns from at most ``max_rows`` labelled rows of ``corpus`` (``docs`` if not
    given). Null text counts as empty and gets the score of a text without known terms. Equal
    texts with different labels count as toxic. A column ``toxicity`` that ``docs`` already has
    is replaced. If the labels hold only one class or none, every score is 0."""
    model = learn(training_rows(docs if corpus is None else corpus, labels, "toxic", max_rows))
    if model is None:
        return docs.withColumn("toxicity", F.lit(0.0))
    packed = docs.select(F.struct(*docs.columns).alias("row"), F.col("text"))
    scored = model.transform(packed).select(*(f"row.`{c}`" for c in docs.columns if c != "toxicity"), vector_to_array("probability")[1].alias("toxicity"))
    return scored


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents; ``held_out`` marks rows that the model never learns from."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return score(docs, read(spark, folder, "labels")).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )
