import random

import numpy as np

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors

from cabflow.llm.quality import FlatTrees, quality_scores, score
from tests.llm.rows import ODD_TEXTS, documents, table, with_clashing_columns


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    known = {r["doc_id"]: r["quality"] for r in table(folder, "labels")}
    rows = [r for r in quality_scores(spark, folder).collect() if r["held_out"] and r["doc_id"] in known]
    truth, said = np.array([[known[r["doc_id"]], r["predicted"]] for r in rows]).T
    assert said[truth == 1].mean() > 0.99
    assert said[truth == 0].mean() < 0.05


def test_odd_rows(spark):
    # Made up for the test: words of letters or of signs, in texts and words of any length.
    rng = random.Random(4)
    made = lambda signs: " ".join("".join(rng.choices(signs, k=rng.randrange(1, 9))) for _ in range(rng.randrange(3, 60)))
    train = documents(spark, [made("abcdefghij") if i % 2 else made("$#!*") for i in range(400)])
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(400)], "doc_id bigint, quality int, toxic int")
    docs = with_clashing_columns(documents(spark, ["other words in some text " * 3, "### $$$ !!!" * 3, *ODD_TEXTS], 1000))
    rows = {r["doc_id"]: r["quality"] for r in score(docs, labels, train).collect()}
    assert rows[1000] > 0.5 > rows[1001]
    assert len(rows) == 2 + len(ODD_TEXTS) and all(0 <= s <= 1 for s in rows.values())
    assert score(docs.limit(0), labels, train).count() == 0
    assert {r["quality"] for r in score(docs, labels.limit(0), train).collect()} == {1.0}
    assert score(docs.withColumn("quality", docs.text), labels, train).where("quality between 0 and 1").count() == len(rows)


def test_flat_trees_equal_the_fitted_ones(spark):
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(500, 5)).round(1)
    labels = (rows[:, 0] * rows[:, 1] + rows[:, 2] > 0).astype(float)
    table = spark.createDataFrame([(Vectors.dense(r), float(y)) for r, y in zip(rows, labels)], ["features", "label"])
    model = GBTClassifier(maxIter=8, maxDepth=4, seed=1).fit(table)
    found = FlatTrees([t.toDebugString for t in model.trees], model.treeWeights).probability(rows)
    assert np.allclose(found, [r["probability"][1] for r in model.transform(table).collect()])
