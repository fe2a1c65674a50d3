import numpy as np

from cabflow.llm.toxicity import SKETCH, score, toxicity_scores, without_near_copies
from tests.llm.rows import ODD_TEXTS, documents, table, with_clashing_columns


def labels(spark, toxic):
    return spark.createDataFrame([(i, 1, t) for i, t in enumerate(toxic)], "doc_id bigint, quality int, toxic int")


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    known = {r["doc_id"]: r["toxic"] for r in table(folder, "labels")}
    lang = {r["doc_id"]: r["lang"] for r in table(folder, "documents")}
    rows = [r for r in toxicity_scores(spark, folder).collect() if r["held_out"] and r["doc_id"] in known]
    for language, least in {"en": 0.88, "de": 0.8, "fr": 0.8, "es": 0.8}.items():
        truth, said = np.array([[known[r["doc_id"]], r["predicted"]] for r in rows if lang[r["doc_id"]] == language]).T
        assert said[truth == 1].mean() > least, language
        assert said[truth == 0].mean() < 0.005, language


def test_near_copies_count_once(spark):
    # Made up for the test: one long text with its last word changed, and two others.
    long = " ".join(f"w{i}" for i in range(300))
    texts = [*(f"{long} end{i}" for i in range(20)), "a short text", "one more short text of seven words"]
    rows = documents(spark, texts).selectExpr("1.0D AS label", "xxhash64(text) AS digest", f"{SKETCH} AS sketch")
    assert without_near_copies(rows).count() == 3


def test_pairs_of_terms_and_odd_rows(spark):
    # Made up for the test: neither word alone is toxic, only both together. The numbers keep texts apart.
    kinds = ["you fool there", "my friend here", "you friend here", "my fool there"]
    train = documents(spark, [f"{kinds[i % 4]} {i}" for i in range(600)])
    marks = labels(spark, [int(i % 4 == 0) for i in range(600)])
    docs = with_clashing_columns(documents(spark, [*kinds, *ODD_TEXTS], 1000))
    rows = {r["doc_id"]: r["toxicity"] for r in score(docs, marks, train).collect()}
    assert rows[1000] > 0.5 > max(rows[1001], rows[1002], rows[1003])
    assert len(rows) == 4 + len(ODD_TEXTS) and all(0 <= s <= 1 for s in rows.values())


def test_no_labels_or_no_documents(spark):
    docs = documents(spark, ["a text", None])
    assert [r["toxicity"] for r in score(docs, labels(spark, [])).collect()] == [0.0, 0.0]
    assert score(docs.limit(0), labels(spark, [0, 1, 1]), docs).count() == 0
