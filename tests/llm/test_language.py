import itertools
import random

import numpy as np

from cabflow.llm import language
from cabflow.llm.labelled import share_limit
from cabflow.llm.language import document_languages, identify, learn, viterbi
from tests.llm.rows import ODD_TEXTS, documents, table, with_clashing_columns


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    known = {r["doc_id"]: r["lang"] for r in table(folder, "documents")}
    rows = [r for r in document_languages(spark, folder).collect() if r["held_out"]]
    assert np.mean([r["lang_pred"] == known[r["doc_id"]] for r in rows]) > 0.99


def test_viterbi_finds_the_best_sequence():
    rng = np.random.default_rng(3)
    lengths = np.array([6, 6, 4, 1])
    scores = rng.normal(size=(lengths.sum(), 3)) * 3
    starts = np.cumsum(lengths) - lengths
    found = viterbi(scores, starts, lengths, 2.0)
    for start, n in zip(starts, lengths, strict=True):
        value = lambda path: sum(scores[start + i, s] for i, s in enumerate(path)) - 2.0 * np.count_nonzero(np.diff(path))
        best = max(map(value, itertools.product(range(3), repeat=int(n))))
        assert np.isclose(value(tuple(found[start : start + n])), best)


def test_mixed_scripts_and_odd_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    russian = documents(spark, ["это простой русский текст о погоде и природе"] * 30, 10_000)
    model = learn(docs.union(russian.selectExpr("doc_id", "text", "'ru' lang", "source", "n_chars")))
    english = docs.where("lang = 'en' and length(text) > 300").first()["text"].split()[:20]
    mixed = " ".join(english) + " русский текст о погоде и простой природе"
    rows = {r["doc_id"]: r for r in identify(with_clashing_columns(documents(spark, [mixed, "½ 12", *ODD_TEXTS])), model).collect()}
    assert [s["lang"] for s in rows[0]["spans"]] == ["en", "ru"]
    assert rows[0]["lang_pred"] == "en" and 0.5 < rows[0]["score"] < 1
    assert all(rows[i]["lang_pred"] == "und" and rows[i]["score"] == 0 for i in (1, 2, 3, 4, 5))
    assert len(rows) == 2 + len(ODD_TEXTS)
    assert identify(docs.limit(0), model).count() == 0
    assert {r["lang_pred"] for r in identify(docs, learn(docs.limit(0))).collect()} == {"und"}


def test_small_language_keeps_its_trigrams(spark, monkeypatch):
    # Made up for the test: one language with thousands of trigrams beside one with a few documents.
    rng = random.Random(1)
    large = [" ".join("".join(rng.choices("abcdefghijklmnopqrs", k=7)) for _ in range(40)) for _ in range(300)]
    small = ["tuvwx wxtuv vwxtu " * 3] * 5
    docs = documents(spark, large + small).selectExpr("doc_id", "text", "if(doc_id < 300, 'large', 'small') lang")
    monkeypatch.setattr(language, "TRIGRAMS", 100)
    found = identify(documents(spark, ["tuvwx vwxtu wxtuv"]), learn(docs)).first()
    assert found["lang_pred"] == "small"


def test_no_share_rounds_to_none():
    for rows in (10**10, 10**13):
        assert share_limit(2_000, rows) > 0
