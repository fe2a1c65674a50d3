import hashlib
import os
import re

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cabflow.llm.bpe import TOKENIZER_FILE
from tests.llm.rows import ODD_TEXTS, documents, table, with_clashing_columns


@pytest.fixture(scope="module")
def results(spark, sf001):
    """The input and every stage's result, as lists of rows."""
    docs, out = spark.read.parquet(f"{sf001}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES:
        out.append(docs)
        docs = corpus_pipeline.stored(stage(spark, docs, sf001), "test-stage")
    return [*out, docs]


def test_stages_keep_columns_and_only_drop_rows(results):
    columns = results[0].columns
    sizes = [df.count() for df in results]
    assert all(df.columns == columns for df in results[:-1])
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] == sizes[-2] and sizes[-1] > 0.5 * sizes[0]


def test_decisions_take_effect(results, sf001):
    start, mild, lines, single, clean, tokens = ({r["doc_id"]: r for r in df.collect()} for df in results)
    insult = re.compile(r"\b(idiot|moron|scum|trash)\b.*\b(idiot|moron|scum|trash|clown|loser)\b", re.S)
    assert any(insult.search(r["text"] or "") for r in start.values())
    assert not any(insult.search(r["text"] or "") for r in mild.values())
    assert all(r["n_chars"] == len(r["text"]) for i, r in lines.items() if r["text"] != start[i]["text"])
    texts = [r["text"] for r in single.values() if len((r["text"] or "").split()) > 0]
    assert len(texts) == len(set(texts))
    assert not any(b["text"] in (r["text"] or "") for r in clean.values() for b in table(sf001, "benchmark"))
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    assert all(tokens[i]["token_ids"] == library.encode(r["text"] or "", add_special_tokens=False).ids for i, r in list(clean.items())[:100])


def test_odd_and_empty_tables(spark, sf001):
    odd = documents(spark, ODD_TEXTS)
    odd = odd.union(odd).union(odd.selectExpr("cast(null as bigint)", "text", "lang", "source", "n_chars"))
    for docs in (odd, odd.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            docs = corpus_pipeline.stored(stage(spark, docs, sf001), "test-stage")
        kept = {r["decoded_sha256"] for r in docs.collect()}
        assert kept == ({hashlib.sha256((t or "").encode()).hexdigest() for t in ODD_TEXTS} if kept else set())
    assert not kept


def test_a_leak_takes_only_its_own_text(spark, sf001):
    leak = table(sf001, "benchmark")[0]["text"]
    # Made up for the test: rows without an id, and two texts under one id.
    rows = [(None, leak), (None, "a clean text of some words"), (5, f"{leak} again"), (5, "one more clean text of words")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, sf001).collect()
    assert {r["text"] for r in kept} == {rows[1][1], rows[3][1]}


def test_columns_of_any_name_pass_through(spark, sf001):
    docs = with_clashing_columns(documents(spark, ["one text of a few words", None, ""]))
    docs = docs.selectExpr("*", *(f"'kept' AS {c}" for c in ("toxicity", "row", "no_text", "label", "words", "component", "_lines", "_drop")))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, sf001)
        assert found.columns == docs.columns and sorted(map(str, found.collect())) == sorted(map(str, docs.collect()))
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf001).count() == 3
