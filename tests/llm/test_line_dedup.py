import hashlib
from collections import defaultdict

from cabflow.llm.line_dedup import LineRuns, clean_batch, drop_repeated_lines, line_hashes, repeated_line_report
from cabflow.llm.tables import with_row_key
from tests.llm.rows import ODD_TEXTS, documents, table, with_clashing_columns


def brute_force(rows):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(lower)
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == doc_id]
        digest = hashlib.sha256("\n".join(kept).encode()).hexdigest()
        out[doc_id] = (len(lines), len(lines) - len(kept), digest)
    return out


def test_equals_brute_force_on_all_documents(spark, sf001):
    expected = brute_force([(r["doc_id"], r["text"]) for r in table(sf001, "documents")])
    found = {r[0]: tuple(r[1:]) for r in repeated_line_report(spark, sf001).collect()}
    assert found == expected
    assert sum(n for _, n, _ in expected.values()) > 0


def test_ties_case_spaces_and_lengths(spark):
    line = "All rights of this page are reserved"
    texts = [f"one\n{line}\n{line}", f"  {line.upper()}\t", f"{line}\r\nÉtait", "short\nline", "short\nline", "short", *ODD_TEXTS]
    docs = with_clashing_columns(documents(spark, texts))
    found = {r["_id"]: (r["_lines"], r["_dropped"], r["_kept"]) for r in drop_repeated_lines(docs).collect()}
    assert found[0] == (3, 2, "one")
    assert found[1] == (1, 1, "")
    assert found[2] == (2, 0, texts[2])
    assert all(found[i][2] == (t or "") for i, t in enumerate(texts) if i > 2)


def test_repeated_rows_null_ids_and_empty_table(spark):
    line = "the same long line in every document"
    docs = documents(spark, [line] * 4)
    twice = docs.union(docs).union(docs.selectExpr("cast(null as bigint)", "text", "lang", "source", "n_chars"))
    found = sorted((r["_id"], r["_dropped"]) for r in drop_repeated_lines(twice).collect())
    assert [n for _, n in found] == [1] * 10 + [0, 0]
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_runs_are_merged_by_level(spark, tmp_dir):
    runs = LineRuns(spark, f"{tmp_dir}/runs", fanout=2)
    for first in range(0, 50, 10):
        runs.add(line_hashes(with_row_key(documents(spark, ["a line that every batch has"] * 10, first)), 20))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert [(r["_docs"], r["_keeper"]) for r in runs.keys().collect()] == [(50, 49)]


def test_later_batches_know_the_earlier_ones(spark, tmp_dir):
    texts = [f"line number {i % 7} of all documents\nline number {i} of its own text" for i in range(30)]
    for first in (0, 10, 20):
        # A new list each time, as in another session.
        runs = LineRuns(spark, f"{tmp_dir}/runs", fanout=2)
        found = sorted(tuple(r) for r in clean_batch(documents(spark, texts[first : first + 10], first), runs).collect())
        whole = drop_repeated_lines(documents(spark, texts[: first + 10])).where(f"_id >= {first}").collect()
        assert found == sorted(tuple(r) for r in whole)
    assert runs.batches == 3


def test_text_of_very_many_lines(spark):
    # Made up for the test: a hundred thousand shared lines, every second one also in a later document.
    lines = [f"shared line number {i} of the text" for i in range(100_000)]
    docs = documents(spark, ["\n".join(lines)] * 2 + ["\n".join(lines[::2])])
    found = {r["_id"]: (r["_lines"], r["_dropped"], r["_kept"]) for r in drop_repeated_lines(docs).collect()}
    assert found[0] == (100_000, 50_000, "\n".join(lines[1::2]))
    assert found[2] == (50_000, 0, "\n".join(lines[::2]))
