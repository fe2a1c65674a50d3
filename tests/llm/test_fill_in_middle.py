import hashlib
import re

from pyspark.sql import functions as F

from cabflow.llm.fill_in_middle import Tokens, rearrange, rearranged_digests, restore
from tests.llm.rows import ODD_TEXTS, documents, table, with_clashing_columns


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plainly(doc_id, text, seed=1):
    """The same rearrangement over a list of all tokens."""
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    n = len(tokens)
    digest = sha(f"{seed}:{doc_id}")
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
    if h4 % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_whole_table_equals_a_plain_version(spark, sf001):
    texts = {r["doc_id"]: r["text"] or "" for r in table(sf001, "documents")}
    rows = rearranged_digests(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        *lengths, output = plainly(r["doc_id"], texts[r["doc_id"]])
        assert [*r[1:5]] == lengths
        assert (r["output_sha256"], r["restored_sha256"]) == (sha(output), sha(texts[r["doc_id"]]))


def test_borders_of_tokens_across_chunks():
    # Made up for the test: long words, texts without chunk borders, and characters of several bytes.
    for text in ("x" * 100_000, "ab1 " * 50_000, "é日👍a" * 9_000, "".join(f"word{i} of prose, " for i in range(9_000))):
        tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        found = Tokens(text.encode())
        assert len(found) == len(tokens)
        for k in {0, 1, len(tokens) // 3, len(tokens) - 1, len(tokens)}:
            assert text.encode()[: found.border(k)].decode() == "".join(tokens[:k])


def test_odd_rows(spark):
    # Made-up texts whose ends look like parts of the markers.
    texts = [*ODD_TEXTS, "holds <M> itself", *(f"<S {i} P> <{'<' * i}S>"[:-1] + " M> <P" for i in range(40))]
    docs = with_clashing_columns(documents(spark, texts))
    without_id = docs.withColumn("doc_id", F.lit(None).cast("bigint"))
    rows = rearrange(docs.union(docs).union(without_id)).withColumn("text", restore(F.col("form"), F.col("output"))).collect()
    assert sorted(r["text"] for r in rows) == sorted([t or "" for t in texts] * 3)
    assert {r["form"] for r in rows if r["text"] in ("", "holds <M> itself")} == {"plain"}
    assert rearrange(docs.limit(0)).count() == 0


def test_another_seed_cuts_elsewhere(spark):
    docs = documents(spark, ["one two three four five six seven eight nine ten"] * 50)
    assert all(r["output"] == plainly(r["doc_id"], "one two three four five six seven eight nine ten", 7)[4] for r in rearrange(docs, seed=7).collect())
