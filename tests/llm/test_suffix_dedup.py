import hashlib
import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from cabflow.llm import suffix_dedup
from cabflow.llm.suffix_array import suffix_array
from cabflow.llm.suffix_dedup import remove_repeated_strings, repeated, repeated_string_report
from tests.llm.rows import ODD_TEXTS, documents, table, with_clashing_columns


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=60))
def test_suffix_array_equals_sorted_suffixes(text):
    assert suffix_array(np.array(text, int)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def brute_force(rows, length=200):
    """Bytes, removed bytes and runs, and digest of the rest, from a count of all strings."""
    texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    seen = Counter(hash(t[i : i + length]) for t in texts.values() for i in range(len(t) - length + 1))
    out = {}
    for doc_id, t in texts.items():
        kept, covered, spans, last = bytearray(), 0, 0, True
        for i, byte in enumerate(t):
            if i + length <= len(t) and seen[hash(t[i : i + length])] > 1:
                covered = i + length
            stays = i >= covered
            if stays:
                kept.append(byte)
            spans += last and not stays
            last = stays
        out[doc_id] = (len(t), len(t) - len(kept), spans, hashlib.sha256(kept).hexdigest())
    return out


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("ab \u4e00", min_size=3).map(str.encode), min_size=1, max_size=8), st.integers(3, 6))
def test_repeated_strings_of_a_task(texts, length):
    texts = [t for t in texts if len(t) >= length] or [b"abcabcabc"]
    strings = np.array([len(t) - length + 1 for t in texts])
    copies = np.arange(len(texts)) % 2 + 1
    seen = Counter()
    for t, n in zip(texts, copies, strict=True):
        seen.update({t[i : i + length]: 0 for i in range(len(t) - length + 1)})
        for i in range(len(t) - length + 1):
            seen[t[i : i + length]] += int(n)
    want = [[seen[t[i : i + length]] > 1 for i in range(len(t) - length + 1)] for t in texts]
    assert [f.tolist() for f in repeated(texts, strings, copies, length)] == want


def test_all_documents_equal_brute_force(spark, sf001):
    want = brute_force([(r["doc_id"], r["text"]) for r in table(sf001, "documents")])
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in repeated_string_report(spark, sf001).collect()}
    assert found == want


def test_long_words_shifted_copies_and_odd_rows(spark):
    rng = random.Random(6)
    # Made up for the test: text without spaces, as in encoded attachments.
    run = "".join(rng.choices("abcdefghij0123456789", k=900))
    words = " ".join("".join(rng.choices("abcdé", k=rng.randrange(1, 9))) for _ in range(300))
    texts = [run, "x" + run[300:700] + " end", run[100:299], words, "pre" + words[7:500], words[400:] + words[:450], "y" * 300, *ODD_TEXTS]
    rows = remove_repeated_strings(with_clashing_columns(documents(spark, texts))).collect()
    want = brute_force(enumerate(texts))
    assert {r["_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest()) for r in rows} == want
    twice = documents(spark, [words, "short"])
    assert {r["n_bytes"] - r["n_removed"] for r in remove_repeated_strings(twice.union(twice)).collect()} == {0, 5}
    assert remove_repeated_strings(twice.limit(0)).count() == 0
    without_id = twice.withColumn("doc_id", F.lit(None).cast("bigint"))
    assert {r["n_bytes"] - r["n_removed"] for r in remove_repeated_strings(twice.union(without_id)).collect()} == {0, 5}


def test_passage_that_most_texts_share(spark, monkeypatch):
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(1, 9))) for _ in range(n))
    # Made up for the test: one passage in other surroundings each time, some of them shared by two texts.
    passage, around = prose(60), [prose(60) for _ in range(60)]
    texts = [f"{around[i % 45]} {passage} {around[i]}" for i in range(60)]
    sizes = []
    plain = suffix_dedup.repeats_of
    monkeypatch.setattr(suffix_dedup, "repeats_of", lambda *args: sizes.append(args[-1]) or plain(*args))
    rows = remove_repeated_strings(documents(spark, texts), task_bytes=15_000).collect()
    assert {r["_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest()) for r in rows} == brute_force(enumerate(texts))
    assert len(sizes) > 1
