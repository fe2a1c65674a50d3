import random
import re

import numpy as np

from cabflow.llm.decontamination import RARE_SEED_ITEMS, align, benchmark_leaks, leaks
from tests.llm.rows import ODD_TEXTS, documents, table, with_clashing_columns


def smith_waterman(a, b):
    rows = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            rows[i][j] = max(0, rows[i - 1][j - 1] + (1 if x == y else -1), rows[i - 1][j] - 1, rows[i][j - 1] - 1)
    return max(map(max, rows))


def test_alignment_equals_the_plain_recurrence():
    rng = np.random.default_rng(2)
    items, passages = rng.integers(1, 4, (40, 9)), rng.integers(1, 4, (40, 14))
    items[:10, 6:], passages[5:15, 10:] = 0, 0
    want = [smith_waterman([x for x in a if x], [x for x in b if x]) for a, b in zip(items, passages, strict=True)]
    assert align(items, passages).tolist() == want


def test_all_exact_copies_are_found(spark, data_root):
    folder = f"{data_root}/sf0.1"
    plain = lambda text: " ".join(re.findall(r"\S+", text or "")).lower()
    items = {r["item_id"]: plain(r["text"]) for r in table(folder, "benchmark")}
    texts = {r["doc_id"]: plain(r["text"]) for r in table(folder, "documents")}
    want = {(d, i) for d, text in texts.items() for i, item in items.items() if item in text}
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in benchmark_leaks(spark, folder).collect()}
    assert want <= set(found)
    assert len(found) <= 1.1 * len(want)


def test_edited_copies_and_odd_rows(spark):
    rng = random.Random(4)
    words = [f"w{rng.randrange(10**6)}" for _ in range(3000)]
    item = words[:40]
    swapped = [w if i % 9 else "other" for i, w in enumerate(item)]
    longer = [x for i, w in enumerate(item) for x in ([w] if i % 8 else [w, "more"])]
    shorter = [w for i, w in enumerate(item) if i % 10]
    texts = [" ".join(words[500 + 50 * i : 550 + 50 * i] + copy + words[50:90]) for i, copy in enumerate([item, swapped, longer, shorter, item[:10], []])]
    docs = with_clashing_columns(documents(spark, [*texts, *ODD_TEXTS]))
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, ""), (10, "two words"), (11, " ".join(words[900:930]))], "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in leaks(docs, benchmark).collect()}
    assert set(found) == {(0, 7), (1, 7), (2, 7), (3, 7)} and found[0, 7] == 1.0
    assert leaks(docs, benchmark.limit(0)).count() == leaks(docs.limit(0), benchmark).count() == 0


def test_many_copies_of_one_edit(spark):
    # Made up for the test: one exact copy, and twelve documents with the same edited copy.
    item = [f"w{i}" for i in range(24)]
    edited = [w if i % 6 != 5 else "other" for i, w in enumerate(item)]
    docs = documents(spark, [" ".join(item), *(f"text {i} " + " ".join(edited) for i in range(12))])
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string")
    assert {r["doc_id"] for r in leaks(docs, benchmark).collect()} == set(range(13))


def test_many_items_with_one_opening(spark):
    # Made up for the test: more items than a rare seed may have begin alike, and so do many documents.
    rng = random.Random(6)
    opening = "which of the following statements about this is".split()
    items = [opening + [f"i{i}w{j}" for j in range(16)] for i in range(3 * RARE_SEED_ITEMS)]
    # Only the opening is left whole: every fourth word after it is another one.
    edited = lambda item: item[:8] + [w if j % 4 else "other" for j, w in enumerate(item[8:])]
    other = lambda: [f"d{rng.randrange(10**6)}" for _ in range(40)]
    texts = [other() + items[5] + other(), other() + edited(items[9]) + other(), *(opening + other() for _ in range(60))]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id bigint, text string")
    found = leaks(documents(spark, [" ".join(t) for t in texts]), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]): r["start"] for r in found} == {(0, 5): 40, (1, 9): 40}


def test_same_copies_as_aligning_every_item_with_every_text(spark):
    # Made up for the test: words in random order, with copies edited to a varying degree.
    rng = random.Random(8)
    word = lambda: f"w{rng.randrange(400)}"
    items = [[word() for _ in range(rng.choice([4, 7, 15, 40, 150]))] for _ in range(30)]

    def edit(item, share):
        kept = [x for w in item for x in rng.choice([[word()], [], [w, word()]] if rng.random() < share else [[w]])]
        return [word() for _ in range(rng.randrange(300))] + kept + [word() for _ in range(rng.randrange(300))]

    texts = [edit(item, share) for item in items for share in (0, 0.05, 0.1, 0.2)]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in leaks(documents(spark, [" ".join(t) for t in texts]), benchmark).collect()}
    runs = lambda words: {tuple(words[i : i + 4]) for i in range(len(words) - 3)}
    code = lambda words: np.array([int(w[1:]) + 1 for w in words])
    want = {}
    for d, text in enumerate(texts):
        near = [i for i, item in enumerate(items) if runs(item) & runs(text)]
        for i in near:
            score = align(code(items[i])[None], code(text)[None])[0] / len(items[i])
            if score >= 0.5:
                want[d, i] = score
    assert found == want


def test_repeated_rows_and_missing_ids(spark):
    # Made up for the test: the same leak under one id twice, and under no id beside a clean text.
    item = " ".join(f"w{i}" for i in range(20))
    docs = documents(spark, [item, "a clean text of more than four words"])
    rows = docs.union(docs).union(docs.selectExpr("cast(null as bigint)", "text", "lang", "source", "n_chars"))
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, item.upper()), (None, "x")], "item_id bigint, text string")
    found = sorted(((r["doc_id"], r["item_id"], r["score"], r["start"]) for r in leaks(rows, benchmark).collect()), key=str)
    assert found == [(0, 1, 1.0, 0), (0, 2, 1.0, 0), (None, 1, 1.0, 0), (None, 2, 1.0, 0)]
