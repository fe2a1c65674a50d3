import random
import re

import numpy as np
import pytest

from cabflow.llm.jaccard_join import near_duplicates, similarity_classes
from cabflow.operators.graph import components_of_links
from tests.llm.rows import ODD_TEXTS, documents, table, with_clashing_columns

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, n, percent):
    """Sizes and smallest linked ids, from the sets of all pairs that share a shingle."""
    sets, holders = {}, {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[doc_id] = {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
        for s in sets[doc_id]:
            holders.setdefault(s, []).append(doc_id)
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            root[d] = root[root[d]]
            d = root[d]
        return d

    for a, own in sets.items():
        shared = {}
        for s in own:
            for b in holders[s]:
                if b < a:
                    shared[b] = shared.get(b, 0) + 1
        for b, both in shared.items():
            if 100 * both >= percent * (len(own) + len(sets[b]) - both):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {d: (len(s), find(d)) for d, s in sets.items()}


def by_id(classes):
    return {r["_id"]: (r["n_shingles"], r["component_id"]) for r in classes.collect()}


def test_all_documents_equal_brute_force(spark, sf001):
    want = brute_force([(r["doc_id"], r["text"]) for r in table(sf001, "documents")], 4, 85)
    assert {r[0]: tuple(r[1:]) for r in similarity_classes(spark, sf001).collect()} == want
    assert len({c for _, c in want.values()}) < len(want) - 50


@pytest.mark.parametrize("seed,percent", [(1, 80), (2, 85)])
def test_edited_copies_of_all_sizes(spark, seed, percent):
    rng, texts = random.Random(seed), []
    for size in [3, 5, 6, 7, 8, 9, 12, 15, 20, 30, 40, 80, 200]:
        for _ in range(4):
            base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
            for edits in (0, 0, 1, 1, 1, 2, 3):
                copy = list(base)
                for _ in range(edits):
                    copy[rng.randrange(len(copy))] = f"w{rng.randrange(10**6)}"
                texts.append(" ".join(copy[rng.randrange(2) :]))
    rng.shuffle(texts)
    found = by_id(near_duplicates(documents(spark, texts), 1, percent))
    assert found == brute_force(enumerate(texts), 1, percent)


def test_odd_rows(spark):
    texts = [*ODD_TEXTS, "A few Words", "a few words", "a few  words\n"]
    docs = with_clashing_columns(documents(spark, texts))
    found = by_id(near_duplicates(docs))
    assert found == brute_force(enumerate(texts), 5, 80)
    twice = near_duplicates(docs.union(docs))
    assert twice.count() == 2 * len(texts) and by_id(twice) == found
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    nodes = np.random.default_rng(5).permutation(3000).tolist()
    links = spark.createDataFrame([*zip(nodes, nodes[1:], strict=False), (5000, 4000), (7, 7)], "src bigint, dst bigint")
    found = {r["node"]: r["component"] for r in components_of_links(links).collect()}
    assert found == {n: 0 for n in range(3000)} | {5000: 4000, 4000: 4000}
