import numpy as np

from cabflow.llm.neighbours import SharedTop, VantageTree, embedding_neighbours, nearest
from tests.llm.rows import table


def brute_force(ids, vectors, query, k):
    away = np.sqrt(((vectors - vectors[ids == query]) ** 2).sum(1))
    order = [i for i in np.lexsort((ids, away)) if ids[i] != query][:k]
    return [(int(ids[i]), float(away[i])) for i in order]


def test_all_queries_equal_brute_force(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = [r for r in table(folder, "embeddings") if r["embedding"]]
    ids, vectors = np.array([r["vec_id"] for r in rows]), np.array([r["embedding"] for r in rows], float)
    found = {}
    for r in sorted(embedding_neighbours(spark, folder).collect(), key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    queries = [i for i in ids if i % 100 == 0 and np.any(vectors[ids == i])]
    assert sorted(found) == sorted(queries)
    for q in queries:
        want = brute_force(ids, vectors, q, 10)
        assert [i for i, _ in found[q]] == [i for i, _ in want]
        assert np.allclose([s for _, s in found[q]], [s for _, s in want], rtol=1e-12, atol=0)


def test_relaxed_factor_loses_little_and_ties_go_to_small_ids():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(20, 8))[rng.integers(0, 20, 3000)] + rng.normal(size=(3000, 8)) * 0.2
    vectors[500:1500] = vectors[0]
    ids = rng.permutation(3000)
    tree, asked = VantageTree(ids, vectors), np.arange(0, 3000, 30)
    exact, found = tree.search(ids[asked], vectors[asked], 5, 1.0)
    for row, q in zip(found, asked, strict=True):
        assert row.tolist() == [i for i, _ in brute_force(ids, vectors, ids[q], 5)]
    relaxed, _ = tree.search(ids[asked], vectors[asked], 5, 0.5)
    assert (relaxed <= exact + 1e-12).mean() > 0.9


def test_odd_vectors(spark):
    vectors = [[1.0, 0.0], None, [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 1.0], [1.0, 0.0], [1.0, 2.0, 3.0], []]
    docs = spark.createDataFrame([(i, v, "extra", "extra") for i, v in enumerate(vectors)], "vec_id bigint, embedding array<float>, shard string, size string")
    found = sorted(tuple(r) for r in nearest(docs, docs).collect())
    assert found == [(0, 1, 7, 0.0), (0, 2, 6, 1.0), (6, 1, 0, 1.0), (6, 2, 7, 1.0), (7, 1, 0, 0.0), (7, 2, 6, 1.0)]
    assert nearest(docs.limit(0), docs).count() == 0


def test_queries_skip_far_shards_and_miss_nothing(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(30, 6))[rng.integers(0, 30, 4000)] * 9 + rng.normal(size=(4000, 6)) * 0.1
    vectors[1000:2300] = vectors[0]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    queries = rows.where("vec_id % 50 = 0")
    found = {}
    for r in nearest(rows, queries, 5, shard_rows=200).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert found == {q: [i for i, _ in brute_force(np.arange(4000), vectors, q, 5)] for q in range(0, 4000, 50)}
    relaxed = {(r["query_id"], r["vec_id"]) for r in nearest(rows, queries, 5, 0.5, shard_rows=200).collect()}
    assert len(relaxed & {(q, i) for q, own in found.items() for i in own}) >= 0.9 * 5 * len(found)
    top = SharedTop(vectors, 200)
    sent, _ = top.reached(vectors[::50], np.full(80, 0.5))
    assert top.shards >= 8 and len(sent) < 0.5 * 80 * top.shards
