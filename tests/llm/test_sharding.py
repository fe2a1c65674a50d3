import zlib

from cabflow.llm.sharding import assign, balanced_shards, latest_map, rebalance, shard_documents
from tests.llm.rows import ODD_TEXTS, documents, table, with_clashing_columns


def test_all_rows_in_near_equal_shards_without_gaps(spark, sf001):
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in table(sf001, "documents")}
    rows = balanced_shards(spark, sf001).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    assert all((r["size"], r["text_crc32"]) == (len(t := texts[r["doc_id"]]) + 1, zlib.crc32(t)) for r in rows)
    loads = []
    for shard in range(8):
        own = [r for r in rows if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        loads.append(sum(r["size"] for r in own))
    assert max(loads) - min(loads) < 0.02 * sum(loads) / 8


def test_odd_rows(spark):
    docs = with_clashing_columns(documents(spark, ODD_TEXTS))
    docs = docs.union(docs)
    rows = shard_documents(docs, 3).collect()
    assert len(rows) == 2 * len(ODD_TEXTS)
    assert {r["size"] for r in rows if r["doc_id"] in (0, 1)} == {1}
    assert len({(r["shard"], r["slot"]) for r in rows}) == len(rows)
    assert shard_documents(docs.limit(0)).count() == 0


def test_rebalancing_moves_only_the_new_share():
    sizes = [100 + (s * 37) % 50 for s in range(4096)]
    first = assign(sizes, 8)
    grown = rebalance(first, sizes, 9)
    moved = sum(z for z, a, b in zip(sizes, first, grown, strict=True) if a != b)
    loads = [sum(z for z, s in zip(sizes, grown, strict=True) if s == k) for k in range(9)]
    assert max(loads) - min(loads) < 0.02 * max(loads)
    assert moved < sum(sizes) / 9 * 1.1
    assert set(rebalance(grown, sizes, 8)) == set(range(8))


def test_next_version_edits_the_stored_map(spark, sf001, tmp_dir):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    shards = lambda n: {r["doc_id"]: (r["shard"], r["size"]) for r in shard_documents(docs, n, f"{tmp_dir}/map").collect()}
    first, again, grown = shards(8), shards(8), shards(9)
    moved = lambda a, b: sum(a[i][1] for i in a if a[i][0] != b[i][0]) / sum(size for _, size in a.values())
    assert moved(first, again) < 0.05
    assert {b[0] for i, b in grown.items() if b[0] != again[i][0]} >= {8} and moved(again, grown) < 0.2
    assert latest_map(spark, f"{tmp_dir}/map")[0] == 2
