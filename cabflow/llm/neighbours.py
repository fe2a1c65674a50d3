"""Nearest neighbours through vantage-point trees, one per shard of the vectors.

A tree splits its vectors by their distance to a vantage point, half inside and half outside.
A search skips a half when the triangle inequality shows that nothing there can be nearer than
the neighbours found so far; ``factor`` below 1 skips more halves and may miss some, factor 1
is exact.

The top of the tree is shared: it is fitted on a bounded sample and deals all vectors into
shards of near ones, so a query goes only to shards that the same rule can't skip. The sample
also gives each query its first bound. Every shard's tree is built once, and its queries
stream past it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cabflow.llm.tables import read, stored

#: Vectors whose tree one task holds at a time.
SHARD_ROWS = 8_000
#: Vectors, about, on which the shared top of the tree is fitted. A shard takes four of them or more.
SAMPLE_ROWS = 8_000
LEAF_ROWS = 48
#: Components compared together.
CELLS = 4_000_000
#: Rounding of distances must not hide a neighbour.
SLACK = 1e-12


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between all rows of ``a`` and all rows of ``b``."""
    step = max(1, CELLS // max(1, b.size))
    parts = [np.sqrt(((a[i : i + step, None, :] - b[None, :, :]) ** 2).sum(-1)) for i in range(0, len(a), step)]
    return np.concatenate(parts) if parts else np.empty((0, len(b)))


class SharedTop:
    """Splits a space into shards. A node holds the vantage vector, the largest distance inside
    and both halves; a leaf is the number of a shard."""

    def __init__(self, sample: np.ndarray, rows_per_shard: float):
        self.shards = 0
        self.root = self._build(sample, max(4.0, rows_per_shard))

    def _build(self, rows: np.ndarray, enough: float):
        if len(rows) > enough:
            vantage = rows[distances(rows[:1], rows)[0].argmax()]
            away = distances(vantage[None], rows)[0]
            edge = np.sort(away)[(len(rows) - 1) // 2]
            if (away > edge).any():
                return vantage, edge, self._build(rows[away <= edge], enough), self._build(rows[away > edge], enough)
        self.shards += 1
        return self.shards - 1

    def reached(self, vectors: np.ndarray, bound: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's row with every shard that may hold others within its ``bound``. With
        a bound of minus infinity, only the shard that the vector lies in."""
        rows, shards = [np.empty(0, int)], [np.empty(0, int)]

        def visit(node, at: np.ndarray) -> None:
            if isinstance(node, int):
                rows.append(at)
                shards.append(np.full(len(at), node))
            elif len(at):
                vantage, edge, inside, outside = node
                away = distances(vectors[at], vantage[None])[:, 0]
                reach = bound[at] + SLACK * away
                home = away <= edge
                visit(inside, at[home | (away - edge <= reach)])
                visit(outside, at[~home | (edge - away <= reach)])

        visit(self.root, np.arange(len(vectors)))
        return np.concatenate(rows), np.concatenate(shards)


class VantageTree:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray):
        """A leaf is an array of rows. A node holds the vantage row, the largest distance
        inside, the smallest outside, and both halves."""
        if len(rows) <= LEAF_ROWS:
            return rows
        # The row farthest from the first one lies at the rim, where distances spread most.
        vantage = rows[distances(self.vectors[rows[:1]], self.vectors[rows])[0].argmax()]
        away = distances(self.vectors[[vantage]], self.vectors[rows])[0]
        half = len(rows) // 2
        order = np.argpartition(away, half)
        inside, outside = order[:half], order[half:]
        return vantage, away[inside].max(), away[outside].min(), self._build(rows[inside]), self._build(rows[outside])

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float, bound: np.ndarray | float = np.inf) -> tuple[np.ndarray, np.ndarray]:
        """Distances and ids of the ``k`` nearest rows of each query, itself left out, padded
        with infinity. Equal distances go to smaller ids. Rows beyond a query's ``bound`` may be
        left out."""
        bound = np.broadcast_to(bound, len(queries))
        near = np.full((len(queries), k), np.inf)
        found = np.full((len(queries), k), np.iinfo(np.int64).max)

        def visit(node, at: np.ndarray) -> None:
            if not len(at):
                return
            if isinstance(node, np.ndarray):
                away = distances(queries[at], self.vectors[node])
                away[query_ids[at][:, None] == self.ids[node][None, :]] = np.inf
                away = np.concatenate([near[at], away], 1)
                ids = np.concatenate([found[at], np.broadcast_to(self.ids[node], (len(at), len(node)))], 1)
                best = np.lexsort((ids, away))[:, :k]
                near[at], found[at] = np.take_along_axis(away, best, 1), np.take_along_axis(ids, best, 1)
                return
            vantage, inner, outer, inside, outside = node
            away = distances(queries[at], self.vectors[[vantage]])[:, 0]
            first_inside = away <= (inner + outer) / 2
            visit(inside, at[first_inside])
            visit(outside, at[~first_inside])
            reach = np.minimum(near[at, k - 1], bound[at]) * factor + SLACK * away
            visit(outside, at[first_inside & (outer - away <= reach)])
            visit(inside, at[~first_inside & (away - inner <= reach)])

        visit(self.root, np.arange(len(queries)))
        return near, found


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``vector`` in double precision and its ``size``, without rows that are null,
    zero or hold a null or non-finite component."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("vector"))
    return rows.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).withColumn("size", F.size("vector"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, factor: float = 1.0, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (Euclidean distance) of the
    ``k`` nearest rows of ``vectors`` for every row of ``queries`` (``vec_id``, ``embedding``).

    A query never finds rows with its own id. Vectors of another length are no candidates. A
    repeated id counts as separate rows. Without candidates a query has no rows. Shards that
    hold many equal vectors are split further by id."""
    spark = vectors.sparkSession
    vectors, queries = usable(vectors), usable(queries)
    total = max(1, vectors.count())
    share = min(1.0, SAMPLE_ROWS / total)
    tops = {}
    for size, rows in vectors.sample(share, seed=1).toPandas().groupby("size"):
        sample = np.stack(rows["vector"])
        tops[size] = SharedTop(sample, shard_rows * share), VantageTree(rows["vec_id"].to_numpy(), sample)
    shared = spark.sparkContext.broadcast(tops)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby("size"):
                shard = np.zeros(len(rows), int)
                if size in shared.value:
                    row, found = shared.value[size][0].reached(np.stack(rows["vector"]), np.full(len(rows), -np.inf))
                    shard[row] = found
                yield rows.assign(shard=shard)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby("size"):
                if size not in shared.value:
                    yield rows.assign(shard=0, bound=np.inf)
                    continue
                top, sample = shared.value[size]
                asked = np.stack(rows["vector"])
                bound = sample.search(rows["vec_id"].to_numpy(), asked, k, factor)[0][:, -1]
                row, shard = top.reached(asked, bound * factor)
                yield rows.iloc[row].assign(shard=shard, bound=bound[row])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, held, tree = None, [], None
        for batch in batches:
            for own, rows in batch.groupby(["size", "shard", "part"], sort=False):
                if own != key:
                    key, held, tree = own, [], None
                asked = rows[rows["bound"].notna()]
                if len(asked) < len(rows):
                    held.append(rows[rows["bound"].isna()])
                if len(asked) and held:
                    known = pd.concat(held)
                    tree, held = VantageTree(known["vec_id"].to_numpy(), np.stack(known["vector"])), []
                if len(asked) and tree:
                    ids, bound = asked["vec_id"].to_numpy(), asked["bound"].to_numpy()
                    near, found = tree.search(ids, np.stack(asked["vector"]), k, factor, bound)
                    out = pd.DataFrame({"query_id": np.repeat(ids, k), "vec_id": found.ravel(), "score": near.ravel()})
                    yield out[np.isfinite(out["score"]) & (out["score"] <= np.repeat(bound, k) * (1 + SLACK))]

    columns = "vec_id bigint, vector array<double>, size int, shard int"
    dealt = stored(vectors.mapInPandas(deal, columns), "dealt-vectors")
    parts = dealt.groupBy("size", "shard").agg(F.ceil(F.count(F.lit(1)) / shard_rows).cast("int").alias("parts"))
    keys = ["size", "shard", "part"]
    left = dealt.join(parts, keys[:2]).select(*keys[:2], F.expr("pmod(xxhash64(vec_id), parts)").cast("int").alias("part"), "vec_id", "vector", F.lit(None).cast("double").alias("bound"))
    sent = queries.mapInPandas(send, columns + ", bound double").join(parts, keys[:2])
    right = sent.select(*keys[:2], F.explode(F.expr("sequence(0, parts - 1)")).alias("part"), "vec_id", "vector", "bound")
    # A shard's vectors come first, then its queries, in as many batches as they fill.
    met = left.union(right).repartition(*keys).sortWithinPartitions(*keys, F.col("bound").isNotNull())
    found = met.mapInPandas(search, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, among all others."""
    vectors = read(spark, folder, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))
