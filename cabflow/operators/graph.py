"""Graph views of the trip flows between zones, computed by Spark iterations.

Nodes are zone ids, edges come from trips with both ids known. Each algorithm
is a loop of DataFrame joins and aggregates; the small per-node state is
checkpointed to the shared checkpoint folder every few rounds to cut lineage,
and convergence is tested with one scalar aggregate, never by collecting nodes
or edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.session import materialize


def trip_edges(clean: DataFrame) -> DataFrame:
    """Directed edges (src, dst, w): trips from pickup zone to dropoff zone. They are stored, as
    every algorithm reads them several times: the trips are cleaned and counted once."""
    return materialize(
        clean.where(F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull())
        .groupBy(F.col("pickup_location_id").alias("src"), F.col("dropoff_location_id").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )


def graph_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-7, check_every: int = 20) -> DataFrame:
    """PageRank with trips as edge weights, self-loops ignored, dangling nodes
    spreading their rank evenly.

    The stationary ranks satisfy r = d*P*r + c*1 for a scalar c (teleport plus
    dangling mass are both uniform), so r is proportional to the solution z of
    z = d*P*z + 1. That iteration needs no global sum per round; the ranks are z
    normalised to sum to 1 at the end. The loop starts from 1 / (1 - d), the
    exact solution when no node is dangling, and stops when a round of
    ``check_every`` iterations changes no z by more than ``tol`` relative.
    """
    links = edges.where(F.col("src") != F.col("dst"))
    out_w = links.groupBy("src").agg(F.sum("w").alias("w_out"))
    nodes = materialize(graph_nodes(edges))
    n = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A zero-weight self entry per node makes every node appear in each round's
    # aggregate. The transition rows are stored hash-partitioned by source and
    # each round's z comes out hash-partitioned by node, so a round's join needs
    # no exchange: one round is one shuffle (the grouping by destination), and a
    # batch of rounds runs as one job.
    trans = materialize(
        links.join(out_w, "src")
        .select("src", "dst", (F.col("w") / F.col("w_out")).alias("p"))
        .unionByName(nodes.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0.0).alias("p")))
        .repartition(n, "src")
    )
    z = materialize(nodes.select("id", F.lit(1.0 / (1.0 - damping)).alias("z")).repartition(n, "id"))
    while True:
        prev = z
        for _ in range(check_every):
            z = (
                trans.join(z, trans["src"] == z["id"])
                .groupBy(F.col("dst").alias("id"))
                .agg((F.lit(1.0) + F.lit(damping) * F.sum(F.col("z") * F.col("p"))).alias("z"))
            )
        z = materialize(z)
        change = (
            z.alias("a")
            .join(prev.alias("b"), "id")
            .agg(F.max(F.abs(F.col("a.z") - F.col("b.z")) / F.col("a.z")).alias("d"))
            .first()["d"]
        )
        if change is None or change < tol:
            break
    total = z.agg(F.sum("z").alias("t")).first()["t"]
    return z.select(F.col("id").cast("int").alias("location_id"), (F.col("z") / F.lit(total)).alias("rank"))


def _point_to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """One half-round over ``src`` > ``dst`` links: every node gets the smallest node around it
    and hands it to its larger neighbours, or to its smaller ones and itself."""
    around = links.select(F.col("src").alias("node"), F.col("dst").alias("near"))
    if larger:
        around = around.union(links.select(F.col("dst").alias("node"), F.col("src").alias("near")))
    smallest = around.groupBy("node").agg(F.least("node", F.min("near")).alias("low"))
    joined = around.join(smallest, "node")
    if larger:
        out = joined.where("near > node").select(F.col("near").alias("src"), F.col("low").alias("dst"))
    else:
        out = joined.select(F.col("near").alias("src"), F.col("low").alias("dst"))
        out = out.union(smallest.select(F.col("node").alias("src"), F.col("low").alias("dst")))
    return out.where("src <> dst").distinct()


def components_of_links(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``src``,
    ``dst``) that has a link to another node.

    Alternates pointing larger and smaller neighbours to the smallest node nearby until the
    links are stars, which takes few rounds even for long chains; every round is stored."""
    found = materialize(
        links.where("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    )
    digest = None
    while True:
        found = materialize(_point_to_smallest(_point_to_smallest(found, True), False))
        seen = tuple(found.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(src, dst))"), F.sum(F.hash("src", "dst"))).first())
        if seen == digest:
            break
        digest = seen
    roots = found.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return found.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(roots)


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of each node in the undirected graph, named by its smallest id."""
    found = components_of_links(edges.select("src", "dst"))
    out = graph_nodes(edges).join(found, F.col("id") == F.col("node"), "left")
    return out.select(
        F.col("id").cast("int").alias("location_id"), F.coalesce("component", "id").cast("int").alias("component_id")
    )


def hops_from(edges: DataFrame, source: int) -> DataFrame:
    """Fewest directed edges from ``source`` to every reachable node (BFS by rounds)."""
    spark = edges.sparkSession
    adj = materialize(edges.select("src", "dst").distinct())
    visited = materialize(spark.range(1).select(F.lit(source).cast("int").alias("id"), F.lit(0).alias("hops")))
    frontier, k = visited, 0
    while not frontier.isEmpty():
        k += 1
        frontier = materialize(
            adj.join(frontier.select("id"), F.col("src") == F.col("id"))
            .select(F.col("dst").cast("int").alias("id"))
            .distinct()
            .join(visited, "id", "left_anti")
            .select("id", F.lit(k).alias("hops"))
        )
        visited = materialize(visited.unionByName(frontier))
    return visited.select(F.col("id").alias("location_id"), F.col("hops").cast("int").alias("hops"))
