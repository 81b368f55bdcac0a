"""Graph algorithms over edge DataFrames: weighted PageRank and breadth-first hops.

Both iterate with DataFrame joins and aggregations. The edge list is
hash-partitioned by source once and cached, so each step only shuffles the
per-node contributions. Lineage is cut with ``checkpoint()`` (the session's
reliable checkpoint folder) so a lost executor recomputes at most one
iteration.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tripyard.session import ensure_checkpoint_dir, stored


def _cut(df: DataFrame) -> DataFrame:
    """Store ``df`` in the reliable checkpoint folder and continue from the stored copy.

    The frame is cached first, so computing it for the checkpoint write and
    for the count that makes the checkpoint eager happens once.
    """
    df.persist(StorageLevel.MEMORY_AND_DISK)
    kept = df.checkpoint()
    df.unpersist()
    return kept


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12,
                      block: int = 10) -> DataFrame:
    """PageRank of a directed, weighted graph given as ``(src, dst, weight)`` rows.

    A node passes ``damping`` of its rank to its successors in proportion to
    edge weight; a node without outgoing edges spreads it evenly over all
    nodes; the remaining ``1 - damping`` is spread evenly too. Iterates until
    no rank moves by more than ``tolerance``. Returns ``(node, rank)``;
    ranks sum to 1.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = stored(edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight")), "edges")
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    transitions = (edges.join(out_weight, "src")
                   .select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"))
                   .repartition("src").persist(StorageLevel.MEMORY_AND_DISK))
    nodes = (edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node")))
             .distinct().persist(StorageLevel.MEMORY_AND_DISK))
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node int, rank double")
    dangling = nodes.join(out_weight.select(F.col("src").alias("node")), "node", "left_anti") \
        .persist(StorageLevel.MEMORY_AND_DISK)

    def step(ranks: DataFrame) -> DataFrame:
        lost = ranks.join(dangling, "node").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        received = (transitions.join(ranks.withColumnRenamed("node", "src"), "src")
                    .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("p")).alias("_in")))
        return (nodes.join(received, "node", "left")
                .select("node", (F.lit((1.0 - damping) / n)
                                 + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + lost / F.lit(float(n))))
                        .alias("rank")))

    # Each step reads the previous ranks twice (dangling mass and contributions), so every
    # step is checkpointed: the plan of the next step starts from a stored table instead
    # of doubling with every iteration.
    ranks = _cut(nodes.select("node", F.lit(1.0 / n).alias("rank")))
    for done in count(1):
        previous = ranks
        ranks = _cut(step(previous))
        if done % block == 0:
            change = (ranks.join(previous.withColumnRenamed("rank", "_prev"), "node")
                      .agg(F.max(F.abs(F.col("rank") - F.col("_prev")))).first()[0])
            if change is None or change <= tolerance:
                break
    for cached in (transitions, nodes, dangling):
        cached.unpersist()
    return ranks


def hops_from(edges: DataFrame, source) -> DataFrame:
    """Fewest edges from ``source`` to every node it reaches in a directed graph of ``(src, dst)`` rows.

    Breadth-first: each round joins the newest frontier with the edges and
    keeps the nodes not reached before. Returns ``(node, hops)`` including
    the source itself with 0.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    adjacency = (edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
                 .repartition("src").persist(StorageLevel.MEMORY_AND_DISK))
    visited = _cut(spark.range(1).select(F.lit(source).alias("node"), F.lit(0).alias("hops")))
    frontier = visited
    for hops in count(1):
        reached = (frontier.join(adjacency, frontier.node == adjacency.src)
                   .select(F.col("dst").alias("node")).distinct()
                   .join(visited.select("node"), "node", "left_anti")
                   .select("node", F.lit(hops).alias("hops")))
        reached = _cut(reached)
        if reached.isEmpty():
            break
        visited = _cut(visited.unionByName(reached))
        frontier = reached
    return visited
