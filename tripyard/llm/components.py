"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.session import ensure_checkpoint_dir


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of nodes ``a[i]`` and ``b[i]``; ``label`` holds each node's group, named by its smallest node."""
    while True:
        left, right = label[a], label[b]
        apart = left != right
        if not apart.any():
            return label
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(left[apart], right[apart]), np.minimum(left[apart], right[apart]))
        while not np.array_equal(label, shorter := label[label]):
            label = shorter


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``: the smallest node that it is linked to.

    Large-star and small-star steps in turn: every node hands its larger, then
    its smaller neighbours over to the smallest one it knows. Each step is two
    shuffles of at most as many rows as there are links, sums up a hub's links
    inside each task before the shuffle, and is checkpointed. The links become a star
    around each component's smallest node in a number of steps that grows with
    the logarithm of the longest path. An empty table has no components.
    """
    ensure_checkpoint_dir(links.sparkSession)

    def with_smallest(directed: DataFrame) -> DataFrame:
        smallest = directed.groupBy("a").agg(F.min("b").alias("low"))
        return directed.join(smallest.withColumn("low", F.least("a", "low")), "a")

    def summary(star: DataFrame) -> tuple:
        return tuple(star.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    # Every link runs from its larger to its smaller node.
    star = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .distinct().checkpoint())
    before, now = None, summary(star)
    while now != before:
        both = star.unionByName(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (with_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                  .distinct().checkpoint())
        known = with_smallest(larger)
        star = (known.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                .unionByName(known.select("a", F.col("low").alias("b"))).distinct().checkpoint())
        before, now = now, summary(star)
    return (star.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(star.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
