"""The trips fact as a directed graph of locations: flow rank and reachability."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.operators.graph import hops_from, weighted_pagerank

# Default start of the reachability search: the main airport's location id.
DEFAULT_SOURCE_LOCATION = 132


def trip_edges(fact: DataFrame) -> DataFrame:
    """``(src, dst, weight)``: trips from each pickup to each dropoff location (NULL ids left out)."""
    return (fact.where(F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull())
            .groupBy(F.col("pickup_location_id").alias("src"), F.col("dropoff_location_id").alias("dst"))
            .agg(F.count(F.lit(1)).cast("double").alias("weight")))


def zone_flow_rank(fact: DataFrame, damping: float = 0.85, tolerance: float = 1e-12) -> DataFrame:
    """Weighted PageRank of locations over the trip graph (self-loops included)."""
    ranks = weighted_pagerank(trip_edges(fact), damping=damping, tolerance=tolerance)
    return ranks.select(F.col("node").cast("int").alias("location_id"), F.col("rank").cast("double"))


def hops_from_location(fact: DataFrame, source: int = DEFAULT_SOURCE_LOCATION) -> DataFrame:
    """Fewest trip hops from ``source`` to every location it reaches (self-loops ignored)."""
    return hops_from(trip_edges(fact), source).select(F.col("node").cast("int").alias("location_id"),
                                                      F.col("hops").cast("int"))
