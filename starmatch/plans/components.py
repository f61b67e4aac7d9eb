"""Compute connected components by alternating large-star and small-star steps.

See Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, Connected Components in MapReduce and Beyond, 2014.
The number of iterations is logarithmic in the length of a chain, and the number of edges never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmatch.plans.joins import join_totals
from starmatch.plans.staging import IterationStager


def connected_components(edge_list: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each ``node`` with its ``component``, the lowest node id connected to it. That lowest node is omitted."""
    edges = edge_list.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = edges.filter("high != low")
    stager = IterationStager()
    while True:
        edges = stager.stage(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            return edges.select(
                F.col("high").alias("node"), F.col("low").alias("component")
            )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbors to the lowest node in its neighborhood, including itself."""
    min_neighbors = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", "low")
    )
    return join_totals(edges, min_neighbors, "low", "left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbors to the lowest of them."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        join_totals(edges, min_neighbors, "high")
        .select(new_high.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that has a lower neighbor must have no other neighbors."""
    endpoints = edges.select(
        F.col("high").alias("node"), F.lit(True).alias("is_high")
    ).union(edges.select("low", F.lit(False)))
    is_unconverged = (F.max("is_high") & (F.count("*") > 1)).alias("unsettled")
    return endpoints.groupBy("node").agg(is_unconverged).filter("unsettled").isEmpty()
