"""K-core filtering of the rating matrix: iteratively remove users and businesses with too few ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmatch.operators.matrix import RatingMatrix
from starmatch.operators.ratings import BUSINESS, PAIR_KEYS, MIN_POPULAR_RATERS, USER
from starmatch.plans.components import connected_components
from starmatch.plans.joins import symmetrize_pairs
from starmatch.plans.staging import IterationStager, scratch_scope

_PASSES_PER_SHORTCUT = 6
# Lower than every real node ID.
_SENTINEL_NODE = -(2**63)


def compute_dense_core(
    matrix: RatingMatrix, min_raters: int = MIN_POPULAR_RATERS, min_ratings: int = 5
) -> DataFrame:
    """Return the largest subset of ratings in which every business has ``min_raters`` and every user ``min_ratings``.

    Each node tracks its slack (``spare``): its degree minus the required minimum. A pass removes nodes with negative
    slack and decrements their neighbors' slack, so only newly removed edges are shuffled. Every few passes the edge
    list is pruned, and cascades that would otherwise advance one edge per pass are resolved in a single step.
    """
    # Users and businesses share one node table; a business's node ID is the bitwise complement of its index.
    user_node = F.col(USER.no)
    business_node = F.bitwise_not(BUSINESS.no)
    edges = symmetrize_pairs(
        matrix.cells.select(user_node, business_node).toDF("a", "b"),
        "a",
        "b",
        ("node", "other"),
    )
    nodes = (
        matrix.users.select(user_node, F.col(USER.degree) - min_ratings)
        .union(
            matrix.businesses.select(business_node, F.col(BUSINESS.degree) - min_raters)
        )
        .toDF("node", "spare")
    )
    node_stager = IterationStager()
    edge_stager = IterationStager()
    passes = 0
    while not nodes.filter("spare < 0").isEmpty():
        passes += 1
        if passes % _PASSES_PER_SHORTCUT == 0:
            edges = edge_stager.stage(_filter_links_by_nodes(edges, nodes))
            with scratch_scope(edges.sparkSession):
                nodes = node_stager.stage(_cascade_removals(nodes, edges))
        decrements = edges.join(
            nodes.filter("spare < 0"), "node", "left_semi"
        ).selectExpr("other AS node", "1L AS lost")
        nodes = node_stager.stage(
            nodes.filter("spare >= 0")
            .unionByName(decrements, allowMissingColumns=True)
            .groupBy("node")
            .agg((F.max("spare") - F.count("lost")).alias("spare"))
            .dropna()
        )
    core = matrix.cells
    for node in (user_node, business_node):
        core = core.join(nodes, node == F.col("node"), "left_semi")
    return matrix.decode_cells(core).select(*PAIR_KEYS, "stars")


def _filter_links_by_nodes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    return edges.join(nodes, "node", "left_semi").join(
        nodes.selectExpr("node AS other"), "other", "left_semi"
    )


def _cascade_removals(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Mark for removal every zero-slack node connected to a negative-slack node through zero-slack nodes."""
    sentinel_edges = nodes.filter("spare < 0").select(
        "node", F.lit(_SENTINEL_NODE).alias("other")
    )
    components = connected_components(
        _filter_links_by_nodes(edges, nodes.filter("spare <= 0")).unionByName(
            sentinel_edges
        ),
        "node",
        "other",
    )
    slack = F.when(F.col("component") == _SENTINEL_NODE, -1).otherwise(F.col("spare"))
    return nodes.join(components, "node", "left").select("node", slack.alias("spare"))
