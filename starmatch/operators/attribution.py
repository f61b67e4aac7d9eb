"""Feature attribution for the rating model's predictions.

At each split on a row's decision path, the change in node mean is attributed to the split feature. These contributions
depend only on the leaf that the row reaches, so they are precomputed per leaf. Explaining a row then takes one lookup
per tree, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starmatch.operators.boosting import RatingModel, feature_vector
from starmatch.operators.features import FEATURES, Profiles
from starmatch.plans.staging import new_scratch_path


def explain_predictions(
    model: RatingModel, requests_df: DataFrame, profiles: Profiles
) -> DataFrame:
    """Add ``raw_prediction``, along with the ``base_value`` and ``<feature>_contribution`` columns that sum to it."""
    trees = _load_tree_nodes(requests_df.sparkSession, model)
    weights = model.trees.treeWeights
    base_value = sum(
        weight * nodes[0].prediction for nodes, weight in zip(trees, weights)
    )
    tree_contributions = [
        weight
        * np.array(list(_iter_leaf_contributions(nodes, 0, np.zeros(len(FEATURES)))))
        for nodes, weight in zip(trees, weights)
    ]

    def build_contribution_sql(feature_index: int) -> str:
        lookups = (
            f"array({', '.join(f'{value!r}D' for value in by_leaf[:, feature_index].tolist())})[int(leaves[{tree_id}])]"
            for tree_id, by_leaf in enumerate(tree_contributions)
            if by_leaf[:, feature_index].any()
        )
        return " + ".join(("0D", *lookups))

    features_df = profiles.scoring_rows(requests_df, model.fills).select(
        *requests_df.columns, feature_vector()
    )
    scored_df = model.trees.transform(features_df, {model.trees.leafCol: "leaf_vector"})
    return scored_df.withColumn("leaves", vector_to_array("leaf_vector")).select(
        *requests_df.columns,
        "raw_prediction",
        F.lit(base_value).alias("base_value"),
        *(
            F.expr(build_contribution_sql(index)).alias(f"{name}_contribution")
            for index, name in enumerate(FEATURES)
        ),
    )


def _load_tree_nodes(spark: SparkSession, model: RatingModel) -> list[dict[int, Row]]:
    """Return the nodes of each tree, keyed by node ID.

    MLlib exposes internal nodes to Python only through a saved model. Collecting them is safe because their count is
    bounded by the model, not by the data.
    """
    path = new_scratch_path(spark, "trees")
    model.trees.save(path)
    trees = [{} for _ in range(model.trees.getNumTrees)]
    for tree_id, node in (
        spark.read.parquet(f"{path}/data").select("treeID", "nodeData").collect()
    ):
        trees[tree_id][node.id] = node
    return trees


def _iter_leaf_contributions(
    nodes: Mapping[int, Row], node_id: int, path_contributions: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the feature contributions of each leaf under a node, left to right to match MLlib's leaf indices."""
    node = nodes[node_id]
    if node.leftChild < 0:
        yield path_contributions
        return
    for child_id in (node.leftChild, node.rightChild):
        child_contributions = path_contributions.copy()
        child_contributions[node.split.featureIndex] += (
            nodes[child_id].prediction - node.prediction
        )
        yield from _iter_leaf_contributions(nodes, child_id, child_contributions)
