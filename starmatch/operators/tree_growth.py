"""Train gradient-boosted regression trees from histograms that Spark aggregates over cached blocks of rows.

MLlib's trainer caches several objects per row, so deserialization dominates its runtime once they no longer fit in
memory. Here a row is one byte per feature plus its residual, and each tree level takes one histogram pass. Training
follows MLlib's algorithm for squared error and produces an MLlib model. Residuals are fixed-point values, so their sums
are exact: trees do not depend on row order or partitioning, and ties between splits go to the first feature.
"""

from __future__ import annotations

import json
import math
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, Row, SparkSession

from starmatch.filesystem import StoragePath
from starmatch.operators.levels import MAX_BINS, bin_upper_bounds, quantize_features
from starmatch.plans.settings import task_count
from starmatch.plans.staging import literal_table, new_scratch_path, scratch_scope

# With this block size and number of fractional bits, per-block residual sums are exact as doubles.
_BLOCK_ROWS = 65_536
_FRACTION_BITS = 32
# Bits of a 64-bit sum that are available for the fractional bits and the row count.
_SUM_BITS = 59
_NODES_PER_PASS = 32
# Above this many tasks, histograms are merged on the executors before being sent to the driver.
_MAX_DIRECT_TASKS = 128
_SAVED_NODE_SCHEMA = (
    "treeID INT, nodeData STRUCT<id: INT, prediction: DOUBLE, impurity: DOUBLE, impurityStats: ARRAY<DOUBLE>, "
    "rawCount: BIGINT, gain: DOUBLE, leftChild: INT, rightChild: INT, "
    "split: STRUCT<featureIndex: INT, leftCategoriesOrThreshold: ARRAY<DOUBLE>, numCategories: INT>>"
)

# Pickle this module by value with task closures, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class _Node:
    """A tree node with its row ``count`` and residual sum. Bins up to ``cut`` go to ``left``, others to ``left + 1``."""

    count: int
    total: int
    left: int | None = None
    feature: int = 0
    cut: int = MAX_BINS - 1
    gain: float = 0.0


class _Router:
    """A tree's splits stored as arrays, for vectorized routing of a block's rows to their leaves."""

    def __init__(self, nodes: Sequence[_Node], depth: int):
        self.depth = depth
        self.feature = np.array([node.feature for node in nodes])
        self.cut = np.array([node.cut for node in nodes], np.uint8)
        self.left = np.array(
            [node.left or node_id for node_id, node in enumerate(nodes)]
        )

    def leaves(self, binned_features: np.ndarray) -> np.ndarray:
        row_indices = np.arange(binned_features.shape[1])
        feature_offsets = self.feature * binned_features.shape[1]
        node_ids = self.left[0] + (binned_features[self.feature[0]] > self.cut[0])
        for _ in range(1, self.depth):
            node_ids = self.left.take(node_ids) + (
                binned_features.take(feature_offsets.take(node_ids) + row_indices)
                > self.cut.take(node_ids)
            )
        return node_ids


class BinnedDataset:
    """A training set of ``count`` rows with ``label`` and the features in ``levels``, cached within a ``with`` block.

    Each block of rows is a pair of arrays: the bin indices per feature, and the residuals, initialized to the labels.
    """

    def __init__(
        self, df: DataFrame, levels: Mapping[str, Sequence[float]], count: int
    ):
        self._spark = df.sparkSession
        self._levels = levels
        self._unit = 2.0 ** -min(_FRACTION_BITS, _SUM_BITS - count.bit_length())
        pack_fn = partial(_pack_blocks, levels=dict(levels), unit=self._unit)
        packed = quantize_features(df.select("label", *levels), levels).mapInArrow(
            pack_fn, "codes BINARY, residuals BINARY"
        )
        self._blocks = packed.repartition(task_count(df, count)).rdd.map(_unpack_block)

    def __enter__(self) -> BinnedDataset:
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._blocks.unpersist()

    def boost(
        self, num_trees: int, max_depth: int, step_size: float, **params: object
    ) -> GBTRegressionModel:
        """Fit the first tree to the labels, and later trees to the negative squared-error gradient (twice the residuals).

        ``params`` are additional model parameters, using MLlib's names.
        """
        weights = [1.0] + [float(step_size)] * (num_trees - 1)
        gradient_scales = [1.0] + [2.0] * (num_trees - 1)
        blocks, cached_rdds, trees = self._blocks, [], []
        try:
            for weight, scale in zip(weights, gradient_scales):
                trees.append(nodes := _grow_tree(blocks, max_depth))
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
                steps = np.rint(
                    [weight * scale * node.total / node.count for node in nodes]
                )
                blocks = blocks.map(
                    partial(
                        _update_residuals, router=_Router(nodes, max_depth), steps=steps
                    )
                )
                cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
        finally:
            for blocks in cached_rdds:
                blocks.unpersist()
        upper_bounds = [bin_upper_bounds(values) for values in self._levels.values()]
        serialized_trees = [
            _serialize_nodes(nodes, 0, 0, scale * self._unit, upper_bounds)
            for nodes, scale in zip(trees, gradient_scales)
        ]
        params |= {
            "maxIter": num_trees,
            "maxDepth": max_depth,
            "stepSize": float(step_size),
            "impurity": "variance",
        }
        return _model(self._spark, serialized_trees, weights, len(upper_bounds), params)


def _pack_blocks(
    batches: Iterator[pa.RecordBatch],
    levels: Mapping[str, Sequence[float]],
    unit: float,
) -> Iterator[pa.RecordBatch]:
    def encode_block(chunks: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(chunks)
        binned_features = np.array(
            [
                np.searchsorted(values, table[name].to_numpy())
                for name, values in levels.items()
            ],
            np.uint8,
        )
        residuals = np.rint(table["label"].to_numpy() / unit)
        return pa.record_batch(
            {"codes": [binned_features.tobytes()], "residuals": [residuals.tobytes()]}
        )

    buffer, remaining_rows = [], _BLOCK_ROWS
    for batch in batches:
        while len(batch):
            buffer.append(batch[:remaining_rows])
            batch = batch[remaining_rows:]
            remaining_rows = remaining_rows - len(buffer[-1])
            if not remaining_rows:
                yield encode_block(buffer)
                buffer, remaining_rows = [], _BLOCK_ROWS
    if buffer:
        yield encode_block(buffer)


def _unpack_block(row: Row) -> tuple[np.ndarray, np.ndarray]:
    residuals = np.frombuffer(row.residuals)
    return np.frombuffer(row.codes, np.uint8).reshape(-1, len(residuals)), residuals


def _update_residuals(
    block: tuple[np.ndarray, np.ndarray], router: _Router, steps: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    binned_features, residuals = block
    return binned_features, residuals - steps.take(router.leaves(binned_features))


def _grow_tree(blocks: RDD, max_depth: int) -> list[_Node]:
    """Grow one tree level by level, building the smaller child's histogram and deriving its sibling's by subtraction."""
    histograms = _build_histograms(blocks, _Router([_Node(0, 0)], 0), [0])
    nodes = [_Node(*histograms[0][:, 0].sum(axis=1).tolist())]
    for depth in range(1, max_depth + 1):
        children = {}
        for parent, histogram in histograms.items():
            if child_nodes := _split_node(nodes[parent], histogram, len(nodes)):
                nodes += child_nodes
                children[parent] = sorted(
                    (len(nodes) - 2, len(nodes) - 1),
                    key=lambda child: nodes[child].count,
                )
        if depth == max_depth or not children:
            break
        smaller_histograms = _build_histograms(
            blocks, _Router(nodes, depth), [smaller for smaller, _ in children.values()]
        )
        larger_histograms = {
            larger: histograms[parent] - smaller_histograms[smaller]
            for parent, (smaller, larger) in children.items()
        }
        histograms = smaller_histograms | larger_histograms
    return nodes


def _split_node(node: _Node, histogram: np.ndarray, left_id: int) -> list[_Node]:
    """Split ``node`` in place to maximize variance reduction. Return its children, or ``[]`` if no split has any gain."""
    left_counts, left_totals = histogram.cumsum(axis=2)
    right_counts = node.count - left_counts
    mean_diffs = left_totals / left_counts.clip(1) - (
        node.total - left_totals
    ) / right_counts.clip(1)
    gains = (left_counts / node.count) * (right_counts / node.count) * mean_diffs**2
    best_split = divmod(int(gains.argmax()), MAX_BINS)
    if gains[best_split] <= 0:
        return []
    node.left, (node.feature, node.cut), node.gain = (
        left_id,
        best_split,
        float(gains[best_split]),
    )
    left_count = int(left_counts[best_split])
    left_total = int(left_totals[best_split])
    return [
        _Node(left_count, left_total),
        _Node(node.count - left_count, node.total - left_total),
    ]


def _build_histograms(
    blocks: RDD, router: _Router, leaves: Sequence[int]
) -> dict[int, np.ndarray]:
    """Compute the row count and residual sum by feature and bin for each of ``leaves``."""
    reduce_depth = 1 if blocks.getNumPartitions() <= _MAX_DIRECT_TASKS else 2
    histograms = {}
    for leaf_batch in batched(leaves, _NODES_PER_PASS):
        block_histograms = blocks.map(
            partial(_count, router=router, leaves=list(leaf_batch))
        )
        histograms.update(
            zip(leaf_batch, block_histograms.treeReduce(np.add, reduce_depth))
        )
    return histograms


def _count(
    block: tuple[np.ndarray, np.ndarray], router: _Router, leaves: list[int]
) -> np.ndarray:
    binned_features, residuals = block
    leaf_offsets = np.full(len(router.left), -1)
    leaf_offsets[leaves] = np.arange(len(leaves)) * MAX_BINS
    row_offsets = leaf_offsets.take(router.leaves(binned_features))
    row_indices = np.flatnonzero(row_offsets >= 0)
    row_offsets = row_offsets.take(row_indices)
    residuals = residuals.take(row_indices)
    histograms = np.empty((len(leaves), 2, len(binned_features), MAX_BINS), np.int64)
    for feature, feature_bins in enumerate(binned_features):
        bins = row_offsets + feature_bins.take(row_indices)
        for stat_index, weights in enumerate((None, residuals)):
            sums = np.bincount(bins, weights, len(leaves) * MAX_BINS)
            histograms[:, stat_index, feature] = sums.reshape(len(leaves), MAX_BINS)
    return histograms


def _serialize_nodes(
    nodes: Sequence[_Node],
    root: int,
    start_id: int,
    scale: float,
    upper_bounds: Sequence[list],
) -> list[tuple]:
    """Serialize the subtree at ``root`` in preorder, with ids from ``start_id``. Impurities are unused and left as NaN."""
    node = nodes[root]
    total = node.total * scale
    common_fields = (
        start_id,
        total / node.count,
        math.nan,
        [float(node.count), total, math.nan],
        node.count,
    )
    if node.left is None:
        return [(*common_fields, -1.0, -1, -1, (-1, [], -1))]
    left = _serialize_nodes(nodes, node.left, start_id + 1, scale, upper_bounds)
    right = _serialize_nodes(
        nodes, node.left + 1, start_id + 1 + len(left), scale, upper_bounds
    )
    split = (node.feature, [upper_bounds[node.feature][node.cut]], -1)
    return [
        (
            *common_fields,
            node.gain * scale**2,
            start_id + 1,
            start_id + 1 + len(left),
            split,
        ),
        *left,
        *right,
    ]


def _model(
    spark: SparkSession,
    trees: Iterable[list[tuple]],
    weights: Sequence[float],
    num_features: int,
    params: Mapping,
) -> GBTRegressionModel:
    """Write the trees as a saved model and load it, since MLlib has no other way to import externally trained trees."""

    def build_metadata(class_name: str, param_map: Mapping, **extra_fields: int) -> str:
        base_fields = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": class_name,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            {
                **base_fields,
                "timestamp": 0,
                "paramMap": param_map,
                "defaultParamMap": {},
                **extra_fields,
            }
        )

    nodes = [(tree_id, node) for tree_id, tree in enumerate(trees) for node in tree]
    tree_metadata = [
        (tree_id, build_metadata("DecisionTreeRegressionModel", {}), weight)
        for tree_id, weight in enumerate(weights)
    ]
    with scratch_scope(spark):
        path = new_scratch_path(spark, "trees")
        model_metadata = build_metadata(
            "GBTRegressionModel",
            params,
            numFeatures=num_features,
            numTrees=len(weights),
        )
        StoragePath(spark, f"{path}/metadata/part-00000").create(model_metadata)
        tree_metadata_df = literal_table(
            spark, tree_metadata, "treeID INT, metadata STRING, weights DOUBLE"
        )
        tree_metadata_df.coalesce(1).write.parquet(f"{path}/treesMetadata")
        spark.createDataFrame(
            spark.sparkContext.parallelize(nodes, 1), _SAVED_NODE_SCHEMA
        ).write.parquet(f"{path}/data")
        return GBTRegressionModel.load(path)
