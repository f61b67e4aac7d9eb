"""Block partitioning for ALS-style training that alternates user and business updates using arbitrary aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmatch.operators.matrix import CELL_KEYS, RatingMatrix
from starmatch.operators.ratings import BUSINESS, USER, Side
from starmatch.plans.settings import HOT_KEY_ROWS, task_count

_OPPOSITE_SIDE = {USER: BUSINESS, BUSINESS: USER}


class RatingBlocks:
    """Block-partitioned ratings, cached for the duration of a ``with`` statement.

    Intended for models whose aggregates are much wider than their parameters. All ratings of a user or business are
    colocated in one block, and each block receives one copy of the opposite side's parameters that it needs, so the
    aggregates are computed locally and never shuffled. Only hot keys are salted across all blocks and have their
    partial aggregates merged.
    """

    def __init__(self, matrix: RatingMatrix):
        hot_key_threshold = HOT_KEY_ROWS.of(matrix.cells)
        self._count = task_count(matrix.cells, matrix.rating_count)
        self._has_hot = {
            side: matrix.max_degree(side) > hot_key_threshold for side in _OPPOSITE_SIDE
        }
        self._ratings, self._routes = {}, {}
        centered = (F.col("stars") - matrix.global_mean).alias("centered")
        for side, other_side in _OPPOSITE_SIDE.items():
            is_hot = F.col(side.degree) > hot_key_threshold
            block = F.pmod(
                F.xxhash64(
                    F.when(is_hot, F.col(other_side.no)).otherwise(F.col(side.no))
                ),
                F.lit(self._count),
            )
            ratings_df = matrix.cells.select(
                *CELL_KEYS,
                centered,
                is_hot.alias("is_hot"),
                block.cast("int").alias("block"),
            )
            self._ratings[side] = ratings_df.repartitionById(
                self._count, "block"
            ).sortWithinPartitions(other_side.no, "block")
            routes_df = ratings_df.groupBy(other_side.no).agg(
                F.collect_set("block").alias("blocks")
            )
            self._routes[side] = routes_df.repartition(self._count, other_side.no)

    def __enter__(self) -> RatingBlocks:
        for df in (*self._ratings.values(), *self._routes.values()):
            df.persist()
        return self

    def __exit__(self, *exc_info: object) -> None:
        for df in (*self._ratings.values(), *self._routes.values()):
            df.unpersist()

    def totals(
        self, side: Side, parameters_df: DataFrame, aggregates: Sequence[Column]
    ) -> DataFrame:
        """Compute ``aggregates`` for each index of ``side``, over its ``centered`` ratings joined to ``parameters_df``.

        ``parameters_df`` has one row for each index of the opposite side.
        """
        other_side = _OPPOSITE_SIDE[side]
        routed_df = self._routes[side].join(
            parameters_df.repartition(self._count, other_side.no).hint("shuffle_hash"),
            other_side.no,
        )
        replicated_df = (
            routed_df.withColumn("block", F.explode("blocks"))
            .drop("blocks")
            .repartitionById(self._count, "block")
        )
        ratings_df = self._ratings[side].join(
            replicated_df.hint("merge"), [other_side.no, "block"]
        )
        totals_df = (
            ratings_df.filter("NOT is_hot")
            .groupBy("block", side.no)
            .agg(*aggregates)
            .drop("block")
        )
        if self._has_hot[side]:
            totals_df = totals_df.union(
                ratings_df.filter("is_hot").groupBy(side.no).agg(*aggregates)
            )
        return totals_df
