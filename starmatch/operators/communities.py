"""Community detection on the rating graph, used to co-locate related users and businesses in the same blocks.

With hash partitioning, a user's businesses span more blocks as the matrix grows, so data sent to them is replicated
more often. Ratings tend to cluster geographically, and label propagation recovers that structure: each business takes
the label of its most active rater, then users and businesses alternately adopt their neighbors' majority label.

Groups affect only data placement, never results. Without community structure, placement is equivalent to hashing.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmatch.operators.matrix import CELL_KEYS, RatingMatrix
from starmatch.operators.ratings import BUSINESS, USER, Side
from starmatch.plans.arrow_tables import sort_into_runs, with_columns
from starmatch.plans.bundles import BlockedTables, PartitionedRows, hash_partition
from starmatch.plans.lookups import Lookup, join_lookups
from starmatch.plans.settings import HOT_KEY_ROWS, HUB_DEGREE, TASK_ROWS, task_count
from starmatch.plans.staging import literal_table, stage

_SIDES = (USER, BUSINESS)
# Memory cost of one rating during label voting, measured in narrow rows.
_VOTE_ROW_COST = 4
# An oversized group is split into subgroups with a target load of the limit divided by this factor.
_NUM_SPLITS = 4


@dataclass(frozen=True)
class Communities:
    """Community assignments. ``members`` holds the index and group of each user and each business.

    ``cells`` has both indices and groups, ``stars``, ``user_is_hot`` and ``business_is_hot``. For task sizing it also
    has the user's degree and ``user_reach``, the number of groups they rated in; for hot users both are per shard.
    """

    cells: DataFrame
    members: Mapping[Side, DataFrame]
    is_grouped: bool
    # Total load of all groups that were split.
    cut_load: float = 0.0
    # Applies the latest split to rows whose groups were assigned before it.
    regrouped: Callable[[DataFrame], DataFrame] = lambda df: df

    @classmethod
    def of(cls, matrix: RatingMatrix) -> Communities:
        """Run label propagation. If the matrix fits in one task, skip it and give each entity its own group."""
        cells, row_cost = matrix.cells, matrix.rating_count * _VOTE_ROW_COST
        hot_key_flags = [
            f"{side.degree} > {HOT_KEY_ROWS.of(cells)} AS {side.name}_is_hot"
            for side in _SIDES
        ]
        cells = cells.selectExpr(*CELL_KEYS, "stars", USER.degree, *hot_key_flags)
        if row_cost <= TASK_ROWS.of(cells):
            singletons = {side: F.col(side.no).alias(side.group) for side in _SIDES}
            members = {
                side: matrix.entities(side).select(side.no, group)
                for side, group in singletons.items()
            }
            return cls(
                cells.select(
                    "*", *singletons.values(), F.col(USER.degree).alias("user_reach")
                ),
                members,
                False,
            )

        count = task_count(cells, row_cost)
        hub_degree = HUB_DEGREE.of(cells)
        votes = BlockedTables.of(
            cells, count, partial(_partition_by_side, side=BUSINESS, count=count)
        )
        for side, other in ((BUSINESS, USER), (USER, BUSINESS), (BUSINESS, USER)):
            votes = votes.forward(
                partial(
                    _propagate_labels,
                    side=side,
                    other=other,
                    count=count,
                    hub_degree=hub_degree,
                ),
                count,
            )
        cells = stage(
            votes.apply(
                lambda _, rows: _assign_majority_labels(
                    rows, USER, BUSINESS, hub_degree
                ).drop_columns("weight")
            )
        )
        members = {
            side: cells.filter(f"{side.name}_is_first").select(side.no, side.group)
            for side in _SIDES
        }
        return cls(cells.drop("user_is_first", "business_is_first"), members, True)

    def with_groups(self, rows: DataFrame, side: Side) -> DataFrame:
        """Add the group column by user or business index. ``rows`` should be staged or cheap to recompute."""
        if not self.is_grouped:
            return rows.withColumn(side.group, F.col(side.no))
        return join_lookups(rows, [Lookup(self.members[side], [side.no])])

    def cut(self, side: Side, loads: DataFrame, limit: float) -> Communities:
        """Split the groups of ``side`` whose total load exceeds ``limit``. ``loads`` has (group, load) rows."""
        if not self.is_grouped:
            return self
        totals = (
            loads.toDF("group", "load")
            .groupBy("group")
            .agg(F.sum("load").alias("load"))
        )
        if not (oversized := totals.filter(F.col("load") > limit).collect()):
            return self
        split_counts = [
            (group, math.ceil(_NUM_SPLITS * load / limit)) for group, load in oversized
        ]
        splits = F.broadcast(
            literal_table(
                loads.sparkSession, split_counts, f"{side.group} BIGINT, _pieces BIGINT"
            )
        )
        salted_group = F.xxhash64(
            side.group, F.pmod(F.xxhash64(side.no), F.col("_pieces"))
        )
        group = F.when(F.isnull("_pieces"), F.col(side.group)).otherwise(salted_group)

        def reassign_groups(df: DataFrame) -> DataFrame:
            return (
                df.join(splits, side.group, "left")
                .withColumn(side.group, group)
                .select(*df.columns)
            )

        members = {**self.members, side: reassign_groups(self.members[side])}
        split_load = self.cut_load + sum(load for _, load in oversized)
        return replace(
            self,
            cells=reassign_groups(self.cells),
            members=members,
            cut_load=split_load,
            regrouped=reassign_groups,
        )


def _partition_by_side(rows: pa.Table, side: Side, count: int) -> PartitionedRows:
    by_entity, by_cell = (
        hash_partition(rows, count, *keys)[1] for keys in ([side.no], CELL_KEYS)
    )
    return rows, np.where(rows[f"{side.name}_is_hot"].to_numpy(), by_cell, by_entity)


def _propagate_labels(
    _: int, rows: pa.Table, side: Side, other: Side, count: int, hub_degree: int
) -> list[PartitionedRows]:
    """Update the labels of ``side`` and repartition by ``other``. Each user starts with a unique label."""
    if "weight" not in rows.column_names:
        degrees = rows[USER.degree].to_numpy()
        rows = rows.drop_columns(USER.degree)
        rows = with_columns(
            rows,
            {USER.group: rows[USER.no], "weight": degrees * (degrees <= hub_degree)},
        )
    labeled = _assign_majority_labels(rows, side, other, hub_degree).drop_columns(
        [other.group, side.degree, f"{side.name}_reach"]
    )
    return [_partition_by_side(labeled, other, count)]


def _assign_majority_labels(
    rows: pa.Table, side: Side, other: Side, hub_degree: int
) -> pa.Table:
    """Assign each entity the group with the highest total ``weight`` among its neighbors. Hubs stay singletons."""
    rows, run_starts, run_lengths = sort_into_runs(rows, [side.no, other.group])
    entity_indices = rows[side.no].to_numpy()
    neighbor_labels = rows[other.group].to_numpy()
    first_runs = np.flatnonzero(np.diff(entity_indices[run_starts], prepend=-1))
    entity_starts = run_starts[first_runs]
    degrees = np.add.reduceat(run_lengths, first_runs)
    weights = np.add.reduceat(rows["weight"].to_numpy().astype(np.int64), run_starts)
    max_weight, best_run = np.divmod(
        np.maximum.reduceat(
            weights * len(run_starts) + np.arange(len(run_starts)), first_runs
        ),
        len(run_starts),
    )
    is_eligible = (degrees <= hub_degree) & ~rows[f"{side.name}_is_hot"].to_numpy()[
        entity_starts
    ]
    singleton_labels = (
        entity_indices[entity_starts]
        if side.name == USER.name
        else ~entity_indices[entity_starts]
    )
    entity_columns = {
        side.group: np.where(
            is_eligible & (max_weight > 0),
            neighbor_labels[run_starts[best_run]],
            singleton_labels,
        ),
        side.degree: degrees,
        f"{side.name}_reach": np.diff(first_runs, append=len(run_starts)),
        "weight": is_eligible,
    }
    columns = {
        name: np.repeat(values, degrees) for name, values in entity_columns.items()
    }
    return with_columns(
        rows,
        columns
        | {
            f"{side.name}_is_first": np.repeat(entity_starts, degrees)
            == np.arange(len(rows))
        },
    )
