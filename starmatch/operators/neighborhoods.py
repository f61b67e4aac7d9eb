"""Correlate requested businesses with their neighbors without shuffling business pairs.

Each non-hub business is assigned a *home* block, shared with its community. A user's rating history is replicated once
to the home block of every business they rated or requested. A block therefore has all raters of its local businesses
and can correlate them with any other business, so each request is computed entirely in its business's home block.

A business with too many raters or requests for this is *crowded* (a hot key). Its requests are replicated along with the
user's history instead, and each neighbor's weight is computed in that neighbor's home block. The caller must look up
the remaining case: a crowded business paired with a hub.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmatch.functions.similarity import ZERO_TOLERANCE
from starmatch.operators.communities import Communities
from starmatch.operators.matrix import CELL_KEYS, RatingMatrix
from starmatch.operators.pair_products import correlations
from starmatch.operators.ratings import BUSINESS, USER
from starmatch.plans.arrow_tables import (
    join_tables,
    sort_into_runs,
    sort_table,
    with_columns,
)
from starmatch.plans.bundles import BlockedTables, PartitionedRows, hash_partition
from starmatch.plans.joins import broadcast_if_small
from starmatch.plans.settings import HUB_DEGREE, task_count
from starmatch.plans.staging import concurrently, stage

BlockTransform = Callable[[pa.Table], pa.Table]

# Maximum length of a history that is replicated in full, as a multiple of the hub degree threshold.
_MAX_HISTORY_LENGTH = 10
# Approximate number of rating pairs that a block generates at a time.
_PAIRS_PER_CHUNK = 100_000


@dataclass(frozen=True)
class Neighborhoods:
    """Rating histories and requests, co-partitioned by home block.

    ``blocks`` has four tables: histories, requests for crowded businesses, all other requests, and local businesses.
    ``crowded_pairs`` are the requests for crowded businesses. ``crowded_matrix`` has only those businesses' cells.
    """

    blocks: BlockedTables
    crowded_pairs: DataFrame
    crowded_matrix: RatingMatrix

    @staticmethod
    def suit(matrix: RatingMatrix) -> bool:
        """Return whether hub users, if any, are small enough to replicate and cause at most half the pairing workload."""
        hub_degree = HUB_DEGREE.of(matrix.cells)
        max_user_degree = matrix.max_degree(USER)
        if not hub_degree < max_user_degree <= _MAX_HISTORY_LENGTH * hub_degree:
            return max_user_degree <= hub_degree
        hubs = matrix.users.filter(F.col(USER.degree) > hub_degree)
        return (
            2 * _sum_expr(hubs, f"pow({USER.degree}, 2)")
            <= matrix.pairing_workload(USER).total
        )

    @classmethod
    def of(
        cls,
        matrix: RatingMatrix,
        communities: Communities,
        pairs: DataFrame,
        extra_columns: list[str],
    ) -> Neighborhoods:
        """Partition the rating histories and the requested ``pairs`` into home blocks.

        ``pairs`` must be staged and distinct, with both indices, both degrees and ``business_mean``. Histories include
        the columns needed to compute weights, plus the ``extra_columns`` of the cells.
        """
        hub_degree = HUB_DEGREE.of(pairs)
        hubs = matrix.businesses.filter(F.col(BUSINESS.degree) > hub_degree).selectExpr(
            BUSINESS.no, "true AS is_hub"
        )
        request_counts = (
            pairs.filter(F.col(BUSINESS.degree) <= hub_degree)
            .groupBy(BUSINESS.no)
            .count()
        )
        frequently_requested = request_counts.filter(
            F.col("count") > hub_degree
        ).selectExpr(BUSINESS.no, "false")
        crowded, request_load, history_load = concurrently(
            matrix.spark,
            lambda: broadcast_if_small(stage(hubs.union(frequently_requested))),
            lambda: _sum_expr(pairs, USER.degree),
            lambda: _sum_expr(communities.cells, "user_reach"),
        )
        crowded_requests, local_requests = (
            pairs.join(crowded, BUSINESS.no, how) for how in ("left_semi", "left_anti")
        )

        def exclude_hubs(cells: DataFrame) -> DataFrame:
            return cells.join(crowded.filter("is_hub"), BUSINESS.no, "left_anti")

        loads = exclude_hubs(communities.cells).select(BUSINESS.group, USER.degree)
        local_requests = stage(
            communities.with_groups(
                local_requests.select(*CELL_KEYS, USER.degree), BUSINESS
            )
        )
        crowded_request_users = communities.with_groups(
            crowded_requests.select(USER.no, USER.degree), USER
        )
        for requests, side in (
            (local_requests, BUSINESS),
            (crowded_request_users, USER),
        ):
            loads = loads.union(requests.select(side.group, USER.degree))
        work = matrix.pairing_workload(USER).total + request_load
        communities = communities.cut(BUSINESS, loads, work / task_count(pairs, work))

        num_blocks = task_count(
            pairs, history_load + request_load + communities.cut_load
        )
        home_block = (
            F.pmod(F.xxhash64(BUSINESS.group), F.lit(num_blocks))
            .cast("int")
            .alias("home")
        )
        routed_requests = communities.regrouped(local_requests).select(
            *CELL_KEYS, home_block
        )
        rated_blocks = exclude_hubs(communities.cells).select(USER.no, home_block)
        cells = matrix.cells.select(
            *CELL_KEYS, "stars", *extra_columns, BUSINESS.rows, BUSINESS.rows_total
        )

        def partition_user_blocks(df: DataFrame) -> BlockedTables:
            return BlockedTables.of(
                df,
                num_blocks,
                lambda batch: hash_partition(
                    sort_table(_distinct_user_blocks(batch), USER.no),
                    num_blocks,
                    USER.no,
                ),
            )

        by_user = partition_user_blocks(routed_requests.select(USER.no, "home")).beside(
            partition_user_blocks(rated_blocks)
        )
        for table in (cells, crowded_requests.select(*CELL_KEYS, "business_mean")):
            by_user = by_user.beside(BlockedTables.by(table, num_blocks, USER.no))
        blocks = by_user.forward(_route_histories, num_blocks)
        for table in (
            routed_requests,
            exclude_hubs(communities.members[BUSINESS]).select(BUSINESS.no, home_block),
        ):
            blocks = blocks.beside(
                BlockedTables.of(
                    table,
                    num_blocks,
                    lambda rows: _route_to_home_block(rows, BUSINESS.no),
                )
            )
        return cls(
            blocks,
            crowded_requests,
            replace(matrix, cells=matrix.cells.join(crowded, BUSINESS.no, "left_semi")),
        )

    def neighbors(
        self,
        add_weights: BlockTransform,
        hub_neighbors: DataFrame | None,
        *finalizers: BlockTransform,
    ) -> list[DataFrame]:
        """Return one DataFrame per finalizer, applied to blocks that contain all weighted neighbors of their requests.

        ``add_weights`` receives neighbors with both means, ``common`` and ``correlation``. ``hub_neighbors`` has the same
        columns as its output, for the neighbors of ``crowded_pairs`` that are hubs. It is None if there are no such pairs.
        """
        num_blocks = self.blocks.count

        def process_local_requests(finalize: BlockTransform) -> DataFrame:
            return self.blocks.apply(
                lambda _, histories, __, requests, ___: finalize(
                    add_weights(_correlate_neighbors(histories, requests))
                )
            )

        if hub_neighbors is None:
            return [process_local_requests(finalize) for finalize in finalizers]

        def weight_crowded_requests(
            _: int,
            histories: pa.Table,
            requests: pa.Table,
            __: pa.Table,
            local_businesses: pa.Table,
        ) -> list[PartitionedRows]:
            weighted = add_weights(
                _correlate_neighbors(histories, requests, local_businesses)
            )
            return [
                hash_partition(
                    sort_table(weighted, "neighbor_no"), num_blocks, *CELL_KEYS
                )
            ]

        weighted = self.blocks.forward(weight_crowded_requests, num_blocks)
        crowded_neighbors = weighted.beside(
            BlockedTables.by(
                hub_neighbors.select(*weighted.schemas[0].names), num_blocks, *CELL_KEYS
            )
        )
        return [
            process_local_requests(finalize).union(
                crowded_neighbors.apply(
                    lambda _, *tables, finalize=finalize: finalize(
                        pa.concat_tables(tables)
                    )
                )
            )
            for finalize in finalizers
        ]


def _sum_expr(df: DataFrame, expr: str) -> float:
    return df.selectExpr(f"sum({expr})").first()[0] or 0


def _route_to_home_block(rows: pa.Table, order: str) -> PartitionedRows:
    rows = sort_table(rows, order)
    return rows.drop_columns("home"), rows["home"].to_numpy()


def _distinct_user_blocks(rows: pa.Table) -> pa.Table:
    return rows.group_by([USER.no, "home"], use_threads=False).aggregate([])


def _route_histories(
    _: int, asking: pa.Table, rating: pa.Table, cells: pa.Table, following: pa.Table
) -> list[PartitionedRows]:
    user_blocks = _distinct_user_blocks(pa.concat_tables([rating, asking]))
    replicated_cells = join_tables(
        cells.rename_columns({BUSINESS.no: "neighbor_no"}), user_blocks, [USER.no]
    )
    return [
        _route_to_home_block(rows, USER.no)
        for rows in (
            replicated_cells,
            join_tables(following, _distinct_user_blocks(rating), [USER.no]),
        )
    ]


def _correlate_neighbors(
    histories: pa.Table, requests: pa.Table, local_businesses: pa.Table | None = None
) -> pa.Table:
    """Join requests to their neighbors and add correlations. For crowded requests, ``local_businesses`` limits the neighbors."""
    row_count = histories[BUSINESS.rows].to_numpy()
    total = histories[BUSINESS.rows_total].to_numpy()
    deviation = histories["stars"].to_numpy() * row_count - total
    entries = histories.select([USER.no, "neighbor_no"])
    entries = with_columns(
        entries,
        {
            "deviation": np.where(
                np.abs(deviation) < total * ZERO_TOLERANCE, 0, deviation
            )
        },
    )
    ratings = with_columns(
        histories.drop_columns([BUSINESS.rows, BUSINESS.rows_total]),
        {"neighbor_mean": total / row_count},
    )
    if local_businesses is None:
        positions = pc.index_in(
            requests[BUSINESS.no], ratings["neighbor_no"].combine_chunks()
        )
        requests = with_columns(
            requests, {"business_mean": ratings["neighbor_mean"].take(positions)}
        )
    else:
        ratings = ratings.filter(
            pc.is_in(
                ratings["neighbor_no"], local_businesses[BUSINESS.no].combine_chunks()
            )
        )
    neighbors = join_tables(requests, ratings, [USER.no])
    pair_columns = (
        (BUSINESS.no, "neighbor_no")
        if local_businesses is None
        else ("neighbor_no", BUSINESS.no)
    )
    common, *sums = _pair_sums(
        entries, *(neighbors[column].to_numpy() for column in pair_columns)
    )
    return with_columns(
        neighbors,
        {"common": common.astype(np.int64), "correlation": correlations(*sums)},
    )


def _pair_sums(entries: pa.Table, local: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Compute ``common``, ``xy``, ``xx`` and ``yy`` for each pair of a block-local business and another business."""
    entries, starts, lengths = sort_into_runs(entries, [USER.no])
    encoded = pa.array(
        np.concatenate([entries["neighbor_no"].to_numpy(), local, other])
    ).dictionary_encode()
    items, local, other = np.split(
        encoded.indices.to_numpy().astype(np.int64),
        [len(entries), len(entries) + len(local)],
    )
    num_items = len(encoded.dictionary)
    deviation = entries["deviation"].to_numpy()
    pair_keys, inverse = np.unique(local * num_items + other, return_inverse=True)

    left_rows, right_rows = (
        np.flatnonzero(np.bincount(codes, minlength=num_items)[items])
        for codes in (local, other)
    )
    left_rows = left_rows[np.argsort(items[left_rows], kind="stable")]
    right_starts, right_ends = (
        np.repeat(np.searchsorted(right_rows, bounds), lengths)[left_rows]
        for bounds in (starts, starts + lengths)
    )
    chunk_starts = np.flatnonzero(
        np.diff(np.cumsum(right_ends - right_starts) // _PAIRS_PER_CHUNK, prepend=-1)
    )
    sums = np.zeros((4, len(pair_keys)))
    for chunk in map(slice, chunk_starts, [*chunk_starts[1:], None]):
        counts = right_ends[chunk] - right_starts[chunk]
        first = np.repeat(left_rows[chunk], counts)
        second = right_rows[
            np.arange(len(first))
            + np.repeat(right_ends[chunk] - np.cumsum(counts), counts)
        ]
        low, high = np.searchsorted(
            pair_keys, (items[left_rows[chunk][[0, -1]]] + [0, 1]) * num_items
        )
        positions = (
            pc.index_in(
                items[first] * num_items + items[second], pa.array(pair_keys[low:high])
            )
            .fill_null(-1)
            .to_numpy()
        )
        matched = np.flatnonzero(positions >= 0)
        positions = positions[matched].astype(np.intp)
        x = deviation[first[matched]]
        y = deviation[second[matched]]
        for total, terms in zip(sums, (None, x * y, x * x, y * y)):
            total[low:high] += np.bincount(positions, terms, high - low)
    return sums[:, inverse]
