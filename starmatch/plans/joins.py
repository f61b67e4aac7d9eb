"""Skew-aware joins that distribute hot keys across multiple tasks."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmatch.plans.arrow_tables import join_tables, sort_into_runs
from starmatch.plans.bundles import BlockedTables, PartitionedRows, hash_partition
from starmatch.plans.settings import BROADCAST_ROWS, HOT_KEY_ROWS, task_count
from starmatch.plans.staging import concurrently, stage

_TILES_PER_TASK = 4


class Workload(NamedTuple):
    """Upper bounds on a join's output row count, in total and for its largest key."""

    total: float
    largest: float

    @classmethod
    def of(cls, keys: DataFrame, work: Column | str) -> Workload:
        """Compute the workload from a DataFrame with one row per join key."""
        return cls(
            *(value or 0.0 for value in keys.agg(F.sum(work), F.max(work)).first())
        )


class TiledJoin(NamedTuple):
    """Both sides of a join, with the join ``keys`` that distribute its ``work`` evenly across ``tasks``."""

    left: DataFrame
    right: DataFrame
    keys: list[str]
    tasks: int
    work: float

    def join(self) -> DataFrame:
        left, right = (
            side.repartition(self.tasks, *self.keys) for side in (self.left, self.right)
        )
        return left.join(right.hint("merge"), self.keys).drop(
            "_grid_row", "_grid_column"
        )

    def bundles(self, *columns: str) -> BlockedTables:
        """Co-partition both sides into blocks of whole tiles. If ``columns`` is given, keep only those and the keys."""

        def to_blocks(side: DataFrame) -> BlockedTables:
            selected_cols = [
                name
                for name in side.columns
                if not columns or name in (*self.keys, *columns)
            ]
            return BlockedTables.by(side.select(*selected_cols), self.tasks, *self.keys)

        return to_blocks(self.left).beside(to_blocks(self.right))


def suffix_columns(
    rows: DataFrame, suffix: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Append ``suffix`` to every column name not in ``exclude``, to disambiguate the two sides of a pair."""
    return rows.toDF(
        *(name if name in exclude else name + suffix for name in rows.columns)
    )


def join_totals(
    rows: DataFrame, totals: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join each row to the aggregate for its key.

    Adaptive query execution (AQE) only splits a skewed join if both sides come directly from a shuffle, but an
    aggregate is already partitioned. Rebalancing the aggregate, which is the small side, lets Spark split the hot
    keys in ``rows``. Staged tables do not need this hint.
    """
    return rows.join(totals.hint("rebalance"), keys, how)


def broadcast_if_small(
    staged_df: DataFrame, row_cost: Column | None = None
) -> DataFrame:
    """Measure a staged table and add a broadcast hint if it is small enough. Larger tables use a shuffle join.

    ``row_cost`` is the weight of a row relative to a typical narrow row, such as the length of an array column.
    """
    size = (
        staged_df.count()
        if row_cost is None
        else staged_df.agg(F.zeroifnull(F.sum(row_cost))).first()[0]
    )
    return F.broadcast(staged_df) if size <= BROADCAST_ROWS.of(staged_df) else staged_df


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    workload: Workload | None = None,
    row_cost: float = 1.0,
) -> DataFrame:
    """Run a many-to-many inner join with tasks sized by output row count.

    Spark sizes tasks by input bytes, which is a poor estimate when a key's output is the product of its two sides.
    This function therefore counts the rows per key first, unless the caller provides the ``workload``. A key too
    large for one task is split into a grid of tiles: each left row is assigned to one grid row and each right row to
    one grid column, so every pair is joined exactly once. A key is only split if it exceeds a fixed fraction of the
    work per task, which bounds the size of the broadcast list of hot keys.

    Both sides may be read more than once, so they should be staged or cheap to recompute. ``row_cost`` is the weight
    of an output row relative to a typical narrow row.
    """
    return cut_into_tiles(left, right, key, workload, row_cost).join()


def cut_into_tiles(
    left: DataFrame,
    right: DataFrame,
    key: str,
    workload: Workload | None = None,
    row_cost: float = 1.0,
    whole_right: bool = False,
) -> TiledJoin:
    """Prepare both sides of a :func:`tiled_join`. With ``whole_right``, each tile gets all right rows for its key."""
    key_sizes = (
        left.selectExpr(key, "1D AS _left", "0D AS _right")
        .union(right.selectExpr(key, "0D", "1D"))
        .groupBy(key)
        .agg(F.expr("sum(_left) AS _left"), F.expr("sum(_right) AS _right"))
        .selectExpr("*", f"(_left * _right + _left + _right) * {row_cost} AS _work")
    )
    total_work, max_key_work = workload or Workload.of(key_sizes, "_work")
    num_tasks = task_count(left, total_work)
    tile_work = max(HOT_KEY_ROWS.of(left), total_work / (num_tasks * _TILES_PER_TASK))

    keys = [key]
    if max_key_work > tile_work:
        grids = F.broadcast(
            _compute_tile_grids(
                key_sizes.filter(F.col("_work") > tile_work),
                key,
                tile_work,
                whole_right,
            )
        )
        left = _replicate_to_tiles(
            left, grids, key, fixed="_grid_row", every="_grid_column"
        )
        right = _replicate_to_tiles(
            right, grids, key, fixed="_grid_column", every="_grid_row"
        )
        keys += ["_grid_row", "_grid_column"]
    return TiledJoin(left, right, keys, num_tasks, total_work)


def generate_pairs_within_groups(
    rows: DataFrame,
    group_col: str,
    item_col: str,
    lead_col: str | None = None,
    reflexive: bool = False,
    workload: Workload | None = None,
) -> DataFrame:
    """Return each unordered pair of items in a group once, with non-group columns suffixed ``_1`` and ``_2``.

    The lower item comes first. If the boolean column ``lead_col`` is given, only pairs containing a lead item are
    generated, so the cost scales with the number of lead items. The first item is then always a lead item, even if
    it is the higher one. With ``reflexive``, self-pairs are included.
    """
    first = F.col(f"{item_col}_1")
    second = F.col(f"{item_col}_2")
    is_canonical = first <= second if reflexive else first < second
    lead_df = rows
    if lead_col:
        lead_df = rows.filter(F.col(lead_col))
        is_canonical = is_canonical | ~F.col(f"{lead_col}_2")
    return tiled_join(
        suffix_columns(lead_df, "_1", [group_col]),
        suffix_columns(rows, "_2", [group_col]),
        group_col,
        workload,
    ).filter(is_canonical)


def symmetrize_pairs(
    pairs: DataFrame, first: str, second: str, output_cols: tuple[str, str]
) -> DataFrame:
    """Emit each unordered pair in both directions, as ``output_cols``. Self-pairs are emitted only once."""
    is_forward = F.col("_forward")
    return (
        pairs.withColumn("_forward", F.explode(F.lit([True, False])))
        .filter(is_forward | (F.col(first) != F.col(second)))
        .select(
            F.when(is_forward, F.col(first))
            .otherwise(F.col(second))
            .alias(output_cols[0]),
            F.when(is_forward, F.col(second))
            .otherwise(F.col(first))
            .alias(output_cols[1]),
            *(name for name in pairs.columns if name not in (first, second)),
        )
    )


def filter_pairs_by_items(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Keep pairs whose ``<name>_1`` or ``<name>_2`` is in ``items``, a staged table of distinct ``<name>`` values."""
    flagged_items = items.withColumn("_marked", F.lit(True))
    flagged_pairs = pairs
    for suffix in ("_1", "_2"):
        flagged_pairs = flagged_pairs.join(
            suffix_columns(flagged_items, suffix), items.columns[0] + suffix, "left"
        )
    return flagged_pairs.filter("_marked_1 OR _marked_2").select(*pairs.columns)


def find_shared_links(
    pairs: DataFrame, left: DataFrame, right: DataFrame, link_col: str
) -> DataFrame:
    """For each pair ``(a, b)``, find the ``link_col`` values shared by ``a`` in ``left`` and ``b`` in ``right``.

    ``pairs`` contains only the two key columns, named as in ``left`` and ``right``; the result has the columns of
    both. Each pair scans the shorter of its two adjacency lists and probes the longer one, so the cost depends on the
    shorter list even if the other is as long as the whole table. ``left`` and ``right`` should be staged.
    """
    left_key, right_key = pairs.columns
    sized_pairs = join_totals(
        pairs, left.groupBy(left_key).agg(F.count("*").alias("_left")), left_key
    )
    sized_pairs = join_totals(
        sized_pairs,
        right.groupBy(right_key).agg(F.count("*").alias("_right")),
        right_key,
    )
    routed_pairs = stage(
        sized_pairs.select(
            left_key, right_key, (F.col("_left") <= F.col("_right")).alias("_walk_left")
        )
    )
    via_left, via_right = concurrently(
        pairs.sparkSession,
        lambda: tiled_join(routed_pairs.filter("_walk_left"), left, left_key).join(
            right, [right_key, link_col]
        ),
        lambda: tiled_join(
            routed_pairs.filter("NOT _walk_left"), right, right_key
        ).join(left, [left_key, link_col]),
    )
    return via_left.unionByName(via_right).drop("_walk_left")


def probe_shared_links(
    pairs: DataFrame, left: DataFrame, right: DataFrame, link_col: str
) -> DataFrame:
    """Variant of :func:`find_shared_links` for integer keys, where every adjacency list in ``left`` is short.

    The lists stay co-located with their pairs. Only the lookup keys are sent to ``right``, which returns any matches.
    """
    left_key, right_key = pairs.columns
    tiles = cut_into_tiles(pairs, left, left_key)
    keys = tiles.keys
    num_blocks = task_count(right, right.count() + tiles.work)
    output_cols = [
        left_key,
        right_key,
        *left.drop(left_key).columns,
        *right.drop(right_key, link_col).columns,
    ]

    def build_requests(_: int, *sides: pa.Table) -> PartitionedRows:
        links, run_starts, _ = sort_into_runs(
            join_tables(*sides, keys).select([right_key, link_col]),
            [right_key, link_col],
        )
        return hash_partition(links.take(run_starts), num_blocks, right_key, link_col)

    def join_responses(
        _: int, block_pairs: pa.Table, left_links: pa.Table, matches: pa.Table
    ) -> pa.Table:
        return join_tables(
            join_tables(block_pairs, left_links, keys), matches, [right_key, link_col]
        ).select(output_cols)

    responses = tiles.bundles(right_key, link_col).fetch(
        build_requests,
        BlockedTables.by(right, num_blocks, right_key, link_col),
        lambda _, rows: rows,
    )
    return tiles.bundles().beside(responses).apply(join_responses)


def _compute_tile_grids(
    hot_keys: DataFrame, key: str, tile_work: float, whole_right: bool
) -> DataFrame:
    """Compute the grid dimensions for each hot key. Tiles are roughly square to minimize row replication."""
    num_tiles = F.ceil(F.col("_work") / tile_work)
    square_grid_rows = F.ceil(
        F.sqrt(num_tiles * (F.col("_left") + 1) / (F.col("_right") + 1))
    )
    grid_rows = num_tiles if whole_right else F.least(num_tiles, square_grid_rows)
    return hot_keys.select(
        key,
        F.least(grid_rows, F.ceil("_left") + 1).alias("_grid_rows"),
        F.least(F.ceil(num_tiles / grid_rows), F.ceil("_right") + 1).alias(
            "_grid_columns"
        ),
    )


def _replicate_to_tiles(
    side: DataFrame, grids: DataFrame, key: str, fixed: str, every: str
) -> DataFrame:
    """Hash each row to one ``fixed`` coordinate, so task retries are deterministic, and replicate along ``every``."""
    return (
        side.join(grids, key, "left")
        .fillna(1, ["_grid_rows", "_grid_columns"])
        .select(
            *side.columns,
            F.pmod(F.xxhash64(*side.columns), F.col(f"{fixed}s")).alias(fixed),
            F.explode(F.sequence(F.lit(0), F.col(f"{every}s") - 1)).alias(every),
        )
    )
