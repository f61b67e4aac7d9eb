"""Integer-encoded rating matrix used by the pairwise and iterative jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmatch.functions.stars import DEFAULT_STARS
from starmatch.operators.ratings import (
    BUSINESS,
    PAIR_KEYS,
    USER,
    Side,
    is_usable,
    side_aggregates,
)
from starmatch.plans.arrow_tables import sort_into_runs, sort_table, with_columns
from starmatch.plans.bundles import BlockedTables, PartitionedRows, hash_partition
from starmatch.plans.joins import Workload
from starmatch.plans.ordering import with_row_index
from starmatch.plans.settings import task_count
from starmatch.plans.staging import concurrently, stage, stage_all

CELL_KEYS = [USER.no, BUSINESS.no]
# Memory cost of grouping and sorting a rating that still has its ids, relative to a narrow row.
_ID_ROW_COST = 8
# Sample size for choosing range partition bounds: target rows per partition, and the overall cap.
_SAMPLED_RANGE_ROWS = 200
_SAMPLED_ROWS = 1_000_000
# Number of low bits of an index that store the id's position within its range partition.
_POSITION_BITS = 33
# Aggregations that reduce the rows of a user-business pair, ordered by ``rating_id``, to its current rating.
_CURRENT_RATING_AGGS = {
    "stars": "last",
    "rating_id": "max",
    "first_rating_id": "min",
    "times_rated": "sum",
    "stars_total": "sum",
}


@dataclass(frozen=True)
class SideSummary:
    """Summary statistics over all users or all businesses, used to choose and size execution plans."""

    rating_count: int
    total: float
    max_degree: int
    squared_degrees: float

    @classmethod
    def of(cls, entities: DataFrame, side: Side) -> SideSummary:
        agg_exprs = (
            f"sum({side.degree})",
            f"sum({side.total})",
            f"max({side.degree})",
            f"sum(pow({side.degree}, 2))",
        )
        return cls(*(value or 0 for value in entities.selectExpr(*agg_exprs).first()))


@dataclass(frozen=True)
class RatingMatrix:
    """The current ratings, with integers in place of ids.

    Pairwise and iterative jobs shuffle many times more rows than there are ratings, so it pays to swap the long
    ids for numbers once. The numbers sort as the ids do, so ties can be broken without looking the ids up again.

    ``users`` and ``businesses`` hold the id, the number and the totals that :class:`Side` names. ``cells`` has one
    row per current rating: both numbers, both sides' totals, ``stars`` and ``first_rating_id``. All are staged.
    """

    cells: DataFrame
    users: DataFrame
    businesses: DataFrame
    summaries: Mapping[Side, SideSummary]

    @classmethod
    def build(cls, ratings: DataFrame) -> RatingMatrix:
        """Build the matrix by sorting by business, then by user. Each sort yields that side's indices and aggregates."""
        spark = ratings.sparkSession
        count = ratings.count()
        valid_ratings = ratings.filter(is_usable())
        num_tasks = task_count(ratings, count * _ID_ROW_COST)
        sample_fraction = min(
            num_tasks * _SAMPLED_RANGE_ROWS, _SAMPLED_ROWS, count
        ) / max(count, 1)
        sample = (
            valid_ratings.select(*PAIR_KEYS)
            .sample(fraction=sample_fraction, seed=0)
            .toArrow()
        )
        business_ranges, user_ranges = (
            _IdRanges.of(sample, side, num_tasks) for side in (BUSINESS, USER)
        )

        def partition_by_business(rows: pa.Table) -> PartitionedRows:
            rows = sort_table(
                _xor_first_rating_ids(_aggregate_current_ratings(rows, "_partner")),
                BUSINESS.id,
            )
            return rows.drop_columns("_partner"), business_ranges.find(rows, "_partner")

        def partition_by_user(block_id: int, rows: pa.Table) -> list[PartitionedRows]:
            rows = business_ranges.number(
                block_id,
                _aggregate_current_ratings(_xor_first_rating_ids(rows)).drop_columns(
                    "rating_id"
                ),
            )
            return [(rows, user_ranges.find(rows, BUSINESS.no))]

        def build_cells(block_id: int, rows: pa.Table) -> pa.Table:
            return user_ranges.number(block_id, rows).drop_columns(
                ["times_rated", "stars_total"]
            )

        initial_aggs = (
            "rating_id AS first_rating_id",
            "1L AS times_rated",
            "stars AS stars_total",
        )
        rows = valid_ratings.selectExpr(
            *PAIR_KEYS,
            "stars",
            "rating_id",
            *initial_aggs,
            f"xxhash64({USER.id}) AS _partner",
        )
        rows = stage(
            BlockedTables.of(rows, num_tasks, partition_by_business)
            .forward(partition_by_user, num_tasks)
            .apply(build_cells)
        )
        users, businesses = stage_all(
            user_ranges.entities(rows), business_ranges.entities(rows)
        )
        cells = user_ranges.with_whole_totals(
            business_ranges.with_whole_totals(rows.drop(*PAIR_KEYS), businesses), users
        )
        user_summary, business_summary = concurrently(
            spark,
            lambda: SideSummary.of(users, USER),
            lambda: SideSummary.of(businesses, BUSINESS),
        )
        return cls(
            cells, users, businesses, {USER: user_summary, BUSINESS: business_summary}
        )

    @property
    def spark(self) -> SparkSession:
        return self.cells.sparkSession

    @property
    def rating_count(self) -> int:
        return self.summaries[USER].rating_count

    @property
    def global_mean(self) -> float:
        """The mean of the current ratings, or the default if there are none."""
        return (
            self.summaries[USER].total / self.rating_count
            if self.rating_count
            else DEFAULT_STARS
        )

    def max_degree(self, side: Side) -> int:
        return self.summaries[side].max_degree

    def pairing_workload(self, side: Side) -> Workload:
        """Return the estimated workload of self-joining the ratings on user or on business."""
        return Workload(
            self.summaries[side].squared_degrees, self.max_degree(side) ** 2
        )

    def narrowed(self, requests: DataFrame) -> RatingMatrix:
        """Filter to the users and businesses in the staged ``requests``, and to those users' cells.

        Aggregates are not recomputed. For a small request set, this scans each table once and leaves very little data
        to shuffle downstream.
        """
        users, businesses = stage_all(
            self.users.join(requests, USER.id, "left_semi"),
            self.businesses.join(requests, BUSINESS.id, "left_semi"),
        )
        cells = stage(self.cells.join(users, USER.no, "left_semi"))
        return replace(self, cells=cells, users=users, businesses=businesses)

    def with_numbers_as_ids(self) -> RatingMatrix:
        """Return a copy that uses indices as ids, for requests that were generated from the matrix and are already encoded."""
        users = self.users.withColumn(USER.id, F.col(USER.no))
        return replace(
            self,
            users=users,
            businesses=self.businesses.withColumn(BUSINESS.id, F.col(BUSINESS.no)),
        )

    def entities(self, side: Side) -> DataFrame:
        return self.users if side is USER else self.businesses

    def encode(self, requests: DataFrame) -> DataFrame:
        """Left-join both sides' indices and aggregates by id. They are null for ids with no ratings."""
        return requests.join(self.users, USER.id, "left").join(
            self.businesses, BUSINESS.id, "left"
        )

    def decode(self, df: DataFrame, side: Side, **index_columns: str) -> DataFrame:
        """Replace indices of ``side`` with ids. Each keyword maps an output id column to the index column it replaces."""
        for id_column, index_column in index_columns.items():
            id_lookup = (
                self.entities(side)
                .select(side.no, side.id)
                .toDF(index_column, id_column)
            )
            df = df.join(id_lookup, index_column).drop(index_column)
        return df

    def decode_cells(self, df: DataFrame) -> DataFrame:
        """Replace ``user_no`` and ``business_no`` with ``user_id`` and ``business_id``."""
        return self.decode(
            self.decode(df, USER, user_id=USER.no), BUSINESS, business_id=BUSINESS.no
        )


def assign_dense_indices(ratings: DataFrame, side: Side) -> DataFrame:
    """Return the distinct users or businesses with consecutive zero-based indices, assigned in id order."""
    return with_row_index(ratings.select(side.id).distinct(), [side.id], side.no)


def _aggregate_current_ratings(rows: pa.Table, *extra_keys: str) -> pa.Table:
    pairs = (
        sort_table(rows, "rating_id")
        .group_by([*PAIR_KEYS, *extra_keys], use_threads=False)
        .aggregate(list(_CURRENT_RATING_AGGS.items()))
    )
    return pairs.rename_columns(
        {f"{name}_{agg}": name for name, agg in _CURRENT_RATING_AGGS.items()}
    )


def _xor_first_rating_ids(rows: pa.Table) -> pa.Table:
    """XOR ``first_rating_id`` with ``rating_id``, which usually gives zero. Applying it again restores the value."""
    return with_columns(
        rows,
        {
            "first_rating_id": pc.bit_wise_xor(
                rows["first_rating_id"], rows["rating_id"]
            )
        },
    )


@dataclass(frozen=True)
class _IdRanges:
    """Range partitioner for one side's ids. ``bounds`` holds the upper bound of every partition except the last.

    A hot id appears as several consecutive bounds. The partitions between them are its shards and contain no other id.
    """

    side: Side
    bounds: np.ndarray

    @classmethod
    def of(cls, sample: pa.Table, side: Side, count: int) -> _IdRanges:
        """Choose bounds for ``count`` partitions. The sample affects only the partitioning, never the results."""
        ids = np.sort(sample[side.id].to_numpy())
        return cls(
            side, ids[np.arange(1, count) * len(ids) // count] if len(ids) else ids
        )

    def find(self, rows: pa.Table, salt_column: str) -> np.ndarray:
        """Return each row's partition. Rows of a hot id are spread over its shards by the integer ``salt_column``."""
        encoded_ids = rows[self.side.id].combine_chunks().dictionary_encode()
        first_shard, num_shards = (
            values[encoded_ids.indices.to_numpy()]
            for values in self._shards(np.asarray(encoded_ids.dictionary))
        )
        return first_shard + hash_partition(rows, 2**30, salt_column)[1] % num_shards

    def number(self, block_id: int, ratings: pa.Table) -> pa.Table:
        """Add a number and totals to the current ratings of one range, and leave each id in its first row only."""
        side, (ratings, starts, lengths) = self.side, sort_into_runs(
            ratings, [self.side.id]
        )
        if len(starts) == 1:
            (block_id,), _ = self._shards(ratings[side.id][:1].to_numpy())
        source_columns = {
            side.total: "stars",
            side.rows: "times_rated",
            side.rows_total: "stars_total",
        }
        totals = {
            name: np.add.reduceat(ratings[source].to_numpy(), starts)
            for name, source in source_columns.items()
        }
        values_per_id = {
            side.degree: lengths,
            **totals,
            side.no: (block_id << _POSITION_BITS) + np.arange(len(starts)),
        }
        is_first = np.repeat(starts, lengths) == np.arange(len(ratings))
        columns = {
            name: np.repeat(values, lengths) for name, values in values_per_id.items()
        }
        return with_columns(
            ratings, {side.id: pc.if_else(is_first, ratings[side.id], None), **columns}
        )

    def entities(self, indexed_ratings: DataFrame) -> DataFrame:
        """Return one row per id with its aggregates and index, merging the shards of hot ids."""
        id_column = self.side.id
        index_column = self.side.no
        agg_columns = side_aggregates(self.side)
        entities = indexed_ratings.filter(F.isnotnull(id_column)).select(
            id_column, *agg_columns, index_column
        )
        if not (hot_indices := self._hot_numbers()):
            return entities
        is_hot = F.col(index_column).isin(hot_indices)
        hot_entities = (
            entities.filter(is_hot)
            .groupBy(id_column, index_column)
            .agg(*(F.sum(name).alias(name) for name in agg_columns))
        )
        return entities.filter(~is_hot).unionByName(hot_entities)

    def with_whole_totals(self, cells: DataFrame, entities: DataFrame) -> DataFrame:
        """Replace the per-shard aggregates in the cells of hot ids with the totals across all their shards.

        There are fewer hot ids than tasks, so they are safe to collect to the driver.
        """
        index_col = F.col(self.side.no)
        hot_indices = self._hot_numbers()
        if not (
            hot_rows := hot_indices
            and entities.filter(index_col.isin(hot_indices)).collect()
        ):
            return cells
        for name in side_aggregates(self.side):
            totals_by_index = F.create_map(
                *(
                    F.lit(row[column])
                    for row in hot_rows
                    for column in (self.side.no, name)
                )
            )
            total = F.when(
                index_col.isin(hot_indices), F.element_at(totals_by_index, index_col)
            ).otherwise(F.col(name))
            cells = cells.withColumn(name, total)
        return cells

    def _shards(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first partition and the number of shards for each id."""
        left, right = (
            np.searchsorted(self.bounds, ids, search_side)
            for search_side in ("left", "right")
        )
        return left + (right - left > 1), np.maximum(right - left - 1, 1)

    def _hot_numbers(self) -> list[int]:
        first_shard, num_shards = self._shards(np.unique(self.bounds))
        return (first_shard[num_shards > 1] << _POSITION_BITS).tolist()
