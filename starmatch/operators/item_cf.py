"""Item-based collaborative filtering.

A user's rating of a business is predicted as the weighted mean of their own ratings of its *neighbors*, the
businesses they have rated. A neighbor's weight is its correlation with the target business, or 1 if the correlation
is undefined. If the two have no common raters, the weight is the lower mean rating divided by the higher. Only
positive weights are used. Means are computed over all usable rows, including superseded ratings.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmatch.functions.similarity import RANKING_DECIMALS, rounded_score_desc
from starmatch.functions.stars import clamp, fallback_prediction
from starmatch.operators.communities import Communities
from starmatch.operators.estimated_weights import estimate_pair_sums
from starmatch.operators.long_histories import HubHistories
from starmatch.operators.matrix import CELL_KEYS, RatingMatrix
from starmatch.operators.neighborhoods import Neighborhoods, BlockTransform
from starmatch.operators.pearson import ITEM_PAIR, CorrelationLookup, with_item_pair
from starmatch.operators.ratings import BUSINESS, USER
from starmatch.plans.arrow_tables import sort_into_runs, with_columns
from starmatch.plans.joins import TiledJoin, cut_into_tiles, join_totals, tiled_join
from starmatch.plans.lookups import Lookup, join_lookups
from starmatch.plans.ordering import top_k
from starmatch.plans.settings import HUB_DEGREE
from starmatch.plans.staging import deferred, stage

MAX_NEIGHBORS = 60
# Neighbor selection order: earliest rated by the user, or highest weight.
FIRST, STRONGEST = "first", "strongest"
# Above this fraction of the full ratings self-join workload, filtering to a batch's pairs costs more than it saves.
_MAX_FILTERED_SHARE = 0.1


def neighbor_order(order: str) -> list[Column]:
    if order == FIRST:
        return [F.col("first_rating_id")]
    if order == STRONGEST:
        return [rounded_score_desc(F.col("weight")), F.col("neighbor_no")]
    raise ValueError(f"order must be {FIRST!r} or {STRONGEST!r}, not {order!r}")


def weighted_mean_stars(weight: Column) -> Column:
    """Aggregate the neighbors' stars into a weighted mean, or null if no neighbor has a ``weight``."""
    return clamp(F.sum(weight * F.col("stars")) / F.sum(weight))


def with_mean_fallback(estimate: Column) -> Column:
    """Return an encoded request's estimate, or the mean-based fallback if the estimate is null."""
    return F.coalesce(estimate, fallback_prediction(BUSINESS.mean_all, USER.mean_all))


class RequestBatch(NamedTuple):
    """A batch of ``requests``, staged as ``encoded``, and its distinct ``pairs`` of known users and businesses.

    ``hub_pairs`` holds the staged pairs of hub (high-degree) users, or None if there are none. ``tiles`` lazily builds
    the tiled join of all other pairs with their users' histories. ``work`` is that join's input plus output row count.
    """

    requests: DataFrame
    encoded: DataFrame
    pairs: DataFrame
    tiles: Callable[[], TiledJoin]
    work: int
    hub_pairs: DataFrame | None

    @classmethod
    def of(cls, matrix: RatingMatrix, requests: DataFrame) -> RequestBatch:
        lookups = [
            Lookup(matrix.entities(side).drop(side.total), [side.id])
            for side in (USER, BUSINESS)
        ]
        encoded = stage(join_lookups(requests, lookups))
        hub_degree = HUB_DEGREE.of(requests)
        matched = encoded.dropna(subset=CELL_KEYS)
        pairs = matched.select(
            *CELL_KEYS,
            USER.degree,
            BUSINESS.degree,
            BUSINESS.mean_all.alias("business_mean"),
        )
        pairs = stage(pairs.distinct())
        is_hub = F.col(USER.degree) > hub_degree
        has_hub_requests = (
            matrix.max_degree(USER) > hub_degree
            and not matched.filter(is_hub).isEmpty()
        )
        non_hub_pairs = pairs.filter(~is_hub)
        histories = _select_histories(matrix.cells.filter(~is_hub))
        tiles = cache(
            partial(cut_into_tiles, non_hub_pairs, histories, USER.no, whole_right=True)
        )
        row_counts = non_hub_pairs.select(F.col(USER.degree) + 1).union(
            matrix.users.filter(~is_hub).select(USER.degree)
        )
        join_cost = row_counts.groupBy().sum().first()[0] or 0
        return cls(
            requests,
            encoded,
            pairs,
            tiles,
            join_cost,
            stage(pairs.filter(is_hub)) if has_hub_requests else None,
        )

    @property
    def neighbors(self) -> DataFrame:
        """The pairs of non-hub users, with one row per business in the user's history."""
        return self.tiles().join()


@dataclass(frozen=True)
class ItemCF:
    """An item-based predictor. Use :meth:`for_requests` for one batch and :meth:`for_serving` for many."""

    matrix: RatingMatrix
    # Both are staged lazily. If ``communities`` is set, a batch's weights are computed per neighborhood.
    correlations: Callable[[], CorrelationLookup]
    communities: Callable[[], Communities] | None = None
    prepared: RequestBatch | None = None
    weight_error: float = 0.0

    @classmethod
    def for_requests(
        cls, matrix: RatingMatrix, requests: DataFrame, weight_error: float = 0.0
    ) -> ItemCF:
        """Build a predictor for these requests only, correlating each business with just those its requesters rated.

        If ``weight_error`` is nonzero, correlations with very many common raters are estimated to that relative error.
        """
        batch = RequestBatch.of(matrix, requests)
        correlations = deferred(
            lambda: _build_correlation_lookup(
                matrix, batch.neighbors, weight_error, batch.hub_pairs
            )
        )
        is_large = (
            batch.work > matrix.pairing_workload(USER).total * _MAX_FILTERED_SHARE
        )
        return cls(
            matrix,
            correlations,
            _defer_communities(matrix) if is_large else None,
            batch,
            weight_error,
        )._ready()

    @classmethod
    def for_serving(cls, matrix: RatingMatrix) -> ItemCF:
        """Build a predictor for arbitrary requests. All-pairs correlations are computed and staged once, if needed."""
        return cls(
            matrix,
            deferred(lambda: CorrelationLookup.of_businesses(matrix)),
            _defer_communities(matrix),
        )._ready()

    def narrowed(self, requests: DataFrame) -> ItemCF:
        """Restrict the predictor to a small, staged set of requests; see :meth:`RatingMatrix.narrowed`."""
        matrix = self.matrix.narrowed(requests)
        correlations = self.correlations().narrowed(
            matrix.businesses.select(BUSINESS.no)
        )
        return replace(
            self, matrix=matrix, correlations=lambda: correlations, communities=None
        )

    def predict(
        self,
        requests: DataFrame,
        max_neighbors: int = MAX_NEIGHBORS,
        order: str = FIRST,
    ) -> DataFrame:
        """Add ``prediction`` to rows with ``user_id`` and ``business_id``. Duplicate pairs are scored only once."""
        batch = self.batch(requests)
        (top_neighbors,) = self.kept_neighbors(batch, max_neighbors, order)
        estimates = top_neighbors.groupBy(*CELL_KEYS).agg(
            weighted_mean_stars(F.col("weight")).alias("estimate")
        )
        encoded = batch.encoded.drop(USER.degree, BUSINESS.degree)
        predicted = join_lookups(
            encoded, [Lookup(estimates, CELL_KEYS)], batch.pairs.count(), join_totals
        )
        return predicted.select(
            *requests.columns, with_mean_fallback(F.col("estimate")).alias("prediction")
        )

    def explain(
        self,
        requests: DataFrame,
        max_neighbors: int = MAX_NEIGHBORS,
        order: str = FIRST,
    ) -> DataFrame:
        """Return one row per request and contributing neighbor, with the weight and how it was derived (``basis``)."""
        batch = self.batch(requests)
        (top_neighbors,) = self.kept_neighbors(batch, max_neighbors, order)
        top_neighbors = self.matrix.decode(
            top_neighbors, BUSINESS, neighbor_id="neighbor_no"
        )
        basis = (
            F.when(F.col("common") == 0, "mean_ratio")
            .when(F.isnull("correlation"), "flat")
            .otherwise("pearson")
        )
        top_neighbors = stage(
            top_neighbors.select(
                *CELL_KEYS,
                "neighbor_id",
                "place",
                "stars",
                "weight",
                basis.alias("basis"),
            )
        )
        return (
            batch.encoded.select(*requests.columns, *CELL_KEYS)
            .join(top_neighbors, CELL_KEYS)
            .drop(*CELL_KEYS)
        )

    def batch(self, requests: DataFrame) -> RequestBatch:
        is_prepared = self.prepared is not None and self.prepared.requests is requests
        return self.prepared if is_prepared else RequestBatch.of(self.matrix, requests)

    def kept_neighbors(
        self, batch: RequestBatch, max_neighbors: int, *orders: str
    ) -> list[DataFrame]:
        """Return the top ``max_neighbors`` neighbors of each distinct pair in the batch, one DataFrame per order."""
        orderings = [neighbor_order(order) for order in orders]
        ranks = [
            partial(_rank_in_block, order=order, limit=max_neighbors)
            for order in orders
        ]
        if self.communities is not None:
            return self._in_neighborhoods(
                batch, ["first_rating_id"] if FIRST in orders else [], *ranks
            )
        correlations = self.correlations()
        if correlations.hub_entries is None and batch.hub_pairs is None:
            transforms = (
                lambda block, rank=rank: rank(_compute_block_weights(block))
                for rank in ranks
            )
            return correlations.in_blocks(
                batch.tiles(), (BUSINESS.no, "neighbor_no"), *transforms
            )
        weighted = self._weigh(batch.neighbors)
        candidates = [stage(weighted) if len(orders) > 1 else weighted] * len(orders)
        if batch.hub_pairs is not None:
            hub_users = stage(batch.hub_pairs.select(USER.no).distinct())
            hub_cells = self.matrix.cells.filter(
                F.col(USER.degree) > HUB_DEGREE.of(hub_users)
            ).join(hub_users, USER.no)
            hubs = HubHistories(
                batch.hub_pairs,
                stage(_select_histories(hub_cells)),
                self._weigh,
                max_neighbors,
            )
            searches = (
                hubs.first() if order == FIRST else hubs.strongest(correlations)
                for order in orders
            )
            candidates = [
                reduce(DataFrame.unionByName, hub_dfs, df)
                for df, hub_dfs in zip(candidates, searches)
            ]
        return [
            top_k(df, CELL_KEYS, ordering, max_neighbors)
            for df, ordering in zip(candidates, orderings)
        ]

    def _ready(self) -> ItemCF:
        """Build the correlation lookup eagerly if there are no communities, since every batch then needs it."""
        if self.communities is None:
            self.correlations()
        return self

    def _in_neighborhoods(
        self, batch: RequestBatch, extra_cols: list[str], *ranks: BlockTransform
    ) -> list[DataFrame]:
        neighborhoods = Neighborhoods.of(
            self.matrix, self.communities(), batch.pairs, extra_cols
        )
        hub_neighbors = None
        if not neighborhoods.crowded_pairs.isEmpty():
            hub_cells = self.matrix.cells.filter(
                F.col(BUSINESS.degree) > HUB_DEGREE.of(batch.pairs)
            )
            neighbors = stage(
                tiled_join(
                    neighborhoods.crowded_pairs, _select_histories(hub_cells), USER.no
                )
            )
            correlations = _build_correlation_lookup(
                neighborhoods.crowded_matrix, neighbors, self.weight_error
            )
            hub_neighbors = replace(self, correlations=lambda: correlations)._weigh(
                neighbors
            )
        return neighborhoods.neighbors(_compute_block_weights, hub_neighbors, *ranks)

    def _weigh(self, neighbors: DataFrame) -> DataFrame:
        ratio_expr = "least(business_mean, neighbor_mean) / greatest(business_mean, neighbor_mean) AS mean_ratio"
        columns = [
            *CELL_KEYS,
            "neighbor_no",
            "stars",
            "first_rating_id",
            ratio_expr,
            "smaller",
            "larger",
        ]
        return (
            self.correlations()
            .attach(
                _order_pair_by_degree(neighbors).selectExpr(*columns),
                "smaller",
                "larger",
            )
            .withColumn(
                "weight", F.expr("IF(common = 0, mean_ratio, coalesce(correlation, 1))")
            )
            .filter("weight > 0")
            .drop("mean_ratio", "smaller", "larger")
        )


def predict_item_based(
    ratings: DataFrame,
    requests: DataFrame,
    max_neighbors: int = MAX_NEIGHBORS,
    order: str = FIRST,
    weight_error: float = 0.0,
) -> DataFrame:
    """Build an item-based predictor from raw ratings and add its ``prediction`` to one batch of requests."""
    predictor = ItemCF.for_requests(RatingMatrix.build(ratings), requests, weight_error)
    return predictor.predict(requests, max_neighbors, order)


def _defer_communities(matrix: RatingMatrix) -> Callable[[], Communities] | None:
    return (
        deferred(lambda: Communities.of(matrix)) if Neighborhoods.suit(matrix) else None
    )


def _build_correlation_lookup(
    matrix: RatingMatrix,
    neighbors: DataFrame,
    weight_error: float,
    hub_pairs: DataFrame | None = None,
) -> CorrelationLookup:
    """Build a correlation lookup covering ``neighbors`` and every neighbor of the businesses in ``hub_pairs``."""
    required_pairs = _order_pair_by_degree(neighbors).select(
        "smaller", "larger", "smaller_degree"
    )
    estimates = (
        estimate_pair_sums(matrix, required_pairs, weight_error)
        if weight_error
        else None
    )
    if estimates is not None:
        required_pairs = with_item_pair(required_pairs, "smaller", "larger").join(
            estimates, ITEM_PAIR, "left_anti"
        )
    hub_pair_businesses = (
        None if hub_pairs is None else stage(hub_pairs.select(BUSINESS.no).distinct())
    )
    correlations = CorrelationLookup.of_pairs(
        matrix, required_pairs, hub_pair_businesses
    )
    return correlations if estimates is None else correlations.with_estimates(estimates)


def _compute_block_weights(neighbors: pa.Table) -> pa.Table:
    """Add ``weight`` to an Arrow block of neighbors and keep the rows where it is positive."""
    means = neighbors["business_mean"].to_numpy(), neighbors["neighbor_mean"].to_numpy()
    has_common_raters = neighbors["common"].to_numpy() > 0
    mean_ratio = np.minimum(*means) / np.maximum(*means)
    weight = np.where(
        has_common_raters, neighbors["correlation"].fill_null(1).to_numpy(), mean_ratio
    )
    output_cols = [
        *CELL_KEYS,
        "neighbor_no",
        "stars",
        "first_rating_id",
        "common",
        "correlation",
    ]
    neighbors = neighbors.select(
        [name for name in output_cols if name in neighbors.column_names]
    )
    return with_columns(neighbors, {"weight": weight}).filter(weight > 0)


def _rank_in_block(positive: pa.Table, order: str, limit: int) -> pa.Table:
    """Rank weighted neighbors and keep the top ``limit`` per request. The block must hold all of a request's rows."""
    weight = positive["weight"].to_numpy()
    sort_key = (
        positive["first_rating_id"]
        if order == FIRST
        else -np.rint(weight * 10.0**RANKING_DECIMALS)
    )
    ranked, starts, lengths = sort_into_runs(
        with_columns(positive, {"key": sort_key}), CELL_KEYS, ["key", "neighbor_no"]
    )
    rank = np.arange(len(ranked)) - np.repeat(starts, lengths) + 1
    return with_columns(
        ranked.drop_columns("key"), {"place": rank.astype(np.int32)}
    ).filter(rank <= limit)


def _select_histories(cells: DataFrame) -> DataFrame:
    return cells.select(
        USER.no,
        F.col(BUSINESS.no).alias("neighbor_no"),
        F.col(BUSINESS.degree).alias("neighbor_degree"),
        BUSINESS.mean_all.alias("neighbor_mean"),
        "stars",
        "first_rating_id",
    )


def _order_pair_by_degree(neighbors: DataFrame) -> DataFrame:
    """Label the requested business and its neighbor as ``smaller`` and ``larger`` by degree, breaking ties by id."""
    is_smaller = "business_degree < neighbor_degree OR business_degree = neighbor_degree AND business_no <= neighbor_no"
    return neighbors.selectExpr(
        "*",
        f"IF({is_smaller}, business_no, neighbor_no) AS smaller",
        f"IF({is_smaller}, neighbor_no, business_no) AS larger",
        "least(business_degree, neighbor_degree) AS smaller_degree",
    )
