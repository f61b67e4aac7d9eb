"""Find the top-k item-based neighbors for users with very long histories, without a full scan per request.

There are two search strategies. Each terminates early once no unread row could enter the top k:

- *Ordered scan.* Scan a growing prefix of the history in tie-break order. A request is resolved once it has enough
  neighbors: of any positive weight for ``first``, or of the maximum weight 1 for ``strongest``. The latter are
  common when a hub has rated the requested business, since a single common rater gives a correlation of 1 or -1.
- *Nearest-mean search.* Otherwise, only a few neighbors are *linked* to the business by a common rater, and these are
  enumerated from the business side. All others are weighted by the ratio of the two means, so the strongest are
  adjacent to the business's mean when the history is sorted by neighbor mean.

A request switches to the second strategy as soon as enumerating its linked neighbors is cheaper than scanning further.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmatch.operators.matrix import CELL_KEYS
from starmatch.operators.pearson import CorrelationLookup
from starmatch.operators.ratings import BUSINESS, USER
from starmatch.plans.joins import join_totals, find_shared_links, tiled_join
from starmatch.plans.ordering import with_ordered_totals
from starmatch.plans.sorted_lists import rank_items_and_probes, join_position_ranges
from starmatch.plans.staging import stage, stage_all

# The initial scan depth as a multiple of k, and the factor by which the depth grows per iteration.
_LOOK_AHEAD, _GROWTH = 3, 8
# Means that differ by more than this never produce ratios that tie at the precision used to rank weights.
_MEAN_TOLERANCE = 1e-7
_LIST_KEYS = [USER.no, "direction"]


@dataclass(frozen=True)
class HubHistories:
    """Top-k neighbor search over staged (hub user, business) ``pairs`` and those users' staged ``histories``.

    ``weigh`` takes the join of the two and returns the rows with a positive ``weight``. Each search yields DataFrames
    of such rows, whose union contains the top ``k`` for every pair and has no duplicates.
    """

    pairs: DataFrame
    histories: DataFrame
    weigh: Callable[[DataFrame], DataFrame]
    k: int

    def first(self) -> Iterator[DataFrame]:
        return self._search(
            self.pairs.withColumn("linked", F.col(USER.degree)),
            "first_rating_id",
            "true",
            None,
        )

    def strongest(self, correlations: CorrelationLookup) -> Iterator[DataFrame]:
        link_costs = correlations.hub_links().toDF(BUSINESS.no, "linked")
        pairs = stage(
            join_totals(self.pairs, link_costs, BUSINESS.no, "left").fillna(
                0, ["linked"]
            )
        )
        return self._search(pairs, "neighbor_no", "weight = 1", correlations)

    def _search(
        self,
        pairs: DataFrame,
        tie_break_col: str,
        accept_condition: str,
        correlations: CorrelationLookup | None,
    ) -> Iterator[DataFrame]:
        get_ordered_histories = cache(
            lambda: stage(
                with_ordered_totals(
                    self.histories, [USER.no], [tie_break_col], {"position": F.lit(1)}
                )
            )
        )
        depth, switched_pairs = self.k * _LOOK_AHEAD, []
        while True:
            exceeds_depth = F.col(USER.degree) > depth
            should_switch = exceeds_depth & (F.col("linked") <= depth)
            switch_count, scan_count, partial_scan_count = pairs.agg(
                *map(
                    F.count_if,
                    (should_switch, ~should_switch, ~should_switch & exceeds_depth),
                )
            ).first()
            switched_pairs += [pairs.filter(should_switch)] * bool(switch_count)
            if not scan_count:
                break
            pairs = pairs.filter(~should_switch)
            prefix = get_ordered_histories().filter(F.col("position") < depth)
            candidates = stage(self.weigh(tiled_join(pairs, prefix, USER.no)))
            if not partial_scan_count:
                yield candidates
                break
            resolved = (
                candidates.filter(accept_condition)
                .groupBy(*CELL_KEYS)
                .count()
                .filter(F.col("count") >= self.k)
            )
            pairs = stage(
                pairs.filter(exceeds_depth).join(resolved, CELL_KEYS, "left_anti")
            )
            depth = depth * _GROWTH + 1
            yield candidates.join(pairs, CELL_KEYS, "left_anti")
        if switched_pairs:
            pairs = reduce(DataFrame.unionByName, switched_pairs)
            candidate_keys = self._by_mean(pairs, correlations)
            yield self.weigh(
                candidate_keys.join(pairs, CELL_KEYS).join(
                    self.histories, [USER.no, "neighbor_no"]
                )
            )

    def _by_mean(self, pairs: DataFrame, correlations: CorrelationLookup) -> DataFrame:
        """Stage all linked neighbors, plus enough of those with the nearest means above and below the business's."""
        co_rated = stage(
            correlations.partners(pairs.select(BUSINESS.no)).toDF(
                BUSINESS.no, "neighbor_no"
            )
        )
        rated = self.histories.select(USER.no, "neighbor_no")
        linked = stage(
            find_shared_links(pairs.select(*CELL_KEYS), rated, co_rated, "neighbor_no")
        )
        # Linked neighbors are not weighted by mean ratio, so read one extra row for each that could fall in the range.
        probes = join_totals(
            pairs, linked.groupBy(*CELL_KEYS).count(), CELL_KEYS, "left"
        )
        probes = probes.withColumn("wanted", F.zeroifnull("count") + self.k)

        sorted_lists, probe_positions = rank_items_and_probes(
            _build_bidirectional_lists(self.histories, "neighbor_mean", "neighbor_no"),
            _build_bidirectional_lists(probes, "business_mean", BUSINESS.no, "wanted"),
            _LIST_KEYS,
            ["key", "neighbor_no"],
        )
        ranges = probe_positions.selectExpr(
            *_LIST_KEYS,
            BUSINESS.no,
            "wanted",
            "position AS start",
            "position + wanted AS stop",
        )
        nearest, near_ties = stage_all(
            join_position_ranges(ranges, sorted_lists, _LIST_KEYS),
            _find_near_tied_means(sorted_lists),
        )
        candidate_dfs = [linked, nearest]
        if not near_ties.isEmpty():
            # If a range ends among distinct means whose weights tie, the lowest ids of each mean may be in the top k.
            range_ends = nearest.filter("position = stop - 1")
            range_ends = range_ends.select(
                *_LIST_KEYS, BUSINESS.no, "wanted", _mean_bucket().alias("stretch")
            )
            tie_ranges = range_ends.join(
                near_ties, [*_LIST_KEYS, "stretch"]
            ).withColumn("stop", F.expr("start + least(size, wanted)"))
            candidate_dfs.append(
                join_position_ranges(stage(tie_ranges), sorted_lists, _LIST_KEYS)
            )
        return stage(
            reduce(
                DataFrame.union,
                (df.select(*CELL_KEYS, "neighbor_no") for df in candidate_dfs),
            ).distinct()
        )


def _build_bidirectional_lists(
    df: DataFrame, mean_col: str, *extra_cols: str
) -> DataFrame:
    """Key each row by both ascending and descending mean, so that ties sort by ascending id in either direction."""
    directed = df.withColumn("direction", F.explode(F.lit([1, -1])))
    return directed.select(
        *_LIST_KEYS, (F.col("direction") * F.col(mean_col)).alias("key"), *extra_cols
    )


def _mean_bucket() -> Column:
    return F.floor(F.col("key") / _MEAN_TOLERANCE)


def _find_near_tied_means(sorted_lists: DataFrame) -> DataFrame:
    """Return the ``start`` and ``size`` of the runs of equal means in or adjacent to each bucket (``stretch``).

    Only buckets with more than one such run are included.
    """
    runs = sorted_lists.groupBy(*_LIST_KEYS, "key").agg(
        F.expr("struct(min(position) AS start, count(*) AS size) AS run")
    )
    bucketed_runs = runs.withColumn(
        "stretch", F.explode(F.sequence(_mean_bucket() - 1, _mean_bucket() + 1))
    )
    runs_by_bucket = bucketed_runs.groupBy(*_LIST_KEYS, "stretch").agg(
        F.collect_list("run").alias("runs")
    )
    return runs_by_bucket.filter(F.size("runs") > 1).select(
        *_LIST_KEYS, "stretch", F.inline("runs")
    )
