"""Pearson correlations between businesses, over their common raters, or between users, over their common businesses.

Ratings are centered on the mean of *all* the ratings of a business or user, not just the common ones, so Spark's
``corr`` cannot be used.

Both directions operate on *entries*: the ``item`` being compared, the ``link`` that joins it to other items, the
``deviation`` of that rating, and the entry counts ``item_degree`` and ``link_degree``. Results have
``item_1 <= item_2``, the number of ``common`` links and the ``correlation``, which is null where undefined.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmatch.functions.similarity import correlation, scaled_deviation
from starmatch.operators.matrix import RatingMatrix
from starmatch.operators.pair_products import (
    PAIR_COLUMNS,
    block_sums,
    build_pair_product_blocks,
)
from starmatch.operators.ratings import BUSINESS, MIN_POPULAR_RATERS, USER, Side
from starmatch.plans.arrow_tables import join_tables, sort_into_runs, with_columns
from starmatch.plans.bundles import BlockedTables, PartitionedRows, hash_partition
from starmatch.plans.joins import (
    TiledJoin,
    Workload,
    symmetrize_pairs,
    filter_pairs_by_items,
    join_totals,
    generate_pairs_within_groups,
    find_shared_links,
    suffix_columns,
    tiled_join,
)
from starmatch.plans.ordering import top_k
from starmatch.plans.pair_filter import build_bloom_filters, might_contain
from starmatch.plans.settings import HOT_KEY_ROWS, HUB_DEGREE, task_count
from starmatch.plans.staging import stage

ITEM_PAIR = ["item_1", "item_2"]
# Sufficient statistics for a correlation, over rows that have both deviations. x is the lower item's deviation.
_SUM_EXPRS = {
    "common": "count(x * y)",
    "xy": "sum(x * y)",
    "xx": "sum(IF(y IS NULL, NULL, x * x))",
    "yy": "sum(y * y)",
}
# Up to this many links per pair, the fan-out is small enough that a plain join does not skew.
_LOW_DEGREE_THRESHOLD = 16
# Up to this many deferred links per item, inlining them in its pairs is cheaper than joining them afterwards.
_MAX_INLINE_LINKS = 4
# Memory cost of a pair that includes both ids, relative to one with only integer indices.
_REQUESTED_PAIR_COST = 2


def build_rating_entries(
    matrix: RatingMatrix, side: Side, center_on_all_rows: bool = False
) -> DataFrame:
    """The entries for comparing ``side``. The mean covers current ratings, or overwritten rows as well."""
    link_side = USER if side is BUSINESS else BUSINESS
    count_column, total_column = (
        (side.rows, side.rows_total)
        if center_on_all_rows
        else (side.degree, side.total)
    )
    return matrix.cells.select(
        F.col(side.no).alias("item"),
        F.col(link_side.no).alias("link"),
        scaled_deviation(
            F.col("stars"), F.col(count_column), F.col(total_column)
        ).alias("deviation"),
        F.col(side.degree).alias("item_degree"),
        F.col(link_side.degree).alias("link_degree"),
    )


def compute_business_weights(matrix: RatingMatrix) -> DataFrame:
    """Compute the full item-based model: all business pairs with a common rater. Undefined correlations get weight 1."""
    entries = build_rating_entries(matrix, BUSINESS, center_on_all_rows=True)
    workload = matrix.pairing_workload(USER)
    if matrix.max_degree(USER) > HUB_DEGREE.of(entries):
        return _decode_business_weights(
            matrix,
            _correlations_from_sums(_pair_sums(entries, workload)),
            undefined=1.0,
        )
    # Join the ids before pairing, so the pairs are shuffled once instead of three times.
    entries_with_ids = entries.join(
        matrix.businesses.select(BUSINESS.no, BUSINESS.id).toDF("item", "id"), "item"
    )
    sums = build_pair_product_blocks(
        entries_with_ids, workload.total * _REQUESTED_PAIR_COST, False, ["id"]
    ).apply(block_sums)
    return sums.select(
        F.least("id_1", "id_2").alias("business_id_1"),
        F.greatest("id_1", "id_2").alias("business_id_2"),
        F.col("common").alias("common_raters"),
        F.coalesce(_correlation(), F.lit(1.0)).alias("weight"),
    )


def compute_supported_business_weights(
    matrix: RatingMatrix,
    min_common: int = MIN_POPULAR_RATERS,
    businesses: DataFrame | None = None,
) -> DataFrame:
    """Compute weights for business pairs with at least ``min_common`` common raters. Undefined correlations get weight 0.

    If ``businesses``, a table of ``business_id``, is given, only pairs that include one of them are computed.
    """
    entries = build_rating_entries(matrix, BUSINESS)
    if businesses is not None:
        items = stage(
            matrix.businesses.join(businesses, BUSINESS.id, "left_semi").select(
                BUSINESS.no
            )
        )
        entries = flag_items(entries, items, "is_wanted")
        entries = entries.join(
            stage(entries.filter("is_wanted").select("link").distinct()),
            "link",
            "left_semi",
        )
    correlations = compute_supported_correlations(
        entries, matrix.pairing_workload(USER), min_common
    )
    return _decode_business_weights(matrix, correlations, undefined=0.0)


def flag_items(entries: DataFrame, items: DataFrame, name: str) -> DataFrame:
    """Add a boolean column ``name`` marking entries whose item is in ``items``, a staged column of distinct indices."""
    flags = items.toDF("item").withColumn(name, F.lit(True))
    return entries.join(flags, "item", "left").fillna(False, [name])


def compute_all_correlations(
    entries: DataFrame,
    min_common: int,
    workload: Workload | None = None,
    reflexive: bool = False,
) -> DataFrame:
    """Correlate the pairs with at least ``min_common`` common links, using a full self-join on link."""
    return _correlations_from_sums(
        _pair_sums(entries, workload, reflexive).filter(F.col("common") >= min_common)
    )


def compute_supported_correlations(
    entries: DataFrame,
    workload: Workload,
    min_common: int,
    reflexive: bool = False,
    defer_all_hubs: bool = False,
) -> DataFrame:
    """Correlate exactly the pairs with at least ``min_common`` common links, avoiding a self-join on hub links.

    This uses prefix filtering: each item defers its ``min_common - 1`` largest hubs, and two deferred entries are never
    paired. A business that everyone has rated therefore generates no pairs. No qualifying pair is lost, since it has
    more links than an item defers. The missing products are then looked up only for pairs that could still qualify.

    ``workload`` is the cost of pairing all entries. If ``entries`` has a boolean ``is_wanted``, only pairs with a flagged
    item are returned. With ``defer_all_hubs``, a non-hub item defers all its hubs, and the only pairs omitted are those
    of two such items that share no other link.
    """
    entries = entries.filter(F.col("item_degree") >= min_common)
    hub_degree = HUB_DEGREE.of(entries)
    if (min_common <= 1 and not defer_all_hubs) or workload.largest <= hub_degree**2:
        return compute_all_correlations(entries, min_common, workload, reflexive)

    hub_entries = entries.filter(F.col("link_degree") > hub_degree)
    defers_all = F.lit(defer_all_hubs) & (F.col("item_degree") <= hub_degree)
    top_hub_entries = top_k(
        hub_entries.filter(~defers_all),
        ["item"],
        [F.desc("link_degree"), "link"],
        min_common - 1,
    )
    deferred = DeferredEntries.of(
        hub_entries.filter(defers_all).unionByName(top_hub_entries.drop("place"))
    )
    if deferred.entries.count() == hub_entries.count():
        entries = entries.filter(F.col("link_degree") <= hub_degree)
        work = Workload.of(entries, "link_degree").total
        if deferred.most_per_item <= _MAX_INLINE_LINKS:
            return _correlations_from_sums(
                deferred.sums_with(entries, work, reflexive).filter(
                    F.col("common") >= min_common
                )
            )
        sums = _sums_without_hubs(entries, work, reflexive)
    else:
        deferred_flags = deferred.entries.select(
            "item", "link", F.lit(False).alias("leads")
        )
        entries = stage(
            entries.join(deferred_flags, ["item", "link"], "left").fillna(
                True, ["leads"]
            )
        )
        sums = _pair_sums(entries, reflexive=reflexive)
    sums = sums.filter(F.col("common") >= min_common - deferred.most_per_item)
    return _correlations_from_sums(
        deferred.add_products(sums, *ITEM_PAIR).filter(F.col("common") >= min_common)
    )


def compute_requested_sums(
    entries: DataFrame, requested_pairs: DataFrame, workload: Workload | None = None
) -> DataFrame:
    """Compute the sums for ``requested_pairs``, which may contain duplicates, plus a few Bloom filter false positives.

    Each pair has a ``smaller`` and a ``larger`` item, ordered by degree and then index. The filter is attached to the
    smaller item, so it adds almost nothing to the many entries of a hot item. Other pairs are dropped in the join,
    before any shuffle.
    """
    bloom_filters = stage(
        build_bloom_filters(requested_pairs, "smaller", "larger")
    ).withColumnRenamed("smaller", "item")
    entries = entries.select("link", "item", "item_degree", "deviation")
    entries_with_filters = suffix_columns(
        entries.join(bloom_filters, "item"), "_1", ["link"]
    )
    pairs = tiled_join(
        entries_with_filters, suffix_columns(entries, "_2", ["link"]), "link", workload
    )
    is_smaller = F.expr(
        "item_degree_1 < item_degree_2 OR item_degree_1 = item_degree_2 AND item_1 <= item_2"
    )
    return _sum_products(
        pairs.filter(is_smaller & might_contain("partners_1", *ITEM_PAIR))
    )


def with_item_pair(df: DataFrame, first: str, second: str) -> DataFrame:
    return df.withColumns(
        {"item_1": F.least(first, second), "item_2": F.greatest(first, second)}
    )


@dataclass(frozen=True)
class DeferredEntries:
    """Staged entries that are excluded from the self-join and looked up later, only for candidate pairs."""

    entries: DataFrame
    most_per_item: int

    @classmethod
    def of(cls, entries: DataFrame) -> DeferredEntries:
        entries = stage(entries.select("item", "link", "deviation"))
        return cls(
            entries, entries.groupBy("item").count().agg(F.max("count")).first()[0] or 0
        )

    def sums_with(
        self, other_entries: DataFrame, work: float, reflexive: bool
    ) -> DataFrame:
        """Compute complete sums for pairs sharing a link in ``other_entries``, inlining deferred entries as columns."""
        slots = range(self.most_per_item)
        inline_columns = {
            f"link_{slot}": F.expr(f"get(held, {slot}).link") for slot in slots
        }
        inline_columns |= {
            f"held_{slot}": F.expr(f"zeroifnull(get(held, {slot}).deviation)")
            for slot in slots
        }
        deferred_by_item = self.entries.groupBy("item").agg(
            F.expr("sort_array(collect_list(struct(link, deviation))) AS held")
        )
        enriched_entries = join_totals(
            other_entries, deferred_by_item, "item", "left"
        ).withColumns(inline_columns)
        sum_terms = {name: [name] for name in _SUM_EXPRS}
        for first, second in product(slots, slots):
            x, y = f"held_{first}_1", f"held_{second}_2"
            for name, term in zip(
                _SUM_EXPRS, ("1", f"{x} * {y}", f"{x} * {x}", f"{y} * {y}")
            ):
                sum_terms[name].append(
                    f"IF(link_{first}_1 = link_{second}_2, {term}, 0)"
                )
        sums = build_pair_product_blocks(
            enriched_entries, work, reflexive, list(inline_columns)
        ).apply(block_sums)
        return _canonicalize_pairs(
            sums.withColumns(
                {name: F.expr(" + ".join(terms)) for name, terms in sum_terms.items()}
            )
        )

    def add_products(self, sums: DataFrame, first: str, second: str) -> DataFrame:
        """Add shared deferred links to ``sums``, which must have one row per pair. ``x`` is the deviation of ``first``."""
        left = self.entries.selectExpr(f"item AS {first}", "link", "deviation AS x")
        right = self.entries.selectExpr(f"item AS {second}", "link", "deviation AS y")
        if self.most_per_item <= _LOW_DEGREE_THRESHOLD:
            return (
                sums.join(left, first, "left")
                .join(right, [second, "link"], "left")
                .groupBy(*(name for name in sums.columns if name not in _SUM_EXPRS))
                .agg(
                    *(
                        F.expr(f"first({name}) + zeroifnull({sql})").alias(name)
                        for name, sql in _SUM_EXPRS.items()
                    )
                )
            )
        sums = stage(sums)
        shared_links = find_shared_links(
            sums.select(first, second), left, right, "link"
        )
        deferred_sums = shared_links.groupBy(first, second).agg(
            *(F.expr(sql).alias(f"held_{name}") for name, sql in _SUM_EXPRS.items())
        )
        totals = {
            name: F.col(name) + F.zeroifnull(f"held_{name}") for name in _SUM_EXPRS
        }
        return (
            join_totals(sums, deferred_sums, [first, second], "left")
            .withColumns(totals)
            .select(*sums.columns)
        )


@dataclass(frozen=True)
class CorrelationLookup:
    """Lookup of correlations for requested pairs, with no minimum number of common links.

    Sums over non-hub links are precomputed per pair. The entries of a hub, such as an account that has rated every
    business, are stored separately and joined only for the requested pairs.
    """

    sums: DataFrame
    hub_entries: DeferredEntries | None
    has_hot_items: bool
    # Cost of pairing all entries, which is an upper bound on the row count of ``sums``.
    work: float

    @classmethod
    def of_businesses(cls, matrix: RatingMatrix) -> CorrelationLookup:
        """Build a staged lookup for all business pairs."""
        return cls._build(
            matrix,
            lambda entries, workload: stage(
                _pair_sums(entries, workload, reflexive=True)
            ),
        )

    @classmethod
    def of_pairs(
        cls,
        matrix: RatingMatrix,
        requested_pairs: DataFrame,
        extra_items: DataFrame | None = None,
    ) -> CorrelationLookup:
        """Build a lookup for ``requested_pairs`` and for every pair that includes one of the staged ``extra_items``.

        See :func:`compute_requested_sums` for the format of ``requested_pairs``.
        """

        def compute_sums(entries: DataFrame, workload: Workload | None) -> DataFrame:
            sums = compute_requested_sums(entries, requested_pairs, workload)
            if extra_items is None:
                return sums
            extra_sums = _pair_sums(
                flag_items(entries, extra_items, "leads"), workload, reflexive=True
            )
            return stage(sums.union(extra_sums).dropDuplicates(ITEM_PAIR))

        return cls._build(matrix, compute_sums)

    @classmethod
    def _build(
        cls,
        matrix: RatingMatrix,
        compute_sums: Callable[[DataFrame, Workload | None], DataFrame],
    ) -> CorrelationLookup:
        entries = build_rating_entries(matrix, BUSINESS, center_on_all_rows=True)
        hub_degree = HUB_DEGREE.of(entries)
        is_hub = F.col("link_degree") > hub_degree
        has_hubs = matrix.max_degree(USER) > hub_degree
        return cls(
            compute_sums(
                entries.filter(~is_hub),
                None if has_hubs else matrix.pairing_workload(USER),
            ),
            DeferredEntries.of(entries.filter(is_hub)) if has_hubs else None,
            matrix.max_degree(BUSINESS) > HOT_KEY_ROWS.of(entries),
            matrix.pairing_workload(USER).total,
        )

    def with_estimates(self, sums: DataFrame) -> CorrelationLookup:
        """Return a lookup with the staged, estimated ``sums`` upserted by item pair."""
        return replace(
            self,
            sums=stage(self.sums.join(sums, ITEM_PAIR, "left_anti").unionByName(sums)),
        )

    def hub_links(self) -> DataFrame:
        """For each item linked to a hub, count the rows that :meth:`partners` would generate by joining through hubs."""
        entries = self.hub_entries.entries
        return (
            join_totals(entries, entries.groupBy("link").count(), "link")
            .groupBy("item")
            .agg(F.sum("count"))
        )

    def partners(self, items: DataFrame) -> DataFrame:
        """Return the ``item`` and ``partner`` pairs that share a link, for ``items``, a single column of indices."""
        items = stage(items.toDF("item").distinct())
        non_hub_partners = symmetrize_pairs(
            self.sums.select(*ITEM_PAIR), *ITEM_PAIR, ("item", "partner")
        ).join(items, "item")
        if self.hub_entries is None:
            return non_hub_partners
        entries = self.hub_entries.entries.select("item", "link")
        hub_partners = tiled_join(
            entries.join(items, "item"), entries.toDF("partner", "link"), "link"
        )
        return non_hub_partners.union(hub_partners.select("item", "partner")).distinct()

    def narrowed(self, items: DataFrame) -> CorrelationLookup:
        """Filter the lookup to pairs that include one of ``items``, a staged column of distinct indices."""
        sums = stage(filter_pairs_by_items(self.sums, items.toDF("item")))
        return replace(self, sums=sums, work=sums.count())

    def attach(self, df: DataFrame, smaller: str, larger: str) -> DataFrame:
        """Add ``common`` (0 if no link is shared) and ``correlation`` to a DataFrame with two item columns.

        The hubs of ``smaller`` are looked up in ``larger``, so ``smaller`` should be the item with fewer entries.
        """
        if self.hub_entries is None and not self.has_hot_items:
            return self._look_up(df, smaller, larger)
        # A pair can be a hot key. Compute each distinct pair once, and stage the result so Spark can split the skewed join.
        pairs = df.select(smaller, larger).distinct()
        return df.join(stage(self._look_up(pairs, smaller, larger)), [smaller, larger])

    def in_blocks(
        self,
        tiles: TiledJoin,
        items: Sequence[str],
        *finalizers: Callable[[pa.Table], pa.Table],
    ) -> list[DataFrame]:
        """Return one DataFrame per finalizer, applied to each block of joined ``tiles`` with the :meth:`attach` columns added.

        The joined rows are never shuffled. Each block sends only the distinct pairs in its two ``items`` columns, and
        receives those that share a link. Requires ``hub_entries`` to be None.
        """
        join_keys = tiles.keys
        num_blocks = task_count(self.sums, self.work + tiles.work)
        correlation_blocks = BlockedTables.by(
            _correlations_from_sums(self.sums).withColumnsRenamed(
                dict(zip(ITEM_PAIR, PAIR_COLUMNS))
            ),
            num_blocks,
            *PAIR_COLUMNS,
        )

        def join_with_pair_keys(*sides: pa.Table) -> pa.Table:
            rows = join_tables(*sides, join_keys)
            item_arrays = [rows[name].to_numpy() for name in items]
            return with_columns(
                rows,
                {"first": np.minimum(*item_arrays), "second": np.maximum(*item_arrays)},
            )

        def build_lookup_keys(_: int, *sides: pa.Table) -> PartitionedRows:
            pairs, starts, _ = sort_into_runs(
                join_with_pair_keys(*sides).select(PAIR_COLUMNS), PAIR_COLUMNS
            )
            return hash_partition(pairs.take(starts), num_blocks, *PAIR_COLUMNS)

        def attach_correlations(
            left: pa.Table, right: pa.Table, matches: pa.Table
        ) -> pa.Table:
            rows = join_tables(
                join_with_pair_keys(left, right), matches, PAIR_COLUMNS, "left outer"
            )
            return with_columns(rows, {"common": rows["common"].fill_null(0)})

        blocks = tiles.bundles().beside(
            tiles.bundles(*items).fetch(
                build_lookup_keys, correlation_blocks, lambda _, table: table
            )
        )
        return [
            blocks.apply(
                lambda _, *tables, finalize=finalize: finalize(
                    attach_correlations(*tables)
                )
            )
            for finalize in finalizers
        ]

    def _look_up(self, df: DataFrame, smaller: str, larger: str) -> DataFrame:
        is_canonical_order = F.col(smaller) <= F.col(larger)
        sums = {
            "common": F.col("common"),
            "xy": F.col("xy"),
            "xx": F.when(is_canonical_order, F.col("xx")).otherwise(F.col("yy")),
            "yy": F.when(is_canonical_order, F.col("yy")).otherwise(F.col("xx")),
        }
        pairs_with_sums = (
            with_item_pair(df, smaller, larger)
            .join(self.sums, ITEM_PAIR, "left")
            .withColumns({name: F.zeroifnull(value) for name, value in sums.items()})
        )
        if self.hub_entries is not None:
            pairs_with_sums = self.hub_entries.add_products(
                pairs_with_sums, smaller, larger
            )
        return pairs_with_sums.select(*df.columns, "common", _correlation())


def _pair_sums(
    entries: DataFrame, workload: Workload | None = None, reflexive: bool = False
) -> DataFrame:
    flag_columns = [name for name in ("leads", "is_wanted") if name in entries.columns]
    if (
        not flag_columns
        and workload
        and workload.largest <= HUB_DEGREE.of(entries) ** 2
    ):
        return _sums_without_hubs(entries, workload.total, reflexive)
    lead_column = "leads" if "leads" in flag_columns else None
    pairs = generate_pairs_within_groups(
        entries.select("link", "item", "deviation", *flag_columns),
        "link",
        "item",
        lead_column,
        reflexive,
        workload,
    )
    return _sum_products(
        pairs.filter("is_wanted_1 OR is_wanted_2")
        if "is_wanted" in flag_columns
        else pairs
    )


def _sums_without_hubs(entries: DataFrame, work: float, reflexive: bool) -> DataFrame:
    return _canonicalize_pairs(
        build_pair_product_blocks(entries, work, reflexive).apply(block_sums)
    )


def _canonicalize_pairs(sums: DataFrame) -> DataFrame:
    return sums.selectExpr(
        "least(`first`, `second`) AS item_1",
        "greatest(`first`, `second`) AS item_2",
        "common",
        "xy",
        "IF(`first` <= `second`, xx, yy) AS xx",
        "IF(`first` <= `second`, yy, xx) AS yy",
    )


def _sum_products(pairs: DataFrame) -> DataFrame:
    canonical_pairs = pairs.selectExpr(
        "least(item_1, item_2) AS item_1",
        "greatest(item_1, item_2) AS item_2",
        "IF(item_1 <= item_2, deviation_1, deviation_2) AS x",
        "IF(item_1 <= item_2, deviation_2, deviation_1) AS y",
    )
    return canonical_pairs.groupBy(*ITEM_PAIR).agg(
        *(F.expr(sql).alias(name) for name, sql in _SUM_EXPRS.items())
    )


def _correlation() -> Column:
    return correlation(F.col("xy"), F.col("xx"), F.col("yy")).alias("correlation")


def _correlations_from_sums(sums: DataFrame) -> DataFrame:
    return sums.select(*ITEM_PAIR, "common", _correlation())


def _decode_business_weights(
    matrix: RatingMatrix, correlations: DataFrame, undefined: float
) -> DataFrame:
    return matrix.decode(
        correlations, BUSINESS, business_id_1="item_1", business_id_2="item_2"
    ).select(
        "business_id_1",
        "business_id_2",
        F.col("common").alias("common_raters"),
        F.coalesce("correlation", F.lit(undefined)).alias("weight"),
    )
