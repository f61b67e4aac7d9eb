"""Represent businesses as sets of raters, or users as sets of businesses, with one row per member.

Sets are never collected into arrays, so a single set can safely span a large fraction of the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmatch.functions.bitmap import bitmap_aggregates
from starmatch.functions.similarity import jaccard_similarity
from starmatch.operators.ratings import BUSINESS, USER, Side, has_both_ids
from starmatch.plans.joins import Workload, suffix_columns, tiled_join
from starmatch.plans.ordering import with_monotonic_id
from starmatch.plans.settings import HUB_DEGREE
from starmatch.plans.staging import concurrently, stage

FINGERPRINT_COLUMNS = ["size", "print_1", "print_2"]
# Minimum Jaccard index for two sets to count as similar.
MIN_SIMILARITY = 0.5


def memberships(ratings: DataFrame, owner_side: Side = BUSINESS) -> DataFrame:
    """Return the distinct ``owner`` and ``member`` id pairs in the ratings, ignoring stars."""
    member_side = USER if owner_side is BUSINESS else BUSINESS
    return (
        ratings.filter(has_both_ids())
        .select(owner_side.id, member_side.id)
        .toDF("owner", "member")
        .distinct()
    )


def fingerprints(members: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute each owner's set size, an order-independent 128-bit hash of its members, and any extra ``aggregates``."""
    digests = (
        F.bit_xor(F.xxhash64(F.lit(name), "member")).alias(name)
        for name in FINGERPRINT_COLUMNS[1:]
    )
    return members.groupBy("owner").agg(
        F.count("*").alias("size"), *digests, *aggregates
    )


def rename_owner_columns(pairs: DataFrame, side: Side = BUSINESS) -> DataFrame:
    """Rename ``owner_1`` and ``owner_2`` to the side's id columns, such as ``business_id_1`` and ``business_id_2``."""
    return pairs.withColumnsRenamed(
        {"owner_1": f"{side.id}_1", "owner_2": f"{side.id}_2"}
    )


@dataclass(frozen=True)
class SetFamily:
    """The deduplicated sets of all owners. Owners with identical members share one set, which is compared only once.

    ``memberships`` and their fingerprints, ``prints``, are keyed by owner. ``sets`` has one row per distinct
    fingerprint, with its ``set_no``, ``owner_count`` and ``first_owner``; ``set_no`` increases with ``first_owner``.
    All three DataFrames are staged.
    """

    memberships: DataFrame
    prints: DataFrame
    sets: DataFrame

    @classmethod
    def of(
        cls,
        ratings: DataFrame,
        owner_side: Side = BUSINESS,
        min_size: int = 1,
        sketches: Sequence[Column] = (),
    ) -> SetFamily:
        return cls.build(stage(memberships(ratings, owner_side)), min_size, sketches)

    @classmethod
    def build(
        cls, members: DataFrame, min_size: int = 1, sketches: Sequence[Column] = ()
    ) -> SetFamily:
        """Build a set family from staged :func:`memberships`, excluding sets smaller than ``min_size``.

        ``sketches`` are additional aggregates over ``member``, computed in the same pass.
        """
        owner_fingerprints = stage(
            fingerprints(members, *bitmap_aggregates("member"), *sketches).filter(
                F.col("size") >= min_size
            )
        )
        distinct_sets = owner_fingerprints.groupBy(*FINGERPRINT_COLUMNS).agg(
            F.min("owner").alias("first_owner"), F.count("*").alias("owner_count")
        )
        return cls(
            members,
            owner_fingerprints,
            stage(with_monotonic_id(distinct_sets, ["first_owner"], "set_no")),
        )

    @property
    def owners(self) -> DataFrame:
        """The mapping from each ``owner`` to its ``set_no``."""
        return self.prints.join(self.sets, FINGERPRINT_COLUMNS).select(
            "set_no", "owner"
        )

    @property
    def sketched(self) -> DataFrame:
        """One row per ``set_no``, with its ``size``, ``owner_count``, bitmap and other sketches."""
        representatives = self.sets.selectExpr(
            "first_owner AS owner", "set_no", "owner_count"
        )
        return representatives.join(self.prints, "owner").drop(
            "owner", *FINGERPRINT_COLUMNS[1:]
        )

    def stage_members(self, set_ids: DataFrame | None = None) -> DataFrame:
        """Stage ``set_no``, ``size`` and ``member`` for all sets, or only those whose ``set_no`` is in ``set_ids``."""
        sets = (
            self.sets
            if set_ids is None
            else self.sets.join(set_ids, "set_no", "left_semi")
        )
        representatives = sets.selectExpr("first_owner AS owner", "set_no", "size")
        return stage(
            self.memberships.join(representatives, "owner").select(
                "set_no", "size", "member"
            )
        )

    def verify(self, candidates: DataFrame, threshold: float) -> DataFrame:
        """Count each candidate pair's ``shared`` members and keep pairs whose ``similarity`` is at least ``threshold``.

        ``candidates`` has ``set_no_1``, ``size_1`` and ``set_no_2``. The first set is the smaller one, and its members
        are looked up in the second.
        """
        candidates = stage(candidates.distinct())
        members, workload = concurrently(
            candidates.sparkSession,
            lambda: self.stage_members(
                candidates.selectExpr("explode(array(set_no_1, set_no_2)) AS set_no")
            ),
            lambda: Workload.of(
                candidates.groupBy("set_no_1").agg(F.sum("size_1").alias("lookups")),
                "lookups",
            ),
        )
        return (
            tiled_join(
                candidates,
                members.selectExpr("set_no AS set_no_1", "member"),
                "set_no_1",
                workload,
            )
            .join(suffix_columns(members, "_2", ["member"]), ["set_no_2", "member"])
            .groupBy("set_no_1", "set_no_2", "size_1", "size_2")
            .agg(F.count("*").alias("shared"))
            .withColumn(
                "similarity",
                jaccard_similarity(F.col("shared"), F.col("size_1"), F.col("size_2")),
            )
            .filter(F.col("similarity") >= threshold)
            .drop("size_1", "size_2")
        )

    def with_self_pairs(self, verified_pairs: DataFrame) -> DataFrame:
        """Append a self-pair to ``verified_pairs`` for each set that has multiple owners."""
        shared_sets = self.sets.filter("owner_count > 1")
        return verified_pairs.unionByName(
            shared_sets.selectExpr(
                "set_no AS set_no_1",
                "set_no AS set_no_2",
                "size AS shared",
                "1D AS similarity",
            )
        )

    def owner_pairs(self, set_pairs: DataFrame) -> DataFrame:
        """Expand ``set_no_1`` and ``set_no_2``, which may be equal, to all owner pairs with ``owner_1 < owner_2``."""
        has_hot_keys = not self.sets.filter(
            F.col("owner_count") > HUB_DEGREE.of(set_pairs)
        ).isEmpty()
        expanded_pairs = set_pairs
        for suffix in ("_1", "_2"):
            owners = suffix_columns(self.owners, suffix)
            join_key = f"set_no{suffix}"
            expanded_pairs = (
                tiled_join(stage(expanded_pairs), owners, join_key)
                if has_hot_keys
                else expanded_pairs.join(owners, join_key)
            )
        return deduplicate_owner_pairs(
            expanded_pairs, *set_pairs.drop("set_no_1", "set_no_2").columns
        )


def deduplicate_owner_pairs(expanded_pairs: DataFrame, *columns: str) -> DataFrame:
    """Put the lower owner id first, and drop the self-pairs and reversed duplicates among owners of the same set."""
    return expanded_pairs.filter("set_no_1 != set_no_2 OR owner_1 < owner_2").select(
        F.least("owner_1", "owner_2").alias("owner_1"),
        F.greatest("owner_1", "owner_2").alias("owner_2"),
        *columns,
    )
