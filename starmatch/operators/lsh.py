"""Approximate Jaccard self-join: generate candidate pairs with MinHash LSH, then verify them exactly."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmatch.functions.minhash import MinHash
from starmatch.operators.jaccard import could_reach, prefix_candidates, similar_sets
from starmatch.operators.sets import (
    MIN_SIMILARITY,
    SetFamily,
    memberships,
    rename_owner_columns,
)
from starmatch.plans.joins import (
    Workload,
    join_totals,
    generate_pairs_within_groups,
    suffix_columns,
    tiled_join,
)
from starmatch.plans.settings import HUB_DEGREE
from starmatch.plans.staging import concurrently, stage


def compute_signatures(ratings: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Compute each business's ``rater_count`` and ``signature``. Minima are combined map-side for sets of any size."""
    signatures = (
        memberships(ratings)
        .groupBy("owner")
        .agg(F.count("*"), minhash.signature("member"))
    )
    return signatures.toDF("business_id", "rater_count", "signature")


def find_similar_businesses(
    ratings: DataFrame, threshold: float = MIN_SIMILARITY, minhash: MinHash = MinHash()
) -> DataFrame:
    """Find pairs ``business_id_1 < business_id_2`` whose rater sets meet the threshold, with exact ``similarity``.

    There are no false positives, and businesses with identical rater sets are always found; other pairs are found with
    probability :meth:`MinHash.match_probability`. A member of very many sets can skew a bucket by filling it with
    otherwise unrelated sets. Skewed buckets are not self-joined: the exact prefix filter generates candidates among
    their sets instead, and those that share a band are kept. The result is therefore independent of the skew threshold.
    """
    family = _build_minhash_family(ratings, minhash)
    buckets = _explode_buckets(family.sketched.drop("owner_count"), minhash)
    bucket_sizes = (
        buckets.groupBy("bucket").agg(F.count("*").alias("crowd")).filter("crowd > 1")
    )
    buckets = stage(join_totals(buckets, bucket_sizes, "bucket"))
    hub_degree = HUB_DEGREE.of(buckets)
    is_skewed = F.col("crowd") > hub_degree
    unskewed_pair_count, has_skew = buckets.agg(
        F.sum(F.when(~is_skewed, F.col("crowd"))), F.max(is_skewed)
    ).first()

    left, right = (
        suffix_columns(buckets.filter(~is_skewed), suffix, ["bucket"])
        for suffix in ("_1", "_2")
    )
    candidates = (
        tiled_join(
            left, right, "bucket", Workload(unskewed_pair_count or 0, hub_degree**2)
        )
        .filter(could_reach(threshold))
        .select("set_no_1", "size_1", "set_no_2")
    )
    if has_skew:
        prefix_pairs = prefix_candidates(
            family, threshold, among=buckets.filter(is_skewed)
        ).distinct()
        for suffix in ("_1", "_2"):
            prefix_pairs = prefix_pairs.join(
                suffix_columns(family.sketched.select("set_no", "signature"), suffix),
                f"set_no{suffix}",
            )
        candidates = candidates.union(
            prefix_pairs.filter(_has_matching_band(minhash)).select(*candidates.columns)
        )
    return rename_owner_columns(
        family.owner_pairs(
            family.with_self_pairs(family.verify(candidates, threshold)).drop("shared")
        )
    )


def find_candidate_pairs(ratings: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Find all business pairs whose signatures match in at least one band, with the number of ``shared_bands``."""
    family = _build_minhash_family(ratings, minhash)
    return rename_owner_columns(
        family.owner_pairs(_count_bucket_collisions(family, minhash))
    )


def build_banding_report(
    ratings: DataFrame,
    band_widths: Sequence[int] = (2, 3, 5),
    threshold: float = MIN_SIMILARITY,
    minhash: MinHash = MinHash(),
) -> DataFrame:
    """Report the candidate count, expected recall and actual recall for each band width.

    Business pairs are counted without being materialized, by multiplying the owner counts of the two sets.
    """
    family = _build_minhash_family(ratings, minhash)
    true_pairs = stage(similar_sets(family, threshold))
    for suffix in ("_1", "_2"):
        true_pairs = true_pairs.join(
            suffix_columns(family.sketched, suffix), f"set_no{suffix}"
        )
    tasks = (
        partial(
            _evaluate_banding, family, true_pairs, replace(minhash, rows_per_band=width)
        )
        for width in band_widths
    )
    reports = concurrently(ratings.sparkSession, *tasks)
    return reduce(DataFrame.union, reports)


def _evaluate_banding(
    family: SetFamily, true_pairs: DataFrame, minhash: MinHash
) -> DataFrame:
    owner_pair_count = F.expr(
        "IF(set_no_1 = set_no_2, owner_count_1 * (owner_count_1 - 1) DIV 2, owner_count_1 * owner_count_2)"
    )
    candidate_counts = _find_first_collisions(family, minhash).select(
        owner_pair_count.alias("proposed")
    )
    recall_counts = true_pairs.select(
        owner_pair_count.alias("similar"),
        F.when(_has_matching_band(minhash), owner_pair_count).alias("found"),
        (owner_pair_count * minhash.match_probability(F.col("similarity"))).alias(
            "expected"
        ),
    )
    true_count = F.zeroifnull(F.sum("similar"))
    found_count = F.zeroifnull(F.sum("found"))
    return recall_counts.unionByName(candidate_counts, allowMissingColumns=True).agg(
        F.lit(minhash.rows_per_band).alias("rows_per_band"),
        F.lit(minhash.band_count).alias("band_count"),
        true_count.alias("true_pairs"),
        F.try_divide(F.sum("expected"), true_count).alias("expected_recall"),
        F.zeroifnull(F.sum("proposed")).alias("candidate_pairs"),
        found_count.alias("found_pairs"),
        F.try_divide(found_count, true_count).alias("recall"),
    )


def _has_matching_band(minhash: MinHash) -> Column:
    return F.arrays_overlap(
        minhash.buckets("signature_1"), minhash.buckets("signature_2")
    )


def _build_minhash_family(ratings: DataFrame, minhash: MinHash) -> SetFamily:
    return SetFamily.of(
        ratings, sketches=[minhash.signature("member").alias("signature")]
    )


def _count_bucket_collisions(family: SetFamily, minhash: MinHash) -> DataFrame:
    """Count the shared bands of each pair of sets that collide in a bucket, including self-pairs."""
    signatures = family.sketched.select("set_no", "signature")
    return (
        generate_pairs_within_groups(
            _explode_buckets(signatures, minhash), "bucket", "set_no", reflexive=True
        )
        .groupBy("set_no_1", "set_no_2")
        .agg(F.count("*").cast("int").alias("shared_bands"))
    )


def _find_first_collisions(family: SetFamily, minhash: MinHash) -> DataFrame:
    """Emit each colliding pair (including self-pairs) only for its first shared band, so counting needs no shuffle."""
    bucketed = family.sketched.select(
        "set_no", "owner_count", minhash.buckets("signature").alias("buckets")
    )
    entries = bucketed.select("*", F.posexplode("buckets").alias("band", "bucket"))
    entries = entries.selectExpr(
        "set_no", "owner_count", "bucket", "slice(buckets, 1, band) AS earlier"
    )
    return generate_pairs_within_groups(
        entries, "bucket", "set_no", reflexive=True
    ).filter("NOT arrays_overlap(earlier_1, earlier_2)")


def _explode_buckets(signatures: DataFrame, minhash: MinHash) -> DataFrame:
    return signatures.withColumn(
        "bucket", F.explode(minhash.buckets("signature"))
    ).drop("signature")
