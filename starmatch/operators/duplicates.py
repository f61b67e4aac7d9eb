"""Detect businesses that may be duplicate listings or targets of coordinated rating."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmatch.functions import geo
from starmatch.operators.jaccard import similar_sets
from starmatch.operators.ratings import is_usable
from starmatch.operators.sets import (
    FINGERPRINT_COLUMNS,
    MIN_SIMILARITY,
    SetFamily,
    deduplicate_owner_pairs,
    fingerprints,
    memberships,
    rename_owner_columns,
)
from starmatch.plans.components import connected_components
from starmatch.plans.joins import join_totals, suffix_columns, tiled_join
from starmatch.plans.staging import stage, stage_all


def find_identical_groups(ratings: DataFrame) -> DataFrame:
    """Return businesses with identical rater sets, each labeled with the lowest ID in its group.

    Candidates are grouped by fingerprint, then verified against the full rater set of the group's lowest-ID business.
    Businesses that fail verification (hash collisions) are regrouped among themselves and checked again.
    """
    members = stage(memberships(ratings))
    pending = stage(fingerprints(members))
    confirmed = []
    while True:
        checked = stage(_verify_fingerprint_groups(pending, members))
        confirmed.append(checked.filter("is_equal"))
        pending = checked.filter("NOT is_equal").select("owner", *FINGERPRINT_COLUMNS)
        if pending.isEmpty():
            break
    grouped = reduce(DataFrame.union, confirmed)
    group_sizes = (
        grouped.groupBy("group_id")
        .agg(F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    return join_totals(grouped, group_sizes, "group_id").select(
        F.col("owner").alias("business_id"),
        "group_id",
        "group_size",
        F.col("size").alias("rater_count"),
    )


def find_nearby_pairs(
    ratings: DataFrame,
    locations: DataFrame,
    threshold: float = MIN_SIMILARITY,
    max_km: float = 1.0,
) -> DataFrame:
    """Return all pairs of businesses with similar rater sets that are within ``max_km`` of each other.

    ``locations`` has one row per ``business_id``, with ``latitude`` and ``longitude``. The join is limited to
    neighboring grid cells, which avoids generating pairs of distant businesses that share a rater set.
    """
    set_pairs, located_owners = _build_geolocated_sets(ratings, locations, threshold)
    return rename_owner_columns(
        deduplicate_owner_pairs(
            _find_pairs_within_distance(set_pairs, located_owners, max_km),
            "similarity",
            "distance_km",
        )
    )


def find_duplicate_listings(
    ratings: DataFrame,
    locations: DataFrame,
    threshold: float = MIN_SIMILARITY,
    max_km: float = 1.0,
    min_shared: int = 2,
) -> DataFrame:
    """Map each duplicate ``business_id`` to its canonical ``listing_id``, the lowest ID among its duplicates.

    Duplicates are pairs from :func:`find_nearby_pairs` with at least ``min_shared`` common raters; each connected
    component is one listing. Businesses with identical raters and coordinates are linked to one representative, and
    only representatives are compared.
    """
    set_pairs, located_owners = _build_geolocated_sets(
        ratings, locations, threshold, min_shared
    )
    dedup_keys = ["set_no", "latitude", "longitude"]
    representatives = stage(
        located_owners.groupBy(*dedup_keys).agg(F.min("owner").alias("owner"))
    )
    exact_matches = (
        suffix_columns(located_owners, "_1", dedup_keys)
        .join(suffix_columns(representatives, "_2", dedup_keys), dedup_keys)
        .select("owner_1", "owner_2")
    )
    edges = stage(
        exact_matches.union(
            _find_pairs_within_distance(set_pairs, representatives, max_km).select(
                "owner_1", "owner_2"
            )
        )
    )
    return connected_components(edges, "owner_1", "owner_2").toDF(
        "business_id", "listing_id"
    )


def merge_listings(ratings: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the latest usable rating per user and listing, with its source business and the number of ratings."""
    with_listings = ratings.filter(is_usable()).join(listings, "business_id", "left")
    merged = with_listings.groupBy(
        "user_id", F.coalesce("listing_id", "business_id").alias("listing")
    ).agg(
        F.max_by("business_id", "rating_id").alias("source_business_id"),
        F.max_by("stars", "rating_id").alias("stars"),
        F.max("rating_id").alias("rating_id"),
        F.count("*").alias("times_rated"),
    )
    return merged.withColumnRenamed("listing", "business_id")


def find_similarity_clusters(
    ratings: DataFrame, threshold: float = MIN_SIMILARITY
) -> DataFrame:
    """Cluster businesses by connected components of similar pairs, adding each cluster's lowest ID and size.

    The graph is built over distinct rater sets, so businesses with identical raters add no edges.
    """
    family = SetFamily.of(ratings)
    components = connected_components(
        stage(similar_sets(family, threshold)), "set_no_1", "set_no_2"
    )
    sets = family.sets.join(
        components.withColumnRenamed("node", "set_no"), "set_no", "left"
    )
    sets = sets.withColumn("component", F.coalesce("component", "set_no"))
    clusters = (
        sets.groupBy("component")
        .agg(
            F.min("first_owner").alias("cluster_id"),
            F.sum("owner_count").alias("cluster_size"),
        )
        .filter("cluster_size > 1")
    )
    return family.owners.join(
        join_totals(sets, clusters, "component"), "set_no"
    ).select(F.col("owner").alias("business_id"), "cluster_id", "cluster_size")


def _build_geolocated_sets(
    ratings: DataFrame, locations: DataFrame, threshold: float, min_shared: int = 1
) -> list[DataFrame]:
    """Return the similar set pairs and each ``owner``'s set and location, for businesses with valid coordinates."""
    valid_locations = locations.filter(
        geo.is_valid_coordinate(F.col("latitude"), F.col("longitude"))
    )
    valid_locations = stage(
        valid_locations.select(
            F.col("business_id").alias("owner"), "latitude", "longitude"
        )
    )
    family = SetFamily.build(
        stage(memberships(ratings).join(valid_locations, "owner", "left_semi")),
        min_size=min_shared,
    )
    set_pairs = similar_sets(family, threshold).filter(F.col("shared") >= min_shared)
    return stage_all(set_pairs, family.owners.join(valid_locations, "owner"))


def _find_pairs_within_distance(
    set_pairs: DataFrame, located_owners: DataFrame, max_km: float
) -> DataFrame:
    """Expand set pairs to the owner pairs within ``max_km`` of each other, adding ``distance_km``."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    neighbor_cells = located_owners.withColumn(
        "cell", F.explode(geo.neighbor_cell_keys(latitude, longitude, max_km))
    )
    left = stage(
        tiled_join(
            set_pairs, suffix_columns(neighbor_cells, "_1", ["cell"]), "set_no_1"
        )
    )
    right = suffix_columns(
        located_owners.withColumn(
            "cell", geo.grid_cell_key(latitude, longitude, max_km)
        ),
        "_2",
        ["cell"],
    )
    join_key = F.struct("set_no_2", "cell")
    candidates = tiled_join(
        left.withColumn("cell", join_key),
        right.withColumn("cell", join_key).drop("set_no_2"),
        "cell",
    )
    distance = geo.distance_km(
        *map(F.col, ("latitude_1", "longitude_1", "latitude_2", "longitude_2"))
    )
    return candidates.withColumn("distance_km", distance).filter(
        F.col("distance_km") <= max_km
    )


def _verify_fingerprint_groups(
    owner_fingerprints: DataFrame, members: DataFrame
) -> DataFrame:
    """Label owners that share a fingerprint with the lowest as ``group_id``, and flag whether their set matches it."""
    groups = owner_fingerprints.groupBy(*FINGERPRINT_COLUMNS).agg(
        F.min("owner").alias("group_id"), F.count("*").alias("owners")
    )
    candidates = stage(
        join_totals(
            owner_fingerprints,
            groups.filter("owners > 1").drop("owners"),
            FINGERPRINT_COLUMNS,
        )
    )
    reference_members = members.select(
        F.col("owner").alias("group_id"), "member", F.lit(True).alias("is_shared")
    )
    return (
        candidates.join(members, "owner")
        .join(reference_members, ["group_id", "member"], "left")
        .groupBy("owner", "group_id", *FINGERPRINT_COLUMNS)
        .agg((F.count("is_shared") == F.col("size")).alias("is_equal"))
    )
