"""Cold-start audience targeting for unrated businesses, which collaborative filtering cannot recommend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmatch.functions.similarity import jaccard_similarity, rounded_score_desc
from starmatch.functions.stars import MIN_LIKED_STARS
from starmatch.operators.features import get_latest_profiles
from starmatch.operators.ratings import get_current_stars
from starmatch.operators.sets import FINGERPRINT_COLUMNS, fingerprints
from starmatch.plans.joins import suffix_columns, tiled_join
from starmatch.plans.ordering import top_k, with_monotonic_id
from starmatch.plans.staging import stage, stage_all

AUDIENCE_SIZE = 10
# Score lower bounds are computed from a city's users with the most likes, taking this many per audience slot.
_CANDIDATES_PER_SLOT = 5


def build_audiences(
    ratings_df: DataFrame, business_profiles_df: DataFrame, size: int = AUDIENCE_SIZE
) -> DataFrame:
    """For each open, unrated business, return the top ``size`` users ranked by their likes of similar businesses.

    A business's *peers* are the businesses in its city that share a tag with it, weighted by the Jaccard similarity of
    their tags. A user's ``score`` is the sum of the weights of their ``liked_peers``. Three optimizations keep a large
    city or a hot business from pairing every new business with every user, without changing the result:

    - Businesses of the same *kind* (same city and tags) are scored once.
    - Among users with identical likes, only the first ``size`` are candidates.
    - Users whose total like count is below the cutoff score already reached by the city's top users are pruned.
    """
    businesses_df, current_ratings_df = stage_all(
        _get_tagged_businesses(business_profiles_df), get_current_stars(ratings_df)
    )
    kinds_df = stage(
        with_monotonic_id(
            businesses_df.select("city", "tags").distinct(), ["city", "tags"], "kind"
        )
    )
    businesses_df = businesses_df.join(kinds_df, ["city", "tags"])
    liked_df = current_ratings_df.filter(F.col("stars") >= MIN_LIKED_STARS).join(
        businesses_df, "business_id"
    )
    unrated_df, like_counts_df = stage_all(
        businesses_df.filter("is_open = 1").join(
            current_ratings_df.select("business_id").distinct(),
            "business_id",
            "left_anti",
        ),
        liked_df.groupBy(
            F.struct("city", "user_id").alias("owner"), F.col("kind").alias("peer")
        ).count(),
    )

    fingerprints_df = fingerprints(
        like_counts_df.selectExpr("*", "struct(peer, count) AS member"),
        F.sum("count").alias("all_likes"),
    )
    candidates_df = top_k(fingerprints_df, FINGERPRINT_COLUMNS, ["owner"], size).select(
        "owner", "all_likes"
    )
    peers_df, candidates_df = stage_all(
        _find_peer_groups(unrated_df, kinds_df), candidates_df
    )

    def rank_users(weights_df: DataFrame, counts_df: DataFrame) -> DataFrame:
        by_user = tiled_join(weights_df, stage(counts_df), "peer").groupBy(
            "kind", F.col("owner.user_id").alias("user_id")
        )
        scores_df = by_user.agg(
            F.sum("count").alias("liked_peers"), F.expr("sum(count * weight) AS score")
        )
        return top_k(
            scores_df, ["kind"], [rounded_score_desc(F.col("score")), "user_id"], size
        )

    top_users_df = top_k(
        candidates_df,
        ["owner.city"],
        [F.desc("all_likes"), "owner"],
        size * _CANDIDATES_PER_SLOT,
    )
    lower_bounds_df = rank_users(
        peers_df, like_counts_df.join(top_users_df, "owner", "left_semi")
    ).filter(F.col("place") == size)
    # Bucket users into power-of-two tiers by like count, and join only the tiers at or above that of the lower bound.
    max_tier = (candidates_df.agg(F.max("all_likes")).first()[0] or 1).bit_length()
    tiers = F.explode(
        F.sequence(
            F.floor(F.log2(F.greatest(F.col("score") - 1e-6, F.lit(1)))),
            F.lit(max_tier),
        )
    )
    tiered_peers_df = peers_df.join(stage(lower_bounds_df), "kind", "left").select(
        *peers_df.columns, tiers.alias("tier")
    )
    tiered_likes_df = like_counts_df.join(candidates_df, "owner").withColumn(
        "tier", F.floor(F.log2("all_likes"))
    )
    audiences_df = rank_users(
        *(
            df.withColumn("peer", F.struct("peer", "tier")).drop("tier")
            for df in (tiered_peers_df, tiered_likes_df)
        )
    )
    return unrated_df.join(stage(audiences_df), "kind").select(
        "business_id", "user_id", "place", "liked_peers", "score"
    )


def _get_tagged_businesses(business_profiles_df: DataFrame) -> DataFrame:
    profiles_df = business_profiles_df.select(
        "line_no", "business_id", "city", "categories", "is_open"
    )
    tags = F.array_sort(
        F.array_distinct(
            F.array_remove(F.transform(F.split("categories", ","), _normalize_text), "")
        )
    )
    businesses_df = get_latest_profiles(profiles_df, "business_id").withColumns(
        {"city": _normalize_text(F.col("city")), "tags": tags}
    )
    return businesses_df.filter("city != '' AND size(tags) > 0").drop("categories")


def _normalize_text(name: Column) -> Column:
    return F.lower(F.trim(name))


def _find_peer_groups(unrated_df: DataFrame, kinds_df: DataFrame) -> DataFrame:
    """Pair each unrated business's ``kind`` with every ``peer`` kind and its similarity ``weight``.

    Pairs are deduplicated by keeping only the match on their first common tag.
    """
    join_key = F.explode(
        F.transform("tags", lambda tag: F.struct("city", tag.alias("tag")))
    ).alias("topic")
    query_df, candidates_df = (
        df.select("kind", "tags", join_key)
        for df in (unrated_df.select(*kinds_df.columns).distinct(), kinds_df)
    )
    common_tags = F.array_intersect("tags", "tags_2")
    pairs_df = tiled_join(
        query_df, suffix_columns(candidates_df, "_2", ["topic"]), "topic"
    )
    pairs_df = pairs_df.filter(F.col("topic.tag") == F.array_min(common_tags))
    weight = jaccard_similarity(F.size(common_tags), F.size("tags"), F.size("tags_2"))
    return pairs_df.select(
        "kind", F.col("kind_2").alias("peer"), weight.alias("weight")
    )
