"""From raw rating rows to current ratings and their means.

Raw ``ratings`` have ``rating_id``, ``user_id``, ``business_id`` and ``stars``. A row is *usable* if it has both ids
and stars on the scale. A pair's *current* rating is its usable row with the highest ``rating_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmatch.functions.similarity import scaled_deviation
from starmatch.functions.stars import is_valid_rating
from starmatch.plans.ordering import top_k
from starmatch.plans.staging import stage

PAIR_KEYS = ["user_id", "business_id"]
# Minimum number of raters for a business to count as popular, or for a correlation to be reliable.
MIN_POPULAR_RATERS = 23


class Side:
    """Column names for one side of the rating matrix: users or businesses."""

    def __init__(self, name: str):
        self.name = name
        self.id = f"{name}_id"
        self.no = f"{name}_no"
        self.group = f"{name}_group"
        # Count and sum of the current ratings.
        self.degree = f"{name}_degree"
        self.total = f"{name}_total"
        # Count and sum of all usable rows, including superseded ones.
        self.rows = f"{name}_rows"
        self.rows_total = f"{name}_rows_total"

    @property
    def mean_current(self) -> Column:
        return F.col(self.total) / F.col(self.degree)

    @property
    def mean_all(self) -> Column:
        return F.col(self.rows_total) / F.col(self.rows)


USER = Side("user")
BUSINESS = Side("business")


def has_both_ids() -> Column:
    return F.col("user_id").isNotNull() & F.col("business_id").isNotNull()


def is_usable() -> Column:
    return has_both_ids() & is_valid_rating(F.col("stars"))


def get_current_ratings(ratings: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate to one row per pair, with the latest ``stars`` and ``rating_id`` and aggregates of its usable rows.

    ``extra_columns`` are carried through as grouping keys, so they must be constant within each pair.
    """
    return (
        ratings.filter(is_usable())
        .groupBy(*PAIR_KEYS, *extra_columns)
        .agg(
            F.max_by("stars", "rating_id").alias("stars"),
            F.max("rating_id").alias("rating_id"),
            F.count("*").alias("times_rated"),
            F.min("rating_id").alias("first_rating_id"),
            F.sum("stars").alias("stars_total"),
        )
    )


def get_current_stars(ratings: DataFrame) -> DataFrame:
    """Just the ids and the ``stars`` of the current ratings."""
    return get_current_ratings(ratings).select(*PAIR_KEYS, "stars")


def compute_side_totals(current_ratings: DataFrame, side: Side) -> DataFrame:
    """Aggregate the output of :func:`get_current_ratings` into the counts and sums named by :class:`Side`."""
    return current_ratings.groupBy(side.id).agg(
        *(expr.alias(name) for name, expr in side_aggregates(side).items())
    )


def side_aggregates(side: Side) -> dict[str, Column]:
    """Return the aggregate expressions used by :func:`compute_side_totals`, keyed by output column name."""
    return {
        side.degree: F.count("*"),
        side.total: F.sum("stars"),
        side.rows: F.sum("times_rated"),
        side.rows_total: F.sum("stars_total"),
    }


def compute_user_means(ratings: DataFrame) -> DataFrame:
    """Each user's count and mean, over all usable rows and over current ratings."""
    return _compute_means(ratings, USER, "business_count")


def compute_business_means(
    ratings: DataFrame, min_support: int = MIN_POPULAR_RATERS
) -> DataFrame:
    """Each business's count and mean, over all usable rows and over current ratings, and whether it is popular."""
    return _compute_means(ratings, BUSINESS, "rater_count").withColumn(
        "is_popular", F.col("rater_count") >= min_support
    )


def compute_popular_residuals(
    ratings: DataFrame, min_support: int = MIN_POPULAR_RATERS
) -> DataFrame:
    """The current ratings of popular businesses, each with the business's mean and its distance from it."""
    current_ratings = stage(get_current_ratings(ratings))
    popular_totals = stage(
        compute_side_totals(current_ratings, BUSINESS).filter(
            F.col(BUSINESS.degree) >= min_support
        )
    )
    rater_count = F.col(BUSINESS.degree)
    return current_ratings.join(popular_totals, "business_id").select(
        *PAIR_KEYS,
        "stars",
        BUSINESS.mean_current.alias("business_mean"),
        (
            scaled_deviation(F.col("stars"), rater_count, F.col(BUSINESS.total))
            / rater_count
        ).alias("residual"),
    )


def build_user_vectors(ratings: DataFrame) -> DataFrame:
    """Collect each user's rating history into one row, as parallel arrays sorted by business id.

    This is an export for key-value stores, and the only place where a user's history must fit in a single row. No job
    in this package reads it; they all use one row per rating.
    """
    history = F.sort_array(F.collect_list(F.struct("business_id", "stars")))
    return (
        get_current_stars(ratings)
        .groupBy("user_id")
        .agg(F.count("*").alias("business_count"), history.alias("history"))
        .select(
            "user_id",
            "business_count",
            F.col("history.business_id").alias("business_ids"),
            F.col("history.stars").alias("star_values"),
        )
    )


def hold_out_latest(
    ratings: DataFrame, per_user: int = 1, min_history: int = 5
) -> DataFrame:
    """The current ratings, with ``is_held_out`` for the last ``per_user`` businesses that each user came to rate.

    Users with fewer than ``min_history`` businesses keep all of them. A pair is held out with all its rows, so an
    earlier version of an edited rating cannot leak into training.
    """
    current_ratings = stage(get_current_ratings(ratings))
    eligible_users = compute_side_totals(current_ratings, USER).filter(
        F.col(USER.degree) >= min_history
    )
    holdout = top_k(
        current_ratings, [USER.id], [F.desc("first_rating_id")], per_user
    ).join(eligible_users, USER.id, "left_semi")
    joined = current_ratings.join(
        holdout.select(*PAIR_KEYS, "place"), PAIR_KEYS, "left"
    )
    return joined.select(
        "rating_id",
        *PAIR_KEYS,
        "stars",
        F.col("place").isNotNull().alias("is_held_out"),
    )


def _compute_means(ratings: DataFrame, side: Side, degree_alias: str) -> DataFrame:
    return compute_side_totals(get_current_ratings(ratings), side).select(
        side.id,
        F.col(side.rows).alias("rating_count"),
        side.mean_all.alias("mean_all"),
        F.col(side.degree).alias(degree_alias),
        side.mean_current.alias("mean_current"),
    )
