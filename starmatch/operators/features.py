"""Build the eleven profile features used to train the rating model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmatch.functions.values import finite, flag
from starmatch.operators.ratings import PAIR_KEYS, is_usable
from starmatch.plans.staging import stage, stage_all
from starmatch.plans.summaries import build_summary_rows
from starmatch.sources.json_lines import BUSINESS_FLAGS, BUSINESS_NUMERIC_FIELDS

# Feature name -> source profile column, in the order the model expects.
USER_FEATURES = {
    "user_review_count": "review_count",
    "user_average_stars": "average_stars",
}
BUSINESS_FEATURES = {
    "business_stars": "stars",
    "latitude": "latitude",
    "longitude": "longitude",
    "business_review_count": "review_count",
    "is_open": "is_open",
    **{name: name for name in BUSINESS_FLAGS},
}
FEATURES = (*USER_FEATURES, *BUSINESS_FEATURES)

# Imputation strategy -> its column in the fill report. "mean" uses every feature's mean; "first_only" uses the
# mean for the first feature of each profile and 0 for the others.
FILL_STRATEGIES = {"mean": "fill_value", "first_only": "first_only_fill"}


def flatten_attributes(business_profiles: DataFrame) -> DataFrame:
    """Convert typed business profiles to the flat, numeric schema of parsed JSON profiles."""
    numeric_cols = {
        name: F.col(name).cast("double") for name in BUSINESS_NUMERIC_FIELDS
    }
    flag_cols = {name: flag(F.col("attributes")[name]) for name in BUSINESS_FLAGS}
    return business_profiles.withColumns(numeric_cols | flag_cols).drop("attributes")


def get_latest_profiles(profiles: DataFrame, key: str) -> DataFrame:
    """Return the profile with the highest ``line_no`` per key. Nulls are not filled from earlier lines."""
    latest_cols = (
        F.max_by(name, "line_no").alias(name)
        for name in profiles.columns
        if name not in (key, "line_no")
    )
    return profiles.filter(F.col(key).isNotNull()).groupBy(key).agg(*latest_cols)


def build_user_features(user_profiles: DataFrame) -> DataFrame:
    """Return one feature row per user, with nulls for missing or non-finite values."""
    return _extract_features(user_profiles, "user_id", USER_FEATURES)


def build_business_features(business_profiles: DataFrame) -> DataFrame:
    """Return one feature row per business, with nulls for missing or non-finite values.

    Accepts flat profiles or profiles with a nested ``attributes`` column.
    """
    if "attributes" in business_profiles.columns:
        business_profiles = flatten_attributes(business_profiles)
    return _extract_features(business_profiles, "business_id", BUSINESS_FEATURES)


def fill_report(features: DataFrame) -> DataFrame:
    """Report the non-null count, null count and fill value per strategy for each user or business feature."""
    feature_names = features.columns[1:]
    summaries = (
        {
            "feature": name,
            "present_count": F.count(name),
            "missing_count": F.count_if(F.isnull(name)),
            "fill_value": F.zeroifnull(F.avg(name)),
        }
        for name in feature_names
    )
    first_only_fill = F.when(
        F.col("feature") == feature_names[0], F.col("fill_value")
    ).otherwise(0.0)
    return build_summary_rows(features, summaries).withColumn(
        "first_only_fill", first_only_fill
    )


def fill_values(report: DataFrame, strategy: str = "mean") -> dict[str, float]:
    """Collect each feature's fill value for ``strategy`` from a :func:`fill_report`."""
    if strategy not in FILL_STRATEGIES:
        raise ValueError(
            f"strategy must be one of {sorted(FILL_STRATEGIES)}, not {strategy!r}"
        )
    return dict(report.select("feature", FILL_STRATEGIES[strategy]).collect())


def impute_features(features: DataFrame, strategy: str = "mean") -> DataFrame:
    """Impute null user or business features and add ``filled_count``, the number of imputed values per row."""
    features = stage(features)
    key, *feature_names = features.columns
    null_count = F.expr(" + ".join(f"int({name} IS NULL)" for name in feature_names))
    fill_map = fill_values(fill_report(features), strategy)
    return features.select(
        key, *_fill_nulls(feature_names, fill_map), null_count.alias("filled_count")
    )


@dataclass(frozen=True)
class Profiles:
    """Staged user and business features, before imputation."""

    users: DataFrame
    businesses: DataFrame

    @classmethod
    def build(cls, user_profiles: DataFrame, business_profiles: DataFrame) -> Profiles:
        return cls(
            *stage_all(
                build_user_features(user_profiles),
                build_business_features(business_profiles),
            )
        )

    def narrowed(self, requests: DataFrame) -> Profiles:
        """Filter to the profiles referenced by a small, staged set of requests, to avoid shuffling the rest."""
        users = self.users.join(requests, "user_id", "left_semi")
        return Profiles(
            users, self.businesses.join(requests, "business_id", "left_semi")
        )

    def fill_report(self) -> DataFrame:
        """Report fill values computed from the profiles alone, so they are not weighted by rating count."""
        return fill_report(self.users).union(fill_report(self.businesses))

    def fill_values(self, strategy: str = "mean") -> dict[str, float]:
        return fill_values(self.fill_report(), strategy)

    def training_rows(
        self, ratings: DataFrame, fill_map: Mapping[str, float]
    ) -> DataFrame:
        """Inner-join usable ratings, including duplicates, to both profiles and use their stars as ``label``."""
        joined = (
            ratings.filter(is_usable())
            .join(self.users, "user_id")
            .join(self.businesses, "business_id")
        )
        return joined.select(
            "rating_id",
            *PAIR_KEYS,
            F.col("stars").alias("label"),
            *_fill_nulls(FEATURES, fill_map),
        )

    def scoring_rows(
        self, requests: DataFrame, fill_map: Mapping[str, float]
    ) -> DataFrame:
        """Left-join requests to both profiles. All features of a missing profile are imputed."""
        users = self.users.withColumn("has_user_profile", F.lit(True))
        businesses = self.businesses.withColumn("has_business_profile", F.lit(True))
        flag_cols = ["has_user_profile", "has_business_profile"]
        joined = (
            requests.join(users, "user_id", "left")
            .join(businesses, "business_id", "left")
            .fillna(False, flag_cols)
        )
        return joined.select(
            *requests.columns, *flag_cols, *_fill_nulls(FEATURES, fill_map)
        )


def compute_label_correlations(training_df: DataFrame) -> DataFrame:
    """Compute each feature's mean and its correlation with the label. The correlation is null if either is constant."""

    def label_correlation(name: str) -> Column:
        both_vary = (F.min(name) < F.max(name)) & (F.min("label") < F.max("label"))
        return F.when(
            both_vary,
            F.try_divide(
                F.covar_pop(name, "label"), F.stddev_pop(name) * F.stddev_pop("label")
            ),
        )

    summaries = (
        {
            "feature": name,
            "row_count": F.count("*"),
            "mean_value": F.avg(name),
            "correlation": label_correlation(name),
        }
        for name in FEATURES
    )
    return build_summary_rows(training_df, summaries)


def _extract_features(
    profiles: DataFrame, key: str, source_cols: Mapping[str, str]
) -> DataFrame:
    feature_cols = (
        finite(F.col(source)).alias(name) for name, source in source_cols.items()
    )
    return get_latest_profiles(profiles.select(key, "line_no", *feature_cols), key)


def _fill_nulls(
    feature_names: Sequence[str], fill_map: Mapping[str, float]
) -> list[Column]:
    return [
        F.coalesce(name, F.lit(fill_map[name])).alias(name) for name in feature_names
    ]
