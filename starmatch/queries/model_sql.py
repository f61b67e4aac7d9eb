"""DuckDB reference SQL for the feature queries in :mod:`starmatch.queries.model`."""

from starmatch.queries.ingestion_sql import parse_flag_sql
from starmatch.queries.shared_sql import USABLE_RATINGS

_FLAGS = ("accepts_credit_cards", "good_for_kids", "has_tv", "outdoor_seating")
_USER_FEATURE_SOURCES = {
    "user_review_count": "review_count",
    "user_average_stars": "average_stars",
}
_BUSINESS_FEATURE_SOURCES = {
    "business_stars": "stars",
    "latitude": "latitude",
    "longitude": "longitude",
    "business_review_count": "review_count",
    "is_open": "is_open",
    **{name: name for name in _FLAGS},
}

LATEST_USER_PROFILES = """
SELECT user_id, review_count::DOUBLE AS review_count, average_stars FROM user_profiles WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1
"""

LATEST_BUSINESS_PROFILES = f"""
SELECT business_id, stars, latitude, longitude, review_count::DOUBLE AS review_count, is_open::DOUBLE AS is_open,
       {", ".join(f"{parse_flag_sql('attributes.' + name)} AS {name}" for name in _FLAGS)}
FROM business_profiles WHERE business_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY line_no DESC) = 1
"""


def _raw_features_sql(profiles_sql: str, key: str, features: dict[str, str]) -> str:
    select_exprs = (
        f"if(isfinite({source}), {source}, NULL) AS {name}"
        for name, source in features.items()
    )
    return f"SELECT {key}, {', '.join(select_exprs)} FROM ({profiles_sql})"


def _impute_sql(table: str, features: dict[str, str]) -> str:
    return ", ".join(
        f"coalesce({table}.{name}, (SELECT avg({name}) FROM {table}), 0) AS {name}"
        for name in features
    )


def _null_count_sql(table: str, features: dict[str, str]) -> str:
    return " + ".join(f"({table}.{name} IS NULL)::INT" for name in features)


_PROFILE_CTES = f"""
WITH users AS ({_raw_features_sql(LATEST_USER_PROFILES, "user_id", _USER_FEATURE_SOURCES)}),
     businesses AS ({_raw_features_sql(LATEST_BUSINESS_PROFILES, "business_id", _BUSINESS_FEATURE_SOURCES)})
"""
_IMPUTED_COLUMNS = f"{_impute_sql('users', _USER_FEATURE_SOURCES)}, {_impute_sql('businesses', _BUSINESS_FEATURE_SOURCES)}"

USER_FEATURES = f"""
{_PROFILE_CTES} SELECT user_id, {_impute_sql("users", _USER_FEATURE_SOURCES)}, {_null_count_sql("users", _USER_FEATURE_SOURCES)} AS filled_count FROM users
"""

BUSINESS_FEATURES = f"""
{_PROFILE_CTES}
SELECT business_id, {_impute_sql("businesses", _BUSINESS_FEATURE_SOURCES)}, {_null_count_sql("businesses", _BUSINESS_FEATURE_SOURCES)} AS filled_count
FROM businesses
"""

FILL_VALUES = _PROFILE_CTES + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS feature, count({name}) AS present_count, count(*) - count({name}) AS missing_count,
           coalesce(avg({name}), 0) AS fill_value,
           if(feature IN ('user_review_count', 'business_stars'), fill_value, 0) AS first_only_fill
    FROM {table}
    """
    for table, features in (
        ("users", _USER_FEATURE_SOURCES),
        ("businesses", _BUSINESS_FEATURE_SOURCES),
    )
    for name in features
)

TRAINING_ROWS = f"""
{_PROFILE_CTES}
SELECT rating_id, user_id, business_id, stars AS label, {_IMPUTED_COLUMNS}
FROM ({USABLE_RATINGS}) JOIN users USING (user_id) JOIN businesses USING (business_id)
"""

SCORING_ROWS = f"""
{_PROFILE_CTES}
SELECT request_id, r.user_id, r.business_id, users.user_id IS NOT NULL AS has_user_profile,
       businesses.business_id IS NOT NULL AS has_business_profile, {_IMPUTED_COLUMNS}
FROM rating_requests r
LEFT JOIN users ON users.user_id = r.user_id LEFT JOIN businesses ON businesses.business_id = r.business_id
"""

LABEL_CORRELATIONS = f"WITH training AS MATERIALIZED ({TRAINING_ROWS})" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS feature, count(*) AS row_count, avg({name}) AS mean_value,
           if(count(DISTINCT {name}) > 1 AND count(DISTINCT label) > 1, corr({name}, label), NULL) AS correlation
    FROM training
    """ for name in (*_USER_FEATURE_SOURCES, *_BUSINESS_FEATURE_SOURCES)
)

_FEATURE_NAMES = [*_USER_FEATURE_SOURCES, *_BUSINESS_FEATURE_SOURCES]
_UNPIVOT_RAW_FEATURES = f"unnest({_FEATURE_NAMES}) AS feature, unnest([{', '.join(_FEATURE_NAMES)}]) AS value"

FEATURE_DRIFT = f"""
{_PROFILE_CTES},
     sides AS (
       SELECT true AS trains, {_UNPIVOT_RAW_FEATURES}
       FROM ({USABLE_RATINGS}) JOIN users USING (user_id) JOIN businesses USING (business_id)
       UNION ALL
       SELECT false, {_UNPIVOT_RAW_FEATURES}
       FROM rating_requests LEFT JOIN users USING (user_id) LEFT JOIN businesses USING (business_id)),
     shares AS (
       SELECT *, min(value) FILTER (trains) OVER every AS low, max(value) FILTER (trains) OVER every AS high,
              count(value) FILTER (trains) OVER so_far / nullif(count(value) FILTER (trains) OVER every, 0)
              - count(value) FILTER (NOT trains) OVER so_far / nullif(count(value) FILTER (NOT trains) OVER every, 0)
                AS gap
       FROM sides WINDOW every AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY value))
SELECT feature,
       count(value) FILTER (trains) AS training_present, count(*) FILTER (trains AND value IS NULL) AS training_missing,
       count(value) FILTER (NOT trains) AS request_present,
       count(*) FILTER (NOT trains AND value IS NULL) AS request_missing,
       if(training_present > 0, count(*) FILTER (value NOT BETWEEN low AND high), NULL) AS outside_count,
       max(abs(gap)) AS distance
FROM (SELECT unnest({_FEATURE_NAMES}) AS feature) LEFT JOIN shares USING (feature) GROUP BY feature
"""
