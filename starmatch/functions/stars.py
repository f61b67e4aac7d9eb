"""The star rating scale and rules for handling out-of-range predictions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_STARS = 1.0
MAX_STARS = 5.0
# Fallback prediction when no data is available.
DEFAULT_STARS = 2.5
# Minimum rating at which a user is considered to like a business.
MIN_LIKED_STARS = 4.0


def is_valid_rating(stars: Column) -> Column:
    """Return true for 1 to 5 stars, false for NaN and out-of-range values, and null for null."""
    return stars.between(MIN_STARS, MAX_STARS)


def clamp(stars: Column) -> Column:
    """Clamp a value to the rating scale. Nulls are preserved so that a fallback can still apply."""
    return (
        F.when(stars < MIN_STARS, MIN_STARS)
        .when(stars > MAX_STARS, MAX_STARS)
        .otherwise(stars)
    )


def reset(stars: Column) -> Column:
    """Replace an out-of-range or null value with ``DEFAULT_STARS``."""
    return F.when(is_valid_rating(stars), stars).otherwise(DEFAULT_STARS)


OUT_OF_RANGE_RULES = {"reset": reset, "clamp": clamp}


def get_out_of_range_rule(name: str) -> Callable[[Column], Column]:
    """Look up an out-of-range rule by name."""
    if name not in OUT_OF_RANGE_RULES:
        raise ValueError(
            f"out_of_range must be one of {sorted(OUT_OF_RANGE_RULES)}, not {name!r}"
        )
    return OUT_OF_RANGE_RULES[name]


def fallback_prediction(business_mean: Column | str, user_mean: Column | str) -> Column:
    """Return the business mean, falling back to the user mean and then to ``DEFAULT_STARS``."""
    return F.coalesce(business_mean, user_mean, F.lit(DEFAULT_STARS))


def blend_predictions(
    model_prediction: Column, cf_prediction: Column, model_weight: Column | float
) -> Column:
    """Return the weighted mean of two predictions, in a form that is exact when they are equal."""
    return cf_prediction + (model_prediction - cf_prediction) * model_weight
