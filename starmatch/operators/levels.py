"""Quantile binning of features. Each bin is represented by one value, its *level*, and trees split between levels.

Levels are exact quantiles of all training rows, so resolution follows data density regardless of a feature's scale or
offset. For example, coordinates can separate the streets of one city as well as the cities of a continent.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmatch.plans.quantiles import weighted_quantiles

MAX_BINS = 256


def compute_feature_bins(
    df: DataFrame, features: Sequence[str], total_weight: int, count: int = MAX_BINS
) -> dict[str, list[float]]:
    """Compute up to ``count`` ascending levels per feature from rows with a ``weight`` column.

    Features with at most ``count`` distinct values keep them all. A frequent value, such as one from a heavily rated
    business, can only be one level, so its weight is capped at one bin's share to leave the other bins to other values.
    """
    exploded = df.select(
        "weight", F.posexplode(F.array(*features)).alias("feature", "value")
    )
    capped_weight = F.least(
        F.sum("weight"), F.lit(math.ceil(total_weight / count))
    ).alias("weight")
    ranked = weighted_quantiles(
        exploded.groupBy("feature", "value").agg(capped_weight), "feature", count
    )
    selected = ranked.filter(
        f"first_quantile < end_quantile OR value_count <= {count}"
    ).select("feature", "value")
    feature_indices, levels = (
        column.to_numpy() for column in selected.toArrow().columns
    )
    return {
        name: np.unique(np.nan_to_num(levels[feature_indices == i])).tolist()
        for i, name in enumerate(features)
    }


def quantize_features(
    df: DataFrame, levels: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Round each feature to its nearest level, with ties going to the lower one.

    Trees split at the midpoint between two levels, so a raw value and its level follow the same decision path.
    """
    non_constant = {
        name: np.array(values) for name, values in levels.items() if len(values) > 1
    }
    if not non_constant:
        return df
    bucketizer = Bucketizer(
        inputCols=list(non_constant),
        outputCols=[f"_{name}_level" for name in non_constant],
        splitsArray=[
            [-math.inf, *_bin_lower_bounds(values).tolist(), math.inf]
            for values in non_constant.values()
        ],
    )
    quantized_cols = {
        name: F.expr(
            f"array({', '.join(f'{value!r}D' for value in levels[name])})[int(_{name}_level)]"
        )
        for name in non_constant
    }
    return bucketizer.transform(df).withColumns(quantized_cols).select(*df.columns)


def bin_upper_bounds(levels: Sequence[float]) -> list[float]:
    """Return the inclusive upper bound of every bin except the last."""
    return np.nextafter(_bin_lower_bounds(np.array(levels)), -math.inf).tolist()


def _bin_lower_bounds(levels: np.ndarray) -> np.ndarray:
    """Return the inclusive lower bound of every bin except the first."""
    return np.minimum(
        np.nextafter(levels[:-1] / 2 + levels[1:] / 2, math.inf), levels[1:]
    )
