"""Tests for exact weighted quantiles and the feature bins derived from them for tree training."""

import math
import random
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import functions as F

from starmatch.operators.boosting import RatingModel, TreeParams
from starmatch.operators.levels import compute_feature_bins, quantize_features
from starmatch.plans.quantiles import weighted_quantiles
from starmatch.plans.staging import literal_table
from starmatch.queries.inputs import Inputs
from tests import made_up_tables
from tests.support import assert_rows_equal, configured


def test_weighted_quantiles_are_exact_across_sort_partitions(spark):
    rng = random.Random(1)
    groups = {
        "adjacent": [40.7 + step * math.ulp(40.7) for step in range(500)],
        "vast": [
            sign * 10.0**power for sign in (-1, 1) for power in range(-300, 300, 3)
        ],
        "single": [0.0],
    }
    weighted_rows = [
        (name, value, rng.choice([1, 1, 2, 10**9]))
        for name in groups
        for value in sorted(groups[name])
    ]
    expected = []
    for name in groups:
        _, values, weights = zip(*(row for row in weighted_rows if row[0] == name))
        for index in range(20):
            target_weight = Fraction(2 * index + 1, 40) * sum(weights)
            value = next(
                value
                for value, cumulative_weight in zip(values, accumulate(weights))
                if cumulative_weight >= target_weight
            )
            expected.append((name, index, value, len(values)))

    df = literal_table(
        spark,
        rng.sample(weighted_rows, len(weighted_rows)),
        "name STRING, value DOUBLE, weight BIGINT",
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        quantiles_df = weighted_quantiles(df, "name", 20).filter(
            "first_quantile < end_quantile"
        )
        quantile_index = F.expr("explode(sequence(first_quantile, end_quantile - 1))")
        assert_rows_equal(
            quantiles_df.select("name", quantile_index, "value", "value_count"),
            expected,
            tolerance=0,
        )


def test_feature_bins_preserve_rare_flags_and_tolerate_skew(spark):
    rows = [
        (10**6, 0.0, 0.0, 5.0),
        *((1_000, float(i), float(i == 1), 5.0) for i in range(1, 101)),
    ]
    df = literal_table(
        spark, rows, "weight BIGINT, spread DOUBLE, flag DOUBLE, constant DOUBLE"
    )
    bins = compute_feature_bins(df, ["spread", "flag", "constant"], 1_100_000, count=16)
    assert (bins["flag"], bins["constant"]) == ([0.0, 1.0], [5.0])
    assert 10 <= len(bins["spread"]) <= 16


def test_quantize_features_maps_values_to_nearest_bin(spark):
    adjacent_floats = [1.0, 1 + 2**-52, 1 + 2**-51]
    expected = {
        -9.0: -4.0,
        -1.5: -4.0,
        math.nextafter(-1.5, 0): 1.0,
        **dict(zip(adjacent_floats, adjacent_floats)),
        1e300: adjacent_floats[-1],
    }
    df = literal_table(
        spark, [(value, value) for value in expected], "raw DOUBLE, x DOUBLE"
    )
    assert_rows_equal(
        quantize_features(df, {"x": [-4.0, *adjacent_floats]}),
        expected.items(),
        tolerance=0,
    )


def test_model_distinguishes_locations_within_one_city(spark, tmp_path):
    rng = random.Random(2)
    latitudes = [rng.uniform(40.7, 40.8) for _ in range(2_000)]
    businesses = [
        (n, f"b{n}", None, rng.uniform(1, 5), lat, rng.uniform(-74, -73.9), 9, 1)
        for n, lat in enumerate(latitudes)
    ]
    stars = [
        min(5.0, max(1.0, 1 + 40 * (lat - 40.7) + rng.gauss(0, 0.5)))
        for lat in latitudes * 6
    ]
    tables = {
        "ratings": [
            (n, f"u{n % 97}", f"b{n % 2_000}", value) for n, value in enumerate(stars)
        ],
        "user_profiles": [(n, f"u{n}", n, rng.uniform(1, 5)) for n in range(97)],
        "business_profiles": businesses,
    }
    inputs = Inputs(spark, made_up_tables.write(tmp_path, tables))
    assert (
        RatingModel.train(
            inputs.ratings, inputs.profiles(), TreeParams(trees=1)
        ).importances["latitude"]
        > 0.95
    )
