"""Unit tests for the column functions, using hand-picked inputs."""

import math
import random
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from starmatch.functions import bitmap, geo, similarity, stars, values
from starmatch.plans.joins import generate_pairs_within_groups
from starmatch.plans.staging import literal_table
from tests.support import to_tuples

NAN, INFINITY = float("nan"), float("inf")


def evaluate_column_function(spark, function, rows, data_type="DOUBLE"):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    df = literal_table(
        spark, rows, ", ".join(f"c{index} {data_type}" for index in range(len(rows[0])))
    )
    return [
        value for (value,) in to_tuples(df.select(function(*map(F.col, df.columns))))
    ]


def test_clamp_limits_values_to_range_and_preserves_null(spark):
    assert evaluate_column_function(
        spark, stars.clamp, [0.9, 1.0, 3.2, 5.0, 5.01, None]
    ) == [1.0, 1.0, 3.2, 5.0, 5.0, None]


def test_reset_returns_default_for_out_of_range_values(spark):
    assert evaluate_column_function(
        spark, stars.reset, [0.9, 1.0, 5.0, 5.01, NAN, None]
    ) == [2.5, 1.0, 5.0, 2.5, 2.5, 2.5]


def test_blend_applies_model_weight_and_preserves_equal_predictions(spark):
    blended = evaluate_column_function(
        spark,
        lambda model, cf: stars.blend_predictions(model, cf, 0.995),
        [(4.0, 2.0), (1.0, 0.505), (5.0, 5.0)],
    )
    assert blended == [pytest.approx(3.99), pytest.approx(0.997525), 5.0]


def test_unknown_out_of_range_rule_raises():
    with pytest.raises(ValueError, match="out_of_range"):
        stars.get_out_of_range_rule("wrap")


def test_flag_parsing_is_case_sensitive_except_for_first_letter(spark):
    raw_values = ["True", "true", "False", "false", "TRUE", " True", "None", "", None]
    assert (
        evaluate_column_function(spark, values.flag, raw_values, "STRING")
        == [1.0, 1.0, 0.0, 0.0] + [None] * 5
    )


def test_finite_converts_nan_and_infinity_to_null(spark):
    assert (
        evaluate_column_function(
            spark, values.finite, [-3.5, NAN, INFINITY, -INFINITY, None]
        )
        == [-3.5] + [None] * 4
    )


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2024, 3, 5, 0, 0, 1, tzinfo=timezone.utc),
        datetime(1969, 12, 31, 23, tzinfo=timezone.utc),
    ]
    assert evaluate_column_function(
        spark, values.utc_date, timestamps, "TIMESTAMP"
    ) == [date(2024, 3, 5), date(1969, 12, 31)]


def test_identical_ratings_have_zero_deviation_despite_rounding_error(spark):
    total = 0.0
    for _ in range(30):
        total += 3.3
    assert total != 3.3 * 30
    assert evaluate_column_function(
        spark, similarity.scaled_deviation, [(3.3, 30.0, total), (4.0, 2.0, 7.0)]
    ) == [0.0, 1.0]


def test_correlation_is_bounded_and_null_for_zero_variance(spark):
    sums = [
        (6.0, 8.0, 5.0),
        (1e-17, 1.0, 1.0),
        (1.0000000000000002, 1.0, 1.0),
        (0.0, 0.0, 4.0),
    ]
    assert evaluate_column_function(spark, similarity.correlation, sums) == [
        pytest.approx(6 / math.sqrt(40)),
        0.0,
        1.0,
        None,
    ]


def test_distance_km_returns_great_circle_distance(spark):
    point_pairs = [
        (45.0, 7.0, 45.0, 7.0),
        (0.0, 179.5, 0.0, -179.5),
        (90.0, 0.0, -90.0, 0.0),
    ]
    km_per_degree = math.pi * 6371 / 180
    assert evaluate_column_function(spark, geo.distance_km, point_pairs) == [
        0.0,
        pytest.approx(km_per_degree),
        pytest.approx(180 * km_per_degree),
    ]


def test_neighbor_cells_cover_all_points_within_radius(spark):
    rng = random.Random(1)
    point_pairs = []
    for _ in range(1_000):
        lat = rng.choice([rng.uniform(-89, 89), 89.99])
        lon = rng.choice([rng.uniform(-180, 180), 180.0])
        point_pairs.append(
            (lat, lon, lat + rng.uniform(-0.01, 0.01), lon + rng.uniform(-0.01, 0.01))
        )

    def check_coverage_within_radius(*coords):
        is_covered = F.array_contains(
            geo.neighbor_cell_keys(*coords[:2], 1.0),
            geo.grid_cell_key(*coords[2:], 1.0),
        )
        return F.when(geo.distance_km(*coords) <= 1.0, is_covered)

    results = evaluate_column_function(spark, check_coverage_within_radius, point_pairs)
    assert results.count(True) > 500 and False not in results


def test_bitmap_hamming_distance_is_lower_bound_on_set_difference(spark):
    members_df = spark.range(400).selectExpr(
        "string(id) AS member", "explode(array(10, 12, 40, 400)) AS size"
    )
    bitmaps_df = (
        members_df.filter("int(member) < size")
        .groupBy("size")
        .agg(*bitmap.bitmap_aggregates("member"))
    )
    pairs_df = generate_pairs_within_groups(
        bitmaps_df.withColumn("family", F.lit(1)), "family", "size"
    )
    rows = to_tuples(
        pairs_df.select(
            F.col("size_2") - F.col("size_1"), bitmap.bitmap_hamming_distance()
        )
    )
    assert len(rows) == 6 and all(
        0 < distance <= size_diff for size_diff, distance in rows
    )
    assert all(
        distance > size_diff / 2 for size_diff, distance in rows if size_diff <= 30
    )
