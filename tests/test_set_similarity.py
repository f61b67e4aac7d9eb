"""Test the Jaccard similarity searches against a brute-force implementation using Python sets."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from starmatch.jobs.similar_pairs import SimilarPairStore
from starmatch.operators import duplicates, lsh, sets
from starmatch.operators.sets import SetFamily
from starmatch.queries import ingestion, shared_sql
from starmatch.sources.csv_lines import HEADER_LINES
from tests.support import assert_rows_equal, make_ratings_df, run_sql, to_tuples


def load_raters_by_business(tables):
    raters = defaultdict(set)
    for user, business in to_tuples(run_sql(tables, shared_sql.RATED_PAIRS)):
        raters[business].add(user)
    return raters


def compute_jaccard_similarities(raters):
    pairs = (
        (a, b)
        for a, b in combinations(sorted(raters), 2)
        if not raters[a].isdisjoint(raters[b])
    )
    return {
        (a, b): len(raters[a] & raters[b]) / len(raters[a] | raters[b])
        for a, b in pairs
    }


def make_ratings_from_raters(spark, raters):
    return make_ratings_df(
        spark,
        [
            (user, business, None)
            for business, users in raters.items()
            for user in users
        ],
    )


def assert_high_recall(actual_pairs, similarities):
    expected_pairs = {pair for pair, score in similarities.items() if score >= 0.5}
    missing = expected_pairs - set(actual_pairs)
    assert len(missing) <= max(5, len(expected_pairs) / 10) and all(
        similarities[pair] < 1 for pair in missing
    )


@pytest.fixture(scope="module")
def sample_raters(sample_tables):
    return load_raters_by_business(sample_tables)


@pytest.fixture(scope="module")
def sample_similarities(sample_raters):
    return compute_jaccard_similarities(sample_raters)


def find_matching_bands(signatures, rows_per_band):
    buckets = defaultdict(list)
    band_counts = defaultdict(int)
    for business, (_, signature) in sorted(signatures.items()):
        for start in range(0, 30, rows_per_band):
            buckets[(start, *signature[start : start + rows_per_band])].append(business)
    for members in buckets.values():
        for pair in combinations(members, 2):
            band_counts[pair] += 1
    return band_counts


@pytest.mark.slow
def test_similarity_search_from_raw_csv(spark, sample_tables):
    raters = defaultdict(set)
    for (line,) in to_tuples(
        run_sql(sample_tables, "SELECT line_text FROM rating_lines")
    ):
        user, business, *_ = f"{line},".split(",")
        if user and business and line not in HEADER_LINES:
            raters[business].add(user)
    similarities = compute_jaccard_similarities(raters)
    actual = {
        (a, b): score
        for a, b, score in to_tuples(
            ingestion.similar_businesses_from_csv(spark, sample_tables)
        )
    }
    assert all(score == similarities[pair] >= 0.5 for pair, score in actual.items())
    assert_high_recall(actual, similarities)


def test_skewed_lsh_buckets_preserve_recall(spark, as_if_skewed):
    raters = {f"b{i:03d}": {"bot", f"u{i // 2}"} for i in range(160)} | {
        "bot only": {"bot"}
    }
    raters |= {f"c{i:03d}": {"bot", f"u{i}", f"v{i}"} for i in range(40)}
    similarities = compute_jaccard_similarities(raters)
    actual = {
        (a, b): score
        for a, b, score in to_tuples(
            lsh.find_similar_businesses(make_ratings_from_raters(spark, raters))
        )
    }
    assert all(score == similarities[pair] >= 0.5 for pair, score in actual.items())
    assert_high_recall(actual, similarities)


@pytest.fixture(scope="module")
def random_raters():
    rng = random.Random(5)
    users = [f"u{i}" for i in range(25)]
    weights = [1 / (rank + 1) for rank in range(25)]
    return {
        f"b{i:03d}": set(rng.choices(users, weights, k=rng.randint(1, 30)))
        for i in range(150)
    }


@pytest.fixture(scope="module")
def random_family(spark, random_raters):
    return SetFamily.of(make_ratings_from_raters(spark, random_raters))


def brute_force_nearest_neighbors(raters, k):
    neighbors = defaultdict(list)
    for (a, b), score in compute_jaccard_similarities(raters).items():
        neighbors[a].append((-score, b))
        neighbors[b].append((-score, a))
    return [
        (business, neighbor, rank, -negated_score)
        for business, candidates in neighbors.items()
        for rank, (negated_score, neighbor) in enumerate(sorted(candidates)[:k], 1)
    ]


def generate_hub_ratings(num_businesses, num_hubs):
    """Generate raters per business, where each hub user rates each business with probability 0.3."""
    rng = random.Random(num_hubs)
    return {
        f"b{n:04d}": {f"hub{hub}" for hub in range(num_hubs) if rng.random() < 0.3}
        for n in range(num_businesses)
    }


def test_incremental_update_recomputes_only_changed_set_sizes(
    spark, random_raters, tmp_path
):
    store = SimilarPairStore(spark, tmp_path)
    store.add(make_ratings_from_raters(spark, random_raters))
    store.add(
        make_ratings_from_raters(
            spark, {"b000": {"newcomer"}, "b001": random_raters["b001"]}
        )
    )
    updated_sizes_df = spark.read.parquet(store.sizes.folder.current()).select(
        "owner", "size"
    )
    assert_rows_equal(updated_sizes_df, [("b000", len(random_raters["b000"]) + 1)])


def test_find_identical_groups_handles_fingerprint_collisions(spark, monkeypatch):
    def colliding_fingerprints(members_df):
        return sets.fingerprints(members_df).withColumns(
            {"print_1": F.lit(0), "print_2": F.lit(0)}
        )

    monkeypatch.setattr(duplicates, "fingerprints", colliding_fingerprints)
    raters = {"a": "xz", "b": "xy", "c": "yz", "d": "xy", "e": "yz", "f": "x"}
    expected = [("b", "b", 2, 2), ("d", "b", 2, 2), ("c", "c", 2, 2), ("e", "c", 2, 2)]
    assert_rows_equal(
        duplicates.find_identical_groups(make_ratings_from_raters(spark, raters)),
        expected,
    )
