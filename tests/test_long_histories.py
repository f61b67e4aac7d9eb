"""Check neighbor search on long rating histories against brute force, and bound the number of rows it processes."""

import math
import random
from collections import defaultdict
from fractions import Fraction

import pytest

from starmatch.operators import pearson
from starmatch.operators.item_cf import FIRST, STRONGEST, ItemCF
from starmatch.operators.matrix import RatingMatrix
from starmatch.operators.ratings import BUSINESS
from starmatch.plans.pair_filter import build_bloom_filters, might_contain
from tests.support import (
    assert_rows_equal,
    configured,
    make_ratings_df,
    make_requests_df,
    to_tuples,
)


@pytest.fixture(scope="module", autouse=True)
def low_hub_degree(spark):
    with configured(spark, {"spark.starmatch.hubDegree": 20}):
        yield


class ReferenceRatings:
    """Reference implementation of item correlations using exact arithmetic.

    ``stars`` maps ``(user, business)`` to a rating, in rating order.
    """

    def __init__(self, spark, stars):
        self.histories = defaultdict(dict)
        self.raters = defaultdict(dict)
        for (user, business), value in stars.items():
            self.histories[user][business] = self.raters[business][user] = Fraction(
                value
            )
        self.means = {
            business: sum(stars_by_user.values()) / len(stars_by_user)
            for business, stars_by_user in self.raters.items()
        }
        self.matrix = RatingMatrix.build(
            make_ratings_df(
                spark, [(*pair, float(value)) for pair, value in stars.items()]
            )
        )

    def correlation(self, business_a, business_b):
        co_raters = self.raters[business_a].keys() & self.raters[business_b].keys()
        x, y = (
            [self.raters[business][user] - self.means[business] for user in co_raters]
            for business in (business_a, business_b)
        )
        squared_norm_product = math.sumprod(x, x) * math.sumprod(y, y)
        return len(co_raters), (
            math.sumprod(x, y) / math.sqrt(squared_norm_product)
            if squared_norm_product
            else None
        )

    def positive_weights(self, user, business):
        for neighbor in self.histories[user]:
            co_rater_count, corr = self.correlation(business, neighbor)
            low_mean, high_mean = sorted((self.means[business], self.means[neighbor]))
            if (
                weight := (
                    (1.0 if corr is None else corr)
                    if co_rater_count
                    else float(low_mean / high_mean)
                )
            ) > 0:
                yield neighbor, weight


def generate_town_ratings(rng, num_businesses, num_users):
    business_ids = [f"b{i:04d}" for i in range(num_businesses)]
    return business_ids, {
        (f"u{user}", business): rng.randint(1, 5)
        for user in range(num_users)
        for business in rng.sample(business_ids, 4)
    }


@pytest.fixture(scope="module")
def three_hubs(spark):
    rng = random.Random(3)
    business_ids, stars = generate_town_ratings(rng, 400, 350)
    for hub_user, degree in (("vast", 300), ("long", 90), ("keen", 25)):
        stars |= {
            (hub_user, business): rng.randint(1, 5)
            for business in rng.sample(business_ids, degree)
        }
    # Distinct means whose ratios tie after rounding. The lowest IDs are furthest from the requested business's mean.
    stars |= {("vast", f"close{i:02d}"): 2.3125 + (12 - i) * 2**-44 for i in range(12)}
    # A hub user whose only positively correlated neighbors for the requested business are at the end of their history.
    stars |= {("contrary", f"z{i:02d}"): 1 if i < 58 else 5 for i in range(60)}
    stars |= {(f"mild{i}", f"z{i:02d}"): 3 for i in range(60)}
    return ReferenceRatings(spark, stars | {("loner", "beside close"): 2.3115})


def test_item_neighbors_of_hub_users_match_brute_force(spark, three_hubs):
    requested_businesses = [*list(three_hubs.means)[:400:4], "beside close"]
    pairs = [
        ("contrary", "z59"),
        *(
            (user, business)
            for user in ("vast", "long", "keen", "u1")
            for business in requested_businesses
        ),
    ]
    requests_df = make_requests_df(spark, pairs)
    predictor = ItemCF.for_requests(three_hubs.matrix, requests_df)
    matrix = three_hubs.matrix
    neighbor_dfs = predictor.kept_neighbors(
        predictor.batch(requests_df), 4, FIRST, STRONGEST
    )
    for neighbors_df, sort_key in zip(
        neighbor_dfs, (lambda _: 0, lambda row: (-round(row[1], 9), row[0]))
    ):
        expected = [
            (*pair, rank, *row)
            for pair in pairs
            for rank, row in enumerate(
                sorted(three_hubs.positive_weights(*pair), key=sort_key)[:4], 1
            )
        ]
        decoded_df = matrix.decode_cells(
            matrix.decode(neighbors_df, BUSINESS, neighbor_id="neighbor_no")
        )
        assert_rows_equal(
            decoded_df.select(
                "user_id", "business_id", "place", "neighbor_id", "weight"
            ),
            expected,
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    pairs_df = spark.range(12 * 4_000).selectExpr(
        "id % 12 AS owner", "id DIV 12 AS partner"
    )
    pairs_df = pairs_df.selectExpr("*", "partner < pow(2, owner) AS needed")
    filters_df = build_bloom_filters(pairs_df.filter("needed"), "owner", "partner")
    probed_df = pairs_df.join(filters_df, "owner").withColumn(
        "passes", might_contain("partners", "owner", "partner").cast("int")
    )
    pass_rates = to_tuples(probed_df.groupBy("owner", "needed").avg("passes"))
    assert all(rate == 1 for _, needed, rate in pass_rates if needed)
    assert all(
        rate < 0.04
        for owner, needed, rate in pass_rates
        if not needed and 2**owner < 700
    )


@pytest.fixture
def products(monkeypatch):
    """Record the row count of each DataFrame passed to ``pearson._sum_products``."""
    row_counts = []
    original_sum_products = pearson._sum_products
    monkeypatch.setattr(
        pearson,
        "_sum_products",
        lambda pairs_df: row_counts.append(pairs_df.count())
        or original_sum_products(pairs_df),
    )
    return row_counts


def test_most_unneeded_pairs_are_pruned_before_aggregation(spark, products):
    rng = random.Random(5)
    business_ids = [f"b{i}" for i in range(600)]
    stars = {
        (f"u{user}", business): rng.randint(1, 5)
        for user in range(1_000)
        for business in rng.sample(business_ids, 20)
    }
    stars |= {(f"asker{i}", rng.choice(business_ids)): 3 for i in range(600)}
    reference = ReferenceRatings(spark, stars)
    pairs = [(f"asker{i}", business) for i, business in enumerate(business_ids)]
    ItemCF.for_requests(reference.matrix, make_requests_df(spark, pairs))
    required_pairs = {
        tuple(sorted((business, neighbor)))
        for user, business in pairs
        for neighbor in reference.histories[user]
    }
    min_rows = sum(reference.correlation(*pair)[0] for pair in required_pairs)
    unpruned_rows = 1_000 * 20 * 21 // 2
    assert min_rows <= sum(products) < min_rows + unpruned_rows / 100
