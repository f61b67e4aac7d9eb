"""Synthetic ratings clustered by town: each user rates local businesses plus one chain shared by all towns."""

import random

from tests import made_up_tables


def write_synthetic_towns(folder, towns, users, businesses, history, asked):
    rng, ratings, requests = random.Random(11), [], []
    for town in range(towns):
        business_ids = [f"b{i}-{town}" for i in range(businesses)]
        for user_id in (f"u{i}-{town}" for i in range(users)):
            ratings += [
                (user_id, business_id)
                for business_id in ("chain", *rng.sample(business_ids, history))
            ]
            requests += [
                (user_id, business_id)
                for business_id in ("chain", *rng.sample(business_ids, asked))
            ]
    tables = {
        name: [
            (row_id, *pair, float(rng.randint(1, 5)))
            for row_id, pair in enumerate(pairs)
        ]
        for name, pairs in (("ratings", ratings), ("rating_requests", requests))
    }
    return made_up_tables.write(folder, tables)
