"""DuckDB reference SQL for the exact results of :mod:`starmatch.queries.similarity`.

Deviations from the mean are scaled by the rating count, which keeps their sums exact for half-star ratings.
"""

from starmatch.queries.shared_sql import CURRENT_RATINGS, RATED_PAIRS, USABLE_RATINGS

RATER_OVERLAPS = f"""
WITH rated AS (SELECT *, count(*) OVER (PARTITION BY business_id) AS size FROM ({RATED_PAIRS}))
SELECT a.business_id AS business_id_1, b.business_id AS business_id_2, count(*) AS shared_raters,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM rated a JOIN rated b ON a.user_id = b.user_id AND a.business_id <> b.business_id
GROUP BY a.business_id, b.business_id, a.size, b.size
"""

SIMILAR_BUSINESSES = f"SELECT * FROM ({RATER_OVERLAPS}) WHERE business_id_1 < business_id_2 AND similarity >= 0.5"

SIMILAR_USERS = f"""
WITH rated AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM ({RATED_PAIRS}) QUALIFY size >= 5)
SELECT a.user_id AS user_id_1, b.user_id AS user_id_2, count(*) / (a.size + b.size - count(*)) AS similarity
FROM rated a JOIN rated b ON a.business_id = b.business_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size HAVING similarity >= 0.5
"""

JACCARD_NEIGHBORS = f"""
SELECT business_id_1 AS business_id, business_id_2 AS neighbor_id,
       (row_number() OVER (PARTITION BY business_id_1 ORDER BY similarity DESC, business_id_2))::INT AS place,
       shared_raters, similarity
FROM ({RATER_OVERLAPS}) QUALIFY place <= 10
"""

IDENTICAL_RATER_GROUPS = f"""
WITH sets AS (SELECT business_id, list(user_id ORDER BY user_id) AS raters FROM ({RATED_PAIRS}) GROUP BY 1)
SELECT business_id, min(business_id) OVER same AS group_id, count(*) OVER same AS group_size,
       len(raters) AS rater_count
FROM sets WINDOW same AS (PARTITION BY raters) QUALIFY group_size > 1
"""

NEARBY_SIMILAR_BUSINESSES = f"""
WITH latest AS (
       SELECT * FROM business_profiles QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY line_no DESC) = 1),
     places AS (
       SELECT business_id, radians(latitude) AS north, radians(longitude) AS east FROM latest
       WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
SELECT business_id_1, business_id_2, similarity,
       2 * 6371 * asin(sqrt(least(1, pow(sin((a.north - b.north) / 2), 2)
                                     + cos(a.north) * cos(b.north) * pow(sin((a.east - b.east) / 2), 2))))
         AS distance_km
FROM ({SIMILAR_BUSINESSES})
JOIN places a ON a.business_id = business_id_1 JOIN places b ON b.business_id = business_id_2
WHERE distance_km <= 1
"""

MERGED_LISTINGS = f"""
WITH RECURSIVE duplicates AS MATERIALIZED (
       SELECT business_id_1 AS a, business_id_2 AS b FROM ({NEARBY_SIMILAR_BUSINESSES})
       JOIN ({SIMILAR_BUSINESSES}) USING (business_id_1, business_id_2) WHERE shared_raters >= 2),
     links AS (SELECT a, b FROM duplicates UNION ALL SELECT b, a FROM duplicates),
     reached AS (
       SELECT a AS business_id, a AS other FROM links
       UNION SELECT business_id, b FROM reached JOIN links ON other = a),
     moved AS (
       SELECT user_id, coalesce(listing, business_id) AS listing, business_id AS source, stars, rating_id
       FROM ({USABLE_RATINGS})
       LEFT JOIN (SELECT business_id, min(other) AS listing FROM reached GROUP BY 1) USING (business_id))
SELECT user_id, listing AS business_id, arg_max(source, rating_id) AS source_business_id,
       arg_max(stars, rating_id) AS stars, max(rating_id) AS rating_id, count(*) AS times_rated
FROM moved GROUP BY 1, 2
"""

SIMILARITY_CLUSTERS = f"""
WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM ({RATER_OVERLAPS}) WHERE similarity >= 0.5),
     reached AS (
       SELECT business_id_1 AS business_id, business_id_1 AS other FROM links
       UNION SELECT business_id, business_id_2 FROM reached JOIN links ON other = business_id_1)
SELECT business_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY 1
"""


def correlations(item_col: str, join_key: str, mean_source_sql: str) -> str:
    """Build SQL for the overlap count and correlation of item pairs sharing a ``join_key``, including self-pairs."""
    return f"""
    WITH totals AS (SELECT {item_col}, count(*) AS n, sum(stars) AS total FROM ({mean_source_sql}) GROUP BY 1),
         centered AS (
           SELECT {item_col}, {join_key}, n * stars - total AS d FROM ({CURRENT_RATINGS}) JOIN totals USING ({item_col}))
    SELECT a.{item_col} AS item, b.{item_col} AS other, count(*) AS common,
           sum(a.d * b.d) / nullif(sqrt(sum(a.d * a.d) * sum(b.d * b.d)), 0) AS correlation
    FROM centered a JOIN centered b USING ({join_key}) GROUP BY 1, 2
    """


BUSINESS_WEIGHTS = f"""
SELECT item AS business_id_1, other AS business_id_2, common AS common_raters, coalesce(correlation, 1) AS weight
FROM ({correlations("business_id", "user_id", USABLE_RATINGS)}) WHERE item < other
"""

GATED_WEIGHTS = f"""
SELECT item AS business_id_1, other AS business_id_2, common AS common_raters, coalesce(correlation, 0) AS weight
FROM ({correlations("business_id", "user_id", CURRENT_RATINGS)}) WHERE item < other AND common >= 23
"""

USER_WEIGHTS = f"""
SELECT item AS user_id, other AS neighbor_id, common AS common_businesses, correlation AS weight
FROM ({correlations("user_id", "business_id", CURRENT_RATINGS)}) WHERE item <> other AND common >= 3 AND correlation > 0
"""

USER_NEIGHBORS = f"""
SELECT user_id, neighbor_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY round(weight, 9) DESC, neighbor_id))::INT AS place,
       common_businesses, weight
FROM ({USER_WEIGHTS}) QUALIFY place <= 10
"""
