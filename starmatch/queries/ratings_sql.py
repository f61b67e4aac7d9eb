"""DuckDB reference SQL for :mod:`starmatch.queries.ratings`."""

from starmatch.queries.shared_sql import CURRENT_RATINGS, USABLE_RATINGS

RATING_FINDINGS = f"""
WITH usable AS ({USABLE_RATINGS}),
     compared AS (
       SELECT u.*, c.rating_id AS last_id, c.stars AS last_stars
       FROM usable u JOIN ({CURRENT_RATINGS}) c USING (user_id, business_id))
SELECT 'null_user' AS finding, count(*) AS row_count FROM ratings WHERE user_id IS NULL
UNION ALL SELECT 'null_business', count(*) FROM ratings WHERE business_id IS NULL
UNION ALL SELECT 'null_stars', count(*) FROM ratings WHERE stars IS NULL
UNION ALL SELECT 'bad_stars', count(*) FROM ratings WHERE stars NOT BETWEEN 1 AND 5
UNION ALL SELECT 'usable', count(*) FROM usable
UNION ALL SELECT 'superseded', count(*) FROM compared WHERE rating_id < last_id
UNION ALL SELECT 'contradicted', count(*) FROM compared WHERE rating_id < last_id AND stars <> last_stars
UNION ALL SELECT 'no_user_profile', count(*) FROM usable ANTI JOIN user_profiles USING (user_id)
UNION ALL SELECT 'no_business_profile', count(*) FROM usable ANTI JOIN business_profiles USING (business_id)
"""

RATING_MATRIX = f"SELECT user_id, business_id, stars, rating_id, times_rated FROM ({CURRENT_RATINGS})"

USER_MEANS = f"""
SELECT * FROM (SELECT user_id, count(*) AS rating_count, avg(stars) AS mean_all FROM ({USABLE_RATINGS}) GROUP BY 1)
JOIN (SELECT user_id, count(*) AS business_count, avg(stars) AS mean_current FROM ({CURRENT_RATINGS}) GROUP BY 1)
USING (user_id)
"""

BUSINESS_MEANS = f"""
SELECT *, rater_count >= 23 AS is_popular
FROM (SELECT business_id, count(*) AS rating_count, avg(stars) AS mean_all FROM ({USABLE_RATINGS}) GROUP BY 1)
JOIN (SELECT business_id, count(*) AS rater_count, avg(stars) AS mean_current FROM ({CURRENT_RATINGS}) GROUP BY 1)
USING (business_id)
"""

POPULAR_RESIDUALS = f"""
SELECT user_id, business_id, stars, avg(stars) OVER business AS business_mean,
       stars - avg(stars) OVER business AS residual
FROM ({CURRENT_RATINGS}) WINDOW business AS (PARTITION BY business_id) QUALIFY count(*) OVER business >= 23
"""

INDEXED_MATRIX = f"""
SELECT user_id, business_id, dense_rank() OVER (ORDER BY user_id) - 1 AS user_no,
       dense_rank() OVER (ORDER BY business_id) - 1 AS business_no, stars
FROM ({CURRENT_RATINGS})
"""

USER_VECTORS = f"""
SELECT user_id, count(*) AS business_count, list(business_id ORDER BY business_id) AS business_ids,
       list(stars ORDER BY business_id) AS star_values
FROM ({CURRENT_RATINGS}) GROUP BY user_id
"""

LATEST_HELD_OUT = f"""
SELECT rating_id, user_id, business_id, stars,
       count(*) OVER history >= 5 AND first_rating_id = max(first_rating_id) OVER history AS is_held_out
FROM ({CURRENT_RATINGS}) WINDOW history AS (PARTITION BY user_id)
"""

PAIRING_COST = f"""
WITH degrees AS (
  SELECT 'user' AS side, business_count AS n FROM ({USER_MEANS})
  UNION ALL SELECT 'business', rater_count FROM ({BUSINESS_MEANS}))
SELECT side, 1::BIGINT << floor(log2(n))::INT AS min_degree, count(*) AS entity_count, sum(n)::BIGINT AS rating_count,
       sum(n * (n - 1) / 2) AS pair_count
FROM degrees GROUP BY 1, 2
"""

DENSE_CORE = f"""
WITH RECURSIVE peeled AS (
  SELECT user_id, business_id, stars, false AS is_final FROM ({CURRENT_RATINGS})
  UNION ALL
  SELECT user_id, business_id, stars, is_final FROM (
    SELECT *, bool_and(stays) OVER () AS is_final FROM (
      SELECT user_id, business_id, stars,
             count(*) OVER (PARTITION BY business_id) >= 23 AND count(*) OVER (PARTITION BY user_id) >= 5 AS stays
      FROM peeled WHERE NOT is_final))
  WHERE stays)
SELECT user_id, business_id, stars FROM peeled WHERE is_final
"""

_BIAS_SWEEP = """
business_{now} AS MATERIALIZED (
  SELECT business_id, count(*) AS n, sum(stars - g - bias) / (5 + count(*)) AS bias
  FROM kept JOIN user_{before} USING (user_id) GROUP BY 1),
user_{now} AS MATERIALIZED (
  SELECT user_id, count(*) AS n, sum(stars - g - bias) / (5 + count(*)) AS bias
  FROM kept JOIN business_{now} USING (business_id) GROUP BY 1)
"""

RATING_BIASES = f"""
WITH kept AS MATERIALIZED (SELECT *, avg(stars) OVER () AS g FROM ({CURRENT_RATINGS})),
     user_0 AS (SELECT DISTINCT user_id, 0.0 AS bias FROM kept),
     {", ".join(_BIAS_SWEEP.format(now=iteration + 1, before=iteration) for iteration in range(10))}
SELECT 'user' AS side, user_id AS entity_id, n AS rating_count, (SELECT max(g) FROM kept) AS global_mean, bias
FROM user_10
UNION ALL SELECT 'business', business_id, n, (SELECT max(g) FROM kept), bias FROM business_10
"""
