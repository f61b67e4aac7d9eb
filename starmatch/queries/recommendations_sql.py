"""DuckDB reference SQL for :mod:`starmatch.queries.recommendations`."""

from starmatch.queries.ratings_sql import BUSINESS_MEANS
from starmatch.queries.shared_sql import (
    CURRENT_RATINGS,
    USABLE_RATINGS,
    substitute_tables,
)
from starmatch.queries.similarity_sql import JACCARD_NEIGHBORS, USER_NEIGHBORS

_RANK_EXPR = "(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, business_id))::INT AS place"

ITEM_BASED_CANDIDATES = f"""
WITH kept AS ({CURRENT_RATINGS}),
     scores AS (
       SELECT user_id, neighbor_id AS business_id, sum(similarity) AS score
       FROM kept JOIN ({substitute_tables(JACCARD_NEIGHBORS, ratings=USABLE_RATINGS)}) USING (business_id)
       WHERE stars >= 4 GROUP BY user_id, neighbor_id)
SELECT * FROM scores ANTI JOIN kept USING (user_id, business_id)
"""

ITEM_BASED_LISTS = f"SELECT user_id, business_id, {_RANK_EXPR}, score FROM ({ITEM_BASED_CANDIDATES}) QUALIFY place <= 10"

LIST_EXPOSURE = f"""
SELECT 1::BIGINT << floor(log2(rater_count))::INT AS min_raters, count(*) AS business_count,
       sum(rater_count)::BIGINT AS rating_count, count(places) AS listed_count,
       coalesce(sum(places), 0)::BIGINT AS place_count
FROM ({BUSINESS_MEANS})
LEFT JOIN (SELECT business_id, count(*) AS places FROM ({ITEM_BASED_LISTS}) GROUP BY 1) USING (business_id) GROUP BY 1
"""

USER_BASED_LISTS = f"""
WITH kept AS ({CURRENT_RATINGS}),
     scores AS (
       SELECT n.user_id, business_id, count(*)::INT AS supporters, sum(weight) AS score
       FROM ({USER_NEIGHBORS}) n JOIN kept ON kept.user_id = n.neighbor_id WHERE stars >= 4 GROUP BY 1, 2)
SELECT user_id, business_id, {_RANK_EXPR}, supporters, score
FROM scores ANTI JOIN kept USING (user_id, business_id) QUALIFY place <= 10
"""

CITY_FAVORITES = f"""
WITH latest AS (
  SELECT business_id, lower(trim(city, ' ')) AS city, is_open FROM business_profiles
  QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY line_no DESC) = 1)
SELECT city, business_id,
       (row_number() OVER (PARTITION BY city ORDER BY round(mean_current, 9) DESC, rater_count DESC, business_id))::INT
         AS place,
       rater_count, mean_current AS mean_stars
FROM ({BUSINESS_MEANS}) JOIN latest USING (business_id)
WHERE is_popular AND is_open = 1 AND city <> '' QUALIFY place <= 10
"""

NEW_BUSINESS_AUDIENCES = f"""
WITH kept AS ({CURRENT_RATINGS}),
     latest AS (
       SELECT business_id, is_open, nullif(lower(trim(city, ' ')), '') AS city,
              list_distinct([nullif(lower(trim(tag, ' ')), '') FOR tag IN string_split(categories, ',')]) AS tags
       FROM business_profiles WHERE business_id IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY line_no DESC) = 1),
     peers AS (
       SELECT n.business_id AS new_id, p.business_id, len(list_intersect(n.tags, p.tags)) AS shared,
              shared / (len(n.tags) + len(p.tags) - shared) AS weight
       FROM (SELECT * FROM latest ANTI JOIN kept USING (business_id) WHERE is_open = 1) n JOIN latest p USING (city)),
     scores AS (
       SELECT new_id, user_id, count(*) AS liked_peers, sum(weight) AS score
       FROM peers JOIN kept USING (business_id) WHERE shared > 0 AND stars >= 4 GROUP BY 1, 2)
SELECT new_id AS business_id, user_id,
       (row_number() OVER (PARTITION BY new_id ORDER BY round(score, 9) DESC, user_id))::INT AS place,
       liked_peers, score
FROM scores QUALIFY place <= 10
"""
