"""DuckDB reference SQL for :mod:`starmatch.queries.evaluation`."""

from starmatch.queries.collaborative_sql import (
    COLD_START_PREDICTIONS,
    ITEM_PREDICTIONS,
    POSITIVE_NEIGHBORS,
    RESIDUAL_PREDICTIONS,
    residual_predictions_sql,
)
from starmatch.queries.ratings_sql import BUSINESS_MEANS
from starmatch.queries.recommendations_sql import ITEM_BASED_LISTS
from starmatch.queries.shared_sql import (
    DEDUPLICATED_EVENTS,
    USABLE_PREDICATE,
    USABLE_RATINGS,
)

HELD_OUT = "SELECT request_id, stars AS actual FROM rating_requests WHERE stars BETWEEN 1 AND 5"

COLLABORATIVE_ERRORS = f"""
WITH cold AS ({COLD_START_PREDICTIONS}),
     predictions AS (
       SELECT 'global_mean' AS predictor, request_id,
              (SELECT coalesce(avg(stars), 2.5) FROM ({USABLE_RATINGS})) AS prediction FROM rating_requests
       UNION ALL SELECT 'cold_start', request_id, prediction FROM cold
       UNION ALL SELECT 'item_cf', request_id, prediction FROM ({ITEM_PREDICTIONS})
       UNION ALL SELECT 'residual_cf', request_id, prediction FROM ({RESIDUAL_PREDICTIONS})),
     segments AS (SELECT request_id, segment FROM cold UNION ALL SELECT request_id, 'all' FROM cold)
SELECT predictor, segment, count(*) AS request_count, sqrt(avg(pow(prediction - actual, 2))) AS rmse,
       avg(abs(prediction - actual)) AS mae
FROM predictions JOIN segments USING (request_id) JOIN ({HELD_OUT}) USING (request_id) GROUP BY 1, 2
"""

ERRORS_BY_NEIGHBOR_LIMIT = f"""
WITH neighbors AS MATERIALIZED ({POSITIVE_NEIGHBORS}),
     cases AS MATERIALIZED (SELECT * FROM ({COLD_START_PREDICTIONS}) JOIN ({HELD_OUT}) USING (request_id))
""" + " UNION ALL ".join(
    f"""
    SELECT {limit} AS neighbor_limit, '{order}' AS neighbor_order, count(*) AS request_count,
           count(*) FILTER (n > {limit}) AS cut_count,
           sqrt(avg(pow(coalesce(estimate, prediction) - actual, 2))) AS rmse
    FROM cases LEFT JOIN (
      SELECT request_id, count(*) AS n,
             sum(weight * stars) FILTER (place_{order} <= {limit}) / sum(weight) FILTER (place_{order} <= {limit})
               AS estimate
      FROM neighbors GROUP BY 1) USING (request_id)
    """ for limit in (5, 10, 20, 60) for order in ("first", "strongest")
)

ERRORS_BY_MIN_SUPPORT = " UNION ALL ".join(f"""
    SELECT {min_support} AS min_support,
           (SELECT count(*) FROM ({BUSINESS_MEANS}) WHERE rater_count >= {min_support}) AS popular_count,
           count(*) AS request_count, count(*) FILTER (is_covered) AS covered_count,
           sqrt(avg(pow(prediction - actual, 2))) AS rmse
    FROM ({residual_predictions_sql(min_support)}) JOIN ({HELD_OUT}) USING (request_id)
    """ for min_support in (5, 10, 23, 50))

RANKING_QUALITY = f"""
WITH relevant AS MATERIALIZED (
       SELECT user_id, business_id FROM rating_requests WHERE {USABLE_PREDICATE} AND stars >= 4
       EXCEPT SELECT user_id, business_id FROM ({USABLE_RATINGS})),
     users AS (SELECT user_id, count(*) AS wanted FROM relevant GROUP BY 1),
     lists AS MATERIALIZED (SELECT * FROM ({ITEM_BASED_LISTS}) SEMI JOIN users USING (user_id))
""" + " UNION ALL ".join(
    f"""
    SELECT {k} AS list_size, count(*) AS user_count, coalesce(sum(hits), 0)::BIGINT AS hit_count,
           (SELECT count(DISTINCT business_id) FROM lists WHERE place <= {k}) AS business_count,
           avg(coalesce(hits, 0) / {k}) AS mean_precision, avg(coalesce(hits, 0) / wanted) AS mean_recall,
           avg(coalesce(gain, 0) / list_sum([1 / log2(p + 1) FOR p IN generate_series(1, least({k}, wanted))]))
             AS mean_ndcg
    FROM users LEFT JOIN (
      SELECT user_id, count(*) AS hits, sum(1 / log2(place + 1)) AS gain
      FROM lists JOIN relevant USING (user_id, business_id) WHERE place <= {k} GROUP BY 1) USING (user_id)
    """ for k in (1, 5, 10)
)

MEAN_BACKTEST = f"""
WITH history AS (
       SELECT event_id, user_id, business_id, stars, epoch_us(rated_at) AS instant FROM ({DEDUPLICATED_EVENTS})
       UNION ALL SELECT NULL, user_id, business_id, stars, -9000000000000000000 FROM ({USABLE_RATINGS}))
SELECT event_id, user_id, business_id, stars, count(*) OVER of_business AS business_history,
       count(*) OVER of_user AS user_history,
       coalesce(avg(stars) OVER of_business, avg(stars) OVER of_user, 2.5) AS prediction
FROM history
WINDOW of_business AS (PARTITION BY business_id ORDER BY instant RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       of_user AS (PARTITION BY user_id ORDER BY instant RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY event_id IS NOT NULL
"""
