"""DuckDB reference SQL that computes the final results of :mod:`starmatch.queries.streams` in batch."""

from starmatch.queries.collaborative_sql import residual_predictions_sql
from starmatch.queries.ingestion_sql import PARSED_RATINGS
from starmatch.queries.shared_sql import (
    DEDUPLICATED_EVENTS,
    CURRENT_RATINGS,
    substitute_tables,
)
from starmatch.queries.similarity_sql import SIMILAR_BUSINESSES
from starmatch.queries.updates_sql import MERGED_RATINGS

_RATING_DAY = "make_timestamp(epoch_us(rated_at))::DATE AS rating_day"

ACCEPTED_RATING_LINES = (
    f"SELECT * EXCLUDE (status) FROM ({PARSED_RATINGS}) WHERE status = 'ok'"
)

FINAL_BUSINESS_MEANS = f"""
SELECT business_id, count(*) AS rater_count, avg(stars) AS mean_stars, count(*) >= 23 AS is_popular
FROM ({MERGED_RATINGS}) GROUP BY 1
"""

DAILY_RATINGS = f"""
SELECT business_id, {_RATING_DAY}, count(*) FILTER (NOT is_late) AS rating_count,
       avg(stars) FILTER (NOT is_late) AS mean_stars, count(*) FILTER (is_late) AS late_count
FROM (SELECT *, epoch_us(received_at) - epoch_us(rated_at) > 72 * 3600000000 AS is_late FROM ({DEDUPLICATED_EVENTS}))
GROUP BY 1, 2
"""

NEWLY_POPULAR_BUSINESSES = f"""
WITH starting AS ({CURRENT_RATINGS}),
     counts AS (SELECT business_id, count(*) AS n FROM starting GROUP BY 1),
     joiners AS (
       SELECT business_id, user_id, min(rated_at) AS since
       FROM ({DEDUPLICATED_EVENTS}) ANTI JOIN starting USING (user_id, business_id) GROUP BY 1, 2)
SELECT business_id, coalesce(n, 0) AS start_count, start_count + count(*) AS final_count,
       list(since ORDER BY since)[23 - start_count] AS reached_at
FROM joiners LEFT JOIN counts USING (business_id)
GROUP BY business_id, n HAVING start_count < 23 AND final_count >= 23
"""

FINAL_SIMILAR_BUSINESSES = (
    f"SELECT * EXCLUDE (shared_raters) FROM ({SIMILAR_BUSINESSES})"
)

_EVENTS_AS_REQUESTS = (
    f"SELECT event_id AS request_id, user_id, business_id FROM ({DEDUPLICATED_EVENTS})"
)

DAILY_PREDICTION_ERROR = f"""
SELECT {_RATING_DAY}, count(*) AS event_count, count(*) FILTER (NOT is_covered) AS cold_count,
       avg(prediction) AS mean_prediction, avg(stars) AS mean_stars, sqrt(avg(pow(prediction - stars, 2))) AS rmse
FROM ({DEDUPLICATED_EVENTS})
JOIN ({substitute_tables(residual_predictions_sql(23), rating_requests=_EVENTS_AS_REQUESTS)}) ON request_id = event_id GROUP BY 1
"""
