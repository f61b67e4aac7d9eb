"""DuckDB reference SQL that recomputes the exact results of :mod:`starmatch.queries.updates` from scratch."""

from starmatch.queries.collaborative_sql import ITEM_PREDICTIONS
from starmatch.queries.ingestion_sql import PARSED_BUSINESSES
from starmatch.queries.model_sql import LATEST_BUSINESS_PROFILES
from starmatch.queries.shared_sql import (
    DEDUPLICATED_EVENTS,
    CURRENT_RATINGS,
    LATEST_EVENTS,
    substitute_tables,
)
from starmatch.queries.similarity_sql import GATED_WEIGHTS, RATER_OVERLAPS

COMBINED_RATINGS_AND_EVENTS = f"""
SELECT rating_id, user_id, business_id, stars FROM ratings
UNION ALL
SELECT (SELECT coalesce(max(rating_id), 0) FROM ratings) + row_number() OVER (ORDER BY rated_at, event_id),
       user_id, business_id, stars
FROM ({DEDUPLICATED_EVENTS})
"""

MERGED_RATINGS = f"""
SELECT user_id, business_id, stored.stars AS old_stars, coalesce(event.stars, stored.stars) AS stars,
       CASE WHEN stored.stars IS NULL THEN 'inserted' WHEN stored.stars <> event.stars THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM ({CURRENT_RATINGS}) AS stored FULL JOIN ({LATEST_EVENTS}) AS event USING (user_id, business_id)
"""

MERGED_BUSINESS_PROFILES = f"""
WITH kept AS ({LATEST_BUSINESS_PROFILES}),
     incoming AS (
       SELECT * EXCLUDE (line_no, status) FROM ({PARSED_BUSINESSES}) WHERE status = 'ok'
       QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY line_no DESC) = 1)
SELECT business_id, if(business_id IN (SELECT business_id FROM kept), 'replaced', 'inserted') AS change_kind,
       * EXCLUDE (business_id)
FROM incoming
UNION ALL SELECT business_id, 'kept', * EXCLUDE (business_id) FROM kept ANTI JOIN incoming USING (business_id)
"""

_ALL_RATED_PAIRS = "SELECT user_id, business_id FROM ratings UNION SELECT user_id, business_id FROM rating_feed"

SIMILARITY_CHANGES = f"""
SELECT business_id_1, business_id_2,
       coalesce(earlier.similarity, 0) AS old_similarity, later.similarity AS new_similarity,
       CASE WHEN old_similarity < 0.5 THEN 'added' WHEN new_similarity < 0.5 THEN 'removed' ELSE 'kept' END
         AS change_kind
FROM ({substitute_tables(RATER_OVERLAPS, ratings=_ALL_RATED_PAIRS)}) later
LEFT JOIN ({RATER_OVERLAPS}) earlier USING (business_id_1, business_id_2)
WHERE business_id_1 < business_id_2 AND greatest(old_similarity, new_similarity) >= 0.5
"""

GATED_WEIGHT_CHANGES = f"""
SELECT business_id_1, business_id_2, later.common_raters, earlier.weight AS old_weight, later.weight AS new_weight
FROM ({substitute_tables(GATED_WEIGHTS, ratings=COMBINED_RATINGS_AND_EVENTS)}) later
LEFT JOIN ({GATED_WEIGHTS}) earlier USING (business_id_1, business_id_2)
"""

ITEM_PREDICTION_CHANGES = f"""
SELECT request_id, later.user_id, later.business_id,
       earlier.prediction AS old_prediction, later.prediction AS new_prediction
FROM ({substitute_tables(ITEM_PREDICTIONS, ratings=COMBINED_RATINGS_AND_EVENTS)}) later
JOIN ({ITEM_PREDICTIONS}) earlier USING (request_id)
"""
