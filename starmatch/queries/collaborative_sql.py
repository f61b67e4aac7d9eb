"""DuckDB reference SQL for :mod:`starmatch.queries.collaborative`."""

from starmatch.queries.ratings_sql import BUSINESS_MEANS, RATING_BIASES, USER_MEANS
from starmatch.queries.shared_sql import CURRENT_RATINGS, USABLE_RATINGS
from starmatch.queries.similarity_sql import USER_WEIGHTS, correlations

COLD_START_PREDICTIONS = f"""
SELECT request_id, user_id, business_id,
       CASE WHEN u.mean_all IS NULL AND b.mean_all IS NULL THEN 'both_new' WHEN u.mean_all IS NULL THEN 'new_user'
            WHEN b.mean_all IS NULL THEN 'new_business' ELSE 'both_known' END AS segment,
       coalesce(b.mean_all, u.mean_all, 2.5) AS prediction
FROM rating_requests LEFT JOIN ({USER_MEANS}) u USING (user_id) LEFT JOIN ({BUSINESS_MEANS}) b USING (business_id)
"""

BIAS_PREDICTIONS = f"""
WITH biases AS MATERIALIZED ({RATING_BIASES}),
     requests AS (SELECT *, (SELECT coalesce(max(global_mean), 2.5) FROM biases) AS g FROM rating_requests)
SELECT request_id, user_id, business_id, coalesce(u.bias, 0) AS user_bias, coalesce(b.bias, 0) AS business_bias,
       least(5, greatest(1, g + user_bias + business_bias)) AS prediction
FROM requests LEFT JOIN biases u ON u.side = 'user' AND u.entity_id = user_id
LEFT JOIN biases b ON b.side = 'business' AND b.entity_id = business_id
"""

POSITIVE_NEIGHBORS = f"""
WITH means AS ({BUSINESS_MEANS}),
     weighed AS (
       SELECT request_id, h.business_id AS neighbor_id, h.stars, h.first_rating_id,
              CASE WHEN common IS NULL THEN mi.mean_all / mj.mean_all ELSE coalesce(correlation, 1) END AS w,
              CASE WHEN common IS NULL THEN 'mean_ratio' WHEN correlation IS NULL THEN 'flat' ELSE 'pearson' END
                AS basis
       FROM rating_requests r JOIN ({CURRENT_RATINGS}) h ON h.user_id = r.user_id
       JOIN means mi ON mi.business_id = r.business_id JOIN means mj ON mj.business_id = h.business_id
       LEFT JOIN ({correlations("business_id", "user_id", USABLE_RATINGS)})
         ON item = r.business_id AND other = h.business_id),
     positive AS (SELECT *, CASE WHEN w > 1 THEN 1 / w ELSE w END AS weight FROM weighed WHERE w > 0)
SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY first_rating_id) AS place_first,
       row_number() OVER (PARTITION BY request_id ORDER BY round(weight, 9) DESC, neighbor_id) AS place_strongest
FROM positive
"""

ITEM_NEIGHBORS = f"""
SELECT request_id, neighbor_id, place_first::INT AS place, stars, weight, basis
FROM ({POSITIVE_NEIGHBORS}) WHERE place_first <= 60
"""

_ITEM_PREDICTIONS = f"""
SELECT request_id, user_id, business_id, coalesce(estimate, prediction) AS prediction
FROM ({COLD_START_PREDICTIONS}) LEFT JOIN (
  SELECT request_id, sum(weight * stars) / sum(weight) AS estimate
  FROM ({POSITIVE_NEIGHBORS}) WHERE {{place}} <= 60 GROUP BY 1) USING (request_id)
"""

ITEM_PREDICTIONS = _ITEM_PREDICTIONS.format(place="place_first")

STRONGEST_ITEM_PREDICTIONS = _ITEM_PREDICTIONS.format(place="place_strongest")


def residual_predictions_sql(min_support: int) -> str:
    """Build the SQL for residual collaborative filtering, enumerating every neighbor of every request.

    ``min_support`` is both the minimum raters per popular business and the minimum co-raters per correlation.
    """
    return f"""
    WITH popular AS (SELECT business_id, mean_current AS m FROM ({BUSINESS_MEANS}) WHERE rater_count >= {min_support}),
         weighed AS (
           SELECT request_id, h.business_id AS neighbor_id, h.stars - mj.m AS residual,
                  CASE WHEN common >= {min_support} THEN coalesce(correlation, 0) ELSE mi.m / mj.m END AS w
           FROM rating_requests r JOIN ({CURRENT_RATINGS}) h ON h.user_id = r.user_id
           JOIN popular mi ON mi.business_id = r.business_id JOIN popular mj ON mj.business_id = h.business_id
           LEFT JOIN ({correlations("business_id", "user_id", CURRENT_RATINGS)})
             ON item = r.business_id AND other = h.business_id
           QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY abs(w) DESC, neighbor_id) <= 65536),
         shifts AS (
           SELECT request_id, count(*) AS n, round(sum(w * residual) / nullif(sum(abs(w)), 0), 13) AS shift
           FROM weighed GROUP BY 1),
         scored AS (
           SELECT request_id, user_id, business_id, m, mean_current AS user_mean,
                  m IS NOT NULL AND mean_current IS NOT NULL AS is_covered,
                  CASE WHEN is_covered THEN 0.995::DOUBLE * coalesce(n, 0) / popular_count ELSE 0.995 END AS alpha,
                  m + alpha * shift AS shifted
           FROM (SELECT *, (SELECT count(*) FROM popular) AS popular_count FROM rating_requests)
           LEFT JOIN popular USING (business_id) LEFT JOIN ({USER_MEANS}) USING (user_id)
           LEFT JOIN shifts USING (request_id))
    SELECT request_id, user_id, business_id,
           CASE WHEN NOT is_covered THEN coalesce(m, user_mean, 2.5) WHEN shifted > 0 AND shifted <= 5 THEN shifted
                ELSE (m + user_mean) / 2 END AS prediction,
           alpha, is_covered
    FROM scored
    """


RESIDUAL_PREDICTIONS = (
    f"SELECT * EXCLUDE (is_covered) FROM ({residual_predictions_sql(23)})"
)

USER_PREDICTIONS = f"""
WITH means AS ({USER_MEANS}),
     kept AS (
       SELECT request_id, weight, c.stars - means.mean_current AS residual
       FROM rating_requests r JOIN ({USER_WEIGHTS}) w ON w.user_id = r.user_id
       JOIN ({CURRENT_RATINGS}) c ON c.user_id = neighbor_id AND c.business_id = r.business_id
       JOIN means ON means.user_id = neighbor_id
       QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY round(weight, 9) DESC, neighbor_id) <= 60),
     shifts AS (SELECT request_id, count(*) AS n, sum(weight * residual) / sum(weight) AS shift FROM kept GROUP BY 1)
SELECT request_id, user_id, business_id, coalesce(n, 0)::INT AS neighbor_count,
       CASE WHEN n > 0 THEN least(5, greatest(1, u.mean_current + shift))
            ELSE coalesce(b.mean_current, u.mean_current, 2.5) END AS prediction
FROM rating_requests LEFT JOIN means u USING (user_id) LEFT JOIN ({BUSINESS_MEANS}) b USING (business_id)
LEFT JOIN shifts USING (request_id)
"""
