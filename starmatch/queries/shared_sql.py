"""SQL fragments shared by the reference queries. Each query is a complete ``SELECT``, used as a subquery."""

USABLE_PREDICATE = (
    "user_id IS NOT NULL AND business_id IS NOT NULL AND stars BETWEEN 1 AND 5"
)

USABLE_RATINGS = f"SELECT * FROM ratings WHERE {USABLE_PREDICATE}"

CURRENT_RATINGS = f"""
SELECT user_id, business_id, arg_max(stars, rating_id) AS stars, max(rating_id) AS rating_id,
       min(rating_id) AS first_rating_id, count(*) AS times_rated
FROM ({USABLE_RATINGS}) GROUP BY user_id, business_id
"""

RATED_PAIRS = """
SELECT DISTINCT user_id, business_id FROM ratings WHERE user_id IS NOT NULL AND business_id IS NOT NULL
"""

DEDUPLICATED_EVENTS = f"SELECT DISTINCT * FROM rating_feed WHERE {USABLE_PREDICATE} AND rated_at IS NOT NULL"

LATEST_EVENTS = f"""
SELECT user_id, business_id, event_id, stars, rated_at FROM ({DEDUPLICATED_EVENTS})
QUALIFY row_number() OVER (PARTITION BY user_id, business_id ORDER BY rated_at DESC, event_id DESC) = 1
"""


def substitute_tables(statement: str, **tables: str) -> str:
    """Wrap ``statement`` in CTEs that shadow the named tables with the given queries."""
    return f"WITH {', '.join(f'{name} AS ({sql})' for name, sql in tables.items())} SELECT * FROM ({statement})"
