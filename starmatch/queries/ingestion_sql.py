"""DuckDB reference SQL for :mod:`starmatch.queries.ingestion`."""

from starmatch.queries.collaborative_sql import ITEM_PREDICTIONS
from starmatch.queries.shared_sql import substitute_tables

_IS_HEADER = "line_text IN ('user_id,business_id,stars', 'user_id,business_id')"

PARSED_RATINGS = rf"""
WITH split AS (SELECT line_no, string_split(line_text, ',') AS f FROM rating_lines WHERE NOT {_IS_HEADER})
SELECT line_no,
       CASE WHEN len(f) < 3 THEN 'short' WHEN f[1] = '' OR f[2] = '' THEN 'empty_id'
            WHEN regexp_full_match(f[3], ' *[0-9]+(\.[0-9]+)? *') AND try_cast(f[3] AS DOUBLE) BETWEEN 1 AND 5
            THEN 'ok' ELSE 'bad_stars' END AS status,
       if(status = 'ok', f[1], NULL) AS user_id, if(status = 'ok', f[2], NULL) AS business_id,
       if(status = 'ok', try_cast(f[3] AS DOUBLE), NULL) AS stars
FROM split
"""

PARSED_REQUESTS = f"""
WITH split AS (SELECT line_no, string_split(line_text, ',') AS f FROM request_lines WHERE NOT {_IS_HEADER})
SELECT line_no, if(len(f) < 2, 'short', 'ok') AS status,
       if(status = 'ok', nullif(f[1], ''), NULL) AS user_id, nullif(f[2], '') AS business_id
FROM split
"""


def _parse_json_sql(table: str, id_key: str, value_exprs: dict[str, str]) -> str:
    columns = {id_key: f"doc ->> '$.{id_key}'", **value_exprs}
    return f"""
    WITH docs AS (SELECT line_no, try_cast(line_text AS JSON) AS doc FROM {table})
    SELECT line_no,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN json_type(doc, '$.{id_key}') = 'VARCHAR' THEN 'ok' ELSE 'no_id' END AS status,
           {", ".join(f"if(status = 'ok', {expr}, NULL) AS {name}" for name, expr in columns.items())}
    FROM docs
    """


def _json_number_sql(key: str) -> str:
    return f"if(json_type(doc, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), (doc ->> '$.{key}')::DOUBLE, NULL)"


def parse_flag_sql(expr: str) -> str:
    return f"CASE WHEN {expr} IN ('True', 'true') THEN 1 WHEN {expr} IN ('False', 'false') THEN 0 END::DOUBLE"


PARSED_USERS = _parse_json_sql(
    "user_lines",
    "user_id",
    {key: _json_number_sql(key) for key in ("review_count", "average_stars")},
)

PARSED_BUSINESSES = _parse_json_sql(
    "business_lines",
    "business_id",
    {
        **{
            key: _json_number_sql(key)
            for key in ("stars", "latitude", "longitude", "review_count", "is_open")
        },
        "accepts_credit_cards": parse_flag_sql(
            "(doc ->> '$.attributes.BusinessAcceptsCreditCards')"
        ),
        "good_for_kids": parse_flag_sql("(doc ->> '$.attributes.GoodForKids')"),
        "has_tv": parse_flag_sql("(doc ->> '$.attributes.HasTV')"),
        "outdoor_seating": parse_flag_sql("(doc ->> '$.attributes.OutdoorSeating')"),
    },
)


def _line_counts_sql(
    kind: str, table: str, parsed_sql: str, key: tuple[str, ...]
) -> str:
    return f"""
    SELECT '{kind}' AS file_kind, (SELECT count(*) FROM {table}) AS line_count,
           (SELECT count(*) FROM {table}) - count(*) AS header_count,
           count(*) FILTER (status = 'ok') AS accepted_count, count(*) FILTER (status <> 'ok') AS rejected_count,
           count(DISTINCT ({", ".join(key)})) FILTER ({" AND ".join(f"{name} IS NOT NULL" for name in key)})
             AS key_count
    FROM ({parsed_sql})
    """


LINE_COUNTS = " UNION ALL ".join(
    (
        _line_counts_sql(
            "ratings", "rating_lines", PARSED_RATINGS, ("user_id", "business_id")
        ),
        _line_counts_sql(
            "requests", "request_lines", PARSED_REQUESTS, ("user_id", "business_id")
        ),
        _line_counts_sql("users", "user_lines", PARSED_USERS, ("user_id",)),
        _line_counts_sql(
            "businesses", "business_lines", PARSED_BUSINESSES, ("business_id",)
        ),
    )
)

RATINGS_FROM_LINES = (
    f"SELECT line_no AS rating_id, user_id, business_id, stars FROM ({PARSED_RATINGS})"
)

REQUESTS_FROM_LINES = f"SELECT line_no AS request_id, user_id, business_id FROM ({PARSED_REQUESTS}) WHERE status = 'ok'"

ITEM_PREDICTIONS_FROM_LINES = f"""
SELECT request_id AS line_no, user_id, business_id, prediction
FROM ({substitute_tables(ITEM_PREDICTIONS, ratings=RATINGS_FROM_LINES, rating_requests=REQUESTS_FROM_LINES)})
"""
