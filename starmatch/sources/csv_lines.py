"""Ratings and requests as CSV: ``user_id,business_id,stars``, with no quoting.

Quotes and spaces are part of an id, and files that were concatenated have headers in the middle. Spark's CSV
reader would unquote the first and keep the second, so lines are read as text and split here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmatch.functions.stars import is_valid_rating
from starmatch.sources.lines import STATUS_HEADER, STATUS_OK

# These lines are treated as headers at any position in a file.
HEADER_LINES = ("user_id,business_id,stars", "user_id,business_id")
_DECIMAL_PATTERN = r"\A *[0-9]+(\.[0-9]+)? *\z"


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Add ``user_id``, ``business_id``, ``stars`` and a ``status``: header, short, empty_id, bad_stars or ok."""
    user_id, business_id, stars_text = _fields(3)
    stars = F.when(stars_text.rlike(_DECIMAL_PATTERN), stars_text.try_cast("double"))
    status = (
        F.when(F.col("line_text").isin(*HEADER_LINES), STATUS_HEADER)
        .when(stars_text.isNull(), "short")
        .when((user_id == "") | (business_id == ""), "empty_id")
        .when(is_valid_rating(stars), STATUS_OK)
        .otherwise("bad_stars")
    )
    return _with_parsed_fields(
        lines, status, {"user_id": user_id, "business_id": business_id, "stars": stars}
    )


def parse_rated_pairs(lines: DataFrame) -> DataFrame:
    """Parse like :func:`parse_ratings` but omit ``stars``, accepting lines where it is invalid or missing."""
    user_id, business_id = _fields(2)
    status = (
        F.when(F.col("line_text").isin(*HEADER_LINES), STATUS_HEADER)
        .when(business_id.isNull(), "short")
        .when((user_id == "") | (business_id == ""), "empty_id")
        .otherwise(STATUS_OK)
    )
    return _with_parsed_fields(
        lines, status, {"user_id": user_id, "business_id": business_id}
    )


def parse_requests(lines: DataFrame) -> DataFrame:
    """Add ``user_id``, ``business_id`` and a ``status``: header, short or ok. An empty id becomes null."""
    user_id, business_id = _fields(2)
    status = (
        F.when(F.col("line_text").isin(*HEADER_LINES), STATUS_HEADER)
        .when(business_id.isNull(), "short")
        .otherwise(STATUS_OK)
    )
    empty = F.lit("")
    return _with_parsed_fields(
        lines,
        status,
        {
            "user_id": F.nullif(user_id, empty),
            "business_id": F.nullif(business_id, empty),
        },
    )


def _fields(count: int) -> list[Column]:
    return [F.get("_fields", index) for index in range(count)]


def _with_parsed_fields(
    lines: DataFrame, status: Column, field_exprs: dict[str, Column]
) -> DataFrame:
    return (
        lines.withColumn("_fields", F.split("line_text", ",", len(field_exprs) + 1))
        .withColumn("status", status)
        .withColumns(
            {
                name: F.when(F.col("status") == STATUS_OK, expr)
                for name, expr in field_exprs.items()
            }
        )
        .drop("_fields")
    )
