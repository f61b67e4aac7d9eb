"""Parsers for user and business profiles in JSON Lines, with stricter validation than Spark's JSON reader.

Spark's reader accepts trailing content after the closing brace and coerces between numbers and strings. Each line
is therefore parsed twice: once to validate that it is exactly one object and extract the required values as text,
and once to detect which values are JSON strings. Unused keys are skipped without being decoded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmatch.functions.values import flag
from starmatch.sources.lines import STATUS_OK

USER_NUMERIC_FIELDS = ("review_count", "average_stars")
BUSINESS_NUMERIC_FIELDS = ("stars", "latitude", "longitude", "review_count", "is_open")
# Maps each flag column to its JSON key under ``attributes``.
BUSINESS_FLAGS = {
    "accepts_credit_cards": "BusinessAcceptsCreditCards",
    "good_for_kids": "GoodForKids",
    "has_tv": "HasTV",
    "outdoor_seating": "OutdoorSeating",
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_users(lines: DataFrame) -> DataFrame:
    """Add ``user_id``, the numeric user fields and a ``status``: malformed, no_id or ok."""
    return _parse_json_lines(
        lines,
        "user_id",
        USER_NUMERIC_FIELDS,
        {name: _parse_number(name) for name in USER_NUMERIC_FIELDS},
    )


def parse_businesses(lines: DataFrame) -> DataFrame:
    """Add ``business_id``, the numeric business fields, the attribute flags and a ``status``: malformed, no_id or ok."""
    attributes_json = F.when(~_is_string("attributes"), F.col("_text.attributes"))
    attributes = F.from_json(
        attributes_json, _build_struct_schema(BUSINESS_FLAGS.values())
    )
    field_exprs = {name: _parse_number(name) for name in BUSINESS_NUMERIC_FIELDS}
    field_exprs |= {name: flag(attributes[key]) for name, key in BUSINESS_FLAGS.items()}
    return _parse_json_lines(
        lines, "business_id", (*BUSINESS_NUMERIC_FIELDS, "attributes"), field_exprs
    )


def _parse_json_lines(
    lines: DataFrame,
    id_key: str,
    value_keys: Sequence[str],
    field_exprs: dict[str, Column],
) -> DataFrame:
    keys = (id_key, *value_keys)
    status = (
        F.when(F.col("_text").isNull(), "malformed")
        .when(_is_string(id_key), STATUS_OK)
        .otherwise("no_id")
    )
    field_exprs = {id_key: F.col("_text")[id_key], **field_exprs}
    return (
        _with_parsed_object(lines, keys)
        .withColumn("_marked", _parse_with_string_markers(keys))
        .withColumn("status", status)
        .withColumns(
            {
                name: F.when(F.col("status") == STATUS_OK, expr)
                for name, expr in field_exprs.items()
            }
        )
        .drop("_text", "_marked")
    )


def _with_parsed_object(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_text``, a struct of each key's last value as text, or null if the line is not exactly one JSON object.

    The line is wrapped in a JSON array, followed by a sentinel containing the line's hash. The sentinel is parsed
    as the second element only if the line contains exactly one value.
    """
    sentinel = F.xxhash64("line_text").cast("string")
    wrapped_json = F.concat(
        F.lit("["), F.col("line_text"), F.lit(',{"_seal":"'), sentinel, F.lit('"}]')
    )
    return (
        lines.withColumn(
            "_list",
            F.from_json(
                wrapped_json,
                f"ARRAY<{_build_struct_schema((*keys, '_seal'))}>",
                _STRICT_JSON_OPTIONS,
            ),
        )
        .withColumn(
            "_text", F.when(F.get("_list", 1)["_seal"] == sentinel, F.get("_list", 0))
        )
        .drop("_list")
    )


def _parse_with_string_markers(keys: Sequence[str]) -> Column:
    """Parse the line with a space inserted after every double quote to identify string values.

    The JSON structure is unchanged, but every key and string value now starts with a space, unlike any other value.
    """
    marked_json = F.replace("line_text", F.lit('"'), F.lit('" '))
    return F.from_json(
        marked_json,
        _build_struct_schema([f" {key}" for key in keys]),
        _STRICT_JSON_OPTIONS,
    )


def _is_string(key: str) -> Column:
    return F.coalesce(F.col("_marked")[f" {key}"].startswith(" "), F.lit(False))


def _parse_number(key: str) -> Column:
    # A number that overflows a double is returned as a quoted "Infinity", so strip the quotes before casting.
    return F.when(
        ~_is_string(key), F.btrim(F.col("_text")[key], F.lit('"')).try_cast("double")
    )


def _build_struct_schema(keys: Sequence[str]) -> str:
    return f"STRUCT<{', '.join(f'`{key}`: STRING' for key in keys)}>"
