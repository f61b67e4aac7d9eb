"""Schemas and readers for the input tables, each stored as a Parquet file or folder named ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_RATING_FIELDS = "user_id STRING, business_id STRING, stars DOUBLE"
_LINE_FIELDS = "line_no BIGINT, line_text STRING"

# Read schemas list only the columns that the jobs use; a table may have more.
SCHEMAS = {
    "ratings": f"rating_id BIGINT, {_RATING_FIELDS}",
    "rating_requests": f"request_id BIGINT, {_RATING_FIELDS}",
    "rating_feed": f"event_id BIGINT, {_RATING_FIELDS}, rated_at TIMESTAMP, received_at TIMESTAMP",
    "user_profiles": "line_no BIGINT, user_id STRING, review_count BIGINT, average_stars DOUBLE",
    "business_profiles": (
        "line_no BIGINT, business_id STRING, city STRING, stars DOUBLE, latitude DOUBLE, longitude DOUBLE, "
        "review_count BIGINT, is_open BIGINT, attributes STRUCT<accepts_credit_cards: STRING, "
        "good_for_kids: STRING, has_tv: STRING, outdoor_seating: STRING>, categories STRING"
    ),
    "rating_lines": _LINE_FIELDS,
    "request_lines": _LINE_FIELDS,
    "user_lines": _LINE_FIELDS,
    "business_lines": _LINE_FIELDS,
}

FILES_PER_BATCH = 1_000


@dataclass(frozen=True)
class Tables:
    """Reads the input tables under ``folder`` by name, e.g. ``tables["ratings"]``."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read the table as a file stream, including files that arrive later."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # The file stream source requires a plain path to be a directory, whereas a glob can also match a single file.
        return reader.parquet(f"{self.folder}/{{{name}}}.parquet")
