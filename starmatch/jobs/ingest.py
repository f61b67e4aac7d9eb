"""Ingest raw CSV and JSON files into typed tables, quarantining invalid lines with their rejection reason."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmatch.filesystem import StoragePath
from starmatch.plans.staging import concurrently
from starmatch.sources.csv_lines import parse_ratings, parse_requests
from starmatch.sources.json_lines import parse_businesses, parse_users
from starmatch.sources.lines import (
    STATUS_HEADER,
    STATUS_OK,
    LineParser,
    ParsedLines,
    read_lines,
)
from starmatch.sources.store import StoredTable

REJECTED_TABLE = "rejected"


@dataclass(frozen=True)
class FileKind:
    """One of the four input types. ``name`` is also its table name, and ``key`` lists its natural key columns."""

    name: str
    parser: LineParser
    key: tuple[str, ...]


RATINGS = FileKind("ratings", parse_ratings, ("user_id", "business_id"))
REQUESTS = FileKind("requests", parse_requests, ("user_id", "business_id"))
USERS = FileKind("users", parse_users, ("user_id",))
BUSINESSES = FileKind("businesses", parse_businesses, ("business_id",))
FILE_KINDS = (RATINGS, REQUESTS, USERS, BUSINESSES)


@dataclass(frozen=True)
class FileNames:
    """Input names relative to the input directory. Each may be a file, a directory or a glob pattern."""

    ratings: str = "ratings.csv"
    requests: str = "requests.csv"
    users: str = "user.json"
    businesses: str = "business.json"

    def paths(self, folder: str, *kinds: FileKind) -> dict[FileKind, str]:
        return {kind: f"{folder}/{getattr(self, kind.name)}" for kind in kinds}


def read_inputs(
    spark: SparkSession, paths: Mapping[FileKind, str], output_path: str
) -> dict[FileKind, ParsedLines]:
    """Parse the input files and write invalid lines to the ``rejected`` table under ``output_path``.

    A missing file fails the job before anything is read or written.
    """
    missing_paths = [
        str(path) for path in paths.values() if not StoragePath(spark, path).exists()
    ]
    if missing_paths:
        raise FileNotFoundError(f"Missing input: {', '.join(missing_paths)}")
    readers = (
        partial(read_lines, spark, path, kind.parser) for kind, path in paths.items()
    )
    inputs = dict(zip(paths, concurrently(spark, *readers)))
    rejected_dfs = (
        parsed.rejected.select(F.lit(kind.name).alias("file_kind"), "*")
        for kind, parsed in inputs.items()
    )
    StoredTable(spark, f"{output_path}/{REJECTED_TABLE}").replace(
        reduce(DataFrame.union, rejected_dfs)
    )
    return inputs


def load_files(
    spark: SparkSession, paths: Mapping[FileKind, str], output_path: str
) -> dict[FileKind, ParsedLines]:
    """Run :func:`read_inputs` and write each file's accepted lines to a table named after its kind.

    The load is idempotent: every table is fully overwritten, so reruns never duplicate lines, even after a failure.
    """
    inputs = read_inputs(spark, paths, output_path)
    tables = {kind: StoredTable(spark, f"{output_path}/{kind.name}") for kind in inputs}
    concurrently(
        spark,
        *(
            partial(tables[kind].replace, parsed.accepted)
            for kind, parsed in inputs.items()
        ),
    )
    return inputs


def load_folder(
    spark: SparkSession, folder: str, output_path: str, names: FileNames = FileNames()
) -> DataFrame:
    """Load all four files from an input directory and return one row of line counts per file."""
    inputs = load_files(spark, names.paths(folder, *FILE_KINDS), output_path)
    return reduce(
        DataFrame.union,
        (_summarize_line_counts(kind, parsed.lines) for kind, parsed in inputs.items()),
    )


def _summarize_line_counts(kind: FileKind, lines: DataFrame) -> DataFrame:
    status = F.col("status")
    return lines.agg(
        F.lit(kind.name).alias("file_kind"),
        F.count("*").alias("line_count"),
        F.count_if(status == STATUS_HEADER).alias("header_count"),
        F.count_if(status == STATUS_OK).alias("accepted_count"),
        F.count_if(~status.isin(STATUS_HEADER, STATUS_OK)).alias("rejected_count"),
        F.count_distinct(*kind.key).alias("key_count"),
    )
