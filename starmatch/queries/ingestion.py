"""Queries that parse and load raw CSV and JSON files, or run the four main jobs directly on them.

The files are archived in the ``*_lines`` tables. Each query restores its input files to disk before reading them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmatch.jobs import commands
from starmatch.jobs.ingest import (
    BUSINESSES,
    FILE_KINDS,
    RATINGS,
    REQUESTS,
    USERS,
    FileKind,
    load_files,
    load_folder,
)
from starmatch.plans.staging import releasing
from starmatch.queries.inputs import Inputs


@releasing
def ingest_ratings_csv(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load the ratings CSV into a typed table and return each line's parsed values or rejection reason."""
    return _ingest(Inputs(spark, tables), RATINGS, output)


@releasing
def ingest_requests_csv(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load the requests CSV into a typed table. The header and the stars column are optional."""
    return _ingest(Inputs(spark, tables), REQUESTS, output)


@releasing
def ingest_users_json(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load JSON Lines user profiles into a typed table, keeping the ID and the two numeric model features."""
    return _ingest(Inputs(spark, tables), USERS, output)


@releasing
def ingest_businesses_json(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load JSON Lines business profiles into a typed table, flattening nested attributes into numeric flags."""
    return _ingest(Inputs(spark, tables), BUSINESSES, output)


@releasing
def load_input_folder(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load all four files into typed tables and return reconciliation line counts for each file."""
    inputs = Inputs(spark, tables)
    folder, _ = inputs.restore_folder(*FILE_KINDS)
    return load_folder(spark, folder, inputs.output_path(output))


@releasing
def similar_businesses_from_csv(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Find similar businesses, from the raw ratings CSV to a CSV of pairs."""
    inputs = Inputs(spark, tables)
    return commands.similar_businesses(
        spark, inputs.restore_file(RATINGS), inputs.report(output)
    )


@releasing
def predict_item_cf_from_csv(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run item-based collaborative filtering on the raw ratings and requests CSVs and write predictions as CSV."""
    inputs = Inputs(spark, tables)
    _, paths = inputs.restore_folder(RATINGS, REQUESTS)
    return _key_by_line_number(
        inputs,
        commands.item_based(
            spark, paths[RATINGS], paths[REQUESTS], inputs.report(output)
        ),
    )


@releasing
def predict_model_based_from_folder(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train the rating model on a folder of raw files and write its predictions as CSV."""
    inputs = Inputs(spark, tables)
    folder, paths = inputs.restore_folder(*FILE_KINDS)
    return _key_by_line_number(
        inputs,
        commands.model_based(spark, folder, paths[REQUESTS], inputs.report(output)),
    )


@releasing
def predict_hybrid_from_folder(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train the hybrid model on a folder of raw files and write its predictions as CSV."""
    inputs = Inputs(spark, tables)
    folder, paths = inputs.restore_folder(*FILE_KINDS)
    return _key_by_line_number(
        inputs, commands.hybrid(spark, folder, paths[REQUESTS], inputs.report(output))
    )


def _ingest(inputs: Inputs, kind: FileKind, output: str | None) -> DataFrame:
    parsed = load_files(
        inputs.spark, {kind: inputs.restore_file(kind)}, inputs.output_path(output)
    )[kind]
    return inputs.archive(kind).renumber(parsed.verdicts)


def _key_by_line_number(inputs: Inputs, predictions: DataFrame) -> DataFrame:
    return inputs.archive(REQUESTS).renumber(
        predictions.withColumnRenamed("request_id", "line_no")
    )
