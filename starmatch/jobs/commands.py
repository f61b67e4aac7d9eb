"""Entry points for the four main jobs, which read raw files and write a CSV report.

Invalid lines are written to the ``rejected`` table under the report path. Line numbers are used as ``rating_id`` and
``request_id``. ``options`` are forwarded to the corresponding job in :mod:`starmatch.jobs.reports`.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starmatch.jobs import reports
from starmatch.jobs.ingest import (
    BUSINESSES,
    RATINGS,
    REQUESTS,
    USERS,
    FileKind,
    FileNames,
    read_inputs,
)
from starmatch.jobs.reports import PredictionInputs
from starmatch.operators.features import Profiles
from starmatch.plans.staging import releasing
from starmatch.sources.csv_lines import parse_rated_pairs
from starmatch.sources.reports import Report

# Similarity only needs (user, business) pairs, so lines are accepted regardless of their stars value.
_RATED_PAIRS = FileKind(RATINGS.name, parse_rated_pairs, RATINGS.key)


@releasing
def similar_businesses(
    spark: SparkSession, ratings_path: str, report: Report, **options: Any
) -> DataFrame:
    parsed = read_inputs(spark, {_RATED_PAIRS: ratings_path}, report.path)[_RATED_PAIRS]
    return reports.report_similar_businesses(parsed.accepted, report, **options)


@releasing
def item_based(
    spark: SparkSession,
    ratings_path: str,
    requests_path: str,
    report: Report,
    **options: Any,
) -> DataFrame:
    inputs = _read_prediction_inputs(
        spark, {RATINGS: ratings_path, REQUESTS: requests_path}, report
    )
    return reports.item_based(inputs, report, **options)


@releasing
def model_based(
    spark: SparkSession,
    folder: str,
    requests_path: str,
    report: Report,
    names: FileNames = FileNames(),
    **options: Any,
) -> DataFrame:
    inputs = _read_prediction_inputs(
        spark,
        {**names.paths(folder, RATINGS, USERS, BUSINESSES), REQUESTS: requests_path},
        report,
    )
    return reports.report_model_based_predictions(inputs, report, **options)


@releasing
def hybrid(
    spark: SparkSession,
    folder: str,
    requests_path: str,
    report: Report,
    names: FileNames = FileNames(),
    **options: Any,
) -> DataFrame:
    inputs = _read_prediction_inputs(
        spark,
        {**names.paths(folder, RATINGS, USERS, BUSINESSES), REQUESTS: requests_path},
        report,
    )
    return reports.hybrid(inputs, report, **options)


def _read_prediction_inputs(
    spark: SparkSession, paths: Mapping[FileKind, str], report: Report
) -> PredictionInputs:
    accepted_dfs = {
        kind: parsed.accepted
        for kind, parsed in read_inputs(spark, paths, report.path).items()
    }
    return PredictionInputs(
        accepted_dfs[RATINGS].withColumnRenamed("line_no", "rating_id"),
        accepted_dfs[REQUESTS].withColumnRenamed("line_no", "request_id"),
        (
            Profiles.build(accepted_dfs[USERS], accepted_dfs[BUSINESSES])
            if USERS in accepted_dfs
            else None
        ),
    )
