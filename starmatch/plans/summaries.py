"""Helpers for building small summary reports from large tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_summary_rows(
    df: DataFrame, summaries: Iterable[Mapping[str, Column | str | int]]
) -> DataFrame:
    """Return one row per mapping of column names to aggregates or literals, in one pass, even if ``df`` is empty."""
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in summary.items()))
        for summary in summaries
    )
    return df.agg(F.array(*structs).alias("summaries")).select(F.inline("summaries"))


def mark_best(results: DataFrame, error_col: str, param_col: str) -> DataFrame:
    """Add ``is_best`` to a small parameter sweep, flagging the lowest error and breaking ties by lowest parameter."""
    aggregated_df = results.agg(
        F.collect_list(F.struct(*results.columns)).alias("results"),
        F.min(F.struct(error_col, param_col)).alias("best"),
    )
    is_best = F.col(param_col) == F.col("best")[param_col]
    return aggregated_df.select(F.inline("results"), "best").select(
        *results.columns, is_best.alias("is_best")
    )
