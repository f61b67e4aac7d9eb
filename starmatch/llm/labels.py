"""Sampling and holdout splitting of binary training labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmatch.llm.rows import bounded_sample
from starmatch.plans.staging import stage


def sample_labels(
    labels: DataFrame, label_col: str, docs: DataFrame, max_rows: int
) -> DataFrame:
    """Sample ``doc_id`` and ``label`` for up to ``max_rows`` of ``docs`` labeled 0 or 1, excluding conflicting labels."""
    label = F.col(label_col).cast("int")
    by_document = labels.filter(label.isin(0, 1)).groupBy("doc_id")
    label_ranges = by_document.agg(
        F.min(label).alias("label"), F.max(label).alias("high")
    )
    valid_labels = label_ranges.filter("label = high").join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    return bounded_sample(stage(valid_labels.drop("high")), max_rows, F.col("doc_id"))


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out for evaluation, selected by the CRC32 of ``doc_id``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
