"""Exact weighted quantiles, computed from the ranks of the unrounded values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmatch.plans.ordering import with_ordered_totals


def weighted_quantiles(weights_df: DataFrame, group_col: str, count: int) -> DataFrame:
    """Mark the quantiles at (i + 0.5) / ``count``, given one row per group and ``value`` with an integer ``weight``.

    A quantile is the smallest value whose cumulative weight reaches that fraction of the group's total. Each row gets
    its group's ``value_count`` and the range [``first_quantile``, ``end_quantile``) of indices i that it covers, which
    is empty for most rows. Only integers are summed, so the result does not depend on row order or partitioning.
    """
    group_totals = {"total": F.col("weight"), "value_count": F.lit(1)}
    cumulative_df = with_ordered_totals(
        weights_df, [group_col], ["value"], {"below": F.col("weight")}, group_totals
    )
    index_template = f"({2 * count} * ({{}}) + total) DIV (2 * total)"
    return cumulative_df.select(
        *weights_df.columns,
        "value_count",
        F.expr(index_template.format("below")).alias("first_quantile"),
        F.expr(index_template.format("below + weight")).alias("end_quantile"),
    )
