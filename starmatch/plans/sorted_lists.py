"""Position lookups and range scans over sorted lists that may span a large fraction of a table.

Each list is sorted once for all probes, and each probe then reads only the range it needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmatch.plans.joins import tiled_join
from starmatch.plans.ordering import with_ordered_totals
from starmatch.plans.staging import stage

_PAGE_SIZE = 32


def rank_items_and_probes(
    items: DataFrame,
    probes: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    **totals: Column,
) -> tuple[DataFrame, DataFrame]:
    """Stage both tables with a ``position`` column: the number of items in the group preceding the row in ``order``.

    On ties, probes sort before items. Each of ``totals`` is summed over the same preceding items.
    """
    is_item = F.col("_is_item")
    sums = {
        name: F.when(is_item, value)
        for name, value in dict(position=1, **totals).items()
    }
    combined_df = items.withColumn("_is_item", F.lit(True)).unionByName(
        probes.withColumn("_is_item", F.lit(False)), allowMissingColumns=True
    )
    ranked_df = stage(
        with_ordered_totals(combined_df, group_cols, [*order, "_is_item"], sums)
    )
    return ranked_df.filter(is_item).select(*items.columns, *sums), ranked_df.filter(
        ~is_item
    ).select(*probes.columns, *sums)


def join_position_ranges(
    ranges: DataFrame, items: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Range-join each row of ``ranges`` to the items in its group where ``start <= position < stop``."""
    pages = F.expr(
        f"explode(sequence(start DIV {_PAGE_SIZE}, (stop - 1) DIV {_PAGE_SIZE}))"
    )

    def with_page_key(df: DataFrame, page: Column) -> DataFrame:
        return df.withColumn("_page", page).withColumn(
            "_page", F.struct(*group_cols, "_page")
        )

    paged_ranges = with_page_key(ranges.filter("start < stop"), pages)
    paged_items = with_page_key(items, F.expr(f"position DIV {_PAGE_SIZE}")).drop(
        *group_cols
    )
    return (
        tiled_join(paged_ranges, paged_items, "_page")
        .filter("start <= position AND position < stop")
        .drop("_page")
    )
