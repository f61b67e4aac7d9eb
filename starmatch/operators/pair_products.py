"""Compute correlation sums over non-hub links. See :mod:`starmatch.operators.pearson` for terminology.

Each block self-joins its entries on link, then shuffles the two deviations of each pair by its ``first`` item, the one
with fewer entries. Pairs of two hub items would skew that partitioning, so they are pre-aggregated before the shuffle
and partitioned by both items.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmatch.functions.similarity import ZERO_TOLERANCE
from starmatch.plans.arrow_tables import sort_into_runs, with_columns
from starmatch.plans.bundles import BlockedTables, PartitionedRows, hash_partition
from starmatch.plans.settings import HUB_DEGREE, task_count

PAIR_COLUMNS = ["first", "second"]
_SUM_COLUMNS = ["common", "xy", "xx", "yy"]


def build_pair_product_blocks(
    entries: DataFrame, work: float, reflexive: bool, extra_columns: Sequence[str] = ()
) -> BlockedTables:
    """Build the input blocks for :func:`block_sums`. ``work`` is the sum of the links' squared degrees.

    ``extra_columns`` are item attributes to include with each pair, suffixed ``_1`` and ``_2``.
    """
    num_blocks = task_count(entries, work * (1 + len(extra_columns) / 2))
    hub_degree = HUB_DEGREE.of(entries)
    output_columns = [
        "first",
        "x",
        *(f"{name}_1" for name in extra_columns),
        "second",
        "y",
        *(f"{name}_2" for name in extra_columns),
    ]

    def generate_block_pairs(_: int, rows: pa.Table) -> list[PartitionedRows]:
        rows, starts, lengths = sort_into_runs(rows, ["link"], ["item_degree", "item"])
        run_ends = np.repeat(starts + lengths, lengths)
        item_order = np.argsort(rows["item"].to_numpy(), kind="stable")
        values = rows.select(["item", "deviation", *extra_columns])
        is_hub = rows["item_degree"].to_numpy() > hub_degree

        def build_pairs(left_rows: np.ndarray) -> pa.Table:
            pair_counts = run_ends[left_rows] - left_rows - (not reflexive)
            first = np.repeat(left_rows, pair_counts)
            second = np.arange(len(first)) + np.repeat(
                run_ends[left_rows] - np.cumsum(pair_counts), pair_counts
            )
            return pa.table(
                values.take(first).columns + values.take(second).columns, output_columns
            )

        non_hub_pairs = build_pairs(item_order[~is_hub[item_order]])
        hub_sums = _sum_by_pair(_compute_sum_terms(build_pairs(np.flatnonzero(is_hub))))
        return [
            hash_partition(non_hub_pairs, num_blocks, "first"),
            hash_partition(hub_sums, num_blocks, *PAIR_COLUMNS),
        ]

    rows = entries.select("link", "item", "item_degree", "deviation", *extra_columns)
    return BlockedTables.by(rows, num_blocks, "link").forward(
        generate_block_pairs, num_blocks
    )


def block_sums(_: int, products: pa.Table, of_hubs: pa.Table) -> pa.Table:
    """Aggregate a block into the final sums for each pair. ``x`` is the deviation of ``first``."""
    return _sum_by_pair(pa.concat_tables([_compute_sum_terms(products), of_hubs]))


def correlations(xy: np.ndarray, xx: np.ndarray, yy: np.ndarray) -> pa.Array:
    """Compute correlations from a block's sums. NumPy equivalent of :func:`functions.similarity.correlation`."""
    squared_norm_product = xx * yy
    value = xy / np.sqrt(np.where(squared_norm_product > 0, squared_norm_product, 1))
    return pa.array(
        np.where(np.abs(value) < ZERO_TOLERANCE, 0, np.clip(value, -1, 1)),
        mask=squared_norm_product <= 0,
    )


def _compute_sum_terms(products: pa.Table) -> pa.Table:
    x = products["x"].to_numpy()
    y = products["y"].to_numpy()
    terms = np.ones(len(products), np.int64), x * y, x * x, y * y
    return with_columns(
        products.drop_columns(["x", "y"]), dict(zip(_SUM_COLUMNS, terms))
    )


def _sum_by_pair(terms: pa.Table) -> pa.Table:
    terms, starts, _ = sort_into_runs(terms, PAIR_COLUMNS)
    sums = {
        name: np.add.reduceat(terms[name].to_numpy(), starts) for name in _SUM_COLUMNS
    }
    return with_columns(terms.drop_columns(_SUM_COLUMNS).take(starts), sums)
