"""Helpers for sorting, grouping and joining in-memory Arrow tables within a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sort_into_runs(
    table: pa.Table, keys: Sequence[str], order: Sequence[str] = ()
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the table sorted by ``keys`` and then ``order``, and the offset and length of each run of equal keys."""
    table = sort_table(table, *keys, *order)
    is_run_start = np.arange(len(table)) == 0
    for key in keys if len(table) > 1 else ():
        is_run_start[1:] |= pc.not_equal(table[key][1:], table[key][:-1]).to_numpy()
    run_starts = np.flatnonzero(is_run_start)
    return table, run_starts, np.diff(run_starts, append=len(table))


def sort_table(table: pa.Table, *sort_keys: str) -> pa.Table:
    return table.combine_chunks().sort_by(
        [(key, "ascending") for key in sort_keys], null_placement="at_start"
    )


def join_tables(
    left: pa.Table, right: pa.Table, keys: Sequence[str], how: str = "inner"
) -> pa.Table:
    return left.join(
        right, list(keys), join_type=how, use_threads=False
    ).combine_chunks()


def with_columns(
    table: pa.Table, columns: Mapping[str, np.ndarray | pa.Array | pa.ChunkedArray]
) -> pa.Table:
    return pa.table(dict(zip(table.column_names, table.columns)) | dict(columns))
