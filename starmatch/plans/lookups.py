"""Lookup joins against tables too large to broadcast, with both sides shuffled as Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from starmatch.plans.arrow_tables import join_tables, sort_table, with_columns
from starmatch.plans.bundles import BlockedTables, PartitionedRows
from starmatch.plans.settings import BROADCAST_ROWS, task_count

# Memory cost of a row containing IDs or a vector, relative to a narrow row.
_ROW_COST = 8
# Sample size for hot key detection: approximate rows per block, and the overall limit.
_SAMPLED_BLOCK_ROWS = 200
_SAMPLED_ROWS = 1_000_000
# A key is hot if its rows would fill more than this fraction of a block.
_HOT_KEY_SHARE = 0.25


class Lookup(NamedTuple):
    """A lookup ``table`` that is unique on ``keys``, which must be string or integer columns."""

    table: DataFrame
    keys: list[str]


def join_lookups(
    rows: DataFrame,
    lookups: Sequence[Lookup],
    num_lookup_rows: int | None = None,
    join_fn: Callable[..., DataFrame] = DataFrame.join,
) -> DataFrame:
    """Left-join ``rows`` with each lookup table. The output column order is unspecified.

    ``rows`` should be staged or cheap to recompute. The tables are counted unless ``num_lookup_rows`` gives an upper
    bound on their total row count. Small tables are joined with ``join_fn``. Otherwise, rows with a hot key (including
    null) are salted across all blocks, and the matching lookup row is replicated to each block.
    """
    if _supports_block_join(rows, lookups):
        if num_lookup_rows is None:
            num_lookup_rows = reduce(
                DataFrame.union, (table.select(F.lit(1)) for table, _ in lookups)
            ).count()
        if num_lookup_rows * _ROW_COST > BROADCAST_ROWS.of(rows):
            return _join_in_blocks(rows, lookups, num_lookup_rows)
    return reduce(lambda acc, lookup: join_fn(acc, *lookup, "left"), lookups, rows)


def _supports_block_join(rows: DataFrame, lookups: Sequence[Lookup]) -> bool:
    """Check that ``rows`` is a batch DataFrame that round-trips through Arrow, and that equal keys hash equally."""
    column_types = {field.name: field.dataType for field in rows.schema}
    return (
        not rows.isStreaming
        and all(
            isinstance(data_type, (BooleanType, NumericType))
            or data_type == StringType()
            for data_type in column_types.values()
        )
        and all(
            column_types.get(key) == table.schema[key].dataType
            for table, keys in lookups
            for key in keys
        )
    )


def _join_in_blocks(
    rows: DataFrame, lookups: Sequence[Lookup], num_lookup_rows: int
) -> DataFrame:
    num_rows = rows.count()
    num_blocks = task_count(rows, (num_rows + num_lookup_rows) * _ROW_COST)
    key_hashes = {
        f"_block_{index}": F.xxhash64(*keys) for index, (_, keys) in enumerate(lookups)
    }
    sample_fraction = min(
        num_blocks * _SAMPLED_BLOCK_ROWS, _SAMPLED_ROWS, num_rows
    ) / max(num_rows, 1)
    sample = (
        rows.withColumns(key_hashes)
        .select(*key_hashes)
        .sample(fraction=sample_fraction, seed=0)
        .toArrow()
    )

    def to_block_id(hash_col: Column) -> Column:
        return F.pmod(hash_col, F.lit(num_blocks)).cast("int")

    routes, steps = {}, []
    for (route, key_hash), (table, keys) in zip(key_hashes.items(), lookups):
        unique_hashes, counts = np.unique(sample[route].to_numpy(), return_counts=True)
        is_hot = key_hash.isin(
            unique_hashes[counts * num_blocks > len(sample) * _HOT_KEY_SHARE].tolist()
        )
        # Salt hot keys with a hash of the whole row so that task retries are deterministic.
        routes[route] = to_block_id(
            F.when(is_hot, F.xxhash64(*rows.columns)).otherwise(key_hash)
        )
        target_blocks = F.when(
            is_hot, F.sequence(F.lit(0), F.lit(num_blocks - 1))
        ).otherwise(F.array(to_block_id(key_hash)))
        send = partial(_route_rows, route=route, key=keys[0])
        steps.append(
            (
                send,
                BlockedTables.of(
                    table.withColumn(route, F.explode(target_blocks)), num_blocks, send
                ),
                keys,
            )
        )

    blocks, match = None, None
    for send, lookup_blocks, keys in steps:
        forward_fn = partial(_join_and_route, match=match, send=send)
        probe_blocks = (
            BlockedTables.of(rows.withColumns(routes), num_blocks, send)
            if blocks is None
            else blocks.forward(forward_fn, num_blocks)
        )
        blocks = probe_blocks.beside(lookup_blocks)
        match = partial(_join_block, keys=keys)
    return blocks.apply(match)


def _route_rows(rows: pa.Table, route: str, key: str) -> PartitionedRows:
    rows = sort_table(rows, key)
    return rows.drop_columns(route), rows[route].to_numpy()


def _join_and_route(
    *block: object,
    match: Callable[..., pa.Table],
    send: Callable[[pa.Table], PartitionedRows],
) -> list[PartitionedRows]:
    return [send(match(*block))]


def _join_block(_: int, rows: pa.Table, table: pa.Table, keys: list[str]) -> pa.Table:
    """Left-join only the keys, then gather the rows by index, because Arrow joins do not support list columns."""
    sides = {"_row": rows, "_match": table}
    indexed_keys = (
        with_columns(side.select(keys), {name: np.arange(len(side))})
        for name, side in sides.items()
    )
    indices = join_tables(*indexed_keys, keys, "left outer")
    matches = table.drop_columns(keys).take(indices["_match"])
    return with_columns(
        rows.take(indices["_row"]), dict(zip(matches.column_names, matches.columns))
    )
