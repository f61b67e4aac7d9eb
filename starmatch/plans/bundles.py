"""Process blocks of rows that are shuffled in a compressed columnar format.

A row of a few numeric columns takes 25 to 40 bytes in a Spark shuffle. To reduce this, each task packs its rows for a
block into one *bundle*, at a few bytes per row. Spark shuffles the bundles, and one task processes each block as Arrow
tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from starmatch.plans.arrow_tables import join_tables, sort_table, with_columns
from starmatch.plans.packing import pack, unpack

# A table and the destination block id of each row.
PartitionedRows = tuple[pa.Table, np.ndarray]

_BUNDLE_SCHEMA = pa.schema(
    {"block": pa.int32(), "tag": pa.int32(), "data": pa.binary()}
)
_BUFFER_BYTES = 64 << 20
_BATCH_ROWS = 50_000


@dataclass(frozen=True)
class BlockedTables:
    """One table per entry in ``schemas``, partitioned into ``count`` blocks. Callers must ensure no block is too large.

    Per-block functions receive the block id and that block's partition of each table. They are also called once on
    empty tables to infer the output schema.
    """

    parts: DataFrame
    count: int
    schemas: tuple[pa.Schema, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        count: int,
        partitioner: Callable[[pa.Table], PartitionedRows],
    ) -> BlockedTables:
        """Partition ``df`` into ``count`` blocks by applying ``partitioner`` to one chunk of rows at a time."""
        schema = to_arrow_schema(df.schema.toNullable())

        def partition_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _serialize_blocks(0, *partitioner(chunk.cast(schema)))
                for chunk in _buffer_batches(batches)
            )

        return cls(
            df.mapInArrow(partition_batches, from_arrow_schema(_BUNDLE_SCHEMA)),
            count,
            (partitioner(schema.empty_table())[0].schema,),
        )

    @classmethod
    def by(cls, df: DataFrame, count: int, *keys: str) -> BlockedTables:
        """Partition ``df`` by integer ``keys`` using :func:`hash_partition`."""
        return cls.of(
            df,
            count,
            lambda chunk: hash_partition(sort_table(chunk, keys[0]), count, *keys),
        )

    def beside(self, other: BlockedTables) -> BlockedTables:
        """Cogroup these tables with those of ``other``, in that order. Both must have the same number of blocks."""
        retagged_parts = other.parts.withColumn("tag", F.col("tag") + len(self.schemas))
        return BlockedTables(
            self.parts.union(retagged_parts), self.count, self.schemas + other.schemas
        )

    def apply(self, func: Callable[..., pa.Table]) -> DataFrame:
        """Apply ``func`` to each block and return the results as a DataFrame."""
        schema = from_arrow_schema(self._try(func).schema)
        return self._each_block(
            lambda *args: func(*args).to_batches(_BATCH_ROWS), schema
        )

    def forward(
        self, func: Callable[..., Sequence[PartitionedRows]], count: int
    ) -> BlockedTables:
        """Apply ``func`` to each block and repartition its output tables into ``count`` new blocks."""

        def repartition_block(
            block_id: int, *tables: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            return (
                _serialize_blocks(tag, *result)
                for tag, result in enumerate(func(block_id, *tables))
            )

        schemas = tuple(table.schema for table, _ in self._try(func))
        return BlockedTables(
            self._each_block(repartition_block, from_arrow_schema(_BUNDLE_SCHEMA)),
            count,
            schemas,
        )

    def fetch(
        self,
        request_fn: Callable[..., PartitionedRows],
        source: BlockedTables,
        lookup_fn: Callable[..., pa.Table],
    ) -> BlockedTables:
        """For each block, look up the keys from ``request_fn`` in the tables that ``lookup_fn`` builds from ``source``."""

        def build_requests(block_id: int, *tables: pa.Table) -> list[PartitionedRows]:
            keys, source_block_ids = request_fn(block_id, *tables)
            return [
                (
                    with_columns(keys, {"_asker": np.full(len(keys), block_id)}),
                    source_block_ids,
                )
            ]

        def build_responses(
            block_id: int, requests: pa.Table, *tables: pa.Table
        ) -> list[PartitionedRows]:
            matches = join_tables(
                lookup_fn(block_id, *tables), requests, requests.column_names[:-1]
            )
            return [(matches.drop_columns("_asker"), matches["_asker"].to_numpy())]

        return (
            self.forward(build_requests, source.count)
            .beside(source)
            .forward(build_responses, self.count)
        )

    def _try[T](self, func: Callable[..., T]) -> T:
        return func(0, *(schema.empty_table() for schema in self.schemas))

    def _each_block(
        self, func: Callable[..., Iterable[pa.RecordBatch]], schema: StructType
    ) -> DataFrame:
        schemas = self.schemas

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block_id = None
            batches_by_tag = [[] for _ in schemas]
            for batch in batches:
                for block_id, tag, data in zip(
                    *(column.to_pylist() for column in batch.columns)
                ):
                    batches_by_tag[tag].append(unpack(data, schemas[tag]))
            if block_id is not None:
                tables = [
                    pa.Table.from_batches(
                        batches_by_tag.pop(0), table_schema
                    ).combine_chunks()
                    for table_schema in schemas
                ]
                yield from func(block_id, *tables)

        return self.parts.repartitionById(self.count, "block").mapInArrow(
            process_partition, schema
        )


def hash_partition(table: pa.Table, count: int, *keys: str) -> PartitionedRows:
    """Distribute rows evenly across ``count`` blocks by hashing the integer ``keys``."""
    hashes = np.zeros(len(table), np.uint64)
    for key in keys:
        hashes = (hashes ^ table[key].to_numpy().astype(np.uint64)) * np.uint64(
            0x9E3779B97F4A7C15
        )
        hashes = (hashes ^ hashes >> 32) * np.uint64(0xBF58476D1CE4E5B9)
        hashes ^= hashes >> 29
    return table, (hashes % count).astype(np.int32)


def _serialize_blocks(
    tag: int, table: pa.Table, block_ids: np.ndarray
) -> pa.RecordBatch:
    sort_indices = np.argsort(
        block_ids.astype(np.min_scalar_type(block_ids.max(initial=0))), kind="stable"
    )
    sizes = np.bincount(block_ids)
    nonempty_blocks = np.flatnonzero(sizes)
    offsets = np.cumsum(sizes) - sizes
    batch = pa.record_batch(
        [column.combine_chunks().take(sort_indices) for column in table.columns],
        schema=table.schema,
    )
    payloads = [
        pack(batch.slice(offsets[block_id], sizes[block_id]))
        for block_id in nonempty_blocks
    ]
    return pa.record_batch(
        [nonempty_blocks.astype(np.int32), [tag] * len(payloads), payloads],
        schema=_BUNDLE_SCHEMA,
    )


def _buffer_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BUFFER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
