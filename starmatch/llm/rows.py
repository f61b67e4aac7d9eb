"""Helpers for adding columns to document DataFrames, regardless of the rest of their schema."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from starmatch.plans.joins import broadcast_if_small

# Replaces a null id in a row key, so that it sorts after every real id.
NULL_ID_SENTINEL = 2**63 - 1
# Maximum number of bytes of an Arrow batch to convert to Python objects at a time.
SLICE_BYTES = 1 << 20


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def row_key(*extra_columns: str) -> Column:
    """Build a compact key that sorts by ``doc_id``. Rows with equal ids are distinguished by text and ``extra_columns``."""
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_SENTINEL))
    return F.struct(
        doc_id.alias("id"),
        F.xxhash64(text_or_empty(), *extra_columns).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` or a nested lambda references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def add_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing columns of the same name.

    The struct goes through ``explode`` so that Spark does not re-evaluate it for a filter on one of its fields.
    """
    temp_name = unique_column_name(df, "fields")
    nested_df = df.withColumn(temp_name, F.explode(F.array(struct_col)))
    return (
        nested_df.drop(*nested_df.schema[temp_name].dataType.names)
        .select("*", f"{temp_name}.*")
        .drop(temp_name)
    )


def attach(
    docs: DataFrame, key: Column, lookup_df: DataFrame, row_cost: Column | None = None
) -> DataFrame:
    """Left join ``lookup_df``, a staged table with at most one row per ``key``. Unmatched rows get nulls."""
    key_name = unique_column_name(docs, "key")
    right_df = broadcast_if_small(lookup_df, row_cost).withColumnRenamed(
        "key", key_name
    )
    return (
        docs.withColumn(key_name, key)
        .drop(*lookup_df.drop("key").columns)
        .join(right_df, key_name, "left")
        .drop(key_name)
    )


def slice_batch[T: (pa.Array, pa.RecordBatch)](
    batch: T, max_bytes: int = SLICE_BYTES
) -> Iterator[T]:
    """Split a batch into consecutive slices, each at most ``max_bytes`` in size or a single row."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        half = len(batch) // 2
        yield from slice_batch(batch.slice(0, half), max_bytes)
        yield from slice_batch(batch.slice(half), max_bytes)
    elif len(batch):
        yield batch


def sliced_arrow_udf(
    make_batch_fn: Callable[[], Callable[[pa.Array], Any]], result_type: str
) -> Callable[[Column], Column]:
    """Create a single-column Arrow UDF. Each task calls ``make_batch_fn`` once and applies the result to each slice."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            for batch_slice in slice_batch(batch):
                yield pa.array(batch_fn(batch_slice), arrow_type)

    return F.arrow_udf(apply, spark_type)


def make_elementwise(function: Callable[[Any], Any]) -> Callable[[pa.Array], list]:
    return lambda values: [function(value) for value in values.to_pylist()]


def elementwise_udf(
    function: Callable[[Any], Any], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``function`` to each value of one column. Structs are passed as dicts."""
    return sliced_arrow_udf(lambda: make_elementwise(function), result_type)


def bounded_sample(df: DataFrame, size: int, key: Column) -> DataFrame:
    """Sample up to ``size`` rows, taking those with the lowest ``key`` hashes. ``df`` is scanned twice."""
    key_hash = F.xxhash64(key)
    # Pre-filter on the hash so that each task does not contribute ``size`` rows of its own to the global top-k.
    fraction = min(1.0, (2 * size + 100) / max(df.count(), 1))
    return (
        df.where(key_hash < min(int(fraction * 2**64) - 2**63, NULL_ID_SENTINEL))
        .orderBy(key_hash)
        .limit(size)
    )
