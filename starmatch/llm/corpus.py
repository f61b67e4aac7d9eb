"""Helpers for reading the corpus tables (one Parquet file or directory each) and locating tokenizer files."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# The columns that the jobs read; a table may have more.
SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "benchmark": "item_id BIGINT, text STRING",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}
DOCUMENT_COLUMNS = [column.split()[0] for column in SCHEMAS["documents"].split(", ")]

BYTE_BPE_FILE = "byte_bpe_50k.tiktoken"
PIECE_BPE_FILE = "piece_bpe_32k.model"

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB unless already configured, because each task holds several copies of a batch."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "8m")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Default to small Arrow batches inside the context, and restore the session config on exit."""
    was_unset = spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None
    set_default_arrow_batch_size(spark)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_ARROW_BATCH_BYTES_KEY)


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / filename
