"""Scan documents against a table of patterns, such as benchmark items or license templates."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmatch.llm.rows import (
    add_struct_fields,
    attach,
    make_elementwise,
    row_key,
    sliced_arrow_udf,
    text_or_empty,
)
from starmatch.plans.staging import stage, stage_result

# Takes (name, text) patterns and returns a function that maps a text to its word count and matches.
ScannerFactory = Callable[[list[tuple]], Callable[[str], tuple[int, list[tuple]]]]


def scan_for_patterns(
    docs: DataFrame,
    patterns: DataFrame,
    scanner_factory: ScannerFactory,
    match_type: str,
    max_bytes: int,
) -> DataFrame:
    """Add ``n_words`` and the sorted ``matches`` against ``patterns``, a table with ``name`` and ``text`` columns.

    The patterns are shipped to the executors, so their size is checked first. Up to ``max_bytes`` they are scanned in
    a single pass with no shuffle. A larger table is split into blocks of that size and scanned in one pass per block,
    with the same result.
    """
    patterns = patterns.select("name", "text").filter("text != ''").distinct()
    num_blocks = _compute_block_count(patterns, max_bytes)

    def scan_block(block_id: int) -> Column:
        block_patterns = [
            tuple(row)
            for row in patterns.filter(
                _pattern_block_id(num_blocks) == block_id
            ).collect()
        ]
        result_type = f"n_words BIGINT, matches ARRAY<STRUCT<{match_type}>>"
        return sliced_arrow_udf(
            lambda: make_elementwise(scanner_factory(block_patterns)), result_type
        )(text_or_empty())

    def scan_all_blocks() -> DataFrame:
        block_results = [
            stage(
                docs.select(row_key().alias("key"), scan_block(block_id).alias("found"))
            )
            for block_id in range(num_blocks)
        ]
        matches = F.array_distinct(F.flatten(F.collect_set("found.matches")))
        by_document = reduce(DataFrame.union, block_results).groupBy("key")
        return by_document.agg(
            F.max("found.n_words").alias("n_words"), matches.alias("matches")
        )

    if num_blocks == 1:
        scanned = add_struct_fields(docs, scan_block(0))
    else:
        scanned = attach(
            docs,
            row_key(),
            stage_result(docs.sparkSession, scan_all_blocks),
            1 + F.size("matches"),
        )
    return scanned.withColumn("matches", F.sort_array("matches"))


def _pattern_block_id(count: int) -> Column:
    return F.pmod(F.xxhash64("name", "text"), F.lit(count))


def _compute_block_count(patterns: DataFrame, max_bytes: int) -> int:
    """Return a block count such that no block exceeds ``max_bytes`` by more than its longest pattern."""
    pattern_bytes = F.octet_length("text")
    num_blocks = 1
    while True:
        block_sizes = patterns.groupBy(_pattern_block_id(num_blocks)).agg(
            (F.sum(pattern_bytes) - F.max(pattern_bytes)).alias("bytes")
        )
        largest_block_bytes = block_sizes.agg(F.max("bytes")).first()[0] or 0
        if largest_block_bytes <= max_bytes:
            return num_blocks
        num_blocks = num_blocks * largest_block_bytes // max_bytes + 1
