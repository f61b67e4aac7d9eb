"""Deobfuscate a text column using a character n-gram model of any size.

A model that is measured to be small is shipped to every task. A larger one stays a DataFrame: the distinct texts are
hash-partitioned into blocks, and each block is joined with only the n-gram counts that its lattices can look up. Both
strategies produce the same output.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from starmatch.llm.character_model import CharNgramModel, GramCounts, get_backoff_ngrams
from starmatch.llm.deobfuscation import Deobfuscator, stretch_grams
from starmatch.llm.insertions import DecodedText, collect_insertion_ngrams
from starmatch.llm.rows import (
    SLICE_BYTES,
    add_struct_fields,
    attach,
    sliced_arrow_udf,
    text_or_empty,
)
from starmatch.plans.staging import stage, stage_result

# Size of a typical narrow row, used to convert a row's size in bytes to its broadcast cost.
_NARROW_ROW_BYTES = 32


def add_restored_text_fields(
    docs: DataFrame,
    ngrams: GramCounts,
    extract: Callable[[list[DecodedText]], list[tuple]],
    fields: str,
    column: str = "text",
) -> DataFrame:
    """Add the ``fields`` that ``extract`` computes from each restored text, replacing columns of the same name."""

    def make_batch_fn() -> Callable[[pa.Array], list[tuple]]:
        deobfuscator = Deobfuscator(ngrams)
        return lambda texts: extract(
            deobfuscator.decode_insertions(deobfuscator.decode_stretches(texts))
        )

    def decode_and_extract(deobfuscator: Deobfuscator, texts: pa.Array) -> list[tuple]:
        return extract(deobfuscator.decode_insertions(texts.to_pylist()))

    text = text_or_empty(column)
    if isinstance(ngrams, dict):
        return add_struct_fields(docs, sliced_arrow_udf(make_batch_fn, fields)(text))
    join_key = F.unhex(F.sha2(text, 256))
    fields_type = f"STRUCT<{fields}>"

    def build_lookup() -> DataFrame:
        n_blocks = (
            1
            + docs.agg(F.zeroifnull(F.sum(F.octet_length(text)))).first()[0]
            // SLICE_BYTES
        )
        texts = docs.select(join_key.alias("key"), text.alias("value")).distinct()
        blocks = stage(
            texts.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(n_blocks)))
        )
        blocks = stage(
            _decode_blocks(
                blocks, ngrams, stretch_grams, Deobfuscator.decode_stretches, "STRING"
            )
        )
        results = _decode_blocks(
            blocks,
            ngrams,
            lambda texts: collect_insertion_ngrams(texts.to_pylist()),
            decode_and_extract,
            fields_type,
        )
        return results.select("key", "value.*")

    lookup_df = stage_result(docs.sparkSession, build_lookup)
    return attach(
        docs,
        join_key,
        lookup_df,
        F.octet_length(F.to_json(F.struct("*"))) / _NARROW_ROW_BYTES,
    )


def _decode_blocks(
    blocks: DataFrame,
    ngram_stats: DataFrame,
    get_required_ngrams: Callable[[pa.Array], set[str]],
    decode: Callable[[Deobfuscator, pa.Array], list],
    result_type: str,
) -> DataFrame:
    """Apply ``decode`` to the ``value`` column of the staged ``blocks``, one block at a time."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def list_block_ngrams(block: pa.Table) -> pa.Table:
        ngrams = pa.array(
            list(
                get_backoff_ngrams(get_required_ngrams(block["value"].combine_chunks()))
            ),
            pa.string(),
        )
        return pa.table(
            {"block": pa.repeat(block["block"][0], len(ngrams)), "run": ngrams}
        )

    def decode_block(block: pa.Table, stats: pa.Table) -> pa.Table:
        values = decode(
            Deobfuscator(CharNgramModel.of_statistics(stats)),
            block["value"].combine_chunks(),
        )
        return block.select(["key", "block"]).append_column(
            "value", pa.array(values, arrow_type)
        )

    by_block = blocks.groupBy("block")
    block_stats = stage(
        by_block.applyInArrow(list_block_ngrams, "block BIGINT, run STRING").join(
            ngram_stats, "run"
        )
    )
    schema = f"key BINARY, block BIGINT, value {result_type}"
    return by_block.cogroup(block_stats.groupBy("block")).applyInArrow(
        decode_block, schema
    )
