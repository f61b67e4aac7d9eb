"""Helpers for building small test corpora. All prose, junk text, insults and credentials are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from itertools import accumulate, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from starmatch.llm.corpus import SCHEMAS
from starmatch.plans.staging import literal_table

_SYLLABLES = "an be co di el fa gu hi jo ka lu me no pi ra su te vo".split()
WORDS = [
    "the",
    "of",
    "and",
    *("".join(parts) for size in (2, 3) for parts in product(_SYLLABLES, repeat=size)),
]
_CUMULATIVE_WEIGHTS = list(accumulate(1 / rank for rank in range(3, len(WORDS) + 3)))
INSULTS = ["idiot", "moron", "stupid", "loser", "pathetic"]
_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "ARRAY<FLOAT>": pa.list_(pa.float32()),
}


def words(rng: random.Random, count: int) -> list[str]:
    return rng.choices(WORDS, cum_weights=_CUMULATIVE_WEIGHTS, k=count)


def prose(rng: random.Random, count: int) -> str:
    """Generate ``count`` random words grouped into sentences, with occasional line breaks."""
    sampled_words = words(rng, count)
    sentences = (
        " ".join(sampled_words[start : start + 12]).capitalize()
        for start in range(0, count, 12)
    )
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


def junk(rng: random.Random, count: int) -> str:
    sampled_words = words(rng, count)
    repeated_words = [word for word in sampled_words[: count // 10] for _ in range(10)]
    return rng.choice(
        [
            " | ".join(sampled_words),
            "$$$ ".join(sampled_words),
            "!! ".join(sampled_words).upper(),
            " ".join(repeated_words),
        ]
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = rng.choice(WORDS)
    return " ".join(tokens)


def make_document_rows(
    texts: Sequence[str | None], sources: Sequence[str | None] = ("web",)
) -> list[tuple]:
    """Build document rows with sequential ids starting at 0, assigning ``sources`` round-robin."""
    return [
        (doc_id, text, "en", sources[doc_id % len(sources)], len(text or ""))
        for doc_id, text in enumerate(texts)
    ]


def make_documents_df(
    spark: SparkSession, texts: Sequence[str | None], sources: Sequence = ("web",)
) -> DataFrame:
    return make_table_df(spark, "documents", make_document_rows(texts, sources))


def make_table_df(spark: SparkSession, name: str, rows: Sequence[tuple]) -> DataFrame:
    return literal_table(spark, list(rows), SCHEMAS[name]).coalesce(2)


def write_corpus(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every corpus table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema_ddl in SCHEMAS.items():
        schema = pa.schema(
            {
                column: _ARROW_TYPES[sql_type]
                for column, sql_type in map(str.split, schema_ddl.split(", "))
            }
        )
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[Row]:
    return sorted(df.collect(), key=lambda row: row[key])
