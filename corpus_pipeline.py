"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, secret redaction and tokenization.

Each stage consumes the full output of the previous one and is written as Parquet to the shared checkpoint directory
before the next one reads it, so losing an executor costs at most part of one stage. All stages except the last return
exactly the columns of ``documents``. Stages accept nulls in any column, texts of any length and empty tables. Duplicate
rows are processed identically, and only the deduplication stage removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmatch.llm.byte_bpe import ByteBPE
from starmatch.llm.corpus import (
    BYTE_BPE_FILE,
    DOCUMENT_COLUMNS,
    set_default_arrow_batch_size,
    read_table,
    small_batches,
    resolve_tokenizer_path,
)
from starmatch.llm.decontamination import find_contamination
from starmatch.llm.near_duplicates import drop_near_duplicates
from starmatch.llm.quality import QualityModel
from starmatch.llm.secrets import redact_secrets, scan_secrets
from starmatch.plans.staging import IterationStager


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank documents and those rejected by the co-trained quality classifier.

    Without usable ``labels``, only blank documents are dropped.
    """
    model = QualityModel.fit(docs, read_table(spark, sf_dir, "labels"))
    return model.score(docs).filter("accepted").select(DOCUMENT_COLUMNS)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates. Null ids sort last."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in passages matching ``benchmark``. Blank documents are kept."""
    contamination_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return contamination_df.filter("NOT contaminated").select(DOCUMENT_COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets and update ``n_chars`` to match the redacted text.

    Widely copied example secrets get a different mask. No documents are dropped.
    """
    redacted_df = redact_secrets(scan_secrets(docs))
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids``. ``text`` is replaced by the decoded tokens, so null becomes an empty string.

    The caller writes the result, so outside :func:`run` the small Arrow batch size stays set on the session.
    """
    set_default_arrow_batch_size(spark)
    tokenizer = ByteBPE.load(resolve_tokenizer_path(BYTE_BPE_FILE))
    encoded_df = tokenizer.encode(docs.select(DOCUMENT_COLUMNS))
    decoded_df = tokenizer.decode(encoded_df).withColumn(
        "text", F.col("decoded").cast("string")
    )
    return decoded_df.select(
        *DOCUMENT_COLUMNS,
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_copy),
    ("decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's checkpoint is released once the next one is written."""
    docs = read_table(spark, sf_dir, "documents")
    stager = IterationStager()
    with small_batches(spark):
        for _, transform in STAGES:
            docs = stager.stage(transform(spark, docs, sf_dir))
    return docs
