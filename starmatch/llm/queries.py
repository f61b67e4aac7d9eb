"""Report queries that run each text operator on a directory of tables with its default parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmatch.llm.byte_bpe import ByteBPE
from starmatch.llm.corpus import (
    BYTE_BPE_FILE,
    PIECE_BPE_FILE,
    read_table,
    small_batches,
    resolve_tokenizer_path,
)
from starmatch.llm.decontamination import find_contamination
from starmatch.llm.hard_negatives import mine_hard_negatives
from starmatch.llm.labels import is_held_out
from starmatch.llm.licenses import scan_licenses
from starmatch.llm.line_rules import apply_line_rules
from starmatch.llm.main_text import extract_main_text
from starmatch.llm.near_duplicates import find_near_duplicates
from starmatch.llm.quality import QualityModel
from starmatch.llm.secrets import (
    BASE_DETECTORS,
    DETECTORS,
    EXAMPLE,
    LIVE,
    WEAK,
    scan_secrets,
)
from starmatch.llm.token_counts import TokenCountCache, TokenizerFile
from starmatch.llm.toxicity import ToxicityModel
from starmatch.llm.warc import (
    PAGE_ID_FIELD,
    base32_sha1,
    get_header_field,
    pages_to_warc_records,
    read_warc,
    write_warc,
)
from starmatch.llm.web_archive import WebArchive
from starmatch.llm.whitening import WhiteningModel
from starmatch.plans.staging import new_scratch_path, scratch_scope, stage

TOXICITY_THRESHOLD = 0.3
CONTEXT_TOKENS = 4_096


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many of each document's words fall in benchmark 13-grams, with the matching items and spans."""
    contamination = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _count(item_ids).alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
        _format_structs(F.col("matches"), "item_id", "start", "end").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the probability that each text is toxic. Labels of ``held_out`` documents are excluded from training."""
    docs = read_table(spark, sf_dir, "documents")
    model = ToxicityModel.fit(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    return model.score(docs).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.array_join("toxic_terms", ",").alias("toxic_terms"),
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a duplicate class, using five-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicates(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "class_id", "is_duplicate"
    )


def license_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the licenses detected in each document, their spans, and the highest template coverage."""
    return scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        _count(F.col("matches")).alias("n_matches"),
        F.array_join("license_ids", ",").alias("licenses"),
        F.zeroifnull(F.array_max("matches.coverage")).alias("coverage"),
        _format_structs(F.col("matches"), "license_id", "start", "end").alias("spans"),
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the secrets detected in each document, by kind and by verdict.

    Each document is treated as a repository and its source as the owner. For base kinds the span covers the full
    match, so an assignment's span runs from the name to the end of the value.
    """
    base_kinds = [detector.kind for detector in BASE_DETECTORS]

    def to_span(secret: Column) -> Column:
        start = F.when(secret.kind.isin(base_kinds), secret.match_start).otherwise(
            secret.start
        )
        rank = F.array_position(
            F.lit([detector.kind for detector in DETECTORS]), secret.kind
        )
        other_fields = (
            secret[field].alias(field) for field in ("kind", "end", "verdict")
        )
        return F.struct(start.alias("start"), rank.alias("rank"), *other_fields)

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    scanned = scan_secrets(read_table(spark, sf_dir, "documents"))
    return scanned.withColumn(
        "secrets", F.sort_array(F.transform("secrets", to_span))
    ).select(
        "doc_id",
        *(
            _count(filter_secrets("kind", kind)).alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(
            _format_structs(
                filter_secrets("kind", *base_kinds), "kind", "start", "end"
            ),
            256,
        ).alias("base_sha256"),
        _format_structs(F.col("secrets"), "kind", "start", "end").alias("spans"),
        *(
            _count(filter_secrets("verdict", verdict)).alias(f"n_{verdict}")
            for verdict in (LIVE, WEAK, EXAMPLE)
        ),
    )


def byte_bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report SHA-256 digests of the token ids and the decoded bytes."""
    tokenizer = ByteBPE.load(resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))
    token_ids = F.col("token_ids")
    with small_batches(spark):
        encoded = tokenizer.encode(
            read_table(spark, sf_dir, "documents").select("doc_id", "text")
        )
        digests = tokenizer.decode(encoded).select(
            "doc_id",
            _count(token_ids).alias("n_tokens"),
            F.sha2(F.array_join(token_ids.cast("array<string>"), " "), 256).alias(
                "ids_sha256"
            ),
            F.sha2("decoded", 256).alias("decoded_sha256"),
        )
        return stage(digests)


def cached_token_counts(
    spark: SparkSession,
    sf_dir: str,
    tokenizer_dir: str | None = None,
    cache: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens. Without a ``cache`` directory, the run starts with an empty cache."""
    tokenizer = TokenizerFile.load(
        resolve_tokenizer_path(PIECE_BPE_FILE, tokenizer_dir)
    )
    count_cache = TokenCountCache(
        cache or new_scratch_path(spark, "token-counts"), tokenizer
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return count_cache.count(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_bytes", "n_tokens", over_limit
    )


def line_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's repetition counts, how much per-source boilerplate was removed, and whether it is kept."""
    return apply_line_rules(read_table(spark, sf_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        _count(F.col("removed_lines")).alias("n_removed_lines"),
        "n_removed_words",
    )


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    articles = extract_main_text(read_table(spark, sf_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the probability that each document is good. Labels of ``held_out`` documents are excluded from training."""
    docs = read_table(spark, sf_dir, "documents")
    model = QualityModel.fit(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    held_out = is_held_out().alias("held_out")
    kept = F.col("accepted").alias("kept")
    return model.score(docs).select(
        "doc_id",
        "score",
        kept,
        "content_score",
        "metadata_score",
        held_out,
        "is_fitted",
    )


def archived_pages(
    spark: SparkSession,
    sf_dir: str,
    files: str | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Write the pages as WARC ``files``, ingest them into a content-addressed ``archive``, and list its captures."""
    web_archive = WebArchive(spark, archive or new_scratch_path(spark, "archive"))
    with scratch_scope(spark):
        warc_dir = write_warc(
            pages_to_warc_records(read_table(spark, sf_dir, "pages")),
            files or new_scratch_path(spark, "warc"),
        )
        web_archive.add(read_warc(spark, warc_dir))
    return web_archive.captures().select(
        get_header_field(PAGE_ID_FIELD).cast("bigint").alias("page_id"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        "record_type",
        get_header_field(PAGE_ID_FIELD, "original_header")
        .cast("bigint")
        .alias("refers_to"),
    )


def training_triples(
    spark: SparkSession, sf_dir: str, anchors: str | None = None
) -> DataFrame:
    """Mine positives and hard negatives for the embeddings matching the SQL predicate ``anchors`` (default: all)."""
    return mine_hard_negatives(
        read_table(spark, sf_dir, "embeddings"), F.expr(anchors or "true")
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply PCA whitening: project the embeddings onto their principal components and scale to unit variance."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return (
        WhiteningModel.fit(embeddings)
        .transform(embeddings)
        .select("vec_id", "whitened")
    )


def _count(values: Column) -> Column:
    return F.size(values).cast("bigint")


def _format_structs(structs: Column, *fields: str) -> Column:
    """Format an array of structs as a string, joining each struct's ``fields`` with colons and the structs with commas."""
    formatted = F.transform(
        structs,
        lambda struct: F.concat_ws(
            ":", *(struct[field].cast("string") for field in fields)
        ),
    )
    return F.array_join(formatted, ",")
