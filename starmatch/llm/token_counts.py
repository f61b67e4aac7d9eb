"""Count tokens with a persistent cache, so that each distinct text is tokenized once, within and across runs."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from importlib.metadata import version
from pathlib import Path

import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmatch.filesystem import StoragePath
from starmatch.llm.rows import (
    make_elementwise,
    row_key,
    sliced_arrow_udf,
    unique_column_name,
    text_or_empty,
)
from starmatch.plans.joins import broadcast_if_small, join_totals
from starmatch.plans.staging import scratch_scope, stage

_CACHE_SCHEMA = "content BINARY, n_tokens BIGINT"
# The library that loads each tokenizer file format.
_LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}
# SentencePiece's whitespace marker.
_SENTENCEPIECE_SPACE = "▁"
_REMEMBERED_WORDS = 1 << 18
_REMEMBERED_LENGTH = 100


@dataclass(frozen=True)
class TokenizerFile:
    """The raw bytes of a tokenizer file, which are shipped to the executors."""

    library: str
    content: bytes

    @classmethod
    def load(cls, path: str | Path) -> TokenizerFile:
        path = Path(path)
        if path.suffix not in _LIBRARY_BY_EXTENSION:
            raise ValueError(
                f"A tokenizer file must end in {' or '.join(_LIBRARY_BY_EXTENSION)}: {path}"
            )
        return cls(_LIBRARY_BY_EXTENSION[path.suffix], path.read_bytes())

    @property
    def digest(self) -> str:
        """Hash of the file content and library version, so that a change to either invalidates the cached counts."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.content
        ).hexdigest()

    def counter(self) -> Callable[[str], int]:
        """Return a function that counts a text's tokens, without added special tokens, truncation or padding."""
        if self.library == "sentencepiece":
            return _make_sentencepiece_counter(self.content)
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@dataclass(frozen=True)
class TokenCountCache:
    """Token counts stored under ``folder``, keyed by content digest and partitioned by tokenizer digest.

    ``normalize`` produces the content that is hashed and tokenized. By default the text is used as is, with null
    treated as empty, since any other change would alter the counts. The cache is append-only. Concurrent or retried
    runs may write duplicate counts, which is harmless.
    """

    folder: str
    tokenizer: TokenizerFile
    normalize: Callable[[Column], Column] | None = None

    def count(self, docs: DataFrame) -> DataFrame:
        """Cache any missing counts, then add ``n_bytes``, the text's size in UTF-8, and ``n_tokens``.

        Both are 0 for null and empty texts. Ids may be null or duplicated, duplicate rows are preserved, and existing
        columns with these names are replaced. Texts are never truncated, and empty input returns no rows.
        """
        self.add_missing(docs)
        join_key = unique_column_name(docs, "content")
        counts = self.stored(docs.sparkSession).groupBy(
            F.col("content").alias(join_key)
        )
        n_bytes = F.octet_length(text_or_empty()).cast("bigint")
        keyed_df = docs.drop("n_tokens").withColumns(
            {"n_bytes": n_bytes, join_key: self._digest()}
        )
        return join_totals(
            keyed_df, counts.agg(F.min("n_tokens").alias("n_tokens")), join_key, "left"
        ).drop(join_key)

    def add_missing(self, docs: DataFrame) -> int:
        """Tokenize one document per uncached content digest, append the counts, and return the number of cache misses."""
        spark = docs.sparkSession
        tokenizer = self.tokenizer
        row_hash = F.xxhash64(row_key())
        with scratch_scope(spark):
            distinct_contents = docs.groupBy(self._digest().alias("content")).agg(
                F.min(row_hash).alias("row")
            )
            misses = stage(
                distinct_contents.join(self.stored(spark), "content", "anti").select(
                    "row"
                )
            )
            if n_misses := misses.count():
                texts = docs.select(row_hash.alias("row"), "text").join(
                    broadcast_if_small(misses), "row", "semi"
                )
                n_tokens = sliced_arrow_udf(
                    lambda: make_elementwise(tokenizer.counter()), "BIGINT"
                )(self._content())
                counts = texts.select(
                    self._digest().alias("content"), n_tokens.alias("n_tokens")
                )
                counts.distinct().write.mode("append").parquet(self._partition)
        return n_misses

    def stored(self, spark: SparkSession) -> DataFrame:
        """Read the cached ``content`` digests and ``n_tokens`` for this tokenizer."""
        if not StoragePath(spark, self._partition).exists():
            return spark.sql("SELECT X'' AS content, 0L AS n_tokens WHERE false")
        return spark.read.schema(_CACHE_SCHEMA).parquet(self._partition)

    @property
    def _partition(self) -> str:
        return f"{self.folder}/tokenizer={self.tokenizer.digest}"

    def _content(self) -> Column:
        return (
            F.coalesce(self.normalize(text_or_empty()), F.lit(""))
            if self.normalize
            else text_or_empty()
        )

    def _digest(self) -> Column:
        return F.unhex(F.sha2(self._content(), 256))


def _make_sentencepiece_counter(model: bytes) -> Callable[[str], int]:
    """Build a token counter that uses a per-word LRU cache if the model is guaranteed to tokenize words independently."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def count_uncached(text: str) -> int:
        return len(processor.encode(text))

    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    has_multiword_pieces = any(
        _SENTENCEPIECE_SPACE in piece.lstrip(_SENTENCEPIECE_SPACE) for piece in pieces
    )
    if has_multiword_pieces or _SENTENCEPIECE_SPACE not in pieces:
        return count_uncached
    count_cached = lru_cache(_REMEMBERED_WORDS)(count_uncached)
    # Splitting drops the first space before a word, and the model restores it by prepending a space to every input.
    split_words = re.compile(f" (?<=[^ {_SENTENCEPIECE_SPACE}] )(?=.)", re.DOTALL).split

    def count_tokens(text: str) -> int:
        is_normalized = processor.normalize(
            text
        ) == _SENTENCEPIECE_SPACE + text.replace(" ", _SENTENCEPIECE_SPACE)
        if (
            is_normalized
            and max(map(len, words := split_words(text))) <= _REMEMBERED_LENGTH
        ):
            return sum(map(count_cached, words))
        return count_uncached(text)

    return count_tokens
