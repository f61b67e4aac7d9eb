"""A character n-gram language model built from counts over the whole corpus."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmatch.llm.rows import slice_batch, text_or_empty
from starmatch.plans.settings import BROADCAST_ROWS
from starmatch.plans.staging import scratch_scope, stage

# Four 16-bit characters pack into one 64-bit integer.
NGRAM_ORDER = 4
# The model's alphabet is letters plus this symbol, which represents any sequence of non-letters.
WORD_BOUNDARY = " "
_UNSEEN_CHAR_PROBABILITY = 1e-4

# Either the count of every n-gram of length ``NGRAM_ORDER``, or a staged table from :func:`compute_ngram_statistics`.
type GramCounts = dict[str, int] | DataFrame


def count_ngrams(
    docs: DataFrame, preprocess: Callable[[pa.Array], list[str]]
) -> GramCounts:
    """Count the character n-grams of length ``NGRAM_ORDER`` in all texts after applying ``preprocess``.

    Each task pre-aggregates its counts before the shuffle. No n-grams are pruned: the counts are collected to the
    driver if there are few enough to broadcast, and are returned as a staged statistics table otherwise.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbol_table = build_symbol_table()
        for batch in batches:
            for texts in slice_batch(batch["text"]):
                code_units = symbol_table[
                    np.frombuffer(
                        " ".join(["", *preprocess(texts), ""]).encode("utf-16-le"),
                        np.uint16,
                    )
                ]
                is_letter = code_units != ord(WORD_BOUNDARY)
                ngrams, counts = np.unique(
                    extract_word_ngrams(code_units, is_letter), return_counts=True
                )
                yield pa.record_batch({"gram": ngrams.view(np.int64), "n": counts})

    partial_counts_df = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "gram BIGINT, n BIGINT"
    )
    decoded_ngram = F.decode(
        F.unhex(F.lpad(F.hex("gram"), 4 * NGRAM_ORDER, "0")), "UTF-16BE"
    ).alias("gram")
    with scratch_scope(docs.sparkSession) as results:
        counts_df = stage(
            partial_counts_df.groupBy("gram")
            .agg(F.sum("n").alias("n"))
            .select(decoded_ngram, "n")
        )
        if counts_df.count() <= BROADCAST_ROWS.of(counts_df):
            return dict(zip(*counts_df.toArrow().to_pydict().values()))
        results.append(stage(compute_ngram_statistics(counts_df)))
    return results[0]


def compute_ngram_statistics(counts_df: DataFrame) -> DataFrame:
    """Compute statistics for each n-gram (``run``) of up to ``NGRAM_ORDER`` characters.

    ``n`` is its count, ``followers`` is the number of distinct symbols that follow it, and ``total`` is their total
    count.
    """
    suffixes = F.array(
        *(F.substring("gram", start + 1, NGRAM_ORDER) for start in range(NGRAM_ORDER))
    )
    suffix_counts_df = (
        counts_df.select(F.explode(suffixes).alias("run"), "n")
        .groupBy("run")
        .agg(F.sum("n").alias("n"))
    )
    ngram_df = suffix_counts_df.selectExpr("run", "n", "0L AS total", "0L AS followers")
    context_df = suffix_counts_df.selectExpr(
        "left(run, length(run) - 1)", "0L", "n", "1L"
    )
    return (
        ngram_df.union(context_df)
        .groupBy("run")
        .agg(*(F.sum(name).alias(name) for name in ngram_df.columns[1:]))
    )


def get_backoff_ngrams(ngrams: Iterable[str]) -> set[str]:
    """Return the suffixes and contexts whose statistics are needed to compute the surprisal of ``ngrams``."""
    return {
        ngram[start:end]
        for ngram in ngrams
        for start in range(NGRAM_ORDER)
        for end in (NGRAM_ORDER - 1, NGRAM_ORDER)
    }


def char_to_symbol(character: str) -> str:
    return character if character.isalpha() else WORD_BOUNDARY


def build_symbol_table() -> np.ndarray:
    return np.array(
        [ord(char_to_symbol(chr(code_unit))) for code_unit in range(1 << 16)], np.uint16
    )


def pack_ngrams(ngrams: Iterable[str]) -> np.ndarray:
    return np.frombuffer("".join(ngrams).encode("utf-16-be"), ">u8").astype(np.uint64)


def unpack_ngrams(packed_ngrams: np.ndarray) -> list[str]:
    text = packed_ngrams.astype(">u8").tobytes().decode("utf-16-be")
    return [
        text[start : start + NGRAM_ORDER] for start in range(0, len(text), NGRAM_ORDER)
    ]


def advance_context(context: str, symbol: str) -> str:
    """Return the context after consuming ``symbol``. The context resets at every word boundary."""
    return (
        WORD_BOUNDARY * (NGRAM_ORDER - 1)
        if symbol == WORD_BOUNDARY
        else context[1:] + symbol
    )


def extract_word_ngrams(code_units: np.ndarray, is_letter: np.ndarray) -> np.ndarray:
    """Return one packed n-gram per letter and per word end, left-padding each word with boundary symbols."""
    ngrams = code_units.astype(np.uint64)
    within_word = np.ones(len(code_units), bool)
    for lag in range(1, NGRAM_ORDER):
        within_word &= np.roll(is_letter, lag)
        ngrams |= (
            np.where(within_word, np.roll(code_units, lag), ord(WORD_BOUNDARY)).astype(
                np.uint64
            )
            << 16 * lag
        )
    return ngrams[is_letter | np.roll(is_letter, 1)]


class CharNgramModel:
    """A character n-gram model with Witten-Bell interpolation, built on the counts from :func:`count_ngrams`."""

    def __init__(self, ngram_counts: Mapping[str, int]):
        self._counts = Counter()
        self._totals = Counter()
        self._followers = Counter()
        for ngram, count in ngram_counts.items():
            for start in range(NGRAM_ORDER):
                self._counts[ngram[start:]] += count
        for ngram, count in self._counts.items():
            self._totals[ngram[:-1]] += count
            self._followers[ngram[:-1]] += 1

    @classmethod
    def of_statistics(cls, statistics: pa.Table) -> CharNgramModel:
        """Build a partial model from a subset of the n-gram statistics.

        It matches the full model on every n-gram whose :func:`get_backoff_ngrams` were looked up.
        """
        model = cls({})
        ngrams = statistics["run"].to_pylist()
        model._counts, model._totals, model._followers = (
            Counter(
                {
                    ngram: value
                    for ngram, value in zip(ngrams, statistics[name].to_pylist())
                    if value
                }
            )
            for name in ("n", "total", "followers")
        )
        return model

    def seen_grams(self) -> list[str]:
        return [ngram for ngram in self._counts if len(ngram) == NGRAM_ORDER]

    def lowest_count(self, ngrams: Iterable[str]) -> int:
        """Return the minimum count of ``ngrams``, an upper bound on the frequency of any word containing them all."""
        return min(self._counts[ngram] for ngram in ngrams)

    def surprisal(self, ngram: str) -> float:
        """Return the negative natural log probability of the last character given the preceding ones."""
        probability = _UNSEEN_CHAR_PROBABILITY
        for start in reversed(range(len(ngram))):
            context = ngram[start:-1]
            if num_followers := self._followers[context]:
                probability = (
                    self._counts[ngram[start:]] + num_followers * probability
                ) / (self._totals[context] + num_followers)
        return -math.log(probability)
