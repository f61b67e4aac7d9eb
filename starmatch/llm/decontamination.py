"""Detect passages from benchmark questions and answers in training documents.

The normalized benchmark is indexed in an Aho-Corasick automaton, and each text is scanned once. Indexing every 13-word
window would store each word 13 times, so each item is instead split into non-overlapping 7-word anchors. Any 13
consecutive words contain a complete anchor, so comparing the words around each anchor match finds exactly the matching
windows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmatch.llm.pattern_scan import scan_for_patterns
from starmatch.llm.words import word_spans, words_of


@dataclass(frozen=True)
class ContaminationParams:
    # Number of consecutive words from an item that count as a match. Shorter items must match in full.
    window: int = 13
    # A document is contaminated if matches cover at least this percentage of its words.
    min_percent: int = 5
    # Maximum bytes of benchmark text per automaton. The automaton needs about 50 times as much memory in each task.
    max_automaton_bytes: int = 4 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    params: ContaminationParams = ContaminationParams(),
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark``, which has an ``item_id`` and the ``text_columns``.

    ``matches`` lists the merged matching spans per item: ``first_word`` and ``end_word``, ``start`` and ``end`` in
    code points of the original text (ends are exclusive), and ``item_id``. ``n_hit`` is how many of the ``n_words``
    are covered by a match, ``item_ids`` lists the distinct matched items, and ``contaminated`` flags the document.

    Null and empty texts have no words and are not contaminated. Each text column of an item, such as its question or
    answer, is matched independently. Items without words match nothing, duplicate items count once, and an item with a
    null id counts toward ``n_hit`` but is omitted from ``item_ids``. Duplicate documents are preserved, and existing
    columns with conflicting names are replaced. Text is never truncated, and empty input gives empty output.
    """
    passages_df = benchmark.select(
        F.col("item_id").alias("name"), F.explode(F.array(*text_columns)).alias("text")
    )
    id_type = passages_df.schema["name"].dataType.simpleString()
    match_schema = f"first_word: BIGINT, end_word: BIGINT, start: BIGINT, end: BIGINT, item_id: {id_type}"
    scanner_factory = partial(BenchmarkScanner, window=params.window)
    item_ids = F.sort_array(F.array_distinct(F.array_compact("matches.item_id")))
    n_hit = F.col("n_hit")
    return (
        scan_for_patterns(
            docs, passages_df, scanner_factory, match_schema, params.max_automaton_bytes
        )
        .withColumns(
            {"n_hit": _count_covered_words(F.col("matches")), "item_ids": item_ids}
        )
        .withColumn(
            "contaminated",
            (n_hit > 0) & (100 * n_hit >= params.min_percent * F.col("n_words")),
        )
    )


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by the union of ``matches``, which must be sorted by ``first_word``."""

    def add_match(acc: Column, match: Column) -> Column:
        max_end = F.greatest(acc.reach, match.end_word)
        covered = acc.covered + max_end - F.greatest(acc.reach, match.first_word)
        return F.struct(covered.alias("covered"), max_end.alias("reach"))

    return F.aggregate(
        matches,
        F.expr("struct(0L AS covered, 0L AS reach)"),
        add_match,
        lambda acc: acc.covered,
    )


class _Anchor(NamedTuple):
    """An indexed chunk of an item, its context words on each side, and how many must match to complete a window."""

    item_id: Any
    size: int
    before: tuple[bytes, ...]
    after: tuple[bytes, ...]
    needed: int


class BenchmarkScanner:
    """An Aho-Corasick matcher over ``(item_id, text)`` passages. Call it to scan one text."""

    def __init__(self, passages: Iterable[tuple[Any, str]], window: int):
        anchors_by_pattern = defaultdict(set)
        for item_id, text in passages:
            if words := tuple(words_of(text)):
                anchor_size = (window + 1) // 2 if len(words) >= window else len(words)
                context_size = min(window, len(words)) - anchor_size
                for end in range(anchor_size, len(words) + 1, anchor_size):
                    before, after = _get_context_words(
                        words, end - anchor_size, end, context_size
                    )
                    anchors_by_pattern[
                        _join_with_word_boundaries(words[end - anchor_size : end])
                    ].add(_Anchor(item_id, anchor_size, before, after, context_size))
        self._automaton = ahocorasick.Automaton()
        for pattern, anchors in anchors_by_pattern.items():
            self._automaton.add_word(pattern, anchors)
        self._automaton.make_automaton()

    def __call__(self, text: str) -> tuple[int, list[tuple]]:
        words = words_of(text)
        intervals_by_item = defaultdict(list)
        for item_id, start, end in self._runs(words):
            intervals_by_item[item_id].append((start, end))
        spans = word_spans(text) if intervals_by_item else []
        return len(words), [
            (start, end, spans[start][0], spans[end - 1][1], item_id)
            for item_id, intervals in intervals_by_item.items()
            for start, end in _merge_intervals(intervals)
        ]

    def _runs(self, words: list[bytes]) -> Iterator[tuple[Any, int, int]]:
        if not len(self._automaton):
            return
        normalized = _join_with_word_boundaries(words)
        prev_offset = 0
        end = 0
        for offset, anchors in self._automaton.iter(normalized):
            # Each word is preceded by one space, so counting the spaces before an offset gives its word index.
            end = end + normalized.count(" ", prev_offset, offset)
            prev_offset = offset
            for anchor in anchors:
                start = end - anchor.size
                before, after = _get_context_words(words, start, end, anchor.needed)
                left_len = _common_prefix_length(before, anchor.before)
                right_len = _common_prefix_length(after, anchor.after)
                if left_len + right_len >= anchor.needed:
                    yield anchor.item_id, start - left_len, end + right_len


def _join_with_word_boundaries(words: Sequence[bytes]) -> str:
    """Join and surround the words with single spaces so only whole words match. Each byte maps to one character."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _get_context_words(
    words: Sequence[bytes], start: int, end: int, context_size: int
) -> tuple[Sequence, Sequence]:
    """Return up to ``context_size`` words before and after a span, each side ordered nearest first."""
    return (
        words[max(start - context_size, 0) : start][::-1],
        words[end : end + context_size],
    )


def _common_prefix_length(left: Sequence, right: Sequence) -> int:
    mismatches = (i for i, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))


def _merge_intervals(intervals: list[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(intervals):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
