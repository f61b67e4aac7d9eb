"""Detect license texts and notices, including those that are reworded, truncated or have placeholders filled in.

Templates are winnowed to a few fingerprints each (Schleimer, Wilkerson and Aiken, Winnowing: Local Algorithms for
Document Fingerprinting, 2003) and stored in an inverted index, which is probed with every word n-gram of a document.
When enough fingerprint hits for a template cluster around one diagonal, a banded local alignment around that diagonal
measures the template's coverage. Documents are read once and are not shuffled.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmatch.llm.license_templates import load_builtin_templates
from starmatch.llm.pattern_scan import scan_for_patterns
from starmatch.llm.rows import add_struct_fields, elementwise_udf
from starmatch.llm.words import hash_ngrams, word_spans, words_of

# Alignment score for a matching word, and penalty for a substitution, deletion or insertion.
_MATCH, _EDIT = 2, 1
_FILTER_SIZE = 1 << 20
_MATCH_TYPE = "start: BIGINT, end: BIGINT, license_id: STRING, matched_words: BIGINT, coverage: DOUBLE"


@dataclass(frozen=True)
class LicenseParams:
    # Fingerprints are hashed n-grams of ``gram_words`` words, at least one per ``window`` consecutive n-grams.
    gram_words: int = 3
    window: int = 4
    # Maximum number of words inserted or deleted at a single position within a match.
    band: int = 40
    # Minimum fraction of a template's words that must match. Short templates must match in full, as every word matters.
    min_coverage: float = 0.5
    short_template_words: int = 20
    # Maximum size of the template text per index. An index uses about 30 times this much memory in each task.
    max_index_bytes: int = 8 << 20


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    params: LicenseParams = LicenseParams(),
) -> DataFrame:
    """Add the licenses found in each text, using ``templates`` (``license_id``, ``text``) or the built-in defaults.

    ``matches`` is ordered by position. Each match has ``start`` and exclusive ``end`` offsets in code points,
    ``license_id``, ``matched_words`` and ``coverage``, the fraction of the template matched. ``license_ids`` holds the
    distinct ids and ``n_words`` is the text's word count. Case, punctuation and line breaks are ignored.

    Overlapping matches are resolved by highest alignment score, with ties broken by higher coverage, then lower id.
    Null and empty texts have no matches. Templates with a null id or fewer than ``gram_words`` words never match, and
    duplicate templates count once. Duplicate documents are preserved, and existing columns with the same names are
    overwritten. Texts are never truncated, and empty input returns no rows.
    """
    templates = (
        load_builtin_templates(docs.sparkSession) if templates is None else templates
    )
    patterns = templates.select(
        F.col("license_id").cast("string").alias("name"), "text"
    ).dropna()
    scanner_factory = partial(LicenseIndex, params=params)
    ranked_type = f"cost: BIGINT, uncovered: DOUBLE, match: STRUCT<{_MATCH_TYPE}>"
    scanned = scan_for_patterns(
        docs, patterns, scanner_factory, ranked_type, params.max_index_bytes
    )
    best_matches = elementwise_udf(without_overlaps, f"ARRAY<STRUCT<{_MATCH_TYPE}>>")(
        F.col("matches.match")
    )
    resolved = add_struct_fields(scanned, F.struct(best_matches.alias("matches")))
    return resolved.withColumn(
        "license_ids", F.sort_array(F.array_distinct("matches.license_id"))
    )


def without_overlaps(best_first: Iterable[dict]) -> list[dict]:
    """Greedily select non-overlapping matches, sorted by start. Binary search limits each to one overlap check."""
    selected = []
    for match in best_first:
        index = bisect_right(selected, match["start"], key=itemgetter("end"))
        if index == len(selected) or match["end"] <= selected[index]["start"]:
            selected.insert(index, match)
    return selected


class Alignment(NamedTuple):
    """A local alignment with ``matched`` template words in the document word range [``first``, ``end``)."""

    score: int = 0
    matched: int = 0
    first: int = 0
    end: int = 0


class _Template(NamedTuple):
    license_id: str
    words: list[bytes]
    min_fingerprints: float
    min_matched: float
    band: int


class LicenseIndex:
    """Inverted index over ``(license_id, text)`` templates. Call an instance to scan one text."""

    def __init__(self, templates: Iterable[tuple[str, str]], params: LicenseParams):
        self._gram_words = params.gram_words
        self._templates: list[_Template] = []
        self._postings: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for license_id, text in templates:
            words = words_of(text)
            ngram_hashes = hash_ngrams(words, params.gram_words)
            positions = winnow(ngram_hashes, params.window)
            for position in positions:
                self._postings[int(ngram_hashes[position])].append(
                    (len(self._templates), position)
                )
            if len(words) < params.short_template_words:
                self._templates.append(
                    _Template(license_id, words, len(positions), len(words), band=0)
                )
            else:
                # One edited word changes several n-grams, so far fewer fingerprints than words match after rewording.
                min_fingerprints = (
                    len(positions) * params.min_coverage**params.gram_words
                )
                min_matched = len(words) * params.min_coverage
                self._templates.append(
                    _Template(
                        license_id, words, min_fingerprints, min_matched, params.band
                    )
                )
        self._may_be_indexed = np.zeros(_FILTER_SIZE, bool)
        self._may_be_indexed[
            [fingerprint % _FILTER_SIZE for fingerprint in self._postings]
        ] = True

    def __call__(self, text: str) -> tuple[int, list[tuple]]:
        words = words_of(text)
        alignments = list(self._alignments(words))
        spans = word_spans(text) if alignments else []
        matches = []
        for template, (score, matched, first, end) in alignments:
            coverage = matched / len(template.words)
            match = (
                spans[first][0],
                spans[end - 1][1],
                template.license_id,
                matched,
                coverage,
            )
            matches.append((-score, 1 - coverage, match))
        return len(words), matches

    def _alignments(self, words: list[bytes]) -> Iterator[tuple[_Template, Alignment]]:
        ngram_hashes = hash_ngrams(words, self._gram_words)
        diagonals = defaultdict(list)
        for doc_pos in np.flatnonzero(
            self._may_be_indexed[ngram_hashes % _FILTER_SIZE]
        ).tolist():
            for template_index, template_pos in self._postings.get(
                int(ngram_hashes[doc_pos]), ()
            ):
                diagonals[template_index].append(doc_pos - template_pos)
        for template_index, seeds in diagonals.items():
            template = self._templates[template_index]
            for cluster in _cluster_diagonals(
                seeds, template.band, len(template.words) // 2
            ):
                if len(cluster) >= template.min_fingerprints:
                    alignment = align(
                        template.words,
                        words,
                        cluster[0] - template.band,
                        cluster[-1] + template.band,
                    )
                    if alignment.matched >= template.min_matched:
                        yield template, alignment


def winnow(hashes: np.ndarray, window: int) -> list[int]:
    """Return the distinct positions of the minimum hash in each sliding ``window``, taking the rightmost on ties."""
    if not len(hashes):
        return []
    windows = np.lib.stride_tricks.sliding_window_view(hashes, min(window, len(hashes)))
    window_ends = np.arange(len(windows)) + windows.shape[1] - 1
    return np.unique(window_ends - windows[:, ::-1].argmin(axis=1)).tolist()


def align(
    template: Sequence[bytes], words: Sequence[bytes], low: int, high: int
) -> Alignment:
    """Return the best banded Smith-Waterman alignment, with template word i between i + ``low`` and i + ``high``."""
    if low == high >= 0 and template and words[low : low + len(template)] == template:
        return Alignment(
            _MATCH * len(template), len(template), low, low + len(template)
        )
    offset = max(low, 0)
    word_ids = {word: word_id for word_id, word in enumerate(template)}
    window = np.array(
        [
            word_ids.get(word, -1)
            for word in words[offset : max(len(template) + high, 0)]
        ],
        int,
    )
    # Each cell packs (score, matched words, first column) into one integer that sorts in that order; 0 means no score.
    word_stride = len(window) + 1
    score_stride = word_stride * (len(template) + 1)
    fits_int64 = (
        score_stride * (_MATCH * (len(template) + 1) + _EDIT * word_stride) < 2**63
    )
    columns = np.arange(word_stride, dtype=np.int64 if fits_int64 else object)
    best = Alignment()
    cells = np.zeros_like(columns)
    gap_costs = columns * (_EDIT * score_stride)
    for row in range(
        max(offset - high, 0), min(len(template), len(window) + offset - low)
    ):
        start = max(row + low - offset, 0)
        end = min(row + high + 1 - offset, len(window))
        if start >= end:
            continue
        diagonal = cells[start:end]
        above = cells[start + 1 : end + 1]
        match_cells = np.where(diagonal > 0, diagonal, columns[start:end]) + (
            _MATCH * score_stride + word_stride
        )
        edit_cells = np.maximum(diagonal, above) - _EDIT * score_stride
        row_cells = np.maximum(
            edit_cells, match_cells * (window[start:end] == word_ids[template[row]])
        )
        row_cells = (
            np.maximum.accumulate(row_cells + gap_costs[start:end])
            - gap_costs[start:end]
        )
        cells[start + 1 : end + 1] = row_cells * (row_cells >= score_stride)
        if (score := int(row_cells.max()) // score_stride) > best.score:
            column = int((row_cells >= score * score_stride).argmax())
            matched, first = divmod(int(row_cells[column]) % score_stride, word_stride)
            best = Alignment(
                score, matched, offset + first, offset + start + column + 1
            )
    return best


def _cluster_diagonals(
    diagonals: list[int], max_gap: int, max_width: int
) -> list[list[int]]:
    """Group nearby diagonals into clusters, each a candidate occurrence of a template."""
    clusters = []
    for diagonal in sorted(diagonals):
        if (
            clusters
            and diagonal - clusters[-1][-1] <= max_gap
            and diagonal - clusters[-1][0] <= max_width
        ):
            clusters[-1].append(diagonal)
        else:
            clusters.append([diagonal])
    return clusters
