"""Tests for license scanning. The surrounding prose, reworded licenses and custom templates are synthetic."""

import random
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmatch.llm import queries
from starmatch.llm.license_templates import LICENSE_NAMES, LICENSE_TEXTS
from starmatch.llm.license_texts import LONG_LICENSE_TEXTS
from starmatch.llm.licenses import (
    LicenseIndex,
    LicenseParams,
    align,
    scan_licenses,
    winnow,
    without_overlaps,
)
from starmatch.llm.words import word_spans, words_of
from starmatch.plans.staging import literal_table
from tests.llm.made_up_texts import (
    make_document_rows,
    make_documents_df,
    apply_random_edits,
    collect_sorted,
    prose,
    write_corpus,
)

LICENSE_TEXT_BY_ID = {
    license_id: text.strip().rstrip("./") for license_id, text in LICENSE_TEXTS
}
_WORDS = st.lists(st.sampled_from("abc"), max_size=14)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(template=_WORDS, words=_WORDS)
def test_wide_band_alignment_matches_full_smith_waterman(template, words):
    scores = np.zeros((len(template) + 1, len(words) + 1), int)
    for i, j in np.ndindex(len(template), len(words)):
        match_score = 2 if template[i] == words[j] else -1
        scores[i + 1, j + 1] = max(
            0, scores[i, j] + match_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    alignment = align(template, words, -len(template), len(words))
    assert (
        alignment.score == scores.max()
        and alignment.score
        <= 2 * alignment.matched
        <= 2 * (alignment.end - alignment.first)
    )


def test_winnow_selects_rightmost_minimum_per_window():
    hashes = np.array(
        [77, 74, 42, 17, 98, 50, 17, 98, 8, 88, 67, 39, 77, 74, 42, 17, 98]
    )
    assert winnow(hashes, 4) == [3, 6, 8, 11, 15]
    assert (winnow(hashes[:2], 4), winnow(hashes[:0], 4)) == ([1], [])


def test_identifies_and_locates_every_license_text_and_statement(spark):
    rng = random.Random(6)
    licenses = [
        (license_id, text.strip().rstrip("./")) for license_id, text in LICENSE_TEXTS
    ]
    licenses += [
        (license_id, f"Licensed under {name}") for license_id, name in LICENSE_NAMES
    ]
    rows = collect_sorted(
        scan_licenses(
            make_documents_df(
                spark, [f"🍜 {prose(rng, 30)}\n{text}.\n" for _, text in licenses]
            )
        )
    )
    actual = [
        [(match.license_id, row.text[match.start : match.end]) for match in row.matches]
        for row in rows
    ]
    assert actual == [[expected] for expected in licenses]
    assert all(row.matches[0].coverage == 1 for row in rows)


def test_long_licenses_are_matched_in_full(spark):
    rng = random.Random(8)
    licenses = [
        (license_id, text[word_spans(text)[0][0] : word_spans(text)[-1][1]])
        for license_id, text in LONG_LICENSE_TEXTS
    ]
    texts = [f"{prose(rng, 30)}\n{text}.\n{prose(rng, 30)}" for _, text in licenses]
    rows = collect_sorted(scan_licenses(make_documents_df(spark, texts)))
    actual = [
        [(match.license_id, row.text[match.start : match.end]) for match in row.matches]
        for row in rows
    ]
    assert actual == [[expected] for expected in licenses]
    assert [row.matches[0][-2:] for row in rows] == [
        (len(words_of(text)), 1) for _, text in licenses
    ]
    assert "CC0-1.0" in dict(licenses)


def test_unlicense_requires_full_text_for_full_coverage(spark):
    text = LICENSE_TEXT_BY_ID["Unlicense"]
    full_row, truncated_row = collect_sorted(
        scan_licenses(
            make_documents_df(spark, [text, text.partition("THE SOFTWARE IS")[0]])
        )
    )
    assert full_row.matches[0].matched_words > 190
    assert [match.coverage for match in truncated_row.matches] == [
        pytest.approx(0.57, abs=0.03)
    ]


def test_coverage_reflects_edits_and_truncation(spark):
    rng = random.Random(7)
    mit_words = LICENSE_TEXT_BY_ID["MIT"].split()
    texts = [
        apply_random_edits(rng, " ".join(mit_words), 16),
        " ".join(mit_words[: len(mit_words) * 7 // 10]),
        "\n# ".join([*mit_words[:80], prose(rng, 30), *mit_words[80:]]),
        " ".join(mit_words[:30]),
        f"Released under the XYZ License. {prose(rng, 500)}",
        f"{LICENSE_TEXT_BY_ID['ISC']} All rights reserved. {LICENSE_TEXT_BY_ID['MIT']} {LICENSE_TEXT_BY_ID['MIT']}",
    ]
    *single_license_rows, multi_license_row = collect_sorted(
        scan_licenses(make_documents_df(spark, texts))
    )
    coverages = [
        [match.coverage for match in row.matches] for row in single_license_rows
    ]
    assert coverages == [
        [pytest.approx(0.9, abs=0.03)],
        [pytest.approx(0.7, abs=0.03)],
        [1.0],
        [],
        [],
    ]
    assert [match.license_id for match in multi_license_row.matches] == [
        "ISC",
        "All-Rights-Reserved",
        "MIT",
        "MIT",
    ]
    assert multi_license_row.license_ids == ["All-Rights-Reserved", "ISC", "MIT"]


@pytest.mark.parametrize("max_index_bytes", [1_000, 25])
def test_custom_templates_handle_ties_nulls_and_duplicates_with_single_or_sharded_index(
    spark, max_index_bytes
):
    terms = "share with all friends"
    rows = [
        ("B", terms),
        ("A", terms),
        ("A", terms),
        (None, "no id at all"),
        ("C", None),
        ("D", "too short"),
    ]
    templates_df = literal_table(spark, rows, "license_id STRING, text STRING")
    docs = make_documents_df(
        spark, ["Too short, no id at all: share with all friends."]
    )
    result_df = scan_licenses(
        docs, templates_df, LicenseParams(max_index_bytes=max_index_bytes)
    )
    assert result_df.first().matches == [(25, 47, "A", 4, 1.0)]


def test_index_lookup_agrees_with_brute_force_alignment():
    rng, params = random.Random(9), LicenseParams()
    templates = {
        name: words_of(LICENSE_TEXT_BY_ID[name])
        for name in ("MIT", "ISC", "Apache-2.0", "Unlicense")
    }
    index = LicenseIndex(
        ((name, LICENSE_TEXT_BY_ID[name]) for name in templates), params
    )
    expected = set()
    actual = set()
    for doc_id in range(40):
        license_text = " ".join(LICENSE_TEXT_BY_ID[rng.choice(list(templates))].split())
        text = f"{prose(rng, 20)} {apply_random_edits(rng, license_text, license_text.count(' ') * doc_id // 100)} {prose(rng, 20)}"
        for name, template in templates.items():
            alignment = align(template, words_of(text), -len(template), len(text))
            if alignment.matched >= params.min_coverage * len(template):
                expected.add((doc_id, name, alignment.matched))
        actual |= {(doc_id, *match[2:4]) for *_, match in index(text)[1]}
    assert (
        len(expected) >= 40
        and actual <= expected
        and len(actual) >= 0.95 * len(expected)
    )


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6))))
def test_overlap_removal_matches_brute_force(spans):
    matches, expected = [
        {"start": start, "end": start + length} for start, length in spans
    ], []
    for match in matches:
        expected += [match] * all(
            other["end"] <= match["start"] or match["end"] <= other["start"]
            for other in expected
        )
    assert without_overlaps(matches) == sorted(
        expected, key=lambda match: match["start"]
    )


def test_report_scales_to_many_matches_per_document(spark, tmp_path):
    text = "All rights reserved\n" * 16_000
    start = time.process_time()
    _, matches = LicenseIndex(LICENSE_TEXTS, LicenseParams())(text)
    assert (
        len(
            without_overlaps(
                dict(zip(("start", "end"), match)) for *_, match in matches
            )
        )
        == 16_000
    )
    assert time.process_time() - start < 5

    rows = collect_sorted(
        queries.license_matches(
            spark,
            write_corpus(tmp_path, {"documents": make_document_rows([text, None])}),
        )
    )
    expected_spans = ",".join(
        f"All-Rights-Reserved:{start}:{start + 19}" for start in range(0, len(text), 20)
    )
    assert rows == [
        (0, 16_000, "All-Rights-Reserved", 1.0, expected_spans),
        (1, 0, "", 0.0, ""),
    ]
