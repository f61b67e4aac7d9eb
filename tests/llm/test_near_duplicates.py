"""Test ProbMinHash against its definition and duplicate classes against an all-pairs search. All texts are synthetic."""

import random
from itertools import combinations

import numpy as np
import pytest

from starmatch.llm import near_duplicates, queries
from starmatch.llm.near_duplicates import NearDuplicateParams, find_near_duplicates
from starmatch.llm.probminhash import (
    WeightedShingles,
    probability_jaccard,
    extract_shingles,
    signature,
)
from starmatch.llm.words import GOLDEN_RATIO_64, mix64
from tests.llm.made_up_texts import (
    WORDS,
    make_document_rows,
    make_documents_df,
    apply_random_edits,
    collect_sorted,
    prose,
    write_corpus,
)


def make_weighted_shingles(rng, start, count):
    weights = rng.exponential(size=count)
    return WeightedShingles(
        np.arange(start, start + count, dtype=np.uint64) * np.uint64(2**40 + 1),
        weights / weights.sum(),
    )


def brute_force_classes(texts):
    shingles, class_ids = [extract_shingles(text, 5) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        if (
            texts[a] == texts[b]
            or probability_jaccard(shingles[a], shingles[b]) >= 0.8 - 1e-9
        ):
            min_id, max_id = sorted((class_ids[a], class_ids[b]))
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return class_ids


@pytest.mark.parametrize("shift", [0, 3, 15, 20])
def test_probability_jaccard_and_signature_estimate_match_definition(shift):
    rng = np.random.default_rng(shift)
    a = make_weighted_shingles(rng, 0, 20)
    b = make_weighted_shingles(rng, shift, 25)
    x = np.pad(a.weights, (0, shift + 5))
    y = np.pad(b.weights, (shift, 0))
    expected = sum(
        1 / np.maximum(x / x[i], y / y[i]).sum() for i in np.flatnonzero(x * y)
    )
    assert probability_jaccard(a, b) == pytest.approx(expected)
    assert np.mean(signature(a, 8_192) == signature(b, 8_192)) == pytest.approx(
        expected, abs=0.02
    )


@pytest.mark.parametrize("count", [1, 7, 300])
def test_early_termination_does_not_change_signature(count):
    shingles = make_weighted_shingles(np.random.default_rng(count), 0, count)
    num_registers = 16
    bits = mix64(
        shingles.hashes + GOLDEN_RATIO_64 * np.arange(1_000, dtype=np.uint64)[:, None]
    )
    arrival_times = (
        -np.log((bits % 2**32 + 0.5) / 2**32).cumsum(axis=0) / shingles.weights
    )
    min_indices = [
        np.where((bits >> 32) % num_registers == register, arrival_times, np.inf)
        .min(axis=0)
        .argmin()
        for register in range(num_registers)
    ]
    assert (
        signature(shingles, num_registers).tolist()
        == shingles.hashes[min_indices].tolist()
    )


def test_classes_match_brute_force_with_many_non_pivot_edges(spark, without_broadcasts):
    rng = random.Random(4)
    base_text = prose(rng, 200)
    boilerplate = prose(rng, 120)
    edit_chain = [prose(rng, 150)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        apply_random_edits(rng, base_text, edits)
        for edits in sorted(rng.choices(range(1, 11), k=70), reverse=True)
    ]
    texts += [
        f"{boilerplate} {prose(rng, size)}"
        for size in sorted(rng.choices(range(8, 40), k=60), reverse=True)
    ]
    texts += rng.sample(edit_chain, len(edit_chain)) + [
        prose(rng, 60) + " again and" * 300 for _ in range(3)
    ]
    # Sharing 40 of 50 shingles is exactly at the similarity threshold; 40 of 51 is below it.
    texts += [
        " ".join(WORDS[start : start + size])
        for start, size in ((0, 44), (0, 54), (100, 44), (100, 55))
    ]
    texts += ["Two words", "two,  WORDS!", "two other words", "?!", "?!", "..."]
    expected = brute_force_classes(texts)
    rows = collect_sorted(
        find_near_duplicates(
            make_documents_df(spark, texts), NearDuplicateParams(block_chars=15_000)
        )
    )
    assert [row.class_id for row in rows] == expected
    assert [row.is_duplicate for row in rows[-10:]] == [0, 1, 0, 0, 0, 1, 0, 0, 1, 0]


def test_comparisons_scale_linearly_for_duplicates_and_shared_boilerplate(
    spark, monkeypatch
):
    rng = random.Random(5)
    base_text = prose(rng, 300)
    boilerplate = prose(rng, 100)
    texts = [base_text] * 300 + [
        apply_random_edits(rng, base_text, 1) for _ in range(300)
    ]
    texts += [f"{boilerplate} {prose(rng, 50)}" for _ in range(300)]
    row_counts = {}

    def record_row_count(name, func):
        def wrapper(*args):
            row_counts[name] = (df := func(*args)).count()
            return df

        return wrapper

    for name in ("_pivot_pairs", "_tiles"):
        monkeypatch.setattr(
            near_duplicates,
            name,
            record_row_count(name, getattr(near_duplicates, name)),
        )
    deduplicated_df = near_duplicates.drop_near_duplicates(
        make_documents_df(spark, texts)
    )
    assert [row.doc_id for row in collect_sorted(deduplicated_df)] == [
        0,
        *range(600, 900),
    ]
    assert row_counts["_pivot_pairs"] < 4 * len(texts) and row_counts["_tiles"] == 0


@pytest.mark.parametrize("edits, most_tiles", [(3, 12), (4, 8)])
def test_template_variants_are_not_recompared_in_every_neighborhood(
    spark, monkeypatch, edits, most_tiles
):
    rng = random.Random(edits)
    template = prose(rng, 150)
    texts = [apply_random_edits(rng, template, edits) for _ in range(400)]
    row_counts = []
    original_tiles = near_duplicates._tiles
    monkeypatch.setattr(
        near_duplicates,
        "_tiles",
        lambda *args: row_counts.append(original_tiles(*args).count())
        or original_tiles(*args),
    )
    rows = collect_sorted(
        find_near_duplicates(
            make_documents_df(spark, texts),
            NearDuplicateParams(block_chars=40 * len(template)),
        )
    )
    assert [row.class_id for row in rows] == brute_force_classes(texts)
    assert sum(row_counts) < most_tiles * len(texts)


def test_report_matches_brute_force(spark, tmp_path):
    rng = random.Random(6)
    texts = [
        apply_random_edits(rng, base_text, edits)
        for base_text in [prose(rng, 120) for _ in range(15)]
        for edits in (0, 0, 1, 2, 3, 9)
    ]
    corpus_dir = write_corpus(tmp_path, {"documents": make_document_rows(texts)})
    expected = [
        (doc_id, class_id, doc_id != class_id)
        for doc_id, class_id in enumerate(brute_force_classes(texts))
    ]
    assert collect_sorted(queries.near_duplicate_classes(spark, corpus_dir)) == expected
