"""Test co-training by its accuracy on documents with held-out labels. All prose and junk texts are synthetic."""

import random
import zlib
from statistics import fmean

import numpy as np
import pytest

from starmatch.llm import queries
from starmatch.llm.labels import sample_labels
from starmatch.llm.logistic import fit_calibration, fit_logistic
from starmatch.llm.quality import QualityModel, QualityParams
from starmatch.llm.quality_views import content_view, metadata_view
from tests.llm.made_up_texts import (
    make_document_rows,
    make_documents_df,
    collect_sorted,
    junk,
    prose,
    make_table_df,
    write_corpus,
)
from tests.support import assert_rows_equal


def test_logistic_regression_and_calibration_recover_true_log_odds():
    rng = np.random.default_rng(14)
    features = rng.normal([0, 50], [1, 10], (20_000, 2))
    margins = features @ [2.0, -0.1] + 4
    labels = (rng.random(len(margins)) < 1 / (1 + np.exp(-margins))).astype(int)
    assert fit_logistic(features, labels, ridge=1.0).weights == pytest.approx(
        [2.0, -0.1], rel=0.05
    )
    overconfident_margins = 10 * margins[:, None] - 7
    assert fit_calibration(overconfident_margins, labels).margins(
        overconfident_margins
    ) == pytest.approx(margins, abs=0.3)


def test_sample_labels_ignores_invalid_labels_and_limits_sample_size(spark):
    rows = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (2, 0),
        (3, 7),
        (None, 1),
        (999, 1),
    ]
    docs = make_documents_df(spark, [""] * 900)
    labels_df = make_table_df(spark, "labels", [(*row, None) for row in rows])
    assert_rows_equal(sample_labels(labels_df, "quality", docs, 10), [(0, 1), (2, 0)])
    large_labels_df = make_table_df(
        spark, "labels", [(doc_id, 1, None) for doc_id in range(900)]
    )
    assert sample_labels(large_labels_df, "quality", docs, 25).count() == 25


def test_co_training_improves_metadata_view_on_unlabeled_sources(spark):
    rng = random.Random(15)
    sources = ["press", "farm", "press", "press"] * 50 + [
        "journal",
        "scraper",
        "journal",
        "journal",
    ] * 150
    is_good = [source in ("press", "journal") for source in sources]
    # Uppercase junk has the same length and layout as prose, so the metadata view can only detect it by source.
    texts = [prose(rng, rng.randrange(40, 200)) for _ in sources]
    texts = [text if good else text.upper() for text, good in zip(texts, is_good)]
    docs = make_documents_df(spark, texts, sources)
    labels_df = make_table_df(
        spark, "labels", [(doc_id, int(is_good[doc_id]), None) for doc_id in range(200)]
    )

    def compute_accuracy(model, column):
        return fmean(
            (row[column] >= 0.5) == is_good[row.doc_id]
            for row in collect_sorted(model.score(docs))[200:]
        )

    baseline_model, co_trained_model = (
        QualityModel.fit(docs, labels_df, QualityParams(exchanges=rounds))
        for rounds in (0, 2)
    )
    assert (
        min(co_trained_model.taught.values()) > 0 == max(baseline_model.taught.values())
    )
    assert (
        compute_accuracy(baseline_model, "metadata_score") <= 0.8
        and compute_accuracy(co_trained_model, "metadata_score") >= 0.97
    )
    assert compute_accuracy(co_trained_model, "score") >= 0.99


def test_scores_unseen_documents_by_content_when_source_is_uninformative(spark):
    rng = random.Random(16)
    is_good = [rng.random() < 0.8 for _ in range(900)]
    texts = [(prose if good else junk)(rng, rng.randrange(30, 400)) for good in is_good]
    labels_df = make_table_df(
        spark, "labels", [(doc_id, int(is_good[doc_id]), None) for doc_id in range(300)]
    )
    model = QualityModel.fit(
        make_documents_df(spark, texts[:600], "abc"),
        labels_df,
        QualityParams(exchanges=1),
    )
    unseen_df = make_documents_df(spark, texts[600:], "abcd")
    rows = collect_sorted(model.score(unseen_df))
    assert fmean(row.accepted == good for row, good in zip(rows, is_good[600:])) >= 0.98
    assert fmean(row.score for row in rows) == pytest.approx(
        fmean(is_good[600:]), abs=0.03
    )

    features_df = unseen_df.select(
        "doc_id", content_view(), metadata_view(("source", "lang"))
    )
    for row, (_, *views) in zip(rows, collect_sorted(features_df), strict=True):
        margins = [
            np.dot(weights, view) + bias
            for (weights, bias), view in zip(model.views.values(), views)
        ]
        margins.append(
            np.clip(margins, -6, 6) @ model.combination.weights + model.combination.bias
        )
        probabilities = np.exp(-np.logaddexp(0, -np.array(margins)))
        assert [row.content_score, row.metadata_score, row.score] == pytest.approx(
            probabilities, abs=1e-6
        )


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    rng = random.Random(17)
    is_good = [rng.random() < 0.7 for _ in range(300)]
    held_out = [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(300)]
    texts = [(prose if good else junk)(rng, rng.randrange(30, 200)) for good in is_good]
    # Most labels belong to held-out documents and are flipped, so any leakage into training would lower accuracy.
    labels = [
        (n, int(is_good[n] != held_out[n]), None)
        for n in range(300)
        if held_out[n] or n < 80
    ]
    corpus_dir = write_corpus(
        tmp_path, {"documents": make_document_rows(texts), "labels": labels}
    )
    rows = collect_sorted(queries.quality_scores(spark, corpus_dir))
    assert [row.held_out for row in rows] == held_out and all(
        row.is_fitted for row in rows
    )
    assert (
        fmean(row.kept == good for row, good in zip(rows, is_good) if row.held_out)
        >= 0.95
    )


def test_warns_and_stays_unfitted_with_too_few_labels(spark):
    docs = make_documents_df(spark, ["some words", "other words", ""])
    with pytest.warns(UserWarning, match="fewer than 3 usable labels"):
        model = QualityModel.fit(
            docs, make_table_df(spark, "labels", [(0, 1, None), (1, 0, None)])
        )
    assert [
        (row.score, row.is_fitted) for row in collect_sorted(model.score(docs))
    ] == [(0.5, False)] * 2 + [(0.0, False)]
