"""Tests for whitening, checked against a dense solver and covariances computed in exact arithmetic."""

import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from starmatch.llm import queries, whitening
from starmatch.llm.bidiagonal import Bidiagonal
from starmatch.llm.whitening import WhiteningModel, compute_whitening_error
from starmatch.plans.staging import literal_table
from tests.llm.made_up_texts import collect_sorted


def make_matrix_with_spectrum(singular_values, seed=0):
    rng = np.random.default_rng(seed)
    left, right = (
        np.linalg.qr(rng.normal(size=(len(singular_values), len(singular_values))))[0]
        for _ in range(2)
    )
    return left * singular_values @ right


def make_embeddings_df(spark, vectors, element_type="DOUBLE"):
    return literal_table(
        spark,
        list(enumerate(vectors)),
        f"vec_id BIGINT, embedding ARRAY<{element_type}>",
    )


def assert_valid_decomposition(matrix):
    bidiagonal = Bidiagonal.of(matrix)
    norm = np.linalg.norm(matrix)
    values = bidiagonal.singular_values()
    assert values == pytest.approx(
        np.linalg.svd(matrix, compute_uv=False), rel=0, abs=1e-14 * norm
    )
    values = values[values > 1e-12 * norm]
    vectors = bidiagonal.right_vectors(values)
    assert vectors.T @ vectors == pytest.approx(np.eye(len(values)), rel=0, abs=1e-13)
    assert matrix.T @ (matrix @ vectors) == pytest.approx(
        vectors * values**2, rel=0, abs=1e-12 * norm**2
    )


SPECTRA = {
    "spread": np.linspace(1, 2, 64),
    "graded": np.logspace(0, -10, 40),
    "all equal": np.ones(48),
    "repeated": np.repeat([3.0, 2.0, 1.0], 12),
    "almost equal": 1 + np.arange(30) * 1e-14,
    "close pairs": np.repeat(np.arange(1.0, 11), 2) + np.arange(20) * 1e-11,
    "singular": np.array([5, 4, 0, 0, 0, 1e-3, 0]),
    "single": np.array([7.0]),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_solver_matches_dense_svd(name):
    for seed in range(3):
        assert_valid_decomposition(make_matrix_with_spectrum(SPECTRA[name], seed))
    assert_valid_decomposition(np.diag(SPECTRA[name]))


@settings(deadline=None, max_examples=400, database=None, derandomize=True)
@given(
    st.integers(1, 7).flatmap(
        lambda size: arrays(np.int64, (size, size), elements=st.integers(-2, 2))
    )
)
def test_solver_handles_exact_zeros_and_ties(matrix):
    assert_valid_decomposition(matrix)


def test_smallest_singular_value_has_high_relative_accuracy():
    # The product of the singular values equals the determinant, and the smallest one is far below any rounding error.
    values = Bidiagonal(np.ones(40), np.full(39, 100.0), np.eye(40)).singular_values()
    assert values[-1] < 1e-75 and math.prod(values) == pytest.approx(1, rel=1e-13)


def test_components_match_exact_covariance_for_integers_with_large_offset(
    spark, monkeypatch
):
    monkeypatch.setattr(whitening, "_FAN_IN", 2)
    base_vectors = np.random.default_rng(1).integers(-9, 9, (300, 6)) @ np.triu(
        np.ones((6, 6), int)
    )
    df = make_embeddings_df(
        spark, (base_vectors + 10**11).tolist(), "BIGINT"
    ).repartition(5)
    model = WhiteningModel.fit(df, components=4)

    scaled = len(base_vectors) * base_vectors - base_vectors.sum(axis=0)
    covariance = np.array(
        [
            [float(Fraction(int(a @ b), len(base_vectors) ** 3)) for a in scaled.T]
            for b in scaled.T
        ]
    )
    variances, axes = (part[..., ::-1][..., :4] for part in np.linalg.eigh(covariance))
    expected = scaled / len(base_vectors) @ axes / np.sqrt(variances)
    actual = np.array(
        [row.whitened for row in collect_sorted(model.transform(df), "vec_id")]
    )
    assert actual * np.sign(actual[0] * expected[0]) == pytest.approx(
        expected, rel=0, abs=1e-11
    )
    assert model.explained == pytest.approx(variances / covariance.trace(), rel=1e-13)
    assert model.centering.sums == tuple((base_vectors + 10**11).sum(axis=0).tolist())


def test_whitens_components_below_covariance_matrix_precision(spark):
    vectors = np.random.default_rng(2).normal(
        size=(400, 5)
    ) @ make_matrix_with_spectrum(np.logspace(0, -9, 5))
    df = make_embeddings_df(spark, vectors.tolist())
    whitened_df = WhiteningModel.fit(df).transform(df)
    errors = np.cov(
        [row.whitened for row in whitened_df.collect()], rowvar=False, bias=True
    ) - np.eye(5)
    assert (
        compute_whitening_error(whitened_df)
        == pytest.approx(np.abs(errors).max(), abs=1e-13)
        and np.abs(errors).max() < 1e-5
    )
    assert compute_whitening_error(df, "embedding") > 0.5


def test_ignores_invalid_vectors_and_counts_duplicates(spark):
    valid = [[1.0, 0.0, 7.0], [1.0, 0.0, 7.0], [-1.0, 1.0, 7.0], [-1.0, -1.0, 7.0]]
    invalid = [
        None,
        [],
        [1.0],
        [1.0, None, 2.0],
        [math.nan, 1.0, 1.0],
        [1.0, 1.0, -math.inf],
        [1.0] * 50_000,
    ]
    df = make_embeddings_df(spark, invalid[:2] + valid + invalid[2:]).withColumns(
        dict.fromkeys(["whitened", "vector"], F.lit("mine"))
    )
    model = WhiteningModel.fit(df)
    result = collect_sorted(model.transform(df), "vec_id")
    assert model.variances == pytest.approx([1, 0.5]) and model.centering.count == 4
    expected = [[1, 0], [1, 0], [-1, math.sqrt(2)], [-1, -math.sqrt(2)]]
    assert np.array([row.whitened for row in result[2:6]]) == pytest.approx(
        np.array(expected)
    )
    assert [(row.whitened, row.vector) for row in result[:2] + result[6:]] == [
        (None, "mine")
    ] * len(invalid)


@pytest.mark.parametrize(
    "vectors", [[], [None], [[1.0, 2.0]], [[0.1, 1e6 + 0.1]] * 7, [[], []]], ids=repr
)
def test_zero_variance_input_has_no_components(spark, vectors):
    df = make_embeddings_df(spark, vectors)
    model = WhiteningModel.fit(df)
    whitened_df = model.transform(df)
    assert [row.whitened for row in whitened_df.collect()] == [
        None if vector is None else [] for vector in vectors
    ]
    assert not len(model.explained) and compute_whitening_error(whitened_df) == 0


@pytest.mark.parametrize("count", [0, 1, 30])
def test_loaded_model_matches_fitted_model_on_new_vectors(spark, tmp_path, count):
    vectors = (1e9 + np.random.default_rng(count).normal(size=(count + 4, 5))).tolist()
    fitted = WhiteningModel.fit(
        make_embeddings_df(spark, vectors[:count]), components=3
    )
    new_df = make_embeddings_df(spark, vectors[count:])
    fitted.save(spark, tmp_path)
    loaded = WhiteningModel.load(spark, tmp_path)
    assert (
        loaded.centering == fitted.centering
        and loaded.explained.tolist() == fitted.explained.tolist()
    )
    assert collect_sorted(loaded.transform(new_df), "vec_id") == collect_sorted(
        fitted.transform(new_df), "vec_id"
    )


def test_whitened_sample_embeddings_have_identity_covariance(spark, sample_tables):
    whitened = np.array(
        [
            row.whitened
            for row in queries.whitened_embeddings(spark, sample_tables).collect()
        ]
    )
    assert np.cov(whitened, rowvar=False, bias=True) == pytest.approx(
        np.eye(64), rel=0, abs=1e-12
    )
