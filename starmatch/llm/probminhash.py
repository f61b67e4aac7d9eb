"""Weighted shingling, probability Jaccard similarity, and the ProbMinHash signature that estimates it.

See Ertl, ProbMinHash: A Class of Locality-Sensitive Hash Algorithms for the (Probability) Jaccard Similarity, 2020,
and Moulton and Jiang, Maximally Consistent Sampling and the Jaccard Index of Probability Distributions, 2018.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from starmatch.llm.words import GOLDEN_RATIO_64, hash_ngrams, mix64, words_of


class WeightedShingles(NamedTuple):
    """Distinct shingle hashes in ascending order, with weights that sum to 1."""

    hashes: np.ndarray
    weights: np.ndarray


def extract_shingles(text: str, size: int) -> WeightedShingles:
    """Extract weighted shingles of ``size`` words, ignoring case and punctuation.

    A text with fewer words yields a single shingle, and a text with no words yields none.

    A shingle that occurs n times has weight 1 + ln n before normalization. This sublinear scaling lets repetition
    count without turning two different texts into duplicates just because both repeat the same phrase many times.
    """
    words = words_of(text.lower())
    hashes, counts = np.unique(
        hash_ngrams(words, min(size, len(words)) or 1), return_counts=True
    )
    weights = 1 + np.log(counts)
    return WeightedShingles(hashes, weights / weights.sum())


def probability_jaccard(a: WeightedShingles, b: WeightedShingles) -> float:
    """Compute the probability Jaccard similarity, which equals plain Jaccard when no shingle repeats.

    It is the sum over shared shingles i of 1 / sum_j max(a_j / a_i, b_j / b_i). With shingles sorted by a_j / b_j,
    the maximum is b's term before i and a's term from i onward, so cumulative sums give every denominator.
    """
    _, a_indices, b_indices = np.intersect1d(
        a.hashes, b.hashes, assume_unique=True, return_indices=True
    )
    order = np.argsort(a.weights[a_indices] / b.weights[b_indices])
    x = a.weights[a_indices[order]]
    y = b.weights[b_indices[order]]
    x_suffix_sum = 1 - (x.cumsum() - x)
    y_prefix_sum = 1 - y.sum() + (y.cumsum() - y)
    return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())


def signature(shingles: WeightedShingles, size: int) -> np.ndarray:
    """Compute a ProbMinHash signature of ``size`` shingle hashes.

    Two signatures agree at each position with probability equal to the texts' probability Jaccard similarity.

    Each shingle is a Poisson process seeded by its hash, with its weight as the rate. Each arrival is assigned to a
    random register, which keeps the earliest shingle. A shingle is dropped once its arrival time passes the largest
    register time, so the cost is the number of shingles plus about ``size`` * ln ``size``, rather than their product.
    """
    hashes, weights = shingles
    min_times = np.full(size, np.inf)
    register_hashes = np.zeros(size, np.uint64)
    last_arrivals = np.zeros(len(hashes))
    num_drawn = 0
    batch_size = 2 + int(size * (math.log(size) + 1) / len(hashes))
    while len(hashes):
        bits = mix64(
            hashes
            + GOLDEN_RATIO_64
            * np.arange(num_drawn, num_drawn + batch_size, dtype=np.uint64)[:, None]
        )
        time_bits, register_bits = (
            bits.view(np.uint32).reshape(batch_size, -1, 2).transpose(2, 0, 1)
        )
        times = (
            last_arrivals - np.log((time_bits + 0.5) / 2**32).cumsum(axis=0) / weights
        )
        registers = (register_bits % size).astype(np.intp).ravel()
        np.minimum.at(min_times, registers, times.ravel())
        min_indices = np.flatnonzero(times.ravel() == min_times[registers])
        register_hashes[registers[min_indices]] = hashes[min_indices % len(hashes)]
        is_active = times[-1] < min_times.max()
        hashes = hashes[is_active]
        weights = weights[is_active]
        last_arrivals = times[-1][is_active]
        num_drawn = num_drawn + batch_size
        batch_size = 2 * batch_size
    return register_hashes


def compute_band_keys(
    shingles: WeightedShingles, bands: int, band_rows: int
) -> np.ndarray:
    """Return one LSH key per signature band, salted by position, or an empty array if there are no shingles."""
    if not len(shingles.hashes):
        return np.empty(0, np.int64)
    positions = np.arange(bands * band_rows, dtype=np.uint64)
    return (
        mix64(signature(shingles, len(positions)) + positions)
        .reshape(bands, band_rows)
        .sum(axis=1)
        .view(np.int64)
    )
