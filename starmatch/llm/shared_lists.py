"""Exact maximum inner product search, in which anchors with similar directions share one sorted candidate list.

Every member of a cluster lies within the cluster's angular radius of its centroid. The angle between a member and a
candidate is therefore at least the candidate's angle to the centroid minus that radius, which gives an upper bound on
their inner product. Candidates are sorted by this bound, and a member's scan terminates early once the bound rules out
all remaining candidates.

See Abuzaid, Sethi, Bailis and Zaharia, To Index or Not to Index: Optimizing Exact Maximum Inner Product Search, 2019.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from starmatch.llm.vectors import directions

LOWEST, HIGHEST = -(2**63), 2**63 - 1
# Initial and maximum candidate batch size. All members scan the same batch, and the size doubles after each one.
_FIRST_STRIDE, _LONGEST_STRIDE = 64, 1_024
# Safety margin that exceeds the floating-point error in an angle or its cosine.
_BOUND_TOLERANCE = 1e-6
_KMEANS_ITERATIONS = 8


class LabeledVectors(NamedTuple):
    """Integer vectors with their ids, labels, L2 norms (``lengths``) and unit vectors (``directions``)."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    directions: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray
    ) -> LabeledVectors:
        return cls(
            ids, labels, vectors, np.linalg.norm(vectors, axis=1), directions(vectors)
        )

    def take(self, indices: np.ndarray) -> LabeledVectors:
        return LabeledVectors(*(field[indices] for field in self))


class ScoreBands(NamedTuple):
    """Score ranges to search. Each band is a top-k query for one ``member``, from ``low`` to ``high`` inclusive."""

    member: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SearchHits(NamedTuple):
    """The ``band``, candidate ``id`` and ``score`` of each hit, and the total number of inner products computed."""

    band: np.ndarray
    id: np.ndarray
    score: np.ndarray
    products: int


def fit_centroids(vectors: np.ndarray, count: int) -> np.ndarray:
    """Fit up to ``count`` centroids with spherical k-means. The first vectors are the seeds, so shuffle the input."""
    unit_vectors = directions(vectors)
    centroids = unit_vectors[:count]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (unit_vectors @ centroids.T).argmax(axis=1), unit_vectors)
        centroids = directions(sums)
    return centroids


def compute_angular_bounds(
    members: LabeledVectors, candidates: LabeledVectors
) -> np.ndarray:
    """Return an upper bound on each candidate's inner product with any member's unit vector."""
    centroid = directions(members.directions.sum(axis=0))
    radius = np.arccos(
        (members.directions[members.lengths > 0] @ centroid).clip(-1, 1)
    ).max(initial=0)
    min_angles = (
        np.arccos((candidates.directions @ centroid).clip(-1, 1))
        - radius
        - _BOUND_TOLERANCE
    )
    return candidates.lengths * (np.cos(min_angles.clip(0)) + _BOUND_TOLERANCE)


def search_top_k(
    members: LabeledVectors,
    bands: ScoreBands,
    candidates: LabeledVectors,
    k: int,
    same_label: bool,
) -> SearchHits:
    """Return the top ``k`` candidates in each band, excluding self-matches and breaking ties by lower id.

    Candidates must have the member's label if ``same_label`` is true, and a different label otherwise.
    """
    bounds = compute_angular_bounds(members, candidates)
    scan_order = np.lexsort((candidates.ids, -bounds))
    # Each band's threshold starts at its lower limit, and becomes its k-th best hit once it has k hits.
    thresholds = bands.low.copy()
    threshold_ids = np.full(len(bands.low), HIGHEST)
    top_hits = [np.zeros(0, np.int64)] * 3
    start, stride, n_products = 0, _FIRST_STRIDE, 0
    while start < len(scan_order):
        upper_bounds = members.lengths[bands.member] * bounds[scan_order[start]]
        active_bands = np.flatnonzero(
            (upper_bounds >= thresholds) & (thresholds <= bands.high)
        )
        if not len(active_bands):
            break
        member_indices, band_to_query = np.unique(
            bands.member[active_bands], return_inverse=True
        )
        queries = members.take(member_indices)
        batch = candidates.take(scan_order[start : start + stride])
        scores = _inner_products(queries, batch)[band_to_query]
        is_eligible = ((queries.labels[:, None] == batch.labels) == same_label) & (
            queries.ids[:, None] != batch.ids
        )
        min_score, max_tie_id, max_score = (
            values[active_bands, None]
            for values in (thresholds, threshold_ids, bands.high)
        )
        meets_threshold = (scores > min_score) | (
            (scores == min_score) & (batch.ids <= max_tie_id)
        )
        rows, columns = np.nonzero(
            is_eligible[band_to_query] & meets_threshold & (scores <= max_score)
        )
        new_hits = active_bands[rows], batch.ids[columns], scores[rows, columns]
        *top_hits, ranks = _top_k_per_band(
            *map(np.concatenate, zip(top_hits, new_hits)), k
        )
        full_bands, kth_ids, kth_scores = (field[ranks == k - 1] for field in top_hits)
        thresholds[full_bands], threshold_ids[full_bands] = kth_scores, kth_ids
        n_products += len(member_indices) * len(batch.ids)
        start = start + stride
        stride = min(2 * stride, _LONGEST_STRIDE)
    return SearchHits(*top_hits, n_products)


def _top_k_per_band(
    bands: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    order = np.lexsort((ids, -scores, bands))
    ranks = np.arange(len(order)) - np.searchsorted(bands[order], bands[order])
    top_indices = order[ranks < k]
    return bands[top_indices], ids[top_indices], scores[top_indices], ranks[ranks < k]


def _inner_products(left: LabeledVectors, right: LabeledVectors) -> np.ndarray:
    """Compute exact pairwise inner products, using much faster float math when all partial sums fit in the mantissa."""
    max_product = left.lengths.max() * right.lengths.max()
    if max_product < 2**52:
        return (left.vectors.astype(float) @ right.vectors.astype(float).T).astype(
            np.int64
        )
    if max_product * (1 + _BOUND_TOLERANCE) >= HIGHEST:
        raise OverflowError(
            "The inner products may not fit in 64 bits; quantize the vectors with a lower scale"
        )
    return left.vectors @ right.vectors.T
