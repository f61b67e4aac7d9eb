"""Compute singular values and right singular vectors of a small square matrix via bidiagonalization.

See Fernando and Parlett, Accurate Singular Values and Differential qd Algorithms, 1994, and Dhillon and Parlett,
Orthogonal Eigenvectors and Relative Gaps, 2004. As in those papers, ``q`` and ``e`` are the squared diagonal and
superdiagonal entries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, islice
from typing import NamedTuple

import numpy as np

EPSILON = float(np.finfo(float).eps)
# Lowering the shift by this relative amount makes it roughly equidistant from eigenvalues that differ only by rounding.
_SHIFT_BACKOFF = 32 * EPSILON


class Bidiagonal(NamedTuple):
    """The upper bidiagonal matrix B of the factorization U B V^T, with V stored as ``basis``."""

    diagonal: np.ndarray
    above: np.ndarray
    basis: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Bidiagonal:
        """Bidiagonalize a square matrix with alternating left and right Householder reflections."""
        reduced = matrix.astype(float)
        basis = np.eye(len(matrix))
        for k in range(len(matrix) - 1):
            reflector = _householder_vector(reduced[k:, k])
            reduced[k:, k:] -= np.outer(2 * reflector, reflector @ reduced[k:, k:])
            reflector = _householder_vector(reduced[k, k + 1 :])
            for submatrix in (reduced[k:, k + 1 :], basis[:, k + 1 :]):
                submatrix -= np.outer(submatrix @ reflector, 2 * reflector)
        return cls(reduced.diagonal(), reduced.diagonal(1), basis)

    def singular_values(self) -> np.ndarray:
        """Return the singular values in descending order, computed with dqds.

        Only shifts are ever subtracted, so the smallest values have the same relative accuracy as the largest.
        """
        eigenvalues = []
        stack = [((self.diagonal**2).tolist(), (self.above**2).tolist(), 0.0)]
        while stack:
            q, e, total_shift = stack.pop()
            if not e:
                eigenvalues += [total_shift + value for value in q]
                continue
            pivots = _leading_pivots(q, e, total_shift)
            if (split := len(pivots)) < len(q):
                stack += [
                    (q[:split], e[: split - 1], total_shift),
                    (q[split:], e[split:], total_shift),
                ]
                continue
            # The reciprocal of the trace of the inverse is a lower bound on the smallest eigenvalue, up to rounding.
            shift = (
                (1 - 4 * len(q) * EPSILON) / sum(1 / pivot for pivot in pivots)
                if all(pivots)
                else 0.0
            )
            while not (shifted_qe := _dqds_step(q, e, shift)):
                shift /= 2
            stack.append((*shifted_qe, total_shift + shift))
        return np.sqrt(np.sort(eigenvalues)[::-1])

    def right_vectors(self, singular_values: np.ndarray) -> np.ndarray:
        """Return the original matrix's right singular vectors as orthonormal columns.

        ``singular_values`` must be the leading singular values, and all must be positive.
        """
        vectors = np.zeros((len(singular_values), len(self.diagonal)))
        for i, singular_value in enumerate(singular_values.tolist()):
            vectors[i] = self._eigenvector(singular_value**2, vectors[:i])
        return self.basis @ vectors.T

    def _eigenvector(self, eigenvalue: float, prev_vectors: np.ndarray) -> np.ndarray:
        """Return a unit eigenvector of B^T B for ``eigenvalue`` that is orthogonal to ``prev_vectors``.

        The best twist index is enough for an isolated eigenvalue. A repeated one needs a different index each time.
        """
        axis_coverage = (prev_vectors**2).sum(axis=0)
        candidates = chain(
            islice(self._twists(eigenvalue, axis_coverage), 1),
            self._twists(eigenvalue * (1 - _SHIFT_BACKOFF), axis_coverage),
        )
        best_vector, best_score = None, 0.0
        for vector, residual in candidates:
            error = abs(residual) / eigenvalue + EPSILON * np.linalg.norm(vector)
            for _ in range(2):
                vector -= (prev_vectors @ vector) @ prev_vectors
            if (score := np.linalg.norm(vector) / error) > best_score:
                best_vector, best_score = vector, score
            if best_score * len(vector) * _SHIFT_BACKOFF >= 1:
                break
        return best_vector / np.linalg.norm(best_vector)

    def _twists(
        self, shift: float, axis_coverage: np.ndarray
    ) -> Iterator[tuple[np.ndarray, float]]:
        """Yield a candidate eigenvector z and its residual from the twisted factorization at each row r.

        The matrix is factored top-down and bottom-up to r, so that z[r] = 1 and (B^T B - ``shift`` I) z is zero in all
        other rows. Candidates are ordered by ascending residual, except that rows whose axis is already spanned by
        previous vectors, as measured by ``axis_coverage``, come last.
        """
        q = (self.diagonal**2).tolist()
        e = (self.above**2).tolist()
        fallback_pivot = EPSILON * shift
        top_aux = [-shift]
        top_pivots = []
        bottom_aux = [q[-1] - shift]
        bottom_pivots = []
        for i, j in zip(range(len(e)), reversed(range(len(e)))):
            top_pivots.append(q[i] + top_aux[-1] or fallback_pivot)
            top_aux.append(top_aux[-1] * e[i] / top_pivots[-1] - shift)
            bottom_pivots.append(e[j] + bottom_aux[-1] or fallback_pivot)
            bottom_aux.append(
                (bottom_aux[-1] / bottom_pivots[-1] if e[j] else 1) * q[j] - shift
            )
        neg_off_diagonal = -self.diagonal[:-1] * self.above
        top_multipliers = neg_off_diagonal / top_pivots
        bottom_multipliers = neg_off_diagonal / bottom_pivots[::-1]
        residuals = np.add(top_aux, bottom_aux[::-1]) + shift
        for row in np.argsort(
            (np.abs(residuals) + fallback_pivot)
            / np.maximum(1 - axis_coverage, EPSILON)
        ):
            before = top_multipliers[:row][::-1].cumprod()[::-1]
            after = bottom_multipliers[row:].cumprod()
            yield np.concatenate([before, [1.0], after]), residuals[row]


def _householder_vector(vector: np.ndarray) -> np.ndarray:
    """Return the unit Householder vector that reflects ``vector`` onto the first axis, or zeros if already on it."""
    if not vector[1:].any():
        return np.zeros_like(vector)
    reflector = vector / np.abs(vector).max()
    reflector[0] += math.copysign(np.linalg.norm(reflector), reflector[0])
    return reflector / np.linalg.norm(reflector)


def _leading_pivots(q: list[float], e: list[float], total_shift: float) -> list[float]:
    """Return the pivots of a zero-shift step, stopping at the first ``e`` too small to affect any eigenvalue."""
    pivots = q[:1]
    for e_i, q_next in zip(e, q[1:]):
        if e_i <= EPSILON**2 * (total_shift + pivots[-1]):
            break
        pivots.append(q_next * (pivots[-1] / (pivots[-1] + e_i)))
    return pivots


def _dqds_step(
    q: list[float], e: list[float], shift: float
) -> tuple[list[float], list[float]] | None:
    """Return ``q`` and ``e`` with every eigenvalue reduced by ``shift``, or None if one would become negative."""
    new_q, new_e, pivot = [], [], q[0] - shift
    for e_i, q_next in zip(e, q[1:]):
        if pivot < 0:
            return None
        new_q.append(pivot + e_i)
        new_e.append(q_next * (e_i / new_q[-1]))
        pivot = q_next * (pivot / new_q[-1]) - shift
    return ([*new_q, pivot], new_e) if pivot >= 0 else None
