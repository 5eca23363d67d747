"""Incremental eigendecomposition of a scatter matrix using rank-one updates.

Each update deflates the unaffected eigenpairs, then solves the secular equation for the new
eigenvalues (Bunch, Nielsen and Sorensen, 1978). Eigenvectors are computed with the formula of Gu
and Eisenstat (1994), which keeps them orthogonal even when the eigenvalues are tightly clustered.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EPSILON = np.finfo(np.float64).eps
MAX_ITERATIONS = 200


@dataclass
class Spectrum:
    """The ``mean`` and scatter matrix (sum of centred outer products) of ``count`` vectors.
    ``values`` holds the eigenvalues in ascending order; ``basis`` has the eigenvectors as columns.
    """

    count: int
    mean: np.ndarray
    values: np.ndarray
    basis: np.ndarray

    @classmethod
    def empty(cls, dimension: int) -> Spectrum:
        return cls(0, np.zeros(dimension), np.zeros(dimension), np.eye(dimension))

    def add(self, count: int, mean: np.ndarray, factors: np.ndarray) -> None:
        """Add a batch of vectors whose scatter matrix is the sum of outer products of ``factors``.

        Applies one rank-one update per factor, plus a correction for the difference between the
        two means. A single vector has no factors, so it only needs the mean correction.
        """
        total = self.count + count
        mean_delta = mean - self.mean
        for factor in (*factors, np.sqrt(self.count * count / total) * mean_delta):
            self.update(factor)
        self.count, self.mean = total, self.mean + mean_delta * (count / total)

    def merge(self, other: Spectrum) -> Spectrum:
        """Merge another spectrum in place, applying one rank-one update per eigenpair."""
        self.add(other.count, other.mean, (other.basis * np.sqrt(other.values)).T)
        return self

    def update(self, vector: np.ndarray) -> None:
        """Apply the rank-one update ``outer(vector, vector)``."""
        weights = self.basis.T @ vector
        scale = max(self.values[-1], weights @ weights)
        active = self._deflate(weights, 8 * EPSILON * scale)
        if active:
            poles = self.values[active] / scale
            roots, rotation = solve_secular(poles, weights[active] / np.sqrt(scale))
            self.values[active] = roots * scale
            self.basis[:, active] = self.basis[:, active] @ rotation
            order = np.argsort(self.values, kind="stable")
            self.values, self.basis = self.values[order], self.basis[:, order]

    def _deflate(self, weights: np.ndarray, tolerance: float) -> list[int]:
        """Return the indices of the eigenpairs to update: nonzero weights, distinct eigenvalues.

        If two eigenvalues are equal, an in-place Givens rotation moves both weights to one vector.
        """
        active = []
        for column in np.flatnonzero(
            np.abs(weights) * np.linalg.norm(weights) > tolerance
        ):
            if active and self.values[column] - self.values[active[-1]] <= tolerance:
                pair = [active.pop(), column]
                norm = np.hypot(*weights[pair])
                sine, cosine = weights[pair] / norm
                self.basis[:, pair] = self.basis[:, pair] @ [
                    [cosine, sine],
                    [-sine, cosine],
                ]
                weights[pair] = 0, norm
            active.append(column)
        return active


def solve_secular(
    poles: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues and eigenvectors of ``diag(poles) + outer(weights, weights)``.

    Poles must be strictly increasing and weights nonzero. The eigenvalues are the roots of
    ``1 + sum(weights**2 / (poles - root))``, one above each pole.
    """
    origins, offsets = _secular_roots(poles, weights**2)
    distances = poles - origins[:, None] - offsets[:, None]
    pole_diffs = poles - poles[:, None]
    np.fill_diagonal(pole_diffs, 1)
    # Recover the weights for which the computed roots are exact.
    corrected_weights = np.copysign(
        np.sqrt(np.abs(distances / pole_diffs).prod(axis=0)), weights
    )
    vectors = (corrected_weights / distances).T
    return origins + offsets, vectors / np.linalg.norm(vectors, axis=0)


def _secular_roots(
    poles: np.ndarray, weights_sq: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each root as its nearest pole and an offset, to preserve full precision.

    Each iteration solves a two-pole rational approximation fitted to the partial sums on either
    side and their derivatives. Falls back to bisection if a step would leave the root's bracket.
    """
    gaps = np.append(np.diff(poles), 4 * weights_sq.sum())
    midpoint_values = 1 + (
        weights_sq / (poles - poles[:, None] - gaps[:, None] / 2)
    ).sum(axis=1)
    in_upper_half = midpoint_values < 0
    origins = np.where(in_upper_half, np.roll(poles, -1), poles)
    lower_pole = np.where(in_upper_half, -gaps, 0)
    upper_pole = np.where(in_upper_half, 0, gaps)
    low, high = lower_pole / 2, upper_pole / 2
    shifted_poles = poles - origins[:, None]
    is_below = np.tri(len(poles), dtype=bool)

    offsets = low + high
    for _ in range(MAX_ITERATIONS):
        distances = shifted_poles - offsets[:, None]
        terms = weights_sq / distances
        residual = 1 + terms.sum(axis=1)
        derivatives = terms / distances
        unconverged = np.abs(residual) > 8 * EPSILON * (1 + np.abs(terms).sum(axis=1))
        if not unconverged.any():
            break
        low = np.where(residual < 0, offsets, low)
        high = np.where(residual > 0, offsets, high)
        lower_delta = lower_pole - offsets
        upper_delta = upper_pole - offsets
        lower_weight = derivatives.sum(axis=1, where=is_below) * lower_delta**2
        upper_weight = derivatives.sum(axis=1, where=~is_below) * upper_delta**2
        quadratic = residual - lower_weight / lower_delta - upper_weight / upper_delta

        linear = quadratic * (lower_pole + upper_pole) + lower_weight + upper_weight
        constant = lower_weight * upper_pole + upper_weight * lower_pole
        sqrt_disc = np.sqrt(np.abs(linear**2 - 4 * quadratic * constant))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(
                linear > 0,
                2 * constant / (linear + sqrt_disc),
                (linear - sqrt_disc) / quadratic / 2,
            )
        step = np.where((low < step) & (step < high), step, (low + high) / 2)
        offsets = np.where(unconverged, step, offsets)
    return origins, offsets
