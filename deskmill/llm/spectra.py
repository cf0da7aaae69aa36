"""Task-local eigendecomposition of a scatter matrix, maintained incrementally with rank-one updates.

The matrix itself is never formed. Adding ``z z^T`` to ``diag(d)`` moves the eigenvalues to the roots of the secular
equation ``1 + sum(z_j^2 / (d_j - lambda)) = 0`` (Bunch, Nielsen and Sorensen 1978). The eigenvectors are computed from
the roots in a way that preserves orthogonality (Gu and Eisenstat 1994).
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

_EPSILON = np.finfo(np.float64).eps
# Interpolation converges in under ten iterations. This limit lets pure bisection exhaust the range of a double.
_MAX_ITERATIONS = 1200


def _deflate(poles: np.ndarray, z: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return the indices of the eigenpairs that remain after deflation. ``poles`` and ``z`` are scaled to at most 1.

    An eigenpair is deflated if its component of ``z`` is negligible. For two equal eigenvalues, a Givens rotation
    zeroes one of the two components. The rotation modifies ``z`` and ``vectors`` in place.
    """
    active = np.flatnonzero(np.abs(z) * np.linalg.norm(z) > 8 * _EPSILON)
    repeated = np.flatnonzero(np.diff(poles[active]) <= 8 * _EPSILON)
    for index in repeated:
        pair = active[index : index + 2]
        norm = math.hypot(*z[pair])
        sine, cosine = z[pair] / norm
        vectors[:, pair] = vectors[:, pair] @ np.array(
            [[cosine, sine], [-sine, cosine]]
        )
        z[pair] = 0.0, norm
    return np.delete(active, repeated)


def secular_gaps(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return ``poles[j] - root[i]`` for all roots of ``1 + sum(weights / (poles - lambda))``.

    The poles must be strictly increasing. Each root lies between two poles and is computed as an offset from the
    nearer one, so even its smallest gap has full relative precision. Each iteration solves a two-pole approximation
    and falls back to bisection if the result is outside the bracket.
    """
    widths = np.append(np.diff(poles), 2 * weights.sum())
    pole_diffs = poles - poles[:, None]
    in_lower_half = 1 + (weights / (pole_diffs - widths[:, None] / 2)).sum(axis=1) >= 0
    in_lower_half[-1] = True
    shifted_poles = pole_diffs[np.arange(len(poles)) + ~in_lower_half]
    left_pole = np.where(in_lower_half, 0.0, -widths)
    right_pole = left_pole + widths
    low, high = left_pole / 2, right_pole / 2
    offsets = low + high
    is_left = np.tri(len(poles), dtype=bool)

    for _ in range(_MAX_ITERATIONS):
        gaps = shifted_poles - offsets[:, None]
        terms = weights / gaps
        residual = 1 + terms.sum(axis=1)
        low = np.where(residual < 0, offsets, low)
        high = np.where(residual > 0, offsets, high)
        unconverged = np.abs(residual) > 8 * _EPSILON * (1 + np.abs(terms).sum(axis=1))
        unconverged &= high - low > 2 * _EPSILON * np.abs(offsets)
        if not unconverged.any():
            return gaps
        slopes = terms / gaps
        left = left_pole - offsets
        right = right_pole - offsets
        left_slope = slopes.sum(axis=1, where=is_left)
        right_slope = slopes.sum(axis=1, where=~is_left)
        # The root of the approximation satisfies a * step^2 - b * step + c = 0.
        a = residual - left * left_slope - right * right_slope
        c = left * right * residual
        b = (left + right) * residual - left * right * (left_slope + right_slope)
        sqrt_discriminant = np.sqrt(np.abs(b**2 - 4 * a * c))
        with np.errstate(divide="ignore", invalid="ignore"):
            guess = offsets + np.where(
                b > 0,
                2 * c / (b + sqrt_discriminant),
                (b - sqrt_discriminant) / (2 * a),
            )
        offsets = np.where(
            unconverged,
            np.where((low < guess) & (guess < high), guess, (low + high) / 2),
            offsets,
        )
    raise ArithmeticError("The secular equation did not converge.")


def rank_one_update(
    values: np.ndarray, vectors: np.ndarray, update: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues (ascending) and eigenvectors (columns) after adding the outer product of ``update``."""
    z = vectors.T @ update
    if not z @ z:
        return values, vectors
    scale = max(values[-1], z @ z)
    values = values / scale
    z = z / math.sqrt(scale)
    vectors = vectors.copy()
    active = _deflate(values, z, vectors)
    if len(active):
        poles = values[active]
        gaps = secular_gaps(poles, z[active] ** 2)
        # Recompute z so that the computed roots are exact for it.
        z_hat = np.sqrt(
            np.abs((gaps / (poles - poles[:, None] + np.eye(len(poles)))).prod(axis=0))
        )
        rotation = np.copysign(z_hat, z[active]) / gaps
        vectors[:, active] = (
            vectors[:, active]
            @ (rotation / np.linalg.norm(rotation, axis=1, keepdims=True)).T
        )
        values[active] = poles - gaps.diagonal()
    order = values.argsort(kind="stable")
    return values[order] * scale, vectors[:, order]


@dataclass(frozen=True)
class Spectrum:
    """The ``count`` and ``mean`` of a set of points, and the ascending eigenpairs of their centred scatter matrix."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dimension: int) -> Spectrum:
        return cls(0, np.zeros(dimension), np.zeros(dimension), np.eye(dimension))

    def with_points(self, points: np.ndarray) -> Spectrum:
        """Return the spectrum with the centred rows of ``points`` added as rank-one updates.

        If there are more rows than dimensions, the matrix is first reduced to the R factor of its QR decomposition.
        R has the same scatter matrix and needs one update per dimension instead of one per point.
        """
        mean = points[0] + (points - points[0]).mean(axis=0)
        centred = points - mean
        return self._joined(
            len(points),
            mean,
            np.linalg.qr(centred, mode="r") if len(points) > len(mean) else centred,
        )

    def merged(self, other: Spectrum) -> Spectrum:
        """Return the combined spectrum, using one rank-one update per eigenpair of ``other``."""
        if not self.count:
            return other
        return self._joined(
            other.count, other.mean, (other.vectors * np.sqrt(other.values)).T
        )

    def _joined(
        self, count: int, mean: np.ndarray, updates: Iterable[np.ndarray]
    ) -> Spectrum:
        """Apply the rank-one ``updates``, plus one that corrects for the difference between the two means."""
        total = self.count + count
        mean_diff = mean - self.mean
        values, vectors = self.values, self.vectors
        for update in (*updates, mean_diff * math.sqrt(self.count * count / total)):
            values, vectors = rank_one_update(values, vectors, update)
        return Spectrum(total, self.mean + mean_diff * (count / total), values, vectors)

    def to_bytes(self) -> bytes:
        return np.concatenate(
            [[self.count], self.mean, self.values, self.vectors.ravel()]
        ).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> Spectrum:
        flat = np.frombuffer(data)
        rows = flat[1:].reshape(-1, math.isqrt(len(flat)) - 1)
        return cls(int(flat[0]), rows[0], rows[1], rows[2:])
