"""Top-k search by inner product within one block of vectors. Runs on executors."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from deskmill.functions.vectors import (
    find_nearest_centroids,
    row_keys,
    sparse_product,
    iter_row_slices,
    normalize_rows,
)

SAMPLES_PER_CENTROID = 30

# Scores are rounded to six decimal places.
_SCORE_SCALE = 10**6
_NO_MATCH = np.iinfo(np.int64).min
# Put a cell's outliers in separate rings so they don't loosen the bound for vectors near the centroid.
_RING_QUANTILES = (0.55, 0.9)
_MIN_SIZE_FOR_RINGS = 64
_MAX_RING_SIZE = 400
# In radians; a conservative margin for single-precision rounding error.
_ANGLE_TOLERANCE = 0.02


class Matches(NamedTuple):
    """Pairs of query and vector row indices, ordered by query and then by descending score."""

    query: np.ndarray
    vector: np.ndarray
    score: np.ndarray


NO_MATCHES = Matches(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(cosines.clip(-1, 1))


def _get_ring_offsets(size: int) -> list[int]:
    """Return the offsets that split a cell into rings, assuming its members are sorted by angle to the centroid."""
    offsets = (
        {math.ceil(quantile * size) for quantile in _RING_QUANTILES}
        if size > _MIN_SIZE_FOR_RINGS
        else set()
    )
    return sorted(offsets.union(range(_MAX_RING_SIZE, size, _MAX_RING_SIZE)))


def _pop_top_k(rank_keys: np.ndarray, count: int) -> np.ndarray:
    """Return each row's ``count`` largest values in descending order, replacing them in place with ``_NO_MATCH``."""
    rows, top_keys = np.arange(len(rank_keys)), []
    for _ in range(count):
        columns = rank_keys.argmax(axis=1)
        top_keys.append(rank_keys[rows, columns])
        rank_keys[rows, columns] = _NO_MATCH
    return np.column_stack(top_keys)


def estimate_centroids(unit_vectors: np.ndarray, count: int) -> np.ndarray:
    """Estimate up to ``count`` centroids with a few k-means steps on a sample. A poor fit affects only speed."""
    count = min(count, len(unit_vectors))
    sample = unit_vectors[
        np.random.default_rng(0).permutation(len(unit_vectors))[
            : SAMPLES_PER_CENTROID * count
        ]
    ]
    centres = sample[:count]
    for _ in range(4):
        cells = find_nearest_centroids(sample, centres).ravel()
        centres = normalize_rows(
            sparse_product(cells, np.arange(len(sample)), None, sample, count)
        ).astype(np.float32)
    return centres


def assign_nearest_cells(
    vectors: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest cell and its angle to that cell's centroid."""
    cells = find_nearest_centroids(vectors, centres).ravel()
    return cells, _cosines_to_angles(
        np.einsum("ij,ij->i", normalize_rows(vectors), centres[cells])
    )


def compute_score_upper_bounds(
    queries: np.ndarray, centres: np.ndarray, radii: np.ndarray, max_norm: float
) -> np.ndarray:
    """Return a positive upper bound, per query and cell, on the rounded score of any vector within the cell radius."""
    min_angles = (
        _cosines_to_angles(normalize_rows(queries) @ centres.T)
        - radii
        - _ANGLE_TOLERANCE
    )
    return (
        np.cos(min_angles.clip(0, np.pi / 2))
        * max_norm
        * np.linalg.norm(queries, axis=1)[:, None]
        * 1.0001
        + 1 / _SCORE_SCALE
    )


class VectorBlockIndex:
    """Vectors grouped into cells around centroids for top-``count`` search. Ties go to the lower row index.

    By the triangle inequality, a query can prune any ring of a cell whose members all lie at a wider angle
    than its current top matches. This skips most pairs while keeping the result exact.
    """

    def __init__(
        self, vectors: np.ndarray, count: int, centres: np.ndarray | None = None
    ) -> None:
        self._vectors, self._count = vectors, count
        self._longest = float(np.linalg.norm(vectors, axis=1).max())
        # Only the first ``count`` occurrences of a duplicated vector can ever be returned.
        vector_keys = row_keys(vectors)
        order = vector_keys.argsort(kind="stable")
        candidates = np.concatenate(
            [
                order[:count],
                order[count:][
                    vector_keys[order[count:]] != vector_keys[order[:-count]]
                ],
            ]
        )

        unit_vectors = normalize_rows(vectors[candidates])
        self._centres = (
            estimate_centroids(unit_vectors, math.isqrt(len(unit_vectors)))
            if centres is None
            else centres
        )
        cells, angles = assign_nearest_cells(vectors[candidates], self._centres)
        order = np.lexsort((angles, cells))
        self._rings = [
            (cells[ring[0]], angles[ring[-1]] + _ANGLE_TOLERANCE, candidates[ring])
            for members in np.split(order, np.flatnonzero(np.diff(cells[order])) + 1)
            for ring in np.split(members, _get_ring_offsets(len(members)))
        ]

    def search(
        self,
        queries: np.ndarray,
        probes: int | None = None,
        floors: np.ndarray | None = None,
    ) -> Matches:
        """Return each query's top matches by rounded inner product, from all cells or only the ``probes`` nearest.

        ``floors`` optionally sets an inclusive minimum score for each query.
        """
        top_keys = np.full((len(queries), self._count), _NO_MATCH)
        floors = np.full(len(queries), -np.inf) if floors is None else floors
        for row_slice in iter_row_slices(
            len(queries), max(len(self._centres), _MAX_RING_SIZE)
        ):
            self._improve(
                top_keys[row_slice], queries[row_slice], probes, floors[row_slice]
            )
        is_match = top_keys != _NO_MATCH
        negated_scaled_scores, vector_indices = np.divmod(
            -top_keys[is_match], len(self._vectors)
        )
        query_indices = np.nonzero(is_match)[0]
        scores = -negated_scaled_scores / _SCORE_SCALE
        meets_threshold = scores >= floors[query_indices]
        return Matches(
            query_indices[meets_threshold],
            vector_indices[meets_threshold],
            scores[meets_threshold],
        )

    def _improve(
        self,
        top_keys: np.ndarray,
        queries: np.ndarray,
        probes: int | None,
        min_scores: np.ndarray,
    ) -> None:
        """Fill ``top_keys`` in place with integer keys that rank matches by rounded score, then by vector index.

        Rings are prefiltered in single precision and rescored in double only if they can improve a query's matches.
        """
        norms = np.linalg.norm(queries, axis=1).clip(min=1e-15)
        max_scores = norms * max(self._longest, 1e-15)
        error_margins = (
            1 / _SCORE_SCALE + queries.shape[1] * np.finfo(np.float32).eps * max_scores
        )
        angles = _cosines_to_angles(self._centres @ queries.T / norms)
        is_nearest = np.zeros(angles.shape, bool)
        np.put_along_axis(
            is_nearest,
            find_nearest_centroids(queries, self._centres, probes or 1).T,
            True,
            axis=0,
        )

        thresholds = min_scores - error_margins
        max_angles = np.where(
            thresholds > 0, _cosines_to_angles(thresholds / max_scores), np.pi
        ).astype(np.float32)
        # Search the nearest cells first, because they set a score threshold that prunes most of the others.
        for cell_mask in [is_nearest] if probes else [is_nearest, ~is_nearest]:
            for cell, radius, members in self._rings:
                ring = self._vectors[members]
                active = np.flatnonzero(
                    cell_mask[cell] & (angles[cell] <= max_angles + radius)
                )
                active = active[
                    (ring @ queries[active].T).max(axis=0) >= thresholds[active]
                ]
                if len(active):
                    scaled_scores = np.rint(
                        queries[active].astype(np.float64)
                        @ ring.T.astype(np.float64)
                        * _SCORE_SCALE
                    )
                    rank_keys = np.hstack(
                        [
                            top_keys[active],
                            scaled_scores.astype(np.int64) * len(self._vectors)
                            - members,
                        ]
                    )
                    top_keys[active] = _pop_top_k(rank_keys, self._count)
                    kth_scores = (
                        top_keys[active, -1] / len(self._vectors) / _SCORE_SCALE
                    )
                    thresholds[active] = cutoffs = (
                        np.maximum(kth_scores, min_scores[active])
                        - error_margins[active]
                    )
                    max_angles[active] = np.where(
                        cutoffs > 0,
                        _cosines_to_angles(cutoffs / max_scores[active]),
                        np.pi,
                    )
