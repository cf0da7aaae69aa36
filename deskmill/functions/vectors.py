"""Vector arithmetic on one Arrow batch. These helpers run on executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Score matrices are computed in row slices of about this many entries to limit memory use per task.
_MAX_SLICE_ENTRIES = 1 << 22


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a list array to a matrix with one row per non-null vector."""
    count = len(vectors) - vectors.null_count
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(count, -1 if count else 0)
    )


def row_keys(matrix: np.ndarray) -> np.ndarray:
    """Return one sortable key per row; two keys are equal if and only if their rows are identical."""
    return (
        np.ascontiguousarray(matrix)
        .view(f"V{max(matrix.shape[1], 1) * matrix.itemsize}")
        .ravel()
    )


def to_list_array(
    values: pa.Array, sizes: np.ndarray, null_mask: np.ndarray | None = None
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes; ``null_mask`` marks null lists."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, values, mask=None if null_mask is None else pa.array(null_mask)
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def to_embeddings(matrix: np.ndarray) -> pa.ListArray:
    """Convert rows to float32 unit vectors; rows that are all zero or contain non-finite values become null."""
    is_valid = matrix.any(axis=1) & np.isfinite(matrix).all(axis=1)
    values = (
        normalize_rows(matrix[is_valid].astype(np.float64)).astype(np.float32).ravel()
    )
    return to_list_array(pa.array(values), is_valid * matrix.shape[1], ~is_valid)


def sparse_product(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray | None,
    dense: np.ndarray,
    num_rows: int,
) -> np.ndarray:
    """Compute ``A @ dense`` for the sparse matrix A with ``values`` (ones by default) at the given rows and columns."""
    product = np.empty((dense.shape[1], num_rows))
    for dim, weights in enumerate(np.ascontiguousarray(dense.T, np.float64)):
        product[dim] = np.bincount(
            rows,
            weights[columns] if values is None else weights[columns] * values,
            num_rows,
        )
    return product.T


def iter_row_slices(num_rows: int, num_columns: int) -> Iterator[slice]:
    """Yield row slices that split a ``num_rows`` by ``num_columns`` matrix into blocks of bounded size."""
    step = max(1, _MAX_SLICE_ENTRIES // max(num_columns, 1))
    return (slice(start, start + step) for start in range(0, num_rows, step))


def find_nearest_centroids(
    points: np.ndarray, centres: np.ndarray, count: int = 1
) -> np.ndarray:
    """Return, for each point, the unordered indices of the ``count`` centroids with the largest inner product."""
    count = min(count, len(centres))
    nearest = np.empty((len(points), count), np.int32)
    for row_slice in iter_row_slices(len(points), len(centres)):
        scores = points[row_slice] @ centres.T
        nearest[row_slice] = (
            scores.argmax(axis=1)[:, None]
            if count == 1
            else scores.argpartition(-count)[:, -count:]
        )
    return nearest
