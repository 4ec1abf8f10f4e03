"""NumPy operations on one Arrow batch of points, for models too large for SQL expressions.

``coords`` is always an n-by-d matrix of points and ``centers`` a k-by-d matrix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from clustally.functions.vectors import INVALID_POINT_MESSAGE

# Process points in slices so that temporary arrays fit in the CPU cache.
VALUES_PER_SLICE = 1 << 16
# Relative difference below which matrix multiplication cannot reliably order two distances.
TIE_TOLERANCE = 1e-12


def to_matrix(points: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of points to a column-major matrix."""
    lengths = points.value_lengths().to_numpy(zero_copy_only=False)
    values = points.flatten().to_numpy(zero_copy_only=False)
    if points.null_count or np.ptp(lengths) or not np.isfinite(values).all():
        raise ValueError(INVALID_POINT_MESSAGE)
    return np.asfortranarray(values.reshape(len(points), -1), dtype=np.float64)


def row_slices(n_rows: int, values_per_row: int) -> Iterator[slice]:
    """Split ``n_rows`` rows into slices of about :data:`VALUES_PER_SLICE` values."""
    step = max(16, VALUES_PER_SLICE // max(1, values_per_row))
    return (slice(start, start + step) for start in range(0, n_rows, step))


def sq_distances(coords: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Compute the k-by-n squared distance matrix from coordinate differences."""
    distances = np.empty((len(centers), len(coords)))
    for rows in row_slices(len(coords), centers.size):
        differences = np.subtract(coords[rows].T[None], centers[:, :, None], order="C")
        distances[:, rows] = np.square(differences, out=differences).sum(axis=1)
    return distances


def nearest_centers(
    coords: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest center and squared distance. Ties go to the lowest index."""
    if len(coords) * centers.size <= VALUES_PER_SLICE:
        distances = sq_distances(coords, centers)
        return distances.argmin(axis=0), distances.min(axis=0)
    labels = _nearest_by_matmul(coords, centers)
    differences = centers.T.take(labels, axis=1)
    differences -= coords.T
    return labels, np.square(differences, out=differences).sum(axis=0)


def _nearest_by_matmul(coords: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Find nearest centers with a fast matrix product, using direct distances for near ties."""
    origin = centers.mean(axis=0)
    sq_norms = np.square(centers - origin).sum(axis=1)
    coefficients = np.column_stack([-2 * (centers - origin), sq_norms])
    augmented = np.ones((coords.shape[1] + 1, len(coords)))
    np.subtract(coords.T, origin[:, None], out=augmented[:-1])
    margins = TIE_TOLERANCE * (
        np.einsum("ij,ij->j", augmented[:-1], augmented[:-1]) + sq_norms.max()
    )
    count_and_index = np.stack([np.ones(len(centers)), np.arange(len(centers))])

    match_stats = np.empty((2, len(coords)))
    for rows in row_slices(len(coords), len(centers)):
        scores = coefficients @ augmented[:, rows]
        np.less_equal(scores, scores.min(axis=0) + margins[rows], out=scores)
        match_stats[:, rows] = count_and_index @ scores
    labels = match_stats[1].astype(np.intp)
    is_ambiguous = match_stats[0] != 1
    labels[is_ambiguous] = sq_distances(coords[is_ambiguous], centers).argmin(axis=0)
    return labels


def split_own_and_neighbor(
    distances: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each point's distances to its own and nearest other cluster, and the latter's index.

    A label of -1 means the point belongs to none of these clusters. Modifies the k-by-n
    ``distances`` matrix in place.
    """
    columns = np.arange(len(labels))
    own_distances = distances[labels, columns]
    distances[labels, columns] = np.where(labels < 0, own_distances, np.inf)
    neighbors = distances.argmin(axis=0)
    return own_distances, distances[neighbors, columns], neighbors


def hash_to_uniform(coords: np.ndarray, salt: int) -> np.ndarray:
    """Hash each point's coordinates with ``salt`` to a deterministic uniform value in (0, 1]."""
    state = np.full(len(coords), salt, dtype=np.uint64)
    for column in coords.T:
        # SplitMix64 mixing steps. Adding 0.0 normalizes -0.0 to 0.0 so both hash the same.
        state += (column + 0.0).view(np.uint64)
        state = (state ^ (state >> 30)) * 0xBF58476D1CE4E5B9
        state = (state ^ (state >> 27)) * 0x94D049BB133111EB
        state ^= state >> 31
    return ((state >> 11) + 1) / 2.0**53
