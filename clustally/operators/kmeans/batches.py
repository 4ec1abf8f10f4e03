"""In-memory k-means routines for a single bounded batch of weighted points."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clustally.functions.matrices import (
    nearest_centers,
    split_own_and_neighbor,
    sq_distances,
    to_matrix,
)

# Batch fits are only used for initialization. They stop at the iteration limit, or once the
# relative reduction in squared error falls below the minimum gain.
MAX_BATCH_ITERATIONS = 30
MIN_BATCH_GAIN = 1e-4


class PointBatch(NamedTuple):
    """A coordinate matrix with a frequency weight and an optional random draw for each point."""

    coords: np.ndarray
    weights: np.ndarray
    draws: np.ndarray | None = None

    @classmethod
    def from_arrow(cls, rows: pa.RecordBatch) -> PointBatch:
        """Convert a non-empty Arrow batch with ``point`` and optional ``weight`` and ``draw``."""
        column_names = rows.schema.names
        return cls(
            to_matrix(rows["point"]),
            (
                rows["weight"].to_numpy()
                if "weight" in column_names
                else np.ones(len(rows))
            ),
            rows["draw"].to_numpy() if "draw" in column_names else None,
        )


def cell_totals(
    batch: PointBatch, centers: np.ndarray, rates: np.ndarray | None = None
) -> np.ndarray:
    """Assign points to the nearest centre and sum weight, squared error and coordinates per centre.

    With ``rates``, only points whose draw is below their centre's sampling rate are included.
    """
    labels, distances = nearest_centers(batch.coords, centers)
    weights = (
        batch.weights
        if rates is None
        else batch.weights * (batch.draws < rates[labels])
    )
    columns = (1.0, distances, *batch.coords.T)
    return np.column_stack(
        [np.bincount(labels, weights * c, len(centers)) for c in columns]
    )


def cell_stats(
    centers: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute centroids and variances from the output of :func:`cell_totals`.

    An empty cluster keeps its centre and gets infinite variance, so it is never a neighbour.
    """
    sizes = totals[:, 0]
    sse = totals[:, 1]
    coord_sums = totals[:, 2:]
    non_empty = sizes > 0
    centroids = np.divide(
        coord_sums, sizes[:, None], out=centers.copy(), where=non_empty[:, None]
    )
    mse = np.divide(sse, sizes, out=np.full(len(sizes), np.inf), where=non_empty)
    return centroids, np.maximum(mse - np.square(centroids - centers).sum(axis=1), 0)


def silhouette_total(
    batch: PointBatch, centers: np.ndarray, totals: np.ndarray
) -> float:
    """Return the weighted sum of the batch's silhouette scores against the clusters in ``totals``.

    Requires at least two non-empty clusters.
    """
    labels, _ = nearest_centers(batch.coords, centers)
    centroids, variances = cell_stats(centers, totals)
    a, b, _ = split_own_and_neighbor(
        sq_distances(batch.coords, centroids) + variances[:, None], labels
    )
    scores = np.divide(b - a, np.maximum(a, b), out=np.zeros_like(a), where=a != b)
    return float(scores @ batch.weights)


def init_kmeans_plus_plus(
    batch: PointBatch, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Select up to ``k`` distinct initial centres using greedy k-means++.

    The first j centres are a valid initialization for j clusters.
    """
    coords, weights = batch.coords, batch.weights
    center_indices = [rng.choice(len(coords), p=weights / weights.sum())]
    min_sq_dists = sq_distances(coords, coords[center_indices])[0]
    while len(center_indices) < k and (costs := weights * min_sq_dists).any():
        candidates = rng.choice(len(coords), 2 + int(np.log(k)), p=costs / costs.sum())
        candidate_sq_dists = np.minimum(
            min_sq_dists, sq_distances(coords, coords[candidates])
        )
        best = (candidate_sq_dists @ weights).argmin()
        center_indices.append(candidates[best])
        min_sq_dists = candidate_sq_dists[best]
    return coords[center_indices]


def fit_batch(batch: PointBatch, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm and return the final centres and their :func:`cell_totals`."""
    totals = cell_totals(batch, centers)
    for _ in range(MAX_BATCH_ITERATIONS):
        prev_sse = totals[:, 1].sum()
        centers, _ = cell_stats(centers, totals)
        totals = cell_totals(batch, centers)
        if totals[:, 1].sum() >= (1 - MIN_BATCH_GAIN) * prev_sse:
            break
    return centers, totals


def fit_with_restarts(
    batch: PointBatch, k: int, rng: np.random.Generator, n_init: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run :func:`fit_batch` from ``n_init`` initializations and return the lowest-error fit."""
    fits = (
        fit_batch(batch, init_kmeans_plus_plus(batch, k, rng)) for _ in range(n_init)
    )
    return min(fits, key=lambda fit: fit[1][:, 1].sum())
