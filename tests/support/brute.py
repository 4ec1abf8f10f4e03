"""Brute-force reference implementations of the clustering algorithms and metrics."""

import numpy as np


def sq_distances(points, others):
    """Return the pairwise squared distance matrix, with one row per point."""
    return np.stack(
        [((points - other) ** 2).sum(axis=1) for other in np.asarray(others)], axis=1
    )


def assign(points, centers):
    """Return the index of each point's nearest center and the squared distance to it."""
    distances = sq_distances(points, centers)
    return distances.argmin(axis=1), distances.min(axis=1)


def sum_squared_errors(points):
    """Return the sum of squared distances from the centroid."""
    return ((points - points.mean(axis=0)) ** 2).sum()


def silhouettes(points, labels, among=None, squared=True):
    """Return each point's silhouette against all points, or those in the ``among`` mask."""
    among = np.ones(len(points), dtype=bool) if among is None else among
    clusters, cluster_idx = np.unique(labels, return_inverse=True)
    one_hot = (cluster_idx[among, None] == np.arange(len(clusters))).astype(float)
    means = []
    for start in range(0, len(points), 500):
        distances = sq_distances(
            np.asfortranarray(points[among]), points[start : start + 500]
        ).T
        means.append(
            (distances if squared else np.sqrt(distances))
            @ one_hot
            / one_hot.sum(axis=0)
        )
    means = np.concatenate(means)
    a = means[np.arange(len(points)), cluster_idx]
    b = np.where(cluster_idx[:, None] == np.arange(len(clusters)), np.inf, means).min(
        axis=1
    )
    return np.divide(b - a, np.maximum(a, b), out=np.zeros(len(points)), where=a != b)


def run_lloyd(points, centers, max_iter, max_shift=-1.0):
    """Run Lloyd's algorithm and return the final centers and the iteration count."""
    centers = np.array(centers, dtype=float)
    for iteration in range(1, max_iter + 1):
        labels, _ = assign(points, centers)
        prev_centers = centers.copy()
        for label in np.unique(labels):
            centers[label] = points[labels == label].mean(axis=0)
        if np.linalg.norm(centers - prev_centers, axis=1).max() <= max_shift:
            return centers, iteration
    return centers, max_iter
