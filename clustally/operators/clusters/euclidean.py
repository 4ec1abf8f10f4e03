"""Approximate silhouette under (non-squared) Euclidean distance, with a guaranteed error bound.

Euclidean distances cannot be recovered from moments, but they can be bounded: a point's mean
distance to a cell lies between its distance d from the cell's centroid and
``sqrt(d^2 + variance)``. Each cluster is split into grid cells that are small near its centroid and
larger further out, which gives a lower and an upper bound on every point's score. The grid is
refined until every cluster's error bound is within the tolerance. No pairwise distances between
points are computed.

In two dimensions, about a hundred cells per cluster are usually enough. The number of cells needed
grows quickly with the dimension, which increases runtime but does not affect accuracy.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clustally.arguments import require_positive
from clustally.functions import matrices
from clustally.functions.numbers import double
from clustally.functions.vectors import silhouette_score
from clustally.operators.clusters.distances import ClusterStats, cluster_radii
from clustally.operators.clusters.moments import cluster_moments
from clustally.operators.clusters.neighbors import compute_distances_with_numpy
from clustally.operators.clusters.table import ClusterTable
from clustally.operators.relational.grouping import summarize
from clustally.workspace import materialize

# Number of cells across a cluster's mean radius in the initial grid.
INITIAL_RESOLUTION = 2
# Each row holds all of a cluster's cells, so the collect limit is lower than the default.
MAX_COLLECTED_CLUSTERS = 128


def approx_euclidean_silhouette(
    clustering: DataFrame, dims: int, tolerance: float = 0.05
) -> DataFrame:
    """Return ``cluster_id, n, approx_silhouette, max_error`` for every cluster.

    The true mean score of the cluster's points is within ``max_error`` of the estimate, and
    ``max_error`` is at most ``tolerance``. Both are null if there is only one cluster.
    """
    require_positive(tolerance=tolerance)
    clustering = clustering.select("point", "cluster_id")
    radii = ClusterTable(
        cluster_radii(clustering, ClusterStats.of(clustering, dims=dims))
    )
    resolution = INITIAL_RESOLUTION
    collect_limit = MAX_COLLECTED_CLUSTERS
    while True:
        cells = ClusterTable(
            _summarize_cells(radii.with_own(clustering), resolution), (), collect_limit
        )
        estimates = materialize(_estimate_silhouettes(clustering, cells))
        if estimates.filter(f"max_error > {double(tolerance)}").isEmpty():
            return estimates
        resolution = 2 * resolution
        collect_limit = max(collect_limit >> dims, 1)


def _summarize_cells(clustering: DataFrame, resolution: int) -> DataFrame:
    """Return ``cluster_id, n, cells``, with the size, centroid and variance of each grid cell."""
    bin_expr = f"floor(asinh(try_divide(x - middle, own.radius)) * {resolution})"
    binned = clustering.selectExpr(
        "*", f"zip_with(point, own.centroid, (x, middle) -> {bin_expr}) AS cell"
    )
    return summarize(
        cluster_moments(binned, "cell"),
        "cluster_id",
        n="sum(n)",
        cells="sort_array(collect_list(struct(n, centroid, variance)))",
    )


def _estimate_silhouettes(clustering: DataFrame, cells: ClusterTable) -> DataFrame:
    lower = compute_distances_with_numpy(
        clustering, cells, partial(_mean_distances, with_spread=False)
    )
    lower = lower.selectExpr("point", "cluster_id", "a AS least_a", "b AS least_b")
    upper = compute_distances_with_numpy(
        lower, cells, partial(_mean_distances, with_spread=True)
    )
    score_bounds = summarize(
        upper,
        "cluster_id",
        n="count(*)",
        low=f"avg({silhouette_score('a', 'least_b')})",
        high=f"avg({silhouette_score('least_a', 'b')})",
    )
    return score_bounds.selectExpr(
        "cluster_id",
        "n",
        "(low + high) / 2 AS approx_silhouette",
        "(high - low) / 2 AS max_error",
    )


def _mean_distances(
    clusters: pa.RecordBatch, with_spread: bool
) -> Callable[[np.ndarray], np.ndarray]:
    cells = clusters["cells"].flatten()
    centroids = matrices.to_matrix(cells.field("centroid"))
    sizes = cells.field("n").to_numpy()
    variances = cells.field("variance").to_numpy() * with_spread
    cell_counts = clusters["cells"].value_lengths().to_numpy()
    cell_offsets = np.cumsum(cell_counts) - cell_counts
    weights = sizes / np.repeat(clusters["n"].to_numpy(), cell_counts)

    def compute_distances(coords: np.ndarray) -> np.ndarray:
        means = np.empty((len(coords), len(cell_counts)))
        for rows in matrices.row_slices(len(coords), len(centroids)):
            cell_distances = np.sqrt(
                matrices.sq_distances(centroids, coords[rows]) + variances
            )
            means[rows] = np.add.reduceat(
                cell_distances * weights, cell_offsets, axis=1
            )
        return means.T

    return compute_distances
