"""Mean squared distances from points to clusters, computed from the clusters' moments."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from clustally.functions import matrices
from clustally.functions.names import quote_columns
from clustally.functions.vectors import validate_point, argmin, set_null_at, sq_distance
from clustally.operators.clusters.moments import cluster_moments
from clustally.operators.clusters.neighbors import compute_distances_with_numpy
from clustally.operators.clusters.table import OWN_INDEX, ClusterTable
from clustally.operators.points.centers import can_unroll
from clustally.operators.relational.grouping import summarize


class ClusterStats(ClusterTable):
    """Per-cluster size, centroid and variance: sufficient statistics for mean squared distances."""

    def __init__(
        self, moments: DataFrame, groups: Sequence[str] = (), dims: int | None = None
    ) -> None:
        super().__init__(
            moments.select(*groups, "cluster_id", "n", "centroid", "variance"), groups
        )
        self.dims = len(self.rows[0]["centroid"]) if self.rows else dims

    @classmethod
    def of(
        cls, clustering: DataFrame, *groups: str, dims: int | None = None
    ) -> ClusterStats:
        """Compute the statistics of a clustering. ``dims`` is only a performance hint."""
        return cls(cluster_moments(clustering, *groups), groups, dims)

    @classmethod
    def of_centers(
        cls, centers: DataFrame, *groups: str, dims: int | None = None
    ) -> ClusterStats:
        """Build zero-variance statistics from ``center_id, center`` and an optional ``n``."""
        size_expr = "n" if "n" in centers.columns else "0L AS n"
        columns = [
            "center_id AS cluster_id",
            size_expr,
            "center AS centroid",
            "0D AS variance",
        ]
        return cls(centers.selectExpr(*groups, *columns), groups, dims)

    def from_centroid(self, cluster: str) -> str:
        """Return SQL for the squared distance of ``point`` to the ``cluster`` struct's centroid."""
        return sq_distance("point", f"{cluster}.centroid", self.dims)

    def with_distances(self, blocks: DataFrame) -> DataFrame:
        """Add the array ``_distances``: the mean squared distance to each of ``_clusters``."""
        if can_unroll(self.single_block_size, self.dims):
            clusters = (
                f"get(_clusters, {index})" for index in range(self.single_block_size)
            )
            terms = (
                f"{self.from_centroid(cluster)} + {cluster}.variance"
                for cluster in clusters
            )
            validated = blocks.withColumn(
                "point", expr(validate_point("point", self.dims))
            )
            return validated.selectExpr("*", f"array({', '.join(terms)}) AS _distances")

        @arrow_udf("array<double>")
        def mean_sq_distances(
            points: pa.Array, centroids: pa.Array, variances: pa.Array
        ) -> pa.Array:
            repeated = points.take(variances.value_parent_indices())
            sq_diffs = np.square(
                repeated.flatten().to_numpy() - centroids.flatten().to_numpy()
            )
            distances = np.add.reduceat(sq_diffs, repeated.offsets.to_numpy()[:-1])
            offsets = variances.offsets.to_numpy()
            return pa.ListArray.from_arrays(
                offsets - offsets[0], distances + variances.flatten()
            )

        inputs = map(
            expr, ["point", "flatten(_clusters.centroid)", "_clusters.variance"]
        )
        return blocks.withColumn("_distances", mean_sq_distances(*inputs))


def cluster_distances(points: DataFrame, stats: ClusterStats) -> DataFrame:
    """Return one row per point-cluster pair, adding ``to_cluster`` and ``mean_sq_dist``."""
    input_cols = quote_columns(points.columns)
    pairs = stats.with_blocks(points).selectExpr(
        *input_cols, "explode(_clusters) AS _to"
    )
    return pairs.selectExpr(
        *input_cols,
        "_to.cluster_id AS to_cluster",
        f"{stats.from_centroid('_to')} + _to.variance AS mean_sq_dist",
    )


def own_and_neighbor_distances(clustering: DataFrame, stats: ClusterStats) -> DataFrame:
    """Add ``cluster_size, a, b, neighbor_id`` to every point.

    ``a`` is the mean squared distance to the assigned cluster, which has ``cluster_size`` points.
    ``b`` is the mean squared distance to the nearest other cluster, ``neighbor_id``, with ties
    broken by lowest id. ``b`` and ``neighbor_id`` are null if there is no other cluster.
    """
    has_clusters = stats.rows != []
    if has_clusters and not (
        stats.dims and can_unroll(stats.single_block_size, stats.dims)
    ):
        return compute_distances_with_numpy(clustering, stats, _mean_sq_distances)
    return split_own_distance(
        stats.with_distances(stats.with_blocks(clustering))
    ).selectExpr(
        *quote_columns(clustering.columns),
        "get(_clusters, _own).n AS cluster_size",
        "get(_distances, _own) AS a",
        "array_min(_others) AS b",
        f"get(_clusters, {argmin('_others')}).cluster_id AS neighbor_id",
    )


def nearest_clusters(points: DataFrame, stats: ClusterStats) -> DataFrame:
    """Add the nearest cluster's ``cluster_id`` and ``mean_sq_dist``, breaking ties by lowest id."""
    unlabelled = points.selectExpr("*", "int(NULL) AS cluster_id")
    return own_and_neighbor_distances(unlabelled, stats).selectExpr(
        *quote_columns(points.columns), "neighbor_id AS cluster_id", "b AS mean_sq_dist"
    )


def split_own_distance(distances: DataFrame) -> DataFrame:
    """Separate the distance to the assigned cluster from the distances to other clusters.

    Adds ``_own``, the assigned cluster's index in the block, and ``_others``, a copy of
    ``_distances`` with that entry set to null.
    """
    indexed = distances.selectExpr("*", f"{OWN_INDEX} AS _own")
    return indexed.selectExpr("*", f"{set_null_at('_distances', '_own')} AS _others")


def cluster_radii(clustering: DataFrame, stats: ClusterStats) -> DataFrame:
    """Return cluster statistics with ``radius``, the mean Euclidean distance to the centroid."""
    keys = [*stats.groups, "cluster_id"]
    radius_expr = f"avg(sqrt({stats.from_centroid('own')}))"
    return stats.frame.join(
        summarize(stats.with_own(clustering), *keys, radius=radius_expr), keys
    )


def _mean_sq_distances(clusters: pa.RecordBatch) -> Callable[[np.ndarray], np.ndarray]:
    centroids = matrices.to_matrix(clusters["centroid"])
    variances = clusters["variance"].to_numpy()
    return lambda coords: matrices.sq_distances(coords, centroids) + variances[:, None]
