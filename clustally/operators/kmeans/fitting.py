"""Fit a single k-means model and assign points to centres."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clustally.arguments import require_integers
from clustally.functions.names import quote_columns
from clustally.functions.vectors import is_valid_point
from clustally.operators.clusters.distances import ClusterStats, nearest_clusters
from clustally.operators.clusters.moments import cluster_moments
from clustally.operators.kmeans.lloyd import (
    StoppingCriteria,
    fit_models,
    until_converged,
)
from clustally.operators.kmeans.model import KMeansModel
from clustally.operators.kmeans.passes import cached_points
from clustally.operators.kmeans.seeding import (
    build_coresets,
    get_candidate_count,
    init_centers_from_coreset,
)
from clustally.operators.points.centers import Centers, assign_nearest_center
from clustally.operators.points.validation import IS_LABELLED


def fit_kmeans(
    points: DataFrame, k: int, max_iter: int, seed: int, weight: str | None = None
) -> KMeansModel:
    """Fit ``k`` centres to all points using seeded, distance-weighted initialization.

    The fit stops on convergence or after ``max_iter`` iterations.
    ``weight`` names a column of frequency weights.
    """
    require_integers(2, k=k)
    require_integers(0, seed=seed)
    stop = until_converged(max_iter)
    with cached_points(points, weight) as point_set:
        coreset = build_coresets(point_set, [seed], get_candidate_count([k]))[seed]
        return fit_models(
            point_set, {k: init_centers_from_coreset(coreset, k, seed)}, stop
        )[k]


def fit_from_centers(
    points: DataFrame, initial_centers: Centers, stop: StoppingCriteria
) -> KMeansModel:
    """Run Lloyd's algorithm from the given centres, without any randomness."""
    with cached_points(points) as point_set:
        return fit_models(point_set, {0: initial_centers}, stop)[0]


def assign_clusters(points: DataFrame, centers: DataFrame, dims: int) -> DataFrame:
    """Add the nearest ``center_id`` and ``sq_dist`` from a ``center_id, center`` table of any size.

    Accepts unfiltered rows. For invalid points, both added columns and ``point`` are null.
    """
    other_cols = quote_columns(
        [column for column in points.columns if column != "point"]
    )
    masked = points.selectExpr(
        *other_cols, f"IF({is_valid_point('point', dims)}, point, NULL) AS point"
    )
    stats = ClusterStats.of_centers(
        centers.filter(is_valid_point("center", dims)), dims=dims
    )
    if stats.rows is not None:
        local_centers = Centers.from_pairs(
            (row["cluster_id"], row["centroid"]) for row in stats.rows
        )
        return assign_nearest_center(masked, local_centers)
    packed = masked.filter("point IS NOT NULL").selectExpr(
        "point", "struct(*) AS _source"
    )
    assigned = nearest_clusters(packed, stats).selectExpr(
        "_source.*", "bigint(cluster_id) AS center_id", "mean_sq_dist AS sq_dist"
    )
    return assigned.unionByName(
        masked.filter("point IS NULL"), allowMissingColumns=True
    )


def refine_clustering(points: DataFrame, dims: int, iterations: int) -> DataFrame:
    """Run k-means from an existing clustering's centroids, also assigning unlabelled points.

    Returns ``point_id, old_cluster, new_cluster, sq_dist, moved``; empty if no point has a label.
    """
    moments = cluster_moments(points.filter(IS_LABELLED))
    centroids = moments.selectExpr("cluster_id AS center_id", "centroid AS center")
    model = fit_from_centers(
        points, Centers.from_table(centroids, dims), StoppingCriteria(iterations)
    )
    assigned = assign_nearest_center(
        points if model.centers else points.filter("false"), model.centers
    )
    return assigned.selectExpr(
        "point_id",
        "cluster_id AS old_cluster",
        "int(center_id) AS new_cluster",
        "sq_dist",
        "NOT (cluster_id <=> center_id) AS moved",
    )
