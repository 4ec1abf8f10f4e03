"""Clustering diagnostics: representative points, outliers, quality indices and centroid drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from clustally.arguments import require_positive
from clustally.functions.numbers import double
from clustally.functions.vectors import sq_distance
from clustally.operators.clusters.distances import (
    ClusterStats,
    cluster_radii,
    own_and_neighbor_distances,
)
from clustally.operators.clusters.silhouette import point_silhouettes
from clustally.operators.clusters.table import ClusterTable
from clustally.operators.relational.grouping import summarize

# Mean squared distances that are equal after rounding to this many decimals count as ties.
CENTRALITY_DECIMALS = 12


def cluster_representatives(clustering: DataFrame) -> DataFrame:
    """Return each cluster's medoid under squared distance, breaking ties by lowest point id."""
    stats = ClusterStats.of(clustering)
    members = stats.with_own(clustering).selectExpr(
        "*", f"{stats.from_centroid('own')} + own.variance AS mean_sq_dist"
    )
    member = f"struct(round(mean_sq_dist, {CENTRALITY_DECIMALS}), point_id, point, mean_sq_dist)"
    medoids = summarize(members, "cluster_id", n="count(*)", best=f"min({member})")
    return medoids.select(
        "cluster_id", "n", "best.point_id", "best.point", "best.mean_sq_dist"
    )


def cluster_outliers(clustering: DataFrame, variances: float = 9.0) -> DataFrame:
    """Return the points that are unusually far from their cluster's centroid.

    A point is an outlier if its squared distance exceeds ``variances`` times the cluster variance.
    ``nearest_cluster`` is the cluster with the nearest centroid. If it differs from ``cluster_id``,
    the point may be misassigned.
    """
    require_positive(variances=variances)
    stats = ClusterStats.of(clustering)
    outliers = (
        stats.with_own(clustering)
        .selectExpr("*", f"{stats.from_centroid('own')} AS sq_dist")
        .filter(f"sq_dist > {double(variances)} * own.variance")
    )
    centroids = ClusterStats(stats.frame.withColumn("variance", lit(0.0)))
    return own_and_neighbor_distances(outliers, centroids).selectExpr(
        "point_id",
        "cluster_id",
        "sq_dist",
        "try_divide(sq_dist, own.variance) AS variance_ratio",
        "IF(b < a OR b = a AND neighbor_id < cluster_id, neighbor_id, cluster_id) "
        "AS nearest_cluster",
    )


def cluster_quality_indices(clustering: DataFrame) -> DataFrame:
    """Return one row with the within- and between-cluster sums of squares and two quality indices.

    ``variance_ratio`` is the Calinski-Harabasz index (higher is better) and ``overlap_index`` is
    the Davies-Bouldin index (lower is better). Each is null where it would divide by zero.
    """
    stats = ClusterStats.of(clustering)
    table = ClusterTable(cluster_radii(clustering, stats))
    centroid_sq_dist = sq_distance("centroid", "other.centroid", stats.dims)
    cluster_pairs = (
        table.with_blocks(table.frame)
        .selectExpr(*table.frame.columns, "explode(_clusters) AS other")
        .selectExpr("*", f"{centroid_sq_dist} AS sq_gap")
    )
    cluster_metrics = summarize(
        cluster_pairs,
        "cluster_id",
        n="max(n)",
        within="max(n * variance)",
        # Summed over all clusters, this is 2N times the between-cluster sum of squares.
        spread="sum(sq_gap * n * other.n)",
        worst_overlap="max(try_divide(radius + other.radius, sqrt(sq_gap)))",
        shares_centroid="count_if(sq_gap = 0) > 1",
    )
    totals = summarize(
        cluster_metrics,
        n_points="coalesce(sum(n), 0)",
        n_clusters="int(count(*))",
        within_ss="coalesce(sum(within), 0)",
        between_ss="coalesce(sum(spread) / (2 * sum(n)), 0)",
        overlap_index="IF(bool_or(shares_centroid), NULL, avg(worst_overlap))",
    )
    between = "try_divide(between_ss, n_clusters - 1)"
    within = "try_divide(within_ss, n_points - n_clusters)"
    return totals.selectExpr(
        *totals.columns[:-1],
        f"try_divide({between}, {within}) AS variance_ratio",
        "overlap_index",
    )


def monthly_cluster_drift(
    clustering: DataFrame, time_col: str, dims: int | None = None
) -> DataFrame:
    """Return ``month_start, cluster_id, n, silhouette, centroid_shift`` per month and cluster.

    Each month is scored independently. ``centroid_shift`` is the Euclidean distance from the
    cluster's centroid in the most recent earlier month in which it had points.
    """
    month_expr = f"(year({time_col}) - 1970) * 12 + month({time_col}) - 1"
    points = clustering.filter(f"{time_col} IS NOT NULL").selectExpr(
        f"{month_expr} AS month_no", "cluster_id", "point"
    )
    stats = ClusterStats.of(points, "month_no", dims=dims)
    scores = summarize(
        point_silhouettes(points, stats),
        "month_no",
        "cluster_id",
        silhouette="avg(silhouette)",
    )
    prev_centroid = (
        "lag(centroid) OVER (PARTITION BY cluster_id ORDER BY month_no) AS previous"
    )
    monthly = stats.frame.selectExpr("*", prev_centroid).join(
        scores, ["month_no", "cluster_id"]
    )
    return monthly.selectExpr(
        "add_months(DATE'1970-01-01', month_no) AS month_start",
        "cluster_id",
        "n",
        "silhouette",
        f"sqrt({sq_distance('centroid', 'previous', dims)}) AS centroid_shift",
    )
