"""Queries that profile and evaluate existing clusterings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clustally.operators.clusters import (
    comparison,
    diagnostics,
    distances,
    euclidean,
    moments,
    sampling,
    silhouette,
)
from clustally.operators.points import validation
from clustally.plans.inputs import (
    PICKUP_DIMS,
    SAMPLE_PER_CLUSTER,
    SEED,
    embeddings,
    load_labelled_pickups,
)
from clustally.sources.tables import read_table


def audit_clusterings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data quality issues in each point set that would break silhouette scoring."""
    return validation.audit_clusterings(read_table(spark, data_dir, "clustered_sets"))


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point count and share for each of 12 clusters, including empty ones."""
    return moments.cluster_sizes(load_labelled_pickups(spark, data_dir), k=12)


def cluster_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's count, sums, centroid and variance, with one row per dimension."""
    per_dimension = moments.cluster_moments(
        load_labelled_pickups(spark, data_dir)
    ).selectExpr("*", "posexplode(vec_sum) AS (dim, total)")
    return per_dimension.selectExpr(
        "cluster_id",
        "dim",
        "n",
        "total AS vec_sum",
        "centroid[dim] AS centroid",
        "sq_sum",
        "variance",
    )


def poisson_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample of about 200 points per cluster."""
    sample = sampling.poisson_sample(
        load_labelled_pickups(spark, data_dir), SAMPLE_PER_CLUSTER, SEED
    )
    return sample.select("point_id", "point", "cluster_id", "keep_probability")


def cluster_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean squared distance from each point to each cluster."""
    clustering = load_labelled_pickups(spark, data_dir)
    point_distances = distances.cluster_distances(
        clustering, distances.ClusterStats.of(clustering)
    )
    return point_distances.select(
        "point_id", "to_cluster", "cluster_id", "mean_sq_dist"
    )


def point_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's silhouette score and nearest neighbouring cluster."""
    scores = silhouette.point_silhouettes(load_labelled_pickups(spark, data_dir))
    return scores.select(
        "point_id", "cluster_id", "a", "b", "neighbor_id", "silhouette"
    )


def exact_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean silhouette, both including and excluding self-distances."""
    return silhouette.exact_silhouette(load_labelled_pickups(spark, data_dir))


def approx_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean silhouette of all points against about 200 sampled points per cluster."""
    return silhouette.approx_silhouette(
        load_labelled_pickups(spark, data_dir), SAMPLE_PER_CLUSTER, SEED
    )


def silhouette_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the estimated silhouette of all points and the exact silhouette of the sample used."""
    return silhouette.silhouette_report(
        load_labelled_pickups(spark, data_dir), SAMPLE_PER_CLUSTER, SEED
    )


def reproducible_silhouette_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silhouette report from an MD5-based sample that other engines can reproduce."""
    clustering = load_labelled_pickups(spark, data_dir)
    return silhouette.silhouette_report(
        clustering, SAMPLE_PER_CLUSTER, SEED, portable=True
    )


def approx_silhouette_by_sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare estimates at four sample sizes with the exact silhouette, to help choose a size."""
    clustering = load_labelled_pickups(spark, data_dir)
    return silhouette.silhouette_by_sample_size(
        clustering, (100, 500, 2000, 8000), SEED, PICKUP_DIMS
    )


def approx_euclidean_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cluster's silhouette to within 0.05, using unsquared Euclidean distance."""
    clustering = load_labelled_pickups(spark, data_dir)
    return euclidean.approx_euclidean_silhouette(clustering, PICKUP_DIMS).drop(
        "max_error"
    )


def cluster_silhouette_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean, min and median silhouette and misplaced point count, to find weak clusters."""
    return silhouette.cluster_silhouette_profile(load_labelled_pickups(spark, data_dir))


def silhouette_by_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette of each clustered point set. Sets may differ in dimensionality."""
    return silhouette.silhouette_by_set(read_table(spark, data_dir, "clustered_sets"))


def embedding_label_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette of each embedding label using cosine distance."""
    vectors = embeddings(spark, data_dir, heavy=True).filter("label IS NOT NULL")
    labelled = vectors.selectExpr("point", "label AS cluster_id")
    return silhouette.cosine_silhouettes(labelled).withColumnRenamed(
        "cluster_id", "label"
    )


def cluster_representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's medoid, the member closest to its centroid."""
    return diagnostics.cluster_representatives(load_labelled_pickups(spark, data_dir))


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find points over three standard deviations from their centroid, and their nearest cluster."""
    return diagnostics.cluster_outliers(
        load_labelled_pickups(spark, data_dir), variances=9.0
    )


def cluster_quality_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute within/between-cluster scatter and Calinski-Harabasz and Davies-Bouldin indices."""
    return diagnostics.cluster_quality_indices(load_labelled_pickups(spark, data_dir))


def monthly_cluster_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each cluster's size, silhouette and centroid shift by month to detect drift."""
    clustering = load_labelled_pickups(spark, data_dir)
    return diagnostics.monthly_cluster_drift(clustering, "picked_at", PICKUP_DIMS)


def compare_clusterings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fine and coarse clusterings by silhouette and adjusted Rand index."""
    labelled = load_labelled_pickups(spark, data_dir).filter("coarse_id >= 0")
    metrics = comparison.compare_clusterings(labelled, "cluster_id", "coarse_id")
    return metrics.toDF(
        "n_points", "fine_silhouette", "coarse_silhouette", "adjusted_rand"
    )


def cluster_merge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster pair's mean squared distance and the silhouette if they were merged."""
    return comparison.cluster_merge_candidates(load_labelled_pickups(spark, data_dir))
