"""Queries that fit k-means models, assign points and choose the number of clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clustally.jobs.models import (
    resumable_fit,
    resumable_sweep,
    save_clustering,
    save_model,
    save_table,
)
from clustally.operators.kmeans import by_set, divisive, fitting, seeding, selection
from clustally.operators.kmeans.lloyd import StoppingCriteria, until_converged
from clustally.operators.points.centers import assign_nearest_center
from clustally.plans.inputs import (
    FEATURE_DIMS,
    PICKUP_DIMS,
    SEED,
    embeddings,
    feature_points,
    load_pickup_points,
    start_centers,
)
from clustally.sources.tables import read_table
from clustally.workspace import new_scratch_path, create_local_df

UNTIL_SETTLED = until_converged(max_iter=10)


def fit_kmeans(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Fit k-means (k = 8) to the feature points with a fixed seed and save the model."""
    folder = folder or new_scratch_path(spark, "kmeans-model")
    points = feature_points(spark, data_dir, heavy=True)
    model = fitting.fit_kmeans(points, k=8, max_iter=20, seed=SEED)
    save_model(spark, model, folder)
    return model.to_frame(spark).selectExpr(
        "int(center_id) AS cluster_id", "center", "n", "sq_error"
    )


def kmeans_from_centers(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Fit k-means from given centres, checkpointing each iteration. Return a row per coordinate."""
    folder = folder or new_scratch_path(spark, "kmeans-iterations")
    points = feature_points(spark, data_dir)
    initial_centers = start_centers(spark, data_dir)
    model = resumable_fit(points, initial_centers, UNTIL_SETTLED, folder)
    return model.to_frame(spark).selectExpr(
        "center_id",
        "posexplode(center) AS (dim, coord)",
        "n",
        f"{model.iterations} AS n_rounds",
    )


def assign_clusters(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Assign each feature point to the nearest given centre and save the result as text files."""
    folder = folder or new_scratch_path(spark, "clustering")
    points = read_table(spark, data_dir, "feature_points")
    centers = read_table(spark, data_dir, "start_centers")
    assignments = fitting.assign_clusters(points, centers, FEATURE_DIMS)
    return save_clustering(assignments, folder).select(
        "point_id", "center_id", "sq_dist"
    )


def silhouette_sweep(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute SSE and exact silhouette for k = 2..11 from given centres, checkpointing each k."""
    folder = folder or new_scratch_path(spark, "sweep")
    points = feature_points(spark, data_dir, heavy=True)
    centers = start_centers(spark, data_dir)
    trials = resumable_sweep(points, centers, range(2, 12), UNTIL_SETTLED, folder)
    best = selection.best_k(trials)
    return create_local_df(
        spark,
        [
            (t.k, t.model.n_clusters, t.model.sq_error, t.silhouette, t is best)
            for t in trials
        ],
        "k int, n_clusters int, sq_error double, silhouette double, is_best boolean",
    )


def best_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select k in 2..11 for the feature points by highest sampled silhouette, with a fixed seed."""
    points = feature_points(spark, data_dir, heavy=True)
    trials = selection.silhouette_sweep(
        points, range(2, 12), max_iter=10, seed=SEED, sample_size=2000
    )
    best = selection.best_k(trials)
    return create_local_df(
        spark, [(best.k, best.silhouette)] if best else [], "k int, silhouette double"
    )


def best_k_clustering(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Cluster the embeddings with the best k in 2..5 and save the model and assignments."""
    folder = folder or new_scratch_path(spark, "best-clustering")
    points = embeddings(spark, data_dir)
    centers = seeding.init_centers_by_lowest_id(points, "vec_id", count=5)
    best = selection.best_k(
        selection.sweep_from_centers(points, centers, range(2, 6), StoppingCriteria(3))
    )
    if best is None:
        return create_local_df(
            spark, [], "vec_id bigint, k int, cluster_id int, silhouette double"
        )
    assignments = assign_nearest_center(points, best.model.centers).selectExpr(
        "vec_id",
        f"{best.k} AS k",
        "int(center_id) AS cluster_id",
        f"{best.silhouette!r}D AS silhouette",
    )
    store = save_model(spark, best.model, folder, assignments)
    return store.read("assignments")


def kmeans_restarts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Fit k-means (k = 5) with five seeds to show run-to-run variation, and save the best model."""
    folder = folder or new_scratch_path(spark, "kmeans-model")
    points = feature_points(spark, data_dir, heavy=True)
    restarts = selection.kmeans_restarts(points, k=5, max_iter=20, seeds=range(1, 6))
    best_seed = selection.select_best_seed(restarts)
    save_model(spark, restarts[best_seed].model, folder)
    return create_local_df(
        spark,
        [
            (
                seed,
                model.n_points,
                model.centers.coords.tolist(),
                model.sq_error,
                score,
                seed == best_seed,
            )
            for seed, (_, model, score) in restarts.items()
        ],
        "seed int, n_points bigint, centers array<array<double>>, sq_error double, "
        "silhouette double, is_best boolean",
    )


def farthest_first_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 12 initial centres by deterministic farthest-first traversal."""
    return seeding.farthest_first_centers(feature_points(spark, data_dir), k=12)


def fit_pickup_zones(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Cluster pickups into 200 zones (smaller in dense areas) and save the zone assignments."""
    folder = folder or new_scratch_path(spark, "pickup-zones")
    points = load_pickup_points(spark, data_dir)
    distinct_points = seeding.deduplicate_points(points)
    model = fitting.fit_kmeans(
        distinct_points, k=200, max_iter=20, seed=SEED, weight="copies"
    )
    assignments = assign_nearest_center(points, model.centers).selectExpr(
        "point_id", "int(center_id) AS zone_id"
    )
    save_model(spark, model, folder, assignments)
    return model.to_frame(spark).selectExpr(
        "int(center_id) AS zone_id", "center", "n", "sq_error"
    )


def refine_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the pickup clustering with five k-means iterations from its current centroids."""
    return fitting.refine_clustering(
        load_pickup_points(spark, data_dir), PICKUP_DIMS, iterations=5
    )


def choose_k_by_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recluster each point set independently and select its best k in 2..8."""
    return by_set.choose_k_by_set(
        read_table(spark, data_dir, "clustered_sets"), range(2, 9), SEED
    )


def divisive_clustering(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build and save a hierarchy of eight clusters, and return each feature point's leaf."""
    folder = folder or new_scratch_path(spark, "cluster-tree")
    points = feature_points(spark, data_dir, heavy=True)
    tree = divisive.divisive_clustering(points, k=8, seed=SEED)
    save_table(tree.to_frame(spark), folder, "tree")
    return tree.assign(points).select("point_id", "leaf_path")
