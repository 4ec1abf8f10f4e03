"""Queries that run a streaming job over all available data and return its final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clustally.operators.relational.grouping import summarize
from clustally.plans.inputs import (
    PICKUP_DIMS,
    SAMPLE_PER_CLUSTER,
    SEED,
    TOP_PRODUCTS,
    extract_archived_files,
    start_centers,
)
from clustally.sources.lines import stream_lines
from clustally.sources.tables import read_table, stream_table
from clustally.streaming.clusters import ClusterAssigner, ClusterSampler, HourlyMoments
from clustally.streaming.periods import IncrementalKMeans, PeriodJob, SilhouetteMonitor
from clustally.streaming.reviews import (
    DailyProductRatings,
    ProductLeaderboard,
    RatingNormalizer,
    ReviewFileLoader,
)
from clustally.streaming.words import WordCounter
from clustally.workspace import materialize, new_scratch_path


def stream_ingest_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming review files and return loaded and quarantined line counts per file."""
    job = ReviewFileLoader(spark, new_scratch_path(spark, "review-loader"))
    return job.catch_up(
        stream_lines(spark, extract_archived_files(spark, data_dir, "review_lines"))
    )


def stream_normalize_ratings(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Normalize each incoming review against the user's rating history."""
    folder = folder or new_scratch_path(spark, "rating-normalizer")
    history = read_table(spark, data_dir, "reviews")
    job = RatingNormalizer(spark, folder, history)
    return job.catch_up(stream_table(spark, data_dir, "review_feed"))


def stream_best_products(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally maintain the top 10 products from the review feed."""
    folder = folder or new_scratch_path(spark, "leaderboard")
    job = ProductLeaderboard(spark, folder, TOP_PRODUCTS)
    return job.catch_up(stream_table(spark, data_dir, "review_feed"))


def stream_daily_product_ratings(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Aggregate ratings by product and event date, dropping messages more than a week late."""
    folder = folder or new_scratch_path(spark, "daily-ratings")
    job = DailyProductRatings(spark, folder)
    return job.catch_up(stream_table(spark, data_dir, "review_feed"))


def stream_word_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally maintain each word's count, document frequency and latest batch number."""
    folder = folder or new_scratch_path(spark, "word-counter")
    job = WordCounter(spark, folder)
    return job.catch_up(stream_table(spark, data_dir, "corpus_lines"))


def stream_assign_clusters(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Assign incoming points to fixed centers and report each center's count and fit per period."""
    folder = folder or new_scratch_path(spark, "assigner")
    job = ClusterAssigner(spark, folder, start_centers(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "feature_points"))


def stream_cluster_moments(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute cluster count, centroid and variance per event-time hour, including late pickups."""
    folder = folder or new_scratch_path(spark, "hourly-moments")
    job = HourlyMoments(spark, folder, PICKUP_DIMS, "picked_at")
    return job.catch_up(stream_table(spark, data_dir, "pickups")).selectExpr(
        "hour_start",
        "cluster_id",
        "n",
        "centroid[0] AS centroid_x",
        "centroid[1] AS centroid_y",
        "variance",
    )


def stream_cluster_sample(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain a uniform sample of 200 pickups per cluster without knowing the cluster sizes."""
    folder = folder or new_scratch_path(spark, "sampler")
    job = ClusterSampler(spark, folder, PICKUP_DIMS, SAMPLE_PER_CLUSTER, SEED)
    return job.catch_up(stream_table(spark, data_dir, "pickups"))


def stream_kmeans(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update the initial centers once per period and return one row per center coordinate."""
    folder = folder or new_scratch_path(spark, "kmeans-stream")
    centers = _run_period_job(IncrementalKMeans, spark, data_dir, folder)
    return centers.selectExpr("center_id", "posexplode(center) AS (dim, coord)", "n")


def stream_silhouette_monitor(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute each period's silhouette against all points seen so far to detect cluster drift."""
    folder = folder or new_scratch_path(spark, "monitor")
    return _run_period_job(SilhouetteMonitor, spark, data_dir, folder)


def _run_period_job(
    kind: type[PeriodJob], spark: SparkSession, data_dir: str, folder: str
) -> DataFrame:
    """Stream ``feature_points`` through a job. A period is complete once all its rows arrive."""
    points = read_table(spark, data_dir, "feature_points")
    manifest = materialize(summarize(points, "batch_no", n_rows="count(*)"))
    job = kind(spark, folder, start_centers(spark, data_dir), manifest=manifest)
    return job.catch_up(stream_table(spark, data_dir, "feature_points"))
