"""Queries on raw text files, archived one row per line in the ``*_lines`` tables.

Each query extracts an archive's files and runs a file-based job on them. To process existing
files, call the job with their path or use the CLI. Job reports are logged.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from clustally.jobs import ingest
from clustally.jobs.bucket_study import bucket_study
from clustally.jobs.choose_k import SweepSettings, choose_k
from clustally.jobs.plot_points import plot_points
from clustally.jobs.rank_products import rank_products
from clustally.jobs.scaling_study import scaling_study
from clustally.jobs.score_clustering import sample_clustering, score_clustering
from clustally.jobs.word_stats import word_stats
from clustally.operators.reviews import audit
from clustally.plans.inputs import SEED, TOP_PRODUCTS, extract_archived_files
from clustally.sources import formats
from clustally.sources.tables import read_table
from clustally.workspace import new_scratch_path

log = logging.getLogger(__name__)

CLUSTERS_IN_PICKUP_FILES = 3
SWEEP = SweepSettings(k_start=8, n_values=5, max_iter=10, sample_size=2000, seed=SEED)


def rank_products_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products in the review files by user-normalized rating."""
    ranking = rank_products(
        spark, extract_archived_files(spark, data_dir, "review_lines"), TOP_PRODUCTS
    )
    log.info("%s", ranking)
    return ranking.to_frame(spark)


def word_stats_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document count, vocabulary size and average word length of the text files."""
    stats = word_stats(spark, extract_archived_files(spark, data_dir, "corpus_lines"))
    log.info("%s", stats)
    return stats.to_frame(spark)


def silhouette_report_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the estimated silhouette of the pickup files and the sample's exact silhouette."""
    input_dir = extract_archived_files(spark, data_dir, "pickup_lines")
    score = score_clustering(
        spark, input_dir, CLUSTERS_IN_PICKUP_FILES, t=1000, seed=SEED
    )
    log.info("%s", score)
    return score.to_frame(spark)


def choose_k_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep k = 8..12 on the point files and return centres, sampled silhouettes and the best k."""
    sweep = choose_k(
        spark, extract_archived_files(spark, data_dir, "point_lines"), SWEEP
    )
    log.info("%s", sweep)
    return sweep.to_frame(spark)


def sample_clustering_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Draw and score a reproducible sample of about 200 points per cluster in the pickup files."""
    input_dir = extract_archived_files(spark, data_dir, "pickup_lines")
    return sample_clustering(
        spark, input_dir, CLUSTERS_IN_PICKUP_FILES, 200, SEED, folder
    )


def plot_points_from_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build a 64x64 histogram of the point files' first two coordinates, in original units."""
    return plot_points(
        spark, extract_archived_files(spark, data_dir, "point_lines"), 64, folder
    )


def bucket_count_study(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Benchmark cost and hot-key skew for products and words with 1, 4, 16 and 64 salt buckets."""
    folder = folder or new_scratch_path(spark, "bucket-study")
    input_dirs = (
        extract_archived_files(spark, data_dir, name)
        for name in ("review_lines", "corpus_lines")
    )
    return bucket_study(spark, *input_dirs, [1, 4, 16, 64], folder)


def sweep_scaling_study(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Benchmark the sweep's read, clustering and scoring times on 25%, 50% and 100% of cores."""
    folder = folder or new_scratch_path(spark, "scaling-study")
    input_dir = extract_archived_files(spark, data_dir, "point_lines")
    return scaling_study(spark, input_dir, SWEEP, folder)


def ingest_reviews(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest the review files into a typed table, quarantining malformed lines."""
    folder = folder or new_scratch_path(spark, "reviews")
    input_dir = extract_archived_files(spark, data_dir, "review_lines")
    return ingest.ingest_reviews(spark, input_dir, folder).accepted


def ingest_documents(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest the text files into a table of documents, each with a generated ID and source file."""
    folder = folder or new_scratch_path(spark, "documents")
    input_dir = extract_archived_files(spark, data_dir, "corpus_lines")
    return ingest.ingest_documents(spark, input_dir, folder)


def ingest_points(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest the plain and gzip point files into a typed table, quarantining malformed lines."""
    folder = folder or new_scratch_path(spark, "points")
    input_dir = extract_archived_files(spark, data_dir, "point_lines")
    return ingest.ingest_points(spark, input_dir, folder).accepted


def ingest_clustered_points(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest the pickup files into a typed table, quarantining malformed lines."""
    folder = folder or new_scratch_path(spark, "clustering")
    input_dir = extract_archived_files(spark, data_dir, "pickup_lines")
    return ingest.ingest_clustered_points(
        spark, input_dir, folder, k=CLUSTERS_IN_PICKUP_FILES
    ).accepted


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid reviews directly from the files without writing a table."""
    return formats.read_reviews(
        spark, extract_archived_files(spark, data_dir, "review_lines"), strict=False
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents directly from the files without writing a table."""
    return formats.read_documents(
        spark, extract_archived_files(spark, data_dir, "corpus_lines")
    )


def read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid points directly from the files without writing a table."""
    return formats.read_points(
        spark, extract_archived_files(spark, data_dir, "point_lines"), strict=False
    )


def read_clustered_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid clustered points directly from the files without writing a table."""
    input_dir = extract_archived_files(spark, data_dir, "pickup_lines")
    return formats.read_clustered_points(
        spark, input_dir, strict=False, k=CLUSTERS_IN_PICKUP_FILES
    )


def audit_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each review file's malformed and anomalous lines and whether it passes strict mode."""
    archive = read_table(spark, data_dir, "review_lines")
    return audit.audit_review_files(archive.selectExpr("file_name", "raw_line AS line"))
