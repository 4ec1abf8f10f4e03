"""Queries on the review history and the review feed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from clustally.jobs import latest_reviews, product_scores
from clustally.operators.reviews import (
    backtest,
    normalization,
    offsets,
    ranking,
    segments,
    similarity,
    support,
)
from clustally.plans.inputs import SEED, TOP_PRODUCTS
from clustally.sources.tables import read_table
from clustally.workspace import materialize, new_scratch_path

log = logging.getLogger(__name__)


def user_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count and mean rating for each user."""
    return normalization.user_mean_ratings(_reviews(spark, data_dir))


def normalize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each rating by subtracting the user's mean rating."""
    return normalization.normalize_ratings(_reviews(spark, data_dir))


def norm_ratings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time normalized ratings, using only each user's earlier reviews."""
    return normalization.normalize_as_of(_reviews(spark, data_dir))


def max_norm_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's highest normalized rating and the user who gave it."""
    return ranking.max_norm_ratings(normalize_ratings(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 products from the score table, breaking ties by product ID."""
    return ranking.top_products(max_norm_ratings(spark, data_dir), top=100)


def best_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 products with the highest user-normalized rating."""
    return ranking.best_products(_reviews(spark, data_dir), TOP_PRODUCTS)


def best_products_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 products, including ties at the cutoff."""
    return ranking.best_products_with_ties(_reviews(spark, data_dir), top=100)


def best_products_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products for each calendar year."""
    return ranking.best_products_by_year(_reviews(spark, data_dir), TOP_PRODUCTS)


def product_monthly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate normalized ratings by product and month, with a running maximum."""
    return ranking.product_monthly_scores(normalize_ratings(spark, data_dir))


def product_rank_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's change in rank after normalizing for user bias."""
    return ranking.product_rank_shift(normalize_ratings(spark, data_dir))


def review_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of review counts per user and per product, in power-of-two bins."""
    return support.review_count_distribution(_reviews(spark, data_dir))


def approx_product_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reviewers for each product."""
    reviewer_counts = support.approx_users_per_product(_reviews(spark, data_dir))
    return reviewer_counts.withColumnRenamed("approx_users", "approx_reviewers")


def approx_norm_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's median and p90 normalized rating, which are robust to outliers."""
    return support.approx_norm_rating_quantiles(normalize_ratings(spark, data_dir))


def rating_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return jointly fitted user and product bias terms."""
    return offsets.fit_bias_model(
        _reviews(spark, data_dir), iterations=10, damping=5
    ).offsets()


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each feed message's rating with a model fitted on history only, and log the RMSE."""
    model = offsets.fit_bias_model(_reviews(spark, data_dir), iterations=1, damping=3)
    feed = read_table(spark, data_dir, "review_feed")
    messages = feed.select("message_id", "product_id", "user_id", "rating").distinct()
    predictions = materialize(model.predict(messages))
    log.info(
        "Prediction errors: %s",
        offsets.compute_prediction_rmse(predictions).first().asDict(),
    )
    return predictions.select("message_id", "product_id", "user_id", "predicted_rating")


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's 10 most similar products with at least five reviewers in common."""
    return similarity.similar_products(
        _reviews(spark, data_dir), TOP_PRODUCTS, min_common=5
    )


def backtest_product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest three product scores computed from history against the ratings in the feed."""
    feed = read_table(spark, data_dir, "review_feed")
    messages = feed.select("message_id", "product_id", "user_id", "rating").distinct()
    return backtest.backtest_scores(_reviews(spark, data_dir), messages, TOP_PRODUCTS)


def segment_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into 2 to 6 segments by rating behavior, and log the silhouette for each k."""
    result = segments.segment_users(
        _reviews(spark, data_dir), range(2, 7), max_iter=20, seed=SEED
    )
    log.info(
        "Silhouette by k: %s", {trial.k: trial.silhouette for trial in result.trials}
    )
    return result.users


def upsert_latest_reviews(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the feed into a stored table and return the latest rating per user and product."""
    feed = read_table(spark, data_dir, "review_feed")
    folder = folder or new_scratch_path(spark, "latest-reviews")
    return latest_reviews.upsert_latest_reviews(_reviews(spark, data_dir), feed, folder)


def refresh_product_scores(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the stored product scores that change when the feed is added to the history."""
    feed = read_table(spark, data_dir, "review_feed")
    folder = folder or new_scratch_path(spark, "product-scores")
    return product_scores.refresh_product_scores(
        _reviews(spark, data_dir), feed, folder
    )


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")
