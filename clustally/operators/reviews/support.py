"""Supporting statistics for product scores: review counts, distinct users and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clustally.operators.relational.grouping import summarize
from clustally.operators.reviews.normalization import filter_valid_reviews

# 2^14 HyperLogLog registers give a standard error of 0.8%. Small sketches stay sparse and exact.
DISTINCT_SKETCH_BITS = 14
# The rank error of a quantile is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def review_count_distribution(reviews: DataFrame) -> DataFrame:
    """Bucket users and products by review count (1, 2-3, 4-7, ...), with their share of reviews."""
    entities = filter_valid_reviews(reviews).selectExpr(
        "stack(2, 'user', user_id, 'product', product_id) AS (side, entity_id)"
    )
    buckets = summarize(
        summarize(entities, "side", "entity_id", n="count(*)"),
        "side",
        "shiftleft(1L, length(bin(n)) - 1) AS size_from",
        n_ids="count(*)",
        n_reviews="sum(n)",
        max_reviews="max(n)",
    )
    return buckets.selectExpr(
        "*", "n_reviews / sum(n_reviews) OVER (PARTITION BY side) AS review_share"
    )


def approx_users_per_product(reviews: DataFrame) -> DataFrame:
    """Return ``product_id, n_reviews, approx_users``, using one HyperLogLog sketch per product."""
    # Hash the IDs first because the sketch ignores empty strings.
    estimate = f"hll_sketch_estimate(hll_sketch_agg(xxhash64(user_id), {DISTINCT_SKETCH_BITS}))"
    return summarize(
        filter_valid_reviews(reviews),
        "product_id",
        n_reviews="count(*)",
        approx_users=f"least(count(*), {estimate})",
    )


def approx_norm_rating_quantiles(normalized: DataFrame) -> DataFrame:
    """Estimate the median and p90 normalized rating per product; exact for small review counts."""
    quantiles = summarize(
        normalized,
        "product_id",
        n_reviews="count(*)",
        found=f"percentile_approx(norm_rating, array(0.5D, 0.9D), {QUANTILE_ACCURACY})",
    )
    return quantiles.selectExpr(
        "product_id", "n_reviews", "found[0] AS approx_median", "found[1] AS approx_p90"
    )
