"""Mean-center ratings per user so that they are comparable across users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from clustally.functions.names import quote_columns
from clustally.functions.numbers import is_finite
from clustally.operators.relational.grouping import summarize
from clustally.operators.relational.ordering import with_prefix_sums
from clustally.operators.relational.skew import skew_join, detect_hot_keys
from clustally.workspace import create_local_df

IS_VALID_REVIEW = (
    f"product_id IS NOT NULL AND user_id IS NOT NULL AND {is_finite('rating')}"
)


def filter_valid_reviews(reviews: DataFrame) -> DataFrame:
    """Keep reviews with both IDs and a finite rating, even if duplicated or out of range."""
    return reviews.filter(IS_VALID_REVIEW)


def user_profiles(reviews: DataFrame, *group_cols: str) -> DataFrame:
    """Return ``user_id, n_reviews, mean_rating, max_rating`` per user and ``group_cols``."""
    return summarize(
        filter_valid_reviews(reviews),
        *group_cols,
        "user_id",
        n_reviews="count(*)",
        mean_rating="avg(rating)",
        max_rating="max(rating)",
    )


def user_mean_ratings(reviews: DataFrame, *group_cols: str) -> DataFrame:
    """Return ``user_id, n_reviews, mean_rating`` per user and ``group_cols``."""
    return user_profiles(reviews, *group_cols).drop("max_rating")


def user_totals(reviews: DataFrame) -> DataFrame:
    """Return ``user_id, n_reviews, total``, the partial aggregates for incremental user means."""
    return summarize(
        filter_valid_reviews(reviews),
        "user_id",
        n_reviews="count(*)",
        total="sum(rating)",
    )


def merge_user_totals(totals: DataFrame) -> DataFrame:
    """Merge partial aggregates from :func:`user_totals` into one row per user."""
    return summarize(totals, "user_id", n_reviews="sum(n_reviews)", total="sum(total)")


def means_from_totals(totals: DataFrame) -> DataFrame:
    """Convert one row of totals per user to the schema of :func:`user_mean_ratings`."""
    return totals.selectExpr("user_id", "n_reviews", "total / n_reviews AS mean_rating")


def normalize_ratings(
    reviews: DataFrame, *group_cols: str, hot_users: bool = True
) -> DataFrame:
    """Return valid reviews with ``norm_rating``, the rating minus the user's mean rating.

    Pass ``hot_users=False`` to skip skew handling if every user's reviews fit in one task. This
    produces the same result with a single shuffle and leaves it partitioned by user.
    """
    ratings = filter_valid_reviews(reviews)
    if hot_users:
        return subtract_means(
            ratings, user_mean_ratings(reviews, *group_cols), *group_cols
        )
    mean_expr = f"avg(rating) OVER (PARTITION BY {', '.join([*group_cols, 'user_id'])})"
    return ratings.selectExpr("*", f"rating - {mean_expr} AS norm_rating")


def subtract_means(ratings: DataFrame, means: DataFrame, *group_cols: str) -> DataFrame:
    """Add ``norm_rating`` using ``means``, which has the schema of :func:`user_mean_ratings`."""
    join_keys = [*group_cols, "user_id"]
    means = means.selectExpr(
        *join_keys, "n_reviews AS _n_reviews", "mean_rating AS _mean"
    )
    return skew_join(ratings, means, join_keys, weight="_n_reviews").selectExpr(
        *quote_columns(ratings.columns), "rating - _mean AS norm_rating"
    )


def normalize_as_of(reviews: DataFrame) -> DataFrame:
    """Normalize each review with a non-null ``ts`` using only the user's strictly earlier ratings.

    Adds ``n_earlier``, ``earlier_mean`` and ``norm_rating``; the last two are null for a user's
    first reviews. A regular user's history is processed in one window partition, while a hot
    user's history is split by time range to avoid skew.
    """
    timestamped = filter_valid_reviews(reviews).filter("ts IS NOT NULL")
    hot_keys = detect_hot_keys(timestamped, ["user_id"])
    hot_rows = hot_keys.collect()
    if hot_rows:
        hot_users = broadcast(
            create_local_df(reviews.sparkSession, hot_rows, hot_keys.schema)
        )
        regular = _prior_totals_by_window(
            timestamped.join(hot_users, "user_id", "left_anti")
        )
        prior_totals = regular.unionByName(
            _prior_totals_by_range(timestamped.join(hot_users, "user_id", "left_semi"))
        )
    else:
        prior_totals = _prior_totals_by_window(timestamped)
    mean_expr = "try_divide(earlier_total, n_earlier)"
    return prior_totals.selectExpr(
        *quote_columns(reviews.columns),
        "n_earlier",
        f"{mean_expr} AS earlier_mean",
        f"rating - {mean_expr} AS norm_rating",
    )


def _prior_totals_by_window(reviews: DataFrame) -> DataFrame:
    window = "PARTITION BY user_id ORDER BY ts"
    running_totals = reviews.selectExpr(
        "*",
        f"rank() OVER ({window}) - 1L AS n_earlier",
        f"sum(rating) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _total",
    )
    # Reviews with the same timestamp all use the first one's total, so they exclude each other.
    prior_total = (
        f"first(_total) OVER ({window} RANGE BETWEEN CURRENT ROW AND CURRENT ROW)"
    )
    return running_totals.selectExpr("*", f"{prior_total} AS earlier_total").drop(
        "_total"
    )


def _prior_totals_by_range(reviews: DataFrame) -> DataFrame:
    ts_totals = summarize(reviews, "user_id", "ts", _n="count(*)", _total="sum(rating)")
    prior = with_prefix_sums(
        ts_totals, ["ts"], "user_id", n_earlier="_n", earlier_total="_total"
    )
    prior = prior.select("user_id", "ts", "_n", "n_earlier", "earlier_total")
    return skew_join(reviews, prior, ["user_id", "ts"], weight="_n").drop("_n")
