"""Incrementally update stored user means and product scores from a review feed.

The store contains these tables:

* ``best_ratings``: the maximum rating per user and product, since only these can determine a score;
* ``user_totals``: partial rating counts and sums used to compute each user's mean;
* ``scores``: versioned product scores, where the latest version is current;
* ``messages``: the feed messages that have been processed;
* ``changes``: the score changes from each refresh, by version.

The first three tables are bucketed. A refresh scans the ids in ``best_ratings`` once to find the
products rated by users with new reviews, then reads only the rows for those products and their
users. Writes are append-only, so their volume is proportional to the size of the change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from clustally.operators.relational.grouping import get_latest_records, summarize
from clustally.operators.relational.skew import fits_broadcast
from clustally.operators.reviews.normalization import (
    means_from_totals,
    merge_user_totals,
    subtract_means,
    filter_valid_reviews,
    user_totals,
)
from clustally.operators.reviews.ranking import max_norm_ratings
from clustally.sources.buckets import KeyFilter, bucket_by_key
from clustally.sources.store import TableStore
from clustally.workspace import materialize


def refresh_product_scores(
    history: DataFrame, feed: DataFrame, folder: str
) -> DataFrame:
    """Apply unprocessed feed messages, first backfilling from ``history`` if the store is new.

    Returns ``product_id, old_score, new_score, n_new_reviews`` for products that are new or whose
    score changed, including changes caused only by an updated user mean. If there are no new
    messages, nothing is committed and the last refresh's changes are returned, so retries are
    idempotent.
    """
    store = TableStore(feed.sparkSession, folder)
    if "scores" not in store:
        scores = _compute_scores(*_append_reviews(store, filter_valid_reviews(history)))
        store.append("scores", _with_version(store, scores))
        store.commit()

    new_reviews = (
        filter_valid_reviews(feed)
        .select("message_id", "product_id", "user_id", "rating")
        .distinct()
    )
    if "messages" in store:
        new_reviews = materialize(
            new_reviews.join(store.read("messages"), "message_id", "left_anti")
        )
        if new_reviews.isEmpty():
            return read_changes(store)
    new_reviews = store.append("messages", new_reviews)
    _, new_totals = _append_reviews(store, new_reviews)
    store.state["last_refresh"] = store.version
    changes = _compute_score_changes(store, new_reviews, new_totals.select("user_id"))
    changes = store.append(
        "changes", changes.selectExpr("*", f"{store.version}L AS version")
    )
    store.append(
        "scores", _with_version(store, changes.withColumnRenamed("new_score", "score"))
    )
    store.tidy("messages")
    store.tidy("changes")
    store.tidy("best_ratings", _max_ratings)
    store.tidy(
        "user_totals",
        lambda totals: bucket_by_key(merge_user_totals(totals), "user_id"),
    )
    store.tidy(
        "scores", lambda scores: bucket_by_key(_latest_scores(scores), "product_id")
    )
    store.commit()
    return read_changes(store)


def read_changes(store: TableStore) -> DataFrame:
    """Return ``product_id, old_score, new_score, n_new_reviews`` for the last refresh."""
    return (
        store.read("changes")
        .filter(f"version = {store.state['last_refresh']}")
        .drop("version")
    )


def read_user_means(store: TableStore) -> DataFrame:
    """Return ``user_id, n_reviews, mean_rating`` as of the last refresh."""
    return means_from_totals(store.read_merged("user_totals", merge_user_totals))


def read_product_scores(store: TableStore) -> DataFrame:
    """Return ``product_id, score`` as of the last refresh."""
    return store.read_merged("scores", _latest_scores).select("product_id", "score")


def _append_reviews(
    store: TableStore, reviews: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return (
        store.append("best_ratings", _max_ratings(reviews)),
        store.append("user_totals", bucket_by_key(user_totals(reviews), "user_id")),
    )


def _max_ratings(reviews: DataFrame) -> DataFrame:
    max_ratings = summarize(reviews, "product_id", "user_id", rating="max(rating)")
    return bucket_by_key(max_ratings, "product_id")


def _latest_scores(scores: DataFrame) -> DataFrame:
    return get_latest_records(scores, "product_id")


def _with_version(store: TableStore, scores: DataFrame) -> DataFrame:
    versioned = scores.selectExpr("product_id", "score", f"{store.version}L AS version")
    return bucket_by_key(versioned, "product_id")


def _compute_scores(ratings: DataFrame, totals: DataFrame) -> DataFrame:
    scores = max_norm_ratings(subtract_means(ratings, means_from_totals(totals)))
    return scores.selectExpr("product_id", "max_norm_rating AS score")


def _compute_score_changes(
    store: TableStore, new_reviews: DataFrame, active_users: DataFrame
) -> DataFrame:
    """Rescore every product rated by a user with a new review, and return the changed scores."""
    stored_ratings = store.read("best_ratings")
    if fits_broadcast(active_users):
        active_users = broadcast(active_users)
    affected_products = (
        stored_ratings.join(active_users, "user_id", "left_semi")
        .select("product_id")
        .distinct()
    )
    product_filter = KeyFilter(materialize(affected_products), "product_id")
    ratings = materialize(product_filter.rows_of(stored_ratings))
    totals = merge_user_totals(
        KeyFilter(ratings, "user_id").rows_of(store.read("user_totals"))
    )
    old_scores = _latest_scores(product_filter.rows_of(store.read("scores")))
    return (
        _compute_scores(ratings, totals)
        .join(
            old_scores.selectExpr("product_id", "score AS old_score"),
            "product_id",
            "left",
        )
        .filter("NOT (score <=> old_score)")
        .join(summarize(new_reviews, "product_id", n="count(*)"), "product_id", "left")
        .selectExpr(
            "product_id",
            "old_score",
            "score AS new_score",
            "coalesce(n, 0) AS n_new_reviews",
        )
    )
