"""Maintain a table of the latest rating per user and product by upserting from a feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clustally.jobs.deliveries import merge_new_records
from clustally.operators.relational.grouping import summarize
from clustally.operators.reviews.normalization import filter_valid_reviews
from clustally.sources.store import TableStore

TABLE = "latest_reviews"


def upsert_latest_reviews(
    history: DataFrame, feed: DataFrame, folder: str
) -> DataFrame:
    """Upsert unseen feed messages and return the table, initializing it from ``history`` if new.

    The table is rewritten once per run, not once per batch.
    """
    store = TableStore(feed.sparkSession, folder)
    if TABLE not in store:
        initial_df = history.selectExpr(
            "*", "bigint(NULL) AS message_id", "int(NULL) AS batch_no"
        )
        store.append(TABLE, latest_per_pair(filter_valid_reviews(initial_df)))
        store.commit()
    messages = filter_valid_reviews(feed)
    merge_new_records(
        store, TABLE, messages, "message_id", lambda df: latest_per_pair(df, "batch_no")
    )
    if len(store.paths(TABLE)) > 1:
        store.compact(TABLE, latest_per_pair)
        store.commit()
    return read_latest_reviews(store)


def read_latest_reviews(store: TableStore) -> DataFrame:
    """Return ``product_id, user_id, rating, ts, message_id`` as of the last merged batch."""
    return store.read_merged(TABLE, latest_per_pair).drop("batch_no")


def latest_per_pair(reviews: DataFrame, *within: str) -> DataFrame:
    """Return the latest row per product and user, ordered by ``ts, message_id, rating``.

    Nulls sort lowest, so a feed row takes precedence over a history row with the same timestamp.
    Aggregating with ``max`` makes the result independent of duplicates and batch order.
    """
    latest_df = summarize(
        reviews,
        *within,
        "product_id",
        "user_id",
        winner="max(struct(ts, message_id, rating, batch_no))",
    )
    return latest_df.select(
        "product_id",
        "user_id",
        "winner.rating",
        "winner.ts",
        "winner.message_id",
        "winner.batch_no",
    )
