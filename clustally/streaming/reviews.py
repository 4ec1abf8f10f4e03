"""Streaming jobs for review files and for the review feed, which has at-least-once delivery."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from clustally.arguments import require_integers
from clustally.functions.dates import (
    SECONDS_PER_DAY,
    is_valid_epoch,
    utc_date,
    utc_timestamp,
)
from clustally.jobs.ingest import append_parsed
from clustally.operators.relational.grouping import summarize
from clustally.operators.relational.skew import skew_join
from clustally.operators.reviews.normalization import (
    IS_VALID_REVIEW,
    subtract_means,
    filter_valid_reviews,
    user_totals,
)
from clustally.operators.reviews.ranking import (
    CandidateUsers,
    max_norm_ratings,
    top_products,
)
from clustally.sources.buckets import KeyFilter, bucket_by_key
from clustally.sources.formats import REVIEW_COLUMNS, parse_reviews
from clustally.sources.store import TableStore
from clustally.streaming.job import StreamJob
from clustally.workspace import cached, create_local_df

REASON_INVALID = "an id is missing or the rating is not finite"
REASON_UNDATED = "undated"
REASON_LATE = "late"

_MESSAGE_COLUMNS = ("message_id", "product_id", "user_id", "rating")


class ReviewFileLoader(StreamJob):
    """Ingests each review file from a ``stream_lines`` source once, accounting for every line.

    Tables: ``accepted`` (reviews with their source file), ``rejected`` (lines with a rejection
    reason) and ``files`` (per-file statistics).
    """

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return parse_reviews(source_df)

    def apply(self, batch_df: DataFrame, store: TableStore) -> None:
        accepted_df, rejected_df = append_parsed(
            store, batch_df, ["file_name", *REVIEW_COLUMNS]
        )
        stats_df = accepted_df.selectExpr(
            "file_name", "1L AS n_loaded", "0L AS n_quarantined", "rating AS total"
        )
        stats_df = stats_df.union(rejected_df.selectExpr("file_name", "0L", "1L", "0D"))
        store.append("files", self._per_file(stats_df))
        store.tidy("accepted")
        store.tidy("rejected")
        store.tidy("files", self._per_file)

    def result(self) -> DataFrame:
        """Return per-file statistics as ``file_name, n_loaded, n_quarantined, mean_rating``."""
        stats_df = self.tables().read_merged("files", self._per_file)
        return stats_df.selectExpr(
            *stats_df.columns[:-1], "try_divide(total, n_loaded) AS mean_rating"
        )

    @staticmethod
    def _per_file(stats_df: DataFrame) -> DataFrame:
        return summarize(
            stats_df,
            "file_name",
            n_loaded="sum(n_loaded)",
            n_quarantined="sum(n_quarantined)",
            total="sum(total)",
        )


class DeduplicatingFeedJob(StreamJob):
    """A job that deduplicates feed messages, however late the duplicates arrive.

    ``dropDuplicates`` would send all duplicates of a message to one task, whereas an aggregation
    combines them before the shuffle. A message is new if and only if all its occurrences are in
    the current micro-batch.
    """

    output_mode = "update"
    columns: tuple[str, ...] = _MESSAGE_COLUMNS

    def prepare(self, source_df: DataFrame) -> DataFrame:
        timestamped_df = source_df.selectExpr(
            *self.columns, "current_timestamp() AS batch_time"
        )
        deduplicated_df = summarize(
            timestamped_df,
            *self.columns,
            first_seen="min(batch_time)",
            last_seen="max(batch_time)",
        )
        return deduplicated_df.filter("first_seen = last_seen").select(*self.columns)


class RatingNormalizer(DeduplicatingFeedJob):
    """Mean-centers each incoming rating using the user's static history plus that rating.

    Tables: ``scored`` and ``rejected`` messages, and ``history`` (user totals from the first run).
    """

    def __init__(self, spark: SparkSession, folder: str, history_df: DataFrame) -> None:
        super().__init__(spark, folder)
        self._history = history_df

    def apply(self, batch_df: DataFrame, store: TableStore) -> None:
        if "history" not in store:
            store.append("history", user_totals(self._history))
        with cached(batch_df) as messages_df:
            rejected_df = messages_df.filter(f"({IS_VALID_REVIEW}) IS NOT TRUE")
            store.append(
                "rejected", rejected_df.selectExpr("*", f"'{REASON_INVALID}' AS reason")
            )
            store.append(
                "scored",
                self._score(filter_valid_reviews(messages_df), store.read("history")),
            )
        store.tidy("rejected")
        store.tidy("scored")

    def result(self) -> DataFrame:
        """Return reviews as ``message_id, product_id, user_id, rating, n_history, norm_rating``."""
        return self.tables().read("scored")

    @staticmethod
    def _score(messages_df: DataFrame, history_df: DataFrame) -> DataFrame:
        # Spark knows the size of the cached messages. For a small batch, it broadcasts the user IDs
        # and filters the history during the scan instead of shuffling the whole table.
        matched_df = history_df.join(
            messages_df.select("user_id").distinct(), "user_id", "left_semi"
        )
        mean_expr = "(coalesce(total, 0) + rating) / (coalesce(n_reviews, 0) + 1)"
        return skew_join(messages_df, matched_df, ["user_id"]).selectExpr(
            *_MESSAGE_COLUMNS,
            "coalesce(n_reviews, 0) AS n_history",
            f"rating - {mean_expr} AS norm_rating",
        )


class ProductLeaderboard(DeduplicatingFeedJob):
    """Publishes the ``top`` products after every micro-batch.

    A new review changes the user's mean, and therefore the scores of all products they have rated.
    However, only shortlisted candidate users can put a product in the top ranking, and only users
    in the current micro-batch can become new candidates. The job reads just those users' rows from
    the bucketed ratings, and falls back to a full scan only when too few candidates remain to
    determine the ranking.
    Tables: ``ratings``, ``shortlist`` and ``ranking``.
    """

    def __init__(self, spark: SparkSession, folder: str, top: int) -> None:
        require_integers(0, top=top)
        super().__init__(spark, folder)
        self._top = top

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return super().prepare(filter_valid_reviews(source_df))

    def apply(self, batch_df: DataFrame, store: TableStore) -> None:
        with cached(
            batch_df.selectExpr("*", "1L AS n_reviews", "rating AS total")
        ) as messages_df:
            new_ratings_df = store.append("ratings", self._per_pair(messages_df))
        store.tidy("ratings", self._per_pair)
        ratings_df = store.read("ratings")
        if "shortlist" in store:
            candidates_df = new_ratings_df.select("user_id").union(
                store.read("shortlist")
            )
            with cached(
                KeyFilter(candidates_df, "user_id").rows_of(ratings_df)
            ) as filtered_df:
                if self._rank_by_shortlist(
                    store, filtered_df, float(store.state["cutoff"])
                ):
                    return
        if not self._rank_by_shortlist(store, ratings_df, -math.inf):
            scores_df = max_norm_ratings(
                subtract_means(ratings_df, self._profiles(ratings_df))
            )
            store.replace("ranking", top_products(scores_df, self._top))

    def result(self) -> DataFrame:
        """Return the current ranking as ``place, product_id, max_norm_rating``."""
        return self.tables().read("ranking")

    def _rank_by_shortlist(
        self, store: TableStore, ratings_df: DataFrame, excluded_upper_bound: float
    ) -> bool:
        """Store the ranking and shortlist if the candidates suffice, and return whether they did.

        ``ratings_df`` may cover a subset of users, but must include all ratings for each of them.
        """
        candidates = CandidateUsers.of(self._profiles(ratings_df), excluded_upper_bound)
        top_df = top_products(candidates.certain_scores(ratings_df), self._top)
        top_rows = top_df.collect()
        store.drop("shortlist")
        if not candidates.settles(self._top, len(top_rows)):
            return False
        store.replace(
            "ranking", create_local_df(self.spark, top_rows, top_df.schema).coalesce(1)
        )
        store.append("shortlist", candidates.users.select("user_id").coalesce(1))
        store.state["cutoff"] = repr(candidates.cutoff)
        return True

    @staticmethod
    def _profiles(ratings_df: DataFrame) -> DataFrame:
        return summarize(
            ratings_df,
            "user_id",
            n_reviews="sum(n_reviews)",
            mean_rating="sum(total) / sum(n_reviews)",
            max_rating="max(rating)",
        )

    @staticmethod
    def _per_pair(ratings_df: DataFrame) -> DataFrame:
        pairs_df = summarize(
            ratings_df,
            "product_id",
            "user_id",
            n_reviews="sum(n_reviews)",
            total="sum(total)",
            rating="max(rating)",
        )
        return bucket_by_key(pairs_df, "user_id")


class DailyProductRatings(DeduplicatingFeedJob):
    """Maintains rating statistics per product and review date.

    A message is late if it was received more than ``max_delay`` seconds after its event time.
    Unlike a watermark, this check does not depend on which other messages have arrived.
    Tables: ``daily`` and ``set_aside`` (quarantined late, undated and invalid messages).
    """

    columns = (*_MESSAGE_COLUMNS, "ts", "received_at")

    def __init__(
        self, spark: SparkSession, folder: str, max_delay: int = 7 * SECONDS_PER_DAY
    ) -> None:
        require_integers(0, max_delay=max_delay)
        super().__init__(spark, folder)
        self._max_delay = max_delay

    def prepare(self, source_df: DataFrame) -> DataFrame:
        deadline = utc_timestamp(f"ts + {self._max_delay}")
        return (
            super()
            .prepare(source_df)
            .selectExpr(
                "*",
                f"""CASE WHEN ({IS_VALID_REVIEW}) IS NOT TRUE THEN '{REASON_INVALID}'
                     WHEN {is_valid_epoch("ts")} IS NOT TRUE THEN '{REASON_UNDATED}'
                     WHEN received_at > {deadline} THEN '{REASON_LATE}'
                END AS reason""",
            )
        )

    def apply(self, batch_df: DataFrame, store: TableStore) -> None:
        with cached(batch_df) as messages_df:
            on_time_df = messages_df.filter("reason IS NULL").selectExpr(
                "product_id",
                f"{utc_date('ts')} AS review_day",
                "1L AS n_reviews",
                "rating AS total",
                "rating AS max_rating",
            )
            store.append("daily", self._per_day(on_time_df))
            store.append("set_aside", messages_df.filter("reason IS NOT NULL"))
        store.tidy("daily", self._per_day)
        store.tidy("set_aside")

    def result(self) -> DataFrame:
        """Return statistics as ``product_id, review_day, n_reviews, mean_rating, max_rating``."""
        daily_df = self.tables().read_merged("daily", self._per_day)
        return daily_df.selectExpr(
            "product_id",
            "review_day",
            "n_reviews",
            "total / n_reviews AS mean_rating",
            "max_rating",
        )

    @staticmethod
    def _per_day(stats_df: DataFrame) -> DataFrame:
        return summarize(
            stats_df,
            "product_id",
            "review_day",
            n_reviews="sum(n_reviews)",
            total="sum(total)",
            max_rating="max(max_rating)",
        )
