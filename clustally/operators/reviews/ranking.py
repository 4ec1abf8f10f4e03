"""Product scores and rankings from user-normalized ratings."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from clustally.arguments import require_integers
from clustally.functions.dates import is_valid_epoch, utc_date
from clustally.functions.numbers import double, rounded_score
from clustally.operators.relational.grouping import summarize, summarize_salted
from clustally.operators.relational.ordering import (
    top_n_per_group,
    top_n_rows,
    with_ranks,
)
from clustally.operators.reviews.normalization import (
    normalize_ratings,
    subtract_means,
    filter_valid_reviews,
    user_profiles,
)
from clustally.workspace import materialize, create_local_df

BEST_FIRST = ("-max_norm_rating", "product_id")
SHORTLISTED_USERS = 2000


def max_norm_ratings(
    normalized: DataFrame, salt_buckets: int | None = None
) -> DataFrame:
    """Return ``product_id, n_reviews, max_norm_rating, best_user_id`` from normalized reviews.

    ``best_user_id`` is the lowest ID among the users tied for the product's maximum score.
    """
    scores = summarize_salted(
        normalized,
        "product_id",
        salt_buckets,
        n_reviews=("sum", "1L"),
        greatest=("max", "norm_rating"),
        best=("min", f"struct(-{rounded_score('norm_rating')}, user_id)"),
    )
    return scores.selectExpr(
        "product_id",
        "n_reviews",
        f"{rounded_score('greatest')} AS max_norm_rating",
        "best.user_id AS best_user_id",
    )


def top_products(scores: DataFrame, top: int) -> DataFrame:
    """Return ``place, product_id, max_norm_rating`` for the ``top`` products by score.

    Ties are broken by lowest product ID.
    """
    return top_n_rows(scores.select("product_id", "max_norm_rating"), BEST_FIRST, top)


class CandidateUsers(NamedTuple):
    """A size-limited table of candidate users with their ``mean_rating``, and a score ``cutoff``.

    A user's scores have an upper bound (``ceiling``): their maximum rating minus their mean. No
    excluded user's bound exceeds the cutoff, so every score above it comes from a candidate.
    """

    users: DataFrame
    cutoff: float

    @classmethod
    def of(cls, users: DataFrame, excluded_bound: float = -math.inf) -> CandidateUsers:
        """Select the users with the highest upper bounds from a ``user_profiles`` table.

        ``excluded_bound`` is an upper bound on the scores of any users missing from ``users``.
        """
        bound_expr = f"{rounded_score('max_rating - mean_rating')} AS ceiling"
        upper_bounds = users.selectExpr("user_id", "mean_rating", bound_expr)
        top_rows = upper_bounds.orderBy(expr("-ceiling")).take(SHORTLISTED_USERS)
        cutoff = (
            top_rows[-1].ceiling if len(top_rows) == SHORTLISTED_USERS else -math.inf
        )
        candidates = create_local_df(users.sparkSession, top_rows, upper_bounds.schema)
        return cls(candidates, max(cutoff, excluded_bound))

    def certain_scores(
        self, ratings: DataFrame, salt_buckets: int | None = None
    ) -> DataFrame:
        """Return the exact ``product_id, max_norm_rating`` of products scoring above the cutoff."""
        candidate_ratings = ratings.join(broadcast(self.users), "user_id")
        normalized = candidate_ratings.selectExpr(
            "*", "rating - mean_rating AS norm_rating"
        )
        return _compute_product_scores(normalized, salt_buckets).filter(
            f"max_norm_rating > {double(self.cutoff)}"
        )

    def settles(self, top: int, n_scores: int) -> bool:
        """Return whether the ``n_scores`` scores above the cutoff must include the ``top`` ones."""
        return n_scores >= top or self.cutoff == -math.inf


def compute_top_scores(
    ratings: DataFrame, users: DataFrame, top: int, salt_buckets: int | None = None
) -> DataFrame:
    """Return ``product_id, max_norm_rating`` for at least the ``top`` products, including ties.

    ``users`` has the schema of ``user_profiles``. If the :class:`CandidateUsers` are enough to
    determine the top products, the ratings are not shuffled; otherwise every product is scored.
    """
    require_integers(0, top=top)
    candidates = CandidateUsers.of(users)
    exact_scores = materialize(candidates.certain_scores(ratings, salt_buckets))
    if candidates.settles(top, exact_scores.count()):
        return exact_scores
    return _compute_product_scores(subtract_means(ratings, users), salt_buckets)


def _compute_product_scores(
    normalized: DataFrame, salt_buckets: int | None
) -> DataFrame:
    return max_norm_ratings(normalized, salt_buckets).select(
        "product_id", "max_norm_rating"
    )


def best_products(
    reviews: DataFrame, top: int, salt_buckets: int | None = None
) -> DataFrame:
    """Return the ``top`` products by maximum user-normalized rating."""
    scores = compute_top_scores(
        filter_valid_reviews(reviews), user_profiles(reviews), top, salt_buckets
    )
    return top_products(scores, top)


def best_products_with_ties(reviews: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` products, including all ties for the last position."""
    scores = compute_top_scores(
        filter_valid_reviews(reviews), user_profiles(reviews), top
    )
    return top_products_with_ties(scores, top)


def top_products_with_ties(scores: DataFrame, top: int) -> DataFrame:
    """Return all products with a rank of at most ``top``, where tied products share a rank.

    Every such product has the same score as one of the first ``top`` rows, so only those scores
    need to be broadcast.
    """
    score_ranks = summarize(
        top_products(scores, top), "max_norm_rating", place="min(place)"
    )
    ranked = scores.join(broadcast(score_ranks), "max_norm_rating")
    return ranked.select("product_id", "max_norm_rating", "place")


def best_products_by_year(reviews: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` products per UTC year, using user means from that year only."""
    with_year = reviews.filter(is_valid_epoch("ts")).selectExpr(
        "*", f"year({utc_date('ts')}) AS review_year"
    )
    scores = summarize(
        normalize_ratings(with_year, "review_year"),
        "review_year",
        "product_id",
        max_norm_rating=rounded_score("max(norm_rating)"),
    )
    ranked = top_n_per_group(scores, "review_year", BEST_FIRST, top)
    return ranked.select("review_year", "place", "product_id", "max_norm_rating")


def product_monthly_scores(normalized: DataFrame) -> DataFrame:
    """Aggregate normalized ratings by product and UTC month, with a running maximum score."""
    monthly_scores = summarize(
        normalized.filter(is_valid_epoch("ts")),
        "product_id",
        f"trunc({utc_date('ts')}, 'MONTH') AS month_start",
        n_reviews="count(*)",
        mean_norm_rating=rounded_score("avg(norm_rating)"),
        max_norm_rating="max(norm_rating)",
    )
    # Each product has at most one row per month here, so its window partition stays small.
    running_max = (
        "max(max_norm_rating) OVER (PARTITION BY product_id ORDER BY month_start)"
    )
    return monthly_scores.selectExpr("*", f"{running_max} AS best_so_far")


def product_rank_shift(normalized: DataFrame) -> DataFrame:
    """Rank products by raw and by normalized mean rating, and compute the rank difference."""
    means = summarize(
        normalized,
        "product_id",
        n_reviews="count(*)",
        mean_rating=rounded_score("avg(rating)"),
        mean_norm_rating=rounded_score("avg(norm_rating)"),
    )
    ranked = with_ranks(
        materialize(means), raw_place="mean_rating", norm_place="mean_norm_rating"
    )
    return ranked.selectExpr("*", "raw_place - norm_place AS places_gained")
