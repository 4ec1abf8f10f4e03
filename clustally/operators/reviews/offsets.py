"""Additive rating model: global mean + user bias + product bias."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from clustally.arguments import require_integers
from clustally.functions.names import quote_columns
from clustally.functions.numbers import double, is_finite
from clustally.operators.relational.bipartite import BipartiteAggregator
from clustally.operators.relational.grouping import summarize
from clustally.operators.relational.skew import skew_join
from clustally.operators.reviews.normalization import filter_valid_reviews
from clustally.workspace import materialize

LOWEST_RATING, HIGHEST_RATING = 1.0, 5.0
# Checkpointing limits both query plan size and recomputation after an executor failure.
ITERATIONS_PER_CHECKPOINT = 2


@dataclass(frozen=True)
class BiasModel:
    """A fitted model. Both tables hold an ID, ``n_reviews``, ``mean_rating``, ``rating_offset``."""

    overall_mean: float
    users: DataFrame
    products: DataFrame

    def offsets(self) -> DataFrame:
        """Return ``side, entity_id, n_reviews, rating_offset`` for all users and products."""
        users, products = (
            table.selectExpr(
                f"'{side}' AS side",
                f"{side}_id AS entity_id",
                "n_reviews",
                "rating_offset",
            )
            for side, table in (("user", self.users), ("product", self.products))
        )
        return users.unionByName(products)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_rating`` and ``baseline_rating`` (the user's mean rating).

        Rows missing either ID are dropped. Unseen users and products have a bias of 0.
        """
        mean = double(self.overall_mean)
        users = self.users.selectExpr(
            "user_id", "mean_rating AS _mean", "rating_offset AS _user"
        )
        products = self.products.selectExpr("product_id", "rating_offset AS _product")
        valid_pairs = pairs.filter("product_id IS NOT NULL AND user_id IS NOT NULL")
        joined = skew_join(
            skew_join(valid_pairs, users, ["user_id"]), products, ["product_id"]
        )
        estimate = f"{mean} + coalesce(_user, 0) + coalesce(_product, 0)"
        return joined.selectExpr(
            *quote_columns(pairs.columns),
            f"least(greatest({estimate}, {LOWEST_RATING}D), {HIGHEST_RATING}D) AS predicted_rating",
            f"coalesce(_mean, {mean}) AS baseline_rating",
        )


def fit_bias_model(
    reviews: DataFrame, iterations: int = 10, damping: int = 5
) -> BiasModel:
    """Fit the model by alternately updating user and product biases, starting with users.

    Each bias is the sum of the residuals after subtracting the global mean and the other side's
    biases, divided by the review count plus ``damping``. This regularization shrinks the biases of
    users and products with few reviews towards 0.
    """
    require_integers(1, iterations=iterations)
    require_integers(0, damping=damping)
    ratings = filter_valid_reviews(reviews)
    midpoint = double((LOWEST_RATING + HIGHEST_RATING) / 2)
    mean, n_reviews = ratings.selectExpr(
        f"coalesce(avg(rating), {midpoint})", "count(*)"
    ).first()

    def solve_biases(
        n: np.ndarray, total: np.ndarray, bias_sums: np.ndarray
    ) -> np.ndarray:
        return (total - n * mean - bias_sums) / (n + damping)

    with BipartiteAggregator(
        ratings, ("user_id", "product_id"), "rating", n_reviews
    ) as aggregator:
        sums_by_user = None
        for remaining in reversed(range(iterations - 1)):
            sums_by_product = aggregator.pass_on("user_id", sums_by_user, solve_biases)
            sums_by_user = aggregator.pass_on(
                "product_id", sums_by_product, solve_biases
            )
            if remaining % ITERATIONS_PER_CHECKPOINT == 0:
                sums_by_user = materialize(sums_by_user)
        sums_by_product = aggregator.pass_on("user_id", sums_by_user, solve_biases)
        users, products = (
            materialize(aggregator.table(id_col, bias_sums, solve_biases)).selectExpr(
                id_col,
                "n AS n_reviews",
                "total / n AS mean_rating",
                "value AS rating_offset",
            )
            for id_col, bias_sums in (
                ("user_id", sums_by_user),
                ("product_id", sums_by_product),
            )
        )
    return BiasModel(mean, users, products)


def compute_prediction_rmse(predictions: DataFrame) -> DataFrame:
    """Return ``n_rated, model_rmse, baseline_rmse`` over predictions with a finite ``rating``."""
    return summarize(
        predictions.filter(is_finite("rating")),
        n_rated="count(*)",
        model_rmse="sqrt(avg(pow(predicted_rating - rating, 2)))",
        baseline_rmse="sqrt(avg(pow(baseline_rating - rating, 2)))",
    )
