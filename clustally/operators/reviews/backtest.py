"""Backtest how well historical product scores predict future ratings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from clustally.functions.numbers import rounded_score
from clustally.operators.relational.grouping import summarize
from clustally.operators.relational.ordering import top_n_rows, with_mean_ranks
from clustally.operators.reviews.normalization import (
    normalize_ratings,
    filter_valid_reviews,
)
from clustally.workspace import materialize

SCORE_EXPRESSIONS = {
    "max_norm": "max(norm_rating)",
    "mean_norm": "avg(norm_rating)",
    "mean_raw": "avg(rating)",
}


def backtest_scores(history: DataFrame, holdout: DataFrame, top: int) -> DataFrame:
    """Evaluate each score in :data:`SCORE_EXPRESSIONS` against later ``holdout`` reviews.

    Returns ``score_name, n_products, rank_correlation, top_outcome``.

    A product's outcome is its mean ``holdout`` rating. Only products in both tables are included.
    ``rank_correlation`` is the Spearman correlation, or null if the score or outcome is constant.
    ``top_outcome`` is the mean outcome of the ``top`` products by that score, with ties broken by
    lowest product ID.
    """
    score_exprs = {
        name: rounded_score(expr) for name, expr in SCORE_EXPRESSIONS.items()
    }
    scores = summarize(normalize_ratings(history), "product_id", **score_exprs)
    outcomes = summarize(
        filter_valid_reviews(holdout),
        "product_id",
        outcome=rounded_score("avg(rating)"),
    )
    products = materialize(scores.join(outcomes, "product_id"))
    rank_columns = {
        f"{column}_rank": column for column in (*SCORE_EXPRESSIONS, "outcome")
    }
    ranked = materialize(with_mean_ranks(products, **rank_columns))

    def evaluate_score(score: str) -> DataFrame:
        has_variance = f"min({score}) < max({score}) AND min(outcome) < max(outcome)"
        stddev_product = f"stddev_pop({score}_rank) * stddev_pop(outcome_rank)"
        correlation = (
            f"try_divide(covar_pop({score}_rank, outcome_rank), {stddev_product})"
        )
        top_products = top_n_rows(products, [f"-{score}", "product_id"], top)
        return ranked.selectExpr(
            f"'{score}' AS score_name",
            "count(*) AS n_products",
            f"IF({has_variance}, {correlation}, NULL) AS rank_correlation",
        ).withColumn("top_outcome", top_products.selectExpr("avg(outcome)").scalar())

    return reduce(DataFrame.union, map(evaluate_score, SCORE_EXPRESSIONS))
