"""User segmentation by rating behaviour."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from clustally.functions.numbers import double, exact_variance
from clustally.operators.kmeans.seeding import deduplicate_points
from clustally.operators.kmeans.selection import SweepResult, best_k, silhouette_sweep
from clustally.operators.points.centers import assign_nearest_center
from clustally.operators.points.geometry import standardize_points
from clustally.operators.relational.grouping import summarize
from clustally.operators.reviews.normalization import filter_valid_reviews
from clustally.workspace import materialize

# Round features so that floating-point summation order cannot make identical users differ.
FEATURE_DECIMALS = 12


class Segmentation(NamedTuple):
    """Segment assignments for all users, and the sweep result for each k evaluated."""

    users: DataFrame
    trials: list[SweepResult]


def segment_users(
    reviews: DataFrame, ks: Sequence[int], max_iter: int, seed: int
) -> Segmentation:
    """Cluster users by rating behaviour, choosing k by exact silhouette score.

    The three features are the mean rating, the rating standard deviation and the log review count,
    each standardized. If all users have identical features, k is 1 and the silhouette is null.
    """
    stats = summarize(
        filter_valid_reviews(reviews),
        "user_id",
        n_reviews="count(*)",
        mean_rating="avg(rating)",
        rating_spread=f"sqrt({exact_variance('rating')})",
    )
    features = (
        f"round(mean_rating, {FEATURE_DECIMALS}), round(rating_spread, {FEATURE_DECIMALS}), "
        "ln(n_reviews)"
    )
    points = standardize_points(
        materialize(stats.selectExpr("*", f"array({features}) AS point"))
    )
    # Most users have a few integer ratings, so there are far fewer distinct points than users.
    trials = silhouette_sweep(
        deduplicate_points(points), ks, max_iter, seed, weight="copies"
    )
    best_trial = best_k(trials)
    if best_trial is None:
        segment_exprs = ["0 AS segment_id", "1 AS k", "double(NULL) AS silhouette"]
    else:
        points = assign_nearest_center(points, best_trial.model.centers)
        segment_exprs = [
            "int(center_id) AS segment_id",
            f"{best_trial.k} AS k",
            f"{double(best_trial.silhouette)} AS silhouette",
        ]
    return Segmentation(points.selectExpr(*stats.columns, *segment_exprs), trials)
