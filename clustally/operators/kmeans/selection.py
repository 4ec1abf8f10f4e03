"""K-means model selection: choose k by silhouette score and the best restart by squared error."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from clustally.arguments import require_integers, require_optional_integers
from clustally.functions.draws import uniform_draw
from clustally.functions.numbers import SCORE_DECIMALS
from clustally.operators.kmeans.batches import cell_totals, silhouette_total
from clustally.operators.kmeans.lloyd import (
    StoppingCriteria,
    fit_models,
    until_converged,
)
from clustally.operators.kmeans.model import KMeansModel
from clustally.operators.kmeans.passes import Key, Points, cached_points
from clustally.operators.kmeans.seeding import (
    build_coresets,
    get_candidate_count,
    init_centers_from_coreset,
)
from clustally.operators.points.centers import Centers
from clustally.operators.points.identity import with_point_ids


class SweepResult(NamedTuple):
    """A fit for one k. The silhouette is ``None`` with fewer than two non-empty clusters."""

    k: int
    model: KMeansModel
    silhouette: float | None


def compute_model_silhouettes(
    points: Points,
    models: Mapping[Key, KMeansModel],
    samples_per_cluster: Mapping[Key, float] | None = None,
) -> dict[Key, float | None]:
    """Compute each model's mean silhouette over all points, in one pass.

    Scores are exact unless ``samples_per_cluster`` gives each model a sample size t. In that case
    an extra pass samples about t points per cluster using the ``draw`` column, and all points are
    scored against those samples. A cluster whose sample is empty falls back to its full totals.
    """
    scorable = {key: model for key, model in models.items() if model.n_clusters > 1}
    totals = {key: model.totals for key, model in scorable.items()}
    if samples_per_cluster is not None:
        rates = {
            key: samples_per_cluster[key] / model.sizes.clip(1)
            for key, model in scorable.items()
        }
        samplers = {
            key: partial(cell_totals, centers=model.centers.coords, rates=rates[key])
            for key, model in scorable.items()
        }
        for key, sample_totals in points.sum(
            samplers, [arr.shape for arr in totals.values()]
        ).items():
            totals[key] = np.where(sample_totals[:, :1] > 0, sample_totals, totals[key])

    scorers = {
        key: partial(silhouette_total, centers=model.centers.coords, totals=totals[key])
        for key, model in scorable.items()
    }
    sums = points.sum(scorers, [()] * len(scorers))
    return {
        key: float(sums[key]) / m.n_points if key in sums else None
        for key, m in models.items()
    }


def sweep_from_centers(
    points: DataFrame, centers: Centers, ks: Iterable[int], stop: StoppingCriteria
) -> list[SweepResult]:
    """Fit each k from the first k ``centers`` and score it exactly; skip ``k > len(centers)``."""
    initial_centers = {k: centers.first(k) for k in ks if k <= len(centers)}
    with cached_points(points) as point_set:
        return score_sweep(point_set, fit_models(point_set, initial_centers, stop))


def score_sweep(
    points: Points, models: Mapping[int, KMeansModel], sample_size: int | None = None
) -> list[SweepResult]:
    """Score the model for each k, exactly or against ``sample_size / k`` points per cluster."""
    samples_per_cluster = (
        None if sample_size is None else {k: sample_size / k for k in models}
    )
    scores = compute_model_silhouettes(points, models, samples_per_cluster)
    return [SweepResult(k, model, scores[k]) for k, model in models.items()]


def silhouette_sweep(
    points: DataFrame,
    ks: Sequence[int],
    max_iter: int,
    seed: int,
    sample_size: int | None = None,
    weight: str | None = None,
) -> list[SweepResult]:
    """Fit and score a separate, seeded k-means model for each of ``ks``.

    Silhouettes are exact by default, which is also faster. With ``sample_size`` they are estimated
    from about that many points in total, sampled by ``point_id`` if that column is present.
    """
    require_integers(2, k=min(ks, default=None))
    require_integers(0, seed=seed)
    require_optional_integers(1, sample_size=sample_size)
    stop = until_converged(max_iter)
    draw = None
    if sample_size is not None:
        points = with_point_ids(points)
        draw = uniform_draw("point_id", seed)
    with cached_points(points, weight, draw) as point_set:
        coreset = build_coresets(point_set, [seed], get_candidate_count(ks))[seed]
        initial_centers = {k: init_centers_from_coreset(coreset, k, seed) for k in ks}
        return score_sweep(
            point_set, fit_models(point_set, initial_centers, stop), sample_size
        )


def best_k(trials: Iterable[SweepResult]) -> SweepResult | None:
    """Return the trial with the highest silhouette, or ``None`` if no trial has a score.

    Ties are broken by the smallest k.
    """
    scored = (trial for trial in trials if trial.silhouette is not None)
    return max(
        scored, key=lambda t: (round(t.silhouette, SCORE_DECIMALS), -t.k), default=None
    )


def kmeans_restarts(
    points: DataFrame, k: int, max_iter: int, seeds: Sequence[int]
) -> dict[int, SweepResult]:
    """Fit an independent model per seed and compute its exact silhouette, using shared passes."""
    require_integers(2, k=k)
    require_integers(0, seed=min(seeds, default=None))
    stop = until_converged(max_iter)
    with cached_points(points) as point_set:
        coresets = build_coresets(point_set, seeds, get_candidate_count([k]))
        initial_centers = {
            seed: init_centers_from_coreset(coresets[seed], k, seed) for seed in seeds
        }
        models = fit_models(point_set, initial_centers, stop)
        scores = compute_model_silhouettes(point_set, models)
    return {seed: SweepResult(k, model, scores[seed]) for seed, model in models.items()}


def select_best_seed(restarts: Mapping[int, SweepResult]) -> int:
    """Return the seed of the restart with the lowest squared error, or the lowest seed on a tie."""
    return min(restarts, key=lambda seed: (restarts[seed].model.sq_error, seed))
