"""Full-batch Lloyd's algorithm for fitting several models at once."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np

from clustally.arguments import require_integers
from clustally.operators.kmeans.batches import cell_totals
from clustally.operators.kmeans.model import KMeansModel, cell_totals_shape
from clustally.operators.kmeans.passes import Key, Points
from clustally.operators.points.centers import Centers

# A fit has converged once no centre moves farther than this in an iteration.
CONVERGENCE_TOLERANCE = 1e-4


@dataclass(frozen=True)
class StoppingCriteria:
    """Stop after ``max_iter`` iterations, or once no centre moves more than ``max_shift``."""

    max_iter: int
    max_shift: float = 0.0

    def __post_init__(self) -> None:
        require_integers(0, max_iter=self.max_iter)

    def is_met(self, model: KMeansModel) -> bool:
        """Return whether the model has converged or reached the iteration limit."""
        return model.converged or model.iterations >= self.max_iter

    def changed_little(self, previous: KMeansModel, current: KMeansModel) -> bool:
        """Return whether every centre moved at most ``max_shift`` between the two models."""
        shifts = np.linalg.norm(
            current.centers.coords - previous.centers.coords, axis=1
        )
        return bool(shifts.max(initial=0) <= self.max_shift)


def until_converged(max_iter: int) -> StoppingCriteria:
    """Return the stopping criteria used by all seeded fits."""
    return StoppingCriteria(max_iter, CONVERGENCE_TOLERANCE)


def measure(points: Points, centers: Mapping[Key, Centers]) -> dict[Key, KMeansModel]:
    """Assign all points and compute per-cluster totals for each set of centres, in one pass."""
    totals = {
        key: np.zeros(cell_totals_shape(center_set))
        for key, center_set in centers.items()
    }
    nonempty_keys = [key for key, center_set in centers.items() if center_set]
    totals |= points.sum(
        {
            key: partial(cell_totals, centers=centers[key].coords)
            for key in nonempty_keys
        },
        [totals[key].shape for key in nonempty_keys],
    )
    return {
        key: KMeansModel(center_set, totals[key]) for key, center_set in centers.items()
    }


def iterate_lloyd(
    points: Points, models: Mapping[Key, KMeansModel], stop: StoppingCriteria
) -> Iterator[tuple[Key, KMeansModel]]:
    """Yield ``(key, model)`` per active model after each iteration (at most one pass each)."""
    active = dict(models)
    while active := {
        key: model for key, model in active.items() if not stop.is_met(model)
    }:
        new_centers = {key: model.moved_centers() for key, model in active.items()}
        changed_centers = {
            key: center_set
            for key, center_set in new_centers.items()
            if not np.array_equal(center_set.coords, active[key].centers.coords)
        }
        updated_models = measure(points, changed_centers)
        for key, previous in list(active.items()):
            current = updated_models.get(key, previous)
            converged = stop.changed_little(previous, current)
            active[key] = replace(
                current, iterations=previous.iterations + 1, converged=converged
            )
            yield key, active[key]


def fit_models(
    points: Points, initial_centers: Mapping[Key, Centers], stop: StoppingCriteria
) -> dict[Key, KMeansModel]:
    """Fit one model for each set of initial centres."""
    models = measure(points, initial_centers)
    return models | dict(iterate_lloyd(points, models, stop))
