"""Centre initialization: distance-weighted random sampling or deterministic farthest-first."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from clustally.arguments import require_integers
from clustally.functions.matrices import hash_to_uniform, nearest_centers, sq_distances
from clustally.operators.kmeans.batches import PointBatch, fit_with_restarts
from clustally.operators.kmeans.lloyd import measure
from clustally.operators.kmeans.model import KMeansModel
from clustally.operators.kmeans.passes import Key, Points
from clustally.operators.points.centers import Centers, assign_nearest_center
from clustally.operators.relational.grouping import summarize
from clustally.workspace import materialize, create_local_df

# Each sampling pass draws 2k candidates for k centres, plus this many for stability at small k.
SPARE_CANDIDATES = 48
# Number of restarts on the coreset; the best fit provides the initial centres.
TRIES_PER_START = 3
# Squared distances that are equal to this many decimal places are treated as ties.
FARTHEST_DECIMALS = 6
# Number of top candidates collected in each farthest-first pass.
FARTHEST_CANDIDATES = 2000


def build_coresets(
    points: Points, seeds: Sequence[int], n_samples: int
) -> dict[int, KMeansModel]:
    """Build a coreset of at most ``2 * n_samples`` weighted points for each seed.

    As in scalable k-means++, the first pass samples candidates uniformly, the second samples more
    by squared distance from those, and the third assigns every point to its nearest candidate.
    Sampling uses hashes of the coordinates, so it is independent of row order and partitioning.
    """
    return build_coresets_by_key(points, dict(zip(seeds, seeds)), n_samples)


def build_coresets_by_key(
    points: Points, seeds: Mapping[Key, int], n_samples: int
) -> dict[Key, KMeansModel]:
    """Build a coreset for each key using that key's seed. See :func:`build_coresets`."""
    salts = {
        key: np.random.SeedSequence(seeds[key]).generate_state(2, np.uint64)
        for key in seeds
    }
    uniform = points.top(
        {key: partial(_sampling_priority, salt=salts[key][0]) for key in seeds},
        n_samples,
    )
    distance_weighted = points.top(
        {
            key: partial(_sampling_priority, salt=salts[key][1], away_from=uniform[key])
            for key in seeds
        },
        n_samples,
    )
    candidates = {
        key: np.unique(np.vstack([uniform[key], distance_weighted[key]]), axis=0)
        for key in seeds
    }
    return measure(
        points, {key: Centers.numbered(coords) for key, coords in candidates.items()}
    )


def coreset_to_batch(cells: KMeansModel) -> PointBatch:
    """Convert a coreset to a batch of its centroids, weighted by cluster size."""
    return PointBatch(
        np.asfortranarray(cells.moved_centers().coords), cells.totals[:, 0]
    )


def init_centers_from_coreset(cells: KMeansModel, k: int, seed: int) -> Centers:
    """Initialize ``k`` centres by k-means++ on the coreset, capped at its distinct point count."""
    if len(cells.centers) <= k:
        return cells.centers
    rng = np.random.default_rng([seed, k])
    centers, _ = fit_with_restarts(coreset_to_batch(cells), k, rng, TRIES_PER_START)
    return Centers.numbered(centers)


def get_candidate_count(ks: Iterable[int]) -> int:
    """Return the number of candidates per sampling pass needed to support all of ``ks``."""
    return 2 * max(ks) + SPARE_CANDIDATES


def init_centers_by_lowest_id(points: DataFrame, id_col: str, count: int) -> Centers:
    """Return the ``count`` points with the lowest ids as centres, in id order."""
    return Centers.numbered(
        row.point for row in points.orderBy(id_col).select("point").take(count)
    )


def farthest_first_centers(points: DataFrame, k: int) -> DataFrame:
    """Select centres by farthest-first traversal, returning ``pick_no, point_id, point, sq_dist``.

    The lowest ``point_id`` is selected first and breaks ties. Each pass collects the farthest
    candidates and selects from them as long as no uncollected point could rank higher, so most
    centres need no additional pass.
    """
    require_integers(1, k=k)
    points = points.select("point_id", "point")
    selected = [(*row, None) for row in points.orderBy("point_id").take(1)]
    while 0 < len(selected) < k:
        assigned = assign_nearest_center(
            points, Centers.numbered(point for _, point, _ in selected)
        )
        rounded_dist = f"rint(sq_dist * 1e{FARTHEST_DECIMALS})"
        candidates = assigned.orderBy(expr(f"-{rounded_dist}"), "point_id").take(
            FARTHEST_CANDIDATES
        )
        new_centers = _select_guaranteed_centers(candidates, k - len(selected))
        if not new_centers:
            break
        selected += new_centers
    return create_local_df(
        points.sparkSession,
        [(pick_no, *center) for pick_no, center in enumerate(selected, start=1)],
        "pick_no int, point_id bigint, point array<double>, sq_dist double",
    )


def deduplicate_points(points: DataFrame) -> DataFrame:
    """Deduplicate into weighted ``point, copies`` rows to speed up passes over repetitive data."""
    return materialize(summarize(points, "point", copies="count(*)"))


def _sampling_priority(
    batch: PointBatch, salt: int, away_from: np.ndarray | None = None
) -> np.ndarray:
    """Compute ``weight / draw`` priorities; the highest form a weight-proportional sample."""
    distance_factor = (
        1.0 if away_from is None else nearest_centers(batch.coords, away_from)[1]
    )
    return batch.weights * distance_factor / hash_to_uniform(batch.coords, salt)


def _select_guaranteed_centers(
    candidates: list[Row], max_centers: int
) -> list[tuple[int, list[float], float]]:
    """Select centres while they rank no lower than the cutoff set by the last candidate.

    Such centres are guaranteed to outrank every uncollected point.
    """
    ids = np.array([row.point_id for row in candidates])
    coords = np.array([row.point for row in candidates])
    min_sq_dists = np.array([row.sq_dist for row in candidates])
    scale = 10.0**FARTHEST_DECIMALS
    cutoff = (-np.rint(min_sq_dists[-1] * scale), ids[-1])
    selected = []
    while len(selected) < max_centers:
        sort_keys = -np.rint(min_sq_dists * scale)
        best = np.lexsort((ids, sort_keys))[0]
        if sort_keys[best] == 0 or (sort_keys[best], ids[best]) > cutoff:
            break
        selected.append(
            (
                candidates[best].point_id,
                candidates[best].point,
                float(min_sq_dists[best]),
            )
        )
        min_sq_dists = np.minimum(min_sq_dists, sq_distances(coords, coords[[best]])[0])
    return selected
