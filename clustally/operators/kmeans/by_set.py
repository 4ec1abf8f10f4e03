"""Select k and cluster many independent point sets in a single job.

Every set uses the same procedure: seeded initialization, Lloyd's algorithm on all its points for
each k, and one pass to score all k. Set size only determines where the passes run. A small set is
processed within a single task. Large sets share distributed passes that return only their models,
and their points are then labelled once using the best model.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from clustally.arguments import require_integers
from clustally.functions.matrices import nearest_centers, to_matrix
from clustally.functions.vectors import is_valid_point
from clustally.operators.kmeans.batches import PointBatch
from clustally.operators.kmeans.lloyd import (
    StoppingCriteria,
    fit_models,
    until_converged,
)
from clustally.operators.kmeans.passes import Points, LocalPointSet, cached_rows
from clustally.operators.kmeans.seeding import (
    build_coresets_by_key,
    get_candidate_count,
    init_centers_from_coreset,
)
from clustally.operators.kmeans.selection import (
    SweepResult,
    best_k,
    compute_model_silhouettes,
)
from clustally.operators.points.validation import infer_set_dimensions
from clustally.operators.relational.skew import skew_join_stored, repartition_by_keys
from clustally.workspace import materialize

# Sets with at most this many coordinates are clustered within a single task.
MAX_TASK_VALUES = 1 << 20
# Approximate limit on the total model coordinates of a group of large sets that share passes.
MAX_SHARED_VALUES = 1 << 20

_MEMBER = ("point_id", "set_id", "point")
_RESULT = "point_id bigint, set_id bigint, k int, new_cluster int, silhouette double"

TrialSelector = Callable[[Points, Iterable[int]], dict[int, SweepResult | None]]


def choose_k_by_set(
    points: DataFrame, ks: Sequence[int], seed: int, max_iter: int = 30
) -> DataFrame:
    """Return ``point_id, set_id, k, new_cluster, silhouette`` for the best of ``ks`` in each set.

    Accepts unfiltered rows: each set uses only valid points of its most common dimension. A set of
    identical points gets k = 1 and a null silhouette. Each fit stops on convergence or after
    ``max_iter`` iterations.
    """
    require_integers(2, k=min(ks, default=None))
    require_integers(0, seed=seed)
    select_best = partial(
        _best_trials, ks=ks, seed=seed, stop=until_converged(max_iter)
    )
    set_stats = materialize(infer_set_dimensions(points))
    valid_points = points.filter(is_valid_point("point")).select(*_MEMBER)
    is_small = f"n_points * n_dims <= {MAX_TASK_VALUES}"

    small_set_points = skew_join_stored(
        valid_points, set_stats, ["set_id"], weight="n_points"
    ).filter(is_small)
    labelled = _cluster_within_tasks(
        small_set_points.filter("size(point) = n_dims"), select_best
    )
    large_sets = set_stats.filter(f"NOT {is_small}")
    (n_values,) = large_sets.selectExpr(
        f"sum(n_dims + 2) * {2 * get_candidate_count(ks)}"
    ).first()
    n_buckets = math.ceil((n_values or 0) / MAX_SHARED_VALUES)
    for bucket in range(n_buckets):
        bucket_sets = large_sets.filter(
            f"pmod(xxhash64(set_id), {n_buckets}) = {bucket}"
        )
        labelled = labelled.unionByName(
            _cluster_in_passes(valid_points, bucket_sets, select_best)
        )
    return labelled


def _best_trials(
    points: Points,
    set_ids: Iterable[int],
    ks: Sequence[int],
    seed: int,
    stop: StoppingCriteria,
) -> dict[int, SweepResult | None]:
    """Return the best fit for each set, or ``None`` if it has fewer than two clusters."""
    coresets = build_coresets_by_key(
        points, {(set_id, None): seed for set_id in set_ids}, get_candidate_count(ks)
    )
    initial_centers = {
        (set_id, k): init_centers_from_coreset(coreset, k, seed)
        for (set_id, _), coreset in coresets.items()
        for k in {min(k, len(coreset.centers)) for k in ks}
    }
    models = fit_models(points, initial_centers, stop)
    trials_by_set = {set_id: [] for set_id, _ in coresets}
    for (set_id, k), silhouette in compute_model_silhouettes(points, models).items():
        trials_by_set[set_id].append(SweepResult(k, models[set_id, k], silhouette))
    return {set_id: best_k(trials) for set_id, trials in trials_by_set.items()}


def _cluster_within_tasks(points: DataFrame, select_best: TrialSelector) -> DataFrame:
    def cluster_set(members: pa.Table) -> pa.Table:
        # Sort so that a task retry produces bit-identical floating-point sums.
        (batch,) = members.sort_by("point_id").combine_chunks().to_batches()
        (best,) = select_best(
            LocalPointSet(PointBatch.from_arrow(batch)), [batch["set_id"][0].as_py()]
        ).values()
        return pa.table(_label_points(batch, best))

    repartitioned = repartition_by_keys(points.select(*_MEMBER), "set_id")
    return repartitioned.groupBy("set_id").applyInArrow(cluster_set, _RESULT)


def _cluster_in_passes(
    points: DataFrame, set_stats: DataFrame, select_best: TrialSelector
) -> DataFrame:
    members = points.join(broadcast(set_stats), "set_id").filter("size(point) = n_dims")
    members = members.select(*_MEMBER).sortWithinPartitions("set_id")
    with cached_rows(members, lambda batch: batch["set_id"].to_numpy()) as by_set:
        best_by_set = select_best(by_set, [row.set_id for row in set_stats.collect()])

    def label_batches(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            set_ids = batch["set_id"].to_numpy()
            for set_id in np.unique(set_ids):
                yield _label_points(
                    batch.filter(set_ids == set_id), best_by_set[set_id]
                )

    return members.mapInArrow(label_batches, _RESULT)


def _label_points(batch: pa.RecordBatch, best: SweepResult | None) -> pa.RecordBatch:
    """Label a batch of points from one set, numbering clusters in lexicographic centre order."""
    k = 1
    silhouette = None
    labels = np.zeros(len(batch))
    if best:
        centers = best.model.centers.coords
        center_ranks = np.argsort(np.lexsort(centers.T[::-1]))
        k, silhouette = best.k, best.silhouette
        labels = center_ranks[nearest_centers(to_matrix(batch["point"]), centers)[0]]
    return pa.record_batch(
        {
            "point_id": batch["point_id"],
            "set_id": batch["set_id"],
            "k": pa.repeat(pa.scalar(k, pa.int32()), len(batch)),
            "new_cluster": labels.astype(np.int32),
            "silhouette": pa.repeat(pa.scalar(silhouette, pa.float64()), len(batch)),
        }
    )
