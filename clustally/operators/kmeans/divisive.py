"""Divisive hierarchical clustering (bisecting k-means).

Each split fits 2-means to all points in a leaf using passes over the cached points. Points are
assigned to leaves by traversing the tree. A weighted coreset is built for each new leaf, and is
used only to initialize the split and to choose which leaf to split next.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from clustally.arguments import require_integers
from clustally.functions.matrices import nearest_centers, to_matrix
from clustally.operators.kmeans.batches import cell_totals
from clustally.operators.kmeans.lloyd import fit_models, until_converged
from clustally.operators.kmeans.model import KMeansModel
from clustally.operators.kmeans.passes import cached_rows
from clustally.operators.kmeans.seeding import (
    coreset_to_batch,
    build_coresets_by_key,
    get_candidate_count,
    init_centers_from_coreset,
)
from clustally.operators.points.centers import Centers
from clustally.workspace import create_local_df


@dataclass(frozen=True)
class ClusterTree:
    """Per-node ``cell_totals`` and ordered splits, keyed by node path (``""`` for the root).

    The first j splits define the nested clustering with j + 1 clusters.
    """

    totals: dict[str, np.ndarray]
    splits: dict[str, KMeansModel]

    def leaves_of(self, points: pa.Array) -> np.ndarray:
        """Return each point's leaf path, following the nearest centre at every split."""
        coords = to_matrix(points)
        indices_by_path = {"": np.arange(len(coords))}
        for path, split in self.splits.items():
            indices = indices_by_path.pop(path)
            labels, _ = nearest_centers(coords[indices], split.centers.coords)
            indices_by_path |= {
                f"{path}{child}": indices[labels == child] for child in (0, 1)
            }
        paths = np.empty(len(coords), dtype=object)
        for path, indices in indices_by_path.items():
            paths[indices] = path
        return paths

    def assign(self, points: DataFrame) -> DataFrame:
        """Add the ``leaf_path`` of every point."""

        @arrow_udf("string")
        def find_leaf_paths(batch: pa.Array) -> pa.Array:
            return pa.array(self.leaves_of(batch))

        return points.withColumn("leaf_path", find_leaf_paths("point"))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return ``path, n, center, split_no`` for each node; ``split_no`` is null for leaves."""
        split_numbers = {
            path: split_no for split_no, path in enumerate(self.splits, start=1)
        }
        rows = []
        for path, totals in self.totals.items():
            size, _, *sums = totals.tolist()
            rows.append(
                (
                    path,
                    int(size),
                    [total / size for total in sums],
                    split_numbers.get(path),
                )
            )
        return create_local_df(
            spark, rows, "path string, n bigint, center array<double>, split_no int"
        )


class _SplitCandidate(NamedTuple):
    """Initial centres for splitting a leaf, and the squared error reduction before fitting."""

    gain: float
    start: Centers


def divisive_clustering(
    points: DataFrame, k: int, seed: int, max_iter: int = 20
) -> ClusterTree:
    """Grow a tree to ``k`` leaves, splitting greedily by estimated squared error reduction.

    Each split is fitted until convergence or for ``max_iter`` iterations.
    """
    require_integers(2, k=k)
    require_integers(0, seed=seed)
    stop = until_converged(max_iter)
    tree = ClusterTree({}, {})
    new_leaves, candidates = [""], {}
    with cached_rows(
        points.select("point"), lambda batch: tree.leaves_of(batch["point"])
    ) as by_leaf:
        while len(tree.splits) < k - 1:
            seeds = {(path, None): seed for path in new_leaves}
            for (path, _), coreset in build_coresets_by_key(
                by_leaf, seeds, get_candidate_count([2])
            ).items():
                if coreset.centers:
                    tree.totals.setdefault(path, coreset.totals.sum(axis=0))
                if coreset.n_clusters > 1:
                    candidates[path] = _propose_split(coreset, seed)
            if not candidates:
                break

            path = max(candidates, key=lambda leaf: candidates[leaf].gain)
            (split,) = fit_models(
                by_leaf, {(path, None): candidates.pop(path).start}, stop
            ).values()
            new_leaves = [f"{path}0", f"{path}1"] if split.n_clusters == 2 else []
            if new_leaves:
                tree.splits[path] = split
                tree.totals.update(zip(new_leaves, split.totals))
    return tree


def _propose_split(coreset: KMeansModel, seed: int) -> _SplitCandidate:
    batch = coreset_to_batch(coreset)
    initial_centers = init_centers_from_coreset(coreset, 2, seed)
    mean = np.average(batch.coords, axis=0, weights=batch.weights, keepdims=True)
    sse_before, sse_after = (
        cell_totals(batch, centers)[:, 1].sum()
        for centers in (mean, initial_centers.coords)
    )
    return _SplitCandidate(sse_before - sse_after, initial_centers)
