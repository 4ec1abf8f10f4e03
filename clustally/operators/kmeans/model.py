"""A k-means model: centres and their per-cluster statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from clustally.operators.kmeans.batches import cell_stats
from clustally.operators.points.centers import Centers
from clustally.workspace import create_local_df


@dataclass(frozen=True, eq=False)
class KMeansModel:
    """Centres, the ``cell_totals`` of their assigned points, and the iteration state."""

    centers: Centers
    totals: np.ndarray
    iterations: int = 0
    converged: bool = False

    @property
    def sizes(self) -> np.ndarray:
        """The number of points assigned to each centre."""
        return self.totals[:, 0].astype(np.int64)

    @property
    def n_points(self) -> int:
        """The total number of points."""
        return int(self.sizes.sum())

    @property
    def n_clusters(self) -> int:
        """The number of non-empty clusters."""
        return int(np.count_nonzero(self.sizes))

    @property
    def sq_error(self) -> float:
        """The sum of squared distances from points to their assigned centres (SSE)."""
        return float(self.totals[:, 1].sum())

    def moved_centers(self) -> Centers:
        """Return the centres updated to their cluster means; empty clusters keep their centre."""
        centroids, _ = cell_stats(self.centers.coords, self.totals)
        return Centers(self.centers.ids, centroids)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return ``center_id, center, n, sq_error`` with one row per centre."""
        columns = (self.centers.coords, self.sizes, self.totals[:, 1])
        rows = zip(self.centers.ids, *(column.tolist() for column in columns))
        return create_local_df(
            spark,
            rows,
            "center_id bigint, center array<double>, n bigint, sq_error double",
        )

    def to_record(self) -> dict:
        """Serialize the model to a dict that round-trips losslessly through JSON."""
        return {
            "centers": self.centers.pairs(),
            "totals": self.totals.tolist(),
            "sq_error": self.sq_error,
            "iterations": self.iterations,
            "converged": self.converged,
        }

    @classmethod
    def from_record(cls, record: dict) -> KMeansModel:
        """Deserialize a model from the output of :meth:`to_record`."""
        centers = Centers.from_pairs(record["centers"])
        totals = np.array(record["totals"], dtype=float).reshape(
            cell_totals_shape(centers)
        )
        return cls(centers, totals, record["iterations"], record["converged"])


def cell_totals_shape(centers: Centers) -> tuple[int, int]:
    """Return the shape of the ``cell_totals`` array for these centres."""
    return len(centers), centers.dims + 2
