"""Nearest-centre assignment for models small enough to embed in the query plan.

Small models are unrolled into SQL expressions that Spark compiles. Larger models are applied to
Arrow batches with NumPy. Neither approach shuffles the points.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from clustally.functions import matrices
from clustally.functions.names import quote_columns
from clustally.functions.vectors import (
    validate_point,
    argmin,
    is_valid_point,
    sq_distance,
)
from clustally.workspace import collect_at_most

# Each centre adds one term per dimension, plus two. Beyond this many terms the generated Java
# method is too large for the JIT compiler, and runs about ten times slower.
MAX_UNROLLED_TERMS = 56
# The model is serialized with every task, so it is limited to this many coordinates (32 MB).
MAX_MODEL_VALUES = 1 << 22


@dataclass(frozen=True, eq=False)
class Centers:
    """Centre ids in ascending order and a coordinate matrix with one row per centre."""

    ids: tuple[int, ...]
    coords: np.ndarray

    def __post_init__(self) -> None:
        if self.coords.size > MAX_MODEL_VALUES:
            raise ValueError(f"a model may hold at most {MAX_MODEL_VALUES} coordinates")

    def __len__(self) -> int:
        return len(self.ids)

    @property
    def dims(self) -> int:
        """The number of dimensions, or 0 if there are no centres."""
        return self.coords.shape[1]

    @classmethod
    def numbered(cls, coords: Iterable[Sequence[float]]) -> Centers:
        """Create centres with sequential ids starting at 0."""
        return cls.from_pairs(enumerate(coords))

    @classmethod
    def from_pairs(cls, pairs: Iterable[tuple[int, Sequence[float]]]) -> Centers:
        """Create centres from ``(id, coordinates)`` pairs in any order."""
        by_id = dict(sorted(pairs, key=lambda pair: pair[0]))
        coords = (
            np.array(list(by_id.values()), dtype=float) if by_id else np.empty((0, 0))
        )
        return cls(tuple(by_id), coords)

    @classmethod
    def from_table(cls, table: DataFrame, dims: int) -> Centers:
        """Collect the valid centres from a ``center_id, center`` table."""
        valid_centers = table.filter(is_valid_point("center", dims)).select(
            "center_id", "center"
        )
        rows = collect_at_most(valid_centers, MAX_MODEL_VALUES // dims)
        if rows is None:
            raise ValueError(f"a model may hold at most {MAX_MODEL_VALUES} coordinates")
        return cls.from_pairs(rows)

    def pairs(self) -> list[tuple[int, list[float]]]:
        """Return the centres as plain ``(id, coordinates)`` pairs."""
        return list(zip(self.ids, self.coords.tolist()))

    def first(self, k: int) -> Centers:
        """Return the ``k`` centres with the lowest ids."""
        return Centers(self.ids[:k], self.coords[:k])


def can_unroll(n_centers: int, dims: int | None) -> bool:
    """Return whether the distance computation can be efficiently unrolled into SQL expressions."""
    return bool(n_centers and dims) and n_centers * (dims + 2) <= MAX_UNROLLED_TERMS


def assign_nearest_center(points: DataFrame, centers: Centers) -> DataFrame:
    """Add the nearest centre's ``center_id`` and ``sq_dist``, breaking ties by lowest id.

    Both are null if the point is null or there are no centres.
    """
    if not centers:
        return points.selectExpr(
            "*", "bigint(NULL) AS center_id", "double(NULL) AS sq_dist"
        )
    if can_unroll(len(centers), centers.dims):
        return _nearest_by_expression(points, centers)
    return _nearest_in_batches(points, centers)


def _nearest_by_expression(points: DataFrame, centers: Centers) -> DataFrame:
    distances = (
        sq_distance("point", center, centers.dims) for center in centers.coords
    )
    ids = ", ".join(f"{center_id:d}L" for center_id in centers.ids)
    validated = points.withColumn("point", expr(validate_point("point", centers.dims)))
    return validated.selectExpr(
        "*", f"array({', '.join(distances)}) AS _distances"
    ).selectExpr(
        *quote_columns(points.columns),
        f"get(array({ids}), {argmin('_distances')}) AS center_id",
        "array_min(_distances) AS sq_dist",
    )


def _nearest_in_batches(points: DataFrame, centers: Centers) -> DataFrame:
    ids = np.array(centers.ids)
    coords = centers.coords

    @arrow_udf("center_id bigint, sq_dist double")
    def nearest_center(batch: pa.Array) -> pa.Array:
        is_null = batch.is_null().to_numpy(zero_copy_only=False)
        labels = np.zeros(len(batch), dtype=int)
        distances = np.zeros(len(batch))
        if not is_null.all():
            point_coords = matrices.to_matrix(batch.drop_null())
            labels[~is_null], distances[~is_null] = matrices.nearest_centers(
                point_coords, coords
            )
        fields = [pa.array(values, mask=is_null) for values in (ids[labels], distances)]
        return pa.StructArray.from_arrays(fields, names=["center_id", "sq_dist"])

    assigned = points.withColumn("_found", nearest_center("point"))
    return assigned.selectExpr(*quote_columns(points.columns), "_found.*")
