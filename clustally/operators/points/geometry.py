"""Vector products, scaling and plot data for point sets.

Global statistics are computed first. Only these, a few numbers per dimension, are collected to the
driver and inlined as literals, so the points are then transformed without a shuffle.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from clustally.arguments import require_integers
from clustally.functions.numbers import double, exact_mean, exact_variance
from clustally.functions.vectors import Vector, dot, sq_distance, sq_norm
from clustally.operators.relational.grouping import summarize


def vector_products(
    points: DataFrame, other: Vector, dims: int | None = None
) -> DataFrame:
    """Add ``dot``, ``sq_norm`` and ``sq_dist`` against another column or a constant vector.

    All three are null for a null point.
    """
    return points.selectExpr(
        "*",
        f"{dot('point', other, dims)} AS dot",
        f"{sq_norm('point', dims)} AS sq_norm",
        f"{sq_distance('point', other, dims)} AS sq_dist",
    )


def normalize_vectors(points: DataFrame) -> DataFrame:
    """Scale every point to unit length. Zero vectors have no direction and are dropped."""
    return (
        points.filter("array_min(point) != 0 OR array_max(point) != 0")
        # Wrapping the norm in a generator keeps Spark from recomputing it for every coordinate.
        .selectExpr("*", f"explode(array(sqrt({sq_norm('point')}))) AS _length")
        .withColumn("point", expr("transform(point, x -> x / _length)"))
        .drop("_length")
    )


def standardize_points(points: DataFrame) -> DataFrame:
    """Rescale every dimension of ``point`` to mean 0 and variance 1, or to 0 if it is constant."""
    dim_stats = _aggregate_by_dimension(
        points, mean=exact_mean("x"), spread=f"sqrt({exact_variance('x')})"
    )
    z_scores = [
        f"(get(point, {dim}) - {double(mean)}) / {double(stddev)}" if stddev else "0D"
        for dim, mean, stddev in dim_stats
    ]
    return points.withColumn(
        "point", expr(f"CAST(array({', '.join(z_scores)}) AS ARRAY<DOUBLE>)")
    )


def point_density_grid(
    points: DataFrame, bins: int, axes: tuple[int, int] = (0, 1)
) -> DataFrame:
    """Return ``x_bin, y_bin, n`` for the non-empty cells of an equal-width 2D histogram."""
    return density_grid_with_midpoints(points, bins, axes).drop("x_mid", "y_mid")


def density_grid_with_midpoints(
    points: DataFrame, bins: int, axes: tuple[int, int] = (0, 1)
) -> DataFrame:
    """Return the density grid with cell midpoints ``x_mid, y_mid`` in the original units."""
    require_integers(1, bins=bins)
    coordinates = points.selectExpr(
        f"point[{axes[0]:d}] AS x", f"point[{axes[1]:d}] AS y"
    )
    extent = coordinates.selectExpr("min(x)", "max(x)", "min(y)", "max(y)").first()
    x_low, x_high, y_low, y_high = (bound or 0.0 for bound in extent)

    def bin_expr(axis: str, low: float, high: float) -> str:
        if low == high:
            return f"0 AS {axis}_bin"
        bin_index = f"floor({bins} * ({axis} - {double(low)}) / {double(high - low)})"
        return f"CAST(least({bin_index}, {bins - 1}) AS INT) AS {axis}_bin"

    def midpoint_expr(axis: str, low: float, high: float) -> str:
        return f"{double(low)} + ({axis}_bin + 0.5D) * {double(high - low)} / {bins} AS {axis}_mid"

    cells = summarize(
        coordinates,
        bin_expr("x", x_low, x_high),
        bin_expr("y", y_low, y_high),
        n="count(*)",
    )
    return cells.selectExpr(
        "x_bin",
        "y_bin",
        midpoint_expr("x", x_low, x_high),
        midpoint_expr("y", y_low, y_high),
        "n",
    )


def principal_plane(points: DataFrame, dims: int) -> DataFrame:
    """Project the centred points onto the first two principal components, as ``pc1`` and ``pc2``.

    The sign of each eigenvector is chosen so that its largest-magnitude entry is positive.
    """
    require_integers(2, dims=dims)
    covariances = ", ".join(f"covar_pop(x, get(point, {dim}))" for dim in range(dims))
    dim_stats = _aggregate_by_dimension(
        points, mean="avg(x)", covariances=f"array({covariances})"
    )
    if not dim_stats:
        return points.selectExpr("*", "0D AS pc1", "0D AS pc2")
    _, eigenvectors = np.linalg.eigh([row.covariances for row in dim_stats])

    def projection_expr(axis: np.ndarray) -> str:
        weights = axis * np.sign(axis[np.abs(axis).argmax()])
        return " + ".join(
            f"(get(point, {row.dim}) - {double(row.mean)}) * {double(weight)}"
            for row, weight in zip(dim_stats, weights)
        )

    pc1 = eigenvectors[:, -1]
    pc2 = eigenvectors[:, -2]
    return points.selectExpr(
        "*", f"{projection_expr(pc1)} AS pc1", f"{projection_expr(pc2)} AS pc2"
    )


def _aggregate_by_dimension(points: DataFrame, **measures: str) -> list[Row]:
    """Collect aggregates of the coordinate ``x``, one row per dimension, in dimension order."""
    coordinates = points.selectExpr("point", "posexplode(point) AS (dim, x)")
    return sorted(summarize(coordinates, "dim", **measures).collect())
