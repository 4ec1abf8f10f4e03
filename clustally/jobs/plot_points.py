"""Build density plot data from the first two coordinates in point files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clustally.arguments import require_integers
from clustally.jobs.ingest import ingest_points
from clustally.jobs.models import save_table
from clustally.operators.points.geometry import density_grid_with_midpoints
from clustally.workspace import new_scratch_path


def plot_points(
    spark: SparkSession, path: str, bins: int, output: str | None = None
) -> DataFrame:
    """Run :func:`density_grid_with_midpoints` on the plain-text and gzip point files at ``path``.

    One-dimensional points produce no rows. The ``plot`` table, parsed points and rejected lines are
    written to ``output``, which defaults to a new subdirectory of the shared scratch directory.
    """
    require_integers(1, bins=bins)
    output = output or new_scratch_path(spark, "plot-points")
    points = ingest_points(spark, path, output).accepted
    return save_table(
        density_grid_with_midpoints(points.filter("size(point) > 1"), bins),
        output,
        "plot",
    )
