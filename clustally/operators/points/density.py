"""Exact density-based clustering (DBSCAN) of 2D points, with no need to choose k.

Duplicate points are first aggregated into weighted locations. Each location is then joined only to
those in the surrounding 3x3 grid cells. Dense cells are salted on both sides, so every join key has
a bounded number of rows. Pairs are aggregated map-side and are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from clustally.arguments import require_integers, require_positive
from clustally.functions.numbers import double
from clustally.operators.relational.components import connected_components
from clustally.operators.relational.grouping import summarize
from clustally.operators.relational.skew import (
    skew_join,
    skew_join_stored,
    repartition_by_keys,
)
from clustally.workspace import materialize

SPOTS_PER_LANE = 4000

_CELL = ["cell_x", "cell_y"]


def run_dbscan(points: DataFrame, radius: float, min_points: int) -> DataFrame:
    """Return ``point_id, kind, cluster`` for each of the two-dimensional ``points``.

    A ``core`` point has at least ``min_points`` within ``radius``, itself included. Chains of core
    points at most ``radius`` apart form a cluster, identified by their minimum id. Any other point
    is ``border``, with the minimum cluster id within ``radius``, or ``noise`` if there is none.
    """
    require_positive(radius=radius)
    require_integers(1, min_points=min_points)
    coordinates = points.selectExpr(
        "point_id", "point[0] + 0D AS x", "point[1] + 0D AS y"
    )
    locations = materialize(
        summarize(coordinates, "x", "y", copies="count(*)", least_id="min(point_id)")
    )

    neighbors = _join_within_radius(
        locations, locations.selectExpr("x", "y", "copies AS weight"), radius
    )
    dense = summarize(neighbors, "x", "y", "least_id", n="sum(weight)").filter(
        f"n >= {min_points}"
    )
    cores = materialize(
        dense.selectExpr("x", "y", "least_id", f"{_grid_cell_expr(radius)} AS node")
    )
    reachable = summarize(
        _join_within_radius(locations.drop("least_id"), cores.drop("least_id"), radius),
        "x",
        "y",
        "copies",
        "node",
        is_core="max(x = other_x AND y = other_y)",
    )
    reachable = materialize(reachable)

    core_edges = reachable.join(cores.selectExpr("x", "y", "node AS other"), ["x", "y"])
    labels = connected_components(
        materialize(core_edges.select("node", "other").distinct())
    )
    core_cells = labels.join(summarize(cores, "node", least_id="min(least_id)"), "node")
    cluster_ids = summarize(core_cells, "label", cluster="min(least_id)", n="count(*)")
    node_clusters = materialize(
        skew_join(labels, cluster_ids, ["label"], weight="n").select("node", "cluster")
    )
    assignments = summarize(
        skew_join_stored(reachable, node_clusters, ["node"]),
        "x",
        "y",
        "copies",
        kind="IF(max(is_core), 'core', 'border')",
        cluster="min(cluster)",
    )
    return skew_join(coordinates, assignments, ["x", "y"], weight="copies").selectExpr(
        "point_id", "coalesce(kind, 'noise') AS kind", "cluster"
    )


def _grid_cell_expr(radius: float) -> str:
    """Return SQL for the id of a grid cell whose points are all within ``radius`` of each other.

    A coordinate too large for floating-point division to resolve its cell is hashed directly.
    """
    cell_size = double(radius / 1.5)
    parts = (
        f"rint({v} / {cell_size}) + 0D, IF(abs({v} / {cell_size}) < 1e12, 0D, {v})"
        for v in "xy"
    )
    return f"xxhash64({', '.join(parts)})"


def _join_within_radius(
    locations: DataFrame, candidates: DataFrame, radius: float
) -> DataFrame:
    """Join each location to the ``candidates`` within ``radius``, adding ``other_x, other_y``."""
    cell_exprs = {
        f"cell_{v}": f"rint({v} / {double(radius * 1.01)}) + 0D" for v in "xy"
    }
    right_df = candidates.selectExpr(
        "*", *(f"{cell} AS {name}" for name, cell in cell_exprs.items())
    )
    right_df = right_df.withColumnsRenamed({"x": "other_x", "y": "other_y"})
    left_df = locations
    for name, cell in cell_exprs.items():
        neighbor_cells = f"array_distinct(array({cell} - 1, {cell}, {cell} + 1))"
        left_df = left_df.selectExpr("*", f"explode({neighbor_cells}) AS {name}")

    n_buckets = f"int(ceil(count(*) / {SPOTS_PER_LANE}))"
    bucket_counts = summarize(
        left_df, *_CELL, n_guests="count(*)", guest_lanes=n_buckets
    )
    bucket_counts = materialize(
        bucket_counts.join(summarize(right_df, *_CELL, host_lanes=n_buckets), _CELL)
    )
    join_keys = [*_CELL, "guest_lane", "host_lane"]

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salted = skew_join_stored(
            df, bucket_counts, _CELL, weight="n_guests"
        ).selectExpr(
            *df.columns,
            f"pmod(hash({', '.join(df.columns)}), {side}_lanes) AS {side}_lane",
            f"explode(sequence(0, {other_side}_lanes - 1)) AS {other_side}_lane",
        )
        return repartition_by_keys(salted, *join_keys)

    pairs = add_salt(left_df, "guest", "host").join(
        add_salt(right_df, "host", "guest"), join_keys
    )
    squared_distance = " + ".join(
        f"({v} - other_{v}) * ({v} - other_{v})" for v in "xy"
    )
    return pairs.filter(f"sqrt({squared_distance}) <= {double(radius)}")
