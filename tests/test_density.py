"""Tests for connected components and DBSCAN against brute-force reference implementations."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from clustally.operators.points import density
from clustally.operators.relational import components
from clustally.workspace import create_local_df
from tests.support.compare import assert_same_rows


def find_connected_components(adjacency):
    """Map each node of an adjacency list to the smallest node in its connected component."""
    labels = {}
    for start in sorted(adjacency):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = start
                stack += adjacency[node]
    return labels


def build_adjacency_list(edges, nodes):
    return {n: [a if b == n else b for a, b in edges if n in (a, b)] for n in nodes}


def reference_density_clusters(points, ids, radius, min_points):
    with np.errstate(over="ignore"):
        neighborhoods = {
            i: ids[np.sqrt(np.square(points - point).sum(axis=1)) <= radius].tolist()
            for i, point in zip(ids.tolist(), points)
        }
    core_ids = {i for i in neighborhoods if len(neighborhoods[i]) >= min_points}
    labels = find_connected_components(
        {i: list(core_ids.intersection(neighborhoods[i])) for i in core_ids}
    )
    for i, neighbors in neighborhoods.items():
        label = min(
            (labels[neighbor] for neighbor in neighbors if neighbor in core_ids),
            default=None,
        )
        yield i, (
            "core" if i in core_ids else "noise" if label is None else "border"
        ), label


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_local_components_are_labeled_by_smallest_node(edges):
    actual = components.local_connected_components(
        30, *np.array(edges, int).reshape(-1, 2).T
    )
    assert dict(enumerate(actual)) == find_connected_components(
        build_adjacency_list(edges, range(30))
    )


def test_multilevel_contraction_of_long_chain_and_star(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 60)
    edges = (
        [(i, i + 1) for i in range(400)]
        + [(-1, -i) for i in range(1, 200)]
        + [(999, 999)]
    )
    edges_df = create_local_df(spark, edges, "node bigint, other bigint")
    labels = dict(components.connected_components(edges_df).collect())
    expected = find_connected_components(
        build_adjacency_list(edges, {node for edge in edges for node in edge})
    )
    assert {node: expected[label] for node, label in labels.items()} == expected
    assert len(set(labels.values())) == 3


def test_pickup_hotspots_match_reference(tables):
    points, ids = tables.points("pickups", 2, "point_id")
    expected = reference_density_clusters(
        points, ids, 0.00105, max(5, -(-len(ids) // 2000))
    )
    assert_same_rows(tables.run("pickup_hotspots"), expected)


@pytest.mark.parametrize("min_points", [1, 6])
def test_dbscan_handles_dense_cells_duplicates_and_extreme_values(
    spark, as_if_huge, monkeypatch, min_points
):
    monkeypatch.setattr(density, "SPOTS_PER_LANE", 20)
    random = np.random.default_rng(3)
    points = [
        *random.integers(-14, 14, (700, 2)) / 2,
        *random.normal(20, 0.2, (200, 2)),
    ]
    points += [(-0.0, 0.0)] * 400 + [
        (1e300, 0),
        (1.0000001e300, 0),
        (-1.7e308, 1e17),
    ] * 6
    points, ids = np.array(points), random.permutation(len(points)) - 50
    points_df = create_local_df(
        spark, zip(ids, points.tolist()), "point_id bigint, point array<double>"
    )
    result_df = density.run_dbscan(points_df, radius=0.5, min_points=min_points)
    assert_same_rows(
        result_df.collect(), reference_density_clusters(points, ids, 0.5, min_points)
    )
