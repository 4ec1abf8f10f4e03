"""Tests for k-means using hand-computed examples and invariants."""

import numpy as np
import pytest
from pytest import approx

from clustally.operators.kmeans import divisive, fitting, seeding, selection
from clustally.operators.kmeans.lloyd import StoppingCriteria
from clustally.operators.points import centers
from clustally.operators.points.centers import Centers, assign_nearest_center
from clustally.workspace import create_local_df
from tests.support import brute
from tests.support.tables import make_blobs


def create_points_df(spark, points):
    rows = [(i, point and [float(x) for x in point]) for i, point in enumerate(points)]
    return create_local_df(spark, rows, "point_id bigint, point array<double>")


@pytest.fixture
def four_blobs(spark):
    return create_points_df(
        spark,
        [
            point
            for point, _ in make_blobs(np.random.default_rng(4), [300, 80, 40, 5], 3)
        ],
    )


def test_centers_converge_to_means_and_empty_cluster_keeps_its_center(spark):
    points_df = create_points_df(spark, [[0, 0], [0, 2], [4, 0], [4, 2]])
    initial_centers = Centers.from_pairs([(7, [4, 0]), (3, [0, 0]), (9, [50, 50])])
    model = fitting.fit_from_centers(points_df, initial_centers, StoppingCriteria(10))
    assert model.to_frame(spark).collect() == [
        (3, [0, 1], 2, 2),
        (7, [4, 1], 2, 2),
        (9, [50, 50], 0, 0),
    ]
    assert (model.iterations, model.converged) == (2, True)
    assert (
        fitting.fit_from_centers(
            points_df, initial_centers, StoppingCriteria(0)
        ).centers.pairs()
        == initial_centers.pairs()
    )


def test_ties_resolve_to_lowest_id_and_null_points_are_unassigned(spark, either_size):
    tied_centers = Centers.from_pairs([(7, [0, 1]), (3, [4, 1])])
    assignments = assign_nearest_center(
        create_points_df(spark, [[2, 1], None]), tied_centers
    ).drop("point")
    assert sorted(assignments.collect()) == [(0, 3, 4.0), (1, None, None)]


def test_seeded_fit_is_independent_of_partitioning(four_blobs):
    def fit_centers(points_df, seed):
        return fitting.fit_kmeans(points_df, k=7, max_iter=5, seed=seed).centers.coords

    baseline = fit_centers(four_blobs, seed=1)
    repartitioned = fit_centers(four_blobs.orderBy("point").repartition(3), seed=1)
    assert np.allclose(baseline, repartitioned, rtol=0, atol=1e-10)
    assert not np.allclose(baseline, fit_centers(four_blobs, seed=2))


def test_seeded_fit_stops_only_at_convergence_or_max_iter(spark):
    points = np.random.default_rng(8).normal(size=(3000, 2))
    points_df = create_points_df(spark, points.tolist())
    models = [
        fitting.fit_kmeans(points_df, k=4, max_iter=12, seed=1),
        *(
            trial.model
            for trial in selection.silhouette_sweep(points_df, [2, 5], 12, seed=1)
        ),
        *(
            trial.model
            for trial in selection.kmeans_restarts(points_df, 3, 12, [1, 2]).values()
        ),
    ]
    for model in models:
        next_centers, _ = brute.run_lloyd(points, model.centers.coords, 1)
        assert (
            model.iterations == 12
            or np.abs(next_centers - model.centers.coords).max() <= 1e-4
        )


def test_weights_count_duplicates_and_k_is_capped_at_distinct_points(spark):
    distinct_df = seeding.deduplicate_points(
        create_points_df(spark, [[0.1]] * 50 + [[0.7]] * 2)
    )
    model = fitting.fit_kmeans(distinct_df, k=5, max_iter=3, seed=1, weight="copies")
    assert model.centers.coords.ravel() == approx([0.1, 0.7])
    assert model.sizes.tolist() == [50, 2]


@pytest.mark.parametrize("sample_size", [None, 100, 1])
def test_sweep_finds_true_cluster_count(four_blobs, sample_size):
    trials = selection.silhouette_sweep(
        four_blobs, range(2, 7), 10, seed=3, sample_size=sample_size
    )
    assert [trial.k for trial in trials] == [2, 3, 4, 5, 6]
    assert selection.best_k(trials).k == 4


def test_best_k_prefers_smaller_k_within_rounding_tolerance():
    trials = [
        selection.SweepResult(k, None, score)
        for k, score in [(2, None), (4, 0.5 + 1e-13), (3, 0.5)]
    ]
    assert selection.best_k(trials).k == 3
    assert selection.best_k(trials[:1]) is None


def test_farthest_first_stops_when_only_duplicates_remain(spark, either_size):
    centers_df = seeding.farthest_first_centers(
        create_points_df(spark, [[0], [5], [-5], [5], [5], [5], [1]]), k=6
    )
    assert centers_df.collect() == [
        (1, 0, [0], None),
        (2, 1, [5], 25),
        (3, 2, [-5], 25),
        (4, 6, [1], 1),
    ]


def test_tree_node_stats_match_subtree_points(spark, four_blobs):
    tree = divisive.divisive_clustering(four_blobs, k=4, seed=1)
    members = tree.assign(four_blobs).collect()
    nodes = tree.to_frame(spark).collect()
    for node in nodes:
        subtree_points = [
            row.point for row in members if row.leaf_path.startswith(node.path)
        ]
        assert (node.n, node.center) == (
            len(subtree_points),
            approx(np.mean(subtree_points, axis=0)),
        )
    assert sorted(node.split_no for node in nodes if node.split_no) == [1, 2, 3]
    assert sorted(node.n for node in nodes if not node.split_no) == [5, 40, 80, 300]


def test_split_centers_converge_to_subtree_means(spark):
    points_df = create_points_df(
        spark, np.random.default_rng(9).exponential([5, 1], (4000, 2)).tolist()
    )
    tree = divisive.divisive_clustering(points_df, k=3, seed=1, max_iter=100)
    members = tree.assign(points_df).collect()
    for path, split in tree.splits.items():
        for side, center in zip("01", split.centers.coords):
            subtree_points = [
                row.point for row in members if row.leaf_path.startswith(path + side)
            ]
            assert center == approx(np.mean(subtree_points, axis=0), abs=1e-4)


def test_identical_points_are_not_split(spark):
    duplicates_df = create_points_df(spark, [[0.1, 0.2]] * 9)
    tree = divisive.divisive_clustering(duplicates_df, k=4, seed=1)
    assert {row.leaf_path for row in tree.assign(duplicates_df).collect()} == {""}


@pytest.mark.parametrize("k, max_iter", [(1, 5), (2, -1)])
def test_fit_rejects_invalid_parameters(four_blobs, k, max_iter):
    with pytest.raises(ValueError):
        fitting.fit_kmeans(four_blobs, k, max_iter, seed=1)


def test_oversized_centers_table_is_rejected(four_blobs, monkeypatch):
    monkeypatch.setattr(centers, "MAX_MODEL_VALUES", 30)
    with pytest.raises(ValueError, match="at most 30"):
        Centers.from_table(four_blobs.toDF("center_id", "center"), dims=3)
