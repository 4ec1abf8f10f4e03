"""Tests for sampling, moments and silhouettes, using hand-computed examples and invariants."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pytest import approx

from clustally.operators.clusters import (
    comparison,
    diagnostics,
    moments,
    sampling,
    silhouette,
)
from clustally.operators.clusters.euclidean import approx_euclidean_silhouette
from clustally.operators.points.validation import usable_points
from clustally.workspace import create_local_df
from tests.support import brute
from tests.support.tables import NAN, make_blobs

FIVE_POINTS = [([0, 0], 0), ([0, 2], 0), ([4, 0], 1), ([4, 2], 1), ([10, 0], 2)]


def clustering(spark, labeled_points):
    rows = [
        (i, [float(x) for x in point], label)
        for i, (point, label) in enumerate(labeled_points)
    ]
    return create_local_df(
        spark, rows, "point_id bigint, point array<double>, cluster_id int"
    )


def test_sizes_and_moments(spark):
    df = clustering(spark, FIVE_POINTS)
    assert sorted(moments.cluster_sizes(df, k=4).collect()) == [
        (0, 2, 0.4),
        (1, 2, 0.4),
        (2, 1, 0.2),
        (3, 0, 0),
    ]
    assert sorted(moments.cluster_moments(df).collect()) == [
        (0, 2, [0, 2], [0, 1], 4, 1),
        (1, 2, [8, 2], [4, 1], 36, 1),
        (2, 1, [10, 0], [10, 0], 100, 0),
    ]


@pytest.mark.parametrize(
    "shift, scale, labels",
    [(0, 1, (0, 1, 2)), (1e9, 1, (3, 7, 42)), (0, 1e-9, (2, 0, 1))],
)
def test_silhouette_is_invariant_to_shift_scale_and_relabeling(
    spark, shift, scale, labels
):
    transformed = [
        ([shift + scale * x for x in point], labels[label])
        for point, label in FIVE_POINTS
    ]
    assert silhouette.exact_silhouette(
        clustering(spark, transformed)
    ).first() == approx((5, 3, 41 / 45, 28 / 45))


@pytest.mark.parametrize(
    "dims, sizes", [(2, [30, 9, 1]), (20, [30, 9, 1]), (2, [3] * 40)]
)
def test_silhouette_variants_match_brute_force_and_mllib(spark, dims, sizes):
    labeled_points = make_blobs(np.random.default_rng(1), sizes, dims, spread=9.0)
    df = clustering(spark, labeled_points)
    expected = brute.silhouettes(*map(np.array, zip(*labeled_points)))
    scored = sorted(silhouette.point_silhouettes(df).collect())
    assert [row.silhouette for row in scored] == approx(expected)
    mllib_score = ClusteringEvaluator(predictionCol="cluster_id").evaluate(
        df.withColumn("features", array_to_vector("point"))
    )
    exclude_self_df = silhouette.point_silhouettes(df, exclude_self=True)
    assert exclude_self_df.selectExpr("avg(silhouette)").first()[0] == approx(
        mllib_score
    )


def test_nearest_cluster_tie_breaks_on_lowest_id(spark, either_size):
    df = clustering(spark, [([0], 5), ([1], 9), ([-1], 2), ([1], 7), ([-1], 8)])
    assert min(silhouette.point_silhouettes(df).collect()).neighbor_id == 2


def test_single_cluster_has_null_scores(spark):
    df = clustering(spark, [([0, 0], 4), ([2, 0], 4)])
    assert silhouette.exact_silhouette(df).first() == (2, 1, None, None)
    assert silhouette.silhouette_report(df, t=5, seed=1).first() == (2, 2, None, None)
    assert silhouette.cluster_silhouette_profile(df).first() == (
        4,
        2,
        None,
        None,
        None,
        0,
    )
    assert approx_euclidean_silhouette(df, dims=2).first() == (4, 2, None, None)
    assert diagnostics.cluster_quality_indices(df).first() == (2, 1, 2, 0, None, None)
    assert comparison.compare_clusterings(df, "cluster_id", "cluster_id").first() == (
        2,
        None,
        None,
        None,
    )
    assert comparison.cluster_merge_candidates(df).isEmpty()


def test_clusters_of_identical_points_score_exactly_zero(spark):
    df = clustering(spark, [([0.1, 31.4159], int(i < 7)) for i in range(50)])
    assert silhouette.exact_silhouette(df).first() == (50, 2, 0, 0)
    assert sorted(
        approx_euclidean_silhouette(df, dims=2).drop("max_error").collect()
    ) == [
        (0, 43, 0),
        (1, 7, 0),
    ]
    assert diagnostics.cluster_quality_indices(df).first() == (50, 2, 0, 0, None, None)
    assert comparison.cluster_merge_candidates(df).collect() == [(0, 1, 50, 0, None)]
    assert diagnostics.cluster_outliers(df).isEmpty()


def test_sample_depends_on_seed_but_not_partitioning(spark):
    points_df = clustering(spark, [([1, 1], i % 2) for i in range(400)])

    def sample_ids(df, seed):
        return sorted(
            row.point_id for row in sampling.poisson_sample(df, 30, seed).collect()
        )

    baseline = sample_ids(points_df, seed=1)
    assert len(baseline) == approx(60, abs=25)
    assert (
        baseline
        == sample_ids(points_df.repartition(5), seed=1)
        != sample_ids(points_df, seed=2)
    )


@pytest.mark.parametrize("portable", [False, True])
def test_sample_includes_every_cluster(spark, portable):
    sample = sampling.poisson_sample(
        clustering(spark, FIVE_POINTS), 1e-12, seed=1, portable=portable
    )
    assert sorted(row.cluster_id for row in sample.collect()) == [0, 1, 2]


def test_full_sample_matches_exact_silhouette(spark):
    report = silhouette.silhouette_report(clustering(spark, FIVE_POINTS), t=2, seed=1)
    assert report.first() == approx((5, 5, 41 / 45, 41 / 45))


@pytest.mark.parametrize("dims", [1, 2, 24])
def test_euclidean_estimate_handles_multimodal_clusters_and_outliers(spark, dims):
    labeled_points = [
        (point, label % 3)
        for point, label in make_blobs(np.random.default_rng(2), [150] * 5, dims, 7.0)
    ]
    labeled_points += [([1e4] * dims, 0), ([-300] * dims, 2)]
    points, labels = map(np.array, zip(*labeled_points))
    scores = brute.silhouettes(points, labels, squared=False)
    estimates = sorted(
        approx_euclidean_silhouette(clustering(spark, labeled_points), dims).collect()
    )
    assert [row[2] for row in estimates] == approx(
        [scores[labels == c].mean() for c in range(3)], abs=0.02
    )


def assert_euclidean_bound_holds(spark, weighted_points, tolerance):
    labeled_points = [
        (point, label) for count, point, label in weighted_points for _ in range(count)
    ]
    points, labels = map(np.array, zip(*labeled_points))
    scores = brute.silhouettes(points.astype(float), labels, squared=False)
    for row in approx_euclidean_silhouette(
        clustering(spark, labeled_points), 2, tolerance
    ).collect():
        error = abs(row.approx_silhouette - scores[labels == row.cluster_id].mean())
        assert error - 1e-9 <= row.max_error <= tolerance


def test_euclidean_estimate_separates_dense_locations_despite_outliers(spark):
    cluster_0 = [(660, (2, 1), 0), (80, (1, 1), 0), (20, (-3, 15), 0)]
    cluster_1 = [(50, (2, 2), 1), (160, (1, 0), 1), (480, (2, 1), 1), (250, (2, 0), 1)]
    assert_euclidean_bound_holds(spark, cluster_0 + cluster_1, 0.05)


def cluster_points_strategy(label):
    near, far = (st.tuples(*[st.integers(-bound, bound)] * 2) for bound in (3, 500))
    inliers = st.lists(
        st.tuples(st.integers(1, 200), near, st.just(label)), min_size=1, max_size=6
    )
    outliers = st.lists(st.tuples(st.integers(1, 9), far, st.just(label)), max_size=2)
    return st.builds(list.__add__, inliers, outliers)


@settings(max_examples=8, deadline=None)
@given(
    cluster_points_strategy(0),
    cluster_points_strategy(1),
    st.sampled_from([0.05, 0.002]),
)
def test_euclidean_estimate_is_within_tolerance(spark, cluster_0, cluster_1, tolerance):
    assert_euclidean_bound_holds(spark, cluster_0 + cluster_1, tolerance)


@pytest.mark.parametrize("k", [14, 15])
@pytest.mark.parametrize("broken", [[1.0], [1.0, 2.0, 3.0], [1.0, NAN]])
def test_invalid_point_raises_regardless_of_cluster_count(spark, k, broken):
    labeled_points = [([label, 0], label) for label in range(k)] + [(broken, 3)]
    with pytest.raises(PySparkException, match="one length and finite"):
        silhouette.exact_silhouette(clustering(spark, labeled_points)).collect()


@pytest.mark.parametrize("broken", [[1.0], [1.0, NAN]])
def test_strict_validation_fails_instead_of_skipping(spark, broken):
    df = clustering(spark, [([0, 0], 0), (broken, 0)])
    assert usable_points(df, 2).count() == 1
    with pytest.raises(PySparkException, match="not 2 finite numbers"):
        usable_points(df, 2, strict=True).count()
