"""Tests that results are unchanged when Spark recomputes partitions after executor loss."""

import pytest

from clustally.operators.kmeans.lloyd import (
    StoppingCriteria,
    fit_models,
    iterate_lloyd,
    measure,
)
from clustally.operators.kmeans.passes import cached_points
from clustally.plans import inputs
from tests.support.compare import assert_same_rows
from tests.support.stops import simulate_executor_loss


@pytest.mark.parametrize(
    "name",
    [
        "norm_ratings_as_of",
        "word_frequency_ranks",
        "point_silhouettes",
        "poisson_sample",
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, awkward, as_if_huge, name):
    result_df = awkward.query(name)
    expected = result_df.collect()
    simulate_executor_loss(spark)
    assert_same_rows(result_df.collect(), expected)


def test_fit_tolerates_cache_loss_after_every_iteration(spark, awkward):
    points_df = inputs.feature_points(spark, awkward.folder).repartition(3)
    initial_centers = {0: inputs.start_centers(spark, awkward.folder)}
    criteria = StoppingCriteria(3)
    with cached_points(points_df) as point_set:
        expected = fit_models(point_set, initial_centers, criteria)[0]
        for _, model in iterate_lloyd(
            point_set, measure(point_set, initial_centers), criteria
        ):
            simulate_executor_loss(spark)
    assert model.centers.coords == pytest.approx(expected.centers.coords)
