"""Tests for joins, ordering and medians on skewed data."""

import statistics
from itertools import accumulate

import numpy as np
import pytest

from clustally.operators.relational import ordering
from clustally.operators.relational.grouping import summarize_salted
from clustally.operators.relational.medians import summarize_with_median
from clustally.operators.relational.skew import RepeatedJoin, skew_join
from clustally.workspace import create_local_df
from tests.support.compare import assert_same_rows


@pytest.fixture
def skewed(spark, as_if_huge, session_setting):
    """Return 12,000 rows, a third of which have the hot key -1.

    AQE coalescing is disabled to preserve all eight shuffle partitions.
    """
    session_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return spark.range(12_000, numPartitions=32).selectExpr(
        "id", "IF(id % 3 = 0, -1, id % 2000) AS key"
    )


def max_partition_fraction(df):
    partition_counts_df = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    sizes = [n for _, n in partition_counts_df.collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("weight", ["count", None])
def test_skew_join_matches_left_join_and_reduces_skew(skewed, weight):
    lookup = skewed.filter("key != 5").groupBy("key").count()
    expected = skewed.join(lookup, "key", "left")
    actual = skew_join(skewed, lookup, ["key"], weight)
    assert_same_rows(actual.collect(), expected.select("id", "key", "count").collect())
    assert max_partition_fraction(expected.checkpoint()) > 1 / 3
    assert max_partition_fraction(actual.checkpoint()) < 1 / 4


def test_repeated_join_matches_inner_join_and_reduces_skew(skewed):
    lookup = skewed.filter("key != 5").groupBy("key").count()
    with RepeatedJoin(skewed, "key", n_keys=2001) as repeated_join:
        joined_df = repeated_join.join(lookup, "count")
        assert_same_rows(joined_df.collect(), skewed.join(lookup, "key").collect())
        assert max_partition_fraction(joined_df) < 1 / 4


@pytest.mark.parametrize("buckets", [None, 1, 5])
def test_salted_aggregate_matches_unsalted(skewed, buckets):
    salted_df = summarize_salted(skewed, "key", buckets, top=("max", "id"))
    assert_same_rows(salted_df.collect(), skewed.groupBy("key").max("id").collect())


def test_prefix_sums_span_range_partitions_of_hot_key(skewed):
    totals_df = ordering.with_prefix_sums(skewed, ["-id"], "key", before="id")
    hot_ids = range(11_997, -1, -3)
    expected = [
        (i, -1, prefix, sum(hot_ids))
        for i, prefix in zip(hot_ids, accumulate(hot_ids, initial=0))
    ]
    assert_same_rows([row for row in totals_df.collect() if row.key == -1], expected)


def test_tied_scores_share_a_rank(skewed):
    ranked_df = (
        ordering.with_ranks(skewed, place="key").select("key", "place").distinct()
    )
    expected_df = skewed.selectExpr(
        "key", "bigint(rank() OVER (ORDER BY key DESC))"
    ).distinct()
    assert_same_rows(ranked_df.collect(), expected_df.collect())


@pytest.mark.parametrize(
    "top, expected", [(0, []), (2, ["b", "a"]), (9, ["b", "a", "c"])]
)
def test_top_n_rows_returns_at_most_n_numbered_rows(spark, top, expected):
    df = create_local_df(
        spark, [("c", 1), ("a", 1), ("b", 2)], "name string, score int"
    )
    result_df = ordering.top_n_rows(df, ["-score", "name"], top).select("place", "name")
    assert sorted(result_df.collect()) == list(enumerate(expected, start=1))


def test_medians_are_exact(spark, either_size):
    rng = np.random.default_rng(3)
    groups = [
        rng.normal(size=501).tolist(),
        rng.normal(size=500).tolist(),
        [0.25] * 300 + rng.random(30).tolist(),
        [-1.0] * 40 + [1.0] * 40,
        [*(0.5 + 1e-6 * rng.random(200)).tolist(), -9.0],
        [7.0],
    ]
    rows = [(key, value) for key, values in enumerate(groups) for value in values] + [
        (0, None),
        (9, None),
    ]
    result_df = summarize_with_median(
        create_local_df(spark, rows, "key int, x double"), "key", "x"
    )
    assert_same_rows(
        result_df.collect(),
        [*enumerate(map(statistics.median, groups)), (9, None)],
        tolerance=0,
    )
