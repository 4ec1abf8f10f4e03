"""Tests for product similarity against reference SQL on every code path, and shuffle volume."""

import numpy as np
import pytest

from clustally.operators.relational import skew
from clustally.operators.reviews import similarity
from clustally.plans import reviews_sql
from tests.support.compare import assert_same_rows
from tests.support.executions import track_rows_read, track_rows_shuffled
from tests.support.tables import INF, NAN, QueryRunner, write_rows


def create_review_tables(spark, folder, products, users):
    # The ids and ratings are synthetic.
    ratings = 5 * np.random.default_rng(2).random(len(users))
    rows = [
        (f"p{p}", f"u{u}", rating, 0) for p, u, rating in zip(products, users, ratings)
    ]
    write_rows(folder / "reviews.parquet", "reviews", rows)
    return QueryRunner(spark, str(folder))


def test_pairs_with_too_few_users_are_neither_shuffled_nor_stored(spark, tmp_path):
    users = np.repeat(np.arange(150), 60)
    products = np.random.default_rng(1).integers(1200, size=len(users))
    runner = create_review_tables(
        spark, tmp_path, [*products, *[0, 1] * 6], [*users, *np.arange(12) // 2]
    )
    with track_rows_shuffled(spark) as rows_shuffled, track_rows_read(
        spark
    ) as rows_read:
        actual = runner.run("similar_products")
    assert_same_rows(actual, runner.sql(reviews_sql.SIMILAR_PRODUCTS))
    assert max(*rows_shuffled, *rows_read) < 2 * len(users)


@pytest.mark.parametrize("hot_rows, broadcast_keys", [(60, 80), (20, 10)])
def test_no_users_are_dropped_for_hot_common_or_rare_products(
    spark, tmp_path, as_if_huge, monkeypatch, hot_rows, broadcast_keys
):
    monkeypatch.setattr(skew, "HOT_ROWS", hot_rows)
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", broadcast_keys)
    monkeypatch.setattr(similarity, "ACTIVE_PRODUCTS", 40)
    rng = np.random.default_rng(1)
    runner = create_review_tables(spark, tmp_path, *rng.geometric(0.06, (2, 1500)))
    expected = runner.sql(reviews_sql.SIMILAR_PRODUCTS)
    assert len(expected) > 300
    assert_same_rows(runner.run("similar_products"), expected)


def test_user_basket_is_shuffled_to_each_partition_only_once(spark):
    n_users, n_products = 200, 60
    baskets_df = spark.range(n_users).selectExpr(
        f"sequence(1L, {n_products}) AS products",
        f"array_repeat(0.5D, {n_products}) AS values",
    )
    empty_df = spark.createDataFrame(
        [], "user_id string, product long, n_rated long, value double"
    )
    with track_rows_shuffled(spark) as rows_shuffled:
        sums = similarity._compute_pair_sums(
            baskets_df, empty_df, hot_end=0, min_common=5
        ).collect()
    assert len(sums) == n_products * (n_products - 1) / 2
    assert {(row.n_common, row.dot) for row in sums} == {(n_users, n_users / 4)}
    assert sum(rows_shuffled) < n_users * (skew.get_shuffle_partitions(spark) + 1)


@pytest.mark.parametrize("broadcast_bytes", [3000, 1 << 20])
def test_reviews_are_shuffled_only_once(
    spark, tmp_path, monkeypatch, session_setting, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Synthetic data: 10 common and 100 rare products, with three reviews per user.
    products = np.random.default_rng(1).permutation(
        [*range(10)] * 850 + [*range(10, 110)] * 5
    )
    rows = [(f"p{p}", f"u{i // 3}", 1.0 + p % 5, 0) for i, p in enumerate(products)]
    write_rows(tmp_path / "reviews.parquet", "reviews", rows)
    runner = QueryRunner(spark, str(tmp_path))
    with track_rows_shuffled(spark) as rows_shuffled:
        actual = runner.run("similar_products")
    assert_same_rows(actual, runner.sql(reviews_sql.SIMILAR_PRODUCTS))
    # In addition to the reviews, each user's basket is shuffled at most twice.
    assert actual and sum(rows_shuffled) < 2 * len(rows)


@pytest.mark.parametrize("hot_rows", [50, 50_000])
def test_edge_cases_match_reference_for_hot_and_cold_users(
    spark, tmp_path, monkeypatch, hot_rows
):
    monkeypatch.setattr(skew, "HOT_ROWS", hot_rows)
    # Synthetic data: null and empty ids, duplicates and invalid ratings. Each user also has a
    # product that no other user rated, which affects only their mean rating.
    rng, rows = np.random.default_rng(3), []
    for user in [None, "", *"abcdef", *["guest"] * 12]:
        for product in [None, "", "p", "P", "p ", "p", f"own{len(rows)}"]:
            rows.append((product, user, 7 * rng.random() - 1, None))
        rows += [("p", user, rating, 0) for rating in (None, NAN, INF)]
    write_rows(tmp_path / "reviews.parquet", "reviews", rows + rows[::3])
    runner = QueryRunner(spark, str(tmp_path))
    expected = runner.sql(reviews_sql.SIMILAR_PRODUCTS)
    assert expected
    assert_same_rows(runner.run("similar_products"), expected)
