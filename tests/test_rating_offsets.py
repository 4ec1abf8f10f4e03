"""Tests for the rating bias model: shuffle volume, hot user keys and repeated rows."""

import numpy as np

from clustally.operators.relational import bipartite
from clustally.operators.reviews.offsets import fit_bias_model
from clustally.workspace import create_local_df
from tests.support.compare import assert_same_rows
from tests.support.executions import track_bytes_shuffled


def test_iteration_does_not_shuffle_ids_or_reviews(spark):
    # The IDs and ratings are synthetic.
    reviews_df = spark.range(60_000, numPartitions=8).selectExpr(
        "md5(string(pmod(hash(id), 500))) AS product_id",
        "md5(string(id % 15000)) AS user_id",
        "double(1 + pmod(xxhash64(id), 5)) AS rating",
    )

    def measure_shuffle_bytes(iterations):
        with track_bytes_shuffled(spark) as shuffle_sizes:
            fit_bias_model(reviews_df, iterations)
        return sum(shuffle_sizes)

    assert (measure_shuffle_bytes(3) - measure_shuffle_bytes(1)) / 2 < 8 * 60_000


def test_hot_users_and_repeated_rows_are_counted_across_blocks(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(bipartite, "ROWS_PER_BLOCK", 50)
    rng = np.random.default_rng(1)
    user = np.concatenate([np.arange(300) % 100, np.zeros(300, int)])
    product = np.concatenate([np.arange(20), rng.integers(20, size=580)])
    rating = 5 * rng.random(600)
    rows = zip(map(str, product), user.tolist(), rating.tolist())
    reviews_df = create_local_df(
        spark, rows, "product_id string, user_id bigint, rating double"
    )
    residuals = rating - rating.mean()
    product_bias = np.zeros(20)
    for _ in range(2):
        user_bias = np.bincount(user, residuals - product_bias[product]) / np.bincount(
            user
        )
        product_bias = np.bincount(product, residuals - user_bias[user]) / np.bincount(
            product
        )

    model = fit_bias_model(reviews_df, iterations=2, damping=0)
    for bias_df, ids, key, biases in (
        (model.users, range(100), user, user_bias),
        (model.products, map(str, range(20)), product, product_bias),
    ):
        n = np.bincount(key)
        means = np.bincount(key, rating) / n
        assert_same_rows(
            bias_df.collect(), zip(ids, n.tolist(), means.tolist(), biases.tolist())
        )
