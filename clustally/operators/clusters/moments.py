"""Per-cluster sizes and moments.

The mean squared distance from a point x to all points of a cluster equals
``|x - centroid|^2 + variance``, so the moments make pairwise distances unnecessary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import try_divide

from clustally.arguments import require_optional_integers
from clustally.functions.numbers import exact_mean, exact_variance
from clustally.functions.vectors import collect_vector
from clustally.operators.relational.grouping import summarize


def cluster_sizes(clustering: DataFrame, k: int | None = None) -> DataFrame:
    """Return ``cluster_id, n, point_share``, including empty clusters in 0..k-1 if ``k`` is set."""
    require_optional_integers(1, k=k)
    members = clustering.selectExpr("cluster_id", "1L AS n")
    if k is not None:
        expected = clustering.sparkSession.range(k).selectExpr(
            "int(id) AS cluster_id", "0L AS n"
        )
        members = members.unionByName(expected)
    sizes = summarize(members, "cluster_id", n="sum(n)")
    return sizes.withColumn(
        "point_share", try_divide("n", sizes.selectExpr("sum(n)").scalar())
    )


def cluster_moments(clustering: DataFrame, *groups: str) -> DataFrame:
    """Return ``cluster_id, n, vec_sum, centroid, sq_sum, variance`` per group and cluster.

    ``variance`` is the mean squared distance from the centroid. It is accumulated from deviations,
    not as a difference of large sums, so it is numerically stable far from the origin.
    """
    keys = [*groups, "cluster_id"]
    dim_stats = summarize(
        clustering.selectExpr(*keys, "posexplode(point) AS (dim, x)"),
        *keys,
        "dim",
        n="count(*)",
        total="sum(x)",
        mean=exact_mean("x"),
        squares="sum(x * x)",
        variance=exact_variance("x"),
    )
    return summarize(
        dim_stats,
        *keys,
        n="max(n)",
        vec_sum=collect_vector("dim", "total"),
        centroid=collect_vector("dim", "mean"),
        sq_sum="sum(squares)",
        variance="sum(variance)",
    )
