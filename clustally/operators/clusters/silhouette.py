"""Silhouette coefficients under squared Euclidean distance.

For a point, ``a`` is its mean squared distance to its own cluster, itself included, and ``b`` is
the minimum such mean over the other clusters. Its score is ``(b - a) / max(a, b)``. One pass
computes the cluster moments and a second scores the points, so the cost is linear in the number of
points.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from clustally.arguments import require_integers, require_positive
from clustally.functions.numbers import double
from clustally.functions.vectors import is_valid_point, silhouette_score
from clustally.operators.clusters.distances import (
    ClusterStats,
    own_and_neighbor_distances,
)
from clustally.operators.clusters.moments import cluster_moments
from clustally.operators.clusters.sampling import PoissonSampler, mark_sample
from clustally.operators.points.geometry import normalize_vectors
from clustally.operators.points.validation import IS_LABELLED, infer_set_dimensions
from clustally.operators.relational.grouping import summarize
from clustally.operators.relational.medians import summarize_with_median
from clustally.operators.relational.skew import skew_join
from clustally.workspace import materialize, create_local_df

# Points scoring below this count as misassigned. The margin allows for rounding error around 0.
MISASSIGNED_THRESHOLD = -1e-9

_SCORE_WITHOUT_SELF = f"""CASE WHEN b IS NULL THEN NULL WHEN cluster_size = 1 THEN 0D
    ELSE {silhouette_score("(a * cluster_size / (cluster_size - 1))", "b")} END"""


def point_silhouettes(
    clustering: DataFrame, stats: ClusterStats | None = None, exclude_self: bool = False
) -> DataFrame:
    """Add ``cluster_size, a, b, neighbor_id, silhouette`` to every point.

    Points are scored against ``stats``, which defaults to the statistics of ``clustering``. With
    ``exclude_self``, the score excludes a point from its own cluster's mean and is 0 for singleton
    clusters, as in MLlib's ``ClusteringEvaluator``.
    """
    distances = own_and_neighbor_distances(
        clustering, stats or ClusterStats.of(clustering)
    )
    score_expr = _SCORE_WITHOUT_SELF if exclude_self else silhouette_score("a", "b")
    return distances.selectExpr("*", f"{score_expr} AS silhouette")


def exact_silhouette(clustering: DataFrame) -> DataFrame:
    """Return one row of ``n_points, n_clusters, silhouette, silhouette_excl_self``."""
    return summarize(
        point_silhouettes(clustering),
        n_points="count(*)",
        n_clusters="int(count(DISTINCT cluster_id))",
        silhouette="avg(silhouette)",
        silhouette_excl_self=f"avg({_SCORE_WITHOUT_SELF})",
    )


def sampled_silhouettes(
    clustering: DataFrame, t: float, seed: int, portable: bool = False
) -> DataFrame:
    """Score every point against about ``t`` points per cluster, which are flagged ``in_sample``."""
    flagged = mark_sample(clustering, t, seed, portable)
    return point_silhouettes(flagged, ClusterStats.of(flagged.filter("in_sample")))


def scored_sample(clustering: DataFrame, t: float, seed: int) -> DataFrame:
    """Return ``point, cluster_id, cluster_size, silhouette`` for about ``t`` points per cluster.

    The sampled points are scored against the sample itself. The constant column ``approx_full`` is
    the mean score of all points against the sample.
    """
    require_positive(t=t)
    sampler = PoissonSampler(clustering, seed)
    sampled_rows = sampler.rows.filter(sampler.is_sampled(double(t)))
    sample = materialize(
        sampled_rows.selectExpr("point", "cluster_id", "own.n AS n_points")
    )
    stats = ClusterStats.of(sample)
    approx_full = (
        point_silhouettes(clustering, stats).selectExpr("avg(silhouette)").scalar()
    )
    return (
        point_silhouettes(sample, stats)
        .selectExpr("point", "cluster_id", "n_points AS cluster_size", "silhouette")
        .withColumn("approx_full", approx_full)
    )


def silhouette_report(
    clustering: DataFrame, t: float, seed: int, portable: bool = False
) -> DataFrame:
    """Return one row of ``n_points, n_sample, approx_full, exact_sample`` from a single sample.

    ``approx_full`` averages the scores of all points, and ``exact_sample`` only the sampled ones.
    """
    return _summarize_scores(sampled_silhouettes(clustering, t, seed, portable))


def approx_silhouette(
    clustering: DataFrame, t: float, seed: int, portable: bool = False
) -> DataFrame:
    """Return one row of ``n_points, silhouette``: the mean score of all points against a sample."""
    report = silhouette_report(clustering, t, seed, portable)
    return report.selectExpr("n_points", "approx_full AS silhouette")


def silhouette_by_sample_size(
    clustering: DataFrame, sizes: Sequence[int], seed: int, dims: int | None = None
) -> DataFrame:
    """Return the approximate and exact silhouette for each sample size ``t`` in ``sizes``.

    All sizes share the same three passes. The exact value is computed with an infinite sample size.
    """
    require_integers(1, t=min(sizes, default=None))
    sampler = PoissonSampler(clustering, seed)
    size_literals = ", ".join(map(double, [*set(sizes), math.inf]))
    flagged = sampler.rows.selectExpr(
        "*", f"explode(array({size_literals})) AS t"
    ).selectExpr("point", "cluster_id", "t", f"{sampler.is_sampled('t')} AS in_sample")
    stats = ClusterStats.of(flagged.filter("in_sample"), "t", dims=dims)
    *estimates, exact = sorted(
        _summarize_scores(point_silhouettes(flagged, stats), "t").collect()
    ) or [None]
    rows = [
        (int(row.t), row.n_points, row.n_sample, row.approx_full, exact.approx_full)
        for row in estimates
    ]
    return create_local_df(
        clustering.sparkSession,
        rows or [(t, 0, 0, None, None) for t in sizes],
        "t int, n_points bigint, n_sample bigint, "
        "approx_silhouette double, exact_silhouette double",
    )


def cluster_silhouette_profile(clustering: DataFrame) -> DataFrame:
    """Return each cluster's size, mean, minimum and exact median score, and misassigned count."""
    profile = summarize_with_median(
        point_silhouettes(clustering),
        "cluster_id",
        "silhouette",
        n="count(*)",
        mean_silhouette="avg(silhouette)",
        min_silhouette="min(silhouette)",
        n_misplaced=f"count_if(silhouette < {MISASSIGNED_THRESHOLD}D)",
    )
    return profile.selectExpr(
        "cluster_id",
        "n",
        "mean_silhouette",
        "min_silhouette",
        "median AS median_silhouette",
        "n_misplaced",
    )


def cosine_silhouettes(clustering: DataFrame) -> DataFrame:
    """Return ``cluster_id, n, silhouette, overall_silhouette`` under cosine distance.

    Between unit vectors, the squared Euclidean distance is twice the cosine distance.
    """
    scored = point_silhouettes(normalize_vectors(clustering))
    cluster_scores = summarize(
        scored, "cluster_id", n="count(*)", silhouette="avg(silhouette)"
    )
    overall_score = cluster_scores.selectExpr("sum(n * silhouette) / sum(n)").scalar()
    return cluster_scores.withColumn("overall_silhouette", overall_score)


def silhouette_by_set(points: DataFrame) -> DataFrame:
    """Return ``set_id, n_dims, n_points, n_clusters, silhouette`` for many clusterings at once.

    Accepts unfiltered rows. Each set is scored on the labelled, valid points that have its most
    common dimension.
    """
    candidates = points.filter(
        f"{IS_LABELLED} AND {is_valid_point('point')}"
    ).selectExpr("size(point) AS dims", "set_id", "cluster_id", "point")
    sets = infer_set_dimensions(points)
    moments = skew_join(
        cluster_moments(candidates, "dims", "set_id"), sets, ["set_id"], "n_points"
    )
    stats = ClusterStats(moments.filter("dims = n_dims"), ["dims", "set_id"])
    scores = summarize(
        point_silhouettes(candidates, stats),
        "set_id",
        n_scored="count(*)",
        n_clusters="count(DISTINCT cluster_id)",
        silhouette="avg(silhouette)",
    )
    return sets.join(scores, "set_id", "left").selectExpr(
        "set_id",
        "n_dims",
        "coalesce(n_scored, 0) AS n_points",
        "int(coalesce(n_clusters, 0)) AS n_clusters",
        "silhouette",
    )


def _summarize_scores(scored: DataFrame, *groups: str) -> DataFrame:
    return summarize(
        scored,
        *groups,
        n_points="count(*)",
        n_sample="count_if(in_sample)",
        approx_full="avg(silhouette)",
        exact_sample="avg(IF(in_sample, silhouette, NULL))",
    )
