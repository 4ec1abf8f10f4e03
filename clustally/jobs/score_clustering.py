"""Read files of clustered points and estimate their silhouette score by sampling."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clustally.arguments import require_integers, require_positive
from clustally.jobs.ingest import ingest_clustered_points
from clustally.jobs.models import save_table
from clustally.jobs.timing import Stopwatch
from clustally.operators.clusters.distances import ClusterStats
from clustally.operators.clusters.sampling import mark_sample
from clustally.operators.clusters.silhouette import point_silhouettes, scored_sample
from clustally.workspace import cached, new_scratch_path, create_local_df


@dataclass(frozen=True)
class ClusteringScore:
    """Estimated full-dataset and exact sample silhouette scores, with row counts and timings.

    Both scores are ``None`` if there is only one cluster.
    """

    n_points: int
    n_rejected: int
    n_sample: int
    approx_full: float | None
    exact_sample: float | None
    sampling_ms: int
    approx_full_ms: int
    exact_sample_ms: int
    output: str

    def __str__(self) -> str:
        return (
            f"Points: {self.n_points}, with {self.n_rejected} rejected lines in {self.output}\n"
            f"Sample: {self.n_sample} points ({self.sampling_ms} ms)\n"
            f"Estimated silhouette of all points: {self.approx_full} ({self.approx_full_ms} ms)\n"
            f"Exact silhouette of the sample: {self.exact_sample} ({self.exact_sample_ms} ms)"
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the counts and silhouette scores as a single-row DataFrame."""
        return create_local_df(
            spark,
            [
                (
                    self.n_points,
                    self.n_rejected,
                    self.n_sample,
                    self.approx_full,
                    self.exact_sample,
                )
            ],
            "n_points bigint, n_rejected bigint, n_sample bigint, "
            "approx_full double, exact_sample double",
        )


def score_clustering(
    spark: SparkSession,
    path: str,
    k: int,
    t: float,
    seed: int,
    output: str | None = None,
) -> ClusteringScore:
    """Score the ``k`` clusters at ``path`` against a sample of about ``t`` points per cluster.

    Parsed points and rejected lines are written to ``output``, which defaults to a new directory
    in the shared workspace.
    """
    require_integers(1, k=k)
    require_integers(0, seed=seed)
    require_positive(t=t)
    output = output or new_scratch_path(spark, "score-clustering")
    clustered_points, rejected = ingest_clustered_points(spark, path, output, k=k)

    stopwatch = Stopwatch()
    with cached(mark_sample(clustered_points, t, seed).filter("in_sample")) as sample:
        cluster_stats = ClusterStats.of(sample)
        sampling_ms = stopwatch.lap()
        n_points, approx_full = _count_and_mean_score(clustered_points, cluster_stats)
        approx_full_ms = stopwatch.lap()
        n_sample, exact_sample = _count_and_mean_score(sample, cluster_stats)
        exact_sample_ms = stopwatch.lap()
    return ClusteringScore(
        n_points=n_points,
        n_rejected=rejected.count(),
        n_sample=n_sample,
        approx_full=approx_full,
        exact_sample=exact_sample,
        sampling_ms=sampling_ms,
        approx_full_ms=approx_full_ms,
        exact_sample_ms=exact_sample_ms,
        output=output,
    )


def sample_clustering(
    spark: SparkSession,
    path: str,
    k: int,
    t: float,
    seed: int,
    output: str | None = None,
) -> DataFrame:
    """Return the :func:`scored_sample` of the ``k`` clusters in the files at ``path``.

    The sample is deterministic for the same input lines and seed, regardless of line order or file
    layout. It is written to ``output`` as the ``sample`` table, alongside the parsed points and
    rejected lines.
    """
    require_integers(1, k=k)
    require_integers(0, seed=seed)
    require_positive(t=t)
    output = output or new_scratch_path(spark, "sample-clustering")
    clustered_points = ingest_clustered_points(spark, path, output, k=k).accepted
    return save_table(scored_sample(clustered_points, t, seed), output, "sample")


def _count_and_mean_score(
    points: DataFrame, cluster_stats: ClusterStats
) -> tuple[int, float | None]:
    return tuple(
        point_silhouettes(points, cluster_stats)
        .selectExpr("count(*)", "avg(silhouette)")
        .first()
    )
