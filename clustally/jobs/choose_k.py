"""Select the number of clusters with the best silhouette score for a set of point files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clustally.arguments import require_integers
from clustally.functions.draws import uniform_draw
from clustally.jobs.ingest import ingest_points
from clustally.jobs.timing import Stopwatch
from clustally.operators.kmeans.lloyd import (
    StoppingCriteria,
    fit_models,
    until_converged,
)
from clustally.operators.kmeans.passes import cached_points
from clustally.operators.kmeans.seeding import (
    build_coresets,
    get_candidate_count,
    init_centers_from_coreset,
)
from clustally.operators.kmeans.selection import SweepResult, best_k, score_sweep
from clustally.operators.points.identity import with_point_ids
from clustally.operators.relational.skew import ensure_min_partitions
from clustally.workspace import new_scratch_path, create_local_df


@dataclass(frozen=True)
class SweepSettings:
    """Settings for sweeping ``n_values`` values of k, starting at ``k_start``.

    Each model is scored with a sample of about ``sample_size`` points.
    """

    k_start: int
    n_values: int
    max_iter: int
    sample_size: int
    seed: int

    def __post_init__(self) -> None:
        require_integers(2, k_start=self.k_start)
        require_integers(1, n_values=self.n_values, sample_size=self.sample_size)
        require_integers(0, max_iter=self.max_iter, seed=self.seed)

    @property
    def ks(self) -> range:
        """The values of k to evaluate."""
        return range(self.k_start, self.k_start + self.n_values)

    @property
    def stop(self) -> StoppingCriteria:
        """The stopping criteria for each fit."""
        return until_converged(self.max_iter)


@dataclass(frozen=True)
class TimedSweep:
    """Sweep results for every k, with per-step timings in milliseconds."""

    trials: list[SweepResult]
    reading_ms: int
    seeding_ms: int
    clustering_ms: dict[int, int]
    scoring_ms: dict[int, int]
    output: str

    def __str__(self) -> str:
        best = best_k(self.trials)
        return "\n".join(
            [
                f"Reading: {self.reading_ms} ms, with accepted and rejected lines in {self.output}",
                f"Drawing starting candidates for all k: {self.seeding_ms} ms",
                *(
                    f"k={k}: silhouette {silhouette}, clustering {self.clustering_ms[k]} ms, "
                    f"sampling and scoring {self.scoring_ms[k]} ms"
                    for k, _, silhouette in self.trials
                ),
                f"Best k: {best.k if best else 'none, as the points do not form two clusters'}",
            ]
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return ``k, n_points, centers, silhouette, is_best`` with one row per k."""
        best = best_k(self.trials)
        return create_local_df(
            spark,
            [
                (
                    t.k,
                    t.model.n_points,
                    t.model.centers.coords.tolist(),
                    t.silhouette,
                    t is best,
                )
                for t in self.trials
            ],
            "k int, n_points bigint, centers array<array<double>>, "
            "silhouette double, is_best boolean",
        )


def choose_k(
    spark: SparkSession,
    path: str,
    settings: SweepSettings,
    partitions: int | None = None,
    output: str | None = None,
) -> TimedSweep:
    """Sweep k over the plain-text and gzip point files at ``path``.

    The values of k run sequentially so each can be timed; ``silhouette_sweep`` fits the same
    models in fewer passes. Parsed points and rejected lines are written to ``output``, which
    defaults to a new subdirectory of the shared scratch directory.
    """
    output = output or new_scratch_path(spark, "choose-k")
    seed, stopwatch = settings.seed, Stopwatch()
    points = with_point_ids(ingest_points(spark, path, output, partitions).accepted)
    points = ensure_min_partitions(points, partitions)

    trials, clustering_ms, scoring_ms = [], {}, {}
    with cached_points(points, draw=uniform_draw("point_id", seed)) as point_set:
        point_set.count()
        reading_ms = stopwatch.lap()
        coreset = build_coresets(point_set, [seed], get_candidate_count(settings.ks))[
            seed
        ]
        seeding_ms = stopwatch.lap()
        for k in settings.ks:
            models = fit_models(
                point_set,
                {k: init_centers_from_coreset(coreset, k, seed)},
                settings.stop,
            )
            clustering_ms[k] = stopwatch.lap()
            trials += score_sweep(point_set, models, settings.sample_size)
            scoring_ms[k] = stopwatch.lap()
    return TimedSweep(trials, reading_ms, seeding_ms, clustering_ms, scoring_ms, output)
