"""Benchmark the sweep over k at different levels of parallelism to help size a cluster.

A sweep over L partitions uses at most L cores, so one application can test several levels of
parallelism. An application cannot change its own executor count, so each count runs in a separate
application. These run sequentially and append their timings to the same table.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from clustally.arguments import require_integers
from clustally.functions.draws import uniform_draw
from clustally.jobs.choose_k import SweepSettings
from clustally.jobs.timing import Stopwatch
from clustally.operators.kmeans.lloyd import fit_models
from clustally.operators.kmeans.passes import cached_points
from clustally.operators.kmeans.seeding import (
    build_coresets,
    get_candidate_count,
    init_centers_from_coreset,
)
from clustally.operators.kmeans.selection import best_k, score_sweep
from clustally.operators.points.identity import with_point_ids
from clustally.operators.relational.skew import ensure_min_partitions
from clustally.session import build_session
from clustally.sources.formats import read_points
from clustally.sources.store import TableStore
from clustally.workspace import is_local, create_local_df

_TIMINGS_SCHEMA = (
    "executors int, cores int, partitions int, busy_cores int, n_points bigint, "
    "reading_ms bigint, clustering_ms bigint, scoring_ms bigint, best_k int"
)


def scaling_study(
    spark: SparkSession,
    path: str,
    settings: SweepSettings,
    output: str,
    partition_counts: Sequence[int] | None = None,
) -> DataFrame:
    """Time a full sweep for each partition count, and return all timings stored in ``output``.

    The default partition counts use a quarter, half and all of the cores.
    """
    cores = spark.sparkContext.defaultParallelism
    counts = partition_counts or sorted({max(1, cores // 4), max(1, cores // 2), cores})
    require_integers(1, partitions=min(counts))
    # Run a warm-up sweep to keep worker startup and code compilation out of the timings.
    _time_sweep(spark, path, replace(settings, max_iter=1), max(counts))
    timings = []
    for count in counts:
        metrics = _time_sweep(spark, path, settings, count)
        timings.append(
            (_count_live_executors(spark), cores, count, min(count, cores), *metrics)
        )
    store = TableStore(spark, output)
    store.append("timings", create_local_df(spark, timings, _TIMINGS_SCHEMA))
    store.commit()
    return store.read("timings")


def sessions_by_size(
    spark: SparkSession, sizes: Sequence[int]
) -> Iterator[SparkSession]:
    """Yield a new session for each executor count in ``sizes``.

    The previous session, initially ``spark``, is stopped before each new one starts. Local mode
    has only one executor, so the size sets the number of cores instead.
    """
    require_integers(1, executors=min(sizes))
    spark_conf = dict(spark.sparkContext.getConf().getAll())
    is_local_mode = is_local(spark)
    for size in sizes:
        spark.stop()
        overrides = (
            {"spark.master": f"local[{size}]"}
            if is_local_mode
            else _executor_config(spark_conf, size)
        )
        spark = build_session(spark_conf["spark.app.name"], overrides)
        yield spark


def _executor_config(spark_conf: Mapping[str, str], n_executors: int) -> dict[str, str]:
    cores = spark_conf.get("spark.executor.cores", "1")
    return {
        "spark.dynamicAllocation.enabled": "false",
        "spark.executor.instances": str(n_executors),
        # A standalone cluster allocates by core count rather than executor count.
        "spark.executor.cores": cores,
        "spark.cores.max": str(n_executors * int(cores)),
        "spark.scheduler.minRegisteredResourcesRatio": "1",
    }


def _count_live_executors(spark: SparkSession) -> int:
    """Count the currently registered executors, excluding the driver, which Spark also lists."""
    return max(
        len(spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()) - 1, 1
    )


def _time_sweep(
    spark: SparkSession, path: str, settings: SweepSettings, partitions: int
) -> tuple[int, int, int, int, int | None]:
    seed, stopwatch = settings.seed, Stopwatch()
    points = with_point_ids(
        read_points(spark, path, partitions, strict=False).coalesce(partitions)
    )
    points = ensure_min_partitions(points, partitions).coalesce(partitions)
    with cached_points(points, draw=uniform_draw("point_id", seed)) as point_set:
        n_points = point_set.count()
        reading_ms = stopwatch.lap()
        coreset = build_coresets(point_set, [seed], get_candidate_count(settings.ks))[
            seed
        ]
        initial_centers = {
            k: init_centers_from_coreset(coreset, k, seed) for k in settings.ks
        }
        models = fit_models(point_set, initial_centers, settings.stop)
        clustering_ms = stopwatch.lap()
        best = best_k(score_sweep(point_set, models, settings.sample_size))
        scoring_ms = stopwatch.lap()
    return n_points, reading_ms, clustering_ms, scoring_ms, best.k if best else None
