"""Streaming jobs on points, with results that are independent of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clustally.arguments import require_integers
from clustally.functions.dates import hour_start
from clustally.functions.numbers import exact_mean, exact_variance
from clustally.functions.vectors import is_valid_point
from clustally.operators.clusters.sampling import fixed_size_sample
from clustally.operators.points.centers import Centers, assign_nearest_center
from clustally.operators.points.validation import filter_valid_labelled_points
from clustally.operators.relational.grouping import get_latest_records, summarize
from clustally.sources.store import TableStore
from clustally.streaming.job import StreamJob


class ClusterAssigner(StreamJob):
    """Assigns ``point_id, batch_no, point`` rows to the nearest fixed center.

    Tables: ``assignments``, ``rejected`` (invalid points) and ``load`` (statistics per period and
    center).
    """

    def __init__(self, spark: SparkSession, folder: str, centers: Centers) -> None:
        super().__init__(spark, folder)
        self._centers = centers

    def apply(self, batch_df: DataFrame, store: TableStore) -> None:
        is_valid = is_valid_point("point", self._centers.dims)
        validated_df = batch_df.selectExpr(
            "point_id",
            "batch_no",
            f"IF({is_valid}, NULL, point) AS unusable_point",
            f"IF({is_valid}, point, NULL) AS point",
        )
        appended_dfs = store.append_routed(
            assign_nearest_center(validated_df, self._centers).drop("point"),
            route="IF(center_id IS NULL, 'rejected', 'assignments')",
            tables={
                "assignments": ["point_id", "batch_no", "center_id", "sq_dist"],
                "rejected": ["point_id", "batch_no", "unusable_point"],
            },
        )
        stats_df = appended_dfs["assignments"].selectExpr(
            "*", "1L AS n", "sq_dist AS total", "sq_dist AS max_sq_dist"
        )
        store.append("load", self._per_center(stats_df))
        store.tidy("assignments")
        store.tidy("rejected")
        store.tidy("load", self._per_center)

    def result(self) -> DataFrame:
        """Return center statistics as ``batch_no, center_id, n, mean_sq_dist, max_sq_dist``."""
        stats_df = self.tables().read_merged("load", self._per_center)
        return stats_df.selectExpr(
            "batch_no", "center_id", "n", "total / n AS mean_sq_dist", "max_sq_dist"
        )

    @staticmethod
    def _per_center(stats_df: DataFrame) -> DataFrame:
        return summarize(
            stats_df,
            "batch_no",
            "center_id",
            n="sum(n)",
            total="sum(total)",
            max_sq_dist="max(max_sq_dist)",
        )


class HourlyMoments(StreamJob):
    """Maintains each cluster's count, centroid and variance per hour of ``time_col``.

    There is no watermark, so late rows always update their event-time hour. State is limited to a
    few aggregates per hour and cluster. Updates are appended to ``hours`` as new row versions.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, dims: int, time_col: str
    ) -> None:
        super().__init__(spark, folder)
        self._dims = dims
        self._time_col = time_col

    def prepare(self, source_df: DataFrame) -> DataFrame:
        coordinates = [f"get(point, {dim})" for dim in range(self._dims)]
        return summarize(
            filter_valid_labelled_points(source_df, self._dims).filter(
                f"{self._time_col} IS NOT NULL"
            ),
            f"{hour_start(self._time_col)} AS hour_start",
            "cluster_id",
            n="count(*)",
            centroid=f"array({', '.join(map(exact_mean, coordinates))})",
            variance=" + ".join(map(exact_variance, coordinates)),
        )

    def apply(self, batch_df: DataFrame, store: TableStore) -> None:
        store.append("hours", batch_df.selectExpr("*", f"{store.version}L AS version"))
        store.tidy("hours", self._newest)

    def result(self) -> DataFrame:
        """Return the latest statistics as ``hour_start, cluster_id, n, centroid, variance``."""
        return self.tables().read_merged("hours", self._newest).drop("version")

    @staticmethod
    def _newest(hourly_df: DataFrame) -> DataFrame:
        return get_latest_records(hourly_df, "hour_start", "cluster_id")


class ClusterSampler(StreamJob):
    """Maintains a uniform sample of ``t`` points per cluster in the ``sample`` table.

    That table is the only state kept between micro-batches.
    """

    def __init__(
        self, spark: SparkSession, folder: str, dims: int, t: int, seed: int
    ) -> None:
        require_integers(1, t=t)
        super().__init__(spark, folder)
        self._dims = dims
        self._t = t
        self._seed = seed

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return filter_valid_labelled_points(source_df, self._dims).select(
            "point_id", "point", "cluster_id"
        )

    def apply(self, batch_df: DataFrame, store: TableStore) -> None:
        counts_df = batch_df.selectExpr("cluster_id", "1L AS n_seen")
        if "sample" in store:
            previous_df = store.read("sample")
            counts_df = counts_df.unionByName(
                previous_df.select("cluster_id", "n_seen").distinct()
            )
            batch_df = batch_df.unionByName(previous_df.drop("n_seen"))
        sample_df = fixed_size_sample(batch_df, self._t, self._seed)
        totals_df = summarize(counts_df, "cluster_id", n_seen="sum(n_seen)")
        store.replace(
            "sample",
            sample_df.join(totals_df, "cluster_id").select(
                *sample_df.columns, "n_seen"
            ),
        )

    def result(self) -> DataFrame:
        """Return the current sample as ``point_id, point, cluster_id, n_seen``."""
        return self.tables().read("sample")
