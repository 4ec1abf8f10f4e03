"""Streaming jobs that buffer out-of-order rows and process each period once, in order."""

from __future__ import annotations

import math
from abc import abstractmethod
from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from clustally.arguments import require_optional_integers
from clustally.functions.vectors import is_valid_point
from clustally.operators.kmeans.batches import silhouette_total
from clustally.operators.kmeans.lloyd import measure
from clustally.operators.kmeans.model import KMeansModel, cell_totals_shape
from clustally.operators.kmeans.passes import DistributedPointSet
from clustally.operators.points.centers import Centers
from clustally.sources.store import TableStore
from clustally.streaming.job import StreamJob
from clustally.workspace import create_local_df

_SCORES_SCHEMA = "batch_no int, n_points bigint, n_seen bigint, silhouette double"


class PeriodJob(StreamJob):
    """Buffers ``point_id, batch_no, point`` rows on disk until their period is complete.

    Periods are identified by ``batch_no``. While the stream runs, :meth:`step` processes each
    complete period in full, after all earlier periods. The model (centers and running totals) is
    committed with each step.

    An optional ``manifest`` of ``batch_no, n_rows`` gives the producer's row count for each period,
    so a period stays open until its last row arrives, however late. Without a manifest, a period
    can be treated as complete once data arrives for one at least ``grace`` periods later, or be
    closed with :meth:`close`. Rows that arrive for a closed period go to the ``late`` table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        centers: Centers,
        grace: int | None = None,
        manifest: DataFrame | None = None,
    ) -> None:
        require_optional_integers(1, grace=grace)
        super().__init__(spark, folder)
        self._start = KMeansModel(centers, np.zeros(cell_totals_shape(centers)))
        self._grace = grace
        self._manifest = manifest

    @abstractmethod
    def step(
        self,
        period: int,
        points: DistributedPointSet,
        model: KMeansModel,
        store: TableStore,
    ) -> KMeansModel:
        """Process one period and return the updated model. Write any other output to ``store``."""

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return source_df.select("point_id", "batch_no", "point")

    def apply(self, batch_df: DataFrame, store: TableStore) -> None:
        last_closed = store.state.get("closed_through")
        open_periods = set(store.state.get("open_periods", []))
        for period, part in store.write_split(batch_df, "batch_no").items():
            if last_closed is not None and int(period) <= last_closed:
                store.attach("late", part)
                store.tidy("late")
            else:
                store.attach(f"period_{period}", part)
                open_periods.add(int(period))
        store.state["open_periods"] = sorted(open_periods)

    def settle(self, store: TableStore) -> None:
        self._step_while(store, partial(self._is_complete, store))

    def close(self, max_period: float = math.inf) -> DataFrame:
        """Process open periods through ``max_period`` (all by default). Stop the stream first."""
        self._step_while(self.tables(), lambda period: period <= max_period)
        return self.result()

    def model(self, store: TableStore) -> KMeansModel:
        """Return the latest model in ``store``, or the initial model if there is none."""
        return (
            KMeansModel.from_record(store.state["model"])
            if "model" in store.state
            else self._start
        )

    def _is_complete(self, store: TableStore, period: int) -> bool:
        if (
            self._grace is not None
            and period + self._grace <= store.state["open_periods"][-1]
        ):
            return True
        if self._manifest is None:
            return False
        last_closed = store.state.get("closed_through")
        pending_df = (
            self._manifest
            if last_closed is None
            else self._manifest.filter(f"batch_no > {last_closed}")
        )
        next_entry = pending_df.orderBy("batch_no").first()
        if next_entry is None or next_entry.batch_no != period:
            return False
        return store.read(f"period_{period}").count() >= next_entry.n_rows

    def _step_while(self, store: TableStore, is_ready: Callable[[int], bool]) -> None:
        open_periods = store.state.get("open_periods", [])
        while open_periods and is_ready(open_periods[0]):
            period = open_periods.pop(0)
            period_df = store.read(f"period_{period}").select("point")
            points = DistributedPointSet(
                period_df.filter(is_valid_point("point", self._start.centers.dims))
            )
            store.state["model"] = self.step(
                period, points, self.model(store), store
            ).to_record()
            store.state["closed_through"] = period
            store.drop(f"period_{period}")
            store.commit()


class IncrementalKMeans(PeriodJob):
    """Updates each center to the running mean of its assigned points, in a single pass."""

    def step(
        self,
        period: int,
        points: DistributedPointSet,
        model: KMeansModel,
        store: TableStore,
    ) -> KMeansModel:
        totals = model.totals + measure(points, {period: model.centers})[period].totals
        return KMeansModel(
            KMeansModel(model.centers, totals).moved_centers(),
            totals,
            model.iterations + 1,
        )

    def result(self) -> DataFrame:
        """Return the current centers as ``center_id, center, n``."""
        return self.model(self.tables()).to_frame(self.spark).drop("sq_error")


class SilhouetteMonitor(PeriodJob):
    """Computes each period's silhouette score against all points so far, using fixed centers.

    A falling score indicates drift: the centers no longer fit the data. Each period with at least
    one valid point adds a row to the append-only ``scores`` table.
    """

    def step(
        self,
        period: int,
        points: DistributedPointSet,
        model: KMeansModel,
        store: TableStore,
    ) -> KMeansModel:
        period_stats = measure(points, {period: model.centers})[period]
        if period_stats.n_points == 0:
            return model
        new_model = KMeansModel(
            model.centers, model.totals + period_stats.totals, model.iterations + 1
        )
        silhouette = None
        if new_model.n_clusters > 1:
            scorer = partial(
                silhouette_total,
                centers=new_model.centers.coords,
                totals=new_model.totals,
            )
            silhouette = (
                float(points.sum({period: scorer}, [()])[period])
                / period_stats.n_points
            )
        score_row = period, period_stats.n_points, new_model.n_points, silhouette
        store.append("scores", create_local_df(self.spark, [score_row], _SCORES_SCHEMA))
        store.tidy("scores")
        return new_model

    def result(self) -> DataFrame:
        """Return per-period scores as ``batch_no, n_points, n_seen, silhouette``."""
        store = self.tables()
        return (
            store.read("scores")
            if "scores" in store
            else create_local_df(self.spark, [], _SCORES_SCHEMA)
        )
