"""Single-pass aggregations over all points that return model-sized results.

Each task aggregates its Arrow batches into one partial result. With few partitions, these are
collected directly. Otherwise Spark merges them first, so the amount collected to the driver stays
bounded regardless of input size.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import accumulate
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clustally.operators.kmeans.batches import PointBatch
from clustally.operators.relational.grouping import summarize
from clustally.operators.relational.ordering import top_n_per_group
from clustally.workspace import cached

# Partial results from up to this many tasks are collected without a merge stage.
MAX_COLLECTED_PARTIALS = 32
_PACKED, _SIZE = "arrow_batch", "n_rows"

Key = TypeVar("Key", bound=Hashable)
MeasureFn = Callable[[PointBatch], np.ndarray | float]
PartitionFn = Callable[[pa.RecordBatch], np.ndarray]


class DistributedPointSet:
    """Rows with a valid ``point`` and optional ``weight`` and ``draw`` columns.

    If given, ``part_of`` assigns rows to groups that are aggregated in the same pass. Each key must
    then be a pair starting with a group id, and its measure is applied only to that group's rows.
    """

    def __init__(self, rows: DataFrame, part_of: PartitionFn | None = None) -> None:
        self._rows = rows
        self._part_of = part_of
        self._merge_first = rows.rdd.getNumPartitions() > MAX_COLLECTED_PARTIALS

    def count(self) -> int:
        """Return the unweighted number of points."""
        if self._rows.columns == [_PACKED, _SIZE]:
            return self._rows.selectExpr(f"coalesce(sum({_SIZE}), 0)").first()[0]
        return self._rows.count()

    def sum(
        self, measures: Mapping[Key, MeasureFn], shapes: Sequence[tuple[int, ...]]
    ) -> dict[Key, np.ndarray]:
        """Sum each measure over all batches in one pass; ``shapes`` gives their array shapes."""
        if not measures:
            return {}
        offsets = list(accumulate(map(math.prod, shapes), initial=0))
        part_of = self._part_of

        def sum_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(offsets[-1])
            for slot, _, values in _evaluate_measures(chunks, measures, part_of):
                totals[offsets[slot] : offsets[slot + 1]] += np.ravel(values)
            yield pa.record_batch({"totals": [totals]})

        partials = self._rows.mapInArrow(sum_partition, "totals array<double>")
        global_totals = np.zeros(offsets[-1])
        if self._merge_first:
            exploded = partials.selectExpr("posexplode(totals) AS (position, total)")
            merged = summarize(
                exploded.filter("total != 0"), "position", total="sum(total)"
            )
            for position, total in merged.collect():
                global_totals[position] = total
        else:
            for (totals,) in partials.collect():
                global_totals += totals
        return dict(
            zip(
                measures,
                map(np.reshape, np.split(global_totals, offsets[1:-1]), shapes),
            )
        )

    def top(
        self, priorities: Mapping[Key, MeasureFn], count: int
    ) -> dict[Key, np.ndarray]:
        """Return the top ``count`` distinct points for each priority function, in one pass.

        Identical points must have equal priorities, and distinct points distinct priorities.
        """
        part_of = self._part_of

        def select_partition_top_n(
            chunks: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_entries: dict[int, np.ndarray] = {}
            for slot, batch, values in _evaluate_measures(chunks, priorities, part_of):
                entries = np.column_stack([values, batch.coords])
                if slot in top_entries:
                    entries = np.vstack([entries, top_entries[slot]])
                top_entries[slot] = _top_distinct_rows(entries, count)
            for slot, entries in top_entries.items():
                yield pa.record_batch(
                    {"slot": [slot] * len(entries), "entry": entries.tolist()}
                )

        partials = self._rows.mapInArrow(
            select_partition_top_n, "slot bigint, entry array<double>"
        )
        if self._merge_first:
            partials = top_n_per_group(
                partials.distinct(), "slot", ["-entry[0]"], count
            )
        by_slot: list[list] = [[] for _ in priorities]
        for row in partials.collect():
            by_slot[row.slot].append(row.entry)
        return {
            key: (
                _top_distinct_rows(np.array(entries), count)[:, 1:]
                if entries
                else np.empty((0, 0))
            )
            for key, entries in zip(priorities, by_slot)
        }


class LocalPointSet:
    """In-memory counterpart of :class:`DistributedPointSet` for a set that fits in one task."""

    def __init__(self, batch: PointBatch) -> None:
        self._batch = batch

    def sum(
        self, measures: Mapping[Key, MeasureFn], shapes: Sequence[tuple[int, ...]]
    ) -> dict[Key, np.ndarray]:
        """See :meth:`DistributedPointSet.sum`."""
        values = (measure(self._batch) for measure in measures.values())
        return dict(zip(measures, map(np.reshape, values, shapes)))

    def top(
        self, priorities: Mapping[Key, MeasureFn], count: int
    ) -> dict[Key, np.ndarray]:
        """See :meth:`DistributedPointSet.top`."""
        batch = self._batch
        return {
            key: _top_distinct_rows(
                np.column_stack([priority(batch), batch.coords]), count
            )[:, 1:]
            for key, priority in priorities.items()
        }


Points = DistributedPointSet | LocalPointSet


@contextmanager
def cached_points(
    points: DataFrame, weight: str | None = None, draw: str | None = None
) -> Iterator[DistributedPointSet]:
    """Cache only the columns needed for aggregation, for the duration of the ``with`` block."""
    optional_cols = {"weight": weight, "draw": draw}
    extra_exprs = [
        f"double({expr}) AS {name}" for name, expr in optional_cols.items() if expr
    ]
    with cached_rows(points.selectExpr("point", *extra_exprs)) as point_set:
        yield point_set


@contextmanager
def cached_rows(
    rows: DataFrame, part_of: PartitionFn | None = None
) -> Iterator[DistributedPointSet]:
    """Cache ``rows`` as serialized Arrow batches to avoid row-by-row conversion on every pass."""
    with cached(
        rows.mapInArrow(_serialize_batches, f"{_PACKED} binary, {_SIZE} bigint")
    ) as serialized:
        yield DistributedPointSet(serialized, part_of)


def _serialize_batches(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, chunk.schema) as writer:
            writer.write(chunk)
        yield pa.record_batch(
            {_PACKED: [sink.getvalue().to_pybytes()], _SIZE: [len(chunk)]}
        )


def _deserialize_batches(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks:
        if chunk.column_names == [_PACKED, _SIZE]:
            for payload in chunk[_PACKED]:
                yield from pa.ipc.open_stream(payload.as_buffer())
        else:
            yield chunk


def _evaluate_measures(
    chunks: Iterator[pa.RecordBatch],
    measures: Mapping[Key, MeasureFn],
    part_of: PartitionFn | None,
) -> Iterator[tuple[int, PointBatch, np.ndarray | float]]:
    """Yield ``(measure index, batch, value)`` for each measure and each batch it applies to."""
    by_group = defaultdict(list)
    for slot, (key, measure) in enumerate(measures.items()):
        by_group[part_of and key[0]].append((slot, measure))
    for chunk in _deserialize_batches(chunks):
        grouped_rows = {None: chunk}
        if part_of:
            groups = part_of(chunk)
            grouped_rows = {
                group: chunk.filter(groups == group)
                for group in by_group.keys() & set(groups)
            }
        for group, rows in grouped_rows.items():
            batch = PointBatch.from_arrow(rows)
            for slot, measure in by_group[group]:
                yield slot, batch, measure(batch)


def _top_distinct_rows(entries: np.ndarray, count: int) -> np.ndarray:
    """Return one row for each of the ``count`` largest distinct values in the first column."""
    _, sorted_indices = np.unique(entries[:, 0], return_index=True)
    return entries[sorted_indices[-count:]]
