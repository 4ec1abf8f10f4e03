"""Distances from each point to its assigned and nearest other cluster, computed with NumPy.

Used for models that are too large to unroll into SQL expressions. Supports any distance metric.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.types import StructType

from clustally.functions import matrices
from clustally.functions.names import quote_columns
from clustally.operators.clusters.table import ClusterTable, merge_blocks

CLUSTERS_PER_TILE = 2048
_MEASURES = "cluster_size bigint, a double, b double, neighbor_id bigint"
_ACROSS_BLOCKS = {
    "cluster_size": "max(cluster_size)",
    "a": "max(a)",
    "b": "min(b)",
    "neighbor_id": "min_by(neighbor_id, struct(b, neighbor_id)) FILTER (WHERE b IS NOT NULL)",
}

# Takes k clusters and returns a function that maps n points to a k-by-n distance matrix.
Metric = Callable[[pa.RecordBatch], Callable[[np.ndarray], np.ndarray]]


def compute_distances_with_numpy(
    clustering: DataFrame, clusters: ClusterTable, metric: Metric
) -> DataFrame:
    """Add ``cluster_size, a, b, neighbor_id``, like ``own_and_neighbor_distances``."""
    if clusters.rows:
        distances = _distances_by_broadcast(
            clustering, pa.RecordBatch.from_pylist(clusters.rows), metric
        )
    else:
        distances = _distances_by_tile(clustering, clusters, metric)
    label_type = clusters.schema["cluster_id"].dataType.simpleString()
    return distances.withColumn(
        "neighbor_id", expr(f"CAST(neighbor_id AS {label_type})")
    )


def _distances_by_broadcast(
    clustering: DataFrame, clusters: pa.RecordBatch, metric: Metric
) -> DataFrame:
    @arrow_udf(_MEASURES)
    def compute_distances(points: pa.Array, labels: pa.Array) -> pa.Array:
        return _compute_batch_distances(
            points, labels, clusters, metric
        ).to_struct_array()

    distances = clustering.withColumn(
        "_found", compute_distances("point", "cluster_id")
    )
    return distances.selectExpr(*quote_columns(clustering.columns), "_found.*")


def _distances_by_tile(
    clustering: DataFrame, clusters: ClusterTable, metric: Metric
) -> DataFrame:
    def compute_distances(bucket: pa.Table, block: pa.Table) -> pa.Table:
        if not len(bucket) or not len(block):
            return pa.table({})
        (sorted_clusters,) = block.sort_by("cluster_id").combine_chunks().to_batches()
        points, labels = (
            bucket[name].combine_chunks() for name in ("point", "cluster_id")
        )
        result = _compute_batch_distances(points, labels, sorted_clusters, metric)
        return pa.table(
            bucket.columns + result.columns,
            names=bucket.column_names + result.column_names,
        )

    results = []
    for buckets, blocks, keys in clusters.tiles_by_size(clustering, CLUSTERS_PER_TILE):
        # Both sides share lineage, so re-alias the columns to avoid ambiguous references.
        buckets = buckets.toDF(*buckets.columns)
        blocks = blocks.toDF(*blocks.columns)
        schema = StructType([*buckets.schema, *StructType.fromDDL(_MEASURES)])
        distances = (
            buckets.groupBy(*keys)
            .cogroup(blocks.groupBy(*keys))
            .applyInArrow(compute_distances, schema)
        )
        if "_row" in buckets.columns:
            distances = merge_blocks(distances, clustering.columns, **_ACROSS_BLOCKS)
        results.append(
            distances.selectExpr(*quote_columns(clustering.columns), *_ACROSS_BLOCKS)
        )
    return reduce(DataFrame.union, results)


def _compute_batch_distances(
    points: pa.Array, labels: pa.Array, clusters: pa.RecordBatch, metric: Metric
) -> pa.RecordBatch:
    """Compute ``cluster_size, a, b, neighbor_id`` for a batch of points.

    ``clusters`` must be sorted by id, but need not include a point's assigned cluster.
    """
    coords = matrices.to_matrix(points)
    distance_fn = metric(clusters)
    cluster_ids = clusters["cluster_id"].cast(pa.int64())
    nullable_own_indices = pc.index_in(labels.cast(pa.int64()), cluster_ids)
    own_indices = nullable_own_indices.fill_null(-1).to_numpy()
    chunks = (
        matrices.split_own_and_neighbor(distance_fn(coords[rows]), own_indices[rows])
        for rows in matrices.row_slices(len(coords), len(cluster_ids))
    )
    a, b, neighbor_indices = map(np.concatenate, zip(*chunks))
    no_neighbor = neighbor_indices == own_indices
    return pa.record_batch(
        {
            "cluster_size": clusters["n"].take(nullable_own_indices),
            "a": pa.array(a, mask=own_indices < 0),
            "b": pa.array(b, mask=no_neighbor),
            "neighbor_id": cluster_ids.take(
                pa.array(neighbor_indices, mask=no_neighbor)
            ),
        }
    )
