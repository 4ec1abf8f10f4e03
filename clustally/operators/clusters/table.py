"""Join per-cluster statistics to points, for any number of clusters.

The number of clusters depends on the data, so it is checked first to choose a join strategy:

* A few clusters are collected and inlined in the query plan. The points are not shuffled.
* Many separate clusterings, each with few clusters, are joined to their points by group.
* Anything larger is split into blocks of clusters and salt buckets of points (``_lane``). A shuffle
  pairs every bucket with every block of its group, forming *tiles* of bounded size.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json, lit

from clustally.functions.names import quote_columns
from clustally.operators.relational.grouping import summarize
from clustally.operators.relational.skew import (
    salt_bucket_count_expr,
    skew_join,
    skew_join_stored,
    repartition_by_keys,
)
from clustally.workspace import collect_at_most, materialize, create_local_df

MAX_COLLECTED_CLUSTERS = 4096
# Up to this many clusters, look up a point's cluster by array search instead of a join.
MAX_SEARCHED_CLUSTERS = 32
# Keep blocks small, because the join attaches one to every point.
CLUSTERS_PER_BLOCK = 128
# Each group's row in the join holds a whole block, so the broadcast limit is below the default.
_MAX_HOT_GROUPS = 500

# Zero-based index of a point's assigned cluster in its block, or -1 if it is absent.
OWN_INDEX = "coalesce(int(array_position(_clusters.cluster_id, cluster_id)), 0) - 1"


class Tiles(NamedTuple):
    """Replicated points and clusters, co-partitioned by ``keys``.

    If a point is replicated across several blocks, its copies share the same ``_row`` id.
    """

    points: DataFrame
    clusters: DataFrame
    keys: list[str]


class ClusterTable:
    """A table of ``cluster_id, n`` and other per-cluster statistics, computed once.

    With ``groups``, each value of those columns is a separate clustering, and a point is joined
    only to the clusters in its group. If the clusters were collected to the driver, ``rows`` holds
    them sorted by id.
    """

    def __init__(
        self,
        clusters: DataFrame,
        groups: Sequence[str] = (),
        max_collected: int | None = None,
    ) -> None:
        self.groups = list(groups)
        self.schema = clusters.schema
        self._clusters = clusters
        self._entry = (
            f"struct({', '.join(c for c in clusters.columns if c not in self.groups)})"
        )
        self._block = f"sort_array(collect_list({self._entry}))"
        limit = min(max_collected or MAX_COLLECTED_CLUSTERS, MAX_COLLECTED_CLUSTERS)
        collected = None if groups else collect_at_most(clusters, limit)
        self.rows = collected and [
            row.asDict(recursive=True) for row in sorted(collected)
        ]

    @cached_property
    def frame(self) -> DataFrame:
        """The table as a materialized or local DataFrame that is cheap to reuse."""
        if self.rows is None:
            return materialize(self._clusters)
        return create_local_df(
            self._clusters.sparkSession, map(dict.values, self.rows), self.schema
        )

    @cached_property
    def single_block_size(self) -> int | None:
        """The maximum number of clusters per group, or ``None`` if several blocks are needed."""
        if not self.groups:
            return None if self.rows is None else len(self.rows)
        sizes = summarize(self.frame, *self.groups, n_clusters="count(*)")
        largest_group = sizes.orderBy(expr("-n_clusters")).first()
        size = largest_group.n_clusters if largest_group else 0
        return size if size <= CLUSTERS_PER_BLOCK else None

    def with_own(self, clustering: DataFrame) -> DataFrame:
        """Add the struct ``own`` with the statistics of each point's assigned cluster."""
        if self.rows is not None and len(self.rows) <= MAX_SEARCHED_CLUSTERS:
            own = f"get(_clusters, {OWN_INDEX}) AS own"
            return self.with_blocks(clustering).selectExpr(
                *quote_columns(clustering.columns), own
            )
        join_keys = [*self.groups, "cluster_id"]
        lookup = self.frame.selectExpr(
            *join_keys, "n AS _weight", f"{self._entry} AS own"
        )
        return skew_join_stored(clustering, lookup, join_keys, weight="_weight").drop(
            "_weight"
        )

    def with_blocks(self, points: DataFrame) -> DataFrame:
        """Add the array ``_clusters``, sorted by cluster id.

        If the clusters span several blocks, each point gets one row per block, all with the same
        ``_row`` id.
        """
        if self.rows is not None:
            block = from_json(
                lit(json.dumps(self.rows)), f"array<{self.schema.simpleString()}>"
            )
            return points.withColumn("_clusters", block)
        if self.single_block_size is None:
            tiles = self.tiles(points, CLUSTERS_PER_BLOCK)
            blocks = summarize(tiles.clusters, *tiles.keys, _clusters=self._block)
            return tiles.points.join(blocks.hint("merge"), tiles.keys)
        blocks = summarize(
            self.frame, *self.groups, _weight="sum(n)", _clusters=self._block
        )
        joined = skew_join(points, blocks, self.groups, "_weight", _MAX_HOT_GROUPS)
        return joined.filter("_weight IS NOT NULL").drop("_weight")

    def tiles(self, points: DataFrame, clusters_per_block: int) -> Tiles:
        """Build tiles that pair each salt bucket of points with each cluster block in its group."""
        points = points.selectExpr("*", "0 AS _group")
        return self._tiles(_numbered(points), self._layout(points, clusters_per_block))

    def tiles_by_size(
        self, points: DataFrame, clusters_per_block: int
    ) -> Iterator[Tiles]:
        """Yield tiles like :meth:`tiles`, adding row ids only for groups with several blocks."""
        points = points.selectExpr("*", "0 AS _group")
        layout = self._layout(points, clusters_per_block)
        single_block = layout.filter("_blocks = 1")
        multi_block = layout.filter("_blocks > 1")
        has_multi_block_groups = not multi_block.isEmpty()
        if has_multi_block_groups:
            matched = skew_join_stored(
                points, multi_block, self.groups or ["_group"], "_weight"
            )
            matched = matched.filter("_blocks > 1").select(
                quote_columns(points.columns)
            )
            yield self._tiles(_numbered(matched), multi_block)
        if self.groups or not has_multi_block_groups:
            yield self._tiles(points, single_block)

    def _layout(self, points: DataFrame, clusters_per_block: int) -> DataFrame:
        """Count the points (``_weight``), salt buckets (``_lanes``) and blocks of each group."""
        groups = self.groups or ["_group"]
        bucket_counts = summarize(
            points,
            *groups,
            _weight="count(*)",
            _lanes=salt_bucket_count_expr("count(*)"),
        )
        block_counts = summarize(
            self.frame.selectExpr("*", "0 AS _group"),
            *groups,
            _blocks=f"int(ceil(count(*) / {clusters_per_block}))",
        )
        return materialize(bucket_counts.join(block_counts, groups))

    def _tiles(self, points: DataFrame, layout: DataFrame) -> Tiles:
        groups = self.groups or ["_group"]
        clusters = self.frame.selectExpr("*", "0 AS _group")
        point_cols = quote_columns(points.columns)
        point_copies = skew_join_stored(points, layout, groups, "_weight").selectExpr(
            *point_cols,
            "explode(sequence(0, _blocks - 1)) AS _block",
            f"pmod(hash({', '.join(point_cols)}, spark_partition_id()), _lanes) AS _lane",
        )
        cluster_copies = skew_join_stored(
            clusters, layout, groups, "_weight"
        ).selectExpr(
            *clusters.columns,
            "pmod(hash(cluster_id), _blocks) AS _block",
            "explode(sequence(0, _lanes - 1)) AS _lane",
        )
        keys = [*groups, "_block", "_lane"]
        return Tiles(
            repartition_by_keys(point_copies, *keys),
            repartition_by_keys(cluster_copies, *keys),
            keys,
        )


def _numbered(points: DataFrame) -> DataFrame:
    """Add a unique ``_row`` id and materialize, since generated ids are only stable on disk."""
    return materialize(points.selectExpr("*", "monotonically_increasing_id() AS _row"))


def merge_blocks(
    per_block: DataFrame, kept: Sequence[str], /, **aggs: str
) -> DataFrame:
    """Aggregate across blocks to one row per ``_row``, with the ``kept`` columns and ``aggs``."""
    point_expr = f"first(struct({', '.join(quote_columns(kept))}))"
    return summarize(per_block, "_row", _point=point_expr, **aggs).selectExpr(
        "_point.*", *aggs
    )
