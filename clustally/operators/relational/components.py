"""Connected components of a graph of any size, by repeated star contraction.

Each task contracts its partition of the edges into stars. A node in several stars connects their
hubs, which gives a smaller graph to solve recursively. Nodes choose a hub by a hash that changes
at each level, so even a long chain needs only a logarithmic number of levels.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clustally.operators.relational.grouping import summarize
from clustally.operators.relational.skew import skew_join
from clustally.workspace import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame, level: int = 0) -> DataFrame:
    """Return bigint ``node`` and ``label`` for every endpoint of ``edges`` (``node``, ``other``).

    Two nodes have the same label if and only if they are connected. The label is the id of a node
    in their component. ``edges`` is read twice.
    """
    n_tasks = max(math.ceil(edges.count() / EDGES_PER_TASK), 1)
    partitioned = edges.select("node", "other").repartition(n_tasks)
    stars = materialize(
        partitioned.mapInArrow(_contract_to_stars, "node bigint, hub bigint")
    )
    if n_tasks == 1:
        return stars.withColumnRenamed("hub", "label")

    assignments = summarize(
        stars, "node", label=f"min_by(hub, xxhash64({level}, hub))", n="count(*)"
    )
    hub_edges = skew_join(stars, assignments, ["node"], weight="n").filter(
        "hub != label"
    )
    contracted = materialize(
        hub_edges.selectExpr("hub AS node", "label AS other").distinct()
    )
    hub_labels = connected_components(contracted, level + 1).selectExpr(
        "node AS label", "label AS final"
    )
    labeled = skew_join(assignments, hub_labels, ["label"])
    return materialize(labeled.selectExpr("node", "coalesce(final, label) AS label"))


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node from 0 to ``n_nodes - 1`` with the minimum node id in its component."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return roots


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [np.column_stack([batch["node"], batch["other"]]) for batch in batches]
    if edges:
        nodes, endpoints = np.unique(np.concatenate(edges), return_inverse=True)
        hubs = nodes[
            local_connected_components(len(nodes), *endpoints.reshape(-1, 2).T)
        ]
        yield pa.record_batch({"node": nodes, "hub": hubs})
