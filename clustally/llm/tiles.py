"""Compute one tile of the product of the incidence matrix and its transpose."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clustally.llm.arrays import concat_ranges, find_runs
from clustally.operators.relational.components import local_connected_components

LINKS_SCHEMA = "node bigint, other bigint, n_links bigint"

# Columns that contribute to more output cells than this are cheaper to multiply in a dense panel.
MAX_SPARSE_CELLS = 64
PANEL_COLUMNS = 2048


def tile_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Link rows that meet the Jaccard ``threshold`` across a tile's two blocks, or within one.

    Pairs are aggregated within the task. For each linked row, return its ``node``, the number of
    documents it links to in this tile, and ``other``, the root of its local connected component.
    """
    blocks, sizes, copies = (
        tile[name].to_numpy() for name in ("block", "size", "copies")
    )
    left = np.flatnonzero(blocks == blocks.min())
    right = np.flatnonzero(blocks == blocks.max())
    columns = tile["columns"].combine_chunks()
    overlaps = overlap_counts(columns.take(left), columns.take(right))

    numer, denom = threshold.as_integer_ratio()
    adjacency = (
        overlaps * (numer + denom) >= np.add.outer(sizes[left], sizes[right]) * numer
    )
    if blocks.min() == blocks.max():
        adjacency = np.triu(adjacency, 1)
    n_links = np.zeros(len(tile), np.int64)
    n_links[left] += adjacency @ copies[right]
    n_links[right] += copies[left] @ adjacency

    left_indices, right_indices = np.nonzero(adjacency)
    roots = local_connected_components(
        len(tile), left[left_indices], right[right_indices]
    )
    nodes = tile["node"].to_numpy()
    return pa.table({"node": nodes, "other": nodes[roots], "n_links": n_links}).filter(
        n_links > 0
    )


def overlap_counts(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Count the columns shared by each pair of ``left`` and ``right`` rows."""
    left_columns, left_rows = _sort_by_column(left)
    right_columns, right_rows = _sort_by_column(right)
    left_start, left_count = find_runs(left_columns)
    right_start = np.searchsorted(right_columns, left_columns[left_start])
    right_count = (
        np.searchsorted(right_columns, left_columns[left_start], "right") - right_start
    )

    is_sparse = left_count * right_count <= MAX_SPARSE_CELLS
    n_matches = np.repeat(right_count * is_sparse, left_count)
    matched_rows = right_rows[
        concat_ranges(np.repeat(right_start, left_count), n_matches)
    ]
    cells = np.repeat(left_rows, n_matches) * len(right) + matched_rows
    overlaps = np.bincount(cells, minlength=len(left) * len(right)).reshape(
        len(left), len(right)
    )

    dense_indices = np.flatnonzero(~is_sparse)
    for start in range(0, len(dense_indices), PANEL_COLUMNS):
        panel = dense_indices[start : start + PANEL_COLUMNS]
        left_panel = _dense_panel(
            len(left), left_rows, left_start[panel], left_count[panel]
        )
        right_panel = _dense_panel(
            len(right), right_rows, right_start[panel], right_count[panel]
        )
        overlaps += (left_panel @ right_panel.T).astype(np.int64)
    return overlaps


def _sort_by_column(rows: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    columns = rows.flatten().to_numpy()
    order = np.argsort(columns)
    return columns[order], pc.list_parent_indices(rows).to_numpy()[order]


def _dense_panel(
    n_rows: int, rows: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    panel = np.zeros((n_rows, len(starts)), np.float32)
    panel[
        rows[concat_ranges(starts, counts)], np.repeat(np.arange(len(starts)), counts)
    ] = 1
    return panel
