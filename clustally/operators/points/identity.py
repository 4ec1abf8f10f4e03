"""Deterministic ids for points that have none, so that sampling is reproducible."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clustally.functions.names import quote_columns
from clustally.operators.relational.grouping import summarize
from clustally.operators.relational.skew import repartition_by_keys
from clustally.workspace import materialize

# Maximum number of duplicates of a row that one task enumerates per chunk.
COPIES_PER_PIECE = 50_000


def with_point_ids(points: DataFrame) -> DataFrame:
    """Add a ``point_id`` column if it is missing.

    The id is a hash of a row's values and its index among its duplicates. Duplicate rows therefore
    get different ids, and ids do not depend on row order, files, splits or partitioning.
    """
    if "point_id" in points.columns:
        return points
    columns = quote_columns(points.columns)
    row_counts = materialize(summarize(points, *columns, _copies="count(*)"))
    # Only the chunks after a row's first are shuffled a second time.
    extra_chunks = row_counts.filter(f"_copies > {COPIES_PER_PIECE}").selectExpr(
        "*",
        f"explode(sequence({COPIES_PER_PIECE}L, _copies - 1, {COPIES_PER_PIECE}L)) AS _first",
    )
    chunks = row_counts.selectExpr("*", "0L AS _first")
    if not extra_chunks.isEmpty():
        chunks = chunks.union(repartition_by_keys(extra_chunks, *columns, "_first"))
    duplicate_index = f"explode(sequence(_first, least(_first + {COPIES_PER_PIECE}, _copies) - 1)) AS _copy"
    return chunks.selectExpr(*columns, duplicate_index).selectExpr(
        f"xxhash64({', '.join(columns)}, _copy) AS point_id", *columns
    )
