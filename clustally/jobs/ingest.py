"""Ingest text files into typed tables.

The ``accepted`` table and the ``rejected`` quarantine table are written in one pass and committed
atomically. Reruns overwrite both, so ingestion is idempotent. A failed run, such as one that hits
a malformed line in strict mode, leaves the existing tables unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from clustally.sources import formats
from clustally.sources.lines import read_lines
from clustally.sources.store import TableStore

REJECTED_COLUMNS = ("file_name", "line", "reason")


class Ingested(NamedTuple):
    """The stored accepted records, and the rejected lines as ``file_name, line, reason``."""

    accepted: DataFrame
    rejected: DataFrame


def ingest_documents(
    spark: SparkSession, source: str, target: str, partitions: int | None = None
) -> DataFrame:
    """Ingest each line as ``doc_id, file_name, text, n_chars`` and return the stored rows."""
    documents = formats.read_documents(spark, source, partitions)
    store = TableStore(spark, target)
    saved_df = store.replace("accepted", documents)
    store.commit()
    return saved_df


def ingest_reviews(
    spark: SparkSession,
    source: str,
    target: str,
    partitions: int | None = None,
    strict: bool = False,
) -> Ingested:
    """Ingest review lines as ``product_id, user_id, rating, ts``."""
    parsed = formats.parse_reviews(read_lines(spark, source, partitions))
    return _write_parsed(parsed, formats.REVIEW_COLUMNS, target, strict)


def ingest_points(
    spark: SparkSession,
    source: str,
    target: str,
    partitions: int | None = None,
    strict: bool = False,
    dims: int | None = None,
) -> Ingested:
    """Ingest space-separated points into a ``point`` column."""
    parsed = formats.parse_points(read_lines(spark, source, partitions), dims)
    return _write_parsed(parsed, ["point"], target, strict)


def ingest_clustered_points(
    spark: SparkSession,
    source: str,
    target: str,
    partitions: int | None = None,
    strict: bool = False,
    k: int | None = None,
    dims: int | None = None,
) -> Ingested:
    """Ingest comma-separated, labeled points as ``point, cluster_id``."""
    parsed = formats.parse_clustered_points(
        read_lines(spark, source, partitions), k, dims
    )
    return _write_parsed(parsed, ["point", "cluster_id"], target, strict)


def append_parsed(
    store: TableStore, parsed: DataFrame, columns: Sequence[str]
) -> Ingested:
    """Append parsed lines to the store's ``accepted`` and ``rejected`` tables in one pass."""
    data_cols = [column for column in columns if column not in REJECTED_COLUMNS]
    written_dfs = store.append_routed(
        parsed.selectExpr(
            *data_cols, "file_name", "IF(reason IS NULL, NULL, line) AS line", "reason"
        ),
        route="IF(reason IS NULL, 'accepted', 'rejected')",
        tables={"accepted": columns, "rejected": REJECTED_COLUMNS},
    )
    return Ingested(**written_dfs)


def _write_parsed(
    parsed: DataFrame, columns: Sequence[str], target: str, strict: bool
) -> Ingested:
    store = TableStore(parsed.sparkSession, target)
    store.drop("accepted", "rejected")
    result = append_parsed(
        store, formats.fail_on_rejected(parsed) if strict else parsed, columns
    )
    store.commit()
    return result
