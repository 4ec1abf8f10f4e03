"""Schemas and readers for the input tables, stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from clustally.sources.filesystem import FileSystem

_REVIEW_SCHEMA = "product_id string, user_id string, rating double, ts bigint"
_ARCHIVED_LINE_SCHEMA = "line_id bigint, file_name string, raw_line string"

SCHEMAS = {
    "reviews": _REVIEW_SCHEMA,
    "review_feed": f"message_id bigint, batch_no int, received_at timestamp_ntz, {_REVIEW_SCHEMA}",
    "review_lines": _ARCHIVED_LINE_SCHEMA,
    "pickup_lines": _ARCHIVED_LINE_SCHEMA,
    "point_lines": _ARCHIVED_LINE_SCHEMA,
    "corpus_lines": "doc_id bigint, batch_no int, file_name string, text string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pickups": (
        "point_id bigint, point array<double>, cluster_id int, coarse_id int, "
        "picked_at timestamp_ntz"
    ),
    "feature_points": "point_id bigint, batch_no int, point array<double>",
    "clustered_sets": "point_id bigint, set_id bigint, point array<double>, cluster_id int",
    "start_centers": "center_id bigint, center array<double>",
}

# Spark's default minimum file split size.
MIN_SPLIT_BYTES = 4 << 20
# Compressed input size that justifies a separate task when per-row processing is expensive.
HEAVY_TASK_BYTES = 512 << 10
# Maximum files per micro-batch, which limits the work lost if a job stops during a backlog.
FILES_PER_MICRO_BATCH = 1000


def read_table(
    spark: SparkSession, data_dir: str, name: str, heavy: bool = False
) -> DataFrame:
    """Read a table with its declared schema.

    Set ``heavy`` when per-row processing is expensive. The table is then repartitioned, but only
    if its file layout would leave most cores idle.
    """
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    if not heavy:
        return df
    fs = FileSystem(spark, path)
    size_bytes = fs.size(path)
    scan_tasks = min(1 + size_bytes // MIN_SPLIT_BYTES, fs.row_groups(path) or math.inf)
    target_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // HEAVY_TASK_BYTES
    )
    return (
        df.repartition(target_partitions) if target_partitions > 2 * scan_tasks else df
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_MICRO_BATCH,
) -> DataFrame:
    """Read a table as a stream that also picks up files added to it later."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The streaming file source rejects a single-file path; a glob can match a file or a directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
