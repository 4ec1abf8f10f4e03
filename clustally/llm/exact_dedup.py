"""Sort-based exact deduplication.

The normalized bytes are range-partitioned on a short key, the splitter. Spark's external sort makes
equal texts adjacent, and each text is compared in full with its neighbor. The id is also part of
the partition key, so a large duplicate group can span many partitions. Only runs at the boundaries
of a sorted batch can continue in another batch, so only those are compared again, one row per run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    concat,
    count,
    desc_nulls_last,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    substring,
    trim,
    unhex,
    xxhash64,
)
from pyspark.sql.types import StructType

from clustally.operators.relational.skew import materialize_for_join
from clustally.workspace import materialize

Normalizer = Callable[[Column], Column]

# A splitter is a text prefix of this length plus a checksum, which keeps range samples small.
SPLITTER_BYTES = 48


def fold_case_and_space(text: Column) -> Column:
    """Normalize text by lower-casing it and collapsing and trimming whitespace."""
    return trim(regexp_replace(lower(text), r"(?U)\s+", " "))


def find_duplicate_groups(
    docs: DataFrame, normalize: Normalizer | None = None, keep: str = "smallest"
) -> DataFrame:
    """Assign each row to the group of rows with the same normalized text.

    Returns ``doc_id``, ``keep_id`` (the group's ``"smallest"`` or ``"largest"`` id, depending on
    ``keep``), ``group_size``, ``kept`` and ``content_sha256``. A null text is treated as empty.
    Exactly one row per group is ``kept``, even among identical rows; a row with a null id is kept
    only if all ids in its group are null. Texts are compared in full regardless of length, and
    other columns are ignored. An empty input returns no rows.
    """
    runs_df = materialize(
        _sort_and_group(docs.select("doc_id", "text"), normalize, keep)
    )
    cross_batch_df = (
        runs_df.filter("open_content IS NOT NULL")
        .groupBy("open_content", "content_sha256")
        .agg(
            F.min(struct("position", "doc_id")).alias("first"),
            F.sum("group_size").alias("total"),
            count("*").alias("n_runs"),
        )
        .filter("n_runs > 1")
        .select("content_sha256", "first", "total")
    )
    return runs_df.join(
        materialize_for_join(cross_batch_df), "content_sha256", "left"
    ).selectExpr(
        "doc_id",
        "IF(first IS NULL, keep_id, first.doc_id) AS keep_id",
        "coalesce(total, group_size) AS group_size",
        "coalesce(position = first.position, kept) AS kept",
        "content_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, normalize: Normalizer | None = None, keep: str = "smallest"
) -> DataFrame:
    """Return the rows :func:`find_duplicate_groups` keeps, with all columns, in one shuffle."""
    run_heads_df = materialize(
        _sort_and_group(docs, normalize, keep, "row").filter("kept")
    )
    interior_df = run_heads_df.filter("open_content IS NULL")
    boundary_df = (
        run_heads_df.filter("open_content IS NOT NULL")
        .groupBy("open_content")
        .agg(min_by("row", "position").alias("row"))
    )
    return interior_df.select("row.*").union(boundary_df.select("row.*"))


def _sort_and_group(
    docs: DataFrame, normalize: Normalizer | None, keep: str, *passthrough_cols: str
) -> DataFrame:
    """Sort the rows, number them by ``position``, and group duplicates within each batch."""
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    id_order = (asc_nulls_last if keep == "smallest" else desc_nulls_last)("doc_id")
    text = coalesce("row.text", lit(""))
    content = (normalize(text) if normalize else text).cast("binary")
    sorted_df = (
        docs.select(struct("*").alias("row"))
        .select("row", "row.doc_id", _splitter(content).alias("splitter"))
        .repartitionByRange("splitter", id_order)
        .select("splitter", content.alias("content"), "doc_id", *passthrough_cols)
        .sortWithinPartitions("splitter", "content", id_order)
        .withColumn("position", monotonically_increasing_id())
    )
    group_schema = StructType.fromDDL(
        f"keep_id {sorted_df.schema['doc_id'].dataType.simpleString()}, group_size bigint, "
        "kept boolean, content_sha256 string, open_content binary"
    )
    schema = StructType([*sorted_df.drop("splitter", "content").schema, *group_schema])
    return sorted_df.mapInArrow(_compare_adjacent_rows, schema)


def _splitter(content: Column) -> Column:
    return concat(
        substring(content, 1, SPLITTER_BYTES), unhex(F.hex(xxhash64(content)))
    )


def _compare_adjacent_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Find runs of equal content, setting ``open_content`` for those that may span batches."""
    for batch in batches:
        content, splitter = batch["content"], batch["splitter"]
        differs = pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        is_run_start = np.append(True, differs)
        run_starts, run_ids = np.flatnonzero(is_run_start), np.cumsum(is_run_start) - 1
        digests = [
            hashlib.sha256(content[row].as_buffer()).hexdigest() for row in run_starts
        ]
        is_boundary = pc.or_(
            pc.equal(splitter, splitter[0]), pc.equal(splitter, splitter[-1])
        )
        is_open = is_run_start & is_boundary.to_numpy(zero_copy_only=False)
        group_columns = {
            "keep_id": batch["doc_id"].take(run_starts[run_ids]),
            "group_size": pa.array(np.bincount(run_ids)[run_ids]),
            "kept": pa.array(is_run_start),
            "content_sha256": pa.array(digests).take(run_ids),
            "open_content": content.take(
                pa.array(np.arange(len(batch)), mask=~is_open)
            ),
        }
        passthrough = batch.drop_columns(["splitter", "content"])
        yield pa.record_batch(
            dict(zip(passthrough.column_names, passthrough.columns)) | group_columns
        )
