"""Build the sparse document-shingle incidence matrix, omitting columns unique to one document.

Documents are hash-partitioned into shards of bounded size. Each shard reports its local column
counts, receives the corpus-wide document frequencies, and sorts each row's columns rarest first.
Reports are packed arrays, and even the most frequent shingle takes only one entry per shard.

A column is a 64-bit hash of a shingle. For two documents of 20,000 words, the probability of a hash
collision between any two of their shingles is about 4e-11.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from clustally.llm.arrays import (
    lengths_to_offsets,
    distinct_pairs,
    pack_binary,
    concat_ranges,
    run_start_mask,
    find_runs,
    unpack_binary,
)
from clustally.llm.words import WHITE_SPACE, split_words
from clustally.operators.relational.skew import get_shuffle_partitions

# A task needs about 25 times the shard size in memory.
SHARD_BYTES = 6 << 20
_BYTES_PER_DOCUMENT = 64
# Frequencies are quantized to this many levels per doubling, so that each fits in a byte.
_STEPS_PER_DOUBLING = 6
# An odd number with well-mixed bits: 2 ** 64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_REPORTS = "shard int, bucket int, fingerprints binary, counts binary"
_REPLIES = "shard int, bucket int, frequencies binary"
_ROWS = "doc_id bigint, text_hash bigint, size bigint, signature string, columns array<bigint>"


def build_incidence_rows(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the shingle set ``size`` for each row of ``docs``.

    A document with enough shared shingles to possibly reach ``threshold`` also gets those
    ``columns``, rarest first, and a ``signature``. Documents with the same signature link with each
    other and have the same overlap with every other document. They are either exact duplicates or
    differ only in shingles that occur in no other document.
    """
    (total_bytes,) = docs.selectExpr(
        f"sum(coalesce(octet_length(text), 0) + {_BYTES_PER_DOCUMENT}L)"
    ).first()
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_shards = max(math.ceil((total_bytes or 0) / SHARD_BYTES), parallelism)
    n_partitions = min(n_shards, get_shuffle_partitions(docs.sparkSession))

    def count_columns(shard: pa.Table) -> pa.Table:
        return _shard_column_counts(
            shard, _IncidenceMatrix.of(shard, shingle_words), n_shards
        )

    def build_rows(shard: pa.Table, frequency_table: pa.Table) -> pa.Table:
        frequencies = unpack_binary(
            frequency_table.sort_by("bucket")["frequencies"], np.uint8
        )
        return _rows(
            shard, _IncidenceMatrix.of(shard, shingle_words), frequencies, threshold
        )

    # Both consumers of this DataFrame reuse the same shuffle files.
    shards_df = docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id",
        "text",
        f"CAST(pmod(xxhash64(doc_id, text), {n_shards}) AS INT) AS shard",
    ).repartitionById(n_partitions, "shard")
    frequencies_df = (
        shards_df.groupBy("shard")
        .applyInArrow(count_columns, _REPORTS)
        .repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(_frequency_levels, _REPLIES)
        .repartitionById(n_partitions, "shard")
    )
    hashed_df = shards_df.selectExpr(
        "shard AS shard", "doc_id", "text", "xxhash64(text) AS text_hash"
    )
    return (
        hashed_df.groupBy("shard")
        .cogroup(frequencies_df.groupBy("shard"))
        .applyInArrow(build_rows, _ROWS)
    )


@dataclass(frozen=True)
class _IncidenceMatrix:
    """One shard's submatrix: sorted ``columns``, entry ``counts`` per column, and their ``rows``."""

    columns: np.ndarray
    counts: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, shard: pa.Table, shingle_words: int) -> _IncidenceMatrix:
        hashes, doc_indices = _hash_shingles(
            shard["text"].combine_chunks(), shingle_words
        )
        order = np.argsort(hashes)
        hashes = hashes[order]
        is_run_start = run_start_mask(hashes)
        column_indices, rows = distinct_pairs(
            np.cumsum(is_run_start) - 1, doc_indices[order]
        )
        return cls(hashes[is_run_start], np.bincount(column_indices), rows)


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every shingle and the index of the text it came from."""
    words = split_words(texts, WHITE_SPACE)
    vocabulary = words.vocabulary.view(pa.binary()).to_pylist()
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
    # Zero-pad each text so that one shorter than the shingle width still yields a shingle.
    padded = np.insert(word_hashes[words.codes], np.repeat(words.bounds[1:], width), 0)
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes *= _MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
        hashes += padded[offset : offset + len(hashes)]

    n_shingles = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    starts = concat_ranges(lengths_to_offsets(words.counts + width)[:-1], n_shingles)
    return hashes[starts], np.repeat(np.arange(len(texts), dtype=np.int32), n_shingles)


def _shard_column_counts(
    shard: pa.Table, matrix: _IncidenceMatrix, n_buckets: int
) -> pa.Table:
    """Pack column counts, using a hash's high 32 bits for the bucket and the rest as fingerprint.

    Columns with the same bucket and fingerprint are counted together. Such collisions can only
    overestimate frequencies, which adds a little work downstream but never drops a link.
    """
    buckets = (matrix.columns >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
    run_starts, lengths = find_runs(buckets)
    counts = np.minimum(matrix.counts, np.iinfo(np.uint16).max).astype(np.uint16)
    return pa.table(
        {
            "shard": pa.repeat(shard["shard"][0], len(run_starts)),
            "bucket": buckets[run_starts].astype(np.int32),
            "fingerprints": pack_binary(
                matrix.columns.astype(np.uint32), lengths_to_offsets(lengths)
            ),
            "counts": pack_binary(counts, lengths_to_offsets(lengths)),
        }
    )


def _frequency_levels(reports: pa.Table) -> pa.Table:
    """Return each reported column's log-quantized document frequency; 0 means one document."""
    _, column_indices = np.unique(
        unpack_binary(reports["fingerprints"], np.uint32), return_inverse=True
    )
    totals = np.bincount(column_indices, unpack_binary(reports["counts"], np.uint16))
    levels = np.minimum(np.log2(totals) * _STEPS_PER_DOUBLING, 255).astype(np.uint8)
    lengths = (
        pc.binary_length(reports["counts"]).to_numpy() // np.dtype(np.uint16).itemsize
    )
    frequencies = pack_binary(levels[column_indices], lengths_to_offsets(lengths))
    return reports.select(["shard", "bucket"]).append_column("frequencies", frequencies)


def _rows(
    shard: pa.Table,
    matrix: _IncidenceMatrix,
    frequencies: np.ndarray,
    threshold: Fraction,
) -> pa.Table:
    rows, (numerator, denominator) = matrix.rows, threshold.as_integer_ratio()
    columns = np.repeat(matrix.columns.view(np.int64), matrix.counts)
    frequencies = np.repeat(frequencies, matrix.counts)
    is_shared = frequencies > 0
    sizes = np.bincount(rows, minlength=len(shard))
    n_shared = np.bincount(rows[is_shared], minlength=len(shard))
    n_shared[n_shared * denominator < sizes * numerator] = 0

    # Rows with equal size and shared columns get one signature only if that overlap links them.
    unique_column = np.zeros(len(shard), np.int64)
    unique_column[rows[~is_shared]] = columns[~is_shared]
    unique_column[n_shared * denominator >= (2 * sizes - n_shared) * numerator] = 0
    signature_fields = np.column_stack([sizes, unique_column])

    retained = np.flatnonzero(is_shared & (n_shared > 0)[rows])
    columns = columns[retained[np.lexsort((frequencies[retained], rows[retained]))]]
    offsets = lengths_to_offsets(n_shared)
    signatures = [
        (
            xxhash.xxh3_128_hexdigest(np.append(columns[start:end], fields))
            if start < end
            else None
        )
        for (start, end), fields in zip(pairwise(offsets.tolist()), signature_fields)
    ]
    return pa.table(
        {
            "doc_id": shard["doc_id"],
            "text_hash": shard["text_hash"],
            "size": sizes,
            "signature": pa.array(signatures, pa.string()),
            "columns": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), columns),
        }
    )
