"""Skew-resistant many-to-one joins.

Spark's adaptive skew handling does not apply when one side of a join comes directly from an
aggregation, as is usual here: reviews are joined to user means, and words to document counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, pmod

from clustally.functions.names import quote_columns
from clustally.operators.relational.grouping import summarize
from clustally.workspace import cached, materialize

# Minimum row count for a key to be considered hot.
HOT_ROWS = 50_000
# At most this many keys are treated as hot; each of the others has under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
# A table with this many keys and a few numeric columns takes tens of megabytes.
MAX_BROADCAST_KEYS = 500_000
# Broadcast threshold for tables whose size has been measured.
MAX_BROADCAST_BYTES = 32 << 20
# Per-row overhead of a broadcast table, in addition to its values.
_ROW_OVERHEAD_BYTES = 32
# When counts are unavailable, hot keys are detected from a sample with this many rows of each.
_SAMPLED_ROWS_PER_HOT_KEY = 100


def select_hot_keys(
    key_stats: DataFrame, weight: str, limit: int | None = None
) -> DataFrame:
    """Return up to ``limit`` rows of a per-key table whose ``weight`` is at least ``HOT_ROWS``."""
    hot_df = key_stats.filter(f"{weight} >= {HOT_ROWS}")
    return hot_df.orderBy(expr(f"-{weight}")).limit(limit or MAX_HOT_KEYS)


def detect_hot_keys(
    df: DataFrame, keys: Sequence[str], limit: int | None = None
) -> DataFrame:
    """Return up to ``limit`` hot keys, estimated from a small sample of ``df``."""
    return _estimate_hot_key_sizes(df, keys, limit).drop("_size")


def salt_bucket_count_expr(weight: str) -> str:
    """Return SQL for the number of salt buckets a key with ``weight`` rows needs to avoid skew."""
    return f"CAST(greatest(ceil({weight} / {HOT_ROWS}), 1) AS INT)"


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast. This triggers a full scan."""
    row_expr = f"CAST(struct({', '.join(quote_columns(df.columns))}) AS STRING)"
    (size_bytes,) = df.selectExpr(
        f"sum(octet_length({row_expr}) + {_ROW_OVERHEAD_BYTES})"
    ).first()
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if it is small enough."""
    df = materialize(df)
    return broadcast(df) if fits_broadcast(df) else df


def split_hot_cold(
    lookup_df: DataFrame, key: str, weight: str
) -> tuple[DataFrame, DataFrame]:
    """Split a narrow, materialized lookup table into hot entries to broadcast and cold entries.

    An entry is hot if its share of the total weight is at least its share of the broadcast size
    limit. The weight shares sum to one, so the hot entries fit regardless of the table's size.
    """
    (total_weight,) = lookup_df.selectExpr(f"coalesce(sum({weight}), 0)").first()
    row_bytes = f"(octet_length({key}) + {_ROW_OVERHEAD_BYTES})"
    is_hot = f"{weight} * {MAX_BROADCAST_BYTES}D >= {row_bytes} * {total_weight}D"
    return lookup_df.filter(is_hot), lookup_df.filter(f"NOT ({is_hot})")


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    weight: str | None = None,
    max_hot_keys: int | None = None,
) -> DataFrame:
    """Left-join ``df`` to ``lookup_df``, which has one row per key.

    The entries for a bounded number of hot keys are broadcast. Their rows need nothing from the
    shuffle join that handles the other keys, so they pass through it with synthetic join keys that
    spread them across tasks. The choice of hot keys affects only performance, never the result.

    ``weight`` names the column of ``lookup_df`` with each key's row count; without it, counts are
    estimated from a sample. Keys must not be null, and the last one must be a string or a number.
    """
    value_columns = [column for column in lookup_df.columns if column not in keys]
    # Both uses of the lookup table share filters and columns, so Spark computes it only once.
    lookup_df = lookup_df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    value_struct = f"struct({', '.join(value_columns)})"
    if weight is not None:
        hot_df = select_hot_keys(lookup_df, weight, max_hot_keys)
    else:
        hot_keys = detect_hot_keys(df, keys, max_hot_keys)
        hot_df = lookup_df.join(broadcast(hot_keys), list(keys), "left_semi")

    *leading_keys, last_key = keys
    synthetic_key = f"CAST(spark_partition_id() AS {lookup_df.schema[last_key].dataType.simpleString()})"
    routed = df.join(
        broadcast(hot_df.selectExpr(*keys, f"{value_struct} AS _hot")),
        list(keys),
        "left",
    ).selectExpr("*", f"IF(_hot IS NULL, {last_key}, {synthetic_key}) AS _route")
    entries = lookup_df.selectExpr(
        *leading_keys, f"{last_key} AS _route", f"{value_struct} AS _entry"
    )
    return routed.join(entries, [*leading_keys, "_route"], "left").selectExpr(
        *quote_columns(df.columns),
        *(f"coalesce(_hot, _entry).{column} AS {column}" for column in value_columns),
    )


def skew_join_stored(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Like :func:`skew_join`, but broadcast ``lookup_df`` if it fits. It should be cheap to reread."""
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), "left")
    return skew_join(df, lookup_df, keys, weight)


def skew_join_split(
    df: DataFrame, lookup_df: DataFrame, key: str, weight: str
) -> DataFrame:
    """Like :func:`skew_join_stored`, for a ``df`` that is cheap to read twice.

    If the lookup table is too large to broadcast, its most used entries are still broadcast, so
    only the rows with other keys are shuffled.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), key, "left")
    hot_df, cold_df = split_hot_cold(lookup_df, key, weight)
    unmatched_df = df.join(broadcast(hot_df), key, "left_anti")
    return df.join(broadcast(hot_df), key).unionByName(
        skew_join(unmatched_df, cold_df, [key], weight)
    )


class RepeatedJoin:
    """Joins the distinct rows ``df`` to successive lookup tables without reshuffling ``df``.

    Each table has one entry for each of the ``n_keys`` keys and is broadcast if there are few keys.
    Otherwise ``df`` is partitioned, sorted and cached until the context manager exits. Hot keys are
    salted in proportion to their row counts, and their entries are replicated to every salt bucket.
    """

    def __init__(self, df: DataFrame, key: str, n_keys: int) -> None:
        self._rows = df
        self._key = key
        self._n_keys = n_keys
        self._cleanup = ExitStack()

    def __enter__(self) -> RepeatedJoin:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._cleanup.close()

    def join(self, lookup_df: DataFrame, *columns: str) -> DataFrame:
        """Inner-join the rows to ``lookup_df``, adding its ``columns``."""
        entries = lookup_df.select(self._key, *columns)
        if self._n_keys <= MAX_BROADCAST_KEYS:
            return self._rows.join(broadcast(entries), self._key)
        replicated = self._with_lanes(entries).selectExpr(
            *entries.columns, "explode(sequence(0, _lanes - 1)) AS _lane"
        )
        return self._placed.join(replicated.hint("merge"), [self._key, "_lane"]).drop(
            "_lane"
        )

    def _with_lanes(self, df: DataFrame) -> DataFrame:
        return df.join(broadcast(self._hot_lanes), self._key, "left").fillna(
            {"_lanes": 1}
        )

    @cached_property
    def _hot_lanes(self) -> DataFrame:
        hot_keys = _estimate_hot_key_sizes(self._rows, [self._key])
        return materialize(
            hot_keys.selectExpr(
                self._key, f"{salt_bucket_count_expr('_size')} AS _lanes"
            )
        )

    @cached_property
    def _placed(self) -> DataFrame:
        salt = pmod(F.hash(*self._rows.columns), "_lanes")
        salted = self._with_lanes(self._rows).withColumn("_lane", salt).drop("_lanes")
        partitioned = salted.repartition(self._key, "_lane").sortWithinPartitions(
            self._key, "_lane"
        )
        # Spark only uses a cache's layout in plans created after the cache is populated.
        self._cleanup.enter_context(cached(partitioned)).count()
        return partitioned


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all cores. Spark would size tasks by bytes, not compute cost."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def ensure_min_partitions(df: DataFrame, partitions: int | None) -> DataFrame:
    """Repartition ``df`` into ``partitions`` partitions if it currently has fewer."""
    needs_repartition = (
        partitions is not None and df.rdd.getNumPartitions() < partitions
    )
    return df.repartition(partitions) if needs_repartition else df


def _estimate_hot_key_sizes(
    df: DataFrame, keys: Sequence[str], limit: int | None = None
) -> DataFrame:
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / HOT_ROWS)
    sample = df.select(*keys).sample(fraction, seed=0)
    return select_hot_keys(
        summarize(sample, *keys, _size=f"count(*) / {fraction}D"), "_size", limit
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, with a minimum of one per core."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, spark.sparkContext.defaultParallelism)
