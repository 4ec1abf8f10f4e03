"""Hash-bucketed table layout for looking up a small set of keys without a full scan.

Rows are sorted by a fine-grained hash bucket of their key. Parquet stores min/max statistics for
each page, so filtering on a few buckets skips nearly all pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from clustally.operators.relational.skew import fits_broadcast
from clustally.workspace import collect_at_most, create_local_df

N_BUCKETS = 1 << 24
# Above this many keys, the bucket filter skips too few pages to be worthwhile.
MAX_FILTERED_KEYS = 5000


def bucket_by_key(df: DataFrame, key: str) -> DataFrame:
    """Add a ``bucket`` column hashed from ``key``, then range-partition and sort by it."""
    bucketed = df.withColumn("bucket", expr(_bucket(key)))
    return bucketed.repartitionByRange("bucket").sortWithinPartitions("bucket")


class KeyFilter:
    """Filter tables to the ``key`` values in ``df``, which should be stored or materialized."""

    def __init__(self, df: DataFrame, key: str) -> None:
        self._key = key
        self._in_buckets = "true"
        keys = df.select(key)
        key_rows = collect_at_most(
            keys.selectExpr(key, _bucket(key)).distinct(), MAX_FILTERED_KEYS
        )
        if key_rows is not None:
            self._in_buckets = (
                f"bucket IN ({', '.join(str(row[1]) for row in key_rows) or 'NULL'})"
            )
            keys = create_local_df(
                df.sparkSession, [row[:1] for row in key_rows], keys.schema
            )
        can_broadcast = key_rows is not None or fits_broadcast(keys)
        self._keys = broadcast(keys) if can_broadcast else keys.distinct()

    def rows_of(self, table: DataFrame) -> DataFrame:
        """Return the rows with a matching key from a table laid out by :func:`bucket_by_key`."""
        return (
            table.filter(self._in_buckets)
            .join(self._keys, self._key, "left_semi")
            .drop("bucket")
        )


def _bucket(key: str) -> str:
    return f"CAST(pmod(xxhash64({key}), {N_BUCKETS}) AS INT)"
