"""Grouped aggregates written as ``name="expression"``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clustally.arguments import require_optional_integers


def summarize(df: DataFrame, /, *keys: str, **measures: str) -> DataFrame:
    """Group by the expressions ``keys`` and compute the named aggregate expressions."""
    aggregates = [expr(f"{measure} AS {name}") for name, measure in measures.items()]
    return df.groupBy(*map(expr, keys)).agg(*aggregates)


def summarize_salted(
    df: DataFrame, key: str, salt_buckets: int | None, /, **measures: tuple[str, str]
) -> DataFrame:
    """Aggregate by ``key``, pre-aggregating within ``salt_buckets`` buckets if given.

    A measure is ``(function, expression)``, where the function can merge its own partial results,
    like ``sum``, ``min`` and ``max``. Map-side aggregation already reduces a hot key to one row per
    input task; salting distributes those rows too, at the cost of a second shuffle.
    """
    require_optional_integers(1, salt_buckets=salt_buckets)
    partial_aggs = {
        name: f"{function}({value})" for name, (function, value) in measures.items()
    }
    if salt_buckets is None:
        return summarize(df, key, **partial_aggs)
    salted = df.selectExpr("*", f"spark_partition_id() % {salt_buckets} AS _bucket")
    final_aggs = {
        name: f"{function}({name})" for name, (function, _) in measures.items()
    }
    return summarize(
        summarize(salted, key, "_bucket", **partial_aggs), key, **final_aggs
    )


def get_latest_records(df: DataFrame, *keys: str) -> DataFrame:
    """Return the row with the highest ``version`` for each key."""
    value_columns = [column for column in df.columns if column not in keys]
    latest_exprs = {column: f"max_by({column}, version)" for column in value_columns}
    return summarize(df, *keys, **latest_exprs).select(*df.columns)
