"""Helpers for temporary columns and array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    sqrt,
    transform,
    zip_with,
)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is referenced repeatedly."""
    return transform(array(value), func)[0]


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an exclusive scan, such as prefix sums, over an integer array, starting from 0.

    Spark copies the ``aggregate`` accumulator at every step, so a growing accumulator takes
    quadratic time. Scanning in chunks of about sqrt(n) elements keeps the accumulators small.
    """

    def scan(chunk: Column, initial_value: Column) -> Column:
        def accumulate(acc: Column, value: Column) -> Column:
            return array_append(acc, combine(element_at(acc, -1), value))

        return F.slice(
            aggregate(chunk, array(initial_value), accumulate), 1, size(chunk)
        )

    def scan_in_chunks(values: Column) -> Column:
        chunk_size = ceil(sqrt(size(values) + 1)).cast("int")
        starts = sequence(lit(1), size(values) + 1, chunk_size)
        chunks = transform(starts, lambda start: F.slice(values, start, chunk_size))
        chunk_totals = transform(
            chunks, lambda chunk: aggregate(chunk, lit(0), combine)
        )
        return flatten(zip_with(chunks, scan(chunk_totals, lit(0)), scan))

    return evaluate_once(values, scan_in_chunks)
