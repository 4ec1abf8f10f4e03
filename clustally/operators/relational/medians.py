"""Exact medians of groups of any size.

Spark's exact ``median`` holds a whole group in one task. Here each group has a *bracket*, a value
range known to contain its median. Histograms narrow an oversized bracket by a factor of a few
thousand per pass, and values are only sorted once their bracket is small enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from clustally.functions.numbers import is_finite
from clustally.operators.relational.grouping import summarize
from clustally.operators.relational.skew import skew_join
from clustally.workspace import materialize

MAX_SORTED_VALUES = 100_000
HISTOGRAM_BINS = 4096


def summarize_with_median(
    df: DataFrame, key: str, value: str, /, **measures: str
) -> DataFrame:
    """Like ``summarize``, plus the exact ``median`` of the finite numbers in column ``value``."""
    df = df.selectExpr("*", f"IF({is_finite(value)}, {value}, NULL) AS _value")
    group_stats = materialize(
        summarize(
            df,
            key,
            **measures,
            _n="count(_value)",
            _lo="min(_value)",
            _hi="max(_value)",
        )
    )
    values = df.selectExpr(key, "_value AS value")
    # The two middle values, which coincide in a group of odd size, are at the positions
    # lower_rank and upper_rank among the n_inside values from lo to hi.
    brackets = group_stats.selectExpr(
        key,
        "_n AS n_values",
        "_n AS n_inside",
        "(_n + 1) DIV 2 AS lower_rank",
        "_n DIV 2 + 1 AS upper_rank",
        "_lo AS lo",
        "_hi AS hi",
        "_lo <=> _hi AS settled",
    )
    is_oversized = f"NOT settled AND n_inside > {MAX_SORTED_VALUES}"
    while not brackets.filter(is_oversized).isEmpty():
        narrowed = _narrow_brackets(
            _filter_to_brackets(values, brackets, key, is_oversized), key
        )
        brackets = materialize(
            brackets.filter(f"NOT ({is_oversized})").unionByName(narrowed)
        )

    sorted_values = summarize(
        _filter_to_brackets(values, brackets, key, "NOT settled"),
        key,
        inside="sort_array(collect_list(value))",
    )
    medians = brackets.join(sorted_values, key, "left").selectExpr(
        key,
        """(coalesce(get(inside, try_cast(lower_rank - 1 AS INT)), lo)
            + coalesce(get(inside, try_cast(upper_rank - 1 AS INT)), hi)) / 2 AS median""",
    )
    return group_stats.join(medians, key).select(key, *measures, "median")


def _filter_to_brackets(
    values: DataFrame, brackets: DataFrame, key: str, condition: str
) -> DataFrame:
    joined = skew_join(values, brackets, [key], weight="n_values")
    return joined.filter(f"{condition} AND value >= lo AND value <= hi")


def _narrow_brackets(inside: DataFrame, key: str) -> DataFrame:
    """Narrow each bracket to the histogram bin that contains the median.

    If the two middle values fall in different bins, they are the maximum of one and the minimum of
    the next, and the bracket is marked ``settled``.
    """
    bins = summarize(
        inside,
        key,
        "n_values",
        "lower_rank",
        "upper_rank",
        f"floor(IF(value = hi, 1D, (value - lo) / (hi - lo)) * {HISTOGRAM_BINS}) AS bin",
        n="count(*)",
        bottom="min(value)",
        top="max(value)",
    )
    median_bins = bins.selectExpr(
        "*", f"sum(n) OVER (PARTITION BY {key} ORDER BY bin) - n AS n_below"
    ).filter("n_below < upper_rank AND n_below + n >= lower_rank")
    return summarize(
        median_bins,
        key,
        "n_values",
        n_inside="sum(n)",
        lower_rank="max(lower_rank - n_below)",
        upper_rank="max(upper_rank - n_below)",
        lo="IF(count(*) = 2, min(top), min(bottom))",
        hi="IF(count(*) = 2, max(bottom), max(top))",
        settled="count(*) = 2 OR min(bottom) = max(top)",
    )
