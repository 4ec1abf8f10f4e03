"""Top-N queries, ranks and running totals that never sort a whole group in one task.

An ``order`` is a list of expressions that sort ascending; negate a number to sort it descending.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clustally.arguments import require_integers
from clustally.functions.names import quote_columns
from clustally.operators.relational.grouping import summarize
from clustally.operators.relational.skew import skew_join
from clustally.workspace import materialize

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def top_n_rows(df: DataFrame, order: Sequence[str], top: int) -> DataFrame:
    """Return the first ``top`` rows with their 1-based row number as ``place``."""
    require_integers(0, top=top)
    columns = ", ".join(quote_columns(df.columns))
    sorted_rows = f"sort_array(collect_list(struct({', '.join(order)}, struct({columns}) AS _row)))"
    return (
        df.orderBy(*map(expr, order))
        .limit(top)
        .selectExpr(f"posexplode({sorted_rows}) AS (position, entry)")
        .selectExpr("position + 1 AS place", "entry._row.*")
    )


def top_n_per_group(
    df: DataFrame, group: str, order: Sequence[str], top: int
) -> DataFrame:
    """Return the first ``top`` rows of each group with their 1-based row number as ``place``.

    Each task emits only its local top rows per group. Spark applies this optimization itself up to
    the window group limit threshold; larger limits are applied explicitly.
    """
    require_integers(0, top=top)

    def rank_and_limit(candidates: DataFrame, partition_by: str) -> DataFrame:
        row_number = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {', '.join(order)})"
        return candidates.selectExpr("*", f"{row_number} AS place").filter(
            f"place <= {top}"
        )

    if top > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        by_task = df.selectExpr("*", "spark_partition_id() AS _task")
        df = rank_and_limit(by_task, f"{group}, _task").drop("_task", "place")
    return rank_and_limit(df, group)


def with_prefix_sums(
    df: DataFrame, order: Sequence[str], group: str | None = None, /, **amounts: str
) -> DataFrame:
    """Add exclusive prefix sums of ``amounts``, per group or over the whole table.

    Each ``name=expression`` gives a column ``name``, and ``all_<name>`` with the group's total.
    Rows are range-partitioned by the sort keys. Each partition computes local sums and adds the
    totals of the preceding partitions. ``order`` must have no ties within a group.
    """
    sort_keys = [group, *order] if group else order
    # Range boundaries are sampled, so materialize the partitions before they are read twice.
    partitioned = materialize(
        df.repartitionByRange(*map(expr, sort_keys)).selectExpr(
            "*", f"{group or 'true'} AS _group", "spark_partition_id() AS _range"
        )
    )
    partition_totals = summarize(
        partitioned, "_group", "_range", **{n: f"sum({a})" for n, a in amounts.items()}
    )
    offset_window = (
        f"OVER (PARTITION BY _group ORDER BY _range {_PRECEDING_ROWS_FRAME})"
    )
    offsets = partition_totals.selectExpr(
        "_group",
        "_range",
        *(f"sum({name}) {offset_window} AS _carried_{name}" for name in amounts),
        *(f"sum({name}) OVER (PARTITION BY _group) AS all_{name}" for name in amounts),
    )
    local_window = f"OVER (PARTITION BY _group, _range ORDER BY {', '.join(order)} {_PRECEDING_ROWS_FRAME})"
    return partitioned.join(offsets, ["_group", "_range"]).selectExpr(
        *quote_columns(df.columns),
        *(
            f"coalesce(_carried_{name}, 0) + coalesce(sum({amount}) {local_window}, 0) AS {name}"
            for name, amount in amounts.items()
        ),
        *(f"all_{name}" for name in amounts),
    )


def with_ranks(df: DataFrame, /, **scores: str) -> DataFrame:
    """Add a rank for each ``name=score_column``: 1 plus the number of rows with a higher score.

    Only distinct scores are sorted, so ties add no sorting cost. ``df`` is read several times and
    should be cheap to read or materialized.
    """
    return _with_ranks(df, scores, "n_greater + 1")


def with_mean_ranks(df: DataFrame, /, **scores: str) -> DataFrame:
    """Like :func:`with_ranks`, but tied rows get the average of the ranks they span."""
    return _with_ranks(df, scores, "n_greater + (n_tied + 1) / 2")


def _with_ranks(df: DataFrame, scores: Mapping[str, str], rank_expr: str) -> DataFrame:
    stack_args = ", ".join(f"'{name}', {score}" for name, score in scores.items())
    stacked = df.selectExpr(f"stack({len(scores)}, {stack_args}) AS (measure, score)")
    score_counts = summarize(stacked, "measure", "score", n_tied="count(*)")
    ranks = materialize(
        with_prefix_sums(score_counts, ["-score"], "measure", n_greater="n_tied")
    )
    for name, score in scores.items():
        lookup_df = ranks.filter(f"measure = '{name}'").selectExpr(
            f"score AS {score}", "n_tied AS _tied", f"{rank_expr} AS {name}"
        )
        df = skew_join(df, lookup_df, [score], weight="_tied").drop("_tied")
    return df
