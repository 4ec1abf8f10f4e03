"""Validation and filtering of points. All other point operators expect valid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clustally.arguments import require_integers
from clustally.functions.vectors import is_valid_point
from clustally.operators.relational.grouping import summarize

IS_LABELLED = "cluster_id >= 0"

_VALID_POINT_LENGTH = f"IF({is_valid_point('point')}, size(point), NULL)"


def usable_points(points: DataFrame, dims: int, strict: bool = False) -> DataFrame:
    """Keep points of exactly ``dims`` finite numbers. With ``strict``, others raise an error."""
    require_integers(1, dims=dims)
    is_valid = is_valid_point("point", dims)
    if strict:
        message = f"concat_ws(' ', 'not {dims} finite numbers:', CAST(point AS STRING))"
        is_valid = f"IF({is_valid}, true, raise_error({message}))"
    return points.filter(is_valid)


def filter_valid_labelled_points(points: DataFrame, dims: int) -> DataFrame:
    """Keep valid points that have a label; null and negative labels mean unlabelled."""
    return usable_points(points.filter(IS_LABELLED), dims)


def infer_set_dimensions(points: DataFrame) -> DataFrame:
    """Return ``set_id, n_dims, n_points``: the modal dimension of valid points and its count."""
    dim_counts = summarize(
        points, "set_id", f"{_VALID_POINT_LENGTH} AS dims", n="count(*)"
    )
    return summarize(
        dim_counts,
        "set_id",
        n_dims=_at_modal_dimension("dims"),
        n_points=f"coalesce({_at_modal_dimension('n')}, 0)",
    )


def audit_clusterings(points: DataFrame) -> DataFrame:
    """For each ``set_id``, count the data quality issues that would break or bias a silhouette run.

    Every row is in exactly one category: invalid point, wrong dimension, unlabelled or usable.
    """
    label_expr = f"IF({IS_LABELLED}, cluster_id, NULL) AS label"
    label_counts = summarize(
        points, "set_id", f"{_VALID_POINT_LENGTH} AS dims", label_expr, n="count(*)"
    )
    dim_counts = summarize(
        label_counts,
        "set_id",
        "dims",
        n="sum(n)",
        n_labelled="sum(IF(label IS NULL, 0, n))",
        n_labels="count(label)",
        n_gaps="max(label) + 1L - count(label)",
    )

    def modal_count_expr(column: str) -> str:
        return f"coalesce({_at_modal_dimension(column)}, 0)"

    audit = summarize(
        dim_counts,
        "set_id",
        n_rows="sum(n)",
        n_dims=_at_modal_dimension("dims"),
        n_bad_points="sum(IF(dims IS NULL, n, 0))",
        n_wrong_dims=f"sum(IF(dims IS NULL, 0, n)) - {modal_count_expr('n')}",
        n_unlabelled=modal_count_expr("n - n_labelled"),
        n_usable=modal_count_expr("n_labelled"),
        n_clusters=modal_count_expr("n_labels"),
        n_gaps=modal_count_expr("n_gaps"),
    )
    return audit.selectExpr(
        "*", "n_usable = n_rows AND n_gaps = 0 AND n_clusters >= 2 AS passes"
    )


def _at_modal_dimension(column: str) -> str:
    """Return SQL for ``column`` at the ``dims`` with the highest ``n``, the smallest on a tie."""
    return f"max_by({column}, struct(n, -dims)) FILTER (WHERE dims IS NOT NULL)"
