"""Format validation of review files before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clustally.operators.relational.grouping import summarize
from clustally.sources.formats import BAD_RATING, TOO_FEW_FIELDS, parse_reviews


def audit_review_files(lines: DataFrame) -> DataFrame:
    """Count the malformed and anomalous lines per file in a ``file_name, line`` table.

    ``passes`` indicates whether a strict load would accept the file.
    """

    def count_if_expr(condition: str) -> str:
        return f"sum(IF({condition}, copies, 0))"

    distinct_lines = summarize(lines, "file_name", "line", copies="count(*)")
    return summarize(
        parse_reviews(distinct_lines),
        "file_name",
        n_lines="sum(copies)",
        n_short=count_if_expr(f"reason = '{TOO_FEW_FIELDS}'"),
        n_bad_rating=count_if_expr(f"reason = '{BAD_RATING}'"),
        n_off_scale=count_if_expr("reason IS NULL AND rating NOT IN (1, 2, 3, 4, 5)"),
        n_empty_id=count_if_expr(
            "reason IS NULL AND (product_id = '' OR user_id = '')"
        ),
        n_odd_width=count_if_expr("reason IS NULL AND n_fields != 4"),
        n_repeats="sum(copies - 1)",
        passes="bool_and(reason IS NULL)",
    )
