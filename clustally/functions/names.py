"""Column name quoting for SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable


def quote_columns(columns: Iterable[str]) -> list[str]:
    """Quote column names as SQL identifiers, escaping any embedded backticks."""
    return [f"`{column.replace('`', '``')}`" for column in columns]
