"""Row-level helper functions.

Except for :mod:`~clustally.functions.matrices`, these functions take and return Spark SQL
expression strings. They can be nested and passed to ``selectExpr``, ``where`` or ``F.expr``.
"""
