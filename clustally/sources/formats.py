"""Parsers and I/O for four headerless text formats: documents, reviews, points, clustered points.

The ``parse_*`` functions add typed columns to a DataFrame of lines, plus a rejection ``reason``
that is null for valid lines. The ``read_*`` functions parse files and return only the valid rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clustally.arguments import require_optional_integers
from clustally.functions.numbers import (
    DECIMAL_CHARACTERS,
    contains_only,
    is_finite,
    parse_decimal,
    parse_integer,
)
from clustally.functions.vectors import is_valid_point
from clustally.sources.lines import read_lines

REVIEW_COLUMNS = ("product_id", "user_id", "rating", "ts")

TOO_FEW_FIELDS = "too few fields"
BAD_RATING = "rating is not a finite decimal number"
BAD_COORDINATE = "coordinate is not a finite decimal number"
BAD_CLUSTER = "cluster is not an integer in range"
WRONG_DIMENSION = "wrong number of coordinates"

_MAX_CLUSTER_ID = 2**31 - 1
_WHITE_SPACE = r"' \t\n\r\u000B\u000C'"


def parse_documents(lines: DataFrame) -> DataFrame:
    """Convert each line to a document with unchanged text, using ``line_id`` as ``doc_id``."""
    return lines.selectExpr(
        "line_id AS doc_id", "file_name", "line AS text", "length(line) AS n_chars"
    )


def parse_reviews(lines: DataFrame) -> DataFrame:
    """Parse ``product,user,rating[,timestamp]``.

    Quotes are treated as literal characters and IDs are kept verbatim. Only the rating must parse:
    a missing or malformed timestamp becomes null, and extra fields only count towards ``n_fields``.
    """
    typed = lines.selectExpr("*", "split(line, ',') AS _fields").selectExpr(
        *lines.columns,
        "size(_fields) AS n_fields",
        "get(_fields, 0) AS product_id",
        "get(_fields, 1) AS user_id",
        f"{parse_decimal('get(_fields, 2)')} AS rating",
        f"{parse_integer('get(_fields, 3)')} AS ts",
    )
    return typed.selectExpr(
        "*",
        f"""CASE WHEN n_fields < 3 THEN '{TOO_FEW_FIELDS}'
                 WHEN ({is_finite("rating")}) IS NOT TRUE THEN '{BAD_RATING}' END AS reason""",
    )


def parse_points(lines: DataFrame, dims: int | None = None) -> DataFrame:
    """Parse ``x1 ... xd``, delimited by single spaces.

    If ``dims`` is omitted, an extra pass infers it as the most common dimension among valid lines.
    """
    fields = f"split(btrim(line, {_WHITE_SPACE}), ' ')"
    is_numeric = contains_only("line", DECIMAL_CHARACTERS)
    point = f"IF({is_numeric}, try_cast({fields} AS ARRAY<DOUBLE>), NULL)"
    parsed = lines.selectExpr("*", f"{point} AS point").selectExpr(
        "*", f"IF({is_valid_point('point')}, NULL, '{BAD_COORDINATE}') AS reason"
    )
    return _reject_dimension_mismatches(parsed, dims)


def parse_clustered_points(
    lines: DataFrame, k: int | None = None, dims: int | None = None
) -> DataFrame:
    """Parse ``x1,...,xd,cluster``. The cluster ID is a non-negative integer, below ``k`` if given.

    If ``dims`` is omitted, an extra pass infers it as the most common dimension among valid lines.
    """
    require_optional_integers(1, k=k)
    max_cluster_id = _MAX_CLUSTER_ID if k is None else min(k - 1, _MAX_CLUSTER_ID)
    is_numeric = contains_only("line", f"{DECIMAL_CHARACTERS},")
    coordinates = "try_cast(slice(_fields, 1, size(_fields) - 1) AS ARRAY<DOUBLE>)"
    typed = lines.selectExpr("*", "split(line, ',') AS _fields").selectExpr(
        *lines.columns,
        f"IF({is_numeric}, {coordinates}, NULL) AS point",
        f"try_cast({parse_integer('element_at(_fields, -1)')} AS INT) AS cluster_id",
    )
    parsed = typed.selectExpr(
        "*",
        f"""CASE WHEN NOT contains(line, ',') THEN '{TOO_FEW_FIELDS}'
                 WHEN (cluster_id >= 0 AND cluster_id <= {max_cluster_id}) IS NOT TRUE
                 THEN '{BAD_CLUSTER}'
                 WHEN NOT {is_valid_point("point")} THEN '{BAD_COORDINATE}' END AS reason""",
    )
    return _reject_dimension_mismatches(parsed, dims)


def fail_on_rejected(parsed: DataFrame) -> DataFrame:
    """Fail the job on the first rejected line, reporting its reason, file name and content."""
    message = "concat('rejected line in ', file_name, ' (', reason, '): ', line)"
    return _filter_without_pushdown(
        parsed, f"IF(reason IS NULL, true, raise_error({message}))"
    )


def skip_rejected(parsed: DataFrame) -> DataFrame:
    """Filter out rejected lines."""
    return _filter_without_pushdown(parsed, "reason IS NULL")


def read_documents(
    spark: SparkSession, path: str, partitions: int | None = None
) -> DataFrame:
    """Read files with one document per line as ``doc_id, file_name, text, n_chars``."""
    return parse_documents(read_lines(spark, path, partitions))


def read_reviews(
    spark: SparkSession, path: str, partitions: int | None = None, strict: bool = True
) -> DataFrame:
    """Read review files as ``product_id, user_id, rating, ts``.

    Malformed lines fail the job if ``strict`` is true and are skipped otherwise.
    """
    return _select_accepted(
        parse_reviews(read_lines(spark, path, partitions)), REVIEW_COLUMNS, strict
    )


def read_points(
    spark: SparkSession,
    path: str,
    partitions: int | None = None,
    strict: bool = True,
    dims: int | None = None,
) -> DataFrame:
    """Read point files into a ``point`` column.

    Malformed lines fail the job if ``strict`` is true and are skipped otherwise.
    """
    return _select_accepted(
        parse_points(read_lines(spark, path, partitions), dims), ["point"], strict
    )


def read_clustered_points(
    spark: SparkSession,
    path: str,
    partitions: int | None = None,
    strict: bool = True,
    k: int | None = None,
    dims: int | None = None,
) -> DataFrame:
    """Read clustered point files as ``point, cluster_id``.

    Malformed lines fail the job if ``strict`` is true and are skipped otherwise.
    """
    parsed = parse_clustered_points(read_lines(spark, path, partitions), k, dims)
    return _select_accepted(parsed, ["point", "cluster_id"], strict)


def write_clustered_points(
    points: DataFrame, folder: str, label_col: str = "cluster_id"
) -> None:
    """Write the labeled points as ``x1,...,xd,cluster`` lines that round-trip losslessly."""
    line = f"concat_ws(',', CAST(point AS ARRAY<STRING>), CAST({label_col} AS STRING))"
    _filter_without_pushdown(points, f"{label_col} IS NOT NULL").selectExpr(
        line
    ).write.text(folder)


def _select_accepted(
    parsed: DataFrame, columns: Sequence[str], strict: bool
) -> DataFrame:
    return (fail_on_rejected(parsed) if strict else skip_rejected(parsed)).select(
        *columns
    )


def _filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter like ``where``, but evaluate the columns referenced by ``condition`` only once.

    Predicate pushdown inlines a projection's expressions into the filter, once per reference.
    Using ``explode`` to emit zero or one row keeps the predicate above the projection.
    """
    return df.selectExpr(
        "*", f"explode(IF({condition}, array(0), NULL)) AS _kept"
    ).drop("_kept")


def _reject_dimension_mismatches(parsed: DataFrame, dims: int | None) -> DataFrame:
    require_optional_integers(1, dims=dims)
    if dims is None:
        dim_counts = parsed.groupBy(
            expr("IF(reason IS NULL, size(point), 0) AS dims")
        ).count()
        most_common = dim_counts.orderBy(
            expr("dims = 0"), expr("-count"), "dims"
        ).first()
        dims = most_common.dims if most_common else 0
    reason = f"coalesce(reason, IF(size(point) = {dims}, NULL, '{WRONG_DIMENSION}'))"
    return parsed.withColumn("reason", expr(reason))
