"""Reference DuckDB SQL for testing the file queries."""

from clustally.plans import words_sql
from clustally.plans.points_sql import is_valid_point
from clustally.plans.reviews_sql import ranking

_SPACE = r"[ \t\n\v\f\r]*"
_DECIMAL = rf"{_SPACE}[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?{_SPACE}"
_INTEGER = rf"{_SPACE}[+-]?[0-9]+{_SPACE}"


def _parse_decimal(text: str) -> str:
    value = f"try_cast({text} AS DOUBLE)"
    is_valid = f"regexp_full_match({text}, '{_DECIMAL}') AND isfinite({value})"
    return f"CASE WHEN {is_valid} THEN {value} END"


def _parse_integer(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{_INTEGER}') THEN try_cast({text} AS BIGINT) END"


def _filter_to_modal_dimension(points_query: str) -> str:
    return f"""
WITH well_formed AS (FROM ({points_query}) WHERE {is_valid_point("point", "len(point)")})
SELECT * FROM well_formed WHERE len(point) = (
    SELECT len(point) AS dims FROM well_formed
    GROUP BY dims ORDER BY count(*) DESC, dims LIMIT 1)"""


PARSED_REVIEWS = f"""parsed AS (
    SELECT file_name, raw_line, len(f) AS n_fields, f[1] AS product_id, f[2] AS user_id,
           {_parse_decimal("f[3]")} AS rating, {_parse_integer("f[4]")} AS ts
    FROM (SELECT *, split(raw_line, ',') AS f FROM review_lines)),
accepted AS (SELECT product_id, user_id, rating, ts FROM parsed WHERE rating IS NOT NULL)"""

RANK_PRODUCTS_FROM_FILES = f"WITH {PARSED_REVIEWS} {ranking('accepted', 10)}"

WORD_STATS_FROM_FILES = words_sql.CORPUS_STATS

INGEST_REVIEWS = READ_REVIEWS = f"WITH {PARSED_REVIEWS} SELECT * FROM accepted"

INGEST_POINTS = READ_POINTS = _filter_to_modal_dimension(
    f"""SELECT list_transform(split(regexp_replace(raw_line, '^{_SPACE}|{_SPACE}$', '', 'g'), ' '),
                              lambda field: {_parse_decimal("field")}) AS point
        FROM point_lines"""
)

PLOT_POINTS_FROM_FILES = f"""
WITH plane AS (SELECT point[1] AS x, point[2] AS y FROM ({INGEST_POINTS}) WHERE len(point) > 1),
extent AS (SELECT min(x) AS x0, max(x) - x0 AS dx, min(y) AS y0, max(y) - y0 AS dy FROM plane)
SELECT x_bin, y_bin, x0 + (x_bin + 0.5) * dx / 64 AS x_mid, y0 + (y_bin + 0.5) * dy / 64 AS y_mid,
       count(*) AS n
FROM (SELECT *, CAST(IF(dx = 0, 0, least(floor(64 * (x - x0) / dx), 63)) AS INT) AS x_bin,
                CAST(IF(dy = 0, 0, least(floor(64 * (y - y0) / dy), 63)) AS INT) AS y_bin
      FROM plane, extent)
GROUP BY ALL"""

INGEST_CLUSTERED_POINTS = READ_CLUSTERED_POINTS = _filter_to_modal_dimension(
    f"""SELECT list_transform(f[:-2], lambda field: {_parse_decimal("field")}) AS point,
               try_cast({_parse_integer("f[-1]")} AS INT) AS cluster_id
        FROM (SELECT split(raw_line, ',') AS f FROM pickup_lines) WHERE cluster_id IN (0, 1, 2)"""
)

AUDIT_REVIEW_FILES = f"""
WITH {PARSED_REVIEWS}
SELECT file_name, count(*) AS n_lines, count(*) FILTER (n_fields < 3) AS n_short,
       count(*) FILTER (n_fields >= 3 AND rating IS NULL) AS n_bad_rating,
       count(rating) FILTER (rating NOT IN (1, 2, 3, 4, 5)) AS n_off_scale,
       count(rating) FILTER ('' IN (product_id, user_id)) AS n_empty_id,
       count(rating) FILTER (n_fields != 4) AS n_odd_width,
       count(*) - count(DISTINCT raw_line) AS n_repeats, count(rating) = count(*) AS passes
FROM parsed GROUP BY file_name"""
