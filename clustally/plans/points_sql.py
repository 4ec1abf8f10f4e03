"""Reference DuckDB SQL for testing the point queries."""


def is_valid_point(point: str, dims: int | str) -> str:
    """Build a SQL predicate that checks for a non-empty list of exactly ``dims`` finite numbers."""
    finite = f"list_filter({point}, lambda x: isfinite(x))"
    return f"coalesce(len({point}) = {dims} AND len({finite}) = {dims} AND {dims} > 0, false)"


def sq_distance(left: str, right: str) -> str:
    """Build a SQL expression for the squared Euclidean distance between two lists."""
    return f"list_sum(list_transform(list_zip({left}, {right}), lambda p: (p[1] - p[2]) ** 2))"


FEATURES = (
    f"features AS (SELECT * FROM feature_points WHERE {is_valid_point('point', 12)})"
)

VECTOR_PRODUCTS = f"""
WITH vectors AS (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS x
    FROM embeddings WHERE {is_valid_point("embedding", 64)}),
products AS (
    SELECT vec_id, list_dot_product(x, y) AS dot, list_dot_product(x, x) AS sq_norm,
           {sq_distance("x", "y")} AS sq_dist
    FROM (SELECT *, first(x) OVER (ORDER BY vec_id) AS y FROM vectors))
SELECT vec_id, dot, sq_norm, sq_dist FROM embeddings LEFT JOIN products USING (vec_id)"""


def _bin(value: str) -> str:
    low = f"min({value}) OVER ()"
    high = f"max({value}) OVER ()"
    bin_index = f"least(floor(64 * ({value} - {low}) / ({high} - {low})), 63)"
    return f"CAST(CASE WHEN {high} = {low} THEN 0 ELSE {bin_index} END AS INT)"


POINT_DENSITY_GRID = f"""
WITH {FEATURES},
binned AS (SELECT {_bin("point[1]")} AS x_bin, {_bin("point[2]")} AS y_bin FROM features)
SELECT *, count(*) AS n FROM binned GROUP BY ALL"""

STANDARDIZE_POINTS = f"""
WITH {FEATURES},
coordinates AS (SELECT point_id, unnest(range(12)) AS dim, unnest(point) AS x FROM features)
SELECT point_id, CAST(dim AS INT) AS dim,
       CASE WHEN min(x) OVER axis = max(x) OVER axis THEN 0
            ELSE (x - avg(x) OVER axis) / stddev_pop(x) OVER axis END AS z
FROM coordinates WINDOW axis AS (PARTITION BY dim)"""
