"""Reference DuckDB SQL for testing the nearest-centre assignment query."""

from clustally.plans.points_sql import FEATURES, sq_distance, is_valid_point

ASSIGNED = f"""{FEATURES},
assigned AS (
    SELECT features.*, center_id, {sq_distance("point", "center")} AS sq_dist
    FROM features JOIN start_centers ON {is_valid_point("center", 12)}
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY sq_dist, center_id) = 1)"""

ASSIGN_CLUSTERS = f"""
WITH {ASSIGNED}
SELECT point_id, center_id, sq_dist FROM feature_points LEFT JOIN assigned USING (point_id)"""
