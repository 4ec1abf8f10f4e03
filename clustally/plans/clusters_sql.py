"""Reference DuckDB SQL for testing the clustering queries.

Mean distances are computed pairwise. This is only practical for small tables, but it independently
verifies the moment-based calculation that the queries use.
"""

from clustally.plans.points_sql import sq_distance, is_valid_point

CLUSTERING = f"""clustering AS (
    SELECT *, point[1] AS x, point[2] AS y
    FROM pickups WHERE cluster_id >= 0 AND {is_valid_point("point", 2)})"""

_SQ_DISTANCE_2D = "(p.x - q.x) * (p.x - q.x) + (p.y - q.y) * (p.y - q.y)"
SQ_DISTANCE_ND = sq_distance("p.point", "q.point")


def _score(a: str, b: str) -> str:
    return f"CASE WHEN {a} = {b} THEN 0 ELSE ({b} - {a}) / greatest({a}, {b}) END"


def _mean_distances(
    source: str, join_condition: str = "true", distance: str = _SQ_DISTANCE_2D
) -> str:
    return f"""(
    SELECT p.point_id, q.cluster_id AS to_cluster, p.cluster_id, avg({distance}) AS mean_sq_dist
    FROM {source} AS p JOIN {source} AS q ON {join_condition} GROUP BY 1, 2, 3)"""


def scored(
    source: str, join_condition: str = "true", distance: str = _SQ_DISTANCE_2D
) -> str:
    """Build a subquery for the silhouette of each point ``p`` against self-joined points ``q``."""
    return f"""(
    SELECT point_id, cluster_id,
           min(mean_sq_dist) FILTER (to_cluster = cluster_id) AS a,
           min(mean_sq_dist) FILTER (to_cluster != cluster_id) AS b,
           first(to_cluster ORDER BY mean_sq_dist, to_cluster)
               FILTER (to_cluster != cluster_id) AS neighbor_id,
           {_score("a", "b")} AS silhouette
    FROM {_mean_distances(source, join_condition, distance)} GROUP BY point_id, cluster_id)"""


_CENTROID_CTES = f"""{CLUSTERING},
centroids AS (
    SELECT cluster_id, count(*) AS n, var_pop(x) + var_pop(y) AS variance,
           if(min(x) = max(x), min(x), avg(x)) AS x, if(min(y) = max(y), min(y), avg(y)) AS y
    FROM clustering GROUP BY cluster_id),
centred AS (
    SELECT p.*, q.variance, {_SQ_DISTANCE_2D} AS sq_dist
    FROM clustering AS p JOIN centroids AS q USING (cluster_id))"""

_POINT_SET_CTES = f"""lengths AS (
    SELECT *, CASE WHEN {is_valid_point("point", "len(point)")} THEN len(point) END AS dims
    FROM clustered_sets),
commonest AS (
    SELECT set_id, CAST(dims AS INT) AS n_dims FROM lengths WHERE dims IS NOT NULL
    GROUP BY set_id, dims
    QUALIFY row_number() OVER (PARTITION BY set_id ORDER BY count(*) DESC, dims) = 1),
members AS (
    SELECT *, coalesce(dims = n_dims AND cluster_id >= 0, false) AS used
    FROM lengths LEFT JOIN commonest USING (set_id))"""

AUDIT_CLUSTERINGS = f"""
WITH {_POINT_SET_CTES}
SELECT set_id, count(*) AS n_rows, n_dims, count(*) FILTER (dims IS NULL) AS n_bad_points,
       count(*) FILTER (dims != n_dims) AS n_wrong_dims,
       count(*) FILTER (dims = n_dims AND NOT used) AS n_unlabelled,
       count(*) FILTER (used) AS n_usable, count(DISTINCT cluster_id) FILTER (used) AS n_clusters,
       coalesce(max(CAST(cluster_id AS BIGINT)) FILTER (used) + 1 - n_clusters, 0) AS n_gaps,
       n_usable = n_rows AND n_gaps = 0 AND n_clusters >= 2 AS passes
FROM members GROUP BY set_id, n_dims"""

CLUSTER_SIZES = f"""
WITH {CLUSTERING},
ids AS (
    SELECT CAST(range AS INT) AS cluster_id FROM range(12) UNION SELECT cluster_id FROM clustering)
SELECT cluster_id, count(point_id) AS n, n / nullif(sum(n) OVER (), 0) AS point_share
FROM ids LEFT JOIN clustering USING (cluster_id) GROUP BY cluster_id"""

CLUSTER_MOMENTS = f"""
WITH {_CENTROID_CTES},
coordinates AS (SELECT *, unnest([0, 1]) AS dim, unnest(point) AS value FROM centred)
SELECT cluster_id, dim, count(*) AS n, sum(value) AS vec_sum, avg(value) AS centroid,
       sum(x * x + y * y) AS sq_sum, avg(sq_dist) AS variance
FROM coordinates GROUP BY cluster_id, dim"""

CLUSTER_DISTANCES = f"WITH {CLUSTERING} SELECT * FROM {_mean_distances('clustering')}"

POINT_SILHOUETTES = f"WITH {CLUSTERING} SELECT * FROM {scored('clustering')}"

EXACT_SILHOUETTE = f"""
WITH {CLUSTERING},
sized AS (SELECT *, count(*) OVER (PARTITION BY cluster_id) AS n FROM {scored("clustering")})
SELECT count(*) AS n_points, CAST(count(DISTINCT cluster_id) AS INT) AS n_clusters,
       avg(silhouette) AS silhouette,
       avg(if(n = 1, 0, {_score("(a * n / (n - 1))", "b")})) FILTER (b IS NOT NULL)
           AS silhouette_excl_self
FROM sized"""

REPRODUCIBLE_SILHOUETTE_REPORT = f"""
WITH {CLUSTERING},
drawn AS (
    SELECT *, CAST('0x' || left(md5('42:' || point_id), 8) AS BIGINT) / 2 ** 32 AS draw
    FROM clustering),
marked AS (
    SELECT *, draw < 200 / count(*) OVER (PARTITION BY cluster_id)
              OR row_number() OVER (PARTITION BY cluster_id ORDER BY draw, point_id) = 1 AS sampled
    FROM drawn)
SELECT count(*) AS n_points, count(*) FILTER (sampled) AS n_sample,
       avg(silhouette) AS approx_full, avg(silhouette) FILTER (sampled) AS exact_sample
FROM {scored("marked", "q.sampled")} JOIN marked USING (point_id)"""

CLUSTER_SILHOUETTE_PROFILE = f"""
WITH {CLUSTERING}
SELECT cluster_id, count(*) AS n, avg(silhouette) AS mean_silhouette,
       min(silhouette) AS min_silhouette, median(silhouette) AS median_silhouette,
       count(*) FILTER (silhouette < -1e-9) AS n_misplaced
FROM {scored("clustering")} GROUP BY cluster_id"""

SILHOUETTE_BY_SET = f"""
WITH {_POINT_SET_CTES}, used_members AS (FROM members WHERE used)
SELECT set_id, n_dims, count(*) FILTER (used) AS n_points,
       CAST(count(DISTINCT scores.cluster_id) AS INT) AS n_clusters, avg(silhouette) AS silhouette
FROM members
LEFT JOIN {scored("used_members", "p.set_id = q.set_id", SQ_DISTANCE_ND)} AS scores USING (point_id)
GROUP BY set_id, n_dims"""

EMBEDDING_LABEL_SILHOUETTE = f"""
WITH vectors AS (
    SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS v,
           sqrt(list_sum(list_transform(v, lambda x: x * x))) AS norm
    FROM embeddings WHERE label IS NOT NULL AND {is_valid_point("embedding", 64)}),
directions AS (
    SELECT vec_id AS point_id, label AS cluster_id, list_transform(v, lambda x: x / norm) AS point
    FROM vectors WHERE norm > 0),
scores AS {scored("directions", distance="list_distance(p.point, q.point) ** 2")}
SELECT cluster_id AS label, count(*) AS n, avg(scores.silhouette) AS silhouette,
       sum(sum(scores.silhouette)) OVER () / sum(count(*)) OVER () AS overall_silhouette
FROM scores GROUP BY cluster_id"""

CLUSTER_REPRESENTATIVES = f"""
WITH {CLUSTERING}
SELECT cluster_id, count(*) OVER (PARTITION BY cluster_id) AS n, point_id, point, mean_sq_dist
FROM {_mean_distances("clustering", "p.cluster_id = q.cluster_id")}
JOIN clustering USING (point_id, cluster_id)
WINDOW most_central AS (PARTITION BY cluster_id ORDER BY round(mean_sq_dist, 12), point_id)
QUALIFY row_number() OVER most_central = 1"""

CLUSTER_OUTLIERS = f"""
WITH {_CENTROID_CTES}
SELECT point_id, p.cluster_id, sq_dist, sq_dist / p.variance AS variance_ratio,
       first(q.cluster_id ORDER BY {_SQ_DISTANCE_2D}, q.cluster_id) AS nearest_cluster
FROM centred AS p JOIN centroids AS q ON sq_dist > 9 * p.variance GROUP BY ALL"""

CLUSTER_QUALITY_INDICES = f"""
WITH {_CENTROID_CTES},
radii AS (SELECT cluster_id, avg(sqrt(sq_dist)) AS radius FROM centred GROUP BY cluster_id),
balls AS (FROM centroids JOIN radii USING (cluster_id)),
worst AS (
    SELECT max((p.radius + q.radius) / sqrt({_SQ_DISTANCE_2D})) AS overlap, min({_SQ_DISTANCE_2D}) AS gap
    FROM balls AS p JOIN balls AS q ON p.cluster_id != q.cluster_id GROUP BY p.cluster_id),
overall AS (SELECT avg(x) AS x, avg(y) AS y FROM clustering),
scatter AS (
    SELECT count(*) AS n_points, CAST(count(DISTINCT cluster_id) AS INT) AS n_clusters,
           coalesce(sum(sq_dist), 0) AS within_ss,
           (SELECT coalesce(sum(n * ({_SQ_DISTANCE_2D})), 0) FROM centroids AS p, overall AS q)
               AS between_ss
    FROM centred)
SELECT *,
       CASE WHEN n_clusters > 1 AND within_ss > 0
            THEN between_ss / (n_clusters - 1) / (within_ss / (n_points - n_clusters))
       END AS variance_ratio,
       (SELECT CASE WHEN min(gap) > 0 THEN avg(overlap) END FROM worst) AS overlap_index
FROM scatter"""

MONTHLY_CLUSTER_DRIFT = f"""
WITH {CLUSTERING},
dated AS (
    SELECT *, CAST(date_trunc('month', picked_at) AS DATE) AS month_start
    FROM clustering WHERE picked_at IS NOT NULL),
months AS (
    SELECT month_start, cluster_id, count(*) AS n, avg(silhouette) AS silhouette,
           avg(x) AS x, avg(y) AS y
    FROM {scored("dated", "p.month_start = q.month_start")} JOIN dated USING (point_id, cluster_id)
    GROUP BY month_start, cluster_id)
SELECT month_start, cluster_id, n, silhouette,
       sqrt((x - lag(x) OVER life) ** 2 + (y - lag(y) OVER life) ** 2) AS centroid_shift
FROM months WINDOW life AS (PARTITION BY cluster_id ORDER BY month_start)"""


def _count_same_label_pairs(label_cols: str) -> str:
    sizes = f"SELECT count(*) AS n FROM fine GROUP BY {label_cols}"
    return f"(SELECT sum(n * (n - 1) / 2) FROM ({sizes}))"


COMPARE_CLUSTERINGS = f"""
WITH {CLUSTERING},
fine AS (FROM clustering WHERE coarse_id >= 0),
coarse AS (SELECT point_id, x, y, coarse_id AS cluster_id FROM fine),
pairs AS (
    SELECT {_count_same_label_pairs("()")} AS p, {_count_same_label_pairs("cluster_id")} AS f,
           {_count_same_label_pairs("coarse_id")} AS g, {_count_same_label_pairs("cluster_id, coarse_id")} AS b)
SELECT (SELECT count(*) FROM fine) AS n_points,
       (SELECT avg(silhouette) FROM {scored("fine")}) AS fine_silhouette,
       (SELECT avg(silhouette) FROM {scored("coarse")}) AS coarse_silhouette,
       (SELECT (b - f * g / p) / nullif((f + g) / 2 - f * g / p, 0) FROM pairs WHERE p > 0)
           AS adjusted_rand"""

CLUSTER_MERGE_CANDIDATES = f"""
WITH {_CENTROID_CTES},
distances AS (
    SELECT d.*, n FROM {_mean_distances("clustering")} AS d
    JOIN centroids ON to_cluster = centroids.cluster_id),
merges AS (
    SELECT cluster_id AS cluster_a, to_cluster AS cluster_b, count(*) + max(n) AS n_merged,
           avg(mean_sq_dist) AS mean_sq_dist
    FROM distances WHERE cluster_id < to_cluster GROUP BY 1, 2),
relabelled AS (
    SELECT cluster_a, cluster_b, point_id,
           if(cluster_id = cluster_b, cluster_a, cluster_id) AS own,
           if(to_cluster = cluster_b, cluster_a, to_cluster) AS target,
           sum(n * distances.mean_sq_dist) / sum(n) AS distance
    FROM merges, distances GROUP BY ALL),
rescored AS (
    SELECT cluster_a, cluster_b, point_id, min(distance) FILTER (own = target) AS a,
           min(distance) FILTER (own != target) AS b
    FROM relabelled GROUP BY ALL)
SELECT merges.*, avg({_score("a", "b")}) AS merged_silhouette
FROM merges JOIN rescored USING (cluster_a, cluster_b) GROUP BY ALL"""
