"""DuckDB reference SQL used to test the final results of the streaming queries."""

from clustally.plans.clusters_sql import CLUSTERING, scored
from clustally.plans.files_sql import PARSED_REVIEWS
from clustally.plans.kmeans_sql import ASSIGNED
from clustally.plans.reviews_sql import (
    HAS_VALID_TIMESTAMP,
    REVIEW_DAY,
    HISTORY,
    MESSAGES,
    ranking,
)
from clustally.plans.words_sql import WORDS

STREAM_INGEST_REVIEW_FILES = f"""
WITH {PARSED_REVIEWS}
SELECT file_name, count(rating) AS n_loaded, count(*) - count(rating) AS n_quarantined,
       avg(rating) AS mean_rating
FROM parsed GROUP BY file_name"""

STREAM_NORMALIZE_RATINGS = f"""
WITH {HISTORY}, {MESSAGES}
SELECT message_id, m.product_id, m.user_id, m.rating, count(h.rating) AS n_history,
       m.rating - (coalesce(sum(h.rating), 0) + m.rating) / (count(h.rating) + 1) AS norm_rating
FROM messages AS m LEFT JOIN history AS h USING (user_id) GROUP BY 1, 2, 3, 4"""

STREAM_BEST_PRODUCTS = f"WITH {MESSAGES} {ranking('messages', 10)}"

STREAM_DAILY_PRODUCT_RATINGS = f"""
WITH {MESSAGES}
SELECT product_id, {REVIEW_DAY} AS review_day, count(*) AS n_reviews, avg(rating) AS mean_rating,
       max(rating) AS max_rating
FROM messages
WHERE {HAS_VALID_TIMESTAMP} AND epoch_us(received_at) <= (CAST(ts AS HUGEINT) + 604800) * 1000000
GROUP BY ALL"""

STREAM_WORD_COUNTS = f"""
WITH {WORDS}
SELECT word, count(*) AS n, count(DISTINCT doc_id) AS n_docs, max(batch_no) AS last_batch
FROM words GROUP BY word"""

STREAM_ASSIGN_CLUSTERS = f"""
WITH {ASSIGNED}
SELECT batch_no, center_id, count(*) AS n, avg(sq_dist) AS mean_sq_dist, max(sq_dist) AS max_sq_dist
FROM assigned GROUP BY ALL"""

STREAM_CLUSTER_MOMENTS = f"""
WITH {CLUSTERING}
SELECT date_trunc('hour', picked_at) AS hour_start, cluster_id, count(*) AS n,
       avg(x) AS centroid_x, avg(y) AS centroid_y, var_pop(x) + var_pop(y) AS variance
FROM clustering WHERE picked_at IS NOT NULL GROUP BY ALL"""

STREAM_SILHOUETTE_MONITOR = f"""
WITH {ASSIGNED},
labelled AS (SELECT *, center_id AS cluster_id FROM assigned),
scores AS {scored("labelled", "q.batch_no <= p.batch_no", "list_distance(p.point, q.point) ** 2")}
SELECT batch_no, count(*) AS n_points,
       CAST(sum(count(*)) OVER (ORDER BY batch_no) AS BIGINT) AS n_seen,
       avg(silhouette) AS silhouette
FROM scores JOIN labelled USING (point_id) GROUP BY batch_no"""
