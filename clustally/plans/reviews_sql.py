"""DuckDB reference SQL used to test the results of the review queries."""

_IS_VALID_REVIEW = "product_id IS NOT NULL AND user_id IS NOT NULL AND isfinite(rating)"
HAS_VALID_TIMESTAMP = "ts >= 0 AND ts < 4102444800"
REVIEW_DAY = "(DATE '1970-01-01' + CAST(ts // 86400 AS INT))"

HISTORY = f"history AS (SELECT * FROM reviews WHERE {_IS_VALID_REVIEW})"
MESSAGES = f"messages AS (SELECT DISTINCT * FROM review_feed WHERE {_IS_VALID_REVIEW})"


def normalize_ratings_sql(source: str, partition_by: str = "user_id") -> str:
    """Build a subquery that adds the normalized rating to each row of ``source``."""
    return f"""(
    SELECT *, rating - avg(rating) OVER (PARTITION BY {partition_by}) AS norm_rating FROM {source})"""


def scores(source: str) -> str:
    """Build a subquery for each product's highest normalized rating in ``source``."""
    return f"""(
    SELECT product_id, round(max(norm_rating), 9) AS max_norm_rating
    FROM {normalize_ratings_sql(source)} GROUP BY product_id)"""


def ranking(source: str, top: int) -> str:
    """Build a query for the ``top`` products in ``source`` by highest normalized rating."""
    return f"""
SELECT CAST(row_number() OVER (ORDER BY max_norm_rating DESC, product_id) AS INT) AS place, *
FROM {scores(source)} QUALIFY place <= {top}"""


USER_MEAN_RATINGS = f"""
WITH {HISTORY}
SELECT user_id, count(*) AS n_reviews, avg(rating) AS mean_rating FROM history GROUP BY user_id"""

NORMALIZE_RATINGS = f"WITH {HISTORY} SELECT * FROM {normalize_ratings_sql('history')}"

NORM_RATINGS_AS_OF = f"""
WITH {HISTORY}
SELECT *, count(*) OVER earlier AS n_earlier, avg(rating) OVER earlier AS earlier_mean,
       rating - earlier_mean AS norm_rating
FROM history WHERE ts IS NOT NULL
WINDOW earlier AS (PARTITION BY user_id ORDER BY ts
                   RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)"""

MAX_NORM_RATINGS = f"""
WITH {HISTORY}
SELECT product_id, count(*) AS n_reviews, max(round(norm_rating, 9)) AS max_norm_rating,
       first(user_id ORDER BY round(norm_rating, 9) DESC, user_id) AS best_user_id
FROM {normalize_ratings_sql("history")} GROUP BY product_id"""

TOP_PRODUCTS = f"WITH {HISTORY} {ranking('history', 100)}"

BEST_PRODUCTS = f"WITH {HISTORY} {ranking('history', 10)}"

BEST_PRODUCTS_WITH_TIES = f"""
WITH {HISTORY}
SELECT *, CAST(rank() OVER (ORDER BY max_norm_rating DESC) AS INT) AS place
FROM {scores("history")} QUALIFY place <= 100"""

BEST_PRODUCTS_BY_YEAR = f"""
WITH {HISTORY},
dated AS (SELECT *, CAST(year({REVIEW_DAY}) AS INT) AS review_year FROM history WHERE {HAS_VALID_TIMESTAMP}),
yearly AS (
    SELECT review_year, product_id, round(max(norm_rating), 9) AS max_norm_rating
    FROM {normalize_ratings_sql("dated", "review_year, user_id")} GROUP BY ALL)
SELECT review_year, CAST(row_number() OVER best_first AS INT) AS place, product_id, max_norm_rating
FROM yearly
WINDOW best_first AS (PARTITION BY review_year ORDER BY max_norm_rating DESC, product_id)
QUALIFY place <= 10"""

PRODUCT_MONTHLY_SCORES = f"""
WITH {HISTORY},
monthly AS (
    SELECT product_id, CAST(date_trunc('month', {REVIEW_DAY}) AS DATE) AS month_start,
           count(*) AS n_reviews, round(avg(norm_rating), 9) AS mean_norm_rating,
           max(norm_rating) AS max_norm_rating
    FROM {normalize_ratings_sql("history")} WHERE {HAS_VALID_TIMESTAMP} GROUP BY ALL)
SELECT *, max(max_norm_rating) OVER (PARTITION BY product_id ORDER BY month_start) AS best_so_far
FROM monthly"""

PRODUCT_RANK_SHIFT = f"""
WITH {HISTORY},
means AS (
    SELECT product_id, count(*) AS n_reviews, round(avg(rating), 9) AS mean_rating,
           round(avg(norm_rating), 9) AS mean_norm_rating
    FROM {normalize_ratings_sql("history")} GROUP BY product_id)
SELECT *, rank() OVER (ORDER BY mean_rating DESC) AS raw_place,
       rank() OVER (ORDER BY mean_norm_rating DESC) AS norm_place,
       raw_place - norm_place AS places_gained
FROM means"""

REVIEW_COUNT_DISTRIBUTION = f"""
WITH {HISTORY},
sizes AS (
    SELECT 'user' AS side, count(*) AS n FROM history GROUP BY user_id
    UNION ALL SELECT 'product', count(*) FROM history GROUP BY product_id)
SELECT side, CAST(2 ** floor(log2(n)) AS BIGINT) AS size_from, count(*) AS n_ids,
       CAST(sum(n) AS BIGINT) AS n_reviews, max(n) AS max_reviews,
       sum(n) / (SELECT count(*) FROM history) AS review_share
FROM sizes GROUP BY side, size_from"""

UPSERT_LATEST_REVIEWS = f"""
WITH {HISTORY}, {MESSAGES}
SELECT product_id, user_id, rating, ts, message_id
FROM (FROM history UNION ALL BY NAME FROM messages)
QUALIFY 1 = row_number() OVER (
    PARTITION BY product_id, user_id
    ORDER BY ts DESC NULLS LAST, message_id DESC NULLS LAST, rating DESC)"""

REFRESH_PRODUCT_SCORES = f"""
WITH {HISTORY}, {MESSAGES}, together AS (FROM history UNION ALL BY NAME FROM messages)
SELECT after.product_id, before.max_norm_rating AS old_score, after.max_norm_rating AS new_score,
       (SELECT count(*) FROM messages WHERE product_id = after.product_id) AS n_new_reviews
FROM {scores("together")} AS after LEFT JOIN {scores("history")} AS before USING (product_id)
WHERE old_score IS DISTINCT FROM new_score"""

SIMILAR_PRODUCTS = f"""
WITH {HISTORY},
judged AS (SELECT product_id, user_id, avg(norm_rating) AS v FROM {normalize_ratings_sql("history")}
           GROUP BY ALL),
pairs AS (
    SELECT a.product_id, b.product_id AS similar_id, count(*) AS n_common,
           round(sum(a.v * b.v) / (sqrt(sum(a.v * a.v)) * sqrt(sum(b.v * b.v))), 9) AS similarity
    FROM judged a JOIN judged b ON a.user_id = b.user_id AND a.product_id != b.product_id
    GROUP BY ALL HAVING n_common >= 5 AND sqrt(least(sum(a.v * a.v), sum(b.v * b.v))) > 1e-9)
SELECT product_id, CAST(row_number() OVER best_first AS INT) AS place, * EXCLUDE (product_id)
FROM pairs WHERE similarity > 0
WINDOW best_first AS (PARTITION BY product_id ORDER BY similarity DESC, similar_id)
QUALIFY place <= 10"""

BACKTEST_PRODUCT_RANKING = f"""
WITH {HISTORY}, {MESSAGES},
names AS (SELECT unnest(['max_norm', 'mean_norm', 'mean_raw']) AS score_name),
scored AS (
    SELECT score_name, product_id,
           round(CASE score_name WHEN 'max_norm' THEN max(norm_rating)
                 WHEN 'mean_norm' THEN avg(norm_rating) ELSE avg(rating) END, 9) AS score
    FROM {normalize_ratings_sql("history")}, names GROUP BY 1, 2),
outcomes AS (SELECT product_id, round(avg(rating), 9) AS outcome FROM messages GROUP BY 1),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY score_name ORDER BY score DESC, product_id) AS place,
           row_number() OVER (PARTITION BY score_name ORDER BY outcome DESC) AS outcome_place
    FROM scored JOIN outcomes USING (product_id)),
ranked AS (
    SELECT *, avg(place) OVER (PARTITION BY score_name, score) AS x,
           avg(outcome_place) OVER (PARTITION BY score_name, outcome) AS y
    FROM placed)
SELECT score_name, count(product_id) AS n_products,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS rank_correlation,
       avg(outcome) FILTER (place <= 10) AS top_outcome
FROM names LEFT JOIN ranked USING (score_name) GROUP BY 1"""
