"""Item-item similarity: the cosine similarity of products' user-normalized ratings.

Product pairs far outnumber reviews, and most share a single user. Each pair is therefore assigned
to its less popular product, whose task receives its users' lists of more popular products. Pairs
are generated, aggregated and mostly pruned within that task, with no shuffle or materialization.

A user with n products generates O(n^2) pairs, which is prohibitive for a few very active accounts.
Since a pair needs ``min_common`` users, each product can defer ``min_common - 1`` of its most
active users, and every qualifying pair is still generated by another user. Deferred users are then
added back by lookup joins, for candidate pairs only, so the result is exact.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    monotonically_increasing_id,
    percentile_approx,
    size,
)

from clustally.arguments import require_integers
from clustally.functions.numbers import rounded_score
from clustally.operators.relational import skew
from clustally.operators.relational.grouping import summarize
from clustally.operators.relational.ordering import top_n_per_group
from clustally.operators.relational.skew import (
    skew_join_split,
    skew_join_stored,
    get_shuffle_partitions,
    detect_hot_keys,
)
from clustally.operators.reviews.normalization import (
    normalize_ratings,
    filter_valid_reviews,
)
from clustally.workspace import materialize

# Minimum product count for an active user. Below it, deferring costs more than generating pairs.
ACTIVE_PRODUCTS = 100
# An active user's list is hashed into buckets (``lane``), each with about this many internal pairs.
PAIRS_PER_LANE = 1_000_000
# Number of pairs whose aggregates fit in one task's memory.
PAIRS_PER_TASK = 2_000_000
# A vector whose norm is at most this is rounding noise and has no meaningful direction.
MIN_LENGTH = 1e-9

# Sentinel index for products with too few reviews. Their ratings only contribute to user means.
_UNLISTED = -1
_PAIR = ("product", "partner")
_HELD_KEY = ["partner", "user_id"]
_SUMS = {
    "n_common": "count(other)",
    "dot": "sum(value * other)",
    "sq": "sum(value * value) FILTER (WHERE other IS NOT NULL)",
    "other_sq": "sum(other * other)",
}


def similar_products(reviews: DataFrame, top: int, min_common: int = 5) -> DataFrame:
    """Return the ``top`` most similar products for each product.

    Output columns: ``product_id, place, similar_id, n_common, similarity``.

    A user's normalized rating of a product is their mean rating of it minus their overall mean.
    Two products are compared over their ``n_common`` shared users, and qualify if there are at
    least ``min_common`` and the cosine similarity is positive. Ties are broken by lowest ID.
    """
    require_integers(1, min_common=min_common)
    product_index = _build_product_index(reviews, min_common)
    baskets, active_ratings = _split_ratings_by_activity(reviews, product_index)
    hot_products = product_index.filter(f"n_reviews >= {skew.HOT_ROWS}")
    (hot_end,) = hot_products.selectExpr("coalesce(max(product) + 1, 0)").first()
    pair_sums = _compute_pair_sums(baskets, active_ratings, hot_end, min_common)
    return _top_similar_products(
        pair_sums.filter(f"n_common >= {min_common}"), product_index, top
    )


def _build_product_index(reviews: DataFrame, min_common: int) -> DataFrame:
    """Assign a ``product`` index to products with enough reviews, by descending review count."""
    counts = summarize(
        filter_valid_reviews(reviews), "product_id", n_reviews="count(*)"
    )
    ranked = counts.filter(f"n_reviews >= {min_common}").orderBy(
        desc("n_reviews"), "product_id"
    )
    return materialize(ranked.withColumn("product", monotonically_increasing_id()))


def _split_ratings_by_activity(
    reviews: DataFrame, product_index: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split normalized ratings into one row of arrays per regular user and active-user rows.

    A single shuffle by user yields each user's mean, product list and product count. Hot users
    would overload a task, so they bypass that shuffle. Which users count as hot affects only
    performance, never the result.
    """
    ratings = filter_valid_reviews(reviews).select("product_id", "user_id", "rating")
    hot_users = broadcast(materialize(detect_hot_keys(ratings, ["user_id"])))

    non_hot = _numbered(ratings.join(hot_users, "user_id", "anti"), product_index)
    # Double the partition count because each task both sorts and groups its rows.
    non_hot = non_hot.repartition(
        2 * get_shuffle_partitions(reviews.sparkSession), "user_id"
    )
    lists = _collect_product_lists(
        _aggregate_user_product_ratings(normalize_ratings(non_hot, hot_users=False)),
        "user_id",
    )
    lists = materialize(
        lists.withColumn("n_rated", size("products")).filter("n_rated > 1")
    )
    baskets = lists.filter(f"n_rated < {ACTIVE_PRODUCTS}").select("products", "values")
    active_ratings = lists.filter(f"n_rated >= {ACTIVE_PRODUCTS}").selectExpr(
        "user_id", "n_rated", "inline(arrays_zip(products, values)) AS (product, value)"
    )

    hot_ratings = materialize(
        _numbered(ratings.join(hot_users, "user_id", "semi"), product_index)
    )
    rating_counts = broadcast(summarize(hot_ratings, "user_id", n_rated="count(*)"))
    hot_ratings = _aggregate_user_product_ratings(normalize_ratings(hot_ratings)).join(
        rating_counts, "user_id"
    )
    return baskets, materialize(active_ratings.unionByName(hot_ratings))


def _numbered(ratings: DataFrame, product_index: DataFrame) -> DataFrame:
    """Replace ``product_id`` with its numeric index, which is cheaper to shuffle."""
    return skew_join_split(
        ratings, product_index, "product_id", "n_reviews"
    ).selectExpr(f"coalesce(product, {_UNLISTED}) AS product_id", "user_id", "rating")


def _aggregate_user_product_ratings(normalized: DataFrame) -> DataFrame:
    """Return the mean normalized rating as ``value`` for each user and indexed ``product``."""
    indexed = normalized.filter(f"product_id != {_UNLISTED}")
    return summarize(
        indexed, "user_id", "product_id AS product", value="avg(norm_rating)"
    )


def _collect_product_lists(ratings: DataFrame, *keys: str) -> DataFrame:
    """Collect a sorted ``products`` array and a parallel ``values`` array for each key."""
    lists = summarize(
        ratings, *keys, entries="sort_array(collect_list(struct(product, value)))"
    )
    return lists.selectExpr(
        *keys, "entries.product AS products", "entries.value AS values"
    )


def _compute_pair_sums(
    baskets: DataFrame, active_ratings: DataFrame, hot_end: int, min_common: int
) -> DataFrame:
    """Compute sums over all shared users, covering every pair with ``min_common`` or more.

    Hot products (index below ``hot_end``) have too many users for one task but only pair with each
    other, so they use map-side aggregation. For the next most popular products, deferred ratings
    are broadcast. Rare products retain few pairs, which are joined to the stored ratings.
    """
    most_active = top_n_per_group(
        active_ratings, "product", ["-n_rated", "user_id"], min_common - 1
    )
    deferred = materialize(
        summarize(most_active, "product", held="collect_list(struct(user_id, value))")
    )
    # An active user seeds candidate pairs only for products that have not deferred them.
    seeds = active_ratings.join(
        deferred.selectExpr("product", "inline(held)"), ["product", "user_id"], "anti"
    )
    seeds = materialize(seeds)
    partner_chunks = _chunk_partner_lists(active_ratings, seeds)
    n_tasks = _estimate_task_count(baskets, partner_chunks)

    def build_partner_lists(block: str) -> DataFrame:
        return _build_block_partner_lists(baskets, seeds, partner_chunks, block)

    def filter_candidates(found: DataFrame, deferred_users: DataFrame) -> DataFrame:
        found = found.select("block", *_PAIR, *_SUMS).join(
            deferred_users, "product", "left"
        )
        return found.filter(f"n_common + coalesce(array_size(held), 0) >= {min_common}")

    broadcast_cutoff = _find_broadcast_cutoff(active_ratings)
    is_popular = "true" if broadcast_cutoff is None else f"product < {broadcast_cutoff}"
    popular_block = f"IF(product >= {hot_end} AND {is_popular}, pmod(hash(product), {n_tasks}), NULL)"
    popular_pairs = _compute_block_pair_sums(
        build_partner_lists(popular_block).repartitionById(n_tasks, "block"),
        popular_block,
    )
    popular_pairs = _explode_deferred_users(
        filter_candidates(popular_pairs, broadcast(deferred.filter(is_popular)))
    )
    popular_pairs = popular_pairs.join(
        broadcast(_as_partner_ratings(active_ratings.filter(is_popular))),
        _HELD_KEY,
        "left",
    )

    hot_block = f"IF(product < {hot_end}, 0, NULL)"
    other_pairs = filter_candidates(
        _compute_block_pair_sums(build_partner_lists(hot_block), hot_block), deferred
    )
    if broadcast_cutoff is not None:
        rare_block = f"IF(product >= {max(hot_end, broadcast_cutoff)}, product, NULL)"
        rare_pairs = _compute_block_pair_sums(
            build_partner_lists(rare_block).repartition(n_tasks, "block"), rare_block
        )
        # Alias the partition column as the join key so Spark reuses the existing partitioning.
        rare_pairs = rare_pairs.withColumn("product", col("block"))
        other_pairs = other_pairs.union(
            filter_candidates(rare_pairs, deferred.hint("shuffle_hash"))
        )
    other_pairs = skew_join_stored(
        _explode_deferred_users(materialize(other_pairs)),
        _as_partner_ratings(active_ratings),
        _HELD_KEY,
    )
    return _add_deferred_sums(popular_pairs).union(_add_deferred_sums(other_pairs))


def _chunk_partner_lists(active_ratings: DataFrame, seeds: DataFrame) -> DataFrame:
    """Split each active user's products indexed below their last seed into bounded chunks."""
    seed_stats = summarize(
        seeds, "user_id", n_leads="count(*)", last="max(product)", n="max(n_rated)"
    )
    eligible = skew_join_stored(
        active_ratings, materialize(seed_stats), ["user_id"], "n"
    ).filter("product < last")
    bucket_expr = f"pmod(hash(product), ceil(n / {math.isqrt(PAIRS_PER_LANE)})) AS lane"
    chunks = _collect_product_lists(
        eligible.selectExpr("*", bucket_expr), "user_id", "n_leads", "lane"
    )
    return materialize(
        chunks.selectExpr(
            "user_id", "n_leads", "products AS partners", "values AS others"
        )
    )


def _estimate_task_count(baskets: DataFrame, partner_chunks: DataFrame) -> int:
    """Estimate the task count from the number of pairs, as Spark would only use input bytes."""
    pair_counts = baskets.selectExpr("size(products) * (size(products) - 1) / 2 AS n")
    pair_counts = pair_counts.union(
        partner_chunks.selectExpr("n_leads * size(partners)")
    )
    (n_pairs,) = pair_counts.selectExpr("coalesce(sum(n), 0)").first()
    return max(
        math.ceil(n_pairs / PAIRS_PER_TASK),
        get_shuffle_partitions(baskets.sparkSession),
    )


def _find_broadcast_cutoff(active_ratings: DataFrame) -> int | None:
    """Return the index below which active-user ratings fit in a broadcast; ``None`` if all fit."""
    fraction = skew.MAX_BROADCAST_KEYS / max(active_ratings.count(), 1)
    if fraction >= 1:
        return None
    return active_ratings.select(
        percentile_approx("product", fraction, math.ceil(100 / fraction))
    ).first()[0]


def _build_block_partner_lists(
    baskets: DataFrame, seeds: DataFrame, partner_chunks: DataFrame, block: str
) -> DataFrame:
    """Build each user's ``partners`` lists for every block that contains one of their products.

    ``block`` is a SQL expression over ``product`` that is null for excluded products. A regular
    user's list is emitted once per block, truncated after their last product in that block, so
    ``partners`` already includes their products. Only active users get a separate ``products``
    array.
    """
    blocks_expr = f"reverse(transform(products, product -> {block})) AS blocks"
    length_expr = "int(size(blocks) + 1 - array_position(blocks, block)) AS n"
    regular_lists = (
        baskets.selectExpr("*", blocks_expr)
        .selectExpr("*", "explode(array_distinct(blocks)) AS block")
        .selectExpr("*", length_expr)
        .filter("n > 1")
        .selectExpr(
            "block",
            "slice(products, 1, n) AS partners",
            "slice(values, 1, n) AS others",
        )
    )
    seeds = seeds.selectExpr("*", f"{block} AS block").filter("block IS NOT NULL")
    active_lists = _collect_product_lists(seeds, "user_id", "block").join(
        partner_chunks, "user_id"
    )
    active_lists = active_lists.select(*regular_lists.columns, "products", "values")
    return regular_lists.unionByName(active_lists, allowMissingColumns=True)


def _compute_block_pair_sums(partner_lists: DataFrame, block: str) -> DataFrame:
    """Pair each product in a row's ``block`` with its more popular partners and sum per pair."""
    rows = partner_lists.selectExpr(
        "*", "posexplode(coalesce(products, partners)) AS (i, product)"
    )
    rows = rows.filter(f"block = {block}")
    rows = rows.selectExpr("*", "posexplode(partners) AS (j, partner)").filter(
        "partner < product"
    )
    pairs = rows.selectExpr(
        "block", *_PAIR, "coalesce(values, others)[i] AS value", "others[j] AS other"
    )
    return summarize(pairs, "block", *_PAIR, **_SUMS)


def _explode_deferred_users(found: DataFrame) -> DataFrame:
    """Explode each pair into one row per deferred ``user_id``, keeping pairs that have none."""
    return found.selectExpr("block", *_PAIR, *_SUMS, "inline_outer(held)")


def _as_partner_ratings(active_ratings: DataFrame) -> DataFrame:
    return active_ratings.selectExpr("product AS partner", "user_id", "value AS other")


def _add_deferred_sums(joined_pairs: DataFrame) -> DataFrame:
    """Add deferred users to each pair's sums. Including ``block`` in the key avoids a shuffle."""
    totals = {
        name: f"max({name}) + coalesce({agg_expr}, 0)"
        for name, agg_expr in _SUMS.items()
    }
    return summarize(joined_pairs, "block", *_PAIR, **totals)


def _top_similar_products(
    pair_sums: DataFrame, product_index: DataFrame, top: int
) -> DataFrame:
    similarity = rounded_score("try_divide(dot, sqrt(sq) * sqrt(other_sq))")
    pairs = pair_sums.filter(f"sqrt(least(sq, other_sq)) > {MIN_LENGTH}").selectExpr(
        *_PAIR, "n_common", f"{similarity} AS similarity"
    )
    pairs = materialize(pairs.filter("similarity > 0"))
    for index_col, id_col in zip(_PAIR, ("product_id", "similar_id")):
        id_lookup = product_index.selectExpr(
            f"product AS {index_col}", f"product_id AS {id_col}", "n_reviews"
        )
        pairs = skew_join_stored(pairs, id_lookup, [index_col], "n_reviews").drop(
            index_col, "n_reviews"
        )
    symmetric_pairs = pairs.selectExpr(
        "stack(2, product_id, similar_id, similar_id, product_id) AS (product_id, similar_id)",
        "n_common",
        "similarity",
    )
    top_pairs = top_n_per_group(
        symmetric_pairs, "product_id", ["-similarity", "similar_id"], top
    )
    return top_pairs.select(
        "product_id", "place", "similar_id", "n_common", "similarity"
    )
