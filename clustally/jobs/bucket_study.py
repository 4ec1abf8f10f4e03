"""Measure how the salt bucket count trades hot-key skew against the number of partial aggregates.

The product job and the word job each run with every bucket count K. Items are hashed into one of
their key's K buckets, aggregated per bucket, and then per key. The per-key results for every K are
stored in the ``products`` and ``words`` tables, alongside the ``rejected`` review lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clustally.arguments import require_integers
from clustally.functions.numbers import rounded_score
from clustally.jobs.ingest import ingest_reviews
from clustally.jobs.word_stats import WordStats
from clustally.operators.relational.grouping import summarize
from clustally.operators.reviews.normalization import normalize_ratings
from clustally.operators.reviews.ranking import top_products
from clustally.operators.text.counts import doc_term_counts
from clustally.sources.formats import read_documents
from clustally.sources.store import TableStore
from clustally.workspace import create_local_df


def bucket_study(
    spark: SparkSession,
    review_path: str,
    text_path: str,
    bucket_counts: Sequence[int],
    output: str,
) -> DataFrame:
    """Run both jobs with each of ``bucket_counts`` and report bucket statistics.

    Returns ``job, n_buckets, n_items, n_keys, top_result``, ``n_partials`` (non-empty buckets
    across all keys) and ``max_load`` (item count of the largest bucket).
    """
    require_integers(1, n_buckets=min(bucket_counts, default=None))
    bucket_counts = sorted(set(bucket_counts))
    docs = read_documents(spark, text_path)
    reviews = ingest_reviews(spark, review_path, output).accepted
    ratings = normalize_ratings(
        reviews.selectExpr("*", "monotonically_increasing_id() AS item")
    )
    ratings = ratings.selectExpr("item", "product_id AS key", "norm_rating AS value")
    terms = doc_term_counts(docs.select("doc_id", "text")).toDF("item", "key", "value")

    store = TableStore(spark, output)
    products = store.replace(
        "products", _aggregate_by_buckets(ratings, "max", bucket_counts)
    )
    words = store.replace("words", _aggregate_by_buckets(terms, "sum", bucket_counts))
    store.state["n_docs"] = docs.count()
    store.commit()

    runs = [
        (job, n_buckets) for job in ("products", "words") for n_buckets in bucket_counts
    ]
    results = (
        products.selectExpr("'products' AS job", "*")
        .union(words.selectExpr("'words'", "*"))
        .unionByName(create_local_df(spark, runs, "job string, n_buckets int"), True)
    )
    return summarize(
        results,
        "job",
        "n_buckets",
        n_items="coalesce(sum(n_items), 0)",
        n_keys="count(key)",
        top_result="max(result)",
        n_partials="coalesce(sum(n_partials), 0)",
        max_load="coalesce(max(max_load), 0)",
    )


def read_ranking(store: TableStore, n_buckets: int, top: int) -> DataFrame:
    """Return the ``top`` products from the stored results for ``n_buckets``."""
    results = store.read("products").filter(f"n_buckets = {n_buckets:d}")
    scores = results.selectExpr("key", rounded_score("result"))
    return top_products(scores.toDF("product_id", "max_norm_rating"), top)


def read_word_stats(store: TableStore, n_buckets: int) -> WordStats:
    """Return the corpus statistics from the stored results for ``n_buckets``."""
    results = store.read("words").filter(f"n_buckets = {n_buckets:d}")
    stats = results.selectExpr("count(*)", "avg(length(key))").first()
    return WordStats(store.state["n_docs"], *stats)


def _aggregate_by_buckets(
    items: DataFrame, agg_func: str, bucket_counts: Sequence[int]
) -> DataFrame:
    exploded = items.selectExpr(
        "*", f"explode(array({', '.join(map(str, bucket_counts))})) AS n_buckets"
    )
    partials = summarize(
        exploded,
        "n_buckets",
        "key",
        "pmod(xxhash64(item), n_buckets) AS bucket",
        result=f"{agg_func}(value)",
        load="count(*)",
    )
    return summarize(
        partials,
        "n_buckets",
        "key",
        result=f"{agg_func}(result)",
        n_items="sum(load)",
        n_partials="count(*)",
        max_load="max(load)",
    )
