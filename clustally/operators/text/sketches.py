"""Approximate word statistics from bounded-size sketches, without shuffling the vocabulary."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from clustally.functions.text import split_words
from clustally.operators.relational.grouping import summarize

# A theta sketch keeps the 2^14 smallest word hashes: at most 128 KB, with a standard error of 0.8%.
# Its content depends only on the set of words, not on their order or duplicates.
VOCABULARY_SKETCH_BITS = 14
# Partial sketches are merged by this many tasks before one task merges their results.
MERGE_BUCKETS = 64
# A frequent-items sketch with m counters has an error of at most 3.5 / m of the total count. This
# many counters per reportable word keep the error under a quarter of the reporting threshold.
_COUNTERS_PER_WORD = 14
_MAX_COUNTERS = 1_000_000


def vocabulary_sketches(docs: DataFrame, group_col: str) -> DataFrame:
    """Return ``n_docs`` and a mergeable ``sketch`` of distinct words, grouped by ``group_col``."""
    words = docs.selectExpr(
        group_col, f"posexplode_outer({split_words('text')}) AS (_position, word)"
    )
    # Hash the words first because the sketch ignores empty strings.
    word_hash = "IF(word IS NULL, NULL, xxhash64(word))"
    return summarize(
        words,
        group_col,
        n_docs="count_if(coalesce(_position, 0) = 0)",
        sketch=f"theta_sketch_agg({word_hash}, {VOCABULARY_SKETCH_BITS})",
    )


def vocabulary_estimates(sketches: DataFrame, group_col: str) -> DataFrame:
    """Return ``approx_distinct_words`` per sketch, plus a total row with a null ``group_col``."""
    aggs = {
        "n_docs": "coalesce(sum(n_docs), 0)",
        "sketch": f"theta_union_agg(sketch, {VOCABULARY_SKETCH_BITS})",
    }
    buckets = summarize(sketches, f"pmod(hash({group_col}), {MERGE_BUCKETS})", **aggs)
    return sketches.unionByName(
        summarize(buckets, **aggs), allowMissingColumns=True
    ).selectExpr(
        group_col, "n_docs", "theta_sketch_estimate(sketch) AS approx_distinct_words"
    )


def frequent_words(docs: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the non-empty words that account for at least ``min_share`` of all occurrences.

    Returns ``word, approx_n, n_words``.

    There are no false negatives. Counts are never underestimated, and are overestimated by less
    than a quarter of the threshold, so words just below the threshold may also be returned.
    """
    if not _COUNTERS_PER_WORD / _MAX_COUNTERS <= min_share <= 1:
        raise ValueError(
            f"min_share must lie between {_COUNTERS_PER_WORD / _MAX_COUNTERS} and 1"
        )
    n_counters = math.floor(_COUNTERS_PER_WORD / min_share)
    max_results = math.ceil(1 / (0.75 * min_share))
    words = docs.selectExpr(
        "text", f"spark_partition_id() % {MERGE_BUCKETS} AS bucket"
    ).selectExpr("bucket", f"explode({split_words('text', drop_empty=True)}) AS word")
    buckets = summarize(
        words,
        "bucket",
        n_words="count(*)",
        sketch=f"approx_top_k_accumulate(word, {n_counters})",
    )
    # Without a grouping key, this aggregate fails on empty partitions.
    merge_expr = f"approx_top_k_combine(sketch, {n_counters})"
    corpus = summarize(
        buckets, "'all' AS scope", n_words="sum(n_words)", sketch=merge_expr
    )
    return (
        corpus.selectExpr(
            "n_words", f"inline(approx_top_k_estimate(sketch, {max_results}))"
        )
        .filter(f"count >= {min_share!r}BD * n_words")
        .selectExpr("item AS word", "count AS approx_n", "n_words")
    )
