"""Per-document and corpus-wide word counts.

Text is split on single spaces, and words are compared exactly. Empty strings count as words unless
``drop_empty`` is set, and null text is treated as a document with no words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from clustally.functions.names import quote_columns
from clustally.functions.numbers import rounded_score
from clustally.functions.text import run_end_positions, run_lengths, split_words
from clustally.operators.relational.grouping import summarize, summarize_salted
from clustally.operators.relational.ordering import top_n_per_group, with_prefix_sums
from clustally.operators.relational.skew import (
    skew_join,
    split_hot_cold,
    repartition_by_keys,
)
from clustally.workspace import materialize


def doc_term_counts(docs: DataFrame, drop_empty: bool = False) -> DataFrame:
    """Return ``word, n`` for each distinct word per document, keeping all columns but ``text``.

    Each document's words are sorted and counted within its own row, so nothing is shuffled.
    """
    other_cols = quote_columns([column for column in docs.columns if column != "text"])
    return (
        docs.selectExpr(
            *other_cols, f"sort_array({split_words('text', drop_empty)}) AS _words"
        )
        .selectExpr("*", f"{run_end_positions('_words')} AS _ends")
        .selectExpr(*other_cols, f"inline({run_lengths('_words', '_ends')})")
    )


def word_counts(
    docs: DataFrame, salt_buckets: int | None = None, drop_empty: bool = False
) -> DataFrame:
    """Return ``word, n`` for the corpus. ``salt_buckets`` reduces skew without changing counts."""
    words = docs.selectExpr(f"explode({split_words('text', drop_empty)}) AS word")
    return summarize_salted(words, "word", salt_buckets, n=("sum", "1L"))


def word_frequency_ranks(counts: DataFrame) -> DataFrame:
    """Rank a ``word, n`` table by descending frequency, breaking ties in code point order.

    ``coverage`` is the cumulative share of all occurrences up to and including that ``place``.
    """
    ranked = with_prefix_sums(counts, ["-n", "word"], words="1L", occurrences="n")
    return ranked.selectExpr(
        "word",
        "n",
        "words + 1 AS place",
        "(occurrences + n) / all_occurrences AS coverage",
    )


def word_length_distribution(counts: DataFrame) -> DataFrame:
    """Count distinct words, total occurrences and words seen once, by length in code points."""
    return summarize(
        counts,
        "length(word) AS word_length",
        n_distinct_words="count(*)",
        n_words="sum(n)",
        n_seen_once="count_if(n = 1)",
    )


def doc_keywords(docs: DataFrame, top: int = 5) -> DataFrame:
    """Return each document's ``top`` non-empty words by TF-IDF.

    The score is ``n * ln(document count / document frequency)``.

    Raw text is much smaller than its exploded words, so it is repartitioned by document before
    tokenizing. Document frequencies are broadcast for a bounded number of common words. Only rare
    words are shuffled: first by word to join their frequencies, then by document.
    """
    words_expr = (
        f"explode(array_distinct({split_words('text', drop_empty=True)})) AS word"
    )
    doc_freqs = materialize(
        summarize(docs.selectExpr(words_expr), "word", n_docs="count(*)")
    )
    common, rare = split_hot_cold(doc_freqs, "word", "n_docs")

    def get_term_stats(texts: DataFrame) -> DataFrame:
        return doc_term_counts(texts, drop_empty=True).join(
            broadcast(common), "word", "left"
        )

    texts = docs.select("doc_id", "text")
    rare_terms = get_term_stats(texts).filter("n_docs IS NULL").drop("n_docs")
    rare_terms = skew_join(rare_terms, rare, ["word"], weight="n_docs")
    # Both inputs are co-partitioned by doc_id, so ranking their union needs no further shuffle.
    terms = get_term_stats(repartition_by_keys(texts, "doc_id")).unionByName(
        repartition_by_keys(rare_terms, "doc_id")
    )

    tfidf_expr = rounded_score(f"n * ln({docs.count()}D / n_docs)")
    scored = terms.selectExpr("*", f"{tfidf_expr} AS score")
    # Rare words appear twice. The duplicate with a null n_docs ranks last and is filtered out.
    keywords = top_n_per_group(scored, "doc_id", ["-score NULLS LAST", "word"], top)
    keywords = keywords.filter("n_docs IS NOT NULL")
    return keywords.select("doc_id", "place", "word", "n", "n_docs", "score")
