"""Exact vocabulary statistics. Average word length is computed over distinct words."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clustally.functions.text import split_words
from clustally.operators.relational.grouping import summarize, summarize_salted
from clustally.workspace import create_local_df

_COUNT_EXPRESSIONS = {
    "n": "int(word IS NOT NULL)",
    "n_openings": "int(coalesce(_position, 0) = 0)",
}
_STAT_EXPRESSIONS = {
    "n_docs": "coalesce(sum(n_openings), 0)",
    "n_words": "coalesce(sum(n), 0)",
    "n_distinct_words": "count(word)",
    "avg_word_length": "avg(length(word))",
}


def count_words_by_group(
    docs: DataFrame, *group_cols: str, drop_empty: bool = False
) -> DataFrame:
    """Return ``word, n, n_openings`` per group. Documents with no words yield a null word.

    ``n_openings`` counts the documents that begin with the word. Its sum is the number of
    documents, so one scan of the text yields every corpus statistic.
    """
    aggs = {name: f"sum({expr})" for name, expr in _COUNT_EXPRESSIONS.items()}
    return summarize(_words(docs, group_cols, drop_empty), *group_cols, "word", **aggs)


def summarize_word_counts(word_counts: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate word counts to ``n_docs, n_words, n_distinct_words, avg_word_length`` per group."""
    return summarize(word_counts, *group_cols, **_STAT_EXPRESSIONS)


def corpus_stats(
    docs: DataFrame, drop_empty: bool = False, salt_buckets: int | None = None
) -> DataFrame:
    """Return one row of ``n_docs, n_distinct_words, avg_word_length``, unaffected by salting."""
    aggs = {name: ("sum", expr) for name, expr in _COUNT_EXPRESSIONS.items()}
    word_counts = summarize_salted(
        _words(docs, (), drop_empty), "word", salt_buckets, **aggs
    )
    return summarize_word_counts(word_counts).drop("n_words")


def vocabulary_size(docs: DataFrame, drop_empty: bool = False) -> DataFrame:
    """Return one row with the exact ``n_distinct_words``."""
    return corpus_stats(docs, drop_empty).select("n_distinct_words")


def avg_word_length(docs: DataFrame, drop_empty: bool = False) -> DataFrame:
    """Return one row with ``avg_word_length`` in code points (null if there are no words)."""
    return corpus_stats(docs, drop_empty).select("avg_word_length")


def corpus_stats_rollup(
    docs: DataFrame, *group_cols: str, drop_empty: bool = False
) -> DataFrame:
    """Compute corpus statistics at every rollup level of ``group_cols``, including the grand total.

    ``grain`` names the finest grouping column of a row, or is ``all``. This distinguishes a
    subtotal from a group whose value is null.
    """
    by_level = _expand_rollup_levels(
        count_words_by_group(docs, *group_cols, drop_empty=drop_empty), group_cols
    )
    # Emit a grand total row even if there are no documents.
    grand_total = create_local_df(
        docs.sparkSession, [(len(group_cols),)], "n_omitted int"
    )
    by_level = by_level.unionByName(grand_total, allowMissingColumns=True)
    grains = ", ".join(f"'{name}'" for name in [*reversed(group_cols), "all"])
    return summarize_word_counts(
        by_level, f"get(array({grains}), n_omitted) AS grain", *group_cols
    )


def _expand_rollup_levels(
    word_counts: DataFrame, group_cols: tuple[str, ...]
) -> DataFrame:
    """Replicate each row per rollup level, setting the last ``n_omitted`` group columns to null.

    Within a subtotal, only the first row for each word keeps the word, so it is counted once. One
    shuffle by word deduplicates all levels, and each word has at most one row per group.
    """
    window = f"OVER (PARTITION BY word ORDER BY {', '.join(group_cols)})"
    matches_prev = [f"lag({key}) {window} <=> {key}" for key in ("word", *group_cols)]
    dedup_exprs = [
        f"IF({' AND '.join(matches_prev[:-n])}, NULL, word)"
        for n in range(1, len(matches_prev))
    ]
    group_exprs = [
        f"IF(n_omitted < {len(group_cols) - i}, {c}, NULL) AS {c}"
        for i, c in enumerate(group_cols)
    ]
    return (
        word_counts.selectExpr(
            *group_cols,
            *_COUNT_EXPRESSIONS,
            f"array({', '.join(['word', *dedup_exprs])}) AS _words",
        )
        .selectExpr("*", "posexplode(_words) AS (n_omitted, word)")
        .selectExpr("n_omitted", *group_exprs, "word", *_COUNT_EXPRESSIONS)
    )


def _words(docs: DataFrame, group_cols: tuple[str, ...], drop_empty: bool) -> DataFrame:
    explode_expr = (
        f"posexplode_outer({split_words('text', drop_empty)}) AS (_position, word)"
    )
    return docs.selectExpr(*group_cols, explode_expr)
