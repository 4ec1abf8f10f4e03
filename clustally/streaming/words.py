"""Corpus-wide word counts from a stream of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clustally.functions.text import split_words
from clustally.operators.relational.grouping import summarize
from clustally.sources.store import TableStore
from clustally.streaming.job import StreamJob


class WordCounter(StreamJob):
    """Maintains word counts in the ``words`` table for documents with ``batch_no`` and ``text``.

    Counts are additive, so each micro-batch writes only its partial counts. The vocabulary is never
    held in streaming state, and the cost of a micro-batch does not grow with vocabulary size.
    """

    def prepare(self, source_df: DataFrame) -> DataFrame:
        # Append each document's distinct words so one explode yields term and document frequencies.
        explode_expr = (
            "posexplode(concat(words, array_distinct(words))) AS (position, word)"
        )
        return (
            source_df.selectExpr(
                "batch_no AS last_batch", f"{split_words('text')} AS words"
            )
            .selectExpr("*", "size(words) AS length")
            .selectExpr("last_batch", "length", explode_expr)
            .selectExpr(
                "word",
                "int(position < length) AS n",
                "int(position >= length) AS n_docs",
                "last_batch",
            )
        )

    def apply(self, batch_df: DataFrame, store: TableStore) -> None:
        store.append("words", self._per_word(batch_df))
        store.tidy("words", self._per_word)

    def result(self) -> DataFrame:
        """Return word counts as ``word, n, n_docs, last_batch``."""
        return self.tables().read_merged("words", self._per_word)

    @staticmethod
    def _per_word(counts_df: DataFrame) -> DataFrame:
        return summarize(
            counts_df,
            "word",
            n="sum(n)",
            n_docs="sum(n_docs)",
            last_batch="max(last_batch)",
        )
