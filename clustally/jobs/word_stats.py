"""Compute vocabulary statistics for text files with one document per line."""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from clustally.operators.text.vocabulary import corpus_stats
from clustally.sources.formats import read_documents
from clustally.workspace import create_local_df


@dataclass(frozen=True)
class WordStats:
    """Summary statistics for a corpus. Word length is averaged over distinct words."""

    n_docs: int
    n_distinct_words: int
    avg_word_length: float | None

    def __str__(self) -> str:
        return (
            f"Documents: {self.n_docs}\n"
            f"Distinct words: {self.n_distinct_words}\n"
            f"Average word length: {self.avg_word_length}"
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the statistics as a single-row DataFrame."""
        schema = "n_docs bigint, n_distinct_words bigint, avg_word_length double"
        return create_local_df(spark, [astuple(self)], schema)


def word_stats(
    spark: SparkSession, path: str, partitions: int | None = None
) -> WordStats:
    """Compute corpus statistics for the text files at ``path``.

    ``partitions`` sets the minimum number of read tasks and the number of salt buckets for each
    word's counts. It does not affect the result.
    """
    docs = read_documents(spark, path, partitions)
    return WordStats(*corpus_stats(docs, salt_buckets=partitions).first())
