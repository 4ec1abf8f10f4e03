"""Word count and vocabulary queries on the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clustally.jobs import vocabulary_growth as growth
from clustally.operators.text import counts, sketches, topics, vocabulary
from clustally.plans.inputs import SEED
from clustally.sources.store import TableStore
from clustally.sources.tables import read_table
from clustally.workspace import new_scratch_path


def doc_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in each document."""
    return counts.doc_term_counts(
        _read_corpus(spark, data_dir).select("doc_id", "text")
    )


def word_counts(
    spark: SparkSession, data_dir: str, salt_buckets: int | None = None
) -> DataFrame:
    """Count the occurrences of each word in the corpus."""
    return counts.word_counts(_read_corpus(spark, data_dir), salt_buckets)


def salted_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words, pre-aggregating each word's partial counts in eight salt buckets."""
    return word_counts(spark, data_dir, salt_buckets=8)


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct words."""
    return vocabulary.vocabulary_size(_read_corpus(spark, data_dir))


def avg_word_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean length of the distinct words."""
    return vocabulary.avg_word_length(_read_corpus(spark, data_dir))


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document count, vocabulary size and average word length in a single scan."""
    return vocabulary.corpus_stats(_read_corpus(spark, data_dir))


def corpus_stats_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up corpus statistics by language and source, by language, and overall."""
    documents = read_table(spark, data_dir, "documents", heavy=True)
    return vocabulary.corpus_stats_rollup(documents, "lang", "source", drop_empty=True)


def word_frequency_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words by frequency, with the cumulative share of tokens covered."""
    return counts.word_frequency_ranks(
        counts.word_counts(_read_corpus(spark, data_dir), drop_empty=True)
    )


def word_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct words and total occurrences by word length."""
    return counts.word_length_distribution(word_counts(spark, data_dir))


def doc_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top five keywords by TF-IDF."""
    return counts.doc_keywords(_read_corpus(spark, data_dir), top=5)


def vocabulary_growth(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the corpus statistics after each batch is merged into a stored word table."""
    folder = folder or new_scratch_path(spark, "vocabulary")
    store = growth.merge_documents(_read_corpus(spark, data_dir), folder)
    return growth.vocabulary_growth(store)


def approx_vocabulary_size(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Estimate the vocabulary size of each file and of the corpus from stored per-file sketches."""
    folder = folder or new_scratch_path(spark, "vocabulary-sketches")
    store = TableStore(spark, folder)
    file_sketches = store.append(
        "files",
        sketches.vocabulary_sketches(_read_corpus(spark, data_dir), "file_name"),
    )
    store.commit()
    return sketches.vocabulary_estimates(file_sketches, "file_name")


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that account for at least 0.1% of all tokens, using bounded memory."""
    return sketches.frequent_words(_read_corpus(spark, data_dir), min_share=0.001)


def cluster_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the documents into six topics."""
    return topics.cluster_documents(_read_corpus(spark, data_dir), k=6, seed=SEED)


def _read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines", heavy=True)
