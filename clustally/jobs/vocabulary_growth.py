"""Incrementally update a stored word count table from batches of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clustally.jobs.deliveries import merge_new_records
from clustally.operators.relational.grouping import summarize
from clustally.operators.relational.ordering import with_prefix_sums
from clustally.operators.text.vocabulary import count_words_by_group
from clustally.sources.store import TableStore
from clustally.workspace import create_local_df

TABLE = "words"

_GROWTH_SCHEMA = (
    "batch_no int, n_docs bigint, n_words bigint, n_distinct_words bigint, n_new_words bigint, "
    "avg_word_length double"
)


def merge_documents(docs: DataFrame, folder: str) -> TableStore:
    """Merge the word counts of every new ``doc_id`` into the ``word, n, first_batch`` table."""
    store = TableStore(docs.sparkSession, folder)
    merge_new_records(
        store,
        "deliveries",
        docs,
        "doc_id",
        lambda df: count_words_by_group(df, "batch_no"),
    )
    if "deliveries" in store:
        # Record batch sizes before merging, since the word table does not keep per-batch counts.
        batch_sizes = summarize(
            store.read("deliveries"), "batch_no", docs="sum(n_openings)", words="sum(n)"
        )
        store.append("sizes", batch_sizes)
        store.tidy("sizes")
        store.replace(TABLE, read_words(store))
        store.drop("deliveries")
        store.commit()
    return store


def read_words(store: TableStore) -> DataFrame:
    """Return ``word, n, first_batch`` as of the last merged batch."""
    if "deliveries" not in store:
        return store.read(TABLE)
    counts = store.read("deliveries").selectExpr("word", "n", "batch_no AS first_batch")
    if TABLE in store:
        counts = counts.unionByName(store.read(TABLE))
    return summarize(counts, "word", n="sum(n)", first_batch="min(first_batch)")


def vocabulary_growth(store: TableStore) -> DataFrame:
    """Return one row of cumulative corpus statistics per batch, without rereading documents."""
    if TABLE not in store:
        return create_local_df(store.spark, [], _GROWTH_SCHEMA)
    new_words = store.read(TABLE).filter("word IS NOT NULL")
    new_words = new_words.selectExpr(
        "first_batch AS batch_no", "1 AS debuts", "length(word) AS letters"
    )
    metric_cols = ("docs", "words", "debuts", "letters")
    batch_totals = summarize(
        store.read("sizes").unionByName(new_words, allowMissingColumns=True),
        "batch_no",
        **{col: f"coalesce(sum({col}), 0)" for col in metric_cols},
    )
    running_totals = with_prefix_sums(
        batch_totals, ["batch_no"], **{f"earlier_{col}": col for col in metric_cols}
    )
    return running_totals.selectExpr(
        "batch_no",
        "earlier_docs + docs AS n_docs",
        "earlier_words + words AS n_words",
        "earlier_debuts + debuts AS n_distinct_words",
        "debuts AS n_new_words",
        "try_divide(earlier_letters + letters, earlier_debuts + debuts) AS avg_word_length",
    )
