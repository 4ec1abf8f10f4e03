"""Tests for exact deduplication, including groups that span range partitions and batches."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import substring

from clustally.llm import exact_dedup, queries, queries_sql
from clustally.llm.exact_dedup import (
    find_duplicate_groups,
    drop_exact_duplicates,
    fold_case_and_space,
)
from tests.support.compare import assert_same_rows

# One third of the texts are identical, and all share a common prefix.
SKEWED_TEXTS = [
    "the same opening " * 9 + ("hot" if i % 3 == 0 else str(i % 70)) for i in range(300)
]


def expected_groups(texts, pick):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[text].append(doc_id)
    return [
        (i, pick(ids), len(ids), i == pick(ids)) for ids in groups.values() for i in ids
    ]


def test_query_matches_reference_sql(sample):
    result_df = queries.exact_duplicates(sample.spark, sample.folder)
    assert_same_rows(result_df.collect(), sample.sql(queries_sql.EXACT_DUPLICATES))


@pytest.mark.parametrize("keep, pick", [("smallest", min), ("largest", max)])
def test_groups_duplicates_across_batches(
    documents, small_batches, either_join, keep, pick
):
    docs_df = documents(SKEWED_TEXTS)
    expected = expected_groups(SKEWED_TEXTS, pick)
    assert_same_rows(
        find_duplicate_groups(docs_df, keep=keep).drop("content_sha256").collect(),
        expected,
    )
    retained_ids = sorted(
        row.doc_id for row in drop_exact_duplicates(docs_df, keep=keep).collect()
    )
    assert retained_ids == sorted(row[0] for row in expected if row[3])


def test_distinguishes_texts_with_colliding_splitter_keys(
    documents, small_batches, monkeypatch
):
    monkeypatch.setattr(
        exact_dedup, "_splitter", lambda content: substring(content, 1, 1)
    )
    groups_df = find_duplicate_groups(documents(SKEWED_TEXTS)).drop("content_sha256")
    assert_same_rows(groups_df.collect(), expected_groups(SKEWED_TEXTS, min))


def test_compares_normalized_text_and_preserves_original(documents):
    docs_df = documents([" Ça  va ?", "ça va ?\n", "ca va ?"])
    assert drop_exact_duplicates(docs_df).count() == 3
    deduplicated_df = drop_exact_duplicates(docs_df, fold_case_and_space).select(
        "doc_id", "text"
    )
    assert_same_rows(deduplicated_df.collect(), [(0, " Ça  va ?"), (2, "ca va ?")])


def test_handles_edge_case_documents(odd_documents):
    singletons = [(doc_id, doc_id, 1, True) for doc_id in (3, 4, None, -6)]
    assert_same_rows(
        find_duplicate_groups(odd_documents).drop("content_sha256").collect(),
        [
            (1, 1, 2, True),
            (2, 1, 2, False),
            (5, 5, 2, True),
            (5, 5, 2, False),
            *singletons,
        ],
    )
    deduplicated_df = drop_exact_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    assert_same_rows(
        deduplicated_df.collect(),
        {row for row in odd_documents.collect() if row.doc_id != 2},
    )


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_prefers_row_with_non_null_id(documents, keep):
    assert (
        drop_exact_duplicates(documents([(None, "a"), (7, "a")]), keep=keep)
        .first()
        .doc_id
        == 7
    )


def test_handles_empty_input_and_rejects_invalid_keep_option(documents):
    assert (
        find_duplicate_groups(documents([])).collect()
        == drop_exact_duplicates(documents([])).collect()
        == []
    )
    with pytest.raises(ValueError, match="newest"):
        find_duplicate_groups(documents([]), keep="newest")
