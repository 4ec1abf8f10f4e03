"""Tests for the FM-index and benchmark decontamination against brute-force references."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clustally.llm import decontamination, queries
from clustally.llm.arrays import lengths_to_offsets
from clustally.llm.decontamination import (
    find_contaminated_spans,
    remove_contaminated_spans,
)
from clustally.llm.fm_index import FMIndex, suffix_array
from clustally.workspace import create_local_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    REPEATED_TEXT,
    lower_ascii,
    prose,
)
from tests.support.compare import assert_same_rows

token_sequences = st.lists(st.sampled_from([1, 2, 3, 70_000]), min_size=1, max_size=200)


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force_contamination(docs, items, window):
    """Yield ``(doc_id, n_words, n_hit, item_ids)`` by looking up every word n-gram."""
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window + 1, min(len(words), 1))):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window]), set()
            ).add(item_id)
    for doc_id, text, *_ in docs:
        words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


@pytest.fixture
def benchmark_of(spark):
    return lambda items: create_local_df(spark, items, "item_id bigint, text string")


@settings(deadline=None)
@given(token_sequences)
def test_suffix_array_matches_naive_sort(tokens):
    terminated = [*tokens, 0]
    expected = sorted(range(len(terminated)), key=lambda start: terminated[start:])
    assert suffix_array(np.array(terminated)).tolist() == expected


@settings(deadline=None)
@given(token_sequences, st.data())
def test_fm_index_locates_every_occurrence(tokens, data):
    phrase = st.lists(st.sampled_from([*tokens, -1]), min_size=1, max_size=5)
    phrases = data.draw(st.lists(phrase, min_size=1, max_size=8))
    index = FMIndex(np.array(tokens))
    lengths = np.array(list(map(len, phrases)))
    match_ranges = index.search(
        np.concatenate(phrases), lengths_to_offsets(lengths)[:-1], lengths
    )
    for phrase, first, count in zip(phrases, *match_ranges):
        expected = [
            i for i in range(len(tokens)) if tokens[i : i + len(phrase)] == phrase
        ]
        assert sorted(index.locate(np.arange(first, first + count))) == expected


def test_query_matches_brute_force(sample):
    docs = sample.sql("FROM documents")
    items = sample.sql("FROM benchmark")
    expected = [
        (
            i,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for i, n_words, n_hit, ids in brute_force_contamination(docs, items, 10)
    ]
    result_df = queries.benchmark_overlap(sample.spark, sample.folder).drop(
        "removal_spans"
    )
    assert_same_rows(result_df.collect(), expected)
    assert any(row[-1] for row in expected)


def test_small_shards_and_blocks_match_brute_force(
    documents, benchmark_of, monkeypatch
):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 500)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 100)
    docs = [(i, prose(i, 2 * i, vocabulary=4)) for i in range(60)]
    items = [(i % 9, prose(f"item {i}", 2 + i % 6, vocabulary=5)) for i in range(12)]
    result_df = find_contaminated_spans(documents(docs), benchmark_of(items), window=4)
    assert_same_rows(
        result_df.drop("spans").collect(), brute_force_contamination(docs, items, 4)
    )


def test_handles_edge_case_documents_and_benchmark_items(odd_documents, benchmark_of):
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "漢字"),
        (10, LONG_TEXT[-300:].upper()),
    ]
    items += [(9, REPEATED_TEXT), (9, REPEATED_TEXT), (11, REPEATED_TEXT)]
    result_df = find_contaminated_spans(odd_documents, benchmark_of(items))
    assert_same_rows(
        result_df.drop("spans").collect(),
        brute_force_contamination(EDGE_CASE_ROWS, items, 10),
    )


def test_merges_and_removes_contaminated_spans(documents, benchmark_of):
    docs_df = documents(
        ["é𝒳: A b, c-d; e f g! h a b c.", "a b c", "a b e f g c", "a b d"]
    )
    benchmark_df = benchmark_of([(1, "a b c d"), (2, "e f g")])
    row = (
        find_contaminated_spans(docs_df, benchmark_df, window=3)
        .filter("doc_id = 0")
        .first()
    )
    assert row.spans == [(4, 19, 1, 8), (23, 28, 9, 12)]

    cleaned_df = remove_contaminated_spans(
        docs_df, benchmark_df, window=3, length_column="n_chars"
    )
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "n_chars").collect(),
        [(0, "é𝒳: […]! h […].", 15), (2, "a b […] c", 9), (3, "a b d", 5)],
    )
    assert (
        find_contaminated_spans(cleaned_df, benchmark_df, window=3)
        .filter("n_hit > 0")
        .isEmpty()
    )


def test_handles_empty_inputs(documents, odd_documents, benchmark_of):
    assert (
        find_contaminated_spans(documents([]), benchmark_of([(1, "a")])).collect() == []
    )
    result_df = remove_contaminated_spans(
        odd_documents, benchmark_of([]), length_column="n_chars"
    )
    assert_same_rows(result_df.collect(), odd_documents.collect())


def test_span_removal_evaluates_udf_once_without_shuffle(
    documents, benchmark_of, capsys
):
    remove_contaminated_spans(documents(["a b"]), benchmark_of([(1, "a")])).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
