"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import re
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clustally.llm import incidence, jaccard, queries, queries_sql
from clustally.llm.jaccard import drop_near_duplicates, find_near_duplicates
from clustally.llm.tiles import overlap_counts
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    replace_random_words,
    lower_ascii,
    prose,
)
from tests.support.compare import assert_same_rows


def brute_force_near_duplicates(docs, width, threshold):
    """Yield ``(doc_id, n_shingles, component_id, n_links)`` by comparing all shingle set pairs."""
    shingle_sets = []
    for _, text, *_ in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})

    def are_similar(a, b):
        overlap = len(a & b)
        return overlap and Fraction(overlap, len(a) + len(b) - overlap) >= Fraction(
            str(threshold)
        )

    nodes = range(len(docs))
    neighbors = [
        [j for j in nodes if i != j and are_similar(shingle_sets[i], shingle_sets[j])]
        for i in nodes
    ]
    for node in nodes:
        component = [node]
        for member in component:
            component += set(neighbors[member]) - set(component)
        component_id = min(
            {docs[member][0] for member in component} - {None}, default=None
        )
        yield docs[node][0], len(shingle_sets[node]), component_id, len(neighbors[node])


def make_near_duplicate_corpus():
    """Build a large near-duplicate group, exact duplicates, templates, a chain and boilerplate."""
    original = prose("group", 90)
    footer = prose("footer", 30)
    chain_words = prose("chain", 200).split()
    texts = [replace_random_words(original, seed, seed % 4) for seed in range(90)]
    texts += [
        f"{prose('form', size)} serial{i}" for size in (8, 12, 14, 40) for i in range(3)
    ]
    texts += [
        f"{prose('note', size)} only{size}-{i}"
        for size in (9, 11, 40)
        for i in range(3)
    ]
    texts += [prose("note", size) for size in (9, 11)]
    texts += [" ".join(chain_words[start : start + 70]) for start in range(0, 120, 4)]
    texts += [f"{prose(i, i)} {footer}" for i in range(40)]
    texts += [
        "One two",
        "one\tTWO\n",
        "one two three",
        "É",
        "é",
        "a " * 50,
        "a " * 9,
        "",
        None,
    ]
    return [((7 * i) % 211 - 50, text) for i, text in enumerate(texts)]


@settings(deadline=None)
@given(
    *[st.lists(st.sets(st.integers(-3, 4), min_size=1), min_size=1, max_size=12)] * 2
)
def test_overlap_counts_match_set_intersections(left, right):
    left, right = left * 5, right * 3
    arrays = (
        pa.array(map(sorted, sets), pa.list_(pa.int64())) for sets in (left, right)
    )
    assert overlap_counts(*arrays).tolist() == [
        [len(a & b) for b in right] for a in left
    ]


def test_query_matches_reference_sql(sample):
    result_df = queries.near_duplicates(sample.spark, sample.folder)
    assert_same_rows(result_df.collect(), sample.sql(queries_sql.NEAR_DUPLICATES))


@pytest.mark.parametrize("width, threshold", [(5, 0.8), (1, 0.5), (2, 1)])
def test_near_duplicates_match_brute_force(documents, width, threshold):
    docs = make_near_duplicate_corpus()
    result_df = find_near_duplicates(documents(docs), width, threshold)
    assert_same_rows(
        result_df.collect(), brute_force_near_duplicates(docs, width, threshold)
    )


def test_small_shards_and_blocks_match_brute_force(documents, either_join, monkeypatch):
    monkeypatch.setattr(incidence, "SHARD_BYTES", 8000)
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 6)
    docs = make_near_duplicate_corpus()
    result_df = find_near_duplicates(documents(docs), 4, 0.85)
    assert_same_rows(result_df.collect(), brute_force_near_duplicates(docs, 4, 0.85))


def test_tile_pruning_preserves_connected_components(
    documents, either_join, monkeypatch
):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 6)
    variant = replace_random_words(prose("group", 90), "cousin", 2)
    docs = make_near_duplicate_corpus() + [
        (200 + seed, replace_random_words(variant, seed, seed % 3))
        for seed in range(60)
    ]
    expected = {
        component_id
        for _, _, component_id, _ in brute_force_near_duplicates(docs, 4, 0.85)
    }
    deduplicated_df = drop_near_duplicates(documents(docs), 4, 0.85)
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(expected)


@pytest.fixture
def placements(monkeypatch):
    """Record every row-to-tile assignment made during the test."""
    original_multiplied = jaccard._multiplied
    assignments = []

    def record_assignments(rows, assignments_df, ratio):
        assignments.extend(assignments_df.distinct().collect())
        return original_multiplied(rows, assignments_df, ratio)

    monkeypatch.setattr(jaccard, "_multiplied", record_assignments)
    return assignments


def test_dense_group_uses_few_tiles_per_row(documents, placements, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 10)
    texts = [f"head{i // 20} {prose('group', 200)} tail{i % 20}" for i in range(400)]
    assert [row.doc_id for row in drop_near_duplicates(documents(texts)).collect()] == [
        0
    ]
    assert len(placements) <= 4 * len(texts)


def test_recurring_edits_do_not_split_group_into_many_blocks(documents, placements):
    texts = [replace_random_words(prose("group", 100), seed, 2) for seed in range(800)]
    find_near_duplicates(documents(texts))
    assert len({row.block for row in placements}) <= 5


def test_similarity_threshold_is_inclusive(documents):
    docs_df = documents(
        [
            "a b c d e",
            "a b c d",
            "a b c",
            LONG_TEXT,
            replace_random_words(LONG_TEXT, 0, 500),
        ]
    )
    deduplicated_df = drop_near_duplicates(docs_df, shingle_words=1, threshold=0.8)
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 2, 3]


def test_handles_edge_case_documents(odd_documents):
    assert_same_rows(
        find_near_duplicates(odd_documents).collect(),
        brute_force_near_duplicates(EDGE_CASE_ROWS, 5, 0.8),
    )


def test_preserves_distinct_texts_with_duplicate_or_null_ids(documents):
    docs_df = documents([(1, "a b"), (2, "A b"), (2, "c"), (None, "a  b"), (None, "d")])
    deduplicated_df = drop_near_duplicates(docs_df).select("doc_id", "text")
    assert_same_rows(deduplicated_df.collect(), [(1, "a b"), (2, "c"), (None, "d")])


def test_handles_empty_input_and_rejects_invalid_parameters(documents):
    assert find_near_duplicates(documents([])).collect() == []
    for width, threshold in [(0, 0.8), (5, 0), (5, 1.1)]:
        with pytest.raises(ValueError):
            find_near_duplicates(documents([]), width, threshold)
