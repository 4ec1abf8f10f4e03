"""Tests for the corpus statistics rollup: results against a reference, and shuffle volume."""

from collections import defaultdict
from itertools import product
from statistics import fmean

import pytest

from clustally.operators.text.vocabulary import corpus_stats_rollup
from clustally.workspace import create_local_df
from tests.support.compare import assert_same_rows
from tests.support.executions import track_rows_shuffled

GROUP_COLUMNS = ("lang", "source", "year")
DOCS_SCHEMA = "lang string, source string, year int, text string"


def reference_rollup(rows, depth):
    texts_by_group = defaultdict(list)
    for row, n in product(rows, range(depth + 1)):
        texts_by_group[
            ("all", *GROUP_COLUMNS)[n], *row[:n], *[None] * (depth - n)
        ].append(row[-1] or "")
    for key, texts in texts_by_group.items():
        words = [word for text in texts for word in text.split(" ") if word]
        lengths = [len(word) for word in set(words)]
        yield (
            *key,
            len(texts),
            len(words),
            len(lengths),
            fmean(lengths) if words else None,
        )


def test_subtotals_do_not_multiply_shuffled_rows(spark):
    # Each synthetic document has 100 words unique to it, plus one shared by all documents.
    rows = [
        (f"lang{i % 3}", f"source{i}", 0, " the ".join(f"w{i}-{j}" for j in range(100)))
        for i in range(12)
    ]
    with track_rows_shuffled(spark) as shuffled:
        actual = corpus_stats_rollup(
            create_local_df(spark, rows, DOCS_SCHEMA), *GROUP_COLUMNS[:2]
        ).collect()
    assert_same_rows(actual, reference_rollup(rows, 2))
    n_group_word_pairs = 101 * len(rows)
    assert (
        max(shuffled) <= n_group_word_pairs and sum(shuffled) < 2.2 * n_group_word_pairs
    )


@pytest.mark.parametrize("depth", range(len(GROUP_COLUMNS) + 1))
def test_counts_null_groups_and_empty_documents_at_every_level(spark, depth):
    # Synthetic edge cases: null and empty grouping keys, and null, blank and duplicate texts.
    texts = ["a b", None, " a  A\nb \U0001f600", "", "ccc a a", "b", "  "]
    keys = product([None, "", "en"], [None, "", "web"], [None, 0, 2020])
    rows = [(*key, texts[i % len(texts)]) for i, key in enumerate(keys)]
    rows += [*rows[:4], ("mute", None, 1, None), (None, None, None, "nowhere-else")]
    docs = create_local_df(spark, rows, DOCS_SCHEMA)
    actual = corpus_stats_rollup(
        docs, *GROUP_COLUMNS[:depth], drop_empty=True
    ).collect()
    assert_same_rows(actual, reference_rollup(rows, depth))
