"""Tests for TF-IDF keyword correctness across hot/cold vocabulary splits, and shuffle volume."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from clustally.operators.relational import skew
from clustally.operators.text.counts import doc_keywords
from clustally.workspace import create_local_df
from tests.support.compare import assert_same_rows
from tests.support.executions import executed_plans, track_rows_shuffled

DOCS_SCHEMA = "doc_id bigint, text string"


def reference_keywords(rows, top_n):
    doc_counts = [
        (doc_id, Counter(filter(None, (text or "").split(" "))))
        for doc_id, text in rows
    ]
    doc_freq = Counter(word for _, word_counts in doc_counts for word in word_counts)
    terms_by_doc = defaultdict(list)
    for doc_id, word_counts in doc_counts:
        for word, term_freq in word_counts.items():
            score = round(term_freq * math.log(len(rows) / doc_freq[word]), 9)
            terms_by_doc[doc_id].append((word, term_freq, doc_freq[word], score))
    return [
        (doc_id, rank, *term)
        for doc_id, terms in terms_by_doc.items()
        for rank, term in enumerate(
            sorted(terms, key=lambda term: (-term[3], term[0]))[:top_n], 1
        )
    ]


def test_common_words_are_counted_once_and_not_shuffled(
    spark, monkeypatch, session_setting
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 5000)
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Synthetic documents: each has 30 of the 50 common words, plus one unique word.
    rng = np.random.default_rng(1)
    words = [
        [f"own{i}", *(f"w{w}" for w in rng.permutation(50)[:30])] for i in range(500)
    ]
    rows = list(enumerate(map(" ".join, words)))
    with track_rows_shuffled(spark) as rows_shuffled, executed_plans(spark) as plans:
        actual = doc_keywords(create_local_df(spark, rows, DOCS_SCHEMA)).collect()
    assert_same_rows(actual, reference_keywords(rows, 5))
    assert sum(rows_shuffled) < 7 * len(rows)
    assert "".join(plans).count("Generate explode(array_distinct") == 1


@pytest.mark.parametrize("broadcast_bytes", [0, 400, 1 << 20])
def test_edge_case_documents_match_reference(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    # Synthetic data: null and duplicate ids, and null, blank or duplicate texts.
    rows = [
        (1, "a b b c"),
        (1, "a b b c"),
        (2, "a d"),
        (2, "d d e"),
        (None, "a f"),
        (None, "g"),
    ]
    rows += [
        (3, None),
        (4, ""),
        (5, "  "),
        (6, " a  A\ta \U0001f600 ～ b " + "w" * 3000),
    ]
    actual = doc_keywords(create_local_df(spark, rows, DOCS_SCHEMA), top=3).collect()
    assert_same_rows(actual, reference_keywords(rows, 3))


@pytest.mark.parametrize("n_words", [100, 20_000])
def test_broadcast_size_stays_bounded_as_vocabulary_grows(spark, monkeypatch, n_words):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 2000)
    words_df = spark.range(1, n_words + 1).selectExpr(
        "IF(id = 2, repeat('w', 3000), string(id)) AS word", "100000 div id AS n_docs"
    )
    hot_rows, cold_rows = (
        df.collect() for df in skew.split_hot_cold(words_df, "word", "n_docs")
    )
    assert 0 < sum(len(row.word) + 32 for row in hot_rows) <= 2000
    assert sorted(hot_rows + cold_rows) == sorted(words_df.collect())
