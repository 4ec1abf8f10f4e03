"""Tests for the review and text operators against hand-computed results."""

import pytest

from clustally.operators.reviews import normalization, offsets, ranking, segments
from clustally.operators.text import counts, sketches, topics, vocabulary
from clustally.workspace import create_local_df
from tests.support.compare import assert_same_rows

REVIEW_SCHEMA = "product_id string, user_id string, rating double"


@pytest.fixture
def reviews(spark):
    """Return reviews that cover the ranking edge cases.

    Includes tied scores, a user with a single review, a duplicate (product, user) pair and a
    product whose maximum normalized rating is negative.
    """
    rows = [
        ("P1", "U1", 5),
        ("P2", "U1", 1),
        ("P3", "U1", 3),
        ("P2", "U2", 5),
        ("P4", "U2", 1),
    ]
    return create_local_df(
        spark, [*rows, ("P3", "U3", 4), ("P5", "U4", 4), ("P5", "U4", 3)], REVIEW_SCHEMA
    )


def documents(spark, *texts):
    return create_local_df(spark, enumerate(texts), "doc_id bigint, text string")


@pytest.mark.parametrize("buckets", [None, 3])
def test_products_rank_by_score_and_then_by_id(reviews, buckets):
    expected = [
        (1, "P1", 2.0),
        (2, "P2", 2.0),
        (3, "P5", 0.5),
        (4, "P3", 0.0),
        (5, "P4", -2.0),
    ]
    assert_same_rows(ranking.best_products(reviews, 10, buckets).collect(), expected)


def test_top_products_with_and_without_ties_at_cutoff(reviews):
    scores_df = ranking.max_norm_ratings(normalization.normalize_ratings(reviews))
    assert ranking.top_products(scores_df, 1).collect() == [(1, "P1", 2.0)]
    assert_same_rows(
        ranking.top_products_with_ties(scores_df, 1).collect(),
        [("P1", 2.0, 1), ("P2", 2.0, 1)],
    )


@pytest.mark.parametrize("shortlist, top", [(1, 1), (2, 2), (3, 2), (3, 3), (4, 5)])
def test_ranking_is_independent_of_user_shortlist_size(
    reviews, monkeypatch, shortlist, top
):
    monkeypatch.setattr(ranking, "SHORTLISTED_USERS", shortlist)
    scores_df = ranking.max_norm_ratings(normalization.normalize_ratings(reviews))
    expected = ranking.top_products_with_ties(scores_df, top).collect()
    assert_same_rows(ranking.best_products_with_ties(reviews, top).collect(), expected)


def test_normalization_preserves_columns_with_special_characters(reviews):
    normalized_df = normalization.normalize_ratings(
        reviews.selectExpr("*", "1 AS `shop no.`")
    )
    assert normalized_df.columns == [*reviews.columns, "shop no.", "norm_rating"]


def test_normalize_as_of_uses_only_strictly_earlier_reviews(spark):
    rows = [
        ("a", "u", 1, 10),
        ("b", "u", 3, 10),
        ("c", "u", 5, 11),
        ("d", "u", 4, None),
    ]
    scored_df = normalization.normalize_as_of(
        create_local_df(spark, rows, f"{REVIEW_SCHEMA}, ts bigint")
    )
    actual = scored_df.select("product_id", "n_earlier", "norm_rating").collect()
    assert_same_rows(actual, [("a", 0, None), ("b", 0, None), ("c", 2, 3.0)])


def test_cold_start_prediction_uses_global_mean(spark, reviews):
    pairs_df = create_local_df(
        spark, [("new", "new"), (None, "U1")], "product_id string, user_id string"
    )
    assert offsets.fit_bias_model(reviews, iterations=1).predict(
        pairs_df
    ).collect() == [("new", "new", 3.25, 3.25)]


def test_identical_users_form_one_segment(spark):
    reviews_df = create_local_df(
        spark, [("p", user, 4.1) for user in "abcabcabc"], REVIEW_SCHEMA
    )
    users_df = segments.segment_users(reviews_df, range(2, 4), max_iter=5, seed=1).users
    assert_same_rows(
        users_df.collect(), [(user, 3, 4.1, 0.0, 0, 1, None) for user in "abc"]
    )


def test_word_counts_are_case_sensitive_and_include_empty_tokens(spark):
    docs_df = documents(spark, "to be to", "be  Be ", "", None)
    assert dict(counts.word_counts(docs_df).collect()) == {
        "to": 2,
        "be": 2,
        "Be": 1,
        "": 3,
    }
    assert vocabulary.corpus_stats(docs_df).first() == (4, 4, 1.5)
    assert vocabulary.corpus_stats(docs_df, drop_empty=True).first() == (4, 3, 2.0)
    terms = counts.doc_term_counts(docs_df, drop_empty=True).collect()
    assert_same_rows(terms, [(0, "to", 2), (0, "be", 1), (1, "be", 1), (1, "Be", 1)])


def test_rejects_salt_buckets_below_one(spark):
    with pytest.raises(ValueError, match="salt_buckets"):
        counts.word_counts(documents(spark, "a"), salt_buckets=0)


def test_error_bounds_hold_when_vocabulary_exceeds_sketch_size(spark):
    docs_df = spark.range(90_000, numPartitions=6).selectExpr(
        "id % 2 AS file",
        "concat_ws(' ', id, IF(id % 900 = 0, 'often', NULL), IF(id % 2500 = 0, 'rare', NULL)) "
        "AS text",
    )

    def get_estimates(df):
        result_df = sketches.vocabulary_estimates(
            sketches.vocabulary_sketches(df, "file"), "file"
        )
        return dict(result_df.drop("n_docs").collect())

    assert get_estimates(docs_df) == pytest.approx(
        {0: 45_002, 1: 45_000, None: 90_002}, rel=0.03
    )
    assert get_estimates(docs_df) == get_estimates(
        docs_df.union(docs_df).repartition(5)
    )
    assert sketches.frequent_words(docs_df).collect() == [
        ("often", pytest.approx(100, abs=23), 90_136)
    ]


@pytest.mark.parametrize("texts", [["a b"], ["a b", "b a", " a b"]])
def test_documents_with_the_same_words_share_a_topic(spark, texts):
    actual = topics.cluster_documents(
        documents(spark, *texts, "  ", None), k=3, seed=1
    ).collect()
    assert_same_rows(
        [row[1:] for row in actual], [(2, 0)] * len(texts) + [(0, None)] * 2
    )
