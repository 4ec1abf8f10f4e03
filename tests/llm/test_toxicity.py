"""Tests for the toxicity clause grammar and model fitting. All abusive sentences are synthetic."""

import numpy as np
import pytest
from pytest import approx

from clustally.llm import queries
from clustally.llm import toxicity_grammar as rules
from clustally.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from clustally.llm.transducers import Transducer
from clustally.workspace import create_local_df
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_IDS, prose
from tests.support.compare import assert_same_rows

CLAUSE_WEIGHTS = {
    "what an idiot": 1,
    "you are a total idiot": 3.75,
    "idiot that you are": 2.5,
    "you are such a pig": 2.5,
    "you're utter garbage": 3.75,
    "du bist einfach müll": 2.5,
    "eres una rata": 2.5,
    "you can feed the pig": 0,
    "you are sorting garbage": 0,
    "your trash is full": 0,
    "these tools are useless": 0,
    "you are . useless": 0,
    "you are not useless": 0.125,
    "i will hurt you": 5,
    "ich werde dich töten": 5,
    "go hang yourself": 5,
    "i will kill the process": 0,
    "you can hang the picture": 0,
    "you are not an idiot": 0.125,
    "i will never hurt you": 0.25,
    "they called me an idiot": 0.1,
    'the word " idiot " is rude': 0.1,
    "it is not late . idiot": 1,
}


@pytest.fixture
def labels_of(spark):
    return lambda pairs: create_local_df(spark, pairs, "doc_id bigint, toxic int")


def test_composed_transducer_matches_sequential_runs():
    running_sum = Transducer(
        0, lambda total, digit: ((total + digit) % 3, total, digit + 1.0)
    )
    delay = Transducer(
        2, lambda prev, digit: (digit, prev, 0.5 if digit == prev else 1.0)
    )
    symbols = np.random.default_rng(0).integers(0, 3, 50)
    intermediate, first_weights = running_sum.tabulate(3).run(symbols)
    expected, second_weights = delay.tabulate(3).run(intermediate)
    outputs, weights = running_sum.then(delay).tabulate(3).run(symbols)
    assert outputs.tolist() == expected.tolist()
    assert weights == approx(first_weights * second_weights)


@pytest.mark.parametrize("clause, weight", CLAUSE_WEIGHTS.items())
def test_clause_weights(clause, weight):
    classes = {
        word: word_class
        for word_class, words in rules.CLASS_WORDS.items()
        for word in words
    }
    symbols = np.array([classes.get(word, rules.PLAIN) for word in clause.split()])
    outputs, weights = rules.build_grammar().run(symbols)
    assert weights[np.isin(outputs, [rules.ABUSE, rules.SOFTENED])].sum() == approx(
        weight
    )


def test_word_toxicity_depends_on_clause_context(documents):
    toxic = [
        "YOU’RE an idiot!",
        "I'll kill you.",
        "Not today. You idiot",
        "¡Eres un IMBÉCIL!",
    ]
    harmless = [
        "You're not an idiot",
        "She wrote: you idiot",
        "“Idiot” is rude",
        "Kill the lights",
    ]
    docs = documents([*harmless, *toxic]).coalesce(1)
    assert [row.text for row in drop_toxic(docs).collect()] == harmless


def test_clause_state_does_not_leak_across_documents(documents):
    docs = documents(["idiot, he said, not", "idiot", "", "idiot"]).coalesce(1)
    scores = [row.score for row in score_toxicity(docs).collect()]
    assert scores[1] == scores[3] > scores[2]


def test_detects_toxicity_at_end_of_long_text(documents):
    (row,) = score_toxicity(documents([f"{LONG_TEXT}. I will hurt you"])).collect()
    assert row.toxic and row.n_clauses == 1


def test_fit_learns_stems_but_not_words_from_duplicated_text(documents, labels_of):
    duplicated_text = "grobnak0 lighthouse marmalade grobnak1 zeppelin quixotic " * 2
    toxic = [
        f"{prose(i, 20, 50)} grobnak{i} {prose(-i, 9, 50)} snurgle" for i in range(40)
    ]
    toxic += [f"{duplicated_text} snurgle"] * 6
    texts = toxic + [prose(i, 40, 50) for i in range(100, 500)]
    labels = labels_of([(i, int(i < len(toxic))) for i in range(len(texts))])
    model = fit_toxicity(documents(texts), labels)
    assert {"grobnak*", "snurgle"} <= set(model.insults) and len(model.insults) <= 3

    unseen = ["such a grobnakish snurgle", "never a snurgle", "marmalade zeppelin"]
    assert [
        row.text for row in drop_toxic(documents(unseen), model).collect()
    ] == unseen[1:]


def test_fit_learns_stem_from_many_variants_despite_use_in_clean_texts(
    documents, labels_of
):
    variants = [
        " ".join(f"grobnak{doc_id}{i}" for i in range(9)) for doc_id in range(2)
    ]
    texts = [
        f"{prose(i, 40, 50)} {suffix}"
        for i, suffix in enumerate(variants + ["grobnak"] * 9)
    ]
    texts += [prose(i, 40, 50) for i in range(100, 200)]
    model = fit_toxicity(
        documents(texts), labels_of([(i, int(i < 2)) for i in range(len(texts))])
    )
    assert model.insults == ("grobnak*",)
    assert [row.text for row in drop_toxic(documents(texts), model).collect()] == texts[
        2:
    ]


def test_fit_ignores_weak_association_with_balanced_labels(documents, labels_of):
    texts = ["forum post"] * 650 + ["plain post"] * 1000 + ["forum post"] * 350
    labels = labels_of([(i, int(i < 1000)) for i in range(len(texts))])
    assert fit_toxicity(documents(texts), labels).insults == ()


def test_learned_insult_matches_without_target(documents):
    docs = documents(["garbage, all of it"])
    assert score_toxicity(docs).first().n_clauses == 0
    assert score_toxicity(docs, ToxicityModel(("garbage",))).first().n_clauses == 1


def test_holdout_recall_and_false_positive_rate(sample):
    labels = dict(
        sample.sql("SELECT doc_id, toxic FROM labels WHERE toxic IS NOT NULL")
    )
    rows = queries.toxicity_scores(sample.spark, sample.folder).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    holdout = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    y_true, y_pred = np.array(holdout, bool).T
    assert y_pred[y_true].mean() >= 0.6 and y_pred[~y_true].mean() <= 0.02


def test_edge_case_documents_and_labels(odd_documents, labels_of):
    labels = labels_of(
        [(1, 1), (2, None), (None, 1), (4, 0), (5, 0), (5, 0), (-6, 0), (99, 1)]
    )
    model = fit_toxicity(odd_documents, labels)
    rows = score_toxicity(odd_documents, model).collect()
    assert_same_rows([row[:1] for row in rows], EDGE_CASE_IDS)
    assert len({row.score for row in rows}) == 1
    assert_same_rows(
        drop_toxic(odd_documents, model).collect(), odd_documents.collect()
    )
    assert drop_toxic(odd_documents, model, threshold=rows[0].score).isEmpty()


def test_fit_returns_default_model_without_both_classes(documents, labels_of):
    assert fit_toxicity(documents([]), labels_of([(0, 1)])) == ToxicityModel()
    assert (
        fit_toxicity(documents(["some words"]), labels_of([(0, 1)])) == ToxicityModel()
    )
    assert score_toxicity(documents([])).collect() == []
