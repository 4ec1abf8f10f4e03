"""Tests for language identification: held-out accuracy, margins and edge cases."""

import zlib

import numpy as np
import pytest

from clustally.llm import language, queries
from clustally.llm.language import fit_dictionaries, identify_language
from clustally.sources.tables import read_table
from clustally.workspace import create_local_df
from tests.llm.corpus import EDGE_CASE_IDS
from tests.support.compare import assert_same_rows

# Synthetic training data.
TRAINING_ROWS = [
    (
        0,
        "The children walked through the village and looked for their little brother.",
        "en",
    ),
    (1, "Die Kinder gingen durch das Dorf und suchten ihren kleinen Bruder.", "de"),
    (2, "Nobody says which language this is.", None),
    (3, "12 + 30 = 42", "maths"),
]


@pytest.fixture
def dictionaries(spark):
    return fit_dictionaries(
        create_local_df(spark, TRAINING_ROWS, "doc_id long, text string, lang string")
    )


def test_accuracy_on_held_out_documents(sample):
    labels = dict(
        sample.sql("SELECT doc_id, lang FROM documents WHERE text || lang != ''")
    )
    rows = queries.language_id(sample.spark, sample.folder).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    is_correct = np.array([row.lang_pred == labels[row.doc_id] for row in eval_rows])
    is_accepted = np.array([not row.rejected for row in eval_rows])
    assert (
        is_correct[is_accepted].mean() >= is_correct.mean() >= 0.97
        and is_accepted.mean() >= 0.97
    )


def test_ignores_case_and_punctuation(documents, dictionaries):
    texts = [
        "THEIR!! LITTLE!! VILLAGE!!",
        "their little village",
        "durch ihren kleinen Garten",
    ]
    uppercase, lowercase, german = identify_language(
        documents(texts), dictionaries
    ).collect()
    assert uppercase[1:] == lowercase[1:] and (lowercase.lang, german.lang) == (
        "en",
        "de",
    )
    assert sorted(dictionaries) == ["de", "en"]


def test_ties_and_texts_without_letters_are_undetermined(documents, dictionaries):
    rows = identify_language(
        documents(["ж", None, "", "12 ?!"]), dictionaries
    ).collect()
    assert [row[1:] for row in rows] == [
        ("de", 0, 0.5, "und"),
        *[("und", 0, 0, "und")] * 3,
    ]


def test_dictionaries_are_independent_of_partitioning(sample):
    docs_df = read_table(sample.spark, sample.folder, "documents")
    assert fit_dictionaries(docs_df, 4096) == fit_dictionaries(
        docs_df.repartition(5), 4096
    )


def test_handles_edge_case_documents(odd_documents):
    rows = identify_language(odd_documents, fit_dictionaries(odd_documents)).collect()
    assert_same_rows([row[:1] for row in rows], EDGE_CASE_IDS)
    assert {row.doc_id for row in rows if row.best_lang == "und"} == {1, 2, 3}


def test_empty_input_single_language_and_language_limit(
    documents, odd_documents, monkeypatch
):
    assert fit_dictionaries(documents([])) == {}
    assert identify_language(documents([]), {"en": b"some words"}).collect() == []
    docs_df = documents(["a"])
    assert identify_language(docs_df, {}).first()[1:] == ("und", 0, 0, "und")
    assert identify_language(docs_df, fit_dictionaries(docs_df)).first()[1:] == (
        "en",
        1,
        1,
        "en",
    )
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_dictionaries(odd_documents)
