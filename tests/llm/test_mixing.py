"""Tests for sampling rates against their targets and a reference iterative proportional fit."""

from itertools import product

import numpy as np
import pytest
from pytest import approx

from clustally.llm import mixing, queries
from clustally.llm.mixing import (
    mark_mix_sample,
    sample_mix,
    fit_sampling_probabilities,
    with_tokens_and_topic,
)
from tests.llm.corpus import CLASHING_COLUMNS, EDGE_CASE_IDS
from tests.support.compare import assert_same_rows

TARGETS = {"source": {0: 2, 1: 1, 2: 1}, "lang": {0: 0.5, 1: 0.5}, "topic": 0.0}


@pytest.fixture
def corpus(spark):
    """Return a corpus skewed toward source 0, with language correlated with source."""
    return spark.range(12_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "greatest(id % 5 - 2, 0) AS source",
        "int(pmod(hash(id), 10) < 3 + source) AS lang",
        "least(id % 7, 2) AS topic",
        "10 + id % 11 AS n_tokens",
    )


def weighted_token_totals(pdf, group_column, weight_column):
    grouped = pdf.groupby(group_column, dropna=False)[["n_tokens", weight_column]]
    return grouped.apply(lambda group: group.prod(axis=1).sum()).to_numpy(float)


def test_probabilities_match_reference_fit(corpus):
    cells = {
        tuple(row.cell): row
        for row in fit_sampling_probabilities(
            corpus, TARGETS, 0.1, tolerance=1e-7
        ).collect()
    }
    sorted_cells = [cells[key] for key in product(range(3), range(2), range(3))]
    tokens = np.reshape([cell.n_tokens for cell in sorted_cells], (3, 2, 3))
    fitted, budget = tokens * 0.1, tokens.sum() * 0.1
    for _ in range(100):
        fitted *= (np.array([0.5, 0.25, 0.25]) * budget / fitted.sum((1, 2)))[
            :, None, None
        ]
        fitted *= (budget / 2 / fitted.sum((0, 2)))[:, None]
        fitted *= budget / 3 / fitted.sum((0, 1))
    assert [cell.probability for cell in sorted_cells] == approx(
        (fitted / tokens).ravel(), rel=1e-5
    )


def test_join_based_fit_matches_single_task_fit(corpus, monkeypatch):
    single_task_rows = fit_sampling_probabilities(corpus, TARGETS, 0.1).collect()
    monkeypatch.setattr(mixing, "MAX_TASK_CELLS", 10)
    assert_same_rows(
        fit_sampling_probabilities(corpus, TARGETS, 0.1).collect(), single_task_rows
    )


def test_sample_meets_targets_when_probabilities_are_capped(corpus):
    pdf = mark_mix_sample(corpus, TARGETS, 0.35).toPandas()
    budget = 0.35 * pdf.n_tokens.sum()
    assert pdf.probability.max() == 1
    for column, weights in {
        "source": [2, 1, 1],
        "lang": [1, 1],
        "topic": [1, 1, 1],
    }.items():
        target_tokens = budget * np.array(weights) / sum(weights)
        assert weighted_token_totals(pdf, column, "probability") == approx(
            target_tokens, rel=1e-3
        )
        assert weighted_token_totals(pdf, column, "drawn") == approx(
            target_tokens, rel=0.08
        )


def test_sample_depends_on_seed_but_not_partitioning(corpus):
    def sample_ids(docs_df, seed):
        return {
            row.doc_id
            for row in sample_mix(docs_df, {"source": 0.5}, 0.2, seed).collect()
        }

    assert (
        sample_ids(corpus.repartition(3), 1)
        == sample_ids(corpus, 1)
        != sample_ids(corpus, 2)
    )


def test_warns_on_infeasible_target_and_excludes_unlisted_values(corpus):
    with pytest.warns(UserWarning, match="missed by"):
        cells = fit_sampling_probabilities(
            corpus, {"source": {1: 1, 7: 1}}, 0.5
        ).collect()
    assert {row.cell.source: row.probability for row in cells} == {0: 0, 1: 1, 2: 0}


def test_query_balances_all_dimensions_without_python_udfs(sample, capsys):
    result_df = queries.source_mix(sample.spark, sample.folder)
    pdf = result_df.toPandas().assign(whole=1)
    for column in queries.MIX_TARGETS:
        sqrt_totals = np.sqrt(weighted_token_totals(pdf, column, "whole"))
        target_tokens = pdf.n_tokens.sum() / 2 * sqrt_totals / sqrt_totals.sum()
        assert weighted_token_totals(pdf, column, "probability") == approx(
            target_tokens, rel=0.01
        )
    result_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_handles_edge_case_documents(odd_documents):
    targets = {"source": {None: 0, "web": 1, "books": 0}, "lang": 1.0, "lang.x": 1.0}
    with pytest.warns(UserWarning):
        rows = mark_mix_sample(
            with_tokens_and_topic(odd_documents), targets, 0.5
        ).collect()
    assert_same_rows([row[:1] for row in rows], EDGE_CASE_IDS)
    assert {row.doc_id for row in rows if row.probability > 0} == {4, 5}
    assert len({row.drawn for row in rows if row.doc_id == 5}) == 1
    assert {row[name] for row in rows for name in CLASHING_COLUMNS} == {"extra"}


def test_handles_empty_input_and_rejects_invalid_parameters(corpus):
    assert sample_mix(corpus.where("false"), TARGETS, 0.5).collect() == []
    for targets, fraction in [({}, 0.5), (TARGETS, 0), ({"source": {0: -1}}, 0.5)]:
        with pytest.raises(ValueError):
            fit_sampling_probabilities(corpus, targets, fraction)
