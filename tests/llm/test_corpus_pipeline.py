"""Tests for the corpus pipeline: each stage on known-bad and edge-case rows, then end to end."""

import pytest

import corpus_pipeline
from clustally.llm.decontamination import find_contaminated_spans
from clustally.sources.tables import read_table
from tests.llm.corpus import CLASHING_COLUMNS, replace_random_words, prose
from tests.support.compare import assert_same_rows
from tests.support.stops import simulate_executor_loss
from tests.support.tables import write_rows

BENCHMARK_PASSAGE = prose("benchmark", 25).rstrip(".")
PREFACE = prose("preface", 50)
CLEAN_TEXTS = [prose(i, 200) for i in range(40)]
# The toxic text is synthetic test data.
BAD_TEXTS_BY_ID = {
    40: f"{prose('toxic', 40)} you stupid idiot",
    41: CLEAN_TEXTS[3],
    42: replace_random_words(CLEAN_TEXTS[5], seed=0, n_edits=2),
    43: f"{PREFACE}: {BENCHMARK_PASSAGE}, and so on.",
    44: BENCHMARK_PASSAGE,
}
FILTER_STAGES = corpus_pipeline.STAGES[:-1]


@pytest.fixture
def folder(tmp_path):
    write_rows(tmp_path / "benchmark.parquet", "benchmark", [(0, BENCHMARK_PASSAGE)])
    write_rows(
        tmp_path / "labels.parquet", "labels", [(0, 1, 0), (1, 1, 0), (40, 1, 1)]
    )
    return str(tmp_path)


def test_each_stage_affects_only_targeted_documents(spark, documents, folder):
    docs_df, dropped_ids = documents([*CLEAN_TEXTS, *BAD_TEXTS_BY_ID.items()]), []
    for _, stage in FILTER_STAGES:
        result_df = stage(spark, docs_df, folder)
        rows = result_df.collect()
        simulate_executor_loss(spark)
        assert_same_rows(result_df.collect(), rows)
        assert result_df.dtypes == docs_df.dtypes
        dropped_ids.append(
            {row.doc_id for row in docs_df.collect()} - {row.doc_id for row in rows}
        )
        docs_df = documents([row[:2] for row in rows])
    assert dropped_ids == [{40}, {41}, {42}, {44}]
    assert_same_rows(
        rows, documents([*CLEAN_TEXTS, (43, f"{PREFACE}: […], and so on.")]).collect()
    )


@pytest.mark.parametrize("name, stage", FILTER_STAGES)
def test_filters_preserve_edge_case_rows(spark, odd_documents, folder, name, stage):
    expected = odd_documents.collect()
    if name == "exact_dedup":
        expected = {row for row in expected if row.doc_id != 2}
    assert_same_rows(stage(spark, odd_documents, folder).collect(), expected)


@pytest.mark.filterwarnings("ignore:a target is missed")
def test_mixing_overwrites_output_columns_and_preserves_others(
    spark, odd_documents, folder
):
    docs_df = odd_documents.selectExpr(
        "*", "'x' AS topic", "'x' AS probability", "'extra' AS drawn"
    )
    rows = corpus_pipeline.mix_sources(spark, docs_df, folder).collect()
    assert {row[name] for row in rows for name in [*CLASHING_COLUMNS, "drawn"]} == {
        "extra"
    }
    assert all(row.n_tokens > 0 and 0 < row.probability <= 1 for row in rows)


def test_empty_corpus_returns_no_rows(open_tables):
    empty = open_tables("empty")
    assert corpus_pipeline.run(empty.spark, empty.folder).collect() == []


def test_pipeline_returns_deduplicated_decontaminated_sample(sample):
    mixed_df = corpus_pipeline.run(sample.spark, sample.folder)
    rows, ((n_docs,),) = mixed_df.collect(), sample.sql(
        "SELECT count(*) FROM documents"
    )
    assert 0.3 * n_docs < len({row.text for row in rows}) == len(rows) < 0.55 * n_docs
    benchmark_df = read_table(sample.spark, sample.folder, "benchmark")
    assert find_contaminated_spans(mixed_df, benchmark_df).filter("n_hit > 0").isEmpty()
