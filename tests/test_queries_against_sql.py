"""Check that each query expressible in SQL returns the same result as its reference SQL."""

import importlib

import pytest

from clustally.plans.catalog import all_queries
from tests.support.compare import assert_same_rows

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "DOUBLE[]": "array<double>",
}


def get_reference_sql(name):
    module = importlib.import_module(f"{all_queries()[name].__module__}_sql")
    return getattr(module, name.upper(), None)


QUERIES_WITH_SQL = [name for name in all_queries() if get_reference_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in all_queries() if not get_reference_sql(name)]
QUERIES_WITH_SIZE_LIMITS = """
    normalize_ratings norm_ratings_as_of best_products_with_ties best_products_by_year
    product_rank_shift refresh_product_scores doc_keywords word_frequency_ranks cluster_distances
    point_silhouettes exact_silhouette reproducible_silhouette_report cluster_silhouette_profile
    silhouette_by_set cluster_representatives cluster_outliers cluster_quality_indices
    monthly_cluster_drift cluster_merge_candidates assign_clusters stream_normalize_ratings
    stream_assign_clusters stream_silhouette_monitor best_products stream_best_products
    similar_products backtest_product_ranking
""".split()


def assert_matches_sql(tables, name):
    result_df = tables.query(name)
    expected = tables.duckdb.sql(get_reference_sql(name))
    types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, types))
    assert_same_rows(result_df.collect(), expected.fetchall())


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(tables, name):
    assert_matches_sql(tables, name)


@pytest.mark.parametrize("name", QUERIES_WITH_SIZE_LIMITS)
def test_large_table_code_path_matches_reference_sql(awkward, as_if_huge, name):
    assert_matches_sql(awkward, name)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_empty_tables(open_tables, name):
    assert_matches_sql(open_tables("empty"), name)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_returns_zero_counts_on_empty_tables(open_tables, name):
    for row in open_tables("empty").run(name):
        count_columns = ("n", "n_points", "n_docs", "n_clusters", "n_items")
        assert [row[name] for name in count_columns if name in row] == [0]
