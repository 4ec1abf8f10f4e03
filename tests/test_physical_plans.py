"""Tests for the physical plan properties that query scalability depends on."""

import re

import pytest

from clustally.operators.clusters.sampling import poisson_sample
from tests.support.executions import executed_plans


@pytest.fixture
def final_plan(awkward, capsys):
    def run_and_explain(query_name):
        result_df = awkward.query(query_name)
        result_df.collect()
        capsys.readouterr()
        result_df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return run_and_explain


@pytest.mark.parametrize(
    "name",
    ["doc_term_counts", "point_silhouettes", "cluster_distances", "standardize_points"],
)
def test_row_scoring_avoids_shuffles_joins_and_python_udfs(final_plan, name):
    assert not re.search("Exchange|Join|Cartesian|Python|InArrow", final_plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "top_products",
        "best_products_with_ties",
        "best_products_by_year",
        "doc_keywords",
    ],
)
def test_lookup_table_is_aggregated_only_once(final_plan, as_if_huge, name):
    assert final_plan(name).count("FileScan") == 2


def test_ranking_prunes_scans_and_avoids_global_sort(final_plan):
    plan = final_plan("top_products")
    assert (
        "ts:bigint" not in plan
        and "Window" not in plan
        and "rangepartitioning" not in plan
    )
    assert "PushedFilters: [IsNotNull" in plan and "TakeOrderedAndProject" in plan


def test_top_n_limit_is_applied_before_shuffle(final_plan):
    assert re.search(
        r"WindowGroupLimit .* Partial", final_plan("best_products_by_year")
    )


def test_each_line_is_split_only_once(final_plan):
    assert final_plan("read_reviews").count("split(") == 1


def test_best_products_uses_two_pruned_scans_and_no_shuffle_join(spark, awkward):
    with executed_plans(spark) as plans:
        awkward.run("best_products")
    plan_text = "\n".join(plans)
    assert plan_text.count("FileScan") == 2
    assert not re.search("ts:bigint|SortMergeJoin|Window", plan_text)


def test_sets_are_cogrouped_with_centroids_once_without_regrouping(final_plan):
    plan = final_plan("silhouette_by_set")
    assert plan.count("CoGroups") == 1 and not re.search("ArrowEvalPython|_row#", plan)


def test_sampling_many_clusters_uses_broadcast_join_instead_of_array_search(spark):
    clustered_df = spark.range(900).selectExpr(
        "id AS point_id", "int(id % 300) AS cluster_id"
    )
    sample_df = poisson_sample(clustered_df, t=1, seed=1)
    with executed_plans(spark) as plans:
        assert len({row.cluster_id for row in sample_df.collect()}) == 300
    assert "BroadcastHashJoin" in plans[-1] and "array_position" not in plans[-1]
