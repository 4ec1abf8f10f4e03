"""Tests that results are independent of input partitioning and that reruns are idempotent."""

import inspect

import numpy as np
import pytest

from clustally.jobs.choose_k import SweepSettings, choose_k
from clustally.jobs.score_clustering import sample_clustering, score_clustering
from clustally.operators.clusters.silhouette import silhouette_report
from clustally.operators.kmeans import by_set
from clustally.operators.kmeans.selection import silhouette_sweep
from clustally.operators.points.identity import with_point_ids
from clustally.operators.text.topics import cluster_documents
from clustally.plans.catalog import all_queries
from clustally.sources import formats
from clustally.sources.tables import read_table
from clustally.workspace import create_local_df
from tests.support.compare import assert_same_rows
from tests.support.tables import make_blobs

# Exclude the scaling study: it appends rows on every run and its timings vary.
QUERIES_WITH_FOLDER_PARAM = [
    name
    for name, query in all_queries().items()
    if "folder" in inspect.signature(query).parameters and name != "sweep_scaling_study"
]


@pytest.fixture
def in_two_layouts(tmp_path, session_setting):
    """Run a job on lines in one partition, then reversed across two files and many partitions."""

    def run(lines, job):
        (tmp_path / "one").write_text("\n".join(lines))
        baseline = job(str(tmp_path / "one"))
        session_setting("spark.sql.files.maxPartitionBytes", "3000")
        for file_index in (0, 1):
            (tmp_path / f"two-{file_index}").write_text(
                "\n".join(lines[::-1][file_index::2])
            )
        return baseline, job(str(tmp_path / "two-*"))

    return run


@pytest.fixture
def members():
    return (
        make_blobs(np.random.default_rng(5), [500, 300, 20], 2, 9.0)
        + [([1.0, 1.0], 0)] * 400
    )


def test_duplicate_points_get_unique_ids_independent_of_size_limits(spark, request):
    points_df = spark.range(90).selectExpr(
        "array(double(IF(id < 30, 0, id % 25))) AS point"
    )
    baseline = with_point_ids(points_df).collect()
    assert len({row.point_id for row in baseline}) == len(baseline) == 90
    request.getfixturevalue("as_if_huge")
    assert_same_rows(with_point_ids(points_df.repartition(7)).collect(), baseline)


def test_clustering_samples_are_independent_of_file_layout(
    spark, members, in_two_layouts
):
    def job(path):
        score = score_clustering(spark, path, k=3, t=30, seed=1)
        report = silhouette_report(
            formats.read_clustered_points(spark, path), t=30, seed=1
        )
        sample = sample_clustering(spark, path, k=3, t=30, seed=1).collect()
        expected = (
            score.n_points,
            len(sample),
            sample[0].approx_full,
            score.exact_sample,
        )
        assert_same_rows(report.collect(), [expected])
        return sample

    assert_same_rows(
        *in_two_layouts([f"{x},{y},{label}" for (x, y), label in members], job)
    )


def test_sampled_sweeps_are_independent_of_file_layout(spark, members, in_two_layouts):
    def job(path):
        trials = choose_k(
            spark, path, SweepSettings(2, 2, 3, sample_size=40, seed=1)
        ).trials
        expected = silhouette_sweep(
            formats.read_points(spark, path), [2, 3], 3, 1, sample_size=40
        )
        assert [t.silhouette for t in expected] == pytest.approx(
            [t.silhouette for t in trials]
        )
        return [(trial.k, trial.silhouette) for trial in trials]

    assert_same_rows(*in_two_layouts([f"{x} {y}" for (x, y), _ in members], job))


def test_document_clusters_are_independent_of_partitioning(sample):
    docs = read_table(sample.spark, sample.folder, "corpus_lines")
    layouts = docs, docs.orderBy("text").repartition(5)
    assert_same_rows(*(cluster_documents(df, k=6, seed=42).collect() for df in layouts))


def test_single_task_and_distributed_set_clustering_match(spark, monkeypatch):
    rng = np.random.default_rng(6)
    sets = [
        make_blobs(rng, [9000, 7000, 4000, 1000], 3, 7.0),
        make_blobs(rng, [80] * 5, 2, 5.0),
    ]
    sets.append([([4.0], 0)] * 200)
    points = [
        (set_id, point)
        for set_id, set_points in enumerate(sets)
        for point, _ in set_points
    ]
    rows = [(point_id, *member) for point_id, member in enumerate(points)]
    points_df = create_local_df(
        spark, rows, "point_id bigint, set_id bigint, point array<double>"
    )
    single_task_rows = by_set.choose_k_by_set(
        points_df, range(2, 7), seed=1, max_iter=8
    ).collect()
    monkeypatch.setattr(by_set, "MAX_TASK_VALUES", 100)
    monkeypatch.setattr(by_set, "MAX_SHARED_VALUES", 1000)
    distributed_df = by_set.choose_k_by_set(
        points_df.repartition(5), range(2, 7), seed=1, max_iter=8
    )
    assert_same_rows(distributed_df.collect(), single_task_rows)


@pytest.mark.parametrize("name", QUERIES_WITH_FOLDER_PARAM)
def test_rerun_in_same_folder_is_idempotent(spark, awkward, tmp_path, name):
    def run():
        return all_queries()[name](
            spark, awkward.folder, folder=str(tmp_path)
        ).collect()

    assert_same_rows(run(), run())
