"""Tests for the CLI, using small synthetic input files."""

import gzip
import re
import subprocess
import sys
from pathlib import Path

import pytest

import clustally
from clustally.cli import main
from clustally.plans.catalog import all_queries


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        main(list(map(str, args)))
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def source(tmp_path):
    return tmp_path / "input.txt"


@pytest.mark.parametrize("partitions", [1, 4])
def test_rank_products(run, source, partitions):
    source.write_text("good,ann,5.0,1\npoor,ann,2.0,1\nfair,bo,4.0,1\nno review\n")
    header, _, *products = run("rank-products", partitions, 2, source).splitlines()
    assert header.split() == ["Input:", str(source), f"K={partitions}", "T=2"]
    assert [line.split() for line in products] == [
        ["1", "good", "1.5"],
        ["2", "fair", "0.0"],
    ]


def test_word_stats(run, source):
    source.write_text("to be to\nbe  Be \n\n")
    report = run("word-stats", 2, source)
    assert report == "Documents: 3\nDistinct words: 4\nAverage word length: 1.5\n"


def test_score_clustering(run, source):
    source.write_text("0,0,0\n0,2,0\n4,0,1\n4,2,1\n10,0,2\n1,1,3\n")
    report = run("score-clustering", source, 3, 10)
    assert report.startswith("Points: 5, with 1 rejected")
    assert len(re.findall(r"0\.91111\d+ \(\d+ ms\)", report)) == 2


def test_choose_k(run, tmp_path):
    source = tmp_path / "points.txt.gz"
    three_clusters = "".join(
        f"{start + offset}\n" for start in (0, 50, 200) for offset in range(6)
    )
    source.write_bytes(gzip.compress(three_clusters.encode()))
    report = run("choose-k", source, 2, 3, 5, 100, 2)
    k_values = re.findall(r"k=(\d): silhouette .* clustering \d+ ms, .* \d+ ms", report)
    assert k_values == ["2", "3", "4"]
    assert report.startswith("Reading: ") and report.endswith("Best k: 3\n")


def test_plot_points(run, source):
    source.write_text("0 10 7\n0 10 8\n4 30 9\n")
    assert run("plot-points", source, 2).replace(" ", "").split()[3:5] == [
        "|0|0|1.0|15.0|2|",
        "|1|1|3.0|25.0|1|",
    ]


def test_scaling_study_runs_one_application_per_executor_count(source, tmp_path):
    source.write_text("".join(f"{x}\n" for x in (0, 1, 50, 51)))
    args = (
        f"scaling-study {source} 2 1 2 10 1 --executors 1 2 --output {tmp_path / 'out'}"
    )
    command = [sys.executable, "-m", "clustally", *args.split()]
    root = Path(clustally.__file__).parents[1]
    report = subprocess.run(
        command, cwd=root, capture_output=True, text=True, check=True
    ).stdout
    sizes = re.findall(r"^\| *(\d+)\| *(\d+)\|", report, re.MULTILINE)
    assert sizes == [("1", "1"), ("1", "2")]


def test_ingest(run, source, tmp_path):
    source.write_text("1 2\n3 4\n5\n")
    assert run("ingest", "points", source, tmp_path / "out").startswith(
        "2 accepted and 1 rejected"
    )


def test_watch_reviews(run, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a.csv").write_text("p,u,4\n")
    report = run("watch-reviews", tmp_path / "inbox", tmp_path / "out")
    assert "|a.csv|1|0|4.0|" in report.replace(" ", "")


def test_query_resumes_from_checkpoint_folder(run, awkward, tmp_path):
    command = ("query", "kmeans_from_centers", awkward.folder, "--folder", tmp_path)
    first_report = run(*command)
    saved_paths = sorted(tmp_path.iterdir())
    assert saved_paths and (run(*command), sorted(tmp_path.iterdir())) == (
        first_report,
        saved_paths,
    )


def test_lists_queries_and_writes_query_output(spark, run, awkward, tmp_path):
    assert [line.split()[0] for line in run("list").splitlines()] == list(all_queries())
    run("query", "best_products", awkward.folder, "--output", tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10


@pytest.mark.parametrize(
    "command",
    [
        "rank-products 0 10 {source}",
        "rank-products 2 -1 {source}",
        "rank-products 2 10 {source}.missing",
        "word-stats many {source}",
        "word-stats 2 {source}.missing",
        "score-clustering {source} 3 0",
        "score-clustering {source}.missing 3 10",
        "choose-k {source} 1 3 5 100 2",
        "choose-k {source} 2 0 5 100 2",
        "choose-k {source}.missing 2 3 5 100 2",
        "sample-clustering {source} 3 0",
        "plot-points {source} 0",
        "plot-points {source}.missing 8",
        "bucket-study {source} {source} 4 0 --output {source}.out",
        "bucket-study {source} {source}.missing 4 --output {source}.out",
        "ingest reviews {source} {source}.out --dims 3",
    ],
)
def test_rejects_invalid_arguments_and_missing_paths(run, source, command):
    source.write_text("1\n")
    with pytest.raises(SystemExit) as exc_info:
        run(*command.format(source=source).split())
    assert exc_info.value.code == 2
