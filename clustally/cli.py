"""Command-line interface: ``python -m clustally <command>``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import SparkSession

from clustally.jobs import ingest
from clustally.jobs.bucket_study import bucket_study
from clustally.jobs.choose_k import SweepSettings, choose_k
from clustally.jobs.plot_points import plot_points
from clustally.jobs.rank_products import rank_products
from clustally.jobs.scaling_study import scaling_study, sessions_by_size
from clustally.jobs.score_clustering import sample_clustering, score_clustering
from clustally.jobs.word_stats import word_stats
from clustally.plans.catalog import all_queries
from clustally.plans.inputs import SEED
from clustally.session import build_session
from clustally.sources.lines import stream_lines
from clustally.streaming.reviews import ReviewFileLoader

INGEST_FUNCTIONS = {
    "reviews": ingest.ingest_reviews,
    "documents": ingest.ingest_documents,
    "points": ingest.ingest_points,
    "clustered-points": ingest.ingest_clustered_points,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exit with status 2 on invalid arguments or missing input."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        lines = (f"{name:34}{query.__doc__}\n" for name, query in all_queries().items())
        print("".join(lines), end="")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("clustally").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"clustally {args.command}"
    )
    try:
        args.run(spark, args)
    except (ValueError, FileNotFoundError) as error:
        parser.error(str(error))


def _rank_products(spark: SparkSession, args: argparse.Namespace) -> None:
    print(rank_products(spark, args.path, args.T, args.K, args.output))


def _word_stats(spark: SparkSession, args: argparse.Namespace) -> None:
    print(word_stats(spark, args.path, args.K))


def _score_clustering(spark: SparkSession, args: argparse.Namespace) -> None:
    print(score_clustering(spark, args.path, args.k, args.t, args.seed, args.output))


def _sample_clustering(spark: SparkSession, args: argparse.Namespace) -> None:
    sample_clustering(spark, args.path, args.k, args.t, args.seed, args.output).show()


def _plot_points(spark: SparkSession, args: argparse.Namespace) -> None:
    plot_points(spark, args.path, args.bins, args.output).orderBy(
        "n", ascending=False
    ).show()


def _bucket_study(spark: SparkSession, args: argparse.Namespace) -> None:
    report = bucket_study(spark, args.reviews, args.texts, args.K, args.output)
    report.orderBy("job", "n_buckets").show(n=1000)


def _choose_k(spark: SparkSession, args: argparse.Namespace) -> None:
    print(choose_k(spark, args.path, _sweep_settings(args), args.L, args.output))


def _scaling_study(spark: SparkSession, args: argparse.Namespace) -> None:
    for session in (
        sessions_by_size(spark, args.executors) if args.executors else [spark]
    ):
        timings = scaling_study(
            session, args.path, _sweep_settings(args), args.output, args.L
        )
    timings.orderBy("executors", "cores", "partitions").show(n=1000)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    result = _call_with_options(
        INGEST_FUNCTIONS[args.format],
        args,
        spark,
        args.path,
        args.output,
        args.partitions,
    )
    if isinstance(result, ingest.Ingested):
        print(
            f"{result.accepted.count()} accepted and {result.rejected.count()} rejected lines"
        )
    else:
        print(f"{result.count()} documents")


def _watch_reviews(spark: SparkSession, args: argparse.Namespace) -> None:
    loader = ReviewFileLoader(spark, args.output)
    lines = stream_lines(spark, args.inbox)
    if args.every:
        loader.start(lines, args.every).awaitTermination()
    else:
        loader.catch_up(lines).show(truncate=False)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = _call_with_options(all_queries()[args.name], args, spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _call_with_options(
    func: Callable, args: argparse.Namespace, *positional: object
) -> Any:
    """Call ``func``, passing any ``forwarded`` options that were set as keyword arguments."""
    kwargs = {
        name: value
        for name in args.forwarded
        if (value := getattr(args, name)) is not None
    }
    if unsupported := kwargs.keys() - inspect.signature(func).parameters.keys():
        raise ValueError(f"--{min(unsupported)} does not apply to {func.__name__}")
    return func(*positional, **kwargs)


def _sweep_settings(args: argparse.Namespace) -> SweepSettings:
    return SweepSettings(args.kstart, args.h, args.iter, args.M, args.seed)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clustally")
    commands = parser.add_subparsers(dest="command", required=True)
    path_help = "a text file, a folder of them or a wildcard pattern"
    buckets_help = "number of buckets for each key, and least number of partitions"
    output_help = "folder for the typed table and the rejected lines"

    def add_command(
        name: str, run: Callable | None, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=run)
        return subparser

    def add_sweep_arguments(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument("path", help=path_help)
        subparser.add_argument("kstart", type=int, help="the first number of clusters")
        subparser.add_argument("h", type=int, help="how many values of k to try")
        subparser.add_argument(
            "iter", type=int, help="the most k-means iterations per k"
        )
        subparser.add_argument(
            "M", type=int, help="expected size of the silhouette sample"
        )
        subparser.add_argument("--seed", type=int, default=SEED)

    rank = add_command(
        "rank-products", _rank_products, "list the best products of review files"
    )
    rank.add_argument("K", type=int, help=buckets_help)
    rank.add_argument("T", type=int, help="number of products to list")
    rank.add_argument("path", help=path_help)
    rank.add_argument("--output", help=output_help)

    words = add_command(
        "word-stats", _word_stats, "measure the vocabulary of text files"
    )
    words.add_argument("K", type=int, help=buckets_help)
    words.add_argument("path", help=path_help)

    score = add_command(
        "score-clustering", _score_clustering, "estimate a clustering's silhouette"
    )
    sample = add_command(
        "sample-clustering", _sample_clustering, "draw and score a repeatable sample"
    )
    for subparser in (score, sample):
        subparser.add_argument("path", help=path_help)
        subparser.add_argument("k", type=int, help="number of clusters")
        subparser.add_argument("t", type=int, help="expected sample size per cluster")
        subparser.add_argument("--seed", type=int, default=SEED)
        subparser.add_argument("--output", help=output_help)

    plot = add_command(
        "plot-points", _plot_points, "bin the first two coordinates of point files"
    )
    plot.add_argument("path", help=path_help)
    plot.add_argument("bins", type=int, help="number of bins on each axis")
    plot.add_argument("--output", help=output_help)

    buckets = add_command(
        "bucket-study", _bucket_study, "compare numbers of buckets for hot keys"
    )
    buckets.add_argument("reviews", help=path_help)
    buckets.add_argument("texts", help=path_help)
    buckets.add_argument("K", type=int, nargs="+", help="bucket counts to try")
    buckets.add_argument(
        "--output", required=True, help="folder for the results of every K"
    )

    sweep = add_command(
        "choose-k", _choose_k, "find the number of clusters with the best silhouette"
    )
    add_sweep_arguments(sweep)
    sweep.add_argument("L", type=int, nargs="?", help="least number of partitions")
    sweep.add_argument("--output", help=output_help)

    study = add_command(
        "scaling-study", _scaling_study, "time the sweep at several cluster sizes"
    )
    add_sweep_arguments(study)
    study.add_argument("L", type=int, nargs="*", help="partition counts to try")
    study.add_argument(
        "--executors",
        type=int,
        nargs="+",
        help="run one application of each of these sizes",
    )
    study.add_argument(
        "--output", required=True, help="folder of the table of all timings"
    )

    load = add_command("ingest", _ingest, "load text files into a typed table")
    load.add_argument("format", choices=INGEST_FUNCTIONS)
    load.add_argument("path", help=path_help)
    load.add_argument("output", help=output_help)
    load.add_argument("--partitions", type=int, help="least number of partitions")
    load.add_argument(
        "--strict", action="store_const", const=True, help="fail on a rejected line"
    )
    load.add_argument(
        "--dims", type=int, help="the points' dimension, which saves a pass"
    )
    load.add_argument("--k", type=int, help="reject clusters outside 0..k-1")
    load.set_defaults(forwarded=["strict", "dims", "k"])

    watch = add_command(
        "watch-reviews", _watch_reviews, "load each new review file of a folder once"
    )
    watch.add_argument("inbox", help="the folder in which review files appear")
    watch.add_argument("output", help="folder for the tables and the checkpoint")
    watch.add_argument(
        "--every", help="keep running, and look at an interval such as '1 minute'"
    )

    query = add_command("query", _query, "run a ready-made query on a folder of tables")
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("data_dir", help="the folder of tables")
    query.add_argument(
        "--output", help="new folder for the result; without it, a preview is shown"
    )
    query.add_argument(
        "--folder", help="where the query keeps its state; reuse it to resume"
    )
    query.set_defaults(forwarded=["folder"])

    add_command("list", None, "describe the ready-made queries")
    return parser
