"""Tests for streaming jobs run over several micro-batches with two injected failures.

The first failure occurs just before a commit and the second just after one, so each job replays
both an uncommitted micro-batch that it must apply and a committed one that it must skip.
"""

import pyarrow.parquet as pq
import pytest

from clustally.operators.clusters.sampling import fixed_size_sample
from clustally.operators.reviews import ranking
from clustally.plans import inputs, streams_sql
from clustally.sources import formats, store
from clustally.sources.lines import stream_lines
from clustally.sources.tables import stream_table
from clustally.streaming import clusters, periods, reviews, words
from clustally.workspace import create_local_df
from tests.support.compare import assert_same_rows
from tests.support.executions import track_rows_read
from tests.support.stops import stopped_at_record
from tests.support.tables import write_rows


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def centers(spark, awkward):
    return inputs.start_centers(spark, awkward.folder)


@pytest.fixture
def run_roughly(spark, awkward, tmp_path, monkeypatch, session_setting):
    monkeypatch.setattr(store, "PARTS_PER_FOLD", 2)
    session_setting("spark.sql.shuffle.partitions", "2")

    def run_with_failures(job, table_name):
        rows = pq.read_table(f"{awkward.folder}/{table_name}.parquet")
        (tmp_path / f"{table_name}.parquet").mkdir()
        for batch_id in range(3):
            batch = rows.take(list(range(batch_id, len(rows), 3)))
            pq.write_table(
                batch, tmp_path / f"{table_name}.parquet" / f"{batch_id}.parquet"
            )
        stream_df = stream_table(spark, str(tmp_path), table_name, files_per_batch=1)
        with stopped_at_record(2):
            job.catch_up(stream_df)
        with stopped_at_record(1, after_writing=True):
            job.catch_up(stream_df)
        result = job.catch_up(stream_df).collect()
        assert job.tables().version == 3
        return result

    return run_with_failures


def test_messages_are_scored_or_quarantined_exactly_once(
    spark, awkward, folder, run_roughly
):
    history_df = spark.read.parquet(f"{awkward.folder}/reviews.parquet")
    job = reviews.RatingNormalizer(spark, folder, history_df)
    scored = run_roughly(job, "review_feed")
    assert_same_rows(scored, awkward.sql(streams_sql.STREAM_NORMALIZE_RATINGS))
    processed_ids = [
        row[:1] for row in scored + job.tables().read("rejected").collect()
    ]
    assert_same_rows(
        processed_ids, awkward.sql("SELECT DISTINCT message_id FROM review_feed")
    )


def test_leaderboard_matches_reference_sql(spark, awkward, folder, run_roughly):
    leaderboard = run_roughly(
        reviews.ProductLeaderboard(spark, folder, top=10), "review_feed"
    )
    assert_same_rows(leaderboard, awkward.sql(streams_sql.STREAM_BEST_PRODUCTS))


def test_depleted_shortlist_is_rebuilt(
    spark, awkward, folder, run_roughly, monkeypatch
):
    monkeypatch.setattr(ranking, "SHORTLISTED_USERS", 14)
    leaderboard = run_roughly(
        reviews.ProductLeaderboard(spark, folder, top=10), "review_feed"
    )
    assert_same_rows(leaderboard, awkward.sql(streams_sql.STREAM_BEST_PRODUCTS))


def test_small_micro_batch_avoids_full_scan_of_stored_ratings(
    spark, tmp_path, folder, monkeypatch
):
    monkeypatch.setattr(ranking, "SHORTLISTED_USERS", 3)
    job = reviews.ProductLeaderboard(spark, folder, top=1)
    n_stored = 400_000

    def ingest_and_count_rows_read(start_id, end_id):
        spark.range(start_id, end_id).selectExpr(
            "id AS message_id",
            "concat('p', id % 1001) AS product_id",
            "concat('u', id % 150000) AS user_id",
            "pmod(hash(id), 1000000) / 2e5 AS rating",
        ).write.mode("append").parquet(str(tmp_path / "review_feed.parquet"))
        with track_rows_read(spark) as row_counts:
            actual = job.catch_up(
                stream_table(spark, str(tmp_path), "review_feed")
            ).collect()
        all_reviews_df = spark.read.parquet(str(tmp_path / "review_feed.parquet"))
        assert_same_rows(actual, ranking.best_products(all_reviews_df, 1).collect())
        return sum(row_counts)

    assert ingest_and_count_rows_read(0, n_stored) > n_stored
    assert ingest_and_count_rows_read(n_stored, n_stored + 2) < n_stored / 3


def test_daily_aggregates_and_quarantine_account_for_every_message(
    spark, awkward, folder, run_roughly
):
    job = reviews.DailyProductRatings(spark, folder)
    daily_ratings = run_roughly(job, "review_feed")
    assert_same_rows(
        daily_ratings, awkward.sql(streams_sql.STREAM_DAILY_PRODUCT_RATINGS)
    )
    quarantined = job.tables().read("set_aside").collect()
    assert {row.reason for row in quarantined} == {
        reviews.REASON_LATE,
        reviews.REASON_UNDATED,
        reviews.REASON_INVALID,
    }
    message_ids = awkward.sql("SELECT DISTINCT message_id FROM review_feed")
    assert sum(row.n_reviews for row in daily_ratings) + len(quarantined) == len(
        message_ids
    )


def test_word_counts_match_reference_sql(spark, awkward, folder, run_roughly):
    counts = run_roughly(words.WordCounter(spark, folder), "corpus_lines")
    assert_same_rows(counts, awkward.sql(streams_sql.STREAM_WORD_COUNTS))


def test_points_are_assigned_or_quarantined_exactly_once(
    spark, awkward, folder, centers, run_roughly
):
    job = clusters.ClusterAssigner(spark, folder, centers)
    assert_same_rows(
        run_roughly(job, "feature_points"),
        awkward.sql(streams_sql.STREAM_ASSIGN_CLUSTERS),
    )
    processed_ids = [
        row[:1]
        for name in ("assignments", "rejected")
        for row in job.tables().read(name).collect()
    ]
    assert_same_rows(processed_ids, awkward.sql("SELECT point_id FROM feature_points"))


def test_late_pickups_update_existing_hourly_aggregates(
    spark, awkward, folder, run_roughly
):
    hourly_moments = run_roughly(
        clusters.HourlyMoments(spark, folder, 2, "picked_at"), "pickups"
    )
    flattened = [(*row[:3], *row.centroid, row.variance) for row in hourly_moments]
    assert_same_rows(flattened, awkward.sql(streams_sql.STREAM_CLUSTER_MOMENTS))


def test_streaming_sample_matches_batch_sample(spark, awkward, folder, run_roughly):
    actual = run_roughly(
        clusters.ClusterSampler(spark, folder, dims=2, t=10, seed=5), "pickups"
    )
    pickups_df = inputs.load_labelled_pickups(spark, awkward.folder)
    batch_df = fixed_size_sample(pickups_df, 10, seed=5).join(
        pickups_df.groupBy("cluster_id").count(), "cluster_id"
    )
    assert_same_rows(
        actual, batch_df.select("point_id", "point", "cluster_id", "count").collect()
    )


def test_periods_spanning_micro_batches_are_processed_in_full_exactly_once(
    spark, awkward, folder, centers, run_roughly
):
    job = periods.SilhouetteMonitor(spark, folder, centers)
    assert run_roughly(job, "feature_points") == []
    with stopped_at_record(2):
        job.close()
    assert job.result().count() == 1
    assert_same_rows(
        job.close().collect(), awkward.sql(streams_sql.STREAM_SILHOUETTE_MONITOR)
    )


def test_stream_with_manifest_processes_complete_periods_and_waits_for_late_rows(
    spark, tmp_path, folder, centers
):
    input_dir = tmp_path / "feature_points.parquet"
    input_dir.mkdir()
    manifest = create_local_df(
        spark, [(1, 1), (2, 2), (3, 1), (4, 5)], "batch_no int, n_rows bigint"
    )
    job = periods.IncrementalKMeans(spark, folder, centers.first(1), manifest=manifest)
    query = job.start(
        stream_table(spark, str(tmp_path), "feature_points"), "100 milliseconds"
    )

    def ingest_point(point_id, period):
        write_rows(
            tmp_path / "draft", "feature_points", [(point_id, period, [1.0] * 12)]
        )
        (tmp_path / "draft").rename(input_dir / f"{point_id}.parquet")
        query.processAllAvailable()
        return job.result().first().n

    try:
        assert [ingest_point(*event) for event in enumerate([2, 1, 3, 4, 2])] == [
            0,
            1,
            1,
            1,
            4,
        ]
    finally:
        query.stop()
    assert "late" not in job.tables()


def test_period_closes_after_grace_period_and_late_rows_are_quarantined(
    spark, tmp_path, folder, centers
):
    input_dir = tmp_path / "feature_points.parquet"
    input_dir.mkdir()
    job = periods.IncrementalKMeans(spark, folder, centers.first(1), grace=1)

    def ingest_point(point_id, period, x):
        write_rows(
            input_dir / f"{point_id}.parquet",
            "feature_points",
            [(point_id, period, [x] * 12)],
        )
        cluster = job.catch_up(
            stream_table(spark, str(tmp_path), "feature_points")
        ).first()
        return cluster.n, cluster.center[0]

    assert ingest_point(0, period=1, x=2.0) == (0, centers.coords[0, 0])
    assert ingest_point(1, period=2, x=6.0) == (1, 2.0)
    assert ingest_point(2, period=1, x=99.0) == (1, 2.0)
    assert job.close().first()[1:] == ([4.0] * 12, 2)
    assert [row.point_id for row in job.tables().read("late").collect()] == [2]


def test_file_stream_loads_each_new_file_exactly_once(spark, tmp_path, folder):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = reviews.ReviewFileLoader(spark, folder)
    # The blank line in a.csv and the truncated line in b.csv are intentionally malformed.
    (input_dir / "a.csv").write_text("p,u,4\np,u,5\n\n")
    query = job.start(stream_lines(spark, str(input_dir)), every="100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    (input_dir / "b.csv").write_text("p,u\n")

    file_stats = job.catch_up(stream_lines(spark, str(input_dir))).collect()
    assert_same_rows(file_stats, [("a.csv", 2, 1, 4.5), ("b.csv", 0, 1, None)])
    assert_same_rows(
        job.tables().read("accepted").collect(),
        [("a.csv", "p", "u", r, None) for r in (4.0, 5.0)],
    )
    assert {row.reason for row in job.tables().read("rejected").collect()} == {
        formats.TOO_FEW_FIELDS
    }
