"""Tests for batch job outputs, idempotency and recovery after an interruption."""

import pytest
from pyspark.errors import PySparkException
from pytest import approx

from clustally.jobs import (
    bucket_study,
    ingest,
    latest_reviews,
    models,
    product_scores,
    vocabulary_growth,
)
from clustally.operators.kmeans import fitting, selection
from clustally.operators.kmeans.lloyd import StoppingCriteria, measure
from clustally.plans import files, files_sql, inputs, kmeans, reviews_sql, words_sql
from clustally.sources import formats
from clustally.sources.journal import Journal
from clustally.sources.store import TableStore
from clustally.sources.tables import read_table
from tests.support import brute
from tests.support.compare import assert_same_rows
from tests.support.executions import executed_plans
from tests.support.stops import stopped_at_record


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def history_and_feed(spark, awkward):
    return [
        read_table(spark, awkward.folder, name) for name in ("reviews", "review_feed")
    ]


@pytest.fixture
def points_and_start(spark, awkward):
    return inputs.feature_points(spark, awkward.folder), inputs.start_centers(
        spark, awkward.folder
    )


def test_ingested_table_is_unchanged_by_rerun_or_failed_strict_run(
    spark, tmp_path, folder
):
    source = tmp_path / "reviews.csv"
    # The second line is intentionally malformed.
    source.write_text("p,u,4.0,1\np,u,four,1\n")
    for _ in range(2):
        ingest.ingest_reviews(spark, str(source), folder)
        assert (
            ingest.ingest_documents(spark, str(source), f"{folder}-documents").count()
            == 2
        )
    with pytest.raises(PySparkException, match="four"):
        ingest.ingest_reviews(spark, str(source), folder, strict=True)

    store = TableStore(spark, folder)
    assert store.read("accepted").collect() == [("p", "u", 4.0, 1)]
    assert store.read("rejected").collect() == [
        ("reviews.csv", "p,u,four,1", formats.BAD_RATING)
    ]
    assert TableStore(spark, f"{folder}-documents").read("accepted").count() == 2


def test_interrupted_upsert_leaves_table_readable_and_resumes(
    spark, awkward, history_and_feed, folder
):
    with stopped_at_record(3):
        latest_reviews.upsert_latest_reviews(*history_and_feed, folder)
    first_batch_sql = reviews_sql.UPSERT_LATEST_REVIEWS.replace(
        "review_feed WHERE", "review_feed WHERE batch_no = 1 AND"
    )
    partial_df = latest_reviews.read_latest_reviews(TableStore(spark, folder))
    assert_same_rows(partial_df.collect(), awkward.sql(first_batch_sql))
    for _ in range(2):
        latest_df = latest_reviews.upsert_latest_reviews(*history_and_feed, folder)
        assert_same_rows(
            latest_df.collect(), awkward.sql(reviews_sql.UPSERT_LATEST_REVIEWS)
        )


def test_batches_merge_exactly_once_despite_reordering_and_interruption(
    spark, awkward, folder
):
    docs = read_table(spark, awkward.folder, "corpus_lines")
    vocabulary_growth.merge_documents(docs.filter("batch_no = 2"), folder)
    with stopped_at_record(2):
        vocabulary_growth.merge_documents(docs, folder)
    assert {
        row.batch_no for row in TableStore(spark, folder).read("seen").collect()
    } == {1, 2}
    for _ in range(2):
        store = vocabulary_growth.merge_documents(docs, folder)
    growth = vocabulary_growth.vocabulary_growth(store)
    words = vocabulary_growth.read_words(store)
    assert_same_rows(growth.collect(), awkward.sql(words_sql.VOCABULARY_GROWTH))
    assert_same_rows(
        words.select("word", "n").collect(), awkward.sql(words_sql.WORD_COUNTS)
    )


@pytest.mark.parametrize("rest", ["true", "NOT ({first})"])
def test_batch_can_be_split_across_runs(spark, awkward, history_and_feed, folder, rest):
    history, feed = history_and_feed
    docs = read_table(spark, awkward.folder, "corpus_lines")
    first_predicate = "batch_no < 2 OR batch_no = 2 AND {id} % 2 = 0"
    for predicate in (first_predicate, rest.format(first=first_predicate)):
        messages = feed.filter(predicate.format(id="message_id"))
        latest_df = latest_reviews.upsert_latest_reviews(
            history, messages, f"{folder}-reviews"
        )
        store = vocabulary_growth.merge_documents(
            docs.filter(predicate.format(id="doc_id")), folder
        )
    assert_same_rows(
        latest_df.collect(), awkward.sql(reviews_sql.UPSERT_LATEST_REVIEWS)
    )
    growth = vocabulary_growth.vocabulary_growth(store)
    assert_same_rows(growth.collect(), awkward.sql(words_sql.VOCABULARY_GROWTH))


def test_refresh_scans_stored_ratings_twice(
    spark, history_and_feed, folder, session_setting
):
    session_setting("spark.sql.maxMetadataStringLength", "2000")
    history, feed = history_and_feed
    product_scores.refresh_product_scores(history, feed.filter("batch_no = 2"), folder)
    ratings_path = TableStore(spark, folder).paths("best_ratings")[0]
    with executed_plans(spark) as plans:
        product_scores.refresh_product_scores(history, feed, folder)
    assert "\n".join(plans).count(ratings_path) == 2


@pytest.mark.parametrize(
    "load, good",
    [(ingest.ingest_points, "1 2"), (ingest.ingest_clustered_points, "1,2,0")],
)
def test_strict_point_ingest_fails_without_publishing(
    spark, tmp_path, folder, load, good
):
    # The second line is intentionally malformed.
    (tmp_path / "points").write_text(f"{good}\nno point\n")
    with pytest.raises(PySparkException, match="no point"):
        load(spark, str(tmp_path / "points"), folder, strict=True)
    assert "accepted" not in TableStore(spark, folder)


def test_every_pickup_is_saved_with_its_nearest_zone(spark, awkward, folder):
    zones = sorted(kmeans.fit_pickup_zones(spark, awkward.folder, folder).collect())
    points, ids = awkward.points("pickups", 2, "point_id")
    nearest_zones, _ = brute.assign(points, [zone.center for zone in zones])
    assignments = TableStore(spark, folder).read("assignments")
    assert_same_rows(assignments.collect(), zip(ids.tolist(), nearest_zones.tolist()))


def test_assigned_points_are_written_as_clustering_files(spark, sample, folder):
    labels = dict(
        kmeans.assign_clusters(spark, sample.folder, folder).drop("sq_dist").collect()
    )
    points, ids = sample.points("feature_points", 12, "point_id")
    output_df = formats.read_clustered_points(
        spark, TableStore(spark, folder).state["files"]
    )
    assert_same_rows(output_df.collect(), zip(points.tolist(), map(labels.get, ids)))


def test_all_bucket_counts_give_same_results_and_balanced_load(spark, tables, folder):
    report = files.bucket_count_study(spark, tables.folder, folder).collect()
    products_query = f"""WITH {files_sql.PARSED_REVIEWS} SELECT count(*), max(norm_rating)
                   FROM {reviews_sql.normalize_ratings_sql("accepted")} GROUP BY product_id"""
    words_query = """SELECT count(DISTINCT doc_id), count(*)
               FROM (SELECT doc_id, unnest(split(text, ' ')) AS word FROM corpus_lines)
               GROUP BY word"""
    assert len(report) == 8
    for row in report:
        counts, results = zip(
            *tables.sql(products_query if row.job == "products" else words_query)
        )
        assert row[2:5] == (sum(counts), len(counts), approx(max(results)))
        assert (
            len(counts) <= row.n_partials <= sum(min(n, row.n_buckets) for n in counts)
        )
        balanced_load = max(counts) / row.n_buckets
        assert (
            balanced_load <= row.max_load <= balanced_load + 6 * balanced_load**0.5 + 6
        )

    store = TableStore(spark, folder)
    ranking = bucket_study.read_ranking(store, n_buckets=16, top=10)
    stats = bucket_study.read_word_stats(store, n_buckets=4)
    assert_same_rows(ranking.collect(), tables.sql(files_sql.RANK_PRODUCTS_FROM_FILES))
    assert_same_rows(
        stats.to_frame(spark).collect(), tables.sql(words_sql.CORPUS_STATS)
    )


def test_incremental_refresh_matches_full_recomputation(
    spark, awkward, history_and_feed, folder
):
    history, feed = history_and_feed
    product_scores.refresh_product_scores(history, feed.filter("batch_no = 2"), folder)
    changes = product_scores.refresh_product_scores(history, feed, folder).collect()
    store = TableStore(spark, folder)
    retry_changes = product_scores.refresh_product_scores(
        history, feed, folder
    ).collect()
    assert_same_rows(retry_changes, changes)
    assert changes and TableStore(spark, folder).version == store.version

    ctes = f"""WITH {reviews_sql.HISTORY}, {reviews_sql.MESSAGES},
               together AS (FROM history UNION ALL BY NAME FROM messages)"""
    means = awkward.sql(
        f"{ctes} SELECT user_id, count(*), avg(rating) FROM together GROUP BY 1"
    )
    scores = awkward.sql(f"{ctes} FROM {reviews_sql.scores('together')}")
    assert_same_rows(product_scores.read_user_means(store).collect(), means)
    assert_same_rows(product_scores.read_product_scores(store).collect(), scores)


def test_saved_model_round_trips_exactly(spark, points_and_start, folder):
    with pytest.raises(FileNotFoundError):
        models.load_model(spark, folder)
    model = fitting.fit_from_centers(*points_and_start, StoppingCriteria(1))
    models.save_model(spark, model, folder)
    assert models.load_model(spark, folder).to_record() == model.to_record()


def test_interrupted_fit_resumes_from_last_iteration(spark, points_and_start, folder):
    criteria = StoppingCriteria(10, max_shift=1e-4)
    with stopped_at_record(4):
        models.resumable_fit(*points_and_start, criteria, folder)
    resumed = models.resumable_fit(*points_and_start, criteria, folder)
    assert (
        resumed.to_record()
        == fitting.fit_from_centers(*points_and_start, criteria).to_record()
    )

    checkpoints = [
        record["model"] for record in Journal(spark, folder) if "model" in record
    ]
    sq_errors = [model["sq_error"] for model in checkpoints]
    assert [model["iterations"] for model in checkpoints] == list(
        range(resumed.iterations + 1)
    )
    assert sq_errors == sorted(sq_errors, reverse=True)
    with pytest.raises(ValueError, match="another stopping rule"):
        models.resumable_fit(*points_and_start, StoppingCriteria(3), folder)


def test_resumed_sweep_fits_only_missing_k(
    spark, points_and_start, folder, monkeypatch
):
    sweep_args = (*points_and_start, range(2, 6), StoppingCriteria(4))
    with stopped_at_record(4):
        models.resumable_sweep(*sweep_args, folder)
    completed_ks = {record["k"] for record in Journal(spark, folder) if "k" in record}
    started_ks = []

    def measure_spy(points, initial_centers):
        started_ks.extend(initial_centers)
        return measure(points, initial_centers)

    monkeypatch.setattr(models, "measure", measure_spy)
    resumed = models.resumable_sweep(*sweep_args, folder)
    assert len(completed_ks) == 2 and sorted([*completed_ks, *started_ks]) == [
        2,
        3,
        4,
        5,
    ]
    assert [t.silhouette for t in resumed] == approx(
        [t.silhouette for t in selection.sweep_from_centers(*sweep_args)]
    )
