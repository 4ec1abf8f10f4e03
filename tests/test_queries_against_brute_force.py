"""Check queries that have no reference SQL against brute-force results or their error bounds."""

import logging
import math
from collections import Counter, defaultdict

import numpy as np
from pytest import approx

from clustally.operators.kmeans.selection import silhouette_sweep
from clustally.plans import files_sql, inputs, reviews_sql
from clustally.plans.points_sql import is_valid_point
from tests.support import brute
from tests.support.compare import assert_same_rows
from tests.support.tables import QueryRunner, write_rows


def features(tables):
    return tables.points("feature_points", 12, "point_id", "batch_no")


def start_centers(tables):
    return tables.points("start_centers", 12, "center_id", point="center")


def pickups(tables):
    return tables.points(
        "pickups", 2, "point_id", "cluster_id", where="cluster_id >= 0"
    )


def history(tables, select_sql):
    return tables.sql(
        f"WITH {reviews_sql.HISTORY}, {reviews_sql.MESSAGES} {select_sql}"
    )


def column(rows, name):
    """Return the named column as an array, with rows sorted by their first column."""
    return np.array([row[name] for row in sorted(rows, key=lambda row: row[0])])


def build_coordinate_rows(ids, centers, sizes, *extra_values):
    return [
        (center_id, dim, coord, size, *extra_values)
        for center_id, center, size in zip(
            ids.tolist(), centers.tolist(), sizes.tolist()
        )
        for dim, coord in enumerate(center)
    ]


def assert_model_fits(rows, points, k, share_of_scatter):
    labels, distances = brute.assign(points, column(rows, "center"))
    assert sorted(row[0] for row in rows) == list(
        range(min(k, len(np.unique(points, axis=0))))
    )
    assert (
        column(rows, "n").tolist() == np.bincount(labels, minlength=len(rows)).tolist()
    )
    assert column(rows, "sq_error") == approx(np.bincount(labels, distances, len(rows)))
    assert distances.sum() <= share_of_scatter * brute.sum_squared_errors(points)


class TestFiles:
    def test_documents_round_trip_through_files(self, tables):
        expected = tables.sql("SELECT file_name, text, length(text) FROM corpus_lines")
        for name in ("ingest_documents", "read_documents"):
            rows = tables.run(name)
            assert_same_rows([row[1:] for row in rows], expected)
            assert len({row.doc_id for row in rows} - {None}) == len(rows)

    def test_silhouette_report(self, tables):
        points, labels = map(
            np.array, zip(*tables.sql(files_sql.INGEST_CLUSTERED_POINTS))
        )
        sample_probs = np.minimum(1000 / np.bincount(labels)[labels], 1)
        scores = brute.silhouettes(points, labels)
        (report,) = tables.run("silhouette_report_from_files")
        assert report.n_points == len(points)
        assert report.n_rejected == len(tables.sql("FROM pickup_lines")) - len(points)
        assert report.n_sample == approx(
            sample_probs.sum(), abs=5 * math.sqrt(sample_probs.sum())
        )
        assert report.approx_full == approx(scores.mean(), abs=0.02)
        assert report.exact_sample == approx(
            np.average(scores, weights=sample_probs), abs=0.03
        )

    def test_scored_sample(self, tables):
        members = tables.sql(files_sql.INGEST_CLUSTERED_POINTS)
        rows = tables.run("sample_clustering_files")
        sizes = Counter(c for _, c in members)
        assert not Counter(repr(row[:2]) for row in rows) - Counter(map(repr, members))
        assert Counter((row.cluster_id, row.cluster_size) for row in rows) == {
            (label, n): approx(200, abs=5 * math.sqrt(200)) if n > 200 else n
            for label, n in sizes.items()
        }
        points, labels = map(np.array, zip(*[row[:2] for row in rows], *members))
        in_sample = np.arange(len(points)) < len(rows)
        scores = brute.silhouettes(points, labels, among=in_sample)
        assert [row.silhouette for row in rows] == approx(scores[in_sample].tolist())
        assert [row.approx_full for row in rows] == approx(
            [scores[~in_sample].mean()] * len(rows)
        )

    def test_choose_k(self, tables):
        points = np.array([point for (point,) in tables.sql(files_sql.INGEST_POINTS)])
        rows = tables.run("choose_k_from_files")
        assert [(row.k, len(row.centers), row.n_points) for row in rows] == [
            (k, k, len(points)) for k in range(8, 13)
        ]
        for row in rows:
            labels, distances = brute.assign(points, row.centers)
            assert distances.sum() <= brute.sum_squared_errors(points) / 2
            assert row.silhouette == approx(
                brute.silhouettes(points, labels).mean(), abs=0.05
            )
        assert [row for row in rows if row.is_best] == [
            max(rows, key=lambda row: row.silhouette)
        ]

    def test_scaling_study_is_consistent_across_partition_counts(self, awkward):
        rows = awkward.run("sweep_scaling_study")
        assert len({row.partitions for row in rows}) == len(rows)
        assert {(row.n_points, row.best_k) for row in rows} == {
            (len(awkward.sql(files_sql.INGEST_POINTS)), 9)
        }
        assert all(
            min(row.reading_ms, row.clustering_ms, row.scoring_ms) > 0 for row in rows
        )


class TestReviews:
    def test_logs_prediction_rmse(self, awkward, caplog):
        caplog.set_level(logging.INFO, "clustally")
        predicted = {
            row.message_id: row.predicted_rating
            for row in awkward.run("predict_ratings")
        }
        rated = history(
            awkward,
            """SELECT message_id, rating, coalesce(mean, (SELECT avg(rating) FROM history))
               FROM messages LEFT JOIN (SELECT user_id, avg(rating) AS mean FROM history GROUP BY 1)
               USING (user_id)""",
        )
        errors = np.array(
            [(predicted[i] - rating, mean - rating) for i, rating, mean in rated]
        )
        (report,) = [
            record.args for record in caplog.records if record.name.endswith("reviews")
        ]
        assert list(report.values()) == approx(
            [len(rated), *np.sqrt((errors**2).mean(axis=0))]
        )

    def test_logs_silhouette_for_each_segment_count(self, awkward, caplog):
        caplog.set_level(logging.INFO, "clustally")
        chosen = awkward.query("segment_reviewers").first()
        (scores,) = [
            record.args for record in caplog.records if record.name.endswith("reviews")
        ]
        assert list(scores) == [2, 3, 4, 5, 6]
        assert scores[chosen.k] == max(scores.values()) == chosen.silhouette

    def test_similar_products_includes_deferred_users(
        self, spark, tmp_path, as_if_huge
    ):
        rng = np.random.default_rng(1)
        samples = zip(
            rng.integers(25, size=900), rng.geometric(0.08, 900), rng.random(900)
        )
        rows = [
            (f"p{product}", f"u{user}", 5 * score, 0)
            for product, user, score in samples
        ]
        write_rows(tmp_path / "reviews.parquet", "reviews", rows)
        tables = QueryRunner(spark, str(tmp_path))
        expected = tables.sql(reviews_sql.SIMILAR_PRODUCTS)
        assert len(expected) > 100
        assert_same_rows(tables.run("similar_products"), expected)

    def test_distinct_users_per_product(self, tables):
        exact = history(
            tables,
            "SELECT product_id, count(*), count(DISTINCT user_id) FROM history GROUP BY 1",
        )
        rows = tables.run("approx_product_reviewers")
        assert len(rows) == len(exact)
        for row, (product, n_reviews, n_users) in zip(sorted(rows), sorted(exact)):
            assert tuple(row) == (product, n_reviews, approx(n_users, rel=0.05, abs=1))
            assert 1 <= row[2] <= n_reviews

    def test_quantiles(self, tables):
        ratings = dict(
            tables.sql(f"""SELECT product_id, list(norm_rating ORDER BY norm_rating)
                    FROM ({reviews_sql.NORMALIZE_RATINGS}) GROUP BY 1""")
        )
        rows = tables.run("approx_norm_rating_quantiles")
        assert {row.product_id: row.n_reviews for row in rows} == {
            p: len(r) for p, r in ratings.items()
        }
        for product, n, *estimates in rows:
            for value, quantile in zip(estimates, (0.5, 0.9)):
                index = math.ceil(quantile * n) - 1
                margin = n // 100
                low = ratings[product][index - margin]
                high = ratings[product][index + margin]
                assert low - 1e-9 <= value <= high + 1e-9

    def test_user_and_product_biases(self, tables, either_size):
        users, products, ratings = zip(
            *history(tables, "SELECT user_id, product_id, rating FROM history")
        )
        user_ids, user, user_counts = np.unique(
            users, return_inverse=True, return_counts=True
        )
        product_ids, product, product_counts = np.unique(
            products, return_inverse=True, return_counts=True
        )
        residuals, product_bias = np.array(ratings) - np.mean(ratings), np.zeros(
            len(product_ids)
        )
        for _ in range(10):
            user_bias = np.bincount(user, residuals - product_bias[product]) / (
                user_counts + 5
            )
            product_bias = np.bincount(product, residuals - user_bias[user]) / (
                product_counts + 5
            )
        expected = [
            (side, *row)
            for side, columns in (
                ("user", (user_ids, user_counts, user_bias)),
                ("product", (product_ids, product_counts, product_bias)),
            )
            for row in zip(*(values.tolist() for values in columns))
        ]
        assert_same_rows(tables.run("rating_offsets"), expected)

    def test_predictions_cover_all_messages_with_non_null_keys(self, tables):
        expected_sql = """SELECT DISTINCT message_id, product_id, user_id FROM review_feed
                   WHERE product_id IS NOT NULL AND user_id IS NOT NULL"""
        rows = tables.run("predict_ratings")
        assert_same_rows([row[:3] for row in rows], tables.sql(expected_sql))
        assert all(1 <= row.predicted_rating <= 5 for row in rows)
        assert len({row[1:] for row in rows}) == len({row[1:3] for row in rows})

    def test_predictions_beat_the_user_mean_on_held_out_reviews(self, sample):
        held_out = history(
            sample,
            """SELECT message_id, m.rating,
                      coalesce(avg(h.rating), (SELECT avg(rating) FROM history))
               FROM messages AS m LEFT JOIN history AS h USING (user_id) GROUP BY 1, 2""",
        )
        predicted = {
            row.message_id: row.predicted_rating
            for row in sample.run("predict_ratings")
        }
        model_error = sum(
            (predicted[message] - rating) ** 2 for message, rating, _ in held_out
        )
        assert model_error < sum(
            (baseline - rating) ** 2 for _, rating, baseline in held_out
        )

    def test_segments(self, tables):
        rows = tables.run("segment_reviewers")
        query = "SELECT user_id, count(*), avg(rating), stddev_pop(rating) FROM history GROUP BY 1"
        assert_same_rows([row[:4] for row in rows], history(tables, query))
        points = np.array(
            [
                (row.mean_rating, row.rating_spread, math.log(row.n_reviews))
                for row in rows
            ]
        )
        labels = np.array([row.segment_id for row in rows])
        ((k, silhouette),) = {(row.k, row.silhouette) for row in rows}
        assert 2 <= k <= 6 and set(labels) <= set(range(k))
        assert silhouette == approx(
            brute.silhouettes(points / points.std(axis=0), labels).mean()
        )
        assert silhouette >= 0.4


class TestWords:
    def test_vocabulary_estimates(self, tables):
        exact = tables.sql(
            """SELECT file_name, count(DISTINCT doc_id), count(DISTINCT word)
               FROM (SELECT *, unnest(split(text, ' ')) AS word FROM corpus_lines)
               GROUP BY ROLLUP (file_name)"""
        )
        assert {row[0]: row[1:] for row in tables.run("approx_vocabulary_size")} == {
            name: (n_docs, approx(n_words, rel=0.05)) for name, n_docs, n_words in exact
        }

    def test_frequent_words(self, tables):
        texts = tables.sql("SELECT text FROM corpus_lines")
        counts = Counter(word for (text,) in texts for word in text.split(" ") if word)
        total = counts.total()
        rows = tables.run("approx_frequent_words")
        assert {word for word, n in counts.items() if 1000 * n >= total} <= {
            row.word for row in rows
        }
        for word, approx_n, n_words in rows:
            assert n_words == total and counts[word] >= total / 2000
            assert approx_n == approx(counts[word], abs=total / 2000)

    def test_topic_cohesion_exceeds_random_baseline(self, tables):
        texts = tables.sql("SELECT doc_id, text FROM corpus_lines")
        bags = {
            doc_id: Counter(filter(None, text.split(" "))) for doc_id, text in texts
        }
        rows = tables.run("cluster_documents")
        assert_same_rows(
            [(row.doc_id, row.n_words, row.topic_id in range(6)) for row in rows],
            [(doc_id, bag.total(), bool(bag)) for doc_id, bag in bags.items()],
        )
        corpus, topics = zip(
            *((bags[row.doc_id], row.topic_id) for row in rows if row.n_words)
        )
        contents = [frozenset(bag.items()) for bag in corpus]
        assert len(set(zip(contents, topics))) == len(set(contents))

        doc_freq = Counter(word for bag in corpus for word in bag)
        tfidf_vectors = [
            {w: n * math.log((len(corpus) + 1) / doc_freq[w]) for w, n in bag.items()}
            for bag in corpus
        ]

        def compute_cohesion(labels):
            sums = defaultdict(Counter)
            for label, vector in zip(labels, tfidf_vectors):
                norm = math.hypot(*vector.values())
                sums[label].update(
                    {word: weight / norm for word, weight in vector.items()}
                )
            return sum(math.hypot(*total.values()) for total in sums.values())

        baseline = np.mean(
            [
                compute_cohesion(np.random.default_rng(seed).permutation(topics))
                for seed in range(5)
            ]
        )
        assert (
            compute_cohesion(topics) >= (1.1 if len(corpus) > 1000 else 1.01) * baseline
        )


class TestClusterings:
    def test_poisson_sample(self, tables):
        points, ids, labels = pickups(tables)
        sizes = Counter(labels.tolist())
        rows = tables.run("poisson_sample")
        originals = dict(zip(ids.tolist(), zip(points.tolist(), labels.tolist())))
        for point_id, point, label, sample_prob in rows:
            assert originals.pop(point_id) == (point, label)
            assert sample_prob == min(200 / sizes[label], 1)
        assert Counter(row.cluster_id for row in rows) == {
            label: n if n <= 200 else approx(200, abs=5 * math.sqrt(200))
            for label, n in sizes.items()
        }

    def test_sampled_silhouettes_match_brute_force_on_same_sample(self, tables):
        points, ids, labels = pickups(tables)
        in_sample = np.isin(ids, [row.point_id for row in tables.run("poisson_sample")])
        scores = brute.silhouettes(points, labels, among=in_sample)
        report = (len(points), in_sample.sum(), scores.mean(), scores[in_sample].mean())
        assert tuple(*tables.run("silhouette_report")) == approx(report)
        assert tuple(*tables.run("approx_silhouette")) == approx(
            (len(points), scores.mean())
        )

    def test_estimates_by_sample_size(self, tables):
        points, _, labels = pickups(tables)
        exact = brute.silhouettes(points, labels).mean()
        sizes = np.bincount(labels)
        rows = tables.run("approx_silhouette_by_sample_size")
        assert sorted(row.t for row in rows) == [100, 500, 2000, 8000]
        for t, n_points, n_sample, estimate, reported_exact in rows:
            expected_size = np.minimum(sizes, t).sum()
            assert (n_points, reported_exact) == (len(points), approx(exact))
            assert n_sample == approx(expected_size, abs=5 * math.sqrt(expected_size))
            assert estimate == approx(
                exact, abs=1e-9 if sizes.max() <= t else 3 / math.sqrt(t)
            )

    def test_euclidean_estimate(self, tables, either_size):
        points, _, labels = pickups(tables)
        scores = brute.silhouettes(points, labels, squared=False)
        assert {
            row[0]: row[1:] for row in tables.run("approx_euclidean_silhouette")
        } == {
            label: (n, approx(scores[labels == label].mean(), abs=0.02))
            for label, n in Counter(labels.tolist()).items()
        }

    def test_streaming_sample(self, tables):
        points, ids, labels = pickups(tables)
        originals = dict(zip(ids.tolist(), zip(points.tolist(), labels.tolist())))
        sampled = defaultdict(list)
        for point_id, point, label, n_seen in tables.run("stream_cluster_sample"):
            assert (
                originals.pop(point_id) == (point, label)
                and n_seen == (labels == label).sum()
            )
            sampled[label].append(point_id)
        for label, n in Counter(labels.tolist()).items():
            assert len(sampled[label]) == min(n, 200)
            assert (
                n <= 200
                or 0.3
                <= np.mean(sampled[label] < np.median(ids[labels == label]))
                <= 0.7
            )

    def test_pca_projection(self, tables):
        points, ids, _ = features(tables)
        centered = points - points.mean(axis=0)
        axes = [
            axis * np.sign(max(axis, key=abs))
            for axis in np.linalg.svd(centered, False).Vh[:2]
        ]
        expected = zip(ids.tolist(), *((centered @ axis).tolist() for axis in axes))
        assert_same_rows(tables.run("principal_plane"), expected)


class TestKMeans:
    def test_seeded_fit(self, tables, either_size):
        assert_model_fits(
            tables.run("fit_kmeans"), features(tables)[0], 8, share_of_scatter=0.5
        )

    def test_fit_pickup_zones(self, tables):
        points, _ = tables.points("pickups", 2, "point_id")
        assert_model_fits(
            tables.run("fit_pickup_zones"), points, 200, share_of_scatter=0.01
        )

    def test_fit_from_centers(self, tables, either_size):
        (points, *_), (initial, ids) = features(tables), start_centers(tables)
        centers, iterations = brute.run_lloyd(points, initial, 10, 1e-4)
        sizes = np.bincount(brute.assign(points, centers)[0], minlength=len(ids))
        assert_same_rows(
            tables.run("kmeans_from_centers"),
            build_coordinate_rows(ids, centers, sizes, iterations),
        )

    def test_sweep_from_centers(self, tables):
        (points, *_), (initial, _) = features(tables), start_centers(tables)
        expected = []
        for k in range(2, min(11, len(initial)) + 1):
            labels, distances = brute.assign(
                points, brute.run_lloyd(points, initial[:k], 10, 1e-4)[0]
            )
            score = float(brute.silhouettes(points, labels).mean())
            expected.append((k, len(set(labels)), float(distances.sum()), score))
        best = max(expected, key=lambda row: round(row[3], 9))
        assert_same_rows(
            tables.run("silhouette_sweep"), [(*row, row is best) for row in expected]
        )

    def test_best_k_recovers_true_cluster_count(self, awkward):
        assert [row.k for row in awkward.run("best_k")] == [6]

    def test_best_k_has_near_optimal_exact_silhouette(self, tables):
        points, ((k, silhouette),) = features(tables)[0], tables.run("best_k")
        points_df = inputs.feature_points(tables.spark, tables.folder)
        exact = {
            k: brute.silhouettes(
                points, brute.assign(points, model.centers.coords)[0]
            ).mean()
            for k, model, _ in silhouette_sweep(
                points_df, range(2, 12), 10, inputs.SEED
            )
        }
        assert silhouette == approx(exact[k], abs=0.05)
        assert exact[k] == approx(max(exact.values()), abs=0.05)

    def test_best_clustering_of_embeddings(self, tables):
        points, ids = tables.points("embeddings", 64, "vec_id", point="embedding")
        labels = {
            k: brute.assign(points, brute.run_lloyd(points, points[:k], 3)[0])[0]
            for k in range(2, 6)
        }
        scores = {k: float(brute.silhouettes(points, labels[k]).mean()) for k in labels}
        k = max(scores, key=lambda k: round(scores[k], 9))
        expected = [
            (i, k, label, scores[k])
            for i, label in zip(ids.tolist(), labels[k].tolist())
        ]
        assert_same_rows(tables.run("best_k_clustering"), expected)

    def test_restarts(self, tables):
        points = features(tables)[0]
        rows = tables.run("kmeans_restarts")
        assert [(row.seed, row.n_points, len(row.centers)) for row in rows] == [
            (seed, len(points), 5) for seed in range(1, 6)
        ]
        for row in rows:
            labels, distances = brute.assign(points, row.centers)
            assert row.sq_error == approx(distances.sum())
            assert row.sq_error <= 0.7 * brute.sum_squared_errors(points)
            assert row.silhouette == approx(brute.silhouettes(points, labels).mean())
        assert [row for row in rows if row.is_best] == [
            min(rows, key=lambda row: row.sq_error)
        ]

    def test_farthest_first(self, tables, either_size):
        points, ids, _ = features(tables)
        selected, sq_dists = [0], [None]
        while len(selected) < 12:
            _, distances = brute.assign(points, points[selected])
            selected.append(distances.round(6).argmax())
            sq_dists.append(float(distances[selected[-1]]))
        expected = zip(
            range(1, 13), ids[selected].tolist(), points[selected].tolist(), sq_dists
        )
        assert_same_rows(tables.run("farthest_first_centers"), expected)

    def test_refinement(self, tables):
        points, ids, old_labels = tables.points("pickups", 2, "point_id", "cluster_id")
        clusters = np.array(
            sorted(label for label in set(old_labels) - {None} if label >= 0)
        )
        centers, _ = brute.run_lloyd(
            points, [points[old_labels == label].mean(axis=0) for label in clusters], 5
        )
        index, distances = brute.assign(points, centers)
        columns = (
            ids,
            old_labels,
            clusters[index],
            distances,
            old_labels != clusters[index],
        )
        assert_same_rows(
            tables.run("refine_clustering"),
            zip(*(values.tolist() for values in columns)),
        )

    def test_streaming_kmeans(self, tables):
        (points, _, batch_ids), (centers, ids) = features(tables), start_centers(tables)
        labels = np.full(len(points), -1)
        for batch_id in sorted(set(batch_ids)):
            labels[batch_ids == batch_id], _ = brute.assign(
                points[batch_ids == batch_id], centers
            )
            for label in set(labels) - {-1}:
                centers[label] = points[labels == label].mean(axis=0)
        sizes = np.bincount(labels, minlength=len(ids))
        assert_same_rows(
            tables.run("stream_kmeans"), build_coordinate_rows(ids, centers, sizes)
        )

    def test_divisive_clustering(self, tables):
        (points, ids, _), rows = features(tables), tables.run("divisive_clustering")
        paths = column(rows, "leaf_path")
        leaves = set(paths)
        assert column(rows, "point_id").tolist() == ids.tolist()
        assert len(leaves) == 8 and sum(0.5 ** len(leaf) for leaf in leaves) == 1
        assert not any(
            leaf[:depth] in leaves for leaf in leaves for depth in range(len(leaf))
        )
        assert len(set(zip(map(tuple, points), paths))) == len(
            np.unique(points, axis=0)
        )
        within_leaf_sse = sum(
            brute.sum_squared_errors(points[paths == leaf]) for leaf in leaves
        )
        assert within_leaf_sse <= 0.4 * brute.sum_squared_errors(points)

    def test_choose_k_by_set(self, tables, either_size):
        valid_rows = tables.sql(f"""SELECT set_id, point_id, point FROM clustered_sets
                WHERE {is_valid_point("point", "len(point)")}""")
        baseline = {row.set_id: row for row in tables.run("silhouette_by_set")}
        points_by_set = defaultdict(dict)
        results_by_set = defaultdict(list)
        for set_id, point_id, point in valid_rows:
            if len(point) == baseline[set_id].n_dims:
                points_by_set[set_id][point_id] = point
        for row in tables.run("choose_k_by_set"):
            results_by_set[row.set_id].append(row)

        assert results_by_set.keys() == points_by_set.keys()
        gains = []
        for set_id, rows in results_by_set.items():
            assert sorted(row.point_id for row in rows) == sorted(points_by_set[set_id])
            points = np.array([points_by_set[set_id][row.point_id] for row in rows])
            labels = np.array([row.new_cluster for row in rows])
            ((k, silhouette),) = {(row.k, row.silhouette) for row in rows}
            n_distinct = len(np.unique(points, axis=0))
            assert set(labels) <= set(range(k)) and min(2, n_distinct) <= k <= min(
                8, n_distinct
            )
            assert silhouette == (
                None if k == 1 else approx(brute.silhouettes(points, labels).mean())
            )
            if None not in (silhouette, baseline[set_id].silhouette):
                gains.append(silhouette - baseline[set_id].silhouette)
        assert np.mean(gains) >= -0.05
