"""Tests for text formats, the table store and the shared folder. Malformed lines are synthetic."""

import gzip
from types import SimpleNamespace

import pytest
from pyspark import StorageLevel
from pyspark.errors import PySparkException

from clustally import workspace
from clustally.sources import formats, store
from clustally.sources.journal import Journal
from clustally.sources.lines import read_lines
from clustally.sources.store import TableStore
from clustally.sources.tables import read_table
from tests.support.compare import assert_same_rows


def numbers(spark, *values):
    return workspace.create_local_df(spark, [(value,) for value in values], "n bigint")


def get_rejection_reasons(parsed_df):
    return dict(parsed_df.select("line", "reason").collect())


class TestTextFiles:
    def test_reads_plain_and_gzip_files_and_preserves_file_names(self, spark, tmp_path):
        (tmp_path / "a 100%+.txt").write_bytes(" é \r\n\nlast".encode())
        (tmp_path / "b.txt.gz").write_bytes(gzip.compress(b"zipped\n"))
        documents = formats.read_documents(spark, str(tmp_path), partitions=3).collect()
        assert len({row.doc_id for row in documents}) == 4
        assert_same_rows(
            [row[1:] for row in documents],
            [("a 100%+.txt", text, len(text)) for text in (" é ", "", "last")]
            + [("b.txt.gz", "zipped", 6)],
        )
        assert read_lines(spark, f"{tmp_path}/*.gz").count() == 1

    def test_missing_paths_raise_file_not_found(self, spark, tmp_path):
        for path in ("", f"{tmp_path}/absent", f"{tmp_path}/*.csv"):
            with pytest.raises(FileNotFoundError):
                read_lines(spark, path)

    def test_reviews_require_only_three_fields(self, spark, tmp_path):
        (tmp_path / "r.csv").write_text('p,u,4\n"p", u,9.5,12,more\n')
        reviews = formats.read_reviews(spark, str(tmp_path)).collect()
        assert_same_rows(reviews, [("p", "u", 4.0, None), ('"p"', " u", 9.5, 12)])

    @pytest.mark.parametrize(
        "read, good, bad",
        [
            (formats.read_reviews, "p,u,4", "p,u,four"),
            (formats.read_points, "1 2", "1  2"),
            (formats.read_clustered_points, "1,2,0", "1,2,3,0"),
        ],
    )
    def test_malformed_lines_fail_only_in_strict_mode(
        self, spark, tmp_path, read, good, bad
    ):
        (tmp_path / "lines.txt").write_text(f"{good}\n{bad}\n{good}\n")
        assert read(spark, str(tmp_path), strict=False).count() == 2
        with pytest.raises(PySparkException, match=f"lines.txt .*{bad}"):
            read(spark, str(tmp_path)).count()

    def test_reports_rejection_reason_per_line(self, spark):
        expected = {
            "1,2,0": None,
            "0": formats.TOO_FEW_FIELDS,
            "1,x,0": formats.BAD_COORDINATE,
            "1,2,3": formats.BAD_CLUSTER,
            "1,2,3,0": formats.WRONG_DIMENSION,
        }
        lines_df = workspace.create_local_df(spark, zip(expected), "line string")
        assert (
            get_rejection_reasons(formats.parse_clustered_points(lines_df, k=3))
            == expected
        )

    def test_infers_smaller_dimension_on_tie_unless_specified(self, spark):
        lines_df = workspace.create_local_df(
            spark, zip(["1 2", "1 2 3"]), "line string"
        )
        assert get_rejection_reasons(formats.parse_points(lines_df)) == {
            "1 2": None,
            "1 2 3": formats.WRONG_DIMENSION,
        }
        assert (
            get_rejection_reasons(formats.parse_points(lines_df, dims=3))["1 2 3"]
            is None
        )

    def test_clustered_points_round_trip_exactly(self, spark, tmp_path):
        rows = [
            ([0.1 + 0.2, -5e-324, 2e23], 0),
            ([1 / 3, 1.7976931348623157e308, 1e7], 11),
        ]
        schema = "point array<double>, cluster_id int"
        clustered_df = workspace.create_local_df(
            spark, [*rows, ([1.0] * 3, None)], schema
        )
        formats.write_clustered_points(clustered_df, f"{tmp_path}/out")
        assert_same_rows(
            formats.read_clustered_points(spark, f"{tmp_path}/out").collect(),
            rows,
            tolerance=0,
        )


def test_read_table_repartitions_only_when_cores_would_be_idle(
    spark, awkward, monkeypatch
):
    def count_tasks(heavy):
        return read_table(
            spark, awkward.folder, "pickups", heavy
        ).rdd.getNumPartitions()

    assert count_tasks(heavy=True) == 1
    monkeypatch.setattr("clustally.sources.tables.HEAVY_TASK_BYTES", 1)
    cores = spark.sparkContext.defaultParallelism
    assert (count_tasks(heavy=False), count_tasks(heavy=True)) == (
        1,
        cores if cores > 2 else 1,
    )


class TestStore:
    def test_journal_preserves_order_and_rejects_stale_writer(self, spark, tmp_path):
        for length in range(6):
            stale_journal = Journal(spark, str(tmp_path))
            assert len(stale_journal) == length
            Journal(spark, str(tmp_path)).append({"n": length})
        with pytest.raises(FileExistsError):
            stale_journal.append({"n": -1})
        assert [record["n"] for record in Journal(spark, str(tmp_path))] == list(
            range(6)
        )

    def test_commits_are_atomic(self, spark, tmp_path):
        writer = TableStore(spark, str(tmp_path))
        writer.append("a", numbers(spark, 1))
        writer.commit()
        writer.replace("a", numbers(spark, 2))
        writer.append("b", numbers(spark, 3))
        writer.state["done"] = True

        before = TableStore(spark, str(tmp_path))
        writer.commit()
        after = TableStore(spark, str(tmp_path))
        assert (before.read("a").collect(), "b" in before, before.state) == (
            [(1,)],
            False,
            {},
        )
        assert (after.read("a").collect(), "b" in after, after.state) == (
            [(2,)],
            True,
            {"done": True},
        )
        assert spark.read.parquet(*after.paths("b")).collect() == [(3,)]
        assert after.unused_paths() == before.paths("a")

    def test_missing_table_error_includes_table_name(self, spark, tmp_path):
        with pytest.raises(LookupError, match="no table absent"):
            TableStore(spark, str(tmp_path)).read("absent")

    def test_append_rejects_schema_mismatch(self, spark, tmp_path):
        table_store = TableStore(spark, str(tmp_path))
        table_store.append("a", numbers(spark, 1))
        with pytest.raises(ValueError, match="holds"):
            table_store.append("a", numbers(spark, 1).toDF("m"))

    def test_compaction_limits_part_count_and_preserves_data(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(store, "PARTS_PER_FOLD", 2)
        table_store = TableStore(spark, str(tmp_path))

        def sum_values(df):
            return df.selectExpr("sum(n) AS n")

        for count in range(1, 7):
            table_store.append("a", numbers(spark, count))
            table_store.tidy("a", sum_values)
            assert len(table_store.paths("a")) == count.bit_count()
        assert table_store.read_merged("a", sum_values).collect() == [(21,)]


class TestWorkspace:
    def test_checkpoints_are_written_to_shared_folder(self, spark):
        assert workspace.materialize(numbers(spark, 1)).collect() == [(1,)]
        assert (
            spark.conf.get("spark.checkpoint.dir")
            in spark.sparkContext.getCheckpointDir()
        )
        assert workspace.new_scratch_path(spark, "x").startswith(
            spark.conf.get("spark.checkpoint.dir")
        )

    def test_non_local_master_requires_checkpoint_dir(self):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))

    def test_cached_unpersists_only_its_own_cache(self, spark):
        df = numbers(spark, 5, 6)
        with workspace.cached(df):
            with workspace.cached(df):
                pass
            assert df.storageLevel != StorageLevel.NONE
        assert df.storageLevel == StorageLevel.NONE

    def test_collect_at_most_returns_none_above_limit(self, spark):
        assert workspace.collect_at_most(numbers(spark, 1, 2), 2) == [(1,), (2,)]
        assert workspace.collect_at_most(numbers(spark, 1, 2), 1) is None
