"""Shared fixtures: the Spark session, test datasets and configuration overrides."""

import os

import pytest

from clustally.operators.clusters import neighbors, table
from clustally.operators.kmeans import by_set, passes, seeding
from clustally.operators.points import centers, identity
from clustally.operators.relational import medians, skew
from clustally.operators.reviews import ranking, similarity
from clustally.session import build_session
from clustally.sources import buckets
from tests.support.tables import QueryRunner, write_awkward_tables, write_empty_tables

pytest.register_assert_rewrite("tests.support.compare")

TABLE_WRITERS = {"awkward": write_awkward_tables, "empty": write_empty_tables}


def pytest_addoption(parser):
    parser.addoption(
        "--sample", default="sf0.01", help="folder of sample tables in TEST_DATA_DIR"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "clustally tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a zone with DST and a half-hour offset to catch time zone-dependent results.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def open_tables(spark, tmp_path_factory, pytestconfig):
    """Return a cached ``QueryRunner`` factory for the ``sample``, ``awkward`` or ``empty`` data."""
    runners = {}

    def get_runner(name):
        if name not in runners:
            if name == "sample":
                if "TEST_DATA_DIR" not in os.environ:
                    pytest.fail(
                        "set TEST_DATA_DIR to the folder that holds the sample tables"
                    )
                folder = os.path.join(
                    os.environ["TEST_DATA_DIR"], pytestconfig.option.sample
                )
            else:
                folder = tmp_path_factory.mktemp(name)
                TABLE_WRITERS[name](folder)
            runners[name] = QueryRunner(spark, str(folder))
        return runners[name]

    return get_runner


@pytest.fixture
def sample(open_tables):
    return open_tables("sample")


@pytest.fixture
def awkward(open_tables):
    return open_tables("awkward")


@pytest.fixture(params=["sample", "awkward"])
def tables(request, open_tables):
    return open_tables(request.param)


@pytest.fixture
def session_setting(spark):
    """Yield a function that overrides Spark configuration for the duration of a test."""
    original_values = {}

    def set_conf(key, value):
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(monkeypatch, session_setting):
    """Lower all size thresholds so that small tables exercise the large-scale code paths."""
    monkeypatch.setattr(skew, "HOT_ROWS", 20)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 3)
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 3)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 100)
    monkeypatch.setattr(ranking, "SHORTLISTED_USERS", 5)
    monkeypatch.setattr(similarity, "ACTIVE_PRODUCTS", 3)
    monkeypatch.setattr(similarity, "PAIRS_PER_LANE", 10)
    monkeypatch.setattr(medians, "MAX_SORTED_VALUES", 12)
    monkeypatch.setattr(medians, "HISTOGRAM_BINS", 64)
    monkeypatch.setattr(table, "MAX_COLLECTED_CLUSTERS", 1)
    monkeypatch.setattr(table, "CLUSTERS_PER_BLOCK", 2)
    monkeypatch.setattr(neighbors, "CLUSTERS_PER_TILE", 2)
    monkeypatch.setattr(centers, "MAX_UNROLLED_TERMS", 0)
    monkeypatch.setattr(passes, "MAX_COLLECTED_PARTIALS", 0)
    monkeypatch.setattr(seeding, "FARTHEST_CANDIDATES", 3)
    monkeypatch.setattr(by_set, "MAX_TASK_VALUES", 200)
    monkeypatch.setattr(identity, "COPIES_PER_PIECE", 2)
    monkeypatch.setattr(buckets, "MAX_FILTERED_KEYS", 3)
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    session_setting("spark.sql.optimizer.windowGroupLimitThreshold", "1")
    session_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "50")


@pytest.fixture(params=["as it is", "as if huge"])
def either_size(request):
    """Run a test with both the default and the lowered size thresholds."""
    if request.param == "as if huge":
        request.getfixturevalue("as_if_huge")
