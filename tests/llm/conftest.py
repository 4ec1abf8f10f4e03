"""Document DataFrame and Spark configuration fixtures for the corpus operator tests."""

import pytest

from clustally.workspace import create_local_df
from tests.llm.corpus import CLASHING_COLUMNS, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS


@pytest.fixture
def documents(spark):
    """Return a DataFrame factory that takes texts (ID = index) or ``(doc_id, text)`` pairs."""

    def create_documents_df(texts):
        pairs = [
            text if isinstance(text, tuple) else (i, text)
            for i, text in enumerate(texts)
        ]
        rows = [
            (i, text, "en", "web", None if text is None else len(text))
            for i, text in pairs
        ]
        return create_local_df(spark, rows, DOCUMENTS_SCHEMA)

    return create_documents_df


@pytest.fixture
def odd_documents(spark):
    """Return ``EDGE_CASE_ROWS`` with extra columns whose names collide with operator columns."""
    extra_columns = (f"'extra' AS `{name}`" for name in CLASHING_COLUMNS)
    return create_local_df(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA).selectExpr(
        "*", *extra_columns
    )


@pytest.fixture
def small_batches(session_setting):
    """Use small Arrow batches and disable partition coalescing to keep many partitions."""
    session_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch, session_setting):
    """Run a test with the default settings and again with broadcast joins disabled."""
    if request.param == "shuffled":
        monkeypatch.setattr(
            "clustally.operators.relational.skew.MAX_BROADCAST_BYTES", -1
        )
        monkeypatch.setattr("clustally.operators.relational.skew.HOT_ROWS", 10)
        session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
