"""SparkSession setup for the CLI. Library functions accept any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Iterative jobs run many short tasks; waiting for data locality would leave executors idle.
    "spark.locality.wait": "0s",
    # Iterations repeat the same stages, so let them reuse generated, JIT-compiled classes.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A per-session class loader slows every compilation and is unnecessary with a single session.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.checkpoint.compress": "true",
    # Delete checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, leaving master, memory and shuffle partitions to spark-submit."""
    conf = {**DEFAULT_SPARK_CONF, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
