"""Read and write text files as DataFrames of ``file_name, line``.

A large file may be split into part files under a ``file_name=<name>`` directory. The part files
are read in parallel, even when compressed, and their lines are reported under ``<name>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clustally.arguments import require_optional_integers
from clustally.operators.relational.skew import ensure_min_partitions
from clustally.sources.filesystem import FileSystem
from clustally.sources.tables import FILES_PER_MICRO_BATCH

_PART_FILE_PATTERN = "/file_name=([^/]*+)/[^/]*+$"


def read_lines(
    spark: SparkSession, path: str, partitions: int | None = None
) -> DataFrame:
    """Read lines of plain or gzipped UTF-8 text from a file, directory or glob pattern.

    Each line gets a unique ``line_id``, which is stable as long as the files and splits are.
    If there are fewer input splits than ``partitions``, the lines are repartitioned to that count.
    This costs a shuffle, but restores parallelism for large gzip files, which are not splittable.
    """
    require_optional_integers(1, partitions=partitions)
    _require_path(spark, path)
    lines = _with_file_name(spark.read.text(path, recursiveFileLookup=True))
    lines = lines.selectExpr("monotonically_increasing_id() AS line_id", "*")
    return ensure_min_partitions(lines, partitions)


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_MICRO_BATCH
) -> DataFrame:
    """Stream lines from the text files in a directory, picking up new files as they arrive."""
    _require_path(spark, folder)
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return _with_file_name(reader.text(folder, recursiveFileLookup=True))


def write_lines(lines: DataFrame, folder: str, line_col: str = "line") -> None:
    """Write lines to a new directory, partitioned by ``file_name``.

    Each task writes its own part file. Output is compressed if ``file_name`` ends in ``.gz``.
    """
    is_gzip = "endswith(file_name, '.gz')"
    lines = lines.select("file_name", line_col)
    metrics = Observation()
    plain = lines.observe(metrics, F.expr(f"count_if({is_gzip}) AS n_gzip")).filter(
        f"NOT {is_gzip}"
    )
    plain.write.partitionBy("file_name").text(f"{folder}/plain")
    if metrics.get["n_gzip"]:
        lines.filter(is_gzip).write.partitionBy("file_name").text(
            f"{folder}/gzip", "gzip"
        )


def _require_path(spark: SparkSession, path: str) -> None:
    if not path or not FileSystem(spark, path).has_match(path):
        raise FileNotFoundError(f"no such file or folder: {path!r}")


def _with_file_name(df: DataFrame) -> DataFrame:
    with_metadata = df.selectExpr(
        f"regexp_extract(_metadata.file_path, '{_PART_FILE_PATTERN}') AS whole_name",
        "_metadata.file_name AS own_name",
        "value",
    )
    # The partition value is URL-encoded twice: in the directory name, and again in the URI.
    name_expr = f"IF(whole_name = '', {_url_decode('own_name')}, {_url_decode(_url_decode('whole_name'))})"
    return with_metadata.selectExpr(f"{name_expr} AS file_name", "value AS line")


def _url_decode(expr: str) -> str:
    return f"IF(contains({expr}, '%'), url_decode(replace({expr}, '+', '%2B')), {expr})"
