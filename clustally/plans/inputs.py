"""Input table loaders and parameters shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clustally.functions.vectors import is_valid_point
from clustally.operators.points.centers import Centers
from clustally.operators.points.validation import (
    filter_valid_labelled_points,
    usable_points,
)
from clustally.sources.lines import write_lines
from clustally.sources.tables import read_table
from clustally.workspace import new_scratch_path

SEED = 42
TOP_PRODUCTS = 10
SAMPLE_PER_CLUSTER = 200

PICKUP_DIMS = 2
FEATURE_DIMS = 12
EMBEDDING_DIMS = 64


def load_pickup_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pickups with valid coordinates, including unlabelled ones."""
    return usable_points(read_table(spark, data_dir, "pickups"), PICKUP_DIMS)


def load_labelled_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pickups with valid coordinates and a cluster label."""
    return filter_valid_labelled_points(
        read_table(spark, data_dir, "pickups"), PICKUP_DIMS
    )


def feature_points(
    spark: SparkSession, data_dir: str, heavy: bool = False
) -> DataFrame:
    """Load the valid feature points."""
    return usable_points(
        read_table(spark, data_dir, "feature_points", heavy), FEATURE_DIMS
    )


def start_centers(spark: SparkSession, data_dir: str) -> Centers:
    """Load the valid initial centres for the feature points."""
    return Centers.from_table(
        read_table(spark, data_dir, "start_centers"), FEATURE_DIMS
    )


def embeddings(spark: SparkSession, data_dir: str, heavy: bool = False) -> DataFrame:
    """Load the valid embeddings as ``vec_id, label, point``, cast to double precision."""
    df = read_table(spark, data_dir, "embeddings", heavy)
    valid_df = df.filter(is_valid_point("embedding", EMBEDDING_DIMS))
    return valid_df.selectExpr(
        "vec_id", "label", "CAST(embedding AS ARRAY<DOUBLE>) AS point"
    )


def extract_archived_files(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Extract the text files from an archive table, unchanged, and return their directory."""
    folder = new_scratch_path(spark, table_name)
    line_col = "text" if table_name == "corpus_lines" else "raw_line"
    write_lines(read_table(spark, data_dir, table_name), folder, line_col)
    return folder
