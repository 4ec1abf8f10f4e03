"""Queries on vectors and unclustered points."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from clustally.functions.vectors import is_valid_point
from clustally.operators.points import density, geometry
from clustally.plans.inputs import (
    EMBEDDING_DIMS,
    FEATURE_DIMS,
    embeddings,
    feature_points,
    load_pickup_points,
)
from clustally.sources.tables import read_table


def vector_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute squared norms, and dot products and squared distances to the first valid embedding."""
    first_row = embeddings(spark, data_dir).orderBy("vec_id").first()
    query_vector = first_row.point if first_row else [0.0] * EMBEDDING_DIMS
    point_expr = f"IF({is_valid_point('embedding', EMBEDDING_DIMS)}, CAST(embedding AS ARRAY<DOUBLE>), NULL)"
    df = read_table(spark, data_dir, "embeddings", heavy=True)
    vectors = df.selectExpr("vec_id", f"{point_expr} AS point")
    return geometry.vector_products(vectors, query_vector, EMBEDDING_DIMS).drop("point")


def point_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 64x64 histogram of the first two coordinates, for plotting datasets of any size."""
    return geometry.point_density_grid(feature_points(spark, data_dir), bins=64)


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign pickups to DBSCAN hotspots. Core points need 0.05% of pickups within a city block."""
    points = load_pickup_points(spark, data_dir)
    min_points = max(5, math.ceil(points.count() / 2000))
    hotspots = density.run_dbscan(points, radius=0.00105, min_points=min_points)
    return hotspots.withColumnRenamed("cluster", "hotspot_id")


def standardize_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each coordinate to a z-score so that no feature's scale dominates distances."""
    standardized = geometry.standardize_points(feature_points(spark, data_dir))
    return standardized.selectExpr("point_id", "posexplode_outer(point) AS (dim, z)")


def principal_plane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each point onto the first two principal components (PCA)."""
    projected = geometry.principal_plane(feature_points(spark, data_dir), FEATURE_DIMS)
    return projected.select("point_id", "pc1", "pc2")
