"""Read review files and rank products by their highest user-normalized rating."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from clustally.arguments import require_integers
from clustally.jobs.ingest import ingest_reviews
from clustally.operators.reviews.ranking import best_products
from clustally.workspace import new_scratch_path, create_local_df


@dataclass(frozen=True)
class ProductRanking:
    """Run parameters and the resulting ``place, product_id, max_norm_rating`` rows, by rank."""

    path: str
    top: int
    partitions: int | None
    output: str
    products: list[Row]

    def __str__(self) -> str:
        header = [
            f"Input: {self.path}  K={self.partitions or 'auto'}  T={self.top}",
            f"Accepted and rejected lines: {self.output}",
        ]
        lines = (
            f"{rank:>4}  {product_id}  {score}"
            for rank, product_id, score in self.products
        )
        return "\n".join([*header, *lines])

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the ranking as a DataFrame."""
        return create_local_df(
            spark, self.products, "place int, product_id string, max_norm_rating double"
        )


def rank_products(
    spark: SparkSession,
    path: str,
    top: int,
    partitions: int | None = None,
    output: str | None = None,
) -> ProductRanking:
    """Rank the products in the review files at ``path``.

    Parsed reviews and rejected lines are written to ``output``, which defaults to a new directory
    in the shared workspace. ``partitions`` sets the minimum number of parsing tasks and the number
    of salt buckets for each product's ratings. It does not affect the result.
    """
    require_integers(0, top=top)
    output = output or new_scratch_path(spark, "rank-products")
    reviews = ingest_reviews(spark, path, output, partitions).accepted
    return ProductRanking(
        path,
        top,
        partitions,
        output,
        sorted(best_products(reviews, top, partitions).collect()),
    )
