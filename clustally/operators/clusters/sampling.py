"""Deterministic sampling, stratified by cluster.

Whether a point is sampled depends only on the seed, its ``point_id`` and its cluster, never on its
coordinates or on row order or partitioning. Duplicate points are sampled independently. Points
without ids are assigned ids that are also independent of row order and partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from clustally.arguments import require_integers, require_positive
from clustally.functions.draws import portable_draw, uniform_draw
from clustally.functions.names import quote_columns
from clustally.functions.numbers import double
from clustally.operators.clusters.table import ClusterTable
from clustally.operators.points.identity import with_point_ids
from clustally.operators.relational.grouping import summarize
from clustally.operators.relational.ordering import top_n_per_group


class PoissonSampler:
    """Per-cluster Poisson sampler that reuses one random draw per point for all sample sizes.

    A point is in the sample of size t with probability ``min(t / cluster size, 1)``. The point with
    the lowest draw in each cluster is always included, so no cluster's sample is empty.
    ``portable`` selects MD5-based draws, which other engines can reproduce. The methods return SQL
    expressions to evaluate on ``rows``.
    """

    def __init__(
        self, clustering: DataFrame, seed: int, portable: bool = False
    ) -> None:
        clustering = with_point_ids(clustering)
        self._draw = (portable_draw if portable else uniform_draw)("point_id", seed)
        # Only portable draws have few enough bits to need a tiebreaker.
        sort_key = f"struct({self._draw}, point_id)" if portable else self._draw
        sizes = summarize(
            clustering,
            "cluster_id",
            n="count(*)",
            lowest=f"min_by(point_id, {sort_key})",
        )
        self.rows = ClusterTable(sizes).with_own(clustering)

    def probability(self, t: str) -> str:
        """Return a SQL expression for a row's inclusion probability at sample size ``t``."""
        return f"least({t} / own.n, 1D)"

    def is_sampled(self, t: str) -> str:
        """Return a SQL predicate for whether a row is in the sample of size ``t``."""
        return f"({self._draw} < {self.probability(t)} OR point_id = own.lowest)"


def mark_sample(
    clustering: DataFrame, t: float, seed: int, portable: bool = False
) -> DataFrame:
    """Add ``keep_probability`` and the ``in_sample`` flag using a :class:`PoissonSampler`."""
    require_positive(t=t)
    sampler = PoissonSampler(clustering, seed, portable)
    return sampler.rows.selectExpr(
        *quote_columns(clustering.columns),
        f"{sampler.probability(double(t))} AS keep_probability",
        f"{sampler.is_sampled(double(t))} AS in_sample",
    )


def poisson_sample(
    clustering: DataFrame, t: float, seed: int, portable: bool = False
) -> DataFrame:
    """Sample about ``t`` points per cluster, each independently, and add ``keep_probability``."""
    return (
        mark_sample(clustering, t, seed, portable).filter("in_sample").drop("in_sample")
    )


def fixed_size_sample(clustering: DataFrame, t: int, seed: int) -> DataFrame:
    """Sample exactly ``t`` points per cluster uniformly, or all points of a smaller cluster.

    Selects the points with the lowest draws, so sampling the union of a sample and new rows
    gives the same result as sampling all rows at once.
    """
    require_integers(1, t=t)
    sort_keys = [uniform_draw("point_id", seed), "point_id"]
    return top_n_per_group(with_point_ids(clustering), "cluster_id", sort_keys, t).drop(
        "place"
    )
