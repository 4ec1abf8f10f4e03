"""Compare two clusterings and evaluate pairwise cluster merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clustally.functions.numbers import double
from clustally.functions.vectors import argmin, set_null_at, silhouette_score
from clustally.operators.clusters.distances import ClusterStats, split_own_distance
from clustally.operators.clusters.silhouette import point_silhouettes
from clustally.operators.clusters.table import merge_blocks
from clustally.operators.relational.grouping import summarize


def compare_clusterings(
    points: DataFrame, first_col: str, second_col: str
) -> DataFrame:
    """Return one row of ``n_points, first_silhouette, second_silhouette, adjusted_rand``.

    ``first_col`` and ``second_col`` are the label columns. Pair counts are derived from the sizes
    of the clusters and their intersections, without enumerating point pairs.
    """
    first_clustering = points.selectExpr(
        "point", f"{first_col} AS cluster_id", f"{second_col} AS second_id"
    )
    second_clustering = points.selectExpr("point", f"{second_col} AS cluster_id")
    relabelled = point_silhouettes(first_clustering).selectExpr(
        "point",
        "cluster_id AS first_id",
        "second_id AS cluster_id",
        "silhouette AS first_score",
    )
    contingency = summarize(
        point_silhouettes(relabelled, ClusterStats.of(second_clustering)),
        "first_id",
        "cluster_id AS second_id",
        n="count(*)",
        first_total="sum(first_score)",
        second_total="sum(silhouette)",
    )
    label_cols = ["first_id", "second_id"]
    groups = contingency.groupingSets(
        [label_cols, label_cols[:1], label_cols[1:]], *label_cols
    ).agg(
        expr("elt(int(grouping_id()) + 1, 'both', 'first', 'second') AS shared"),
        *(
            expr(f"sum({column}) AS {column}")
            for column in ("n", "first_total", "second_total")
        ),
    )
    totals = summarize(
        groups,
        n_points="coalesce(sum(IF(shared = 'both', n, 0)), 0)",
        first_silhouette="sum(first_total) / sum(n)",
        second_silhouette="sum(second_total) / sum(n)",
        **{
            f"in_{grouping}": f"sum(IF(shared = '{grouping}', {_pair_count('n')}, 0))"
            for grouping in ("both", "first", "second")
        },
    ).selectExpr("*", f"{_pair_count('n_points')} AS pairs")
    # Scale both terms of the adjusted Rand index by the pair count so a zero denominator is exact.
    numerator = "2 * (in_both * pairs - in_first * in_second)"
    denominator = "in_first * (pairs - in_second) + in_second * (pairs - in_first)"
    return totals.selectExpr(
        "n_points",
        "first_silhouette",
        "second_silhouette",
        f"try_divide({numerator}, {denominator}) AS adjusted_rand",
    )


def cluster_merge_candidates(clustering: DataFrame) -> DataFrame:
    """Return each cluster pair's combined size, mean squared distance and post-merge silhouette.

    A merge changes a point's score only if it involves the point's own or nearest other cluster.
    Each point therefore contributes to fewer than 2 * k merges, and a single pass scores them all.
    """
    clustering = clustering.select("point", "cluster_id")
    stats = ClusterStats.of(clustering)
    scored = point_silhouettes(clustering, stats)
    n_points, silhouette_sum = scored.selectExpr(
        "count(*)", "coalesce(sum(silhouette), 0D)"
    ).first()

    def build_cluster_struct(index: str) -> str:
        cluster = f"get(_clusters, {index})"
        return f"struct(get(_distances, {index}) AS distance, {cluster}.cluster_id, {cluster}.n)"

    distances = stats.with_distances(stats.with_blocks(clustering))
    if stats.single_block_size is None:
        entries_expr = "flatten(collect_list(arrays_zip(_clusters, _distances)))"
        distances = merge_blocks(
            distances, clustering.columns, entries=entries_expr
        ).selectExpr("cluster_id", "entries._clusters", "entries._distances")
    candidates = (
        split_own_distance(distances)
        .selectExpr("*", f"{argmin('_others')} AS _next")
        .selectExpr("*", f"array_min({set_null_at('_others', '_next')}) AS runner_up")
        .selectExpr("*", "explode(sequence(0, size(_clusters) - 1)) AS _partner")
        .filter("_partner != _own")
        .selectExpr(
            *(
                f"{build_cluster_struct(f'_{role}')} AS {role}"
                for role in ("own", "next", "partner")
            ),
            "runner_up",
            "_partner = _next AS is_next",
        )
    )
    base_score = silhouette_score("own.distance", "next.distance")
    own_merge_score = silhouette_score(
        _pooled_mean_sq_distance("own", "partner"),
        "IF(is_next, runner_up, next.distance)",
    )
    neighbor_merge_score = silhouette_score(
        "own.distance",
        f"least({_pooled_mean_sq_distance('next', 'partner')}, runner_up)",
    )
    score_deltas = candidates.selectExpr(
        "partner.cluster_id AS partner_id",
        f"""stack(2, own.cluster_id, partner.distance, {own_merge_score} - {base_score},
                     next.cluster_id, NULL, {neighbor_merge_score} - {base_score})
            AS (merged_id, distance, gain)""",
    )
    return summarize(
        score_deltas.filter("merged_id != partner_id"),
        "least(merged_id, partner_id) AS cluster_a",
        "greatest(merged_id, partner_id) AS cluster_b",
        n_merged="count(distance)",
        mean_sq_dist="avg(distance)",
        merged_silhouette=f"({double(silhouette_sum)} + sum(gain)) / {n_points}",
    )


def _pair_count(n: str) -> str:
    return f"double({n}) * ({n} - 1) / 2"


def _pooled_mean_sq_distance(left: str, right: str) -> str:
    """Return a SQL expression for the mean squared distance to the union of two clusters."""
    return f"(({left}.distance * {left}.n + {right}.distance * {right}.n) / ({left}.n + {right}.n))"
