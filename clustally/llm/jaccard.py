"""An exact Jaccard self-join on word shingles, computed as a blocked sparse matrix product.

If A is the document-shingle incidence matrix, A times its transpose holds all pairwise overlaps.
Similar rows are assigned to the same block of bounded size, and a tile, the product of two blocks,
is one unit of work. Three filters prune candidates that cannot link at threshold t. Overlap: a set
of size n must share at least t * n columns with a match. Prefix: the two must therefore share a
column among the rarest n - ceil(t * n) + 1 of each. Length: the size of a match must lie between
t * n and n / t.

Exact duplicates are multiplied only once. Counting the links in a large group of distinct near
duplicates takes quadratic time, but the work is spread over many tiles and the pairs are never
emitted. When only connected components are needed, such a group is first compared with one of its
own blocks. Tiles within the resulting components are redundant and are skipped, so a densely
connected group takes linear time.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    explode,
    monotonically_increasing_id,
    xxhash64,
)

from clustally.arguments import require_integers
from clustally.llm.incidence import build_incidence_rows
from clustally.llm.tiles import LINKS_SCHEMA, tile_links
from clustally.operators.relational.components import connected_components
from clustally.operators.relational.grouping import summarize
from clustally.operators.relational.skew import (
    materialize_for_join,
    skew_join,
    skew_join_stored,
)
from clustally.workspace import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Approximate limits on the number of matrix entries and rows per block.
BLOCK_ENTRIES = 1 << 19
BLOCK_ROWS = 1024

# Takes the matrix rows, the distinct nodes and the threshold; returns the links between nodes.
_LinkFinder = Callable[[DataFrame, DataFrame, Fraction], DataFrame]


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text of fewer than
    ``shingle_words`` words is one shingle; a null or blank text has no shingles and no links.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected
    component, including the row's own) and ``n_links`` for each row. Every row is a document, so
    duplicate rows link with each other. Rows with a null id link like any other; a component of
    only such rows has a null id. The threshold is inclusive. Texts are compared in full regardless
    of length, and other columns are ignored. An empty input returns no rows.
    """
    return _assign_components(docs, shingle_words, threshold, _all_links).drop(
        "text_hash"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the document with the smallest id in each component of :func:`find_near_duplicates`.

    All columns are preserved, and rows without words are always kept. If several rows of a
    component share its smallest id, all of them are kept, as there is no tiebreaker.
    """
    components_df = _assign_components(docs, shingle_words, threshold, _spanning_links)
    duplicates_df = components_df.filter("NOT doc_id <=> component_id")
    duplicates_df = materialize_for_join(
        duplicates_df.selectExpr("doc_id AS id", "text_hash")
    )
    join_condition = docs["doc_id"].eqNullSafe(duplicates_df["id"]) & (
        xxhash64(docs["text"]) == duplicates_df["text_hash"]
    )
    return docs.join(duplicates_df, join_condition, "left_anti")


def _assign_components(
    docs: DataFrame, shingle_words: int, threshold: float, find_links: _LinkFinder
) -> DataFrame:
    require_integers(1, shingle_words=shingle_words)
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    if not 0 < ratio <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold!r}")

    rows = build_incidence_rows(docs, shingle_words, ratio)
    rows = materialize(rows.withColumn("node", monotonically_increasing_id()))
    nodes = materialize(_assign_blocks(_build_nodes(rows, ratio)))
    links_df = find_links(rows, nodes, ratio)

    doc_cols = "doc_id", "text_hash", "size AS n_shingles"
    singletons_df = rows.filter("signature IS NULL").selectExpr(
        *doc_cols, "doc_id AS component_id", "0L AS n_links"
    )
    candidates_df = rows.filter("signature IS NOT NULL").selectExpr(
        *doc_cols, "signature"
    )
    candidates_df = skew_join(
        candidates_df,
        _component_memberships(nodes, links_df),
        ["signature"],
        weight="copies",
    )
    return singletons_df.union(candidates_df.select(singletons_df.columns))


def _build_nodes(rows: DataFrame, ratio: Fraction) -> DataFrame:
    """Build one ``node`` per signature, with the prefix of rarest columns a match must overlap."""
    numerator, denominator = ratio.as_integer_ratio()
    # Clamp to 1: Spark may compute an empty row's anchor before filtering, and slice rejects start 0.
    min_overlap = (
        f"greatest(int((size * {numerator} + {denominator - 1}) DIV {denominator}), 1)"
    )
    candidates_df = rows.filter("signature IS NOT NULL").selectExpr(
        "*",
        f"slice(columns, 1, size(columns) - {min_overlap} + 1) AS rarest",
        # Two rows share a MinHash with probability close to their similarity. Use only the most
        # frequent columns so that small edits do not split a group into tiny blocks.
        f"array_min(slice(columns, -{min_overlap}, {min_overlap})) AS anchor",
    )
    return summarize(
        candidates_df,
        "signature",
        "size",
        "anchor",
        "rarest",
        node="min(node)",
        first_id="min(doc_id)",
        copies="count(*)",
    )


def _assign_blocks(nodes: DataFrame) -> DataFrame:
    """Assign each anchor's ``n_peers`` nodes to one ``block``, or several if they exceed its size."""
    anchor_stats_df = summarize(
        nodes,
        "anchor",
        n_peers="count(*)",
        n_blocks=f"ceil(greatest(sum(size) / {BLOCK_ENTRIES}, count(*) / {BLOCK_ROWS}))",
    )
    return skew_join(nodes, anchor_stats_df, ["anchor"], weight="n_peers").selectExpr(
        *nodes.columns,
        "n_peers",
        "xxhash64(anchor, pmod(xxhash64(signature), n_blocks)) AS block",
    )


def _all_links(rows: DataFrame, nodes: DataFrame, ratio: Fraction) -> DataFrame:
    """Find all links, counting each in exactly one tile."""
    postings_df = _build_postings(_explode_prefixes(nodes))
    return _multiplied(rows, _candidate_tiles(postings_df, postings_df, ratio), ratio)


def _spanning_links(rows: DataFrame, nodes: DataFrame, ratio: Fraction) -> DataFrame:
    """Find enough links to preserve the connected components. Link counts are not meaningful.

    For a hot column, shared by more similar rows than fit in a block, blocks are first compared
    only with one ``hub`` block. The other comparisons run later if they can still merge components.
    """
    hot_columns_df = summarize(
        _explode_prefixes(nodes.filter(f"n_peers > {BLOCK_ROWS}")),
        "column",
        hub="max(struct(n_peers, block)).block",
        n_rows="count(*)",
    )
    hot_columns_df = materialize(hot_columns_df.filter(f"n_rows > {BLOCK_ROWS}"))
    if hot_columns_df.isEmpty():
        return _all_links(rows, nodes, ratio)

    postings_df = skew_join_stored(
        _build_postings(_explode_prefixes(nodes)),
        hot_columns_df,
        ["column"],
        weight="n_rows",
    )
    to_hubs_df = _candidate_tiles(
        postings_df, postings_df.filter("hub IS NULL OR hub = block"), ratio
    )
    from_hubs_df = _candidate_tiles(
        postings_df.filter("hub = block"), postings_df.filter("hub != block"), ratio
    )
    links_df = _multiplied(rows, to_hubs_df.union(from_hubs_df), ratio)

    entries = skew_join_stored(
        _explode_prefixes(_reblock_by_core(nodes, links_df)),
        hot_columns_df,
        ["column"],
        weight="n_rows",
    )
    remaining_df = _cross_core_candidates(entries.filter("hub IS NOT NULL"), ratio)
    return links_df.union(_multiplied(rows, remaining_df, ratio))


def _reblock_by_core(nodes: DataFrame, links_df: DataFrame) -> DataFrame:
    """Reassign blocks to isolate each ``core``, a connected component larger than one block."""
    labels_df = connected_components(links_df)
    cores_df = summarize(labels_df, "label", n="count(*)").filter(f"n > {BLOCK_ROWS}")
    members_df = skew_join(labels_df, cores_df, ["label"], weight="n").filter(
        "n IS NOT NULL"
    )
    reanchored_df = (
        nodes.drop("block", "n_peers")
        .join(members_df.selectExpr("node", "label AS core"), "node", "left")
        .withColumn("anchor", coalesce("core", "anchor"))
    )
    return _assign_blocks(materialize(reanchored_df))


def _cross_core_candidates(entries: DataFrame, ratio: Fraction) -> DataFrame:
    """Return all candidates except those within a core. A column's largest core never self-joins."""
    postings_df = materialize(_build_postings(entries, "core"))
    largest_cores_df = summarize(
        postings_df, "column", main="mode(core, true)", n_blocks="count(*)"
    )
    postings_df = skew_join(
        postings_df, largest_cores_df, ["column"], weight="n_blocks"
    )
    main_core_df = postings_df.filter("core = main")
    other_df = postings_df.filter("(core = main) IS NOT TRUE")
    is_cross_core = "(core = partner.core) IS NOT TRUE"
    return _candidate_tiles(postings_df, other_df, ratio, is_cross_core).union(
        _candidate_tiles(other_df, main_core_df, ratio)
    )


def _explode_prefixes(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("column", explode("rarest")).drop("rarest")


def _build_postings(entries: DataFrame, *keys: str) -> DataFrame:
    """Build a posting list per column and block: the ``members`` with that column in their prefix."""
    return summarize(
        entries,
        "column",
        "block",
        *keys,
        members="collect_list(struct(node, copies))",
        smallest="min(size)",
        largest="max(size)",
    )


def _candidate_tiles(
    postings_df: DataFrame,
    partners_df: DataFrame,
    ratio: Fraction,
    condition: str = "true",
) -> DataFrame:
    """Pair each posting member with every ``tile`` that passes the prefix and length filters."""
    numerator, denominator = ratio.as_integer_ratio()
    partners_df = partners_df.drop("members").selectExpr(
        "column", "struct(* EXCEPT (column)) AS partner"
    )
    return (
        postings_df.join(partners_df, "column")
        .filter(condition)
        .filter("block != partner.block OR size(members) > 1")
        .filter(f"largest * {denominator} >= partner.smallest * {numerator}")
        .filter(f"partner.largest * {denominator} >= smallest * {numerator}")
        .selectExpr(
            "inline(members)",
            "block",
            "sort_array(array(block, partner.block)) AS tile",
        )
    )


def _multiplied(rows: DataFrame, meetings: DataFrame, ratio: Fraction) -> DataFrame:
    """Compute the product for each candidate tile in ``meetings`` and return the links found."""

    def multiply_tile(tile: pa.Table) -> pa.Table:
        return tile_links(tile, ratio)

    tiles_df = (
        rows.filter("signature IS NOT NULL")
        .join(materialize_for_join(meetings.distinct()), "node")
        .select("node", "size", "columns", "copies", "block", "tile")
    )
    return materialize(
        tiles_df.groupBy("tile").applyInArrow(multiply_tile, LINKS_SCHEMA)
    )


def _component_memberships(nodes: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return the component id and per-document link count for each signature."""
    labeled_df = (
        nodes.join(summarize(links_df, "node", n_links="sum(n_links)"), "node", "left")
        .join(connected_components(links_df), "node", "left")
        .selectExpr(
            "signature",
            "copies",
            "first_id",
            "coalesce(label, node) AS label",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
        )
    )
    labeled_df = materialize(labeled_df)
    components_df = summarize(
        labeled_df, "label", component_id="min(first_id)", n="count(*)"
    )
    memberships_df = skew_join(labeled_df, components_df, ["label"], weight="n")
    return memberships_df.select("signature", "copies", "component_id", "n_links")
