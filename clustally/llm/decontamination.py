"""Find and remove benchmark contamination in training documents, using one FM-index per shard.

A shard is a few megabytes of a task's input documents, so the corpus is never shuffled. The
benchmark is broadcast in blocks of bounded size, and each block takes one pass over the corpus.

Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. A window is a word
n-gram of a benchmark item. An item shorter than n words is a single window, unless it has no words.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    col,
    lit,
    substring,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from clustally.arguments import require_integers
from clustally.llm.arrays import distinct_pairs, concat_ranges, slices_by_size
from clustally.llm.columns import unique_column_name
from clustally.llm.fm_index import FMIndex
from clustally.llm.words import NON_ALPHANUMERIC, TokenizedTexts, split_words
from clustally.workspace import materialize

WINDOW_WORDS = 10
# Building the index takes about 25 times the shard size in memory.
SHARD_BYTES = 4 << 20
# Target size of the benchmark text in each broadcast.
BLOCK_BYTES = 16 << 20
# The ellipsis is tokenized as a word, so the text around a removed span cannot form a new match.
ELISION = "[…]"

# Symbol 0 terminates the index and symbol 1 terminates each document; word symbols start at 2.
_END_OF_DOCUMENT, _FIRST_WORD = 1, 2
_SPAN = pa.struct(
    [(name, pa.int32()) for name in ("start", "end", "start_word", "end_word")]
)
_FINDINGS = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("item_ids", pa.list_(pa.string())),
        ("spans", pa.list_(_SPAN)),
    ]
)


def find_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Find where windows of ``benchmark`` (``item_id``, ``text``) occur in each row of ``docs``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by a match), ``item_ids`` (distinct
    ids as sorted strings) and ``spans``. Overlapping or adjacent matches are merged into half-open
    spans, given as ``start`` and ``end`` in code points and as ``start_word`` and ``end_word``.

    A null or empty text in either input has no words. A text longer than a shard is indexed in
    full. Duplicate rows and null ids are preserved, and other columns are ignored. An item with a
    null id still matches but is not listed. An empty benchmark matches nothing, and an empty
    ``docs`` returns no rows.
    """
    matches_df = _with_matches(
        docs.select("doc_id", "text"), "found", benchmark, window
    )
    return matches_df.select("doc_id", "found.*")


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each span found by :func:`find_contaminated_spans` with :data:`ELISION`.

    A document is dropped if all of its words are matched. For the other modified documents,
    ``length_column`` is set to the new character count. Rows without a match, including null texts
    and duplicate rows, are unchanged, as are all other columns.
    """
    name = unique_column_name(docs, "found")
    matches, text = col(name), col("text")
    clean_segments = zip_with(
        array_prepend(matches["spans"]["end"], 0),
        array_append(matches["spans"]["start"], F.length(text)),
        lambda start, end: substring(text, start + 1, end - start),
    )
    is_clean = matches["n_hit"] == 0
    cleaned_df = (
        _with_matches(docs, name, benchmark, window)
        .where(is_clean | (matches["n_hit"] < matches["n_words"]))
        .withColumn(
            "text", when(is_clean, text).otherwise(array_join(clean_segments, ELISION))
        )
    )
    if length_column is not None:
        length = when(is_clean, col(length_column)).otherwise(F.length(text))
        cleaned_df = cleaned_df.withColumn(length_column, length)
    return cleaned_df.drop(name)


@dataclass(frozen=True)
class _BenchmarkWindows:
    """The windows of one benchmark block, as ranges of ``codes`` that index into ``vocabulary``."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]

    @classmethod
    def of(cls, block: pa.Table, window: int) -> _BenchmarkWindows:
        words = split_words(block["text"].combine_chunks(), NON_ALPHANUMERIC)
        lengths = np.minimum(words.counts, window)
        n_windows = np.where(lengths > 0, words.counts - lengths + 1, 0)
        items = np.repeat(np.arange(len(block), dtype=np.int32), n_windows)
        starts = concat_ranges(words.bounds[:-1], n_windows)
        item_ids = block["item_id"].to_pylist()
        return cls(
            words.vocabulary, words.codes, starts, lengths[items], items, item_ids
        )


def _with_matches(
    docs: DataFrame, name: str, benchmark: DataFrame, window: int
) -> DataFrame:
    require_integers(1, window=window)
    matches_df = docs.withColumn(name, lit(None).cast(from_arrow_type(_FINDINGS)))
    for block_idx, block in enumerate(_blocks(benchmark)):
        if block_idx:
            # Materialize the previous pass so that a task holds only one block at a time.
            matches_df = materialize(matches_df)
        # Broadcast a plain dict so that executors can deserialize it without this package.
        windows = docs.sparkSession.sparkContext.broadcast(
            vars(_BenchmarkWindows.of(block, window))
        )
        matches_df = matches_df.withColumn(
            name, _search_block(windows, col("text"), col(name))
        )
    return matches_df


def _blocks(benchmark: DataFrame) -> Iterator[pa.Table]:
    items_df = benchmark.select(col("item_id").cast("string"), "text").where(
        "text != ''"
    )
    (total_bytes,) = items_df.selectExpr(
        "sum(octet_length(concat_ws(' ', item_id, text)))"
    ).first()
    n_blocks = math.ceil((total_bytes or 1) / BLOCK_BYTES)
    for block_idx in range(n_blocks):
        in_block = f"pmod(xxhash64(item_id, text), {n_blocks}) = {block_idx}"
        yield items_df.where(in_block).distinct().toArrow()


def _search_block(
    broadcast_windows: Broadcast[dict], text: Column, prior_matches: Column
) -> Column:
    @arrow_udf(from_arrow_type(_FINDINGS))
    def search_shards(texts: pa.Array, before: pa.Array) -> pa.Array:
        shards = slices_by_size(texts, SHARD_BYTES)
        windows = _BenchmarkWindows(**broadcast_windows.value)
        return pa.concat_arrays(
            [_match_shard(texts[rows], before[rows], windows) for rows in shards]
        )

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it again.
    return search_shards.asNondeterministic()(text, prior_matches)


def _match_shard(
    texts: pa.Array, before: pa.StructArray, windows: _BenchmarkWindows
) -> pa.Array:
    """Match ``windows`` against one shard and merge in the matches from earlier blocks."""
    words = split_words(texts, NON_ALPHANUMERIC)
    spans, item_ids = _find_occurrences(words, windows)
    for doc, prior in enumerate(before.to_pylist()):
        if prior and prior["spans"]:
            spans[doc] += [
                (span["start_word"], span["end_word"]) for span in prior["spans"]
            ]
            item_ids[doc].update(prior["item_ids"])

    findings = []
    for doc, n_words in enumerate(words.counts.tolist()):
        merged = _merge_spans(spans[doc])
        span_records = [
            (*char_span, *span)
            for char_span, span in zip(words.character_spans(doc, merged), merged)
        ]
        n_hit = sum(end - start for start, end in merged)
        findings.append((n_words, n_hit, sorted(item_ids[doc] - {None}), span_records))
    return pa.array(findings, _FINDINGS)


def _find_occurrences(
    words: TokenizedTexts, windows: _BenchmarkWindows
) -> tuple[dict[int, list], dict[int, set]]:
    """Index a shard, search for all windows, and return word spans and item ids per document."""
    index = FMIndex(
        np.insert(words.codes + _FIRST_WORD, words.bounds[1:], _END_OF_DOCUMENT)
    )
    doc_starts = words.bounds + np.arange(len(words.bounds))
    code_to_symbol = pc.add(
        pc.index_in(windows.vocabulary, words.vocabulary), _FIRST_WORD
    )
    query_symbols = code_to_symbol.fill_null(-1).to_numpy()[windows.codes]
    first_rows, n_rows = index.search(query_symbols, windows.starts, windows.lengths)

    # Deduplicate windows by suffix array range and length so that each is located only once.
    items_by_phrase = defaultdict(set)
    for hit in np.flatnonzero(n_rows):
        phrase = first_rows[hit], n_rows[hit], windows.lengths[hit]
        items_by_phrase[phrase].add(windows.item_ids[windows.items[hit]])
    first_rows, n_rows, lengths = (
        np.array(list(items_by_phrase), np.int64).reshape(-1, 3).T
    )
    phrase = np.repeat(np.arange(len(items_by_phrase)), n_rows)
    positions = index.locate(concat_ranges(first_rows, n_rows))
    docs = np.searchsorted(doc_starts, positions, side="right") - 1
    starts = positions - doc_starts[docs]

    spans = defaultdict(list)
    item_ids = defaultdict(set)
    for doc, start, end in np.column_stack(
        [docs, starts, starts + lengths[phrase]]
    ).tolist():
        spans[doc].append((start, end))
    item_id_sets = list(items_by_phrase.values())
    for doc, phrase_idx in np.column_stack(distinct_pairs(docs, phrase)).tolist():
        item_ids[doc] |= item_id_sets[phrase_idx]
    return spans, item_ids


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged
