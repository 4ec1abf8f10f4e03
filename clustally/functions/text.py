"""Text tokenization."""

from __future__ import annotations


def split_words(text: str, drop_empty: bool = False) -> str:
    """Split ``text`` on single spaces, without normalizing the tokens.

    Empty text and leading, trailing or repeated spaces produce empty tokens unless ``drop_empty``
    is set.
    """
    words = f"split({text}, ' ')"
    return f"array_remove({words}, '')" if drop_empty else words


def run_end_positions(sorted_words: str) -> str:
    """Return the 1-based end position of each run of equal words in a sorted array."""
    positions = f"sequence(1, greatest(size({sorted_words}), 1))"
    return f"filter({positions}, i -> NOT (get({sorted_words}, i - 1) <=> get({sorted_words}, i)))"


def run_lengths(sorted_words: str, end_positions: str) -> str:
    """Run-length encode a sorted array as ``struct(word, n)``, given :func:`run_end_positions`."""
    word = f"get({sorted_words}, stop - 1)"
    length = f"CAST(stop - coalesce(get({end_positions}, i - 1), 0) AS BIGINT)"
    return f"transform({end_positions}, (stop, i) -> struct({word} AS word, {length} AS n))"
