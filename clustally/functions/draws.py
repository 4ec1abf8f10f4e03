"""Deterministic pseudorandom values derived from a seed and a row ID.

Unlike ``rand``, they are stable across repartitioning and task retries.
"""

from __future__ import annotations


def uniform_draw(row_id: str, seed: int) -> str:
    """Return a uniform value in [0, 1) with 53 random bits."""
    return f"shiftrightunsigned(xxhash64({seed:d}L, {row_id}), 11) / {2**53}D"


def portable_draw(row_id: str, seed: int) -> str:
    """Return a uniform value in [0, 1) from the first 32 bits of ``md5("<seed>:<id>")``.

    Slower than :func:`uniform_draw`, but reproducible in any engine.
    """
    digest = f"md5(concat('{seed:d}:', CAST({row_id} AS STRING)))"
    return f"CAST(conv(substr({digest}, 1, 8), 16, 10) AS BIGINT) / {2**32}D"
