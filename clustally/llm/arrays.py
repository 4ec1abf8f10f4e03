"""NumPy helpers for runs of equal values and ragged arrays within a record batch."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices_by_size(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of about ``target_bytes`` each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    chunk_ids = lengths_to_offsets(sizes)[:-1] // target_bytes
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(chunk_ids)).tolist(), len(texts)]
    ):
        yield slice(start, end)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(run_start_mask(values))
    return starts, np.diff(starts, append=len(values))


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort the element-wise pairs of two arrays of small non-negative integers."""
    right_bits = int(right.max(initial=0)).bit_length()
    pairs = np.sort(left.astype(np.int64) << right_bits | right)
    pairs = pairs[run_start_mask(pairs)]
    return pairs >> right_bits, pairs & ((1 << right_bits) - 1)


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of ``values`` into a single binary value to reduce shuffle overhead."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def unpack_binary(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack binary values created by :func:`pack_binary` into one flat array."""
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)
