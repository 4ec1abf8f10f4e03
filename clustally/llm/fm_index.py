"""An FM-index over the word ids of one shard. All queries are vectorized."""

from __future__ import annotations

import numpy as np

from clustally.llm.arrays import lengths_to_offsets, run_start_mask

# Suffix array sampling interval. Any suffix is at most this many LF-mapping steps from a sample.
SAMPLE_RATE = 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``symbols``, which must end with a unique 0 sentinel.

    Uses prefix doubling: each pass doubles the prefix length and sorts only the tied suffixes.
    """
    size = len(symbols)
    bits_per_symbol = max(int(symbols.max()).bit_length(), 1)
    prefix_length = min(63 // bits_per_symbol, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bits_per_symbol
        keys[: size - offset] |= symbols[offset:]

    order = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    pending_rows = suffixes = np.arange(size)
    while len(pending_rows):
        key_order = np.argsort(keys)
        order[pending_rows] = suffixes = suffixes[key_order]
        is_run_start = run_start_mask(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(pending_rows * is_run_start)
        is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        pending_rows = pending_rows[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.n_zeros = len(bits) - int(self._ones_before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return self._words[positions >> 6] & self._bit(positions) != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        lower_bits = self._words[word_idx] & (self._bit(positions) - 1)
        return self._ones_before[word_idx] + np.bitwise_count(lower_bits)

    @staticmethod
    def _bit(positions: np.ndarray) -> np.ndarray:
        return np.uint64(1) << (positions & 63).astype(np.uint64)


class WaveletTree:
    """A wavelet tree with one bit vector per level, split on the least significant bit first.

    This leaves the last level sorted by symbol, so a traversal yields the number of smaller symbols
    plus the symbol's rank, which is the LF-mapping used by each step of an FM-index query.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_right = symbols & (1 << level) != 0
            self._levels.append(BitVector(is_right))
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """For each symbol, count all smaller symbols plus equal symbols before its position.

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for level, bits in enumerate(self._levels):
            is_right = (
                bits.get(positions) if symbols is None else symbols & (1 << level) != 0
            )
            n_ones = bits.rank(positions)
            positions = np.where(is_right, bits.n_zeros + n_ones, positions - n_ones)
        return positions


class FMIndex:
    """An index for phrase search in a sequence of positive integers, without storing the sequence."""

    def __init__(self, symbols: np.ndarray) -> None:
        symbols = np.append(symbols, 0).astype(np.int32)
        suffix_starts = suffix_array(symbols)
        is_sampled = suffix_starts % SAMPLE_RATE == 0
        self._size = len(symbols)
        self._preceding = WaveletTree(symbols[suffix_starts - 1])
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffix_starts[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and row count matching each phrase ``symbols[start:start + length]``.

        A row is an index into the suffix array. A negative symbol is out of vocabulary.
        """
        rows = np.tile([[0], [self._size]], len(starts))
        active = np.arange(len(starts))
        for n_matched in range(int(lengths.max(initial=0))):
            active = active[
                (lengths[active] > n_matched) & (rows[0, active] < rows[1, active])
            ]
            next_symbols = symbols[starts[active] + lengths[active] - 1 - n_matched]
            rows[:, active] = self._preceding.sorted_rank(
                rows[:, active], next_symbols
            ) * (next_symbols > 0)
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix by LF-mapping back to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._is_sampled.get(rows)
            sample_idx = self._is_sampled.rank(rows[is_sampled])
            positions[pending[is_sampled]] = self._samples[sample_idx] + steps
            pending = pending[~is_sampled]
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            steps += 1
        return positions
