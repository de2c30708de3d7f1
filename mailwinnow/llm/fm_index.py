"""An FM-index (Ferragina and Manzini, 2000) with batched phrase search."""

import numpy as np

from mailwinnow.llm.support.arrays import (
    lengths_to_offsets,
    run_start_mask,
    stable_argsort,
)


class RankBitVector:
    """A bit vector that supports rank queries using a cumulative popcount per 64-bit word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 + -len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.n_zeros = len(bits) - self._before[-1]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and its rank (the number of set bits before it)."""
        word_indices = positions >> 6
        shifted = self._words.take(word_indices) >> (positions & 63).view(np.uint64)
        ranks = self._before.take(word_indices + 1) - np.bitwise_count(shifted)
        return (shifted & np.uint64(1)).astype(bool), ranks


class WaveletTree:
    """A wavelet tree stored level by level, with the least significant bit at the root.

    Each level stably partitions the symbols by one bit, zeros first, so the leaves are sorted.
    Descending from position i with symbol c therefore ends at the number of smaller symbols plus
    the rank of c at i. This is the LF mapping used by backward search.
    """

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self._levels = []
        for level in range((n_symbols - 1).bit_length()):
            bits = (symbols & (1 << level)).astype(bool)
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Apply the LF mapping to each position, using `symbols` or the symbol stored there."""
        for level, bits in enumerate(self._levels):
            stored_bits, ranks = bits.read(positions)
            go_right = stored_bits if symbols is None else symbols & (1 << level)
            positions = np.where(go_right, bits.n_zeros + ranks, positions - ranks)
        return positions


class FmIndex:
    """An FM-index over a text of integer symbols in the range [1, `n_symbols`).

    Stores the Burrows-Wheeler transform in a wavelet tree, along with a suffix array sampled at
    text positions that are multiples of `sample_rate`.
    """

    def __init__(self, text: np.ndarray, n_symbols: int, sample_rate: int = 8):
        text = np.append(text, 0).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % sample_rate == 0
        self._size = len(text)
        self._transform = WaveletTree(text.take(suffixes - 1), n_symbols)
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes.compress(is_sampled)

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and row count for each phrase `symbols[end - length : end]`.

        The rows are the suffix array range whose suffixes start with the phrase. Uses backward
        search, stopping early for each phrase once its range is empty.
        """
        bounds = np.repeat([[0], [self._size]], len(ends), axis=1)
        active, step = np.flatnonzero(lengths), 0
        while len(active):
            step += 1
            narrowed = self._transform.sorted_rank(
                bounds[:, active], symbols[ends[active] - step]
            )
            bounds[:, active] = narrowed
            active = active[(narrowed[0] < narrowed[1]) & (lengths[active] > step)]
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Map suffix array rows to text positions by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending, n_steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled, sample_indices = self._sampled.read(rows)
            positions[pending[is_sampled]] = (
                self._samples[sample_indices[is_sampled]] + n_steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
            n_steps += 1
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text that ends with a unique 0 sentinel.

    Uses prefix doubling, sorting only the suffixes that are still tied in each pass.
    """
    keys = text.astype(np.int64) * (int(text.max()) + 1) + np.roll(text, -1)
    suffixes, ranks = np.empty((2, len(text)), np.int64)
    rows = tied = np.arange(len(text))
    prefix_length = 2
    while len(rows):
        order = stable_argsort(keys)
        tied = tied.take(order)
        is_run_start = run_start_mask(keys.take(order))
        suffixes[rows] = tied
        ranks[tied] = np.maximum.accumulate(rows * is_run_start)
        still_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        rows = rows.compress(still_tied)
        tied = tied.compress(still_tied)
        keys = ranks.take(tied) * len(text) + ranks.take(tied + prefix_length)
        prefix_length *= 2
    return suffixes
