"""Map documents onto a Hilbert curve so that similar documents tend to get nearby keys."""

from dataclasses import dataclass

import numpy as np

from mailwinnow.llm.support.arrays import splitmix64, run_start_mask, segment_sums

_KEY_BITS = 62


@dataclass(frozen=True)
class HilbertCurve:
    """A Hilbert curve over `n_dimensions` random projections of bag-of-tokens vectors."""

    n_dimensions: int = 6
    seed: int = 0

    def __post_init__(self):
        if not 2 <= self.n_dimensions <= 16:
            raise ValueError("n_dimensions must lie between 2 and 16")

    def keys(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute each document's Hilbert index from its token ids. Documents must be non-empty."""
        n_bits = _KEY_BITS // self.n_dimensions
        # A projected unit vector is roughly normal, so the approximate CDF is roughly uniform.
        cdf = (1 + np.tanh(0.85 * self.project(ids, lengths))) / 2
        return hilbert_keys(
            np.minimum(cdf * 2**n_bits, 2**n_bits - 1).astype(np.int64), n_bits
        )

    def project(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the documents' random projections, with one row of coordinates per dimension.

        A document vector holds the square root of each token count, normalised to unit length.
        A token's hash bits give its sign in each dimension, so there is no projection matrix to
        fit or broadcast.
        """
        id_bits = int(ids.max()).bit_length()
        dtype = np.min_scalar_type(len(lengths) << id_bits)
        doc_prefixes = np.arange(len(lengths) + 1, dtype=dtype) << id_bits
        pairs = np.sort(np.repeat(doc_prefixes[:-1], lengths) | ids.astype(dtype))
        run_starts = np.flatnonzero(run_start_mask(pairs))
        weights = np.sqrt(np.diff(run_starts, append=len(pairs)), dtype=np.float32)
        distinct_pairs = pairs.take(run_starts)
        offsets = distinct_pairs.searchsorted(doc_prefixes)
        tokens = (distinct_pairs & (2**id_bits - 1)).astype(np.intp)
        hashes = splitmix64(
            np.arange(2**id_bits, dtype=np.uint64) + splitmix64(np.array([self.seed]))
        )
        signs = (
            (hashes >> bit & 1).astype(np.float32) * 2 - 1
            for bit in range(self.n_dimensions)
        )
        sums = [segment_sums(sign.take(tokens) * weights, offsets) for sign in signs]
        return np.array(sums) / np.sqrt(lengths)


def hilbert_keys(coordinates: np.ndarray, n_bits: int) -> np.ndarray:
    """Compute the Hilbert index of each column of coordinates (Skilling, 2004).

    Starting from the most significant bit, the lower bits are inverted and swapped to undo the
    curve's rotations. Interleaving the resulting bits gives the Gray code of the index.
    """
    axes = coordinates.copy()
    for bit in range(n_bits - 1, 0, -1):
        low_mask = 2**bit - 1
        for axis in axes:
            is_set = (axis >> bit & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(coordinates.shape[1], np.int64)
    for bit in reversed(range(n_bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> bit) & 1
    return keys
