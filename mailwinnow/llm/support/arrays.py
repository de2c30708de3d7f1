"""NumPy helpers for ragged arrays, represented as flat values plus segment offsets."""

from collections.abc import Iterator

import numpy as np


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment ID of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort an array of non-negative integers.

    NumPy's `sort` is three times as fast as `argsort`, so the index is packed into the low bits of
    the key. If key bits are dropped to fit it, a second sort corrects the nearly sorted result.
    """
    index_bits = len(keys).bit_length()
    dropped_bits = max(0, int(keys.max(initial=0)).bit_length() + index_bits - 64)
    packed = keys.astype(np.uint64) >> np.uint64(dropped_bits) << np.uint64(index_bits)
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & np.uint64(2**index_bits - 1)).view(np.int64)
    return (
        order.take(np.argsort(keys.take(order), kind="stable"))
        if dropped_bits
        else order
    )


def factorise_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct key's first index, in key order, and every key's 0-based dense rank."""
    order = stable_argsort(keys)
    is_run_start = run_start_mask(keys.take(order))
    codes = np.empty(len(keys), np.int32)
    codes[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return order.compress(is_run_start), codes


def slices_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most `max_weight`. A heavier item gets its own slice."""
    offsets = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop
