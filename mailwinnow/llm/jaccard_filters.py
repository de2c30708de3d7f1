"""Candidate filtering and verification for the Jaccard join, vectorised over a tile's pairs."""

from fractions import Fraction

import numpy as np

from mailwinnow.llm.support.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    slices_by_weight,
)

_SUFFIX_DEPTH = 2
# Number of array elements processed per batch.
_STRIDE = 2**19


def prefix_lengths(
    sizes: np.ndarray, n_shared: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return each set's prefix length: how many leading shared shingles the prefix filter checks.

    Any similar set contains at least one of them. Shingles unique to a set are the rarest, so they
    fill the rest of its prefix and are not counted.
    """
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    return np.clip(n_shared - min_overlap + 1, 0, n_shared)


class OrderedSets:
    """Sets that store only their shared shingles, rarest first. `sizes` are the full set sizes."""

    def __init__(self, shingles: np.ndarray, n_shared: np.ndarray, sizes: np.ndarray):
        distinct, self.ranks = np.unique(shingles, return_inverse=True)
        self.n_ranks = len(distinct)
        self.n_shared = n_shared
        self.sizes = sizes
        offsets = lengths_to_offsets(n_shared)
        self.starts, self.ends = offsets[:-1], offsets[1:]
        self.owners = lengths_to_segment_ids(n_shared)
        self._entries = self.owners * self.n_ranks + self.ranks

    def search(
        self, set_ids: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up each shingle in its set; return its insertion point and whether it was found."""
        keys = set_ids * self.n_ranks + ranks
        positions = np.searchsorted(self._entries, keys)
        return positions, self._entries.take(positions, mode="clip") == keys

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute exact intersection sizes from bitmaps of the shingles in two or more sets."""
        is_repeated = np.bincount(self.ranks) > 1
        entry_mask = is_repeated[self.ranks]
        bits = (np.cumsum(is_repeated) - 1)[self.ranks[entry_mask]]
        width = int(is_repeated.sum()) // 64 + 1
        bitmaps = np.zeros(len(self.sizes) * width, np.uint64)
        values = np.uint64(1) << (bits % 64).astype(np.uint64)
        np.add.at(bitmaps, self.owners[entry_mask] * width + bits // 64, values)
        bitmaps = bitmaps.reshape(-1, width)
        overlaps = np.empty(len(left), np.int64)
        for batch in slices_by_weight(np.full(len(left), width), _STRIDE):
            overlaps[batch] = np.bitwise_count(
                bitmaps[left[batch]] & bitmaps[right[batch]]
            ).sum(1)
        return overlaps


def find_verified_pairs(
    sets: OrderedSets,
    probe_ids: np.ndarray,
    build_ids: np.ndarray,
    pair_mask: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return probe id, build id and similarity for pairs in `pair_mask` that meet the threshold."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    probe_sizes = sets.sizes[probe_ids, None]
    build_sizes = sets.sizes[build_ids]
    length_mask = (numerator * probe_sizes <= denominator * build_sizes) & (
        numerator * build_sizes <= denominator * probe_sizes
    )
    n_common, last_common = _join_prefixes(sets, probe_ids, build_ids, threshold)
    rows, columns = np.nonzero(pair_mask & length_mask & (n_common > 0))
    left, right = probe_ids[rows], build_ids[columns]
    min_overlap = -(
        -numerator * (sets.sizes[left] + sets.sizes[right]) // (numerator + denominator)
    )
    min_suffix_overlap = min_overlap - n_common[rows, columns]
    left_start = last_common[rows, columns] + 1
    right_start = sets.search(right, sets.ranks[left_start - 1])[0] + 1

    # Depth 0 applies the positional filter; a greater depth applies the suffix filter.
    candidates = np.arange(len(left))
    for depth in (0, _SUFFIX_DEPTH):
        left_suffix = left_start[candidates], sets.ends[left[candidates]]
        right_suffix = right_start[candidates], sets.ends[right[candidates]]
        bound = _overlap_upper_bound(
            sets, right[candidates], left_suffix, right_suffix, depth
        )
        candidates = candidates[bound >= min_suffix_overlap[candidates]]

    overlaps = sets.overlaps(left[candidates], right[candidates])
    matched = overlaps >= min_overlap[candidates]
    left = left[candidates[matched]]
    right = right[candidates[matched]]
    overlaps = overlaps[matched]
    return left, right, overlaps / (sets.sizes[left] + sets.sizes[right] - overlaps)


def _join_prefixes(
    sets: OrderedSets, probe_ids: np.ndarray, build_ids: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return each (probe, build) pair's prefix overlap and last matching probe-side position."""
    lengths = prefix_lengths(sets.sizes, sets.n_shared, threshold)
    probes = ranges(sets.starts[probe_ids], lengths[probe_ids])
    pair_offsets = lengths_to_segment_ids(lengths[probe_ids]) * len(build_ids)
    build_ranks = sets.ranks[ranges(sets.starts[build_ids], lengths[build_ids])]
    postings = lengths_to_segment_ids(lengths[build_ids])[
        np.argsort(build_ranks, kind="stable")
    ]
    posting_lengths = np.bincount(build_ranks, minlength=sets.n_ranks)
    posting_starts = lengths_to_offsets(posting_lengths)[sets.ranks[probes]]
    n_matches = posting_lengths[sets.ranks[probes]]

    n_common, last_common = np.zeros((2, len(probe_ids) * len(build_ids)), np.int64)
    for batch in slices_by_weight(n_matches, _STRIDE):
        pairs = np.repeat(pair_offsets[batch], n_matches[batch])
        pairs += postings.take(ranges(posting_starts[batch], n_matches[batch]))
        np.add.at(n_common, pairs, 1)
        np.maximum.at(last_common, pairs, np.repeat(probes[batch], n_matches[batch]))
    shape = len(probe_ids), len(build_ids)
    return n_common.reshape(shape), last_common.reshape(shape)


def _overlap_upper_bound(
    sets: OrderedSets,
    right_ids: np.ndarray,
    left: tuple[np.ndarray, np.ndarray],
    right: tuple[np.ndarray, np.ndarray],
    depth: int,
) -> np.ndarray:
    """Return an upper bound on the number of shingles shared by two ranges of entries.

    Both ranges are recursively split at the left range's middle shingle, `depth` levels deep. The
    overlap of each part is at most the length of its shorter side.
    """
    bound = np.minimum(left[1] - left[0], right[1] - right[0])
    if depth:
        non_empty = np.flatnonzero(bound)
        left_start, left_end, right_start, right_end = (
            pos[non_empty] for pos in (*left, *right)
        )
        right_ids, middle = right_ids[non_empty], (left_start + left_end) // 2
        split, found = sets.search(right_ids, sets.ranks[middle])
        before = (left_start, middle), (right_start, split)
        after = (middle + 1, left_end), (split + found, right_end)
        bound[non_empty] = found + sum(
            _overlap_upper_bound(sets, right_ids, *halves, depth - 1)
            for halves in (before, after)
        )
    return bound
