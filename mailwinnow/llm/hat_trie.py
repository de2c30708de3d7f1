"""A HAT-trie (Askitis and Sinha, 2007) that counts sequences of word ids in batches.

The leaves of a shallow trie are containers: small hash tables holding the suffixes of sequences
that share a prefix. An oversized container bursts into a trie node with one container per next
word. Common prefixes are therefore stored once, and rare prefixes need no nodes.

Sequences are the columns of a matrix, and all have the same length.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from mailwinnow.llm.support.arrays import splitmix64, lengths_to_offsets, ranges
from mailwinnow.llm.support.numbering import IdEncoder

MAX_DEPTH = 3


class HatTrie:
    """Counts sequences of `width` ids. A full container bursts above `burst_size` entries."""

    def __init__(self, width: int, burst_size: int):
        max_depth = min(MAX_DEPTH, width - 1)
        self._levels = [
            _TrieLevel(width - depth, burst_size if depth < max_depth else math.inf)
            for depth in range(1, max_depth + 1)
        ]

    @property
    def nbytes(self) -> int:
        """Memory usage in bytes."""
        return sum(level.nbytes for level in self._levels)

    @property
    def n_bursts(self) -> int:
        """Number of containers that have burst into trie nodes."""
        return sum(int(level.is_node.sum()) for level in self._levels)

    def add(self, sequences: np.ndarray, counts: np.ndarray) -> None:
        """Increment the count of each sequence. Counts must be positive; sequences may repeat."""
        entries = _Entries(np.zeros(len(counts), np.int64), sequences, counts)
        for level in self._levels:
            entries = level.add(entries)

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct sequences and their counts."""
        paths = np.zeros((0, 1), np.int32)
        sequences = []
        counts = []
        for level in self._levels:
            paths = level.paths(paths)
            entries = level.entries()
            sequences.append(np.vstack([paths.take(entries.owners, 1), entries.rests]))
            counts.append(entries.counts)
        return np.hstack(sequences), np.concatenate(counts)


class _Entries(NamedTuple):
    """Sequence counts, keyed by the prefix's node or container (`owners`) and suffix (`rests`)."""

    owners: np.ndarray
    rests: np.ndarray
    counts: np.ndarray

    def where(self, mask: np.ndarray) -> "_Entries":
        return _Entries(*(array.compress(mask, -1) for array in self))

    def followed_by(self, other: "_Entries") -> "_Entries":
        return _Entries(*(np.concatenate(arrays, -1) for arrays in zip(self, other)))


class _TrieLevel:
    """The children of the trie nodes at one depth. Their containers share one array of slots."""

    def __init__(self, suffix_width: int, burst_size: float):
        self._burst_size = burst_size
        self._edges = IdEncoder(pa.array([], pa.int64()))
        self.is_node = np.zeros(0, bool)
        self._starts, self._capacities, self._sizes = np.zeros((3, 0), np.int64)
        self._rests = np.zeros((suffix_width, 0), np.int32)
        self._counts = np.zeros(0, np.int64)

    @property
    def nbytes(self) -> int:
        per_child = (
            self._edges.values,
            self.is_node,
            self._starts,
            self._capacities,
            self._sizes,
        )
        return sum(array.nbytes for array in (*per_child, self._rests, self._counts))

    def add(self, entries: _Entries) -> _Entries:
        """Insert entries that reach a container here and return the rest for the next level."""
        entries = self._descend(entries)
        required = self._sizes + np.bincount(entries.owners, minlength=len(self._sizes))
        full = np.flatnonzero(~self.is_node & (3 * required > 2 * self._capacities))
        entries = entries.followed_by(self._entries_of(full))
        self.is_node[full] = self._sizes[full] > self._burst_size
        self._allocate(full, np.where(self.is_node[full], 0, 3 * required[full]))
        reaches_node = self.is_node.take(entries.owners)
        self._insert(entries.where(~reaches_node))
        return entries.where(reaches_node)

    def paths(self, parent_paths: np.ndarray) -> np.ndarray:
        """Return the prefix of each child, given the prefixes of the parent level."""
        edges = self._edges.values.to_numpy()
        return np.vstack([parent_paths.take(edges >> 32, 1), edges.astype(np.int32)])

    def entries(self) -> _Entries:
        """Return the entries of all containers at this level."""
        return self._entries_of(np.arange(len(self._sizes)))

    def _descend(self, entries: _Entries) -> _Entries:
        """Follow the edge for each entry's next id, creating an empty container for a new edge."""
        edges = entries.owners.astype(np.int64) << 32 | entries.rests[0]
        children = self._edges.number(pa.array(edges))
        n_new = len(self._edges.values) - len(self.is_node)
        self.is_node, self._starts, self._capacities, self._sizes = (
            np.pad(array, (0, n_new))
            for array in (self.is_node, self._starts, self._capacities, self._sizes)
        )
        return _Entries(children, entries.rests[1:], entries.counts)

    def _entries_of(self, containers: np.ndarray) -> _Entries:
        capacities = self._capacities.take(containers)
        slots = ranges(self._starts.take(containers), capacities)
        used = self._counts.take(slots) > 0
        owners = np.repeat(containers, capacities).compress(used)
        slots = slots.compress(used)
        return _Entries(owners, self._rests.take(slots, 1), self._counts.take(slots))

    def _allocate(self, containers: np.ndarray, capacities: np.ndarray) -> None:
        """Allocate new, empty slots for the containers."""
        offsets = lengths_to_offsets(capacities)
        self._starts[containers] = len(self._counts) + offsets[:-1]
        self._capacities[containers], self._sizes[containers] = capacities, 0
        self._rests = np.pad(self._rests, ((0, 0), (0, offsets[-1])))
        self._counts = np.pad(self._counts, (0, offsets[-1]))

    def _insert(self, entries: _Entries) -> None:
        """Insert entries into their containers using vectorised linear probing."""
        hashes = np.zeros(len(entries.counts), np.uint64)
        for ids in entries.rests:
            hashes = splitmix64(hashes + ids.astype(np.uint64))
        probes = (hashes >> np.uint64(2)).view(np.int64)
        while len(probes):
            containers, suffixes, counts = entries
            slots = self._starts.take(containers) + probes % self._capacities.take(
                containers
            )
            new_entries = self._claim(slots)
            self._rests[:, slots[new_entries]] = suffixes[:, new_entries]
            np.add.at(self._sizes, containers[new_entries], 1)
            found = (self._rests.take(slots, 1) == suffixes).all(0)
            np.add.at(self._counts, slots.compress(found), counts.compress(found))
            entries = entries.where(~found)
            probes = probes.compress(~found) + 1

    def _claim(self, slots: np.ndarray) -> np.ndarray:
        """Return one entry index per probed empty slot. On a collision, the last write wins."""
        candidates = np.flatnonzero(self._counts.take(slots) == 0)
        empty_slots = slots.take(candidates)
        self._counts[empty_slots] = candidates
        selected = candidates.compress(self._counts.take(empty_slots) == candidates)
        self._counts[empty_slots] = 0
        return selected
