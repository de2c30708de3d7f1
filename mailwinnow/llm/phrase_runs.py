"""Sorted runs of phrase counts, which are spilled from tries, shuffled and merged.

Each run has its own vocabulary, so word ids are local to the run and no shared vocabulary is
needed. Phrases are compared by their words; hashes only determine partitioning.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mailwinnow.llm.support.arrays import (
    splitmix64,
    factorise_keys,
    lengths_to_offsets,
    run_start_mask,
    stable_argsort,
)
from mailwinnow.llm.support.batches import (
    to_binary_array,
    to_bytes_and_lengths,
    to_list_array,
)
from mailwinnow.llm.support.words import hash_strings

RUN_COLUMNS = ("spellings", "word_lengths", "phrases", "counts")


def extend_hashes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Combine each prefix hash with the hash of the next word."""
    return splitmix64(prefix_hashes * np.uint64(3) + word_hashes)


class Run(NamedTuple):
    """Distinct phrases and their counts, sorted in byte order.

    Each phrase is a column of indices into `words`: its group name followed by its words, padded
    to a common length with the empty word.
    """

    words: pa.BinaryArray
    phrases: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, words: pa.BinaryArray, phrases: np.ndarray, counts: np.ndarray
    ) -> "Run":
        """Sort phrases and sum the counts of duplicates. Presorted ranges are merged."""
        encoded = words.dictionary_encode()
        word_order = pc.sort_indices(encoded.dictionary).to_numpy()
        phrases = stable_argsort(word_order).astype(np.int32)[
            encoded.indices.to_numpy()
        ][phrases]
        keys = (
            np.ascontiguousarray(phrases.T, ">i4").view(f"S{4 * len(phrases)}").ravel()
        )
        order = np.argsort(keys, kind="stable")
        key_starts = np.flatnonzero(run_start_mask(keys.take(order)))
        return cls(
            encoded.dictionary.take(word_order),
            phrases.take(order.take(key_starts), 1),
            np.add.reduceat(counts.take(order), key_starts),
        )

    @classmethod
    def merge(cls, runs: Sequence["Run"]) -> "Run":
        """Merge runs into one, summing counts by phrase."""
        word_offsets = lengths_to_offsets([len(run.words) for run in runs]).astype(
            np.int32
        )
        return cls.of(
            pa.concat_arrays([run.words for run in runs]),
            np.hstack(
                [run.phrases + offset for run, offset in zip(runs, word_offsets)]
            ),
            np.concatenate([run.counts for run in runs]),
        )

    @classmethod
    def unpack(
        cls, spellings: bytes, word_lengths: bytes, phrases: bytes, counts: bytes
    ) -> "Run":
        """Deserialise a run from the output of `pack`."""
        words = to_binary_array(
            np.frombuffer(spellings, np.uint8), _unpack_uints(word_lengths)
        )
        counts = _unpack_uints(counts).astype(np.int64)
        return cls(
            words,
            _unpack_uints(phrases).astype(np.int32).reshape(-1, len(counts)),
            counts,
        )

    def pack(self) -> tuple[bytes, ...]:
        """Serialise the run to one binary value per column in `RUN_COLUMNS`."""
        word_bytes, word_lengths = to_bytes_and_lengths(self.words)
        return word_bytes.tobytes(), *map(
            _pack_uints, (word_lengths, self.phrases, self.counts)
        )

    def select(self, indices: np.ndarray) -> "Run":
        """Return the phrases at `indices`, dropping unused words from the vocabulary."""
        phrases = self.phrases.take(indices, 1)
        first_indices, remapped_ids = factorise_keys(phrases.ravel())
        words = self.words.take(phrases.ravel().take(first_indices))
        return Run(
            words, remapped_ids.reshape(phrases.shape), self.counts.take(indices)
        )

    def split(self, partition_ids: np.ndarray) -> Iterator[tuple[int, "Run"]]:
        """Yield `(partition_id, run)` pairs, given the partition id of each phrase."""
        order = stable_argsort(partition_ids)
        starts = np.flatnonzero(run_start_mask(partition_ids.take(order)))
        for indices in np.split(order, starts)[1:]:
            yield int(partition_ids[indices[0]]), self.select(indices)

    def prefix_hashes(self) -> Iterator[np.ndarray]:
        """Yield the hashes of successive prefixes, starting with the group and first word."""
        word_hashes = hash_strings(self.words)
        hashes = word_hashes.take(self.phrases[0])
        for ids, is_word in zip(self.phrases[1:], self._is_word()):
            hashes = np.where(
                is_word, extend_hashes(hashes, word_hashes.take(ids)), hashes
            )
            yield hashes

    def spelled_out(self) -> pa.Table:
        """Decode to one row per phrase: `group`, `phrase`, `n_words`, `count` and hash `key`."""
        words = self.words.cast(pa.string())
        is_word = self._is_word()
        n_words, (*_, keys) = is_word.sum(0), self.prefix_hashes()
        phrase_words = words.take(self.phrases[1:].T[is_word.T])
        return pa.table(
            {
                "group": words.take(self.phrases[0]),
                "phrase": pc.binary_join(to_list_array(phrase_words, n_words), " "),
                "n_words": n_words.astype(np.int32),
                "count": self.counts,
                "key": keys.view(np.int64),
            }
        )

    def _is_word(self) -> np.ndarray:
        return (pc.binary_length(self.words).to_numpy() > 0)[self.phrases[1:]]


def _pack_uints(values: np.ndarray) -> bytes:
    """Serialise non-negative integers in the smallest type that fits, prefixed by its byte size."""
    itemsize = np.min_scalar_type(values.max()).itemsize
    return bytes([itemsize]) + values.astype(f"<u{itemsize}").tobytes()


def _unpack_uints(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, f"<u{packed[0]}", offset=1)
