"""Split a batch of texts into words without creating a Python object per word."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from mailwinnow.llm.support.arrays import (
    splitmix64,
    lengths_to_offsets,
    ranges,
    segment_sums,
)
from mailwinnow.llm.support.batches import to_binary_array, to_bytes_and_lengths


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table with 1 for each byte that matches the pattern and 0 otherwise."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NON_WHITESPACE_BYTES = byte_class(rb"[^\x20\x09-\x0D]")


def in_byte_class(data: np.ndarray, table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a `byte_class`."""
    return np.frombuffer(data.tobytes().translate(table), bool)


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts, in order, dictionary-encoded with a per-batch vocabulary.

    `offsets` holds the index of each text's first word. `starts`, `ends` and `text_starts` are byte
    offsets into `data`, the concatenated texts with a newline before each and after the last.
    """

    vocabulary: pa.BinaryArray
    ids: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def texts_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def code_points(
        self, text_indices: np.ndarray, *byte_offsets: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in `data` to code point offsets within their texts."""
        positions = np.stack([self.text_starts[text_indices], *byte_offsets])
        positions -= np.searchsorted(
            np.flatnonzero(self.data & 0xC0 == 0x80), positions
        )
        return positions[1:] - positions[0]


def split_words(texts: pa.Array, word_bytes: bytes = NON_WHITESPACE_BYTES) -> WordBatch:
    """Split non-null texts into maximal runs of `word_bytes`. A newline always ends a word."""
    data, sizes = to_bytes_and_lengths(texts)
    data = np.insert(data, lengths_to_offsets(sizes), ord("\n"))
    text_starts = lengths_to_offsets(sizes + 1) + 1
    is_word_byte = in_byte_class(data, word_bytes)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts, ends = boundaries[0::2], boundaries[1::2]
    encoded = to_binary_array(data[is_word_byte], ends - starts).dictionary_encode()
    offsets = np.searchsorted(starts, text_starts)
    ids = encoded.indices.to_numpy()
    return WordBatch(encoded.dictionary, ids, offsets, data, starts, ends, text_starts)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string to 64 bits in 8-byte chunks. Hashes are stable across processes."""
    data, sizes = to_bytes_and_lengths(strings)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    n_chunks = (sizes + 7) // 8
    chunk_offsets = 8 * ranges(0, n_chunks)
    chunks = uint64_windows[
        np.repeat(lengths_to_offsets(sizes)[:-1], n_chunks) + chunk_offsets
    ]
    n_excess_bytes = np.maximum(0, chunk_offsets + 8 - np.repeat(sizes, n_chunks))
    chunks <<= (8 * n_excess_bytes).astype(np.uint64)
    sums = segment_sums(
        splitmix64(chunks ^ splitmix64(chunk_offsets)),
        lengths_to_offsets(n_chunks),
        np.uint64,
    )
    return splitmix64(sums + sizes.astype(np.uint64))
