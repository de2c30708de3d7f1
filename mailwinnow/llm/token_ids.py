"""Encode batches of texts as token ids using the `tokenizers` library."""

import json
from functools import cached_property
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from mailwinnow.llm.support.arrays import lengths_to_offsets, ranges, segment_sums
from mailwinnow.llm.support.batches import to_binary_array, to_bytes_and_lengths
from mailwinnow.llm.support.numbering import IdEncoder
from mailwinnow.llm.support.words import split_words

# Normaliser and pre-tokeniser config for lowercasing word-level BPE. Whitespace only delimits words.
_WORD_LEVEL_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
_WORD_END = "</w>"

# For words made of these Latin and Cyrillic letters, the steps above amount to lowercasing.
_PLAIN_WORD = r"\A[A-Za-zÀ-ÖØ-öø-ÿЀ-џ]+\z"
_CLOSING_MARKS = ".,;:!?"

_MAX_REMEMBERED_BYTES = 12 * 2**20
_WORDS_PER_CALL = 100


class Tokens(NamedTuple):
    """The concatenated token ids of a sequence of texts, and the token count of each text."""

    ids: np.ndarray
    lengths: np.ndarray

    def take(self, texts: np.ndarray) -> "Tokens":
        """Select the tokens of the texts at the given indices."""
        lengths = self.lengths.take(texts)
        return Tokens(
            self.ids.take(
                ranges(lengths_to_offsets(self.lengths).take(texts), lengths)
            ),
            lengths,
        )

    def followed_by(self, other: "Tokens") -> "Tokens":
        """Concatenate this batch with `other`."""
        return Tokens(*map(np.concatenate, zip(self, other)))


class TextEncoder:
    """Encodes whole texts with any tokenizer, without special tokens, truncation or padding."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer

    @cached_property
    def greatest_id(self) -> int:
        """The maximum token id in the vocabulary."""
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> Tokens:
        """Encode non-null texts as token ids."""
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return Tokens(ids, np.fromiter(map(len, encodings), np.int64))


class WordEncoder(TextEncoder):
    """Produces the same ids as `TextEncoder` for word-level BPE, but caches each word's tokens."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        plain_tokenizer = Tokenizer(tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        plain_tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), byte_level]
        )
        self._plain_words = TextEncoder(plain_tokenizer)
        vocabulary = plain_tokenizer.get_vocab().items()
        self._last_ids = np.array(
            [token_id for token, token_id in vocabulary if token.endswith(_WORD_END)]
        )
        self._forget()

    def encode(self, texts: pa.Array) -> Tokens:
        """Encode non-null texts as token ids."""
        if self._words.values.nbytes + self._tokens.ids.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        words = split_words(texts)
        cache_indices = self._look_up(
            _split_stems_and_suffixes(words.vocabulary.cast(pa.string()))
        )
        ids, lengths = self._tokens.take(cache_indices.reshape(2, -1).T.ravel())
        ids, lengths = Tokens(ids, lengths[0::2] + lengths[1::2]).take(words.ids)
        return Tokens(ids, segment_sums(lengths, words.offsets, np.int64))

    def _forget(self) -> None:
        self._words = IdEncoder(pa.array([], pa.string()))
        self._tokens = super().encode(self._words.values)

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any new words."""
        cache_indices = self._words.number(words)
        new_words = self._words.values[len(self._tokens.lengths) :]
        is_plain = pc.match_substring_regex(new_words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        lines = map(
            " ".join, batched(new_words.filter(is_plain).to_pylist(), _WORDS_PER_CALL)
        )
        ids = self._plain_words.encode(pa.array(lines, pa.string())).ids
        plain_tokens = Tokens(
            ids, np.diff(np.flatnonzero(np.isin(ids, self._last_ids)), prepend=-1)
        )
        grouped_tokens = plain_tokens.followed_by(
            super().encode(new_words.filter(~is_plain))
        )
        ordered_tokens = grouped_tokens.take(
            np.argsort(np.argsort(~is_plain, kind="stable"))
        )
        self._tokens = self._tokens.followed_by(ordered_tokens)
        return cache_indices


def create_encoder(definition: str) -> TextEncoder:
    """Create the fastest encoder that exactly reproduces a tokenizer, given its JSON definition."""
    encoder_cls = WordEncoder if _is_word_level(json.loads(definition)) else TextEncoder
    return encoder_cls(Tokenizer.from_str(definition))


def _is_word_level(settings: dict) -> bool:
    added_tokens = [token["content"] for token in settings["added_tokens"]]
    return (
        all(settings[step] == value for step, value in _WORD_LEVEL_STEPS.items())
        and settings["model"].get("end_of_word_suffix") == _WORD_END
        and all(
            token.startswith("<") and token.split() == [token] for token in added_tokens
        )
    )


def _split_stems_and_suffixes(words: pa.Array) -> pa.Array:
    """Return all stems followed by all suffixes (trailing punctuation).

    Only words whose stem matches `_PLAIN_WORD` are lowercased and split.
    """
    stems = pc.ascii_rtrim(words, _CLOSING_MARKS)
    is_plain = pc.match_substring_regex(stems, _PLAIN_WORD)
    data, sizes = to_bytes_and_lengths(words)
    suffix_sizes = (
        sizes - pc.binary_length(pc.if_else(is_plain, stems, words)).to_numpy()
    )
    suffixes = to_binary_array(
        data.take(ranges(np.cumsum(sizes) - suffix_sizes, suffix_sizes)), suffix_sizes
    )
    normalised_stems = pc.if_else(is_plain, pc.utf8_lower(stems), words)
    return pa.concat_arrays([normalised_stems, suffixes.cast(pa.string())])
