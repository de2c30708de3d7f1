"""A conditional random field (CRF) that tags spans using word shape and context features.

Each line of a text is one sequence of whitespace-separated tokens. A token's features are its word
shape (runs of upper-case letters, other letters and digits each collapse to one symbol), length,
digit count, first and last character classes, and lower-cased form, which captures cues such as
"Dr.". Tags are scored on the features of the previous, current and next token.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailwinnow.functions.columns import quoted_col
from mailwinnow.llm.crf import SequenceLayout, ChunkedSequenceLayout
from mailwinnow.llm.support.adam import Adam
from mailwinnow.llm.support.arrays import (
    splitmix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    run_start_mask,
    segment_sums,
)
from mailwinnow.llm.support.batches import (
    to_binary_array,
    to_bytes_and_lengths,
    sanitise_text,
)
from mailwinnow.llm.support.words import WordBatch, hash_strings, split_words

_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)
# Leading and trailing punctuation to strip from spans.
_OPENING, _CLOSING = b"\"'<[{*", b"\"'>]}*.,;:!?#$%&~"
_OUTSIDE_TAG = (None, True)
# Reserved feature IDs: rare or unseen in training, neighbour is a line boundary, and neighbour
# repeats the current word. Learned features start at `_FIRST_KNOWN`.
_UNKNOWN, _EDGE, _SAME, _FIRST_KNOWN = range(4)


@dataclass(frozen=True)
class SpanTagger:
    """A fitted CRF. Each BIO tag is a (span kind, begins span) pair; tag 0 is outside any span.

    `weights` is indexed by context position (previous, current, next), tag and feature.
    """

    tags: tuple[tuple[str | None, bool], ...]
    feature_keys: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        *,
        text: str = "text",
        spans: str = "spans",
        max_bytes: int = 2**21,
        min_count: int = 3,
        penalty: float = 0.02,
        n_steps: int = 120,
    ) -> "SpanTagger":
        """Fit the tagger by maximum likelihood on a small DataFrame of texts and labelled spans.

        A span is a struct of `kind`, `start` and `end` (code point offsets, end exclusive) and
        labels every word it overlaps. Null texts and lists are treated as empty, spans with a null
        field are ignored, and later spans take precedence where they overlap. A tagger trained
        without spans never predicts any. The data is collected to the driver, so input larger than
        `max_bytes` raises a `ValueError`.
        """
        examples_df = labelled_df.select(
            sanitise_text(text).alias("text"), quoted_col(spans).alias("spans")
        )
        row_bytes = (
            F.octet_length("text")
            + 1
            + 16 * F.coalesce(F.array_size("spans"), F.lit(0))
        )
        if (examples_df.agg(F.sum(row_bytes)).first()[0] or 0) > max_bytes:
            raise ValueError(f"the labelled table holds more than {max_bytes} bytes")
        return cls._fit_table(
            examples_df.toArrow().sort_by("text"), min_count, penalty, n_steps
        )

    @classmethod
    def _fit_table(
        cls, table: pa.Table, min_count: int, penalty: float, n_steps: int
    ) -> "SpanTagger":
        words = split_words(table["text"].combine_chunks())
        tags, gold_tag_ids = _gold_tags(words, table["spans"].to_pylist())
        keys = _feature_keys(words.vocabulary)
        distinct_ids_per_text = np.unique(
            lengths_to_segment_ids(words.lengths) << 32 | words.ids
        ) & (2**32 - 1)
        unique_keys, counts = np.unique(
            keys[:, distinct_ids_per_text], return_counts=True
        )
        frequent_keys = unique_keys[counts >= min_count]
        weights = np.zeros((3, len(tags), _FIRST_KNOWN + len(frequent_keys)))
        tagger = cls(tags, frequent_keys, weights, np.zeros((len(tags), len(tags))))
        if len(tags) > 1:
            tagger._train(words, gold_tag_ids, penalty, n_steps)
        return tagger

    def find(
        self, texts: pa.Array, span_penalty: float
    ) -> list[tuple[int, str, int, int]]:
        """Viterbi-decode a batch and return (text index, kind, start, end) for each span.

        Spans are far rarer in a corpus than in the training data, so starting one incurs
        `span_penalty`, the natural logarithm of that frequency ratio.
        """
        words = split_words(texts)
        layout, context_ids = _lines(words, ChunkedSequenceLayout)
        scores = _scores(
            self.weights.astype(np.float32), self._features(words), context_ids
        )
        tag_ids = np.zeros(len(words.ids), np.intp)
        transitions = self._allowed_transitions() - span_penalty * np.array(
            [0, *self._begins()[1:]]
        )
        tag_ids[layout.tokens] = layout.viterbi(scores, transitions.astype(np.float32))

        token_spans = []
        for token_index in np.flatnonzero(tag_ids).tolist():
            kind, begins_span = self.tags[tag_ids[token_index]]
            if begins_span:
                token_spans.append([kind, token_index, token_index])
            token_spans[-1][2] = token_index
        if not token_spans:
            return []
        kinds, first_tokens, _ = zip(*token_spans)
        text_indices = words.texts_of(np.array(first_tokens))
        byte_ranges = [
            _trim_span(words.data, words.starts[first], words.ends[last])
            for _, first, last in token_spans
        ]
        starts, ends = words.code_points(
            text_indices, *np.array(byte_ranges).T
        ).tolist()
        return [
            span
            for span in zip(text_indices.tolist(), kinds, starts, ends)
            if span[2] < span[3]
        ]

    def _begins(self) -> list[bool]:
        return [begins_span for _, begins_span in self.tags]

    def _allowed_transitions(self) -> np.ndarray:
        """Return the transition scores, with -inf for continuing a span that has not begun."""
        kinds = np.array([kind for kind, _ in self.tags])
        return np.where(
            (kinds[:, None] == kinds) | self._begins(), self.transitions, -np.inf
        )

    def _features(self, words: WordBatch) -> np.ndarray:
        """Return feature IDs for each vocabulary word, plus columns for `_EDGE` and `_SAME`."""
        keys = _feature_keys(words.vocabulary)
        key_indices = pc.index_in(pa.array(keys.ravel()), pa.array(self.feature_keys))
        feature_ids = (
            pc.add(key_indices, _FIRST_KNOWN)
            .fill_null(_UNKNOWN)
            .to_numpy()
            .reshape(keys.shape)
        )
        return np.hstack(
            [feature_ids, np.tile([_EDGE, _SAME], (len(keys), 1))], dtype=np.intp
        )

    def _train(
        self, words: WordBatch, gold_tag_ids: np.ndarray, penalty: float, n_steps: int
    ) -> None:
        layout, context_ids = _lines(words, SequenceLayout)
        features = self._features(words)
        gold_tag_ids = gold_tag_ids[layout.tokens]
        observed_counts = layout.transition_counts(gold_tag_ids, len(self.tags))
        optimiser = Adam([self.weights, self.transitions], rate=0.3, n_steps=n_steps)
        for _ in range(n_steps):
            scores = _scores(self.weights, features, context_ids)
            errors, expected_counts = layout.expectations(
                scores, self._allowed_transitions()
            )
            errors[gold_tag_ids, np.arange(len(gold_tag_ids))] -= 1
            gradient = penalty * self.weights
            for position_gradient, word_ids in zip(gradient, context_ids):
                for tag_gradient, tag_errors in zip(position_gradient, errors):
                    word_errors = np.bincount(word_ids, tag_errors, features.shape[1])
                    tag_gradient += np.bincount(
                        features.ravel(),
                        np.tile(word_errors, len(features)),
                        len(tag_gradient),
                    )
            optimiser.step(
                [
                    gradient,
                    expected_counts - observed_counts + penalty * self.transitions,
                ]
            )


def _feature_keys(vocabulary: pa.Array) -> np.ndarray:
    """Return a matrix of feature hashes with one row per feature and one column per word."""
    data, sizes = to_bytes_and_lengths(vocabulary)
    offsets = lengths_to_offsets(sizes)
    char_classes = np.frombuffer(data.tobytes().translate(_WORD_SHAPE_TABLE), np.uint8)
    is_run_start = run_start_mask(char_classes)
    is_run_start[offsets[:-1]] = True
    n_runs = segment_sums(is_run_start, offsets, np.int32)
    n_digits = segment_sums(char_classes == ord("0"), offsets, np.int32)
    has_at = segment_sums(char_classes == ord("@"), offsets, np.int32) > 0
    shape_hashes = hash_strings(to_binary_array(char_classes[is_run_start], n_runs))
    features = [
        shape_hashes,
        shape_hashes + np.minimum(n_digits, 20).astype(np.uint64),
        np.minimum(n_digits, 20) * 2 + has_at,
        np.log2(sizes).astype(np.int64) * 64
        + np.log2(n_runs).astype(np.int64) * 2
        + has_at,
        char_classes[offsets[:-1]].astype(np.int64) * 256
        + char_classes[offsets[1:] - 1],
        hash_strings(
            to_binary_array(np.frombuffer(data.tobytes().lower(), np.uint8), sizes)
        ),
    ]
    return np.stack(
        [splitmix64(values) + np.uint64(row) for row, values in enumerate(features)]
    )


def _lines[Layout: (SequenceLayout, ChunkedSequenceLayout)](
    words: WordBatch, layout_cls: type[Layout]
) -> tuple[Layout, np.ndarray]:
    """Return the lines' sequence layout and the previous, current and next word IDs in its order."""
    line_offsets = np.unique(
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    )
    prev_ids = np.roll(words.ids, 1)
    next_ids = np.roll(words.ids, -1)
    prev_ids[prev_ids == words.ids] = next_ids[next_ids == words.ids] = (
        len(words.vocabulary) + 1
    )
    prev_ids[line_offsets[:-1]] = next_ids[line_offsets[1:] - 1] = len(words.vocabulary)
    layout = layout_cls(np.diff(line_offsets))
    context_ids = [ids.take(layout.tokens) for ids in (prev_ids, words.ids, next_ids)]
    return layout, np.array(context_ids, np.intp)


def _scores(
    weights: np.ndarray, features: np.ndarray, context_ids: np.ndarray
) -> np.ndarray:
    """Compute emission scores per tag and token, summing feature weights once per distinct word."""
    scores = np.zeros((context_ids.shape[1], weights.shape[1]), weights.dtype)
    for position_weights, word_ids in zip(weights, context_ids):
        feature_weights = np.ascontiguousarray(position_weights.T)
        word_scores = sum(
            feature_weights.take(feature_ids, axis=0) for feature_ids in features
        )
        scores += word_scores.take(word_ids, axis=0)
    return np.ascontiguousarray(scores.T)


def _gold_tags(words: WordBatch, span_lists: list) -> tuple[tuple, np.ndarray]:
    starts, ends = words.code_points(
        lengths_to_segment_ids(words.lengths), words.starts, words.ends
    )
    labels = [_OUTSIDE_TAG] * len(words.ids)
    for first, stop, spans in zip(words.offsets, words.offsets[1:], span_lists):
        for span in spans or ():
            if span and None not in (span["kind"], span["start"], span["end"]):
                overlaps_span = (ends[first:stop] > span["start"]) & (
                    starts[first:stop] < span["end"]
                )
                for position, token_index in enumerate(
                    first + np.flatnonzero(overlaps_span)
                ):
                    labels[token_index] = (span["kind"], position == 0)
    tags = (_OUTSIDE_TAG, *sorted(set(labels) - {_OUTSIDE_TAG}))
    return tags, np.array([tags.index(label) for label in labels], np.intp)


def _trim_span(data: np.ndarray, start: int, end: int) -> tuple[int, int]:
    span_bytes = data[start:end].tobytes()
    return end - len(span_bytes.lstrip(_OPENING)), start + len(
        span_bytes.rstrip(_CLOSING)
    )
