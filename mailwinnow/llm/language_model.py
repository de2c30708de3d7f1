"""Score texts with an n-gram model of the corpus, implemented as a weighted backoff automaton.

Each state is a history seen in training. Its arcs are the words observed after it, weighted by
their smoothed log-probabilities. Its failure arc carries the backoff weight and leads to the
history without its first word (Allauzen, Mohri and Roark, 2003).

The model contains every training n-gram, so it is too large for a single machine. Instead, each
block of texts fetches the corpus counts of its own n-grams and builds only the part of the
automaton that those texts can reach. The scores are the same as with the full automaton.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailwinnow.functions.columns import quoted_col
from mailwinnow.llm.support.arrays import (
    factorise_keys,
    lengths_to_offsets,
    segment_sums,
)
from mailwinnow.llm.support.batches import sanitise_text
from mailwinnow.llm.support.corpus_counts import BLOCK_BYTES, Block, BlockedCorpus
from mailwinnow.plans.scratch import materialize_job

_SCORES_SCHEMA = (
    "trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
    "score double"
)
_ROOT_STATE = 0
_CHUNK_TOKENS = 64


@dataclass(frozen=True)
class WittenBellSmoothing:
    """P(w | h) = (c(hw) + a P(w | h')) / (c(h) + a), where h' is h without its first word.

    This is Witten-Bell interpolation in which `a`, the number of distinct words that follow h,
    is estimated by Heaps' law as `strength * c(h) ** growth`. This avoids shuffling all successors
    of a frequent word to one task. `pseudocount` is added to every unigram count, including that
    of an extra token representing all out-of-vocabulary words.
    """

    pseudocount: float = 0.1
    strength: float = 4.0
    growth: float = 0.8


@dataclass(frozen=True)
class BackoffAutomaton:
    """Automaton with arcs keyed by `state * n_labels + label` and a failure arc per non-root state.

    The root has an arc for every label. `memory` is the length of the longest history.
    """

    arcs: pd.Index
    arc_targets: np.ndarray
    arc_weights: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray
    n_labels: int
    memory: int

    def step(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one label per state and return the next states and accumulated weights."""
        next_states = np.empty_like(states)
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arc_indices = self.arcs.get_indexer(
                states.astype(np.int64) * self.n_labels + labels[pending]
            )
            has_arc = arc_indices >= 0
            next_states[pending[has_arc]] = self.arc_targets[arc_indices[has_arc]]
            weights[pending[has_arc]] += self.arc_weights[arc_indices[has_arc]]
            pending = pending[~has_arc]
            states = states[~has_arc]
            weights[pending] += self.failure_weights[states]
            states = self.failure_targets[states]
        return next_states, weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the weight of each token, reading `tokens` left to right as a circular array.

        The array is split into chunks that advance in lockstep. A state depends only on the last
        `memory` tokens, so starting each chunk that many tokens early gives the correct state.
        """
        starts = np.arange(0, len(tokens), _CHUNK_TOKENS)
        states = np.full(len(starts), _ROOT_STATE)
        weights = np.empty((len(starts), _CHUNK_TOKENS))
        for offset in range(-self.memory, _CHUNK_TOKENS):
            states, step_weights = self.step(
                states, tokens.take(starts + offset, mode="wrap")
            )
            if offset >= 0:
                weights[:, offset] = step_weights
        return weights.ravel()[: len(tokens)]


def score_texts(
    documents: DataFrame,
    train_on: Column,
    *,
    id: str = "doc_id",
    text: str = "text",
    order: int = 3,
    smoothing: WittenBellSmoothing = WittenBellSmoothing(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the documents where `train_on` is true, then score all documents.

    Texts are split on ASCII whitespace, with A to Z lower-cased and one end token appended.
    The result has the id column and:

    - `trained`: whether the text was used for training;
    - `n_tokens` and `n_known`: the text's total and in-vocabulary token counts;
    - `train_tokens`: the total number of training tokens;
    - `base_score` and `score`: the text's log10 probability under the unigram and n-gram models.

    Returns one row per input row, even for null or duplicate ids. Duplicate texts count each time.
    A null text is treated as empty and has only its end token. Without training texts all scores
    are 0. Other columns are ignored, and a text longer than a block gets its own block. Empty input
    returns an empty DataFrame.
    """
    if order < 1:
        raise ValueError("order must be at least 1")

    def compute_scores() -> DataFrame:
        is_training = F.coalesce(train_on, F.lit(False))
        corpus = BlockedCorpus.store(
            documents, quoted_col(id), sanitise_text(text), is_training, block_bytes
        )
        ngram_counts = [
            corpus.count(partial(_count_ngrams, length))
            for length in range(1, order + 1)
        ]
        score_fn = partial(
            _score_block, smoothing, corpus.n_counted, ngram_counts[0].n_distinct
        )
        return corpus.map_blocks(
            score_fn, _SCORES_SCHEMA, *ngram_counts
        ).withColumnRenamed("id", id)

    return materialize_job(documents.sparkSession, compute_scores)


def _iter_ngrams(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the end positions and keys of the block's n-grams for n = 1, 2 and so on.

    The end token before a text serves as its start marker, and no n-gram extends past it.
    """
    positions = block.places()
    for length, keys in enumerate(block.ngram_keys(), 1):
        ends = np.flatnonzero(positions >= length - 2)
        yield ends, keys.take(ends)


def _count_ngrams(length: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    ends, keys = next(islice(_iter_ngrams(block), length - 1, None))
    first_indices, codes = factorise_keys(keys)
    is_training = np.repeat(block.counted, block.lengths).take(ends)
    return keys.take(first_indices), np.bincount(
        codes.compress(is_training), minlength=len(first_indices)
    )


def _score_block(
    smoothing: WittenBellSmoothing,
    n_tokens: int,
    n_words: int,
    block: Block,
    *counts: np.ndarray,
) -> dict:
    unigram_counts = counts[0].take(factorise_keys(block.vocabulary)[1])
    probabilities = (unigram_counts + smoothing.pseudocount) / (
        n_tokens + smoothing.pseudocount * (n_words + 1)
    )
    automaton = _build_automaton(
        block, smoothing, unigram_counts, probabilities, counts[1:]
    )
    offsets = lengths_to_offsets(block.lengths)
    return {
        "trained": block.counted,
        "n_tokens": block.lengths,
        "n_known": segment_sums(
            (unigram_counts > 0).take(block.tokens), offsets, np.int64
        ),
        "train_tokens": np.full(len(block.lengths), n_tokens),
        "base_score": segment_sums(np.log10(probabilities).take(block.tokens), offsets),
        "score": segment_sums(automaton.traverse(block.tokens), offsets),
    }


def _build_automaton(
    block: Block,
    smoothing: WittenBellSmoothing,
    unigram_counts: np.ndarray,
    unigram_probabilities: np.ndarray,
    higher_order_counts: Sequence[np.ndarray],
) -> BackoffAutomaton:
    """Build the automaton for a block's n-grams, numbering them by length after the root.

    Each n-gram is an arc out of its history. Those below the highest order are also states.
    """
    n_labels = len(unigram_counts)
    counts = np.concatenate([[0], unigram_counts, *higher_order_counts])
    unigram_slice = slice(1, 1 + n_labels)
    arcs = np.zeros(len(counts), np.int64)
    probabilities = np.ones(len(counts))
    arcs[unigram_slice], probabilities[unigram_slice] = (
        np.arange(n_labels),
        unigram_probabilities,
    )
    backoff_states = np.full(len(counts), _ROOT_STATE, np.int32)
    n_states = len(counts) - len([unigram_counts, *higher_order_counts][-1])
    backoff_mass = (
        smoothing.strength * np.maximum(counts[:n_states], 1) ** smoothing.growth
    )
    total_mass = counts[:n_states] + backoff_mass

    ngram_ids = block.tokens + 1
    order_slice = unigram_slice
    for order_counts, (ends, keys) in zip(
        higher_order_counts, islice(_iter_ngrams(block), 1, None)
    ):
        order_slice = slice(order_slice.stop, order_slice.stop + len(order_counts))
        first_indices, codes = factorise_keys(keys)
        first_ends = ends.take(first_indices)
        histories, backoff_states[order_slice] = (
            ngram_ids[first_ends - 1],
            ngram_ids[first_ends],
        )
        arcs[order_slice] = (
            histories.astype(np.int64) * n_labels + block.tokens[first_ends]
        )
        backoff_counts = (
            backoff_mass[histories] * probabilities[backoff_states[order_slice]]
        )
        probabilities[order_slice] = (order_counts + backoff_counts) / total_mass[
            histories
        ]
        ngram_ids[ends] = order_slice.start + codes

    targets = np.concatenate(
        [np.arange(n_states, dtype=np.int32), backoff_states[n_states:]]
    )
    targets[counts == 0] = _ROOT_STATE
    targets[arcs % n_labels == Block.END] = targets[unigram_slice][Block.END]
    has_arc = counts > 0
    has_arc[unigram_slice] = True
    return BackoffAutomaton(
        arcs=pd.Index(arcs[has_arc]),
        arc_targets=targets[has_arc],
        arc_weights=np.log10(probabilities[has_arc]),
        failure_targets=backoff_states[:n_states],
        failure_weights=np.log10(backoff_mass / total_mass),
        n_labels=n_labels,
        memory=len(higher_order_counts),
    )
