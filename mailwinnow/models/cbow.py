"""The word2vec training loop: CBOW with negative sampling over one shard.

See Mikolov et al., "Distributed Representations of Words and Phrases and their Compositionality"
(2013). Neighbouring words share their negative samples, as in Ji et al., "Parallelizing Word2Vec
in Shared and Distributed Memory" (2016), which turns the updates into small matrix products.
"""

from dataclasses import dataclass

import numpy as np
from numpy.random import Generator

_SPAN = 32
_SPANS_PER_STEP = 16
_SHARED_NEGATIVES = 16
_MAX_UPDATE_NORM = 0.5


@dataclass
class Cbow:
    """CBOW training state, with one row per word.

    `vectors` holds the input embeddings, `targets` the output embeddings and `noise` the negative
    sampling weights.
    """

    vectors: np.ndarray
    targets: np.ndarray
    noise: np.ndarray
    window: int
    negatives: int

    def train(
        self,
        word_ids: np.ndarray,
        sentence_ids: np.ndarray,
        learning_rates: tuple,
        rng: Generator,
    ) -> None:
        """Train for one pass over the tokens, each given by its word's row index and sentence id.

        The learning rate decays linearly from the first value in `learning_rates` to the second.
        """
        window = self.window
        cumulative_noise = np.cumsum(self.noise)
        offsets = np.arange(-window, _SPAN + window)
        distance = np.abs(offsets - np.arange(_SPAN)[:, None])
        span_starts = rng.permutation(np.arange(0, len(word_ids), _SPAN))
        for batch_start in range(0, len(span_starts), _SPANS_PER_STEP):
            positions = (
                span_starts[batch_start : batch_start + _SPANS_PER_STEP, None] + offsets
            )
            clipped_positions = positions.clip(0, len(word_ids) - 1)
            span_sentences = np.where(
                positions == clipped_positions, sentence_ids[clipped_positions], -1
            )
            centre_sentences = span_sentences[:, window:-window, None]
            in_window = distance <= rng.integers(1, window + 1, centre_sentences.shape)
            is_context = (
                in_window
                & (distance > 0)
                & (centre_sentences == span_sentences[:, None])
            )
            draws = (
                rng.random((len(positions), _SHARED_NEGATIVES)) * cumulative_noise[-1]
            )
            self._step(
                word_ids[clipped_positions],
                (is_context & (centre_sentences >= 0)).astype(np.float32),
                np.searchsorted(cumulative_noise, draws),
                np.float32(
                    np.interp(batch_start, (0, len(span_starts)), learning_rates)
                ),
            )

    def _step(
        self,
        spans: np.ndarray,
        context_mask: np.ndarray,
        negative_ids: np.ndarray,
        learning_rate: float,
    ) -> None:
        """Take one SGD step to tell centre words from negatives, given the mean context vector."""
        centre_ids = spans[:, self.window : -self.window]
        context_mean = (
            context_mask
            @ self.vectors[spans]
            / np.maximum(context_mask.sum(2, keepdims=True), 1)
        )
        pos_vectors = self.targets[centre_ids]
        neg_vectors = self.targets[negative_ids]
        pos_grad = (
            learning_rate
            * _sigmoid(-np.einsum("ijk,ijk->ij", context_mean, pos_vectors))[..., None]
        )
        neg_grad = (
            -learning_rate
            * self.negatives
            / _SHARED_NEGATIVES
            * _sigmoid(context_mean @ neg_vectors.mT)
        )
        _apply_clipped_updates(
            self.vectors,
            spans,
            context_mask.mT @ (pos_grad * pos_vectors + neg_grad @ neg_vectors),
        )
        _apply_clipped_updates(
            self.targets,
            np.hstack([centre_ids, negative_ids]),
            np.hstack([pos_grad * context_mean, neg_grad.mT @ context_mean]),
        )


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _apply_clipped_updates(
    matrix: np.ndarray, rows: np.ndarray, updates: np.ndarray
) -> None:
    """Apply each row's summed update, clipping its norm so frequent words do not diverge."""
    dim = matrix.shape[1]
    updates = updates.reshape(-1, dim)
    unique_rows, first_indices, inverse = np.unique(
        rows.ravel(), return_index=True, return_inverse=True
    )
    totals = updates[first_indices]
    duplicates = np.flatnonzero(first_indices[inverse] != np.arange(len(inverse)))
    flat_indices = inverse[duplicates, None] * dim + np.arange(dim)
    np.add.at(totals.ravel(), flat_indices.ravel(), updates[duplicates].ravel())
    norms = np.sqrt(np.einsum("ij,ij->i", totals, totals))[:, None]
    matrix[unique_rows] += totals * (
        _MAX_UPDATE_NORM / np.maximum(norms, _MAX_UPDATE_NORM)
    )
