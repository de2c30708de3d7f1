"""Multiclass Naive Bayes model stored as a sparse matrix for partition-local scoring.

Scoring with joins would shuffle one row per document and label. A model small enough to broadcast
needs no shuffle. For larger models, each document block receives the rows for its terms in batches.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mailwinnow.models.term_blocks import Block
from mailwinnow.operators.evaluation import SCORE_MARGIN

# Approximate number of scores or products a task holds at a time (at least one per label).
CELLS_AT_ONCE = 2**20


class LabelMatrix(NamedTuple):
    """Term-by-label matrix in CSR format: `offsets` delimits each term's `labels` and `boosts`.

    A term's log likelihood under a label is the label's `unseen` value plus its boost, if any.
    """

    terms: pa.Array
    idf: np.ndarray
    offsets: np.ndarray
    labels: np.ndarray
    boosts: np.ndarray
    priors: np.ndarray
    unseen: np.ndarray

    @classmethod
    def of(
        cls, vocabulary: pa.Table, labels: pa.Table, pairs: pa.Table
    ) -> "LabelMatrix":
        """Build the matrix from `vocabulary` (`term`, `idf`) and the label and pair tables.

        `labels` has `label_index`, `prior`, `unseen`; `pairs` has `term`, `label_index`, `boost`.
        """
        terms = vocabulary["term"].combine_chunks()
        labels = labels.sort_by("label_index")
        term_indices = pc.index_in(pairs["term"], terms).to_numpy()
        order = np.argsort(term_indices)
        return cls(
            terms,
            vocabulary["idf"].to_numpy(),
            np.searchsorted(term_indices[order], np.arange(len(terms) + 1)),
            pairs["label_index"].to_numpy()[order].astype(np.int32),
            pairs["boost"].to_numpy()[order],
            labels["prior"].to_numpy(),
            labels["unseen"].to_numpy(),
        )

    def decide(self, bags: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's predicted label index and probability. Ties go to the lowest index."""
        predictions = np.zeros(len(bags), np.int64)
        probabilities = np.zeros(len(bags))
        rows, terms, weights = self._vectors(bags)
        for chunk in _parts(np.full(len(bags), len(self.priors)), CELLS_AT_ONCE):
            span = slice(*rows.searchsorted([chunk.start, chunk.stop]))
            n_rows = chunk.stop - chunk.start
            scores = self._scores(
                n_rows, rows[span] - chunk.start, terms[span], weights[span]
            )
            predictions[chunk], probabilities[chunk] = _argmax_with_probability(scores)
        return predictions, probabilities

    def _scores(
        self, n_rows: int, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return a score matrix with one row per vector and one column per label."""
        scores = self.priors + np.outer(np.bincount(rows, weights, n_rows), self.unseen)
        _add_boosts(
            scores, (rows, terms, weights), self.offsets, self.labels, self.boosts
        )
        return scores

    def _vectors(self, bags: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bag index, term index and normalised TF-IDF weight of each known term."""
        counts = bags.flatten()
        term_indices = pc.index_in(counts.field("term"), self.terms)
        is_known = term_indices.is_valid()
        terms = term_indices.drop_null().to_numpy()
        rows = pc.list_parent_indices(bags).filter(is_known).to_numpy()
        raw_weights = (
            counts.field("n_occurrences").filter(is_known).to_numpy() * self.idf[terms]
        )
        return (
            rows,
            terms,
            raw_weights / np.sqrt(np.bincount(rows, raw_weights * raw_weights))[rows],
        )


def predict_block(
    priors: np.ndarray, unseen: np.ndarray, block: Block, tables: Iterator[pa.Table]
) -> tuple[np.ndarray, np.ndarray]:
    """Predict like `LabelMatrix.decide`, using tables of `place`, `label_index` and `boost`.

    Each term has one row with a negative label index, which stores its IDF in `boost`.
    """
    n_rows = len(block.documents)
    scores, (weight_sums, squared_norms) = np.zeros((n_rows, len(priors))), np.zeros(
        (2, n_rows)
    )
    for table in tables:
        term_indices, labels, boosts = (
            table[name].to_numpy() for name in ("place", "label_index", "boost")
        )
        is_pair = labels >= 0
        rows, terms, counts = block.entries(term_indices[~is_pair])
        raw_weights = counts * boosts[~is_pair][terms]
        offsets = np.append(
            term_indices[is_pair].searchsorted(term_indices[~is_pair]), is_pair.sum()
        )
        _add_boosts(
            scores,
            (rows, terms, raw_weights),
            offsets,
            labels[is_pair],
            boosts[is_pair],
        )
        weight_sums += block.per_document(rows, raw_weights)
        squared_norms += block.per_document(rows, raw_weights * raw_weights)
    norms = np.sqrt(np.where(squared_norms, squared_norms, 1))
    predictions = np.zeros(n_rows, np.int64)
    probabilities = np.zeros(n_rows)
    for chunk in _parts(np.full(n_rows, len(priors)), CELLS_AT_ONCE):
        log_likelihoods = (
            scores[chunk] + np.outer(weight_sums[chunk], unseen)
        ) / norms[chunk, None]
        predictions[chunk], probabilities[chunk] = _argmax_with_probability(
            priors + log_likelihoods
        )
    return predictions, probabilities


def _add_boosts(
    scores: np.ndarray,
    entries: tuple,
    offsets: np.ndarray,
    labels: np.ndarray,
    boosts: np.ndarray,
) -> None:
    """Add the weighted per-label boosts of `entries` (rows, terms, weights) to `scores` in place."""
    rows, terms, weights = entries
    starts = offsets[terms]
    sizes = offsets[terms + 1] - offsets[terms]
    for chunk in _parts(sizes, CELLS_AT_ONCE):
        n = sizes[chunk]
        pair_indices = np.arange(n.sum()) + np.repeat(
            starts[chunk] - (np.cumsum(n) - n), n
        )
        flat_indices = (
            np.repeat(rows[chunk] * np.intp(scores.shape[1]), n) + labels[pair_indices]
        )
        np.add.at(
            scores.ravel(),
            flat_indices,
            np.repeat(weights[chunk], n) * boosts[pair_indices],
        )


def _argmax_with_probability(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    score_gaps = scores.max(1, keepdims=True) - scores
    predictions = (score_gaps <= SCORE_MARGIN).argmax(1)
    exp_scores = np.exp(-score_gaps)
    return predictions, exp_scores[
        np.arange(len(exp_scores)), predictions
    ] / exp_scores.sum(1)


def _parts(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return consecutive slices of `sizes` that each sum to approximately `target_size`."""
    ends = np.searchsorted(
        np.cumsum(sizes), np.arange(target_size, sizes.sum(), target_size)
    )
    return (slice(*bounds) for bounds in pairwise(np.unique([0, *ends, len(sizes)])))
