"""Batched inference for a linear-chain conditional random field (CRF).

Score matrices have shape (n_tags, n_tokens). Tokens are packed in time-major order: the first
token of every sequence, longest sequence first, then every second token, and so on. Each time step
is then one vectorised NumPy operation. `transitions[a, b]` scores the transition from tag a to tag
b, and every sequence starts with an implicit transition from tag 0.
"""

from itertools import pairwise

import numpy as np

from mailwinnow.llm.support.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
)

# Minimum chunk size in tokens and maximum number of chunks when decoding a long sequence.
LANE_TOKENS, MAX_LANES = 128, 256


class SequenceLayout:
    """Time-major layout of sequences. `tokens` maps each column to its original token index."""

    def __init__(self, lengths: np.ndarray):
        batch_sizes = np.cumsum(np.bincount(lengths, minlength=2)[:0:-1])[::-1]
        starts = lengths_to_offsets(lengths)[np.argsort(-lengths, kind="stable")]
        self.tokens = starts[ranges(0, batch_sizes)] + lengths_to_segment_ids(
            batch_sizes
        )
        steps = [
            slice(*bounds)
            for bounds in pairwise(lengths_to_offsets(batch_sizes).tolist())
        ]
        self.first = steps[0]
        # Column slices for each (previous, current) step, excluding sequences that have ended.
        self.links = [
            (slice(prev.start, prev.start + step.stop - step.start), step)
            for prev, step in pairwise(steps)
        ]

    def expectations(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token tag marginals and expected transition counts with forward-backward."""
        exp_scores = np.exp(scores - scores.max(axis=0))
        exp_transitions = np.exp(transitions)
        forward = exp_scores.copy()
        backward = np.ones_like(exp_scores)
        forward[:, self.first] *= exp_transitions[0][:, None]
        scale = forward.sum(axis=0)
        forward[:, self.first] /= scale[self.first]
        for prev, step in self.links:
            forward[:, step] *= exp_transitions.T @ forward[:, prev]
            scale[step] = forward[:, step].sum(axis=0)
            forward[:, step] /= scale[step]
        expected_counts = np.zeros_like(exp_transitions)
        for prev, step in reversed(self.links):
            weighted_backward = exp_scores[:, step] * backward[:, step] / scale[step]
            backward[:, prev] = exp_transitions @ weighted_backward
            expected_counts += exp_transitions * (
                forward[:, prev] @ weighted_backward.T
            )
        marginals = forward * backward
        expected_counts[0] += marginals[:, self.first].sum(axis=1)
        return marginals, expected_counts

    def transition_counts(self, tags: np.ndarray, n_tags: int) -> np.ndarray:
        """Count the transitions between each pair of tags in the given paths."""
        prev_tags = np.zeros_like(tags)
        for prev, step in self.links:
            prev_tags[step] = tags[prev]
        return np.bincount(prev_tags * n_tags + tags, minlength=n_tags**2).reshape(
            n_tags, n_tags
        )


class ChunkedSequenceLayout:
    """Sequence layout that splits long sequences into chunks for parallel decoding.

    Each chunk is first decoded independently. A fix-up pass then recomputes values from each chunk
    boundary until they stop changing, which happens quickly because best paths converge (Maleki et
    al., 2014). The result is identical to decoding without chunking. `tokens` maps each column to
    its original token index.
    """

    def __init__(self, lengths: np.ndarray, chunk_size: int = LANE_TOKENS):
        positions = ranges(0, lengths)
        sizes = np.maximum(chunk_size, -(-lengths // MAX_LANES))
        chunk_starts = np.flatnonzero(positions % np.repeat(sizes, lengths) == 0)
        self._chains = SequenceLayout(np.diff(chunk_starts, append=len(positions)))
        self.tokens = self._chains.tokens
        self._columns = np.empty_like(self.tokens)
        self._columns[self.tokens] = np.arange(len(positions))
        self._follows = np.append(positions > 0, False)
        self._seams = chunk_starts[self._follows[chunk_starts]]

    def viterbi(self, scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Return the tags of the highest-scoring path through each sequence.

        Ties are broken by the smallest tag, comparing from the end of the sequence.
        """
        return self._trace_back(self._best_scores(scores, transitions), transitions)

    def _best_scores(self, scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Return the best path score per tag and token, shifted so each token's maximum is 0."""

        def normalise(totals: np.ndarray) -> np.ndarray:
            return totals - totals.max(axis=0)

        def forward_step(
            prev: slice | np.ndarray, step: slice | np.ndarray
        ) -> np.ndarray:
            best_incoming = (best[:, prev][:, None] + transitions[:, :, None]).max(
                axis=0
            )
            return normalise(scores[:, step] + best_incoming)

        best = np.empty_like(scores)
        first = self._chains.first
        best[:, first] = normalise(scores[:, first] + transitions[0][:, None])
        for prev, step in self._chains.links:
            best[:, step] = forward_step(prev, step)
        frontier = self._seams
        while len(frontier):
            step = self._columns[frontier]
            recomputed = forward_step(self._columns[frontier - 1], step)
            changed = (recomputed != best[:, step]).any(axis=0)
            best[:, step] = recomputed
            frontier = frontier[changed & self._follows[frontier + 1]] + 1
        return best

    def _trace_back(self, best: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        def backtrack_step(
            step: slice | np.ndarray, prev: slice | np.ndarray
        ) -> np.ndarray:
            return (best[:, prev] + transitions[:, tags[step]]).argmax(axis=0)

        tags = best.argmax(axis=0)
        for prev, step in reversed(self._chains.links):
            tags[prev] = backtrack_step(step, prev)
        frontier = self._seams
        while len(frontier):
            prev = self._columns[frontier - 1]
            recomputed = backtrack_step(self._columns[frontier], prev)
            changed = recomputed != tags[prev]
            tags[prev] = recomputed
            frontier = frontier[changed & self._follows[frontier - 1]] - 1
        return tags
