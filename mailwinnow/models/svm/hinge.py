"""Dual coordinate ascent on one block of training rows: the local solve between two exchanges.

Each row has a dual variable, alpha. Given the extrapolated consensus weights and their inverse ADMM
penalties (`inv_rho`), a block updates its alphas over several epochs, in mini-batches of a few
hundred rows. Vectors hold the block's sparse features first and the dense features last.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from mailwinnow.models.svm.kernels import KernelFeatures
from mailwinnow.models.svm.sparse import SparseRows

MAX_EPOCHS = 6
_BATCH_ROWS = 384

# A block stops early once an epoch adds at most this fraction of its total gain in the pass.
_MIN_IMPROVEMENT = 0.02


class Problem(NamedTuple):
    """An index into the kernel maps, and the cost C of a margin violation."""

    kernel: int
    c: float


class Batch(NamedTuple):
    """A mini-batch of deduplicated training vectors.

    `signs` is each vector's majority label. `copies` counts its occurrences with that label, and
    `opposed`, which is at most `copies`, counts those with the opposite label.
    """

    features: np.ndarray
    rows: SparseRows
    lifted: list[KernelFeatures]
    fingerprints: np.ndarray
    signs: np.ndarray
    copies: np.ndarray
    opposed: np.ndarray


class Block(NamedTuple):
    """Mini-batches over `n_features` sparse features."""

    n_features: int
    batches: list[Batch]

    @classmethod
    def of(
        cls, rows: SparseRows, mapped: list[KernelFeatures], *fields: np.ndarray
    ) -> "Block":
        """Split rows with compact columns into batches. `fields` are the last fields of `Batch`."""
        batches = []
        for start, stop in pairwise(
            [*range(0, len(rows.sizes), _BATCH_ROWS), len(rows.sizes)]
        ):
            sliced = [
                KernelFeatures(*(arr[start:stop] for arr in features))
                for features in mapped
            ]
            entries = rows.between(start, stop).compact()
            batches.append(
                Batch(*entries, sliced, *(field[start:stop] for field in fields))
            )
        return cls(rows.columns.max(initial=-1) + 1, batches)

    def masses(self, problem: Problem) -> np.ndarray:
        """Estimate the curvature of the block's loss along each weight."""
        return self._masses(self._hinges(problem))

    def ascend(
        self,
        problem: Problem,
        alphas: list[np.ndarray] | None,
        consensus: np.ndarray,
        seed: int,
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return updated alphas, their contribution to the weights, and totals for `lower_bound`.

        `consensus` holds the weights to evaluate, the initial weights, and each weight's inverse
        penalty for a block of unit curvature.
        """
        evaluated, weights, inv_rho = consensus.astype(float)
        hinges = self._hinges(problem)
        inv_rho /= np.sqrt(self._masses(hinges))
        alphas = list(alphas or (np.zeros(len(batch.signs)) for batch in self.batches))
        gram_diags = [hinge.row_gives(inv_rho) for hinge in hinges]
        rng, gains = np.random.default_rng(seed), []
        while len(gains) < MAX_EPOCHS and not (
            gains and gains[-1] <= _MIN_IMPROVEMENT * sum(gains)
        ):
            gains.append(0.0)
            for i in rng.permutation(len(hinges)):
                alphas[i], gain = hinges[i].step(
                    alphas[i], weights, inv_rho, gram_diags[i]
                )
                gains[-1] += gain
        dual_weights = np.zeros(len(weights))
        for hinge, batch_alphas in zip(hinges, alphas):
            dual_weights[hinge.places] += hinge.pull(batch_alphas)
        return (
            alphas,
            dual_weights,
            sum(h.totals(a, evaluated) for h, a in zip(hinges, alphas)),
        )

    def private_terms(self, problem: Problem, weights: np.ndarray) -> np.ndarray:
        """Return the contribution of each vector's private feature to its decision value."""
        return np.concatenate(
            [hinge.private_terms(weights) for hinge in self._hinges(problem)]
        )

    def fingerprints(self) -> np.ndarray:
        """Return the fingerprint of each vector."""
        return np.concatenate([batch.fingerprints for batch in self.batches])

    def _masses(self, hinges: list["_Hinges"]) -> np.ndarray:
        curvature = np.full(self.n_features + hinges[0].n_dense, 1e-30)
        for hinge in hinges:
            curvature[hinge.places] += hinge.masses()
        return curvature

    def _hinges(self, problem: Problem) -> list["_Hinges"]:
        return [_Hinges(batch, problem) for batch in self.batches]


class _Hinges:
    """The hinge losses of a batch for one problem.

    The loss of a row with margin violation u is the maximum of a*u - private*a^2/2 over alphas a in
    [0, c*copies]: the hinge loss with its private feature optimized out. Duplicates with the
    opposite label shift that range down, until the row satisfies their margin and their loss is 0.
    """

    def __init__(self, batch: Batch, problem: Problem):
        self._rows = batch.rows._replace(columns=batch.rows.columns.astype(np.intp))
        self._signs = batch.signs
        self._scale, dense, self._private = batch.lifted[problem.kernel]
        self._dense = dense.astype(float)
        self.n_dense = dense.shape[1]
        self._own = problem.c * batch.copies
        self._against = problem.c * batch.opposed
        self.places = np.append(batch.features, np.arange(-self.n_dense, 0))
        self._row_squares, self._dense_squares = self._rows.squared(), self._dense**2
        self._squared_lengths = self._scale**2 * self._rows.squared_lengths()
        self._squared_lengths += self._dense_squares[:, :-1].sum(1)

    def masses(self) -> np.ndarray:
        row_curvature = 1 / (1 / self._own + self._squared_lengths + self._private)
        sparse = self._row_squares.weighted_sum(row_curvature * self._scale**2)
        return np.append(sparse, row_curvature @ self._dense_squares)

    def row_gives(self, inv_rho: np.ndarray) -> np.ndarray:
        """Return the weighted Gram diagonal: the sensitivity of each row's margin to its alpha."""
        sparse = self._scale**2 * self._row_squares.dot(inv_rho.take(self.places))
        return sparse + self._dense_squares @ inv_rho[-self.n_dense :]

    def pull(self, alphas: np.ndarray) -> np.ndarray:
        signed = alphas * self._signs
        return np.append(
            self._rows.weighted_sum(signed * self._scale), signed @ self._dense
        )

    def step(
        self,
        alphas: np.ndarray,
        weights: np.ndarray,
        inv_rho: np.ndarray,
        gram_diag: np.ndarray,
    ) -> tuple[np.ndarray, float]:
        """Move each alpha towards its coordinate-wise optimum, with a joint line search.

        Updates `weights` in place. Returns the new alphas and the gain in the dual objective.
        """
        violations = self._shortfalls(weights)
        optimal = self._best_forces(violations + gram_diag * alphas, gram_diag)
        direction = optimal - alphas
        slope = direction @ (violations - self._private * alphas)
        slope += np.sum(self._opposition(optimal) - self._opposition(alphas))
        if slope <= 0:
            return alphas, 0.0
        dual_delta = self.pull(direction)
        weight_delta = inv_rho.take(self.places) * dual_delta
        curvature = dual_delta @ weight_delta + self._private @ direction**2
        step_size = slope / max(curvature, slope)
        weights[self.places] += step_size * weight_delta
        return alphas + step_size * direction, step_size * (
            slope - step_size * curvature / 2
        )

    def totals(self, alphas: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the primal loss at `weights`, the summed dual terms, and then per-class sums.

        The per-class sums cover the signed alphas for ham, then those for spam: their total
        magnitude, a bound on the norm of their weight contribution, and the residual of their dual
        terms after subtracting that contribution's dot product with `weights`.
        """
        violations = self._shortfalls(weights)
        optimal = self._best_forces(violations)
        loss = np.sum(self._worth(optimal) - optimal * (1 - violations))
        dual_terms = self._worth(alphas)
        signed = alphas * self._signs
        residual = (
            dual_terms
            - 2 * self._against
            - alphas * (1 - violations)
            + signed * weights[-1]
        )
        per_row = np.array(
            [abs(alphas), abs(alphas) * np.sqrt(self._squared_lengths), residual]
        )
        return np.array(
            [loss, dual_terms.sum(), *per_row @ (signed < 0), *per_row @ (signed > 0)]
        )

    def private_terms(self, weights: np.ndarray) -> np.ndarray:
        return (
            self._best_forces(self._shortfalls(weights)) * self._signs * self._private
        )

    def _shortfalls(self, weights: np.ndarray) -> np.ndarray:
        sparse = self._scale * self._rows.dot(weights.take(self.places))
        return 1 - self._signs * (sparse + self._dense @ weights[-self.n_dense :])

    def _best_forces(
        self, violations: np.ndarray, diag: np.ndarray | float = 1e-100
    ) -> np.ndarray:
        diag = diag + self._private
        net_cost = self._own - self._against
        excess = np.clip((violations - 2) / diag - net_cost, 0, self._against)
        return np.clip(violations / diag, -self._against, net_cost) + excess

    def _opposition(self, alphas: np.ndarray) -> np.ndarray:
        return 2 * np.minimum(self._against, self._own - alphas)

    def _worth(self, alphas: np.ndarray) -> np.ndarray:
        return alphas - self._private * alphas**2 / 2 + self._opposition(alphas)
