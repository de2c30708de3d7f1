"""Global weight updates across blocks, and the primal and dual bounds that certify convergence.

This is consensus ADMM (Boyd et al., 2011, section 7.2) with a penalty per feature and block. A
feature used by a single block has a low penalty and tracks that block's solution. A widely shared
feature has a high penalty, and its inverse is scaled per block so that the update stays stable even
if all blocks move the weight in the same direction.
"""

from typing import NamedTuple

import numpy as np

# ADMM penalty coefficients. They affect the number of passes, but not the stopping criterion.
_SHARED_FEATURE_PENALTY = 1.5
_LOCAL_FEATURE_PENALTY = 0.02


class Consensus(NamedTuple):
    """ADMM state for a subset of a fit's weights, with their penalty (`stiffness`) and last step."""

    penalised: np.ndarray | float
    stiffness: np.ndarray
    give: np.ndarray
    """A block's inverse penalty for each weight, times the square root of its curvature there."""
    lead: np.ndarray
    """The extrapolation factor of each weight, as a multiple of the last step."""
    weights: np.ndarray
    step: np.ndarray
    judged: np.ndarray
    """The weights at which the last pass evaluated the objective."""

    @classmethod
    def start(
        cls,
        c: float,
        curvature: np.ndarray,
        sqrt_sums: np.ndarray,
        ends_in_intercept: bool = False,
    ) -> "Consensus":
        """Initialize zero weights, given the sums of block curvatures and of their square roots."""
        shared = _SHARED_FEATURE_PENALTY * np.sqrt(
            c * np.maximum(sqrt_sums**2 - curvature, 0)
        )
        penalty = 1 + shared + _LOCAL_FEATURE_PENALTY * curvature
        zeros = np.zeros_like(curvature)
        penalised = (
            np.arange(len(curvature)) < len(curvature) - 1 if ends_in_intercept else 1.0
        )
        return cls(
            penalised, penalty, sqrt_sums / penalty, 1 / (1 + shared), *[zeros] * 3
        )

    def starting_from(self, converged: "Consensus") -> "Consensus":
        """Warm-start this fit from the weights of a converged fit with a lower C."""
        return self._replace(weights=converged.weights)

    def retired(self) -> "Consensus":
        """Keep only a converged fit's result. Use once no other fit needs it for a warm start."""
        return Consensus(self.penalised, *[np.zeros(0)] * 5, judged=self.judged)

    def offer(self) -> np.ndarray:
        """Stack the evaluation weights, initial weights and inverse penalty for `Block.ascend`."""
        return np.array([self._best_guess(), self.weights + self.step, self.give])

    def advance(self, dual_weights: np.ndarray) -> tuple["Consensus", np.ndarray]:
        """Take one consensus step, given the weights implied by all dual variables.

        Also returns the squared norms of the evaluated weights, of `dual_weights` and of their
        difference.
        """
        evaluated = self._best_guess()
        step = (dual_weights - self.penalised * self.weights) / (
            self.penalised + self.stiffness
        )
        sq = (
            self.penalised
            * np.array([evaluated, dual_weights, dual_weights - evaluated], float) ** 2
        )
        return self._replace(
            weights=self.weights + step, step=step, judged=evaluated
        ), sq.sum(1)

    def _best_guess(self) -> np.ndarray:
        return self.weights + self.lead * self.step


def objective(row_totals: np.ndarray, sq_norms: np.ndarray) -> float:
    """Return the primal objective at the evaluated weights."""
    return float(sq_norms[0] / 2 + row_totals[0])


def lower_bound(row_totals: np.ndarray, sq_norms: np.ndarray) -> float:
    """Return a lower bound on the primal objective, from the dual objective at a feasible point.

    With an unpenalised intercept, the dual variables of both classes must have equal sums. The
    larger side is therefore scaled down, and the worst-case cost of doing so is subtracted.
    """
    _, dual_norm, distance = np.sqrt(sq_norms)
    (min_sum, _, _), (max_sum, norm_bound, residual) = sorted(
        row_totals[2:].reshape(2, 3).tolist()
    )
    shrink = 1 - min_sum / max_sum if max_sum else 0.0
    correction = shrink * residual + shrink * norm_bound * (
        distance + shrink * norm_bound / 2
    )
    return float(row_totals[1] - dual_norm**2 / 2 - correction)
