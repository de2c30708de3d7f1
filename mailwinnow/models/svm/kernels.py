"""Explicit feature maps that approximate a kernel without pairwise comparisons of emails.

Two unrelated texts are nearly orthogonal, and in that regime a kernel acts as a linear function
plus a diagonal (El Karoui, "The spectrum of kernel random matrices", 2010). Landmarks alone capture
neither, so the kernel is decomposed into three parts:

- a linear part, which keeps every term and stays sparse;
- Nystroem features (Williams and Seeger, 2001) over a chosen number of landmarks, which cover the
  class means and the most frequent texts, where the kernel is highly nonlinear;
- the diagonal residual, which acts as a feature private to each distinct text.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from mailwinnow.models.svm.landmarks import N_MEANS

KERNELS = ("linear", "rbf", "poly")

# Landmark pairs above this cosine are near-duplicates and say nothing about the linear regime.
_UNRELATED_COSINE = 0.5

# Gives landmarks a small diagonal residual too, without which the solver needs far more passes.
_RIDGE = 0.25


class KernelFeatures(NamedTuple):
    """The mapped features of a set of rows for one kernel."""

    scale: np.ndarray
    """The scale factor for each row's sparse entries."""
    dense: np.ndarray
    """Additional dense features. The last one is the constant 1 for the intercept."""
    private: np.ndarray
    """The squared norm of each row's private feature (its diagonal residual)."""


@dataclass(frozen=True)
class KernelMap:
    """A kernel with its approximation parameters, fitted on the landmarks."""

    kernel: str
    gamma: float
    slope: float
    whitening: np.ndarray

    @classmethod
    def fit(
        cls, kernel: str, gamma: float, gram: np.ndarray, tolerance: float
    ) -> "KernelMap":
        """Whiten the landmarks' kernel matrix, dropping eigenvalues below `tolerance`."""
        sq_norms = np.diag(gram)
        matrix = _nonlinear_component(kernel, gamma, gram, sq_norms, sq_norms)
        eigenvalues, eigenvectors = np.linalg.eigh(matrix)
        mask = eigenvalues > max(tolerance, 1e-8 * eigenvalues.max(initial=0), 1e-13)
        text_slice = np.s_[:-N_MEANS, :-N_MEANS]
        slope = (
            _linear_slope(gram[text_slice], matrix[text_slice])
            if kernel == "poly"
            else 0.0
        )
        ridge = _RIDGE * eigenvalues.sum() / max(len(eigenvalues), 1)
        return cls(
            kernel,
            gamma,
            slope,
            eigenvectors[:, mask] / np.sqrt(eigenvalues[mask] + ridge),
        )


def compute_kernel_features(
    products: np.ndarray,
    sq_norms: np.ndarray,
    landmark_sq_norms: np.ndarray,
    maps: list[KernelMap],
) -> list[KernelFeatures]:
    """Compute each kernel's features from the rows' landmark dot products and squared norms."""
    ones = np.ones_like(sq_norms)

    def apply_map(fitted: KernelMap) -> KernelFeatures:
        gamma = fitted.gamma
        nonlinear = _nonlinear_component(
            fitted.kernel, gamma, products, sq_norms, landmark_sq_norms
        )
        dense = nonlinear @ fitted.whitening
        if fitted.kernel == "rbf":
            envelope = np.exp(-gamma * sq_norms)
            # The constant term of the series, minus the offset that the free intercept absorbs.
            constant = envelope - np.exp(-gamma * landmark_sq_norms.max(initial=0))
            dense = np.column_stack([dense, constant])
            diagonal = 1 - envelope**2 + constant**2
            scale = np.sqrt(2 * gamma) * envelope
        elif fitted.kernel == "poly":
            diagonal = (gamma * sq_norms) ** 3
            explained = np.divide(
                (dense**2).sum(1), diagonal, out=ones.copy(), where=diagonal > 0
            )
            scale = np.sqrt(fitted.slope * np.maximum(1 - explained, 0))
        else:
            diagonal, scale = sq_norms, ones
        residual = np.maximum(diagonal - scale**2 * sq_norms - (dense**2).sum(1), 0)
        return KernelFeatures(scale, np.column_stack([dense, ones]), residual)

    return [apply_map(fitted) for fitted in maps]


def _nonlinear_component(
    kernel: str,
    gamma: float,
    products: np.ndarray,
    x_sq_norms: np.ndarray,
    y_sq_norms: np.ndarray,
) -> np.ndarray:
    """Evaluate a kernel without the constant and linear terms of its series in the dot product."""
    if kernel == "poly":
        return (gamma * products) ** 3
    if kernel == "rbf":
        norm_term = gamma * (x_sq_norms[:, None] + y_sq_norms)
        linear = 2 * gamma * products
        return np.exp(np.minimum(linear - norm_term, 0)) - np.exp(-norm_term) * (
            1 + linear
        )
    return np.zeros_like(products)


def _linear_slope(gram: np.ndarray, kernel_matrix: np.ndarray) -> float:
    """Fit a least-squares slope over unrelated pairs, since the cubic kernel has no linear term."""
    norms = np.sqrt(np.diag(gram))
    unrelated = np.abs(gram) < _UNRELATED_COSINE * np.outer(norms, norms)
    x, y = gram[unrelated], kernel_matrix[unrelated]
    if len(x) == 0 or x.std() < 1e-9:
        return 0.0
    return max(float(np.mean((x - x.mean()) * y) / x.var()), 0.0)
