"""Leading principal axes of thousands of features, via subspace iteration (Halko et al., 2011).

The axes are only used to precondition a solver, so approximation error does not affect its solution.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from dataclasses import dataclass

import numpy as np

N_AXES = 512

Matrices = dict[Hashable, np.ndarray]


@dataclass(frozen=True)
class LowRankCorrelation:
    """A low-rank approximation of a correlation matrix.

    ``vectors`` and ``values`` are the leading eigenpairs; ``rest`` is the mean remaining eigenvalue.
    """

    vectors: np.ndarray
    values: np.ndarray
    rest: float

    def solver(self, hessian_diag: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        """Return a preconditioner approximating ``inv(I + covariance)``, given that sum's diagonal."""
        cov_fraction = (1 - 1 / hessian_diag).astype(np.float32)
        scale = np.sqrt(hessian_diag)
        axis_curvature = 1 + (self.values - 1) * np.einsum(
            "d,dk,dk->k", cov_fraction, self.vectors, self.vectors
        )
        residual_curvature = 1 + (self.rest - 1) * float(cov_fraction.mean())
        correction = (
            1 / np.maximum(axis_curvature, residual_curvature) - 1 / residual_curvature
        ).astype(np.float32)

        def solve(gradient: np.ndarray) -> np.ndarray:
            scaled = gradient / scale
            low_rank_term = self.vectors @ (
                correction * (scaled.astype(np.float32) @ self.vectors)
            )
            return (scaled / residual_curvature + low_rank_term) / scale

        return solve


@dataclass(frozen=True)
class PrincipalAxes:
    """All principal axes of a covariance matrix, with their explained variance ratios (``shares``).

    Models are optimised in this basis, so that many can be rotated in one matrix multiplication.
    """

    vectors: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, covariance: np.ndarray, variance: np.ndarray) -> PrincipalAxes:
        """Build from a sample's ``covariance``, flooring its diagonal at the full-data ``variance``."""
        np.fill_diagonal(covariance, np.maximum(covariance.diagonal(), variance))
        values, vectors = np.linalg.eigh(covariance)
        return cls(vectors.astype(np.float32), values.clip(0) / (values.sum() or 1))

    def solver(self, hessian_diag: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        """Return a preconditioner that applies ``inv(I + c * covariance)`` in the principal basis,
        given that sum's diagonal in feature space."""
        axis_curvature = 1 + (hessian_diag - 1).sum() * self.shares
        return lambda gradient: gradient / axis_curvature

    def onto(self, rows: np.ndarray) -> np.ndarray:
        """Project vectors from feature space onto the principal axes."""
        return (rows.astype(np.float32) @ self.vectors).astype(float)

    def back(self, rows: np.ndarray) -> np.ndarray:
        """Map vectors back to feature space; the inverse of ``onto``."""
        return (rows.astype(np.float32) @ self.vectors.T).astype(float)


def _orthonormalise(
    columns: np.ndarray, gram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormalise ``columns`` given their Gram matrix, and return its retained eigenvalues too."""
    values, vectors = np.linalg.eigh(gram)
    is_significant = values > 1e-6 * values.max(initial=0)
    return (
        columns @ (vectors[:, is_significant] / np.sqrt(values[is_significant])),
        values[is_significant],
    )


def compute_leading_axes(
    matmul: Callable[[Matrices], Matrices], widths: dict[Hashable, int]
) -> dict[Hashable, LowRankCorrelation]:
    """Estimate the leading axes of several correlation matrices with two batched ``matmul`` calls."""
    rng = np.random.default_rng(0)
    probes = {key: rng.normal(size=(n, min(n, N_AXES))) for key, n in widths.items()}
    probes = {
        key: np.linalg.qr(sketch.astype(float)).Q
        for key, sketch in matmul(probes).items()
    }
    approximations = {}
    for key, sketch in matmul(probes).items():
        factor, _ = _orthonormalise(sketch, probes[key].T @ sketch)
        vectors, values = _orthonormalise(factor, factor.T @ factor)
        residual_mean = (widths[key] - values.sum()) / max(widths[key] - len(values), 1)
        approximations[key] = LowRankCorrelation(
            vectors.astype(np.float32), values, max(residual_mean, 0.02)
        )
    return approximations
