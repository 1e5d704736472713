"""Polynomial kernel approximation with the Nystrom method (Williams and Seeger, 2001).

An exact kernel model needs the full pairwise kernel matrix. Here each essay is compared only with
a fixed number of landmark essays. All essays are still used in the fit, and the model is exact when
there are no more essays than landmarks. The landmarks capture the kernel's leading eigenvectors,
which is enough for a strongly regularised model on low-dimensional inputs. Other models use
``tensor_sketch``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from inkgrade.models.dataset import Basis


@dataclass(frozen=True)
class KernelBasis:
    """Feature map whose dot products approximate ``(x . y) ** degree`` on preprocessed inputs."""

    prepare: Basis
    landmarks: np.ndarray
    degree: int
    whitening: np.ndarray

    @classmethod
    def of(
        cls, landmark_inputs: np.ndarray, degree: int, preprocess: Basis
    ) -> KernelBasis:
        """Build the basis from all non-negligible eigenpairs of the landmark kernel matrix."""
        landmarks = preprocess(landmark_inputs)
        eigvals, eigvecs = np.linalg.eigh((landmarks @ landmarks.T) ** degree)
        nonzero = np.flatnonzero(eigvals > 1e-10 * eigvals.max())
        return cls(
            preprocess,
            landmarks,
            degree,
            eigvecs[:, nonzero] / np.sqrt(eigvals[nonzero]),
        )

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return (self.prepare(x) @ self.landmarks.T) ** self.degree @ self.whitening
