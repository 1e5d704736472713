"""Fixed-width feature maps for polynomial kernels, using TensorSketch (Pham and Pagh, 2013).

A power of a dot product is the dot product of tensor powers. A count sketch of a tensor power is
the convolution of count sketches of the vector itself, which an FFT turns into a product.

Embeddings share a dominant direction, which would use up most of a plain sketch's accuracy. Each
vector is therefore split into its projection ``h`` onto that axis and the residual ``r``, and the
kernel is expanded as ``(h h' + r . r') ** degree``. The terms of order 0 and 1 in ``r . r'`` have
low-dimensional exact features. Only the higher-order terms are sketched.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np

SKETCH_WIDTH = 4096
CALIBRATION_ROWS = 256

_ROWS_AT_ONCE, _BULK_ROWS = 64, 32
# NumPy's FFT processes rows in groups of up to this size and may round leftover rows differently.
_FFT_LANES = 16


@lru_cache(maxsize=32)
def _bucket_and_sign_hashes(
    n_inputs: int, width: int, factor: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each input's bucket and sign. Saved models rely on this RNG, which NumPy has frozen."""
    rng = np.random.RandomState(factor)
    permutations = [rng.permutation(width) for _ in range(0, n_inputs, width)]
    return np.concatenate(permutations)[:n_inputs], rng.choice(
        np.int8([-1, 1]), n_inputs
    )


@lru_cache(maxsize=32)
def _flat_bucket_indices(n_inputs: int, width: int, factor: int) -> np.ndarray:
    """Return flat indices of the first ``width`` inputs in ``_ROWS_AT_ONCE`` count sketches."""
    return (
        _bucket_and_sign_hashes(n_inputs, width, factor)[0][:width]
        + width * np.arange(_ROWS_AT_ONCE)[:, None]
    )


def _spectrum(x: np.ndarray, width: int, factor: int) -> np.ndarray:
    """Return the Fourier transform of each row's count sketch, without the constant term."""
    buckets, signs = _bucket_and_sign_hashes(x.shape[1], width, factor)
    n = len(x)
    signed = x * signs
    counts = np.zeros((n + -n % _FFT_LANES, width), x.dtype)
    # NumPy scatters several times faster with flat indices than with column indices.
    counts.ravel()[_flat_bucket_indices(x.shape[1], width, factor)[:n].ravel()] = (
        signed[:, :width].ravel()
    )
    for start in range(width, len(buckets), width):
        counts[:n, buckets[start : start + width]] += signed[:, start : start + width]
    return np.fft.rfft(counts, norm="ortho")[:n, 1:] * math.sqrt(width)


@lru_cache(maxsize=32)
def _spectrum_matrix(n_inputs: int, width: int, factor: int) -> np.ndarray:
    return (
        _spectrum(np.eye(n_inputs), width, factor).astype(np.complex64).view(np.float32)
    )


def _fast_spectrum(x: np.ndarray, width: int, factor: int) -> np.ndarray:
    """Compute ``_spectrum`` in float32. It is linear, so narrow inputs use a matmul, not an FFT."""
    if x.shape[1] > _ROWS_AT_ONCE:
        return _spectrum(x, width, factor)
    return (x @ _spectrum_matrix(x.shape[1], width, factor)).view(np.complex64)


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("nd,nd->n", rows, rows)[:, None]


@dataclass(frozen=True)
class TensorSketch:
    """Features whose dot products approximate ``(x . y) ** degree``, split along a unit ``axis``.

    A model can overfit the noise in a sketch, so sketched dot products are scaled by ``share``, the
    shrinkage factor that best matches the true values. ``remainder`` returns the resulting deficit
    on the kernel's diagonal, which a solver adds back to keep the diagonal exact.
    """

    degree: int
    width: int
    axis: np.ndarray
    share: float = 1.0

    def __post_init__(self) -> None:
        if self.degree < 2 or self.width < 2 or self.width % 2:
            raise ValueError(
                "a sketch needs a degree of at least 2 and a positive, even width"
            )

    @classmethod
    def calibrated(
        cls, sample: np.ndarray, degree: int, width: int = SKETCH_WIDTH
    ) -> TensorSketch:
        """Estimate ``axis`` and ``share`` from a ``sample`` of inputs, which is not retained."""
        sample = np.unique(sample, axis=0)
        mean = sample.mean(axis=0)
        sketch = cls(degree, width, mean / (np.linalg.norm(mean) or 1))
        exact, sketched = np.split(sketch(sample), [-width], axis=1)
        pairs = np.triu_indices(len(sample), 1)
        target = ((sample @ sample.T) ** degree - exact @ exact.T)[pairs]
        approx = (sketched @ sketched.T)[pairs]
        shrinkage = target @ approx / (approx @ approx) if approx.any() else 1
        return replace(sketch, share=float(np.clip(shrinkage, 0, 1)))

    @property
    def n_features(self) -> int:
        return 1 + len(self.axis) + self.width

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """Return each row's features in the input dtype. Results do not depend on batching."""
        features = np.empty((len(x), self.n_features), x.dtype)
        for start in range(0, len(x), _ROWS_AT_ONCE):
            batch = slice(start, start + _ROWS_AT_ONCE)
            projection, residual = self._split(x[batch])
            exact = self._weight(projection, 0), self._weight(projection, 1) * residual
            np.concatenate(
                [*exact, self._sketched(projection, residual)],
                axis=1,
                out=features[batch],
            )
        return features

    def in_bulk(self, x: np.ndarray) -> np.ndarray:
        """Compute the same features faster in float32. Rounding may depend on batching."""
        projection, residual = self._split(x.astype(np.float32))
        weights = [self._weight(projection, power) for power in range(self.degree)]
        features = np.empty((len(x), self.n_features), np.float32)
        np.concatenate(
            [weights[0], weights[1] * residual], axis=1, out=features[:, : -self.width]
        )
        target_sq = self.share * self._higher_terms(projection, residual)
        for start in range(0, len(x), _BULK_ROWS):
            batch = slice(start, start + _BULK_ROWS)
            total = _fast_spectrum(residual[batch], self.width, self.degree)
            for power in range(self.degree - 1, 0, -1):
                if power > 1:
                    total += weights[power][batch].astype(np.complex64)
                total *= _fast_spectrum(residual[batch], self.width, power)
            total = total.view(np.float32)
            norm_sq = np.vecdot(total, total)[:, None]
            scale = np.sqrt(
                np.divide(
                    target_sq[batch],
                    norm_sq,
                    out=np.zeros_like(norm_sq),
                    where=norm_sq > 0,
                )
            )
            np.multiply(total, scale, out=features[batch, -self.width :])
        return features

    def exact_terms(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact order-0 and order-1 features, which precede the sketched ones."""
        projection, residual = self._split(x)
        residual *= self._weight(projection, 1)
        return self._weight(projection, 0), residual

    def remainder(self, x: np.ndarray) -> np.ndarray:
        """Return each row's kernel value with itself minus the squared norm of its features."""
        return (1 - self.share) * self._higher_terms(*self._split(x))[:, 0]

    def _split(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        axis = self.axis.astype(x.dtype)
        projection = np.einsum("nd,d->n", x, axis)[:, None]
        return projection, x - projection * axis

    def _weight(self, projection: np.ndarray, power: int) -> np.ndarray:
        return math.sqrt(math.comb(self.degree, power)) * projection ** (
            self.degree - power
        )

    def _higher_terms(self, projection: np.ndarray, residual: np.ndarray) -> np.ndarray:
        norm_sq = _squared_norms(residual)
        powers = range(2, self.degree + 1)
        return sum(
            self._weight(projection, power) ** 2 * norm_sq**power for power in powers
        )

    def _sketched(self, projection: np.ndarray, residual: np.ndarray) -> np.ndarray:
        """Sum all higher-order terms into one rescaled sketch. Dot products need no inverse FFT."""
        product = _spectrum(residual, self.width, 1)
        total = 0
        for power in range(2, self.degree + 1):
            product *= _spectrum(residual, self.width, power)
            total = total + self._weight(projection, power) * product.view(
                residual.dtype
            )
        norm_sq = _squared_norms(total)
        target_sq = self.share * self._higher_terms(projection, residual)
        return total * np.sqrt(
            np.divide(target_sq, norm_sq, out=np.zeros_like(norm_sq), where=norm_sq > 0)
        )
