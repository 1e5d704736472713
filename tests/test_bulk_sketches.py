"""Test that the bulk tensor sketch used by solvers produces the same features as scoring."""

import numpy as np
import pytest

from inkgrade.models.tensor_sketch import TensorSketch


def _random_unit_vectors(n: int, width: int) -> np.ndarray:
    x = 0.3 + np.random.default_rng(0).normal(size=(n, width))
    return x / np.linalg.norm(x, axis=1, keepdims=True)


@pytest.mark.parametrize("degree", [2, 3, 5])
@pytest.mark.parametrize("width", [32, 300])
def test_bulk_features_match_per_row_features(degree, width):
    x = _random_unit_vectors(70, width)
    sketch, x[3] = TensorSketch.calibrated(x, degree, 256), 0
    np.testing.assert_allclose(sketch.in_bulk(x), sketch(x), atol=1e-6)
    assert sketch.in_bulk(x[:0]).shape == (0, sketch.n_features)


def test_low_dimensional_input_skips_per_row_fft(monkeypatch):
    x = _random_unit_vectors(70, 32)
    sketch = TensorSketch.calibrated(x, 3, 256)
    expected = sketch.in_bulk(x)
    monkeypatch.delattr(np.fft, "rfft")
    np.testing.assert_array_equal(sketch.in_bulk(x), expected)
