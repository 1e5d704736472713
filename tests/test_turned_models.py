"""Test that matrix products with the principal axes are batched across the models in a grid."""

import numpy as np
import pytest

from inkgrade.models import wide_svr
from inkgrade.models.axes import PrincipalAxes
from inkgrade.models.wide_svr import SvrProblem, WideBasis, WideSvr
from tests.brute_force import svr_objective
from tests.test_wide_models import FakeDataset, make_anisotropic_vectors


def test_each_pass_uses_two_axis_products_regardless_of_model_count(monkeypatch):
    x = make_anisotropic_vectors(3000, 20)
    ufunc_calls = []
    y = (6 + 8 * x[:, :1] + np.random.default_rng(0).normal(size=(3000, 1))).round() / 2
    problems = [
        SvrProblem(0, None, 0, c, epsilon)
        for c in (0.1, 1, 10)
        for epsilon in (0.1, 0.2, 0.3)
    ]
    expected = WideSvr(FakeDataset(x, y), {0: WideBasis()}).fit(problems)

    class SpyArray(np.ndarray):
        def __array_ufunc__(self, ufunc, method, *inputs):
            ufunc_calls.append(ufunc)
            return ufunc(*map(np.asarray, inputs))

    axes = PrincipalAxes.of(np.cov(x.T, bias=True), x.var(axis=0))
    spy_axes = PrincipalAxes(axes.vectors.view(SpyArray), axes.shares)
    data = FakeDataset(x, y)
    monkeypatch.setattr(WideSvr, "_all_axes", lambda self, key: spy_axes)
    monkeypatch.setattr(wide_svr, "AXES_FROM_ROWS", 1000)
    monkeypatch.setattr(wide_svr, "N_AXES", 4)
    for problem, fit in WideSvr(data, {0: WideBasis()}).fit(problems).items():
        objective = svr_objective(
            x, y[:, 0], fit.intercept, fit.weights, problem.c, problem.epsilon
        )
        assert objective == pytest.approx(fit.objective, rel=1e-7)
        assert objective == pytest.approx(
            expected[problem].objective, rel=wide_svr.TOLERANCE
        )
    assert 0 < len(ufunc_calls) <= 2 * len(data.sent) + len(problems)
