"""Test that optimizing along all axes converges in few passes when essays far outnumber weights."""

import numpy as np
import pandas as pd
import pytest

from inkgrade.models import axes, wide_svr
from inkgrade.models.dataset import Dataset, embedding_feature_names
from inkgrade.models.wide_svr import SvrProblem, WideBasis, WideSvr
from inkgrade.session import persisted
from tests.brute_force import svr_objective
from tests.test_wide_models import FakeDataset


def test_converges_in_few_passes_on_long_tailed_spectrum(spark, monkeypatch):
    rng = np.random.default_rng(0)
    n = 6000
    n_features = 40
    latent = rng.normal(size=(n, n_features))
    x = (
        1
        + latent
        * np.logspace(0, -2, n_features)
        @ np.linalg.qr(rng.normal(size=(n_features, n_features))).Q
    )
    x[:, 0], x[:, 1], x[:, 2] = 0.3, x[:, 3], np.arange(n) == 7
    y = (6 + latent.sum(axis=1) / 5 + rng.normal(size=n)).round() / 2
    problem = SvrProblem(0, None, 0, 1.0, 0.1)
    for module in (axes, wide_svr):
        monkeypatch.setattr(module, "N_AXES", n_features, raising=False)
    monkeypatch.setattr(axes, "N_AXES", 4)
    monkeypatch.setattr(wide_svr, "AXES_FROM_ROWS", n // 2)
    baseline_dataset = FakeDataset(x, y[:, None])
    expected = WideSvr(baseline_dataset, {0: WideBasis()}).fit([problem])[problem]

    monkeypatch.setattr(wide_svr, "N_AXES", 4)
    passes, original_reduce = [], Dataset.reduce
    monkeypatch.setattr(
        Dataset,
        "reduce",
        lambda *args, **kwargs: passes.append(1) or original_reduce(*args, **kwargs),
    )
    df = pd.DataFrame(
        {"text_id": list(map(str, range(n))), "v": x.tolist(), "score": y}
    )
    df = spark.createDataFrame(df).coalesce(2)
    dataset = Dataset.of(
        df, embedding_feature_names(n_features), None, x="v", targets=["score"]
    ).packed()
    with persisted(dataset.rows):
        fit = WideSvr(dataset, {0: WideBasis()}).fit([problem])[problem]
    objective = svr_objective(
        x, y, fit.intercept, fit.weights, problem.c, problem.epsilon
    )
    assert objective == pytest.approx(expected.objective, rel=wide_svr.TOLERANCE)
    assert len(passes) < len(baseline_dataset.sent) / 2, (
        len(passes),
        len(baseline_dataset.sent),
    )
