"""Test that SVR grids on many essays match the Newton solver without computing its outer products."""

import numpy as np
import pandas as pd
import pytest

from inkgrade.models import svr, tall_svr
from inkgrade.models.dataset import Dataset
from tests.brute_force import split_hashes, svr_objective

MODEL_PARAMS = [
    (0, c, epsilon) for c in (0.01, 0.2, 1.0, 10.0) for epsilon in (0.0, 0.1, 0.3, 0.5)
]


@pytest.mark.parametrize("patience", [tall_svr.MAX_PASSES, 2])
def test_tall_grid_falls_back_to_newton_only_for_unconverged_models(
    spark, monkeypatch, patience
):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame({"a": rng.standard_t(4, 6000), "b": 5 + rng.normal(size=6000)})
    pdf = pdf.assign(twin=pdf.b, flat=0.5, text_id=pdf.index.astype(str))
    pdf["style"] = (pdf.a + pdf.b + rng.normal(size=6000)).round() / 2
    features = ["a", "b", "twin", "flat"]
    data = Dataset.of(
        spark.createDataFrame(pdf).coalesce(2), features, None, targets=["style"]
    )
    data = data.with_folds(3).materialized()
    group = svr.SvrGroup(data.moments().without((0, 1)), MODEL_PARAMS, left_out=(0, 1))

    newton_calls = []
    original_newton_pass = svr._newton_pass
    monkeypatch.setattr(
        svr,
        "_newton_pass",
        lambda *args: newton_calls.append(1) or original_newton_pass(*args),
    )
    monkeypatch.setattr(tall_svr, "MAX_PASSES", patience)
    (actual,) = svr.fit_svr(data, [group])
    assert bool(newton_calls) == (patience == 2)

    monkeypatch.setattr(tall_svr, "MAX_PASSES", 0)
    (expected,) = svr.fit_svr(data, [group])
    train_pdf = pdf[split_hashes(pdf.text_id, 1) % 3 != 1]
    train_xy = train_pdf[features].to_numpy(), train_pdf["style"].to_numpy()
    for (_, c, epsilon), fit, newton_fit in zip(
        MODEL_PARAMS, actual, expected, strict=True
    ):
        objective = svr_objective(*train_xy, fit.intercept, fit.weights, c, epsilon)
        assert fit.objective == pytest.approx(objective) and fit.weights[3] == 0
        assert objective == pytest.approx(newton_fit.objective, rel=group.tolerance)
