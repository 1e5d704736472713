"""Tests that fits on many high-dimensional vectors avoid unnecessary sketch reads and data passes."""

import numpy as np
import pandas as pd
import pytest

from inkgrade.models import wide_svr
from inkgrade.models.dataset import Dataset, embedding_feature_names
from inkgrade.models.kept_sketches import SketchRecordCodec
from inkgrade.models.tensor_sketch import TensorSketch
from inkgrade.models.wide_svr import (
    TOLERANCE,
    SvrProblem,
    WideBasis,
    WideSvr,
    sketched_once,
)
from tests.test_wide_models import FakeDataset, make_anisotropic_vectors


def test_pass_reads_only_required_sketches(spark, monkeypatch):
    x = make_anisotropic_vectors(300, 21)
    y = (6 + 8 * x[:, 0] + np.random.default_rng(0).normal(size=300)).round() / 2
    sketch = TensorSketch.calibrated(x[:50], 3, 64)
    reference_solver = WideSvr(
        FakeDataset(x, y[:, None]), {1: WideBasis(), 3: WideBasis(sketch=sketch)}
    )
    df = pd.DataFrame(
        {"text_id": list(map(str, range(300))), "v": x.tolist(), "score": y}
    )
    df = spark.createDataFrame(df).coalesce(1)
    dataset = Dataset.of(
        df, embedding_feature_names(21), None, x="v", targets=["score"]
    )

    scanned = []
    original_reduce = Dataset.reduce
    record_sizes = {}
    monkeypatch.setattr(
        Dataset,
        "reduce",
        lambda *a, **k: scanned.append(a[0]) or original_reduce(*a, **k),
    )
    with sketched_once(dataset, SketchRecordCodec(21, [sketch])) as solver:
        for problem in (SvrProblem(degree, None, 0, 0.1, 0.1) for degree in (1, 3)):
            actual, expected = (
                svr.fit([problem])[problem].objective
                for svr in (solver, reference_solver)
            )
            assert actual == pytest.approx(expected, rel=TOLERANCE)
            record_sizes[problem.basis] = len(scanned[-1].rows.first().x)
    assert record_sizes[1] == 4 * 22 and record_sizes[3] >= 4 * 21 + 2 * 64


def test_combined_lower_bound_is_tighter_and_still_valid(monkeypatch):
    x = make_anisotropic_vectors(20_000, 40)
    y = (
        6 + 8 * x[:, :1] + np.random.default_rng(0).normal(size=(20_000, 1))
    ).round() / 2
    solver = WideSvr(FakeDataset(x, y), {0: WideBasis()})
    problem = SvrProblem(0, None, 0, 100.0, 0.3)
    original_mixed_with = wide_svr._QuadraticLowerBound.mixed_with
    lower_bounds = []

    def spy_mixed_with(latest, earlier):
        lower_bounds.append((latest.floor, original_mixed_with(latest, earlier).floor))
        return original_mixed_with(latest, earlier)

    monkeypatch.setattr(wide_svr._QuadraticLowerBound, "mixed_with", spy_mixed_with)
    objective = solver.fit([problem])[problem].objective
    single_bounds, combined_bounds = np.array(lower_bounds).T
    assert (combined_bounds > np.maximum.accumulate(single_bounds)).any()

    monkeypatch.setattr(wide_svr._QuadraticLowerBound, "floor", 0)
    strict_problem = problem._replace(tolerance=TOLERANCE / 10)
    optimum = solver.fit([strict_problem])[strict_problem].objective
    assert combined_bounds.max() <= optimum and objective <= (1 + TOLERANCE) * optimum
