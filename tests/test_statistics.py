"""Tests for distribution and correlation operators on edge cases absent from the essay tables."""

import numpy as np
import pandas as pd
import pytest

from inkgrade.operators import distributions
from inkgrade.operators.correlations import compute_correlations
from inkgrade.operators.scaling import MinMaxScaler
from tests.comparing import table


@pytest.fixture(scope="module")
def flat_and_empty(spark):
    return table(
        spark, "flat double, empty double", (0.1, None), (0.1, np.nan), (0.1, np.inf)
    )


def test_letter_values_are_exact_across_signs_and_magnitudes(spark):
    rng = np.random.default_rng(2)
    heavy_tailed = np.trunc(rng.standard_cauchy(300) ** 3)
    values = np.concatenate([heavy_tailed, 1e9 + np.arange(120), np.zeros(92)])
    df = table(spark, "v double", *((value,) for value in values))
    actual = sorted(distributions.letter_values(df, ["v"], "measure").collect())
    assert [row.depth for row in actual] == list(range(1, 8))
    for row in actual:
        expected = np.quantile(values, [0.5**row.depth, 1 - 0.5**row.depth])
        assert [row.lower_value, row.upper_value] == pytest.approx(expected, rel=1e-13)


def test_constant_and_empty_columns(flat_and_empty):
    columns = flat_and_empty.columns
    bins = sorted(
        distributions.histograms(flat_and_empty, columns, 2, "name").collect()
    )
    assert bins == [("flat", 0, 0.1, 0.1, 3), ("flat", 1, 0.1, 0.1, 0)]
    assert distributions.densities(flat_and_empty, columns, 5, "name").isEmpty()
    scaled_df = MinMaxScaler.fit(flat_and_empty, columns).transform(flat_and_empty)
    assert scaled_df.collect() == [(0, None)] * 3


def test_profile_of_empty_table_has_one_row_per_column(spark):
    profile_df = distributions.profile_columns(
        table(spark, "text_id string, a double"), ["a"]
    )
    assert profile_df.collect() == [("a", 1, 0, 0, 0, None, None, None, None)]


def test_correlations_use_pairwise_complete_observations(spark, small_blocks):
    rng = np.random.default_rng(4)
    df = pd.DataFrame({"a": rng.normal(size=40), "step": [0.1] * 20 + [0.7] * 20})
    df = df.assign(far=1e9 + df.a + rng.normal(size=40), never=np.nan)
    df = df.assign(early=df.a.where(df.index < 20), once=df.a.where(df.index == 3))
    columns = list(df.columns)
    actual = compute_correlations(
        spark.createDataFrame(df).repartition(3), columns, columns
    ).toPandas()
    corr_matrix = actual.pivot(index="column_a", columns="column_b", values="r").loc[
        columns, columns
    ]
    np.testing.assert_allclose(corr_matrix, df.corr(), atol=1e-6)
    assert np.isnan(corr_matrix.step.early) and not np.isnan(corr_matrix.step.a)
    assert actual.set_index(["column_a", "column_b"]).n["early", "far"] == 20
