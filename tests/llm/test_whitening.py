import numpy as np
import pandas as pd
import pytest

from inkgrade.llm import queries, row_blocks
from inkgrade.llm.row_blocks import RowBlockMatrix
from inkgrade.llm.whitening import Whitening
from tests.llm import corpus


def embeddings(spark, rows, element_type: str = "double"):
    return corpus.table(
        spark, list(rows), f"vec_id bigint, embedding array<{element_type}>"
    )


def reference_whitening(
    vectors: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return whitened rows and explained variance ratios, using an SVD of the distinct rows."""
    distinct = np.unique(vectors, axis=0)
    _, singular_values, components = np.linalg.svd(
        distinct - distinct.mean(axis=0), full_matrices=False
    )
    whitened = (vectors - distinct.mean(axis=0)) @ components.T * np.sqrt(len(distinct))
    variance_ratios = singular_values**2 / np.square(singular_values).sum()
    return (
        whitened[:, :n_components] / singular_values[:n_components],
        variance_ratios[:n_components],
    )


def assert_equal_up_to_signs(actual: np.ndarray, expected: np.ndarray) -> None:
    np.testing.assert_allclose(
        actual * np.sign((actual * expected).sum(axis=0)), expected, atol=1e-6
    )


def test_matches_reference_with_many_blocks_and_panels_and_large_mean(
    spark, monkeypatch
):
    for name, value in {
        "VALUES_PER_BLOCK": 42,
        "BLOCKS_PER_TASK": 5,
        "BLOCKS_PER_PANEL": 30,
    }.items():
        monkeypatch.setattr(row_blocks, name, value)
    rng = np.random.default_rng(0)
    vectors = 1e8 + rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6))
    vectors = np.vstack([vectors, np.repeat(vectors[:1], 100, axis=0)])
    df = embeddings(spark, enumerate(vectors.tolist())).repartition(3)
    model = Whitening.fit(df, n_components=4)
    actual = sorted(model.transform(df).collect())
    expected, variance_ratios = reference_whitening(vectors, 4)
    assert [row.vec_id for row in actual] == list(range(300))
    assert_equal_up_to_signs(np.array([row.whitened for row in actual]), expected)
    np.testing.assert_allclose(model.explained, variance_ratios, rtol=1e-9)
    assert model.n == 200 and model.identity_error < 1e-9


def test_matrix_product_preserves_parallelism(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(row_blocks, "VALUES_PER_BLOCK", 2)
    df = spark.range(0, 144, numPartitions=8).selectExpr(
        "id", "array(double(id), 1D) AS v"
    )
    matrix = RowBlockMatrix.write(df, "v", np.zeros(2), f"{tmp_path}/blocks", "id")
    product_df = matrix._times(np.eye(2)).table
    partition_counts = (
        product_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert len(partition_counts) >= matrix.table.rdd.getNumPartitions()


def test_handles_duplicate_and_invalid_vectors(spark):
    valid_rows = [
        (1, [0.0, 0.0, 5.0]),
        (2, [4.0, 0.0, 5.0]),
        (3, [0.0, 2.0, 5.0]),
        (4, [4.0, 2.0, 5.0]),
    ]
    duplicate_rows = [valid_rows[0], (None, [-0.0, 0.0, 5.0])]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0] * 5000,
        [1.0, None, 2.0],
        [np.nan] * 3,
        [0.0, np.inf, 0.0],
    ]
    df = corpus.with_conflicting_columns(
        embeddings(
            spark, [*valid_rows, *duplicate_rows, *enumerate(invalid_vectors, 10)]
        )
    )
    df = df.selectExpr("*", "1 AS vector", "2 AS whitened", "3 AS label", "4 AS block")
    model = Whitening.fit(df)
    actual = sorted(
        (row.vec_id or 0, *row.whitened) for row in model.transform(df).collect()
    )
    expected = [
        (0, -1, -1),
        (1, -1, -1),
        (1, -1, -1),
        (2, 1, -1),
        (3, -1, 1),
        (4, 1, 1),
    ]
    np.testing.assert_allclose(actual, expected)
    assert model.n == 4 and model.explained.tolist() == pytest.approx([0.8, 0.2])
    assert model.transform(embeddings(spark, [])).count() == 0


def test_whitens_components_with_equal_variance(spark):
    unit_square_df = embeddings(
        spark, enumerate([[0.0, 0.0], [0.0, 1.0], [1.0, 0.0], [1.0, 1.0]])
    )
    whitened = np.array(
        [
            row.whitened
            for row in Whitening.fit(unit_square_df).transform(unit_square_df).collect()
        ]
    )
    np.testing.assert_allclose(whitened.T @ whitened / 4, np.eye(2), atol=1e-12)


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, [0.5, 0.25]), (2, [0.5, 0.25])]]
)
def test_zero_variance_input_has_no_components(spark, tmp_path, rows):
    embeddings(spark, rows, "float").write.parquet(f"{tmp_path}/embeddings.parquet")
    result = queries.whitened_embeddings(spark, str(tmp_path))
    assert result.count() == 0 and dict(result.dtypes)["explained"] == "double"


def test_query_matches_reference_whitening(spark, tiny_dir, tmp_path):
    stored_vectors = (
        pd.read_parquet(f"{tiny_dir}/embeddings.parquet")
        .sort_values("vec_id")
        .embedding
    )
    vectors = np.stack([*stored_vectors, *stored_vectors[:20]])
    invalid_vectors = [None, [np.nan] * 64, [None] * 64, [3e38] * 64]
    df = embeddings(spark, enumerate([*vectors.tolist(), *invalid_vectors]), "float")
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    actual = queries.whitened_embeddings(spark, str(tmp_path)).toPandas()
    actual = actual.pivot(index="vec_id", columns="component")

    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    whitened, variance_ratios = reference_whitening(x.astype(float), 16)
    deviation = np.square(len(distinct) * x - distinct.sum(axis=0)).sum(axis=1)
    assert list(actual.index) == list(range(len(x))) and list(actual["n"]) == list(
        range(1, 17)
    )
    assert (actual["n"] == len(distinct)).all(axis=None)
    assert (actual["deviation"].to_numpy() == deviation[:, None]).all()
    assert_equal_up_to_signs(actual["whitened"].to_numpy(), whitened)
    np.testing.assert_allclose(
        actual["explained"], np.tile(variance_ratios, (len(x), 1)), rtol=1e-9
    )
    assert 0 < actual["identity_error"].max(axis=None) < 1e-9
