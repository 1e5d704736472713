import random

import numpy as np
import pytest

from inkgrade.llm import queries
from inkgrade.llm.components import connected_components
from inkgrade.llm.embedding_dedup import (
    CENTRE_SAMPLE_SIZE,
    ProjectionCentre,
    SpillForest,
    max_hamming_distance,
    hamming_distances,
    find_duplicate_vectors,
    simhash_signatures,
)
from inkgrade.llm.staging import staging
from inkgrade.llm.tiles import TILE_KEY, tiled
from inkgrade.session import resolve_hadoop_path, get_checkpoint_dir
from tests.llm import corpus

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors: np.ndarray, cosine: float) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = unit(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((999, n) for n in range(200, 260)), (500, 500)]
    edges_df = corpus.table(spark, edges, "a bigint, b bigint")
    with staging(spark, "components") as stage:
        actual = dict(connected_components(edges_df, stage).collect())
    expected = corpus.components({node for edge in edges for node in edge}, edges)
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_tiling_size_is_linear_for_bucket_dominated_by_one_cluster(spark):
    members = spark.range(3000).selectExpr("7 AS bucket", "id", "least(id, 5) AS clan")
    tile_sizes = [
        row["count"] for row in tiled(members, 20).groupBy(*TILE_KEY).count().collect()
    ]
    assert sum(tile_sizes) < 4000 and max(tile_sizes) < 60


@pytest.mark.parametrize("n_vectors", [100, 100_000, 100_000_000])
def test_pairs_at_threshold_share_a_leaf_at_any_scale(n_vectors):
    rng = np.random.default_rng(0)
    vectors = unit(rng.standard_normal((1000, 64)))
    forest = SpillForest.sized(n_vectors, 0.9, recall=0.99, leaf_size=256, spill=0.1)
    leaf_pairs = zip(
        forest.leaves(vectors), forest.leaves(make_vectors_at_cosine(rng, vectors, 0.9))
    )
    assert np.mean([np.isin(a, b).any() for a, b in leaf_pairs]) >= 0.98


@pytest.mark.parametrize("width", [8, 64, 768])
def test_simhash_filter_keeps_pairs_at_threshold_and_drops_distant_pairs(width):
    rng = np.random.default_rng(0)
    vectors = unit(rng.standard_normal((2000, width)))

    def pass_rate(cosine: float) -> float:
        distances = hamming_distances(
            simhash_signatures(vectors),
            simhash_signatures(make_vectors_at_cosine(rng, vectors, cosine)),
        )
        return np.mean(distances.diagonal() <= max_hamming_distance(0.9, 0.999))

    assert pass_rate(0.9) >= 0.995 and pass_rate(0.5) <= 0.005


def test_link_counts_and_components_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base = unit(rng.standard_normal((400, 24)))
    tight_cluster, loose_cluster = (
        np.repeat(base[[n]], size, axis=0) for n, size in ((0, 400), (1, 80))
    )
    parts = [
        base,
        make_vectors_at_cosine(rng, base[:150], 0.901),
        make_vectors_at_cosine(rng, base[150:300], 0.899),
    ]
    parts += [
        make_vectors_at_cosine(rng, tight_cluster, 0.999),
        make_vectors_at_cosine(rng, loose_cluster, 0.95),
        loose_cluster,
        3 * base[300:320],
    ]
    vectors = rng.permutation(np.vstack(parts))
    df = corpus.table(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    actual = find_duplicate_vectors(df, leaf_size=32).toPandas().sort_values("vec_id")

    adjacency = (unit(vectors) @ unit(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = corpus.components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    assert (actual.n_links <= adjacency.sum(axis=1)).all()
    assert (actual.n_links == adjacency.sum(axis=1))[
        adjacency.any(axis=1)
    ].mean() > 0.97
    assert all(
        roots[row.vec_id] == roots[row.component_id] for row in actual.itertuples()
    )
    assert (actual.component_id == list(roots.values())).mean() > 0.99
    assert (actual.kept == (actual.vec_id == actual.component_id)).all()


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = list(enumerate(invalid_vectors * 2, 10))
    rows += [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1e200, 1e199]), (3, [1e-200, 0.0])]
    rows += [(4, [1.0, 0.0, 0.0]), (5, [0.0, 1.0]), (5, [1.0, 0.0]), (None, [1.0, 0.0])]
    rows += [(6, [1.0] * 5000), (7, [2.0] * 5000)]
    actual = find_duplicate_vectors(
        corpus.with_conflicting_columns(corpus.table(spark, rows, VECTORS_SCHEMA))
    ).collect()
    expected = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        (6, 1, 6, True),
        (7, 1, 6, False),
    ]
    expected += [(n, 0, n, True) for n in (4, 5, *range(10, 22))]
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_duplicate_vectors(corpus.table(spark, [], VECTORS_SCHEMA)).count() == 0


def test_query_returns_one_row_per_vector_and_cleans_up_staging_tables(spark, tiny_dir):
    file_system, checkpoint_path = resolve_hadoop_path(spark, get_checkpoint_dir(spark))
    n_tables = len(file_system.listStatus(checkpoint_path))
    actual = queries.embedding_duplicates(spark, tiny_dir)
    assert len(file_system.listStatus(checkpoint_path)) == n_tables + 1
    assert actual.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert (
        actual.count() == spark.read.parquet(f"{tiny_dir}/embeddings.parquet").count()
    )


def make_anisotropic_vectors(rng, n: int, mean_cosine: float) -> np.ndarray:
    """Generate unit vectors around a common direction, with pairwise cosine near ``mean_cosine``."""
    return make_vectors_at_cosine(
        rng, np.tile(unit(rng.standard_normal(64)), (n, 1)), np.sqrt(mean_cosine)
    )


def test_anisotropic_vectors_produce_balanced_leaves():
    vectors = make_anisotropic_vectors(np.random.default_rng(0), 20_000, 0.7)
    centre = ProjectionCentre.fit(vectors[:CENTRE_SAMPLE_SIZE], 0.9)
    forest = SpillForest.sized(
        len(vectors), centre.cosine, recall=0.99, leaf_size=256, spill=0.1
    )
    leaf_sizes = np.unique_counts(
        np.concatenate(forest.leaves(centre.around(vectors)))
    ).counts
    assert np.median(leaf_sizes) < 256 and leaf_sizes.max() < 3 * 256
    signatures = simhash_signatures(centre.around(vectors[:1000]))
    assert (
        np.mean(
            hamming_distances(signatures, signatures)
            <= max_hamming_distance(centre.cosine, 0.99999)
        )
        < 0.03
    )


def test_centre_is_robust_to_large_near_duplicate_cluster():
    rng = np.random.default_rng(0)
    sample = np.vstack(
        [
            make_anisotropic_vectors(rng, 350, 0.99),
            make_anisotropic_vectors(rng, 650, 0),
        ]
    )
    assert np.linalg.norm(ProjectionCentre.fit(sample, 0.9).point) < 0.1


@pytest.mark.parametrize("mean_cosine", [0, 0.7])
def test_query_finds_injected_near_duplicates_without_false_positives(
    spark, tmp_path, mean_cosine
):
    rng = np.random.default_rng(2)
    base = make_anisotropic_vectors(rng, 2400, mean_cosine)
    neighbours = make_vectors_at_cosine(rng, base[:400], 0.901), make_vectors_at_cosine(
        rng, base[400:600], 0.899
    )
    vectors = np.vstack([base, *neighbours]).astype(np.float32).astype(float)
    df = corpus.table(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    actual = (
        queries.embedding_duplicates(spark, str(tmp_path))
        .toPandas()
        .sort_values("vec_id")
    )

    expected_links = (unit(vectors) @ unit(vectors).T >= 0.9).sum(axis=1) - 1
    assert (
        actual.n_links <= expected_links
    ).all() and actual.n_links.sum() >= 0.97 * expected_links.sum() > 700
