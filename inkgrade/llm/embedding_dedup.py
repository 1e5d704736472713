"""Near-duplicate vector detection using a forest of random-projection trees.

Each tree node splits its vectors by its own random hyperplane, and vectors close to the hyperplane
spill into both children. The hyperplane is derived from a hash of the node's path, so the only
fitted state that tasks need to route vectors through the forest is a centre point. Centring matters
because embeddings are often anisotropic: hyperplanes through the origin would leave most of them on
one side.

Each vector is assigned to dozens of leaves, so only its 32-byte SimHash signature is shuffled to
them. Vectors with similar signatures within a leaf become candidates. Only candidates are shuffled
again for exact verification, and matching pairs are merged into connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from inkgrade.frames import aggregate, extend, select
from inkgrade.functions.sql import Sql, literal
from inkgrade.llm import ragged
from inkgrade.llm.components import connected_components
from inkgrade.llm.joins import aggregate_for_join
from inkgrade.llm.staging import Materializer, staging
from inkgrade.llm.tiles import TILE_KEY, find_unique_pairs, find_candidate_pairs, tiled
from inkgrade.session import materialize

_N_PROJECTIONS = 1024
_SIGNATURE_BITS = 256
# Fraction of the false-negative budget allocated to the signature filter. It is small because
# signatures are the same in every tree, so one bad signature could miss a whole cluster of matches.
_SIGNATURE_MISS_SHARE = 0.001
_MAX_VALUES_PER_BATCH = 1 << 22
# Maximum number of distinct vectors used to fit the centre, sampled by digest.
CENTRE_SAMPLE_SIZE = 1024
# Minimum cosine of a matching pair after centring. Below it, centring adds more trees than it saves.
_MAX_LINK_SPREAD = 0.5


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class ProjectionCentre:
    """The ``point`` that hyperplanes pass through, and the minimum ``cosine`` of a centred match.

    The bound holds for all but the 1% of vectors closest to the point.
    """

    point: np.ndarray
    cosine: float

    @classmethod
    def fit(cls, sample: np.ndarray, threshold: float) -> ProjectionCentre:
        """Fit the centre to the mean direction, shrunk as needed to respect ``_MAX_LINK_SPREAD``.

        Near-duplicates in the sample count only once.
        """
        sample = _normalise_rows(sample)
        sample = sample[~np.tril(sample @ sample.T >= threshold, -1).any(axis=1)]
        for point in np.outer(np.arange(10, 0, -1) / 10, sample.mean(axis=0)):
            sq_distances = np.square(sample - point).sum(axis=1)
            sq_distance_p1 = min(np.quantile(sq_distances, 0.01, method="lower"), 1)
            if 1 - threshold <= (1 - _MAX_LINK_SPREAD) * sq_distance_p1:
                return cls(point, 1 - (1 - threshold) / sq_distance_p1)
        return cls(np.empty(0), threshold)

    def around(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise and centre the vectors, or return them unchanged if their dimension differs."""
        return (
            _normalise_rows(vectors) - self.point
            if vectors.shape[1] == len(self.point)
            else vectors
        )


@dataclass(frozen=True)
class SpillForest:
    """A forest of random-projection spill trees.

    ``spill`` is the half-width of the overlap, in standard deviations of a projection.
    """

    n_trees: int
    depth: int
    spill: float
    seed: int = 0

    @classmethod
    def sized(
        cls,
        n_vectors: int,
        threshold: float,
        recall: float,
        leaf_size: int,
        spill: float,
    ) -> SpillForest:
        """Size a forest for about ``leaf_size`` vectors per leaf and ``recall`` at the threshold."""
        normal = NormalDist()
        child_fraction = normal.cdf(spill)
        depth = max(
            1, math.ceil(math.log(leaf_size / max(n_vectors, 1), child_fraction))
        )
        # Upper bound on the probability that a hyperplane separates a pair by more than the overlap.
        distance = math.sqrt(2 - 2 * threshold)
        margin = 2 * spill / distance
        p_split = (
            2
            * normal.pdf(0)
            * distance
            * (normal.pdf(margin) - margin * normal.cdf(-margin))
        )
        p_same_leaf = (1 - p_split / math.sqrt((1 + threshold) / 2)) ** depth
        return cls(math.ceil(-math.log(1 - recall) / p_same_leaf), depth, spill)

    def leaves(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return the keys of the leaves that each row is assigned to, across all trees."""
        n, dim = vectors.shape
        directions = np.random.default_rng([self.seed, dim]).standard_normal(
            (_N_PROJECTIONS, dim)
        )
        roots = ragged.splitmix64(
            np.arange(self.n_trees, dtype=np.uint64) + np.uint64(dim << 32)
        )
        batch_size = 1 + _MAX_VALUES_PER_BATCH // max(_N_PROJECTIONS, dim)
        leaf_keys = []
        for batch in (
            vectors[start : start + batch_size] for start in range(0, n, batch_size)
        ):
            projections = (
                batch @ directions.T / np.linalg.norm(batch, axis=1, keepdims=True)
            )
            rows = np.arange(len(batch)).repeat(self.n_trees)
            nodes = np.tile(roots, len(batch))
            for _ in range(self.depth):
                offset = projections[rows, nodes % _N_PROJECTIONS]
                idx, child = np.column_stack(
                    [offset < self.spill, offset >= -self.spill]
                ).nonzero()
                rows = rows[idx]
                nodes = ragged.splitmix64(nodes[idx] + child.astype(np.uint64))
            leaf_keys += np.split(nodes.view(np.int64), ragged.run_starts(rows)[1:])
        return leaf_keys


def simhash_signatures(vectors: np.ndarray) -> np.ndarray:
    """Return each row's SimHash signature: one bit per random hyperplane, in 64-bit words."""
    dim = vectors.shape[1]
    planes = np.random.default_rng(dim).standard_normal((dim, _SIGNATURE_BITS))
    return np.packbits(vectors @ planes > 0, axis=1).view(np.uint64)


def hamming_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the pairwise Hamming distances between the signatures in ``a`` and ``b``."""
    word_distances = (np.bitwise_count(x[:, None] ^ y) for x, y in zip(a.T, b.T))
    return sum(word_distances, np.zeros((len(a), len(b)), np.int16))


def max_hamming_distance(threshold: float, recall: float) -> int:
    """Return the Hamming cutoff that keeps a pair at the threshold with probability ``recall``.

    A random hyperplane separates two vectors with probability angle / pi (Charikar, 2002).
    """
    n = _SIGNATURE_BITS
    p = math.acos(threshold) / math.pi
    cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
    return sum(probability < recall for probability in cdf)


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Build a float64 matrix, scaling rows by exact powers of two to keep their squares in range."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _estimate_centre(points: DataFrame, threshold: float) -> ProjectionCentre:
    """Fit the centre on a sample, using only the vectors of its most common dimension."""
    sample = (
        points.orderBy("digest")
        .limit(CENTRE_SAMPLE_SIZE)
        .select("vector")
        .toArrow()["vector"]
    )
    dims = pc.list_value_length(sample).to_numpy()
    if not len(dims):
        return ProjectionCentre(np.empty(0), threshold)
    return ProjectionCentre.fit(
        _to_scaled_matrix(sample.filter(dims == np.bincount(dims).argmax())), threshold
    )


def _assign_leaves(
    centre: ProjectionCentre, forest: SpillForest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = pc.list_value_length(batch["vector"]).to_numpy()
        for rows in (batch.filter(dims == dim) for dim in np.unique(dims)):
            vectors = centre.around(_to_scaled_matrix(rows["vector"]))
            leaves = pa.array(forest.leaves(vectors), pa.list_(pa.int64()))
            signatures = pa.array(map(bytes, simhash_signatures(vectors)), pa.binary())
            yield rows.append_column("leaves", leaves).append_column(
                "signature", signatures
            )


def _roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum node in the connected component of each of ``n`` nodes (union-find)."""
    root = np.arange(n)
    while (root[left] != root[right]).any():
        edge_roots = root[left], root[right]
        np.minimum.at(root, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (root != root[root]).any():
            root = root[root]
    return root


def _find_tile_candidates(max_distance: int, tile: pa.Table) -> pa.Table:
    """Return the ``id`` and verification ``bucket`` of each vector with a close signature in a tile.

    A candidate group within one block is keyed by a hash of its members, so it is verified only
    once even if several trees find it. Candidates across the blocks of a large leaf keep the leaf's
    key.
    """
    signatures = ragged.flatten_bytes(tile["signature"].combine_chunks())[0]
    signatures = signatures.view(np.uint64).reshape(len(tile), -1)
    left, right = find_candidate_pairs(
        tile,
        lambda a, b: hamming_distances(signatures[a], signatures[b]) <= max_distance,
    )
    ids = tile["id"].to_numpy()
    buckets = tile["bucket"].to_numpy()
    if tile["left_block"][0] == tile["right_block"][0]:
        roots = _roots(len(tile), left, right)
        group_hashes = np.zeros(len(tile), np.uint64)
        np.add.at(group_hashes, roots, ragged.splitmix64(ids.view(np.uint64)))
        buckets = group_hashes[roots].view(np.int64)
    return pa.table({"id": ids, "bucket": buckets}).take(np.union1d(left, right))


def _find_candidates(
    points: DataFrame, max_distance: int, block_size: int, materializer: Materializer
) -> DataFrame:
    """Return points that may match outside their dense core (``clan``), with their ``buckets``."""
    leaf_assignments = select(
        points, "id", "clan", "signature", bucket="explode(leaves)"
    )
    candidates = (
        tiled(leaf_assignments, block_size)
        .groupBy(*TILE_KEY)
        .applyInArrow(
            lambda tile: _find_tile_candidates(max_distance, tile),
            "id bigint, bucket bigint",
        )
    )
    candidates = aggregate(candidates, "id", buckets="collect_set(bucket)")
    return points.drop("leaves", "signature").join(materializer(candidates), "id")


def _verify_tile(threshold: float, tile: pa.Table) -> pa.Table:
    """Verify a tile by exact cosine, returning each matched vector's match count and local root.

    Pairs that another tile counts are excluded.
    """
    tile = tile.sort_by("id")
    vectors = _to_scaled_matrix(tile["vector"])
    norms = np.linalg.norm(vectors, axis=1)
    left, right = find_unique_pairs(
        tile,
        lambda a, b: vectors[a] @ vectors[b].T / np.outer(norms[a], norms[b])
        >= threshold,
    )
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    match_counts = np.zeros(len(tile), np.int64)
    np.add.at(match_counts, np.append(left, right), copies[np.append(right, left)])
    columns = {
        "id": ids,
        "root": ids[_roots(len(tile), left, right)],
        "n_links": match_counts,
    }
    return pa.table(columns).filter(match_counts > 0)


def _dot(a: Sql, b: Sql) -> Sql:
    return f"aggregate(zip_with({a}, {b}, (x, y) -> double(x) * y), 0D, (total, xy) -> total + xy)"


def _find_dense_cores(
    points: DataFrame, threshold: float, max_leaf_size: int
) -> DataFrame:
    """Return ``id``, ``copies`` and ``anchor`` for vectors in the dense core around an anchor.

    Each leaf with more than ``max_leaf_size`` vectors selects one as an anchor, whose core is the
    vectors within half the threshold angle of it. By the triangle inequality these all match each
    other, so they need no pairwise comparison.
    """
    leaf_assignments = select(points, "id", bucket="explode(leaves)")
    leaves = aggregate_for_join(
        leaf_assignments, "bucket", n="count(*)", anchor="min_by(id, xxhash64(id))"
    )
    anchor_pairs = (
        leaf_assignments.join(leaves.filter(f"n > {max_leaf_size}"), "bucket")
        .select("id", "anchor")
        .distinct()
    )
    anchor_pairs = anchor_pairs.join(
        select(points, anchor="id", centre="vector"), "anchor"
    ).join(points, "id")
    sq_norm_product = f"{_dot('vector', 'vector')} * {_dot('centre', 'centre')}"
    cosine = (
        f"nanvl(try_divide({_dot('vector', 'centre')}, sqrt({sq_norm_product})), 0D)"
    )
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-9
    core_members = anchor_pairs.filter(
        f"id = anchor OR {cosine} > {literal(half_angle_cosine)}"
    )
    return aggregate(
        core_members,
        "id",
        copies="max(copies)",
        anchor="min_by(anchor, xxhash64(anchor))",
    )


def _cluster_vectors(
    valid_df: DataFrame,
    threshold: float,
    recall: float,
    leaf_size: int,
    spill: float,
    materializer: Materializer,
) -> DataFrame:
    """Return ``n_links`` (including exact duplicates) and ``component`` for each ``digest``."""
    points = aggregate(
        valid_df, "digest", id="min(vec_id)", copies="count(*)", vector="first(vector)"
    )
    centre = _estimate_centre(points, threshold)
    signature_recall = 1 - _SIGNATURE_MISS_SHARE * (1 - recall)
    forest = SpillForest.sized(
        valid_df.count(), centre.cosine, recall / signature_recall, leaf_size, spill
    )

    schema = extend(
        points, leaves="CAST(NULL AS array<bigint>)", signature="binary(NULL)"
    ).schema
    points = materializer(
        points.mapInArrow(partial(_assign_leaves, centre, forest), schema)
    )

    block_size = 2 * leaf_size
    cores = materializer(_find_dense_cores(points, threshold, block_size))
    points_with_core = extend(
        points.join(cores.drop("copies"), "id", "left"), clan="coalesce(anchor, id)"
    )
    max_distance = max_hamming_distance(centre.cosine, signature_recall)
    candidates = _find_candidates(
        points_with_core.drop("anchor"), max_distance, block_size, materializer
    )
    candidates = extend(candidates, bucket="explode(buckets)")
    verified_edges = (
        tiled(candidates, block_size)
        .groupBy(*TILE_KEY)
        .applyInArrow(
            lambda tile: _verify_tile(threshold, tile),
            "id bigint, root bigint, n_links bigint",
        )
    )
    core_edges = cores.join(
        aggregate_for_join(cores, "anchor", size="sum(copies)"), "anchor"
    )
    core_edges = select(core_edges, "id", root="anchor", n_links="size - copies")
    edges = materializer(verified_edges.union(core_edges))

    points_with_counts = points.join(
        aggregate(edges, "id", n_links="sum(n_links)"), "id", "left"
    )
    components = connected_components(select(edges, a="id", b="root"), materializer)
    return select(
        points_with_counts.join(components, "id", "left"),
        "digest",
        n_links="coalesce(n_links, 0) + copies - 1",
        component="coalesce(component, id)",
    )


def find_duplicate_vectors(
    df: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    leaf_size: int = 256,
    spill: float = 0.1,
) -> DataFrame:
    """Find near-duplicates among rows of ``vec_id`` and ``embedding``.

    Two vectors match if their cosine similarity, in double precision, is at least ``threshold``.
    For each id, returns ``n_links``, the number of other vectors it matches directly;
    ``component_id``, the minimum id in its connected component; and ``kept``, whether that is its
    own id.

    Pairs below the threshold never match. A pair at the threshold is found with probability at
    least ``recall`` at any table size, more similar pairs with higher probability, and identical
    vectors always. See ``ProjectionCentre`` for the few vectors where recall may be lower. Large
    leaves are tiled, never truncated.

    Vectors that are null, empty or zero, or that contain a null or non-finite value, match nothing.
    Vectors of different dimensions never match. Rows are deduplicated by id, keeping the minimum
    vector, and rows with a null id are dropped. Empty input produces empty output, and other
    columns are ignored.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie strictly between 0 and 1")
    is_valid = """exists(vector, x -> x != 0)
        AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"""
    keyed_df = select(df, "embedding", vec_id="bigint(vec_id)").filter(
        "vec_id IS NOT NULL"
    )
    vectors_df = extend(
        aggregate(keyed_df, "vec_id", vector="min(embedding)"),
        usable=f"coalesce({is_valid}, false)",
        digest="struct(xxhash64(vector), xxhash64(size(vector), vector))",
    )
    with staging(df.sparkSession, "vector-links") as materializer:
        vectors_df = materializer(vectors_df)
        clusters = _cluster_vectors(
            vectors_df.filter("usable"),
            threshold,
            recall,
            leaf_size,
            spill,
            materializer,
        )
        result_df = select(
            vectors_df.join(
                extend(clusters, usable="true"), ["digest", "usable"], "left"
            ),
            "vec_id",
            n_links="coalesce(n_links, 0)",
            component_id="coalesce(component, vec_id)",
            kept="vec_id = coalesce(component, vec_id)",
        )
        return materialize(result_df, "vector-classes")
