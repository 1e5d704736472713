"""Near-duplicate detection with Order MinHash (Marçais et al., 2019) and banded alignment.

Every word k-mer is labelled with its occurrence number. A sketch selects the few k-mers with the
lowest hashes and keeps them in text order, so two sketches match only if the texts share those
k-mers in the same order. Texts with a matching sketch share a bucket, and candidate pairs from the
buckets get an edge if their word-level edit similarity reaches the threshold.

Two texts are candidates if they share a bucket of any size, and all similar candidates end up in
the same cluster. Large buckets are never exploded into one row per pair:

* exact duplicates are removed before bucketing;
* each text is aligned with the shortest text (the pivot) of each of its buckets, which groups
  near-duplicates into initial clusters (the ``clan`` column);
* texts that share a bucket with another cluster are re-bucketed by their rarest bigrams. This splits
  the skewed buckets caused by boilerplate without separating any similar pair (see ``prefix_filter``);
* the remaining texts are compared by sketch and word bitmap, in tiles of bounded size;
* full text is shuffled to a tile for alignment only for rows that still have a possible match.

Chance collisions increase with corpus size, so these steps shuffle more data per text. They estimate
that volume first and run in enough passes to limit each shuffle to a fixed fraction of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from inkgrade.frames import aggregate, extend, select
from inkgrade.functions.sql import Sql
from inkgrade.llm import ragged, tables, tiles
from inkgrade.llm.alignment import are_similar
from inkgrade.llm.components import connected_components
from inkgrade.llm.joins import semi_join, aggregate_for_join
from inkgrade.llm.prefix_filter import assign_prefix_buckets
from inkgrade.llm.staging import (
    Materializer,
    run_in_partitioned_passes,
    run_in_passes,
    staging,
    wave_count,
)
from inkgrade.llm.tiles import TILE_KEY, find_unique_pairs, count_shared_keys, tiled
from inkgrade.operators.lookup import prefilter_by_batch_keys
from inkgrade.session import materialize

_TEXT_DIGEST: Sql = "unhex(md5(coalesce(text, '')))"
_MAX_HASHES_PER_BATCH = 1 << 18
_UINT64_MAX = np.iinfo(np.uint64).max
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BITMAP_BITS = 2048
# A bitmap is much smaller than a text, so a block of bitmaps can hold more rows.
_BITMAPS_PER_TEXT = 4
# The shuffle budget per pass is about a third of the size of the distinct texts in bytes.
_BYTES_PER_WORD, _ROOM_PER_WORD = 6, 2
_LEAST_ROOM = 64 << 20
_BITMAP_ROW_BYTES: Sql = f"({_BITMAP_BITS // 8 + 96} + 8L * size(sketches))"

Batches = Iterator[pa.RecordBatch]


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Split each text on ASCII whitespace and return the 64-bit hashes of its words."""
    vocab, word_ids, offsets = ragged.split_words(texts)
    vocab_bytes = vocab.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[word_ids]
    return [hashes[start:end] for start, end in pairwise(offsets.tolist())]


def hash_kmer_occurrences(words: np.ndarray, k: int) -> np.ndarray:
    """Hash each k-mer together with its occurrence number, in text order.

    A text with fewer than ``k`` words is treated as a single k-mer.
    """
    n = max(len(words) - k + 1, 1)
    kmers = np.zeros(n, np.uint64)
    for offset in range(min(k, len(words))):
        kmers = kmers * _HASH_MULTIPLIER + words[offset : offset + n]
    sorted_kmers = np.sort(kmers)
    if (sorted_kmers[1:] == sorted_kmers[:-1]).any():
        occurrence = np.arange(n) - sorted_kmers.searchsorted(sorted_kmers)
        kmers[kmers.argsort(kind="stable")] += occurrence.astype(np.uint64)
    return ragged.splitmix64(kmers)


class OrderMinHasher:
    """Computes ``n_sketches`` bucket keys per text, each from ``picks`` k-mers in text order."""

    def __init__(self, k: int = 5, n_sketches: int = 64, picks: int = 2, seed: int = 0):
        self.k = k
        self.n_sketches = n_sketches
        self.picks = picks
        rng = np.random.default_rng(seed)
        self._multipliers = rng.integers(1 << 32, size=n_sketches, dtype=np.uint32) | 1

    def keys(self, words: np.ndarray) -> np.ndarray:
        kmers = hash_kmer_occurrences(words, self.k)
        kmers_u32 = kmers.astype(np.uint32)
        min_positions = np.empty(
            (self.n_sketches, min(self.picks, len(kmers))), np.intp
        )
        step = 1 + _MAX_HASHES_PER_BATCH // len(kmers)
        for start in range(0, self.n_sketches, step):
            ranks = self._multipliers[start : start + step, None] * kmers_u32
            for column in min_positions[start : start + step].T:
                column[:] = ranks.argmin(axis=1)
                ranks[np.arange(len(ranks)), column] = 0xFFFFFFFF
        keys = np.arange(self.n_sketches, dtype=np.uint64)
        for position in np.sort(min_positions, axis=1).T:
            keys = keys * _HASH_MULTIPLIER + kmers[position]
        return keys.view(np.int64)


# Five-word shingles match texts that share most of their shingles. Scattered edits to a fifth of
# the words can change every shingle, so three-word k-mers are added to improve recall.
DEFAULT_HASHERS = (
    OrderMinHasher(k=5, n_sketches=8),
    OrderMinHasher(k=3, n_sketches=64, seed=1),
)


def bucket_keys(
    words: np.ndarray, sketchers: Sequence[OrderMinHasher] = DEFAULT_HASHERS
) -> np.ndarray:
    """Return the concatenated bucket keys of a text from all ``sketchers``."""
    return np.concatenate([sketcher.keys(words) for sketcher in sketchers])


def _compute_sketches(sketchers: Sequence[OrderMinHasher], batches: Batches) -> Batches:
    for batch in ragged.split_batches(batches):
        word_hashes = hash_words(batch["text"])
        lengths = pa.array(map(len, word_hashes), pa.int32())
        keys = pa.array(
            (bucket_keys(words, sketchers) for words in word_hashes),
            pa.list_(pa.int64()),
        )
        yield batch.drop_columns("text").append_column("length", lengths).append_column(
            "keys", keys
        )


def outline(words: np.ndarray) -> bytes:
    """Return a bitmap with one hashed bit set for each word occurrence."""
    bits = np.zeros(_BITMAP_BITS, bool)
    bits[hash_kmer_occurrences(words, 1)[: len(words)] % _BITMAP_BITS] = True
    return np.packbits(bits).tobytes()


class _BitmapFilter:
    """Filters pairs of ``rows`` by bitmap (``outline``) and ``length``, with no false negatives.

    A bit set in only one text represents at least one word that no alignment can match, and
    every unmatched word of the longer text costs one edit.
    """

    def __init__(self, threshold: float, rows: pa.RecordBatch):
        self._bits = (
            ragged.flatten_bytes(rows["outline"])[0]
            .view(np.uint64)
            .reshape(len(rows), -1)
        )
        self._length = rows["length"].to_numpy()
        self._threshold = threshold
        self._hidden = self._length - np.bitwise_count(self._bits).sum(
            axis=1, dtype=np.int32
        )

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        shared_bits = np.bitwise_count(self._bits[left] & self._bits[right]).sum(
            axis=-1, dtype=np.int32
        )
        max_matches = shared_bits + np.minimum(self._hidden[left], self._hidden[right])
        max_length = np.maximum(self._length[left], self._length[right])
        return max_length - max_matches <= max_length * (1 - self._threshold) + 1e-9


class _SketchFilter:
    """Checks whether pairs of ``rows`` are candidates, i.e. share a key in ``sketches``."""

    def __init__(self, rows: pa.RecordBatch):
        sketches = rows["sketches"]
        self._key = sketches.flatten().dictionary_encode().indices.to_numpy()
        self._count = pc.list_value_length(sketches).to_numpy()
        self._start = ragged.lengths_to_offsets(self._count)
        self._held = np.sort(
            self._codes(pc.list_parent_indices(sketches).to_numpy(), self._key)
        )

    def _codes(self, row: np.ndarray, key: np.ndarray) -> np.ndarray:
        return row * len(self._key) + key

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        has_match = np.zeros(len(left), bool)
        pending = np.arange(len(left))
        offset = 0
        while len(
            pending := pending[
                ~has_match[pending] & (offset < self._count[left[pending]])
            ]
        ):
            probes = self._codes(
                right[pending], self._key[self._start[left[pending]] + offset]
            )
            has_match[pending] = (
                self._held.take(self._held.searchsorted(probes), mode="clip") == probes
            )
            offset += 1
        return has_match


def may_be_similar(
    threshold: float, rows: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a ``left`` by ``right`` boolean matrix of the pairs that pass the bitmap filter."""
    return _BitmapFilter(threshold, pa.concat_batches(rows.to_batches()))(
        left[:, None], right
    )


def _add_bitmaps(batches: Batches) -> Batches:
    for batch in ragged.split_batches(batches):
        bitmaps = pa.array(map(outline, hash_words(batch["text"])), pa.binary())
        yield batch.append_column("outline", bitmaps)


def _hash_bigrams(batches: Batches) -> Batches:
    for batch in ragged.split_batches(batches):
        bigrams = (
            hash_kmer_occurrences(np.pad(words, 1), 2)
            for words in hash_words(batch["text"])
        )
        bigrams = pa.array(
            (hashes.view(np.int64) for hashes in bigrams), pa.list_(pa.int64())
        )
        yield batch.drop_columns("text").append_column("pairs", bigrams)


def _verify_pairs(threshold: float, batches: Batches) -> Batches:
    for batch in ragged.split_batches(
        ragged.split_batches(batches, "text_a"), "text_b"
    ):
        encoded_a = batch["text_a"].dictionary_encode()
        words_a = hash_words(encoded_a.dictionary)
        pairs = zip(encoded_a.indices.to_pylist(), hash_words(batch["text_b"]))
        is_similar = [are_similar(words_a[a], b, threshold) for a, b in pairs]
        yield batch.drop_columns(["text_a", "text_b"]).filter(is_similar)


def _union_groups(group: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the groups of the given row pairs in place. A group's root is its lowest row index."""
    while (group[left] != group[right]).any():
        roots = np.stack([group[left], group[right]])
        np.minimum.at(group, roots.max(axis=0), roots.min(axis=0))
        while (group[group] != group).any():
            group[:] = group[group]


def _candidate_group_keys(rows: pa.RecordBatch, group: np.ndarray) -> np.ndarray:
    """Return a key per row, derived from the minimum id hash of its ``group`` on each tile side.

    Hundreds of buckets can hold nearly the same rows. Most of them get the same key and merge, so
    a text is shuffled to a few tiles instead of one per bucket. Unrelated rows that share a tile
    by chance belong to other groups, so they do not produce extra keys.
    """
    hashes = ragged.splitmix64(rows["id"].to_numpy().view(np.uint64))
    min_hashes = np.full((2, len(rows)), _UINT64_MAX, np.uint64)
    for side_min, side in zip(min_hashes, TILE_KEY[1:]):
        on_side = rows["block"].to_numpy() == rows[side].to_numpy()
        np.minimum.at(side_min, group[on_side], hashes[on_side])
    return (min_hashes[0] + min_hashes[1]).view(np.int64)[group]


def _filter_candidates(threshold: float, batches: Batches) -> Batches:
    """Yield the rows of each tile that pass the bitmap filter with a candidate in another cluster."""
    for rows in tiles.rebatch_by_tile(batches):
        # A long text saturates its bitmap, which then matches any text of about the same length.
        filters = (_BitmapFilter(threshold, rows), _SketchFilter(rows))
        group = np.arange(len(rows))
        for left, right in tiles.iter_cross_cluster_pairs(rows):
            passed = np.flatnonzero(group[left] != group[right])
            for pair_filter in filters:
                passed = passed[pair_filter(left[passed], right[passed])]
            _union_groups(group, left[passed], right[passed])
        columns = {
            "bucket": _candidate_group_keys(rows, group),
            "id": rows["id"],
            "clan": rows["clan"],
        }
        yield pa.record_batch(columns).filter(np.bincount(group)[group] > 1)


def _find_tile_edges(threshold: float, tile: pa.Table) -> pa.Table:
    """Return the cluster-to-cluster edges needed to connect the tile's similar candidates."""

    def are_candidates(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        has_shared_sketch = count_shared_keys(tile["sketches"], left, right) > 0
        return has_shared_sketch & may_be_similar(threshold, tile, left, right)

    left, right = find_unique_pairs(tile, are_candidates)
    row_indices = np.union1d(left, right)
    words = dict(
        zip(row_indices, hash_words(tile["text"].take(row_indices).combine_chunks()))
    )
    cluster_ids = tile["clan"].to_numpy().copy()
    edges = []
    for a, b in zip(left, right):
        if cluster_ids[a] != cluster_ids[b] and are_similar(
            words[a], words[b], threshold
        ):
            edges.append((cluster_ids[a], cluster_ids[b]))
            cluster_ids[cluster_ids == cluster_ids[b]] = cluster_ids[a]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"])


def _shortest_text_id(text_id: str) -> Sql:
    """Build an aggregate for the id with the minimum ``length``; ties break consistently by hash."""
    return f"min_by({text_id}, shiftleft(bigint(length), 32) + hash({text_id}))"


def _filter_shared_buckets(placed: DataFrame) -> DataFrame:
    aggs = {
        "size": "count(*)",
        "pivot": _shortest_text_id("id"),
        "pivot_length": "min(length)",
    }
    return placed.join(
        aggregate_for_join(placed, "bucket", **aggs).filter("size > 1").drop("size"),
        "bucket",
    )


def _find_candidate_texts(distinct_texts: DataFrame, stage: Materializer) -> DataFrame:
    """Return the texts that share a bucket, with their word count (``length``) and shared buckets.

    Each entry of ``places`` has the ``bucket``, its shortest text as ``pivot``, and ``pivot_length``.
    """
    bucketed = select(distinct_texts, "id", "length", bucket="explode(keys)")
    shared_buckets = run_in_passes(bucketed, "bucket", _filter_shared_buckets, stage)
    buckets_expr = "collect_list(struct(bucket, pivot, pivot_length))"
    return aggregate(shared_buckets, "id", length="max(length)", places=buckets_expr)


def _sketched(
    hashed_docs: DataFrame, sketchers: Sequence[OrderMinHasher], stage: Materializer
) -> tuple[DataFrame, DataFrame, int]:
    """Sketch the documents and deduplicate identical texts.

    Returns a mapping from each ``doc_id`` to the minimum ``id`` among its exact duplicates, the
    result of ``_find_candidate_texts``, and the shuffle budget per pass in bytes.
    """
    schema = "doc_id bigint, digest binary, length int, keys array<bigint>"
    sketches = hashed_docs.mapInArrow(partial(_compute_sketches, sketchers), schema)
    sketches = aggregate(sketches, "doc_id", least="min(struct(digest, length, keys))")
    dedup_aggs = {"id": "min(doc_id)", "length": "first(length)", "keys": "first(keys)"}
    with staging(hashed_docs.sparkSession, "distinct-sketches") as stage_temp:
        with staging(hashed_docs.sparkSession, "sketches") as stage_sketches:
            sketches = stage_sketches(sketches.select("doc_id", "least.*"))
            distinct_texts = stage_temp(aggregate(sketches, "digest", **dedup_aggs))
            canonical_ids = stage(
                sketches.join(distinct_texts, "digest").select("doc_id", "id")
            )
        n_words = aggregate(distinct_texts, n="coalesce(sum(length), 0)").first().n
        shuffle_budget = max(_ROOM_PER_WORD * n_words, _LEAST_ROOM)
        return (
            canonical_ids,
            stage(_find_candidate_texts(distinct_texts, stage_temp)),
            shuffle_budget,
        )


def _find_pivot_edges(
    texts: DataFrame, threshold: float, stage: Materializer, shuffle_budget: int
) -> DataFrame:
    """Return edges from each pivot ``a`` to the similar texts ``b`` in its buckets."""
    eligible_buckets = (
        f"filter(places, place -> place.pivot_length >= floor({threshold}D * length))"
    )
    pivots = f"array_remove(array_distinct({eligible_buckets}.pivot), id)"

    def verify_pivot_pairs(pairs: DataFrame) -> DataFrame:
        pairs = pairs.join(select(texts, a="id", text_a="text"), "a")
        return pairs.mapInArrow(partial(_verify_pairs, threshold), "a bigint, b bigint")

    n_passes = wave_count(
        texts, f"{_BYTES_PER_WORD}L * length * (1 + size({pivots}))", shuffle_budget
    )
    pairs = select(texts, b="id", text_b="text", a=f"explode({pivots})")
    return run_in_passes(pairs, "xxhash64(a)", verify_pivot_pairs, stage, n_passes)


def _cluster_by_pivot(
    hashed_docs: DataFrame,
    candidates: DataFrame,
    threshold: float,
    stage: Materializer,
    shuffle_budget: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the components formed by pivot edges, and the texts that share a bucket across them."""
    with staging(hashed_docs.sparkSession, "seeker-texts") as stage_temp:
        texts = semi_join(
            hashed_docs.withColumnRenamed("doc_id", "id"), candidates.select("id")
        )
        texts = stage_temp(
            aggregate(texts, "id", text="min_by(text, digest)").join(candidates, "id")
        )
        clusters = connected_components(
            _find_pivot_edges(texts, threshold, stage_temp, shuffle_budget), stage
        )

        # Each pivot has already been compared with every text in its bucket, so exclude it.
        bucket_expr = "explode(filter(places, place -> place.pivot != id).bucket)"
        bucketed = candidates.join(clusters, "id", "left")
        bucketed = select(
            bucketed, "id", clan="coalesce(component, id)", bucket=bucket_expr
        )
        mixed_buckets = aggregate_for_join(
            bucketed, "bucket", mixed="min(clan) < max(clan)"
        ).filter("mixed")
        members = bucketed.join(mixed_buckets, "bucket")
        members = stage_temp(
            aggregate(members, "id", "clan", sketches="collect_list(bucket)")
        )
        return clusters, stage(
            prefilter_by_batch_keys(texts.drop("places"), members, "id").join(
                members, "id"
            )
        )


def _find_cross_cluster_edges(
    texts: DataFrame,
    threshold: float,
    block_size: int,
    stage: Materializer,
    shuffle_budget: int,
) -> DataFrame:
    """Return the edges needed to connect all similar candidate ``texts`` in different clusters."""
    bigrams = texts.select("id", "clan", "length", "text")
    bigrams = bigrams.mapInArrow(
        _hash_bigrams, "id bigint, clan bigint, length int, pairs array<bigint>"
    )
    with staging(texts.sparkSession, "word-pairs") as stage_temp:
        buckets = stage(
            assign_prefix_buckets(texts, bigrams, threshold, stage_temp, shuffle_budget)
        )
    candidates = prefilter_by_batch_keys(texts, buckets, "id").join(buckets, "id")
    candidates = stage(
        candidates.mapInArrow(_add_bitmaps, extend(candidates, outline="X''").schema)
    )

    def filter_members(members: DataFrame) -> DataFrame:
        return (
            tiled(members, _BITMAPS_PER_TEXT * block_size)
            .join(candidates.select("id", "length", "outline", "sketches"), "id")
            .repartition(*TILE_KEY)
            .sortWithinPartitions(*TILE_KEY)
            .mapInArrow(
                partial(_filter_candidates, threshold),
                "bucket bigint, id bigint, clan bigint",
            )
        )

    def find_edges(members: DataFrame) -> DataFrame:
        return (
            tiled(members, block_size)
            .join(filtered_texts, "id")
            .groupBy(*TILE_KEY)
            .applyInArrow(
                lambda tile: _find_tile_edges(threshold, tile), "a bigint, b bigint"
            )
        )

    n_passes = wave_count(
        candidates, f"size(buckets) * {_BITMAP_ROW_BYTES}", shuffle_budget
    )
    members = select(candidates, bucket="explode(buckets)", id="id", clan="clan")
    filtered_members = run_in_partitioned_passes(
        members, "bucket", filter_members, stage, n_passes
    )
    filtered_members = stage(
        aggregate(filtered_members, "id", "clan", buckets="collect_set(bucket)")
    )

    filtered_texts = candidates.drop("clan", "buckets").join(
        filtered_members.drop("clan"), "id"
    )
    row_bytes = (
        f"({_BITMAP_ROW_BYTES} + {_BYTES_PER_WORD}L * length + 8L * size(buckets))"
    )
    n_passes = wave_count(
        filtered_texts, f"size(buckets) * {row_bytes}", shuffle_budget
    )
    members = select(filtered_members, "id", "clan", bucket="explode(buckets)")
    return run_in_partitioned_passes(
        members, "xxhash64(bucket)", find_edges, stage, n_passes
    )


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    sketchers: Sequence[OrderMinHasher] = DEFAULT_HASHERS,
    block_size: int = 128,
) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id`` (the cluster's minimum id) and a ``kept`` flag.

    Texts whose k-mers have Jaccard similarity J and appear in the same order match on a sketch with
    probability J squared. With the default sketchers, a pair with J >= 0.8 on five-word shingles is
    almost certain to become a candidate. At an edit similarity of exactly 0.8, candidate recall is
    90% for texts of 20 words or more. ``block_size`` splits the work without affecting the clusters.

    Matching is sensitive to case and punctuation, but not to the type of whitespace. Null, empty
    and blank texts form one cluster. Rows with the same id are deduplicated to the text with the
    minimum digest; rows with a null id are dropped. Empty input gives empty output, and other
    columns are ignored.
    """
    if not 0.5 < threshold <= 1:
        raise ValueError("the threshold must be above 0.5 and at most 1")
    hashed_docs = extend(
        tables.texts(docs).filter("doc_id IS NOT NULL"), digest=_TEXT_DIGEST
    )
    with staging(docs.sparkSession, "near-duplicates") as stage:
        clusters, candidates, shuffle_budget = _sketched(hashed_docs, sketchers, stage)
        pivot_clusters, unresolved = _cluster_by_pivot(
            hashed_docs, candidates, threshold, stage, shuffle_budget
        )
        edges = _find_cross_cluster_edges(
            unresolved, threshold, block_size, stage, shuffle_budget
        )
        for components in (pivot_clusters, connected_components(edges, stage)):
            clusters = clusters.join(components, "id", "left")
            clusters = select(clusters, "doc_id", id="coalesce(component, id)")
        return materialize(
            select(clusters, "doc_id", class_id="id", kept="doc_id = id"), "classes"
        )


def drop_duplicates(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep one row of ``docs``, with all columns, per cluster from ``cluster_near_duplicates``."""
    rows = select(docs, "doc_id", digest=_TEXT_DIGEST, row="struct(*)")
    rows = rows.join(clusters.filter("kept").select("doc_id"), "doc_id", "left_semi")
    ranked = extend(
        rows, place="row_number() OVER (PARTITION BY doc_id ORDER BY digest)"
    )
    return ranked.filter("place = 1").select("row.*")
