import random
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from inkgrade.llm import alignment, order_minhash, prefix_filter, queries
from inkgrade.llm.alignment import are_similar, banded_edit_distance
from inkgrade.llm.order_minhash import (
    OrderMinHasher,
    bucket_keys,
    drop_duplicates,
    cluster_near_duplicates,
    hash_kmer_occurrences,
    may_be_similar,
    outline,
    hash_words,
)
from tests.llm import corpus

SEQUENCES = st.lists(st.integers(0, 2), max_size=25).map(np.array)


def reference_edit_distance(a, b) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def apply_random_edits(words: list[str], seed: int, n_edits: int) -> list[str]:
    rng, words = random.Random(seed), list(words)
    for n in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice(
            [[], [f"new{seed}x{n}"], [words[i], f"new{seed}x{n}"]]
        )
    return words


def apply_random_substitutions(words: list[str], seed: int, n_edits: int) -> list[str]:
    positions = set(random.Random(seed).sample(range(len(words)), n_edits))
    return [
        f"new{seed}x{i}" if i in positions else word for i, word in enumerate(words)
    ]


@settings(deadline=None, database=None, max_examples=400)
@given(SEQUENCES, SEQUENCES, st.integers(0, 26), st.integers(1, 30))
def test_banded_edit_distance_matches_reference_within_limit(a, b, limit, stride):
    distance = reference_edit_distance(a, b)
    with mock.patch.object(alignment, "_STRIDE", stride):
        assert banded_edit_distance(a, b, limit) == (
            distance if distance <= limit else None
        )


def test_similarity_threshold_is_inclusive():
    words = np.arange(10)
    assert are_similar(words, words[2:], 0.8) and not are_similar(words, words[3:], 0.8)


def test_repeated_kmers_get_distinct_hashes():
    hashes = hash_kmer_occurrences(np.ones(30, np.uint64), 5)
    assert len(set(hashes)) == 26
    assert list(hashes[:6]) == list(hash_kmer_occurrences(np.ones(10, np.uint64), 5))


def test_sketch_collision_rate_reflects_overlap_and_order():
    words = np.random.default_rng(0).integers(1 << 62, size=3000, dtype=np.uint64)
    sketch = OrderMinHasher(n_sketches=2000).keys
    swapped_rate = np.mean(sketch(words) == sketch(np.roll(words, 1500)))
    overlap_rate = np.mean(sketch(words) == sketch(words[:2400]))
    assert abs(swapped_rate - 0.5) < 0.05 and abs(overlap_rate - 0.8**2) < 0.05


@pytest.mark.parametrize("n_words", [20, 50, 200])
@pytest.mark.parametrize("edit", ["substitute", "delete", "insert"])
@pytest.mark.parametrize("evenly", [False, True])
def test_bucket_recall_at_threshold_is_at_least_90_percent(n_words, edit, evenly):
    rng, shares_bucket = np.random.default_rng(0), []
    for _ in range(1000):
        words, new_words = rng.integers(1 << 63, size=(2, n_words), dtype=np.uint64)
        period = 4 if edit == "insert" else 5
        positions = np.arange(n_words) if evenly else rng.permutation(n_words)
        edit_mask = (positions % period == rng.integers(period)) & (
            positions < n_words - n_words % period
        )
        edited = {
            "substitute": np.where(edit_mask, new_words, words),
            "delete": words[~edit_mask],
            "insert": np.insert(words, np.flatnonzero(edit_mask), new_words[edit_mask]),
        }[edit]
        shares_bucket.append((bucket_keys(words) == bucket_keys(edited)).any())
    assert are_similar(words, edited, 0.8) and not are_similar(words, edited, 0.81)
    assert np.mean(shares_bucket) >= 0.9


def test_clusters_match_all_pairs_reference_with_skewed_buckets(spark):
    base = [corpus.generate_words(seed, 200) for seed in range(40)]
    passage = corpus.generate_words(99, 120)
    texts = [
        *base,
        *(apply_random_edits(words, n, 4) for n, words in enumerate(base[:20])),
    ]
    texts += [base[0]] * 30 + [
        apply_random_edits(base[1], seed, 2) for seed in range(100, 180)
    ]
    texts += [words[100:] + words[:100] for words in base[20:25]]
    texts += [passage + corpus.generate_words(seed, 45) for seed in range(200, 260)]
    texts += [apply_random_edits(texts[-1], 1, 1), apply_random_edits(texts[-2], 2, 1)]
    # Add a transitive chain with dissimilar endpoints, then an oversized bucket whose shortest
    # text matches no other member.
    texts += [
        corpus.generate_words(300, 400)[start : start + 200]
        for start in range(0, 120, 15)
    ]
    random.Random(0).shuffle(texts)
    other = corpus.generate_words(400, 200)
    texts += [
        other[:150],
        *(apply_random_edits(other, seed, 1) for seed in range(500, 540)),
    ]

    texts = list(map(" ".join, texts))
    result = cluster_near_duplicates(
        corpus.documents(spark, enumerate(texts)), block_size=24
    ).collect()
    words = hash_words(pa.array(texts))
    shingles = [
        set(hash_kmer_occurrences(doc_words, 2).tolist()) for doc_words in words
    ]
    pairs = (
        p
        for p in combinations(range(len(texts)), 2)
        if len(shingles[p[0]] & shingles[p[1]]) > 90
    )
    edges = [(a, b) for a, b in pairs if are_similar(words[a], words[b], 0.8)]
    expected = corpus.components(range(len(texts)), edges)
    assert {row.doc_id: row.class_id for row in result} == expected


def test_tiling_clusters_oversized_bucket_when_no_pivot_matches(spark):
    words = corpus.generate_words(5, 1000)
    # Single-k-mer sketches ignore order, so text 0 is the pivot of nearly every bucket even though
    # it matches no other text.
    texts = [words[500:] + words[:500], *([*words, f"end{n}"] for n in range(20))]
    docs = corpus.documents(spark, enumerate(map(" ".join, texts)))
    result = cluster_near_duplicates(
        docs, sketchers=[OrderMinHasher(picks=1)], block_size=8
    ).collect()
    assert {row.doc_id: row.class_id for row in result} == {0: 0} | dict.fromkeys(
        range(1, 21), 1
    )


@pytest.mark.parametrize("n_edits", [10, 20])
def test_thousands_of_near_duplicates_form_one_cluster(spark, n_edits):
    words = corpus.generate_words(7, 200)
    texts = [
        words,
        *(apply_random_substitutions(words, seed, n_edits) for seed in range(2999)),
    ]
    result = cluster_near_duplicates(
        corpus.documents(spark, enumerate(map(" ".join, texts)))
    ).collect()
    n_clusters = len({row.class_id for row in result})
    assert (len(result), n_clusters) == (3000, 1)


def test_pairs_sharing_only_oversized_buckets_match_without_pivot(spark):
    passage, texts = corpus.generate_words(8, 100), []
    for seed in range(100, 200):
        # Every fourth word of the suffix differs, so a pair shares only k-mers of the passage.
        suffix = corpus.generate_words(seed, 60)
        edited_suffix = [
            word if i % 4 else f"new{seed}x{i}" for i, word in enumerate(suffix)
        ]
        texts += [" ".join(passage + suffix), " ".join(passage + edited_suffix)]
    keys = list(map(OrderMinHasher().keys, hash_words(pa.array(texts))))
    edges = [(a, a + 1) for a in range(0, 200, 2) if (keys[a] == keys[a + 1]).any()]
    docs = corpus.documents(spark, enumerate(texts))
    result = cluster_near_duplicates(
        docs, sketchers=[OrderMinHasher()], block_size=24
    ).collect()
    n_dropped = sum(not row.kept for row in result)
    assert n_dropped == len(edges) > 95
    assert {row.doc_id: row.class_id for row in result} == corpus.components(
        range(200), edges
    )


def test_boilerplate_bucket_is_pruned_before_tiling_without_losing_matches(
    spark, monkeypatch
):
    passage = [f"shared{i}" for i in range(50)]
    texts = [passage + [f"own{n}x{i}" for i in range(50)] for n in range(2000)]
    # Near-duplicates exactly at the threshold, with edits spaced to break the most bigrams.
    edit_positions = range(59, 99, 2)
    texts += [
        [w + "!" * (i in edit_positions) for i, w in enumerate(words)]
        for words in texts[:40]
    ]
    words = hash_words(pa.array(map(" ".join, texts)))
    keys = list(map(bucket_keys, words))
    pairs = (
        (a, b)
        for a in range(40)
        for b in range(2000, 2040)
        if (keys[a] == keys[b]).any()
    )
    edges = [
        (a, b)
        for a, b in pairs
        if reference_edit_distance(texts[a][50:], texts[b][50:]) <= 20
    ]

    row_counts = []
    original_tiled = order_minhash.tiled
    monkeypatch.setattr(
        order_minhash,
        "tiled",
        lambda *args: row_counts.append(original_tiled(*args).count())
        or original_tiled(*args),
    )
    result = cluster_near_duplicates(
        corpus.documents(spark, enumerate(map(" ".join, texts)))
    ).collect()
    assert {row.doc_id: row.class_id for row in result} == corpus.components(
        range(2040), edges
    )
    assert len(edges) == 40 and 0 < max(row_counts) <= 80


def test_oversized_bucket_with_rotated_texts_limits_text_replication(
    spark, monkeypatch
):
    words = [f"word{i}" for i in range(200)]
    texts = [apply_random_substitutions(words, seed, 4) for seed in range(100)]
    # Rotations keep all words and nearly all bigrams, so only an alignment tells them apart.
    texts += [words[i:] + words[:i] for i in (50, 100, 150, 152)]

    row_counts = []
    original_tiled = order_minhash.tiled
    monkeypatch.setattr(
        order_minhash,
        "tiled",
        lambda *args: row_counts.append(original_tiled(*args).count())
        or original_tiled(*args),
    )
    result = cluster_near_duplicates(
        corpus.documents(spark, enumerate(map(" ".join, texts)))
    ).collect()
    expected = dict.fromkeys(range(100), 0) | {100: 100, 101: 101, 102: 102, 103: 102}
    assert {row.doc_id: row.class_id for row in result} == expected
    n_outlines, n_texts = row_counts
    assert n_texts < 5 * len(texts) < n_outlines / 5


def _make_near_duplicate_pairs(
    n_pairs: int, length: int, vocab_size: int
) -> list[list[str]]:
    """Generate pairs of texts that share a 60% prefix, each pair followed by the prefix itself.

    The vocabulary is small, so bigrams also recur in unrelated texts.
    """
    rng = random.Random(0)
    vocabulary = [f"w{n}" for n in range(vocab_size)]
    texts = []
    for _ in range(n_pairs):
        passage = rng.choices(vocabulary, k=length * 3 // 5)
        texts += [
            passage + rng.choices(vocabulary, k=length * 2 // 5) for _ in range(2)
        ]
        texts.append(passage)
    return texts


def test_long_texts_are_not_shuffled_for_dissimilar_candidates(spark, monkeypatch):
    texts = _make_near_duplicate_pairs(12, 10_000, 150)
    row_counts = []
    original_tiled = order_minhash.tiled

    def spy_tiled(members, block_size):
        if block_size == 128:
            row_counts.append(original_tiled(members, block_size).count())
        return original_tiled(members, block_size)

    monkeypatch.setattr(order_minhash, "tiled", spy_tiled)
    result = cluster_near_duplicates(
        corpus.documents(spark, enumerate(map(" ".join, texts)))
    ).collect()
    assert [row.kept for row in result] == [True] * len(texts)
    assert sum(row_counts) <= 5 * len(texts)


def test_steps_larger_than_corpus_run_in_multiple_passes_without_losing_matches(
    spark, monkeypatch
):
    texts = _make_near_duplicate_pairs(20, 100, 40)
    texts += [[*words[:-1], "changed"] for words in texts[::3]]
    required_passes = []
    original_wave_count = order_minhash.wave_count

    def force_two_passes(*args):
        required_passes.append(original_wave_count(*args))
        return 2

    monkeypatch.setattr(order_minhash, "_LEAST_ROOM", 1)
    monkeypatch.setattr(order_minhash, "wave_count", force_two_passes)
    monkeypatch.setattr(
        prefix_filter, "wave_count", lambda *args: 1 + force_two_passes(*args)
    )
    result = cluster_near_duplicates(
        corpus.documents(spark, enumerate(map(" ".join, texts)))
    ).collect()
    edges = [(3 * n, 60 + n) for n in range(20)]
    assert {row.doc_id: row.class_id for row in result} == corpus.components(
        range(80), edges
    )
    assert len(required_passes) == 4 and min(required_passes[:3]) > 1


def test_outline_prefilter_has_no_false_negatives_and_few_false_positives():
    bases = [
        [f"w{n}x{i % 700}" for i in range(n)] for n in (0, 1, 5, 10, 200, 1000, 6000)
    ]
    texts = [*bases, *(words[len(words) // 5 :] for words in bases)]
    texts += [apply_random_substitutions(words, 0, len(words) // 5) for words in bases]
    texts += [apply_random_substitutions(words, 1, len(words) // 2) for words in bases]
    words = hash_words(pa.array(map(" ".join, texts)))
    rows = pa.table(
        {"outline": list(map(outline, words)), "length": list(map(len, words))}
    )
    passed = may_be_similar(0.8, rows, np.arange(len(rows)), np.arange(len(rows)))
    similar = np.array([[are_similar(a, b, 0.8) for b in words] for a in words])
    assert passed[similar].all() and passed[~similar].mean() < 0.05


def test_deduplicates_edge_case_rows(spark):
    long_text = corpus.generate_words(1, 60_000)
    rows = corpus.make_edge_case_rows(60_000) + [
        (20, "\n".join(apply_random_edits(long_text, 0, 300))),
        (21, " one "),
    ]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    clusters = cluster_near_duplicates(docs)
    expected = (
        {n: n for n in range(4, 11)} | dict.fromkeys(range(4), 0) | {20: 10, 21: 4}
    )
    assert sorted(map(tuple, clusters.collect())) == sorted(
        (n, c, n == c) for n, c in expected.items()
    )
    deduplicated = drop_duplicates(docs, clusters)
    assert deduplicated.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated.collect()) == sorted(
        set(expected.values())
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(corpus.documents(spark, [])).count() == 0


def test_query_clusters_texts_with_high_jaccard_similarity(spark, tiny_dir):
    cluster_ids = {
        row.doc_id: row.class_id
        for row in queries.near_duplicate_classes(spark, tiny_dir).collect()
    }
    shingles = {}
    for doc in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect():
        (words,) = hash_words(pa.array([doc.text]))
        shingles[doc.doc_id] = set(hash_kmer_occurrences(words, 5).tolist())
    assert cluster_ids.keys() == shingles.keys()
    for (a, left), (b, right) in combinations(shingles.items(), 2):
        jaccard = len(left & right) / len(left | right)
        assert jaccard > 0.1 if cluster_ids[a] == cluster_ids[b] else jaccard < 0.8
