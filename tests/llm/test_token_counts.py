from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from inkgrade.llm import queries, token_counts
from inkgrade.llm.token_counts import TokenCountCache
from inkgrade.llm.tokenizing import resolve_tokenizer_path
from tests.llm import corpus

BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def reference_token_counts(name: str, rows) -> Counter:
    texts = [text or "" for _, text in rows]
    if name.endswith(".model"):
        encoded = SentencePieceProcessor(
            model_file=resolve_tokenizer_path(name)
        ).encode(texts)
    else:
        tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
        encoded = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
    return Counter(
        (row[0], len(t.encode()), len(ids)) for row, t, ids in zip(rows, texts, encoded)
    )


def create_cache(spark, cache_dir, name: str = BYTE_LEVEL) -> TokenCountCache:
    return TokenCountCache(spark, str(cache_dir), resolve_tokenizer_path(name))


@pytest.fixture
def n_encoded(spark, monkeypatch):
    """Return an accumulator that counts the texts passed to a tokenizer."""
    accumulator = spark.sparkContext.accumulator(0)
    original_count = token_counts._count

    def count_spy(tokenizer, batches):
        for batch in original_count(tokenizer, batches):
            accumulator.add(len(batch))
            yield batch

    monkeypatch.setattr(token_counts, "_count", count_spy)
    return accumulator


@pytest.mark.parametrize("name", [BYTE_LEVEL, "word_bpe_49k.json", PIECES])
def test_edge_case_counts_match_reference_tokenizer(spark, tmp_path, name):
    rows = corpus.make_edge_case_rows(60_000)
    actual = create_cache(spark, tmp_path, name).count(
        corpus.with_conflicting_columns(corpus.documents(spark, rows))
    )
    assert corpus.to_row_counter(
        actual.drop("cached").toArrow()
    ) == reference_token_counts(name, rows)


@pytest.mark.parametrize("misses_are_broadcast", [True, False])
def test_only_distinct_cache_misses_are_encoded(
    spark, tmp_path, n_encoded, request, misses_are_broadcast
):
    if not misses_are_broadcast:
        request.getfixturevalue("nothing_fits_broadcast")
    first_batch = [(n, "a much copied text") for n in range(50)] + [
        (50, None),
        (51, ""),
        (52, "once"),
    ]
    actual = (
        create_cache(spark, tmp_path)
        .count(corpus.documents(spark, first_batch))
        .collect()
    )
    assert [row.cached for row in actual] == [False] * 53
    assert n_encoded.value == 3

    second_batch = [
        (0, "now changed"),
        (1, "a much copied text"),
        (60, "once"),
        (61, "now changed"),
    ]
    cache = create_cache(spark, tmp_path)
    for expected_cached in ([False, True, True, False], [True] * 4):
        actual = sorted(cache.count(corpus.documents(spark, second_batch)).collect())
        assert Counter(row[:3] for row in actual) == reference_token_counts(
            BYTE_LEVEL, second_batch
        )
        assert [row.cached for row in actual] == expected_cached
        assert n_encoded.value == 4
    assert sorted(row.counted_in for row in cache.entries().collect()) == [1, 1, 1, 2]


def test_changed_tokenizer_does_not_reuse_cached_counts(spark, tmp_path):
    rows = [(1, "Unbelievably  long-winded\nwords")]
    tokenizer_path = tmp_path / "tokenizer.json"
    for name, expected_cached in (
        (BYTE_LEVEL, False),
        ("word_bpe_49k.json", False),
        (BYTE_LEVEL, True),
    ):
        tokenizer_path.write_bytes(Path(resolve_tokenizer_path(name)).read_bytes())
        cache = TokenCountCache(spark, f"{tmp_path}/cache", str(tokenizer_path))
        (row,) = cache.count(corpus.documents(spark, rows)).collect()
        assert (Counter([row[:3]]), row.cached) == (
            reference_token_counts(name, rows),
            expected_cached,
        )


def test_texts_equal_after_normalization_share_cache_entry(spark, tmp_path):
    cache = create_cache(spark, tmp_path)
    docs = corpus.documents(spark, [(1, "a\r\nb"), (2, "a\nb")])
    actual = cache.count(docs, content=r"replace(text, '\r\n', '\n')").collect()
    assert [row.n_tokens for row in actual] == [3, 3] and cache.entries().count() == 1


def test_failed_run_leaves_cache_unchanged(spark, tmp_path, monkeypatch):
    cache = create_cache(spark, tmp_path)
    rows = [(1, "one"), (2, "two more")]
    cache.count(corpus.documents(spark, rows[:1]))
    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(token_counts, "_count", lambda tokenizer, batches: 1 / 0)
        cache.count(corpus.documents(spark, rows))
    actual = sorted(cache.count(corpus.documents(spark, rows)).collect())
    assert [(row.n_tokens, row.cached) for row in actual] == [(1, True), (2, False)]


def test_empty_input_returns_no_rows_and_caches_nothing(spark, tmp_path):
    cache = create_cache(spark, tmp_path)
    assert (
        cache.count(corpus.documents(spark, [])).count() == cache.entries().count() == 0
    )


def test_query_matches_reference_tokenizer(spark, tiny_dir):
    docs = (
        spark.read.parquet(f"{tiny_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    actual = queries.cached_token_counts(spark, tiny_dir).collect()
    assert Counter(row[:3] for row in actual) == reference_token_counts(
        BYTE_LEVEL, docs
    )
    assert {(row.over_limit, row.n_tokens > 1024) for row in actual} == {
        (True, True),
        (False, False),
    }
