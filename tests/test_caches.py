"""Tests for the encoders and the caches that avoid recomputation across runs."""

from datetime import UTC, datetime

import numpy as np
import pytest

from inkgrade.operators.caches import EmbeddingCache, upsert_features
from inkgrade.operators.embeddings import VocabularyEncoder
from inkgrade.operators.structure import measure
from inkgrade.operators.transformer import (
    MODEL_FILE,
    TOKENIZER_FILE,
    TransformerEncoder,
)
from inkgrade.sources import store
from tests.comparing import assert_tables_equal, create_essays_df, table

ESSAY_SCHEMA = "text_id string, full_text string"
TOKEN_VECTORS = {
    "[PAD]": [9.0, 9.0],
    "[UNK]": [-1.0, 0.0],
    "[CLS]": [1.0, 1.0],
    "[SEP]": [-1.0, -1.0],
    "cat": [3.0, 0.0],
    "dog": [0.0, 4.0],
}


def create_encoder(spark, vectors=TOKEN_VECTORS, max_len: int = 5) -> VocabularyEncoder:
    vocabulary = table(spark, "piece string, vec array<float>", *vectors.items())
    return VocabularyEncoder.of(vocabulary, max_len, width=2)


def test_vocabulary_encoder_truncates_and_falls_back_to_unk(spark):
    essays = create_essays_df(spark, ["Cat DOG", "dog dog dog cat", "eel", None])
    rows = sorted(
        create_encoder(spark, TOKEN_VECTORS | {"eel": [np.nan, 1.0]})
        .encode(essays)
        .collect()
    )
    assert [row.n_tokens for row in rows] == [4, 5, 3, 2]
    expected = [[0.6, 0.8], [0, 1], [-1, 0], [0, 0]]
    np.testing.assert_allclose([row.embedding for row in rows], expected)


def write_lookup_model(model_dir) -> None:
    """Write an ONNX model that outputs each token's vector as its hidden state, and its tokenizer."""
    tokenizers = pytest.importorskip("tokenizers")

    def encode_field(field_number: int, *parts: bytes) -> bytes:
        size = sum(map(len, parts))
        return bytes([field_number << 3 | 2, size & 127 | 128, size >> 7]) + b"".join(
            parts
        )

    def encode_value_info(field_number: int, name: bytes, elem_type: int) -> bytes:
        return encode_field(
            field_number,
            encode_field(1, name),
            encode_field(2, encode_field(1, bytes([8, elem_type]))),
        )

    weights = np.array(list(TOKEN_VECTORS.values()), "<f4")
    shape_and_type = bytes([8, weights.shape[0], 8, weights.shape[1], 16, 1])
    graph = (
        encode_field(
            1,
            encode_field(1, b"v"),
            encode_field(1, b"input_ids"),
            encode_field(2, b"state"),
            encode_field(4, b"Gather"),
        ),
        encode_field(
            5, shape_and_type, encode_field(8, b"v"), encode_field(9, weights.tobytes())
        ),
        encode_value_info(11, b"input_ids", 7),
        encode_value_info(12, b"state", 1),
    )
    (model_dir / MODEL_FILE).write_bytes(
        bytes([8, 8]) + encode_field(7, *graph) + encode_field(8, bytes([16, 17]))
    )

    vocab = {token: token_id for token_id, token in enumerate(TOKEN_VECTORS)}
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel(vocab, unk_token="[UNK]")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.BertProcessing(
        ("[SEP]", 3), ("[CLS]", 2)
    )
    tokenizer.save(str(model_dir / TOKENIZER_FILE))


def test_transformer_pooling_ignores_padding_and_batching(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    write_lookup_model(tmp_path)
    essays = create_essays_df(
        spark, [None, "cat", "dog cat eel dog cat", "eel dog"] * 12
    )
    encoder = TransformerEncoder.of(spark, str(tmp_path), max_len=5, batch_size=4)
    assert_tables_equal(
        encoder.encode(essays).toArrow(), create_encoder(spark).encode(essays).toArrow()
    )


def test_cache_encodes_only_misses_and_invalidates_stale_vectors(spark, tmp_path):
    encoder = create_encoder(spark)
    first_batch = table(spark, ESSAY_SCHEMA, ("a", "cat"), ("a", "cat"), ("b", None))
    second_batch = table(spark, ESSAY_SCHEMA, ("a", "dog"), ("b", ""))
    assert EmbeddingCache(spark, str(tmp_path), encoder).update(first_batch) == 1

    cache = EmbeddingCache(spark, str(tmp_path), encoder)
    assert sorted(cache.encode(second_batch).collect()) == [
        ("a", 3, [0, 1]),
        ("b", 2, [0, 0]),
    ]
    assert cache.update(first_batch) == 0
    runs = sorted(cache.entries().select("text_id", "encoded_in").collect())
    assert runs == [("a", 1), ("a", 2), ("b", 1)]

    retrained_encoder = create_encoder(spark, TOKEN_VECTORS | {"dog": [2.0, 0.0]})
    assert EmbeddingCache(spark, str(tmp_path), retrained_encoder).entries().isEmpty()


def test_encoding_resumes_after_interruption_and_ignores_uncommitted_output(
    spark, tmp_path
):
    encoder = create_encoder(spark)
    essays = create_essays_df(spark, ["dog", "cat dog", "cat cat dog"] * 10)
    interrupted_cache = EmbeddingCache(spark, str(tmp_path), encoder, n_shards=2)
    next(interrupted_cache.steps(essays))
    interrupted_cache.entries().write.parquet(
        f"{tmp_path}/000000002-unfinished/vectors"
    )

    resumed_cache = EmbeddingCache(spark, str(tmp_path), encoder, n_shards=2)
    assert resumed_cache.update(essays) == 1
    stored = resumed_cache.entries().toArrow()
    assert set(stored["encoded_in"].to_pylist()) == {1, 2}
    expected = encoder.encode(essays).toArrow()
    assert_tables_equal(stored.select(expected.column_names), expected)


class RunTaggedLengthExtractor:
    """Stub extractor that tags each row with the run that computed it."""

    names = ("char_count", "computed_in")

    def __init__(self, run: int, version: str = "lists"):
        self.run, self.version = run, version

    def extract(self, essays):
        features_df = measure(essays, ["char_count"], *essays.columns)
        return features_df.selectExpr("*", f"{self.run} AS computed_in")


def test_feature_upsert_recomputes_and_writes_only_changed_rows(spark, tmp_path):
    def run_upsert(extractor, *rows) -> dict:
        schema = f"submission_id bigint, submitted_at timestamp, {ESSAY_SCHEMA}"
        submissions = (
            (submission_id, datetime(2024, 9, day, tzinfo=UTC), *rest)
            for submission_id, day, *rest in rows
        )
        stored = upsert_features(
            table(spark, schema, *submissions), extractor, str(tmp_path)
        ).collect()
        assert len(stored) == len({row.text_id for row in stored})
        columns = ("submission_id", "outcome", *extractor.names)
        return {row.text_id: tuple(row[column] for column in columns) for row in stored}

    def read_last_written_ids() -> set[str]:
        written_df = store.read_published(spark, str(tmp_path), "features")
        return {row.text_id for row in written_df.collect()}

    first_batch = [
        (1, 5, "same", None),
        (2, 5, "edit", "a"),
        (3, 5, "idle", "ab"),
        (4, 5, "late", "abc"),
    ]
    run_upsert(RunTaggedLengthExtractor(run=1), *first_batch)
    second_batch = [
        (5, 6, "same", ""),
        (6, 6, "edit", "a "),
        (7, 1, "late", "older"),
        (8, 6, "new", "x"),
    ]
    assert run_upsert(
        RunTaggedLengthExtractor(run=2), *second_batch, *second_batch
    ) == {
        "same": (5, "kept", 0, 1),
        "edit": (6, "updated", 2, 2),
        "idle": (3, "kept", 2, 1),
        "late": (4, "kept", 3, 1),
        "new": (8, "inserted", 1, 2),
    }
    assert read_last_written_ids() == {"same", "edit", "new"}

    assert run_upsert(RunTaggedLengthExtractor(run=0), *second_batch)["edit"] == (
        6,
        "kept",
        2,
        2,
    )
    assert read_last_written_ids() == set()
    assert run_upsert(
        RunTaggedLengthExtractor(run=3, version="other lists"), *second_batch
    )["new"] == (8, "updated", 1, 3)

    mismatched_extractor = RunTaggedLengthExtractor(run=4)
    mismatched_extractor.names = ("char_count",)
    with pytest.raises(ValueError, match="other feature columns"):
        run_upsert(mismatched_extractor, *second_batch)
