"""Tests that batched encoding for large corpora produces the same vectors as unbatched encoding."""

from inkgrade.operators import word_batches
from inkgrade.operators.hashed_grams import HashedEncoder
from tests.comparing import create_essays_df
from tests.test_word_batches import generate_edge_case_texts


def test_batched_encoding_matches_projection(spark, monkeypatch, capsys):
    essays_df = create_essays_df(spark, generate_edge_case_texts()).coalesce(2)
    encoder = HashedEncoder(37, (3, 1, 2))
    projected_df = encoder.encode(essays_df)
    expected = sorted(projected_df.collect())

    monkeypatch.setattr(word_batches, "LARGE_TEXT_BYTES", 1000)
    for batch_bytes in (1, 50_000):
        monkeypatch.setattr(word_batches, "BATCH_TEXT_BYTES", batch_bytes)
        batched_df = encoder.encode(essays_df)
        assert batched_df.dtypes == projected_df.dtypes
        assert sorted(batched_df.collect()) == expected
    batched_df.explain()
    assert "md5" not in capsys.readouterr().out
