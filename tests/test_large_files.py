"""Tests that large input files use batched counting without first scanning the text to measure it."""

from inkgrade.operators import word_batches
from inkgrade.operators.copies import deduplicate
from inkgrade.session import write_table
from tests.comparing import create_essays_df


def test_size_check_skips_text_scan_for_large_files(spark, tmp_path, monkeypatch):
    stored_df = write_table(
        create_essays_df(spark, ["Some words."] * 3), f"{tmp_path}/100% new essays"
    )
    essays_df = deduplicate(stored_df)
    text_bytes_calls = []
    monkeypatch.setattr(
        word_batches, "text_bytes", lambda df: text_bytes_calls.append(df) or 33
    )

    monkeypatch.setattr(word_batches, "LARGE_TEXT_BYTES", 30)
    assert word_batches.is_large_corpus(essays_df) and not text_bytes_calls
    monkeypatch.setattr(word_batches, "LARGE_TEXT_BYTES", 1 << 20)
    assert not word_batches.is_large_corpus(essays_df) and len(text_bytes_calls) == 1
