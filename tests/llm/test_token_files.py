import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from inkgrade.llm import bit_packing, queries
from inkgrade.llm.token_files import TokenFiles, write_token_files
from inkgrade.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    WordCachingTokenizer,
    resolve_tokenizer_path,
)
from inkgrade.llm.workers import WordCache
from inkgrade.sources.tables import MissingInputError
from tests.llm import corpus

WORD_FILE = resolve_tokenizer_path("word_bpe_49k.json")
BYTE_FILE = resolve_tokenizer_path("byte_bpe_50k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(WORD_FILE)


def expected_ids(
    text: str | None, tokenizer: Tokenizer = REFERENCE_TOKENIZER
) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def make_prefix_space_tokenizer() -> Tokenizer:
    tokenizer = Tokenizer.from_file(BYTE_FILE)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    return tokenizer


@pytest.mark.parametrize(
    "library",
    [
        REFERENCE_TOKENIZER,
        Tokenizer.from_file(BYTE_FILE),
        make_prefix_space_tokenizer(),
    ],
)
def test_word_caching_tokenizer_matches_full_text_encoding(library, monkeypatch):
    monkeypatch.setattr(WordCache, "max_words", 50)
    tokenizer = WordCachingTokenizer(library.to_str())
    latin_text = st.text(
        st.characters(max_codepoint=0xFF, categories=["L", "Zs"]), max_size=8
    )
    edge_case_text = st.text("aZs.,' \n\t  \u0085\x1ćé7!Σ")

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.text()
            | latin_text
            | edge_case_text
            | st.sampled_from(corpus.EDGE_CASE_TEXTS[1:]),
            min_size=1,
        )
    )
    def assert_ids_match(texts):
        ids, offsets = tokenizer.encode(pa.array(texts), 2)
        actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
        assert actual == [expected_ids(text, library) for text in texts]

    assert_ids_match()


def written(ids: np.ndarray, bits: int) -> bytes:
    stream = pa.BufferOutputStream()
    writer = bit_packing.TokenFileWriter(stream, bits, block_ids=16)
    for chunk in np.array_split(ids, 7):
        writer.append(chunk)
    writer.finish()
    return stream.getvalue().to_pybytes()


@pytest.mark.parametrize("bits", range(1, 33))
def test_every_bit_width_packs_densely_and_supports_range_reads(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 101).astype(TOKEN_ID_DTYPE)
    packed_int = sum(int(value) << (bits * i) for i, value in enumerate(ids))
    assert bit_packing.pack(ids, bits) == packed_int.to_bytes(13 * bits, "little")
    reader = bit_packing.TokenFileReader(pa.BufferReader(written(ids, bits)))
    for start, stop in [(0, 101), (15, 17), (16, 32), (100, 101), (40, 40)]:
        np.testing.assert_array_equal(reader.read(start, stop), ids[start:stop])


def test_bit_width_is_minimal_and_overflow_is_rejected():
    vocab_sizes = 1, 2, 3, 32_000, 65_536, 65_537
    assert list(map(bit_packing.bits_for, vocab_sizes)) == [1, 1, 2, 15, 16, 17]
    with pytest.raises(ValueError, match="does not fit"):
        bit_packing.pack(np.array([8], TOKEN_ID_DTYPE), 3)


def test_corruption_is_detected_per_block():
    file_bytes = written(np.arange(64, dtype=TOKEN_ID_DTYPE), 7)
    # Deliberately corrupt one byte of the first block, then test a truncated file.
    reader = bit_packing.TokenFileReader(pa.BufferReader(b"\xff" + file_bytes[1:]))
    assert reader.read(16, 18).tolist() == [16, 17]
    with pytest.raises(bit_packing.CorruptTokenFileError):
        reader.read(0, 1)
    with pytest.raises(bit_packing.CorruptTokenFileError):
        bit_packing.TokenFileReader(pa.BufferReader(file_bytes[:-3]))


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path):
    rows = corpus.make_edge_case_rows()[::-1]
    path = f"{tmp_path}/with space"
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        output_dir = Path(
            write_token_files(docs, path, WORD_FILE, 2, block_ids=64).folder
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list(output_dir.glob("ids/*.ids"))) > 1
    (output_dir / "ids" / "00000000-unfinished.ids").write_bytes(b"left by a lost task")

    files = TokenFiles.open(spark, path)
    actual = files.read().orderBy("start").collect()
    expected = [
        (doc_id, np.array(expected_ids(text), TOKEN_ID_DTYPE).tobytes())
        for doc_id, text in rows
    ]
    assert Counter((row.doc_id, row.ids) for row in actual) == Counter(expected)
    doc_ids = [-1 if row.doc_id is None else row.doc_id for row in actual]
    assert doc_ids == sorted(doc_ids)
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([len(row.ids) // 4 for row in actual])[:-1],
    ]

    subset = (
        files.read(files.index().filter("doc_id IN (3, 7, 9)"))
        .orderBy("start")
        .collect()
    )
    assert subset == [row for row in actual if row.doc_id in (3, 7, 9)]


def test_empty_input_writes_empty_index(spark, tmp_path):
    with pytest.raises(MissingInputError):
        TokenFiles.open(spark, str(tmp_path))
    files = write_token_files(corpus.documents(spark, []), str(tmp_path), WORD_FILE, 2)
    assert files.read().count() == 0


def test_query_matches_reference_tokenizer(spark, tiny_dir):
    expected, start = [], 0
    for doc in (
        pq.read_table(f"{tiny_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array(expected_ids(doc["text"]), TOKEN_ID_DTYPE)
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.bit_packed_tokens(spark, tiny_dir).collect()))
        == expected
    )
