import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from inkgrade.llm import bpe, queries
from inkgrade.llm.split_pattern import RegexSplitter, library_classes
from inkgrade.llm.tokenizing import TOKEN_ID_DTYPE, resolve_tokenizer_path
from tests.llm import corpus

RANKS_FILE = resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken")
RANKS = bpe.read_ranks(RANKS_FILE)


def library(pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=RANKS, special_tokens={}
    )


REFERENCE_TOKENIZER = library(bpe.SPLIT_PATTERN)
NO_SPLIT_TOKENIZER = library("(?s).+")


def expected_ids(
    text: str | None, encoding: tiktoken.Encoding = REFERENCE_TOKENIZER
) -> bytes:
    return np.array(encoding.encode_ordinary(text or ""), TOKEN_ID_DTYPE).tobytes()


@settings(deadline=None, database=None)
@given(st.text(min_size=1) | st.text("ab ", min_size=1, max_size=200))
def test_merge_matches_tiktoken(piece):
    assert bpe.merge(piece.encode(), RANKS) == NO_SPLIT_TOKENIZER.encode_ordinary(piece)


def test_character_classes_match_tiktoken_for_all_code_points():
    splitter = RegexSplitter((bpe.SPLIT_PATTERN, library_classes(bpe.SPLIT_PATTERN)))
    # Unicode planes 4 to 13 are unassigned, and the last two are for private use.
    code_points = [*range(0xD800), *range(0xE000, 0x40000), *range(0xE0000, 0xE1000)]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    actual = [
        rank
        for piece in splitter.pieces(text)
        for rank in NO_SPLIT_TOKENIZER.encode_ordinary(piece)
    ]
    assert np.array_equal(actual, REFERENCE_TOKENIZER.encode_ordinary(text))


def test_recent_unicode_characters_match_tiktoken_ids(spark):
    texts = ["\u088f's", "a\U00011de0's \U000323b0'll 1\u088f " * 20]
    codec = bpe.ByteBpe(spark, RANKS_FILE, chunk_chars=48, overlap_chars=24)
    actual = sorted(codec.encode(corpus.documents(spark, enumerate(texts))).collect())
    assert [row.ids for row in actual] == list(map(expected_ids, texts))


@pytest.mark.parametrize("chunk, overlap", [(16_384, 256), (48, 24), (7, 3)])
def test_token_ids_are_independent_of_chunking(spark, chunk, overlap):
    rng = random.Random(chunk)
    fragments = ["'", "l", "ll", "s", " ", " ", "\n", "é", "😀", "7", "!", "word", " "]
    random_texts = ["".join(rng.choices(fragments, k=300)) for _ in range(30)]
    long_run_texts = [
        "x" * 20_000 + " tail",
        "a b c d e " * 20 + " " * 500 + "f g h i " * 20,
    ]
    rows = corpus.make_edge_case_rows(4000) + list(
        enumerate(random_texts + long_run_texts, 100)
    )
    codec = bpe.ByteBpe(spark, RANKS_FILE, chunk_chars=chunk, overlap_chars=overlap)
    actual = codec.round_trip(
        corpus.with_conflicting_columns(corpus.documents(spark, rows))
    ).collect()
    expected = [
        (doc_id, expected_ids(text), (text or "").encode()) for doc_id, text in rows
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_chunk_overlaps_confirm_all_but_trailing_boundaries_of_plain_text(spark):
    text = " ".join(corpus.generate_words(2, 500))
    codec = bpe.ByteBpe(spark, RANKS_FILE, chunk_chars=200, overlap_chars=64)
    ends = [match.end() for match in regex.finditer(bpe.SPLIT_PATTERN, text)]
    assert (
        codec.pretokenize(corpus.documents(spark, [(1, text)])).first().ends
        == ends[:-3]
    )


def test_rejects_misaligned_boundaries_even_when_chunks_agree(spark):
    pattern = r"\p{N}{1,3}|\P{N}+"
    text = "x" + "1234567" * 60
    codec = bpe.ByteBpe(spark, RANKS_FILE, pattern, chunk_chars=30, overlap_chars=21)
    actual = codec.encode(corpus.documents(spark, [(1, text)])).first()
    assert actual.ids == expected_ids(text, library(pattern))


def test_decode_returns_raw_bytes(spark):
    truncated_utf8_ids = np.array(
        [RANKS[b"a"], RANKS[b"\xc3"]], TOKEN_ID_DTYPE
    ).tobytes()
    df = corpus.table(
        spark, [(1, truncated_utf8_ids), (2, None)], "doc_id bigint, ids binary"
    )
    decoded = bpe.ByteBpe(spark, RANKS_FILE).decode(df).orderBy("doc_id").collect()
    assert [row.decoded for row in decoded] == [b"a\xc3", b""]


def test_empty_input_returns_no_rows(spark):
    assert (
        bpe.ByteBpe(spark, RANKS_FILE).encode(corpus.documents(spark, [])).count() == 0
    )


def test_query_matches_tiktoken(spark, tiny_dir):
    actual = {
        row[0]: tuple(row[1:])
        for row in queries.bpe_round_trip(spark, tiny_dir).collect()
    }
    expected = {}
    for doc in pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist():
        ids = expected_ids(doc["text"])
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, doc["text"].encode())
        )
        expected[doc["doc_id"]] = (len(ids) // 4, *digests)
    assert actual == expected
