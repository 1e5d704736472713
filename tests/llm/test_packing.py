import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from inkgrade.llm import packing, queries
from inkgrade.llm.tokenizing import TOKEN_ID_DTYPE, tokenize, resolve_tokenizer_path
from tests.llm import corpus

TOKENIZER_FILE = resolve_tokenizer_path("byte_bpe_50k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_FILE)
LENGTHS_SCHEMA = "doc_id bigint, piece int, length bigint"


def expected_pieces(doc_id, text, capacity):
    ids = np.array(
        [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2],
        TOKEN_ID_DTYPE,
    )
    ends = list(range(len(ids), 0, -capacity))[::-1]
    for piece, (start, end) in enumerate(zip([0, *ends], ends)):
        yield doc_id, piece, start, end - start, ids[start:end].tobytes()


def validate_and_count_tokens(packed_rows, capacity) -> dict[int, int]:
    """Assert that each sequence is contiguous and within capacity, and return its token count."""
    token_counts = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == token_counts[row.sequence_id]
        token_counts[row.sequence_id] += row.length
    assert max(token_counts.values()) <= capacity
    return token_counts


def test_each_placement_minimises_sum_of_squares():
    def sum_of_squares(gaps):
        return sum(n * n for gap, n in Counter(gaps).items() if gap)

    rng = random.Random(0)
    sequences = packing.OpenSequences(20)
    gaps = []
    for length in (rng.randint(1, 20) for _ in range(500)):
        candidate_costs = [
            sum_of_squares([*gaps[:i], gap - length, *gaps[i + 1 :]])
            for i, gap in enumerate(gaps)
            if gap >= length
        ]
        sequence_id, offset = sequences.place(length)
        if not candidate_costs:
            gaps.append(20)
        assert offset == 20 - gaps[sequence_id]
        gaps[sequence_id] -= length
        assert sum_of_squares(gaps) == min(
            candidate_costs, default=sum_of_squares(gaps)
        )


def test_splits_packs_and_assembles_edge_case_rows(spark):
    rows = [
        *corpus.make_edge_case_rows(800),
        (50, " a" * 31),
        (51, " a" * 32),
        (52, " a" * 63),
    ]
    tokens = tokenize(
        corpus.with_conflicting_columns(corpus.documents(spark, rows)),
        TOKENIZER_FILE,
        2,
    )
    packed = packing.pack_pieces(
        corpus.with_conflicting_columns(packing.split_documents(tokens, 32)), 32, 50
    )
    result = packed.collect()
    expected = [piece for row in rows for piece in expected_pieces(*row, 32)]
    assert Counter(tuple(row[:5]) for row in result) == Counter(expected)
    assert {row.file for row in result} == {"extra"}

    sequences = {
        row.sequence_id: row.ids for row in packing.assemble_sequences(packed).collect()
    }
    assert {
        sequence_id: len(ids) // 4 for sequence_id, ids in sequences.items()
    } == validate_and_count_tokens(result, 32)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in result
    )


def test_tie_breaking_is_independent_of_partitioning(spark):
    pieces = corpus.table(
        spark, [(n, 0, 1 + n * 7 % 10) for n in range(300)], LENGTHS_SCHEMA
    )
    single_partition, multi_partition = (
        packing.pack_pieces(pieces.repartition(n), 16, 100).collect() for n in (1, 5)
    )
    assert sorted(single_partition) == sorted(multi_partition)


def test_handles_empty_input_and_invalid_lengths(spark):
    tokens = tokenize(corpus.documents(spark, []), TOKENIZER_FILE, 2)
    assert packing.pack_pieces(packing.split_documents(tokens, 8), 8).count() == 0
    pieces = corpus.table(
        spark, [(1, 0, None), (2, 0, 0), (3, 0, 9), (4, None, 8)], LENGTHS_SCHEMA
    )
    packed = packing.pack_pieces(pieces, 8).orderBy("doc_id").collect()
    assert [row.offset for row in packed] == [None, None, None, 0]


def test_query_packs_all_tokens_with_near_optimal_sequence_count(spark, small_dir):
    result = queries.sum_of_squares_packing(spark, small_dir).collect()
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    pieces = (
        piece
        for doc in docs
        for piece in expected_pieces(doc["doc_id"], doc["text"], 1024)
    )
    expected = [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces]
    assert sorted(tuple(row[:5]) for row in result) == sorted(expected)
    token_counts = validate_and_count_tokens(result, 1024)
    assert len(token_counts) <= 1.005 * sum(token_counts.values()) / 1024
