import base64
import hashlib
import random
from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from inkgrade.llm import queries, token_alignment
from inkgrade.llm.token_alignment import (
    align_tokens,
    parse_groups,
    count_links,
    score_links,
)
from inkgrade.llm.tokenizing import resolve_tokenizer_path
from inkgrade.llm.vocabularies import read_vocabulary
from tests.llm import corpus


def files() -> tuple[str, str]:
    return resolve_tokenizer_path("byte_bpe_50k.json"), resolve_tokenizer_path(
        "piece_bpe_32k.model"
    )


@cache
def libraries() -> tuple[Tokenizer, dict[int, bytes], SentencePieceProcessor]:
    """Load the byte-level BPE tokenizer, its rank file's token bytes and the SentencePiece model."""
    bpe_tokenizer = Tokenizer.from_file(files()[0])
    bpe_tokenizer.encode_special_tokens = True
    lines = map(
        bytes.split,
        Path(resolve_tokenizer_path("byte_bpe_50k.tiktoken")).read_bytes().splitlines(),
    )
    token_bytes = {int(rank): base64.b64decode(token) for token, rank in lines}
    return bpe_tokenizer, token_bytes, SentencePieceProcessor(model_file=files()[1])


def plain_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    """Group tokens at shared byte boundaries across the full text, without anchors or windows."""
    bpe_tokenizer, token_bytes, sp_tokenizer = libraries()
    if not text:
        return []
    a = bpe_tokenizer.encode(" " + text, add_special_tokens=False).ids
    b = sp_tokenizer.encode(text)
    a_bytes = [token_bytes[token] for token in a]
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if sp_tokenizer.is_byte(token)
            else piece.replace("▁", " ").encode()
        )
        for token, piece in zip(b, sp_tokenizer.id_to_piece(b))
    ]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return []
    a_ends, b_ends = (
        {end: index for index, end in enumerate(accumulate(map(len, side), initial=0))}
        for side in (a_bytes, b_bytes)
    )
    boundaries = sorted(a_ends.keys() & b_ends.keys())
    return [
        (a[a_ends[i] : a_ends[j]], b[b_ends[i] : b_ends[j]])
        for i, j in zip(boundaries, boundaries[1:])
    ]


def reference_alignment(rows) -> Counter:
    groups_by_doc = [plain_groups(text) for _, text in rows]
    counts = Counter((a[-1], b[-1]) for groups in groups_by_doc for a, b in groups)
    max_counts = {b: n for (_, b), n in reversed(counts.most_common())}
    expected = Counter()
    for (doc_id, _), groups in zip(rows, groups_by_doc):
        links = [(a[-1], b[-1]) for a, b in groups]
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        token_counts = sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups)
        n_best = sum(counts[link] == max_counts[link[1]] for link in links)
        digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
        count_sum = sum(map(counts.get, links))
        expected[
            doc_id, *token_counts, len(groups), len(links), n_best, count_sum, digest
        ] += 1
    return expected


def run_alignment_query(spark, data_dir, rows) -> Counter:
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    docs = docs.selectExpr(
        "*", "'en' AS lang", "'s' AS source", "0 AS n_chars", "1 AS links"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    return corpus.to_row_counter(
        queries.cross_tokenizer_alignment(spark, str(data_dir)).toArrow()
    )


def test_query_matches_reference_alignment(spark, tiny_dir):
    docs = (
        spark.read.parquet(f"{tiny_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    result = queries.cross_tokenizer_alignment(spark, tiny_dir)
    assert corpus.to_row_counter(result.toArrow()) == reference_alignment(docs)
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 7 + ["string"]


def test_edge_case_rows_and_random_text_match_reference(spark, tmp_path, small_blocks):
    rng = random.Random(0)
    fragments = [*"ab.,' \n\t\r é日😀1", "  ", "'s", "<s>", "<0x41>"]
    texts = ["".join(rng.choices(fragments, k=size % 40)) for size in range(400)]
    texts += [
        "a ▁ mark that stands for a space",
        "unspaced" * 5000,
        " " * 100,
        "<|endoftext|>",
    ]
    rows = [*corpus.make_edge_case_rows(60_000), *enumerate(texts, 100)]
    result = run_alignment_query(spark, tmp_path, rows)
    assert result == reference_alignment(rows)
    assert all((doc_id, 0, 0, 0, 0, 0, 0, "") in result for doc_id in (0, 1, 500))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_tokens(spark, tmp_path, rows):
    assert run_alignment_query(spark, tmp_path, rows) == reference_alignment(rows)


def test_groups_can_be_parsed_as_arrays_and_scored_against_another_corpus(spark):
    texts = ["the", "the tokenisation 2048", None]
    aligned = align_tokens(corpus.documents(spark, enumerate(texts)), *files())
    result = sorted(aligned.selectExpr("doc_id", parse_groups()).collect())
    assert [list(map(tuple, groups)) for _, groups in result] == list(
        map(plain_groups, texts)
    )
    scored = sorted(
        score_links(aligned, count_links(aligned.filter("doc_id = 0"))).collect()
    )
    assert [(row.n_best, row.count_sum) for row in scored] == [(1, 1), (1, 1), (0, 0)]


def test_each_distinct_window_is_aligned_once(monkeypatch):
    aligner = token_alignment._Aligner(tuple(map(read_vocabulary, files())))
    cache_misses = []
    original_learn = aligner._learn
    monkeypatch.setattr(
        aligner,
        "_learn",
        lambda windows: cache_misses.extend(windows.to_pylist())
        or original_learn(windows),
    )
    aligner.align(pa.array(["one two one", "two three"]))
    aligner.align(pa.array(["three two one four"]))
    assert len(cache_misses) == len(set(cache_misses)) == 4


def test_full_window_cache_does_not_change_results(monkeypatch):
    vocabularies = tuple(map(read_vocabulary, files()))
    texts = [pa.array([" ".join(corpus.generate_words(seed, 80))]) for seed in range(8)]
    expected = list(map(token_alignment._Aligner(vocabularies).align, texts))
    monkeypatch.setattr(token_alignment._WindowCache, "max_windows", 20)
    assert list(map(token_alignment._Aligner(vocabularies).align, texts)) == expected


def test_rejects_lossy_vocabulary(spark):
    with pytest.raises(ValueError, match="do not spell out"):
        align_tokens(
            corpus.documents(spark, []),
            resolve_tokenizer_path("word_bpe_49k.json"),
            files()[1],
        )
