"""Byte-level BPE over overlapping chunks.

Long texts are split into overlapping chunks, which are pre-tokenised in parallel. A chunk may
start in the middle of a pre-token, so its first boundaries can be wrong. Because the split pattern
has no look-behind, a chunk agrees with its predecessor from their first shared boundary (the
``seam``) onwards. Boundaries are merged at these points, and then each pre-token is encoded. If a
pre-token extends past the overlap there is no shared boundary, and the rest of the text is
pre-tokenised sequentially from the last confirmed boundary.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from inkgrade.frames import aggregate, extend, select
from inkgrade.llm import ragged, tables
from inkgrade.llm.split_pattern import RegexSplitter, library_classes
from inkgrade.llm.tokenizing import TOKEN_ID_DTYPE
from inkgrade.llm.workers import WorkerSingleton, WordCache

# Pre-tokenisation regex used by GPT-2 style vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Number of pre-tokens at the end of a chunk that may split differently given the following text.
_UNSTABLE_TAIL_PIECES = 3

Batches = Iterator[pa.RecordBatch]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with one base64 token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply BPE merges in O(n log n), lowest rank then leftmost first, and return the token ids."""
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    part_ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    pairs = ((get_rank(piece[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1))
    heap = sorted(pair for pair in pairs if pair[0] is not None)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if part_ends[start] != middle or part_ends[middle] != end:
            continue
        part_ends[start], part_ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], start, end))
        if end < size and (rank := get_rank(piece[start : part_ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, end, part_ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(part_ends) if end]


class _Vocabulary(WordCache):
    """Cache of token ids per pre-token, running BPE on a miss. ``tokens`` maps ids to bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self._ranks = ranks
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        all_ids = range(max(tokens_by_rank) + 1)
        self._id_bytes = [
            rank.to_bytes(TOKEN_ID_DTYPE.itemsize, "little") for rank in all_ids
        ]
        self.tokens = pa.array(map(tokens_by_rank.get, all_ids), pa.large_binary())

    def __missing__(self, piece: str) -> bytes:
        ids = b"".join(
            [self._id_bytes[rank] for rank in merge(piece.encode(), self._ranks)]
        )
        self.remember(piece, ids)
        return ids


def _find_boundaries(splitter: WorkerSingleton, batches: Batches) -> Batches:
    for batch in ragged.split_batches(batches, "body"):
        split, ends = splitter.get().pieces, []
        for chunk in batch.select(["start", "body", "overlap"]).to_pylist():
            stable_pieces = split(chunk["body"] + chunk["overlap"])[
                :-_UNSTABLE_TAIL_PIECES
            ]
            ends.append(
                list(accumulate(map(len, stable_pieces), initial=chunk["start"]))
            )
        output_batch = batch.select(["doc_id", "digest", "start", "body", "copies"])
        yield output_batch.append_column("ends", pa.array(ends, pa.list_(pa.int32())))


def _encode(
    vocabulary: WorkerSingleton, splitter: WorkerSingleton, batches: Batches
) -> Batches:
    for batch in ragged.split_batches(batches):
        get_ids = vocabulary.get().__getitem__
        split = splitter.get().pieces
        encoded = []
        for text, ends in zip(batch["text"].to_pylist(), batch["ends"].to_numpy(False)):
            boundaries = [0, *ends.tolist()]
            pieces = [text[start:end] for start, end in pairwise(boundaries)]
            encoded.append(
                b"".join(map(get_ids, pieces + split(text[boundaries[-1] :])))
            )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": pa.array(encoded, pa.binary())}
        )


def _decode(vocabulary: WorkerSingleton, batches: Batches) -> Batches:
    for batch in ragged.split_batches(batches, "ids"):
        data, offsets = ragged.flatten_bytes(batch["ids"])
        tokens = vocabulary.get().tokens.take(data.view(TOKEN_ID_DTYPE))
        if tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        yield batch.append_column(
            "decoded",
            ragged.concat_by_offsets(tokens, offsets // TOKEN_ID_DTYPE.itemsize),
        )


class ByteBpe:
    """Byte-level BPE tokeniser for whole documents, using the ranks in a ``.tiktoken`` file.

    ``pattern`` must match every character and contain no look-behind or capturing group. Token ids
    do not depend on ``chunk_chars`` or ``overlap_chars``. Texts that fit in a single chunk are not
    shuffled.

    Each input row produces one output row, even if its ``doc_id`` is duplicated or null. Null
    ``text`` and ``ids`` values are treated as empty, and special tokens are encoded as ordinary
    text. Empty input produces empty output, and other columns are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks_path: str,
        pattern: str = SPLIT_PATTERN,
        chunk_chars: int = 16_384,
        overlap_chars: int = 256,
    ):
        if not 0 < overlap_chars <= chunk_chars:
            raise ValueError("the overlap must be positive and no longer than a chunk")
        ranks = read_ranks(ranks_path)
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(f"{ranks_path} lacks a rank for some single byte")
        self._vocabulary = WorkerSingleton(spark, _Vocabulary, ranks)
        self._splitter = WorkerSingleton(
            spark, RegexSplitter, (pattern, library_classes(pattern))
        )
        self._chunk_chars = chunk_chars
        self._overlap_chars = overlap_chars

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode each document's ``text``, returning ``doc_id`` and the token ``ids``."""
        encode = partial(_encode, self._vocabulary, self._splitter)
        return self.pretokenize(docs).mapInArrow(encode, "doc_id bigint, ids binary")

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``ids`` and the raw ``decoded`` bytes, which may be invalid UTF-8."""
        ids_df = select(
            encoded_df, doc_id="bigint(doc_id)", ids="coalesce(ids, binary(''))"
        )
        decode = partial(_decode, self._vocabulary)
        return ids_df.mapInArrow(decode, "doc_id bigint, ids binary, decoded binary")

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Compute ``decode(encode(docs))`` with both steps in the same Python worker."""
        vocabulary = self._vocabulary
        splitter = self._splitter
        return self.pretokenize(docs).mapInArrow(
            lambda batches: _decode(vocabulary, _encode(vocabulary, splitter, batches)),
            "doc_id bigint, ids binary, decoded binary",
        )

    def pretokenize(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``text`` and ``ends``, the pre-token offsets confirmed by chunking."""
        texts = tables.texts(docs)
        is_long = f"octet_length(text) > {self._chunk_chars}"
        short_texts = extend(
            texts.filter(f"NOT {is_long}"), ends="CAST(array() AS array<int>)"
        )
        chunk_boundaries = self._chunks(texts.filter(is_long)).mapInArrow(
            partial(_find_boundaries, self._splitter),
            "doc_id bigint, digest string, start int, body string, copies int, ends array<int>",
        )
        return short_texts.unionByName(_merge_chunk_boundaries(chunk_boundaries))

    def _chunks(self, texts: DataFrame) -> DataFrame:
        """Split texts into chunks; one shuffle both spreads them over tasks and deduplicates them."""
        bodies = f"regexp_extract_all(text, '(?s).{{1,{self._chunk_chars}}}+', 0)"
        chunks = select(texts, "doc_id", digest="md5(text)", bodies=bodies).selectExpr(
            "doc_id",
            "digest",
            f"""inline(transform(bodies, (body, n) -> named_struct(
                'start', n * {self._chunk_chars},
                'body', body,
                'overlap', left(coalesce(get(bodies, n + 1), ''), {self._overlap_chars}))))""",
        )
        return aggregate(chunks, *chunks.columns, copies="int(count(*))")


def _merge_chunk_boundaries(chunks: DataFrame) -> DataFrame:
    """Reassemble each text from its chunks and merge their pre-token boundaries.

    Each chunk contributes the boundaries between its ``seam`` and the next chunk's. Boundaries are
    discarded from the first chunk that shares none with its predecessor.
    """
    window = "OVER (PARTITION BY doc_id, digest ORDER BY start)"
    shared_ends = f"array_intersect(lag(ends) {window}, ends)"
    chunks = extend(chunks, seam=f"if(start = 0, 0, array_min({shared_ends}))")
    chunks = extend(
        chunks,
        proven=f"bool_and(seam IS NOT NULL) {window}",
        next_seam=f"lead(seam) {window}",
    )
    confirmed_ends = (
        "filter(ends, at -> proven AND at > seam AND at <= coalesce(next_seam, at))"
    )
    texts = aggregate(
        extend(chunks, ends=confirmed_ends),
        "doc_id",
        "digest",
        copies="max(copies)",
        parts="sort_array(collect_list(struct(start, body, ends)))",
    )
    texts = select(
        texts,
        "doc_id",
        "copies",
        text="array_join(parts.body, '')",
        ends="flatten(parts.ends)",
    )
    return extend(texts, copy="explode(sequence(1, copies))").select(
        "doc_id", "text", "ends"
    )
