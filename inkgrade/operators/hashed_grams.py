"""Model-free embeddings using signed feature hashing of n-grams (Weinberger et al., 2009)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from inkgrade.frames import select
from inkgrade.functions import numbers, sequences, text
from inkgrade.functions.sql import Sql, column, let
from inkgrade.operators.word_batches import (
    EncodedStrings,
    JvmCompatiblePatterns,
    apply_in_batches,
    is_large_corpus,
    patterns_of,
)

HASHED_WIDTH = 1024
GRAM_LENGTHS = (1, 2)


def _signed_counts(slots: Sql, width: int) -> Sql:
    """For each bucket ``p``, compute the count of ``2p`` minus the count of ``2p + 1`` in ``slots``.

    The slots are sorted together with a sentinel before each possible value, so each count follows
    from the distance between adjacent sentinels. This is O(n log n), whereas scanning the array
    once per bucket would be O(n * width).
    """
    sentinels = f"sequence(0, {4 * width}, 2)"
    merged = (
        f"sort_array(concat({sentinels}, transform({slots}, cell -> 2 * cell + 1)))"
    )
    sentinel_positions = (
        f"array_remove(transform({merged}, (item, at) -> if(item % 2 = 0, at, -1)), -1)"
    )
    difference = "2 * fence[2 * p + 1] - fence[2 * p] - fence[2 * p + 2]"
    return let(
        "fence",
        sentinel_positions,
        f"transform(sequence(0, {width - 1}), p -> {difference})",
    )


@dataclass(frozen=True)
class HashedEncoder:
    """Encodes the full lower-cased text by hashing its token n-grams, for n in ``gram_lengths``.

    The first eight hex digits of an n-gram's MD5 select one of ``width`` buckets, and the ninth
    determines whether 1 or -1 is added, so collisions cancel out on average. Encoding is a single
    projection with no fitting, join or shuffle. Null or blank text produces a zero vector.
    """

    width: int = HASHED_WIDTH
    gram_lengths: tuple[int, ...] = GRAM_LENGTHS

    def __post_init__(self) -> None:
        if self.width < 1 or min(self.gram_lengths, default=0) < 1:
            raise ValueError("the width and every gram length must be positive")

    @property
    def name(self) -> str:
        return f"hashed-{self.width}-grams-{'-'.join(map(str, sorted(set(self.gram_lengths))))}"

    def encode(self, essays: DataFrame, *keys: str) -> DataFrame:
        """Replace ``full_text`` with ``n_tokens`` and ``embedding``. Rows need not be unique."""
        passthrough_cols = [name for name in essays.columns if name != "full_text"]
        if is_large_corpus(essays):
            encode_batch = partial(self._encode_batch, patterns_of(essays.sparkSession))
            schema = "n_tokens int, embedding array<double>"
            encoded = apply_in_batches(
                encode_batch, text.paragraphs(f"lower({text.ESSAY_TEXT})"), schema
            )
            return essays.withColumn("_encoded", encoded).select(
                *map(column, passthrough_cols), "_encoded.*"
            )
        ngrams = ", ".join(
            sequences.ngrams("_tokens", n) for n in sorted(set(self.gram_lengths))
        )
        hashes = f"transform(concat({ngrams}), gram -> bigint(conv(left(md5(gram), 9), 16, 10)))"
        slot = f"int(shiftright(draw, 4) % {self.width} * 2 + getbit(draw, 3))"
        counts = _signed_counts(f"transform({hashes}, draw -> {slot})", self.width)
        df = select(
            essays, *passthrough_cols, _tokens=text.tokens(f"lower({text.ESSAY_TEXT})")
        )
        df = select(df, *passthrough_cols, n_tokens="size(_tokens)", _counts=counts)
        return select(
            df, *passthrough_cols, "n_tokens", embedding=numbers.unit_vector("_counts")
        )

    def _encode_batch(
        self, patterns: JvmCompatiblePatterns, batch: EncodedStrings
    ) -> dict:
        """Compute the same vectors as the SQL path for a batch, hashing each distinct n-gram once."""
        tokens = batch.cut(patterns[text.TOKEN_PATTERN].findall)
        essay_idx = tokens.essay
        vectors = np.zeros((tokens.n_essays, self.width))
        for n in set(self.gram_lengths):
            positions, ngram_ids = tokens.runs(n, essay_idx)
            ngrams = (
                tokens.spelled(n, positions, ngram_ids)
                .cast(pa.binary())
                .to_numpy(zero_copy_only=False)
            )
            digests = b"".join([md5(ngram).digest() for ngram in ngrams])
            bucket_hash, sign_hash = (
                np.frombuffer(digests, ">u4").reshape(-1, 4).T[:2].astype(np.int64)
            )
            flat_idx = (
                essay_idx[positions] * self.width
                + (bucket_hash % self.width)[ngram_ids]
            )
            np.add.at(
                vectors.ravel(), flat_idx, (1.0 - 2 * (sign_hash >> 31))[ngram_ids]
            )
        vectors /= np.sqrt(np.einsum("nd,nd->n", vectors, vectors)).clip(
            numbers.NORM_EPSILON
        )[:, None]
        offsets = pa.array(np.arange(len(vectors) + 1) * self.width, pa.int32())
        embedding = pa.ListArray.from_arrays(offsets, vectors.ravel())
        return {
            "n_tokens": tokens.count(essay_idx).astype(np.int32),
            "embedding": embedding,
        }
