"""Integer encoding of word trigrams, and the compressed cells used to shuffle them to shards.

A word's id is a 62-bit hash, or a short code if the word is frequent. A trigram ``u v w`` has the
key ``(v, u, w)``, stored as a column of a three-row array. In key order, trigrams with the same
context are contiguous, as are those with the same middle word. Shards are range-partitioned by
key, so each can compute the two highest orders of a Kneser-Ney model locally, except for frequent
words ``v`` that span shards.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from inkgrade.llm import ragged

BOUNDARY, FIRST_WORD = 0, 1
# Ids greater than or equal to this value are hashes.
HASHED_ID_BIT = 1 << 62

# Keys, with a count or a row of counts per key.
Counts = tuple[np.ndarray, np.ndarray]


def hash_normalised_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``ragged.split_words``, but hash each word after lowercasing and trimming ``.,;:``."""
    distinct_words, word_indices, offsets = ragged.split_words(texts)
    normalised = pc.utf8_trim(pc.utf8_lower(distinct_words), ".,;:")
    word_bytes = normalised.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes))
    return (hashes >> 2).view(np.int64) | HASHED_ID_BIT, word_indices, offsets


def rank(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in the sorted ``keys``, or -1 if it is missing."""
    if not len(keys):
        return np.full(len(queries), -1)
    indices = keys.searchsorted(queries)
    indices[keys.take(indices, mode="clip") != queries] = -1
    return indices


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray, absent
) -> np.ndarray:
    """Look up each query's value in the sorted ``keys``, defaulting to ``absent``."""
    indices = rank(keys, queries)
    return np.where(indices < 0, absent, values[indices] if len(keys) else absent)


@dataclass(frozen=True)
class Codebook:
    """Short ``codes`` for the sorted ``hashes`` of frequent words, and the shard layout.

    ``counts`` holds the token capacity allocated to each code, followed by one entry for all
    hashed words combined.
    """

    hashes: np.ndarray
    codes: np.ndarray
    counts: np.ndarray
    shard_tokens: int

    @property
    def n_shards(self) -> int:
        return int(self.counts.sum()) // self.shard_tokens + 1

    def trigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a trigram key for every word and end of text, and each key's source row index."""
        word_hashes, word_indices, offsets = hash_normalised_words(texts)
        # Search in ascending order for CPU cache locality.
        ids = np.empty_like(word_hashes)
        order = word_hashes.argsort()
        ids[order] = lookup_sorted(
            self.hashes, self.codes, word_hashes[order], absent=word_hashes[order]
        )
        last = np.insert(ids[word_indices], offsets[1:], BOUNDARY)
        middle = np.roll(last, 1)
        first = np.where(middle == BOUNDARY, BOUNDARY, np.roll(last, 2))
        row_indices = np.repeat(np.arange(len(texts)), np.diff(offsets) + 1)
        return np.stack([middle, first, last]), row_indices

    @cached_property
    def _starts(self) -> np.ndarray:
        return ragged.lengths_to_offsets(self.counts)

    def _room(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each word's allocated range. Hashed words have size 0."""
        start = self._starts[:-1].take(ids, mode="clip")
        size = self.counts.take(ids, mode="clip")
        hashed = np.flatnonzero(ids >= HASHED_ID_BIT)
        start[hashed] += (
            (ids[hashed] - HASHED_ID_BIT) / HASHED_ID_BIT * self.counts[-1]
        ).astype(np.int64)
        size[hashed] = 0
        return start, size

    def shard_of(self, trigrams: np.ndarray) -> np.ndarray:
        """Return each trigram's shard id, which is non-decreasing in key order.

        A context's range is proportional to the frequencies of its two words.
        """
        start, size = self._room(trigrams[0])
        offset = size * (self._room(trigrams[1])[0] / max(self._starts[-1], 1))
        return (start + offset.astype(np.int64)) // self.shard_tokens

    def shard_range(self, middle_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last shard that can hold trigrams with each middle word."""
        start, size = self._room(middle_ids)
        return start // self.shard_tokens, (start + size) // self.shard_tokens


def compress_integers(values: np.ndarray) -> list[bytes]:
    """Encode integers as compressed byte planes. Small non-negative values need fewer planes."""
    values = values.astype("<u8")
    planes = values.view(np.uint8).reshape(-1, 8).T
    byte_width = (int(values.max(initial=0)).bit_length() + 7) // 8
    return [
        pa.compress(plane.tobytes(), "zstd", asbytes=True)
        for plane in planes[:byte_width]
    ]


def expand(planes: list[bytes], n: int) -> np.ndarray:
    """Decompress ``n`` integers encoded by ``compress_integers``."""
    values = np.zeros((n, 8), np.uint8)
    for i, plane in enumerate(planes):
        values[:, i] = np.frombuffer(pa.decompress(plane, n, "zstd"), np.uint8)
    return values.view("<i8").ravel()


_DELTA_COLUMNS = ("middle_gaps", "first_gaps", "last_gaps")
CELL_SCHEMA = "n int, n_codes int, n_hashes int, owner_ids binary, " + ", ".join(
    f"{name} array<binary>"
    for name in (*_DELTA_COLUMNS, "hash_gaps", "repeats", "owners")
)


def encode_cell(keys: np.ndarray, counts: np.ndarray) -> dict:
    """Encode sorted trigrams and their counts as a record matching ``CELL_SCHEMA``.

    Hashes are dictionary-encoded per cell, with indices starting after the codes. Each word is
    delta-encoded against the previous key if the two keys share the prefix before that word. An
    optional fourth row of ``keys`` holds the id of the document that owns each trigram.
    """
    keys, owners = np.split(keys, [len(_DELTA_COLUMNS)])
    n_codes = int(keys.max(initial=0, where=keys < HASHED_ID_BIT)) + 1
    hashes = np.unique(keys[keys >= HASHED_ID_BIT])
    cell = {
        "n": len(counts),
        "n_codes": n_codes,
        "n_hashes": len(hashes),
        "hash_gaps": compress_integers(np.diff(hashes, prepend=HASHED_ID_BIT)),
        "repeats": compress_integers(counts - 1),
    }
    same_prefix = np.ones(len(counts), bool)
    for name, words in zip(_DELTA_COLUMNS, map(np.copy, keys)):
        words[words >= HASHED_ID_BIT] = n_codes + hashes.searchsorted(
            words[words >= HASHED_ID_BIT]
        )
        deltas = np.where(same_prefix, np.diff(words, prepend=0), words)
        cell[name] = compress_integers(deltas)
        same_prefix &= deltas == 0
    for encoded_owners in map(pc.dictionary_encode, owners):
        cell["owner_ids"] = encoded_owners.dictionary.to_numpy().astype("<i8").tobytes()
        cell["owners"] = compress_integers(encoded_owners.indices.to_numpy())
    return cell


def from_cell(cell: dict) -> Counts:
    """Decode the keys and counts from a cell produced by ``encode_cell``."""
    keys = np.empty((len(_DELTA_COLUMNS), cell["n"]), np.int64)
    same_prefix = np.ones(cell["n"], bool)
    for name, words in zip(_DELTA_COLUMNS, keys):
        deltas = expand(cell[name], cell["n"])
        sums = np.cumsum(deltas)
        words[:] = sums - np.maximum.accumulate(np.where(same_prefix, 0, sums - deltas))
        same_prefix &= deltas == 0
    hashes = HASHED_ID_BIT + np.cumsum(expand(cell["hash_gaps"], cell["n_hashes"]))
    is_hashed = keys >= cell["n_codes"]
    keys[is_hashed] = hashes[keys[is_hashed] - cell["n_codes"]]
    if cell.get("owner_ids"):
        owners = np.frombuffer(cell["owner_ids"], "<i8").take(
            expand(cell["owners"], cell["n"])
        )
        keys = np.vstack([keys, owners])
    return keys, expand(cell["repeats"], cell["n"]) + 1


def _compact_sort_keys(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Map values to small order-preserving integers, and return them with their bit width."""
    if len(values) and not 0 <= values.min() <= values.max() < 2 * len(values):
        encoded = pc.dictionary_encode(values)
        ranks = pc.rank(encoded.dictionary).to_numpy().view(np.int64)
        values = ranks.take(encoded.indices.to_numpy())
    return values, int(values.max(initial=0)).bit_length()


def packed_lexsort(keys: np.ndarray) -> np.ndarray:
    """Compute ``np.lexsort(keys[::-1])`` by bit-packing several rows and an index per integer."""
    order = indices = np.arange(keys.shape[1])
    packed = indices.copy()
    used_bits = len(indices).bit_length()
    index_bits = used_bits
    for row, n_bits in map(_compact_sort_keys, keys[::-1]):
        if used_bits + n_bits > 63:
            order = order.take(np.sort(packed) & (1 << index_bits) - 1)
            packed, used_bits = indices.copy(), index_bits
        packed |= (row if order is indices else row.take(order)) << used_bits
        used_bits += n_bits
    return order.take(np.sort(packed) & (1 << index_bits) - 1)


def _group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, the sort order of all keys, and each group's start in that order."""
    order = packed_lexsort(np.atleast_2d(keys))
    keys = keys.take(order, axis=-1)
    starts = ragged.run_starts(*np.atleast_2d(keys))
    return keys.take(starts, axis=-1), order, starts


def merge_counts(partials: list[Counts]) -> Counts:
    """Merge one or more partial counts into sorted distinct keys and their totals."""
    keys, counts = zip(*partials)
    keys, order, starts = _group_keys(np.hstack(keys))
    return keys, np.add.reduceat(np.concatenate(counts)[order], starts)


def counted(keys: np.ndarray) -> Counts:
    """Return the sorted distinct keys and the number of occurrences of each."""
    keys, order, starts = _group_keys(keys)
    return keys, np.diff(starts, append=len(order))


def count_continuations(trigrams: np.ndarray) -> Counts:
    """Count the words that precede each suffix ``(v, w)``, given distinct trigrams."""
    return counted(trigrams[::2])


def merge_counts_in_chunks(
    partials: Iterable[Counts], chunk_size: int = 1 << 21
) -> Iterable[Counts]:
    """Apply ``merge_counts`` to consecutive chunks of about ``chunk_size`` key integers each."""
    chunk, size = [], 0
    for partial in partials:
        chunk.append(partial)
        if (size := size + partial[0].size) >= chunk_size:
            yield merge_counts(chunk)
            chunk, size = [], 0
    if chunk:
        yield merge_counts(chunk)


def total(partials: Iterable[Counts]) -> Counts:
    """Merge a non-empty stream of partial counts, using little memory beyond the result."""
    return reduce(
        lambda acc, chunk: merge_counts([acc, chunk]), merge_counts_in_chunks(partials)
    )
