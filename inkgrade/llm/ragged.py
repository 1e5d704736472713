"""Ragged array helpers for use within a task: variable-length rows as a flat array plus offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_SLICE_ROWS = 1 << 16


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose element ``i`` is the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def concat_by_offsets(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate ``parts[offsets[i]:offsets[i + 1]]`` for every ``i``."""
    data, part_offsets = flatten_bytes(parts)
    return to_binary_array(data, part_offsets[offsets])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the indices at which any key differs from its previous value, including index 0."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def runs(*keys: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive rows with equal keys."""
    return (
        slice(*bounds)
        for bounds in pairwise([*run_starts(*keys).tolist(), len(keys[0])])
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", n_bytes: int = 2 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds up to ``n_bytes`` of ``column``, plus at most one row."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in slices_by_size(batch[column], n_bytes)
        )


def slices_by_size(values: pa.Array, n_bytes: int) -> Iterator[slice]:
    """Yield slices of ``values`` that each hold up to ``n_bytes``, plus at most one value."""
    start_offsets = lengths_to_offsets(
        pc.binary_length(values).fill_null(0).to_numpy()
    )[:-1]
    return runs(start_offsets // n_bytes, np.arange(len(values)) // MAX_SLICE_ROWS)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on whitespace and return the vocabulary, each word's index in it, and per-text offsets."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    words = pc.dictionary_encode(tokens if is_word.all() else tokens.filter(is_word))
    return (
        words.dictionary,
        words.indices.to_numpy(),
        lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
