"""Dictionary-encoded batches of essay tokens, for corpora too large for SQL lambdas.

Spark interprets a lambda separately for every word. A batch of essays has few distinct words, so
tokenizing or looking up each one once, then counting with NumPy, is several times faster. Setup
takes seconds, so small tables and streams still use SQL projections. Both give the same values.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache
from itertools import accumulate, pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import Column, arrow_udf, expr

from inkgrade.frames import create_summary_df
from inkgrade.functions import text
from inkgrade.functions.sql import Sql
from inkgrade.operators.copies import text_bytes
from inkgrade.session import resolve_hadoop_path

LARGE_TEXT_BYTES = 8 << 20
BATCH_TEXT_BYTES = 8 << 20

_CHARACTER_CLASSES = (r"\p{L}\p{N}", r"\p{Lu}", r"\p{Ll}", r"\s")


def _file_sizes(rows: DataFrame) -> Iterator[int]:
    for uri in rows.inputFiles():
        file_system, path = resolve_hadoop_path(rows.sparkSession, unquote(uri))
        if file_system.exists(path):
            yield file_system.getFileStatus(path).getLen()


def is_large_corpus(essays: DataFrame) -> bool:
    """Return whether the DataFrame has enough ``full_text`` to justify batched counting.

    Measuring the text reruns any upstream shuffle, so large input files short-circuit the check.
    """
    if essays.isStreaming:
        return False
    has_large_files = any(
        size >= LARGE_TEXT_BYTES for size in accumulate(_file_sizes(essays))
    )
    return has_large_files or text_bytes(essays) >= LARGE_TEXT_BYTES


def _to_regex_ranges(characters: str) -> str:
    code_points = np.frombuffer(characters.encode("utf-32-le"), "<u4")
    spans = np.split(code_points, np.flatnonzero(np.diff(code_points) != 1) + 1)
    return "".join(f"\\U{span[0]:08x}-\\U{span[-1]:08x}" for span in spans)


@dataclass(frozen=True)
class JvmCompatiblePatterns:
    """Compiles the regexes in ``text`` for Python using the character classes of Spark's JVM,
    since the two runtimes may implement different Unicode versions."""

    ranges: dict[str, str]

    def __getitem__(self, pattern: str) -> re.Pattern:
        pattern = pattern.removeprefix("(?U)").replace(r"\S", r"[^\s]")
        for name, ranges in self.ranges.items():
            pattern = pattern.replace(name, ranges)
        return re.compile(pattern)


@lru_cache(maxsize=1)
def patterns_of(spark: SparkSession) -> JvmCompatiblePatterns:
    """Query Spark for the characters that belong to each regex character class."""
    all_chars = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    class_exprs = (
        text.without("every", f"(?U)[^{name}]++") for name in _CHARACTER_CLASSES
    )
    row = (
        create_summary_df(spark, [(all_chars,)], "every string")
        .selectExpr(*class_exprs)
        .first()
    )
    return JvmCompatiblePatterns(
        dict(zip(_CHARACTER_CLASSES, map(_to_regex_ranges, row), strict=True))
    )


@dataclass(frozen=True)
class EncodedStrings:
    """Dictionary-encoded tokens in text order: ``id`` indexes into the vocabulary ``forms``.

    ``piece`` is each token's segment (e.g. its sentence), and ``essay_of`` maps segments to essays.
    """

    forms: list[str]
    id: np.ndarray
    piece: np.ndarray
    essay_of: np.ndarray
    n_essays: int

    @classmethod
    def of(cls, pieces: pa.ListArray) -> EncodedStrings:
        """Split each essay's segments on ASCII whitespace; call ``cut`` on the result for words."""
        tokens = pc.ascii_split_whitespace(pieces.flatten())
        encoded = tokens.flatten().dictionary_encode()
        segment_ids, essay_ids = (
            pc.list_parent_indices(lists).to_numpy() for lists in (tokens, pieces)
        )
        return cls(
            encoded.dictionary.to_pylist(),
            encoded.indices.to_numpy(),
            segment_ids,
            essay_ids,
            len(pieces),
        )

    @cached_property
    def essay(self) -> np.ndarray:
        return self.essay_of.take(self.piece)

    def cut(self, split_fn: Callable[[str], list[str]]) -> EncodedStrings:
        """Flat-map the tokens with ``split_fn``, calling it once per distinct token."""
        parts = pa.array(list(map(split_fn, self.forms)), pa.list_(pa.string()))
        encoded = parts.flatten().dictionary_encode()
        offsets = parts.offsets.to_numpy()
        vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
        part_ids = encoded.indices.to_numpy()
        sizes = np.diff(offsets).take(self.id)
        positions = offsets.take(self.id)
        if sizes.max(initial=0) > 1:
            parent_idx = np.arange(len(sizes)).repeat(sizes)
            positions = (positions + sizes - sizes.cumsum()).take(
                parent_idx
            ) + np.arange(len(parent_idx))
        else:
            parent_idx = slice(None) if sizes.all() else np.flatnonzero(sizes > 0)
            positions = positions[parent_idx]
        return replace(
            self,
            forms=vocab.tolist(),
            id=part_ids.take(positions),
            piece=self.piece[parent_idx],
        )

    def each(self, value_fn: Callable[[str], int]) -> np.ndarray:
        """Map every token to an integer, calling ``value_fn`` once per distinct token."""
        return np.fromiter(map(value_fn, self.forms), np.int64, len(self.forms)).take(
            self.id
        )

    def total(self, value_fn: Callable[[str], int]) -> np.ndarray:
        """Sum ``value_fn`` over the tokens of each essay."""
        bounds = self.essay.searchsorted(np.arange(self.n_essays + 1))
        sums = np.zeros(self.n_essays, np.int64)
        non_empty = np.flatnonzero(np.diff(bounds))
        sums[non_empty] = np.add.reduceat(self.each(value_fn), bounds[non_empty])
        return sums

    def count(self, essay_ids: np.ndarray) -> np.ndarray:
        """Count the occurrences of each essay index in ``essay_ids``."""
        return np.bincount(essay_ids, minlength=self.n_essays)

    def runs(self, n: int, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and IDs of n-grams within a ``group``; equal ones share an ID."""
        starts = np.flatnonzero(group[n - 1 :] == group[: max(len(group) - n + 1, 0)])
        ngram_ids = self.id[starts]
        for offset in range(1, n):
            keys = (
                ngram_ids.astype(np.int64) * len(self.forms) + self.id[starts + offset]
            )
            ngram_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
        return starts, ngram_ids

    def spelled(self, n: int, at: np.ndarray, number: np.ndarray) -> pa.Array:
        """Decode each n-gram ID returned by ``runs`` into its space-joined tokens."""
        starts = np.zeros(number.max(initial=-1) + 1, np.int64)
        starts[number] = at
        vocab = pa.array(self.forms, pa.string())
        return pc.binary_join_element_wise(
            *(vocab.take(self.id[starts + k]) for k in range(n)), " "
        )


def count_by_group(
    group: np.ndarray, number: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct ``(group, number)`` pairs and the count of each."""
    width = int(number.max(initial=0)) + 1
    keys = group * width + number
    if (max_key := keys.max(initial=0)) < len(keys):
        counts = np.bincount(keys)
        unique_keys = np.flatnonzero(counts)
        counts = counts[counts > 0]
    else:
        unique_keys, counts = np.unique(
            keys.astype(np.min_scalar_type(max_key)), return_counts=True
        )
    unique_keys = unique_keys.astype(np.int64, copy=False)
    groups = unique_keys // width
    return groups, unique_keys - groups * width, counts


def _split_into_batches(pieces: pa.ListArray) -> Iterator[pa.ListArray]:
    sizes = pc.binary_length(pieces.flatten()).to_numpy()
    end_offsets = np.bincount(
        pc.list_parent_indices(pieces).to_numpy(), sizes, len(pieces)
    ).cumsum()
    split_points = np.flatnonzero(np.diff(end_offsets // BATCH_TEXT_BYTES)) + 1
    return (
        pieces[start:end]
        for start, end in pairwise([0, *split_points.tolist(), len(pieces)])
    )


def apply_in_batches(
    batch_fn: Callable[[EncodedStrings], dict], pieces: Sql, fields: str
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF, returning a struct column with the schema ``fields``.

    ``pieces`` must evaluate to an array of text segments whose boundaries never split a word.
    """

    def process_batches(rows: pa.Array) -> pa.Array:
        results = (
            pa.record_batch(batch_fn(EncodedStrings.of(batch)))
            for batch in _split_into_batches(rows)
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in results])

    return arrow_udf(process_batches, fields)(expr(pieces))
