"""Cross-tokenizer alignment of the tokens of a text, for distillation between models.

Token end offsets shared by both tokenizers split the two sequences into groups that cover the same
bytes, and the last tokens of each group form a link. Both sequences are fully tokenized first. An
anchor is an offset at which both continue with a token that starts with a space. Anchors split the
sequences into windows of roughly one word. Windows repeat often, so each is aligned once and then
cached by its token ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from inkgrade.frames import aggregate, select
from inkgrade.functions.sql import Sql
from inkgrade.llm import ragged, tables
from inkgrade.llm.tokenizing import TOKEN_ID_DTYPE
from inkgrade.llm.vocabularies import Vocabulary, read_vocabulary
from inkgrade.llm.workers import WorkerSingleton

# Two token ids packed into one integer, with the first tokenizer's id in the low 32 bits.
LINK_DTYPE = np.dtype("<i8")

_NULL_TOKEN_ID = 0xFFFFFFFF
_TEXT_BYTES_PER_BATCH = 1 << 20
_LINK_BYTES_PER_BATCH = 8 << 20
_ALIGNMENT_SCHEMA = "doc_id bigint, n_a bigint, n_b bigint, groups string, links binary"

Batches = Iterator[pa.RecordBatch]


def parse_groups(groups: Sql = "groups") -> Sql:
    """Parse the ``groups`` string into an array of structs with token id arrays ``a`` and ``b``."""
    a, b = (
        f"CAST(split(split_part(g, '|', {side}), ',') AS ARRAY<INT>)" for side in (1, 2)
    )
    return f"transform(array_remove(split({groups}, ';'), ''), g -> struct({a} AS a, {b} AS b))"


@dataclass(frozen=True)
class _TokenBatch:
    """The flattened token ids of a batch of texts, with the offset of each text."""

    ids: np.ndarray
    offsets: np.ndarray

    def only_of(self, mask: np.ndarray) -> _TokenBatch:
        """Return a copy in which texts not selected by ``mask`` have no tokens."""
        counts = np.diff(self.offsets)
        return _TokenBatch(
            self.ids[np.repeat(mask, counts)], ragged.lengths_to_offsets(counts * mask)
        )


class _PrefixSpaceTokenizer:
    """Encodes every text with a prefix space, whether or not the wrapped tokenizer adds one."""

    def __init__(self, vocabulary: Vocabulary):
        token_bytes = vocabulary.token_bytes()
        self._bytes = pa.array(token_bytes, pa.large_binary())
        self._sizes = np.array(list(map(len, token_bytes)), np.int32)
        self._decimals = pa.array(map(str, range(len(token_bytes))), pa.string())
        self._starts_with_space = np.array(
            [token.startswith(b" ") for token in token_bytes]
        )
        self._tokenizer = vocabulary.tokenizer()
        probe_ids, _ = self._tokenizer.encode(pa.array(["a"]))
        self._adds_space = self._starts_with_space[probe_ids[0]]

    def encode(
        self, texts: pa.Array, prefixed_texts: pa.Array
    ) -> tuple[_TokenBatch, np.ndarray]:
        """Return the tokens of each text and whether they decode exactly to ``prefixed_texts``."""
        tokens = _TokenBatch(
            *self._tokenizer.encode(texts if self._adds_space else prefixed_texts)
        )
        decoded = ragged.concat_by_offsets(self._bytes.take(tokens.ids), tokens.offsets)
        return tokens, np.asarray(pc.equal(decoded, prefixed_texts.cast(pa.binary())))

    def space_marked(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and byte offsets of the tokens that start with a space."""
        indices = np.flatnonzero(self._starts_with_space.take(ids))
        return indices, ragged.lengths_to_offsets(self._sizes.take(ids))[indices]

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """Return the end byte offset of each token."""
        return np.cumsum(self._sizes.take(ids), dtype=np.int64)

    def listed(self, ids: np.ndarray, boundaries: np.ndarray) -> pa.Array:
        """Format the ids between consecutive boundaries as comma-separated strings."""
        return pc.binary_join(
            pa.ListArray.from_arrays(boundaries, self._decimals.take(ids)), ","
        )


class _WindowCache:
    """Cache of window alignments, bounded by entry count and window length."""

    max_windows = 200_000
    max_window_bytes = 24 * TOKEN_ID_DTYPE.itemsize

    def __init__(self):
        empty = pa.array([], pa.binary())
        self._known = pa.record_batch(
            dict.fromkeys(("window", "groups", "links"), empty)
        )

    def recall(
        self, windows: pa.Array, compute_fn: Callable[[pa.Array], pa.RecordBatch]
    ) -> pa.RecordBatch:
        """Return a row for each of the distinct ``windows``, calling ``compute_fn`` on cache misses.

        A full cache evicts its newest entries, because frequent windows tend to be seen first.
        """
        indices = (
            pc.index_in(windows, self._known["window"]).fill_null(-1).to_numpy().copy()
        )
        is_miss = indices < 0
        indices[is_miss] = len(self._known) + np.arange(is_miss.sum())
        new_entries = compute_fn(windows.filter(is_miss))
        alignments = pa.concat_batches([self._known, new_entries]).take(indices)

        is_cacheable = (
            pc.binary_length(new_entries["window"]).to_numpy() <= self.max_window_bytes
        )
        new_entries = new_entries.filter(is_cacheable)[: self.max_windows // 4]
        self._known = pa.concat_batches(
            [self._known[: self.max_windows - len(new_entries)], new_entries]
        )
        return alignments


class _Aligner:
    """Aligns batches of texts inside one worker."""

    def __init__(self, vocabularies: tuple[Vocabulary, Vocabulary]):
        self._a, self._b = map(_PrefixSpaceTokenizer, vocabularies)
        self._memo = _WindowCache()

    def align(self, texts: pa.Array) -> dict[str, pa.Array]:
        texts = texts.cast(pa.string())
        prefixed_texts = pc.binary_join_element_wise("", texts, " ")
        (a, a_lossless), (b, b_lossless) = self._a.encode(
            texts, prefixed_texts
        ), self._b.encode(texts, prefixed_texts)
        is_alignable = (
            a_lossless & b_lossless & (pc.binary_length(texts).to_numpy() > 0)
        )
        a = a.only_of(is_alignable)
        b = b.only_of(is_alignable)

        windows, text_offsets = self._windows(a, b)
        alignments = self._memo.recall(windows.dictionary, self._learn)
        groups, links = (
            ragged.concat_by_offsets(
                alignments[name].take(windows.indices), text_offsets
            )
            for name in ("groups", "links")
        )
        return {
            "n_a": np.diff(a.offsets),
            "n_b": np.diff(b.offsets),
            "groups": pc.ascii_rtrim(groups.view(pa.string()), ";"),
            "links": links,
        }

    def _windows(
        self, a: _TokenBatch, b: _TokenBatch
    ) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split both sequences at anchors; return the windows and each text's offset into them.

        Every text starts with a space on both sides, so no window spans two texts.
        """
        a_indices, a_starts = self._a.space_marked(a.ids)
        b_indices, b_starts = self._b.space_marked(b.ids)
        a_bounds = np.append(
            a_indices[np.isin(a_starts, b_starts, kind="table")], len(a.ids)
        )
        b_bounds = np.append(
            b_indices[np.isin(b_starts, a_starts, kind="table")], len(b.ids)
        )
        sides = ragged.to_binary_array(a.ids, a_bounds), ragged.to_binary_array(
            b.ids, b_bounds
        )
        windows = pc.binary_join_element_wise(
            *sides, _NULL_TOKEN_ID.to_bytes(TOKEN_ID_DTYPE.itemsize)
        )
        return windows.dictionary_encode(), a_bounds.searchsorted(a.offsets)

    def _learn(self, windows: pa.Array) -> pa.RecordBatch:
        """Compute each window's ``groups``, as semicolon-terminated text, and its ``links``.

        Both sides of a window cover the same bytes, so all windows are aligned as one sequence.
        """
        data, offsets = ragged.flatten_bytes(windows)
        ids = data.view(TOKEN_ID_DTYPE)
        offsets = offsets // TOKEN_ID_DTYPE.itemsize
        is_separator = ids == _NULL_TOKEN_ID
        in_a = np.cumsum(is_separator) == np.arange(len(windows)).repeat(
            np.diff(offsets)
        )
        a_ids = ids[in_a]
        b_ids = ids[~in_a & ~is_separator]
        a_ends = self._a.ends(a_ids)
        b_ends = self._b.ends(b_ids)
        a_bounds, b_bounds = (
            np.flatnonzero(np.append(True, np.isin(ends, other_ends, kind="table")))
            for ends, other_ends in ((a_ends, b_ends), (b_ends, a_ends))
        )
        a_text = self._a.listed(a_ids, a_bounds)
        b_text = self._b.listed(b_ids, b_bounds)
        groups = pc.binary_join_element_wise(a_text, "|", b_text, ";", "")
        links = (
            np.column_stack([a_ids[a_bounds[1:] - 1], b_ids[b_bounds[1:] - 1]])
            .ravel()
            .view(LINK_DTYPE)
        )
        window_offsets = a_bounds.searchsorted(ragged.lengths_to_offsets(in_a)[offsets])
        return pa.record_batch(
            {
                "window": windows,
                "groups": ragged.concat_by_offsets(groups, window_offsets),
                "links": ragged.to_binary_array(links, window_offsets),
            }
        )


def _align_batches(aligner: WorkerSingleton, batches: Batches) -> Batches:
    for batch in ragged.split_batches(batches, n_bytes=_TEXT_BYTES_PER_BATCH):
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], **aligner.get().align(batch["text"])}
        )


def align_tokens(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Tokenize each ``text`` with a prefix space using two tokenizer files and align the tokens.

    Returns ``doc_id``, the token counts ``n_a`` and ``n_b``, the ``groups`` of ids formatted as
    ``a1,a2|b1;a3|b2,b3`` (see ``parse_groups``), and ``links``, the last id from each side of every
    group, packed as binary. A ``.json`` tokenizer must be byte-level. Special token strings are
    treated as plain text.

    A text that is null or empty, or that does not round-trip byte for byte through both tokenizers,
    gets counts of 0 and empty groups and links. Each input row produces one output row, including
    duplicates and null ids. Texts are never truncated, empty input gives empty output, and other
    columns are ignored.
    """
    vocabularies = tuple(
        read_vocabulary(path).without_special_tokens() for path in (a_path, b_path)
    )
    for vocabulary in vocabularies:
        vocabulary.token_bytes()
    aligner = WorkerSingleton(docs.sparkSession, _Aligner, vocabularies)
    return tables.texts(docs).mapInArrow(
        partial(_align_batches, aligner), _ALIGNMENT_SCHEMA
    )


def _flatten_links(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    data, offsets = ragged.flatten_bytes(batch["links"])
    return pa.array(data.view(LINK_DTYPE)), offsets // LINK_DTYPE.itemsize


def _count_partition_links(batches: Batches) -> Batches:
    """Pre-aggregate link counts within a partition, yielding one row per distinct link."""
    totals = pa.table({"link": np.empty(0, LINK_DTYPE), "n": np.empty(0, np.int64)})
    for batch in ragged.split_batches(batches, "links", _LINK_BYTES_PER_BATCH):
        counts = pa.table(
            _flatten_links(batch)[0].value_counts().flatten(), totals.column_names
        )
        grouped = pa.concat_tables([totals, counts]).group_by("link", use_threads=False)
        totals = grouped.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})
    yield from totals.to_batches()


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Return the number of links ``n`` for each (``a_id``, ``b_id``) pair.

    Linked tokens end at the same offset, so one is a byte suffix of the other. This bounds the
    result at roughly one pair per byte of the two vocabularies, regardless of corpus size.
    """
    partial_counts = aligned_df.select("links").mapInArrow(
        _count_partition_links, "link bigint, n bigint"
    )
    counts = aggregate(partial_counts, "link", n="sum(n)")
    return select(
        counts, a_id=f"link & {_NULL_TOKEN_ID}", b_id="shiftright(link, 32)", n="n"
    )


def _score_batches(counts: Broadcast, batches: Batches) -> Batches:
    known_links, n, is_best = counts.value
    for batch in ragged.split_batches(batches, "links", _LINK_BYTES_PER_BATCH):
        links, offsets = _flatten_links(batch)
        indices = (
            pc.index_in(links, pa.array(known_links))
            .fill_null(len(known_links))
            .to_numpy()
        )
        scored = batch.drop_columns("links")
        for name, values in (("n_best", is_best), ("count_sum", n)):
            prefix_sums = ragged.lengths_to_offsets(np.append(values, 0).take(indices))
            scored = scored.append_column(name, pa.array(np.diff(prefix_sums[offsets])))
        yield scored


def score_links(aligned_df: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace ``links`` with frequency scores based on ``counts``, the output of ``count_links``.

    ``count_sum`` is the sum of a row's link counts. ``n_best`` is the number of its links with the
    highest count for their ``b_id``, including ties. Pairs missing from ``counts`` count as 0.
    ``counts`` is bounded by the vocabulary sizes, so it is broadcast to avoid shuffling the links.
    """
    a_id, b_id, n = (
        column.to_numpy() for column in counts.select("a_id", "b_id", "n").toArrow()
    )
    max_counts = np.zeros(b_id.max(initial=0) + 1, np.int64)
    np.maximum.at(max_counts, b_id, n)
    broadcast_counts = aligned_df.sparkSession.sparkContext.broadcast(
        (b_id << 32 | a_id, n, n == max_counts[b_id])
    )
    aligned_df = aligned_df.drop("n_best", "count_sum")
    schema = (
        aligned_df.drop("links").schema.add("n_best", "long").add("count_sum", "long")
    )
    return aligned_df.mapInArrow(partial(_score_batches, broadcast_counts), schema)
