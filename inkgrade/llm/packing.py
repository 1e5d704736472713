"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

Let N(g) be the number of open sequences with a gap (remaining capacity) of exactly g tokens. Each
piece is placed to minimize the sum of N(g) squared. This keeps every gap size available, so later
pieces can fit exactly. All pieces are known up front, so they are placed longest first, and a new
sequence is opened only when no open sequence has enough capacity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from inkgrade.frames import aggregate, extend, select
from inkgrade.llm.tokenizing import TOKEN_ID_DTYPE
from inkgrade.session import materialize

_NO_FIT = np.iinfo(np.int64).max


class OpenSequences:
    """Tracks the partially filled sequences of one group, indexed by remaining capacity."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._by_gap: list[list[int]] = [[] for _ in range(capacity)]
        self._counts = np.zeros(capacity, np.int64)
        self.n_sequences = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return the sequence index and the piece's offset."""
        gap = self._best_gap(length)
        if gap is None:
            sequence_index = self.n_sequences
            gap = self._capacity
            self.n_sequences += 1
        else:
            sequence_index = self._by_gap[gap].pop()
            self._counts[gap] -= 1
        if gap > length:
            self._by_gap[gap - length].append(sequence_index)
            self._counts[gap - length] += 1
        return sequence_index, self._capacity - gap

    def _best_gap(self, length: int) -> int | None:
        """Return the open gap that minimizes the sum of squares; ties go to the tightest fit."""
        gap_counts = self._counts[length:]
        if not gap_counts.any():
            return None
        cost_delta = 2 * (self._counts[: len(gap_counts)] - gap_counts) + 2
        cost_delta[
            0
        ] -= 1  # An exact fit closes the sequence, so no count is incremented.
        return length + int(np.where(gap_counts > 0, cost_delta, _NO_FIT).argmin())


def split_documents(tokens: DataFrame, capacity: int) -> DataFrame:
    """Split ``tokenize`` output into rows of ``doc_id``, ``piece``, ``start``, ``length``, ``ids``.

    Only documents longer than ``capacity`` are split. Every piece except the first is full, so the
    end of a document always has the most context. Rows without token ids produce no pieces.
    """
    docs = select(
        tokens, "doc_id", "ids", n=f"octet_length(ids) div {TOKEN_ID_DTYPE.itemsize}"
    ).filter("n > 0")
    docs = extend(docs, head=f"(n - 1) % {capacity} + 1")
    pieces = extend(docs, piece=f"explode(sequence(0, int((n - 1) div {capacity})))")
    pieces = extend(
        pieces,
        start=f"if(piece = 0, 0, head + (piece - 1L) * {capacity})",
        length=f"if(piece = 0, head, {capacity})",
    )
    ids_expr = f"substring(ids, int({TOKEN_ID_DTYPE.itemsize} * start) + 1, int({TOKEN_ID_DTYPE.itemsize} * length))"
    return select(pieces, "doc_id", "piece", "start", "length", ids=ids_expr)


def pack_pieces(
    pieces: DataFrame, capacity: int, group_size: int = 16_384
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Pieces are hashed into groups of about ``group_size`` that are packed independently, at a cost
    of about one extra sequence per group. Packing in Python needs only the lengths; other columns
    are joined back from a materialized table. Existing ``sequence_id`` and ``offset`` columns are
    replaced.

    Every row is placed once, even if its id is duplicated or null. Pieces of equal length are placed
    in ``doc_id`` order, so the result does not depend on partitioning. Empty input gives empty
    output. Rows whose length is null or outside 1 to ``capacity`` cannot be placed and get nulls.
    """
    rows = pieces.drop("sequence_id", "offset")
    staged = materialize(
        select(rows, "doc_id", "piece", "length", row="struct(*)"), "pieces"
    )
    staged = extend(staged, file="_metadata.file_name", line="_metadata.row_index")
    n_groups = 1 + staged.count() // group_size

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group, sequences = None, None
        for batch in batches:
            groups, placements = batch["group"].to_numpy(), []
            for group, length in zip(groups.tolist(), batch["length"].to_pylist()):
                if group != current_group:
                    current_group = group
                    sequences = OpenSequences(capacity)
                placements.append(sequences.place(length))
            sequence_indices, offsets = np.array(placements, np.int64).reshape(-1, 2).T
            columns = {
                "sequence_id": sequence_indices * n_groups + groups,
                "offset": offsets,
            }
            yield pa.record_batch(
                {"file": batch["file"], "line": batch["line"], **columns}
            )

    assignments = (
        extend(
            staged.drop("row"),
            group=f"pmod(xxhash64(doc_id, piece, length), {n_groups})",
        )
        .filter(f"length BETWEEN 1 AND {capacity}")
        .repartition(n_groups, "group")
        .sortWithinPartitions(
            "group", staged["length"].desc(), "doc_id", "piece", "file", "line"
        )
        .mapInArrow(
            pack_partition,
            "file string, line bigint, sequence_id bigint, offset bigint",
        )
    )
    return staged.join(assignments, ["file", "line"], "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces_expr = "sort_array(collect_list(struct(offset, doc_id, ids)))"
    return select(
        aggregate(
            packed_pieces.filter("sequence_id IS NOT NULL"),
            "sequence_id",
            pieces=pieces_expr,
        ),
        "sequence_id",
        ids="aggregate(pieces.ids, binary(''), (so_far, more) -> concat(so_far, more))",
        doc_ids="pieces.doc_id",
        offsets="pieces.offset",
    )
