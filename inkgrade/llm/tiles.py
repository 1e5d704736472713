"""Tiled pairwise comparison within buckets, keeping task size bounded however large a bucket is."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from inkgrade.frames import aggregate, extend, select
from inkgrade.llm import ragged
from inkgrade.llm.joins import aggregate_for_join

TILE_KEY = ("bucket", "left_block", "right_block")

# Maps a tile's left and right row indices to a boolean matrix of candidate pairs.
PairFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]


def tiled(members: DataFrame, block_size: int) -> DataFrame:
    """Replicate rows of ``bucket``, ``id`` and ``clan`` across tiles identified by ``TILE_KEY``.

    ``clan`` identifies a cluster of members already known to belong together. Two members of a bucket
    from different clusters are compared in exactly one tile, which consists of one or two
    hash-partitioned blocks of about ``block_size`` rows. Blocks of a bucket's largest cluster are
    never paired with each other, so a large group of near duplicates costs linear, not quadratic, work.
    """
    cluster_sizes = aggregate(members, "bucket", "clan", n="count(*)")
    bucket_stats = aggregate_for_join(
        cluster_sizes, "bucket", total="sum(n)", largest="max(struct(n, clan))"
    )
    main_cluster_size = f"if(total > {block_size}, largest.n, 0)"
    layout = select(
        bucket_stats.filter("largest.n < total"),
        "bucket",
        main_clan=f"if(total > {block_size}, largest.clan, NULL)",
        main_blocks=f"ceil({main_cluster_size} / {block_size})",
        other_blocks=f"ceil((total - {main_cluster_size}) / {block_size})",
    )
    block = """if(clan <=> main_clan,
        other_blocks + pmod(xxhash64(id), main_blocks), pmod(xxhash64(id), other_blocks))"""
    paired_blocks = (
        "sequence(0, other_blocks - 1 + if(clan <=> main_clan, 0, main_blocks))"
    )
    replicated = extend(
        members.join(layout, "bucket"), block=block, partner=f"explode({paired_blocks})"
    )
    tile_columns = {
        "left_block": "least(block, partner)",
        "right_block": "greatest(block, partner)",
    }
    return select(replicated, *members.columns, "block", **tile_columns)


def tile_starts(rows: pa.RecordBatch) -> np.ndarray:
    """Return the start index of each tile in rows sorted by ``TILE_KEY``."""
    return ragged.run_starts(*(rows[name].to_numpy() for name in TILE_KEY))


def rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``TILE_KEY`` so that no tile spans two batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        if last_tile_start := tile_starts(rows)[-1]:
            yield rows[:last_tile_start]
        pending = [rows[last_tile_start:]]
    yield from pending


def iter_cross_cluster_pairs(
    tiles: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the cross-cluster row pairs of every tile in a batch, one row offset at a time.

    This is vectorized across tiles because most have two or three rows, so per-tile overhead would dominate.
    """
    cluster = tiles["clan"].to_numpy()
    block = tiles["block"].to_numpy()
    is_diagonal = tiles["left_block"].to_numpy() == tiles["right_block"].to_numpy()
    tile_sizes = np.diff(tile_starts(tiles), append=len(tiles))
    tile_end = np.cumsum(tile_sizes).repeat(tile_sizes)
    left = np.arange(len(tiles))
    for offset in range(1, tile_sizes.max()):
        left = left[left + offset < tile_end[left]]
        mask = (cluster[left] != cluster[left + offset]) & (
            is_diagonal[left] | (block[left] != block[left + offset])
        )
        yield left[mask], left[mask] + offset


def count_shared_keys(
    key_lists: pa.ChunkedArray,
    left: np.ndarray,
    right: np.ndarray,
    below: int | None = None,
) -> np.ndarray:
    """Count the keys shared by each left and right row, only those less than ``below`` if given."""
    key_lists = key_lists.combine_chunks()
    keys = key_lists.flatten().to_numpy()
    row_indices = pc.list_parent_indices(key_lists).to_numpy()
    shared_keys = np.intersect1d(
        keys[np.isin(row_indices, left)], keys[np.isin(row_indices, right)]
    )
    shared_keys = shared_keys if below is None else shared_keys[shared_keys < below]
    is_shared = np.isin(keys, shared_keys)
    incidence = np.zeros((len(key_lists), len(shared_keys)), np.float32)
    incidence[row_indices[is_shared], shared_keys.searchsorted(keys[is_shared])] = 1
    return incidence[left] @ incidence[right].T


def find_candidate_pairs(
    tile: pa.Table, pair_filter: PairFilter
) -> tuple[np.ndarray, np.ndarray]:
    """Return this tile's cross-cluster row pairs that pass ``pair_filter``."""
    block, ids, cluster = (tile[name].to_numpy() for name in ("block", "id", "clan"))
    _, *block_ids = (tile[name][0].as_py() for name in TILE_KEY)
    left, right = (np.flatnonzero(block == block_id) for block_id in block_ids)
    is_candidate = pair_filter(left, right) & (cluster[left, None] != cluster[right])
    if block_ids[0] == block_ids[1]:
        is_candidate &= ids[left, None] < ids[right]
    left_idx, right_idx = is_candidate.nonzero()
    return left[left_idx], right[right_idx]


def find_unique_pairs(
    tile: pa.Table, pair_filter: PairFilter
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs from ``find_candidate_pairs``, deduplicated across tiles.

    Every row lists all its ``buckets``, and a pair is emitted only for its lowest shared bucket.
    """
    left, right = find_candidate_pairs(tile, pair_filter)
    (unique_left, left_idx), (unique_right, right_idx) = map(
        np.unique_inverse, (left, right)
    )
    n_lower_buckets = count_shared_keys(
        tile["buckets"], unique_left, unique_right, below=tile["bucket"][0].as_py()
    )
    is_lowest_bucket = n_lower_buckets[left_idx, right_idx] == 0
    return left[is_lowest_bucket], right[is_lowest_bucket]
