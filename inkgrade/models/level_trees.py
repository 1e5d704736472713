"""Level-wise training of shallow random forests on large datasets, with one pass per tree level.

The algorithm matches MLlib's: Poisson bootstrap samples, quantile-binned features, and splits that
maximise the reduction in squared error. Three optimisations make the histograms cheaper. Only the
smaller child of a node is aggregated, and its sibling is derived by histogram subtraction. Trees
with the same splits aggregate their shared node in one matrix product. Each node's best split per
feature is cached, so a later forest on other columns aggregates only the nodes not seen before.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from inkgrade.frames import aggregate, select
from inkgrade.operators.reduce import Summaries, as_matrix, reduce_tasks

# As in MLlib, bin edges come from a sample of about this size. All rows are binned and aggregated.
BIN_EDGE_SAMPLE_ROWS = 10_000
MAX_BINS = 256

_BLOCKS_PER_BATCH = 16
_ROWS_PER_BATCH = 256
_LEAST_ROWS_PER_TASK = 50_000
# Up to this many trees, a separate bincount per tree is faster than a matrix product.
_FEW_TREES_THRESHOLD = 3

# Lookup table from 16 random bits to a Poisson(1) bootstrap count.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)])
_POISSON_DRAW_TABLE = _POISSON_CDF.searchsorted(
    (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)

# The sorted split conditions leading to a node: (column, split bin, whether rows are above it).
Path = tuple[tuple[int, int, bool], ...]
Node = tuple[int, Path]


def _edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    distinct, counts = np.unique(values, return_counts=True)
    cuts = np.arange(len(distinct) - 1)
    edge_indices = np.arange(n_bins - 1)
    if len(distinct) > n_bins:
        nearest = abs(
            counts.cumsum()[:, None] - (edge_indices + 1) * len(values) / n_bins
        ).argmin(axis=0)
        cuts = np.intersect1d(
            cuts, np.maximum.accumulate(nearest - edge_indices) + edge_indices
        )
    midpoints = distinct[cuts] / 2 + distinct[cuts + 1] / 2
    return np.pad(midpoints, (0, n_bins - len(midpoints)), constant_values=np.inf)


def bin_features(
    training: DataFrame, n_rows: int, n_bins: int
) -> tuple[DataFrame, np.ndarray]:
    """Discretise the features into quantile bins.

    Return a DataFrame of ``text_id``, ``y`` and ``bins`` (one byte per feature), and the upper bin
    edges of each feature.
    """
    sample = training.filter(
        f"pmod(xxhash64(text_id), {n_rows}) < {BIN_EDGE_SAMPLE_ROWS}"
    ).select("x")
    sample = as_matrix(sample.toArrow()["x"].combine_chunks())
    edges = np.array([_edges(values, n_bins) for values in sample.T])

    def assign_bins(vectors: pa.Array) -> pa.Array:
        bins = np.column_stack(list(map(np.searchsorted, edges, as_matrix(vectors).T)))
        return pa.array(map(np.ndarray.tobytes, bins.astype(np.uint8)), pa.binary())

    return (
        training.select(
            "text_id", "y", arrow_udf(assign_bins, "binary")("x").alias("bins")
        ),
        edges,
    )


def bootstrap_counts(seeds: np.ndarray, n_trees: int) -> np.ndarray:
    """Return bootstrap counts per row and tree, using SplitMix64 on only the row's own seed."""
    counters = np.arange(1, 1 + math.ceil(n_trees / 4), dtype=np.uint64)
    bits = seeds.view(np.uint64)[:, None] + counters * np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return _POISSON_DRAW_TABLE[(bits ^ (bits >> 31)).view(np.uint16)[:, :n_trees]]


def select_node_rows(
    path: Path, bins_by_column: np.ndarray, sample_counts: np.ndarray
) -> np.ndarray:
    """Return the indices of rows that satisfy ``path`` and are sampled by at least one tree."""
    mask = sample_counts.any(axis=0)
    for column, split_bin, is_above in path:
        mask &= (bins_by_column[column] > split_bin) == is_above
    return np.flatnonzero(mask)


def _weighted_histogram(
    cells: np.ndarray, weights: np.ndarray, one_hot: np.ndarray
) -> np.ndarray:
    """Sum each row of ``weights`` by the essays' flattened bin indices in ``cells``.

    ``one_hot`` is a zeroed scratch buffer and is reset to zero before returning.
    """
    n_cells = one_hot.shape[1]
    if len(weights) <= 2 * _FEW_TREES_THRESHOLD:
        cell_weights = (w.astype(float).repeat(cells.shape[1]) for w in weights)
        return np.array(
            [np.bincount(cells.ravel(), w, n_cells) for w in cell_weights], float
        )
    sums = np.zeros((len(weights), n_cells), np.float32)
    for offset in range(0, len(cells), len(one_hot)):
        batch = cells[offset : offset + len(one_hot)]
        flat_indices = (batch + n_cells * np.arange(len(batch))[:, None]).ravel()
        one_hot.ravel()[flat_indices] = 1
        sums += weights[:, offset : offset + len(batch)] @ one_hot[: len(batch)]
        one_hot.ravel()[flat_indices] = 0
    return sums.astype(float)


def _histograms(
    rows: DataFrame, nodes: Sequence[Node], shape: tuple[int, int], n_tasks: int
) -> dict[Node, np.ndarray]:
    """Compute each node's bootstrap sample count and score sum for every feature and bin."""
    trees_by_path = defaultdict(list)
    for tree, path in nodes:
        trees_by_path[path].append(tree)
    n_trees = 1 + max(tree for tree, _ in nodes)
    n_cells = math.prod(shape)

    def summarise(blocks: Iterator[pa.RecordBatch]) -> Summaries:
        one_hot = np.zeros((_ROWS_PER_BATCH, n_cells), np.float32)
        for block in map(pa.concat_batches, batched(blocks, _BLOCKS_PER_BATCH)):
            bins = np.frombuffer(
                b"".join(block["bins"].to_numpy(zero_copy_only=False)), np.uint8
            )
            bins = bins.reshape(len(block), -1)
            bins_by_column = np.ascontiguousarray(bins.T)
            cell_offsets = np.arange(0, n_cells, shape[1])
            sample_counts = bootstrap_counts(block["seed"].to_numpy(), n_trees)
            y = block["y"].to_numpy()
            sample_counts = np.ascontiguousarray(sample_counts.T)
            for path, trees in trees_by_path.items():
                node_rows = select_node_rows(path, bins_by_column, sample_counts[trees])
                node_counts = (
                    sample_counts[trees].take(node_rows, axis=1).astype(np.float32)
                )
                weights = np.vstack([node_counts, node_counts * y[node_rows]])
                yield path, _weighted_histogram(
                    bins.take(node_rows, axis=0) + cell_offsets, weights, one_hot
                )

    sums_by_path = reduce_tasks(
        rows, summarise, 16 * n_cells * len(nodes), max_tasks=n_tasks
    )
    return {
        (tree, path): sums.reshape(2, -1, *shape)[:, index]
        for path, sums in sums_by_path.items()
        for index, tree in enumerate(trees_by_path[path])
    }


class _SplitCandidates(NamedTuple):
    """A node's best split bin (``cut``) and its ``gain`` for each feature.

    ``total`` and ``below`` hold (sample count, score sum) for the node and for the left children.
    """

    gain: np.ndarray
    cut: np.ndarray
    below: np.ndarray
    total: np.ndarray

    @classmethod
    def of(cls, histogram: np.ndarray) -> _SplitCandidates:
        left_n, left_sum = left_stats = histogram.cumsum(axis=2)
        total_n, total_sum = left_stats[:, :, -1:]
        denominator = total_n * left_n * (total_n - left_n)
        gain = (
            (denominator > 0)
            * (left_sum * total_n - total_sum * left_n) ** 2
            / np.maximum(denominator, 1)
        )
        best = np.arange(len(gain)), gain.argmax(axis=1)
        return cls(
            gain[best],
            best[1].astype(np.uint8),
            left_stats[:, *best].T,
            left_stats[:, 0, -1].copy(),
        )


@dataclass(frozen=True)
class TreeEnsemble:
    """An array-backed forest, one row per tree. Node ``k`` has children ``2k + 1`` and ``2k + 2``.

    A leaf has an infinite ``threshold``, and its ``value`` is propagated to its descendants.
    ``gain`` is required only by ``importances``.
    """

    column: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    gain: np.ndarray | None = None

    @property
    def depth(self) -> int:
        """The depth of the deepest tree."""
        split_nodes = np.flatnonzero(np.isfinite(self.threshold).any(axis=0))
        return int(split_nodes.max(initial=-1) + 1).bit_length()

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return each row's prediction, averaged over the trees."""
        n_trees, n_nodes = self.value.shape
        predictions = np.empty(len(x))
        roots = n_nodes * np.arange(n_trees)
        for offset in range(0, len(x), _ROWS_PER_BATCH):
            batch = x[offset : offset + _ROWS_PER_BATCH]
            row_offsets = x.shape[1] * np.arange(len(batch))[:, None]
            node = np.tile(roots, (len(batch), 1))
            for _ in range(n_nodes.bit_length() - 1):
                is_above = batch.take(
                    row_offsets + self.column.take(node)
                ) > self.threshold.take(node)
                node = 2 * node + (1 - roots) + is_above
            predictions[offset : offset + len(batch)] = self.value.take(node).mean(
                axis=1
            )
        return predictions

    def importances(self, width: int) -> np.ndarray:
        """Return each feature's fraction of the squared error reduction, averaged over trees."""
        total_gain = self.gain.sum(axis=1, keepdims=True)
        relative_gain = self.gain / np.where(total_gain > 0, total_gain, 1)
        return np.bincount(self.column.ravel(), relative_gain.ravel(), width) / (
            relative_gain.sum() or 1
        )


class LevelwiseGrower:
    """Grows forests for one ``target`` on rows from ``bin_features``, which should be cached."""

    def __init__(self, rows: DataFrame, edges: np.ndarray, target: int, seed: int):
        y = f"y[{target}]"
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        n, *self._range = aggregate(
            rows, n="count(*)", low=f"min({y})", high=f"max({y})"
        ).first()
        # Tasks sum in float32, which is exact for scores offset from the minimum in steps of 0.5.
        shifted_y = f"float({y} - {self._range[0]!r}D)"
        self._rows = select(
            rows, "bins", y=shifted_y, seed=f"xxhash64(text_id, {seed}L)"
        )
        self._edges = edges
        self._n_tasks = min(1 + n // _LEAST_ROWS_PER_TASK, parallelism)
        self._n_rows = n
        self._splits: dict[Node, _SplitCandidates] = {}

    def grow(self, columns: Sequence[int], n_trees: int, depth: int) -> TreeEnsemble:
        """Grow a forest that considers all ``columns`` at every split."""
        trees, level, histograms = self._roots(n_trees, depth)
        for current_depth in range(1, depth + 1):
            level, node_groups = self._split(trees, level, np.array(columns))
            if current_depth < depth:
                histograms = self._count(
                    node_groups, histograms, keep=current_depth + 1 < depth
                )
        self._settle(trees)
        return trees

    def _roots(
        self, n_trees: int, depth: int
    ) -> tuple[TreeEnsemble, list, dict[Node, np.ndarray]]:
        """Return unsplit trees, their (root node, array index) pairs and the root histograms."""
        shape = n_trees, 2 ** (depth + 1) - 1
        placeholders = np.full(shape, np.inf), np.full(shape, np.nan)
        trees = TreeEnsemble(np.zeros(shape, int), *placeholders, np.zeros(shape))
        level = [((tree, ()), 0) for tree in range(n_trees)]
        histograms = self._count([(None, node) for node, _ in level], {}, keep=True)
        for (tree, path), _ in level:
            n, total = self._splits[tree, path].total
            trees.value[tree, 0] = total / max(n, 1)
        return trees, level, histograms

    def _settle(self, trees: TreeEnsemble) -> None:
        """Propagate leaf values to the last level, then shift and clip them to the score range."""
        for current_depth in range(1, trees.value.shape[1].bit_length()):
            indices = np.arange(2**current_depth - 1, 2 ** (current_depth + 1) - 1)
            node_values = trees.value[:, indices]
            parent_values = trees.value[:, (indices - 1) // 2]
            trees.value[:, indices] = np.where(
                np.isnan(node_values), parent_values, node_values
            )
        np.clip(trees.value + self._range[0], *self._range, out=trees.value)

    def _split(
        self, trees: TreeEnsemble, level: list, columns: np.ndarray
    ) -> tuple[list, list]:
        """Apply the best split to each node in ``level``, skipping those with negligible gain.

        Return the next level's (node, array index) pairs and a (parent, smaller child, larger
        child) group for each split.
        """
        next_level, node_groups = [], []
        for (tree, path), index in level:
            splits = self._splits[tree, path]
            column = int(columns[splits.gain[columns].argmax()])
            if (
                splits.gain[column]
                <= 1e-12 * splits.total[0] * np.ptp(self._range) ** 2
            ):
                continue
            split_bin, left_stats = int(splits.cut[column]), splits.below[column]
            child_stats = left_stats, splits.total - left_stats
            trees.column[tree, index], trees.gain[tree, index] = (
                column,
                splits.gain[column],
            )
            trees.threshold[tree, index] = self._edges[column, split_bin]
            child_indices = [2 * index + 1, 2 * index + 2]
            trees.value[tree, child_indices] = [total / n for n, total in child_stats]
            children = [
                (tree, tuple(sorted((*path, (column, split_bin, is_above)))))
                for is_above in (False, True)
            ]
            next_level += zip(children, child_indices, strict=True)
            node_groups.append(
                (
                    (tree, path),
                    *children[:: 1 if child_stats[0][0] <= child_stats[1][0] else -1],
                )
            )
        return next_level, node_groups

    def _count(
        self, node_groups: list, parent_histograms: dict, keep: bool
    ) -> dict[Node, np.ndarray]:
        """Compute split candidates for uncached children. Return their histograms if ``keep``."""
        to_aggregate, to_subtract, retained = [], {}, {}
        for parent, *children in node_groups:
            children = [child for child in children if child not in self._splits]
            if len(children) == 2 and parent in parent_histograms:
                to_subtract[children[0]] = parent, children.pop()
            to_aggregate += children
        aggregated = (
            _histograms(self._rows, to_aggregate, self._edges.shape, self._n_tasks)
            if to_aggregate
            else {}
        )
        while aggregated:
            node, histogram = aggregated.popitem()
            child_histograms = {node: histogram}
            if node in to_subtract:
                parent, sibling = to_subtract[node]
                child_histograms[sibling] = parent_histograms.pop(parent) - histogram
            self._splits |= {
                child: _SplitCandidates.of(counts)
                for child, counts in child_histograms.items()
            }
            if keep:
                retained |= child_histograms
        return retained
