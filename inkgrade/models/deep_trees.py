"""Deep random forests on large datasets: upper levels by full passes, subtrees by one shuffle.

Each level doubles the histograms that a task has to send, until they are larger than its rows. So,
as in PLANET (Panda et al., 2009), only large nodes use distributed histogram aggregation. The rows
of each smaller node are shuffled to a task that grows its entire subtree locally. Trees with the
same split path share those shuffled rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa

from inkgrade.models.level_trees import (
    LevelwiseGrower,
    Node,
    TreeEnsemble,
    bootstrap_counts,
    select_node_rows,
)
from inkgrade.session import get_target_parallelism

# A subtree holds at most this many sampled rows or this fraction of the corpus, whichever is larger.
BRANCH_ROWS, BRANCH_SHARE = 200_000, 1 / 32

_TREES_PER_GROUP = 16
_GROUPS_PER_TASK = 16
_MAX_HISTOGRAM_CELLS = 1 << 16

# One split: its tree, node index, feature, threshold bin and the values of its two children.
_SPLIT_DTYPE = np.dtype(
    [
        ("tree", "<i4"),
        ("place", "<i4"),
        ("column", "<i4"),
        ("cut", "u1"),
        ("sides", "<f8", 2),
    ]
)


def _cumulative_histograms(
    bins: np.ndarray,
    node_ids: np.ndarray,
    weights: np.ndarray,
    shape: tuple[int, int, int],
) -> np.ndarray:
    """Sum the row ``weights`` per node, bin and feature, cumulatively over the bins."""
    _, n_bins, n_features = shape
    histograms = np.zeros(shape, np.complex64)
    chunk_size = 1 + _MAX_HISTOGRAM_CELLS // n_features
    for start in range(0, len(node_ids), chunk_size):
        rows = slice(start, start + chunk_size)
        flat_indices = np.multiply(bins[rows], n_features, dtype=np.intp)
        flat_indices += np.arange(n_features)
        flat_indices += n_bins * n_features * node_ids[rows, None]
        np.add.at(
            histograms.ravel(), flat_indices.ravel(), weights[rows].repeat(n_features)
        )
    for bin_index in range(1, n_bins):
        histograms[:, bin_index] += histograms[:, bin_index - 1]
    return histograms


def _find_best_splits(below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split and variance reduction, given flat ``_cumulative_histograms``."""
    n, gain = below.real.copy(), below.imag.copy()
    gain -= n * (gain[:, -1:] / n[:, -1:])
    n *= n[:, -1:] - n
    gain *= gain
    gain *= np.minimum(n, 1)
    gain /= np.maximum(n, 1, out=n)
    best = gain.argmax(axis=1)
    return best, gain[np.arange(len(best)), best]


def grow_subtree(
    bins: np.ndarray,
    weights: np.ndarray,
    n_bins: int,
    root_index: int,
    max_depth: int,
    min_gain: float,
) -> np.ndarray:
    """Grow the subtree at ``root_index`` down to the tree's ``max_depth`` and return its splits.

    Each row's weight is a complex number, ``count + 1j * count * score`` for its bootstrap count,
    so one addition accumulates both sums. Only the smaller child's histogram is built from rows;
    its sibling's is derived by histogram subtraction.
    """
    n_features, splits = bins.shape[1], []
    rows = np.arange(len(bins))
    node_ids = np.zeros(len(bins), np.intp)
    positions = np.array([root_index])
    histograms = _cumulative_histograms(
        bins, node_ids, weights, (1, n_bins, n_features)
    ).reshape(1, -1)
    for levels_left in reversed(range(max_depth + 1 - (root_index + 1).bit_length())):
        chunks = np.array_split(
            histograms,
            min(1 + histograms.size // _MAX_HISTOGRAM_CELLS, len(histograms)),
        )
        best, gain = map(
            np.concatenate, zip(*map(_find_best_splits, chunks), strict=True)
        )
        is_split = gain > min_gain
        parents, (split_bin, feature) = np.flatnonzero(is_split), np.divmod(
            best[is_split], n_features
        )
        left_stats = histograms[parents, best[parents]].astype(complex)
        child_stats = np.column_stack(
            [left_stats, histograms[parents, -1] - left_stats]
        )
        splits.append(level_splits := np.zeros(len(parents), _SPLIT_DTYPE))
        level_splits["place"], level_splits["column"], level_splits["cut"] = (
            positions[parents],
            feature,
            split_bin,
        )
        level_splits["sides"] = child_stats.imag / child_stats.real
        if not (levels_left and len(parents)):
            break

        rows = rows[is_split[node_ids]]
        node_ids = (is_split.cumsum() - 1)[node_ids[is_split[node_ids]]]
        smaller_child = child_stats.real.argmin(axis=1)
        in_smaller = (
            bins.take(rows * n_features + feature[node_ids]) > split_bin[node_ids]
        ) == smaller_child[node_ids]
        small_rows = rows[in_smaller]
        shape = (len(parents), n_bins, n_features)
        small_hist = _cumulative_histograms(
            bins.take(small_rows, axis=0),
            node_ids[in_smaller],
            weights[small_rows],
            shape,
        )
        small_hist = small_hist.reshape(len(parents), -1)
        histograms = np.vstack([small_hist, histograms[parents] - small_hist])
        node_ids = node_ids + len(parents) * ~in_smaller
        positions = (
            2 * positions[parents] + 1 + np.array([smaller_child, 1 - smaller_child])
        ).ravel()
    return np.concatenate(splits)


class DeepTreeGrower(LevelwiseGrower):
    """A ``LevelwiseGrower`` that grows the subtrees of small nodes locally in separate tasks."""

    def grow_deep(self, n_trees: int, max_depth: int) -> TreeEnsemble:
        """Grow a forest that considers all features at every split."""
        trees, level, histograms = self._roots(n_trees, max_depth)
        columns = np.arange(len(self._edges))
        subtree_roots = []
        max_local_rows = max(
            min(BRANCH_ROWS, 0.7 * self._n_rows), BRANCH_SHARE * self._n_rows
        )
        for depth in range(1, max_depth + 1):
            level, node_groups = self._split(trees, level, columns)
            if depth < max_depth:
                node_groups = [
                    group
                    for group in node_groups
                    if self._splits[group[0]].total[0] > max_local_rows
                ]
                distributed_nodes = {
                    child for _, *children in node_groups for child in children
                }
                subtree_roots += [
                    (node, position)
                    for node, position in level
                    if node not in distributed_nodes
                ]
                level = [
                    (node, position)
                    for node, position in level
                    if node in distributed_nodes
                ]
                histograms = self._count(node_groups, histograms, keep=True)
        for splits in (
            self._branches(subtree_roots, n_trees, max_depth) if subtree_roots else ()
        ):
            tree, position = splits["tree"], splits["place"]
            trees.column[tree, position] = splits["column"]
            trees.threshold[tree, position] = self._edges[
                splits["column"], splits["cut"]
            ]
            trees.value[tree[:, None], 2 * position[:, None] + [1, 2]] = splits["sides"]
        self._settle(trees)
        column_dtype = np.min_scalar_type(len(columns))
        return TreeEnsemble(
            trees.column.astype(column_dtype), trees.threshold, trees.value
        )

    def _branches(
        self, subtree_roots: Sequence[tuple[Node, int]], n_trees: int, max_depth: int
    ) -> Iterator[np.ndarray]:
        roots_by_path = defaultdict(list)
        for (tree, path), position in subtree_roots:
            roots_by_path[path].append((tree, position))
        groups = [
            (path, chunk)
            for path, roots in roots_by_path.items()
            for chunk in batched(roots, _TREES_PER_GROUP)
        ]
        (n_features, n_bins), min_gain = (
            self._edges.shape,
            1e-12 * np.ptp(self._range) ** 2,
        )
        row_dtype = np.dtype(
            [("seed", "<i8"), ("y", "<f4"), ("bins", "u1", (n_features,))]
        )

        def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                rows = np.empty(len(batch), row_dtype)
                rows["seed"], rows["y"] = (
                    batch["seed"].to_numpy(),
                    batch["y"].to_numpy(),
                )
                bins = b"".join(batch["bins"].to_numpy(zero_copy_only=False))
                rows["bins"] = np.frombuffer(bins, np.uint8).reshape(
                    len(batch), n_features
                )
                counts = bootstrap_counts(rows["seed"], n_trees).T.copy()
                bins_by_column = rows["bins"].T.copy()
                for group_id, (path, roots) in enumerate(groups):
                    node_rows = select_node_rows(
                        path, bins_by_column, counts[[tree for tree, _ in roots]]
                    )
                    yield pa.record_batch(
                        {"number": [group_id], "rows": [rows.take(node_rows).tobytes()]}
                    )

        def grow_group(group: pa.Table) -> pa.Table:
            rows = np.frombuffer(b"".join(group["rows"].to_pylist()), row_dtype)
            rows = rows.take(rows["seed"].argsort(kind="stable"))
            subtrees = []
            counts = bootstrap_counts(rows["seed"].copy(), n_trees)
            bins = rows["bins"].copy()
            for tree, position in groups[group["number"][0].as_py()][1]:
                in_bag = np.flatnonzero(counts[:, tree])
                weights = (counts[in_bag, tree] * (1 + 1j * rows["y"][in_bag])).astype(
                    np.complex64
                )
                subtrees.append(
                    grow_subtree(
                        bins[in_bag], weights, n_bins, position, max_depth, min_gain
                    )
                )
                subtrees[-1]["tree"] = tree
            return pa.table({"forks": [np.concatenate(subtrees).tobytes()]})

        n_partitions = max(
            get_target_parallelism(self._rows.sparkSession),
            len(groups) // _GROUPS_PER_TASK,
        )
        routed_df = self._rows.mapInArrow(
            route_rows, "number bigint, rows binary"
        ).repartition(n_partitions, "number")
        splits_df = routed_df.groupBy("number").applyInArrow(grow_group, "forks binary")
        return (
            np.frombuffer(splits.as_buffer(), _SPLIT_DTYPE)
            for splits in splits_df.toArrow()["forks"]
        )
