"""Histogram-based boosted regression trees for datasets that are too large for MLlib.

MLlib keeps several objects per row and traverses them once per level of every tree, so it stalls once they exceed
executor memory. This module caches rows as blocks of arrays, with one byte per feature value. At each level, tasks
build residual histograms by node, feature and bin, Spark merges them, and splits are chosen from the merged result.
Histograms use the full dataset. Only the bin edges are estimated from a bounded sample, as in MLlib.

Sampling is determined by row keys and splits by integer sums, so the trees are independent of partitioning.
"""

import math
import operator
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, rint

from shelfcast.functions.draws import are_drawn, is_drawn
from shelfcast.functions.tree_inputs import feature_lines, raw_features
from shelfcast.sources.scratch import enable_checkpoints
from shelfcast.sources.shipping import distribute_package
from shelfcast.sources.tree_files import Node, Tree

MLLIB_LIMIT_SETTING = "spark.shelfcast.maxMllibRows"
DEFAULT_MLLIB_LIMIT = 1_000_000

# Labels and leaf values are quantized to multiples of _GRID, so residuals are exact regardless of subtraction order.
_GRID = 2.0**-40
_SPLIT_STEP = 2.0**-16

_BLOCK_ROWS, _CODEC = 40_000, "lz4_raw"
_MIN_TASK_ROWS = 150_000
_MAX_TASK_ROWS = 4_000_000
# These two limit the size of each histogram and the number of histograms merged directly on the driver.
_NODES_PER_PASS = 32
_MAX_DIRECT_RESULTS = 48
_TREES_PER_CHECKPOINT = 10
_NODES_IN_A_BYTE = 256


def get_histogram_task_count(
    spark: SparkSession, n_rows: int, all_rows: int = 0
) -> int:
    """Return the number of tasks for histogram training on ``n_rows``, or 0 if the data is small enough for MLlib.

    For concurrent fits, ``all_rows`` is their combined row count, and each gets a proportional share of the cluster.
    """
    all_rows = max(n_rows, all_rows)
    cores = spark.sparkContext.defaultParallelism
    if all_rows <= int(spark.conf.get(MLLIB_LIMIT_SETTING, str(DEFAULT_MLLIB_LIMIT))):
        return 0
    total_tasks = cores * math.ceil(all_rows / (cores * _MAX_TASK_ROWS))
    return min(
        math.ceil(total_tasks * n_rows / all_rows), math.ceil(n_rows / _MIN_TASK_ROWS)
    )


def quantize(value: float) -> float:
    """Round to the nearest multiple of ``_GRID``, which can be subtracted from a residual without rounding error."""
    return round(value / _GRID) * _GRID


class _Block(NamedTuple):
    """A batch of training rows. ``bins`` has shape (features, rows); ``drawn`` is the current tree's sample mask."""

    bins: np.ndarray
    keys: np.ndarray
    residuals: np.ndarray
    drawn: np.ndarray | None = None

    def __reduce__(self) -> tuple:
        """Compress the bins when pickling, since every level of every tree reads all blocks from Spark's cache."""
        compressed = pa.compress(self.bins.tobytes(), _CODEC, asbytes=True)
        return _unpack_block, (compressed, self.bins.dtype, self.bins.shape, *self[1:])


def _unpack_block(
    packed: bytes,
    bin_type: np.dtype,
    shape: tuple[int, int],
    *others: np.ndarray | None,
) -> _Block:
    buffer = pa.decompress(packed, math.prod(shape) * bin_type.itemsize, _CODEC)
    return _Block(np.frombuffer(buffer, bin_type).reshape(shape), *others)


_BlockTransform = Callable[[_Block], _Block]
_BlockAggregator = Callable[[Iterable[_Block]], np.ndarray]


@dataclass
class _LocalBlocks:
    """In-memory blocks for single-task training, which avoids a Spark job per tree level."""

    blocks: list[_Block]

    def update(self, change: _BlockTransform) -> None:
        self.blocks = list(map(change, self.blocks))

    def total(self, measure: _BlockAggregator) -> np.ndarray:
        return measure(self.blocks)


class _DistributedBlocks:
    """RDD-backed blocks. Updates are lazy: the next ``total`` call caches the new RDD and unpersists older ones."""

    def __init__(self, blocks: RDD):
        self.versions, self.n_updates = [blocks], 0

    def update(self, change: _BlockTransform) -> None:
        self.versions.append(
            self.versions[-1].map(change).persist(StorageLevel.MEMORY_AND_DISK)
        )
        if self.n_updates and self.n_updates % _TREES_PER_CHECKPOINT == 0:
            self.versions[-1].checkpoint()
        self.n_updates += 1

    def total(self, measure: _BlockAggregator) -> np.ndarray:
        partition_totals = self.versions[-1].mapPartitions(
            lambda blocks: [measure(blocks)]
        )
        depth = max(
            1,
            math.ceil(
                math.log(partition_totals.getNumPartitions(), _MAX_DIRECT_RESULTS)
            ),
        )
        total = partition_totals.treeReduce(operator.add, depth)
        self.release(keep=1)
        return total

    def release(self, keep: int = 0) -> None:
        while len(self.versions) > keep:
            self.versions.pop(0).unpersist()


@dataclass(frozen=True)
class HistogramBooster:
    """Trains trees sequentially, fitting each to the residuals of the previous trees.

    ``usable_features(tree, node)`` returns the indices of the features a node may split on, and
    ``leaf_value(tree, residual_sum, n_rows)`` returns a leaf's contribution to the prediction.
    """

    features: Sequence[str]
    max_depth: int
    max_bins: int
    min_leaf_rows: int
    row_sample: float
    usable_features: Callable[[int, int], Sequence[int]]
    leaf_value: Callable[[int, float, int], float]

    def grow(
        self,
        df: DataFrame,
        key: Column,
        stages: Sequence[range],
        n_rows: int,
        n_tasks: int,
        base_score: float = 0.0,
        earlier: Sequence[Tree] = (),
    ) -> Iterator[list[Tree]]:
        """Train on ``n_rows`` rows with a finite ``label`` and yield the trees for each index range in ``stages``.

        Predictions start at ``base_score`` plus the ``earlier`` trees, which must have been trained on the same rows.
        ``key`` is a hash that determines which trees sample a row. ``df`` is scanned twice for any number of stages.
        """
        distribute_package(df.sparkSession)
        features_col = raw_features(self.features).alias("features")
        fraction = max(self.max_bins**2, 10_000) / n_rows
        borders = _find_bin_edges(
            df.filter(is_drawn(key, fraction)).select(features_col),
            len(self.features),
            self.max_bins,
        )

        residual = rint(col("label") / _GRID) * _GRID - base_score
        train_df = df.select(key.alias("key"), residual.alias("residual"), features_col)
        # Coalescing by less than a factor of two causes skew: some tasks would get twice as many rows as others.
        if n_tasks == 1 or train_df.rdd.getNumPartitions() >= 2 * n_tasks:
            train_df = train_df.coalesce(n_tasks)
        packed_df = train_df.mapInArrow(partial(_pack_blocks, borders), "block binary")
        blocks = packed_df.rdd.map(lambda row: pickle.loads(row.block))
        if earlier:
            blocks = blocks.map(
                partial(
                    _update_residuals,
                    [_with_split_bins(tree, borders) for tree in earlier],
                )
            )
        tree_params = (
            self.max_depth,
            self.min_leaf_rows,
            self.row_sample,
            self.usable_features,
            self.leaf_value,
        )
        grower = _TreeGrower(borders, *tree_params)
        if n_tasks == 1:
            return _grow_in_single_task(grower, blocks, stages)
        enable_checkpoints(df.sparkSession)
        return _grow_distributed(grower, blocks, stages)


@dataclass(frozen=True)
class _TreeGrower:
    """Grows trees on binned features using a booster's parameters. Serializable, so it can run inside a task."""

    borders: list[np.ndarray]
    max_depth: int
    min_leaf_rows: int
    row_sample: float
    usable_features: Callable[[int, int], Sequence[int]]
    leaf_value: Callable[[int, float, int], float]

    def trees(
        self, blocks: _LocalBlocks | _DistributedBlocks, tree_indices: range
    ) -> Iterator[Tree]:
        tree = [Node()]
        for number in tree_indices:
            blocks.update(partial(_prepare_block, tree, number, self.row_sample))
            tree = self._shape(blocks, number)
            self._fill(tree, number, blocks.total(partial(_compute_leaf_stats, tree)))
            yield tree

    def _shape(self, blocks: _LocalBlocks | _DistributedBlocks, number: int) -> Tree:
        """Split nodes while the gain is positive. The larger sibling's histogram is the parent's minus the smaller's."""
        tree = [Node()]
        pending = [(0, None, None)]
        n_bins = max(map(len, self.borders)) + 1
        while pending and self.max_depth:
            pending, node_batch = pending[:-_NODES_PER_PASS], pending[-_NODES_PER_PASS:]
            histograms = blocks.total(
                partial(
                    _build_histograms,
                    tree,
                    [smaller for smaller, _, _ in node_batch],
                    n_bins,
                )
            )
            for (smaller, larger, parent_histogram), histogram in zip(
                node_batch, histograms, strict=True
            ):
                pending += self._split(tree, number, smaller, histogram)
                if larger is not None:
                    pending += self._split(
                        tree, number, larger, parent_histogram - histogram
                    )
        return tree

    def _split(
        self, tree: Tree, number: int, node_id: int, histogram: np.ndarray
    ) -> list[tuple]:
        """Apply the split that most reduces squared error, and return the children if they can be split further."""
        candidate_features = sorted(self.usable_features(number, node_id))
        left_rows, left_sum = histogram[:, candidate_features].cumsum(axis=2)
        n_rows, total = left_rows[0, -1], left_sum[0, -1]
        right_rows = n_rows - left_rows
        with np.errstate(divide="ignore", invalid="ignore"):
            gains = (
                left_rows
                * right_rows
                * ((left_sum / left_rows - (total - left_sum) / right_rows) / n_rows)
                ** 2
            )
        gains[np.minimum(left_rows, right_rows) < max(self.min_leaf_rows, 1)] = 0
        best = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best] <= 0:
            return []

        node = tree[node_id]
        node.feature, node.last_left_bin, node.left = (
            candidate_features[best[0]],
            int(best[1]),
            len(tree),
        )
        node.threshold, node.gain = (
            float(self.borders[node.feature][best[1]]),
            float(gains[best]) * _SPLIT_STEP**2,
        )
        tree += [Node(node.depth + 1), Node(node.depth + 1)]
        children_by_size = (
            (node.left, node.right)
            if left_rows[best] <= right_rows[best]
            else (node.right, node.left)
        )
        return (
            [(*children_by_size, histogram)] if node.depth + 1 < self.max_depth else []
        )

    def _fill(self, tree: Tree, number: int, node_stats: np.ndarray) -> None:
        for node_id, node in reversed(list(enumerate(tree))):
            if not node.is_leaf:
                node_stats[node_id] = node_stats[node.left] + node_stats[node.right]
            n_rows, quantized_sum, remainder, node.squares = node_stats[
                node_id
            ].tolist()
            node.n_rows, node.total = (
                int(n_rows),
                (quantized_sum + remainder) * _SPLIT_STEP,
            )
            node.value = (
                quantize(self.leaf_value(number, node.total, node.n_rows))
                if n_rows
                else 0.0
            )


def _grow_distributed(
    grower: _TreeGrower, blocks: RDD, stages: Sequence[range]
) -> Iterator[list[Tree]]:
    cached_blocks = _DistributedBlocks(blocks)
    try:
        trees = grower.trees(cached_blocks, range(stages[0].start, stages[-1].stop))
        for tree_indices in stages:
            yield [next(trees) for _ in tree_indices]
    finally:
        cached_blocks.release()


def _grow_in_single_task(
    grower: _TreeGrower, blocks: RDD, stages: Sequence[range]
) -> Iterator[list[Tree]]:
    def grow_stage(
        fitted_trees: list[Tree], tree_indices: range, partition: Iterable[_Block]
    ) -> Iterator[Tree]:
        return grower.trees(
            _LocalBlocks(
                [_update_residuals(fitted_trees, block) for block in partition]
            ),
            tree_indices,
        )

    fitted_trees = []
    if len(stages) > 1:
        blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for tree_indices in stages:
            trees = blocks.mapPartitions(
                partial(grow_stage, fitted_trees, tree_indices)
            ).collect()
            fitted_trees = fitted_trees + trees
            yield trees
    finally:
        blocks.unpersist()


def _with_split_bins(tree: Tree, borders: list[np.ndarray]) -> Tree:
    """Return a copy of a saved tree with each split's ``last_left_bin`` derived from its threshold."""

    def find_last_left_bin(node: Node) -> int:
        return int(np.searchsorted(borders[node.feature], node.threshold))

    return [
        node if node.is_leaf else replace(node, last_left_bin=find_last_left_bin(node))
        for node in tree
    ]


def _find_bin_edges(
    drawn: DataFrame, n_features: int, max_bins: int
) -> list[np.ndarray]:
    """Compute bin edges per feature: one bin per distinct value, or quantile bins if that would exceed ``max_bins``."""

    def compute_feature_edges(feature_values: np.ndarray) -> list[float]:
        values, counts = np.unique(feature_values, return_counts=True)
        lower_indices = np.arange(len(values))
        if len(values) > max_bins:
            lower_indices = np.unique(
                np.searchsorted(
                    counts.cumsum(),
                    np.arange(1, max_bins) * len(feature_values) / max_bins,
                )
            )
        lower_indices = lower_indices[lower_indices < len(values) - 1]
        return ((values[lower_indices] + values[lower_indices + 1]) / 2 + 0.0).tolist()

    def compute_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if chunks := [batch["features"] for batch in batches if len(batch)]:
            edges = [
                compute_feature_edges(feature_values)
                for feature_values in feature_lines(pa.chunked_array(chunks))
            ]
            yield pa.record_batch(
                [pa.array(edges, pa.list_(pa.float64()))], ["borders"]
            )

    edge_rows = (
        drawn.repartition(1)
        .mapInArrow(compute_partition_edges, "borders array<double>")
        .collect()
    )
    return [np.array(row.borders) for row in edge_rows] or [np.empty(0)] * n_features


def _pack_blocks(
    borders: list[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bin_type = np.min_scalar_type(max(map(len, borders)))

    def bin_feature(edges: np.ndarray, feature_values: np.ndarray) -> np.ndarray:
        # Most features have low cardinality, so dictionary-encode them and look up each distinct value only once.
        encoded = pa.array(feature_values).dictionary_encode()
        return (
            np.searchsorted(edges, encoded.dictionary.to_numpy())
            .astype(bin_type)
            .take(encoded.indices.to_numpy())
        )

    for first_batch in filter(len, batches):
        buffered_batches = [first_batch]
        while (
            sum(map(len, buffered_batches)) < _BLOCK_ROWS
            and (batch := next(batches, None)) is not None
        ):
            buffered_batches.append(batch)
        keys, residuals, features = pa.Table.from_batches(buffered_batches).columns
        bins = np.array(list(map(bin_feature, borders, feature_lines(features))))
        block = _Block(bins, keys.to_numpy(), residuals.to_numpy())
        yield pa.record_batch([pa.array([pickle.dumps(block)], pa.binary())], ["block"])


def _prepare_block(
    previous: Tree, number: int, row_sample: float, block: _Block
) -> _Block:
    """Subtract the previous tree's predictions from the residuals and sample rows for the next tree."""
    return _update_residuals([previous], block)._replace(
        drawn=are_drawn(block.keys, number, row_sample)
    )


def _update_residuals(trees: Sequence[Tree], block: _Block) -> _Block:
    """Return the block with the predictions of ``trees`` subtracted from its residuals."""
    residuals = block.residuals
    for tree in trees:
        residuals = residuals - np.array([node.value for node in tree]).take(
            _assign_leaves(tree, block.bins)
        )
    return block._replace(residuals=residuals)


def _assign_leaves(tree: Tree, bins: np.ndarray) -> np.ndarray:
    """Return the leaf node index for each row.

    Splits are evaluated bottom-up, each selecting between its children's results for all rows. Vectorized byte
    arithmetic is much cheaper than looking up each row's split, so this is faster unless the tree is large.
    """
    if len(tree) > _NODES_IN_A_BYTE:
        return _assign_leaves_iteratively(tree, bins)
    return np.broadcast_to(_assign_subtree_leaves(tree, 0, bins), bins.shape[1])


def _assign_subtree_leaves(
    tree: Tree, node_id: int, bins: np.ndarray
) -> np.ndarray | np.uint8:
    node = tree[node_id]
    if node.is_leaf:
        return np.uint8(node_id)
    left = _assign_subtree_leaves(tree, node.left, bins)
    right = _assign_subtree_leaves(tree, node.right, bins)
    return left ^ (
        (left ^ right) * (bins[node.feature] > node.last_left_bin).view(np.uint8)
    )


def _assign_leaves_iteratively(tree: Tree, bins: np.ndarray) -> np.ndarray:
    """Assign leaves for a tree of any size. All rows descend one level per iteration; leaves point to themselves."""
    n_rows = bins.shape[1]
    max_bin = np.iinfo(bins.dtype).max
    feature_offsets = np.array([max(node.feature, 0) * n_rows for node in tree])
    split_bins = np.array(
        [max_bin if node.is_leaf else node.last_left_bin for node in tree], bins.dtype
    )
    left_children = np.array(
        [node_id if node.is_leaf else node.left for node_id, node in enumerate(tree)]
    )
    row_indices = np.arange(n_rows)
    nodes = np.zeros(n_rows, np.intp)
    for _ in range(max(node.depth for node in tree)):
        nodes = left_children.take(nodes) + (
            bins.take(feature_offsets.take(nodes) + row_indices)
            > split_bins.take(nodes)
        )
    return nodes


def _build_histograms(
    tree: Tree, nodes: list[int], n_bins: int, blocks: Iterable[_Block]
) -> np.ndarray:
    """Count sampled rows and sum their residuals, in whole ``_SPLIT_STEP`` units, by node, feature and bin."""
    node_offsets = np.full(len(tree), -1)
    size = len(nodes) * n_bins
    histograms = None
    node_offsets[nodes] = np.arange(0, size, n_bins)
    for block in blocks:
        histograms = (
            np.zeros((len(block.bins), size), complex)
            if histograms is None
            else histograms
        )
        leaves = _assign_leaves(tree, block.bins)
        row_indices = np.flatnonzero(block.drawn & (node_offsets >= 0).take(leaves))
        # The real part counts rows and the imaginary part sums quantized residuals, so one addition updates both.
        row_offsets = node_offsets.take(leaves.take(row_indices))
        weights = np.ones(len(row_indices), complex)
        weights.imag = np.rint(block.residuals.take(row_indices) / _SPLIT_STEP)
        for feature_histogram, bins in zip(histograms, block.bins, strict=True):
            np.add.at(feature_histogram, row_offsets + bins.take(row_indices), weights)
    if histograms is None:
        return np.zeros(())
    return (
        np.array([histograms.real, histograms.imag])
        .reshape(2, -1, len(nodes), n_bins)
        .transpose(2, 0, 1, 3)
    )


def _compute_leaf_stats(tree: Tree, blocks: Iterable[_Block]) -> np.ndarray:
    """Return each leaf's sampled row count, quantized residual sum, rounding remainder and sum of squared residuals."""
    stats = np.zeros((4, len(tree)))
    for block in blocks:
        row_indices = np.flatnonzero(block.drawn)
        leaves = _assign_leaves(tree, block.bins).take(row_indices).astype(np.intp)
        residuals = block.residuals.take(row_indices)
        quantized = np.rint(residuals / _SPLIT_STEP)
        for sums, weights in zip(
            stats,
            (None, quantized, residuals / _SPLIT_STEP - quantized, residuals**2),
            strict=True,
        ):
            sums += np.bincount(leaves, weights, len(tree))
    return stats.T
