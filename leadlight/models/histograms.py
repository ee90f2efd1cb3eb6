"""Histogram-based, level-wise training of regression trees on large datasets (Panda et al., 2009).

Rows are binned once and stored in shards of bounded size, at about one byte per value. At each level,
tasks build a histogram per open node, and a shuffle merges the histograms to select the best splits.
As in MLlib, only the bin edges are estimated from a sample; the histograms use all rows.

The weight (real part) and weighted target sum (imaginary part) share a complex number, so one addition updates both.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct

from leadlight.functions.columns import as_column
from leadlight.functions.draws import Draws
from leadlight.operators.cleaning import union_all
from leadlight.sources.scratch import store

Batches = Iterable[pa.RecordBatch]

_BLOCK_SCHEMA = "shard long, number long, bins binary, target binary"
_HISTOGRAM_SCHEMA = "tree long, first long, shard long, nodes long, cells binary"
_SPLIT_SCHEMA = "tree long, first long, splits binary"
_SPLIT_DTYPE = np.dtype(
    [("helps", "?"), ("slot", "<i4"), ("cut", "<i4"), ("sides", "<c16", 2)]
)
_CUT_BITS = 31
_BINNING_SAMPLE_ROWS = 10_000
# Sized so that a block's arrays fit in the CPU cache.
_BLOCK_ROWS = 1 << 15
_CELLS_PER_SLICE = 1 << 15
_CELLS_PER_TASK = 1 << 22
# Histograms with at most this many cells in total are merged on the driver to avoid a shuffle.
_FEW_CELLS = 1 << 21


class RowBlock(NamedTuple):
    """A block of rows from one shard: their bin indices, shaped (features, rows), and their targets."""

    shard: int
    number: int
    bins: np.ndarray
    target: np.ndarray


# Maps a tree index and a block to the row indices, weights and targets used to train that tree.
TreeSampler = Callable[[int, RowBlock], tuple[np.ndarray, np.ndarray | int, np.ndarray]]


class Tree:
    """A decision tree stored as arrays in level order. A right child follows its left sibling, and a leaf is its own left child."""

    def __init__(self) -> None:
        self.feature = np.zeros(1, np.intp)
        self.left = np.zeros(1, np.intp)
        self.cut = np.full(1, np.iinfo(np.int32).max, np.int32)
        self.sums = np.zeros(1, complex)
        self.depth = self.first_open = 0

    @property
    def open_nodes(self) -> int:
        """The number of nodes that can still be split. These are the last nodes in the arrays."""
        return len(self.left) - self.first_open

    @property
    def means(self) -> np.ndarray:
        """The mean target of each node."""
        return self.sums.imag / np.maximum(self.sums.real, 1)

    def leaves(self, bins: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row index in ``rows``."""
        if self.depth == 0:
            return np.zeros(len(rows), np.intp)
        feature_offsets = self.feature * bins.shape[1]
        # Branchless traversal: adding a bin above the threshold carries into the left child's index, selecting the right child.
        transitions = (self.left << _CUT_BITS) + ((1 << _CUT_BITS) - 1 - self.cut)
        node_ids = 1 + (bins[self.feature[0]].take(rows) > self.cut[0])
        for _ in range(1, self.depth):
            flat_indices = feature_offsets.take(node_ids)
            node_ids = transitions.take(node_ids)
            flat_indices += rows
            node_ids += bins.take(flat_indices)
            node_ids >>= _CUT_BITS
        return node_ids

    def predict(self, bins: np.ndarray) -> np.ndarray:
        """Return the mean target of each row's leaf."""
        return self.means.take(self.leaves(bins, np.arange(bins.shape[1])))

    def split(self, splits: np.ndarray, candidate_features: np.ndarray) -> None:
        """Close all open nodes, and add two open children to each whose best split has positive gain."""
        num_nodes = len(self.left)
        split_indices = np.flatnonzero(splits["helps"])
        parent_ids = self.first_open + split_indices
        accepted_splits = splits[split_indices]
        self.sums = np.concatenate(
            [
                self.sums[: self.first_open],
                splits["sides"].sum(1),
                accepted_splits["sides"].ravel(),
            ]
        )
        self.feature = np.pad(self.feature, (0, 2 * len(parent_ids)))
        self.cut = np.pad(
            self.cut, (0, 2 * len(parent_ids)), constant_values=np.iinfo(np.int32).max
        )
        self.left = np.append(self.left, np.arange(num_nodes, len(self.sums)))
        self.feature[parent_ids], self.cut[parent_ids] = (
            candidate_features[accepted_splits["slot"], split_indices],
            accepted_splits["cut"],
        )
        self.left[parent_ids] = np.arange(num_nodes, len(self.sums), 2)
        self.first_open, self.depth = num_nodes, self.depth + (len(parent_ids) > 0)


@dataclass(frozen=True)
class Binning:
    """The bin edges of each feature. A value equal to an edge falls in the lower bin."""

    edges: Sequence[np.ndarray]

    @property
    def size(self) -> int:
        """The maximum number of bins across all features."""
        return max(map(len, self.edges)) + 1

    def encode(self, columns: Sequence[pa.Array]) -> np.ndarray:
        """Convert feature columns to bin indices, shaped (features, rows)."""
        values = [column.to_numpy(zero_copy_only=False) for column in columns]
        if any(np.isnan(feature).any() for feature in values):
            raise ValueError("trees take no null or NaN features")
        return np.array(
            list(map(np.searchsorted, self.edges, values)),
            np.min_scalar_type(self.size),
        )

    def blocks(self, batches: Batches) -> Iterator[RowBlock]:
        """Deserialise row blocks from record batches of the binned table."""
        for shard, block_index, bins, target in _iter_records(batches):
            bins = np.frombuffer(bins, np.min_scalar_type(self.size)).reshape(
                len(self.edges), -1
            )
            yield RowBlock(shard, block_index, bins, np.frombuffer(target))


@dataclass(frozen=True)
class TreeEnsemble:
    """Fitted trees and the binning they were trained with."""

    binning: Binning
    trees: Sequence[Tree]

    def mean(self, feature_cols: Sequence[str]) -> Column:
        """Return a column expression that averages the tree predictions for each row."""

        def average(*columns: pa.Array) -> pa.Array:
            bins = self.binning.encode(columns)
            return pa.array(
                sum(tree.predict(bins) for tree in self.trees) / len(self.trees)
            )

        return arrow_udf(average, "double")(*as_doubles(feature_cols))


@dataclass(frozen=True)
class BinnedDataset:
    """A binned, materialised training set. Sharding, row order and the resulting trees do not depend on input partitioning."""

    table: DataFrame
    binning: Binning
    shards: int

    @classmethod
    def of(
        cls,
        train_df: DataFrame,
        rng: Draws,
        feature_cols: Sequence[str],
        target_col: str,
        rows: int,
        shards: int,
        bins: int,
    ) -> BinnedDataset:
        """Bin and materialise a training set of ``rows`` rows. ``rng`` is keyed by row; keys may be duplicated or null."""
        value_cols = as_doubles([*feature_cols, target_col])
        row_rng = rng.keyed_by(struct(as_column(rng.key), *value_cols)).about("bins")
        sharded_df = train_df.select(
            row_rng.integer(0, shards - 1).alias("shard"),
            row_rng.uniform().alias("draw"),
            *value_cols,
        )
        sample_size = max(_BINNING_SAMPLE_ROWS, bins**2)
        sample = (
            sharded_df.filter(col("draw") < 1.1 * sample_size / rows)
            .orderBy("draw")
            .limit(sample_size)
            .toArrow()
        )
        binning = Binning(
            [_edges(column.to_numpy(), bins) for column in sample.columns[2:-1]]
        )

        def encode_blocks(batches: Batches) -> Batches:
            for block_index, block in enumerate(rebatch(batches, _BLOCK_ROWS)):
                shard, _, *inputs, targets = block.columns
                if not all(
                    np.isfinite(column.to_numpy()).all()
                    for column in [*inputs, targets]
                ):
                    raise ValueError(
                        f"the rows that trees learn {target_col} from must hold finite numbers"
                    )
                yield _block_to_batch(
                    RowBlock(
                        shard[0].as_py(),
                        block_index,
                        binning.encode(inputs),
                        targets.to_numpy(),
                    )
                )

        partitioned_df = sharded_df.repartitionById(
            shards, col("shard").cast("int")
        ).sortWithinPartitions("draw")
        return cls(
            store(partitioned_df.mapInArrow(encode_blocks, _BLOCK_SCHEMA)),
            binning,
            shards,
        )

    def grow(
        self,
        lesson: TreeSampler,
        num_trees: int,
        max_depth: int,
        min_leaf_rows: int,
        per_split: int,
        seed: int,
    ) -> list[Tree]:
        """Grow all trees together, in one pass per level. Each split considers ``per_split`` random features."""
        trees = [Tree() for _ in range(num_trees)]
        rng = np.random.default_rng(seed % 2**64)
        # A tree of depth 0 still needs one pass to compute the mean of its root.
        for _ in range(max(max_depth, 1)):
            active_trees = {
                tree_index: (
                    tree,
                    _sample_candidate_features(
                        rng, len(self.binning.edges), per_split, tree.open_nodes
                    ),
                )
                for tree_index, tree in enumerate(trees)
                if tree.open_nodes
            }
            if not active_trees:
                break
            split_batches = self._best_splits(
                lesson,
                active_trees,
                per_split,
                min_leaf_rows if max_depth else math.inf,
            )
            for tree_index, slices in itertools.groupby(
                sorted(_iter_records(split_batches)), itemgetter(0)
            ):
                tree, candidate_features = active_trees[tree_index]
                tree.split(
                    np.frombuffer(
                        b"".join(splits for *_, splits in slices), _SPLIT_DTYPE
                    ),
                    candidate_features,
                )
        return trees

    def _best_splits(
        self,
        lesson: TreeSampler,
        active_trees: Mapping[int, tuple[Tree, np.ndarray]],
        per_split: int,
        min_leaf_rows: float,
    ) -> Batches:
        """Find the best split for every open node in one pass. Trees are divided into enough groups to use all cores."""
        num_cells = (
            sum(
                candidate_features.size
                for _, candidate_features in active_trees.values()
            )
            * self.binning.size
        )
        num_cores = self.table.sparkSession.sparkContext.defaultParallelism
        tree_items = list(active_trees.items())
        num_groups = min(math.ceil(2 * num_cores / self.shards), len(tree_items))
        kernels = [
            partial(
                _build_histograms,
                self.binning,
                lesson,
                dict(tree_items[group::num_groups]),
            )
            for group in range(num_groups)
        ]
        histograms_df = union_all(
            self.table.mapInArrow(kernel, _HISTOGRAM_SCHEMA) for kernel in kernels
        )
        choose_splits = partial(
            _choose_splits, per_split, self.binning.size, min_leaf_rows
        )
        sort_cols = ["tree", "first", "shard"]
        if num_cells * self.shards <= _FEW_CELLS:
            return choose_splits(
                histograms_df.toArrow()
                .sort_by([(name, "ascending") for name in sort_cols])
                .to_batches()
            )
        num_partitions = max(
            num_cores, math.ceil(num_cells * self.shards / (4 * _CELLS_PER_TASK))
        )
        partitioned_df = histograms_df.repartition(
            num_partitions, "tree", "first"
        ).sortWithinPartitions(*sort_cols)
        return (
            partitioned_df.mapInArrow(choose_splits, _SPLIT_SCHEMA)
            .toArrow()
            .to_batches()
        )


def as_doubles(column_names: Sequence[str]) -> list[Column]:
    """Cast the columns to double and alias them by position (``x0``, ``x1``, ...)."""
    return [
        as_column(name).cast("double").alias(f"x{index}")
        for index, name in enumerate(column_names)
    ]


def _edges(sample: np.ndarray, bins: int) -> np.ndarray:
    """Return midpoints between adjacent distinct values: all of them for at most ``bins`` values, otherwise equal-frequency edges."""
    values, counts = np.unique(sample, return_counts=True)
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) <= bins:
        return midpoints
    edges = []
    for midpoint, mid_rank in zip(midpoints, (counts.cumsum() - counts / 2)[1:]):
        if mid_rank > (len(edges) + 1) * len(sample) / bins:
            edges.append(midpoint)
    return np.array(edges)


def _sample_candidate_features(
    rng: np.random.Generator, num_features: int, per_split: int, num_nodes: int
) -> np.ndarray:
    """Sample ``per_split`` feature indices per node, returned as one column per node in ascending order."""
    return np.sort(
        rng.random((num_features, num_nodes)).argsort(axis=0)[:per_split], axis=0
    )


def _build_histograms(
    binning: Binning,
    lesson: TreeSampler,
    team: Mapping[int, tuple[Tree, np.ndarray]],
    batches: Batches,
) -> Batches:
    """Yield per-shard histograms for the open nodes of a group of trees, in slices of consecutive nodes.

    A task holds one shard in memory and processes one tree at a time, so that its histograms stay in the CPU cache.
    """
    num_bins = binning.size
    for shard, shard_blocks in itertools.groupby(
        binning.blocks(batches), attrgetter("shard")
    ):
        blocks = list(shard_blocks)
        for tree_index, (tree, candidate_features) in team.items():
            histogram = np.zeros((*candidate_features.shape, num_bins), complex)
            for block in blocks:
                _accumulate_histogram(
                    histogram,
                    tree,
                    candidate_features,
                    block.bins,
                    *lesson(tree_index, block),
                )
            nodes_per_slice = max(_CELLS_PER_SLICE // (len(histogram) * num_bins), 1)
            for first_node in range(0, histogram.shape[1], nodes_per_slice):
                node_slice = histogram[:, first_node : first_node + nodes_per_slice]
                compressed = pa.compress(node_slice.tobytes(), "zstd", asbytes=True)
                yield _record_to_batch(
                    tree=tree_index,
                    first=first_node,
                    shard=shard,
                    nodes=node_slice.shape[1],
                    cells=compressed,
                )


def _accumulate_histogram(
    histogram: np.ndarray,
    tree: Tree,
    candidate_features: np.ndarray,
    bins: np.ndarray,
    rows: np.ndarray,
    weights: np.ndarray | int,
    targets: np.ndarray,
) -> None:
    """Add the rows that reach an open node to ``histogram`` in place. Its axes are (candidate feature, node, bin)."""
    row_stats = np.empty(len(rows), complex)
    row_stats.real, row_stats.imag = weights, weights * targets
    node_indices = tree.leaves(bins, rows) - tree.first_open
    if not (is_open := node_indices >= 0).all():
        active_indices = np.flatnonzero(is_open)
        rows, node_indices, row_stats = (
            rows.take(active_indices),
            node_indices.take(active_indices),
            row_stats.take(active_indices),
        )
    if len(candidate_features) < len(bins):
        columns = (
            bins.take(feature_offsets.take(node_indices) + rows)
            for feature_offsets in candidate_features * bins.shape[1]
        )
    else:
        columns = (
            bins
            if len(rows) == bins.shape[1]
            else (column.take(rows) for column in bins)
        )
    node_offsets = node_indices * histogram.shape[2]
    for feature_histogram, column in zip(histogram, columns):
        np.add.at(feature_histogram.reshape(-1), node_offsets + column, row_stats)


def _choose_splits(
    per_split: int, size: int, min_leaf_rows: float, batches: Batches
) -> Batches:
    """Merge sorted histograms across shards and find the split that minimises each node's squared error."""
    for (tree_index, first_node, num_nodes), shard_records in itertools.groupby(
        _iter_records(batches), itemgetter(0, 1, 3)
    ):
        histogram = np.zeros((per_split, num_nodes, size), complex)
        for *_, compressed in shard_records:
            histogram += np.frombuffer(
                pa.decompress(compressed, histogram.nbytes, "zstd"), complex
            ).reshape(histogram.shape)
        yield _record_to_batch(
            tree=tree_index,
            first=first_node,
            splits=find_best_splits(histogram, min_leaf_rows).tobytes(),
        )


def find_best_splits(histogram: np.ndarray, min_leaf_rows: float) -> np.ndarray:
    """Return each node's best split, given a histogram with axes (candidate feature, node, bin)."""
    _, num_nodes, num_bins = histogram.shape
    left_sums = histogram.transpose(1, 0, 2).cumsum(axis=2)
    child_sums = np.stack([left_sums, left_sums[..., -1:] - left_sums]).reshape(
        2, num_nodes, -1
    )
    means = child_sums.imag / np.maximum(child_sums.real, 1)
    gains = np.sqrt(child_sums.real.prod(axis=0)) * np.abs(means[0] - means[1])
    gains[child_sums.real.min(axis=0) < min_leaf_rows] = 0
    best_indices = gains.argmax(axis=1)
    splits = np.empty(num_nodes, _SPLIT_DTYPE)
    splits["helps"], splits["sides"] = (
        gains.max(axis=1) > 0,
        child_sums[:, np.arange(num_nodes), best_indices].T,
    )
    splits["slot"], splits["cut"] = np.divmod(best_indices, num_bins)
    return splits


def rebatch(batches: Batches, rows: int) -> Iterator[pa.Table]:
    """Yield tables of ``rows`` rows regardless of the input batch sizes. Only the last may be smaller."""
    pending_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        while len(table) >= rows:
            yield table.slice(0, rows)
            table = table.slice(rows)
        pending_batches = table.to_batches() if len(table) else []
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def _block_to_batch(block: RowBlock) -> pa.RecordBatch:
    return _record_to_batch(
        shard=block.shard,
        number=block.number,
        bins=block.bins.tobytes(),
        target=block.target.tobytes(),
    )


def _record_to_batch(**record: int | bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([record])


def _iter_records(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for values in zip(*batch.columns):
            yield tuple(value.as_py() for value in values)
