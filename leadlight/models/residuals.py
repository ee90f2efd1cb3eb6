"""Histogram-based training of MLlib's gradient-boosted tree classifier for large training sets.

The binning, loss function and split selection match MLlib, and rows are not subsampled. Two optimizations
reduce the cost of each pass. Several features are bit-packed into one code, so a single histogram update
covers all of them. Only the smaller child of a split is aggregated; its sibling's histogram is obtained
by subtraction from the parent's (Ke et al., 2017).

Residuals are summed as fixed-point integers, so the trees do not depend on how the rows are partitioned.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession

from leadlight.models.histograms import (
    Batches,
    Binning,
    Tree,
    as_doubles,
    find_best_splits,
    rebatch,
)
from leadlight.models.training import prepare_tree_input
from leadlight.sources.scratch import drop_stored_tables, store, temporary_tables

_BLOCK_SCHEMA = "codes binary, signs binary, margins binary"
_BLOCK_ROWS = 1 << 16
_MIN_ROWS_PER_TASK = 200_000
_MAX_ROWS_PER_TASK = 4_000_000
# Small enough for the histogram of one code to fit in the CPU cache.
_CODE_BITS = 12
_NODES_PER_PASS = 64
# Each pass applies the latest trees to the stored margins. Rematerialize the margins after this many trees.
_TREES_PER_TABLE = 10
# A residual's magnitude is at most 4, leaving this many bits of an int64 for the row count and the fractional part.
_SUM_BITS = 61


class _BitField(NamedTuple):
    """The location of one feature's bin index within a packed code."""

    code: int
    shift: int
    bits: int


@dataclass(frozen=True)
class _BinEncoding:
    """The layout used to bit-pack a row's bin indices into a few integer codes."""

    binning: Binning
    fields: Sequence[_BitField]
    widths: Sequence[int]

    @classmethod
    def of(cls, binning: Binning) -> _BinEncoding:
        """Assign features to codes by first-fit decreasing on their bit widths."""
        feature_bits = [len(edges).bit_length() for edges in binning.edges]
        fields, widths = {}, []
        for feature, bits in sorted(enumerate(feature_bits), key=lambda item: -item[1]):
            code = next(
                (
                    code
                    for code, width in enumerate(widths)
                    if width + bits <= _CODE_BITS
                ),
                len(widths),
            )
            if code == len(widths):
                widths.append(0)
            fields[feature] = _BitField(code, widths[code], bits)
            widths[code] += bits
        return cls(
            binning, [fields[feature] for feature in range(len(feature_bits))], widths
        )

    @property
    def dtype(self) -> np.dtype:
        """The smallest dtype that can hold every code."""
        return np.min_scalar_type((1 << max(self.widths)) - 1)

    def pack(self, batches: Batches) -> Batches:
        """Encode batches as packed blocks. The last column is the 0/1 label; the others are features."""
        for block in rebatch(batches, _BLOCK_ROWS):
            *inputs, labels = block.columns
            codes = np.zeros((len(self.widths), len(block)), self.dtype)
            for field, bins in zip(self.fields, self.binning.encode(inputs)):
                codes[field.code] |= bins.astype(self.dtype) << field.shift
            yield _block_to_batch(
                codes, (2 * labels.to_numpy() - 1).astype(np.int8), np.zeros(len(block))
            )

    def leaves(self, tree: Tree, codes: np.ndarray) -> np.ndarray:
        """Return the leaf node index for each row."""
        node = np.zeros(codes.shape[1], np.min_scalar_type(len(tree.left)))
        for parent, left in enumerate(tree.left):
            if left != parent:
                code, shift, bits = self.fields[tree.feature[parent]]
                is_right = (codes[code] & (((1 << bits) - 1) << shift)) > (
                    int(tree.cut[parent]) << shift
                )
                node += (node == parent).view(np.uint8) * (
                    is_right.view(np.uint8) + node.dtype.type(left - parent)
                )
        return node

    def by_feature(self, code_histograms: np.ndarray) -> np.ndarray:
        """Convert the last two histogram axes from (code, value) to (feature, bin)."""
        outer_shape = code_histograms.shape[:-2]
        num_bins = self.binning.size
        histograms = np.zeros((*outer_shape, len(self.fields), num_bins), np.int64)
        for feature, (code, shift, bits) in enumerate(self.fields):
            values = code_histograms[..., code, :].reshape(
                *outer_shape, -1, 1 << bits, 1 << shift
            )
            histograms[..., feature, : 1 << bits] = values.sum(axis=-3).sum(axis=-1)[
                ..., :num_bins
            ]
        return histograms


def fit_from_histograms(
    estimator: GBTClassifier,
    train_df: DataFrame,
    key: str,
    features: Sequence[str],
    num_rows: int,
) -> GBTClassificationModel:
    """Fit the same model, up to rounding, as ``estimator`` would on the full ``prepare_tree_input`` output."""
    spark = train_df.sparkSession
    label = estimator.getLabelCol()
    packing = _BinEncoding.of(
        _get_mllib_binning(
            estimator, prepare_tree_input(train_df, key, features, label, num_rows)
        )
    )
    scale = 2.0 ** (_SUM_BITS - num_rows.bit_length())
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / _MIN_ROWS_PER_TASK)
    )
    num_tasks = max(parallelism, math.ceil(num_rows / _MAX_ROWS_PER_TASK))
    trees, num_applied = [], 0

    def compute_histograms(tree: Tree, nodes: Sequence[int]) -> np.ndarray:
        kernel = partial(
            _build_histograms,
            packing,
            trees[num_applied:],
            not trees,
            scale,
            tree,
            nodes,
        )
        partials = (
            blocks_df.coalesce(num_tasks).mapInArrow(kernel, "cells binary").collect()
        )
        return sum(np.frombuffer(row.cells, np.int64) for row in partials).reshape(
            len(nodes), 2, len(features), -1
        )

    with temporary_tables(spark):
        blocks_df = store(
            train_df.select(as_doubles([*features, label])).mapInArrow(
                packing.pack, _BLOCK_SCHEMA
            )
        )
        for iteration in range(estimator.getMaxIter()):
            if iteration - num_applied == _TREES_PER_TABLE:
                updated_df = store(
                    blocks_df.mapInArrow(
                        partial(_update_margins, packing, trees[num_applied:]),
                        _BLOCK_SCHEMA,
                    )
                )
                drop_stored_tables(blocks_df)
                blocks_df, num_applied = updated_df, iteration
            tree = _grow_tree(
                compute_histograms,
                scale,
                estimator.getMaxDepth(),
                estimator.getMinInstancesPerNode(),
            )
            trees.append((tree, estimator.getStepSize() if trees else 1.0))
    return _to_mllib_model(spark, estimator, packing.binning, trees)


def _grow_tree(
    compute_histograms: Callable[[Tree, Sequence[int]], np.ndarray],
    scale: float,
    max_depth: int,
    min_leaf_rows: int,
) -> Tree:
    """Grow one tree level by level.

    ``compute_histograms`` returns the given nodes' row counts and scaled residual sums by feature and bin.
    """
    tree = Tree()
    histograms = compute_histograms(tree, [0])
    while True:
        bin_stats = (histograms[:, 0] + 1j * (histograms[:, 1] / scale)).transpose(
            1, 0, 2
        )
        splits = find_best_splits(bin_stats, min_leaf_rows if max_depth else math.inf)
        tree.split(splits, np.indices(bin_stats.shape[:2])[0])
        if tree.depth == max_depth or not tree.open_nodes:
            return tree
        child_counts = tree.sums[tree.first_open :].real.reshape(-1, 2)
        smaller_idx = 2 * np.arange(len(child_counts)) + child_counts.argmin(axis=1)
        node_batches = itertools.batched(
            (tree.first_open + smaller_idx).tolist(), _NODES_PER_PASS
        )
        parents = histograms[splits["helps"]]
        histograms = np.empty((tree.open_nodes, *histograms.shape[1:]), np.int64)
        histograms[smaller_idx] = np.concatenate(
            [compute_histograms(tree, nodes) for nodes in node_batches]
        )
        histograms[smaller_idx ^ 1] = parents - histograms[smaller_idx]


def _build_histograms(
    packing: _BinEncoding,
    latest: Sequence[tuple[Tree, float]],
    is_first: bool,
    scale: float,
    tree: Tree,
    nodes: Sequence[int],
    batches: Batches,
) -> Batches:
    """Aggregate one partition's row counts and scaled residuals for the given nodes.

    The first tree is fitted directly to the labels, encoded as -1 and 1.
    """
    histograms = np.zeros(
        (len(nodes), 2, len(packing.widths), 1 << max(packing.widths)), np.int64
    )
    for codes, signs, margins in _iter_updated_blocks(packing, latest, batches):
        leaf_ids = packing.leaves(tree, codes)
        for node, (counts, sums) in zip(nodes, histograms):
            row_idx = np.flatnonzero(leaf_ids == node) if node else slice(None)
            sign = signs[row_idx].astype(float)
            residuals = (
                sign
                if is_first
                else 4 * sign / (1 + np.exp(2 * sign * margins[row_idx]))
            )
            scaled_residuals = np.rint(residuals * scale).astype(np.int64)
            for code, column in enumerate(codes):
                values = (column.take(row_idx) if node else column).astype(np.intp)
                counts[code] += np.bincount(values, minlength=counts.shape[1])
                np.add.at(sums[code], values, scaled_residuals)
    yield pa.record_batch({"cells": [packing.by_feature(histograms).tobytes()]})


def _update_margins(
    packing: _BinEncoding, latest: Sequence[tuple[Tree, float]], batches: Batches
) -> Batches:
    return itertools.starmap(
        _block_to_batch, _iter_updated_blocks(packing, latest, batches)
    )


def _iter_updated_blocks(
    packing: _BinEncoding, latest: Sequence[tuple[Tree, float]], batches: Batches
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each block's codes, signs and margins, adding the latest trees' weighted predictions to the margins."""
    for batch in batches:
        for record in zip(*batch.columns):
            buffers = (value.as_buffer() for value in record)
            codes, signs, margins = map(
                np.frombuffer, buffers, (packing.dtype, np.int8, float)
            )
            codes = codes.reshape(len(packing.widths), -1)
            for tree, weight in latest:
                margins = margins + (tree.means * weight).take(
                    packing.leaves(tree, codes)
                )
            yield codes, signs, margins


def _block_to_batch(
    codes: np.ndarray, signs: np.ndarray, margins: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "codes": [codes.tobytes()],
            "signs": [signs.tobytes()],
            "margins": [margins.tobytes()],
        }
    )


def _get_mllib_binning(estimator: GBTClassifier, prepared_df: DataFrame) -> Binning:
    """Run MLlib's input validation and return the bins that ``estimator`` would use.

    Calls the JVM directly because PySpark has no API for this.
    """
    jvm = prepared_df.sparkSession._jvm

    def get_scala_object(name: str) -> Any:
        return getattr(getattr(jvm, f"{name}$"), "MODULE$")

    estimator._transfer_params_to_java()
    ml = "org.apache.spark.ml"
    params = estimator._java_obj
    instances = get_scala_object(f"{ml}.util.DatasetUtils").extractInstances(
        params, prepared_df._jdf, jvm.scala.Some(2)
    )
    strategy = jvm.org.apache.spark.mllib.tree.configuration.Strategy.defaultStrategy(
        "Regression"
    )
    strategy.setMaxBins(estimator.getMaxBins())
    metadata = get_scala_object(f"{ml}.tree.impl.DecisionTreeMetadata").buildMetadata(
        instances, strategy
    )
    splits = get_scala_object(f"{ml}.tree.impl.RandomForest").findSplits(
        instances, metadata, estimator.getSeed()
    )
    return Binning(
        [
            np.array([split.threshold() for split in feature_splits])
            for feature_splits in splits
        ]
    )


def _to_mllib_model(
    spark: SparkSession,
    estimator: GBTClassifier,
    binning: Binning,
    trees: Sequence[tuple[Tree, float]],
) -> GBTClassificationModel:
    """Convert the weighted trees to an MLlib model. Node impurity is NaN because sums of squares are not tracked."""
    jvm = spark._jvm
    as_array = estimator._new_java_array
    ml = jvm.org.apache.spark.ml
    double = spark.sparkContext._gateway.jvm.double
    leaf_class = ml.tree.LeafNode
    internal_class = ml.tree.InternalNode
    split_class = ml.tree.ContinuousSplit
    stats_class = jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator
    tree_class = ml.regression.DecisionTreeRegressionModel
    model_class = ml.classification.GBTClassificationModel

    def convert_node(tree: Tree, node: int) -> Any:
        total = complex(tree.sums[node])
        mean = float(tree.means[node])
        left = tree.left[node]
        stats = stats_class(
            as_array([total.real, total.imag, math.nan], double), int(total.real)
        )
        if left == node:
            return leaf_class(mean, math.nan, stats)
        feature = int(tree.feature[node])
        children = [left, left + 1]
        gain = float(
            tree.sums[children].real @ (tree.means[children] - mean) ** 2 / total.real
        )
        split = split_class(feature, float(binning.edges[feature][tree.cut[node]]))
        return internal_class(
            mean,
            math.nan,
            gain,
            *[convert_node(tree, child) for child in children],
            split,
            stats,
        )

    java_trees = as_array(
        [
            tree_class(estimator.uid, convert_node(tree, 0), len(binning.edges))
            for tree, _ in trees
        ],
        tree_class,
    )
    weights = as_array([weight for _, weight in trees], double)
    model = GBTClassificationModel(
        model_class(estimator.uid, java_trees, weights, len(binning.edges), 2)
    )
    estimator._copyValues(model)._transfer_params_to_java()
    return model
