"""Random forests. Trees only compare values, so features need no scaling.

Training sets of up to ``MAX_MLLIB_ROWS`` rows use MLlib. It updates all trees row by row, which is
slow once the tree levels are full, so larger sets use ``histograms``. Both backends train the same
kind of forest on all rows with the same settings, but their random draws differ.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlight.functions.draws import DEFAULT_SEED, Draws
from leadlight.functions.numbers import clamp
from leadlight.models.histograms import BinnedDataset, RowBlock, TreeEnsemble
from leadlight.models.training import (
    FEATURE_VECTOR_COL,
    require_training_rows,
    prepare_tree_input,
    with_feature_vector,
)
from leadlight.sources.scratch import temporary_tables

MAX_MLLIB_ROWS = 200_000
_MEAN_COL = "_mean"
# Each shard emits one histogram per node, so use large shards to limit the shuffle size for deep trees.
_MIN_SHARDS, _SHARD_ROWS = 4, 1_000_000
# Inverse CDF of Poisson(1): maps 16 random bits to the number of times a row appears in a bootstrap sample.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(count) for count in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. ``depth`` limits the size of the model, which every scoring task holds in memory."""

    trees: int = 100
    depth: int = 12
    min_leaf_rows: int = 5
    bins: int = 32
    seed: int = DEFAULT_SEED


DEFAULT_FOREST = ForestSettings()


@dataclass(frozen=True)
class ForestModel:
    """A fitted random forest. Predictions are averaged over the trees and clamped to the training target range."""

    fitted: RandomForestRegressionModel | TreeEnsemble
    features: Sequence[str]
    lowest: float
    highest: float

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the mean tree prediction, which for a classifier is the positive-class probability."""
        if isinstance(self.fitted, TreeEnsemble):
            scored_df = df.withColumn(_MEAN_COL, self.fitted.mean(self.features))
        else:
            scored_df = self.fitted.transform(with_feature_vector(df, self.features))
        return scored_df.withColumn(
            output_col, clamp(_MEAN_COL, self.lowest, self.highest)
        ).drop(FEATURE_VECTOR_COL, _MEAN_COL)


def fit_forest_classifier(
    train: DataFrame,
    key: str,
    features: Sequence[str],
    label: str,
    settings: ForestSettings = DEFAULT_FOREST,
) -> ForestModel:
    """Fit a random forest to a 0/1 label, considering sqrt(number of features) candidates at each split.

    The variance of a binary label is half its Gini impurity and its mean is the positive rate, so regression
    trees act as classification trees without the vector outputs of MLlib's classifier. If the training set
    has only one class, every probability is 0 or 1.
    """
    return _fit_forest(train, key, features, label, "sqrt", settings)


def fit_forest_regressor(
    train: DataFrame,
    key: str,
    features: Sequence[str],
    target: str,
    settings: ForestSettings = DEFAULT_FOREST,
) -> ForestModel:
    """Fit a random forest with squared-error loss, considering all features at each split."""
    return _fit_forest(train, key, features, target, "all", settings)


def _fit_forest(
    train: DataFrame,
    key: str,
    features: Sequence[str],
    target: str,
    subset_strategy: str,
    settings: ForestSettings,
) -> ForestModel:
    num_rows, min_target, max_target = train.agg(
        F.count("*"), F.min(target), F.max(target)
    ).first()
    if num_rows > MAX_MLLIB_ROWS:
        forest = _fit_histogram_forest(
            train, key, features, target, subset_strategy, settings, num_rows
        )
        return ForestModel(forest, features, float(min_target), float(max_target))
    prepared_df = prepare_tree_input(
        train, key, features, target, require_training_rows(num_rows, target)
    )
    forest = RandomForestRegressor(
        featuresCol=FEATURE_VECTOR_COL,
        labelCol=target,
        predictionCol=_MEAN_COL,
        numTrees=settings.trees,
        maxDepth=settings.depth,
        minInstancesPerNode=settings.min_leaf_rows,
        maxBins=settings.bins,
        featureSubsetStrategy=subset_strategy,
        cacheNodeIds=True,
        seed=settings.seed,
    ).fit(prepared_df)
    return ForestModel(forest, features, float(min_target), float(max_target))


def _fit_histogram_forest(
    train: DataFrame,
    key: str,
    features: Sequence[str],
    target: str,
    subset_strategy: str,
    settings: ForestSettings,
    num_rows: int,
) -> TreeEnsemble:
    num_shards = max(math.ceil(num_rows / _SHARD_ROWS), _MIN_SHARDS)
    features_per_split = (
        math.ceil(math.sqrt(len(features)))
        if subset_strategy == "sqrt"
        else len(features)
    )
    sampler = partial(_bootstrap_sample, settings.seed)
    with temporary_tables(train.sparkSession):
        dataset = BinnedDataset.of(
            train,
            Draws(key, settings.seed),
            features,
            target,
            num_rows,
            num_shards,
            settings.bins,
        )
        trees = dataset.grow(
            sampler,
            settings.trees,
            settings.depth,
            settings.min_leaf_rows,
            features_per_split,
            settings.seed,
        )
    return TreeEnsemble(dataset.binning, trees)


def _bootstrap_sample(
    seed: int, tree: int, block: RowBlock
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Draw a tree's bootstrap sample from one block. The result is deterministic across passes and task retries."""
    rng = np.random.default_rng([seed % 2**64, tree + 1, block.shard, block.number])
    sample_counts = _POISSON_LOOKUP.take(
        rng.integers(len(_POISSON_LOOKUP), size=block.bins.shape[1], dtype=np.uint16)
    )
    row_indices = np.flatnonzero(sample_counts > 0)
    return row_indices, sample_counts.take(row_indices), block.target.take(row_indices)
