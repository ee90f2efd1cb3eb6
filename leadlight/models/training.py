"""Shared model utilities for validating training data and preparing MLlib input."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Protocol

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from leadlight.sources.scratch import get_checkpoint_dir

FEATURE_VECTOR_COL = "_features"
# Tree training shuffles statistics for every task, so extra tasks only help if each has enough rows.
_FEW_TASKS = 8
_MIN_ROWS_PER_TASK = 1_000
_MAX_ROWS_PER_TASK = 200_000


class Model(Protocol):
    """A fitted model."""

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a regressor's prediction, or a classifier's probability of label 1, as ``output_col``."""


def predicts_positive(probability_col: str) -> Column:
    """Return true where the predicted probability of class 1 is strictly greater than 0.5."""
    return col(probability_col) > 0.5


def count_classes(train_df: DataFrame, label: str) -> tuple[int, int]:
    """Return the total and positive row counts. Raise ``ValueError`` unless both classes are present."""
    num_rows, num_positives = train_df.agg(
        count("*"), count_if(col(label) == 1)
    ).first()
    if not 0 < num_positives < num_rows:
        raise ValueError(
            f"training needs both classes of {label}, but {num_positives} of {num_rows} rows are positive"
        )
    return num_rows, num_positives


def require_training_rows(num_rows: int, target: str) -> int:
    """Return the training row count, or raise ``ValueError`` if it is zero."""
    if num_rows == 0:
        raise ValueError(f"there are no rows with {target} to train on")
    return num_rows


def with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble the features into the single vector column that MLlib expects."""
    return VectorAssembler(
        inputCols=list(features), outputCol=FEATURE_VECTOR_COL
    ).transform(df)


def prepare_tree_input(
    train_df: DataFrame, key: str, features: Sequence[str], target: str, num_rows: int
) -> DataFrame:
    """Hash-partition and sort the training data by key, then assemble the feature vector.

    MLlib's sampling depends on partitioning and row order. Making both deterministic means that a lost
    partition is recomputed with the same samples, and the model does not depend on the input's layout.
    """
    # Without a checkpoint directory, MLlib would let the lineage grow with every tree.
    get_checkpoint_dir(train_df.sparkSession)
    num_tasks = max(
        min(_FEW_TASKS, math.ceil(num_rows / _MIN_ROWS_PER_TASK)),
        math.ceil(num_rows / _MAX_ROWS_PER_TASK),
    )
    partitioned_df = (
        train_df.select(key, *features, target)
        .repartition(num_tasks, key)
        .sortWithinPartitions(key)
    )
    return with_feature_vector(partitioned_df, features).select(
        FEATURE_VECTOR_COL, target
    )
