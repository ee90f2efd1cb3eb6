"""Exact SHAP values for gradient-boosted tree models (Lundberg, Erion and Lee, 2018).

A leaf's contribution to each feature depends only on which split conditions on its path a row satisfies.
These combinations are precomputed, so explaining a batch takes only comparisons and a table lookup per
leaf. A feature absent from a coalition is marginalized over both branches, weighted by training row counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc, lit
from pyspark.sql.types import DoubleType, StructField, StructType

from leadlight.functions.columns import as_column, stack_rows
from leadlight.models.boosting import LOG_ODDS_PER_MARGIN, BoostedModel
from leadlight.operators.ordering import get_top_n_rows
from leadlight.sources import files
from leadlight.sources.scratch import new_scratch_path


class _SplitCondition(NamedTuple):
    """One feature's interval on the path to a leaf, and the fraction of training rows that followed its splits."""

    above: float = -math.inf
    up_to: float = math.inf
    share: float = 1.0


# The split conditions on the path to a leaf, keyed by feature index.
_Path = dict[int, _SplitCondition]


def compute_shap_values(
    model: BoostedModel, df: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``keep_cols``, ``log_odds``, one SHAP value per feature and ``base_value`` for each row.

    The base value and the SHAP values sum to the log-odds.
    """
    leaves = list(_extract_leaves(df.sparkSession, model))
    base_value = sum(
        value * math.prod(cond.share for cond in path.values())
        for value, path in leaves
    )
    # The lookup tables hold at most depth * 4^depth values per tree, regardless of data size.
    tables = [
        (
            [(index, *cond[:2]) for index, cond in path.items()],
            _build_leaf_shap_table(value, path),
        )
        for value, path in leaves
    ]
    num_passthrough = len(keep_cols) + 1
    output_cols = [*keep_cols, "log_odds", *model.features]

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = [column.to_numpy() for column in batch.columns[num_passthrough:]]
            shap_values = np.zeros((len(inputs), batch.num_rows))
            for conditions, table in tables:
                bitmask = np.zeros(batch.num_rows, dtype=np.intp)
                for bit, (index, lower, upper) in enumerate(conditions):
                    bitmask += ((inputs[index] > lower) & (inputs[index] <= upper)) * (
                        1 << bit
                    )
                for (index, _, _), contributions in zip(conditions, table):
                    shap_values[index] += contributions[bitmask]
            yield pa.record_batch(
                [*batch.columns[:num_passthrough], *shap_values], output_cols
            )

    scored_df = model.with_log_odds(model.prepare(df), "log_odds").select(
        *keep_cols, "log_odds", *model.inputs
    )
    schema = StructType(
        [
            *scored_df.schema[:num_passthrough],
            *[StructField(name, DoubleType()) for name in model.features],
        ]
    )
    return scored_df.mapInArrow(explain_batches, schema).withColumn(
        "base_value", lit(base_value)
    )


def feature_importance(model: BoostedModel, df: DataFrame) -> DataFrame:
    """Return one row per feature, ranked by mean absolute SHAP value over ``df``."""
    common_aggs = {
        "test_rows": count("*"),
        "base_value": F.max("base_value"),
        "mean_log_odds": avg("log_odds"),
    }
    feature_aggs = [
        {
            "feature_name": name,
            "importance": avg(F.abs(as_column(name))),
            "mean_contribution": avg(as_column(name)),
        }
        | common_aggs
        for name in model.features
    ]
    importance_df = compute_shap_values(model, df).select(stack_rows(feature_aggs))
    ranked_df = get_top_n_rows(
        importance_df,
        [desc("importance"), "feature_name"],
        len(feature_aggs),
        "importance_rank",
    )
    return ranked_df.select(
        "feature_name",
        "importance",
        "mean_contribution",
        "importance_rank",
        *common_aggs,
    )


def _extract_leaves(
    spark: SparkSession, model: BoostedModel
) -> Iterator[tuple[float, _Path]]:
    """Yield each leaf's log-odds value and path. Saves the model first, as PySpark does not expose tree nodes."""
    model_dir = new_scratch_path(spark, "model")
    model.fitted.save(model_dir)
    node_rows = spark.read.parquet(
        files.literal_path(files.child(model_dir, "data"))
    ).collect()
    nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in node_rows}

    def traverse(tree_id: int, node: Row, path: _Path) -> Iterator[tuple[float, _Path]]:
        if node.leftChild < 0:
            yield node.prediction, path
            return
        index, (threshold,) = (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold,
        )
        lower, upper, fraction = path.get(index, _SplitCondition())
        intervals = {
            node.leftChild: (lower, min(upper, threshold)),
            node.rightChild: (max(lower, threshold), upper),
        }
        for child_id, interval in intervals.items():
            child = nodes[tree_id, child_id]
            yield from traverse(
                tree_id,
                child,
                path
                | {
                    index: _SplitCondition(
                        *interval, fraction * child.rawCount / node.rawCount
                    )
                },
            )

    for tree_id, weight in enumerate(model.fitted.treeWeights):
        for prediction, path in traverse(tree_id, nodes[tree_id, 0], {}):
            yield prediction * weight * LOG_ODDS_PER_MARGIN, path


def _build_leaf_shap_table(leaf_value: float, path: _Path) -> np.ndarray:
    """Build a leaf's SHAP lookup table: one row per path feature, one column per bitmask of satisfied conditions.

    The leaf's value function is a product with one factor per feature: 0 or 1 if the feature is in the
    coalition, and its training fraction otherwise. The Shapley value of such a game is the integral of a
    polynomial along the diagonal from the empty coalition to the full one (Owen, 1972), which
    Gauss-Legendre quadrature evaluates exactly.
    """
    num_features = len(path)
    fractions = np.array([cond.share for cond in path.values()])[:, None]
    satisfied = (np.arange(2**num_features) >> np.arange(num_features)[:, None]) & 1
    table = np.zeros((num_features, 2**num_features))
    for point, weight in zip(*np.polynomial.legendre.leggauss(num_features // 2 + 1)):
        factors = fractions + (point + 1) / 2 * (satisfied - fractions)
        table += weight / 2 * (satisfied - fractions) * factors.prod(axis=0) / factors
    return leaf_value * table
