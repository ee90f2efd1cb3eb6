"""Synthetic numeric datasets of any size with a known relationship between the features and the target.

Only the distribution parameters, a few small matrices, are sampled up front. Every row is then a function of
its ``row_id``, so generation needs no shuffle and produces the same rows on any cluster.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, when

from leadlight.functions.columns import collection_literal, stack_rows
from leadlight.functions.draws import DEFAULT_SEED, Draws
from leadlight.functions.numbers import weighted_sum

ROW_ID_COL = "row_id"
CLUSTERS_PER_CLASS = 2
MAX_REGRESSION_WEIGHT = 100
_ROWS_PER_TASK = 2_000_000


def feature_names(count: int) -> list[str]:
    """Return the feature column names ``x0``, ``x1`` and so on."""
    return [f"x{index}" for index in range(count)]


def generate_classification_table(
    spark: SparkSession,
    rows: int,
    features: int,
    weights: Sequence[float],
    informative: int | None = None,
    label_noise: float = 0.03,
    separation: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate a table of ``row_id``, the features and a ``label``, with one class per weight.

    Each class is an equal mixture of two Gaussian clusters. Each cluster is centred on a distinct hypercube
    vertex with coordinates of plus or minus ``separation`` and has its own random covariance. Features
    beyond the ``informative`` ones are linear combinations of those. A fraction ``label_noise`` of the
    labels is resampled uniformly from the classes.
    """
    informative = _resolve_informative_count(features, informative)
    param_rng = random.Random(seed)
    rng = Draws(ROW_ID_COL, seed).about("classification")
    cluster_params = _generate_cluster_params(
        param_rng, len(weights) * CLUSTERS_PER_CLASS, informative, separation
    )
    shuffled_cols = sorted(feature_names(features), key=lambda _: param_rng.random())

    noise_exprs = {
        f"z{index}": rng.about("noise", index).normal() for index in range(informative)
    }
    # As plain columns, the noise expressions would be inlined into the transform below and re-evaluated per feature.
    stacked_noise = stack_rows([noise_exprs])
    cluster_id = col("class") * CLUSTERS_PER_CLASS + rng.about("cluster").integer(
        0, CLUSTERS_PER_CLASS - 1
    )
    # Loop over the features with transform(). Unrolled, the matrix product would be too large for the JIT compiler.
    terms_sql = " + ".join(
        f"weights[{index}] * {noise_col}"
        for index, noise_col in enumerate(noise_exprs, 1)
    )
    feature_vector = expr(f"transform(shape, weights -> weights[0] + {terms_sql})")
    informative_exprs = {
        name: get("point", index)
        for index, name in enumerate(shuffled_cols[:informative])
    }
    redundant_exprs = {
        name: weighted_sum(
            _draw_mixing_weights(param_rng, informative), list(informative_exprs)
        )
        for name in shuffled_cols[informative:]
    }
    random_label = rng.about("new label").integer(0, len(weights) - 1)
    label = when(rng.about("label noise").chance(label_noise), random_label).otherwise(
        col("class")
    )
    return (
        _generate_row_ids(spark, rows)
        .select(
            ROW_ID_COL, rng.about("class").index(weights).alias("class"), stacked_noise
        )
        .withColumn(
            "shape",
            get(
                collection_literal(cluster_params, "array<array<array<double>>>"),
                cluster_id.cast("int"),
            ),
        )
        .withColumn("point", feature_vector)
        .withColumns(informative_exprs)
        .withColumns(redundant_exprs)
        .select(ROW_ID_COL, *feature_names(features), label.cast("int").alias("label"))
    )


def generate_regression_table(
    spark: SparkSession,
    rows: int,
    features: int,
    informative: int | None = None,
    noise_std: float = 30.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate a table of ``row_id``, independent standard normal features, and a ``target``.

    The target is a weighted sum of the ``informative`` features plus Gaussian noise with standard deviation ``noise_std``.
    """
    param_rng = random.Random(seed)
    rng = Draws(ROW_ID_COL, seed).about("regression")
    feature_cols = feature_names(features)
    informative_cols = sorted(feature_cols, key=lambda _: param_rng.random())[
        : _resolve_informative_count(features, informative)
    ]
    signal = weighted_sum(
        [param_rng.uniform(0, MAX_REGRESSION_WEIGHT) for _ in informative_cols],
        informative_cols,
    )
    return (
        _generate_row_ids(spark, rows)
        .withColumns({name: rng.about(name).normal() for name in feature_cols})
        .withColumn("target", signal + rng.about("noise").normal() * noise_std)
    )


def _generate_cluster_params(
    param_rng: random.Random, num_clusters: int, features: int, separation: float
) -> list[list[list[float]]]:
    """Return, per cluster and feature, the centroid coordinate followed by the weights of the independent noise terms."""
    if num_clusters > 2**features:
        raise ValueError(
            f"{features} informative features give too few corners for {num_clusters} clusters"
        )
    vertices: list[list[int]] = []
    while len(vertices) < num_clusters:
        vertex = [1 if param_rng.random() < 0.5 else -1 for _ in range(features)]
        if vertex not in vertices:
            vertices.append(vertex)
    return [
        [
            [sign * separation, *_draw_mixing_weights(param_rng, features)]
            for sign in vertex
        ]
        for vertex in vertices
    ]


def _draw_mixing_weights(param_rng: random.Random, count: int) -> list[float]:
    return [param_rng.uniform(-1, 1) for _ in range(count)]


def _generate_row_ids(spark: SparkSession, rows: int) -> DataFrame:
    num_partitions = max(spark.sparkContext.defaultParallelism, rows // _ROWS_PER_TASK)
    return spark.range(rows, numPartitions=num_partitions).toDF(ROW_ID_COL)


def _resolve_informative_count(features: int, informative: int | None) -> int:
    informative = features if informative is None else informative
    if not 1 <= informative <= features:
        raise ValueError(
            f"between 1 and {features} features can be informative, not {informative}"
        )
    return informative
