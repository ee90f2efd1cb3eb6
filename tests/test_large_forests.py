"""Tests for histogram-based random forests, used for large training sets."""

import tracemalloc

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor

from leadlight.functions.draws import Draws
from leadlight.models import histograms
from leadlight.models.forests import (
    ForestSettings,
    fit_forest_classifier,
    fit_forest_regressor,
)
from leadlight.models.histograms import BinnedDataset, TreeEnsemble
from leadlight.models.training import FEATURE_VECTOR_COL, with_feature_vector
from tests.support import to_pandas, settings

FEATURES = ["a", "b", "c"]


def make_grid_df(spark, num_rows, target_expr):
    feature_exprs = [
        f"double(pmod(xxhash64(id, '{name}'), 20)) AS {name}" for name in FEATURES
    ]
    return (
        spark.range(num_rows)
        .selectExpr("id", *feature_exprs)
        .selectExpr("*", f"double({target_expr}) AS y")
    )


def collect_predictions(model, df):
    return to_pandas(model.predict(df, "guess")).sort_values("id").guess.tolist()


@pytest.fixture
def histograms_always(monkeypatch):
    monkeypatch.setattr("leadlight.models.forests.MAX_MLLIB_ROWS", 0)


def test_large_forest_trains_on_all_rows_without_mllib_fit(spark, monkeypatch):
    monkeypatch.delattr("leadlight.models.forests.RandomForestRegressor")
    df = make_grid_df(spark, 250_000, "a + b > 19")
    forest = fit_forest_classifier(
        df, "id", FEATURES, "y", ForestSettings(trees=4, depth=8)
    )
    bootstrap_sizes = [tree.sums[0].real for tree in forest.fitted.trees]
    assert len(set(bootstrap_sizes)) == 4
    assert bootstrap_sizes == pytest.approx([250_000] * 4, rel=0.01)
    assert (
        forest.predict(df, "guess").selectExpr("avg(int(round(guess) = y))").first()[0]
        > 0.98
    )


def test_tree_from_shuffled_histograms_matches_mllib(spark, monkeypatch):
    monkeypatch.setattr("leadlight.models.histograms._FEW_CELLS", 0)
    df = make_grid_df(spark, 1_500, "a * b - c * c + sin(id) * 30")
    binned = BinnedDataset.of(
        df, Draws("id"), FEATURES, "y", rows=1_500, shards=3, bins=32
    )
    trees = binned.grow(
        lambda _, block: (np.arange(block.bins.shape[1]), 1, block.target),
        1,
        6,
        20,
        3,
        seed=0,
    )
    estimator = DecisionTreeRegressor(
        featuresCol=FEATURE_VECTOR_COL, labelCol="y", maxDepth=6, minInstancesPerNode=20
    )
    scored_df = (
        estimator.fit(with_feature_vector(df, FEATURES))
        .transform(with_feature_vector(df, FEATURES))
        .drop(FEATURE_VECTOR_COL)
    )
    predictions = to_pandas(
        scored_df.withColumn(
            "guess", TreeEnsemble(binned.binning, trees).mean(FEATURES)
        )
    )
    assert list(predictions.guess) == pytest.approx(
        list(predictions.prediction), abs=1e-9
    )


def test_forest_with_null_and_duplicate_keys_is_independent_of_partitioning(
    spark, histograms_always
):
    df = make_grid_df(spark, 600, "a * b + sin(id)").selectExpr(
        "*", "nullif(id % 3, 0) AS key"
    )
    duplicated_df = df.union(df)
    forest_settings = ForestSettings(trees=2, depth=4, bins=8)
    single_partition_model = fit_forest_regressor(
        duplicated_df.repartition(1), "key", FEATURES, "y", forest_settings
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}):
        multi_partition_model = fit_forest_regressor(
            duplicated_df.repartition(5), "key", FEATURES, "y", forest_settings
        )
    assert collect_predictions(single_partition_model, df) == collect_predictions(
        multi_partition_model, df
    )
    assert single_partition_model.fitted.binning.size == 8


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_histogram_forest_predicts_that_class(
    spark, histograms_always, label
):
    df = make_grid_df(spark, 100, label)
    assert set(
        collect_predictions(
            fit_forest_classifier(df, "id", FEATURES, "y", ForestSettings(trees=3)), df
        )
    ) == {label}


def test_task_keeps_histograms_in_memory_for_one_tree_at_a_time():
    num_features, num_bins = 64, 256
    binning = histograms.Binning([np.arange(num_bins - 1.0)] * num_features)
    block = histograms.RowBlock(
        0, 0, np.zeros((num_features, 10), np.uint16), np.ones(10)
    )
    trees_by_id = {
        tree_id: (histograms.Tree(), np.arange(num_features)[:, None])
        for tree_id in range(50)
    }
    batches = histograms._build_histograms(
        binning,
        lambda _, row_block: (np.arange(10), 1, row_block.target),
        trees_by_id,
        [histograms._block_to_batch(block)],
    )
    tracemalloc.start()
    try:
        assert [batch["tree"][0].as_py() for batch in batches] == list(trees_by_id)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 5 * num_features * num_bins * np.dtype(complex).itemsize
