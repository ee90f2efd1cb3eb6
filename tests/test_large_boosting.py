"""Tests for histogram-based gradient boosting on packed rows, used for large training sets."""

import pytest

from leadlight.models.boosting import MAX_MLLIB_ROWS, BoostingSettings, fit_boosted
from leadlight.models.shapley import compute_shap_values
from tests.support import to_pandas

FEATURES = ["a", "b", "c", "flag", "flat"]


def make_noisy_df(spark, start, end):
    def random_int_sql(salt, num_values):
        return f"pmod(xxhash64(id, '{salt}'), {num_values})"

    df = spark.range(start, end).selectExpr(
        "id",
        "nullif(id % 5000, 0) AS key",
        f"{random_int_sql('a', 1000)} / 50 AS a",
        f"double(nullif({random_int_sql('b', 20)}, 3)) AS b",
        f"{random_int_sql('c', 700)} / 7 - 50 AS c",
        f"int({random_int_sql('flag', 2)}) AS flag",
        "1D AS flat",
        f"string(nullif({random_int_sql('kind', 6)}, 0)) AS kind",
    )
    signal = "a + nvl(b, 9) + abs(c) * flag / 4 + nvl(int(kind), 2)"
    return df.selectExpr("*", f"int({signal} > 10 + {random_int_sql('y', 30)}) AS y")


def collect_predictions(model, df):
    return to_pandas(model.predict(df, "guess")).sort_values("id").guess.tolist()


def test_large_model_trains_on_all_rows_without_mllib_fit(spark, monkeypatch):
    monkeypatch.setattr("leadlight.models.boosting.GBTClassifier.fit", None)
    df = make_noisy_df(spark, 0, MAX_MLLIB_ROWS + 1)
    model = fit_boosted(df, "id", FEATURES, [], "y", settings=BoostingSettings(trees=2))
    root_counts = [
        tree._java_obj.rootNode().impurityStats().rawCount()
        for tree in model.fitted.trees
    ]
    assert root_counts == [MAX_MLLIB_ROWS + 1] * 2


def test_histogram_model_matches_mllib_regardless_of_partitioning(spark, monkeypatch):
    # Use more rows than MLlib samples for binning, and include null and duplicate keys.
    train_df = make_noisy_df(spark, 0, 15_000)
    holdout_df = make_noisy_df(spark, 15_000, 15_500)
    settings = BoostingSettings(trees=4, depth=3, step=0.3)
    mllib_model = fit_boosted(
        train_df, "key", FEATURES, ["kind"], "y", holdout_df, settings
    )
    monkeypatch.setattr("leadlight.models.boosting.MAX_MLLIB_ROWS", 0)
    histogram_model = fit_boosted(
        train_df, "key", FEATURES, ["kind"], "y", holdout_df, settings
    )
    for name, value in {
        "_TREES_PER_TABLE": 2,
        "_NODES_PER_PASS": 1,
        "_MIN_ROWS_PER_TASK": 5_000,
    }.items():
        monkeypatch.setattr(f"leadlight.models.residuals.{name}", value)
    partitioned_model = fit_boosted(
        train_df, "key", FEATURES, ["kind"], "y", holdout_df, settings
    )

    assert (
        partitioned_model.fitted.treeWeights
        == mllib_model.fitted.treeWeights
        == [1.0, 0.3, 0.3, 0.3]
    )
    assert (
        collect_predictions(partitioned_model, holdout_df)
        == collect_predictions(histogram_model, holdout_df)
        == pytest.approx(collect_predictions(mllib_model, holdout_df), abs=1e-12)
    )
    actual_shap, expected_shap = (
        to_pandas(compute_shap_values(model, holdout_df, ["id"])).sort_values("id")
        for model in (partitioned_model, mllib_model)
    )
    assert actual_shap.to_numpy(float) == pytest.approx(
        expected_shap.to_numpy(float), abs=1e-12
    )
