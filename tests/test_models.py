"""Unit tests for model training on small inline datasets: exact optima, edge cases and exact SHAP values."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, nullif, when

from leadlight.functions.draws import Draws
from leadlight.models import shapley
from leadlight.models.boosting import BoostingSettings, fit_boosted
from leadlight.models.category_rates import TargetEncoding
from leadlight.models.forests import (
    ForestSettings,
    fit_forest_classifier,
    fit_forest_regressor,
)
from leadlight.models.linear import fit_least_squares, fit_logistic
from leadlight.models.scaling import Scaler
from tests import brute_force
from tests.support import to_pandas, make_df

FEATURES = ["a", "b", "c", "d"]
SCHEMA = "key int, a double, b double, c double, d double, y double"


def make_features_df(spark, features, targets):
    rows = np.column_stack([features, targets]).tolist()
    return make_df(spark, [(key, *row) for key, row in enumerate(rows)], SCHEMA)


def collect_predictions(model, df):
    return to_pandas(model.predict(df, "guess")).sort_values("key").guess.to_numpy()


@pytest.fixture(scope="module")
def dependent_features():
    """Return two features on very different scales, a linear combination of them, and a constant."""
    a, b = np.random.default_rng(6).normal(size=(2, 200))
    return np.column_stack([a * 1e6 + 3e7, b * 1e-3, a + b, np.full(200, 0.1)])


@pytest.mark.parametrize("noise", [0, 1], ids=["separable", "noisy"])
def test_logistic_weights_converge_to_regularised_optimum(
    spark, dependent_features, noise
):
    labels = (
        dependent_features[:, 2] + noise * np.random.default_rng(7).normal(size=200)
        > 0.8
    )
    model = fit_logistic(
        make_features_df(spark, dependent_features, labels), FEATURES, "y"
    )
    weights = [*(term.coefficient for term in model.terms), model.intercept]
    assert weights == pytest.approx(
        brute_force.fit_logistic_regression(dependent_features, labels), abs=1e-3
    )
    assert (model.terms[-1].mean, model.terms[-1].deviation) == (0.1, 1)

    extreme_df = make_features_df(
        spark, list(itertools.product([1.7e308, -1.7e308], repeat=4)), np.zeros(16)
    )
    assert set(collect_predictions(model, extreme_df)) == {0, 1}


def test_least_squares_returns_minimum_norm_solution(spark, dependent_features):
    rng = np.random.default_rng(8)
    target = 5 + dependent_features[:, 2] + rng.normal(size=200)
    test_features = dependent_features[:20] + rng.normal(size=(20, 4))
    model = fit_least_squares(
        make_features_df(spark, dependent_features, target), FEATURES, "y"
    )
    design_matrix = brute_force.standardise(dependent_features, dependent_features)
    weights = np.linalg.lstsq(design_matrix, target - target.mean(), rcond=1e-9)[0]
    expected = (
        brute_force.standardise(dependent_features, test_features) @ weights
        + target.mean()
    )
    assert collect_predictions(
        model, make_features_df(spark, test_features, np.zeros(20))
    ) == pytest.approx(expected, rel=1e-8)


def test_scaler_handles_values_whose_squares_overflow(spark):
    df = make_df(spark, [(1e300, 1.0), (-1e300, 3.0)], "huge double, plain double")
    assert sorted(Scaler.fit(df, ["huge", "plain"]).transform(df).collect()) == [
        (-1, 1),
        (1, -1),
    ]


@pytest.mark.parametrize(
    "fit",
    [
        lambda df: fit_logistic(df, FEATURES, "y"),
        lambda df: fit_boosted(df, "key", FEATURES, [], "y"),
    ],
    ids=["logistic", "boosted"],
)
def test_classifier_requires_both_classes(spark, fit):
    with pytest.raises(ValueError, match="both classes"):
        fit(make_features_df(spark, np.eye(4), np.ones(4)))


@pytest.mark.parametrize("label", [0.0, 1.0])
def test_single_class_forest_predicts_that_class(spark, label):
    df = make_features_df(spark, np.eye(4), np.full(4, label))
    assert set(
        collect_predictions(fit_forest_classifier(df, "key", FEATURES, "y"), df)
    ) == {label}


def test_logistic_fit_raises_when_not_converged(spark, dependent_features, monkeypatch):
    monkeypatch.setattr("leadlight.models.linear.MAX_PASSES", 2)
    with pytest.raises(ArithmeticError, match="not converged"):
        fit_logistic(
            make_features_df(spark, dependent_features, dependent_features[:, 2] > 0),
            FEATURES,
            "y",
        )


def test_least_squares_predictions_are_not_clipped(spark):
    model = fit_least_squares(
        make_features_df(spark, np.outer([0, 1, 2], [1, 0, 0, 0]), [0, 2, 4]),
        FEATURES,
        "y",
    )
    assert collect_predictions(
        model, make_features_df(spark, [[1e250, 0, 0, 0]], [0])
    ) == pytest.approx([2e250])


def test_boosting_with_max_training_rows_scores_all_rows(spark, dependent_features):
    labels = dependent_features[:, 2] > 0
    df = make_features_df(spark, dependent_features, labels)
    settings = BoostingSettings(trees=3, max_training_rows=120)
    model = fit_boosted(df, "key", FEATURES, [], "y", settings=settings)
    assert model.fitted.trees[0]._java_obj.rootNode().impurityStats().rawCount() == 120
    assert brute_force.auc_roc(collect_predictions(model, df), labels) > 0.95
    assert BoostingSettings().max_training_rows is None


def test_regressors_reject_empty_input(spark):
    empty_df = make_df(spark, [], SCHEMA)
    with pytest.raises(ValueError, match="no rows"):
        fit_least_squares(empty_df, FEATURES, "y")
    with pytest.raises(ValueError, match="no rows"):
        fit_forest_regressor(empty_df, "key", FEATURES, "y")


def test_tree_models_handle_two_rows_and_constant_features(spark):
    df = make_features_df(spark, np.ones((2, 4)), [0, 1])
    forest_predictions = collect_predictions(
        fit_forest_classifier(df, "key", FEATURES, "y"), df
    )
    assert forest_predictions == pytest.approx([0.5, 0.5], abs=0.15)
    boosted_model = fit_boosted(
        df, "key", FEATURES, [], "y", df.limit(0), BoostingSettings(trees=2)
    )
    assert collect_predictions(boosted_model, df) == pytest.approx([0.5, 0.5])
    assert {
        row.importance
        for row in shapley.feature_importance(boosted_model, df).collect()
    } == {0}


def test_forest_is_independent_of_partitioning(spark, dependent_features):
    df = make_features_df(spark, dependent_features, dependent_features[:, 2] ** 2)
    forests = [
        fit_forest_regressor(
            df.repartition(n), "key", FEATURES, "y", ForestSettings(trees=5)
        )
        for n in (1, 5)
    ]
    assert list(collect_predictions(forests[0], df)) == list(
        collect_predictions(forests[1], df)
    )


def test_target_encoding_avoids_label_leakage(spark, both_plans):
    df = spark.range(400).selectExpr(
        "id", "id % 2 AS y", "string(id) AS unique", "string(id % 2) AS telling"
    )
    encoding = TargetEncoding.fit(df, ["unique", "telling"], "y", 0.5, Draws("id"))
    train_pdf = to_pandas(encoding.encode_for_training(df))
    assert set(train_pdf["_unique_rate"]) == {0.5}
    assert train_pdf["_telling_rate"].corr(train_pdf.y) > 0.99
    scoring_df = encoding.encode(
        make_df(spark, [("unseen", "1")], "unique string, telling string")
    )
    assert scoring_df.select(*encoding.names).collect() == [(0.5, 210 / 220)]


@pytest.fixture(scope="module")
def interacting(spark):
    """Return a DataFrame and a boosted model fitted to it.

    The features contain nulls, and the label depends on a feature interaction and a categorical column.
    """
    rng = Draws("key")
    df = (
        spark.range(600)
        .toDF("key")
        .withColumns({name: rng.about(name).normal() for name in "ab"})
    )
    df = df.withColumns(
        {"flat": lit(1), "kind": nullif(rng.choice(["x", "y", "z"]), lit("z"))}
    )
    signal = (
        expr("a * b + abs(a) + IF(kind IS NULL, -2, 0)") + rng.about("noise").normal()
    )
    df = df.withColumns(
        {"y": (signal > 0).cast("int"), "b": when(col("key") % 9 > 0, col("b"))}
    )
    settings = BoostingSettings(trees=4, depth=4, min_leaf_rows=5)
    return df, fit_boosted(
        df, "key", ["a", "b", "flat"], ["kind"], "y", settings=settings
    )


def tree_to_tuples(node):
    """Convert a tree to nested (row_count, value) leaves and (row_count, feature, threshold, left, right) splits."""
    row_count = node.impurityStats().rawCount()
    if node.numDescendants() == 0:
        return row_count, node.prediction()
    split = node.split()
    return (
        row_count,
        split.featureIndex(),
        split.threshold(),
        tree_to_tuples(node.leftChild()),
        tree_to_tuples(node.rightChild()),
    )


def expected_output(node, inputs, coalition):
    if len(node) == 2:
        return node[1]
    row_count, feature, threshold, left, right = node
    if feature in coalition:
        return expected_output(
            left if inputs[feature] <= threshold else right, inputs, coalition
        )
    return sum(
        child[0] / row_count * expected_output(child, inputs, coalition)
        for child in (left, right)
    )


def test_shap_values_match_average_over_all_feature_permutations(interacting):
    df, model = interacting
    trees = [tree_to_tuples(tree._java_obj.rootNode()) for tree in model.fitted.trees]
    sample_df = df.where("key < 20")
    shap_values = to_pandas(
        shapley.compute_shap_values(model, sample_df, ["key"])
    ).set_index("key")
    for key, *inputs in model.prepare(sample_df).select("key", *model.inputs).collect():

        def log_odds(coalition, inputs=inputs):
            return 2 * np.dot(
                model.fitted.treeWeights,
                [expected_output(tree, inputs, coalition) for tree in trees],
            )

        contribution_sums = np.zeros(4)
        for permutation in itertools.permutations(range(4)):
            contribution_sums[list(permutation)] += np.diff(
                [log_odds(permutation[:size]) for size in range(5)]
            )
        expected = [
            log_odds(range(4)),
            *contribution_sums / math.factorial(4),
            log_odds(()),
        ]
        assert list(shap_values.loc[key]) == pytest.approx(expected, abs=1e-12)


def test_boosted_trees_score_unseen_categories_and_nulls(spark, interacting):
    rows = [(0, None, None, None, "never seen"), (1, 1e300, math.nan, 1, None)]
    edge_case_df = make_df(
        spark, rows, "key int, a double, b double, flat int, kind string"
    )
    assert all(
        0 < probability < 1
        for probability in collect_predictions(interacting[1], edge_case_df)
    )


def test_validation_set_only_affects_number_of_trees(interacting):
    df, full_model = interacting
    flipped_labels_df = df.withColumn("y", 1 - col("y"))
    settings = BoostingSettings(trees=4, depth=4, min_leaf_rows=5)
    truncated_model = fit_boosted(
        df, "key", ["a", "b", "flat"], ["kind"], "y", flipped_labels_df, settings
    )
    (retained_tree,) = truncated_model.fitted.trees
    assert tree_to_tuples(retained_tree._java_obj.rootNode()) == tree_to_tuples(
        full_model.fitted.trees[0]._java_obj.rootNode()
    )
