"""Tests for metrics against hand-computed values and brute-force reference implementations."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from leadlight.operators import metrics
from tests import brute_force
from tests.support import collect_by_key, make_df

SCHEMA = "id string, score double, label int"
EXAMPLE_ROWS = [
    ("a", 0.9, 1),
    ("b", 0.9, 0),
    ("c", 0.7, 1),
    ("d", 0.5, 0),
    ("e", 0.3, 1),
    ("f", 0.1, 0),
]


def curve_figures(spark, rows, **options):
    threshold_counts_df = metrics.compute_threshold_counts(
        make_df(spark, rows, SCHEMA), "score", "label"
    )
    return metrics.compute_curve_metrics(threshold_counts_df, **options).first()


def test_curve_metrics_match_known_values(spark):
    assert curve_figures(spark, [*EXAMPLE_ROWS, ("g", None, 1)]) == pytest.approx(
        (6, 3, 0.6111, 0.6278, 0.0), abs=1e-4
    )


def test_recall_at_fpr_ignores_collinear_roc_points(spark, both_plans):
    rows = [("x", score, label) for score in (0.9, 0.5, 0.1) for label in (0, 1)]
    assert curve_figures(spark, rows, max_fpr=0.7).recall_at_fpr == pytest.approx(1 / 3)


def test_metrics_are_null_when_required_class_is_missing(spark):
    assert curve_figures(spark, [("a", 0.9, 1), ("b", 0.1, 1)]) == (
        2,
        2,
        None,
        1.0,
        None,
    )
    assert curve_figures(spark, [("a", 0.9, 0)]) == (1, 0, None, None, None)


def test_ranking_metrics_match_known_values(spark):
    top_k_df = metrics.compute_top_k_stats(
        make_df(spark, EXAMPLE_ROWS, SCHEMA), "score", "label", "id", depths=[3, 100]
    )
    metrics_df = top_k_df.select(
        metrics.precision_at(3),
        metrics.precision_at(100),
        metrics.map_at(3, lit(3)),
        metrics.average_precision_at(3),
    )
    assert metrics_df.first() == pytest.approx((0.6667, 0.5, 0.5556, 0.8333), abs=1e-4)


@pytest.mark.parametrize(
    ("rows", "expected"), [(EXAMPLE_ROWS, (4 / 7, 0.5)), ([("a", 0.1, 0)], (0, 0))]
)
def test_binary_prediction_metrics_match_known_values(spark, rows, expected):
    predicted_positive = col("score") >= 0.5
    metrics_df = make_df(spark, rows, SCHEMA).agg(
        metrics.f1(predicted_positive, "label"),
        metrics.binary_prediction_auc(predicted_positive, "label"),
    )
    assert metrics_df.first() == pytest.approx(expected)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([(12, 10), (18, 20), (33, 30), (39, 40), (5, None)], (4.5**0.5, 2.0, 0.964)),
        ([(0.1, 0.1)] * 3, (0, 0, 1)),
        ([(7, 5), (3, 5)], (2, 2, 0)),
        ([(3, 0), (-1, 2)], (3, 3, -8)),
        ([(1, None)], (None, None, None)),
    ],
)
def test_regression_metrics_match_known_values(spark, rows, expected):
    df = make_df(spark, rows, "guess double, truth double")
    assert df.agg(
        *metrics.regression_metric_aggs("guess", "truth").values()
    ).first() == pytest.approx(expected)


@pytest.fixture(scope="module")
def score_sets():
    """Return labels and a dict of named score distributions covering edge cases."""
    rng = np.random.default_rng(4)
    labels = (rng.random(12_000) < 0.3).astype(int)
    signal = rng.normal(size=len(labels)) + labels
    scores_by_name = {
        "smooth": signal,
        "tied": np.round(signal),
        "crowded": 0.5 + signal * 1e-13,
        "flat": np.zeros(len(labels)),
        "wild": np.sinh(signal * 100),
        "mostly one value": np.where(rng.random(len(labels)) < 0.9, 0.35, signal),
    }
    return labels, scores_by_name


def make_stacked_df(spark, labels, scores_by_name):
    rows = [
        (name, score, label)
        for name, scores in scores_by_name.items()
        for score, label in zip(scores, labels.tolist())
    ]
    return make_df(spark, rows, SCHEMA)


def test_grouped_curve_metrics_match_brute_force(spark, large_data_plans, score_sets):
    labels, scores_by_name = score_sets
    threshold_counts_df = metrics.compute_threshold_counts(
        make_stacked_df(spark, labels, scores_by_name), "score", "label", ["id"]
    )
    actual = collect_by_key(
        metrics.compute_curve_metrics(threshold_counts_df, ["id"]), "id"
    )
    for name, scores in scores_by_name.items():
        assert actual[name]["auc_roc"] == pytest.approx(
            brute_force.auc_roc(scores, labels), abs=1e-12
        )
        assert actual[name]["auc_pr"] == pytest.approx(
            brute_force.auc_pr(scores, labels), abs=1e-12
        )


@pytest.mark.parametrize("size", [9, 12_000])
def test_approx_auc_is_within_error_bound(spark, score_sets, size):
    labels = score_sets[0][:size]
    scores_by_name = {name: scores[:size] for name, scores in score_sets[1].items()}
    single_class_df = make_df(spark, [("one class", 0.5, 1)], SCHEMA)
    df = make_stacked_df(spark, labels, scores_by_name).union(single_class_df)
    actual = collect_by_key(metrics.approx_auc(df, "score", "label", ["id"]), "id")
    assert list(actual["one class"].values())[1:] == [1, 0, None]
    for name, scores in scores_by_name.items():
        assert (actual[name]["positives"], actual[name]["negatives"]) == (
            labels.sum(),
            size - labels.sum(),
        )
        assert actual[name]["approx_auc"] == pytest.approx(
            brute_force.auc_roc(scores, labels), abs=0.002
        )
