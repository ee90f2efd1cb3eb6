"""Train linear and random forest models on the same data and compare them on a held-out set.

The results are the baselines that any submitted model should beat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from leadlight.models.forests import (
    DEFAULT_FOREST,
    ForestSettings,
    fit_forest_classifier,
    fit_forest_regressor,
)
from leadlight.models.linear import fit_least_squares, fit_logistic
from leadlight.models.training import Model, predicts_positive
from leadlight.operators import metrics
from leadlight.operators.cleaning import union_all
from leadlight.session import run_concurrently
from leadlight.sources.literals import create_literal_df
from leadlight.sources.scratch import pin, store
from leadlight.tasks import RANKING_METRICS

# Model display names used in reports.
LOGISTIC = "Logistic Regression"
LINEAR = "Linear Regression"
FOREST = "Random Forest (n={})"
FOREST_CLASSIFIER = "RF Classifier (n={})"
FOREST_REGRESSOR = "RF Regressor (n={})"

_GROUP_COLS = ["model"]


@dataclass(frozen=True)
class Experiment:
    """The training and held-out datasets for a model comparison.

    Both have one row per ``key``, non-null features, a ``label`` column and, for regression, an
    ``amount`` column. They are scanned repeatedly, so they should be backed by materialised tables.
    """

    train: DataFrame
    held_out: DataFrame
    key: str
    features: Sequence[str]
    forest: ForestSettings = DEFAULT_FOREST


def compare_rankers(trial: Experiment) -> DataFrame:
    """Compare classifiers by AUC-ROC, precision@k, and average precision over the top 1,000 rows."""
    classifiers = _build_classifiers(trial, FOREST)
    scored_df = _fit_and_predict(trial, classifiers)
    top_k_df = metrics.compute_top_k_stats(
        scored_df, "prediction", "label", trial.key, _GROUP_COLS
    )
    precision_cols = [
        metrics.precision_at(k).alias(f"prec_{k}") for k in metrics.TOP_K_VALUES
    ]
    metric_cols = [
        "auc_roc",
        *precision_cols,
        metrics.average_precision_at(1000).alias("map_1000"),
    ]
    return _build_report(
        trial,
        [_model_names_df(scored_df, classifiers), _curve_metrics(scored_df), top_k_df],
        metric_cols,
    )


def untrained_rankers(trial: Experiment) -> DataFrame:
    """Return the ``compare_rankers`` report with null metrics, for data on which no model can be trained."""
    metric_cols = [lit(None).cast("double").alias(name) for name in RANKING_METRICS]
    return _build_report(
        trial,
        [
            _model_names_df(trial.train, _build_classifiers(trial, FOREST)).withColumn(
                "pairs", lit(0)
            )
        ],
        metric_cols,
    )


def compare_rare_class_models(trial: Experiment) -> DataFrame:
    """Compare classifiers by metrics suited to imbalanced classes: AUC-PR, F1 and recall at 5% FPR."""
    classifiers = _build_classifiers(trial, FOREST)
    scored_df = _fit_and_predict(trial, classifiers)
    metric_cols = ["auc_pr", "f1", col("recall_at_fpr").alias("recall_5fpr")]
    return _build_report(
        trial,
        [_curve_metrics(scored_df), _f1_scores(scored_df, classifiers)],
        metric_cols,
    )


def compare_regressors_and_classifiers(trial: Experiment) -> DataFrame:
    """Compare two regressors by RMSE, MAE and R2 on ``amount``, and two classifiers by AUC-ROC and F1 on ``label``."""
    classifiers = _build_classifiers(trial, FOREST_CLASSIFIER)
    regressors = {
        LINEAR: partial(fit_least_squares, trial.train, trial.features, "amount"),
        FOREST_REGRESSOR.format(trial.forest.trees): partial(
            fit_forest_regressor,
            trial.train,
            trial.key,
            trial.features,
            "amount",
            trial.forest,
        ),
    }
    scored_df = _fit_and_predict(trial, regressors | classifiers)
    regression_df, classification_df = (
        scored_df.filter(col("model").isin(*names))
        for names in (regressors, classifiers)
    )
    regression_aggs = [
        agg.alias(name)
        for name, agg in metrics.regression_metric_aggs("prediction", "amount").items()
    ]
    metric_dfs = [
        _model_names_df(scored_df, regressors),
        regression_df.groupBy(*_GROUP_COLS).agg(*regression_aggs),
        _curve_metrics(classification_df),
        _f1_scores(classification_df, classifiers),
    ]
    return _build_report(trial, metric_dfs, ["rmse", "mae", "r2", "auc_roc", "f1"])


def _build_classifiers(
    trial: Experiment, forest_name_template: str
) -> dict[str, Callable[[], Model]]:
    return {
        LOGISTIC: partial(fit_logistic, trial.train, trial.features, "label"),
        forest_name_template.format(trial.forest.trees): partial(
            fit_forest_classifier,
            trial.train,
            trial.key,
            trial.features,
            "label",
            trial.forest,
        ),
    }


def _fit_and_predict(
    trial: Experiment, fit_fns: Mapping[str, Callable[[], Model]]
) -> DataFrame:
    """Train the models concurrently and union their predictions on the held-out set."""

    def fit_and_score(model_name: str, fit_fn: Callable[[], Model]) -> DataFrame:
        return store(
            fit_fn()
            .predict(trial.held_out, "prediction")
            .drop(*trial.features)
            .withColumn("model", lit(model_name))
        )

    return union_all(
        run_concurrently(
            trial.train.sparkSession,
            *[partial(fit_and_score, *item) for item in fit_fns.items()],
        )
    )


def _model_names_df(df: DataFrame, model_names: Iterable[str]) -> DataFrame:
    """Return one row per model, so that every model is reported even if the held-out set is empty."""
    return create_literal_df(
        df.sparkSession, [(name,) for name in model_names], "model string"
    )


def _curve_metrics(scored_df: DataFrame) -> DataFrame:
    return metrics.compute_curve_metrics(
        metrics.compute_threshold_counts(scored_df, "prediction", "label", _GROUP_COLS),
        _GROUP_COLS,
    )


def _f1_scores(scored_df: DataFrame, model_names: Iterable[str]) -> DataFrame:
    grouped_by_model = union_all(
        [scored_df, _model_names_df(scored_df, model_names)]
    ).groupBy(*_GROUP_COLS)
    return grouped_by_model.agg(
        metrics.f1(predicts_positive("prediction"), "label").alias("f1")
    )


def _build_report(
    trial: Experiment,
    metric_dfs: Sequence[DataFrame],
    metric_cols: Sequence[Column | str],
) -> DataFrame:
    """Join the per-model metrics, and add the row counts and the positive rate across both datasets."""
    labels_df = trial.train.selectExpr("label", "true AS trains").union(
        trial.held_out.selectExpr("label", "false")
    )
    train_rows, eval_rows, label_mean = labels_df.selectExpr(
        "count_if(trains)", "count_if(NOT trains)", "avg(label)"
    ).first()
    count_cols = [
        lit(train_rows).cast("long").alias("train_rows"),
        lit(eval_rows).cast("long").alias("eval_rows"),
    ]
    positive_rate = lit(label_mean).cast("double").alias("positive_rate")
    return pin(
        metrics.join_group_metrics(_GROUP_COLS, *metric_dfs).select(
            *_GROUP_COLS, *count_cols, *metric_cols, positive_rate
        )
    )
