"""Jobs that model fraud, cash shortfalls and loan defaults.

Each input table contains labelled rows, used for training, and unlabelled rows, used for
prediction. Rows are deduplicated first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull

from leadlight.models.boosting import DEFAULT_BOOSTING, BoostingSettings
from leadlight.models.forests import (
    DEFAULT_FOREST,
    ForestSettings,
    fit_forest_regressor,
)
from leadlight.models.linear import LinearModel, fit_least_squares, fit_logistic
from leadlight.models.report import PROBABILITY_COL, ModelEvaluation, auc_per_split
from leadlight.models.training import predicts_positive
from leadlight.operators.cleaning import fill_missing
from leadlight.sources.scratch import folder_or_scratch, store, temporary_tables
from leadlight.sources.sinks import write_csv, write_csvs
from leadlight.sources.tables import read_table
from leadlight.tasks import (
    BUSINESS_CASHFLOW,
    CASHFLOW,
    FRAUD,
    FRAUD_EVENTS,
    LOAN_BOOK,
    LOAN_DEFAULT,
    LabelledTable,
)


def logistic_regression(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each unlabelled transaction's fraud probability and class from its numeric features."""
    train_df, unlabelled_df = read_labelled_and_unlabelled(
        spark, input_dir, FRAUD_EVENTS, FRAUD.label_column
    )
    model = fit_logistic(train_df, FRAUD_EVENTS.numeric, FRAUD.label_column)
    return score_transactions(model, unlabelled_df, FRAUD.id_column)


def linear_regression(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each unlabelled business's cash shortfall with least squares regression. Predictions may be negative."""
    train_df, unlabelled_df = read_labelled_and_unlabelled(
        spark, input_dir, BUSINESS_CASHFLOW, CASHFLOW.amount_column
    )
    model = fit_least_squares(
        train_df, BUSINESS_CASHFLOW.numeric, CASHFLOW.amount_column
    )
    return model.predict(unlabelled_df, CASHFLOW.prediction_column).select(
        CASHFLOW.id_column, CASHFLOW.prediction_column
    )


def forest_regressor(
    spark: SparkSession, input_dir: str, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Predict each unlabelled loan's days to default with a random forest."""
    task = LOAN_DEFAULT
    train_df, unlabelled_df = read_labelled_and_unlabelled(
        spark, input_dir, LOAN_BOOK, task.amount_column
    )
    model = fit_forest_regressor(
        train_df, task.id_column, LOAN_BOOK.numeric, task.amount_column, settings
    )
    return model.predict(unlabelled_df, task.prediction_column).select(
        task.id_column, task.prediction_column
    )


def boosted_classifier(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = DEFAULT_BOOSTING,
) -> DataFrame:
    """Split the labelled transactions, fit boosted trees and score all three splits.

    ``auc_per_split.csv`` shows how well the model generalizes to unseen data.
    """
    evaluation = _run_fraud_study(spark, input_dir, settings)
    scored_df = evaluation.score()
    write_csv(
        auc_per_split(evaluation.steps(scored_df)),
        folder_or_scratch(spark, output_dir),
        "auc_per_split",
    )
    return scored_df.withColumnRenamed(PROBABILITY_COL, FRAUD.prediction_column)


def feature_importance(
    spark: SparkSession, input_dir: str, settings: BoostingSettings = DEFAULT_BOOSTING
) -> DataFrame:
    """Rank the boosted fraud model's features by mean absolute Shapley value on the test set."""
    return _run_fraud_study(spark, input_dir, settings).feature_importance()


def model_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = DEFAULT_BOOSTING,
) -> DataFrame:
    """Fit the fraud model once and report its summary, AUC per split, score thresholds and feature importance.

    The four sections are written as separate tables and returned as a single DataFrame of metrics.
    """
    with temporary_tables(spark):
        report = _run_fraud_study(spark, input_dir, settings).report()
    write_csvs(spark, folder_or_scratch(spark, output_dir), report._asdict())
    return report.figures()


def read_labelled_and_unlabelled(
    spark: SparkSession, input_dir: str, table: LabelledTable, *target_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate a table by id, fill missing numeric features with 0 and split it on whether all targets are non-null."""
    df = read_table(spark, input_dir, table.name).select(
        table.task.id_column, *table.numeric, *target_cols
    )
    cleaned_df = store(
        fill_missing(df.dropDuplicates([table.task.id_column]), table.numeric, number=0)
    )
    is_labelled = expr(
        " AND ".join(f"{target_col} IS NOT NULL" for target_col in target_cols)
    )
    return cleaned_df.filter(is_labelled), cleaned_df.filter(~is_labelled).drop(
        *target_cols
    )


def score_transactions(
    model: LinearModel, transactions_df: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return each transaction's ``passthrough_cols`` with its fraud probability and predicted class."""
    probability_col = FRAUD.prediction_column
    predicted_class = (
        predicts_positive(probability_col).cast("int").alias("predicted_class")
    )
    return model.predict(transactions_df, probability_col).select(
        *passthrough_cols, probability_col, predicted_class
    )


def _run_fraud_study(
    spark: SparkSession, input_dir: str, settings: BoostingSettings
) -> ModelEvaluation:
    table = FRAUD_EVENTS
    id_col = FRAUD.id_column
    label_col = FRAUD.label_column
    events_df = read_table(spark, input_dir, table.name).select(
        id_col, *table.numeric, *table.categorical, label_col
    )
    labelled_df = events_df.filter(isnotnull(label_col)).distinct()
    return ModelEvaluation.run(
        labelled_df, id_col, table.numeric, table.categorical, label_col, settings
    )
