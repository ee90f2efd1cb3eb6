"""Jobs that establish a baseline for each task by comparing simple models on its held-out outcomes.

Each also writes its comparison, with the positive rate, to ``<task>_benchmark.csv``. The held-out
outcomes are never used for training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlight.models.comparison import (
    Experiment,
    compare_rare_class_models,
    compare_regressors_and_classifiers,
    compare_rankers,
)
from leadlight.models.forests import DEFAULT_FOREST, ForestSettings
from leadlight.operators.features import (
    ADOPTED_COL,
    CUSTOMER_ID_COL,
    MODEL_FEATURES,
    split_train_eval,
)
from leadlight.plans.features import attach_labels
from leadlight.plans.risk_models import read_labelled_and_unlabelled
from leadlight.sources.scratch import folder_or_scratch, store, temporary_tables
from leadlight.sources.sinks import write_csv
from leadlight.sources.submissions import read_task_outcomes
from leadlight.tasks import (
    BUSINESS_CASHFLOW,
    FRAUD_EVENTS,
    LOAN_BOOK,
    RECOMMENDATION,
    LabelledTable,
    Task,
)


def benchmark_recommendation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Compare logistic regression and a random forest at ranking customers by likelihood of adoption."""
    outcomes_df = read_task_outcomes(spark, input_dir, RECOMMENDATION)
    with temporary_tables(spark):
        train_df, eval_df = split_train_eval(attach_labels(spark, input_dir))
        holdout_df = store(eval_df.join(outcomes_df, CUSTOMER_ID_COL))
        experiment = Experiment(
            train_df.withColumnRenamed(ADOPTED_COL, "label"),
            holdout_df,
            CUSTOMER_ID_COL,
            MODEL_FEATURES,
            forest,
        )
        return _write_comparison(
            compare_rankers(experiment), output_dir, RECOMMENDATION
        )


def benchmark_fraud(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Compare logistic regression and a random forest at detecting fraud in imbalanced data."""
    with temporary_tables(spark):
        experiment = _prepare_trial(spark, input_dir, FRAUD_EVENTS, forest)
        return _write_comparison(
            compare_rare_class_models(experiment), output_dir, FRAUD_EVENTS.task
        )


def benchmark_cashflow(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Compare linear models and random forests at predicting the size and occurrence of cash shortfalls."""
    with temporary_tables(spark):
        experiment = _prepare_trial(spark, input_dir, BUSINESS_CASHFLOW, forest)
        return _write_comparison(
            compare_regressors_and_classifiers(experiment),
            output_dir,
            BUSINESS_CASHFLOW.task,
        )


def benchmark_loan_default(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Compare linear models and random forests at predicting the timing and occurrence of loan defaults."""
    with temporary_tables(spark):
        experiment = _prepare_trial(spark, input_dir, LOAN_BOOK, forest)
        return _write_comparison(
            compare_regressors_and_classifiers(experiment), output_dir, LOAN_BOOK.task
        )


def _prepare_trial(
    spark: SparkSession, input_dir: str, table: LabelledTable, forest: ForestSettings
) -> Experiment:
    """Build an experiment that trains on fully labelled rows and evaluates on the other rows with an observed outcome."""
    task = table.task
    target_renames = {task.label_column: "label"} | (
        {task.amount_column: "amount"} if task.amount_column else {}
    )
    outcomes_df = (
        read_task_outcomes(spark, input_dir, task)
        .select(task.id_column, *target_renames.values())
        .dropna()
    )
    train_df, unlabelled_df = read_labelled_and_unlabelled(
        spark, input_dir, table, *target_renames
    )
    holdout_df = store(unlabelled_df.join(outcomes_df, task.id_column))
    return Experiment(
        train_df.withColumnsRenamed(target_renames),
        holdout_df,
        task.id_column,
        table.numeric,
        forest,
    )


def _write_comparison(
    comparison_df: DataFrame, output_dir: str | None, task: Task
) -> DataFrame:
    write_csv(
        comparison_df,
        folder_or_scratch(comparison_df.sparkSession, output_dir),
        f"{task.name}_benchmark",
    )
    return comparison_df.drop("positive_rate")
