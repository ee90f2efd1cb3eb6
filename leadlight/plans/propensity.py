"""Jobs that train product adoption propensity models on the raw bank tables and score the campaign customers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif

from leadlight.models.boosting import DEFAULT_BOOSTING, BoostingSettings, fit_boosted
from leadlight.models.forests import (
    DEFAULT_FOREST,
    ForestSettings,
    fit_forest_classifier,
)
from leadlight.models.linear import LinearModel, fit_logistic
from leadlight.models.training import predicts_positive
from leadlight.operators import features, metrics
from leadlight.operators.campaign import RANK_COL, SCORE_COL, with_profiles
from leadlight.operators.features import (
    ADOPTED_COL,
    BANK_TABLES,
    CUSTOMER_ID_COL,
    DEFAULT_AS_OF,
    MODEL_FEATURES,
    BankTables,
)
from leadlight.plans import profiling
from leadlight.plans.campaign import rank_and_export
from leadlight.plans.features import attach_labels
from leadlight.session import run_concurrently
from leadlight.sources.scratch import folder_or_scratch, store, temporary_tables
from leadlight.sources.sinks import write_csv, write_csvs
from leadlight.sources.submissions import read_task_outcomes
from leadlight.sources.tables import read_table, read_tables, require_tables
from leadlight.tasks import RECOMMENDATION

MASTER_CATEGORICAL_COLUMNS = ("state", "age_bucket")


def propensity_baseline(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw tables, build features, fit a logistic regression and score the campaign customers.

    Writes ``submission.csv`` and ``metrics.csv``, which evaluates the model on the training set and
    against the observed outcomes. The outcomes are used only for evaluation. ``dataset_summary.csv``
    and ``null_counts.csv`` profile the input data.
    """
    require_tables(spark, input_dir, *BANK_TABLES, "train_labels", "eval_ids")
    outcomes_df = read_task_outcomes(spark, input_dir, RECOMMENDATION)
    output_dir = folder_or_scratch(spark, output_dir)

    def train_and_evaluate() -> DataFrame:
        train_df, eval_df = features.split_train_eval(attach_labels(spark, input_dir))
        model = fit_logistic(train_df, MODEL_FEATURES, ADOPTED_COL)
        submission_df = model.predict(eval_df, SCORE_COL).select(
            CUSTOMER_ID_COL, SCORE_COL
        )
        metrics_df = _measure(
            model, train_df, submission_df.join(outcomes_df, CUSTOMER_ID_COL)
        )
        write_csvs(
            spark, output_dir, {"submission": submission_df, "metrics": metrics_df}
        )
        return submission_df

    def write_input_profile() -> None:
        write_csv(
            profiling.dataset_summary(spark, input_dir, orphan_share=True),
            output_dir,
            "dataset_summary",
        )
        write_csv(profiling.null_counts(spark, input_dir), output_dir, "null_counts")

    return run_concurrently(spark, train_and_evaluate, write_input_profile)[0]


def propensity_coefficients(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the baseline model's coefficients: the change in adoption log-odds per standard deviation of each feature."""
    *bank_dfs, labels_df = read_tables(spark, input_dir, *BANK_TABLES, "train_labels")
    with temporary_tables(spark):
        return fit_logistic(
            features.build_model_dataset(BankTables(*bank_dfs), labels_df),
            MODEL_FEATURES,
            ADOPTED_COL,
        ).to_table(spark)


def baseline_campaign_ranking(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the campaign customers by a freshly fitted baseline model; ``submission.csv`` is in rank order."""
    train_df, eval_df = features.split_train_eval(attach_labels(spark, input_dir))
    scored_df = fit_logistic(train_df, MODEL_FEATURES, ADOPTED_COL).predict(
        eval_df, SCORE_COL
    )
    num_products = nullif(col("num_products").cast("long"), lit(0)).alias(
        "num_products"
    )
    ranked_df = rank_and_export(
        scored_df.select(CUSTOMER_ID_COL, SCORE_COL, num_products), output_dir
    )
    enriched_df = with_profiles(
        ranked_df, read_table(spark, input_dir, "bank_customers")
    )
    return enriched_df.select(
        RANK_COL, CUSTOMER_ID_COL, SCORE_COL, "state", "high_value", "num_products"
    )


def forest_classifier(
    spark: SparkSession, input_dir: str, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Predict each campaign customer's adoption probability and class with a random forest on the 15 baseline features."""
    train_df, eval_df = features.split_train_eval(attach_labels(spark, input_dir))
    scored_df = fit_forest_classifier(
        train_df, CUSTOMER_ID_COL, MODEL_FEATURES, ADOPTED_COL, settings
    ).predict(eval_df, SCORE_COL)
    return scored_df.select(
        CUSTOMER_ID_COL,
        SCORE_COL,
        predicts_positive(SCORE_COL).cast("int").alias("predicted_class"),
    )


def boosted_propensity(
    spark: SparkSession,
    input_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    settings: BoostingSettings = DEFAULT_BOOSTING,
) -> DataFrame:
    """Predict each campaign customer's adoption probability with boosted trees on all 41 customer features."""
    *bank_dfs, labels_df, eval_ids_df = read_tables(
        spark, input_dir, *BANK_TABLES, "train_labels", "eval_ids"
    )
    master_df = features.build_customer_master(BankTables(*bank_dfs), labels_df, as_of)
    numeric_cols = master_df.drop(CUSTOMER_ID_COL, *MASTER_CATEGORICAL_COLUMNS).columns
    train_df, eval_df = features.split_train_eval(
        store(features.attach_labels(master_df, labels_df, eval_ids_df))
    )
    model = fit_boosted(
        train_df,
        CUSTOMER_ID_COL,
        numeric_cols,
        MASTER_CATEGORICAL_COLUMNS,
        ADOPTED_COL,
        settings=settings,
    )
    return model.predict(eval_df, SCORE_COL).select(CUSTOMER_ID_COL, SCORE_COL)


def _measure(
    model: LinearModel, train_df: DataFrame, holdout_df: DataFrame
) -> DataFrame:
    """Compute AUC-ROC and precision@k on the training set and on the scored holdout rows that have an outcome."""
    train_scores_df = model.predict(train_df, SCORE_COL).select(
        "split", CUSTOMER_ID_COL, SCORE_COL, col(ADOPTED_COL).alias("label")
    )
    scores_df = store(
        train_scores_df.union(
            holdout_df.select(lit("eval"), CUSTOMER_ID_COL, SCORE_COL, "label")
        )
    )
    group_cols = ["split"]
    curve_metrics_df = metrics.compute_curve_metrics(
        metrics.compute_threshold_counts(scores_df, SCORE_COL, "label", group_cols),
        group_cols,
    )
    metrics_df = metrics.join_group_metrics(
        group_cols,
        curve_metrics_df,
        metrics.compute_top_k_stats(
            scores_df, SCORE_COL, "label", CUSTOMER_ID_COL, group_cols
        ),
    )
    precision_cols = [
        metrics.precision_at(k).alias(f"prec_{k}") for k in metrics.TOP_K_VALUES
    ]
    return metrics_df.select(
        "split",
        col("pairs").alias("customers"),
        "positives",
        "auc_roc",
        *precision_cols,
    )
