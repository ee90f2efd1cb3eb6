"""Jobs that evaluate the delivered campaign scores against observed customer outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from leadlight.functions.columns import stack_rows
from leadlight.operators import metrics
from leadlight.operators.campaign import SCORE_COL, with_profiles
from leadlight.operators.features import CUSTOMER_ID_COL
from leadlight.operators.joins import join_lookup
from leadlight.sources.scratch import store
from leadlight.sources.submissions import read_task_outcomes
from leadlight.sources.tables import read_table
from leadlight.tasks import RECOMMENDATION


def roc_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact ROC curve of the campaign scores, dropping intermediate collinear points."""
    return metrics.roc_curve(_load_threshold_counts(spark, input_dir))


def pr_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact precision and recall of the campaign scores at every threshold."""
    return metrics.pr_curve(_load_threshold_counts(spark, input_dir))


def threshold_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the score threshold and recall at false positive rates from 1% to 10%."""
    return metrics.build_threshold_table(_load_threshold_counts(spark, input_dir))


def ranking_metrics_at_k(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute hits, precision, MAP and average precision at k = 100, 500 and 1,000."""
    labelled_scores = _read_scores_with_outcomes(spark, input_dir)
    top_k_stats = metrics.compute_top_k_stats(
        labelled_scores, SCORE_COL, "label", CUSTOMER_ID_COL
    ).withColumn("positives", labelled_scores.agg(F.sum("label")).scalar())
    metric_rows = [
        {
            "k": k,
            "hits": col(f"hits_{k}"),
            "precision_at_k": metrics.precision_at(k),
            "map_at_k": metrics.map_at(k),
            "average_precision_at_k": metrics.average_precision_at(k),
        }
        for k in metrics.TOP_K_VALUES
    ]
    return top_k_stats.select(stack_rows(metric_rows))


def campaign_score_metrics(
    spark: SparkSession, input_dir: str, cutoff: float = 0.5
) -> DataFrame:
    """Compute AUC-ROC, AUC-PR, recall at 5% FPR and F1 at ``cutoff`` for the campaign scores, as a single row."""
    labelled_scores = _read_scores_with_outcomes(spark, input_dir)
    curve_metrics = metrics.compute_curve_metrics(
        metrics.compute_threshold_counts(labelled_scores, SCORE_COL, "label")
    )
    f1 = labelled_scores.agg(metrics.f1(col(SCORE_COL) >= cutoff, "label"))
    return curve_metrics.withColumnRenamed("recall_at_fpr", "recall_5fpr").withColumn(
        "f1", f1.scalar()
    )


def campaign_quality_by_state(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute AUC-ROC and precision at 100 per state, to identify where the scores underperform."""
    customers = read_table(spark, input_dir, "bank_customers")
    enriched = with_profiles(
        store(_read_scores_with_outcomes(spark, input_dir).drop("amount")), customers
    )
    labelled_scores = store(
        enriched.select("state", CUSTOMER_ID_COL, SCORE_COL, "label")
    )
    group_cols = ["state"]
    curve_metrics = metrics.compute_curve_metrics(
        metrics.compute_threshold_counts(
            labelled_scores, SCORE_COL, "label", group_cols
        ),
        group_cols,
    )
    top_k_stats = metrics.compute_top_k_stats(
        labelled_scores, SCORE_COL, "label", CUSTOMER_ID_COL, group_cols, depths=[100]
    )
    return metrics.join_group_metrics(group_cols, curve_metrics, top_k_stats).select(
        "state",
        "pairs",
        "positives",
        "auc_roc",
        metrics.precision_at(100).alias("prec_100"),
    )


def _read_scores_with_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    scores = read_table(spark, input_dir, "campaign_scores").dropna()
    return join_lookup(
        scores,
        read_task_outcomes(spark, input_dir, RECOMMENDATION),
        CUSTOMER_ID_COL,
        "inner",
    )


def _load_threshold_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    return metrics.compute_threshold_counts(
        _read_scores_with_outcomes(spark, input_dir), SCORE_COL, "label"
    )
