"""Scoring the teams' submissions and ranking the teams."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    expr,
    isnotnull,
    rint,
    size,
    when,
)

from leadlight.operators import metrics
from leadlight.operators.ordering import with_global_row_number
from leadlight.operators.submissions import (
    SUBMISSION_KEY,
    is_task_in,
    filter_scorable_lines,
    task_property,
)
from leadlight.tasks import TASKS, Task

# Published metrics are rounded half to even: regression errors to 2 decimal places, the rest to 4.
METRIC_DECIMALS = 4
AMOUNT_METRIC_DECIMALS = {"rmse": 2, "mae": 2}


def keep_primary_metrics(tasks: Sequence[Task] = TASKS) -> list[Task]:
    """Restrict each task to its primary metric, which is all the composite needs and is cheaper to score."""
    return [replace(task, metrics=(task.primary_metric,)) for task in tasks]


def score_submissions(
    validation_df: DataFrame, joined_df: DataFrame, tasks: Sequence[Task] = TASKS
) -> DataFrame:
    """Add rounded metrics to the output of ``validate_submissions``; they are null unless the submission is valid.

    ``primary_value`` repeats the task's primary metric. ``joined_df`` is read several times, so it
    should be materialized.
    """
    metrics_df = _measure(filter_scorable_lines(joined_df), tasks)
    is_valid = size("errors") == 0

    def round_metric(name: str) -> Column:
        is_applicable = is_valid & is_task_in(
            [task for task in tasks if name in task.metrics]
        )
        return when(
            is_applicable,
            bround(name, AMOUNT_METRIC_DECIMALS.get(name, METRIC_DECIMALS)),
        ).alias(name)

    metric_names = dict.fromkeys(name for task in tasks for name in task.metrics)
    primary_value = coalesce(
        *[when(is_task_in([task]), col(task.primary_metric)) for task in tasks]
    )
    return (
        validation_df.join(metrics_df, SUBMISSION_KEY, "left")
        .select(
            *validation_df.columns,
            when(is_valid, col("pairs")).alias("pairs"),
            *map(round_metric, metric_names),
        )
        .withColumn("primary_value", primary_value)
    )


def get_task_scores(results_df: DataFrame, task: Task) -> DataFrame:
    """Return one task's metrics for every team that was scored on it."""
    return results_df.filter(is_task_in([task]) & isnotnull("pairs")).select(
        "team", "pairs", *task.metrics
    )


def get_task_statuses(results_df: DataFrame) -> DataFrame:
    """Return the status (missing, invalid or scored) and primary metric for every team and task."""
    status = (
        when(~col("submitted"), "missing")
        .when(size("errors") > 0, "invalid")
        .otherwise("scored")
    )
    return results_df.select(
        *SUBMISSION_KEY,
        status.alias("status"),
        size("errors").alias("error_count"),
        task_property("primary_metric").alias("primary_metric"),
        "primary_value",
    )


def rank_teams(results_df: DataFrame, display_tasks: Sequence[Task] = ()) -> DataFrame:
    """Return one row per team with its rank, composite score, valid task count and metrics for ``display_tasks``.

    The composite is the mean of the rounded primary metrics of the valid tasks, so skipping a task
    carries no penalty. Metrics are scaled to whole ten-thousandths to avoid floating-point error in the sum.
    """
    scale = 10.0**METRIC_DECIMALS
    team_scores_df = results_df.groupBy("team").agg(
        (rint(avg(rint(col("primary_value") * scale))) / scale).alias("composite"),
        count_if(size("errors") == 0).cast("int").alias("valid_tasks"),
        *[
            expr(
                f"max({name}) FILTER (WHERE task = '{task.name}') AS {task.prefix}_{name}"
            )
            for task in display_tasks
            for name in task.metrics
        ],
    )
    ranked_df = with_global_row_number(
        team_scores_df, [desc_nulls_last("composite"), "team"], "leaderboard_rank"
    )
    return ranked_df.select(
        col("leaderboard_rank").cast("int"), *team_scores_df.columns
    )


def _measure(lines_df: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Compute unrounded metrics per submission. Sort-based metrics run only for the tasks that need them."""
    is_predicted_positive = col("predicted_class") == 1
    metrics_df = lines_df.groupBy(*SUBMISSION_KEY).agg(
        count("*").alias("pairs"),
        F.sum("label").alias("positives"),
        metrics.f1(is_predicted_positive, "label").alias("f1"),
        metrics.binary_prediction_auc(is_predicted_positive, "label").alias("auc_roc"),
        *[
            agg.alias(name)
            for name, agg in metrics.regression_metric_aggs(
                "prediction", "amount"
            ).items()
        ],
    )

    if probability_tasks := [task for task in tasks if task.flag_column is None]:
        thresholds_df = metrics.compute_threshold_counts(
            lines_df.filter(is_task_in(probability_tasks)),
            "prediction",
            "label",
            SUBMISSION_KEY,
        )
        curve_metrics_df = metrics.compute_curve_metrics(
            thresholds_df, SUBMISSION_KEY
        ).select(
            *SUBMISSION_KEY,
            col("auc_roc").alias("curve_auc"),
            "auc_pr",
            col("recall_at_fpr").alias("recall_5fpr"),
        )
        auc_roc = when(is_task_in(probability_tasks), col("curve_auc")).otherwise(
            col("auc_roc")
        )
        metrics_df = metrics_df.join(
            curve_metrics_df, SUBMISSION_KEY, "left"
        ).withColumn("auc_roc", auc_roc)

    if ranking_tasks := [task for task in tasks if "map_1000" in task.metrics]:
        top_k_df = metrics.compute_top_k_stats(
            lines_df.filter(is_task_in(ranking_tasks)),
            "prediction",
            "label",
            "entity_id",
            SUBMISSION_KEY,
        )
        top_k_metrics = {
            f"prec_{k}": metrics.precision_at(k) for k in metrics.TOP_K_VALUES
        } | {"map_1000": metrics.map_at(1000)}
        metrics_df = metrics_df.join(top_k_df, SUBMISSION_KEY, "left").withColumns(
            top_k_metrics
        )
    return metrics_df
