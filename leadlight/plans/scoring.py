"""Jobs that validate and score the teams' prediction files.

``submissions_dir`` is either a ``<team>/<task>.csv`` tree or a directory holding the same data in the
``submission_files`` and ``submission_lines`` tables. Observed outcomes are read from ``outcomes_dir``,
which defaults to ``submissions_dir``. When outcomes are stored as one file per task and a task's file
is missing, every submission for that task gets the error 'no answer key'.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from leadlight.operators import metrics, standings, submissions
from leadlight.operators.submissions import SUBMISSION_KEY
from leadlight.sources.scratch import folder_or_scratch, pin, store, temporary_tables
from leadlight.sources.sinks import write_csv, write_csvs
from leadlight.sources.submissions import (
    read_outcomes,
    read_uploads,
    find_tasks_without_answer_key,
)
from leadlight.tasks import CASHFLOW, FRAUD, LOAN_DEFAULT, RECOMMENDATION, TASKS, Task


class _ScoringInputs(NamedTuple):
    """Inputs for scoring a set of tasks: the file listing, parsed lines joined to outcomes, and all outcomes."""

    listing: DataFrame
    paired: DataFrame
    outcomes: DataFrame
    tasks: Sequence[Task]
    unkeyed: Sequence[Task]

    def stored(self, *drop_cols: str) -> _ScoringInputs:
        """Materialize the parsed and joined lines, without ``drop_cols``, so repeated reads don't recompute them."""
        return self._replace(paired=store(self.paired.drop(*drop_cols)))

    def verdicts(self) -> DataFrame:
        """Return the validation errors for each team and task."""
        return submissions.validate_submissions(
            self.listing, self.paired, self.outcomes, self.tasks, self.unkeyed
        )

    def results(self) -> DataFrame:
        """Return the validation errors and metrics for each team and task."""
        inputs = self.stored("line_no")
        return standings.score_submissions(inputs.verdicts(), inputs.paired, self.tasks)


def leaderboard(
    spark: SparkSession,
    submissions_dir: str,
    output_dir: str | None = None,
    outcomes_dir: str | None = None,
) -> DataFrame:
    """Validate and score every team's files and rank the teams by their composite score.

    Writes ``leaderboard.csv`` in rank order and ``submission_errors.csv``. An invalid file affects only
    that team's result for that task.
    """
    inputs = _read_scoring_inputs(spark, submissions_dir, outcomes_dir)
    if submissions.list_teams(inputs.listing).isEmpty():
        raise ValueError(
            f"no team folders in {submissions_dir}; the layout is <team>/<task>.csv"
        )
    with temporary_tables(spark):
        results_df = pin(inputs.results())
    leaderboard_df = standings.rank_teams(results_df, TASKS).drop("valid_tasks")
    reports = {
        "leaderboard": leaderboard_df.orderBy("leaderboard_rank"),
        "submission_errors": _get_sorted_errors(results_df),
    }
    write_csvs(spark, folder_or_scratch(spark, output_dir), reports)
    return leaderboard_df


def submission_scan(spark: SparkSession, submissions_dir: str) -> DataFrame:
    """Parse all teams' prediction lines into one typed DataFrame, using each file's own header."""
    return submissions.parse_lines(read_uploads(spark, submissions_dir)).drop(
        "has_prediction", "has_flag"
    )


def submission_errors(
    spark: SparkSession,
    submissions_dir: str,
    output_dir: str | None = None,
    outcomes_dir: str | None = None,
) -> DataFrame:
    """What is wrong with each team's file for each task; also written to ``submission_errors.csv``."""
    validation_df = pin(
        _read_scoring_inputs(spark, submissions_dir, outcomes_dir).verdicts()
    )
    write_csv(
        _get_sorted_errors(validation_df),
        folder_or_scratch(spark, output_dir),
        "submission_errors",
    )
    return submissions.explode_errors(validation_df)


def missing_ids(
    spark: SparkSession, submissions_dir: str, outcomes_dir: str | None = None
) -> DataFrame:
    """Return the required ids that are missing from each team's files."""
    inputs = _read_scoring_inputs(spark, submissions_dir, outcomes_dir)
    return submissions.find_missing_ids(inputs.listing, inputs.paired, inputs.outcomes)


def submission_format_audit(
    spark: SparkSession, submissions_dir: str, outcomes_dir: str | None = None
) -> DataFrame:
    """Count issues that don't fail validation: null, extra and duplicate ids, and probabilities outside [0, 1]."""
    uploads = read_uploads(spark, submissions_dir)
    outcomes_df = read_outcomes(spark, outcomes_dir or submissions_dir)

    def parse_sample(fraction: float) -> DataFrame:
        return submissions.parse_lines(
            uploads._replace(lines=uploads.lines.sample(fraction))
        )

    return submissions.audit_format(
        uploads.files, submissions.parse_lines(uploads), outcomes_df, parse_sample
    )


def align_predictions(
    spark: SparkSession,
    submissions_dir: str,
    outcomes_dir: str | None = None,
    tasks: Sequence[Task] = TASKS,
) -> DataFrame:
    """Return the predictions of valid submissions joined to their observed outcomes, with the predicted class."""
    inputs = _read_scoring_inputs(spark, submissions_dir, outcomes_dir, tasks).stored()
    aligned_df = submissions.filter_valid_submissions(
        submissions.filter_scorable_lines(inputs.paired), inputs.verdicts()
    )
    return aligned_df.select(
        "line_no",
        *SUBMISSION_KEY,
        "entity_id",
        "prediction",
        "predicted_class",
        "label",
        "amount",
    )


def score_recommendation(
    spark: SparkSession, submissions_dir: str, outcomes_dir: str | None = None
) -> DataFrame:
    """Compute AUC-ROC, precision@k at three cutoffs and mean average precision for each valid recommendation submission."""
    return _score_task(spark, submissions_dir, outcomes_dir, RECOMMENDATION)


def score_fraud(
    spark: SparkSession, submissions_dir: str, outcomes_dir: str | None = None
) -> DataFrame:
    """Compute AUC-PR, F1 and recall at a 5% false positive rate for each valid fraud submission."""
    return _score_task(spark, submissions_dir, outcomes_dir, FRAUD)


def score_cashflow(
    spark: SparkSession, submissions_dir: str, outcomes_dir: str | None = None
) -> DataFrame:
    """Compute regression metrics on shortfall amounts, and AUC-ROC and F1 on flags, for each valid submission."""
    return _score_task(spark, submissions_dir, outcomes_dir, CASHFLOW)


def score_loan_default(
    spark: SparkSession, submissions_dir: str, outcomes_dir: str | None = None
) -> DataFrame:
    """Compute regression metrics on days to default, and AUC-ROC and F1 on flags, for each valid submission."""
    return _score_task(spark, submissions_dir, outcomes_dir, LOAN_DEFAULT)


def score_teams(
    spark: SparkSession, submissions_dir: str, outcomes_dir: str | None = None
) -> DataFrame:
    """Return the scoring status and primary metric for each team and task."""
    inputs = _read_scoring_inputs(
        spark, submissions_dir, outcomes_dir, standings.keep_primary_metrics()
    )
    return standings.get_task_statuses(inputs.results())


def approx_auc_roc(
    spark: SparkSession,
    submissions_dir: str,
    outcomes_dir: str | None = None,
    max_error: float = 0.002,
) -> DataFrame:
    """Approximate AUC-ROC to within ``max_error`` for each valid recommendation and fraud submission."""
    aligned_df = align_predictions(
        spark, submissions_dir, outcomes_dir, (RECOMMENDATION, FRAUD)
    )
    return metrics.approx_auc(
        aligned_df, "prediction", "label", SUBMISSION_KEY, max_error
    )


def _read_scoring_inputs(
    spark: SparkSession,
    submissions_dir: str,
    outcomes_dir: str | None,
    tasks: Sequence[Task] = TASKS,
) -> _ScoringInputs:
    uploads = read_uploads(spark, submissions_dir)
    outcomes_dir = outcomes_dir or submissions_dir
    outcomes_df = read_outcomes(spark, outcomes_dir).filter(
        submissions.is_task_in(tasks)
    )
    joined_df = submissions.join_lines_to_outcomes(uploads, outcomes_df, tasks)
    return _ScoringInputs(
        uploads.files,
        joined_df,
        outcomes_df,
        tasks,
        find_tasks_without_answer_key(spark, outcomes_dir),
    )


def _score_task(
    spark: SparkSession, submissions_dir: str, outcomes_dir: str | None, task: Task
) -> DataFrame:
    return standings.get_task_scores(
        _read_scoring_inputs(spark, submissions_dir, outcomes_dir, [task]).results(),
        task,
    )


def _get_sorted_errors(validation_df: DataFrame) -> DataFrame:
    return submissions.explode_errors(validation_df).orderBy(*SUBMISSION_KEY, "message")
