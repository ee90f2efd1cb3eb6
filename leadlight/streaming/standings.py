"""A streaming job that incrementally updates the team leaderboard as submission lines arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    bround,
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    isnull,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from leadlight.operators import metrics, standings, submissions
from leadlight.operators.joins import join_summary
from leadlight.operators.submissions import SUBMISSION_KEY, is_task_in, task_property
from leadlight.session import run_concurrently
from leadlight.sources import files
from leadlight.sources.scratch import folder_or_scratch, store, temporary_tables
from leadlight.sources.submissions import (
    Uploads,
    read_outcomes,
    find_tasks_without_answer_key,
)
from leadlight.sources.tables import read_table
from leadlight.streaming.feeds import (
    DEFAULT_BATCHES,
    run_available_now,
    read_table_stream,
)
from leadlight.streaming.maintained import MaintainedTable
from leadlight.tasks import TASKS

_NUM_SHARDS = 16
_COUNT_COLUMNS = (
    "missing_prediction",
    "unreadable_prediction",
    "missing_flag",
    "unreadable_flag",
    "covered",
)
_TOTALS_COLUMNS = (*SUBMISSION_KEY, *_COUNT_COLUMNS, *metrics.ERROR_STAT_COLUMNS)
_PROBABILITY_TASKS = [task for task in TASKS if task.flag_column is None]


def stream_leaderboard(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Process the lines that arrived since the last run with this ``state_dir`` and return the standings.

    Raw lines are not retained. Each batch is reduced to mergeable state: invalid-value counts and error
    sums per submission, newly covered required IDs, and label counts per score. The last two are sharded
    by submission. A batch reads covered IDs only for the submissions it updates that are still
    incomplete, and score counts only for those it updates that are valid. It then overwrites the
    ``standings`` and ``errors`` tables. The file listing and the outcomes must not change for the
    lifetime of the state directory.
    """
    state_dir = folder_or_scratch(spark, state_dir)
    state = _LeaderboardState(spark, input_dir, state_dir)
    lines_df = read_table_stream(
        spark, input_dir, "submission_lines", state_dir, batches
    )
    run_available_now(
        state_dir,
        standings=lines_df.writeStream.foreachBatch(
            temporary_tables(spark)(state.take_in)
        ),
    )
    return state.standings()


class _LeaderboardState:
    """The static inputs and state tables of the leaderboard stream."""

    def __init__(self, spark: SparkSession, input_dir: str, state_dir: str):
        def make_table(
            name: str, *fields: str, shard: Column | None = None
        ) -> MaintainedTable:
            schema = StructType.fromDDL(", ".join(fields))
            return MaintainedTable(
                spark, files.child(state_dir, name), schema, shard=shard
            )

        self._spark = spark
        self._listing = read_table(spark, input_dir, "submission_files")
        self._outcomes = read_outcomes(spark, input_dir)
        self._unkeyed = find_tasks_without_answer_key(spark, input_dir)
        self._required = store(submissions.count_required_ids(self._outcomes))
        key_ddl = "team string, task string"
        totals_ddl = [
            *(f"{name} long" for name in _COUNT_COLUMNS),
            *(f"{name} double" for name in metrics.ERROR_STAT_COLUMNS),
        ]
        self._results = make_table(
            "tallies",
            key_ddl,
            *totals_ddl,
            "errors array<string>, primary_value double",
        )
        self._ids = make_table(
            "covered_ids", key_ddl, "entity_id string", shard=_shard_id()
        )
        self._scores = make_table(
            "score_counts",
            key_ddl,
            "threshold double, pos long, neg long",
            shard=_shard_id(),
        )
        self._board = make_table(
            "standings",
            "leaderboard_rank int, team string, composite double, valid_tasks int",
        )
        self._errors = make_table("errors", key_ddl, "message string")

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch of lines into the state, and publish the standings and errors."""
        joined_df = store(
            submissions.join_lines_to_outcomes(
                Uploads(self._listing, batch_df), self._outcomes
            ).drop("line_no")
        )
        previous_df = self._results.read(batch_id)
        label_counts_df = metrics.count_labels_by_score(
            joined_df.filter(is_task_in(_PROBABILITY_TASKS)),
            "prediction",
            "label",
            SUBMISSION_KEY,
        )
        validation_df, _ = run_concurrently(
            self._spark,
            lambda: store(self._judge(self._tally(joined_df, previous_df, batch_id))),
            lambda: self._scores.append(label_counts_df, batch_id),
        )
        results_df = self._results.replace(
            self._measure(validation_df, batch_id), batch_id
        )
        run_concurrently(
            self._spark,
            lambda: self._board.replace(standings.rank_teams(results_df), batch_id),
            lambda: self._errors.replace(
                submissions.explode_errors(results_df), batch_id
            ),
        )

    def standings(self) -> DataFrame:
        """Return the stored standings. Before the first batch, derive them from the file listing alone."""
        standings_df = self._board.read()
        return (
            standings.rank_teams(self._judge(self._results.read().drop("errors")))
            if standings_df.isEmpty()
            else standings_df
        )

    def _tally(
        self, joined_df: DataFrame, previous_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return each submission's updated totals, its previous metric, and a ``touched`` flag if it is in the batch."""
        batch_aggs = submissions.invalid_value_aggs() | metrics.error_stat_aggs(
            "prediction", "amount"
        )
        batch_totals_df = store(
            joined_df.groupBy(*SUBMISSION_KEY).agg(
                *[expr.alias(name) for name, expr in batch_aggs.items()]
            )
        )
        complete_df = previous_df.join(broadcast(self._required), "task").filter(
            "covered = required"
        )
        incomplete_df = batch_totals_df.join(
            complete_df, SUBMISSION_KEY, "anti"
        ).select(*SUBMISSION_KEY)
        seen_ids_df = self._ids.read(batch_id, _collect_shard_ids(incomplete_df))
        batch_ids_df = join_summary(
            joined_df.filter(isnotnull("label")), incomplete_df, SUBMISSION_KEY, "semi"
        ).select(*seen_ids_df.columns)
        new_ids_df = store(
            batch_ids_df.distinct().join(
                seen_ids_df.withColumn("seen", lit(True)), seen_ids_df.columns, "left"
            )
        )
        new_ids_df = new_ids_df.filter(isnull("seen"))
        self._ids.append(new_ids_df, batch_id)

        coverage_df = new_ids_df.groupBy(*SUBMISSION_KEY).agg(
            count("*").alias("covered")
        )
        delta_df = batch_totals_df.join(coverage_df, SUBMISSION_KEY, "left").withColumn(
            "touched", lit(True)
        )
        merge_aggs = {
            name: F.sum(name) for name in _COUNT_COLUMNS
        } | metrics.merge_error_stat_aggs()
        merge_aggs |= {name: F.max(name) for name in ("primary_value", "touched")}
        combined_df = previous_df.select(*_TOTALS_COLUMNS, "primary_value").unionByName(
            delta_df, allowMissingColumns=True
        )
        return combined_df.groupBy(*SUBMISSION_KEY).agg(
            *[expr.alias(name) for name, expr in merge_aggs.items()]
        )

    def _judge(self, totals_df: DataFrame) -> DataFrame:
        return submissions.build_validation_results(
            self._listing, totals_df, self._required, unkeyed=self._unkeyed
        )

    def _measure(self, validation_df: DataFrame, batch_id: int) -> DataFrame:
        """Recompute the primary metric for the submissions updated by this batch."""
        is_valid, metric_exprs = size("errors") == 0, {
            "r2": metrics.r2_from_error_stats()
        }
        to_rescore_df = validation_df.filter(
            col("touched") & is_valid & is_task_in(_PROBABILITY_TASKS)
        ).select(*SUBMISSION_KEY)
        if shards := _collect_shard_ids(to_rescore_df):
            partial_counts_df = join_summary(
                self._scores.read(batch_id + 1, shards),
                to_rescore_df,
                SUBMISSION_KEY,
                "semi",
            )
            counts_df = partial_counts_df.groupBy(*SUBMISSION_KEY, "threshold").agg(
                F.sum("pos").alias("pos"), F.sum("neg").alias("neg")
            )
            curve_metrics_df = metrics.compute_curve_metrics(
                metrics.accumulate_label_counts(counts_df, SUBMISSION_KEY),
                SUBMISSION_KEY,
            )
            validation_df = validation_df.join(curve_metrics_df, SUBMISSION_KEY, "left")
            metric_exprs |= {name: col(name) for name in ("auc_roc", "auc_pr")}
        primary_value = coalesce(
            *[
                when(task_property("primary_metric") == name, expr)
                for name, expr in metric_exprs.items()
            ]
        )
        updated_value = when(is_valid, bround(primary_value, standings.METRIC_DECIMALS))
        return validation_df.withColumn(
            "primary_value",
            when(col("touched"), updated_value).otherwise(col("primary_value")),
        )


def _shard_id() -> Column:
    return pmod(xxhash64(*SUBMISSION_KEY), lit(_NUM_SHARDS))


def _collect_shard_ids(submissions_df: DataFrame) -> list[int]:
    return submissions_df.agg(collect_set(_shard_id())).first()[0]
