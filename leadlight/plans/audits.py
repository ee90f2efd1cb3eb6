"""Data quality jobs that check the inputs before downstream use. Violations are reported but do not fail the job."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from leadlight.operators import audit, submissions
from leadlight.operators.cleaning import union_all
from leadlight.operators.features import BANK_TABLES, CUSTOMER_ID_COL
from leadlight.operators.submissions import NO_ANSWER_KEY_ERROR, SUBMISSION_KEY
from leadlight.session import run_concurrently
from leadlight.sources.scratch import folder_or_scratch, pin, store, temporary_tables
from leadlight.sources.sinks import write_csv, write_csvs, write_parquet
from leadlight.sources.submissions import read_listing, read_outcomes
from leadlight.sources.tables import read_table, read_tables
from leadlight.tasks import BUSINESS_CASHFLOW, FRAUD_EVENTS, LOAN_BOOK, RECOMMENDATION


def bank_data_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the raw bank rows that violate each rule of the data dictionary, and quarantine those rows.

    Writes ``<table>_quarantine.parquet``, where each row lists its violations, and ``bank_data_audit.csv``.
    """
    tables = dict(zip(BANK_TABLES, read_tables(spark, input_dir, *BANK_TABLES)))
    output_dir = folder_or_scratch(spark, output_dir)

    def audit_table(
        customer_ids_df: DataFrame, name: str, rules: list[audit.Rule]
    ) -> DataFrame:
        violations_df = audit.find_violations(tables[name], rules, customer_ids_df)
        violations_df = write_parquet(violations_df, output_dir, f"{name}_quarantine")
        return audit.count_violations(
            violations_df, rules, tables[name].count()
        ).select(lit(name).alias("table_name"), "*")

    with temporary_tables(spark):
        known_ids_df = store(
            tables["bank_customers"].select(CUSTOMER_ID_COL).distinct()
        )
        count_dfs = run_concurrently(
            spark,
            *[
                partial(audit_table, known_ids_df, *item)
                for item in audit.build_bank_rules().items()
            ],
        )
    report_df = pin(union_all(count_dfs).orderBy("table_name", "column_name", "rule"))
    write_csv(report_df, output_dir, "bank_data_audit")
    return report_df


def answer_key_check(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    submissions_dir: str | None = None,
    outcomes_dir: str | None = None,
) -> DataFrame:
    """Check that every task has a usable answer key which covers exactly the ids to be predicted.

    Submissions and answer keys are read from ``input_dir`` unless other directories are given. Writes
    ``answer_key_check.csv``, and ``answer_key_errors.csv`` with each submission blocked by a missing answer key.
    """
    labels_df, eval_ids_df = read_tables(spark, input_dir, "train_labels", "eval_ids")
    split_sources = [
        (RECOMMENDATION, labels_df, lit(True)),
        (RECOMMENDATION, eval_ids_df, lit(False)),
    ]
    for table in (FRAUD_EVENTS, BUSINESS_CASHFLOW, LOAN_BOOK):
        split_sources.append(
            (
                table.task,
                read_table(spark, input_dir, table.name),
                isnotnull(table.task.label_column),
            )
        )
    splits_df = union_all(
        df.select(lit(task.name), task.id_column, is_train).toDF(
            "task", "entity_id", "trains"
        )
        for task, df, is_train in split_sources
    )
    submitted_df = submissions.list_submitted_files(
        read_listing(spark, submissions_dir or input_dir)
    )
    outcomes_df = read_outcomes(spark, outcomes_dir or input_dir, required=False)
    report_df = pin(audit.check_answer_keys(outcomes_df, splits_df, submitted_df))

    tasks_without_key = [
        row.task for row in report_df.collect() if row.status == NO_ANSWER_KEY_ERROR
    ]
    blocked_df = submitted_df.filter(col("task").isin(tasks_without_key)).select(
        *SUBMISSION_KEY, lit(NO_ANSWER_KEY_ERROR).alias("message")
    )
    outputs = {
        "answer_key_check": report_df.orderBy("task"),
        "answer_key_errors": blocked_df.orderBy(*SUBMISSION_KEY),
    }
    write_csvs(spark, folder_or_scratch(spark, output_dir), outputs)
    return report_df
