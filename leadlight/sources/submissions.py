"""Read team uploads and the observed outcomes they are scored against."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    substring_index,
)
from pyspark.sql.types import StructType

from leadlight.sources import files
from leadlight.sources.csv_files import HEADER_READER_THREADS, decode_path, read_csv
from leadlight.sources.literals import create_literal_df
from leadlight.sources.schemas import SCHEMAS
from leadlight.sources.scratch import store
from leadlight.sources.tables import find_table, read_table, read_tables
from leadlight.tasks import RECOMMENDATION, TASKS, Task


class Uploads(NamedTuple):
    """An upload directory as two DataFrames: the file listing with headers, and the data lines."""

    files: DataFrame
    lines: DataFrame


def read_uploads(spark: SparkSession, folder: str) -> Uploads:
    """Read the ``submission_files`` and ``submission_lines`` tables, falling back to a ``<team>/<task>.csv`` tree."""
    if find_table(spark, folder, "submission_files"):
        return Uploads(
            *read_tables(spark, folder, "submission_files", "submission_lines")
        )
    return read_upload_tree(spark, folder)


def read_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``files`` DataFrame of ``read_uploads``, reading only the header lines."""
    if find_table(spark, folder, "submission_files"):
        return read_table(spark, folder, "submission_files")
    return create_literal_df(
        spark,
        list(_list_upload_tree(spark, folder).items()),
        SCHEMAS["submission_files"],
    )


def read_upload_tree(spark: SparkSession, folder: str) -> Uploads:
    """Read a ``<team>/<task>.csv`` directory tree as plain text, splitting large files across Spark tasks.

    A file with an unreadable header is listed with a null header and no lines, so only that file is invalid.
    """
    headers = _list_upload_tree(spark, folder)
    lines_df = create_literal_df(spark, [], SCHEMAS["submission_lines"])
    if paths := [
        files.child(folder, name)
        for name, header in headers.items()
        if header is not None
    ]:
        relative_path = decode_path(substring_index("_metadata.file_path", "/", -2))
        raw_df = files.scan_files(
            spark,
            paths,
            lambda reader, file_paths: reader.text(file_paths).select(
                relative_path, "value"
            ),
        )
        numbered_df = store(
            raw_df.select(monotonically_increasing_id(), "*").toDF(*lines_df.columns)
        )
        # The header line numbers are safe to broadcast: one row per file.
        non_blank_df = numbered_df.filter(col("line_text").rlike(r"\S"))
        header_lines_df = broadcast(
            non_blank_df.groupBy("file_path").agg(F.min("line_no").alias("header_no"))
        )
        lines_df = (
            numbered_df.join(header_lines_df, "file_path")
            .filter("line_no > header_no")
            .select(*lines_df.columns)
        )
    return Uploads(
        create_literal_df(spark, list(headers.items()), SCHEMAS["submission_files"]),
        lines_df,
    )


def read_outcomes(
    spark: SparkSession, folder: str, *, required: bool = True
) -> DataFrame:
    """Read ``holdout_labels``, or else put it together from the ``<task>/answer_key.csv`` files.

    An ``answer_key.csv`` directly in the folder, as in a generated bank, is the recommendation task's.
    A key file with a missing or unreadable id or label stops the job, as does a folder without any
    outcomes if they are ``required``.
    """
    key_paths = _find_answer_key_files(spark, folder)
    if key_paths is None or (required and not key_paths):
        return read_table(spark, folder, "holdout_labels")
    answer_key_dfs = [
        _read_answer_key(spark, path, task) for task, path in key_paths.items()
    ]
    return reduce(
        DataFrame.unionByName,
        answer_key_dfs,
        create_literal_df(spark, [], SCHEMAS["holdout_labels"]),
    )


def find_tasks_without_answer_key(spark: SparkSession, folder: str) -> list[Task]:
    """Return the tasks that have no answer key file, or an empty list if ``holdout_labels`` exists."""
    key_paths = _find_answer_key_files(spark, folder)
    return (
        [] if key_paths is None else [task for task in TASKS if task not in key_paths]
    )


def read_task_outcomes(spark: SparkSession, folder: str, task: Task) -> DataFrame:
    """Read one task's observed ``label`` and ``amount``, keyed by the task's ID column."""
    if task in find_tasks_without_answer_key(spark, folder):
        raise FileNotFoundError(
            f"{folder} has neither holdout_labels nor an answer key for {task.name}"
        )
    outcomes_df = read_outcomes(spark, folder).filter(col("task") == task.name)
    return outcomes_df.select(col("entity_id").alias(task.id_column), "label", "amount")


def _list_upload_tree(spark: SparkSession, folder: str) -> dict[str, str | None]:
    """Map the relative path of each team directory and task file to its header (None for directories)."""
    if not files.is_folder(spark, folder):
        raise FileNotFoundError(f"there is no submissions folder {folder}")
    expected_names = {f"{task.name}.csv" for task in TASKS}
    teams = [
        entry
        for entry in files.list_folder(spark, folder)
        if entry.is_folder and not entry.name.startswith(".")
    ]
    paths = {
        f"{team.name}/{entry.name}": entry.path
        for team in teams
        for entry in files.list_folder(spark, team.path)
        if entry.name in expected_names and not entry.is_folder
    }
    with ThreadPoolExecutor(HEADER_READER_THREADS) as pool:
        headers = pool.map(partial(_try_read_header, spark), paths.values())
    return dict.fromkeys(f"{team.name}/" for team in teams) | dict(zip(paths, headers))


def _try_read_header(spark: SparkSession, path: str) -> str | None:
    try:
        return files.header_line(spark, path)
    except (Py4JJavaError, ValueError):
        return None


def _find_answer_key_files(spark: SparkSession, folder: str) -> dict[Task, str] | None:
    """Map tasks to their existing answer key files, or return None if ``holdout_labels`` exists."""
    if find_table(spark, folder, "holdout_labels"):
        return None
    candidates = [(RECOMMENDATION, files.child(folder, "answer_key.csv"))]
    candidates += [
        (task, files.child(folder, task.name, "answer_key.csv")) for task in TASKS
    ]
    return {task: path for task, path in candidates if files.exists(spark, path)}


def _read_answer_key(spark: SparkSession, path: str, task: Task) -> DataFrame:
    schema = (
        StructType().add(task.id_column, "string").add(task.label_column, "integer")
    )
    if task.amount_column:
        schema.add(task.amount_column, "double")
    outcomes_df = read_csv(spark, path, schema, multiline=False).select(
        col(task.id_column).alias("entity_id"),
        lit(task.name).alias("task"),
        col(task.label_column).alias("label"),
        (col(task.amount_column) if task.amount_column else lit(None))
        .cast("double")
        .alias("amount"),
    )
    if invalid_count := outcomes_df.filter(
        "entity_id IS NULL OR label IS NULL OR label NOT IN (0, 1)"
    ).count():
        raise ValueError(
            f"{invalid_count} rows of {path} have a missing or unreadable id or {task.label_column}"
        )
    return outcomes_df.distinct()
