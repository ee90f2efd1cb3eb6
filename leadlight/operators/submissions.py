"""Parsing and validating the prediction files of many teams at once.

All files are read in one scan, with team and task as grouping keys. Fields stay strings until they are
known to be parseable, so a malformed file yields error rows and can never fail the job for the others.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    format_string,
    get,
    isnotnull,
    isnull,
    lit,
    pmod,
    rank,
    regexp_extract,
    row_number,
    size,
    transform,
    trim,
    try_element_at,
    when,
    xxhash64,
)

from leadlight.functions.columns import collection_literal, flag
from leadlight.functions.text import (
    null_if_missing,
    parse_number,
    split_csv_line,
    unquote,
)
from leadlight.operators.joins import preaggregate_hot_keys, join_lookup, join_summary
from leadlight.session import shuffle_partitions
from leadlight.sources.scratch import store
from leadlight.sources.sizes import repartition_small_scan
from leadlight.sources.submissions import Uploads
from leadlight.tasks import TASKS, Task

SUBMISSION_KEY = ["team", "task"]
# Probabilities at or above this threshold predict class 1.
CLASS_THRESHOLD = 0.5

# Validation error messages reported to teams.
NO_FILE_ERROR = "no submission file found"
NO_ANSWER_KEY_ERROR = "no answer key"
MISSING_COLUMN_ERROR = "missing column '%s'"
MISSING_IDS_ERROR = "%s IDs in answer key not found in submission"
MISSING_VALUES_ERROR = "%s NaN values in '%s'"
UNREADABLE_VALUES_ERROR = "%s unreadable values in '%s'"

_TEAM_FOLDER_PATTERN = r"\A([^./][^/]*)/"
_TASK_FILE_PATTERN = _TEAM_FOLDER_PATTERN + r"([^/]+)\.csv\z"
_COLUMN_ROLES = ("id", "prediction", "flag")
_ID_BLOCKS_PER_PARTITION = 32


def is_task_in(tasks: Sequence[Task]) -> Column:
    """Return whether the ``task`` column matches one of ``tasks``."""
    return col("task").isin([task.name for task in tasks])


def task_property(name: str, data_type: str = "string") -> Column:
    """Look up a property of the task named in the ``task`` column."""
    property_map = collection_literal(
        {task.name: getattr(task, name) for task in TASKS}, f"map<string, {data_type}>"
    )
    return try_element_at(property_map, col("task"))


def list_teams(listing_df: DataFrame) -> DataFrame:
    """Return the top-level folders of an upload listing, including empty ones and excluding hidden ones."""
    teams_df = listing_df.select(
        regexp_extract("file_path", _TEAM_FOLDER_PATTERN, 1).alias("team")
    )
    return teams_df.filter(col("team") != "").distinct()


def list_submitted_files(
    listing_df: DataFrame, tasks: Sequence[Task] = TASKS
) -> DataFrame:
    """Return one row per ``<team>/<task>.csv`` with the header index of each required column and any missing columns."""
    files_df = listing_df.select(
        "file_path",
        regexp_extract("file_path", _TASK_FILE_PATTERN, 1).alias("team"),
        regexp_extract("file_path", _TASK_FILE_PATTERN, 2).alias("task"),
        transform(split_csv_line(coalesce("header_text", lit(""))), unquote).alias(
            "header"
        ),
    ).filter(is_task_in(tasks))
    column_indices = [
        (array_position("header", task_property(f"{role}_column")) - 1)
        .cast("int")
        .alias(f"{role}_place")
        for role in _COLUMN_ROLES
    ]
    missing_columns = array_except(
        task_property("required_columns", "array<string>"), "header"
    )
    return files_df.select(
        "file_path", *SUBMISSION_KEY, *column_indices, missing_columns.alias("lacking")
    )


def parse_lines(uploads: Uploads, tasks: Sequence[Task] = TASKS) -> DataFrame:
    """Parse the lines of every submitted file into typed rows, using each file's own header.

    ``prediction`` and ``flag`` are null for both missing and unparseable fields;
    ``has_prediction`` and ``has_flag`` distinguish the two cases.
    """
    # The join determines which lines are kept; the path filter only lets the scan prune other tasks' files.
    is_task_file = reduce(
        operator.or_, [col("file_path").endswith(f"/{task.name}.csv") for task in tasks]
    )
    lines_df = repartition_small_scan(
        uploads.lines.filter(is_task_file & (trim("line_text") != ""))
    )
    file_lines_df = join_summary(
        lines_df, list_submitted_files(uploads.files, tasks), "file_path", "inner"
    )
    fields_df = file_lines_df.withColumn("fields", split_csv_line("line_text"))
    raw_values_df = fields_df.withColumns(
        {role: unquote(get("fields", col(f"{role}_place"))) for role in _COLUMN_ROLES}
    )
    raw_values_df = raw_values_df.withColumns(
        {role: null_if_missing(role) for role in _COLUMN_ROLES}
    )
    return raw_values_df.select(
        "line_no",
        *SUBMISSION_KEY,
        col("id").alias("entity_id"),
        parse_number("prediction").alias("prediction"),
        parse_number("flag").alias("flag"),
        isnotnull("prediction").alias("has_prediction"),
        isnotnull("flag").alias("has_flag"),
    )


def join_lines_to_outcomes(
    uploads: Uploads, outcomes_df: DataFrame, tasks: Sequence[Task] = TASKS
) -> DataFrame:
    """Join the parsed lines to their observed ``label`` and ``amount``, which are null for ids not in the answer key."""

    def sample_lines(fraction: float) -> DataFrame:
        return parse_lines(
            Uploads(uploads.files, uploads.lines.sample(fraction)), tasks
        )

    return join_lookup(
        parse_lines(uploads, tasks),
        outcomes_df,
        ["entity_id", "task"],
        sample=sample_lines,
    )


def filter_scorable_lines(joined_df: DataFrame) -> DataFrame:
    """Keep the lines that have both a prediction and an outcome, and add ``predicted_class``."""
    has_flag_column = task_property("flag_column").isNotNull()
    is_positive = when(has_flag_column, col("flag") >= 1).otherwise(
        col("prediction") >= CLASS_THRESHOLD
    )
    is_scorable = isnotnull("label") & isnotnull("prediction")
    return joined_df.filter(is_scorable).withColumn(
        "predicted_class", is_positive.cast("int")
    )


def validate_submissions(
    listing_df: DataFrame,
    joined_df: DataFrame,
    outcomes_df: DataFrame,
    tasks: Sequence[Task] = TASKS,
    unkeyed: Sequence[Task] = (),
) -> DataFrame:
    """Return one row per team and task with a ``submitted`` flag and an ``errors`` array, empty if valid.

    Extra, null and duplicate ids, extra columns and out-of-range predictions are not errors. ``unkeyed``
    lists the tasks with no answer key; a file with a complete header for one of them gets only that error.
    """
    aggs = invalid_value_aggs() | {"covered": count_distinct(_required_id())}
    counts_df = joined_df.groupBy(*SUBMISSION_KEY).agg(
        *[agg.alias(name) for name, agg in aggs.items()]
    )
    return build_validation_results(
        listing_df, counts_df, count_required_ids(outcomes_df), tasks, unkeyed
    ).drop(*aggs)


def invalid_value_aggs() -> dict[str, Column]:
    """Return aggregates that count missing and unreadable predictions and flags in parsed lines."""
    truncates_to_binary = coalesce((col("flag") > -1) & (col("flag") < 2), lit(False))
    return {
        "missing_prediction": count_if(~col("has_prediction")),
        "unreadable_prediction": count_if(col("has_prediction") & isnull("prediction")),
        "missing_flag": count_if(~col("has_flag")),
        "unreadable_flag": count_if(col("has_flag") & ~truncates_to_binary),
    }


def count_required_ids(outcomes_df: DataFrame) -> DataFrame:
    """Count the ids that each task requires. The result has at most one row per task, so it can be broadcast."""
    return (
        outcomes_df.filter(is_task_in(TASKS))
        .groupBy("task")
        .agg(count("*").alias("required"))
    )


def build_validation_results(
    listing_df: DataFrame,
    counts_df: DataFrame,
    required_counts_df: DataFrame,
    tasks: Sequence[Task] = TASKS,
    unkeyed: Sequence[Task] = (),
) -> DataFrame:
    """Add ``submitted`` and ``errors`` to each submission's ``invalid_value_aggs`` counts and ``covered`` id count."""
    missing_id_count = col("required") - coalesce("covered", lit(0))
    content_errors = [
        when(missing_id_count > 0, format_string(MISSING_IDS_ERROR, missing_id_count))
    ]
    for role in ("prediction", "flag"):
        column_name = task_property(f"{role}_column")
        for template, count_col in (
            (MISSING_VALUES_ERROR, f"missing_{role}"),
            (UNREADABLE_VALUES_ERROR, f"unreadable_{role}"),
        ):
            has_error = column_name.isNotNull() & (col(count_col) > 0)
            content_errors.append(
                when(has_error, format_string(template, count_col, column_name))
            )
    errors = (
        when(isnull("file_path"), lit([NO_FILE_ERROR]))
        .when(
            size("lacking") > 0,
            transform(
                "lacking", lambda name: format_string(MISSING_COLUMN_ERROR, name)
            ),
        )
        .when(is_task_in(unkeyed), lit([NO_ANSWER_KEY_ERROR]))
        .otherwise(array_compact(array(*content_errors)))
    )
    return (
        list_teams(listing_df)
        .withColumn("task", explode(lit([task.name for task in tasks])))
        .join(list_submitted_files(listing_df, tasks), SUBMISSION_KEY, "left")
        .join(counts_df, SUBMISSION_KEY, "left")
        .join(broadcast(required_counts_df), "task", "left")
        .select(
            *counts_df.columns,
            isnotnull("file_path").alias("submitted"),
            errors.alias("errors"),
        )
    )


def explode_errors(validation_df: DataFrame) -> DataFrame:
    """Return one row per error message from ``validate_submissions``."""
    return validation_df.select(*SUBMISSION_KEY, explode("errors").alias("message"))


def filter_valid_submissions(
    lines_df: DataFrame, validation_df: DataFrame
) -> DataFrame:
    """Keep the lines of submissions that have no errors."""
    valid_df = validation_df.filter(size("errors") == 0).select(*SUBMISSION_KEY)
    return join_summary(lines_df, valid_df, SUBMISSION_KEY, "semi").select(
        *lines_df.columns
    )


def find_missing_ids(
    listing_df: DataFrame, joined_df: DataFrame, outcomes_df: DataFrame
) -> DataFrame:
    """Return the required ids missing from each file with a complete header.

    Joining every file to every required id would cost as much for a complete file as for an empty
    one. Instead, ids are hashed into blocks and counted, and only a file's incomplete blocks are
    expanded to ids. The blocks also prevent skew in the join, whose key would otherwise be just the task.
    """
    num_blocks = _ID_BLOCKS_PER_PARTITION * shuffle_partitions(outcomes_df.sparkSession)
    block = pmod(xxhash64("entity_id"), lit(num_blocks)).alias("block")
    required_df = outcomes_df.select("task", block, "entity_id")
    # A filter on the label would be pushed below the join, where it would parse each line again.
    matched_df = store(
        joined_df.select(*SUBMISSION_KEY, _required_id().alias("entity_id")).distinct()
    )
    covered_df = matched_df.dropna().select(*SUBMISSION_KEY, block, "entity_id")
    incomplete_blocks_df = (
        _list_files_with_complete_header(listing_df)
        .join(
            required_df.groupBy("task", "block").agg(count("*").alias("required")),
            "task",
        )
        .join(
            covered_df.groupBy(*SUBMISSION_KEY, "block").agg(
                count("*").alias("covered")
            ),
            [*SUBMISSION_KEY, "block"],
            "left",
        )
        .filter(coalesce("covered", lit(0)) < col("required"))
    )
    candidates_df = incomplete_blocks_df.join(required_df, ["task", "block"])
    return candidates_df.join(covered_df, covered_df.columns, "anti").select(
        *SUBMISSION_KEY, "entity_id"
    )


def audit_format(
    listing_df: DataFrame,
    parsed_df: DataFrame,
    outcomes_df: DataFrame,
    sample: Callable[[float], DataFrame] | None = None,
) -> DataFrame:
    """Count the format violations that validation allows, for each file with a complete header.

    A single shuffle and sort by id is used both to find a team's duplicates and to join the outcomes.
    ``sample`` returns a fraction of the parsed lines without parsing them all, for hot key detection.
    """
    join_keys = ["entity_id", "task"]
    out_of_range = flag(~col("prediction").between(0, 1))
    lines_df = parsed_df.select(
        "team", *join_keys, lit(1).alias("lines"), out_of_range.alias("out_of_range")
    )
    # A team's rows for one id share a rank, so row_number - rank is the 0-based index among those duplicates.
    id_window = Window.partitionBy(*join_keys).orderBy("team")
    duplicate_index = row_number().over(id_window) - rank().over(id_window)
    has_id = isnotnull("entity_id")
    counts_df = (
        preaggregate_hot_keys(lines_df, join_keys, ["lines", "out_of_range"], sample)
        .withColumn("earlier", duplicate_index)
        .join(outcomes_df, join_keys, "left")
        .groupBy(*SUBMISSION_KEY)
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum(when(~has_id, col("lines"))).alias("null_id_lines"),
            count_if(has_id & (col("earlier") == 0) & isnull("label")).alias(
                "extra_ids"
            ),
            # A duplicate id has either a second row or a single pre-aggregated row for all its lines.
            count_if(has_id & ((col("earlier") == 1) | (col("lines") > 1))).alias(
                "repeated_ids"
            ),
            F.sum("out_of_range").alias("out_of_range"),
        )
    )
    is_probability_task = task_property("flag_column").isNull()
    audit_df = (
        _list_files_with_complete_header(listing_df)
        .join(counts_df, SUBMISSION_KEY, "left")
        .fillna(0)
    )
    return audit_df.withColumn(
        "out_of_range", when(is_probability_task, col("out_of_range"))
    )


def _required_id() -> Column:
    """Return a joined line's id if the task requires it, otherwise null."""
    return when(isnotnull("label"), col("entity_id"))


def _list_files_with_complete_header(listing_df: DataFrame) -> DataFrame:
    return (
        list_submitted_files(listing_df)
        .filter(size("lacking") == 0)
        .select(*SUBMISSION_KEY)
    )
