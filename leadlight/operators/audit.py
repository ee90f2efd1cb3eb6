"""Data quality checks that validate raw bank tables against the data dictionary and answer keys against splits."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    exists,
    expr,
    isnotnull,
    isnull,
    lit,
    rint,
    size,
    try_divide,
    when,
)

from leadlight.functions.columns import stack_rows
from leadlight.functions.text import normalize_category, parse_date
from leadlight.operators.cleaning import union_all
from leadlight.operators.features import (
    CHANNEL_CODES,
    CUSTOMER_ID_COL,
    CUSTOMER_DATE_COLUMNS,
    DIGITAL_COUNTERS,
    PRODUCT_TYPES,
)
from leadlight.operators.joins import join_lookup
from leadlight.operators.submissions import (
    NO_ANSWER_KEY_ERROR,
    is_task_in,
    task_property,
)
from leadlight.sources.literals import create_literal_df
from leadlight.sources.scratch import store
from leadlight.tasks import TASKS

VIOLATIONS_COL = "breaches"
_REPEATED, _KNOWN = "_repeated", "_known"


class Rule(NamedTuple):
    """A data quality rule for one column. The ``broken`` predicate is true for rows that violate it."""

    column: str
    name: str
    broken: Column


def repeated_key(column: str) -> Rule:
    """Require unique keys. Every row with a duplicate key fails, including the first occurrence."""
    return Rule(column, "repeated_key", isnotnull(_REPEATED + column))


def foreign_key_rule() -> Rule:
    """Require the customer ID to exist in the customer table."""
    return Rule(CUSTOMER_ID_COL, "orphan", isnotnull(CUSTOMER_ID_COL) & isnull(_KNOWN))


def bad_number(column: str, min_value: float, max_value: float = math.inf) -> Rule:
    """Require an integer between ``min_value`` and ``max_value``, inclusive."""
    value = col(column)
    return Rule(
        column,
        "bad_number",
        ~value.between(min_value, max_value) | (value != rint(value)),
    )


def bad_date(column: str) -> Rule:
    """Require a valid date in yyyy-MM-dd format."""
    return Rule(column, "bad_date", isnotnull(column) & isnull(parse_date(column)))


def unknown_value(column: str, allowed: Sequence[str]) -> Rule:
    """Require one of the allowed values, ignoring case and surrounding whitespace."""
    return Rule(
        column, "unknown_value", ~normalize_category(column, allowed).isin(*allowed)
    )


def build_bank_rules() -> dict[str, list[Rule]]:
    """Return the data dictionary rules for the three raw tables, keyed by table name."""
    return {
        "bank_customers": [
            repeated_key(CUSTOMER_ID_COL),
            bad_number("credit_score", 300, 850),
            bad_number("customer_satisfaction_score", 1, 10),
            *map(bad_date, CUSTOMER_DATE_COLUMNS),
        ],
        "bank_products": [
            repeated_key("account_id"),
            foreign_key_rule(),
            bad_date("open_date"),
            unknown_value("product_type", PRODUCT_TYPES),
            unknown_value("status", ("active", "closed")),
        ],
        "digital_activity": [
            repeated_key(CUSTOMER_ID_COL),
            foreign_key_rule(),
            *[bad_number(name, 0) for name in DIGITAL_COUNTERS],
            unknown_value("preferred_channel", list(CHANNEL_CODES)),
        ],
    }


def find_violations(
    df: DataFrame, rules: Sequence[Rule], customer_ids_df: DataFrame
) -> DataFrame:
    """Return the rows that violate any rule, adding a ``breaches`` array of (``column_name``, ``rule``) structs.

    Nulls never violate a rule. ``customer_ids_df`` must contain each known customer ID exactly once.
    """
    joined_df = df
    for rule in rules:
        if rule.name == "repeated_key":
            duplicates_df = df.groupBy(rule.column).count().filter(col("count") > 1)
            joined_df = join_lookup(
                joined_df,
                store(duplicates_df.toDF(rule.column, _REPEATED + rule.column)),
                rule.column,
            )
        elif rule.name == "orphan":
            joined_df = join_lookup(
                joined_df,
                customer_ids_df.withColumn(_KNOWN, lit(True)),
                CUSTOMER_ID_COL,
                sample=df.sample,
            )
    structs = [
        F.struct(lit(rule.column).alias("column_name"), lit(rule.name).alias("rule"))
        for rule in rules
    ]
    violations = array_compact(
        array(*[when(rule.broken, struct) for rule, struct in zip(rules, structs)])
    )
    return joined_df.select(*df.columns, violations.alias(VIOLATIONS_COL)).filter(
        size(VIOLATIONS_COL) > 0
    )


def count_violations(
    violations_df: DataFrame, rules: Sequence[Rule], total_rows: int
) -> DataFrame:
    """Return one row per rule with the count and fraction of the table's rows that violate it."""

    def build_rule_metrics(rule: Rule) -> Mapping[str, Column | str]:
        is_violated = exists(
            VIOLATIONS_COL,
            lambda x: (x["column_name"] == rule.column) & (x["rule"] == rule.name),
        )
        total = lit(total_rows).cast("long")
        failed = count_if(is_violated)
        metrics = {
            "total_rows": total,
            "failed_rows": failed,
            "failed_share": try_divide(failed, total),
        }
        return {"column_name": rule.column, "rule": rule.name, **metrics}

    return violations_df.select(
        stack_rows([build_rule_metrics(rule) for rule in rules])
    )


def check_answer_keys(
    outcomes_df: DataFrame, splits_df: DataFrame, submissions_df: DataFrame
) -> DataFrame:
    """Validate each task's answer key against its split.

    Returns one row per task with a ``status``, the validation counts and the number of submissions.
    ``splits_df`` has ``task``, ``entity_id`` and a ``trains`` flag, and may contain duplicate IDs. The
    three inputs are unioned and aggregated, which avoids a skewed join on heavily duplicated IDs.
    """
    all_tasks_df = create_literal_df(
        outcomes_df.sparkSession, [(task.name,) for task in TASKS], "task string"
    )
    answer_keys_df = outcomes_df.filter(is_task_in(TASKS)).withColumn(
        "keyed", lit(True)
    )
    combined_df = union_all(
        [answer_keys_df, splits_df, submissions_df.select("task", "team"), all_tasks_df]
    )
    is_missing_amount = (
        col("keyed") & isnull("amount") & task_property("amount_column").isNotNull()
    )
    entity_counts_df = combined_df.groupBy("task", "entity_id").agg(
        count("keyed").alias("key_rows"),
        count_if(col("label") == 1).alias("positives"),
        count_if(is_missing_amount).alias("missing_amounts"),
        (count_if("trains") > 0).alias("trains"),
        (count_if(~col("trains")) > 0).alias("evaluates"),
        count("team").alias("submissions"),
    )
    in_answer_key = col("key_rows") > 0
    task_counts_df = entity_counts_df.groupBy("task").agg(
        *[
            F.sum(name).alias(name)
            for name in ("key_rows", "positives", "missing_amounts")
        ],
        count_if(col("evaluates") & ~in_answer_key).alias("uncovered_ids"),
        count_if(in_answer_key & ~col("evaluates")).alias("extra_ids"),
        count_if(in_answer_key & col("trains")).alias("leaked_ids"),
        F.sum("submissions").alias("submissions"),
    )
    status = (
        when(col("key_rows") == 0, NO_ANSWER_KEY_ERROR)
        .when(col("missing_amounts") > 0, "missing amounts")
        .when(expr("uncovered_ids + extra_ids + leaked_ids > 0"), "id mismatch")
        .when(expr("positives IN (0, key_rows)"), "one class")
        .otherwise("ok")
    )
    return task_counts_df.select(
        "task", status.alias("status"), *task_counts_df.columns[1:]
    )
