"""Jobs that profile the size and data quality of the raw tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide, when

from leadlight.functions.columns import stack_rows
from leadlight.operators import profiling
from leadlight.operators.cleaning import select_existing, union_all
from leadlight.operators.features import ADOPTED_COL, BANK_TABLES, CUSTOMER_ID_COL
from leadlight.sources.tables import read_table, read_tables


def dataset_summary(
    spark: SparkSession, input_dir: str, orphan_share: bool = False
) -> DataFrame:
    """Return each input table's row counts before and after cleaning, rows per customer and positive rate.

    ``orphan_share`` adds the fraction of each table's rows that have no matching customer. The ids of
    all five tables are counted in a single aggregation to avoid joins.
    """
    names = (*BANK_TABLES, "train_labels", "eval_ids")
    tables = dict(zip(names, read_tables(spark, input_dir, *names)))
    ids_df = union_all(
        select_existing(tables[name], [CUSTOMER_ID_COL, ADOPTED_COL]).withColumn(
            name, lit(1)
        )
        for name in names
    )
    id_counts_df = ids_df.groupBy(CUSTOMER_ID_COL).agg(
        *[F.count(name).alias(name) for name in names],
        F.sum(ADOPTED_COL).alias(ADOPTED_COL),
    )

    customer_exists = col("bank_customers") > 0
    zero = lit(0)
    raw_counts = {name: coalesce(F.sum(name), zero) for name in names}
    clean_counts = raw_counts | {
        "bank_customers": count_if(customer_exists),
        "bank_products": coalesce(
            F.sum(when(customer_exists, col("bank_products"))), zero
        ),
        "digital_activity": count_if(customer_exists & (col("digital_activity") > 0)),
    }
    positive_rates = {
        "train_labels": try_divide(F.sum(ADOPTED_COL), raw_counts["train_labels"])
    }
    summary_rows = [
        {
            "table_name": name,
            "column_count": len(df.columns),
            "raw_rows": raw_counts[name],
            "clean_rows": clean_counts[name],
            "rows_per_customer": try_divide(
                clean_counts[name], clean_counts["bank_customers"]
            ),
            "positive_rate": positive_rates.get(name),
            "orphan_share": try_divide(
                F.sum(when(customer_exists, 0).otherwise(col(name))), raw_counts[name]
            ),
        }
        for name, df in tables.items()
    ]
    summary_df = id_counts_df.select(stack_rows(summary_rows))
    return summary_df if orphan_share else summary_df.drop("orphan_share")


def column_profile(
    spark: SparkSession, input_dir: str, table: str = "fraud_events"
) -> DataFrame:
    """Compute exact null and distinct counts per column; a mostly null or mostly distinct column fails its check."""
    return profiling.profile_columns(read_table(spark, input_dir, table))


def approx_column_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the three raw bank tables in a single pass, using approximate distinct counts."""
    return _profile_bank_tables(spark, input_dir, profiling.approx_column_profile)


def null_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the nulls in each column of the three raw bank tables."""
    return _profile_bank_tables(spark, input_dir, profiling.null_counts).drop(
        "row_count"
    )


def value_counts(
    spark: SparkSession,
    input_dir: str,
    table: str = "bank_products",
    column: str = "product_type",
    count: int = 10,
) -> DataFrame:
    """Return the most frequent raw values of a categorical column, to show how much cleaning it needs."""
    return profiling.value_counts(read_table(spark, input_dir, table), column, count)


def _profile_bank_tables(
    spark: SparkSession, input_dir: str, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    tables = zip(BANK_TABLES, read_tables(spark, input_dir, *BANK_TABLES))
    return union_all(
        profile_fn(df).select(lit(name).alias("table_name"), "*") for name, df in tables
    )
