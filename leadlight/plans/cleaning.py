"""Jobs that load, clean and export raw tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, try_divide
from pyspark.sql.types import DateType, StructField, StructType

from leadlight.functions.columns import map_values
from leadlight.operators import cleaning, features
from leadlight.operators.features import CUSTOMER_ID_COL
from leadlight.session import run_concurrently
from leadlight.sources.csv_files import read_csv
from leadlight.sources.scratch import folder_or_scratch
from leadlight.sources.sinks import require_distinct_dirs, write_csv, write_parquet
from leadlight.sources.tables import read_table, read_tables
from leadlight.tasks import EVENT_LABELS, FRAUD, FRAUD_EVENTS


def csv_scan(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw customers as CSV and read them back with a typed schema, as a downstream consumer would.

    Null tokens and unparseable dates are read as null; all other strings are unchanged.
    """
    require_distinct_dirs(spark, input_dir, output_dir)
    customers = read_table(spark, input_dir, "bank_customers")
    path = write_csv(customers, folder_or_scratch(spark, output_dir), "bank_customers")
    typed_fields = [
        (
            StructField(field.name, DateType())
            if field.name in features.CUSTOMER_DATE_COLUMNS
            else field
        )
        for field in customers.schema
    ]
    return read_csv(spark, path, StructType(typed_fields))


def labelled_event_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rename: Mapping[str, str] | None = None,
    drop: Sequence[str] = (FRAUD.label_column,),
) -> DataFrame:
    """Publish the fraud events as ``labelled_events.csv``, with a readable label for the numeric one."""
    events = read_table(spark, input_dir, FRAUD_EVENTS.name)
    labelled = events.withColumn(
        "event_label", map_values(FRAUD.label_column, EVENT_LABELS)
    )
    export_df = cleaning.rename_columns(labelled, rename, drop)
    write_csv(export_df, folder_or_scratch(spark, output_dir), "labelled_events")
    return export_df


def clean_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate customers, keeping the first row in the raw file, then parse dates and normalize the state."""
    return features.clean_customers(read_table(spark, input_dir, "bank_customers"))


def clean_products(spark: SparkSession, input_dir: str) -> DataFrame:
    """Drop orphan accounts, normalize categories and parse dates. Duplicate rows are kept."""
    products, customers = read_tables(
        spark, input_dir, "bank_products", "bank_customers"
    )
    return features.normalize_products(
        cleaning.drop_orphans(products, customers, CUSTOMER_ID_COL)
    )


def clean_digital_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the first activity row for each known customer, with the channel normalized."""
    activity, customers = read_tables(
        spark, input_dir, "digital_activity", "bank_customers"
    )
    return features.filter_known_customers(features.clean_digital(activity), customers)


def orphan_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the account and activity rows that have no matching customer.

    The orphan rows are written unchanged to ``<table>_orphans.parquet`` for manual repair.
    """
    table_names = ("bank_products", "digital_activity")
    customers, *child_dfs = read_tables(
        spark, input_dir, "bank_customers", *table_names
    )
    output_dir = folder_or_scratch(spark, output_dir)

    def report_orphans(name: str, child_df: DataFrame) -> DataFrame:
        orphans = write_parquet(
            cleaning.find_orphans(child_df, customers, CUSTOMER_ID_COL),
            output_dir,
            f"{name}_orphans",
        )
        totals = child_df.agg(
            lit(name).alias("table_name"), count("*").alias("total_rows")
        )
        return totals.withColumn("orphan_rows", orphans.agg(count("*")).scalar())

    reports = run_concurrently(
        spark,
        *[
            partial(report_orphans, name, child_df)
            for name, child_df in zip(table_names, child_dfs)
        ],
    )
    return cleaning.union_all(reports).withColumn(
        "orphan_share", try_divide("orphan_rows", "total_rows")
    )


def fill_missing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fill nulls in the fraud features with sentinel values that tree models can split on."""
    table_spec = FRAUD_EVENTS
    filled = cleaning.fill_missing(
        read_table(spark, input_dir, table_spec.name),
        table_spec.numeric,
        table_spec.categorical,
    )
    return filled.select(
        FRAUD.id_column,
        *table_spec.numeric,
        *table_spec.categorical,
        FRAUD.label_column,
    )
