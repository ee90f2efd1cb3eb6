"""Jobs that rescale a stored numeric column using equal-width binning or a percentile threshold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from leadlight.functions.draws import DEFAULT_SEED, Draws
from leadlight.operators import binning
from leadlight.operators.bank_tables import CHANNELS
from leadlight.sources.schemas import ROW_NO
from leadlight.sources.tables import read_table


def map_to_range(
    spark: SparkSession,
    input_dir: str,
    low: float = 500,
    high: float = 150_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Rescale incomes to a monetary range, adding slight jitter to mask the discrete bin values."""
    customers_df = read_table(spark, input_dir, "bank_customers").select(
        ROW_NO, "annual_income"
    )
    (income_range,) = binning.compute_column_ranges(customers_df, "annual_income")
    mapped_value = income_range.to_range(low, high, Draws(ROW_NO, seed))
    return customers_df.withColumns(
        {"bin": income_range.bin(binning.RANGE_BINS), "mapped_value": mapped_value}
    )


def map_to_int_range(
    spark: SparkSession, input_dir: str, low: int = 300, high: int = 850
) -> DataFrame:
    """Rescale balances to an integer range, preserving their order."""
    products_df = read_table(spark, input_dir, "bank_products").select(
        "account_id", "balance"
    )
    (balance_range,) = binning.compute_column_ranges(products_df, "balance")
    return products_df.withColumn("mapped_value", balance_range.to_int_range(low, high))


def map_to_categories(
    spark: SparkSession, input_dir: str, labels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Bin the mobile session count into ordered category labels."""
    activity_df = read_table(spark, input_dir, "digital_activity").select(
        ROW_NO, "mobile_app_sessions_30d"
    )
    (sessions_range,) = binning.compute_column_ranges(
        activity_df, "mobile_app_sessions_30d"
    )
    return activity_df.withColumn("category", sessions_range.to_categories(labels))


def map_to_binary(
    spark: SparkSession, input_dir: str, column: str = "balance", percent: float = 50
) -> DataFrame:
    """Flag the accounts whose value is above an exact percentile of the column."""
    products_df = read_table(spark, input_dir, "bank_products").select(
        "account_id", column
    )
    return binning.map_to_binary(products_df, column, percent)
