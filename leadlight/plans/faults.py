"""Jobs that inject data quality faults into a copy of a table, to stress-test downstream consumers.

Faults are deterministic for a given seed and input rows, regardless of storage layout or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leadlight.functions.draws import DEFAULT_SEED, Draws
from leadlight.operators import faults
from leadlight.operators.bank_tables import (
    CUSTOMER_FAULT_CONFIG,
    CUSTOMER_NULLS_PER_ROW,
)
from leadlight.operators.features import CUSTOMER_ID_COL, DIGITAL_COUNTERS
from leadlight.operators.sampling import ROW_KEY_COL, with_row_key
from leadlight.sources.schemas import ROW_NO
from leadlight.sources.scratch import store
from leadlight.sources.tables import read_table, read_tables


def inject_nulls(
    spark: SparkSession,
    input_dir: str,
    hits_per_row: float = CUSTOMER_NULLS_PER_ROW,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Inject random nulls into all non-key columns of the customers table."""
    customers = read_table(spark, input_dir, "bank_customers")
    return faults.inject_nulls(
        customers, Draws(ROW_NO, seed), hits_per_row, protect=[ROW_NO, CUSTOMER_ID_COL]
    )


def inject_row_nulls(
    spark: SparkSession, input_dir: str, rate: float = 0.05, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Set one column to null in a fraction of digital activity rows, recording its name in ``nulled_column``."""
    activity = read_table(spark, input_dir, "digital_activity")
    return faults.inject_row_nulls(
        activity, Draws(ROW_NO, seed), [*DIGITAL_COUNTERS, "preferred_channel"], rate
    )


def inject_case_noise(
    spark: SparkSession,
    input_dir: str,
    rate: float = faults.CASE_NOISE_RATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each account's type and status alongside copies with inconsistent casing and whitespace."""
    noisy_cols = {f"noisy_{name}": col(name) for name in ("product_type", "status")}
    accounts = with_row_key(
        read_table(spark, input_dir, "bank_products").select(
            "account_id", *noisy_cols.values()
        )
    )
    return faults.inject_case_noise(
        accounts.withColumns(noisy_cols),
        Draws(ROW_KEY_COL, seed),
        list(noisy_cols),
        rate,
    ).drop(ROW_KEY_COL)


def inject_whitespace(
    spark: SparkSession,
    input_dir: str,
    rate: float = faults.PADDING_RATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return customer names, emails and cities, with a fraction of the values padded with spaces."""
    customers = read_table(spark, input_dir, "bank_customers").select(
        ROW_NO, CUSTOMER_ID_COL, *CUSTOMER_FAULT_CONFIG.texts
    )
    return faults.inject_whitespace(
        customers, Draws(ROW_NO, seed), CUSTOMER_FAULT_CONFIG.texts, rate
    )


def inject_outliers(
    spark: SparkSession,
    input_dir: str,
    rate: float = faults.OUTLIER_RATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Replace a fraction of digital activity counter values with outliers ten standard deviations from the mean."""
    activity = read_table(spark, input_dir, "digital_activity").select(
        ROW_NO, CUSTOMER_ID_COL, *DIGITAL_COUNTERS
    )
    return faults.inject_outliers(activity, Draws(ROW_NO, seed), DIGITAL_COUNTERS, rate)


def inject_duplicates(
    spark: SparkSession,
    input_dir: str,
    rate: float = faults.DUPLICATE_RATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Duplicate an exact number of randomly sampled digital activity rows; ``copy_no`` identifies each copy."""
    activity = read_table(spark, input_dir, "digital_activity")
    with_duplicates = faults.inject_duplicates(activity, Draws(ROW_NO, seed), rate)
    return with_duplicates.select(
        ROW_NO, faults.COPY_NUMBER_COL, *activity.drop(ROW_NO).columns
    )


def inject_messiness(
    spark: SparkSession,
    input_dir: str,
    mess: faults.FaultConfig = CUSTOMER_FAULT_CONFIG,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Inject case noise, whitespace, outliers and duplicates into the customers table and randomize the row order."""
    return faults.inject_faults(
        read_table(spark, input_dir, "bank_customers"), Draws(ROW_NO, seed), mess
    )


def inject_orphans(
    spark: SparkSession,
    input_dir: str,
    rate: float = faults.ORPHAN_RATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Give a fraction of accounts an unknown customer ID, keeping the original in ``original_customer_id``."""
    products, customers = read_tables(
        spark, input_dir, "bank_products", "bank_customers"
    )
    accounts = store(
        with_row_key(products.select("account_id", CUSTOMER_ID_COL))
    ).select(
        "account_id",
        col(CUSTOMER_ID_COL).alias("original_customer_id"),
        CUSTOMER_ID_COL,
        ROW_KEY_COL,
    )
    return faults.inject_orphans(
        accounts, Draws(ROW_KEY_COL, seed), CUSTOMER_ID_COL, customers, rate
    ).drop(ROW_KEY_COL)
