"""Synthetic bank data at any scale: related tables with injected data quality faults and learnable labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, posexplode

from leadlight.functions.draws import Draws
from leadlight.functions.identities import GENERATORS, generate_bank_id, fake_phone
from leadlight.functions.numbers import round_scaled
from leadlight.operators import faults
from leadlight.operators.binning import compute_column_ranges
from leadlight.operators.faults import SHUFFLE_POSITION_COL, FaultConfig
from leadlight.operators.features import (
    ADOPTED_COL,
    CUSTOMER_ID_COL,
    CUSTOMER_NUMERIC_COLUMNS,
    DIGITAL_COUNTERS,
    PRODUCT_TYPES,
)
from leadlight.operators.latent import (
    ROW_ID_COL,
    generate_classification_table,
    feature_names,
)
from leadlight.operators.pools import CUSTOMER_POOLS, with_pooled_details
from leadlight.sources.scratch import store

# Latent customer features. These settings give an adoption rate of about 36%.
LATENT_FEATURE_SETTINGS = {
    "features": 10,
    "informative": 7,
    "weights": (0.65, 0.35),
    "label_noise": 0.08,
    "separation": 0.5,
}
LATENT_FEATURES = feature_names(LATENT_FEATURE_SETTINGS["features"])

# The (latent feature, min, max) of each observed numeric column. x5 is not exposed in any table.
NUMERIC_COLUMN_SPECS = {
    "annual_income": ("x0", 20_000, 300_000),
    "credit_score": ("x1", 300, 850),
    "customer_satisfaction_score": ("x2", 1, 10),
    "num_products": ("x3", 1, 6),
    "balance_signal": ("x4", 500, 150_000),
    "avg_monthly_logins": ("x6", 0, 60),
    "mobile_app_sessions_30d": ("x7", 0, 120),
    "online_transactions_30d": ("x8", 0, 80),
}
# These have two decimal places; the other numeric columns hold integer values.
MONETARY_COLUMNS = ("annual_income", "balance_signal")
CHANNEL_SIGNAL = "x9"
CHANNELS = ("branch", "online", "mobile", "phone")

# The inclusive range of each date column.
CUSTOMER_DATE_RANGES = {
    "date_of_birth": (dt.date(1945, 1, 1), dt.date(2007, 1, 1)),
    "account_open_date": (dt.date(2010, 1, 1), dt.date(2025, 6, 1)),
}
ACCOUNT_DATE_RANGE = (dt.date(2012, 1, 1), dt.date(2025, 11, 1))
STATUS_SHARES = {"active": 0.85, "closed": 0.15}
BALANCE_SPREAD = 0.3

# Fault injection settings for each table: nulls per row and the columns to corrupt.
CUSTOMER_NULLS_PER_ROW = 0.12
PRODUCT_NULLS_PER_ROW = 0.10
DIGITAL_NULLS_PER_ROW = 0.10
CUSTOMER_FAULT_CONFIG = FaultConfig(
    categories=("state",),
    texts=("first_name", "last_name", "email", "city"),
    numbers=("annual_income", "credit_score"),
)
PRODUCT_FAULT_CONFIG = FaultConfig(
    categories=("product_type", "status"), numbers=("balance",)
)
DIGITAL_FAULT_CONFIG = FaultConfig(
    categories=("preferred_channel",), numbers=DIGITAL_COUNTERS
)


def generate_population(
    spark: SparkSession, num_customers: int, seed: int
) -> DataFrame:
    """Generate and materialize one clean row per customer: ID, label, latent features and derived columns."""
    latent_df = generate_classification_table(
        spark, num_customers, seed=seed, **LATENT_FEATURE_SETTINGS
    )
    ranges = dict(
        zip(LATENT_FEATURES, compute_column_ranges(latent_df, *LATENT_FEATURES))
    )
    rng = Draws(ROW_ID_COL, seed)
    derived_cols = {CUSTOMER_ID_COL: generate_bank_id(ROW_ID_COL, "C", rng)}
    for name, (source_col, low, high) in NUMERIC_COLUMN_SPECS.items():
        col_range = ranges[source_col]
        value = (
            col_range.to_range(low, high, rng)
            if name in MONETARY_COLUMNS
            else col_range.to_int_range(low, high)
        )
        derived_cols[name] = value.cast("double")
    derived_cols["preferred_channel"] = ranges[CHANNEL_SIGNAL].to_categories(CHANNELS)
    return store(
        latent_df.withColumns(derived_cols).withColumnRenamed("label", ADOPTED_COL)
    )


def generate_customer_dates(rng: Draws) -> dict[str, Column]:
    """Return column expressions for a random date of birth and account opening date."""
    return {
        name: rng.about(name).day(*date_range)
        for name, date_range in CUSTOMER_DATE_RANGES.items()
    }


def expand_products(customers_df: DataFrame, seed: int) -> DataFrame:
    """Explode each customer into one account for each of the first ``num_products`` product types.

    ``customers_df`` must have ``customer_id``, ``num_products``, a zero-based ``row_id`` and
    ``balance_signal``, the value that balances are centered on. Six account numbers are reserved per
    customer, so IDs are unique without a global row numbering.
    """
    product_types = F.slice(
        lit(list(PRODUCT_TYPES)), 1, col("num_products").cast("int")
    )
    accounts_df = customers_df.select(
        CUSTOMER_ID_COL,
        ROW_ID_COL,
        "balance_signal",
        posexplode(product_types).alias("slot", "product_type"),
    )
    rng = Draws("account_no", seed).about("account")
    noise_factor = rng.about("balance").normal() * BALANCE_SPREAD + 1
    return accounts_df.withColumn(
        "account_no", col(ROW_ID_COL) * len(PRODUCT_TYPES) + col("slot")
    ).select(
        generate_bank_id("account_no", "A", rng).alias("account_id"),
        CUSTOMER_ID_COL,
        "product_type",
        "balance_signal",
        round_scaled(greatest(col("balance_signal") * noise_factor, lit(0.0)), 2).alias(
            "balance"
        ),
        rng.about("open_date").day(*ACCOUNT_DATE_RANGE).alias("open_date"),
        rng.about("status")
        .choice(list(STATUS_SHARES), list(STATUS_SHARES.values()))
        .alias("status"),
    )


def dirty_customers(
    population: DataFrame, seed: int, pools: DataFrame | None = None
) -> DataFrame:
    """Generate the customer table with nulls, inconsistent spellings, outliers, duplicates and ``shuffle_position``.

    Names, contact details and locations are sampled from ``pools`` if given, otherwise from short built-in lists.
    """
    rng = Draws(CUSTOMER_ID_COL, seed).about("customers")
    customers_df = population.select(CUSTOMER_ID_COL, *CUSTOMER_NUMERIC_COLUMNS)
    if pools is None:
        detail_cols = {
            name: GENERATORS[name](rng.about(name)) for name in CUSTOMER_POOLS
        }
        customers_df = customers_df.withColumns(
            detail_cols | {"phone": fake_phone(rng.about("phone"), separator="-")}
        )
    else:
        customers_df = with_pooled_details(customers_df, pools, rng)
    dates = generate_customer_dates(rng)
    clean_df = customers_df.withColumns(dates).select(
        CUSTOMER_ID_COL, *CUSTOMER_POOLS, *dates, *CUSTOMER_NUMERIC_COLUMNS
    )
    return _inject_table_faults(
        clean_df, rng, CUSTOMER_NULLS_PER_ROW, CUSTOMER_FAULT_CONFIG
    )


def dirty_products(population: DataFrame, seed: int) -> DataFrame:
    """Generate the account table with the same fault types as the customer table, plus orphan foreign keys."""
    rng = Draws("account_id", seed).about("products")
    clean_df = expand_products(population, seed).drop("balance_signal")
    return _inject_orphan_keys(
        _inject_table_faults(
            clean_df, rng, PRODUCT_NULLS_PER_ROW, PRODUCT_FAULT_CONFIG
        ),
        rng,
        population,
    )


def dirty_digital(population: DataFrame, seed: int) -> DataFrame:
    """Generate the activity table with the same fault types as the customer table, plus orphan foreign keys."""
    rng = Draws(CUSTOMER_ID_COL, seed).about("digital_activity")
    clean_df = population.select(
        CUSTOMER_ID_COL, *DIGITAL_COUNTERS, "preferred_channel"
    )
    return _inject_orphan_keys(
        _inject_table_faults(
            clean_df, rng, DIGITAL_NULLS_PER_ROW, DIGITAL_FAULT_CONFIG
        ),
        rng,
        population,
    )


def _inject_table_faults(
    df: DataFrame, rng: Draws, nulls_per_row: float, config: FaultConfig
) -> DataFrame:
    with_nulls_df = faults.inject_nulls(
        df, rng, nulls_per_row, protect=[CUSTOMER_ID_COL, "account_id"]
    )
    return store(faults.inject_faults(store(with_nulls_df), rng, config))


def _inject_orphan_keys(
    dirty_df: DataFrame, rng: Draws, population: DataFrame
) -> DataFrame:
    return faults.inject_orphans(
        dirty_df, rng.keyed_by(SHUFFLE_POSITION_COL), CUSTOMER_ID_COL, population
    )
