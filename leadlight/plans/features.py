"""Jobs that build per-customer feature tables from the raw bank tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leadlight.models.scaling import Scaler
from leadlight.operators import features
from leadlight.operators.features import (
    ADOPTED_COL,
    BANK_TABLES,
    CUSTOMER_ID_COL,
    DEFAULT_AS_OF,
    MODEL_FEATURES,
    BankTables,
)
from leadlight.operators.screening import screen_features
from leadlight.sources.scratch import pin, store, temporary_tables
from leadlight.sources.tables import read_table, read_tables


def customer_master(
    spark: SparkSession, input_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Build the 42-column feature table, one row per customer, with ages and recency relative to ``as_of``."""
    *bank_tables, labels = read_tables(spark, input_dir, *BANK_TABLES, "train_labels")
    return features.build_customer_master(BankTables(*bank_tables), labels, as_of)


def feature_screening(
    spark: SparkSession, input_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Profile each numeric feature on the training set and measure its univariate predictive power for adoption.

    ``state_adopt_rate`` is excluded because it is derived from the labels.
    """
    *bank_tables, labels = read_tables(spark, input_dir, *BANK_TABLES, "train_labels")
    with temporary_tables(spark):
        master = features.build_customer_master(
            BankTables(*bank_tables), labels, as_of, wanted=labels
        )
        numeric_features = master.drop("age_bucket", "state", "state_adopt_rate")
        return pin(
            screen_features(
                store(numeric_features.join(labels, CUSTOMER_ID_COL)),
                numeric_features.columns[1:],
                ADOPTED_COL,
            )
        )


def customer_age_tenure(
    spark: SparkSession, input_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each customer's age and tenure in fractional years, and their age bucket."""
    profiles = features.build_customer_profiles(
        read_table(spark, input_dir, "bank_customers"), as_of
    )
    return profiles.select(CUSTOMER_ID_COL, "age", "tenure_years", "age_bucket")


def product_stats(
    spark: SparkSession, input_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate account counts, balances, recency and the closed-account ratio per customer."""
    return features.product_stats(
        *read_tables(spark, input_dir, "bank_products", "bank_customers"), as_of
    )


def product_type_pivot(
    spark: SparkSession, input_dir: str, other_types: bool = False
) -> DataFrame:
    """Pivot each customer's accounts into per-type counts and ownership flags; ``other_types`` adds unexpected types."""
    products, customers = read_tables(
        spark, input_dir, "bank_products", "bank_customers"
    )
    return features.build_product_holdings(products, customers, other_types=other_types)


def digital_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute total digital activity, mobile ratio and encoded channel for each customer with an activity record."""
    activity, customers = read_tables(
        spark, input_dir, "digital_activity", "bank_customers"
    )
    return features.filter_known_customers(
        features.build_digital_features(activity), customers
    )


def target_encode(spark: SparkSession, input_dir: str) -> DataFrame:
    """Target-encode each customer's state as its adoption rate in the training set."""
    customers, labels = read_tables(spark, input_dir, "bank_customers", "train_labels")
    customer_states = features.clean_customers(customers).select(
        CUSTOMER_ID_COL, "state"
    )
    return features.with_state_adopt_rate(customer_states, customers, labels)


def label_encode(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label-encode each customer's preferred channel, assigning codes in alphabetical order."""
    customers, activity = read_tables(
        spark, input_dir, "bank_customers", "digital_activity"
    )
    return features.with_channel_code(
        features.with_channel(customers.select(CUSTOMER_ID_COL).distinct(), activity)
    )


def model_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the baseline model's 15 features for every customer, without imputing nulls."""
    return features.build_model_features(
        BankTables(*read_tables(spark, input_dir, *BANK_TABLES))
    )


def attach_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the baseline model's labelled 'train' and unlabelled 'eval' splits, filling null features with 0."""
    *bank_tables, labels, eval_ids = read_tables(
        spark, input_dir, *BANK_TABLES, "train_labels", "eval_ids"
    )
    return features.build_model_dataset(BankTables(*bank_tables), labels, eval_ids)


def standard_scale(spark: SparkSession, input_dir: str) -> DataFrame:
    """Standardize the ``attach_labels`` features to z-scores, fitting the scaler on the train split only."""
    dataset = attach_labels(spark, input_dir).drop(features.ADOPTED_COL)
    return Scaler.fit(
        dataset.filter(col("split") == "train"), MODEL_FEATURES
    ).transform(dataset)
