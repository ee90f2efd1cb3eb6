"""Build per-customer features from the three raw bank tables.

Each table is first reduced to one row per customer, using partial aggregation before the
shuffle. A customer with millions of accounts therefore causes no skew, and the joins between
the aggregated tables reuse their existing partitioning.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    datediff,
    isnotnull,
    lit,
    stddev_samp,
    try_divide,
    when,
)

from leadlight.functions.columns import as_column, flag, map_values
from leadlight.functions.numbers import bucketize, floored_ratio, years_since
from leadlight.operators.cleaning import (
    drop_orphans,
    fill_missing,
    deduplicate_by_key,
    normalize_columns,
    union_all,
)
from leadlight.operators.encoding import label_encode, target_encode
from leadlight.operators.joins import prefilter_by_keys
from leadlight.session import run_concurrently
from leadlight.sources.literals import create_literal_df
from leadlight.sources.schemas import ROW_NO
from leadlight.sources.scratch import store

CUSTOMER_ID_COL = "customer_id"
ADOPTED_COL = "adopted_new_product"
BANK_TABLES = ("bank_customers", "bank_products", "digital_activity")
DEFAULT_AS_OF = dt.date(2026, 1, 1)

# The bank's products, in typical order of adoption.
PRODUCT_TYPES = (
    "checking",
    "savings",
    "credit_card",
    "mortgage",
    "investment",
    "auto_loan",
)
# Ordinal channel codes, from least to most digital.
CHANNEL_CODES = {"branch": 0, "phone": 1, "online": 2, "mobile": 3}
OTHER_CHANNEL_CODE = -1
UNKNOWN_CHANNEL = "unknown"
# Age buckets: each excludes its lower edge and includes its upper edge.
AGE_EDGES = (0, 25, 40, 60, 999)
AGE_LABELS = ("18-25", "26-40", "41-60", "60+")
# A high-value customer exceeds both thresholds.
HIGH_VALUE_CREDIT_SCORE = 700
HIGH_VALUE_INCOME = 75_000
MIN_TENURE_YEARS = 0.1

CUSTOMER_DATE_COLUMNS = ("date_of_birth", "account_open_date")
CUSTOMER_NUMERIC_COLUMNS = (
    "annual_income",
    "credit_score",
    "customer_satisfaction_score",
)
DIGITAL_COUNTERS = (
    "avg_monthly_logins",
    "mobile_app_sessions_30d",
    "online_transactions_30d",
)
_MODEL_PRODUCT_TYPES = ("mortgage", "credit_card", "investment", "auto_loan")
_MODEL_ACCOUNT_FEATURES = ("num_products", "avg_balance", "total_balance", "num_active")
MODEL_FEATURES = (
    *CUSTOMER_NUMERIC_COLUMNS,
    *_MODEL_ACCOUNT_FEATURES,
    *(f"has_{name}" for name in _MODEL_PRODUCT_TYPES),
    *DIGITAL_COUNTERS,
    "channel_encoded",
)
_PROBE_ROWS = 1_000


class BankTables(NamedTuple):
    """The three raw tables, including duplicates, orphan rows and inconsistent spellings."""

    customers: DataFrame
    products: DataFrame
    digital: DataFrame

    def narrowed_to(self, wanted: DataFrame) -> BankTables:
        """Prefilter each table to the customers in ``wanted``, if their ids are few enough to broadcast."""
        return BankTables(
            *[prefilter_by_keys(table, wanted, CUSTOMER_ID_COL) for table in self]
        )


def clean_customers(customers: DataFrame) -> DataFrame:
    """Keep each customer's earliest row, normalizing the state and parsing dates."""
    if customers.isStreaming:
        # The streaming state store holds the raw strings, and its schema must not change between runs.
        return normalize_columns(
            deduplicate_by_key(customers, CUSTOMER_ID_COL, ROW_NO),
            {"state": ()},
            CUSTOMER_DATE_COLUMNS,
        )
    # Parse first: dates take less space in the shuffle than strings.
    return deduplicate_by_key(
        normalize_columns(customers, {"state": ()}, CUSTOMER_DATE_COLUMNS),
        CUSTOMER_ID_COL,
        ROW_NO,
    )


def clean_digital(digital: DataFrame) -> DataFrame:
    """Keep each customer id's earliest activity row and normalize its channel. Orphan rows are retained."""
    return normalize_columns(
        deduplicate_by_key(digital, CUSTOMER_ID_COL, ROW_NO),
        {"preferred_channel": list(CHANNEL_CODES)},
    )


def normalize_products(products: DataFrame) -> DataFrame:
    """Normalize the product type and status and parse the open date, keeping every account row."""
    return normalize_columns(
        products,
        {"product_type": PRODUCT_TYPES, "status": ["active", "closed"]},
        ["open_date"],
    )


def filter_known_customers(
    per_customer_df: DataFrame, customers: DataFrame
) -> DataFrame:
    """Drop unknown customers from a table that has one row per customer."""
    # Avoid a semi join: Spark would push it below the aggregation, where the rows are still skewed.
    return per_customer_df.join(
        customers.select(CUSTOMER_ID_COL).distinct(), CUSTOMER_ID_COL
    )


def build_customer_profiles(
    customers: DataFrame, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Build one row per customer with the features that depend only on the customer table."""
    age = years_since("date_of_birth", as_of)
    is_high_value = (col("credit_score") > HIGH_VALUE_CREDIT_SCORE) & (
        col("annual_income") > HIGH_VALUE_INCOME
    )
    profiles = clean_customers(customers).select(
        CUSTOMER_ID_COL,
        *CUSTOMER_NUMERIC_COLUMNS,
        age.alias("age"),
        years_since("account_open_date", as_of).alias("tenure_years"),
        "state",
        flag(is_high_value).alias("high_value"),
    )
    return profiles.withColumn("age_bucket", bucketize("age", AGE_EDGES, AGE_LABELS))


def aggregate_accounts(
    products: DataFrame, types: Sequence[str] = PRODUCT_TYPES
) -> DataFrame:
    """Compute all the aggregates needed for product features in one pass, with one row per account holder.

    Duplicate account rows are counted each time. Spark prunes the aggregates that the caller does not select.
    """
    is_active = col("status") == "active"
    accounts = normalize_products(products).withColumns(
        {"active": is_active, "active_balance": when(is_active, col("balance"))}
    )
    return accounts.groupBy(CUSTOMER_ID_COL).agg(
        F.count("*").alias("num_products"),
        avg("balance").alias("avg_balance"),
        coalesce(F.sum("balance"), lit(0.0)).alias("total_balance"),
        F.max("balance").alias("max_balance"),
        F.min("balance").alias("min_balance"),
        stddev_samp("balance").alias("std_balance"),
        F.max("open_date").alias("last_open_date"),
        count_if("active").alias("num_active"),
        coalesce(F.sum("active_balance"), lit(0.0)).alias("active_balance"),
        avg("active_balance").alias("avg_active_balance"),
        F.count("product_type").alias("num_typed"),
        *[count_if(col("product_type") == name).alias(f"cnt_{name}") for name in types],
    )


def product_stats(
    products: DataFrame, customers: DataFrame, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute account counts, balances, recency and the closed ratio for each known customer."""
    account_stats = filter_known_customers(
        aggregate_accounts(products, types=()), customers
    )
    return account_stats.select(
        CUSTOMER_ID_COL, *_balance_features(as_of), _closed_ratio()
    )


def build_product_holdings(
    products: DataFrame, customers: DataFrame, *, other_types: bool = False
) -> DataFrame:
    """Compute account counts by type, ownership flags and the number of distinct types for each known customer.

    With ``other_types``, also add a ``cnt_`` column for each unexpected type that a known customer holds.
    """
    types = (
        *PRODUCT_TYPES,
        *(_collect_other_types(products, customers) if other_types else ()),
    )
    account_stats = filter_known_customers(
        aggregate_accounts(products, types), customers
    ).join(_count_other_types(products), CUSTOMER_ID_COL, "left")
    return fill_unheld_type_counts(
        account_stats.select(CUSTOMER_ID_COL, *_holding_features(types)),
        products,
        customers,
    )


def build_digital_features(digital: DataFrame) -> DataFrame:
    """Compute total activity, mobile ratio and channel code from each customer id's earliest activity row."""
    logins, sessions, transactions = (
        coalesce(name, lit(0.0)) for name in DIGITAL_COUNTERS
    )
    total = logins + sessions + transactions
    return clean_digital(digital).select(
        CUSTOMER_ID_COL,
        *DIGITAL_COUNTERS,
        total.alias("total_digital_activity"),
        try_divide(sessions, total).alias("mobile_ratio"),
        map_values("preferred_channel", CHANNEL_CODES, OTHER_CHANNEL_CODE).alias(
            "channel_encoded"
        ),
    )


def build_customer_features(
    bank: BankTables, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Build one row per customer with all the features that depend only on that customer's rows.

    For customers with no accounts or no activity, all columns from the corresponding table are null.
    """
    return _with_accounts_and_activity(
        build_customer_profiles(bank.customers, as_of), bank, as_of
    )


def _with_accounts_and_activity(
    profiles: DataFrame, bank: BankTables, as_of: dt.date, *passthrough_cols: str
) -> DataFrame:
    digital = build_digital_features(bank.digital)
    joined = (
        profiles.join(aggregate_accounts(bank.products), CUSTOMER_ID_COL, "left")
        .join(_count_other_types(bank.products), CUSTOMER_ID_COL, "left")
        .join(digital, CUSTOMER_ID_COL, "left")
    )
    return joined.select(
        CUSTOMER_ID_COL,
        *CUSTOMER_NUMERIC_COLUMNS,
        "age",
        "tenure_years",
        "age_bucket",
        "state",
        *_balance_features(as_of),
        *_holding_features(PRODUCT_TYPES),
        _closed_ratio(),
        *digital.columns[1:],
        floored_ratio("annual_income", "num_products", 1).alias("income_per_product"),
        floored_ratio("num_products", "tenure_years", MIN_TENURE_YEARS).alias(
            "products_per_tenure"
        ),
        "high_value",
        *passthrough_cols,
    )


def with_state_adopt_rate(
    df: DataFrame, customers: DataFrame, labels: DataFrame
) -> DataFrame:
    """Add the adoption rate of each row's state, computed from the labelled customers."""
    labelled_customers = clean_customers(customers).join(labels, CUSTOMER_ID_COL)
    return target_encode(
        df, labelled_customers, "state", ADOPTED_COL, "state_adopt_rate"
    )


def fill_unheld_type_counts(
    df: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Set the counts of types no known customer holds to 0 for all account holders, even those with only null types."""
    return _with_zero_counts(df, _find_unheld_types(products, customers))


def _with_zero_counts(df: DataFrame, types: set[str]) -> DataFrame:
    zero_count = when(isnotnull("product_diversity"), lit(0).cast("long"))
    return df.withColumns({f"cnt_{name}": zero_count for name in types})


def build_customer_master(
    bank: BankTables,
    labels: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Build the full 42-column feature table for all customers, or only for those in ``wanted``.

    The customer table is read and deduplicated once. The joins to the labels and ``wanted`` ids reuse that
    partitioning, and state adoption rates are added while the rows are still narrow.
    """
    profiles = build_customer_profiles(bank.customers, as_of).join(
        labels, CUSTOMER_ID_COL, "left"
    )
    if wanted is None:
        selected_profiles = profiles = store(profiles)
    else:
        selection_flags = (
            wanted.select(CUSTOMER_ID_COL).distinct().withColumn("wanted", lit(True))
        )
        profiles = store(profiles.join(selection_flags, CUSTOMER_ID_COL, "left"))
        selected_profiles = profiles.filter("wanted")

    def build_features() -> DataFrame:
        encoded_profiles = target_encode(
            selected_profiles,
            profiles.filter(isnotnull(ADOPTED_COL)),
            "state",
            ADOPTED_COL,
            "state_adopt_rate",
        )
        filtered_bank = bank if wanted is None else bank.narrowed_to(wanted)
        return _with_accounts_and_activity(
            encoded_profiles, filtered_bank, as_of, "state_adopt_rate"
        )

    master, unheld_types = run_concurrently(
        labels.sparkSession,
        build_features,
        lambda: _find_unheld_types(bank.products, profiles),
    )
    return _with_zero_counts(master, unheld_types)


def with_channel(
    per_customer_df: DataFrame, digital: DataFrame, counter_cols: Sequence[str] = ()
) -> DataFrame:
    """Add each customer's preferred channel ('unknown' if missing) and ``counter_cols`` from the same activity row."""
    activity = clean_digital(digital).select(
        CUSTOMER_ID_COL, *counter_cols, "preferred_channel"
    )
    return per_customer_df.join(activity, CUSTOMER_ID_COL, "left").fillna(
        {"preferred_channel": UNKNOWN_CHANNEL}
    )


def with_channel_code(df: DataFrame) -> DataFrame:
    """Label-encode the channel alphabetically. The input is materialized, as fitting the codes takes an extra pass."""
    return label_encode(store(df), "preferred_channel", "channel_encoded")


def build_model_features(bank: BankTables) -> DataFrame:
    """Build the baseline model's 15 features, with one row per customer."""
    return with_channel_code(_join_model_inputs(bank)).select(
        CUSTOMER_ID_COL, *MODEL_FEATURES
    )


def attach_labels(
    features: DataFrame, labels: DataFrame, eval_ids: DataFrame | None = None
) -> DataFrame:
    """Prepend the ``split`` and label columns to the features, keeping every customer.

    Labelled customers get a 'train' row, and customers in ``eval_ids`` get an unlabelled 'eval' row.
    Customers in both sets get both rows, and customers in neither have a null split.
    """
    splits = labels.select(lit("train").alias("split"), CUSTOMER_ID_COL, ADOPTED_COL)
    if eval_ids is not None:
        splits = union_all(
            [splits, eval_ids.select(lit("eval").alias("split"), CUSTOMER_ID_COL)]
        )
    return features.join(splits, CUSTOMER_ID_COL, "left").select(
        *splits.columns, *features.drop(CUSTOMER_ID_COL).columns
    )


def build_model_dataset(
    bank: BankTables, labels: DataFrame, eval_ids: DataFrame | None = None
) -> DataFrame:
    """Build the baseline model's materialized train and eval rows, filling missing features with 0.

    Labels are joined while the rows are still partitioned by customer. The channel encoding is
    fitted on all customers, before those in neither split are dropped.
    """
    all_customers = with_channel_code(
        attach_labels(_join_model_inputs(bank), labels, eval_ids)
    )
    dataset = all_customers.filter(isnotnull("split")).select(
        "split", CUSTOMER_ID_COL, ADOPTED_COL, *MODEL_FEATURES
    )
    return fill_missing(dataset, MODEL_FEATURES, number=0)


def split_train_eval(dataset: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a dataset on its ``split`` column into train rows and unlabelled eval rows."""
    return dataset.filter(col("split") == "train"), dataset.filter(
        col("split") == "eval"
    ).drop(ADOPTED_COL)


def _join_model_inputs(bank: BankTables) -> DataFrame:
    ownership_flags = [
        (col(f"cnt_{name}") > 0).cast("int").alias(f"has_{name}")
        for name in _MODEL_PRODUCT_TYPES
    ]
    accounts = aggregate_accounts(bank.products, _MODEL_PRODUCT_TYPES).select(
        CUSTOMER_ID_COL, *_MODEL_ACCOUNT_FEATURES, *ownership_flags
    )
    numeric_features = deduplicate_by_key(
        bank.customers.select(CUSTOMER_ID_COL, ROW_NO, *CUSTOMER_NUMERIC_COLUMNS),
        CUSTOMER_ID_COL,
        ROW_NO,
    ).drop(ROW_NO)
    return with_channel(
        numeric_features.join(accounts, CUSTOMER_ID_COL, "left"),
        bank.digital,
        DIGITAL_COUNTERS,
    )


def _balance_features(as_of: dt.date) -> list[Column | str]:
    has_active_account = col("num_active") > 0
    return [
        "num_products",
        "avg_balance",
        "total_balance",
        "max_balance",
        "min_balance",
        "std_balance",
        datediff(lit(as_of), "last_open_date").alias("days_since_last_product"),
        *[
            when(has_active_account, col(name)).alias(name)
            for name in ("num_active", "active_balance")
        ],
        "avg_active_balance",
    ]


def _closed_ratio() -> Column:
    return (1 - col("num_active") / col("num_products")).alias("closed_ratio")


def _holding_features(types: Sequence[str]) -> list[Column]:
    """Derive counts, flags and diversity from the output of ``aggregate_accounts`` and ``_count_other_types``.

    If all of a customer's accounts have a null type, the counts are unknown and therefore null.
    """
    has_typed_account = col("num_typed") > 0
    counts = {name: as_column(f"cnt_{name}") for name in types}
    ownership_flags = {name: (counts[name] > 0).cast("int") for name in PRODUCT_TYPES}
    diversity = sum(ownership_flags.values(), coalesce("num_other_types", lit(0))).cast(
        "int"
    )
    return [
        *[
            when(has_typed_account, count).alias(f"cnt_{name}")
            for name, count in counts.items()
        ],
        *[
            has_product.alias(f"has_{name}")
            for name, has_product in ownership_flags.items()
        ],
        diversity.alias("product_diversity"),
    ]


def _find_unheld_types(products: DataFrame, customers: DataFrame) -> set[str]:
    """Return the expected product types that no known customer holds.

    One known holder is enough to rule out a type, and the first few rows usually contain one for each.
    The full table is scanned only for the types that remain after that probe.
    """
    accounts = normalize_products(products).select(CUSTOMER_ID_COL, "product_type")
    remaining_types = set(PRODUCT_TYPES)
    probe_rows = accounts.filter(col("product_type").isin(*remaining_types)).take(
        _PROBE_ROWS
    )
    probe_df = create_literal_df(
        products.sparkSession, list(set(probe_rows)), accounts.schema
    )
    remaining_types -= _collect_product_types(
        customers.select(CUSTOMER_ID_COL).join(broadcast(probe_df), CUSTOMER_ID_COL)
    )
    if remaining_types:
        candidates = accounts.filter(
            col("product_type").isin(*remaining_types)
        ).distinct()
        remaining_types -= _collect_product_types(
            filter_known_customers(candidates, customers)
        )
    return remaining_types


def _collect_product_types(accounts: DataFrame) -> set[str]:
    return {
        row.product_type for row in accounts.select("product_type").distinct().collect()
    }


def _get_other_type_pairs(products: DataFrame) -> DataFrame:
    """Return the distinct (customer id, product type) pairs for unexpected product types."""
    other_accounts = normalize_products(products).filter(
        ~col("product_type").isin(*PRODUCT_TYPES)
    )
    return other_accounts.select(CUSTOMER_ID_COL, "product_type").distinct()


def _count_other_types(products: DataFrame) -> DataFrame:
    return (
        _get_other_type_pairs(products)
        .groupBy(CUSTOMER_ID_COL)
        .agg(F.count("*").alias("num_other_types"))
    )


def _collect_other_types(products: DataFrame, customers: DataFrame) -> list[str]:
    """Collect the unexpected product types held by known customers, raising if there are too many to pivot."""
    max_pivot_values = int(products.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    type_rows = (
        drop_orphans(_get_other_type_pairs(products), customers, CUSTOMER_ID_COL)
        .select("product_type")
        .distinct()
        .take(max_pivot_values + 1)
    )
    if len(type_rows) > max_pivot_values:
        raise ValueError(
            f"more than {max_pivot_values} product types; raise spark.sql.pivotMaxValues to pivot them all"
        )
    return sorted(row.product_type for row in type_rows)
