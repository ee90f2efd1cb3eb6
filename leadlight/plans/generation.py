"""Synthetic data generation jobs, sized explicitly or to match the row counts of the input tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, expr, least, lit

from leadlight.functions.draws import DEFAULT_SEED, Draws
from leadlight.functions.identities import GENERATORS
from leadlight.functions.numbers import clamp
from leadlight.models.boosting import DEFAULT_BOOSTING, BoostingSettings
from leadlight.models.comparison import Experiment, compare_rankers, untrained_rankers
from leadlight.models.forests import DEFAULT_FOREST, ForestSettings
from leadlight.models.report import ModelEvaluation
from leadlight.operators import bank_tables, latent, profiling, sampling, spec_tables
from leadlight.operators.cleaning import union_all
from leadlight.operators.faults import ORPHAN_PREFIX, SHUFFLE_POSITION_COL
from leadlight.operators.features import ADOPTED_COL, CUSTOMER_ID_COL, PRODUCT_TYPES
from leadlight.operators.latent import ROW_ID_COL
from leadlight.operators.ordering import with_random_row_number
from leadlight.operators.pools import CUSTOMER_POOLS, POOL_SIZES, build_pools
from leadlight.operators.spec_tables import LABEL, TableSpec
from leadlight.session import run_concurrently
from leadlight.sources.schemas import ROW_NO
from leadlight.sources.scratch import folder_or_scratch, pin, store, temporary_tables
from leadlight.sources.sinks import write_csv, write_csvs
from leadlight.sources.tables import read_table
from leadlight.tasks import FRAUD, FRAUD_EVENTS

POOLED_COLUMNS = tuple(CUSTOMER_POOLS)
IDENTITY_COLUMNS = {
    "fake_id": "id",
    "email": "email",
    "full_name": "name",
    "phone": "phone",
    "address": "address",
    "blank": "blank",
}
# Online orders with a fraud rate of about 10%. The row count is set at generation time.
ORDER_FRAUD_SPEC = TableSpec(
    rows=0,
    weights=(0.9, 0.1),
    label_noise=0.02,
    numeric={"order_amount": (10, 500), "account_months": (0, 120)},
    categorical={"channel": ("app", "store", "web")},
    identity={"email": "email"},
    missing_share=0.05,
    name="orders",
)


def generate_bank(
    spark: SparkSession,
    customers: int,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    forest: ForestSettings = DEFAULT_FOREST,
    pools: DataFrame | None = None,
) -> DataFrame:
    """Write a synthetic bank dataset as six CSV tables and return the row, null and orphan counts of each.

    ``benchmark.csv`` contains the positive rate and the metrics of two baseline models trained on the
    clean latent features; the metrics are null if a class is missing from the training set. Names,
    contact details and locations are sampled from ``pools``, if given; see ``value_pools``. The output
    directory is a valid input for the feature and propensity jobs.
    """
    builders = {
        "customers": partial(bank_tables.dirty_customers, pools=pools),
        "products": bank_tables.dirty_products,
        "digital_activity": bank_tables.dirty_digital,
    }
    output_dir = folder_or_scratch(spark, output_dir)
    with temporary_tables(spark):
        population = bank_tables.generate_population(spark, customers, seed)
        written_tables = run_concurrently(
            spark,
            *[
                partial(_write_dirty_table, population, output_dir, seed, *builder)
                for builder in builders.items()
            ],
            partial(_write_task_tables, population, output_dir, seed, forest),
        )
        return pin(
            union_all(
                _count_faults(name, df)
                for tables in written_tables
                for name, df in tables.items()
            )
        )


def generate_table(
    spark: SparkSession, spec: TableSpec, boosting: BoostingSettings = DEFAULT_BOOSTING
) -> DataFrame:
    """Generate a table from ``spec``, write it to ``<name>.csv`` without its numeric label, and return it.

    ``<name>_profile.csv`` contains the null and distinct checks for each column. If the spec enables
    the model report, the four report tables are written with the same prefix.
    """
    labelled_df = store(spec_tables.build_table(spark, spec))
    output_df = labelled_df.drop(LABEL)
    outputs = {
        spec.name: output_df,
        f"{spec.name}_profile": profiling.profile_columns(output_df.drop(ROW_ID_COL)),
    }
    if spec.model_report:
        report = ModelEvaluation.run(
            labelled_df,
            ROW_ID_COL,
            list(spec.numeric),
            list(spec.categorical),
            LABEL,
            boosting,
        ).report()
        outputs |= {
            f"{spec.name}_{section}": df for section, df in report._asdict().items()
        }
    write_csvs(spark, folder_or_scratch(spark, spec.output_dir), outputs)
    return output_df


def bank_dataset(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    pools: DataFrame | None = None,
) -> DataFrame:
    """Generate a synthetic bank dataset with the same customer count as the input; see ``generate_bank``."""
    return generate_bank(
        spark,
        _read_customer_ids(spark, input_dir).count(),
        output_dir,
        seed,
        pools=pools,
    )


def value_pools(
    spark: SparkSession,
    input_dir: str,
    sizes: Mapping[str, int] = POOL_SIZES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build eight value pools for synthetic tables, using the input customers' names and locations as word lists."""
    return build_pools(read_table(spark, input_dir, "bank_customers"), sizes, seed)


def spec_dataset(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    spec: TableSpec = ORDER_FRAUD_SPEC,
) -> DataFrame:
    """Generate a fraud table from ``spec`` with one row per input transaction; see ``generate_table``."""
    row_count = _read_transaction_ids(spark, input_dir).count()
    return generate_table(
        spark, replace(spec, rows=row_count, output_dir=output_dir or spec.output_dir)
    )


def classification_table(
    spark: SparkSession, input_dir: str, **settings: Any
) -> DataFrame:
    """Generate clustered numeric features and a noisy label, with one row per input customer.

    ``settings`` override the latent feature settings of the synthetic bank dataset; see
    ``latent.generate_classification_table``.
    """
    row_count = _read_customer_ids(spark, input_dir).count()
    return latent.generate_classification_table(
        spark, row_count, **(bank_tables.LATENT_FEATURE_SETTINGS | settings)
    )


def regression_table(
    spark: SparkSession, input_dir: str, features: int = 10, **settings: Any
) -> DataFrame:
    """Generate normally distributed features and a noisy linear target, with one row per input customer.

    ``settings`` are forwarded to ``latent.generate_regression_table``.
    """
    return latent.generate_regression_table(
        spark, _read_customer_ids(spark, input_dir).count(), features, **settings
    )


def generate_ids(
    spark: SparkSession, input_dir: str, prefix: str = "C", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a unique pseudorandom bank id for each row of the customer table."""
    row_numbers_df = read_table(spark, input_dir, "bank_customers").select(ROW_NO)
    return sampling.generate_ids(row_numbers_df, ROW_NO, "new_id", prefix, seed)


def sample_pool(
    spark: SparkSession, input_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each customer id with random dates, and with names and locations sampled from the input."""
    rng = Draws(CUSTOMER_ID_COL, seed)
    pools = read_table(spark, input_dir, "bank_customers").select(*POOLED_COLUMNS)
    customers_df = sampling.sample_pools(
        _read_customer_ids(spark, input_dir), pools, rng
    )
    return customers_df.withColumns(bank_tables.generate_customer_dates(rng))


def identity_columns(
    spark: SparkSession, input_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each transaction id with a clearly fake id, email, name, phone and address."""
    rng = Draws(FRAUD.id_column, seed)
    synthetic_cols = {
        name: GENERATORS[kind](rng.about(name))
        for name, kind in IDENTITY_COLUMNS.items()
    }
    return _read_transaction_ids(spark, input_dir).withColumns(synthetic_cols)


def expand_products(
    spark: SparkSession, input_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate synthetic accounts that approximate each holder's account count and mean balance in the input."""
    _, min_balance, max_balance = bank_tables.NUMERIC_COLUMN_SPECS["balance_signal"]
    holders_df = (
        read_table(spark, input_dir, "bank_products")
        .groupBy(CUSTOMER_ID_COL)
        .agg(
            least(count("*"), lit(len(PRODUCT_TYPES))).alias("num_products"),
            clamp(avg("balance"), float(min_balance), float(max_balance)).alias(
                "balance_signal"
            ),
        )
    )
    numbered_df = with_random_row_number(
        holders_df, Draws(CUSTOMER_ID_COL, seed), ROW_ID_COL
    )
    return bank_tables.expand_products(
        numbered_df.withColumn(ROW_ID_COL, col(ROW_ID_COL) - 1), seed
    )


def _read_customer_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    return (
        read_table(spark, input_dir, "bank_customers")
        .select(CUSTOMER_ID_COL)
        .distinct()
    )


def _read_transaction_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    return (
        read_table(spark, input_dir, FRAUD_EVENTS.name)
        .select(FRAUD.id_column)
        .distinct()
    )


def _write_dirty_table(
    population: DataFrame,
    output_dir: str,
    seed: int,
    name: str,
    build: Callable[[DataFrame, int], DataFrame],
) -> dict[str, DataFrame]:
    df = build(population, seed)
    write_csv(
        df.orderBy(SHUFFLE_POSITION_COL).drop(SHUFFLE_POSITION_COL), output_dir, name
    )
    return {name: df.drop(SHUFFLE_POSITION_COL)}


def _write_task_tables(
    population: DataFrame, output_dir: str, seed: int, forest: ForestSettings
) -> dict[str, DataFrame]:
    """Write the three train/eval split tables and a benchmark of models trained on the latent features."""
    labelled_df = population.select(
        CUSTOMER_ID_COL, ADOPTED_COL, *bank_tables.LATENT_FEATURES
    )
    split_df = store(sampling.two_way_split(labelled_df, CUSTOMER_ID_COL, seed=seed))
    tables = sampling.build_task_split(
        split_df.drop(*bank_tables.LATENT_FEATURES)
    )._asdict()
    write_csvs(population.sparkSession, output_dir, tables)
    train_df, _, holdout_df = sampling.build_task_split(
        split_df.withColumnRenamed(ADOPTED_COL, "label")
    )
    compare_fn = (
        compare_rankers
        if train_df.select("label").distinct().count() == 2
        else untrained_rankers
    )
    write_csv(
        compare_fn(
            Experiment(
                train_df,
                holdout_df,
                CUSTOMER_ID_COL,
                bank_tables.LATENT_FEATURES,
                forest,
            )
        ),
        output_dir,
        "benchmark",
    )
    return tables


def _count_faults(name: str, df: DataFrame) -> DataFrame:
    """Count a generated table's rows, nulls and orphans. All orphans are injected, so their id prefix identifies them."""
    non_null_count = expr(" + ".join(f"count({column})" for column in df.columns))
    return df.agg(
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
        (count("*") * len(df.columns) - non_null_count).alias("null_cells"),
        count_if(col(CUSTOMER_ID_COL).startswith(ORPHAN_PREFIX)).alias("orphan_rows"),
    )
