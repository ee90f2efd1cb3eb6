"""Streaming jobs that maintain the customer table, the account statistics and the campaign's top prospects.

Each job processes all rows that have arrived since its last run with the same ``state_dir`` and
returns its table. Arrival order, batch sizes and restarts do not affect the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from leadlight.operators import campaign, features
from leadlight.operators.campaign import RANK_COL, SCORE_COL
from leadlight.operators.cleaning import find_orphans
from leadlight.operators.features import CUSTOMER_ID_COL
from leadlight.operators.joins import prefilter_by_keys
from leadlight.sources import files
from leadlight.sources.scratch import folder_or_scratch, store, temporary_tables
from leadlight.sources.sizes import fits_broadcast
from leadlight.sources.tables import read_table, read_tables
from leadlight.streaming.feeds import (
    DEFAULT_BATCHES,
    run_available_now,
    read_table_stream,
)
from leadlight.streaming.maintained import MaintainedTable

ACCOUNT_STAT_COLUMNS = (
    "num_products",
    "avg_balance",
    "total_balance",
    "max_balance",
    "min_balance",
    "std_balance",
    "num_active",
    "last_open_date",
)


def stream_clean_customers(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Clean and deduplicate customers, keeping each one's row with the lowest ``row_no`` even if it arrives late."""
    state_dir = folder_or_scratch(spark, state_dir)
    cleaned_df = features.clean_customers(
        read_table_stream(spark, input_dir, "bank_customers", state_dir, batches)
    )
    table = MaintainedTable(
        spark, files.child(state_dir, "customers"), cleaned_df.schema, CUSTOMER_ID_COL
    )
    run_available_now(
        state_dir,
        customers=cleaned_df.writeStream.outputMode("update").foreachBatch(
            table.upsert
        ),
    )
    return table.read()


def stream_product_stats(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain account statistics per known customer. Accounts with no matching customer go to ``quarantine``.

    The streaming state holds only a few running aggregates per customer, not the account rows.
    """
    state_dir = folder_or_scratch(spark, state_dir)
    customers_df = read_table(spark, input_dir, "bank_customers").select(
        CUSTOMER_ID_COL
    )
    too_large_to_broadcast = not fits_broadcast(customers_df)
    accounts_df = read_table_stream(
        spark, input_dir, "bank_products", state_dir, batches
    )
    stats_df = features.aggregate_accounts(accounts_df, types=()).select(
        CUSTOMER_ID_COL, *ACCOUNT_STAT_COLUMNS
    )
    stats_table = MaintainedTable(
        spark, files.child(state_dir, "product_stats"), stats_df.schema, CUSTOMER_ID_COL
    )
    quarantine_table = MaintainedTable(
        spark, files.child(state_dir, "quarantine"), accounts_df.schema
    )

    @temporary_tables(spark)
    def upsert_stats(updates_df: DataFrame, batch_id: int) -> None:
        lookup_df = customers_df
        if too_large_to_broadcast:
            # Once materialized, a small batch can prefilter the customer scan, which avoids shuffling the customers.
            updates_df = store(updates_df)
            lookup_df = prefilter_by_keys(customers_df, updates_df, CUSTOMER_ID_COL)
        stats_table.upsert(
            features.filter_known_customers(updates_df, lookup_df), batch_id
        )

    def quarantine_orphans(batch_df: DataFrame, batch_id: int) -> None:
        lookup_df = (
            prefilter_by_keys(customers_df, batch_df, CUSTOMER_ID_COL)
            if too_large_to_broadcast
            else customers_df
        )
        quarantine_table.append(
            find_orphans(batch_df, lookup_df, CUSTOMER_ID_COL), batch_id
        )

    run_available_now(
        state_dir,
        product_stats=stats_df.writeStream.outputMode("update").foreachBatch(
            upsert_stats
        ),
        quarantine=accounts_df.writeStream.foreachBatch(quarantine_orphans),
    )
    return stats_table.read()


def stream_campaign_top(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    min_score: float = 0.5,
    size: int = 250,
) -> DataFrame:
    """Maintain the top ``size`` prospects. No other state is needed, since an evicted row can never re-enter the list."""
    state_dir = folder_or_scratch(spark, state_dir)
    eval_ids_df, customers_df = read_tables(
        spark, input_dir, "eval_ids", "bank_customers"
    )
    scores_df = read_table_stream(
        spark, input_dir, "campaign_scores", state_dir, batches
    ).filter(col(SCORE_COL) >= min_score)
    schema = StructType.fromDDL(
        f"{RANK_COL} bigint, {CUSTOMER_ID_COL} string, {SCORE_COL} double, state string"
    )
    table = MaintainedTable(spark, files.child(state_dir, "campaign_top"), schema)

    def update_top_prospects(batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = campaign.select_prospects(batch_df, eval_ids_df).unionByName(
            table.read(batch_id).select(CUSTOMER_ID_COL, SCORE_COL)
        )
        top_df = campaign.get_top_prospects(candidates_df, size)
        table.replace(campaign.with_profiles(top_df, customers_df), batch_id)

    run_available_now(
        state_dir, campaign_top=scores_df.writeStream.foreachBatch(update_top_prospects)
    )
    return table.read()
