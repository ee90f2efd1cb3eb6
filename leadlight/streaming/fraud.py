"""Streaming jobs that score card transactions and monitor their data quality.

Each job processes all rows that have arrived since its last run with the same ``state_dir`` and
returns its table. Transactions can be any number of days late, so there is no watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bround, col, current_timestamp, expr, first, isnull

from leadlight.functions.numbers import to_utc_date
from leadlight.models.linear import TERMS_SCHEMA, LinearModel, fit_logistic
from leadlight.operators import profiling
from leadlight.operators.cleaning import fill_missing
from leadlight.plans.risk_models import read_labelled_and_unlabelled, score_transactions
from leadlight.sources import files
from leadlight.sources.scratch import folder_or_scratch, temporary_tables
from leadlight.sources.sinks import write_parquet
from leadlight.streaming.feeds import (
    DEFAULT_BATCHES,
    run_available_now,
    read_table_stream,
)
from leadlight.streaming.maintained import MaintainedTable
from leadlight.tasks import FRAUD, FRAUD_EVENTS


def stream_fraud_scoring(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Score unlabelled transactions, deduplicating by transaction ID across batches.

    The model is trained on the first run and saved, so every row is scored by the same model.
    """
    state_dir = folder_or_scratch(spark, state_dir)
    model = _load_model(spark, input_dir, state_dir)
    id_col = FRAUD.id_column
    events_df = read_table_stream(
        spark, input_dir, FRAUD_EVENTS.name, state_dir, batches
    ).filter(isnull(FRAUD.label_column))
    scored_df = score_transactions(
        model,
        fill_missing(events_df, FRAUD_EVENTS.numeric, number=0),
        id_col,
        "event_time",
    )
    # Unlike dropDuplicates, an aggregation combines duplicates map-side before the shuffle. In a stream,
    # current_timestamp() is the batch timestamp, so a transaction is new if its min and max batch times match.
    grouped = scored_df.withColumn("batch_time", current_timestamp()).groupBy(id_col)
    first_value_aggs = [
        first(name).alias(name) for name in scored_df.columns if name != id_col
    ]
    new_scores_df = grouped.agg(
        *first_value_aggs, expr("min(batch_time) = max(batch_time) AS is_new")
    ).filter("is_new")
    table = MaintainedTable(
        spark, files.child(state_dir, "fraud_scores"), scored_df.schema
    )
    run_available_now(
        state_dir,
        fraud_scores=new_scores_df.writeStream.outputMode("update").foreachBatch(
            table.append
        ),
    )
    return table.read()


def stream_null_checks(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain each feature's null rate per UTC day, with a pass/fail check to detect a broken upstream feed."""
    state_dir = folder_or_scratch(spark, state_dir)
    events_df = read_table_stream(
        spark, input_dir, FRAUD_EVENTS.name, state_dir, batches
    )
    counts_df = profiling.null_counts(
        events_df.withColumn("event_date", to_utc_date("event_time")),
        [*FRAUD_EVENTS.numeric, *FRAUD_EVENTS.categorical],
        by=["event_date"],
    )
    null_rate = col("null_count") / col("row_count")
    checks_df = counts_df.withColumns(
        {
            "null_pct": null_rate,
            "null_check": profiling.check_share(
                bround(null_rate, profiling.SHARE_DECIMALS)
            ),
        }
    )
    table = MaintainedTable(
        spark,
        files.child(state_dir, "null_checks"),
        checks_df.schema,
        ["event_date", "column_name"],
    )
    run_available_now(
        state_dir,
        null_checks=checks_df.writeStream.outputMode("update").foreachBatch(
            table.upsert
        ),
    )
    return table.read()


def _load_model(spark: SparkSession, input_dir: str, state_dir: str) -> LinearModel:
    model_path = files.child(state_dir, "fraud_model.parquet")
    if not files.is_write_complete(spark, model_path):
        with temporary_tables(spark):
            train_df, _ = read_labelled_and_unlabelled(
                spark, input_dir, FRAUD_EVENTS, FRAUD.label_column
            )
            model = fit_logistic(train_df, FRAUD_EVENTS.numeric, FRAUD.label_column)
        write_parquet(model.to_table(spark), state_dir, "fraud_model")
    return LinearModel.from_table(
        spark.read.schema(TERMS_SCHEMA).parquet(files.literal_path(model_path)),
        logistic=True,
    )
