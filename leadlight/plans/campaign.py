"""Jobs that rank the scored campaign customers and report on the ranking."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadlight.operators import campaign, features
from leadlight.operators.campaign import RANK_COL, SCORE_COL, Targeting
from leadlight.operators.cleaning import select_existing, union_all
from leadlight.operators.encoding import index_distinct_values
from leadlight.operators.features import (
    BANK_TABLES,
    CUSTOMER_ID_COL,
    DEFAULT_AS_OF,
    BankTables,
)
from leadlight.operators.joins import join_lookup, prefilter_by_keys
from leadlight.operators.ranking_views import (
    PREVIEW_COLUMNS,
    PREVIEW_ROWS,
    SUMMARY_STATES,
    TARGET_LIST_COLUMNS,
    ViewSpec,
    build_campaign_views,
)
from leadlight.session import run_concurrently
from leadlight.sources import files
from leadlight.sources.scratch import folder_or_scratch, pin, store, temporary_tables
from leadlight.sources.sinks import require_distinct_dirs, write_csv, write_parquet
from leadlight.sources.tables import read_table, read_tables, require_tables

RANKING_TABLE = "ranked_customers"
DEFAULT_TARGETING = Targeting()
REGIONAL_HIGH_VALUE_TARGETING = Targeting(
    states=("qa", "xa", "za"), high_value_only=True
)


def ranked_customers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Rank the scored campaign customers and enrich them with all customer features.

    Also writes the IDs and scores to ``submission.csv`` in rank order. Only those two columns are
    sorted; the features are joined afterwards.
    """
    require_distinct_dirs(spark, input_dir, output_dir)
    *bank_tables, labels, scores, eval_ids = read_tables(
        spark, input_dir, *BANK_TABLES, "train_labels", "campaign_scores", "eval_ids"
    )
    ranked, master = run_concurrently(
        spark,
        lambda: rank_and_export(
            campaign.select_prospects(scores, eval_ids), output_dir
        ),
        lambda: features.build_customer_master(
            BankTables(*bank_tables), labels, as_of, wanted=eval_ids
        ),
    )
    return join_lookup(ranked, master, CUSTOMER_ID_COL).select(
        *ranked.columns, *master.columns[1:]
    )


def submission_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank all prospects and write their ids and scores to ``submission.csv`` in rank order."""
    require_distinct_dirs(spark, input_dir, output_dir)
    return rank_and_export(_read_prospects(spark, input_dir), output_dir)


def top_customers(
    spark: SparkSession,
    input_dir: str,
    count: int = PREVIEW_ROWS,
    columns: Sequence[str] = PREVIEW_COLUMNS,
) -> DataFrame:
    """Return the top ``count`` prospects with the requested columns, skipping any that do not exist."""
    top_prospects = campaign.get_top_prospects(_read_prospects(spark, input_dir), count)
    return _enrich_shortlist(spark, input_dir, top_prospects, columns)


def targeting_list(
    spark: SparkSession,
    input_dir: str,
    targeting: Targeting = DEFAULT_TARGETING,
    columns: Sequence[str] = TARGET_LIST_COLUMNS,
) -> DataFrame:
    """Return the prospects to contact with their overall ranks (by default, the top 250 scoring at least 0.5)."""
    customers = read_table(spark, input_dir, "bank_customers")
    targets = campaign.build_target_list(
        _read_prospects(spark, input_dir), customers, targeting
    )
    return _enrich_shortlist(spark, input_dir, targets, columns)


def regional_targeting_list(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the targeting list for high-value customers in the states QA, XA and ZA."""
    return targeting_list(spark, input_dir, REGIONAL_HIGH_VALUE_TARGETING)


def campaign_states(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the distinct states available as campaign filters, in alphabetical order."""
    scores, eval_ids, customers = read_tables(
        spark, input_dir, "campaign_scores", "eval_ids", "bank_customers"
    )
    scored_ids = scores.select(CUSTOMER_ID_COL).distinct()
    eval_customers = features.clean_customers(
        prefilter_by_keys(customers, eval_ids, CUSTOMER_ID_COL)
    ).join(eval_ids, CUSTOMER_ID_COL)
    return index_distinct_values(
        eval_customers.join(scored_ids, CUSTOMER_ID_COL), "state", "sort_position"
    )


def campaign_kpis(
    spark: SparkSession, input_dir: str, targeting: Targeting = DEFAULT_TARGETING
) -> DataFrame:
    """Compute the seven campaign KPIs as a single row."""
    prospects = store(_read_prospects(spark, input_dir))
    customers = read_table(spark, input_dir, "bank_customers")
    return campaign.compute_kpis(
        prospects, campaign.with_profiles(prospects, customers), targeting
    )


def segment_summary(
    spark: SparkSession,
    input_dir: str,
    targeting: Targeting = DEFAULT_TARGETING,
    states: int = SUMMARY_STATES,
) -> DataFrame:
    """Aggregate the targeting list by state and return the top states by mean score."""
    customers = read_table(spark, input_dir, "bank_customers")
    targets = campaign.build_target_list(
        _read_prospects(spark, input_dir), customers, targeting
    )
    return campaign.summarize_by_state(
        campaign.with_profiles(targets, customers), states
    )


def cohort_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the top 100 and top 500 prospects with all campaign customers."""
    customers = read_table(spark, input_dir, "bank_customers")
    return campaign.cohort_comparison(
        store(_read_prospects(spark, input_dir)), customers
    )


def product_mix(
    spark: SparkSession, input_dir: str, count: int = PREVIEW_ROWS
) -> DataFrame:
    """Compute the share of the top ``count`` prospects holding each product, most common first."""
    top_prospects = campaign.get_top_prospects(_read_prospects(spark, input_dir), count)
    mix = campaign.product_mix(
        top_prospects, *read_tables(spark, input_dir, "bank_products", "bank_customers")
    )
    return mix.withColumnRenamed("share", f"share_of_top_{count}")


def approx_score_cutoffs(
    spark: SparkSession,
    input_dir: str,
    percentiles: Sequence[int] = (50, 75, 90, 95, 99),
) -> DataFrame:
    """Estimate score percentiles (by default, the median and the cutoffs for the top 25%, 10%, 5% and 1%)."""
    return campaign.compute_score_cutoffs(
        _read_prospects(spark, input_dir), percentiles
    )


def write_ranking(
    spark: SparkSession, input_dir: str, output_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Write ``ranked_customers`` as Parquet beside its ``submission.csv``, and return the written table."""
    return write_parquet(
        ranked_customers(spark, input_dir, output_dir, as_of), output_dir, RANKING_TABLE
    )


def campaign_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    targeting: Targeting = DEFAULT_TARGETING,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute and write the ranking once, then build the report from it; see ``report_on_ranking``."""
    output_dir = folder_or_scratch(spark, output_dir)
    with temporary_tables(spark):
        write_ranking(spark, input_dir, output_dir, as_of)
    return report_on_ranking(spark, output_dir, output_dir, targeting)


def report_on_ranking(
    spark: SparkSession,
    ranking_dir: str,
    output_dir: str | None = None,
    targeting: Targeting = DEFAULT_TARGETING,
) -> DataFrame:
    """Export the seven report views of a saved ranking as CSV, without reading any raw table.

    Returns the views in long format, one row per numeric value: ``section``, ``row_position``,
    ``item`` (the row's customer, state, cohort or product), ``column_name`` and ``figure``.
    """
    ranking = spark.read.parquet(
        *map(files.literal_path, require_tables(spark, ranking_dir, RANKING_TABLE))
    )
    output_dir = folder_or_scratch(spark, output_dir)

    def export_view(name: str, view: ViewSpec) -> DataFrame:
        view_df = pin(view.build())
        write_csv(view_df, output_dir, name)
        return view.as_figures(name, view_df)

    with temporary_tables(spark):
        views = build_campaign_views(ranking, targeting)
        return union_all(
            run_concurrently(
                spark,
                *[partial(export_view, name, view) for name, view in views.items()],
            )
        )


def rank_and_export(prospects: DataFrame, output_dir: str | None) -> DataFrame:
    """Rank prospects, write ``submission.csv`` in rank order, and return the ranking."""
    ranked = campaign.rank_prospects(prospects)
    write_csv(
        ranked.select(CUSTOMER_ID_COL, SCORE_COL),
        folder_or_scratch(prospects.sparkSession, output_dir),
        "submission",
    )
    return ranked


def _read_prospects(spark: SparkSession, input_dir: str) -> DataFrame:
    return campaign.select_prospects(
        *read_tables(spark, input_dir, "campaign_scores", "eval_ids")
    )


def _enrich_shortlist(
    spark: SparkSession, input_dir: str, shortlist: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add the requested features to a shortlist. Features that depend on all customers are computed only if requested."""
    bank_tables = BankTables(*read_tables(spark, input_dir, *BANK_TABLES))
    enriched = campaign.with_features(shortlist, bank_tables)
    if any(name.startswith("cnt_") for name in columns):
        enriched = features.fill_unheld_type_counts(
            enriched, bank_tables.products, bank_tables.customers
        )
    if "state_adopt_rate" in columns:
        labels = read_table(spark, input_dir, "train_labels")
        enriched = features.with_state_adopt_rate(
            enriched, bank_tables.customers, labels
        )
    return select_existing(enriched.orderBy(RANK_COL), columns)
