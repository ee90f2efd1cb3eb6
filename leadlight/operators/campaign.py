"""Rank a campaign's prospects and summarise the ranking.

A prospect is one score row for a campaign customer, so a customer scored twice counts as two
prospects. Top-N reports apply the limit before joining customer data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    least,
    lit,
    percentile_approx,
    struct,
    when,
)

from leadlight.functions.columns import stack_rows
from leadlight.functions.text import normalize_category
from leadlight.operators.features import (
    CUSTOMER_ID_COL,
    DEFAULT_AS_OF,
    PRODUCT_TYPES,
    BankTables,
    aggregate_accounts,
    build_customer_features,
    build_customer_profiles,
    filter_known_customers,
)
from leadlight.operators.joins import join_lookup, prefilter_by_keys
from leadlight.operators.ordering import (
    exact_percentile,
    get_top_n_rows,
    with_global_row_number,
)
from leadlight.sources.scratch import pin

SCORE_COL = "adoption_probability"
RANK_COL = "campaign_rank"
COHORT_SIZES = (100, 500)
ALL_PROSPECTS_COHORT = "All Eval"
# Round means to this many decimals so that floating-point summation order cannot affect the ranking.
_TIE_DECIMALS = 12


@dataclass(frozen=True)
class Targeting:
    """Criteria for including a prospect in a target list. Empty ``states`` allows all states."""

    min_score: float = 0.5
    states: Sequence[str] = ()
    high_value_only: bool = False
    size: int = 250

    @property
    def needs_profiles(self) -> bool:
        """Whether the criteria need customer profile columns in addition to the score."""
        return bool(self.states) or self.high_value_only

    def admits(self) -> Column:
        """Return the filter condition for eligible prospects. A null result excludes the row."""
        condition = col(SCORE_COL) >= self.min_score
        if self.states:
            condition &= col("state").isin(
                *[normalize_category(lit(state)) for state in self.states]
            )
        if self.high_value_only:
            condition &= col("high_value") == 1
        return condition


def prospect_sort_order() -> list[Column]:
    """Return the campaign sort order: score descending, nulls last, ties broken by customer id."""
    return [desc_nulls_last(SCORE_COL), asc(CUSTOMER_ID_COL)]


def select_prospects(scores: DataFrame, eval_ids: DataFrame) -> DataFrame:
    """Filter the score rows to the campaign's customers."""
    return join_lookup(scores, eval_ids, CUSTOMER_ID_COL, "semi")


def rank_prospects(prospects: DataFrame) -> DataFrame:
    """Return all prospects sorted by rank. Ranks are unique, consecutive and start at 1."""
    return with_global_row_number(
        prospects, prospect_sort_order(), RANK_COL, in_order=True
    ).select(RANK_COL, *prospects.columns)


def get_top_prospects(prospects: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` ranked prospects without a full sort."""
    top_prospects = get_top_n_rows(prospects, prospect_sort_order(), n, RANK_COL)
    return pin(top_prospects.select(col(RANK_COL).cast("long"), *prospects.columns))


def with_profiles(prospects: DataFrame, customers: DataFrame) -> DataFrame:
    """Add customer profile columns to each prospect. They are null for unknown customers."""
    return join_lookup(
        prospects,
        build_customer_profiles(
            prefilter_by_keys(customers, prospects, CUSTOMER_ID_COL)
        ),
        CUSTOMER_ID_COL,
    )


def with_features(
    shortlist: DataFrame, bank: BankTables, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Add the ``build_customer_features`` columns to a shortlist, computing them only for its customers."""
    return join_lookup(
        shortlist,
        build_customer_features(bank.narrowed_to(shortlist), as_of),
        CUSTOMER_ID_COL,
    )


def build_target_list(
    prospects: DataFrame, customers: DataFrame, criteria: Targeting
) -> DataFrame:
    """Return the top prospects that meet the criteria, each with its rank in the unfiltered ranking."""
    # Prospects that meet the minimum score sort first, so filtering before ranking preserves their ranks.
    candidates = prospects.filter(col(SCORE_COL) >= criteria.min_score)
    if not criteria.needs_profiles:
        return get_top_prospects(candidates, criteria.size)
    eligible = with_profiles(rank_prospects(candidates), customers).filter(
        criteria.admits()
    )
    return pin(
        eligible.select(RANK_COL, *prospects.columns)
        .orderBy(RANK_COL)
        .limit(criteria.size)
    )


def state_sort_order() -> list[Column]:
    """Return the state summary sort order: mean score descending, ties broken by state with nulls last."""
    return [F.round("avg_probability", _TIE_DECIMALS).desc(), asc_nulls_last("state")]


def summarize_by_state(targets: DataFrame, max_states: int) -> DataFrame:
    """Return the top states by mean score from a target list with profiles. Null states form their own group."""
    summary = targets.groupBy("state").agg(
        count("*").alias("customers"),
        avg(SCORE_COL).alias("avg_probability"),
        avg("annual_income").alias("avg_income"),
        avg("credit_score").alias("avg_credit_score"),
    )
    return summary.orderBy(*state_sort_order()).limit(max_states)


def compute_cohort_means(
    profiled_prospects: DataFrame, cohorts: Mapping[str, Column]
) -> DataFrame:
    """Compute mean score, mean income and high-value share per cohort, given each cohort's name and condition."""
    metric_columns = {
        "avg_probability": SCORE_COL,
        "avg_income": "annual_income",
        "high_value_share": "high_value",
    }
    rows = [
        {"segment": segment}
        | {
            name: avg(when(is_member, col(source_col)))
            for name, source_col in metric_columns.items()
        }
        for segment, is_member in cohorts.items()
    ]
    return profiled_prospects.select(stack_rows(rows))


def cohort_comparison(
    prospects: DataFrame, customers: DataFrame, sizes: Sequence[int] = COHORT_SIZES
) -> DataFrame:
    """Return the ``compute_cohort_means`` metrics for each top-N cohort and for all prospects."""
    top_prospects = with_profiles(get_top_prospects(prospects, max(sizes)), customers)
    top_cohorts = compute_cohort_means(
        top_prospects, {f"Top {size}": col(RANK_COL) <= size for size in sizes}
    )
    return top_cohorts.union(
        compute_cohort_means(
            with_profiles(prospects, customers), {ALL_PROSPECTS_COHORT: lit(True)}
        )
    )


def compute_kpis(
    prospects: DataFrame, profiled_prospects: DataFrame, criteria: Targeting
) -> DataFrame:
    """Return one row with the ranked and targeted counts, mean and median scores, and the high-value share.

    ``profiled_prospects`` holds the same prospects joined to their profiles, and is scanned only once.
    """
    top_prospects = get_top_n_rows(
        prospects.select(CUSTOMER_ID_COL, SCORE_COL),
        prospect_sort_order(),
        max(COHORT_SIZES),
        RANK_COL,
    )
    top_means = [
        avg(when(col(RANK_COL) <= size, col(SCORE_COL))).alias(f"top_{size}_avg")
        for size in COHORT_SIZES
    ]
    overall = profiled_prospects.agg(
        count("*").alias("ranked_count"),
        least(count_if(criteria.admits()), lit(criteria.size)).alias("filtered_count"),
        avg(SCORE_COL).alias("avg_probability"),
        avg("high_value").alias("high_value_share"),
    )
    return overall.withColumn(
        "top", top_prospects.agg(struct(*top_means)).scalar()
    ).select(
        "ranked_count",
        "filtered_count",
        "avg_probability",
        lit(exact_percentile(prospects, SCORE_COL, 50))
        .cast("double")
        .alias("median_probability"),
        "top.*",
        "high_value_share",
    )


def product_mix(
    shortlist: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute the share of a shortlist that holds each product, among its known customers with accounts."""
    products, customers = (
        prefilter_by_keys(table, shortlist, CUSTOMER_ID_COL)
        for table in (products, customers)
    )
    account_holders = filter_known_customers(aggregate_accounts(products), customers)
    flags = {
        f"has_{name}": (col(f"cnt_{name}") > 0).cast("int") for name in PRODUCT_TYPES
    }
    return compute_ownership_shares(
        shortlist.join(account_holders, CUSTOMER_ID_COL).withColumns(flags)
    )


def compute_ownership_shares(ownership_flags: DataFrame) -> DataFrame:
    """Compute the mean of each product's ownership flag, ranked highest first. Null flags are ignored."""
    means = [
        {"product_flag": f"has_{name}", "share": avg(f"has_{name}")}
        for name in PRODUCT_TYPES
    ]
    shares = ownership_flags.select(stack_rows(means))
    ranked = get_top_n_rows(
        shares, [desc("share"), "product_flag"], len(PRODUCT_TYPES), "mix_rank"
    )
    return ranked.select("mix_rank", "product_flag", "share")


def compute_score_cutoffs(
    prospects: DataFrame, percentiles: Sequence[int], accuracy: int = 2_000
) -> DataFrame:
    """Compute approximate score percentiles in one pass, with a relative rank error of at most 1/``accuracy``."""
    score_stats = prospects.agg(
        count(SCORE_COL).alias("scored_rows"),
        percentile_approx(
            SCORE_COL, [percentile / 100 for percentile in percentiles], accuracy
        ).alias("cutoffs"),
    )
    return score_stats.select(
        stack_rows(
            [
                {
                    "score_percentile": percentile,
                    "scored_rows": col("scored_rows"),
                    "cutoff": col("cutoffs")[index],
                }
                for index, percentile in enumerate(percentiles)
            ]
        )
    )
