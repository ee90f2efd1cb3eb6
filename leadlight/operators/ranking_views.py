"""The seven campaign views, all derived from one ranking table that includes the customer features."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array_position, col, lit, row_number
from pyspark.sql.types import NumericType

from leadlight.functions.columns import stack_rows
from leadlight.operators import campaign
from leadlight.operators.campaign import COHORT_SIZES, RANK_COL, SCORE_COL, Targeting
from leadlight.operators.encoding import index_distinct_values
from leadlight.operators.features import (
    CUSTOMER_ID_COL,
    CUSTOMER_NUMERIC_COLUMNS,
    PRODUCT_TYPES,
)

# The columns shown to sales staff in the preview and in the target list.
PREVIEW_COLUMNS = (
    RANK_COL,
    CUSTOMER_ID_COL,
    SCORE_COL,
    *CUSTOMER_NUMERIC_COLUMNS,
    "num_products",
    "product_diversity",
    "total_digital_activity",
    "high_value",
    "state",
)
TARGET_LIST_COLUMNS = (
    RANK_COL,
    CUSTOMER_ID_COL,
    SCORE_COL,
    "state",
    "annual_income",
    "credit_score",
    "num_products",
    "product_diversity",
    "avg_monthly_logins",
    "total_digital_activity",
    "high_value",
    *(f"has_{name}" for name in PRODUCT_TYPES),
)
PREVIEW_ROWS, SUMMARY_STATES = 100, 15


class ViewSpec(NamedTuple):
    """A view's builder function, its 1-based row position expression, and the column that identifies a row."""

    build: Callable[[], DataFrame]
    position: Column
    item: str | None

    def as_figures(self, section: str, view_df: DataFrame) -> DataFrame:
        """Unpivot the built view to long format, with one row per input row and numeric column."""
        numeric_cols = [
            field.name
            for field in view_df.schema
            if isinstance(field.dataType, NumericType)
        ]
        return view_df.withColumn("row_position", self.position.cast("long")).select(
            lit(section).alias("section"),
            "row_position",
            (col(self.item) if self.item else lit(None).cast("string")).alias("item"),
            stack_rows(
                [
                    {"column_name": name, "figure": col(name).cast("double")}
                    for name in numeric_cols
                ]
            ),
        )


def build_campaign_views(
    ranking_df: DataFrame, criteria: Targeting
) -> dict[str, ViewSpec]:
    """Return the view specs by name. ``criteria`` affects only the target list, its summary by state and its count."""
    preview_df = ranking_df.filter(col(RANK_COL) <= PREVIEW_ROWS)
    targets_df = (
        ranking_df.filter(criteria.admits()).orderBy(RANK_COL).limit(criteria.size)
    )
    cohorts = {f"Top {size}": col(RANK_COL) <= size for size in COHORT_SIZES} | {
        campaign.ALL_PROSPECTS_COHORT: lit(True)
    }
    return {
        "campaign_kpis": ViewSpec(
            lambda: campaign.compute_kpis(ranking_df, ranking_df, criteria),
            lit(1),
            None,
        ),
        "top_customers": ViewSpec(
            lambda: preview_df.orderBy(RANK_COL).select(*PREVIEW_COLUMNS),
            col(RANK_COL),
            CUSTOMER_ID_COL,
        ),
        "campaign_filter": ViewSpec(
            lambda: targets_df.select(*TARGET_LIST_COLUMNS),
            _row_position([col(RANK_COL)]),
            CUSTOMER_ID_COL,
        ),
        "campaign_states": ViewSpec(
            lambda: index_distinct_values(ranking_df, "state", "sort_position"),
            col("sort_position"),
            "state",
        ),
        "segment_summary": ViewSpec(
            lambda: campaign.summarize_by_state(targets_df, SUMMARY_STATES),
            _row_position(campaign.state_sort_order()),
            "state",
        ),
        "cohort_comparison": ViewSpec(
            lambda: campaign.compute_cohort_means(ranking_df, cohorts),
            array_position(lit(list(cohorts)), col("segment")),
            "segment",
        ),
        "product_mix": ViewSpec(
            lambda: campaign.compute_ownership_shares(preview_df).withColumnRenamed(
                "share", f"share_of_top_{PREVIEW_ROWS}"
            ),
            col("mix_rank"),
            "product_flag",
        ),
    }


def _row_position(order_by: Sequence[Column]) -> Column:
    """Return a 1-based row number. The window is unpartitioned, so use it only on DataFrames bounded by a limit."""
    return row_number().over(Window.orderBy(*order_by))
