"""Univariate feature screening before modelling: summary statistics and single-feature AUC."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    isnull,
    stddev_samp,
    when,
)

from leadlight.functions.columns import as_column
from leadlight.operators import metrics
from leadlight.operators.ordering import get_top_n_rows
from leadlight.sources.literals import create_literal_df

# Features tie if their AUC's distance from 0.5 is equal to this many decimal places.
_TIE_DECIMALS = 9
_GROUP_COLUMNS = ["feature_name"]


def screen_features(
    labelled_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Return one row per numeric feature, ranked by its AUC-ROC's distance from 0.5. Nulls are only counted.

    The label counts per distinct value are sorted once, for all features together, and give both the
    exact AUC and the exact median. ``labelled_df`` is read twice, so it should be materialized.
    """
    numeric_df = labelled_df.select(
        label_col,
        *[as_column(name).cast("double").alias(name) for name in feature_cols],
    )
    unpivoted_df = numeric_df.unpivot(
        label_col, list(map(as_column, feature_cols)), "feature_name", "value"
    )
    stats_df = unpivoted_df.groupBy(*_GROUP_COLUMNS).agg(
        count("value").alias("filled_count"),
        count_if(isnull("value")).alias("null_count"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    thresholds_df = metrics.compute_threshold_counts(
        unpivoted_df, "value", label_col, _GROUP_COLUMNS
    )
    # Counts accumulate in descending order, so each middle value is the highest threshold that reaches its rank.
    twice_cum_count = expr("2 * (cum_pos + cum_neg)")
    total = expr("total_pos + total_neg")
    upper, lower = (
        F.max(when(cond, col("threshold")))
        for cond in (twice_cum_count >= total, twice_cum_count > total)
    )
    median = upper / 2 + lower / 2
    rank_stats_df = thresholds_df.groupBy(*_GROUP_COLUMNS).agg(
        median.alias("median_value"), metrics.area_under_roc().alias("auc_roc")
    )

    default_rows = [(name, 0, 0) for name in feature_cols]
    defaults_df = create_literal_df(
        labelled_df.sparkSession,
        default_rows,
        "feature_name string, filled_count long, null_count long",
    )
    metrics_df = metrics.join_group_metrics(
        _GROUP_COLUMNS, defaults_df, stats_df, rank_stats_df
    )
    signal_strength = F.round(F.abs(col("auc_roc") - 0.5), _TIE_DECIMALS)
    ranked_df = get_top_n_rows(
        metrics_df,
        [signal_strength.desc_nulls_last(), *_GROUP_COLUMNS],
        len(feature_cols),
        "signal_rank",
    )
    return ranked_df.select(
        *stats_df.columns[:-1], "median_value", "max_value", "auc_roc", "signal_rank"
    )
