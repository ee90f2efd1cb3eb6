"""Exact evaluation metrics for predictions.

Every operator takes optional ``by`` columns, so one job evaluates all teams, models or segments.
Labels are 0 or 1. Curves are built from label counts per distinct score, which aggregates tied
scores before any shuffle, and from running totals that avoid processing a whole group in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    percentile_approx,
    rint,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from leadlight.functions.columns import ColumnOrName, as_column
from leadlight.functions.numbers import round_scaled
from leadlight.operators.cleaning import union_all
from leadlight.operators.ordering import with_running_totals, get_top_n_rows

# The cutoffs k at which ranking metrics are computed.
TOP_K_VALUES = (100, 500, 1000)
MAX_FALSE_POSITIVE_RATE = 0.05
MAX_TABLE_FPR_PERCENT = 10
ERROR_STAT_COLUMNS = (
    "truths",
    "squared_error",
    "absolute_error",
    "truth_mean",
    "truth_scatter",
    "truth_min",
    "truth_max",
)


def compute_threshold_counts(
    df: DataFrame, score_col: str, label_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return label counts per distinct score, as ``threshold``; the input to every curve and curve metric.

    ``pos`` and ``neg`` count the labels at exactly that score, ``cum_*`` those at or above it,
    ``total_*`` those in the whole group, and ``next_*`` those at the next lower score.
    """
    return accumulate_label_counts(
        count_labels_by_score(df, score_col, label_col, by), by
    )


def count_labels_by_score(
    df: DataFrame, score_col: str, label_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``pos`` and ``neg`` labels per distinct score, as ``threshold``. The counts are additive across batches."""
    return (
        df.filter(col(score_col).isNotNull() & col(label_col).isNotNull())
        .groupBy(*by, col(score_col).alias("threshold"))
        .agg(
            count_if(col(label_col) == 1).alias("pos"),
            count_if(col(label_col) != 1).alias("neg"),
        )
    )


def accumulate_label_counts(
    label_counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add running totals to the output of ``count_labels_by_score``, as described in ``compute_threshold_counts``."""
    return with_running_totals(label_counts, [desc("threshold")], ["pos", "neg"], by)


def roc_curve(threshold_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the corner points of the ROC curve, starting from the origin at an infinite threshold."""
    point = struct(
        "threshold",
        col("cum_neg").alias("false_positives"),
        col("cum_pos").alias("true_positives"),
    )
    zero = lit(0).cast("long")
    origin = struct(
        lit(math.inf).alias("threshold"),
        zero.alias("false_positives"),
        zero.alias("true_positives"),
    )
    points = when(_is_first_threshold(), array(origin, point)).otherwise(array(point))
    return (
        threshold_counts.filter(_is_roc_corner())
        .select(*by, inline(points), "total_neg", "total_pos")
        .withColumn("fpr", try_divide("false_positives", "total_neg"))
        .withColumn("tpr", try_divide("true_positives", "total_pos"))
        .drop("total_neg", "total_pos")
    )


def pr_curve(threshold_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return precision and recall at every distinct score."""
    predicted_positives = col("cum_pos") + col("cum_neg")
    return threshold_counts.select(
        *by,
        "threshold",
        predicted_positives.alias("flagged"),
        col("cum_pos").alias("true_positives"),
        (col("cum_pos") / predicted_positives).alias("precision_rate"),
        try_divide("cum_pos", "total_pos").alias("recall_rate"),
    )


def build_threshold_table(
    threshold_counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the highest threshold and its recall for each rounded false positive rate from 1% to 10%."""
    return (
        roc_curve(threshold_counts, by)
        .withColumn("fpr_percent", rint(col("fpr") * 100).cast("int"))
        .filter(col("fpr_percent").between(1, MAX_TABLE_FPR_PERCENT))
        .groupBy(*by, "fpr_percent")
        .agg(
            (col("fpr_percent") / 100).alias("fpr"),
            round_scaled(F.min("tpr"), 2).alias("tpr"),
            round_scaled(F.max("threshold"), 2).alias("threshold"),
        )
    )


def compute_curve_metrics(
    threshold_counts: DataFrame,
    by: Sequence[str] = (),
    max_fpr: float = MAX_FALSE_POSITIVE_RATE,
) -> DataFrame:
    """Compute ``pairs``, ``positives`` and three curve metrics, each null if a class it needs is absent.

    ``auc_roc`` gives ties half credit. ``auc_pr`` is the trapezoidal area starting from recall 0 and precision
    1. ``recall_at_fpr`` is the highest recall of a ROC corner point within ``max_fpr``, without interpolation.
    """
    pos, neg, cum_pos, cum_neg = (
        col(name) for name in ("pos", "neg", "cum_pos", "cum_neg")
    )
    positives, negatives = F.sum(pos), F.sum(neg)
    precision = cum_pos / (cum_pos + cum_neg)
    prev_precision = coalesce(
        try_divide(cum_pos - pos, cum_pos + cum_neg - pos - neg), lit(1.0)
    )
    within_max_fpr = _is_roc_corner() & (try_divide(cum_neg, "total_neg") <= max_fpr)
    max_true_positives = F.max(when(within_max_fpr, cum_pos).otherwise(0))
    return threshold_counts.groupBy(*by).agg(
        coalesce(positives + negatives, lit(0)).alias("pairs"),
        coalesce(positives, lit(0)).alias("positives"),
        area_under_roc().alias("auc_roc"),
        try_divide(F.sum(pos * (precision + prev_precision)), positives * 2).alias(
            "auc_pr"
        ),
        when(negatives > 0, try_divide(max_true_positives, positives)).alias(
            "recall_at_fpr"
        ),
    )


def approx_auc(
    df: DataFrame,
    score_col: str,
    label_col: str,
    by: Sequence[str],
    max_error: float = 0.002,
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and AUC-ROC within ``max_error`` per group, in one pass without sorting the input.

    Each class is approximated by evenly spaced quantiles from a sketch with a guaranteed rank error.
    The AUC error is at most the sum of the two classes' rank errors, regardless of the score distribution.
    """
    num_quantiles = math.ceil(2 / max_error)
    accuracy = math.ceil(10 / max_error)
    probabilities = expr(
        f"array({', '.join(f'{(index + 0.5) / num_quantiles!r}D' for index in range(num_quantiles))})"
    )
    sketches = df.groupBy(*by, (col(label_col) == 1).alias("positive")).agg(
        F.count(score_col).alias("rows"),
        percentile_approx(score_col, probabilities, accuracy).alias("quantiles"),
    )
    is_positive = col("positive")
    label_counts = (
        sketches.select(
            *by, "positive", "rows", explode("quantiles").alias("threshold")
        )
        .groupBy(*by, "threshold")
        .agg(
            count_if(is_positive).alias("pos"),
            count_if(~is_positive).alias("neg"),
            F.max(when(is_positive, col("rows")).otherwise(0)).alias("positives"),
            F.max(when(~is_positive, col("rows")).otherwise(0)).alias("negatives"),
        )
    )
    # A plain window is safe here: each group has at most 2 * num_quantiles rows.
    threshold_counts = label_counts.withColumn(
        "cum_pos", F.sum("pos").over(Window.partitionBy(*by).orderBy(desc("threshold")))
    )
    return threshold_counts.groupBy(*by).agg(
        F.max("positives").alias("positives"),
        F.max("negatives").alias("negatives"),
        area_under_roc().alias("approx_auc"),
    )


def compute_top_k_stats(
    df: DataFrame,
    score_col: str,
    label_col: str,
    tiebreak_col: str,
    by: Sequence[str] = (),
    depths: Sequence[int] = TOP_K_VALUES,
) -> DataFrame:
    """Return one row per group with the inputs to ``precision_at``, ``map_at`` and ``average_precision_at``.

    For each k in ``depths`` these are ``size_k``, ``hits_k`` and ``precision_sum_k``, which sums the
    precision at the rank of every hit.
    """
    top_df = get_top_n_rows(
        df.select(*by, score_col, label_col, tiebreak_col),
        [desc(score_col), tiebreak_col],
        max(depths),
        "_rank",
        by,
    )
    rank = col("_rank")
    is_hit = col(label_col) == 1
    cum_hits = count_if(is_hit).over(Window.partitionBy(*by).orderBy(rank))
    aggs = []
    for k in depths:
        aggs += [
            count_if(rank <= k).alias(f"size_{k}"),
            count_if(is_hit & (rank <= k)).alias(f"hits_{k}"),
            F.sum(when(is_hit & (rank <= k), col("_precision"))).alias(
                f"precision_sum_{k}"
            ),
        ]
    return top_df.withColumn("_precision", cum_hits / rank).groupBy(*by).agg(*aggs)


def precision_at(k: int) -> Column:
    """Return the fraction of hits in the top k rows, or in all rows if there are fewer than k."""
    return _ratio_or_zero(f"hits_{k}", f"size_{k}")


def map_at(k: int, positives: ColumnOrName = "positives") -> Column:
    """Return the precision sum divided by ``min(positives, k)``, which penalizes missed positives."""
    return _ratio_or_zero(f"precision_sum_{k}", least(as_column(positives), lit(k)))


def average_precision_at(k: int) -> Column:
    """Return the mean precision over the hits in the top k rows. It is never below ``map_at``."""
    return _ratio_or_zero(f"precision_sum_{k}", f"hits_{k}")


def f1(predicted: Column, label_col: str) -> Column:
    """Return an aggregate for the F1 score of a binary prediction; 0 where it is undefined."""
    actual = col(label_col) == 1
    return _ratio_or_zero(
        count_if(predicted & actual) * 2, count_if(predicted) + count_if(actual)
    )


def binary_prediction_auc(predicted: Column, label_col: str) -> Column:
    """Return an aggregate for the AUC-ROC of a binary prediction; 0 if a class is absent.

    With two score values the area is the mean of the true positive and true negative rates.
    """
    actual = col(label_col) == 1
    positives = count_if(actual).cast("double")
    negatives = count_if(~actual).cast("double")
    weighted_correct = (
        count_if(predicted & actual) * negatives
        + count_if(~predicted & ~actual) * positives
    )
    return _ratio_or_zero(weighted_correct, positives * negatives * 2)


def regression_metric_aggs(prediction_col: str, target_col: str) -> dict[str, Column]:
    """Return aggregates for ``rmse``, ``mae`` and ``r2`` over the rows with a non-null target.

    R squared can be negative. For a constant target it is 1 if the fit is perfect and 0 otherwise.
    """
    error = col(prediction_col) - col(target_col)
    mse = avg(error * error)
    mae = avg(F.abs(error))
    r2 = when(
        F.min(target_col) == F.max(target_col), (mae == 0).cast("double")
    ).otherwise(1 - try_divide(mse, var_pop(target_col)))
    return {"rmse": sqrt(mse), "mae": mae, "r2": r2}


def error_stat_aggs(prediction_col: str, target_col: str) -> dict[str, Column]:
    """Return aggregates for ``ERROR_STAT_COLUMNS``, which determine R squared and can be merged across batches."""
    error = col(prediction_col) - col(target_col)
    count = F.count(target_col).cast("double")
    error_sums = [F.sum(error * error), F.sum(F.abs(error))]
    return dict(
        zip(
            ERROR_STAT_COLUMNS,
            [
                count,
                *error_sums,
                avg(target_col),
                var_pop(target_col) * count,
                F.min(target_col),
                F.max(target_col),
            ],
        )
    )


def merge_error_stat_aggs() -> dict[str, Column]:
    """Return aggregates that merge at most two rows produced by ``error_stat_aggs`` (Chan et al., 1979)."""
    count = F.sum("truths")
    mean_delta = F.max("truth_mean") - F.min("truth_mean")
    mean = try_divide(F.sum(col("truth_mean") * col("truths")), count)
    total_sum_of_squares = F.sum(
        "truth_scatter"
    ) + mean_delta * mean_delta * try_divide(F.min("truths") * F.max("truths"), count)
    error_sums = [F.sum("squared_error"), F.sum("absolute_error")]
    return dict(
        zip(
            ERROR_STAT_COLUMNS,
            [
                count,
                *error_sums,
                mean,
                total_sum_of_squares,
                F.min("truth_min"),
                F.max("truth_max"),
            ],
        )
    )


def r2_from_error_stats() -> Column:
    """Compute R squared, as defined in ``regression_metric_aggs``, from a row produced by ``error_stat_aggs``."""
    constant_target_r2 = (col("absolute_error") == 0).cast("double")
    r2 = 1 - try_divide("squared_error", "truth_scatter")
    return when(expr("truth_min = truth_max"), constant_target_r2).otherwise(r2)


def join_group_metrics(by: Sequence[str], *metric_dfs: DataFrame) -> DataFrame:
    """Combine DataFrames that have one row per group, like a null-safe full outer join on ``by``."""
    unioned_df = union_all(metric_dfs)
    return unioned_df.groupBy(*by).agg(
        *[F.max(name).alias(name) for name in unioned_df.columns if name not in by]
    )


def area_under_roc() -> Column:
    """Return an AUC-ROC aggregate over threshold counts.

    Each negative contributes the number of positives scored above it plus half of those tied with it.
    """
    doubled_concordant_pairs = col("neg").cast("double") * (
        col("cum_pos") * 2 - col("pos")
    )
    return try_divide(
        F.sum(doubled_concordant_pairs), F.sum("pos") * 2.0 * F.sum("neg")
    )


def _is_first_threshold() -> Column:
    return expr("cum_pos = pos AND cum_neg = neg")


def _is_roc_corner() -> Column:
    """Return whether a threshold is an endpoint of the ROC curve or has different label counts from the next one."""
    return _is_first_threshold() | expr(
        "next_pos IS NULL OR next_pos != pos OR next_neg != neg"
    )


def _ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
