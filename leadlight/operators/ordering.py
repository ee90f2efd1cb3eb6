"""Ranks, running totals and percentiles over tables of any size.

A window over a whole table, or over one large group, runs in a single task. These operators
range-partition the table instead, compute within each range, and add an offset from the preceding
ranges. Where the range boundaries come from sampling, the sorted ranges are materialized first, so
that the per-range offsets and the rows they apply to come from the same sort.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    floor,
    get,
    lead,
    lit,
    min_by,
    monotonically_increasing_id,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
)

from leadlight.functions.columns import ColumnOrName, as_column, collection_literal
from leadlight.functions.draws import Draws
from leadlight.session import shuffle_partitions
from leadlight.sources.scratch import pin, store

RANDOM_RANGE, DRAW = "_random_range", "_draw"
_START = "_random_range_start"
_TOTAL = "_random_range_total"
_RANGE = "_range"
_INDEX = "_index"
_SOURCE = "_source"
_EVERYTHING = "_everything"
# monotonically_increasing_id() stores the row index within a partition in its lowest 33 bits.
_ROWS_PER_TASK = 1 << 33
_SKETCH_ACCURACY = 2_000
_RANDOM_RANGES_PER_PARTITION = 64
_MAX_RANDOM_RANGES = 1 << 18


def with_global_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    *,
    in_order: bool = False,
) -> DataFrame:
    """Add a 1-based row number over the whole table, without gaps or duplicates.

    Rows that tie on ``order_by`` get consecutive numbers. The result is materialized, so it is cheap to
    read more than once. With ``in_order`` it is a checkpoint, whose partitions and rows stay sorted,
    so that it can be written in order without another sort.
    """
    partitioned_df = (pin if in_order else store)(
        _range_partition_and_sort(df, order_by)
    )
    row_number = F.col(_INDEX) + 1
    if _has_multiple_partitions(partitioned_df):
        range_sizes = dict(partitioned_df.groupBy(_RANGE).count().collect())
        offsets = itertools.accumulate(
            (
                range_sizes.get(range_id, 0)
                for range_id in range(max(range_sizes, default=0))
            ),
            initial=0,
        )
        row_number += get(
            collection_literal(list(offsets), "array<bigint>"), F.col(_RANGE)
        )
    return partitioned_df.withColumn(output_col, row_number).drop(_RANGE, _INDEX)


def with_random_row_number(
    df: DataFrame, rng: Draws, output_col: str, total_col: str | None = None
) -> DataFrame:
    """Add a 1-based row number in random order and, optionally, the total row count as ``total_col``.

    Uniform values spread evenly over fixed range boundaries, so this needs no sampling or materialization. If
    ``with_random_range`` and ``with_range_offset`` were already applied with the same ``rng``, those ranges are reused.
    """
    local_row_number = F.row_number().over(random_order_window(rng))
    if _START in df.columns:
        numbered_df = df.withColumn(output_col, local_row_number)
    else:
        bucketed_df = with_random_range(df, rng)
        numbered_df = with_range_offset(
            bucketed_df.withColumn(output_col, local_row_number),
            count_rows_per_range(bucketed_df),
        )
    output_exprs = {output_col: F.col(output_col) + F.col(_START)} | (
        {total_col: F.col(_TOTAL)} if total_col else {}
    )
    return numbered_df.withColumns(output_exprs).drop(
        RANDOM_RANGE, DRAW, _START, _TOTAL
    )


def with_random_range(df: DataFrame, rng: Draws) -> DataFrame:
    """Add a uniform random value as ``DRAW`` and the bucket it falls into as ``RANDOM_RANGE``."""
    return df.withColumn(DRAW, rng.uniform()).withColumn(
        RANDOM_RANGE, floor(F.col(DRAW) * _num_random_ranges(df))
    )


def random_order_window(rng: Draws, *tiebreakers: Column) -> WindowSpec:
    """Return a window partitioned by random range and ordered by ``DRAW``, the random key, then ``tiebreakers``."""
    return Window.partitionBy(RANDOM_RANGE).orderBy(DRAW, rng.key, *tiebreakers)


def count_rows_per_range(bucketed_df: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Count the ``rows`` in each random range, with every row counted ``weight`` times."""
    # One row per range. The limit drops no rows; it gives the optimizer a size bound for windows and broadcasts.
    return (
        bucketed_df.groupBy(RANDOM_RANGE)
        .agg(F.sum(lit(weight)).alias("rows"))
        .limit(_num_random_ranges(bucketed_df))
    )


def find_skewed_ranges(range_sizes: DataFrame, tolerance: int) -> DataFrame:
    """Return the random ranges whose ``rows`` exceed twice the mean by more than ``tolerance``. The limit drops no rows."""
    num_ranges = _num_random_ranges(range_sizes)
    sizes_with_mean = range_sizes.limit(num_ranges).withColumn(
        "share", F.sum("rows").over(Window.partitionBy()) / num_ranges
    )
    return sizes_with_mean.filter(
        F.col("rows") > 2 * F.col("share") + tolerance
    ).select(RANDOM_RANGE)


def with_range_offset(bucketed_df: DataFrame, range_sizes: DataFrame) -> DataFrame:
    """Add the number of rows in all preceding random ranges, and the total row count."""
    offsets_df = range_sizes.select(
        RANDOM_RANGE,
        (F.sum("rows").over(Window.orderBy(RANDOM_RANGE)) - F.col("rows")).alias(
            _START
        ),
        F.sum("rows").over(Window.partitionBy()).alias(_TOTAL),
    )
    return bucketed_df.join(broadcast(offsets_df), RANDOM_RANGE, "left")


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    value_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add three columns per value column, computed within each ``by`` group sorted by ``order_by``.

    ``cum_<col>`` sums up to and including the current row, ``total_<col>`` sums the whole group, and
    ``next_<col>`` is the next row's value, or null in the last row. A large group is split across
    multiple range partitions.
    """
    group_cols = list(by) or [_EVERYTHING]
    partitioned_df = store(
        _range_partition_and_sort(
            df.withColumn(_EVERYTHING, lit(True)), [*by, *order_by]
        )
    )
    window = Window.partitionBy(_RANGE, *group_cols).orderBy(_INDEX)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    output_exprs: dict[str, Column] = {}
    for col in value_cols:
        output_exprs[f"cum_{col}"] = F.sum(col).over(running_window)
        output_exprs[f"total_{col}"] = F.sum(col).over(full_window)
        output_exprs[f"next_{col}"] = lead(col).over(window)

    if _has_multiple_partitions(partitioned_df):
        keyed_df = partitioned_df.withColumn("_group", struct(*group_cols))
        # One task per range; hash partitioning on so few keys would cause collisions and skew.
        repartitioned_df = keyed_df.repartitionById(
            len(partitioned_df.inputFiles()), _RANGE
        )
        partitioned_df = repartitioned_df.join(
            broadcast(_compute_boundary_offsets(keyed_df, value_cols)),
            [_RANGE, "_group"],
            "left",
        )
        for col in value_cols:
            output_exprs[f"cum_{col}"] += coalesce(f"_before_{col}", lit(0))
            output_exprs[f"total_{col}"] = coalesce(
                f"_total_{col}", output_exprs[f"total_{col}"]
            )
            output_exprs[f"next_{col}"] = coalesce(
                output_exprs[f"next_{col}"], f"_next_{col}"
            )
    return partitioned_df.select(
        *df.columns, *[expr.alias(name) for name, expr in output_exprs.items()]
    )


def get_top_n_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` rows, overall or per group, with a 1-based rank. Ties do not add extra rows.

    A local top-N runs first on each subset of the input, so the final step ranks only a few candidates.
    """
    if not by:
        candidates_df = df.orderBy(*order_by).limit(n)
    else:
        num_buckets = math.isqrt(shuffle_partitions(df.sparkSession)) * 4
        local_rank = F.row_number().over(
            Window.partitionBy(*by, _SOURCE).orderBy(*order_by)
        )
        candidates_df = (
            df.withColumn(_SOURCE, spark_partition_id() % num_buckets)
            .withColumn(rank_col, local_rank)
            .filter(F.col(rank_col) <= n)
            .drop(_SOURCE)
        )
    ranked_df = candidates_df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= n) if by else ranked_df


def exact_percentile(
    df: DataFrame, column: ColumnOrName, percent: float
) -> float | None:
    """Return the linearly interpolated percentile of a column of finite values, or None if it is all null.

    Spark's ``percentile`` collects every distinct value in one task. Here a sketch first bounds
    the result. The values below and above the bounds are then aggregated into one row each, which
    keeps their count and the value closest to the bound, and only the few remaining rows are sorted.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"a percentile lies between 0 and 100, unlike {percent}")
    values_df = df.select(as_column(column).cast("double").alias("value")).dropna()
    quantile = percent / 100
    margin = 4 / _SKETCH_ACCURACY
    bounds_agg = percentile_approx(
        "value",
        [max(quantile - margin, 0.0), min(quantile + margin, 1.0)],
        _SKETCH_ACCURACY,
    )
    row_count, bounds = values_df.agg(count("value"), bounds_agg).first()
    if row_count == 0:
        return None

    low, high = bounds
    bucket = (
        when(F.col("value") < low, -math.inf)
        .when(F.col("value") > high, math.inf)
        .otherwise(F.col("value"))
    )
    bucket_value = when(F.max("value") < low, F.max("value")).otherwise(F.min("value"))
    histogram_df = values_df.groupBy(bucket.alias("cell")).agg(
        bucket_value.alias("value"), count("*").alias("rows")
    )
    position = (row_count - 1) * quantile
    neighbour_aggs = [
        F.min(when(F.col("cum_rows") > index, F.col("value")))
        for index in (math.floor(position), math.ceil(position))
    ]
    lower_value, upper_value = (
        with_running_totals(histogram_df, ["value"], ["rows"])
        .agg(*neighbour_aggs)
        .first()
    )
    # Use exact arithmetic so that the result is correctly rounded and cannot overflow.
    return float(
        Fraction(lower_value)
        + (Fraction(upper_value) - Fraction(lower_value)) * Fraction(position % 1)
    )


def _num_random_ranges(df: DataFrame) -> int:
    return min(
        _RANDOM_RANGES_PER_PARTITION * shuffle_partitions(df.sparkSession),
        _MAX_RANDOM_RANGES,
    )


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition and sort the table, adding each row's partition ID and its index within that partition.

    The source partition ID is the last partitioning key, so even a heavily skewed sort key is split.
    """
    return (
        df.withColumn(_SOURCE, spark_partition_id())
        .repartitionByRange(*order_by, _SOURCE)
        .drop(_SOURCE)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                _RANGE: spark_partition_id(),
                _INDEX: monotonically_increasing_id() % _ROWS_PER_TASK,
            }
        )
    )


def _has_multiple_partitions(df: DataFrame) -> bool:
    return (
        len(df.inputFiles()) or df._jdf.queryExecution().toRdd().getNumPartitions()
    ) > 1


def _compute_boundary_offsets(
    partitioned_df: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """For groups that span ranges, compute each range's preceding sum, group total and the next range's first value.

    Only the first and last group of a range can cross its boundaries, so the result has at most two rows
    per range, regardless of the number of groups.
    """
    range_sums = partitioned_df.groupBy(_RANGE, "_group").agg(
        *[F.sum(col).alias(col) for col in value_cols],
        *[min_by(col, _INDEX).alias(f"_first_{col}") for col in value_cols],
    )
    window = Window.partitionBy("_group").orderBy(_RANGE)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        range_sums.select(
            _RANGE,
            "_group",
            count("*").over(full_window).alias("_ranges"),
            *[
                F.sum(col).over(preceding_window).alias(f"_before_{col}")
                for col in value_cols
            ],
            *[
                F.sum(col).over(full_window).alias(f"_total_{col}")
                for col in value_cols
            ],
            *[
                lead(f"_first_{col}").over(window).alias(f"_next_{col}")
                for col in value_cols
            ],
        )
        .filter(F.col("_ranges") > 1)
        .drop("_ranges")
    )
