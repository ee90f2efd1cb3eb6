"""Column profiling and data quality checks that flag columns unsuitable as features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bround,
    count,
    count_if,
    desc,
    expr,
    greatest,
    inline,
    least,
    lit,
    spark_partition_id,
    try_divide,
    when,
)

from leadlight.functions.columns import ColumnOrName, as_column, quoted
from leadlight.operators.ordering import get_top_n_rows
from leadlight.sources.literals import create_literal_df

# The highest null ratio, or distinct ratio, at which a column passes the corresponding check.
MAX_SHARE = 0.5
PASS, FAIL = "Pass", "-- Fail --"
SHARE_DECIMALS = 4
# 2^15 HyperLogLog registers give a standard error of about 0.6% for at most 32 KiB per column.
_SKETCH_BITS = 15
_MERGE_BUCKETS = 256


def check_share(ratio: ColumnOrName) -> Column:
    """Return ``PASS`` if the ratio is at most ``MAX_SHARE`` and ``FAIL`` otherwise. A null ratio fails."""
    return when(as_column(ratio) <= MAX_SHARE, PASS).otherwise(FAIL)


def null_counts(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count`` and ``null_count`` for each column, overall or per group, in one pass."""
    columns = list(columns or df.drop(*by).columns)
    non_null_counts = array(*[count(as_column(name)) for name in columns])
    counts_df = df.groupBy(*by).agg(
        count("*").alias("row_count"), non_null_counts.alias("filled")
    )
    per_column_df = counts_df.select(
        *by,
        "row_count",
        inline(arrays_zip(lit(columns).alias("column_name"), "filled")),
    )
    return per_column_df.select(
        *by, "column_name", "row_count", expr("row_count - filled AS null_count")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact null and distinct counts per column, their ratios to the row count, and a pass/fail check on each."""
    unpivoted_df = _unpivot_cells(df)
    value_cols = unpivoted_df.columns[1:]
    is_not_null = expr(" OR ".join(f"{col} IS NOT NULL" for col in value_cols))
    frequencies_df = (
        unpivoted_df.groupBy(*unpivoted_df.columns)
        .count()
        .select("position", is_not_null.alias("is_value"), "count")
    )
    counts_df = frequencies_df.groupBy("position").agg(
        F.sum(when(F.col("is_value"), F.col("count"))).alias("not_null_count"),
        F.sum(when(~F.col("is_value"), F.col("count"))).alias("null_count"),
        count_if("is_value").alias("distinct_count"),
    )
    schema_df = create_literal_df(
        df.sparkSession,
        [
            (position, field.name, field.dataType.simpleString())
            for position, field in enumerate(df.schema)
        ],
        "position int, column_name string, data_type string",
    )
    row_count = F.col("not_null_count") + F.col("null_count")
    metrics = ("null", "distinct")
    ratios = {
        f"{metric}_pct": bround(
            try_divide(f"{metric}_count", row_count), SHARE_DECIMALS
        )
        for metric in metrics
    }
    checks = {f"{metric}_check": check_share(f"{metric}_pct") for metric in metrics}
    return (
        schema_df.join(counts_df, "position", "left")
        .drop("position")
        .fillna(0)
        .withColumns(ratios)
        .withColumns(checks)
    )


def approx_column_profile(df: DataFrame) -> DataFrame:
    """Compute exact null counts and approximate distinct counts per column, without shuffling any raw values."""
    # Hash the values first, because the HLL sketch skips empty strings and supports few data types.
    hashed_df = df.selectExpr(
        *[
            f"IF({name} IS NULL, NULL, xxhash64({name}))"
            for name in map(quoted, df.columns)
        ]
    )
    hash_cols = [f"c{position}" for position in range(len(df.columns))]
    # Pre-aggregate by bucket so that the final task does not have to merge a sketch from every input partition.
    bucketed_df = hashed_df.toDF(*hash_cols).withColumn(
        "lane", spark_partition_id() % _MERGE_BUCKETS
    )
    per_bucket_df = bucketed_df.groupBy("lane").agg(
        count("*").alias("rows"),
        *[
            expr(
                f"struct(count({c}) AS filled, hll_sketch_agg({c}, {_SKETCH_BITS}) AS sketch) AS {c}"
            )
            for c in hash_cols
        ],
    )
    merge_template = "struct(ifnull(sum({0}.filled), 0) AS filled, hll_sketch_estimate(hll_union_agg({0}.sketch)) AS estimate)"
    stats_df = per_bucket_df.selectExpr(
        "ifnull(sum(rows), 0) AS row_count",
        f"array({', '.join(map(merge_template.format, hash_cols))}) AS found",
    )
    per_column_df = stats_df.select(
        "row_count", inline(arrays_zip(lit(df.columns).alias("column_name"), "found"))
    )
    distinct_count = least("found.estimate", "found.filled")
    return per_column_df.select(
        "column_name",
        "row_count",
        (F.col("row_count") - F.col("found.filled")).alias("null_count"),
        distinct_count.alias("approx_distinct"),
        check_share(distinct_count / greatest("row_count", lit(1))).alias(
            "distinct_check"
        ),
    )


def value_counts(df: DataFrame, column: str, n: int = 10) -> DataFrame:
    """Return the ``n`` most frequent non-null values of a column, without normalizing them."""
    frequencies_df = (
        df.dropna(subset=column).groupBy(column).agg(count("*").alias("row_count"))
    )
    ranked_df = get_top_n_rows(
        frequencies_df, [desc("row_count"), column], n, "frequency_rank"
    )
    return ranked_df.select("frequency_rank", column, "row_count")


def _unpivot_cells(df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, with the source column's position and one value column per data type.

    Several ``count_distinct`` calls in one aggregation would instead shuffle one value column per source column.
    """
    data_types = list(dict.fromkeys(field.dataType for field in df.schema))
    stack_args = [
        ", ".join(
            [
                str(position),
                *(
                    quoted(field.name) if field.dataType == data_type else "NULL"
                    for data_type in data_types
                ),
            ]
        )
        for position, field in enumerate(df.schema)
    ]
    stacked_df = df.selectExpr(f"stack({len(stack_args)}, {', '.join(stack_args)})")
    return stacked_df.toDF(
        "position", *[f"slot_{index}" for index in range(len(data_types))]
    )
