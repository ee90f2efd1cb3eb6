"""Categorical encoders. The mapping tables stay distributed, so any cardinality is supported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from leadlight.operators.joins import join_summary
from leadlight.operators.ordering import with_global_row_number


def index_distinct_values(df: DataFrame, column: str, index_col: str) -> DataFrame:
    """Return a column's distinct non-null values, each with its 1-based index in sort order."""
    ranked = with_global_row_number(
        df.select(column).dropna().distinct(), [column], index_col
    )
    return ranked.select(col(index_col).cast("int"), column)


def label_encode(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Add each value's 0-based index among the column's distinct values, sorted by code point."""
    codes = index_distinct_values(df, column, output_col).withColumn(
        output_col, col(output_col) - 1
    )
    return join_summary(df, codes, column).select(*df.columns, output_col)


def target_encode(
    df: DataFrame, labelled_df: DataFrame, column: str, label_col: str, output_col: str
) -> DataFrame:
    """Add the unsmoothed mean of ``label_col`` over the ``labelled_df`` rows in the same category.

    The result is null for null categories and for categories with no labelled rows.
    """
    category_means = labelled_df.groupBy(column).agg(avg(label_col).alias(output_col))
    return join_summary(df, category_means, column).select(*df.columns, output_col)
