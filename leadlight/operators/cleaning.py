"""Generic cleaning operators for duplicate and orphaned keys, inconsistent categories and missing values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, isnotnull, min_by, struct, when

from leadlight.functions.columns import as_column, quoted
from leadlight.functions.text import normalize_category, parse_date
from leadlight.operators.joins import join_lookup

# Sentinel values that replace missing numeric and categorical inputs to tree models.
MISSING_NUMBER = -1.0
MISSING_CATEGORY = "<UNK>"


def select_existing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the given columns in order, skipping any that do not exist."""
    return df.select(*[as_column(name) for name in columns if name in df.columns])


def rename_columns(
    df: DataFrame,
    mapping: Mapping[str, str] | None = None,
    drop: Iterable[str] = (),
    prefix: str = "",
) -> DataFrame:
    """Drop the ``drop`` columns, rename columns by ``mapping``, and prefix every remaining column name."""
    pruned_df = df.drop(*drop)
    return pruned_df.toDF(
        *[prefix + (mapping or {}).get(name, name) for name in pruned_df.columns]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def normalize_columns(
    df: DataFrame,
    categories: Mapping[str, Sequence[str]],
    date_cols: Sequence[str] = (),
) -> DataFrame:
    """Normalize categorical columns and parse date strings. ``categories`` maps columns to expected values."""
    normalized = {
        name: normalize_category(name, expected_values)
        for name, expected_values in categories.items()
    }
    return df.withColumns(normalized | {name: parse_date(name) for name in date_cols})


def deduplicate_by_key(
    df: DataFrame, key: str | Sequence[str], order_col: str | None = None
) -> DataFrame:
    """Keep the row with the lowest ``order_col`` for each key. ``order_col`` must be unique within a key.

    Without ``order_col``, keep the row that sorts first by value. If ``order_col`` is null for all of a key's rows,
    its non-key columns are null. Hot keys are reduced before the shuffle. Supports streaming DataFrames.
    """
    keys = [key] if isinstance(key, str) else list(key)
    value_cols = [name for name in df.columns if name not in keys]
    if not value_cols:
        return df.distinct()
    if order_col is None:
        return (
            df.groupBy(keys)
            .agg(F.min(struct(*map(as_column, value_cols))).alias("_row"))
            .select(*keys, "_row.*")
        )
    if df.isStreaming:
        return df.groupBy(keys).agg(
            *[min_by(as_column(name), order_col).alias(name) for name in value_cols]
        )
    # Each min_by would shuffle its own copy of ``order_col``. Spark also applies this window filter before the shuffle.
    row_number = F.row_number().over(
        Window.partitionBy(keys).orderBy(asc_nulls_last(order_col))
    )
    first_rows = df.withColumn("_place", row_number).filter(col("_place") == 1)
    return first_rows.select(
        *keys,
        *[
            when(isnotnull(order_col), as_column(name)).alias(name)
            for name in value_cols
        ],
    )


def drop_orphans(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key exists in ``parents``. Duplicate parent keys do not duplicate rows."""
    return join_lookup(children, parents.select(key).distinct(), key, "semi").select(
        *map(as_column, children.columns)
    )


def find_orphans(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key does not exist in ``parents``."""
    return join_lookup(children, parents.select(key).distinct(), key, "anti").select(
        *map(as_column, children.columns)
    )


def fill_missing(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
    number: float = MISSING_NUMBER,
    category: str = MISSING_CATEGORY,
) -> DataFrame:
    """Fill nulls and NaNs with constants, casting numeric columns to double and categorical columns to string."""
    target_types = dict.fromkeys(numeric_cols, "double") | dict.fromkeys(
        categorical_cols, "string"
    )
    typed_df = df.withColumns(
        {
            name: as_column(name).cast(data_type)
            for name, data_type in target_types.items()
        }
    )
    return typed_df.fillna(float(number), list(map(quoted, numeric_cols))).fillna(
        category, list(map(quoted, categorical_cols))
    )
