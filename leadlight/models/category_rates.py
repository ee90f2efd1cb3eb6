"""Smoothed target encoding, which lets trees split nominal features as numeric ones.

A category index would have to fit in a single process and within MLlib's bin limit. Target encoding
needs only an aggregation and a join, so it scales to any cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from leadlight.functions.draws import Draws
from leadlight.operators.joins import join_summary
from leadlight.sources.scratch import store

NUM_FOLDS = 5
# Weight of the prior, in rows, when shrinking a category's positive rate towards the global rate.
SMOOTHING_ROWS = 20
_FOLD_COL = "_fold"


@dataclass(frozen=True)
class TargetEncoding:
    """Per-category positive rates fitted on a training set. Unseen categories fall back to the global rate."""

    columns: Sequence[str]
    table: DataFrame | None
    overall: float
    folds: Draws

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        columns: Sequence[str],
        label_col: str,
        global_rate: float,
        fold_rng: Draws,
    ) -> TargetEncoding:
        """Fit the encoding for all columns in one pass. ``fold_rng`` assigns folds by training row key."""
        if not columns:
            return cls(columns, None, global_rate, fold_rng)

        def smoothed_rate(num_positives: Column, num_rows: Column) -> Column:
            return (num_positives + global_rate * SMOOTHING_ROWS) / (
                num_rows + SMOOTHING_ROWS
            )

        unpivoted_df = _with_fold(train_df, fold_rng).unpivot(
            [_FOLD_COL, label_col], list(columns), "_column", "_value"
        )
        counts_df = unpivoted_df.groupBy("_column", "_value", _FOLD_COL).agg(
            F.sum(label_col).alias("hits"), count("*").alias("rows")
        )
        category_window = Window.partitionBy("_column", "_value")
        total_positives = F.sum("hits").over(category_window)
        total_rows = F.sum("rows").over(category_window)
        rates_df = counts_df.select(
            "_column",
            "_value",
            _FOLD_COL,
            (col(_FOLD_COL) == F.min(_FOLD_COL).over(category_window)).alias(
                "is_first"
            ),
            smoothed_rate(total_positives, total_rows).alias("whole_rate"),
            smoothed_rate(
                total_positives - col("hits"), total_rows - col("rows")
            ).alias("others_rate"),
        )
        return cls(columns, store(rates_df), global_rate, fold_rng)

    @property
    def names(self) -> list[str]:
        """The names of the encoded columns."""
        return [f"_{name}_rate" for name in self.columns]

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the encoded columns for scoring, using a single rate per category across all folds."""
        return (
            self._join(df, self.table.filter("is_first"), "whole_rate")
            if self.columns
            else df
        )

    def encode_for_training(self, train_df: DataFrame) -> DataFrame:
        """Add the encoded columns for training, using out-of-fold rates to prevent target leakage."""
        if not self.columns:
            return train_df
        return self._join(
            _with_fold(train_df, self.folds), self.table, "others_rate", _FOLD_COL
        ).drop(_FOLD_COL)

    def _join(
        self, df: DataFrame, rates_df: DataFrame, rate_col: str, *extra_join_keys: str
    ) -> DataFrame:
        for input_col, output_col in zip(self.columns, self.names):
            lookup_df = (
                rates_df.filter(col("_column") == input_col)
                .select("_value", *extra_join_keys, rate_col)
                .toDF(input_col, *extra_join_keys, output_col)
            )
            df = join_summary(df, lookup_df, [input_col, *extra_join_keys])
        return df.fillna(self.overall, self.names)


def _with_fold(train_df: DataFrame, fold_rng: Draws) -> DataFrame:
    return train_df.withColumn(_FOLD_COL, fold_rng.integer(1, NUM_FOLDS))
