"""Order-preserving mappings from numeric columns to realistic value ranges and categories."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import element_at, lit, struct, when

from leadlight.functions.columns import as_column, collection_literal, flag
from leadlight.functions.draws import Draws
from leadlight.functions.numbers import clamp, equal_width_bin, round_scaled
from leadlight.operators.ordering import exact_percentile

RANGE_BINS = 1_000


@dataclass(frozen=True)
class ColumnRange:
    """A numeric column and its observed minimum and maximum. All mappings preserve nulls."""

    column: str
    lowest: float | None
    highest: float | None

    def bin(self, bins: int) -> Column:
        """Return the value's 1-based equal-width bin index."""
        return equal_width_bin(self.column, self.lowest, self.highest, bins)

    def to_range(
        self,
        low: float,
        high: float,
        rng: Draws,
        bins: int = RANGE_BINS,
        decimals: int = 2,
    ) -> Column:
        """Map to one of ``bins`` evenly spaced levels, adding jitter small enough to keep the levels in order."""
        bins = min(bins, round((high - low) * 10**decimals) + 1)
        level = (self.bin(bins) - 1) * ((high - low) / max(bins - 1, 1)) + low
        jitter = (rng.about("jitter", self.column).uniform() * 2 - 1) * (
            (high - low) / (3 * bins)
        )
        mapped = clamp(round_scaled(level + jitter, decimals), float(low), float(high))
        return when(as_column(self.column).isNotNull(), mapped)

    def to_int_range(self, low: int, high: int) -> Column:
        """Map to an integer from ``low`` to ``high`` inclusive, using one bin per integer."""
        return self.bin(high - low + 1) + (low - 1)

    def to_categories(self, labels: Sequence[str]) -> Column:
        """Map to one of ``labels``, using one bin per label in the order given."""
        return element_at(
            collection_literal(list(labels), "array<string>"), self.bin(len(labels))
        )


def compute_column_ranges(df: DataFrame, *columns: str) -> list[ColumnRange]:
    """Compute the minimum and maximum of each column in a single pass."""
    values = [as_column(name).cast("double") for name in columns]
    ranges = df.agg(*[struct(F.min(value), F.max(value)) for value in values]).first()
    return [ColumnRange(name, *bounds) for name, bounds in zip(columns, ranges)]


def map_to_binary(df: DataFrame, column: str, percentile: float = 50) -> DataFrame:
    """Add the column's exact percentile as ``cutoff`` and an ``above_cutoff`` flag for values that exceed it."""
    cutoff = lit(exact_percentile(df, column, percentile)).cast("double")
    return df.withColumns(
        {"cutoff": cutoff, "above_cutoff": flag(as_column(column) > cutoff)}
    )
