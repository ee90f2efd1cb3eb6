"""Means and standard deviations computed from exact sums, independent of row order and partitioning."""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    greatest,
    lit,
    log2,
    posexplode,
    shiftright,
    when,
)

from leadlight.functions.columns import as_column

# A double is a 53-bit integer mantissa times a power of two. Products of the mantissa's halves fit in 64 bits.
_MANTISSA_BITS = 53
_LOWEST_EXPONENT = -1074
_HALF_BITS = 27


class Moments(NamedTuple):
    """A table's row count, and the mean and sample standard deviation of each column with at least two finite values."""

    rows: int
    by_column: dict[str, tuple[float, float]]


def compute_exact_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the columns' moments in one pass. Mantissas are summed as integers, grouped by exponent (about 2,000 at most)."""
    if not columns:
        return Moments(df.count(), {})
    exploded_df = df.select(
        posexplode(array(*[as_column(name).cast("double") for name in columns])).alias(
            "place", "x"
        )
    )
    magnitude = F.abs("x")
    exponent = greatest(floor(log2(magnitude)) - _MANTISSA_BITS, lit(_LOWEST_EXPONENT))
    mantissa = (col("x") / F.pow(2.0, "exponent")).cast("long")
    high = shiftright("whole", _HALF_BITS)
    low = col("whole").bitwiseAND((1 << _HALF_BITS) - 1)
    terms = (col("whole"), high * high, high * low, low * low)
    exponent_sums = (
        exploded_df.withColumn("exponent", when(magnitude < math.inf, exponent))
        .withColumn("whole", mantissa)
        .groupBy("place", "exponent")
        .agg(F.count("*"), *[F.sum(term.cast("decimal(20)")) for term in terms])
        .collect()
    )

    by_column = {}
    for col_index, name in enumerate(columns):
        count = 0
        total = Fraction(0)
        sum_of_squares = Fraction(0)
        for _, power, row_count, *term_sums in (
            row
            for row in exponent_sums
            if row.place == col_index and row.exponent is not None
        ):
            (mantissa_sum, high_sq_sum, cross_sum, low_sq_sum), scale = (
                map(int, term_sums),
                Fraction(2) ** power,
            )
            count = count + row_count
            total = total + mantissa_sum * scale
            sum_of_squares += (
                (high_sq_sum << 2 * _HALF_BITS)
                + (cross_sum << _HALF_BITS + 1)
                + low_sq_sum
            ) * scale**2
        if count > 1:
            variance = (sum_of_squares - total**2 / count) / (count - 1)
            by_column[name] = float(total / count), float(
                (Decimal(variance.numerator) / variance.denominator).sqrt()
            )
    return Moments(sum(row[2] for row in exponent_sums) // len(columns), by_column)
