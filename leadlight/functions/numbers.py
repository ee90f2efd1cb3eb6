"""Numeric expressions for amounts, dates and scores. Nulls propagate unless stated otherwise."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    date_from_unix_date,
    datediff,
    exp,
    expr,
    greatest,
    least,
    lit,
    rint,
    unix_seconds,
    when,
)

from leadlight.functions.columns import ColumnOrName, as_column, quoted

DAYS_PER_YEAR = 365.25
_SECONDS_PER_DAY = 86_400
_MAX_SAFE_EXPONENT = 900


def years_since(start_date: ColumnOrName, as_of: dt.date) -> Column:
    """Return fractional years from ``start_date`` to ``as_of``; negative if ``start_date`` is later."""
    return datediff(lit(as_of), as_column(start_date)) / DAYS_PER_YEAR


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    epoch_days = F.floor(unix_seconds(as_column(timestamp)) / _SECONDS_PER_DAY)
    return date_from_unix_date(epoch_days.cast("int"))


def bucketize(
    value: ColumnOrName, edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the right-inclusive bucket containing the value, or null if it is out of range."""
    if len(edges) != len(labels) + 1:
        raise ValueError("bands need one more edge than labels")
    value = as_column(value)
    result = when(value <= edges[0], None)
    for upper, label in zip(edges[1:], labels):
        result = result.when(value <= upper, label)
    return result


def equal_width_bin(
    value: ColumnOrName, min_value: float | None, max_value: float | None, bins: int
) -> Column:
    """Return the value's 1-based bin number among equal-width bins from ``min_value`` to ``max_value``.

    Bins are right-inclusive, and the first also includes the minimum. If the range has zero width,
    every value goes in the middle bin.
    """
    if bins < 1:
        raise ValueError("at least one bin is needed")
    value = as_column(value)
    if min_value == max_value:
        return when(value.isNotNull(), (bins + 1) // 2)
    # Scale down by a power of two to avoid overflow on very large ranges without shifting the bin edges.
    scale = 2.0 ** -max(
        math.frexp(max(abs(min_value), abs(max_value)))[1] - _MAX_SAFE_EXPONENT, 0
    )
    bin_number = ceil(
        (value.cast("double") * scale - min_value * scale)
        * bins
        / (max_value * scale - min_value * scale)
    )
    return when(value.isNotNull(), clamp(bin_number, 1, bins).cast("int"))


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp the value between ``low`` and ``high``. Null returns ``low``."""
    return least(greatest(as_column(value), lit(low)), lit(high))


def floored_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, floor: float
) -> Column:
    """Compute a ratio with the denominator clamped to a minimum of ``floor``."""
    denominator = as_column(denominator)
    return as_column(numerator) / when(denominator < floor, floor).otherwise(
        denominator
    )


def round_scaled(value: ColumnOrName, decimals: int) -> Column:
    """Round in double precision: scale up, round half to even, then scale back down."""
    scale = 10.0**decimals
    return rint(as_column(value) * scale) / scale


def weighted_sum(weights: Sequence[float], columns: Sequence[str]) -> Column:
    """Return the weighted sum of the named columns."""
    return expr(
        " + ".join(
            f"{float(weight)!r}D * {quoted(name)}"
            for weight, name in zip(weights, columns)
        )
    )


def sigmoid(log_odds: ColumnOrName) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + exp(-as_column(log_odds)))
