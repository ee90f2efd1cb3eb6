"""Feature standardization using training set statistics."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from leadlight.functions.columns import quoted

# Values above about 1e154 overflow when squared. Scaling by a power of two preserves precision.
_OVERFLOW_SCALE_FACTOR = 2.0**-600


@dataclass(frozen=True)
class Scaler:
    """Z-score scaler holding each feature's mean and population standard deviation (1 for a constant feature).

    MLlib's ``StandardScaler`` differs: it uses the sample standard deviation and maps a feature that was
    constant in training to zero, even for new data.
    """

    features: Sequence[str]
    means: Sequence[float | None]
    deviations: Sequence[float | None]
    rows: int

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> Scaler:
        """Compute feature statistics from the training data, which must not contain nulls."""
        scaler = cls._measure(train_df, features, 1.0)
        if scaler.rows and not all(
            map(math.isfinite, [*scaler.means, *scaler.deviations])
        ):
            downscaled = cls._measure(train_df, features, _OVERFLOW_SCALE_FACTOR)
            means, deviations = (
                [
                    value if math.isfinite(value) else fallback
                    for value, fallback in zip(*pair)
                ]
                for pair in (
                    (scaler.means, downscaled.means),
                    (scaler.deviations, downscaled.deviations),
                )
            )
            return cls(scaler.features, means, deviations, scaler.rows)
        return scaler

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its z-score, or with null if the training set was empty."""
        if not self.rows:
            return df.withColumns(
                {name: lit(None).cast("double") for name in self.features}
            )
        return df.withColumns(
            {
                name: expr(f"({quoted(name)} - {mean!r}D) / {deviation!r}D")
                for name, mean, deviation in zip(
                    self.features, self.means, self.deviations
                )
            }
        )

    @classmethod
    def _measure(
        cls, train_df: DataFrame, features: Sequence[str], scale_factor: float
    ) -> Scaler:
        # Detect constant features with min = max, since rounding error can make their computed stddev nonzero.
        stats_template = (
            "IF(min({0}) = max({0}), array(double(min({0})), 1D),"
            " array(avg({0} * {1!r}D) / {1!r}D, stddev_pop({0} * {1!r}D) / {1!r}D))"
        )
        stats_exprs = [
            stats_template.format(quoted(name), scale_factor) for name in features
        ]
        num_rows, *stats = train_df.selectExpr("count(*)", *stats_exprs).first()
        deviations = [1.0 if deviation == 0 else deviation for _, deviation in stats]
        return cls(list(features), [mean for mean, _ in stats], deviations, num_rows)
