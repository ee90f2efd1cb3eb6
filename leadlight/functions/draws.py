"""Deterministic random values that depend only on a seed and a row key.

``rand(seed)`` depends on partitioning and row order, so a task retry or a different cluster can
produce different data. Hashing the row key makes the values reproducible across runs and clusters.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    date_add,
    get,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

from leadlight.functions.columns import ColumnOrName, as_column, collection_literal

DEFAULT_SEED = 42
_FRACTION_BITS = 52


@dataclass(frozen=True, eq=False)
class Draws:
    """Deterministic random generator for rows identified by ``key``.

    Each method returns the same value on every call. Use ``about`` to derive an independent generator
    for each random variable: ``draws.about("balance").normal()``.
    """

    key: ColumnOrName
    seed: int = DEFAULT_SEED
    topic: tuple[str, ...] = ()

    def about(self, *topic: object) -> Draws:
        """Derive an independent generator for the same rows, namespaced by ``topic``."""
        return replace(self, topic=(*self.topic, *map(str, topic)))

    def keyed_by(self, key: ColumnOrName) -> Draws:
        """Return a generator with the same seed and topic but a different row key."""
        return replace(self, key=key)

    def bits(self) -> Column:
        """Return 64 random bits. Sorting by them puts the rows in random order."""
        digest = hashlib.blake2b(
            repr((self.seed, self.topic)).encode(), digest_size=8
        ).digest()
        return xxhash64(
            lit(int.from_bytes(digest, "big", signed=True)), as_column(self.key)
        )

    def uniform(self) -> Column:
        """Sample uniformly from the open interval (0, 1)."""
        return (
            shiftrightunsigned(self.bits(), 64 - _FRACTION_BITS) + 0.5
        ) * 2.0**-_FRACTION_BITS

    def chance(self, probability: float) -> Column:
        """Sample a Bernoulli variable that is true with the given probability."""
        if not 0 <= probability <= 1:
            raise ValueError(
                f"a probability lies between 0 and 1, unlike {probability}"
            )
        return self.uniform() < probability

    def integer(self, low: int, high: int) -> Column:
        """Sample an integer uniformly from ``low`` to ``high``, inclusive."""
        return pmod(self.bits(), lit(high - low + 1)) + low

    def normal(self) -> Column:
        """Sample from the standard normal distribution using the Box-Muller transform."""
        radius = sqrt(log(self.about("radius").uniform()) * -2.0)
        return radius * cos(self.about("angle").uniform() * math.tau)

    def day(self, start_date: dt.date, end_date: dt.date) -> Column:
        """Sample a date uniformly from ``start_date`` to ``end_date``, inclusive."""
        return date_add(
            lit(start_date), self.integer(0, (end_date - start_date).days).cast("int")
        )

    def index(self, weights: Sequence[float]) -> Column:
        """Sample a zero-based index into ``weights`` with probability proportional to its weight."""
        if min(weights) < 0 or sum(weights) <= 0:
            raise ValueError("weights must not be negative or all zero")
        sample = self.uniform() * float(sum(weights))
        threshold_flags = [
            (sample >= threshold).cast("int")
            for threshold in itertools.accumulate(weights[:-1])
        ]
        return sum(threshold_flags, lit(0))

    def choice(
        self, values: Sequence[str], weights: Sequence[float] | None = None
    ) -> Column:
        """Sample one of ``values``, uniformly or according to ``weights``."""
        position = (
            self.index(weights)
            if weights
            else self.integer(0, len(values) - 1).cast("int")
        )
        return get(collection_literal(list(values), "array<string>"), position)
