"""Inject data-quality faults into a table to test how downstream jobs handle them.

``rng`` must be keyed by a column that uniquely identifies each row; use ``with_row_key`` to add one if needed.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    isnotnull,
    lit,
    lower,
    sequence,
    struct,
    upper,
    when,
)

from leadlight.functions.columns import as_column
from leadlight.functions.draws import Draws
from leadlight.functions.identities import generate_bank_id
from leadlight.functions.text import title_case
from leadlight.operators.cleaning import union_all
from leadlight.operators.moments import Moments, compute_exact_moments
from leadlight.operators.ordering import with_random_row_number
from leadlight.operators.sampling import to_exact_fraction, shuffle_rows
from leadlight.sources.scratch import store

# Default rate for each fault type.
CASE_NOISE_RATE = 0.10
PADDING_RATE = 0.05
OUTLIER_RATE = 0.005
DUPLICATE_RATE = 0.01
ORPHAN_RATE = 0.005

OUTLIER_STDDEVS = 10
ORPHAN_PREFIX = "ORPHAN-"
COPY_NUMBER_COL = "copy_no"
SHUFFLE_POSITION_COL = "shuffle_position"
_ROW_NUMBER_COL = "_number"


@dataclass(frozen=True)
class FaultConfig:
    """Target columns and injection rate for each fault type."""

    categories: Sequence[str] = ()
    texts: Sequence[str] = ()
    numbers: Sequence[str] = ()
    case_noise_rate: float = CASE_NOISE_RATE
    padding_rate: float = PADDING_RATE
    outlier_rate: float = OUTLIER_RATE
    duplicate_rate: float = DUPLICATE_RATE


def inject_nulls(
    df: DataFrame, rng: Draws, nulls_per_row: float, protect: Sequence[str] = ()
) -> DataFrame:
    """Set random cells outside the ``protect`` columns to null, as if sampled uniformly with replacement."""
    eligible_cols = df.drop(*protect).columns
    null_probability = -math.expm1(-nulls_per_row / max(len(eligible_cols), 1))
    return df.withColumns(
        {
            name: when(
                ~rng.about("null", name).chance(null_probability), as_column(name)
            )
            for name in eligible_cols
        }
    )


def inject_row_nulls(
    df: DataFrame, rng: Draws, columns: Sequence[str], rate: float
) -> DataFrame:
    """Set one of ``columns`` to null in a fraction of rows, recording its name in ``nulled_column``."""
    selected_column = when(
        rng.about("row null").chance(rate), rng.about("nulled column").choice(columns)
    )
    nulled_column = col("nulled_column")
    return df.withColumn("nulled_column", selected_column).withColumns(
        {
            name: when(~nulled_column.eqNullSafe(name), as_column(name))
            for name in columns
        }
    )


def inject_case_noise(
    df: DataFrame, rng: Draws, columns: Sequence[str], rate: float = CASE_NOISE_RATE
) -> DataFrame:
    """Apply one of five edits to a fraction of cells: upper, lower or title case, or a leading or trailing space."""

    def add_noise(name: str) -> Column:
        text, space = as_column(name), lit(" ")
        variants = [
            upper(text),
            lower(text),
            title_case(text),
            concat(space, text),
            concat(text, space),
        ]
        selected_index = rng.about("case edit", name).integer(0, len(variants) - 1)
        result = when(~rng.about("case noise", name).chance(rate), text)
        for index, variant in enumerate(variants):
            result = result.when(selected_index == index, variant)
        return result

    return df.withColumns({name: add_noise(name) for name in columns})


def inject_whitespace(
    df: DataFrame, rng: Draws, columns: Sequence[str], rate: float = PADDING_RATE
) -> DataFrame:
    """Add a leading and a trailing space to a fraction of cells."""

    def add_padding(name: str) -> Column:
        text, space = as_column(name), lit(" ")
        return when(
            rng.about("padding", name).chance(rate), concat(space, text, space)
        ).otherwise(text)

    return df.withColumns({name: add_padding(name) for name in columns})


def inject_outliers(
    df: DataFrame, rng: Draws, columns: Sequence[str], rate: float = OUTLIER_RATE
) -> DataFrame:
    """Set a fraction of cells, including nulls, to the column mean plus or minus ten sample standard deviations.

    Columns with fewer than two values have no standard deviation and are left unchanged.
    """
    return _with_outliers(df, rng, compute_exact_moments(df, columns), rate)


def inject_duplicates(
    df: DataFrame, rng: Draws, rate: float = DUPLICATE_RATE
) -> DataFrame:
    """Append exactly ``floor(row count * rate)`` duplicate rows, sampled uniformly with replacement.

    ``copy_no`` is 0 for original rows and numbers each row's copies from 1. The full table is not sorted
    or shuffled. Sampling slot indices first determines how many rows are copied once, twice and so on.
    Those counts are then assigned to a random subset of rows, so only that subset needs row numbers.
    """
    return _with_duplicates(df, rng, df.count(), rate)


def inject_faults(df: DataFrame, rng: Draws, config: FaultConfig) -> DataFrame:
    """Inject case noise, whitespace and outliers, duplicate some of the resulting rows, and randomize row order.

    The first output column is ``shuffle_position``, which can serve as the row key for further faults. The input
    is scanned four times: once for its moments, once to sample duplicates, and twice to randomize the order.
    """
    moments = compute_exact_moments(df, config.numbers)
    noisy_df = inject_case_noise(df, rng, config.categories, config.case_noise_rate)
    noisy_df = inject_whitespace(noisy_df, rng, config.texts, config.padding_rate)
    noisy_df = _with_outliers(noisy_df, rng, moments, config.outlier_rate)
    duplicated_df = _with_duplicates(noisy_df, rng, moments.rows, config.duplicate_rate)
    shuffle_rng = rng.about("shuffle").keyed_by(
        struct(as_column(rng.key), COPY_NUMBER_COL)
    )
    return shuffle_rows(duplicated_df, shuffle_rng, SHUFFLE_POSITION_COL).drop(
        COPY_NUMBER_COL
    )


def inject_orphans(
    df: DataFrame,
    rng: Draws,
    column: str,
    parents: DataFrame,
    rate: float = ORPHAN_RATE,
) -> DataFrame:
    """Replace a fraction of foreign keys with unique ids that match neither the original key nor any parent.

    Each selected row gets a candidate id derived from its row number. The few candidates that
    collide are regenerated from the next unused block of numbers until no collisions remain.
    """
    is_selected = rng.about("orphan").chance(rate)
    pending = with_random_row_number(
        df.filter(is_selected), rng.about("orphan order"), _ROW_NUMBER_COL, "_chosen"
    )
    existing_ids = (
        parents.filter(col(column).startswith(ORPHAN_PREFIX))
        .select(col(column).alias("_taken"))
        .distinct()
    )

    result_dfs = [df.filter(~is_selected)]
    for attempt in itertools.count():
        candidate_id = generate_bank_id(
            col("_chosen") * attempt + col(_ROW_NUMBER_COL) - 1, ORPHAN_PREFIX, rng
        )
        candidates = store(
            pending.withColumn("_offer", candidate_id).join(
                existing_ids, col("_offer") == col("_taken"), "left"
            )
        )
        is_collision = isnotnull("_taken") | col("_offer").eqNullSafe(col(column))
        result_dfs.append(
            candidates.filter(~is_collision)
            .withColumn(column, col("_offer"))
            .select(*map(as_column, df.columns))
        )
        pending = candidates.filter(is_collision).drop("_offer", "_taken")
        if pending.isEmpty():
            break
    return union_all(result_dfs)


def _with_outliers(
    df: DataFrame, rng: Draws, moments: Moments, rate: float
) -> DataFrame:
    replacements = {}
    for name, (mean, stddev) in moments.by_column.items():
        high, low = (mean + sign * OUTLIER_STDDEVS * stddev for sign in (1, -1))
        outlier = when(rng.about("outlier sign", name).chance(0.5), high).otherwise(low)
        replacements[name] = when(
            rng.about("outlier", name).chance(rate), outlier
        ).otherwise(as_column(name))
    return df.withColumns(replacements)


def _with_duplicates(
    df: DataFrame, rng: Draws, row_count: int, rate: float
) -> DataFrame:
    originals = df.withColumn(COPY_NUMBER_COL, lit(0))
    num_duplicates = math.floor(row_count * to_exact_fraction(rate))
    if num_duplicates == 0:
        return originals

    slot = rng.about("duplicated slot").keyed_by("id").integer(1, row_count)
    slot_counts = (
        df.sparkSession.range(num_duplicates)
        .groupBy(slot.alias("_slot"))
        .agg(count("*").cast("int").alias("_hits"))
    )
    copy_counts = with_random_row_number(
        slot_counts, rng.keyed_by("_slot"), _ROW_NUMBER_COL
    )
    sampled_df = _sample_at_least(
        df, rng.about("duplicated row"), num_duplicates, row_count
    )
    rows_to_copy = with_random_row_number(
        sampled_df, rng.about("dealing order"), _ROW_NUMBER_COL
    ).join(copy_counts, _ROW_NUMBER_COL)
    copies = rows_to_copy.withColumn(
        COPY_NUMBER_COL, explode(sequence(lit(1), "_hits"))
    )
    return originals.unionByName(store(copies.drop(*copy_counts.columns)))


def _sample_at_least(
    df: DataFrame, rng: Draws, min_rows: int, row_count: int
) -> DataFrame:
    """Uniformly sample at least ``min_rows`` of the ``row_count`` rows. Oversampling makes retries very unlikely."""
    expected_rows = min_rows + 6 * math.sqrt(min_rows) + 10
    while expected_rows < row_count:
        sampled_df = store(df.filter(rng.chance(expected_rows / row_count)))
        if sampled_df.count() >= min_rows:
            return sampled_df
        expected_rows *= 2
    return df
