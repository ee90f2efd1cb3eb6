"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr

from leadlight.functions.columns import quoted
from leadlight.sources.scratch import store
from leadlight.sources.sizes import (
    estimated_bytes,
    fits_broadcast,
    input_bytes,
    input_rows,
)

# Session settings, as (config key, default) pairs.

# A key with at least this many rows is considered hot and is spread across multiple tasks.
HOT_KEY_ROWS = ("spark.leadlight.join.hotKeyRows", "100000")
# An input below both thresholds cannot overload a task, so it is joined without skew handling.
SMALL_INPUT_BYTES = ("spark.leadlight.join.smallInputBytes", str(16 << 20))
SMALL_INPUT_ROWS = ("spark.leadlight.join.smallInputRows", "1000000")
# A low-cardinality table is broadcast up to this size, regardless of the session's broadcast threshold.
MAX_SUMMARY_BYTES = ("spark.leadlight.join.maxSummaryBytes", str(1 << 20))

_MAX_BROADCAST_HOT_KEYS = 1_000
_SAMPLED_ROWS_PER_HOT_KEY = 100


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    sample: Callable[[float], DataFrame] | None = None,
) -> DataFrame:
    """Join ``facts`` to a lookup table that has at most one row per key. Null keys never match.

    Spark broadcasts a lookup table below the session's broadcast threshold. For a larger one, hot keys
    are detected by sampling ``facts``. Their few lookup rows are broadcast, so their fact rows are not
    shuffled, and the remaining rows are joined on the lookup's existing partitioning. Sampling affects
    only the join strategy, never the result. If ``facts`` is expensive to compute, pass a ``sample``
    function that samples the given fraction before the expensive step.

    Adaptive query execution (AQE) cannot split a skewed join with an aggregated side. If there are too many
    hot keys to broadcast, both sides are materialized so that AQE can handle the remaining skew.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"not a lookup join: {how}")
    keys = [on] if isinstance(on, str) else list(on)
    needs_skew_check = not (_is_small(facts) or fits_broadcast(lookup))
    hot_key_hashes = (
        _find_hot_keys(facts.sparkSession, sample or facts.sample, keys)
        if needs_skew_check
        else []
    )
    if not hot_key_hashes:
        return facts.join(lookup, keys, how)

    if len(hot_key_hashes) == _MAX_BROADCAST_HOT_KEYS:
        facts, lookup = store(facts), store(lookup)
    is_hot = expr(
        f"{_key_hash_expr(keys)} IN ({', '.join(f'{key_hash}L' for key_hash in hot_key_hashes)})"
    )
    hot_rows = facts.filter(is_hot).join(broadcast(lookup.filter(is_hot)), keys, how)
    return facts.filter(~is_hot).join(lookup, keys, how).unionByName(hot_rows)


def join_summary(
    facts: DataFrame, summary: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Variant of ``join_lookup`` for a summary that is usually, but not always, tiny, such as a rate per state.

    With so few keys, every key is hot, so the summary is broadcast if it is small enough. The planner
    overestimates the size of aggregates, so materializing the summary first gives its actual size.
    """
    max_bytes = get_max_summary_bytes(facts.sparkSession)
    if not _is_small(facts):
        if estimated_bytes(summary) > max_bytes:
            summary = store(summary)
        if estimated_bytes(summary) <= max_bytes:
            return facts.join(broadcast(summary), on, how)
    return join_lookup(facts, summary, on, how)


def preaggregate_hot_keys(
    facts: DataFrame,
    keys: list[str],
    counter_cols: Sequence[str],
    sample: Callable[[float], DataFrame] | None = None,
) -> DataFrame:
    """Pre-aggregate hot-key rows before a shuffle, summing ``counter_cols`` over otherwise identical rows.

    Other rows are unchanged. Hot keys are detected by sampling, as in ``join_lookup``, so downstream steps
    must give the same result whether or not rows were combined. If any hot keys are found, the input is
    materialized first to avoid recomputing it.
    """
    hot_key_hashes = (
        []
        if _is_small(facts)
        else _find_hot_keys(facts.sparkSession, sample or facts.sample, keys)
    )
    if not hot_key_hashes:
        return facts

    facts = store(facts)
    is_hot = expr(_key_hash_expr(keys)).isin(hot_key_hashes)
    hot_groups = facts.filter(is_hot).groupBy(
        *map(quoted, facts.drop(*counter_cols).columns)
    )
    return facts.filter(~is_hot).unionByName(
        hot_groups.agg(*[F.sum(quoted(name)).alias(name) for name in counter_cols])
    )


def get_max_summary_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for summary tables, in bytes."""
    return int(spark.conf.get(*MAX_SUMMARY_BYTES))


def prefilter_by_keys(df: DataFrame, filter_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to the keys in ``filter_df`` with a broadcast semi join, if those keys can be broadcast.

    This is only an optimization ahead of a join to ``filter_df``. With too many keys, ``df`` is returned unfiltered.
    """
    keys_df = filter_df.select(key)
    max_rows = int(df.sparkSession.conf.get(*SMALL_INPUT_ROWS))
    within_size_limit = fits_broadcast(keys_df) or estimated_bytes(
        keys_df
    ) <= get_max_summary_bytes(df.sparkSession)
    if within_size_limit and (
        input_rows(keys_df) < max_rows or keys_df.distinct().count() < max_rows
    ):
        return df.join(broadcast(keys_df.distinct()), key, "semi")
    return df


def _is_small(df: DataFrame) -> bool:
    max_bytes, max_rows = (
        int(df.sparkSession.conf.get(*setting))
        for setting in (SMALL_INPUT_BYTES, SMALL_INPUT_ROWS)
    )
    return input_bytes(df) < max_bytes and input_rows(df) < max_rows


def _key_hash_expr(keys: list[str]) -> str:
    """Return a SQL expression that hashes the keys as strings, so that equal int and long keys hash the same."""
    return f"xxhash64({', '.join(f'string({quoted(key)})' for key in keys)})"


def _find_hot_keys(
    spark: SparkSession, sample: Callable[[float], DataFrame], keys: list[str]
) -> list[int]:
    """Detect hot keys by sampling and return their hashes, most frequent first."""
    hot_key_threshold = int(spark.conf.get(*HOT_KEY_ROWS))
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_key_threshold)
    key_counts = (
        sample(fraction).groupBy(expr(_key_hash_expr(keys)).alias("digest")).count()
    )
    hot_keys = key_counts.filter(col("count") >= hot_key_threshold * fraction).orderBy(
        desc("count")
    )
    return [row.digest for row in hot_keys.take(_MAX_BROADCAST_HOT_KEYS)]
