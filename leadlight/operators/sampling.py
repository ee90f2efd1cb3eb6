"""Shuffling, splitting and sampling. Results depend on the seed and the data, not on partitioning."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    isnull,
    least,
    lit,
    octet_length,
    row_number,
    sequence,
    when,
    xxhash64,
)

from leadlight.functions.columns import as_column, stack_rows
from leadlight.functions.draws import DEFAULT_SEED, Draws
from leadlight.functions.identities import generate_bank_id
from leadlight.operators.cleaning import select_existing
from leadlight.operators.joins import join_lookup, get_max_summary_bytes
from leadlight.operators.ordering import (
    DRAW,
    RANDOM_RANGE,
    find_skewed_ranges,
    random_order_window,
    count_rows_per_range,
    with_global_row_number,
    with_random_row_number,
    with_random_range,
    with_range_offset,
)
from leadlight.session import shuffle_partitions

ROW_KEY_COL = "_row_key"
_POSITION = "_position"
_SIZE = "_size"
_COPY = "_copy"
_COPIES_PER_BLOCK = 10_000
# Size of a broadcast row, excluding its string value.
_ROW_OVERHEAD_BYTES = 32


class TaskSplit(NamedTuple):
    """A labelled training set, the ids to predict, and the labels of those ids."""

    train: DataFrame
    eval: DataFrame
    answer_key: DataFrame


def to_exact_fraction(share: float) -> Fraction:
    """Convert a share to its exact decimal value, so that 70% of 90 rows is 63 and not 62.99..."""
    if not 0 <= share <= 1:
        raise ValueError(f"a share lies between 0 and 1, unlike {share}")
    return Fraction(str(share))


def with_row_key(df: DataFrame, shuffle_rng: Draws | None = None) -> DataFrame:
    """Add ``ROW_KEY_COL`` as a surrogate key, so that even duplicate rows get independent random values.

    The key hashes the row's content and its index among its duplicates. If the result goes straight to
    ``shuffle_rows``, pass the same generator, keyed by ``ROW_KEY_COL``, as ``shuffle_rng``. The keys are unchanged,
    but the rows come partitioned by that generator's random ranges, which avoids another shuffle, and carry
    helper columns that ``shuffle_rows`` drops.
    """
    if shuffle_rng is not None:
        return _key_rows_by_random_range(df, shuffle_rng)
    columns = list(map(as_column, df.columns))
    return _with_copy_index(df).select(
        *columns, _row_key(columns, col(_COPY)).alias(ROW_KEY_COL)
    )


def shuffle_rows(
    df: DataFrame, rng: Draws, position_col: str = "shuffle_position"
) -> DataFrame:
    """Prepend a column with each row's 1-based position in a random order."""
    return select_existing(
        with_random_row_number(df, rng, position_col), [position_col, *df.columns]
    )


def two_way_split(
    df: DataFrame, key: str, eval_fraction: float = 0.3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split``, 'train' or 'eval', to a table with one row per key. The train size is rounded down."""
    shuffled_df = with_random_row_number(
        df, Draws(key, seed).about("train or eval"), _POSITION, _SIZE
    )
    is_train = col(_POSITION) <= _row_count_for_share(
        1 - to_exact_fraction(eval_fraction)
    )
    return shuffled_df.withColumn(
        "split", when(is_train, "train").otherwise("eval")
    ).drop(_POSITION, _SIZE)


def assign_train_eval(
    df: DataFrame,
    key: str,
    target_cols: Sequence[str],
    eval_fraction: float = 0.3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Deduplicate on id and targets, then split by id so that no id is in both train and eval."""
    id_splits_df = two_way_split(
        df.select(key).dropna().distinct(), key, eval_fraction, seed
    )
    return join_lookup(
        df.select(key, *target_cols).distinct(), id_splits_df, key, "inner"
    ).select(key, "split", *target_cols)


def build_task_split(split_df: DataFrame) -> TaskSplit:
    """Build a task's train, eval and answer key tables from the ``split`` column. The first column must be the id."""
    train_df, answer_key_df = (
        split_df.filter(col("split") == split).drop("split")
        for split in ("train", "eval")
    )
    return TaskSplit(
        train_df, answer_key_df.select(split_df.columns[0]).distinct(), answer_key_df
    )


def three_way_split(
    df: DataFrame, key: str, holdout_fraction: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split`` to a table with one row per key: 'train', or a holdout divided evenly into 'eval' and 'test'.

    The sizes are exact. The holdout size and then the test size are rounded up.
    """
    shuffled_df = with_random_row_number(
        df, Draws(key, seed).about("three way split"), _POSITION, _SIZE
    )
    position = col(_POSITION)
    holdout_size = col(_SIZE) - _row_count_for_share(
        1 - to_exact_fraction(holdout_fraction)
    )
    split = (
        when(position * 2 <= holdout_size + 1, "test")
        .when(position <= holdout_size, "eval")
        .otherwise("train")
    )
    return shuffled_df.withColumn("split", split).drop(_POSITION, _SIZE)


def generate_ids(
    df: DataFrame, key: str, id_col: str, prefix: str = "", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a unique bank id to each row. The ``key`` column must be unique and non-null.

    An id depends only on the seed and the row's position in key order, so gaps between keys
    have no effect, and appending rows with higher keys leaves existing ids unchanged.
    """
    numbered_df = with_global_row_number(df, [key], _POSITION)
    return numbered_df.withColumn(
        id_col, generate_bank_id(col(_POSITION) - 1, prefix, Draws(key, seed))
    ).drop(_POSITION)


def sample_pools(df: DataFrame, pools: DataFrame, rng: Draws) -> DataFrame:
    """Add each string column of ``pools``, sampled uniformly with replacement from its distinct values.

    All pools are indexed in one sort, and sampling is a join on a random index. Pools within the size
    limit are broadcast. Larger ones have enough distinct join keys to avoid skew.
    """
    values_df = pools.unpivot([], pools.columns, "_pool", "_value").dropna().distinct()
    numbered_df = with_global_row_number(values_df, ["_pool", "_value"], _POSITION)
    stats_df = numbered_df.groupBy("_pool").agg(
        F.sum(octet_length("_value") + _ROW_OVERHEAD_BYTES),
        F.min(_POSITION),
        F.max(_POSITION),
    )
    stats_by_pool = {name: stats for name, *stats in stats_df.collect()}

    result_df = df.withColumns(
        {
            name: lit(None).cast("string")
            for name in pools.columns
            if name not in stats_by_pool
        }
    )
    broadcast_limit = get_max_summary_bytes(df.sparkSession)
    # Join the largest pools first, so that rows are still narrow when they have to be shuffled.
    for name in sorted(stats_by_pool, key=stats_by_pool.get, reverse=True):
        size_bytes, min_position, max_position = stats_by_pool[name]
        pool_df = numbered_df.filter(col("_pool") == name).select(
            _POSITION, col("_value").alias(name)
        )
        indexed_df = result_df.withColumn(
            _POSITION, rng.about("pool", name).integer(min_position, max_position)
        )
        result_df = indexed_df.join(
            broadcast(pool_df) if size_bytes <= broadcast_limit else pool_df, _POSITION
        ).drop(_POSITION)
    return result_df.select(*df.columns, *pools.columns)


def _row_key(columns: Sequence[Column], copy_index: Column) -> Column:
    # xxhash64 skips nulls, so hash each column's null indicator as well.
    return xxhash64(*columns, *map(isnull, columns), copy_index.cast("long"))


def _with_copy_index(df: DataFrame) -> DataFrame:
    """Add each row's 0-based index among its duplicates.

    Duplicates are counted and then exploded, because a window would number them all in one task. Heavily
    duplicated rows are exploded in blocks that are repartitioned across the cluster.
    """
    columns = list(map(as_column, df.columns))
    counts_df = df.groupBy(*columns).agg(count("*").alias("_copies"))
    last_index = col("_copies") - 1
    single_block_df = counts_df.filter(last_index < _COPIES_PER_BLOCK).withColumn(
        "_first", lit(0)
    )
    multi_block_df = (
        counts_df.filter(last_index >= _COPIES_PER_BLOCK)
        .withColumn(
            "_first", explode(sequence(lit(0), last_index, lit(_COPIES_PER_BLOCK)))
        )
        .repartition(shuffle_partitions(df.sparkSession), "_first", *columns)
    )
    block_indices = sequence(
        "_first", least(col("_first") + (_COPIES_PER_BLOCK - 1), last_index)
    )
    return single_block_df.unionByName(multi_block_df).select(
        *columns, explode(block_indices).alias(_COPY)
    )


def _key_rows_by_random_range(df: DataFrame, rng: Draws) -> DataFrame:
    """Add the row key, and partition and sort the rows by the random ranges of ``rng``.

    Every row is shuffled to the range of its first copy. Duplicates are numbered there, and only the later
    copies are shuffled again. Heavy duplication shows up as a skewed range, whose rows are numbered by
    aggregation instead.
    """
    columns = list(map(as_column, df.columns))
    first_copy_key = _row_key(columns, lit(0))
    row_key = _row_key(columns, col(_COPY))

    def repartition_by_random_range(rows_df: DataFrame) -> DataFrame:
        # Keys and random values do not compress, so they are recomputed after the shuffle.
        ranged_df = with_random_range(rows_df, rng.keyed_by(row_key)).select(
            *columns, _COPY, RANDOM_RANGE
        )
        # A reshuffled row is sorted in both its ranges. Doubling the partitions offsets that, even if all rows move.
        return ranged_df.repartition(
            2 * shuffle_partitions(df.sparkSession), RANDOM_RANGE
        )

    initial_df = with_random_range(
        _normalize_negative_zeros(df), rng.keyed_by(first_copy_key)
    )
    initial_counts_df = initial_df.groupBy(RANDOM_RANGE).agg(count("*").alias("rows"))
    skewed_ranges_df = broadcast(
        find_skewed_ranges(initial_counts_df, _COPIES_PER_BLOCK)
    )
    skewed_df = _with_copy_index(
        initial_df.join(skewed_ranges_df, RANDOM_RANGE, "semi").select(*columns)
    )
    unskewed_df = repartition_by_random_range(
        initial_df.join(skewed_ranges_df, RANDOM_RANGE, "anti").withColumn(
            _COPY, lit(0)
        )
    )

    duplicates_window = Window.partitionBy(
        first_copy_key, RANDOM_RANGE, *columns
    ).orderBy(RANDOM_RANGE)
    numbered_df = unskewed_df.select(
        *columns, (row_number().over(duplicates_window) - 1).alias(_COPY)
    )
    moved_df = repartition_by_random_range(
        numbered_df.filter(col(_COPY) > 0).unionByName(skewed_df)
    )

    # Both sides are co-partitioned, so their union needs no shuffle.
    keyed_df = (
        unskewed_df.unionByName(moved_df)
        .withColumn(ROW_KEY_COL, row_key)
        .withColumn(DRAW, rng.uniform())
        .drop(_COPY)
    )
    # Keep one of each set of identical rows as the first copy. The running count includes ties, so only one matches it.
    window = random_order_window(rng, *columns)
    deduped_df = keyed_df.withColumn(
        "_stays", row_number().over(window) == count("*").over(window)
    ).filter("_stays")

    # Adjust the initial range counts for the moved rows to avoid reading and sorting all rows again.
    deltas_df = moved_df.select(
        stack_rows(
            [
                {ROW_KEY_COL: first_copy_key, "rows": -1},
                {ROW_KEY_COL: row_key, "rows": 1},
            ]
        )
    )
    counts_df = initial_counts_df.unionByName(
        with_random_range(deltas_df, rng).select(*initial_counts_df.columns)
    )
    return with_range_offset(
        deduped_df.drop("_stays"), count_rows_per_range(counts_df, col("rows"))
    )


def _normalize_negative_zeros(df: DataFrame) -> DataFrame:
    """Replace -0.0 with 0.0, as ``groupBy`` does, so that rows treated as duplicates are identical."""
    float_dtypes = {
        name: dtype for name, dtype in df.dtypes if dtype in ("float", "double")
    }
    return df.withColumns(
        {
            name: as_column(name) + lit(0).cast(dtype)
            for name, dtype in float_dtypes.items()
        }
    )


def _row_count_for_share(share: Fraction) -> Column:
    """Return ``share`` of the total row count, rounded down, using exact arithmetic."""
    return expr(f"({_SIZE} * {share.numerator}BD) div {share.denominator}BD")
