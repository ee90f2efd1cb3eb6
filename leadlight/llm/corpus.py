"""Shared Spark helpers for corpus operators: input preparation, Arrow kernels and checkpointing.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Operators read no other
column, so additional columns may have any name. Null text is treated as empty. IDs may be null or
duplicated: every row is treated as a separate document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    get,
    length,
    lit,
    md5,
    pmod,
    sort_array,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadlight.functions.columns import quoted
from leadlight.llm.arrays import lengths_to_offsets, run_offsets
from leadlight.sources.scratch import store
from leadlight.sources.sizes import estimate_parallelism, input_bytes

ColumnBatch = Mapping[str, Any]

CHUNK_BYTES = 2 << 20

_CHECKPOINT_CONF = {
    # Shuffle files are not needed after a checkpoint, but Spark would otherwise keep them until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Keep batches small: several copies of each are held in memory, in both the JVM and the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
}
# Added to each row's text size, which caps the row count of a chunk of empty texts.
_ROW_OVERHEAD_BYTES = 64
_SMALL_FILE_BYTES = 16 << 20
_SAMPLED_TEXTS = 1_000
_MAX_SAMPLED_BYTES = 8 << 10
_KEYS_PER_FILTER_WORD = 4
_MAX_FILTER_WORDS = 1 << 20


def texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` with nulls replaced by empty strings, and any extra columns.

    A corpus of a few small files is repartitioned to use idle cores, since Parquet splits only by row group.
    """
    df = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce("text", lit("")).alias("text"),
        *extra_cols,
    )
    size_bytes = input_bytes(docs)
    num_tasks = estimate_parallelism(docs.sparkSession, size_bytes)
    has_few_small_files = (
        size_bytes <= num_tasks * _SMALL_FILE_BYTES
        and 2 * len(docs.inputFiles()) <= num_tasks
    )
    return df.repartition(num_tasks) if has_few_small_files and num_tasks > 1 else df


def as_utf8_bytes(col_name: str = "text") -> Column:
    """Cast a string column to binary, keeping its name."""
    return col(col_name).cast("binary").alias(col_name)


def row_key(docs: DataFrame) -> Column:
    """Return a 96-bit hash of a row's ID and text. Unlike the ID, it is never null and only duplicates share it."""
    text_hash = xxhash64(coalesce(docs["text"], lit("")))
    return unhex(
        md5(concat_ws(":", text_hash, docs["doc_id"].cast("long"))).substr(1, 24)
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``row_key``, ``doc_id`` and ``text``, with the text cast to binary."""
    df = texts(docs)
    return df.select(row_key(df).alias("row_key"), "doc_id", as_utf8_bytes())


def sample_texts(df: DataFrame) -> list[bytes]:
    """Sample about 1,000 short values of a binary ``text`` column. For load balancing only; must not affect results."""
    fraction = min(_SAMPLED_TEXTS / max(df.count(), 1), 1.0)
    sample_df = (
        df.select("text")
        .sample(fraction, seed=0)
        .where(length("text") <= _MAX_SAMPLED_BYTES)
    )
    return (
        sample_df.orderBy(xxhash64("text"))
        .limit(2 * _SAMPLED_TEXTS)
        .toArrow()["text"]
        .to_pylist()
    )


def bloom_might_contain(keys_df: DataFrame, key_col: str) -> Column:
    """Return a Bloom filter predicate on ``key_col``: true for every key in ``keys_df``, with few false positives.

    Applied before a join, it avoids shuffling most unmatched rows. The filter is capped at 8 MB, so the
    false positive rate rises beyond a few million keys. ``keys_df`` should be checkpointed.
    """
    num_words = min(keys_df.count() // _KEYS_PER_FILTER_WORD + 1, _MAX_FILTER_WORDS)
    word_index = pmod(xxhash64(key_col), lit(num_words))
    bit_mask = expr(
        f"shiftleft(1L, hash({quoted(key_col)}) & 63) | shiftleft(1L, hash({quoted(key_col)}, 1) & 63)"
    )
    zeros_df = keys_df.sparkSession.range(num_words).select("id", lit(0))
    words_df = (
        keys_df.select(word_index.alias("word"), bit_mask.alias("bits"))
        .union(zeros_df)
        .groupBy("word")
        .agg(bit_or("bits"))
    )
    bitmap = (
        words_df.toDF("word", "bits")
        .agg(sort_array(collect_list(struct("word", "bits")))["bits"])
        .scalar()
    )
    return bitwise_not(get(bitmap, word_index.cast("int"))).bitwiseAND(bit_mask) == 0


def shuffle_join(
    left: DataFrame, right: DataFrame, on: str | Column, how: str = "inner"
) -> DataFrame:
    """Sort-merge join two DataFrames that grow with the corpus, so that neither is broadcast.

    Spark decides what to broadcast from file sizes. Near-duplicates and their tokens compress by 100x
    or more, so a table that looks small on disk may not fit in memory.
    """
    return left.join(right.hint("merge"), on, how)


def skew_join_aggregate(df: DataFrame, agg_df: DataFrame, join_key: str) -> DataFrame:
    """Join rows to an aggregate on the same integer key while still letting Spark split skewed partitions.

    Skew handling requires both sides to be shuffled for the join. The no-op XOR hides the aggregate's
    partitioning from the optimizer.
    """
    return shuffle_join(
        df, agg_df.withColumn(join_key, col(join_key).bitwiseXOR(0)), join_key
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Write an intermediate DataFrame to shared storage, truncating its lineage and freeing its shuffle files."""
    with step_settings(df.sparkSession):
        return store(df)


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the session configuration used to write checkpoints."""
    original_conf = {key: spark.conf.get(key) for key in _CHECKPOINT_CONF}
    for key, value in _CHECKPOINT_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a kernel that yields each batch as a mapping of column name to values."""
    arrow_schema = _arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(dict(columns), arrow_schema) for columns in kernel(batches)
        ),
        schema,
    )


def map_chunks(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], ColumnBatch],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply a kernel to chunks of rows, each holding about ``chunk_bytes`` of ``text``."""
    return map_partitions(
        df, lambda batches: map(kernel, iter_chunks(batches, chunk_bytes)), schema
    )


def map_groups(
    df: DataFrame,
    key_col: str,
    num_groups: int,
    kernel: Callable[[int, pa.Table], ColumnBatch],
    schema: str,
) -> DataFrame:
    """Apply a kernel to each bounded-size group, where ``key_col`` holds group IDs from 0 to ``num_groups - 1``.

    Groups are assigned to partitions by ID, because hash partitioning so few keys would cause skew.
    """
    arrow_schema = _arrow_schema(schema)

    def apply_kernel(group_key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return pa.table(dict(kernel(group_key[0].as_py(), table)), arrow_schema)

    return (
        df.repartitionById(num_groups, key_col)
        .groupBy(key_col)
        .applyInArrow(apply_kernel, schema)
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    chunk_bytes: int = CHUNK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows with about ``chunk_bytes`` in ``column``, to bound a kernel's memory use."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch[column]).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        chunk_offsets = run_offsets(lengths_to_offsets(row_sizes)[:-1] // chunk_bytes)
        for start, stop in zip(chunk_offsets[:-1], chunk_offsets[1:]):
            yield batch.slice(start, stop - start)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flattened values and the length of each list."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def choose_group_count(
    spark: SparkSession, total_size: int, max_group_size: int
) -> int:
    """Choose a group count that respects ``max_group_size`` and uses all cores when there is enough data."""
    min_groups = -(-total_size // max_group_size)
    return max(
        min_groups,
        min(spark.sparkContext.defaultParallelism, 32 * total_size // max_group_size),
        1,
    )


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))
