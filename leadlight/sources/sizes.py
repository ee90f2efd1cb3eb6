"""Estimate the size of a DataFrame without executing it."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

# The minimum size of Spark's file splits.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 256 << 10
_MAX_FOOTERS = 64


def input_bytes(df: DataFrame) -> int:
    """Return the total stored size of a DataFrame's sources. Spark reports unknown sizes as very large."""
    return sum(int(source.stats().sizeInBytes()) for source in _get_leaf_nodes(df))


def input_rows(df: DataFrame) -> int:
    """Return the total row count of a DataFrame's sources. Bytes are a poor proxy, as repeated values compress well.

    Sources with only a few Parquet files are counted from their footers. Other sources need a full count,
    so call this only on inputs that are small in bytes.
    """
    return sum(
        _estimate_source_rows(df.sparkSession, source) for source in _get_leaf_nodes(df)
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the planner's estimate of a DataFrame's size. It overestimates after joins and aggregations."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's auto-broadcast join threshold."""
    return (
        estimated_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def estimate_split_bytes(spark: SparkSession, file_sizes: list[int]) -> int:
    """Estimate the split size that Spark would use for these files."""
    sql_conf = spark._jsparkSession.sessionState().conf()
    bytes_per_core = sum(file_sizes) // spark.sparkContext.defaultParallelism
    return min(
        sql_conf.filesMaxPartitionBytes(),
        max(sql_conf.filesOpenCostInBytes(), bytes_per_core),
    )


def estimate_parallelism(spark: SparkSession, size_bytes: int) -> int:
    """Estimate how many of the cluster's cores an input of this stored size can utilize."""
    return max(
        min(size_bytes // _MIN_BYTES_PER_TASK, spark.sparkContext.defaultParallelism), 1
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that is too small for Spark to split, to parallelize expensive per-row work."""
    size_bytes = input_bytes(df)
    num_partitions = estimate_parallelism(df.sparkSession, size_bytes)
    return (
        df.repartition(num_partitions)
        if num_partitions > 2 * (size_bytes // _MIN_SPLIT_BYTES + 1)
        else df
    )


def _get_leaf_nodes(df: DataFrame) -> list[Any]:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(index) for index in range(leaves.size())]


def _estimate_source_rows(spark: SparkSession, source: Any) -> int:
    if source.maxRows().isDefined():
        return source.maxRows().get()
    jvm = spark._jvm
    source_df = DataFrame(
        getattr(jvm, "org.apache.spark.sql.classic.Dataset").ofRows(
            spark._jsparkSession, source
        ),
        spark,
    )
    paths = source_df.inputFiles()
    if not (
        0 < len(paths) <= _MAX_FOOTERS
        and all(path.endswith(".parquet") for path in paths)
    ):
        return source_df.count()
    parquet = jvm.org.apache.parquet.hadoop
    hadoop_conf = spark._jsc.hadoopConfiguration()
    row_count = 0
    to_input_file = parquet.util.HadoopInputFile.fromPath
    open_reader = parquet.ParquetFileReader.open
    for hadoop_path in map(jvm.org.apache.hadoop.fs.Path, map(jvm.java.net.URI, paths)):
        reader = open_reader(to_input_file(hadoop_path, hadoop_conf))
        row_count += reader.getRecordCount()
        reader.close()
    return row_count
