"""Read CSV files with headers into a declared schema."""

from __future__ import annotations

import csv
import itertools
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    from_csv,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    replace,
    url_decode,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from leadlight.functions.columns import as_column
from leadlight.functions.text import null_if_missing, parse_date, parse_number
from leadlight.sources import files
from leadlight.sources.csv_records import split_records
from leadlight.sources.files import DataFile
from leadlight.sources.literals import create_literal_df
from leadlight.sources.schemas import ROW_NO
from leadlight.sources.sizes import estimate_split_bytes

HEADER_READER_THREADS = 16
# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROWS_PER_TASK = 1 << 33


def read_csv(
    spark: SparkSession, path: str, schema: StructType, *, multiline: bool = True
) -> DataFrame:
    """Read a CSV file, or a directory recursively, resolving columns by each file's header.

    Missing-value placeholders and unparseable values become null. If the schema declares ``row_no`` and
    the files lack it, it is generated from file and line order. Any other missing column is an error.

    Large files are split across tasks. With ``multiline``, quoted fields may contain line breaks,
    and large files are first staged in scratch storage to find their record boundaries.
    """
    return read_csv_files(
        spark, files.list_data_files(spark, path), schema, multiline=multiline
    )


def read_csv_files(
    spark: SparkSession,
    data_files: Sequence[DataFile],
    schema: StructType,
    *,
    multiline: bool = True,
    after: Sequence[DataFile] = (),
) -> DataFrame:
    """Read the given files like ``read_csv``. Generated row numbers exceed those of the files in ``after``."""
    offsets = itertools.accumulate(
        (max(file.size + 1, _ROWS_PER_TASK) for file in (*after, *data_files)),
        initial=0,
    )
    with ThreadPoolExecutor(HEADER_READER_THREADS) as pool:
        headers = pool.map(
            partial(files.header_line, spark), [file.path for file in data_files]
        )
    header_groups: dict[str, dict[DataFile, int]] = defaultdict(dict)
    for file, header, offset in zip(
        data_files, headers, itertools.islice(offsets, len(after), None)
    ):
        if header is not None:
            header_groups[header][file] = offset

    split_threshold = 2 * estimate_split_bytes(
        spark, [file.size for file in data_files]
    )
    scans = [
        scan
        for header, group in header_groups.items()
        for scan in _scan_header_group(
            spark, group, header, schema, multiline, split_threshold
        )
    ]
    return (
        reduce(DataFrame.union, scans)
        if scans
        else create_literal_df(spark, [], schema)
    )


def decode_path(path: Column) -> Column:
    """Decode a percent-encoded path from a scan's ``_metadata`` column."""
    return url_decode(replace(path, lit("+"), lit("%2B")))


def _scan_header_group(
    spark: SparkSession,
    offsets: Mapping[DataFile, int],
    header: str,
    schema: StructType,
    multiline: bool,
    split_threshold: int,
) -> Iterator[DataFrame]:
    """Read files that share the same header. ``offsets`` maps each file to its row number offset."""
    header_names = next(csv.reader([header]))
    if missing_columns := [
        name for name in schema.names if name not in header_names and name != ROW_NO
    ]:
        raise ValueError(
            f"{next(iter(offsets)).path} lacks the columns {', '.join(missing_columns)}"
        )
    needs_row_numbers = ROW_NO in schema.names and ROW_NO not in header_names
    # Give undeclared and duplicate columns placeholder names to avoid collisions.
    unique_names = [
        name if name in schema.names and header_names.index(name) == i else f"_{i}"
        for i, name in enumerate(header_names)
    ]
    raw_schema = StructType([StructField(name, StringType()) for name in unique_names])
    typed_columns = [
        (
            _parse_column(field.name, field.dataType)
            if field.name in header_names
            else col("_line_no")
        ).alias(field.name)
        for field in schema
    ]

    # Spark's CSV reader can split a file only if neither multiline parsing nor line numbering is needed.
    is_unsplittable, native_read_files = multiline or needs_row_numbers, dict(offsets)

    def load_lines(reader: DataFrameReader, paths: list[str]) -> DataFrame:
        lines_df = reader.text(paths, lineSep="\n").withColumn(
            "start", col("_metadata.file_block_start")
        )
        return _with_offsets(lines_df, offsets).selectExpr(
            "_offset AS file", "_offset + start AS block", "value AS line"
        )

    def load_rows(reader: DataFrameReader, paths: list[str]) -> DataFrame:
        raw_df = reader.csv(
            paths, raw_schema, header=True, escape='"', multiLine=is_unsplittable
        )
        if needs_row_numbers:
            raw_df = _with_offsets(
                raw_df.withColumn(
                    "_line_no", monotonically_increasing_id() % _ROWS_PER_TASK
                ),
                offsets,
            )
            raw_df = raw_df.withColumn("_line_no", col("_offset") + col("_line_no"))
        return raw_df.select(*typed_columns)

    large_files = [
        file for file in offsets if is_unsplittable and file.size > split_threshold
    ]
    if large_files := {
        file.path
        for file in large_files
        if files.compression_codec(spark, file.path) is None
    }:
        records_df, skipped_offsets = split_records(
            files.scan_files(spark, sorted(large_files), load_lines)
        )
        parsed = from_csv("record", raw_schema.toDDL(), {"escape": '"'})
        yield records_df.withColumn("record", parsed).selectExpr(
            "line_no AS _line_no", "record.*"
        ).select(*typed_columns)
        native_read_files = {
            file: offset
            for file, offset in offsets.items()
            if file.path not in large_files or offset in skipped_offsets
        }
    if native_read_files:
        yield files.scan_files(
            spark, [file.path for file in native_read_files], load_rows
        )


def _parse_column(name: str, data_type: DataType) -> Column:
    if isinstance(data_type, DoubleType):
        return parse_number(name)
    if isinstance(data_type, DateType):
        return parse_date(name)
    if isinstance(data_type, IntegralType):
        # Tools without nullable integers write 1 as 1.0.
        return regexp_replace(as_column(name), r"\.0*\s*\z", "").try_cast(data_type)
    return null_if_missing(name).try_cast(data_type)


def _with_offsets(df: DataFrame, offsets: Mapping[DataFile, int]) -> DataFrame:
    """Add the offset of each row's source file as ``_offset``."""
    if len(offsets) == 1:
        return df.withColumn("_offset", lit(*offsets.values()).cast("long"))
    # Safe to broadcast: one row per file, and the planner already holds the file list in memory.
    spark = df.sparkSession
    offset_rows = [
        (files.qualify_path(spark, file.path), offset)
        for file, offset in offsets.items()
    ]
    offsets_df = broadcast(
        create_literal_df(spark, offset_rows, "_file string, _offset long")
    )
    joined_df = df.withColumn("_file", decode_path(col("_metadata.file_path"))).join(
        offsets_df, "_file", "left"
    )
    return joined_df.withColumn(
        "_offset", coalesce("_offset", raise_error(concat(lit("unlisted "), "_file")))
    )
