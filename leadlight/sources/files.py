"""File system helpers built on the Hadoop API, supporting local, HDFS and object store paths."""

from __future__ import annotations

import re
import string
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

SUPERSEDED_DIR = "_superseded"

_BYTE_ORDER_MARK = "\ufeff"
_MAX_HEADER_BYTES = 1 << 24


class FolderEntry(NamedTuple):
    """An entry in a directory listing."""

    name: str
    path: str
    is_folder: bool


class DataFile(NamedTuple):
    """A data file with its size in bytes and modification time."""

    path: str
    size: int
    modified: int


def child(folder: str, *names: str) -> str:
    """Join path components onto a directory path."""
    return "/".join([str(folder).rstrip("/"), *names])


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def scan_files(
    spark: SparkSession,
    paths: Sequence[str],
    load: Callable[[DataFrameReader, list[str]], DataFrame],
) -> DataFrame:
    """Read exactly these files with ``load``, regardless of special characters in their paths.

    Hadoop cannot expand a glob, even an escaped one, with a colon in a path component. Such paths are loaded
    with globbing disabled, and one at a time, because Spark would otherwise read all of them once per path.
    """
    no_glob_paths = {
        path
        for path in paths
        if literal_path(path) != path
        and ":" in resolve_hadoop_path(spark, path)[1].toUri().getPath()
    }
    scans = [
        load(spark.read.option("__globPaths__", "false"), [path])
        for path in sorted(no_glob_paths)
    ]
    if escaped_paths := [
        literal_path(path) for path in paths if path not in no_glob_paths
    ]:
        scans.append(load(spark.read, escaped_paths))
    return reduce(DataFrame.union, scans)


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, child(folder, "_SUCCESS"))


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory within the same file system."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path, resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"cannot rename {path} to {new_path}")


def prepare_output_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return ``<folder>/<name>`` ready for writing, archiving any existing data under ``_superseded``."""
    path = child(folder, name)
    if exists(spark, path):
        fs, archive_dir = resolve_hadoop_path(spark, child(folder, SUPERSEDED_DIR))
        fs.mkdirs(archive_dir)
        rename(spark, path, child(folder, SUPERSEDED_DIR, f"{name}-{uuid.uuid4().hex}"))
    return path


def list_folder(spark: SparkSession, folder: str) -> list[FolderEntry]:
    """Return a directory's entries sorted by name, or an empty list if there is no such directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    entries = [
        (status.getPath().getName(), status.isDirectory())
        for status in fs.listStatus(hadoop_path)
    ]
    return [
        FolderEntry(name, child(folder, name), is_dir)
        for name, is_dir in sorted(entries)
    ]


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, without the per-entry JVM calls of ``list_folder``."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.isDirectory(hadoop_path) or not len(
        statuses := fs.listStatus(hadoop_path)
    ):
        return []
    apache = spark._jvm.org.apache
    joined_paths = apache.commons.lang3.ArrayUtils.toString(
        apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    )
    return sorted(
        f",{joined_paths[1:-1]}".split(f",{statuses[0].getPath().getParent()}/")[1:]
    )


def list_data_files(spark: SparkSession, path: str) -> list[DataFile]:
    """List a single file, or a directory recursively, sorted by path and excluding marker and hidden files."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)

    def walk(current_path: str, status: Any) -> Iterator[DataFile]:
        if not status.isDirectory():
            yield DataFile(current_path, status.getLen(), status.getModificationTime())
            return
        for child_status in fs.listStatus(status.getPath()):
            name = child_status.getPath().getName()
            if not (name.startswith(".") or (name.startswith("_") and "=" not in name)):
                yield from walk(child(current_path, name), child_status)

    return sorted(walk(str(path), fs.getFileStatus(hadoop_path)))


def compression_codec(spark: SparkSession, path: str) -> Any:
    """Return the Hadoop compression codec for a file's extension, or None if it is uncompressed."""
    factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        spark._jsc.hadoopConfiguration()
    )
    return factory.getCodec(resolve_hadoop_path(spark, path)[1])


def header_line(spark: SparkSession, path: str) -> str | None:
    """Return the first non-blank line of a text file without reading the rest of it."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    hadoop = spark._jvm.org.apache.hadoop
    codec = compression_codec(spark, path)
    stream = fs.open(hadoop_path)
    reader = hadoop.util.LineReader(
        codec.createInputStream(stream) if codec else stream
    )
    try:
        buffer = hadoop.io.Text()
        while bytes_read := reader.readLine(
            buffer, _MAX_HEADER_BYTES, _MAX_HEADER_BYTES
        ):
            if bytes_read >= _MAX_HEADER_BYTES:
                raise ValueError(
                    f"the header of {path} is longer than {_MAX_HEADER_BYTES:,} bytes"
                )
            line = buffer.toString().removeprefix(_BYTE_ORDER_MARK)
            if line.strip(string.whitespace):
                return line
        return None
    finally:
        reader.close()
