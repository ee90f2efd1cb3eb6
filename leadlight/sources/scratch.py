"""Materialize intermediate results on shared storage so that they survive executor loss.

All data is written under the directory configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from leadlight.sources import files

_RUN_FOLDER = f"leadlight-{uuid.uuid4().hex}"
_temporary_tables: ContextVar[list[str] | None] = ContextVar(
    "temporary_tables", default=None
)
_stored_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="leadlight-")
        fs, hadoop_path = files.resolve_hadoop_path(spark, checkpoint_dir)
        fs.deleteOnExit(hadoop_path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's scratch directory, which is deleted when the application exits."""
    run_dir = files.child(get_checkpoint_dir(spark), _RUN_FOLDER)
    fs, hadoop_path = files.resolve_hadoop_path(spark, run_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return files.child(run_dir, f"{prefix}-{uuid.uuid4().hex}")


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables created by ``store`` within this context when it exits.

    Results used afterwards must not depend on those tables. Safe results are a checkpoint from ``pin``,
    a model, written files, or a stored table retained by passing it to the yielded function.
    """
    outer_paths = _temporary_tables.get()
    created_paths = []

    def retain_table(df: DataFrame) -> DataFrame:
        created_paths.remove(_stored_paths[df])
        if outer_paths is not None:
            outer_paths.append(_stored_paths[df])
        return df

    token = _temporary_tables.set(created_paths)
    try:
        yield retain_table
    finally:
        _temporary_tables.reset(token)
        for path in created_paths:
            _delete_path(spark, path)


def drop_stored_tables(*tables: DataFrame) -> None:
    """Delete tables returned by ``store`` in this run. They must not be read afterwards."""
    for table in tables:
        _delete_path(table.sparkSession, _stored_paths.pop(table))


def folder_or_scratch(spark: SparkSession, folder: str | None) -> str:
    """Return ``folder``, or a new scratch path if it is None."""
    return new_scratch_path(spark, "output") if folder is None else str(folder)


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet for reuse.

    Downstream steps benefit from column pruning, and the planner gets accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    if (created_paths := _temporary_tables.get()) is not None:
        created_paths.append(path)
    df.write.parquet(path)
    stored_df = spark.read.schema(df.schema).parquet(files.literal_path(path))
    _stored_paths[stored_df] = path
    return stored_df


def pin(df: DataFrame) -> DataFrame:
    """Materialize a small DataFrame as a reliable checkpoint, which has less startup overhead than ``store``."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _delete_path(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
