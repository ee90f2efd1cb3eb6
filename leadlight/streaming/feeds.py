"""Helpers for reading an input table as a stream and running queries with the available-now trigger."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from leadlight.sources import files
from leadlight.sources.csv_files import read_csv_files
from leadlight.sources.literals import create_literal_df
from leadlight.sources.schemas import SCHEMAS
from leadlight.sources.sizes import estimate_parallelism
from leadlight.sources.tables import require_tables

DEFAULT_BATCHES = 3
_MAX_FILES_PER_BATCH = 10_000
_STAGED_FILE_BYTES = 128 << 20
_SOURCE_FILES_SCHEMA = "name string, size long, modified long"


def read_table_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    state_dir: str,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream a table with its declared schema, splitting the existing data into about ``batches`` micro-batches.

    Files that land in the table's directory later are picked up by the next run. A directory of Parquet
    files is read in place. A file source cannot split a single file across batches or match CSV columns
    by name, so for any other table each run first stages the new files under ``state_dir``. Raises
    ``ValueError`` if a previously staged file has changed, since its rows cannot be retracted.
    """
    (path,) = require_tables(spark, input_dir, table_name)
    source_path = files.literal_path(path)
    if not (path.endswith(".parquet") and files.is_folder(spark, path)):
        staging_dir = files.child(state_dir, "arrivals", table_name)
        _stage_new_files(spark, path, table_name, staging_dir, batches)
        source_path = files.child(files.literal_path(staging_dir), "[0-9]*", "rows")
    num_files = len(
        spark.read.schema(SCHEMAS[table_name]).parquet(source_path).inputFiles()
    )
    files_per_batch = min(max(math.ceil(num_files / batches), 1), _MAX_FILES_PER_BATCH)
    # By default Spark skips a file that is a week older than the newest one it has seen.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.schema(SCHEMAS[table_name]).parquet(source_path)


def run_available_now(state_dir: str, **writers: DataStreamWriter) -> None:
    """Run the named streaming queries concurrently over all rows that are new since their last checkpoints."""
    queries = []
    try:
        for name, writer in writers.items():
            checkpoint_dir = files.child(state_dir, "checkpoints", name)
            queries.append(
                writer.option("checkpointLocation", checkpoint_dir)
                .trigger(availableNow=True)
                .start()
            )
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _stage_new_files(
    spark: SparkSession, path: str, table_name: str, staging_dir: str, batches: int
) -> None:
    """Stage the rows of the table's new files in a numbered directory, along with a manifest of those files."""
    committed_dirs = [
        entry.path
        for entry in files.list_folder(spark, staging_dir)
        if entry.name.isdigit()
    ]
    manifest_paths = [
        files.literal_path(files.child(directory, "sources"))
        for directory in committed_dirs
    ]
    staged_files = {
        row.name: files.DataFile(*row)
        for row in spark.read.schema(_SOURCE_FILES_SCHEMA)
        .parquet(*manifest_paths)
        .collect()
    }
    current_files = {
        file.path.removeprefix(path): file
        for file in files.list_data_files(spark, path)
    }
    if changed_paths := [
        file.path
        for key, file in current_files.items()
        if key in staged_files and staged_files[key][1:] != file[1:]
    ]:
        raise ValueError(
            f"{', '.join(changed_paths)} changed after the stream had read it; deliver new rows as new files"
        )
    new_files = [file for key, file in current_files.items() if key not in staged_files]
    if committed_dirs and not new_files:
        return

    if path.endswith(".csv"):
        df = read_csv_files(
            spark, new_files, SCHEMAS[table_name], after=list(staged_files.values())
        )
    else:
        df = spark.read.schema(SCHEMAS[table_name]).parquet(files.literal_path(path))
    batch_bytes = sum(file.size for file in new_files) // batches
    files_per_batch = max(
        estimate_parallelism(spark, batch_bytes), batch_bytes // _STAGED_FILE_BYTES
    )
    # Commit by renaming to a numbered directory, so the stream never sees a partial write.
    pending_dir = files.child(staging_dir, f"pending-{uuid.uuid4().hex}")
    df.repartition(batches * files_per_batch).write.parquet(
        files.child(pending_dir, "rows")
    )
    manifest = [file._replace(path=file.path.removeprefix(path)) for file in new_files]
    create_literal_df(spark, manifest, _SOURCE_FILES_SCHEMA).coalesce(1).write.parquet(
        files.child(pending_dir, "sources")
    )
    files.rename(
        spark, pending_dir, files.child(staging_dir, f"{len(committed_dirs):06d}")
    )
