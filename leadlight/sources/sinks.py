"""Write results to an output directory.

Each result gets its own subdirectory, named by the job, and a rerun replaces only that subdirectory.
Nothing is deleted: the previous result is archived under ``_superseded``, so a failed rerun loses no data.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadlight.session import run_concurrently
from leadlight.sources import files

# Use RFC 4180 quoting and preserve whitespace. By default, Spark trims strings and escapes with backslashes.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_SPARK_FILE_PREFIXES = (
    "part-",
    ".part-",
    "_SUCCESS",
    "._SUCCESS",
    "_temporary",
    ".spark-staging",
    "__magic",
)


def write_csv(df: DataFrame, folder: str, name: str) -> str:
    """Write CSV files with headers to ``<folder>/<name>.csv`` and return that path.

    Nulls become empty fields. For a sorted DataFrame, the part file names follow the sort order.
    """
    path = _validate_output_path(df.sparkSession, folder, f"{name}.csv")
    df.write.options(**CSV_OPTIONS).csv(path)
    return path


def write_csvs(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> None:
    """Write several named tables concurrently as CSV with headers."""
    run_concurrently(
        spark, *[partial(write_csv, df, folder, name) for name, df in tables.items()]
    )


def write_parquet(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``<folder>/<name>.parquet`` and return a DataFrame that reads it back."""
    path = _validate_output_path(df.sparkSession, folder, f"{name}.parquet")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(files.literal_path(path))


def require_distinct_dirs(
    spark: SparkSession, input_dir: str, output_dir: str | None
) -> None:
    """Raise if the directories are the same, since a result would overwrite the input table of the same name."""
    if output_dir is not None and files.qualify_path(
        spark, input_dir
    ) == files.qualify_path(spark, output_dir):
        raise ValueError(
            f"this job would replace its own input; choose another output folder than {input_dir}"
        )


def _validate_output_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the output path, archiving previous Spark output there. Raise if it contains anything else."""
    if "/" in name:
        raise ValueError(f"a result name must not hold a slash: {name}")
    path = files.child(folder, name)
    if files.exists(spark, path):
        entries = files.list_folder(spark, path)
        if not files.is_folder(spark, path) or not all(
            entry.name.startswith(_SPARK_FILE_PREFIXES) for entry in entries
        ):
            raise FileExistsError(
                f"{path} is not an earlier result, so it will not be replaced"
            )
    return files.prepare_output_path(spark, folder, name)
