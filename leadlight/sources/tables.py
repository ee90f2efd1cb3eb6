"""Locate and read named tables in an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlight.sources import files
from leadlight.sources.csv_files import read_csv
from leadlight.sources.schemas import SCHEMAS, SHORT_NAMES

# These tables contain only IDs and numbers, so their CSV files have one record per line and are splittable.
_SINGLE_LINE_TABLES = ("train_labels", "eval_ids", "campaign_scores", "holdout_labels")


def find_table(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return the path of ``<name>.parquet`` or ``<name>.csv`` under the table's full or short name, or None."""
    for stem in dict.fromkeys([name, SHORT_NAMES.get(name, name)]):
        for extension in ("parquet", "csv"):
            path = files.child(folder, f"{stem}.{extension}")
            if files.exists(spark, path):
                return path
    return None


def require_tables(spark: SparkSession, folder: str, *names: str) -> list[str]:
    """Return the table paths, or raise an error that lists all missing tables."""
    paths = [find_table(spark, folder, name) for name in names]
    missing_tables = [name for name, path in zip(names, paths) if path is None]
    if missing_tables:
        raise FileNotFoundError(
            f"missing input tables in {folder}: {', '.join(missing_tables)}"
        )
    return paths


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read Parquet or CSV tables with their declared schemas, after checking that all of them exist."""
    return [
        (
            read_csv(
                spark, path, SCHEMAS[name], multiline=name not in _SINGLE_LINE_TABLES
            )
            if path.endswith(".csv")
            else spark.read.schema(SCHEMAS[name]).parquet(files.literal_path(path))
        )
        for name, path in zip(names, require_tables(spark, folder, *names))
    ]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet or CSV table with its declared schema."""
    return read_tables(spark, folder, name)[0]
