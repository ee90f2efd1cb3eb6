"""An incrementally updated Parquet table for use as an exactly-once streaming sink.

Each micro-batch writes one directory, whose name encodes the batch ID and the earliest batch it
covers. Retrying a failed batch rewrites the same directory, and readers skip incomplete
directories, so they always see a consistent snapshot as of the end of some batch.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring, substring_index
from pyspark.sql.types import StructType

from leadlight.operators.cleaning import deduplicate_by_key
from leadlight.sources import files
from leadlight.sources.literals import create_literal_df

_WHOLE, _CHANGES = "whole", "changes"
_AGE = "_age"
_ID_DIGITS = 12


@dataclass
class MaintainedTable:
    """A table stored at ``path``. With a ``key``, the latest row per key is kept; without one, rows are appended.

    A batch normally writes only its own rows. Once ``max_parts`` directories have accumulated they are
    compacted, which bounds the read cost. ``schema`` is required for writes, and for reads before the first
    batch. If the integer expression ``shard`` is set, rows are partitioned by it so that readers can prune shards.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    key: str | Sequence[str] | None = None
    max_parts: int = 16
    shard: Column | None = None
    _made_here: set[str] = field(default_factory=set, init=False)

    def read(
        self, before_batch: float = math.inf, shards: Collection[int] | None = None
    ) -> DataFrame:
        """Return the current rows, or the snapshot preceding ``before_batch``, which a retried batch must start from."""
        parts = list(self._live_parts(before_batch).values())
        if not parts and self.schema is None:
            raise FileNotFoundError(f"no batch has been written to {self.path}")
        df = self._scan(*parts)
        if shards is not None and parts:
            df = df.filter(
                col("_metadata.file_path").rlike(
                    f"/shard=({'|'.join(map(str, shards))})/[^/]*$"
                )
            )
        if self.key is None or len(parts) < 2:
            return df
        relative_path = substring_index(
            "_metadata.file_path", "/", -2 if self.shard is None else -3
        )
        batch_id_col = substring(relative_path, 1, _ID_DIGITS).cast("long")
        return deduplicate_by_key(
            df.withColumn(_AGE, -batch_id_col), self.key, _AGE
        ).select(*df.columns)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch's rows. Compaction is tiered, so each row is rewritten only a few times."""
        batch_span = 1
        while (batch_id + 1) % (batch_span * self.max_parts) == 0:
            batch_span *= self.max_parts
        first_batch_id = batch_id + 1 - batch_span
        recent_df = self._scan(
            *[
                part_dir
                for part_id, part_dir in self._live_parts(batch_id).items()
                if part_id >= first_batch_id
            ]
        )
        self._write(
            rows.select(*self.schema.names).union(recent_df),
            batch_id,
            _CHANGES if batch_span == 1 else str(first_batch_id),
        )

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch's rows, which must be unique by key."""
        if len(self._live_parts(batch_id)) < self.max_parts:
            self._write(updates_df, batch_id, _CHANGES)
        else:
            combined_df = updates_df.withColumn(_AGE, lit(0)).unionByName(
                self.read(batch_id).withColumn(_AGE, lit(1))
            )
            self.replace(deduplicate_by_key(combined_df, self.key, _AGE), batch_id)

    def replace(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Overwrite the table with ``rows`` and return them read back from storage."""
        return self._scan(self._write(rows, batch_id, _WHOLE))

    def superseded_folders(self) -> list[str]:
        """List the directories that neither the current nor the previous snapshot needs.

        A run cleans up only the directories it wrote. Those from earlier runs are left for the table's owner to delete.
        """
        latest_batch_id = max(self._live_parts(math.inf), default=0)
        retained_dirs = self._needed_after(latest_batch_id)
        batch_dirs = [
            entry
            for entry in files.list_folder(self.spark, self.path)
            if entry.name[:_ID_DIGITS].isdigit()
        ]
        stale_dirs = [
            entry
            for entry in batch_dirs
            if int(entry.name[:_ID_DIGITS]) < latest_batch_id
            and entry.path not in retained_dirs
        ]
        return [
            entry.path
            for entry in stale_dirs
            + files.list_folder(
                self.spark, files.child(self.path, files.SUPERSEDED_DIR)
            )
        ]

    def _scan(self, *part_dirs: str) -> DataFrame:
        if not part_dirs:
            return create_literal_df(self.spark, [], self.schema)
        paths = list(map(files.literal_path, part_dirs))
        return self.spark.read.load(
            paths, "parquet", self.schema, recursiveFileLookup=True
        )

    def _write(self, rows: DataFrame, batch_id: int, suffix: str) -> str:
        dir_name = f"{batch_id:0{_ID_DIGITS}d}-{suffix}"
        part_dir = files.child(self.path, dir_name)
        # Only overwrite this run's own attempt at a batch. Output from an earlier run is preserved.
        if part_dir not in self._made_here:
            self._made_here.add(
                files.prepare_output_path(self.spark, self.path, dir_name)
            )
        rows = rows.select(*self.schema.names)
        if self.shard is None:
            rows.write.parquet(part_dir, "overwrite")
        else:
            rows.withColumn("shard", self.shard).hint(
                "rebalance", "shard"
            ).write.parquet(part_dir, "overwrite", "shard")
        if suffix != _CHANGES:
            for stale_dir in self._made_here - self._needed_after(batch_id):
                file_system, hadoop_path = files.resolve_hadoop_path(
                    self.spark, stale_dir
                )
                file_system.delete(hadoop_path, True)
                self._made_here.remove(stale_dir)
        return part_dir

    def _needed_after(self, batch_id: int) -> set[str]:
        """Return the directories of this batch's snapshot and the previous one, which in-flight reads and retries need."""
        return {
            *self._live_parts(batch_id + 1).values(),
            *self._live_parts(batch_id).values(),
        }

    def _live_parts(self, before_batch: float) -> dict[int, str]:
        """Return the committed directories, keyed by batch ID, that cover each batch before ``before_batch`` exactly once."""
        parts = {}
        for dir_name in reversed(files.list_names(self.spark, self.path)):
            (part_id, _, suffix), part_dir = dir_name.partition("-"), files.child(
                self.path, dir_name
            )
            if (
                part_id.isdigit()
                and int(part_id) < before_batch
                and files.is_write_complete(self.spark, part_dir)
            ):
                parts[int(part_id)] = part_dir
                before_batch = int({_WHOLE: 0, _CHANGES: part_id}.get(suffix, suffix))
            if before_batch == 0:
                break
        return parts
