"""Write web pages as WARC archives and read archives back into complete records.

A long record is written as a first segment followed by continuation records, which may end up in
different files. The reader groups segments by origin id, sorts them by segment number and validates
the total length. Only then does it decode the chunked transfer encoding, because chunks can span
segments. Unsegmented records are never shuffled.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import itertools
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    length,
    lit,
    max_by,
    raise_error,
    row_number,
    sha1,
    when,
)

from leadlight.llm.corpus import (
    ColumnBatch,
    iter_chunks,
    map_partitions,
    step_settings,
    checkpoint_to_storage,
)
from leadlight.llm.warc_format import (
    FramingError,
    format_record,
    format_response,
    parse_records,
    parse_response,
    parse_int64,
)
from leadlight.sources import files

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_ROWS_PER_BATCH = 500
_FIELDS = {
    "record_id": "string",
    "record_type": "string",
    "url": "string",
    "page_id": "long",
    "refers_to": "string",
    "payload_digest": "string",
    "content_type": "string",
    "payload": "binary",
    "error": "string",
}
_SEGMENT_FIELDS = _FIELDS | {
    "origin": "string",
    "number": "long",
    "total_length": "long",
}


@dataclass(frozen=True)
class ArchiveLayout:
    """Options for writing pages as records. Identical payloads of at least ``min_revisit_bytes`` are deduplicated."""

    captured_at: str = "1970-01-01T00:00:00Z"
    min_revisit_bytes: int = 1000
    chunk_bytes: int = 4096
    segment_bytes: int = 16 << 10
    max_file_bytes: int = 256 << 20


def write_archives(
    pages: DataFrame, folder: str, layout: ArchiveLayout = ArchiveLayout()
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to ``.warc.gz`` files in a new directory.

    Among rows that share a large payload, exactly one row with the highest id becomes the response record
    and the rest become revisit records; a null id sorts lowest. A null html is written as an empty payload,
    and a null id or url is omitted from its record. Characters that are invalid in a url, such as line
    breaks, are percent-encoded. Duplicate rows get distinct record ids, other columns are ignored, and an
    empty DataFrame produces no records.
    """
    spark = pages.sparkSession
    payload = coalesce("html", lit("")).cast("binary")
    pages_df = pages.select(
        col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload")
    )
    pages_df = pages_df.withColumns(
        {
            "digest": sha1("payload"),
            "large": length("payload") >= layout.min_revisit_bytes,
        }
    )
    pages_df = pages_df.withColumn("page", concat_ws(":", "digest", "page_id"))

    # Shuffle payloads by page rather than by digest, so a heavily duplicated payload does not cause skew.
    large_pages_df = checkpoint_to_storage(
        pages_df.filter("large").select("page", "digest", "page_id").distinct()
    )
    responses_df = large_pages_df.groupBy("digest").agg(
        max_by("page", "page_id").alias("response"), count("*").alias("pages")
    )
    duplicates_df = checkpoint_to_storage(
        large_pages_df.join(
            checkpoint_to_storage(responses_df.filter("pages > 1")), "digest"
        ).select("page", "response")
    )
    numbered_df = pages_df.withColumn(
        "copy", row_number().over(Window.partitionBy("page").orderBy("url"))
    )
    records_df = numbered_df.join(duplicates_df, "page", "left").withColumn(
        "response", coalesce("response", "page")
    )
    records_df = records_df.withColumn(
        "revisits", expr("large AND (response != page OR copy > 1)")
    )

    def serialize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for chunk in iter_chunks(batches, column="payload"):
            yield {
                "member": [
                    member
                    for row in chunk.to_pylist()
                    for member in _serialize_page(row, layout)
                ]
            }

    # Spark's text writer commits files safely on any store, but appends a separator to each row. A gzip member
    # ends with the high byte of its length, which is zero below 16 MiB, so that byte doubles as the separator.
    members_df = map_partitions(records_df, serialize_partition, "member binary")
    member_length = length("member")
    trimmed_member = when(
        col("member").endswith(lit(b"\0")),
        col("member").substr(lit(1), member_length - 1),
    )
    lines_df = members_df.select(
        trimmed_member.otherwise(raise_error("a WARC segment exceeds 16 MiB")).cast(
            "string"
        )
    )
    records_per_file = max(layout.max_file_bytes // layout.segment_bytes, 1)
    with step_settings(spark):
        lines_df.write.option("maxRecordsPerFile", records_per_file).text(
            folder, compression="none", lineSep="\0"
        )
    for file in files.list_data_files(spark, folder):
        files.rename(spark, file.path, file.path.removesuffix(".txt") + ".warc.gz")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under a directory, returning one row per complete record.

    The columns are ``record_id``, ``record_type``, ``url``, ``page_id``, ``refers_to`` (a record id),
    ``payload_digest`` (the declared digest in hex, if it is SHA-1), ``content_type``, ``payload`` and
    ``error``. Revisit records have no payload. A record with missing or duplicate segments, a total length
    mismatch, malformed chunks or a digest mismatch has an ``error`` instead of a payload. A corrupt file
    yields its records up to the corruption, followed by one row with only ``error`` set. Each file is
    loaded whole into a single task's memory.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    archives_df = reader.load(files.literal_path(folder)).select("path", "content")

    def read_unsegmented(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        return _batch_records(
            (
                _decode_record(record)
                for record in _scan(batches)
                if record["number"] is None
            ),
            _FIELDS,
        )

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        return _batch_records(
            (record for record in _scan(batches) if record["number"] is not None),
            _SEGMENT_FIELDS,
        )

    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        by_origin = itertools.groupby(rows, key=lambda row: row["origin"])
        return _batch_records(
            (
                _decode_record(_merge_segments(list(segments)))
                for _, segments in by_origin
            ),
            _FIELDS,
        )

    segments_df = map_partitions(archives_df, read_segments, _to_ddl(_SEGMENT_FIELDS))
    sorted_segments_df = segments_df.repartition("origin").sortWithinPartitions(
        "origin", "number"
    )
    return map_partitions(archives_df, read_unsegmented, _to_ddl(_FIELDS)).union(
        map_partitions(sorted_segments_df, reassemble, _to_ddl(_FIELDS))
    )


def _serialize_page(row: dict, layout: ArchiveLayout) -> Iterator[bytes]:
    """Serialize a page as a WARC record, split into segments if its block exceeds ``layout.segment_bytes``."""
    block = format_response(
        None if row["revisits"] else row["payload"], layout.chunk_bytes
    )
    first_segment, *continuations = [
        block[offset : offset + layout.segment_bytes]
        for offset in range(0, len(block), layout.segment_bytes)
    ]
    origin_id = _record_id(row["page"], row["copy"], 1)
    common_fields = {
        "WARC-Date": layout.captured_at,
        "WARC-Target-URI": row["url"] and quote(row["url"], _URL_SAFE_CHARS),
    }
    fields = {
        "WARC-Type": "revisit" if row["revisits"] else "response",
        "WARC-Record-ID": origin_id,
        **common_fields,
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(row["digest"])).decode(),
        "WARC-Segment-Number": 1 if continuations else None,
        "Page-ID": row["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if row["revisits"]:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(row["response"], 1, 1),
        }
    yield format_record(fields, first_segment)
    for segment_number, segment in enumerate(continuations, 2):
        fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(row["page"], row["copy"], segment_number),
            **common_fields,
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number == len(continuations) + 1 else None
            ),
        }
        yield format_record(fields, segment)


def _record_id(page_key: str, copy_number: int, segment_number: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_key}/{copy_number}/{segment_number}').urn}>"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each record or segment in the given files, with its raw block as the payload."""
    for path, content in (
        pair for batch in batches for pair in zip(batch["path"], batch["content"])
    ):
        try:
            for fields, block in parse_records(content.as_py()):
                yield {
                    "record_id": fields.get("warc-record-id"),
                    "record_type": fields.get("warc-type"),
                    "url": fields.get("warc-target-uri"),
                    "page_id": parse_int64(fields.get("page-id")),
                    "refers_to": fields.get("warc-refers-to"),
                    "payload_digest": _to_hex_digest(
                        fields.get("warc-payload-digest", "")
                    ),
                    "content_type": fields.get("content-type"),
                    "payload": block,
                    "error": None,
                    "origin": fields.get(
                        "warc-segment-origin-id", fields.get("warc-record-id")
                    ),
                    "number": parse_int64(fields.get("warc-segment-number")),
                    "total_length": parse_int64(
                        fields.get("warc-segment-total-length")
                    ),
                }
        except FramingError as error:
            yield dict.fromkeys(_SEGMENT_FIELDS) | {"error": f"{path}: {error}"}


def _merge_segments(segments: list[dict]) -> dict:
    """Reassemble sorted segments into one record, setting ``error`` if their numbering or total length is invalid."""
    block = b"".join(segment["payload"] for segment in segments)
    total_length = segments[-1]["total_length"]
    record = segments[0] | {"record_id": segments[0]["origin"], "payload": None}
    if total_length is None or [segment["number"] for segment in segments] != list(
        range(1, len(segments) + 1)
    ):
        return record | {"error": "segments are missing or repeated"}
    if total_length != len(block):
        return record | {
            "error": f"the segments hold {len(block)} bytes, not {total_length}"
        }
    return record | {"payload": block}


def _decode_record(record: dict) -> dict:
    """Replace a complete record's raw block with its decoded payload and verify the digest."""
    if record["error"] or record["record_type"] == "revisit":
        return record | {"payload": None}
    try:
        is_http = (record["content_type"] or "").startswith("application/http")
        payload = parse_response(record["payload"]) if is_http else record["payload"]
        if record["payload_digest"] not in (None, hashlib.sha1(payload).hexdigest()):
            raise FramingError("the payload does not have its declared digest")
    except FramingError as error:
        return record | {"payload": None, "error": str(error)}
    return record | {"payload": payload}


def _to_hex_digest(declared_digest: str) -> str | None:
    algorithm, _, value = declared_digest.partition(":")
    if algorithm.lower() != "sha1":
        return None
    try:
        return (
            value.lower()
            if len(value) == 40
            else base64.b32decode(value.encode(), casefold=True).hex()
        )
    except binascii.Error:
        return value


def _batch_records(
    records: Iterable[dict], fields: dict[str, str]
) -> Iterator[ColumnBatch]:
    for batch in itertools.batched(records, _ROWS_PER_BATCH):
        yield {name: [record[name] for record in batch] for name in fields}


def _to_ddl(fields: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
