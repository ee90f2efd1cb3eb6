"""Candidate selection and partitioning shared by the two exact substring deduplication operators.

A first pass counts anchors across the corpus. Most passages have a unique anchor and cannot be
duplicates. The rest are shuffled by anchor into buckets of bounded size, where a ``RepeatMatcher``
compares their actual content. Hashes are only used for partitioning, so collisions do not affect results.

Three measures keep buckets small on skewed data. Common n-grams are avoided as anchors. Each buffer
shuffles at most two copies of a passage, since further copies are known duplicates. Passages with a hot
(``crowded``) anchor are exploded into single windows, which are partitioned by their full content.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, struct, when

from leadlight.llm import pages
from leadlight.llm.anchors import Passages, TokenizedTexts, AnchoredWindows
from leadlight.llm.arrays import (
    iter_groups,
    merge_intervals,
    mix64,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from leadlight.llm.corpus import (
    ColumnBatch,
    iter_chunks,
    choose_group_count,
    map_chunks,
    map_groups,
    map_partitions,
    sample_texts,
    checkpoint_to_storage,
)
from leadlight.llm.words import hashes_of
from leadlight.sources.scratch import drop_stored_tables

HOT_ANCHOR_THRESHOLD = 20_000

Spans = tuple[pa.Array, np.ndarray, np.ndarray]

_PASSAGES_PER_RUN = 100_000


class RepeatMatcher(Protocol):
    """Strategy for finding repeated windows in a bucket of passages."""

    passages_per_bucket: int

    def encode(self, passages: pa.RecordBatch) -> bytes:
        """Serialize passages (``row_key``, ``first``, ``lead``, ``content``) into a page for the shuffle."""

    def match(self, encoded_pages: pa.ChunkedArray) -> Spans:
        """Return the row key, start and stop of the spans covered by windows that occur more than once in the pages."""


def find_repeated_spans(
    corpus: DataFrame,
    windows: AnchoredWindows,
    matcher: RepeatMatcher,
    hot_threshold: int,
) -> DataFrame:
    """Return ``row_key`` and ``spans`` for each text with repeats. The spans cover exactly the repeated windows."""
    windows = windows.avoiding_common_grams(sample_texts(corpus))
    regions_df = _find_candidate_regions(corpus, windows, hot_threshold)
    (num_passages,) = regions_df.agg(F.sum("passages")).first()
    num_buckets = choose_group_count(
        corpus.sparkSession, num_passages or 0, matcher.passages_per_bucket
    )

    def partition_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        buffer = _PassageBuffer(windows)
        for chunk in iter_chunks(batches):
            buffer.add(chunk)
            if buffer.size >= _PASSAGES_PER_RUN:
                yield buffer.as_pages(matcher, num_buckets)
                buffer = _PassageBuffer(windows)
        if buffer.size:
            yield buffer.as_pages(matcher, num_buckets)

    def match_bucket(_: int, bucket_rows: pa.Table) -> ColumnBatch:
        is_resolved = bucket_rows["settled"].to_numpy()
        matches = list(pages.unpack_pages(bucket_rows["page"].filter(is_resolved)))
        if not is_resolved.all():
            matches.append(matcher.match(bucket_rows["page"].filter(~is_resolved)))
        row_key, start, stop = _merge_spans_by_key(*pages.concat_pages(matches))
        return {"row_key": row_key, "start": start, "stop": stop}

    pages_df = map_partitions(
        corpus.join(regions_df, "row_key"),
        partition_passages,
        "bucket int, settled boolean, page binary",
    )
    matched_df = map_groups(
        pages_df,
        "bucket",
        num_buckets,
        match_bucket,
        "row_key binary, start long, stop long",
    )
    spans_df = checkpoint_to_storage(
        matched_df.groupBy("row_key").agg(
            collect_set(struct("start", "stop")).alias("spans")
        )
    )
    drop_stored_tables(regions_df)
    return spans_df


def merge_span_lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the intervals in each row of a list column and return sorted row, start and stop arrays."""
    intervals = column.flatten()
    row_indices = parent_indices(column.value_lengths().fill_null(0).to_numpy())
    return merge_intervals(
        row_indices,
        intervals.field("start").to_numpy(),
        intervals.field("stop").to_numpy(),
    )


def remove_byte_ranges(
    texts: list[bytes], row_indices: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> list[bytes]:
    """Remove the given byte ranges from the texts. The ranges must be sorted and non-overlapping."""
    cleaned_texts = list(texts)
    for row, indices in iter_groups(row_indices):
        text = texts[row]
        cleaned_texts[row] = b"".join(
            text[begin:end]
            for begin, end in zip([0, *stop[indices]], [*start[indices], len(text)])
        )
    return cleaned_texts


def _find_candidate_regions(
    corpus: DataFrame, windows: AnchoredWindows, hot_threshold: int
) -> DataFrame:
    """Return each row key's window ranges with a non-unique anchor, split into ``shared`` and ``crowded`` (hot)."""

    def extract_anchors(chunk: pa.RecordBatch) -> ColumnBatch:
        passages = windows.passages(windows.units(chunk["text"].to_pylist()))
        # Periodic text yields one passage per period, all with the same anchor. Collapse them into one row.
        offsets = run_offsets(passages.text, passages.anchor)
        first = passages.select(offsets[:-1])
        last = passages.select(offsets[1:] - 1)
        return {
            "anchor": first.anchor,
            "row_key": chunk["row_key"].take(first.text),
            "start": first.first,
            "stop": last.first + last.windows,
            "uses": np.diff(offsets),
        }

    anchors_df = checkpoint_to_storage(
        map_chunks(
            corpus,
            extract_anchors,
            "anchor long, row_key binary, start int, stop int, uses int",
        )
    )
    counts_df = anchors_df.groupBy("anchor").agg(
        F.sum("uses").alias("uses"), F.count("*").alias("places")
    )
    repeated_df = checkpoint_to_storage(
        counts_df.filter("uses > 1").select(
            "anchor", (col("places") >= hot_threshold).alias("crowd")
        )
    )
    region = struct("start", "stop")
    is_hot = col("crowd")
    regions_df = checkpoint_to_storage(
        anchors_df.join(repeated_df, "anchor")
        .groupBy("row_key")
        .agg(
            collect_set(when(~is_hot, region)).alias("shared"),
            collect_set(when(is_hot, region)).alias("crowded"),
            F.sum(when(is_hot, windows.size // 2).otherwise(1)).alias("passages"),
        )
    )
    drop_stored_tables(anchors_df, repeated_df)
    return regions_df


class _PassageBuffer:
    """Map-side buffer of candidate passages that resolves known duplicates locally instead of shuffling their content."""

    def __init__(self, windows: AnchoredWindows):
        self.size = 0
        self._windows = windows
        self._copies: dict[str, dict[bytes, int]] = {}
        self._outgoing: list[list[pages.PageColumn]] = []
        self._settled: list[Spans] = []

    def add(self, chunk: pa.RecordBatch) -> None:
        """Buffer the passages from the candidate regions of a chunk of documents."""
        documents = self._windows.units(chunk["text"].to_pylist())
        for kind in ("shared", "crowded"):
            row_indices, start, stop = merge_span_lists(chunk[kind])
            doc_offsets = documents.bounds[row_indices]
            regions = self._windows.units(
                list(self._contents(documents, doc_offsets + start, stop - start))
            )
            row_keys = chunk["row_key"].cast(pa.large_binary()).take(row_indices)
            passages, contents = self._drop_copies(
                regions, self._windows.passages(regions), row_keys, start, kind
            )
            if kind == "crowded":
                passages, contents = self._drop_copies(
                    regions, _explode_windows(passages), row_keys, start, "single"
                )
                passages = passages._replace(
                    anchor=_whitespace_normalized_hashes(contents)
                )
            self._outgoing.append(
                [
                    row_keys.take(passages.text),
                    start[passages.text] + passages.first,
                    passages.lead,
                ]
                + [pa.array(contents, pa.large_binary()), passages.anchor]
            )
            self.size += len(contents) + len(row_indices)

    def as_pages(self, matcher: RepeatMatcher, num_buckets: int) -> ColumnBatch:
        """Serialize the buffer into one page of passages per bucket, plus one page of already resolved spans."""
        *columns, anchor = pages.concat_pages(self._outgoing)
        passages = pa.record_batch(columns, ["row_key", "first", "lead", "content"])
        bucket_ids = mix64(anchor) % np.uint64(num_buckets)
        rows = [
            (bucket_id, False, matcher.encode(passages.take(indices)))
            for bucket_id, indices in iter_groups(bucket_ids)
        ]
        rows.append(
            (
                int(mix64(anchor).sum()) % num_buckets,
                True,
                pages.pack(*pages.concat_pages(self._settled)),
            )
        )
        return dict(zip(["bucket", "settled", "page"], map(list, zip(*rows))))

    def _contents(
        self,
        tokenized: TokenizedTexts,
        first_units: np.ndarray,
        window_counts: np.ndarray,
    ) -> Iterator[bytes]:
        starts, stops = tokenized.byte_range(
            first_units, first_units + window_counts + self._windows.size - 1
        )
        return (
            tokenized.data[start:stop]
            for start, stop in zip(starts.tolist(), stops.tolist())
        )

    def _drop_copies(
        self,
        regions: TokenizedTexts,
        passages: Passages,
        row_keys: pa.Array,
        region_starts: np.ndarray,
        kind: str,
    ) -> tuple[Passages, list[bytes]]:
        """Record passages this buffer has already seen twice as duplicates, and return the rest with their contents."""
        copy_counts = self._copies.setdefault(kind, {})
        contents = []
        needs_matching = np.zeros(len(passages.text), bool)
        first_units = regions.bounds[passages.text] + passages.first
        for i, content in enumerate(
            self._contents(regions, first_units, passages.windows)
        ):
            if (count := copy_counts.get(content, 0)) < 2:
                copy_counts[content], needs_matching[i] = count + 1, True
                contents.append(content)
        duplicates = passages.select(~needs_matching)
        start = region_starts[duplicates.text] + duplicates.first
        self._settled.append(
            _merge_spans_by_key(
                row_keys.take(duplicates.text),
                start,
                start + duplicates.windows + self._windows.size - 1,
            )
        )
        return passages.select(needs_matching), contents


def _explode_windows(passages: Passages) -> Passages:
    window_starts = concat_ranges(passages.first, passages.windows)
    zeros = np.zeros_like(window_starts)
    return Passages(
        np.repeat(passages.text, passages.windows),
        window_starts,
        zeros + 1,
        zeros,
        zeros,
    )


def _whitespace_normalized_hashes(contents: list[bytes]) -> np.ndarray:
    return hashes_of(
        pa.array([b" ".join(content.split()) for content in contents], pa.binary())
    ).view(np.int64)


def _merge_spans_by_key(
    row_keys: pa.Array, start: np.ndarray, stop: np.ndarray
) -> Spans:
    encoded = row_keys.dictionary_encode()
    key_indices, start, stop = merge_intervals(encoded.indices.to_numpy(), start, stop)
    return encoded.dictionary.take(key_indices), start, stop
