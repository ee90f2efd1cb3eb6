"""Word-level substring deduplication with one FM-index per shard.

Searching for every document in every shard would take quadratic time, so passages are sharded by
anchor (see ``anchors``). All occurrences of a window land in the same shard, and each passage is
queried against that shard's index only. Backward search computes the passage's matching statistics,
and matches that reach the minimum length are reported as intervals.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, isnotnull, when

from leadlight.llm import pages
from leadlight.llm.anchors import AnchoredWindows, WordTokens
from leadlight.llm.arrays import (
    lengths_to_offsets,
    merge_intervals,
    parent_indices,
    concat_ranges,
    sum_by,
)
from leadlight.llm.corpus import (
    ColumnBatch,
    iter_chunks,
    unique_column_name,
    select_keyed_texts,
    to_list_array,
    map_chunks,
    row_key,
)
from leadlight.llm.fm_index import SEPARATOR, FMIndex
from leadlight.llm.repeats import (
    HOT_ANCHOR_THRESHOLD,
    Spans,
    remove_byte_ranges,
    find_repeated_spans,
    merge_span_lists,
)
from leadlight.llm.words import TokenizedWords

_MAX_ANCHOR_WORDS = 10


def remove_repeated_words(
    docs: DataFrame, min_words: int = 35, crowded_from: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Remove every word covered by a sequence of ``min_words`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Sequences never cross
    document boundaries and may overlap their duplicates. Matching runs on the original input, so all
    occurrences are removed. Null, empty and short texts have nothing removed, and duplicate rows count
    as repeats of each other.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (the maximal removed
    word ranges, as ``[start, stop)``) and ``text``, in which the remaining words keep their spacing.
    """
    corpus = select_keyed_texts(docs)
    deduplicated_df = map_chunks(
        corpus.join(
            _find_repeated_word_spans(corpus, min_words, crowded_from),
            "row_key",
            "left",
        ),
        _remove_spans,
        "doc_id long, n_words long, n_removed long, spans array<struct<start: long, stop: long>>, text binary",
    )
    return deduplicated_df.withColumn("text", col("text").cast("string"))


def drop_repeated_passages(docs: DataFrame, min_words: int = 35) -> DataFrame:
    """Deduplicate ``text`` as ``remove_repeated_words`` does, preserving all input columns.

    Documents whose words are all removed are dropped. Documents with no repeats, including those with
    null text, pass through unchanged.
    """

    @arrow_udf("binary")
    def remove_word_spans(text: pa.Array, spans: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": text, "spans": spans})])
        cleaned_chunks = [
            _remove_word_ranges(
                chunk["text"].to_pylist(), *merge_span_lists(chunk["spans"])
            )[0]
            for chunk in chunks
        ]
        return pa.array(itertools.chain.from_iterable(cleaned_chunks), pa.binary())

    key_col = unique_column_name(docs, "row_key")
    spans_col = unique_column_name(docs, "spans")
    spans_df = _find_repeated_word_spans(
        select_keyed_texts(docs), min_words, HOT_ANCHOR_THRESHOLD
    ).toDF(key_col, spans_col)
    has_repeats = isnotnull(spans_col)
    # Mark the UDF nondeterministic so Spark does not push the final filter below it and evaluate it twice per row.
    remove_spans_udf = remove_word_spans.asNondeterministic()
    cleaned_text = remove_spans_udf(
        when(has_repeats, col("text")).otherwise("").cast("binary"), spans_col
    ).cast("string")
    joined_df = docs.withColumn(key_col, row_key(docs)).join(spans_df, key_col, "left")
    cleaned_df = joined_df.withColumn(
        "text", when(has_repeats, cleaned_text).otherwise(col("text"))
    )
    return cleaned_df.filter(~has_repeats | (col("text") != "")).drop(
        key_col, spans_col
    )


def _find_repeated_word_spans(
    corpus: DataFrame, min_words: int, crowded_from: int
) -> DataFrame:
    windows = AnchoredWindows(
        WordTokens, min_words, min((min_words + 1) // 2, _MAX_ANCHOR_WORDS)
    )
    return find_repeated_spans(
        corpus, windows, _FMIndexMatcher(min_words), crowded_from
    )


@dataclass(frozen=True)
class _FMIndexMatcher:
    size: int
    passages_per_bucket: int = 15_000

    def encode(self, passages: pa.RecordBatch) -> bytes:
        """Serialize the unmodified passages with their row keys and start offsets."""
        return pages.pack(
            passages["row_key"], passages["first"].to_numpy(), passages["content"]
        )

    def match(self, encoded_pages: pa.ChunkedArray) -> Spans:
        """Build an FM-index over the shard and query it with each distinct passage to find repeated spans."""
        row_keys, passage_starts, contents = pages.concat_pages(
            pages.unpack_pages(encoded_pages)
        )
        dict_array = contents.dictionary_encode()
        content_ids = dict_array.indices.to_numpy()
        words = TokenizedWords(dict_array.dictionary.to_pylist())
        symbols = words.encode()[1] + 1

        # A passage always matches itself, so a repeat needs two occurrences. Indexing more than two copies is redundant.
        indexed_ids = parent_indices(np.minimum(np.bincount(content_ids), 2))
        lengths = words.counts[indexed_ids]
        index = FMIndex(
            np.insert(
                symbols[concat_ranges(words.bounds[indexed_ids], lengths)],
                np.cumsum(lengths),
                SEPARATOR,
            )
        )
        match_lengths = index.matching_statistics(symbols, words.bounds, min_count=2)

        positions = np.flatnonzero(match_lengths >= self.size)
        match_ids = parent_indices(words.counts)[positions]
        match_ids, starts, stops = merge_intervals(
            match_ids,
            positions - words.bounds[match_ids],
            positions - words.bounds[match_ids] + match_lengths[positions],
        )
        span_counts = np.bincount(match_ids, minlength=len(words.counts))
        passage_idx = parent_indices(span_counts[content_ids])
        span_idx = concat_ranges(
            lengths_to_offsets(span_counts)[content_ids], span_counts[content_ids]
        )
        return (
            row_keys.take(passage_idx),
            passage_starts[passage_idx] + starts[span_idx],
            passage_starts[passage_idx] + stops[span_idx],
        )


def _remove_spans(chunk: pa.RecordBatch) -> ColumnBatch:
    row_idx, starts, stops = merge_span_lists(chunk["spans"])
    cleaned_texts, word_counts = _remove_word_ranges(
        chunk["text"].to_pylist(), row_idx, starts, stops
    )
    spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
    return {
        "doc_id": chunk["doc_id"],
        "n_words": word_counts,
        "n_removed": sum_by(row_idx, stops - starts, len(chunk)),
        "spans": to_list_array(spans, np.bincount(row_idx, minlength=len(chunk))),
        "text": cleaned_texts,
    }


def _remove_word_ranges(
    texts: list[bytes], row_idx: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[list[bytes], np.ndarray]:
    """Return the texts with the given word ranges removed, and each text's original word count."""
    words = TokenizedWords(texts)
    # Remove each range with its trailing whitespace. At the end of a text, remove its leading whitespace too.
    first_word = words.bounds[row_idx] + starts
    next_word = words.bounds[row_idx] + stops
    text_starts = words.text_starts[row_idx]
    is_text_end = stops == words.counts[row_idx]
    byte_starts = np.where(
        is_text_end,
        np.where(starts > 0, words.stops[first_word - 1], text_starts),
        words.starts[first_word],
    )
    byte_stops = np.where(
        is_text_end,
        words.text_starts[row_idx + 1] - 1,
        words.starts[next_word - is_text_end],
    )
    return (
        remove_byte_ranges(
            texts, row_idx, byte_starts - text_starts, byte_stops - text_starts
        ),
        words.counts,
    )
