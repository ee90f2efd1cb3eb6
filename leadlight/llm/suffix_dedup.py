"""Byte-level substring deduplication with a distributed merge sort of suffixes.

The suffix array is sparse: it holds only the suffixes that start at an anchor (see ``anchors``), each
truncated at the end of its last window. Tasks sort their suffixes into runs and shuffle them front-coded.
Each bucket merges its runs with a loser tree, producing its partition of the suffix array along with
the longest common prefix (LCP) lengths. Two windows are equal if their suffixes match up to the window's
end and the bytes before their anchors match back to its start, so the sparse array finds every repeat.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from leadlight.llm import pages
from leadlight.llm.anchors import ByteTokens, AnchoredWindows
from leadlight.llm.arrays import lengths_to_offsets, sum_by
from leadlight.llm.corpus import (
    ColumnBatch,
    select_keyed_texts,
    to_list_array,
    map_chunks,
)
from leadlight.llm.repeats import (
    HOT_ANCHOR_THRESHOLD,
    Spans,
    remove_byte_ranges,
    find_repeated_spans,
    merge_span_lists,
)
from leadlight.llm.string_merge import SortedRun, merge_runs
from leadlight.llm.words import lengths_of

_MAX_ANCHOR_BYTES = 32


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, crowded_from: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` (at least 8) bytes that occurs more than once.

    Texts are compared as UTF-8 bytes. Substrings never cross document boundaries and may overlap their
    duplicates. Matching runs on the original input, so all occurrences are removed. Null, empty and
    short texts have nothing removed, and duplicate rows count as repeats of each other.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (the maximal removed
    byte ranges, as ``[start, stop)``) and ``kept``, the remaining bytes. ``kept`` is binary because a
    span boundary may fall inside a multi-byte character.
    """
    anchor_bytes = min(max(min_bytes // 16, 1) * 8, _MAX_ANCHOR_BYTES)
    corpus = select_keyed_texts(docs)
    windows = AnchoredWindows(ByteTokens, min_bytes, anchor_bytes)
    spans_df = find_repeated_spans(
        corpus, windows, _SuffixMatcher(min_bytes, anchor_bytes), crowded_from
    )
    return map_chunks(
        corpus.join(spans_df, "row_key", "left"),
        _remove_spans,
        "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, stop: long>>, kept binary",
    )


@dataclass(frozen=True)
class _SuffixMatcher:
    size: int
    gram: int
    passages_per_bucket: int = 60_000

    def encode(self, passages: pa.RecordBatch) -> bytes:
        """Serialize the passages' suffixes as a front-coded sorted run, with the left context of each."""
        contents = passages["content"].to_pylist()
        leads = passages["lead"].to_pylist()
        suffixes = [content[lead:] for content, lead in zip(contents, leads)]
        order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
        run = SortedRun.of([suffixes[i] for i in order])
        left_contexts = pa.array([contents[i][: leads[i]] for i in order])
        locations = passages["row_key"].take(order), passages["first"].to_numpy()[order]
        return pages.pack(
            pa.array(run.tails()), np.array(run.shared), left_contexts, *locations
        )

    def match(self, encoded_pages: pa.ChunkedArray) -> Spans:
        """Merge the sorted runs and find repeated windows among suffixes that share an anchor with a neighbour."""
        decoded_pages = list(pages.unpack_pages(encoded_pages))
        runs = [
            SortedRun.from_tails(tails.to_pylist(), lcp.tolist())
            for tails, lcp, *_ in decoded_pages
        ]
        run_idx, positions, lcp = (
            np.fromiter(itertools.chain.from_iterable(merge_runs(runs)), np.int64)
            .reshape(-1, 3)
            .T
        )
        order = (
            lengths_to_offsets(lengths_of([run.strings for run in runs]))[run_idx]
            + positions
        )
        shares_anchor = np.maximum(lcp, np.append(lcp[1:], 0)) >= self.gram
        order, lcp = order[shares_anchor], lcp[shares_anchor]

        left_contexts, row_keys, passage_starts = pages.concat_pages(
            page[2:] for page in decoded_pages
        )
        left_contexts = left_contexts.take(order).to_pylist()
        suffix_lengths = np.concatenate([lengths_of(run.strings) for run in runs])[
            order
        ]
        max_leads, min_leads = self._repeated_leads(left_contexts, suffix_lengths, lcp)
        anchor_offsets = passage_starts[order] + lengths_of(left_contexts)
        has_repeat = max_leads >= 0
        return (
            row_keys.take(order[has_repeat]),
            (anchor_offsets - max_leads)[has_repeat],
            (anchor_offsets - min_leads + self.size)[has_repeat],
        )

    def _repeated_leads(
        self, left_contexts: list[bytes], suffix_lengths: np.ndarray, lcp: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximum and minimum lead of a repeated window for each sorted suffix, or -1 if there is none.

        A lead is the number of bytes from a window's start to its anchor. For a given lead, two suffixes
        match if no LCP between them in the suffix array is shorter than the rest of the window. The left
        contexts are reversed, sorted and grouped in the same way.
        """
        reversed_contexts = [context[::-1] for context in left_contexts]
        context_order = sorted(
            range(len(reversed_contexts)), key=reversed_contexts.__getitem__
        )
        context_lcp = np.array(
            SortedRun.of([reversed_contexts[i] for i in context_order]).shared
        )
        context_rank = np.argsort(np.array(context_order, np.int64))
        lower_bounds = self.size - suffix_lengths
        upper_bounds = lengths_of(left_contexts)

        max_leads, min_leads = np.full((2, len(lcp)), -1)
        for lead in range(self.size - self.gram + 1):
            candidate_idx = np.flatnonzero(
                (lower_bounds <= lead) & (lead <= upper_bounds)
            )
            suffix_groups = np.cumsum(lcp < self.size - lead)[candidate_idx]
            context_groups = np.cumsum(context_lcp < lead)[context_rank[candidate_idx]]
            _, window_ids, window_counts = np.unique(
                suffix_groups << 32 | context_groups,
                return_inverse=True,
                return_counts=True,
            )
            repeated_idx = candidate_idx[window_counts[window_ids] > 1]
            min_leads[repeated_idx[max_leads[repeated_idx] < 0]] = lead
            max_leads[repeated_idx] = lead
        return max_leads, min_leads


def _remove_spans(chunk: pa.RecordBatch) -> ColumnBatch:
    texts = chunk["text"].to_pylist()
    row_idx, starts, stops = merge_span_lists(chunk["spans"])
    spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
    return {
        "doc_id": chunk["doc_id"],
        "n_bytes": lengths_of(texts),
        "n_removed": sum_by(row_idx, stops - starts, len(chunk)),
        "spans": to_list_array(spans, np.bincount(row_idx, minlength=len(chunk))),
        "kept": remove_byte_ranges(texts, row_idx, starts, stops),
    }
