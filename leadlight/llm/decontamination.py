"""Detect benchmark contamination in a training corpus.

Benchmark items are loaded into a BM25 index that is shipped to every task. Each passage of each
document is run as a query, and each retrieved item is verified by the n-gram overlap of its question
and answer. The corpus is scanned without a shuffle. Matching ignores case, punctuation and whitespace.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, length, lit, pmod, xxhash64

from leadlight.llm.arrays import (
    distinct_counts,
    ngram_hashes,
    iter_groups,
    parent_indices,
    concat_ranges,
)
from leadlight.llm.bm25 import Bm25Index
from leadlight.llm.corpus import (
    ColumnBatch,
    unique_column_name,
    select_keyed_texts,
    map_chunks,
    row_key,
    checkpoint_to_storage,
)
from leadlight.llm.words import ALPHANUMERIC_MASK, TokenizedWords, hashes_of, lower_case

MAX_INDEX_BYTES = 8 << 20

# Items are split into index entries of at most this many words. Passages are twice as long and overlap
# by half, so any copy of an entry is fully contained in one passage.
_ENTRY_WORDS = 64
_LAST_SENTENCE_PREFIX_PATTERN = re.compile(
    rb".*[.?!:\n]\s*(?=[\w\x80-\xff])", re.DOTALL
)
_MATCH_COLUMNS = ("item_id", "bm25", "overlap", "question_overlap", "answer_overlap")
_SCHEMA = "row_key binary, doc_id long, item_id long, " + ", ".join(
    f"{name} double" for name in _MATCH_COLUMNS[1:]
)


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding that a document is contaminated by a benchmark item.

    A passage must score at least ``min_bm25`` relative to the item's score against itself. Overlap is the
    fraction of the item's words covered by an n-gram of ``gram_words`` words that also occurs near that
    passage. A match requires ``min_overlap`` over the whole item, or ``min_part_overlap`` in a question
    or answer of at least ``min_part_words`` words.
    """

    min_bm25: float = 0.4
    gram_words: int = 5
    min_overlap: float = 0.5
    min_part_overlap: float = 0.8
    min_part_words: int = 10


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return one row per input row and matching benchmark item, with the metrics defined by ``ContaminationRule``.

    The columns are ``doc_id``, ``item_id``, ``bm25``, ``overlap``, ``question_overlap`` and
    ``answer_overlap``; the overlap of a question or answer with no words is null. ``items`` has ``item_id``
    and either ``text``, whose last sentence is used as the answer, or ``question`` and ``answer``. Null
    parts are treated as empty, items are deduplicated, and items shorter than ``gram_words`` are skipped
    because they would match by chance. Null and empty documents never match.

    If the items exceed ``index_bytes``, they are sharded across several indexes, with one corpus scan each.
    """
    return _match_benchmark_items(docs, items, rule, index_bytes).drop("row_key")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the rows that match no benchmark item, keeping all columns."""
    join_key = unique_column_name(docs, "row_key")
    contaminated_df = checkpoint_to_storage(
        _match_benchmark_items(docs, items, rule, MAX_INDEX_BYTES)
        .select(col("row_key").alias(join_key))
        .distinct()
    )
    return (
        docs.withColumn(join_key, row_key(docs))
        .join(contaminated_df, join_key, "anti")
        .drop(join_key)
    )


def _match_benchmark_items(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule, index_bytes: int
) -> DataFrame:
    text_cols = ["text"] if "text" in items.columns else ["question", "answer"]
    binary_cols = [
        coalesce(name, lit("")).cast("binary").alias(name) for name in text_cols
    ]
    items = items.select(col("item_id").cast("long").alias("item_id"), *binary_cols)
    (total_bytes,) = items.agg(F.sum(length(concat(*text_cols)) + 8)).first()
    num_shards = (total_bytes or 0) // index_bytes + 1
    corpus_df = select_keyed_texts(docs)
    match_dfs = []
    for shard_id in range(num_shards):
        shard_df = items.filter(
            pmod(xxhash64(*items.columns), lit(num_shards)) == shard_id
        ).distinct()
        benchmark_index = _BenchmarkIndex(
            shard_df.toArrow()
            .sort_by([(name, "ascending") for name in text_cols])
            .to_pylist(),
            rule,
        )
        match_dfs.append(
            checkpoint_to_storage(
                map_chunks(corpus_df, benchmark_index.leaks_in, _SCHEMA)
            )
        )
    return functools.reduce(DataFrame.union, match_dfs)


class _BenchmarkIndex:
    """BM25 index over one shard of benchmark items, with the word hashes of their questions and answers."""

    def __init__(self, items: Sequence[dict], rule: ContaminationRule):
        self._rule = rule
        self._ids = [item["item_id"] for item in items]
        words = TokenizedWords(
            lower_case(
                [part for item in items for part in _split_question_answer(item)]
            ),
            ALPHANUMERIC_MASK,
        )
        self._words = words.hashes()
        self._part_bounds = words.bounds
        item_lengths = np.diff(words.bounds[::2])
        entry_counts = np.where(
            item_lengths >= rule.gram_words, -(-item_lengths // _ENTRY_WORDS), 0
        )
        self._item_of = item_indices = parent_indices(entry_counts)
        start, stop = (
            concat_ranges(offset, entry_counts)
            * item_lengths[item_indices]
            // entry_counts[item_indices]
            for offset in (0, 1)
        )
        entry_words = self._words[
            concat_ranges(words.bounds[2 * item_indices] + start, stop - start)
        ]
        self._index = (
            Bm25Index(entry_words, stop - start) if len(item_indices) else None
        )

    def leaks_in(self, chunk: pa.RecordBatch) -> ColumnBatch:
        """Retrieve candidate items for a chunk of documents and return the verified matches."""
        row_indices, matches = [], []
        if self._index:
            words = TokenizedWords(
                lower_case(chunk["text"].to_pylist()), ALPHANUMERIC_MASK
            )
            vocabulary, word_ids = words.encode()
            vocab_hashes = hashes_of(vocabulary)
            doc_indices, passage_starts, item_indices, scores = self._retrieve(
                self._index.terms_of(vocab_hashes)[word_ids], words.counts
            )
            for pair_key, hit_indices in iter_groups(doc_indices << 32 | item_indices):
                row_index, item_index = divmod(pair_key, 1 << 32)
                overlaps = self._verify(
                    item_index,
                    vocab_hashes[
                        word_ids[words.bounds[row_index] : words.bounds[row_index + 1]]
                    ],
                    passage_starts[hit_indices],
                )
                if overlaps:
                    row_indices.append(row_index)
                    matches.append(
                        (
                            self._ids[item_index],
                            min(scores[hit_indices].max(), 1.0),
                            *overlaps,
                        )
                    )
        matched_rows = chunk.take(np.array(row_indices, np.int64))
        match_columns = {
            name: [match[i] for match in matches]
            for i, name in enumerate(_MATCH_COLUMNS)
        }
        return {
            "row_key": matched_rows["row_key"],
            "doc_id": matched_rows["doc_id"],
            **match_columns,
        }

    def _retrieve(
        self, terms: np.ndarray, word_counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the document index, passage start, item index and score of each hit that reaches ``min_bm25``."""
        stride_counts = -(-word_counts // _ENTRY_WORDS)
        doc_indices = parent_indices(stride_counts)
        stride_positions = concat_ranges(0, stride_counts)
        in_vocabulary = terms >= 0
        stride_lengths = np.minimum(
            word_counts[doc_indices] - stride_positions * _ENTRY_WORDS, _ENTRY_WORDS
        )
        stride_indices = parent_indices(stride_lengths)[in_vocabulary]
        known_terms = terms[in_vocabulary]
        # A passage starts at every stride, so each word belongs to its own stride's passage and the previous one.
        stride_term_keys = stride_indices << 32 | known_terms
        passage_term_keys, _ = distinct_counts(
            np.concatenate(
                [
                    stride_term_keys,
                    stride_term_keys[stride_positions[stride_indices] > 0] - (1 << 32),
                ]
            )
        )
        passages, entries, scores = self._index.search(
            passage_term_keys >> 32, passage_term_keys & 0xFFFFFFFF, self._rule.min_bm25
        )
        return (
            doc_indices[passages],
            stride_positions[passages] * _ENTRY_WORDS,
            self._item_of[entries],
            scores,
        )

    def _verify(
        self, item_index: int, doc_words: np.ndarray, passage_starts: np.ndarray
    ) -> list[float | None] | None:
        """Return the item, question and answer overlaps, or None if they do not meet the rule's thresholds."""
        start, answer_start, stop = self._part_bounds[
            2 * item_index : 2 * item_index + 3
        ]
        item_words = self._words[start:stop]
        rule = self._rule
        context_mask = np.zeros(len(doc_words), bool)
        for passage_start in passage_starts:
            context_mask[
                max(passage_start - len(item_words), 0) : passage_start
                + 2 * _ENTRY_WORDS
                + len(item_words)
            ] = True
        context_words = doc_words[context_mask]

        overlap_mask = _ngram_overlap_mask(item_words, context_words, rule.gram_words)
        part_masks = np.split(overlap_mask, [answer_start - start])
        for mask, part_words in zip(
            part_masks, np.split(item_words, [answer_start - start])
        ):
            if 0 < len(part_words) < rule.gram_words and overlap_mask.any():
                mask |= _ngram_overlap_mask(part_words, context_words, len(part_words))
        has_part_match = any(
            len(mask) >= rule.min_part_words and mask.mean() >= rule.min_part_overlap
            for mask in part_masks
        )
        if has_part_match or overlap_mask.mean() >= rule.min_overlap:
            return [
                mask.mean() if len(mask) else None
                for mask in (overlap_mask, *part_masks)
            ]
        return None


def _split_question_answer(item: dict) -> tuple[bytes, bytes]:
    if "text" not in item:
        return item["question"], item["answer"]
    question_match = _LAST_SENTENCE_PREFIX_PATTERN.match(item["text"])
    return (
        (question_match[0], item["text"][question_match.end() :])
        if question_match
        else (item["text"], b"")
    )


def _ngram_overlap_mask(
    item_words: np.ndarray, context_words: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return a mask of the item words covered by an n-gram that also occurs in the context."""
    return (
        np.convolve(
            np.isin(
                ngram_hashes(item_words, ngram_size),
                ngram_hashes(context_words, ngram_size),
            ),
            np.ones(ngram_size),
        )
        > 0
    )
