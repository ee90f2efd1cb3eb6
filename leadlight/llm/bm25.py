"""BM25 inverted index that finds all entries above a score threshold using block-max WAND (Ding and Suel, 2011)."""

from __future__ import annotations

import numpy as np

from leadlight.llm.arrays import (
    lengths_to_offsets,
    distinct_counts,
    parent_indices,
    concat_ranges,
    run_offsets,
    stable_argsort,
)

K1, B = 1.2, 0.75

_MIN_BLOCK_ENTRIES, _MAX_BLOCKS = 4, 256
# Prevents a score equal to the threshold from being pruned because of floating-point summation order.
_SCORE_TOLERANCE = 1e-7


class Bm25Index:
    """Inverted index built from the entries' concatenated word hashes and their lengths, which must be positive.

    Scores are normalized by each entry's score against itself, so one threshold works for all entries.
    """

    def __init__(self, word_hashes: np.ndarray, lengths: np.ndarray):
        self.size = len(lengths)
        self._terms, term_ids = np.unique(word_hashes, return_inverse=True)
        self._postings, term_freqs = distinct_counts(
            term_ids << 32 | parent_indices(lengths)
        )
        term_ids = self._postings >> 32
        self._entry = self._postings & 0xFFFFFFFF
        doc_freqs = np.bincount(term_ids)
        self._term_bounds = lengths_to_offsets(doc_freqs)

        idf = np.log1p((self.size - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = K1 * (1 - B + B * lengths / lengths.mean())
        weights = (
            idf[term_ids]
            * term_freqs
            * (K1 + 1)
            / (term_freqs + length_norm[self._entry])
        )
        self._impact = weights / np.bincount(self._entry, weights)[self._entry]
        self._term_max = np.maximum.reduceat(self._impact, self._term_bounds[:-1])

        # Blocks are entry ranges shared by all terms, so block maxima can be summed (Dimopoulos et al., 2013).
        self._block_entries = max(_MIN_BLOCK_ENTRIES, -(-self.size // _MAX_BLOCKS))
        block_starts = run_offsets(term_ids, self._entry // self._block_entries)[:-1]
        self._block = self._entry[block_starts] // self._block_entries
        self._block_max = np.maximum.reduceat(self._impact, block_starts)
        self._block_bounds = lengths_to_offsets(np.bincount(term_ids[block_starts]))

    def terms_of(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the term id of each word hash, or -1 if it is not in the index."""
        term_ids = np.searchsorted(self._terms, word_hashes) % len(self._terms)
        return np.where(self._terms[term_ids] == word_hashes, term_ids, -1)

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Return query id, entry id and score for matches that reach the threshold, given distinct (query, term) pairs.

        All queries advance in lockstep, with one cursor per term. A query's pivot is the first entry at which
        its cursors' cumulative upper bound reaches the threshold, skipping blocks whose upper bound does not.
        """
        next_live = self._next_live_entries(query_ids, term_ids, threshold)
        has_candidates = next_live[query_ids, 0] < self.size
        query_ids = query_ids[has_candidates]
        term_ids = term_ids[has_candidates]
        cursors = self._term_bounds[term_ids]
        matches = [(query_ids[:0], query_ids[:0], np.zeros(0))]
        while len(query_ids):
            order = stable_argsort(query_ids * self.size + self._entry[cursors])
            query_ids = query_ids[order]
            term_ids = term_ids[order]
            cursors = cursors[order]
            offsets = run_offsets(query_ids)
            group_starts = offsets[:-1]
            group_ids = parent_indices(np.diff(offsets))
            upper_bounds = np.cumsum(self._term_max[term_ids])
            upper_bounds -= np.append(0, upper_bounds)[group_starts][group_ids]
            pivots = np.minimum.reduceat(
                np.where(
                    upper_bounds + _SCORE_TOLERANCE >= threshold,
                    self._entry[cursors],
                    self.size,
                ),
                group_starts,
            )
            pivots = np.maximum(
                pivots,
                next_live[query_ids[group_starts], pivots // self._block_entries],
            )

            target_postings = term_ids << 32 | pivots[group_ids]
            before_pivot = self._postings[cursors] < target_postings
            cursors[before_pivot] = np.searchsorted(
                self._postings, target_postings[before_pivot]
            )
            on_pivot = self._postings[cursors % len(self._postings)] == target_postings
            scores = np.bincount(
                group_ids[on_pivot], self._impact[cursors[on_pivot]], len(group_starts)
            )
            is_match = scores + _SCORE_TOLERANCE >= threshold
            matches.append(
                (query_ids[group_starts][is_match], pivots[is_match], scores[is_match])
            )
            cursors += on_pivot
            is_active = cursors < self._term_bounds[term_ids + 1]
            query_ids = query_ids[is_active]
            term_ids = term_ids[is_active]
            cursors = cursors[is_active]
        return tuple(map(np.concatenate, zip(*matches)))

    def _next_live_entries(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> np.ndarray:
        """For each query and block, find the start of the first block from there on that can reach the threshold."""
        num_queries = query_ids.max(initial=0) + 1
        num_blocks = self.size // self._block_entries + 1
        block_counts = self._block_bounds[term_ids + 1] - self._block_bounds[term_ids]
        indices = concat_ranges(self._block_bounds[term_ids], block_counts)
        upper_bounds = np.bincount(
            np.repeat(query_ids * num_blocks, block_counts) + self._block[indices],
            self._block_max[indices],
            num_queries * num_blocks,
        )
        is_live = (
            upper_bounds.reshape(num_queries, num_blocks) + _SCORE_TOLERANCE
            >= threshold
        )
        starts = np.where(
            is_live, np.arange(num_blocks) * self._block_entries, self.size
        )
        return np.minimum.accumulate(starts[:, ::-1], axis=1)[:, ::-1]
