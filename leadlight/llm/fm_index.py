"""FM-index (Ferragina and Manzini, 2000) over one shard of word sequences, with batched queries."""

from __future__ import annotations

import numpy as np

from leadlight.llm.arrays import lengths_to_offsets, iter_groups, stable_argsort

SEPARATOR = 0

_LEAF = -1


class WaveletTree:
    """Wavelet tree that answers rank queries, storing one bit per tree level for each symbol in a sequence.

    Each node splits its symbols into halves of similar total frequency, so frequent symbols have short
    paths and the total size is close to the sequence's entropy. ``cumulative_counts[symbol]`` is the
    number of smaller symbols in the sequence.
    """

    def __init__(self, sequence: np.ndarray, cumulative_counts: np.ndarray):
        low = np.array([0])
        high = np.array([len(cumulative_counts) - 1])
        num_nodes = 1
        bits, splits, sizes, children = [], [], [], []
        while len(low):
            split = np.clip(
                np.searchsorted(
                    cumulative_counts,
                    (cumulative_counts[low] + cumulative_counts[high]) // 2,
                ),
                low + 1,
                high - 1,
            )
            size = cumulative_counts[high] - cumulative_counts[low]
            goes_right = sequence >= np.repeat(split.astype(sequence.dtype), size)
            # The next level holds all left children followed by all right children, excluding leaves.
            low = np.concatenate([low, split])
            high = np.concatenate([split, high])
            is_internal = high - low > 1
            sequence = np.concatenate(
                [sequence.compress(~goes_right), sequence.compress(goes_right)]
            )
            sequence = sequence[
                np.repeat(is_internal, cumulative_counts[high] - cumulative_counts[low])
            ]
            bits.append(goes_right)
            splits.append(split)
            sizes.append(size)
            children.append(
                np.where(is_internal, num_nodes + np.cumsum(is_internal) - 1, _LEAF)
                .reshape(2, -1)
                .T
            )
            low = low[is_internal]
            high = high[is_internal]
            num_nodes = num_nodes + is_internal.sum()

        packed = np.packbits(np.concatenate(bits), bitorder="little")
        self._bits = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones_before_word = lengths_to_offsets(np.bitwise_count(self._bits))
        self._split = np.concatenate(splits)
        self._child = np.concatenate(children).ravel()
        self._offset = lengths_to_offsets(np.concatenate(sizes))
        self._ones_before_node = self._ones(self._offset)

    @property
    def bit_count(self) -> int:
        """The number of bits used to encode the sequence."""
        return int(self._offset[-1])

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before each position in its column of ``positions``."""
        ranks = np.empty_like(positions)
        query_ids = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        while len(query_ids):
            ones = (
                self._ones(self._offset[nodes] + positions)
                - self._ones_before_node[nodes]
            )
            goes_right = symbols >= self._split[nodes]
            positions = np.where(goes_right, ones, positions - ones)
            nodes = self._child[2 * nodes + goes_right]
            if len(finished := np.flatnonzero(nodes == _LEAF)):
                ranks[:, query_ids[finished]] = positions.take(finished, axis=1)
                active = np.flatnonzero(nodes != _LEAF)
                query_ids = query_ids[active]
                nodes = nodes[active]
                symbols = symbols[active]
                positions = positions.take(active, axis=1)
        return ranks

    def _ones(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        low_bits_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(
            1
        )
        return self._ones_before_word[word_indices] + np.bitwise_count(
            self._bits[word_indices] & low_bits_mask
        )


class FMIndex:
    """FM-index over concatenated sequences of positive symbols, each terminated by ``SEPARATOR``.

    Neither the text nor its suffix array is stored: only the wavelet tree of the Burrows-Wheeler
    transform, and the longest common prefix (LCP) array used to shorten a match that cannot be extended.
    """

    def __init__(self, text: np.ndarray):
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self._size = len(text)
        self._before = lengths_to_offsets(np.bincount(text, minlength=2))
        self._preceding = WaveletTree(
            text[suffix_array - 1].astype(np.int32), self._before
        )
        self._shared = np.concatenate([[0], lcp, [0]]).astype(
            np.min_scalar_type(lcp.max(initial=0))
        )
        self._enclosing = _enclosing_lcp_intervals(self._shared)

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, min_count: int = 1
    ) -> np.ndarray:
        """Return the length of the longest match from each query position that occurs at least ``min_count`` times.

        Backward search is vectorized across all query sequences. When a symbol cannot be prepended, the
        match is shortened to its parent LCP interval and retried (Ohlebusch et al., 2010).
        """
        match_lengths = np.zeros(len(symbols), np.int64)
        start, position = offsets[:-1], offsets[1:] - 1
        interval = np.tile([[0], [self._size]], len(start))
        length = np.zeros(len(start), np.int64)
        while len(active := np.flatnonzero(position >= start)):
            start = start[active]
            position = position[active]
            interval = interval.take(active, axis=1)
            length = length[active]
            symbol = symbols[position]
            extended_interval = self._before[symbol] + self._preceding.rank(
                symbol, interval
            )
            is_match = extended_interval[1] - extended_interval[0] >= min_count
            left_lcp, right_lcp = self._shared[interval]
            boundary = np.where(left_lcp >= right_lcp, *interval)
            match_lengths[position[is_match]] = length[is_match] + 1
            position = position - (is_match | (length == 0))
            interval = np.where(
                is_match, extended_interval, self._enclosing.take(boundary, axis=1)
            )
            length = np.where(is_match, length + 1, self._shared[boundary])
        return match_lengths


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and LCP array by prefix doubling, treating every separator as a distinct symbol."""
    size, is_separator = len(text), text == SEPARATOR
    keys = np.where(is_separator, np.cumsum(is_separator), text + size)
    ranks_by_level = []
    while True:
        suffix_array = stable_argsort(keys)
        sorted_keys = keys[suffix_array]
        rank = np.empty(size, np.int32)
        rank[suffix_array] = lengths_to_offsets(sorted_keys[1:] != sorted_keys[:-1])
        if rank[suffix_array[-1]] == size - 1:
            break
        keys = rank.astype(np.int64) << size.bit_length()
        keys[: -(1 << len(ranks_by_level))] |= rank[1 << len(ranks_by_level) :]
        ranks_by_level.append(rank)

    left = suffix_array[:-1].copy()
    right = suffix_array[1:].copy()
    for level, rank in reversed(list(enumerate(ranks_by_level))):
        step = (rank[left] == rank[right]) << level
        left += step
        right += step
    return suffix_array, left - suffix_array[:-1]


def _enclosing_lcp_intervals(lcp: np.ndarray) -> np.ndarray:
    """Return the indices of the previous and next smaller values for each entry of the LCP array."""
    intervals = np.tile(np.array([[0], [len(lcp) - 1]], np.int32), len(lcp))
    for lcp_value, indices in iter_groups(lcp):
        if lcp_value:
            smaller_indices = np.flatnonzero(lcp < lcp_value)
            next_smaller = np.searchsorted(smaller_indices, indices)
            intervals[:, indices] = (
                smaller_indices[next_smaller - 1],
                smaller_indices[next_smaller],
            )
    return intervals
