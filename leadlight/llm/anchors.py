"""Split texts into passages by winnowing, so that identical windows can be grouped by a shared key.

A *window* is a fixed number of consecutive tokens (bytes or words) in one text. Its *anchor* is the
short n-gram inside it with the lowest hash, so identical windows have the same anchor at the same offset
(Schleimer et al., 2003). A *passage* spans the consecutive windows that share one anchor. Every window
belongs to exactly one passage, and its duplicates can occur only in passages with the same anchor n-gram.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np

from leadlight.llm.arrays import (
    lengths_to_offsets,
    distinct_counts,
    ngram_hashes,
    run_offsets,
)
from leadlight.llm.words import TokenizedWords, lengths_of

# Batches are sized to fit the CPU cache. An n-gram's position in its batch is packed into the low bits of its rank.
_WINDOWS_PER_BATCH = 1 << 15
_POSITION_MASK = np.uint64((1 << 20) - 1)
_COMMON_GRAM_BITS = 20
_MIN_COMMON_TEXTS = 3


class ByteTokens:
    """Texts tokenized into bytes. A token's value is the eight bytes starting at its position."""

    step = 8

    def __init__(self, texts: Sequence[bytes]):
        self.data = b"".join(texts)
        self.bounds = lengths_to_offsets(lengths_of(texts))

    def values(self) -> np.ndarray:
        """Return a 64-bit value for every position with at least ``step`` bytes remaining."""
        return np.ndarray(max(len(self.data) - 7, 0), "<u8", self.data, strides=1)

    def byte_range(
        self, start: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert token ranges to byte offsets in ``data``."""
        return start, stop


class WordTokens(TokenizedWords):
    """Texts tokenized into whitespace-delimited words. A token's value is the hash of its word."""

    step = 1
    values = TokenizedWords.hashes

    def byte_range(
        self, start: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert token ranges to byte offsets in ``data``."""
        return self.starts[start], self.stops[stop - 1]


TokenizedTexts = ByteTokens | WordTokens


class Passages(NamedTuple):
    """Per-passage arrays: text index, first token in the text, window count, anchor offset and anchor hash."""

    text: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    anchor: np.ndarray

    def select(self, indexer: np.ndarray) -> Passages:
        """Select passages by boolean mask or index array."""
        return Passages(*(column[indexer] for column in self))


@dataclass(frozen=True)
class AnchoredWindows:
    """Windows of ``size`` tokens with anchors of ``gram`` tokens. ``common`` flags n-grams to avoid as anchors."""

    units: type[TokenizedTexts]
    size: int
    gram: int
    common: np.ndarray = field(
        default_factory=lambda: np.zeros(1 << _COMMON_GRAM_BITS, bool)
    )

    def __post_init__(self) -> None:
        if (
            not self.units.step
            <= self.gram
            <= self.size
            <= _POSITION_MASK - _WINDOWS_PER_BATCH
        ):
            raise ValueError(f"cannot anchor windows of {self.size} units")

    def avoiding_common_grams(self, sample: Sequence[bytes]) -> AnchoredWindows:
        """Return a copy that anchors on n-grams common in the sample only when a window has no alternative.

        This avoids skew: boilerplate would otherwise send the unrelated text around it to a single task.
        The sample affects only partitioning; identical windows are always grouped together.
        """
        grams_per_text = [
            distinct_counts(self._grams(self.units([text]).values()))[0]
            for text in sample
        ]
        gram_hashes, doc_freqs = distinct_counts(
            np.concatenate([np.zeros(0, np.uint64), *grams_per_text])
        )
        is_common = np.zeros_like(self.common)
        is_common[_gram_slots(gram_hashes[doc_freqs >= _MIN_COMMON_TEXTS])] = True
        return replace(self, common=is_common)

    def passages(self, tokens: TokenizedTexts) -> Passages:
        """Return all passages of the texts, in order. Texts shorter than one window produce none."""
        values = tokens.values()
        num_windows = tokens.bounds[-1] - self.size + 1
        if num_windows < 1:
            return Passages(*np.zeros((5, 0), np.int64))
        batches = [
            self._anchor_changes(values, start)
            for start in range(0, num_windows, _WINDOWS_PER_BATCH)
        ]
        starts, anchor_pos, anchors = map(np.concatenate, zip(*batches))
        run_starts = run_offsets(anchor_pos)[:-1]
        starts = starts[run_starts]
        anchor_pos = anchor_pos[run_starts]
        anchors = anchors[run_starts]

        # Anchors were computed over the concatenated texts, so drop windows that cross a text boundary.
        text_ids = np.searchsorted(tokens.bounds, anchor_pos, side="right") - 1
        stops = np.minimum(
            np.append(starts[1:], num_windows),
            tokens.bounds[text_ids + 1] - self.size + 1,
        )
        starts = np.maximum(starts, tokens.bounds[text_ids])
        return Passages(
            text_ids,
            starts - tokens.bounds[text_ids],
            stops - starts,
            anchor_pos - starts,
            anchors,
        ).select(stops > starts)

    def _grams(self, values: np.ndarray) -> np.ndarray:
        return ngram_hashes(
            np.ascontiguousarray(values), self.gram // self.units.step, self.units.step
        )

    def _anchor_changes(
        self, values: np.ndarray, start: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return window index, anchor position and hash at each anchor change in a batch. The rightmost wins ties."""
        grams = self._grams(
            values[start : start + _WINDOWS_PER_BATCH + self.size - self.units.step]
        )
        min_ranks = (grams >> np.uint64(1) | _POSITION_MASK) - np.arange(
            len(grams), dtype=np.uint64
        )
        min_ranks[self.common[_gram_slots(grams)]] |= np.uint64(1 << 63)
        span = 1
        grams_per_window = self.size - self.gram + 1
        while span < grams_per_window:
            shift = min(span, grams_per_window - span)
            min_ranks = np.minimum(min_ranks[:-shift], min_ranks[shift:])
            span += shift
        run_starts = run_offsets(min_ranks)[:-1]
        anchor_pos = (~min_ranks[run_starts] & _POSITION_MASK).view(np.int64)
        return start + run_starts, start + anchor_pos, grams[anchor_pos].view(np.int64)


def _gram_slots(grams: np.ndarray) -> np.ndarray:
    return grams.view(np.int64) & ((1 << _COMMON_GRAM_BITS) - 1)
