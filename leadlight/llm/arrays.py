"""NumPy helpers for ragged arrays: many short lists concatenated into one flat array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# SplitMix64 constants: the increment and the two finalizer multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed 64-bit values. Distinct inputs never collide."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hash each ordered (hash, integer) pair."""
    return mix64(hashes * GOLDEN_RATIO_64 + values.astype(np.uint64, copy=False))


def ngram_hashes(tokens: np.ndarray, size: int, step: int = 1) -> np.ndarray:
    """Hash every complete n-gram of ``size`` 64-bit tokens spaced ``step`` apart."""
    num_grams = max(len(tokens) - (size - 1) * step, 0)
    grams = tokens[:num_grams].copy()
    for offset in range(step, size * step, step):
        grams ^= grams >> np.uint64(29)
        grams *= GOLDEN_RATIO_64
        grams += tokens[offset : offset + num_grams]
    return mix64(grams)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of the runs in which all keys are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = keys[0][1:] != keys[0][:-1]
    for key in keys[1:]:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the stable sort order of non-negative integers, several times faster than ``np.argsort``.

    Each key is packed with its position into one integer before sorting. If the key's low bits must be
    truncated to fit, a second pass sorts the nearly sorted result by the full key.
    """
    position_bits = len(keys).bit_length()
    truncated_bits = max(int(keys.max(initial=0)).bit_length() + position_bits - 64, 0)
    packed = keys.astype(np.uint64)
    packed >>= np.uint64(truncated_bits)
    packed <<= np.uint64(position_bits)
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = packed.view(np.int64)
    order &= (1 << position_bits) - 1
    return order[np.argsort(keys[order], kind="stable")] if truncated_bits else order


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct non-negative key, in key order, and each key's zero-based dense rank."""
    order = stable_argsort(keys)
    offsets = run_offsets(keys[order])
    codes = np.empty_like(order)
    codes[order] = parent_indices(np.diff(offsets))
    return order[offsets[:-1]], codes


def distinct_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, and their counts."""
    sorted_values = np.sort(values)
    offsets = run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], np.diff(offsets)


def iter_groups(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct non-negative key in ascending order, with its indices in their original order."""
    order = stable_argsort(keys)
    offsets = run_offsets(keys[order])
    for start, stop in zip(offsets[:-1], offsets[1:]):
        yield int(keys[order[start]]), order[start:stop]


def sum_by(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Return exact integer sums of ``values`` grouped by ``index``, for each index below ``size``."""
    sums = np.zeros(size, np.int64)
    np.add.at(sums, index, values.astype(np.int64, copy=False))
    return sums


def merge_intervals(
    group_ids: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals within each group. Positions must be below 2**32."""
    if len(group_ids) == 0:
        return group_ids, start, stop
    base = group_ids.astype(np.int64) << 32
    order = np.argsort(base + start)
    sorted_starts = (base + start)[order]
    max_stops = np.maximum.accumulate((base + stop)[order])
    first = np.flatnonzero(np.append(True, sorted_starts[1:] > max_stops[:-1]))
    last = np.append(first[1:], len(order)) - 1
    return (
        sorted_starts[first] >> 32,
        sorted_starts[first] & 0xFFFFFFFF,
        max_stops[last] & 0xFFFFFFFF,
    )
