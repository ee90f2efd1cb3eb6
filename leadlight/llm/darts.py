"""DartMinHash (Christiani, 2020): MinHash signatures for sparse weighted sets.

Each element has a (weight, rank) plane divided into unit regions. Hashing a region generates the
points ("darts") of a Poisson process within it, identically for every set. A dart hits a set if it
falls below the element's weight in that set. Each dart is hashed to one signature coordinate, which
keeps the hit with the lowest rank. The probability that two sets agree in a coordinate equals their
weighted Jaccard similarity. A signature of k coordinates costs about ``k log k`` darts plus one per
unit of weight, instead of k hashes per element.
"""

from __future__ import annotations

import math

import numpy as np

from leadlight.llm.arrays import combine_hashes, concat_ranges

EMPTY_RANK = np.iinfo(np.uint64).max

# Bit layout of a dart's hash: the high bits give its rank within the region, the low bits its coordinate.
_RANK_BITS = np.uint64(40)
_COORDINATE_BITS = np.uint64(24)
_POISSON_LOOKUP_BITS = 16
# Inverse CDF of Poisson(1): maps a uniform 16-bit value to the number of darts in a region.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(1 << _POISSON_LOOKUP_BITS) + 0.5) / (1 << _POISSON_LOOKUP_BITS),
).astype(np.uint8)


def dart_minhash_signatures(
    set_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    num_sets: int,
    signature_size: int,
) -> np.ndarray:
    """Compute one signature row per set from its distinct 64-bit elements and their positive weights.

    Each of the ``signature_size`` coordinates holds the minimum rank of its darts, which also identifies
    that dart. All coordinates of an empty set are ``EMPTY_RANK``.
    """
    signatures = np.full((num_sets, signature_size), EMPTY_RANK)
    strip_counts = np.ceil(weights).astype(np.int64)
    strip_levels = concat_ranges(0, strip_counts)
    strip_hashes = combine_hashes(np.repeat(elements, strip_counts), strip_levels)
    strip_set_ids = np.repeat(set_ids, strip_counts)
    residual_weights = np.repeat(weights, strip_counts) - strip_levels

    # Cover enough ranks for most sets to fill every coordinate in one pass. The rest continue at higher ranks.
    total_weights = np.bincount(set_ids, weights, num_sets)
    rank_counts = np.ceil(
        signature_size * (math.log(signature_size) + 1) / total_weights[strip_set_ids]
    ).astype(np.int64)
    start_ranks = np.zeros_like(rank_counts)
    while len(strip_hashes):
        _throw_darts(
            signatures,
            strip_set_ids,
            strip_hashes,
            residual_weights,
            start_ranks,
            rank_counts,
        )
        incomplete = (signatures == EMPTY_RANK).any(axis=1)[strip_set_ids]
        strip_hashes = strip_hashes[incomplete]
        strip_set_ids = strip_set_ids[incomplete]
        residual_weights = residual_weights[incomplete]
        start_ranks = (start_ranks + rank_counts)[incomplete]
        rank_counts = (rank_counts[incomplete] + 1) // 2
    return signatures


def _throw_darts(
    signatures: np.ndarray,
    set_ids: np.ndarray,
    strip_hashes: np.ndarray,
    residual_weights: np.ndarray,
    start_ranks: np.ndarray,
    rank_counts: np.ndarray,
) -> None:
    """Update ``signatures`` in place with the darts in ``rank_counts`` regions per strip, from ``start_ranks`` on.

    A strip is one unit of one element's weight.
    """
    region_strips = np.repeat(np.arange(len(strip_hashes)), rank_counts)
    region_ranks = concat_ranges(start_ranks, rank_counts).view(np.uint64)
    region_hashes = combine_hashes(strip_hashes[region_strips], region_ranks)
    dart_counts = _POISSON_LOOKUP[
        (region_hashes >> np.uint64(64 - _POISSON_LOOKUP_BITS)).view(np.int64)
    ]
    dart_regions = np.repeat(np.arange(len(region_hashes)), dart_counts)
    dart_hashes = combine_hashes(
        region_hashes[dart_regions], concat_ranges(0, dart_counts)
    )
    if residual_weights.min() < 1:
        is_hit = (
            combine_hashes(dart_hashes, np.ones(1)) / 2.0**64
            < residual_weights[region_strips[dart_regions]]
        )
        dart_hashes = dart_hashes[is_hit]
        dart_regions = dart_regions[is_hit]

    signature_size = signatures.shape[1]
    low_bits = dart_hashes & ((np.uint64(1) << _COORDINATE_BITS) - np.uint64(1))
    coordinates = (low_bits * np.uint64(signature_size) >> _COORDINATE_BITS).view(
        np.int64
    )
    flat_indices = set_ids[region_strips[dart_regions]] * signature_size + coordinates
    np.minimum.at(
        signatures.reshape(-1),
        flat_indices,
        region_ranks[dart_regions] << _RANK_BITS | dart_hashes >> _COORDINATE_BITS,
    )
