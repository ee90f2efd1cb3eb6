"""Front coding and k-way merging of sorted string runs with an LCP-aware loser tree.

A sorted run stores each string's longest common prefix (LCP) length with its predecessor. Front coding
omits those prefixes, and the merge uses the lengths to avoid comparing bytes twice (Bingmann et al., 2020).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

_EXHAUSTED = -1


class SortedRun(NamedTuple):
    """Strings in ascending order, with the LCP length between each string and its predecessor."""

    strings: list[bytes]
    shared: list[int]

    @classmethod
    def of(cls, strings: list[bytes]) -> SortedRun:
        """Build a run from strings that are already sorted."""
        return cls(strings, list(map(common_prefix, [b"", *strings], strings)))

    @classmethod
    def from_tails(cls, suffixes: Sequence[bytes], lcps: list[int]) -> SortedRun:
        """Decode a front-coded run from its suffixes and LCP lengths."""
        previous = b""
        return cls(
            [
                previous := previous[:lcp] + suffix
                for lcp, suffix in zip(lcps, suffixes)
            ],
            lcps,
        )

    def tails(self) -> list[bytes]:
        """Return the front-coded suffixes: each string without the prefix it shares with its predecessor."""
        return [string[lcp:] for string, lcp in zip(self.strings, self.shared)]


def common_prefix(one: bytes, other: bytes, known: int = 0) -> int:
    """Return the LCP length of two strings. The first ``known`` bytes are assumed to match and are skipped."""
    min_length = min(len(one), len(other))
    diff_bits = int.from_bytes(one[known:min_length]) ^ int.from_bytes(
        other[known:min_length]
    )
    return min_length - (diff_bits.bit_length() + 7) // 8


def merge_runs(runs: Sequence[SortedRun]) -> Iterator[tuple[int, int, int]]:
    """Yield (run index, position in run, LCP with the previous string) for all strings in ascending order.

    Each internal node stores the losing run and its LCP with the string that won at that node. Along the
    latest winner's path, all LCPs are relative to that winner. The longer LCP therefore wins without a
    string comparison, and ties are compared starting from the end of the common prefix.
    """
    num_leaves = 1 << (len(runs) - 1).bit_length()
    heads = [run.strings[0] if run.strings else None for run in runs] + [None] * (
        num_leaves - len(runs)
    )
    positions = [0] * num_leaves
    losers = [None] * num_leaves
    loser_lcps = [0] * num_leaves

    def sift_up(run: int, lcp: int) -> tuple[int, int]:
        """Replay comparisons from a run's leaf to the root. During initialization, stop at the first empty node."""
        node = (num_leaves + run) >> 1
        while node:
            other_run = losers[node]
            other_lcp = loser_lcps[node]
            if other_run is None:
                losers[node], loser_lcps[node] = run, lcp
                break
            if other_lcp > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    other_run,
                    other_lcp,
                )
            elif other_lcp == lcp != _EXHAUSTED:
                current_head = heads[run]
                other_head = heads[other_run]
                loser_lcps[node] = offset = common_prefix(current_head, other_head, lcp)
                if other_head[offset : offset + 1] < current_head[offset : offset + 1]:
                    losers[node], run = run, other_run
            node >>= 1
        return run, lcp

    for leaf, head in enumerate(heads):
        winner, lcp = sift_up(leaf, _EXHAUSTED if head is None else 0)
    while lcp != _EXHAUSTED:
        yield winner, positions[winner], lcp
        strings, lcps = runs[winner]
        positions[winner] = position = positions[winner] + 1
        if position < len(strings):
            heads[winner] = strings[position]
            winner, lcp = sift_up(winner, lcps[position])
        else:
            winner, lcp = sift_up(winner, _EXHAUSTED)
