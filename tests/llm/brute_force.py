"""Brute-force reference implementations of the corpus operators."""

import itertools
from collections import Counter


def mark_repeated_units(sequences, window_size):
    """Return a mask per sequence, marking the units covered by any window that occurs more than once."""
    windows = [
        [sequence[i : i + window_size] for i in range(len(sequence) - window_size + 1)]
        for sequence in sequences
    ]
    window_counts = Counter(itertools.chain.from_iterable(windows))
    masks = []
    for sequence, sequence_windows in zip(sequences, windows):
        mask = bytearray(len(sequence))
        for i, window in enumerate(sequence_windows):
            if window_counts[window] > 1:
                mask[i : i + window_size] = b"\1" * window_size
        masks.append(mask)
    return masks


def find_marked_intervals(mask):
    """Return the start and stop offsets of each maximal marked run."""
    intervals, offset = [], 0
    for marked, run in itertools.groupby(mask):
        length = len(list(run))
        if marked:
            intervals.append({"start": offset, "stop": offset + length})
        offset += length
    return intervals


def count_shingles(text, shingle_size=5):
    words = (text or "").lower().encode().split()
    return Counter(
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
    )


def weighted_jaccard(left, right):
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def find_near_duplicate_clusters(rows, threshold=0.8):
    """Cluster by all-pairs comparison and return (id, smallest id in cluster, cluster size) for each row."""
    shingle_counts, labels = [count_shingles(text) for _, text in rows], list(
        range(len(rows))
    )
    for i, j in itertools.combinations(range(len(rows)), 2):
        if (
            labels[i] != labels[j]
            and weighted_jaccard(shingle_counts[i], shingle_counts[j]) >= threshold
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    clusters = [
        [
            doc_id
            for (doc_id, _), other_label in zip(rows, labels)
            if other_label == label
        ]
        for label in labels
    ]
    return [
        (
            doc_id,
            min((member for member in members if member is not None), default=None),
            len(members),
        )
        for (doc_id, _), members in zip(rows, clusters)
    ]
