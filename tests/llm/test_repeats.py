"""Tests for byte- and word-level substring deduplication and the underlying data structures."""

import itertools
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadlight.llm import string_merge
from leadlight.llm.anchors import ByteTokens, AnchoredWindows, WordTokens
from leadlight.llm.arrays import lengths_to_offsets
from leadlight.llm.fm_index import SEPARATOR, FMIndex, WaveletTree
from leadlight.llm.string_merge import SortedRun, merge_runs
from leadlight.llm.substring_dedup import drop_repeated_passages, remove_repeated_words
from leadlight.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.brute_force import mark_repeated_units, find_marked_intervals
from tests.llm.corpora import (
    make_corpus_df,
    sort_rows,
    make_edge_case_rows,
    prose,
    collect_sorted_rows,
    words,
)

no_deadline = settings(deadline=None)


def make_repetitive_rows():
    """Build rows with repeats just below, at and above both length thresholds, with varied context and whitespace."""
    rng = random.Random(1)
    source_words = words(400, "source")
    ascii_text = "".join(rng.choices("abcdefgh", k=900))
    texts = []
    for length in (34, 35, 36, 90):
        shared_words = words(length, length)
        texts += [
            f"{prose(9, -length)} {' '.join(shared_words)} end",
            "start\n" + " \t".join(shared_words),
        ]
    for start, length in ((0, 199), (250, 200), (500, 201)):
        texts += [
            f"<{ascii_text[start : start + length]}>",
            f"[{ascii_text[start : start + length]}",
        ]
    for seed in range(40):
        start = rng.randrange(340)
        texts.append(
            " ".join(
                [
                    *words(rng.randrange(30), seed),
                    *source_words[start : start + rng.randrange(20, 60)],
                ]
            )
        )
    texts += [
        f"{prose(20, f'a{n}')} {prose(45, 'banner')} {prose(20, f'b{n}')}"
        for n in range(25)
    ]
    texts += [prose(60, "copy")] * 12
    texts.append(f"{prose(40, 'self')} middle {prose(40, 'self')}")
    # A passage split across two adjacent documents must not count as a repeat.
    split_passage = words(40, "halves")
    texts += [
        " ".join(split_passage[:20]) + " ",
        " ".join(split_passage[20:]),
        " ".join(split_passage),
    ]
    return list(enumerate(texts)) + make_edge_case_rows(long_words=40_000)


def expected_byte_repeats(rows, window_size):
    texts = [(text or "").encode() for _, text in rows]
    return sort_rows(
        (
            doc_id,
            len(text),
            sum(mask),
            find_marked_intervals(mask),
            bytes(byte for byte, removed in zip(text, mask) if not removed),
        )
        for (doc_id, _), text, mask in zip(
            rows, texts, mark_repeated_units(texts, window_size)
        )
    )


def expected_word_repeats(rows, window_size):
    texts = [tuple((text or "").encode().split()) for _, text in rows]
    return sort_rows(
        (
            doc_id,
            len(text),
            sum(mask),
            find_marked_intervals(mask),
            [word for word, removed in zip(text, mask) if not removed],
        )
        for (doc_id, _), text, mask in zip(
            rows, texts, mark_repeated_units(texts, window_size)
        )
    )


@pytest.mark.parametrize(("size", "crowded_from"), [(200, 20_000), (200, 3), (17, 5)])
def test_remove_repeated_bytes_matches_brute_force(spark, size, crowded_from):
    rows = make_repetitive_rows()
    deduped_df = remove_repeated_bytes(make_corpus_df(spark, rows), size, crowded_from)
    assert collect_sorted_rows(
        deduped_df, "doc_id", "n_bytes", "n_removed", "spans", "kept"
    ) == expected_byte_repeats(rows, size)


@pytest.mark.parametrize(("size", "crowded_from"), [(35, 20_000), (35, 3), (3, 5)])
def test_remove_repeated_words_matches_brute_force(spark, size, crowded_from):
    rows = make_repetitive_rows()
    deduped_df = remove_repeated_words(make_corpus_df(spark, rows), size, crowded_from)
    actual = collect_sorted_rows(
        deduped_df, "doc_id", "n_words", "n_removed", "spans", "text"
    )
    assert sort_rows(
        (*row[:-1], row[-1].encode().split()) for row in actual
    ) == expected_word_repeats(rows, size)


def test_drop_repeated_passages_preserves_columns_whitespace_and_unaffected_rows(spark):
    rows = [
        (1, " a\tb  x y z\nc "),
        (2, "d \n x  y z "),
        (3, "x y z"),
        (None, "x y z e"),
    ]
    rows += [(4, None), (5, " "), (6, "f  g")]
    docs_df = make_corpus_df(spark, rows)
    deduped_df = drop_repeated_passages(docs_df, min_words=3)
    assert deduped_df.columns == docs_df.columns
    expected = [
        (1, " a\tb  c "),
        (2, "d"),
        (4, None),
        (5, " "),
        (None, "e"),
        (6, "f  g"),
    ]
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "kept") == sort_rows(
        (*row, "kept") for row in expected
    )


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_empty_corpus_returns_no_rows(spark, remove):
    assert remove(make_corpus_df(spark, [])).count() == 0


@pytest.mark.parametrize(
    "windows", [AnchoredWindows(ByteTokens, 50, 16), AnchoredWindows(WordTokens, 12, 4)]
)
def test_each_window_belongs_to_exactly_one_passage(windows):
    tokens = windows.units(
        [prose(count, count).encode() for count in (0, 3, 12, 13, 50_000, 1, 40)]
    )
    passages = windows.passages(tokens)
    actual = [
        (doc_idx, start + offset)
        for doc_idx, start, count, *_ in zip(*passages)
        for offset in range(count)
    ]
    lengths = np.diff(tokens.bounds)
    assert actual == [
        (doc_idx, pos)
        for doc_idx, length in enumerate(lengths)
        for pos in range(length - windows.size + 1)
    ]


def test_avoiding_common_grams_reduces_anchor_skew():
    texts = [
        f"{prose(60, n)} {prose(25, 'line')} {prose(60, -n)}".encode()
        for n in range(1, 201)
    ]

    def max_passages_per_anchor(windows):
        return np.unique(
            windows.passages(WordTokens(texts)).anchor, return_counts=True
        )[1].max()

    baseline = AnchoredWindows(WordTokens, 35, 10)
    assert max_passages_per_anchor(baseline) > 50
    assert max_passages_per_anchor(baseline.avoiding_common_grams(texts[:40])) < 15


@no_deadline
@given(
    st.lists(
        st.lists(st.text("a\x00b", max_size=6).map(str.encode), max_size=8),
        min_size=1,
        max_size=7,
    )
)
def test_front_coded_runs_merge_in_order_with_lcp_lengths(string_lists):
    runs = [SortedRun.of(sorted(strings)) for strings in string_lists]
    decoded_runs = [SortedRun.from_tails(run.tails(), run.shared) for run in runs]
    merged = [
        (decoded_runs[run_idx].strings[pos], lcp)
        for run_idx, pos, lcp in merge_runs(decoded_runs)
    ]
    sorted_strings = sorted(itertools.chain(*string_lists))
    assert merged == [
        (curr, len(os.path.commonprefix([prev, curr])))
        for prev, curr in zip([b"", *sorted_strings], sorted_strings)
    ]


def test_merge_runs_does_not_recompare_known_prefixes(monkeypatch):
    rng = random.Random(2)
    sorted_runs = [
        SortedRun.of(sorted(b"p" * 100 + rng.randbytes(4) for _ in range(200)))
        for _ in range(16)
    ]
    matched_lengths = []
    original_common_prefix = string_merge.common_prefix

    def common_prefix_spy(left, right, known_lcp):
        matched_lengths.append(
            original_common_prefix(left, right, known_lcp) - known_lcp
        )
        return known_lcp + matched_lengths[-1]

    monkeypatch.setattr(string_merge, "common_prefix", common_prefix_spy)
    lcp_increase = sum(lcp for *_, lcp in merge_runs(sorted_runs)) - sum(
        sum(run.shared) for run in sorted_runs
    )
    assert sum(matched_lengths) == lcp_increase


def test_wavelet_tree_rank_is_exact_and_size_is_near_entropy():
    rng = np.random.default_rng(3)
    sequence = np.minimum(rng.zipf(1.5, 20_000), 3000)
    counts = np.bincount(sequence)
    tree = WaveletTree(sequence, lengths_to_offsets(counts))
    symbols = np.append(sequence[:200], rng.integers(0, 3001, 100))
    positions = rng.integers(0, 20_001, (2, 300))
    expected = [
        [(sequence[:stop] == symbol).sum() for symbol, stop in zip(symbols, row)]
        for row in positions
    ]
    assert tree.rank(symbols, positions).tolist() == expected
    entropy = -np.log2(counts[sequence] / len(sequence)).sum()
    assert tree.bit_count < entropy + 1.5 * len(sequence)


sequences_strategy = st.lists(
    st.lists(st.integers(1, 3), max_size=14), min_size=1, max_size=5
)


@no_deadline
@given(sequences_strategy, sequences_strategy, st.integers(1, 3))
def test_matching_statistics_match_brute_force(indexed_seqs, query_seqs, min_count):
    indexed_seqs = [*indexed_seqs, [3]]
    index = FMIndex(
        np.array([symbol for seq in indexed_seqs for symbol in [*seq, SEPARATOR]])
    )

    def is_frequent(pattern):
        return (
            sum(
                seq[start : start + len(pattern)] == pattern
                for seq in indexed_seqs
                for start in range(len(seq))
            )
            >= min_count
        )

    expected = [
        sum(is_frequent(seq[start:stop]) for stop in range(start + 1, len(seq) + 1))
        for seq in query_seqs
        for start in range(len(seq))
    ]
    symbols = np.array(sum(query_seqs, []), np.int64)
    offsets = lengths_to_offsets(np.array([len(seq) for seq in query_seqs]))
    assert index.matching_statistics(symbols, offsets, min_count).tolist() == expected
