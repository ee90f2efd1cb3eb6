"""Tests for BM25 retrieval against exhaustive scoring and for contamination detection, using synthetic items."""

import math
from collections import Counter

import numpy as np
import pytest

from leadlight.llm.bm25 import K1, B, Bm25Index
from leadlight.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    make_corpus_df,
    sort_rows,
    make_edge_case_rows,
    prose,
    collect_sorted_rows,
    words,
)
from tests.support import collect_by_key, make_df

BENCHMARK_ITEMS = {
    item_id: prose(length, f"item {item_id}")
    for item_id, length in enumerate([6, 14, 40, 64, 65, 300])
}


def make_items_df(spark, rows):
    return make_df(
        spark, [(*row, 1) for row in rows], "item_id long, text string, doc_id int"
    )


@pytest.mark.parametrize(("entries", "threshold"), [(1, 0.3), (40, 0.2), (1500, 0.45)])
def test_pruned_search_matches_exhaustive_scoring(entries, threshold):
    rng = np.random.default_rng(entries)
    docs = [rng.zipf(1.3, rng.integers(3, 30)) % 500 for _ in range(entries)]
    queries = [
        set(rng.zipf(1.3, 60) % 500) | set(docs[i % entries][: i % 20])
        for i in range(60)
    ]
    doc_freq = Counter(term for doc in docs for term in set(doc))
    mean_length = np.mean([len(doc) for doc in docs])
    expected = {}
    for entry_id, doc in enumerate(docs):
        length_norm = K1 * (1 - B + B * len(doc) / mean_length)
        idf = {
            term: math.log(
                1 + (entries - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            for term in doc
        }
        weights = {
            term: idf[term] * tf * (K1 + 1) / (tf + length_norm)
            for term, tf in Counter(doc).items()
        }
        for query_id, query in enumerate(queries):
            score = sum(weights[term] for term in query & weights.keys()) / sum(
                weights.values()
            )
            if score >= threshold:
                expected[query_id, entry_id] = score

    index = Bm25Index(np.concatenate(docs), np.array([len(doc) for doc in docs]))
    query_ids, query_words = np.array(
        [(query_id, word) for query_id, query in enumerate(queries) for word in query]
    ).T
    term_ids = index.terms_of(query_words)
    hit_query_ids, hit_entry_ids, scores = index.search(
        query_ids[term_ids >= 0], term_ids[term_ids >= 0], threshold
    )
    assert len(scores) == len(expected) > 0
    assert dict(zip(zip(hit_query_ids, hit_entry_ids), scores)) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("index_bytes", [8 << 20, 1500])
def test_detects_injected_items_at_any_offset_without_false_positives(
    spark, index_bytes
):
    injected = [
        (100 * item_id + offset, item_id)
        for item_id in BENCHMARK_ITEMS
        for offset in range(0, 100, 7)
    ]
    rows = [
        (
            doc_id,
            f"{prose(doc_id % 100, doc_id)} {BENCHMARK_ITEMS[item_id]} {prose(30, 0)}",
        )
        for doc_id, item_id in injected
    ]
    edited_words = BENCHMARK_ITEMS[2].split()
    edited_words[20] = "other"
    rows += [
        (1000, BENCHMARK_ITEMS[1].upper().replace(" ", ",\n")),
        (1001, " ".join(edited_words)),
        (None, BENCHMARK_ITEMS[0]),
    ]
    rows += [
        (1002, f"{prose(50_000, 'far')} {BENCHMARK_ITEMS[1]}"),
        (1003, BENCHMARK_ITEMS[3]),
        (1003, BENCHMARK_ITEMS[3]),
    ]
    clean_rows = [
        (2000, " ".join(sorted(BENCHMARK_ITEMS[2].split()))),
        (2001, " ".join(BENCHMARK_ITEMS[2].split()[:8])),
        *make_edge_case_rows(),
    ]
    items_df = make_items_df(
        spark,
        [
            *BENCHMARK_ITEMS.items(),
            (1, BENCHMARK_ITEMS[1]),
            (7, None),
            (8, ""),
            (9, "la la"),
        ],
    )
    result_df = find_contamination(
        make_corpus_df(spark, rows + clean_rows), items_df, index_bytes=index_bytes
    )
    expected = [
        *injected,
        (1000, 1),
        (1001, 2),
        (None, 0),
        (1002, 1),
        (1003, 3),
        (1003, 3),
    ]
    assert collect_sorted_rows(result_df, "doc_id", "item_id") == sort_rows(expected)


def test_question_and_answer_overlap_are_computed_separately(spark):
    question = " ".join(words(20, "question"))
    items_df = make_df(
        spark,
        [(1, question + "?", "Blue whale")],
        "item_id long, question string, answer string",
    )
    docs_df = make_corpus_df(
        spark,
        [
            (1, f"{question}? The answer is: blue whale."),
            (2, question),
            (3, "blue whale"),
        ],
    )
    matches = collect_by_key(find_contamination(docs_df, items_df), "doc_id")
    assert {
        doc_id: (row["question_overlap"], row["answer_overlap"])
        for doc_id, row in matches.items()
    } == {
        1: (1.0, 1.0),
        2: (1.0, 0.0),
    }


def test_drop_contaminated_preserves_columns_and_clean_rows_with_same_id(spark):
    docs_df = make_corpus_df(
        spark,
        [
            (1, BENCHMARK_ITEMS[2]),
            (1, "clean"),
            (None, BENCHMARK_ITEMS[2]),
            (None, None),
            (2, ""),
            (2, ""),
        ],
    )
    clean_df = drop_contaminated(
        docs_df, make_items_df(spark, [(None, BENCHMARK_ITEMS[2])])
    )
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == sort_rows(
        [(1, "clean"), (None, None), (2, ""), (2, "")]
    )


def test_empty_inputs_return_no_matches(spark):
    assert (
        find_contamination(
            make_corpus_df(spark, []), make_items_df(spark, BENCHMARK_ITEMS.items())
        ).count()
        == 0
    )
    assert (
        find_contamination(
            make_corpus_df(spark, [(1, "")]),
            make_items_df(spark, BENCHMARK_ITEMS.items()),
        ).count()
        == 0
    )
    assert (
        find_contamination(
            make_corpus_df(spark, [(1, BENCHMARK_ITEMS[2])]), make_items_df(spark, [])
        ).count()
        == 0
    )
