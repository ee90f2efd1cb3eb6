"""Tests for DartMinHash signatures, connected components and near-duplicate clustering."""

import random

import numpy as np
import pytest

from leadlight.llm.arrays import mix64
from leadlight.llm.components import connected_components
from leadlight.llm.darts import EMPTY_RANK, dart_minhash_signatures
from leadlight.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    make_corpus_df,
    sort_rows,
    make_edge_case_rows,
    prose,
    collect_sorted_rows,
    words,
)
from tests.support import recording_plans, make_df


def compute_signatures(weights, num_hashes):
    set_ids, element_ids = np.nonzero(weights)
    return dart_minhash_signatures(
        set_ids,
        mix64(element_ids),
        weights[set_ids, element_ids],
        len(weights),
        num_hashes,
    )


def apply_random_edits(original, num_edits, seed):
    rng, edited = random.Random(seed), list(original)
    for i in rng.sample(range(len(edited)), num_edits):
        edited[i] = f"edit{rng.random()}"
    return edited


def make_near_duplicate_rows():
    original = words(300, "original")
    chain = [words(300, "chain")]
    texts = [
        " ".join(apply_random_edits(original, seed % 12, seed)) for seed in range(36)
    ]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], 4, step))
    texts += map(" ".join, chain)
    # A shared passage puts unrelated texts in the same LSH buckets, but only a few of the pairs are similar.
    texts += [f"{prose(100, 'passage')} {prose(16 + i, i)}" for i in range(40)]
    texts += [
        f"{prose(100, 'passage')} {prose(16 + i, i)} {prose(25, 'more')}"
        for i in (3, 30)
    ]
    texts += [
        "one",
        "ONE",
        "one two",
        prose(50, "spacing"),
        prose(50, "spacing").upper().replace(" ", "\n"),
    ]
    # Identical shingles with different weights.
    texts += ["la " * 650, "la " * 100]
    return list(enumerate(texts)) + make_edge_case_rows(long_words=20_000)


@pytest.mark.parametrize("scale", [0.02, 1.0, 7.0])
def test_signature_match_rate_approximates_weighted_jaccard(scale):
    rng = np.random.default_rng(4)
    weights = rng.random((2, 60)) * (rng.random((2, 60)) < 0.8) * scale
    left, right = compute_signatures(weights, 4000)
    assert (left == right).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )


def test_signature_is_fully_populated_and_independent_of_other_sets():
    weights = np.array([[1.0, 0, 0], [0, 0, 0], [900, 2, 5]])
    signatures = compute_signatures(weights, 125)
    assert (signatures[1] == EMPTY_RANK).all() and (
        signatures[[0, 2]] != EMPTY_RANK
    ).all()
    assert (signatures[2] == compute_signatures(weights[2:], 125)[0]).all()


def test_connected_components_of_chain_star_and_pair(spark):
    chain = [(n, n + 1) for n in range(40)]
    star = [(100, n) for n in range(101, 300)]
    edges_df = make_df(
        spark,
        [*chain, *star, (500, 501), (501, 500), (500, 501)],
        "one long, other long",
    )
    nodes_by_component = {}
    for node, component in collect_sorted_rows(
        connected_components(edges_df), "node", "component"
    ):
        nodes_by_component.setdefault(component, set()).add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(range(41)),
        set(range(100, 300)),
        {500, 501},
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(bands=12, band_size=1)]
)
def test_clusters_match_brute_force(spark, large_data_plans, similarity):
    rows = make_near_duplicate_rows()
    clusters_df = cluster_near_duplicates(make_corpus_df(spark, rows), similarity)
    assert collect_sorted_rows(
        clusters_df, "doc_id", "class_id", "class_size"
    ) == sort_rows(brute_force.find_near_duplicate_clusters(rows))


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text, other_text = prose(100, 1), prose(100, 2)
    rows = [
        (None, text),
        (7, text + " more"),
        (8, text),
        (3, other_text),
        (3, other_text),
        (3, "own"),
        (4, None),
        (5, ""),
    ]
    docs_df = make_corpus_df(spark, [*rows, (None, "alone")])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [
        (7, text + " more"),
        (3, other_text),
        (3, "own"),
        (4, None),
        (None, "alone"),
    ]
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "node") == sort_rows(
        (*row, "node") for row in expected
    )


def test_highly_compressible_near_duplicates_are_not_broadcast(spark):
    text = prose(500, "original")
    docs_df = make_corpus_df(
        spark, [(doc_id, f"{text} edit{doc_id}") for doc_id in range(200)]
    )
    with recording_plans(spark) as plan_nodes:
        clusters = collect_sorted_rows(
            cluster_near_duplicates(docs_df), "class_id", "class_size"
        )
    assert clusters == [(0, 200)] * 200
    assert any("Join" in node for node in plan_nodes)
    assert not [node for node in plan_nodes if "Broadcast" in node]


def test_empty_corpus_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_corpus_df(spark, [])).count() == 0
