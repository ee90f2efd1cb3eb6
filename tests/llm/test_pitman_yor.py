"""Tests for the Pitman-Yor language model: Gibbs sampling, exact counts and predictions."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from leadlight.llm.pitman_yor import PitmanYorConfig, score_documents
from leadlight.llm.seating import draw_tables, log_stirling_numbers
from tests.llm.corpora import (
    make_corpus_df,
    sort_rows,
    make_edge_case_rows,
    prose,
    collect_sorted_rows,
)
from tests.support import to_pandas, collect_by_key

FAST_SAMPLER_OPTIONS = {"burn_in_sweeps": 0, "samples": 2}


def enumerate_seatings(num_customers):
    """Return the table sizes of every Chinese restaurant process seating of `num_customers` customers."""
    if num_customers == 0:
        return [[]]
    return [
        [*sizes[:table], sum(sizes[table : table + 1]) + 1, *sizes[table + 1 :]]
        for sizes in enumerate_seatings(num_customers - 1)
        for table in range(len(sizes) + 1)
    ]


def test_sampled_table_counts_match_enumerated_distribution():
    discount, rate, weights = 0.7, 0.9, np.zeros(7)
    for sizes in enumerate_seatings(6):
        weights[len(sizes)] += math.prod(
            rate * math.prod(n - discount for n in range(1, size)) for size in sizes
        )
    samples = draw_tables(
        np.full(50_000, 6), np.full(50_000, rate), discount, np.random.default_rng(9)
    )
    assert np.bincount(samples) / 50_000 == pytest.approx(
        weights / weights.sum(), abs=0.01
    )


@pytest.mark.parametrize("rate", [1e-4, 2.0, 60.0, 400.0, 1e5])
def test_sampling_approximates_exact_distribution_for_large_customer_counts(rate):
    table_counts = np.arange(601)
    log_weights = log_stirling_numbers(600, 0.8)[600] + table_counts * math.log(rate)
    probabilities = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probabilities @ table_counts
    std = math.sqrt(probabilities @ (table_counts - mean) ** 2)
    samples = draw_tables(
        np.full(5000, 600), np.full(5000, rate), 0.8, np.random.default_rng(10)
    )
    assert samples.mean() == pytest.approx(mean, abs=1.1 + 0.3 * std)
    assert samples.std() == pytest.approx(std, rel=0.15, abs=0.6)


def test_counts_and_base_scores_are_exact(spark):
    rows = [
        (doc_id, prose(doc_id, doc_id).title()) for doc_id in range(80)
    ] + make_edge_case_rows(long_words=30_000)
    tokenized_docs = [[*(text or "").encode().lower().split(), b""] for _, text in rows]
    train_mask = [doc_id is not None and doc_id % 3 != 0 for doc_id, _ in rows]
    counts = Counter(
        token
        for tokens, is_train in zip(tokenized_docs, train_mask)
        if is_train
        for token in tokens
    )
    total = counts.total()
    expected = sort_rows(
        (
            doc_id,
            not is_train,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        + (
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for (doc_id, _), tokens, is_train in zip(rows, tokenized_docs, train_mask)
    )
    scores_df = score_documents(
        make_corpus_df(spark, rows),
        col("doc_id") % 3 != 0,
        PitmanYorConfig(shard_bytes=50_000, **FAST_SAMPLER_OPTIONS),
    )
    actual = collect_sorted_rows(
        scores_df,
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-9
    )
    assert all(-math.inf < row[6] < 0 for row in actual)


def test_scores_match_hand_computed_values_when_seating_is_unique(spark):
    config = PitmanYorConfig(
        discount=0.5,
        strength=1.0,
        parent_discount=0.5,
        parent_strength=1.0,
        **FAST_SAMPLER_OPTIONS,
    )
    docs_df = make_corpus_df(spark, [(0, "a b"), (1, "A b"), (2, "z"), (3, None)])
    scores = collect_by_key(
        score_documents(docs_df, col("doc_id") == 0, config), "doc_id"
    )
    p_unknown_word = (1 + 0.5 * 3) / 4 / 4
    p_known_word = 0.5 / 4 + p_unknown_word
    p_seen_bigram = 0.5 / 2 + 1.5 / 2 * p_known_word
    backoff_weight = 1.5 / 2
    expected = [
        p_seen_bigram**3,
        p_seen_bigram**3,
        backoff_weight * p_unknown_word * p_known_word,
        backoff_weight * p_known_word,
    ]
    assert [10 ** scores[doc_id]["score"] for doc_id in range(4)] == pytest.approx(
        expected, rel=1e-6
    )


def test_held_out_perplexity_is_close_to_source_markov_chain(spark):
    rng, rows = np.random.default_rng(11), []
    successors = [rng.choice(200, 4, replace=False) for _ in range(200)]
    for doc_id in range(100):
        word_ids = [0]
        for choice in rng.integers(0, 4, 1000):
            word_ids.append(successors[word_ids[-1]][choice])
        rows.append((doc_id, " ".join(f"w{word_id}" for word_id in word_ids)))
    rows.append((100, " ".join(rng.permutation(rows[0][1].split()))))
    scores = to_pandas(
        score_documents(
            make_corpus_df(spark, rows),
            col("doc_id") % 10 != 0,
            PitmanYorConfig(shard_bytes=200_000),
        )
    )
    held_out = scores[scores.held_out].set_index("doc_id")
    assert held_out.perplexity.drop(100).between(3.9, 4.8).all()
    assert held_out.perplexity[100] > 200
    assert (held_out.score > held_out.base_score).drop(100).all()


def test_handles_empty_corpus_and_empty_training_set(spark):
    config = PitmanYorConfig(burn_in_sweeps=0, samples=1)
    assert score_documents(make_corpus_df(spark, []), lit(True), config).count() == 0
    untrained_scores_df = score_documents(
        make_corpus_df(spark, [(1, "a b")]), lit(False), config
    )
    assert collect_sorted_rows(
        untrained_scores_df, "n_known", "train_tokens", "base_score", "score"
    ) == [(0, 0, 0.0, 0.0)]
