"""Edge-case tests for the compression-based toxicity classifier. The insults are made up for the tests."""

import random

import pytest

from leadlight.llm import toxicity
from leadlight.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpora import (
    make_corpus_df,
    sort_rows,
    make_edge_case_rows,
    prose,
    collect_sorted_rows,
    words,
)
from tests.support import make_df

INSULTS = ["blorfhead", "Quaxwit", "snerdling", "gwibface"]


def insulting(count, seed):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(INSULTS) if i % 25 == 7 else word
        for i, word in enumerate(words(count, seed))
    )


def make_labels_df(spark, rows):
    return make_df(
        spark, [(*row, "x") for row in rows], "doc_id long, toxic int, text string"
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, (insulting if doc_id % 5 == 0 else prose)(20 + doc_id, doc_id))
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (5, 0),
        (3, 0),
        (9000, 0),
        (9003, 0),
        (123456, 1),
    ]
    return fit_toxicity(
        make_corpus_df(spark, rows + make_edge_case_rows()),
        make_labels_df(spark, labels + edge_case_labels),
    )


def test_distinguishes_unseen_toxic_texts_from_clean_and_edge_case_texts(spark, model):
    toxic_rows = [
        (1, insulting(40, "a")),
        (None, insulting(300, "b").upper()),
        (3, insulting(50_000, "c")),
    ]
    toxic_rows.append((4, f"{prose(20_000, 'calm start')} {insulting(200, 'd')}"))
    scores = collect_sorted_rows(
        score_toxicity(
            make_corpus_df(spark, toxic_rows + make_edge_case_rows()), model
        ),
        "doc_id",
        "predicted",
        "score",
    )
    expected = [(doc_id, 1) for doc_id, _ in toxic_rows] + [
        (doc_id, 0) for doc_id, _ in make_edge_case_rows()
    ]
    assert sort_rows(row[:2] for row in scores) == sort_rows(expected)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, predicted, score in scores
    )
    assert (
        len({score for doc_id, _, score in scores if doc_id in (9000, 9001, 9002)}) == 1
    )


def test_drop_toxic_preserves_clean_rows_and_columns(spark, model):
    clean_rows = [(1, prose(90, "x")), (2, None), (None, ""), (None, "")]
    docs_df = make_corpus_df(spark, [(1, insulting(90, "x")), *clean_rows])
    assert drop_toxic(docs_df, model).columns == docs_df.columns
    assert collect_sorted_rows(
        drop_toxic(docs_df, model), "doc_id", "text"
    ) == sort_rows(clean_rows)
    assert score_toxicity(make_corpus_df(spark, []), model).count() == 0


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(1, 0)], 0), ([(1, 1), (2, 1), (3, 1)], 1)]
)
def test_scoring_works_with_single_class_or_empty_labels(spark, labels, predicted):
    docs_df = make_corpus_df(
        spark, [(doc_id, prose(30, doc_id)) for doc_id in (1, 2, 3)]
    )
    scores_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, make_labels_df(spark, labels))
    )
    assert collect_sorted_rows(scores_df, "predicted") == [(predicted,)] * 3


def test_model_is_independent_of_training_chunk_size(spark, monkeypatch):
    docs_df = make_corpus_df(
        spark,
        [
            (doc_id, (insulting if doc_id % 3 == 0 else prose)(80, doc_id))
            for doc_id in range(90)
        ],
    )
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(90)]
    )
    single_chunk_model = fit_toxicity(docs_df, labels_df)
    monkeypatch.setattr(toxicity, "_FITTING_CHUNK_BYTES", 2_000)
    assert fit_toxicity(docs_df, labels_df) == single_chunk_model
