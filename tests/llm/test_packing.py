"""Tests for lossless sequence packing and Hilbert curve ordering."""

import itertools
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from leadlight.llm import packing
from leadlight.llm.packing import assemble_sequences, hilbert_keys, pack_documents
from leadlight.llm.queries import default_tokenizer
from tests.llm.corpora import (
    make_corpus_df,
    sort_rows,
    make_edge_case_rows,
    prose,
    collect_sorted_rows,
    words,
)
from tests.support import collect_records


def decode_token_ids(row):
    return np.frombuffer(row["token_ids"], "<u4").tolist()


def collect_sorted_pieces(pieces_df):
    return sorted(
        collect_records(pieces_df),
        key=lambda piece: (piece["sequence_id"], piece["offset"]),
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packing_leaves_no_gaps_and_round_trips_every_document(
    spark, monkeypatch, name
):
    monkeypatch.setattr(packing, "_TOKENS_PER_RANGE", 10_000)
    rows = [
        (doc_id, prose(doc_id * 3, doc_id)) for doc_id in range(60)
    ] + make_edge_case_rows(long_words=20_000)
    rows.append((99, "It's <|endoftext|> ΟΔΟΣ e ́ 12\x1c3 x"))
    path = os.path.join(os.path.dirname(default_tokenizer()), name)
    position, documents = 0, []
    for piece in collect_sorted_pieces(
        pack_documents(make_corpus_df(spark, rows), path, end_id=2, sequence_tokens=256)
    ):
        assert divmod(position, 256) == (piece["sequence_id"], piece["offset"])
        assert (
            0 < piece["length"] == len(decode_token_ids(piece)) <= 256 - piece["offset"]
        )
        if piece["start"] == 0:
            documents.append((piece["doc_id"], piece["doc_tokens"], []))
        assert piece["start"] == len(documents[-1][2])
        documents[-1][2].extend(decode_token_ids(piece))
        position += piece["length"]

    tokenizer = Tokenizer.from_file(path)
    encoded = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [2])
        for doc_id, text in rows
    ]
    assert sort_rows(documents) == sort_rows(
        (doc_id, len(ids), ids) for doc_id, ids in encoded
    )


def test_hilbert_order_groups_documents_by_topic_regardless_of_partitioning(spark):
    rng = np.random.default_rng(8)
    topics = [words(15, f"topic {topic}") for topic in range(4)]
    rows = [
        (doc_id, " ".join(rng.choice(topics[doc_id % 4], 400))) for doc_id in range(200)
    ]
    pieces, repartitioned_pieces = (
        collect_sorted_pieces(
            pack_documents(
                make_corpus_df(spark, rows, num_partitions), default_tokenizer(), 2
            )
        )
        for num_partitions in (1, 5)
    )
    assert pieces == repartitioned_pieces
    assert [piece["curve_key"] for piece in pieces] == sorted(
        piece["curve_key"] for piece in pieces
    )
    topic_order = [piece["doc_id"] % 4 for piece in pieces if piece["start"] == 0]
    assert (
        np.mean(
            [
                previous == current
                for previous, current in itertools.pairwise(topic_order)
            ]
        )
        > 0.8
    )


@pytest.mark.parametrize(
    ("documents", "last"), [(11, [2, 2, 2, 9, 9, 9, 9, 9]), (12, [2, 2, 2, 2])]
)
def test_pads_only_when_length_is_not_a_power_of_two(spark, documents, last):
    docs_df = make_corpus_df(spark, [(doc_id, None) for doc_id in range(documents)])
    sequences_df = assemble_sequences(
        pack_documents(docs_df, default_tokenizer(), 2, 8), pad_id=9, sequence_tokens=8
    )
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for _, ids in collect_sorted_rows(sequences_df, "sequence_id", "token_ids")
    ]
    assert actual == [[2] * 8, last]


def test_empty_corpus_returns_no_pieces(spark):
    assert (
        pack_documents(make_corpus_df(spark, []), default_tokenizer(), 2).count() == 0
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
