"""Tests for the corpus jobs on the sample tables, checked against reference SQL, brute force and held-out labels."""

import hashlib
import itertools
import zlib

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from leadlight.llm import queries, queries_sql
from tests.llm import brute_force
from tests.llm.corpora import sort_rows, collect_sorted_rows
from tests.support import (
    assert_tables_equal,
    to_pandas,
    collect_by_key,
    collect_records,
    stored,
    watching_shuffles,
)


def run_corpus_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


@pytest.fixture(scope="module")
def texts(tiny_dir):
    return stored(tiny_dir, "documents").set_index("doc_id").text.to_dict()


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.embedding_neighbours, queries_sql.NEAREST_NEIGHBOURS_SQL),
        (queries.substring_dedup, queries_sql.SUBSTRING_DEDUP_SQL),
        (queries.archived_pages, queries_sql.WARC_RECORDS_SQL),
    ],
    ids=["neighbours", "substrings", "archives"],
)
def test_job_matches_reference_sql(spark, tiny_dir, job, sql):
    assert_tables_equal(job(spark, tiny_dir).toArrow(), run_corpus_sql(tiny_dir, sql))


def test_suffix_dedup_matches_brute_force_after_shuffle_output_loss(
    spark, tiny_dir, texts
):
    encoded = [text.encode() for text in texts.values()]
    expected = [
        (doc_id, len(text), sum(mask), len(brute_force.find_marked_intervals(mask)))
        + (
            hashlib.sha256(
                bytes(byte for byte, is_removed in zip(text, mask) if not is_removed)
            ).hexdigest(),
        )
        for doc_id, text, mask in zip(
            texts, encoded, brute_force.mark_repeated_units(encoded, 200)
        )
    ]
    with watching_shuffles(spark, lose_an_output=True):
        result_df = queries.suffix_dedup(spark, tiny_dir)
        assert collect_sorted_rows(result_df, *result_df.columns) == sort_rows(expected)


def test_near_duplicate_clusters_match_brute_force(spark, tiny_dir, texts):
    actual = collect_sorted_rows(
        queries.near_duplicates(spark, tiny_dir), "doc_id", "class_id", "class_size"
    )
    assert actual == sort_rows(
        brute_force.find_near_duplicate_clusters(list(texts.items()))
    )


def test_benchmark_leaks_match_exact_substring_search(spark, small_dir):
    docs = stored(small_dir, "documents")
    items = stored(small_dir, "benchmark")
    pairs = itertools.product(docs.itertuples(), items.itertuples())
    expected = [
        (doc.doc_id, item.item_id) for doc, item in pairs if item.text in doc.text
    ]
    assert (
        collect_sorted_rows(
            queries.benchmark_leaks(spark, small_dir), "doc_id", "item_id"
        )
        == sort_rows(expected)
        != []
    )


def test_license_scan_summarises_known_examples(spark, tmp_path):
    rows = [
        (1, "CC BY-NC, under the MIT license; cc by nc. All rights reserved."),
        (2, None),
    ]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    results = collect_by_key(queries.license_scan(spark, str(tmp_path)), "doc_id")
    assert list(results[1].values()) == [
        1,
        13,
        3,
        0,
        7,
        "cc-by-nc,mit",
        "all-rights-reserved,cc-by-nc,mit",
        1.0,
    ]
    assert list(results[2].values()) == [2, 0, 0, None, None, "", "", 0.0]


def test_piece_checksums_match_tokenizer_output(spark, tiny_dir, texts):
    tokenizer = Tokenizer.from_file(queries.default_tokenizer())
    tokens_by_doc = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids + [2]
        for doc_id, text in texts.items()
    }
    pieces = collect_records(queries.packed_sequences(spark, tiny_dir))
    assert sum(piece["length"] for piece in pieces) == sum(
        map(len, tokens_by_doc.values())
    )
    for piece in pieces:
        expected_tokens = tokens_by_doc[piece["doc_id"]][
            piece["start"] : piece["start"] + piece["length"]
        ]
        assert piece["ids_crc32"] == zlib.crc32(
            np.array(expected_tokens, "<u4").tobytes()
        )
        assert piece["offset"] + piece["length"] <= 4096


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, small_dir
):
    scores = to_pandas(queries.language_model_scores(spark, small_dir))
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in scores.doc_id
    ]
    assert (scores.train_tokens == scores.n_tokens[~scores.held_out].sum()).all()
    assert (
        scores.score[scores.held_out].sum()
        > 0.95 * scores.base_score[scores.held_out].sum()
    )


def test_toxicity_classifier_is_accurate_on_held_out_labels(spark, medium_dir):
    scores = to_pandas(queries.toxicity_scores(spark, medium_dir))
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    labelled = scores[scores.held_out].merge(stored(medium_dir, "labels"))
    toxic = labelled[labelled.toxic == 1]
    clean = labelled[labelled.toxic == 0]
    assert (toxic.score.to_numpy()[:, None] > clean.score.to_numpy()).mean() > 0.95
    assert toxic.predicted.mean() > 0.8 and clean.predicted.mean() < 0.01
