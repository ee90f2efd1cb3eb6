"""End-to-end tests of the corpus pipeline on sample documents with injected test cases and edge-case rows."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from leadlight.llm.corpus import checkpoint_to_storage
from tests.llm.corpora import make_edge_case_rows, prose
from tests.support import collect_records, stored


def write_input_folder(input_dir, sample_dir, documents):
    pq.write_table(documents, input_dir / "documents.parquet")
    for name in ("labels", "benchmark"):
        shutil.copy(f"{sample_dir}/{name}.parquet", input_dir)
    return str(input_dir)


def test_each_stage_removes_its_injected_case_and_keeps_clean_documents(
    spark, small_dir, tmp_path
):
    sample = pq.read_table(f"{small_dir}/documents.parquet")
    benchmark_text = stored(small_dir, "benchmark").text[0]
    clean_texts = [" ".join(f"{letter}{i}" for i in range(200)) for letter in "abcdef"]
    # The toxic text is synthetic test data.
    injected_texts = {
        5000: "you idiot, you stupid moron, you pathetic loser " + clean_texts[0],
        5001: clean_texts[1],
        5002: clean_texts[1] + " again",
        5003: f"{clean_texts[2]} {prose(60, 'passage')}",
        5004: f"{prose(60, 'passage')}\n{clean_texts[3]}",
        5005: f"{clean_texts[4]} {benchmark_text.upper()}",
        5006: clean_texts[5],
    }
    extra_rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [
            *injected_texts.items(),
            *make_edge_case_rows(long_words=20_000),
        ]
    ]
    documents = pa.concat_tables(
        [sample, pa.Table.from_pylist(extra_rows, sample.schema)]
    )
    for name in ("row_key", "kept", "score", "start"):
        documents = documents.append_column(name, pa.array([name] * len(documents)))
    input_dir = write_input_folder(tmp_path, small_dir, documents)

    docs_df, rows_by_stage = spark.read.parquet(f"{input_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = checkpoint_to_storage(stage(spark, docs_df, input_dir))
        assert docs_df.columns == documents.column_names
        rows_by_stage[name] = {
            row["doc_id"]: row
            for row in collect_records(docs_df.filter("doc_id BETWEEN 5000 AND 5999"))
        }
    assert set(rows_by_stage["toxicity"]) == {5001, 5002, 5003, 5004, 5005, 5006}
    assert (
        set(rows_by_stage["near_dedup"])
        == set(rows_by_stage["substring_dedup"])
        == {5001, 5003, 5004, 5005, 5006}
    )
    final_texts = {
        doc_id: row["text"] for doc_id, row in rows_by_stage["decontamination"].items()
    }
    assert final_texts == {
        5001: clean_texts[1],
        5003: clean_texts[2],
        5004: clean_texts[3],
        5006: clean_texts[5],
    }
    assert rows_by_stage["decontamination"][5003]["n_chars"] == len(clean_texts[2])
    assert (
        corpus_pipeline.pack(spark, docs_df, input_dir).filter("start = 0").count()
        == docs_df.count()
    )


@pytest.mark.parametrize("rows", [0, 200])
def test_full_run_packs_remaining_documents(spark, tiny_dir, tmp_path, rows):
    input_dir = write_input_folder(
        tmp_path,
        tiny_dir,
        pq.read_table(f"{tiny_dir}/documents.parquet").slice(0, rows),
    )
    pieces = collect_records(corpus_pipeline.run(spark, input_dir))
    assert 0.6 * rows <= len({piece["doc_id"] for piece in pieces}) <= 0.95 * rows
