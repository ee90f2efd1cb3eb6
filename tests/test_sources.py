"""Tests for CSV parsing, table discovery, output sinks and scratch storage."""

import csv
import gzip
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from leadlight.operators.cleaning import deduplicate_by_key
from leadlight.plans import campaign, cleaning
from leadlight.session import run_concurrently
from leadlight.sources import files, scratch
from leadlight.sources.csv_files import read_csv
from leadlight.sources.sinks import write_csv
from leadlight.sources.tables import read_table, read_tables
from tests.support import (
    assert_tables_equal,
    collect_by_key,
    read_csv_folder,
    collect_records,
    run_sql,
    settings,
    stored,
    make_df,
    write_files,
)

# Synthetic strings that CSV writers and readers tend to corrupt.
EDGE_CASE_TEXTS = ["a\r\nb", "a\rb", "\n", " x ", "\t", "#x", "a,b", "é\U0001f600"]
EDGE_CASE_TEXTS += ["\\", '\\"', "a\\", '"', '""', '"a" b']


def test_csv_round_trip_preserves_text_and_numbers(spark, tmp_path):
    rows = [
        (value, index, 0.1 + index * 1e-17 + index * 1e15, value)
        for index, value in enumerate(EDGE_CASE_TEXTS)
    ]
    df = make_df(spark, rows, "first string, number int, amount double, last string")
    path = write_csv(df, str(tmp_path / "odd [name] {1}"), "round_trip")
    assert_tables_equal(
        read_csv(spark, path, df.schema).toArrow(), df.toArrow(), tolerance=0
    )
    assert sorted(row["last"] for row in read_csv_folder(path)) == sorted(
        EDGE_CASE_TEXTS
    )


def test_read_csv_maps_columns_by_per_file_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "\N{BYTE ORDER MARK}id,score,flag\r\nx,712.0,1.0\r\nshort\r\n", encoding="utf-8"
    )
    (tmp_path / "b +%20.csv").write_text(
        'note,"flag",score,id\n"1,2",0.5,high,y\n,0,"NA",z,surplus\n'
    )
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"flag,id,score\n1,w,1e3\n"))
    (tmp_path / "empty.csv").write_text("")
    schema = StructType.fromDDL("row_no bigint, id string, score double, flag int")
    rows = (
        read_csv(spark, str(tmp_path), schema)
        .orderBy("row_no")
        .drop("row_no")
        .collect()
    )
    assert rows == [
        ("x", 712.0, 1),
        ("short", None, None),
        ("y", None, None),
        ("z", None, 0),
        ("w", 1000.0, 1),
    ]


def test_read_csv_reads_subdirectories_in_path_order(spark, tmp_path):
    contents = {
        "day=2/a.csv": "id\nc\n",
        "day=1/a.csv": "id\na\nb\n",
        "x: [y]/z/a.csv": "id\nd\n",
    }
    input_dir = write_files(
        tmp_path,
        contents
        | {"_temporary/a.csv": "id\nunfinished\n", ".old/a.csv": "id\nhidden\n"},
    )
    df = read_csv(
        spark, input_dir, StructType.fromDDL("row_no bigint, id string")
    ).orderBy("row_no")
    assert [row.id for row in df.collect()] == list("abcd")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_multiline_csv_is_split_across_tasks(spark, tmp_path, line_end):
    rng = random.Random(3)
    notes = [*EDGE_CASE_TEXTS, "plain", 'x\n"y",z\n\n', "looks,like\na,record\n" * 150]
    rows = [
        (f"id {rng.randrange(50)}", rng.choice(notes), rng.choice(notes[:-1]))
        for _ in range(400)
    ]
    with (tmp_path / "large.csv").open("w", newline="", encoding="utf-8-sig") as handle:
        handle.write(line_end)
        csv.writer(handle, lineterminator=line_end).writerows(
            [("id", "note", "last"), *rows]
        )
        handle.write(
            f'{line_end}stray,a 5" disk,x{line_end}short{line_end}final,"no line end",y'
        )
    rows += [
        ("stray", 'a 5" disk', "x"),
        ("short", None, None),
        ("final", "no line end", "y"),
    ]

    schema = StructType.fromDDL("row_no bigint, id string, note string, last string")
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "2000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, small_split_conf):
        df = read_csv(spark, str(tmp_path / "large.csv"), schema)
    assert len(df.inputFiles()) > 10
    assert df.orderBy("row_no").drop("row_no").collect() == rows
    first_row_by_id = {row[0]: row for row in reversed(rows)}
    assert sorted(
        deduplicate_by_key(df, "id", "row_no").drop("row_no").collect()
    ) == sorted(first_row_by_id.values())


@pytest.mark.parametrize(
    "text",
    ["id\r" + "a\r" * 300, "id\n" + "a\n" * 300 + '"open'],
    ids=["returns", "open quote"],
)
def test_unsplittable_large_csv_falls_back_to_whole_file_read(spark, tmp_path, text):
    input_dir = write_files(tmp_path, {"a.csv": text})
    schema = StructType.fromDDL("id string")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        large_file_rows = read_csv(spark, input_dir, schema).collect()
    assert large_file_rows == read_csv(spark, input_dir, schema).collect() != []


def test_rejects_oversized_csv_header(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "_MAX_HEADER_BYTES", 50)
    with pytest.raises(ValueError, match="longer than 50 bytes"):
        read_table(
            spark,
            write_files(tmp_path, {"eval.csv": "customer_id," + "x" * 60 + "\nC1\n"}),
            "eval_ids",
        )


def test_rejects_csv_missing_schema_column(spark, tmp_path):
    (tmp_path / "train.csv").write_text("customer_id\nC1\n")
    with pytest.raises(ValueError, match="adopted_new_product"):
        read_table(spark, str(tmp_path), "train_labels")


def test_generated_row_numbers_follow_csv_line_order(spark, tmp_path):
    header = "customer_id,avg_monthly_logins,mobile_app_sessions_30d,online_transactions_30d,preferred_channel"
    (tmp_path / "digital_activity.csv").write_text(
        f"{header}\nC1,9,,,\nC1,1,1,1,branch\n"
    )
    first, second = (
        read_table(spark, str(tmp_path), "digital_activity").orderBy("row_no").collect()
    )
    assert (first.avg_monthly_logins, second.avg_monthly_logins) == (9, 1)


def test_read_tables_reports_all_missing_inputs(spark, tmp_path):
    (tmp_path / "eval.csv").write_text("customer_id\n")
    with pytest.raises(FileNotFoundError, match="bank_customers, campaign_scores$"):
        read_tables(
            spark, str(tmp_path), "bank_customers", "eval_ids", "campaign_scores"
        )


def test_rerun_replaces_only_incomplete_output(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    path = Path(write_csv(spark.range(50), str(tmp_path), "result"))
    (path / "_temporary").mkdir()
    write_csv(spark.range(2), str(tmp_path), "result")
    assert read_csv_folder(path) == [{"id": "0"}, {"id": "1"}]
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_rerun_archives_previous_output(spark, tmp_path):
    write_csv(spark.range(1), str(tmp_path), "result")
    write_csv(spark.range(5, 6), str(tmp_path), "result")
    (archived_dir,) = (tmp_path / "_superseded").iterdir()
    assert read_csv_folder(archived_dir) == [{"id": "0"}]
    assert read_csv_folder(tmp_path / "result.csv") == [{"id": "5"}]


@pytest.mark.parametrize("precious", ["result.csv", "result.csv/thesis.txt"])
def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path, precious):
    (tmp_path / precious).parent.mkdir(exist_ok=True)
    (tmp_path / precious).write_text("keep me")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(2), str(tmp_path), "result")
    assert (tmp_path / precious).read_text() == "keep me"


@pytest.mark.parametrize(
    "job", [cleaning.csv_scan, campaign.ranked_customers, campaign.submission_export]
)
def test_job_does_not_overwrite_its_input(spark, tmp_path, job):
    with pytest.raises(ValueError, match="its own input"):
        job(spark, str(tmp_path), f"file://{tmp_path}/./")


def test_store_writes_to_checkpoint_dir(spark):
    checkpoint_dir = scratch.get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in path for path in scratch.store(spark.range(3)).inputFiles()
    )


def test_only_temporary_tables_are_dropped_on_context_exit(spark):
    persistent_df = scratch.store(spark.range(3))
    with scratch.temporary_tables(spark):
        (temp_df,) = run_concurrently(spark, lambda: scratch.store(persistent_df))
        pinned_df = scratch.pin(temp_df)
    assert not any(files.exists(spark, path) for path in temp_df.inputFiles())
    assert persistent_df.count() == pinned_df.count() == 3


def test_stored_table_can_be_retained_and_dropped_but_source_table_cannot_be_dropped(
    spark, tiny_dir
):
    with scratch.temporary_tables(spark) as retain:
        retained_df = retain(scratch.store(spark.range(3)))
    assert retained_df.count() == 3
    scratch.drop_stored_tables(retained_df)
    assert not any(files.exists(spark, path) for path in retained_df.inputFiles())
    with pytest.raises(KeyError):
        scratch.drop_stored_tables(read_table(spark, tiny_dir, "eval_ids"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_event_export_round_trips_through_standard_csv_reader(
    spark, awkward_dir, tmp_path
):
    export_df = cleaning.labelled_event_export(
        spark, awkward_dir, str(tmp_path), {"memo": "note"}, ["is_fraud", "email"]
    )
    csv_rows = read_csv_folder(tmp_path / "labelled_events.csv")
    assert list(csv_rows[0]) == export_df.columns
    assert not {"memo", "email", "is_fraud"} & set(export_df.columns)
    events = stored(awkward_dir, "fraud_events")
    expected = zip(
        events.transaction_id,
        events.memo.fillna(""),
        events.event_time.dt.strftime("%FT%T.%fZ"),
    )
    assert sorted(
        (row["transaction_id"], row["note"], row["event_time"]) for row in csv_rows
    ) == sorted(expected)


def test_orphan_rows_are_written_unchanged(spark, awkward_dir, tmp_path):
    report = collect_by_key(
        cleaning.orphan_report(spark, awkward_dir, str(tmp_path)), "table_name"
    )
    for table_name, counts in report.items():
        orphans_df = spark.read.parquet(str(tmp_path / f"{table_name}_orphans.parquet"))
        orphans_sql = f"FROM {table_name} WHERE customer_id NOT IN (SELECT customer_id FROM bank_customers)"
        assert_tables_equal(orphans_df.toArrow(), run_sql(awkward_dir, orphans_sql))
        assert counts["orphan_rows"] == len(collect_records(orphans_df)) > 0
