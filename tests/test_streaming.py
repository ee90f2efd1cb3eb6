"""Streams over landing folders that grow between runs, with a crash in between."""

import os
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from leadlight.plans import risk_models, scoring_sql
from leadlight.sources.schemas import SCHEMAS
from leadlight.streaming import bank, fraud, standings
from leadlight.streaming.maintained import MaintainedTable
from tests.exact_jobs import SQL_BY_JOB
from tests.support import (
    assert_tables_equal,
    collect_by_key,
    map_concurrently,
    run_sql,
    make_df,
    write_files,
    write_tables,
)

# Each stream's input, and the table that it writes last in a batch.
STREAMS = {
    standings.stream_leaderboard: ("submission_lines", "standings"),
    bank.stream_clean_customers: ("bank_customers", "customers"),
    bank.stream_product_stats: ("bank_products", "product_stats"),
    bank.stream_campaign_top: ("campaign_scores", "campaign_top"),
    fraud.stream_null_checks: ("fraud_events", "null_checks"),
    fraud.stream_fraud_scoring: ("fraud_events", "fraud_scores"),
}


def prepare_landing_folder(source_dir, folder, streamed):
    """Copy the static tables, and return a function that lets one third of the streamed table arrive."""
    (folder / f"{streamed}.parquet").mkdir(parents=True)
    for name in set(SCHEMAS) - {streamed}:
        pq.write_table(
            pq.read_table(f"{source_dir}/{name}.parquet"), folder / f"{name}.parquet"
        )
    rows = pq.read_table(f"{source_dir}/{streamed}.parquet")

    def arrive(part):
        path = folder / f"{streamed}.parquet" / f"{part}.parquet"
        pq.write_table(rows.take(np.arange(part, len(rows), 3)), path)
        # Files keep the date on which they were written, a year apart, however late they land.
        os.utime(path, (0, (50 + part) * 365 * 86_400))

    return arrive


@pytest.fixture(scope="module")
def resumed(spark, awkward_dir, tmp_path_factory):
    """Each stream's folder and final table, after it crashed between writing a batch and committing it."""
    root = tmp_path_factory.mktemp("streams")
    crashed = set()
    write = MaintainedTable._write
    fragile = {
        str(root / job.__name__ / "state" / table)
        for job, (_, table) in STREAMS.items()
    }

    def write_then_crash_once(table, rows, batch_id, kind):
        folder = write(table, rows, batch_id, kind)
        if batch_id == 1 and table.path in fragile - crashed:
            crashed.add(table.path)
            raise OSError("crash made up for the test")
        return folder

    def run(job):
        inputs = root / job.__name__ / "input"
        state = root / job.__name__ / "state"
        arrive = prepare_landing_folder(awkward_dir, inputs, STREAMS[job][0])
        arrive(2)
        arrive(0)
        at_first = (
            risk_models.logistic_regression(spark, str(inputs))
            if job is fraud.stream_fraud_scoring
            else None
        )
        with pytest.raises(StreamingQueryException, match="crash made up"):
            job(spark, str(inputs), str(state))
        arrive(1)
        job(spark, str(inputs), str(state))
        return state, job(spark, str(inputs), str(state)), at_first

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(MaintainedTable, "_write", write_then_crash_once)
        return map_concurrently(run, STREAMS)


@pytest.mark.parametrize(
    "job", [job for job in STREAMS if job in SQL_BY_JOB], ids=lambda job: job.__name__
)
def test_a_resumed_stream_ends_with_the_batch_result(resumed, awkward_dir, job):
    state, final, _ = resumed[job].result()
    assert_tables_equal(final.toArrow(), run_sql(awkward_dir, SQL_BY_JOB[job]))
    assert {path.name for path in state.glob("checkpoints/*/commits/[0-9]")} == {
        "0",
        "1",
        "2",
    }


def test_each_orphan_row_is_quarantined_once(spark, resumed, awkward_dir):
    state, *_ = resumed[bank.stream_product_stats].result()
    quarantine = MaintainedTable(spark, str(state / "quarantine")).read()
    orphans = "FROM bank_products WHERE customer_id NOT IN (SELECT customer_id FROM bank_customers)"
    assert_tables_equal(quarantine.toArrow(), run_sql(awkward_dir, orphans))


def test_the_stored_errors_follow_all_lines(spark, resumed, awkward_dir):
    state, *_ = resumed[standings.stream_leaderboard].result()
    errors = MaintainedTable(spark, str(state / "errors")).read()
    assert_tables_equal(
        errors.toArrow(), run_sql(awkward_dir, scoring_sql.SUBMISSION_ERRORS)
    )


def test_each_transaction_is_scored_once_by_the_first_model(resumed, awkward_dir):
    _, final, at_first = resumed[fraud.stream_fraud_scoring].result()
    scored = collect_by_key(final, "transaction_id")
    unlabelled = "SELECT DISTINCT transaction_id, event_time FROM fraud_events WHERE is_fraud IS NULL"
    assert_tables_equal(
        final.select("transaction_id", "event_time").toArrow(),
        run_sql(awkward_dir, unlabelled),
    )
    for key, row in collect_by_key(at_first, "transaction_id").items():
        assert scored[key]["fraud_probability"] == pytest.approx(
            row["fraud_probability"], abs=1e-6
        )


def test_a_later_run_takes_new_csv_files_and_refuses_changed_ones(spark, tmp_path):
    header = ",".join(SCHEMAS["bank_customers"].names[1:])

    def names_after(name, *lines):
        inputs = write_files(
            tmp_path / "in", {f"customers.csv/{name}": "\n".join([header, *lines])}
        )
        customers = collect_by_key(
            bank.stream_clean_customers(spark, inputs, str(tmp_path / "state"), 1),
            "customer_id",
        )
        return {key: row["first_name"] for key, row in customers.items()}

    assert names_after("b.csv", "C1,Ann", "C2,Bo") == {"C1": "Ann", "C2": "Bo"}
    assert names_after("a/late.csv", "C2,Later", "C3,Cy") == {
        "C1": "Ann",
        "C2": "Bo",
        "C3": "Cy",
    }
    with pytest.raises(ValueError, match="b.csv changed"):
        names_after("b.csv", "C1,Ann", "C2,Bo", "C4,Di")


def test_a_single_parquet_file_that_has_grown_is_refused(spark, tmp_path):
    def run(count):
        customers = [
            {"row_no": number, "customer_id": f"C{number}"} for number in range(count)
        ]
        inputs = write_tables(tmp_path / "in", bank_customers=customers)
        return bank.stream_clean_customers(
            spark, inputs, str(tmp_path / "state"), 1
        ).count()

    assert run(3) == 3
    with pytest.raises(ValueError, match="changed after"):
        run(9)


def test_standings_follow_a_file_that_becomes_valid_changes_and_breaks(spark, tmp_path):
    headers = {
        "a/product_recommendation.csv": "customer_id,adoption_probability",
        "b/loan_default.csv": "loan_id,predicted_days_to_default,predicted_default_flag",
    }
    outcomes = [
        ("p", "product_recommendation", 1, None),
        ("q", "product_recommendation", 0, None),
    ]
    outcomes += [("x", "loan_default", 1, 10.0), ("y", "loan_default", 0, 30.0)]
    static = write_tables(
        tmp_path / "static",
        submission_files=[
            {"file_path": path, "header_text": header}
            for path, header in headers.items()
        ],
        holdout_labels=[
            dict(zip(("entity_id", "task", "label", "amount"), row)) for row in outcomes
        ],
    )
    prepare_landing_folder(static, tmp_path / "in", "submission_lines")

    def composites_after(number, *lines_by_file):
        rows = [
            (number, path, line)
            for path, lines in zip(headers, lines_by_file)
            for line in lines
        ]
        arrived = make_df(spark, rows, SCHEMAS["submission_lines"]).toArrow()
        pq.write_table(
            arrived, tmp_path / "in" / "submission_lines.parquet" / f"{number}.parquet"
        )
        board = collect_by_key(
            standings.stream_leaderboard(
                spark, str(tmp_path / "in"), str(tmp_path / "state")
            ),
            "team",
        )
        return board["a"]["composite"], board["b"]["composite"]

    assert composites_after(0, ["p,0.8", "p,0.8"], ["x,12,1", "y,26,0"]) == (None, 0.9)
    assert composites_after(1, ["q,0.5", "p,0.1", "p,0.1"], []) == (0.5, 0.9)
    assert composites_after(2, ["q,oops"], ["x,10,1", "y,30,0"]) == (None, 0.95)
    assert (
        MaintainedTable(spark, str(tmp_path / "state" / "covered_ids")).read().count()
        == 4
    )


def test_appended_batches_are_merged_and_a_reader_opens_only_its_shards(
    spark, tmp_path
):
    table = MaintainedTable(
        spark,
        str(tmp_path),
        StructType.fromDDL("v int"),
        max_parts=2,
        shard=col("v") % 2,
    )
    for batch_id in [0, 1, 2, 3, 3, 4, 5]:
        table.append(make_df(spark, [(batch_id,)], table.schema), batch_id)
    assert sorted(table.read().collect()) == [(value,) for value in range(6)]
    assert sorted(folder.name[11:] for folder in tmp_path.iterdir()) == [
        "3-0",
        "4-changes",
        "5-4",
    ]
    for path in tmp_path.glob("*/shard=0/part-*"):
        path.write_text("damaged on purpose, to show that it is not opened")
    assert sorted(table.read(shards=[1]).collect()) == [(1,), (3,), (5,)]


@pytest.fixture
def table(spark, tmp_path):
    return MaintainedTable(
        spark,
        str(tmp_path / "table"),
        StructType.fromDDL("key int, v int"),
        "key",
        max_parts=2,
    )


def test_upserts_are_merged_and_old_versions_let_go(spark, table):
    for batch_id in range(5):
        table.upsert(
            make_df(spark, [(batch_id, None), (batch_id + 1, batch_id)], table.schema),
            batch_id,
        )
    assert sorted(table.read().collect()) == [
        *((key, None) for key in range(5)),
        (5, 4),
    ]
    assert sorted(table.read(before_batch=4).collect())[-1] == (4, 3)
    assert sorted(int(folder.name[:12]) for folder in Path(table.path).iterdir()) == [
        2,
        3,
        4,
    ]


def test_readers_skip_an_unfinished_batch_and_a_new_run_removes_nothing_old(
    spark, table
):
    table.replace(make_df(spark, [(1, 1)], table.schema), 0)
    (Path(table.path) / "000000000001-whole" / "_temporary").mkdir(parents=True)
    restarted = MaintainedTable(spark, table.path, table.schema, table.key)
    assert restarted.read().collect() == [(1, 1)]
    for batch_id in (2, 3):
        restarted.replace(make_df(spark, [(2, batch_id)], table.schema), batch_id)
    assert restarted.read().collect() == [(2, 3)]
    assert len(list(Path(table.path).iterdir())) == 4
    assert [Path(folder).name[11:] for folder in restarted.superseded_folders()] == [
        "0-whole",
        "1-whole",
    ]


def test_a_batch_that_a_new_run_repeats_counts_once_and_its_first_attempt_is_kept(
    spark, table
):
    table.upsert(make_df(spark, [(1, 1)], table.schema), 0)
    restarted = MaintainedTable(spark, table.path, table.schema, table.key)
    restarted.upsert(make_df(spark, [(2, 2)], table.schema), 0)
    assert restarted.read().collect() == [(2, 2)]
    assert [
        pq.read_table(folder).to_pylist() for folder in restarted.superseded_folders()
    ] == [[{"key": 1, "v": 1}]]
