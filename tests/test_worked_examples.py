"""Test jobs against hand-computed results on a small synthetic bank and contest dataset."""

import datetime as dt
import math

import pytest

from leadlight.plans import audits, campaign, evaluation, features, profiling, scoring
from leadlight.streaming import fraud
from tests.support import (
    read_csv_folder,
    collect_records,
    map_concurrently,
    write_files,
    write_tables,
)

RECOMMEND = "product_recommendation"
DETECT = "fraud_detection"


def rows(column_names, *values):
    return [dict(zip(column_names.split(), row, strict=True)) for row in values]


def make_utc_timestamp(day, hour):
    return dt.datetime(2025, 11, day, hour, tzinfo=dt.UTC)


SUBMISSION_LINES = [
    ("one", "t1,0.9"),
    ("one", "t2,0.6"),
    ("one", "t3,0.4"),
    ("one", "t4,0.1"),
]
SUBMISSION_LINES += [
    ("two", "t1,1.5"),
    ("two", "t1,0.2"),
    ("two", "zz,0.3"),
    ("two", ",0.3"),
    ("two", "t2,0.1"),
]
TABLES = {
    "bank_customers": rows(
        "row_no customer_id state annual_income credit_score date_of_birth",
        (1, "A", " QA", 100_000.0, 750.0, "1980-02-30"),
        (2, "B", "qa", 50_000.0, 800.0, None),
        (3, "C", "XA", 90_000.0, 701.0, "1990-01-01"),
        (4, "D", None, None, 600.5, None),
        (5, "A", "ZA", 1.0, 900.0, ""),
        (6, "E", "JB", 10.0, 300.0, None),
        (7, "F", "JB", 30.0, 300.0, None),
        (8, "G", "JB", 20.0, 400.0, None),
        (9, "H", "JB", None, 850.0, None),
    ),
    "bank_products": rows(
        "account_id customer_id product_type status",
        ("1", "A", "checking", "active"),
        ("2", "A", "Savings ", "closed"),
        ("3", "B", "checking", None),
        ("3", "nobody", "boat", "frozen"),
    ),
    "digital_activity": rows(
        "row_no customer_id avg_monthly_logins preferred_channel",
        (1, "A", -1.0, "Mobile"),
    ),
    "train_labels": rows(
        "customer_id adopted_new_product", ("E", 0), ("F", 1), ("G", 0), ("H", 1)
    ),
    "eval_ids": rows("customer_id", *"ABCDU"),
    "campaign_scores": rows(
        "customer_id adoption_probability",
        ("A", 0.9),
        ("B", 0.7),
        ("C", 0.7),
        ("D", 0.5),
        ("U", 0.2),
        ("other", 1.0),
    ),
    "holdout_labels": rows(
        "entity_id task label",
        *[(key, RECOMMEND, int(key in "AC")) for key in "ABCDU"],
        *[(key, DETECT, int(key in ("t1", "t3"))) for key in ("t1", "t2", "t3", "t4")],
        ("b1", "cashflow_shortfall", 1),
    ),
    "fraud_events": rows(
        "transaction_id event_time amount is_fraud",
        ("t1", make_utc_timestamp(1, 0), 5.0, None),
        ("t2", make_utc_timestamp(1, 23), None, 0),
        ("t5", make_utc_timestamp(2, 0), None, None),
    ),
    "submission_files": rows(
        "file_path header_text",
        *[
            (f"{team}/{DETECT}.csv", "transaction_id,fraud_probability")
            for team in ("one", "two")
        ],
        ("two/loan_default.csv", "loan_id"),
    ),
    "submission_lines": rows(
        "line_no file_path line_text",
        *[
            (n, f"{team}/{DETECT}.csv", line)
            for n, (team, line) in enumerate(SUBMISSION_LINES)
        ],
    ),
}

# Job -> (filter predicate, columns to compare, expected rows).
EXPECTED = {
    campaign.campaign_kpis: ("true", "*", [(5, 4, 0.6, 0.7, 0.6, 0.6, 0.5)]),
    campaign.segment_summary: (
        "true",
        "*",
        [
            ("qa", 2, 0.8, 75_000, 775),
            ("xa", 1, 0.7, 90_000, 701),
            (None, 1, 0.5, None, 600.5),
        ],
    ),
    campaign.cohort_comparison: (
        "true",
        "*",
        [(name, 0.6, 80_000, 0.5) for name in ("Top 100", "Top 500", "All Eval")],
    ),
    campaign.product_mix: (
        "mix_rank <= 3",
        "*",
        [(1, "has_checking", 1), (2, "has_savings", 0.5), (3, "has_auto_loan", 0)],
    ),
    campaign.campaign_states: ("true", "*", [(1, "qa"), (2, "xa")]),
    campaign.regional_targeting_list: (
        "true",
        "campaign_rank, customer_id, state, num_products",
        [(1, "A", "qa", 2), (3, "C", "xa", None)],
    ),
    evaluation.campaign_quality_by_state: (
        "state IS NOT NULL",
        "state, auc_roc",
        [("qa", 1), ("xa", None)],
    ),
    evaluation.roc_curve: (
        "true",
        "threshold, fpr, tpr",
        [(math.inf, 0, 0), (0.9, 0, 0.5), (0.7, 1 / 3, 1), (0.2, 1, 1)],
    ),
    evaluation.pr_curve: (
        "true",
        "*",
        [
            (0.9, 1, 1, 1, 0.5),
            (0.7, 3, 2, 2 / 3, 1),
            (0.5, 4, 2, 0.5, 1),
            (0.2, 5, 2, 0.4, 1),
        ],
    ),
    profiling.dataset_summary: (
        "table_name IN ('bank_customers', 'bank_products')",
        "table_name, raw_rows, clean_rows",
        [("bank_customers", 9, 8), ("bank_products", 4, 3)],
    ),
    profiling.value_counts: (
        "true",
        "*",
        [(1, "checking", 2), (2, "Savings ", 1), (3, "boat", 1)],
    ),
    scoring.missing_ids: ("true", "*", [("two", DETECT, "t3"), ("two", DETECT, "t4")]),
    scoring.submission_format_audit: (
        "true",
        "*",
        [("one", DETECT, 4, 0, 0, 0, 0), ("two", DETECT, 5, 1, 1, 1, 1)],
    ),
    scoring.score_fraud: ("true", "*", [("one", 4, 0.7917, 0.5, 0.5)]),
    scoring.score_teams: (
        "task IN ('fraud_detection', 'loan_default')",
        "*",
        [
            ("one", DETECT, "scored", 0, "auc_pr", 0.7917),
            ("one", "loan_default", "missing", 1, "r2", None),
            ("two", DETECT, "invalid", 1, "auc_pr", None),
            ("two", "loan_default", "invalid", 2, "r2", None),
        ],
    ),
    fraud.stream_null_checks: (
        "column_name = 'amount'",
        "day(event_date), row_count, null_count, null_pct, null_check",
        [(1, 2, 1, 0.5, "Pass"), (2, 1, 1, 1, "-- Fail --")],
    ),
    features.feature_screening: (
        "signal_rank IN (1, 2, 3, 38)",
        "*",
        [
            ("annual_income", 3, 1, 20, 10, 10, 20, 30, 1, 1),
            (
                "credit_score",
                4,
                0,
                462.5,
                math.sqrt(206_875 / 3),
                300,
                350,
                850,
                0.625,
                2,
            ),
            ("high_value", 4, 0, 0, 0, 0, 0, 0, 0.5, 3),
            ("total_digital_activity", 0, 4, None, None, None, None, None, None, 38),
        ],
    ),
    audits.bank_data_audit: (
        "failed_rows > 0",
        "*",
        [
            ("bank_customers", "customer_id", "repeated_key", 9, 2, 2 / 9),
            ("bank_customers", "credit_score", "bad_number", 9, 2, 2 / 9),
            ("bank_customers", "date_of_birth", "bad_date", 9, 2, 2 / 9),
            ("bank_products", "account_id", "repeated_key", 4, 2, 0.5),
            ("bank_products", "customer_id", "orphan", 4, 1, 0.25),
            ("bank_products", "product_type", "unknown_value", 4, 1, 0.25),
            ("bank_products", "status", "unknown_value", 4, 1, 0.25),
            ("digital_activity", "avg_monthly_logins", "bad_number", 1, 1, 1),
        ],
    ),
    audits.answer_key_check: (
        "true",
        "*",
        [
            (RECOMMEND, "ok", 5, 2, 0, 0, 0, 0, 0),
            (DETECT, "id mismatch", 4, 2, 0, 1, 3, 1, 2),
            ("cashflow_shortfall", "missing amounts", 1, 1, 1, 0, 1, 0, 0),
            ("loan_default", "no answer key", 0, 0, 0, 0, 0, 0, 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("by_hand"), **TABLES)


@pytest.fixture(scope="module")
def results(spark, folder):
    def run_job(job):
        predicate, columns, _ = EXPECTED[job]
        return (
            job(spark, folder)
            .filter(predicate)
            .selectExpr(*columns.split(", "))
            .collect()
        )

    return map_concurrently(run_job, EXPECTED)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_matches_hand_computed_rows(results, job):
    actual, expected = (
        sorted(map(tuple, records), key=str)
        for records in (results[job].result(), EXPECTED[job][2])
    )
    assert actual == [pytest.approx(row) for row in expected]


def test_threshold_table_matches_hand_computed_rows(spark, tmp_path):
    # Of 100 negatives, one is a false positive at threshold 0.8 and two more at 0.6; the other 97 score 0.1.
    pairs = [
        (0.9, 1),
        (0.8, 0),
        (0.7, 1),
        (0.7, 1),
        (0.6, 0),
        (0.6, 0),
        (0.1, 1),
        *[(0.1, 0)] * 97,
    ]
    write_tables(
        tmp_path,
        eval_ids=rows("customer_id", *[(str(key),) for key in range(len(pairs))]),
        campaign_scores=rows(
            "customer_id adoption_probability",
            *[(str(n), pair[0]) for n, pair in enumerate(pairs)],
        ),
        holdout_labels=rows(
            "entity_id task label",
            *[(str(n), RECOMMEND, pair[1]) for n, pair in enumerate(pairs)],
        ),
    )
    thresholds_df = evaluation.threshold_table(spark, str(tmp_path)).select(
        "fpr", "tpr", "threshold"
    )
    assert sorted(thresholds_df.collect()) == [(0.01, 0.25, 0.8), (0.03, 0.75, 0.6)]


def test_audit_quarantines_invalid_rows_with_rule_violations(
    spark, folder, tmp_path, large_data_plans
):
    assert audits.bank_data_audit(spark, folder, str(tmp_path)).count() == 16
    assert len(read_csv_folder(tmp_path / "bank_data_audit.csv")) == 16
    quarantined = collect_records(
        spark.read.parquet(str(tmp_path / "bank_products_quarantine.parquet"))
    )
    assert {
        row["customer_id"]: [violation["rule"] for violation in row["breaches"]]
        for row in quarantined
    } == {
        "B": ["repeated_key"],
        "nobody": ["repeated_key", "orphan", "unknown_value", "unknown_value"],
    }


def test_empty_tables_pass_audit_and_yield_empty_feature_stats(spark, empty_dir):
    assert [row[3:] for row in audits.bank_data_audit(spark, empty_dir).collect()] == [
        (0, 0, None)
    ] * 16
    assert [
        row[1:4] for row in features.feature_screening(spark, empty_dir).collect()
    ] == [(0, 0, None)] * 38


def test_answer_key_files_are_validated_and_missing_key_blocks_submissions(
    spark, folder, tmp_path
):
    answer_keys_dir = write_files(
        tmp_path / "keys",
        {f"{DETECT}/answer_key.csv": "transaction_id,is_fraud\nt1,0\nt5,0\n"},
    )
    report_df = audits.answer_key_check(
        spark, folder, str(tmp_path), outcomes_dir=answer_keys_dir
    )
    assert [
        row[:2] for row in report_df.collect() if row.status != "no answer key"
    ] == [(DETECT, "one class")]
    blocked_submissions = read_csv_folder(tmp_path / "answer_key_errors.csv")
    assert blocked_submissions == [
        {"team": "two", "task": "loan_default", "message": "no answer key"}
    ]
