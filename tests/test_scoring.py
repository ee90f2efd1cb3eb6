"""End-to-end tests for scoring submission directories on disk."""

from pathlib import Path

import pytest

from leadlight.operators import standings
from leadlight.plans import scoring, scoring_sql
from tests import brute_force
from tests.support import (
    assert_tables_equal,
    to_pandas,
    collect_by_key,
    read_csv_folder,
    run_sql,
    settings,
    stored,
    make_df,
    write_files,
    write_tables,
)

CASHFLOW_HEADER = "business_id,predicted_shortfall_amount,predicted_shortfall_flag\n"
ANSWER_KEYS = {
    "product_recommendation/answer_key.csv": "customer_id,adopted_new_product\na,1\nb,0\nc,1\nd,0\ne,1\nf,0\nf,0\n",
    "cashflow_shortfall/answer_key.csv": (
        "business_id,cashflow_shortfall_amount,shortfall_flag\nw,10,0\nx,20,0\ny,30,1\nz,40,1\n"
    ),
}
# Synthetic test data; the last three teams' files are intentionally malformed.
SUBMISSIONS = {
    "alpha/product_recommendation.csv": "customer_id,adoption_probability\na,.9\nb,.9\nc,.7\nd,.5\ne,.3\nf,.1\n",
    "alpha/cashflow_shortfall.csv": CASHFLOW_HEADER
    + "w,12,0\nx,18,0.9\ny,33,1\nz,39,0\n",
    "beta [é]+%/cashflow_shortfall.csv": (
        "predicted_shortfall_flag,business_id,predicted_shortfall_amount\r\n0,w,12\r\n\r\n0,x,18\r\n1,y,33\r\n1,z,39"
    ),
    ".hidden/cashflow_shortfall.csv": CASHFLOW_HEADER,
    "gamma/product_recommendation.csv": "customer_id,adoption_probability\na,NA\nb,1\nc,1\nd,1\ne,1\n",
    "garbled/cashflow_shortfall.csv": '"\x00\x01,,"\n\x02"',
    "garbled/loan_default.csv": "",
    "overflow/cashflow_shortfall.csv": CASHFLOW_HEADER
    + "w,1e308,0\nx,-1e308,0\ny,1e308,1\nz,1,1\n",
}


def test_leaderboard_from_directory_matches_hand_computed_results(spark, tmp_path):
    uploads_dir = write_files(tmp_path / "uploads", SUBMISSIONS)
    keys_dir = write_files(tmp_path / "keys", ANSWER_KEYS)
    Path(uploads_dir, "delta").mkdir()
    leaderboard = collect_by_key(
        scoring.leaderboard(spark, uploads_dir, str(tmp_path / "out"), keys_dir), "team"
    )

    expected_order = ["beta [é]+%", "alpha", "overflow", "delta", "gamma", "garbled"]
    assert [leaderboard[team]["leaderboard_rank"] for team in expected_order] == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]
    assert [leaderboard[team]["composite"] for team in expected_order] == [
        0.964,
        0.7876,
        float("-inf"),
        None,
        None,
        None,
    ]
    alpha_metrics = {
        "pr_auc_roc": 0.6111,
        "pr_prec_100": 0.5,
        "pr_map_1000": 0.7556,
        "fd_f1": None,
    }
    alpha_metrics |= {
        "cf_rmse": 2.12,
        "cf_mae": 2.0,
        "cf_r2": 0.964,
        "cf_auc_roc": 0.75,
        "cf_f1": 0.6667,
    }
    assert {name: leaderboard["alpha"][name] for name in alpha_metrics} == alpha_metrics

    assert [
        row["team"] for row in read_csv_folder(tmp_path / "out" / "leaderboard.csv")
    ] == expected_order
    errors = [
        tuple(row.values())
        for row in read_csv_folder(tmp_path / "out" / "submission_errors.csv")
    ]
    assert errors == sorted(errors)
    assert [
        message
        for *submission, message in errors
        if submission == ["gamma", "product_recommendation"]
    ] == [
        "1 IDs in answer key not found in submission",
        "1 NaN values in 'adoption_probability'",
    ]
    assert [message for team, _, message in errors if team == "delta"] == [
        "no submission file found"
    ] * 4
    assert ("garbled", "loan_default", "missing column 'loan_id'") in errors


def test_directory_scan_with_multiple_file_splits_matches_table_input(
    spark, small_dir, tmp_path
):
    lines = (
        stored(small_dir, "submission_lines")
        .sort_values("line_no")
        .groupby("file_path")
        .line_text.agg(list)
    )
    listing = stored(small_dir, "submission_files").dropna()
    write_files(
        tmp_path,
        {
            path: "\n".join([header, *lines.get(path, [])])
            for path, header in listing.to_numpy()
        },
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        scanned = scoring.submission_scan(spark, str(tmp_path)).toArrow()
    assert len(set(scanned["line_no"].to_pylist())) == scanned.num_rows
    expected = run_sql(small_dir, scoring_sql.SUBMISSION_SCAN)
    assert_tables_equal(
        scanned.drop_columns("line_no"), expected.drop_columns("line_no")
    )


def test_special_team_names_and_tab_lines_score_the_same_from_directory_and_tables(
    spark, tmp_path
):
    header = "customer_id,adoption_probability"
    valid_lines = ["a,0.9", " ", "b,0.1"]
    teams = {
        "Team: [1]": valid_lines,
        "_a*b{c}": valid_lines,
        "tabs": [*valid_lines, "\t"],
        "header twice": [*valid_lines, header],
    }
    uploads = {
        f"{team}/product_recommendation.csv": lines for team, lines in teams.items()
    }
    numbered_lines = enumerate(
        (path, line) for path, lines in uploads.items() for line in lines
    )
    tables_dir = write_tables(
        tmp_path / "tables",
        submission_files=[
            {"file_path": path, "header_text": header} for path in uploads
        ],
        submission_lines=[
            {"line_no": line_no, "file_path": path, "line_text": line}
            for line_no, (path, line) in numbered_lines
        ],
        holdout_labels=[
            {
                "entity_id": key,
                "task": "product_recommendation",
                "label": int(key == "a"),
            }
            for key in "ab"
        ],
    )
    uploads_dir = write_files(
        tmp_path / "tree",
        {path: "\n".join([header, *lines]) for path, lines in uploads.items()},
    )
    leaderboards = [
        scoring.leaderboard(spark, data_dir, f"{data_dir}-out", tables_dir)
        for data_dir in (uploads_dir, tables_dir)
    ]
    assert_tables_equal(*[leaderboard.toArrow() for leaderboard in leaderboards])
    composites = {
        team: row["composite"]
        for team, row in collect_by_key(leaderboards[0], "team").items()
    }
    assert composites == {
        "Team: [1]": 1.0,
        "_a*b{c}": 1.0,
        "tabs": None,
        "header twice": None,
    }
    directory_errors, table_errors = (
        read_csv_folder(f"{data_dir}-out/submission_errors.csv")
        for data_dir in (uploads_dir, tables_dir)
    )
    assert directory_errors == table_errors


def test_missing_answer_key_and_unreadable_file_fail_only_affected_submissions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("leadlight.sources.files._MAX_HEADER_BYTES", 100)
    uploads = {
        name: text for name, text in SUBMISSIONS.items() if name.startswith("alpha/")
    }
    uploads["alpha/fraud_detection.csv"] = "transaction_id,fraud_probability\nt,1"
    uploads["big/cashflow_shortfall.csv"] = "x" * 200
    uploads = write_files(tmp_path / "uploads", uploads)
    keys_dir = write_files(tmp_path / "keys", ANSWER_KEYS)
    errors_df = scoring.submission_errors(spark, uploads, outcomes_dir=keys_dir).where(
        "message != 'no submission file found'"
    )
    assert sorted(errors_df.collect()) == [
        ("alpha", "fraud_detection", "no answer key"),
        *[
            ("big", "cashflow_shortfall", f"missing column '{name}'")
            for name in CASHFLOW_HEADER.strip().split(",")
        ],
    ]


def test_leaderboard_raises_on_unparseable_answer_key_labels(spark, tmp_path):
    keys_dir = write_files(
        tmp_path / "keys",
        {"answer_key.csv": "customer_id,adopted_new_product\na,1\nb,yes\nc,\nd,0\n"},
    )
    with pytest.raises(ValueError, match="^2 rows of .*answer_key.csv"):
        scoring.leaderboard(
            spark, write_files(tmp_path / "uploads", SUBMISSIONS), outcomes_dir=keys_dir
        )


def test_leaderboard_raises_without_team_directories(spark, tmp_path):
    uploads_dir = write_files(
        tmp_path / "uploads", {".hidden/loan_default.csv": "", "readme.txt": ""}
    )
    with pytest.raises(ValueError, match="no team folders"):
        scoring.leaderboard(
            spark, uploads_dir, outcomes_dir=write_files(tmp_path / "keys", ANSWER_KEYS)
        )


def test_composite_score_uses_decimal_half_even_rounding(spark):
    metrics_by_team = {
        "down": [0.1001, 0.1],
        "up": [0.1001, 0.1002],
        "negative": [-0.0003, -0.0002, None],
    }
    rows = [
        (team, [], value)
        for team, metrics in metrics_by_team.items()
        for value in metrics
    ]
    ranked_df = standings.rank_teams(
        make_df(spark, rows, "team string, errors array<string>, primary_value double")
    )
    assert sorted(ranked_df.collect()) == [
        (1, "up", 0.1002, 2),
        (2, "down", 0.1, 2),
        (3, "negative", -0.0002, 3),
    ]


def test_approx_auc_is_close_to_exact_auc(spark, small_dir):
    aligned = run_sql(small_dir, scoring_sql.ALIGNED_PREDICTIONS).to_pandas()
    submissions = aligned[
        aligned.task.isin(["product_recommendation", "fraud_detection"])
    ].groupby(["team", "task"])
    approx_auc = (
        to_pandas(scoring.approx_auc_roc(spark, small_dir))
        .set_index(["team", "task"])
        .approx_auc
    )
    exact_auc = {
        key: brute_force.auc_roc(rows.prediction, rows.label)
        for key, rows in submissions
    }
    assert approx_auc.to_dict() == pytest.approx(exact_auc, abs=0.002)


@pytest.mark.parametrize("hot_key_rows", ["1", "4", "100"])
def test_format_audit_counts_are_independent_of_hot_key_threshold(
    spark, tmp_path, large_data_plans, hot_key_rows
):
    # Synthetic test data that intentionally includes null, duplicate and extra IDs and unparseable values.
    team_lines = {
        "one": [
            "a,0.5",
            "a,1.5",
            "a,-1",
            "b,oops",
            "x,0.1",
            "x,",
            "y,0.2",
            ",2",
            "NA,0.3",
            ",",
            '"",0',
        ],
        "two": ["a,1", "A,0", "b,0.4", "b,0.4", "x,7"],
        "idle": [],
    }
    paths = {team: f"{team}/fraud_detection.csv" for team in team_lines}
    header = "transaction_id,fraud_probability"
    lines = [(paths[team], text) for team in team_lines for text in team_lines[team]]
    holdout_keys = [
        ("a", "fraud_detection"),
        ("b", "fraud_detection"),
        ("y", "loan_default"),
    ]
    data_dir = write_tables(
        tmp_path,
        submission_files=[
            {"file_path": path, "header_text": header} for path in paths.values()
        ],
        submission_lines=[
            {"line_no": n, "file_path": path, "line_text": text}
            for n, (path, text) in enumerate(lines)
        ],
        holdout_labels=[
            {"entity_id": entity_id, "task": task, "label": 1}
            for entity_id, task in holdout_keys
        ],
    )
    with settings(spark, {"spark.leadlight.join.hotKeyRows": hot_key_rows}):
        audit = scoring.submission_format_audit(spark, data_dir).drop("task").collect()
    assert sorted(audit) == [
        ("idle", 0, 0, 0, 0, 0),
        ("one", 11, 4, 2, 2, 3),
        ("two", 5, 0, 2, 1, 1),
    ]
