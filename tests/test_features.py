"""Tests for cleaning and per-customer features, using a bank dataset small enough to verify by hand."""

import datetime as dt

import pytest

from leadlight.operators import cleaning, profiling
from leadlight.plans import features
from leadlight.plans.profiling import approx_column_profile
from tests.support import collect_by_key, stored, make_df, write_tables


@pytest.fixture(scope="module")
def bank_dir(tmp_path_factory):
    def make_account(
        account_id, customer_id, product_type, balance, status, open_date=None
    ):
        columns = (
            "account_id",
            "customer_id",
            "product_type",
            "balance",
            "status",
            "open_date",
        )
        return dict(
            zip(
                columns,
                (account_id, customer_id, product_type, balance, status, open_date),
            )
        )

    c1_dates = {"date_of_birth": "1986-01-01", "account_open_date": "2025-12-31"}
    return write_tables(
        tmp_path_factory.mktemp("bank"),
        bank_customers=[
            {
                "row_no": 9,
                "customer_id": "C2",
                "annual_income": 99_000,
                "credit_score": 800,
                "state": "ZA",
            },
            {
                "row_no": 1,
                "customer_id": "C1",
                "annual_income": 90_000,
                "credit_score": 720,
                "state": " QA",
                **c1_dates,
            },
            {"row_no": 2, "customer_id": "C2", "annual_income": 50_000, "state": "qa"},
            {
                "row_no": 3,
                "customer_id": "C3",
                "annual_income": 80_000,
                "credit_score": 700,
            },
        ],
        bank_products=[
            *[make_account("A1", "C1", " Checking", 100, "ACTIVE", "2025-12-01")] * 2,
            make_account("A2", "C1", "gold.plus", 400, "closed", "2025-13-01"),
            make_account("A3", "C2", None, None, None),
            make_account("A4", "ORPHAN-1", "mortgage", 9, "active"),
            make_account("A5", "ORPHAN-1", "silver", 9, "active"),
        ],
        digital_activity=[
            {
                "row_no": 1,
                "customer_id": "C1",
                "avg_monthly_logins": 3,
                "mobile_app_sessions_30d": 1,
            },
            {"row_no": 2, "customer_id": "C2", "preferred_channel": "Mobile "},
            {"row_no": 3, "customer_id": "C2", "preferred_channel": "branch"},
        ],
        train_labels=[
            {"customer_id": customer_id, "adopted_new_product": label}
            for customer_id, label in (("C1", 1), ("C2", 0))
        ],
        eval_ids=[{"customer_id": "C2"}, {"customer_id": "nobody"}],
    )


def collect_columns(df, columns):
    rows_by_customer = collect_by_key(df, "customer_id")
    return {
        column: [
            rows_by_customer[customer_id][column]
            for customer_id in sorted(rows_by_customer)
        ]
        for column in columns
    }


def test_customer_master_matches_hand_computed_values(spark, bank_dir):
    expected = {
        "credit_score": [720, None, 700],
        "age": [40.0, None, None],
        "age_bucket": ["26-40", None, None],
        "num_products": [3, 1, None],
        "total_balance": [600, 0, None],
        "std_balance": [pytest.approx(173.2051, abs=1e-4), None, None],
        "days_since_last_product": [31, None, None],
        "num_active": [2, None, None],
        "cnt_checking": [2, None, None],
        "cnt_mortgage": [0, 0, None],
        "has_checking": [1, 0, None],
        "product_diversity": [2, 0, None],
        "closed_ratio": [pytest.approx(1 / 3), 1, None],
        "mobile_ratio": [0.25, None, None],
        "channel_encoded": [-1, 3, None],
        "income_per_product": [30_000, 50_000, None],
        "products_per_tenure": [30, None, None],
        "high_value": [1, 0, 0],
        "state_adopt_rate": [0.5, 0.5, None],
    }
    master_df = features.customer_master(spark, bank_dir)
    assert len(master_df.columns) == 42
    assert collect_columns(master_df, expected) == expected


def test_as_of_date_is_configurable(spark, bank_dir):
    master_df = features.customer_master(spark, bank_dir, as_of=dt.date(2026, 1, 2))
    assert collect_columns(master_df, ["age_bucket", "days_since_last_product"]) == {
        "age_bucket": ["41-60", None, None],
        "days_since_last_product": [32, None, None],
    }


def test_pivot_optionally_includes_other_product_types_of_known_customers(
    spark, bank_dir
):
    pivot_df = features.product_type_pivot(spark, bank_dir, other_types=True)
    assert collect_columns(pivot_df, ["cnt_gold.plus"]) == {"cnt_gold.plus": [1, None]}
    assert "cnt_silver" not in pivot_df.columns


def test_customer_in_both_splits_gets_one_row_per_split(spark, bank_dir):
    labelled_df = features.attach_labels(spark, bank_dir)
    actual_df = labelled_df.select(
        "split", "customer_id", "adopted_new_product", "channel_encoded"
    )
    assert sorted(actual_df.collect()) == [
        ("eval", "C2", None, 0),
        ("train", "C1", 1, 1),
        ("train", "C2", 0, 0),
    ]


def test_deduplicate_without_order_column_keeps_one_intact_row_per_key(spark):
    df = make_df(
        spark,
        [("k", 2, "a"), ("k", 1, "z"), (None, None, None)],
        "key string, n int, note string",
    )
    assert cleaning.deduplicate_by_key(df, "key").orderBy("key").collect() == [
        (None, None, None),
        ("k", 1, "z"),
    ]


def test_deduplicate_keeps_rows_intact_with_nulls_in_key_order_and_value_columns(
    spark, both_plans
):
    schema = "place long, key string, `a.note` string"
    rows = [
        (2, "k", "fuller"),
        (1, "k", None),
        (None, "k", "unplaced"),
        (4, None, "late"),
        (3, None, "early"),
    ]
    rows += [
        (None, "never placed", "lost"),
        (5, "K", "twice"),
        (5, "K", "twice"),
        (6, "", ""),
    ]
    deduped_df = cleaning.deduplicate_by_key(
        make_df(spark, rows, schema), "key", "place"
    )
    assert deduped_df.columns == ["key", "place", "a.note"]
    assert deduped_df.orderBy("key").collect() == [
        (None, 3, "early"),
        ("", 6, ""),
        ("K", 5, "twice"),
        ("k", 1, None),
        ("never placed", None, None),
    ]
    assert cleaning.deduplicate_by_key(
        make_df(spark, [], schema), "key", "place"
    ).isEmpty()


def test_columns_can_be_selected_renamed_dropped_and_prefixed(spark):
    df = make_df(spark, [(1, 2, 3)], "`0` int, `a.b` int, target int")
    assert cleaning.select_existing(df, ["target", "absent", "a.b"]).columns == [
        "target",
        "a.b",
    ]
    assert cleaning.rename_columns(
        df, {"a.b": "1"}, ["target"], prefix="x"
    ).columns == ["x0", "x1"]


def test_profile_checks_pass_at_exactly_50_percent(spark):
    rows = [("", 0.0, 1), ("NA", -0.0, 2), (None, None, 3), (None, 0.0, None)]
    profile_df = profiling.profile_columns(
        make_df(spark, rows, "`a b` string, zero double, id int")
    )
    checks_df = profile_df.select(
        "column_name", "null_pct", "distinct_pct", "null_check", "distinct_check"
    )
    assert sorted(checks_df.collect()) == [
        ("a b", 0.5, 0.5, "Pass", "Pass"),
        ("id", 0.25, 0.75, "Pass", "-- Fail --"),
        ("zero", 0.25, 0.25, "Pass", "Pass"),
    ]


@pytest.mark.parametrize("input_dir", ["medium_dir", "awkward_dir", "empty_dir"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, input_dir):
    data_dir = request.getfixturevalue(input_dir)
    profile_rows = approx_column_profile(spark, data_dir).collect()
    tables = {
        name: stored(data_dir, name)
        for name in {row.table_name for row in profile_rows}
    }
    assert len(profile_rows) == 25
    for row in profile_rows:
        values = tables[row.table_name][row.column_name]
        assert (row.row_count, row.null_count) == (len(values), values.isna().sum())
        assert row.approx_distinct == pytest.approx(values.nunique(), rel=0.03)
        assert row.approx_distinct <= values.count()
        assert (row.distinct_check == "Pass") == (
            row.approx_distinct * 2 <= row.row_count
        )
