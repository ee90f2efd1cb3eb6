"""End-to-end tests that generate datasets and run jobs on them, including through the CLI."""

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from leadlight import cli
from leadlight.models.boosting import BoostingSettings
from leadlight.models.forests import ForestSettings
from leadlight.operators.pools import CUSTOMER_POOLS
from leadlight.operators.spec_tables import TableSpec
from leadlight.plans import generation
from leadlight.sources.schemas import SCHEMAS, SHORT_NAMES
from tests.support import (
    assert_count_near,
    to_pandas,
    collect_by_key,
    read_csv_folder,
    stored,
)

NUM_CUSTOMERS = 3_000


def read_output_csv(output_dir, name):
    return pd.DataFrame(read_csv_folder(output_dir / f"{name}.csv"))


@pytest.fixture(scope="module")
def bank(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("invented")
    return output_dir, collect_by_key(
        generation.generate_bank(spark, NUM_CUSTOMERS, str(output_dir)), "table_name"
    )


def test_summary_matches_written_tables(bank):
    output_dir, summary = bank
    customer_ids = set(read_output_csv(output_dir, "customers").customer_id)
    assert len(customer_ids) == NUM_CUSTOMERS
    schemas = {SHORT_NAMES.get(name, name): schema for name, schema in SCHEMAS.items()}
    for name, stats in summary.items():
        table = read_output_csv(output_dir, name)
        schema_columns = schemas.get(name, schemas["train"]).names
        assert list(table.columns) == [
            column for column in schema_columns if column != "row_no"
        ]
        actual_stats = [
            len(table),
            (table == "").sum(axis=0).sum(),
            (~table.customer_id.isin(customer_ids)).sum(),
        ]
        assert list(stats.values())[1:] == actual_stats


def test_bank_has_expected_row_counts_and_fault_rates(bank):
    output_dir, summary = bank
    num_accounts = read_output_csv(output_dir, "products").account_id.nunique()
    row_counts = {
        "customers": 3030,
        "products": num_accounts * 101 // 100,
        "digital_activity": 3030,
    }
    row_counts |= {"train": 2100, "eval": 900, "answer_key": 900}
    assert {name: row["row_count"] for name, row in summary.items()} == row_counts
    for name, null_rate, orphan_rate in [
        ("customers", 0.12, 0),
        ("products", 0.1, 0.005),
        ("digital_activity", 0.1, 0.005),
    ]:
        assert_count_near(summary[name]["null_cells"], row_counts[name] * null_rate)
        assert_count_near(summary[name]["orphan_rows"], row_counts[name] * orphan_rate)
    assert_count_near(
        read_output_csv(output_dir, "customers").city.str.fullmatch(" .+ ").sum(),
        NUM_CUSTOMERS * 0.05,
    )
    assert not set(read_output_csv(output_dir, "train").customer_id) & set(
        read_output_csv(output_dir, "eval").customer_id
    )


def test_forest_outperforms_logistic_regression_on_clean_features(bank):
    benchmark = read_output_csv(bank[0], "benchmark").set_index("model").astype(float)
    assert (
        0.6
        < benchmark.auc_roc["Logistic Regression"]
        < benchmark.auc_roc["Random Forest (n=100)"]
    )
    assert_count_near(
        benchmark.positive_rate.iloc[0] * NUM_CUSTOMERS, 0.362 * NUM_CUSTOMERS
    )


def test_generation_is_deterministic_across_spark_configs(
    spark, bank, tmp_path, large_data_plans
):
    generation.generate_bank(
        spark, NUM_CUSTOMERS, str(tmp_path), forest=ForestSettings(trees=1)
    )
    for name in ("customers", "products", "digital_activity"):
        assert read_output_csv(tmp_path, name).equals(read_output_csv(bank[0], name))
    for name in ("train", "eval", "answer_key"):
        assert sorted(read_output_csv(tmp_path, name).to_numpy().tolist()) == sorted(
            read_output_csv(bank[0], name).to_numpy().tolist()
        )


def test_baseline_and_rank_commands_run_on_generated_bank(bank, tmp_path, capsys):
    data_dir = bank[0]
    cli.main(["baseline", str(data_dir), str(data_dir)])
    metrics = read_output_csv(data_dir, "metrics").set_index("split").astype(float)
    assert metrics.customers.to_dict() == {"train": 2100, "eval": 900}
    assert metrics.auc_roc.min() > 0.6

    cli.main(
        ["--show", "3", "rank", str(data_dir), str(tmp_path), "--as-of", "2030-06-01"]
    )
    scores = read_output_csv(tmp_path, "submission").adoption_probability.astype(float)
    assert len(scores) == 900
    assert scores.is_monotonic_decreasing
    assert stored(tmp_path, "ranked_customers").shape == (900, 44)
    assert "state_adopt_rate" in capsys.readouterr().out


def test_bank_too_small_to_train_on_is_written_using_custom_pools(spark, tmp_path):
    pool_rows = [(pool, 0, f"from {pool}") for pool in CUSTOMER_POOLS.values()]
    pools_df = spark.createDataFrame(pool_rows, ["pool", "pool_index", "pool_value"])
    summary = collect_by_key(
        generation.generate_bank(spark, 2, str(tmp_path), pools=pools_df), "table_name"
    )
    row_counts = {
        "customers": 2,
        "digital_activity": 2,
        "train": 1,
        "eval": 1,
        "answer_key": 1,
    }
    assert {
        name: len(read_output_csv(tmp_path, name)) for name in row_counts
    } == row_counts
    assert {name: summary[name]["row_count"] for name in row_counts} == row_counts
    assert list(read_output_csv(tmp_path, "benchmark").auc_roc) == ["", ""]
    for name, pool in CUSTOMER_POOLS.items():
        assert set(
            read_output_csv(tmp_path, "customers")[name].str.strip().str.lower()
        ) - {""} == {f"from {pool}"}


def test_cli_reports_missing_input_tables(spark, tmp_path):
    with pytest.raises(
        SystemExit, match="missing input tables.*bank_customers.*eval_ids"
    ):
        cli.main(["rank", str(tmp_path), str(tmp_path / "out")])


def test_cli_runs_job_by_name(spark, tiny_dir, tmp_path):
    cli.main(["run", "cleaning.orphan_report", tiny_dir, str(tmp_path)])
    assert len(stored(tmp_path, "orphan_report")) == 2
    assert (tmp_path / "bank_products_orphans.parquet").is_dir()
    with pytest.raises(SystemExit, match="no job"):
        cli.main(["run", "cleaning.nonsense", tiny_dir, str(tmp_path)])


def test_cli_prints_help(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "stream-leaderboard" in capsys.readouterr().out


def test_generates_multiclass_table_from_json_spec(spark, tmp_path):
    spec = {
        "rows": 2000,
        "weights": [0.6, 0.3, 0.1],
        "class_names": ["legit", "suspect", "fraud"],
        "identity": {"shopper": "name"},
        "numeric": {"basket": [1, 20], "age": [18, 90]},
        "categorical": {"store": "city"},
        "category_count": 5,
        "output_dir": str(tmp_path),
    }
    (tmp_path / "spec.json").write_text(json.dumps(spec))
    cli.main(["generate-table", str(tmp_path / "spec.json")])
    table = read_output_csv(tmp_path, "events")
    assert list(table.columns) == [
        "row_id",
        "basket",
        "age",
        "store",
        "shopper",
        "event_label",
    ]
    assert 1 < table.store.nunique() <= 5
    assert_count_near((table.event_label == "suspect").sum(), 600)
    checks = (
        read_output_csv(tmp_path, "events_profile")
        .set_index("column_name")
        .distinct_check
    )
    assert (checks["shopper"], checks["store"]) == ("-- Fail --", "Pass")


def test_spec_supports_custom_generator_and_model_report(spark, tmp_path):
    spec = TableSpec(
        rows=1500,
        identity={"device": lambda rng: F.hex(rng.bits())},
        numeric={"x1": (0, 100), "x0": (0, 100)},
        missing_share=0.2,
        output_dir=str(tmp_path),
        model_report=True,
    )
    assert (
        to_pandas(generation.generate_table(spark, spec, BoostingSettings(trees=3)))
        .device.dropna()
        .is_unique
    )
    assert (
        read_output_csv(tmp_path, "events_dataset_summary").numeric_features[0]
        == "x1, x0"
    )
    assert (
        read_output_csv(tmp_path, "events_auc_per_split").auc_roc.astype(float).min()
        > 0.7
    )


@pytest.mark.parametrize(
    "fields",
    [
        {"identity": {"a": "nonsense"}},
        {"numeric": {"label": (0, 2)}},
        {"weights": (1, 1, 1), "model_report": True},
    ],
)
def test_rejects_invalid_spec(fields):
    with pytest.raises(ValueError):
        TableSpec(rows=1, **fields)
