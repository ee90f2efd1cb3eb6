"""Tests for the campaign jobs' file inputs, outputs and parameters."""

import numpy as np
import pytest

from leadlight.operators.campaign import Targeting
from leadlight.plans import campaign, campaign_sql
from leadlight.sources.schemas import SCHEMAS, SHORT_NAMES
from tests.support import (
    assert_tables_equal,
    to_pandas,
    read_csv_folder,
    collect_records,
    run_sql,
    stored,
)


def test_export_is_sorted_by_rank_across_part_files(
    spark, small_dir, tmp_path, large_data_plans
):
    ranked_rows = (
        campaign.submission_export(spark, small_dir, str(tmp_path))
        .orderBy("campaign_rank")
        .collect()
    )
    assert len(list((tmp_path / "submission.csv").glob("part-*"))) > 1
    csv_rows = read_csv_folder(tmp_path / "submission.csv")
    assert list(csv_rows[0]) == ["customer_id", "adoption_probability"]
    parsed_rows = [
        (customer_id, float(score) if score else None)
        for customer_id, score in map(dict.values, csv_rows)
    ]
    assert parsed_rows == [row[1:] for row in ranked_rows]


def test_csv_inputs_without_row_numbers_match_parquet_ranking(
    spark, tiny_dir, tmp_path
):
    for name in [*SHORT_NAMES, "digital_activity"]:
        table = stored(tiny_dir, name)
        if "row_no" in SCHEMAS[name].names:
            table = table.sort_values("row_no").drop(columns="row_no")
        table[table.columns[::-1]].to_csv(
            tmp_path / f"{SHORT_NAMES.get(name, name)}.csv", index=False
        )
    ranked_df = campaign.ranked_customers(spark, str(tmp_path))
    assert_tables_equal(
        ranked_df.toArrow(), run_sql(tiny_dir, campaign_sql.RANKED_CUSTOMERS)
    )


def test_top_customers_selects_requested_columns_and_ignores_unknown_ones(
    spark, awkward_dir
):
    columns = ["campaign_rank", "cnt_investment", "cnt_checking", "state_adopt_rate"]
    preview_df = campaign.top_customers(spark, awkward_dir, 7, ["shoe_size", *columns])
    expected_sql = f"SELECT {', '.join(columns)} FROM ({campaign_sql.RANKED_CUSTOMERS}) WHERE campaign_rank <= 7"
    assert_tables_equal(preview_df.toArrow(), run_sql(awkward_dir, expected_sql))


def test_report_applies_targeting_criteria_consistently(spark, small_dir, tmp_path):
    criteria = Targeting(min_score=0.3, states=[" QA", "xa"], size=40)
    report_df = campaign.campaign_report(spark, small_dir, str(tmp_path), criteria)
    ranked_pdf = run_sql(small_dir, campaign_sql.RANKED_CUSTOMERS).to_pandas()
    expected_ranks = sorted(
        ranked_pdf.campaign_rank[
            (ranked_pdf.adoption_probability >= 0.3)
            & ranked_pdf.state.isin(["qa", "xa"])
        ]
    )[:40]
    assert [
        int(row["campaign_rank"])
        for row in read_csv_folder(tmp_path / "campaign_filter.csv")
    ] == expected_ranks
    assert report_df.where("column_name = 'filtered_count'").first().figure == 40
    assert (
        sum(
            int(row["customers"])
            for row in read_csv_folder(tmp_path / "segment_summary.csv")
        )
        == 40
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_report_contains_all_metrics_from_individual_jobs(request, spark, tables):
    section_queries = {
        "campaign_kpis": (campaign_sql.CAMPAIGN_KPIS, "1", None),
        "top_customers": (campaign_sql.TOP_CUSTOMERS, "campaign_rank", "customer_id"),
        "campaign_filter": (
            campaign_sql.TARGETING_LIST,
            "campaign_rank",
            "customer_id",
        ),
        "campaign_states": (campaign_sql.CAMPAIGN_STATES, "sort_position", "state"),
        "segment_summary": (
            campaign_sql.SEGMENT_SUMMARY,
            "round(avg_probability, 12) DESC, state",
            "state",
        ),
        "cohort_comparison": (
            campaign_sql.COHORT_COMPARISON,
            "segment = 'All Eval', segment",
            "segment",
        ),
        "product_mix": (campaign_sql.PRODUCT_MIX, "mix_rank", "product_flag"),
    }
    data_dir = request.getfixturevalue(tables)
    expected = {
        (section, position, row.get(key_col), name): value
        for section, (sql, order_by, key_col) in section_queries.items()
        for position, row in enumerate(
            run_sql(data_dir, f"FROM ({sql}) ORDER BY {order_by}").to_pylist(), 1
        )
        for name, value in row.items()
        if name not in (key_col, "state")
    }
    actual = [
        tuple(row.values())
        for row in collect_records(campaign.campaign_report(spark, data_dir))
    ]
    assert len(actual) == len(expected)
    assert {row[:-1]: row[-1] for row in actual} == pytest.approx(expected)


def test_report_from_saved_ranking_accepts_custom_criteria(spark, tiny_dir, tmp_path):
    campaign.write_ranking(spark, tiny_dir, str(tmp_path / "ranking"))
    high_value_criteria = Targeting(min_score=0.1, high_value_only=True, size=3)
    campaign.report_on_ranking(
        spark, str(tmp_path / "ranking"), str(tmp_path), high_value_criteria
    )
    assert [
        row["high_value"] for row in read_csv_folder(tmp_path / "campaign_filter.csv")
    ] == ["1"] * 3
    assert len(read_csv_folder(tmp_path / "top_customers.csv")) == 100


def test_approx_score_cutoffs_are_within_rank_error_bound(spark, medium_dir):
    scores = np.sort(
        run_sql(medium_dir, campaign_sql.RANKED_SCORES)
        .to_pandas()
        .adoption_probability.dropna()
    )
    cutoffs_pdf = to_pandas(campaign.approx_score_cutoffs(spark, medium_dir))
    assert list(cutoffs_pdf.score_percentile) == [50, 75, 90, 95, 99]
    for percentile, row_count, cutoff in cutoffs_pdf.to_numpy():
        ranks = np.flatnonzero(scores == cutoff) + 1
        assert row_count == len(scores)
        assert (
            np.abs(ranks - row_count * percentile / 100).min() <= row_count / 1000 + 1
        )


def test_approx_score_cutoffs_are_null_for_empty_input(spark, empty_dir):
    assert {
        row[1:] for row in campaign.approx_score_cutoffs(spark, empty_dir).collect()
    } == {(0, None)}
