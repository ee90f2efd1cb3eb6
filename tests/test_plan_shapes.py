"""Regression tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from leadlight.plans import (
    campaign,
    cleaning,
    evaluation,
    faults,
    features,
    generation,
    sampling,
    scoring,
)
from tests.support import recording_plans, map_concurrently, settings


def walk_plan(plan):
    """Yield a physical plan node and all of its descendants in pre-order."""
    yield plan
    children = plan.children()
    for index in range(children.size()):
        yield from walk_plan(children.apply(index))


def get_physical_plan(df):
    plan = df._jdf.queryExecution().executedPlan()
    return plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan


def find_plan_nodes(df, name_prefix):
    return [
        node
        for node in walk_plan(get_physical_plan(df))
        if node.nodeName().startswith(name_prefix)
    ]


def test_plans_avoid_cross_joins_python_udfs_and_unbounded_global_windows(
    spark, tiny_dir, large_data_plans
):
    jobs = [
        scoring.score_recommendation,
        scoring.missing_ids,
        campaign.ranked_customers,
        campaign.campaign_kpis,
        evaluation.roc_curve,
        evaluation.ranking_metrics_at_k,
        sampling.shuffle_rows,
        faults.inject_messiness,
    ]
    for future in map_concurrently(lambda job: job(spark, tiny_dir), jobs).values():
        df = future.result()
        assert not re.search(
            "CartesianProduct|NestedLoop|EvalPython|InPandas",
            get_physical_plan(df).toString(),
        )
        for window in find_plan_nodes(df, "Window"):
            if window.partitionSpec().isEmpty():
                assert window.logicalLink().get().maxRows().isDefined()


@pytest.mark.parametrize(
    "job",
    [
        cleaning.fill_missing,
        faults.inject_nulls,
        faults.inject_outliers,
        generation.generate_ids,
    ],
)
def test_row_wise_jobs_do_not_shuffle(spark, tiny_dir, job):
    assert not find_plan_nodes(job(spark, tiny_dir), "Exchange")


def test_product_stats_shuffles_each_table_once_after_partial_aggregation(
    spark, tiny_dir, large_data_plans
):
    shuffles = find_plan_nodes(features.product_stats(spark, tiny_dir), "Exchange")
    assert [shuffle.child().nodeName() for shuffle in shuffles] == [
        "HashAggregate",
        "HashAggregate",
    ]


@pytest.mark.parametrize(
    "job",
    [features.product_stats, features.product_type_pivot, features.digital_features],
)
def test_feature_jobs_aggregate_before_joining(spark, tiny_dir, job):
    for aggregate in find_plan_nodes(
        job(spark, tiny_dir), ("HashAggregate", "SortAggregate")
    ):
        assert "Join" not in aggregate.toString()


def test_clean_customers_deduplicates_map_side_and_shuffles_only_output_columns(
    spark, tiny_dir
):
    cleaned_df = cleaning.clean_customers(spark, tiny_dir)
    (shuffle,) = find_plan_nodes(cleaned_df, "Exchange")
    assert shuffle.child().nodeName() == "WindowGroupLimit"
    shuffled_dtypes = [
        (field.name(), field.dataType().simpleString())
        for field in shuffle.schema().fields()
    ]
    assert sorted(shuffled_dtypes) == sorted(cleaned_df.dtypes)


def test_format_audit_shuffles_and_sorts_submission_lines_once(spark, tiny_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        nodes = find_plan_nodes(
            scoring.submission_format_audit(spark, tiny_dir), ("Exchange", "Sort")
        )
    line_node_names = [
        node.nodeName()
        for node in nodes
        if {"team", "entity_id"} <= set(node.schema().fieldNames())
    ]
    assert line_node_names == ["SortMergeJoin", "Sort", "Exchange"]


def test_customer_master_prunes_pii_columns(spark, tiny_dir):
    scans = find_plan_nodes(features.customer_master(spark, tiny_dir), "Scan parquet")
    scanned_columns = {
        name for scan in scans for name in scan.requiredSchema().fieldNames()
    }
    assert "annual_income" in scanned_columns
    assert not scanned_columns & {
        "first_name",
        "last_name",
        "email",
        "phone",
        "city",
        "account_id",
    }


def test_task_filter_is_pushed_down_to_outcomes_scan(spark, tiny_dir):
    scans = find_plan_nodes(
        evaluation.ranking_metrics_at_k(spark, tiny_dir), "Scan parquet"
    )
    assert any(
        "EqualTo(task,product_recommendation)" in scan.metadata().apply("PushedFilters")
        for scan in scans
    )


def test_ranking_scans_customers_once_sorts_once_and_does_not_shuffle_features(
    spark, tiny_dir, large_data_plans
):
    with recording_plans(spark) as nodes:
        ranked_df = campaign.ranked_customers(spark, tiny_dir)
        ranked_df.write.format("noop").save(mode="overwrite")
    assert (
        sum(node.startswith("FileScan") and "bank_customers" in node for node in nodes)
        == 1
    )
    assert sum(node.startswith("Exchange rangepartitioning") for node in nodes) == 1
    shuffled_columns = [
        set(shuffle.schema().fieldNames())
        for shuffle in find_plan_nodes(ranked_df, "Exchange")
    ]
    assert shuffled_columns and not any(
        {"annual_income", "num_products"} <= columns for columns in shuffled_columns
    )


def test_inject_messiness_scans_source_at_most_four_times(spark, small_dir):
    with recording_plans(spark) as nodes:
        faults.inject_messiness(spark, small_dir).write.format("noop").save(
            mode="overwrite"
        )
    assert (
        0
        < sum(
            node.startswith("FileScan") and "bank_customers" in node for node in nodes
        )
        <= 4
    )
