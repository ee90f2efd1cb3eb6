"""Tests that lookup joins match a plain join and mitigate skew from hot keys."""

import re

import pytest
from pyspark.sql.functions import col, count, lit, spark_partition_id, xxhash64

from leadlight.operators.joins import (
    HOT_KEY_ROWS,
    MAX_SUMMARY_BYTES,
    SMALL_INPUT_ROWS,
    join_lookup,
    join_summary,
    prefilter_by_keys,
)
from leadlight.sources.sizes import input_bytes, input_rows
from tests.support import assert_tables_equal, to_pandas, settings, make_df


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skewed_join_matches_plain_join(spark, large_data_plans, how):
    keys = [1] * 50 + [None] * 20 + [99] * 20 + list(range(2, 12))
    fact_df = make_df(
        spark, [(key, "fact") for key in keys], "key int, note string", partitions=5
    )
    lookup_df = make_df(
        spark,
        [(key, f"name {key}") for key in [None, *range(8)]],
        "key long, name string",
    )
    joined_df = join_lookup(fact_df, lookup_df, "key", how)
    assert "BroadcastHashJoin" in get_executed_plan(
        joined_df
    ) and "SortMergeJoin" in get_executed_plan(joined_df)
    assert_tables_equal(
        joined_df.toArrow(), fact_df.join(lookup_df, "key", how).toArrow()
    )


def test_no_rows_are_lost_when_hot_keys_exceed_broadcast_limit(spark, large_data_plans):
    fact_df = spark.range(9000).selectExpr("id % 3000 AS id")
    lookup_df = spark.range(2500).groupBy("id").count()
    joined_df = join_lookup(fact_df, lookup_df, "id")
    assert "Aggregate" not in get_executed_plan(joined_df)
    assert_tables_equal(
        joined_df.toArrow(), fact_df.join(lookup_df, "id", "left").toArrow()
    )


def test_handles_skew_in_highly_compressed_input_with_default_settings(spark, tmp_path):
    spark.range(4_000_000, numPartitions=8).selectExpr("'C7' AS key").write.parquet(
        str(tmp_path / "one key")
    )
    fact_df = spark.read.parquet(str(tmp_path / "one key"))
    assert input_bytes(fact_df) < 100_000 and input_rows(fact_df) == 4_000_000
    customers_df = spark.range(2_000_000).selectExpr("concat('C', id) AS key")

    assert re.search(
        r"BroadcastExchange[^\n]*\n[^\n]*HashAggregate",
        get_executed_plan(prefilter_by_keys(customers_df, fact_df, "key")),
    )
    joined_df = join_lookup(fact_df, customers_df.withColumn("known", lit(True)), "key")
    partition_counts = to_pandas(
        joined_df.groupBy(spark_partition_id()).agg(count("known").alias("rows"))
    ).rows
    assert partition_counts.sum() == 4_000_000 and partition_counts.max() <= 2_000_000


def test_duplicate_hot_key_rows_are_spread_across_partitions(spark, large_data_plans):
    num_rows = 96_000
    fact_df = spark.range(num_rows, numPartitions=32).selectExpr(
        "IF(id % 3 = 0, 0, id) AS id"
    )
    with settings(
        spark, {"spark.sql.shuffle.partitions": "16", HOT_KEY_ROWS[0]: "5000"}
    ):
        joined_df = join_lookup(
            fact_df, spark.range(num_rows).distinct(), "id", "inner"
        )
        partition_counts = to_pandas(joined_df.groupBy(spark_partition_id()).count())[
            "count"
        ]
    assert partition_counts.sum() == num_rows
    assert partition_counts.max() < num_rows / 8


@pytest.mark.parametrize(("groups", "is_broadcast"), [(3, True), (20_000, False)])
def test_summary_is_broadcast_only_when_actual_size_is_within_limit(
    spark, large_data_plans, groups, is_broadcast
):
    fact_df = spark.range(20_000).select(xxhash64(col("id") % groups).alias("key"))
    with settings(spark, {MAX_SUMMARY_BYTES[0]: "20000"}):
        joined_df = join_summary(fact_df, fact_df.groupBy("key").count(), "key")
    assert ("Broadcast" in get_executed_plan(joined_df)) == is_broadcast
    assert joined_df.dropna().count() == 20_000


def test_rejects_unsupported_join_type(spark):
    with pytest.raises(ValueError, match="full"):
        join_lookup(spark.range(1), spark.range(1), "id", "full")


def test_prefilter_applies_only_when_keys_can_be_broadcast(spark):
    df = spark.range(10)
    keys_df = spark.range(3).union(spark.range(3))
    assert prefilter_by_keys(df, keys_df, "id").count() == 3
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1", MAX_SUMMARY_BYTES[0]: "1"}
    ):
        assert prefilter_by_keys(df, keys_df, "id") is df
    with settings(spark, {SMALL_INPUT_ROWS[0]: "3"}):
        assert prefilter_by_keys(df, keys_df, "id") is df
