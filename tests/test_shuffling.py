"""Test that randomly ordering a keyless table shuffles most rows once and matches assigning row keys, then sorting."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from leadlight.functions.draws import Draws
from leadlight.operators.sampling import ROW_KEY_COL, shuffle_rows, with_row_key
from leadlight.plans import sampling
from leadlight.sources.tables import read_table
from tests.support import recording_plans, measure_shuffle_bytes, make_df

SHUFFLE_DRAWS = Draws(ROW_KEY_COL, 7)
SCHEMA = "`a.name` string, note string, balance double"
EDGE_CASE_ROWS = [
    *[(None, None, None)] * 3,
    *[("a", None, float("nan"))] * 2,
    (None, "a", float("nan")),
    ("", "", 0.0),
    ("", "", -0.0),
    ("alone", "", -0.0),
    *[(f"n{i % 150}", "often", 1.5) for i in range(400)],
]
SKEWED_ROWS = [("flood", None, 2.0)] * 25_001


@pytest.mark.parametrize(
    "rows",
    [[], EDGE_CASE_ROWS, SKEWED_ROWS, EDGE_CASE_ROWS + SKEWED_ROWS],
    ids=["empty", "odd", "flood", "both"],
)
def test_shuffle_rows_orders_by_keyed_random_value(spark, both_plans, rows):
    df = make_df(spark, rows, SCHEMA)
    expected = (
        with_row_key(df)
        .orderBy(SHUFFLE_DRAWS.uniform(), ROW_KEY_COL)
        .drop(ROW_KEY_COL)
        .collect()
    )
    shuffled_df = shuffle_rows(with_row_key(df, SHUFFLE_DRAWS), SHUFFLE_DRAWS).drop(
        ROW_KEY_COL
    )
    assert shuffled_df.dtypes == [("shuffle_position", "bigint"), *df.dtypes]
    actual = [repr(tuple(row)) for row in sorted(shuffled_df.collect())]
    assert actual == [
        repr((position, *row)) for position, row in enumerate(expected, 1)
    ]


def test_heavily_duplicated_rows_are_counted_map_side_and_spread_across_tasks(
    spark, large_data_plans
):
    keyed_df = with_row_key(
        make_df(spark, EDGE_CASE_ROWS + SKEWED_ROWS, SCHEMA), SHUFFLE_DRAWS
    )
    with recording_plans(spark) as nodes:
        rows_per_task = Counter(
            row.task
            for row in keyed_df.withColumn("task", spark_partition_id()).collect()
        )
    assert any("partial_count" in node and "note" in node for node in nodes)
    assert max(rows_per_task.values()) < len(SKEWED_ROWS) / 4


def test_shuffle_bytes_are_close_to_a_single_repartition(
    spark, small_dir, large_data_plans
):
    baseline_bytes = measure_shuffle_bytes(
        read_table(spark, small_dir, "bank_products").repartition("account_id")
    )
    assert (
        0
        < measure_shuffle_bytes(sampling.shuffle_rows(spark, small_dir))
        < 1.5 * baseline_bytes
    )
