"""Test distributed ranks, running totals and percentiles against single-process reference results."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, desc_nulls_last, input_file_name, lit

from leadlight.functions.draws import Draws
from leadlight.operators import ordering
from tests.support import to_pandas, map_concurrently, make_df


def test_global_row_numbers_are_consecutive_in_sort_order(spark, both_plans):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, 0.5, 0.5, rng.random()]), f"C{rng.randrange(30)}")
        for _ in range(2000)
    ]
    df = make_df(spark, rows, "score double, id string")
    ranked = (
        ordering.with_global_row_number(df, [desc_nulls_last("score"), "id"], "rank")
        .orderBy("rank")
        .collect()
    )
    expected = sorted(rows, key=lambda row: (row[0] is None, -(row[0] or 0), row[1]))
    assert ranked == [(*row, rank) for rank, row in enumerate(expected, 1)]


def test_identical_rows_are_ranked_across_multiple_tasks(spark, large_data_plans):
    ranked_df = ordering.with_global_row_number(
        spark.range(8000, numPartitions=8).select(lit(1).alias("v")), ["v"], "rank"
    )
    assert sorted(to_pandas(ranked_df)["rank"]) == list(range(1, 8001))
    assert (
        to_pandas(ranked_df.groupBy(input_file_name()).count())["count"].max() <= 3000
    )


def test_random_row_numbers_depend_only_on_seed_and_key(spark, both_plans):
    def assign_row_numbers(num_partitions, seed):
        keys_df = spark.range(3000).repartition(num_partitions)
        return to_pandas(
            ordering.with_random_row_number(keys_df, Draws("id", seed), "place", "size")
        ).sort_values("place")

    shuffled = assign_row_numbers(1, 42)
    assert list(shuffled.place) == list(range(1, 3001))
    assert set(shuffled["size"]) == {3000}
    assert list(shuffled.id) == list(
        to_pandas(spark.range(3000).orderBy(Draws("id", 42).uniform())).id
    )
    assert (
        list(shuffled.id)
        == list(assign_row_numbers(7, 42).id)
        != list(assign_row_numbers(7, 43).id)
    )


def test_running_totals_span_range_partitions_and_reset_per_group(spark, both_plans):
    rng = random.Random(2)
    groups = [None] * 40 + ["hot"] * 900 + [f"g{rng.randrange(40)}" for _ in range(200)]
    rows = [(group, step, rng.randrange(5)) for step, group in enumerate(groups)]
    df = make_df(spark, rows, "team string, step int, w long")
    totals_df = ordering.with_running_totals(df, [desc("step")], ["w"], ["team"])
    actual = to_pandas(totals_df).sort_values("step", ascending=False)
    weights = actual.groupby("team", dropna=False).w
    assert len(actual) == len(rows)
    pd.testing.assert_series_equal(actual.cum_w, weights.cumsum(), check_names=False)
    pd.testing.assert_series_equal(
        actual.total_w, weights.transform("sum"), check_names=False
    )
    pd.testing.assert_series_equal(actual.next_w, weights.shift(-1), check_names=False)


def test_top_n_returns_exactly_n_rows_per_group_despite_ties(spark):
    df = make_df(
        spark,
        [(group, value // 2) for group in ("a", None) for value in range(50)],
        "g string, v int",
    )
    top_rows = (
        ordering.get_top_n_rows(df, [desc("v")], 3, "rank", ["g"])
        .orderBy("g", "rank")
        .collect()
    )
    assert top_rows == [
        (group, value, rank)
        for group in (None, "a")
        for rank, value in enumerate([24, 24, 23], 1)
    ]


@pytest.mark.parametrize(
    "values",
    [
        [7.0],
        [1.0, 1000.0],
        [0.0] * 30_000 + [1.0] * 30_000,
        np.random.default_rng(3).lognormal(size=60_001).tolist(),
    ],
    ids=["one", "two", "two tied halves", "distinct"],
)
def test_exact_percentile_matches_numpy(spark, large_data_plans, values):
    df = make_df(spark, [(value,) for value in [*values, None]], "v double")
    futures = map_concurrently(
        lambda percent: ordering.exact_percentile(df, "v", percent),
        [0, 33.3, 50, 90, 100],
    )
    for percent, future in futures.items():
        assert future.result() == pytest.approx(
            np.percentile(values, percent), rel=1e-12
        )


def test_exact_percentile_returns_none_for_all_null_column(spark):
    assert (
        ordering.exact_percentile(make_df(spark, [(None,)], "v double"), "v", 50)
        is None
    )
