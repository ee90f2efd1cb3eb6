"""Test the randomized jobs for exact sizes, rates within sampling error, and determinism."""

import datetime as dt
import math
import statistics
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from leadlight.functions.draws import Draws
from leadlight.operators import faults as fault_operators
from leadlight.operators import sampling as sampling_operators
from leadlight.operators.binning import compute_column_ranges
from leadlight.operators.features import DIGITAL_COUNTERS, PRODUCT_TYPES
from leadlight.operators.moments import compute_exact_moments
from leadlight.plans import binning, faults, generation, sampling
from leadlight.sources.schemas import SCHEMAS
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_count_near,
    assert_tables_equal,
    to_pandas,
    read_csv_folder,
    map_concurrently,
    settings,
    stored,
    make_df,
)

RANDOM_JOBS = [
    binning.map_to_range,
    sampling.shuffle_rows,
    sampling.train_eval_split,
    sampling.three_way_split,
    faults.inject_nulls,
    faults.inject_row_nulls,
    faults.inject_case_noise,
    faults.inject_whitespace,
    faults.inject_outliers,
    faults.inject_duplicates,
    faults.inject_messiness,
    faults.inject_orphans,
    generation.spec_dataset,
    generation.classification_table,
    generation.regression_table,
    generation.generate_ids,
    generation.sample_pool,
    generation.identity_columns,
    generation.expand_products,
]
parametrize_jobs = pytest.mark.parametrize(
    "job", RANDOM_JOBS, ids=lambda job: job.__name__
)


def run_jobs(spark, data_dir):
    return map_concurrently(lambda job: job(spark, data_dir).toArrow(), RANDOM_JOBS)


@pytest.fixture(scope="module")
def result_of(spark, medium_dir):
    """Return a function that gets a job's result on the sample tables as a pandas DataFrame."""
    futures = run_jobs(spark, medium_dir)
    return lambda job: futures[job].result().to_pandas()


@pytest.fixture(scope="module")
def two_layouts(spark, awkward_dir, tmp_path_factory):
    """Run all jobs on the edge-case tables, then on a reversed, multi-file copy using the large-data plans."""
    data_dir = tmp_path_factory.mktemp("divided")
    for name in SCHEMAS:
        table = pq.read_table(f"{awkward_dir}/{name}.parquet")
        (data_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            partition = table.take(np.arange(len(table))[::-1][part::3])
            pq.write_table(partition, data_dir / f"{name}.parquet" / f"{part}.parquet")
    baseline = run_jobs(spark, awkward_dir)
    with settings(spark, LARGE_DATA_SETTINGS):
        return baseline, run_jobs(spark, str(data_dir))


@pytest.fixture(scope="module")
def on_empty_tables(spark, empty_dir):
    return run_jobs(spark, empty_dir)


@parametrize_jobs
def test_results_are_independent_of_input_order_and_partitioning(two_layouts, job):
    baseline, repartitioned = two_layouts
    assert baseline[job].result().num_rows > 0
    assert_tables_equal(
        baseline[job].result(), repartitioned[job].result(), tolerance=0
    )


@parametrize_jobs
def test_empty_input_produces_empty_output(on_empty_tables, job):
    assert on_empty_tables[job].result().num_rows == 0


def diff_against_source(result, data_dir, table_name):
    """Return the source and the result, aligned by row number, and a mask of the cells that differ."""
    after = result.set_index("row_no").sort_index()
    before = (
        stored(data_dir, table_name).set_index("row_no").sort_index()[after.columns]
    )
    return before, after, (before != after) & ~(before.isna() & after.isna())


def test_map_to_range_adds_bounded_jitter_to_bin_values(result_of):
    mapped = result_of(binning.map_to_range)
    assert mapped.annual_income.isna().equals(mapped.mapped_value.isna())
    non_null = mapped.dropna()
    assert (
        non_null.bin == pd.cut(non_null.annual_income, 1000, labels=False) + 1
    ).all()
    jitter = non_null.mapped_value - (500 + (non_null.bin - 1) * 149_500 / 999)
    assert 49 < jitter.abs().max() <= 49.85
    assert non_null.mapped_value.between(500, 150_000).all()
    assert non_null.mapped_value.equals(non_null.mapped_value.round(2))


def test_shuffle_rows_preserves_rows_and_distributes_hot_key(result_of, medium_dir):
    shuffled = result_of(sampling.shuffle_rows)
    products = stored(medium_dir, "bank_products")
    assert sorted(shuffled.shuffle_position) == list(range(1, len(products) + 1))
    after, before = (
        Counter(map(repr, table[products.columns].to_numpy().tolist()))
        for table in (shuffled, products)
    )
    assert after == before
    hot_key_rows = shuffled[shuffled.customer_id == products.customer_id.mode()[0]]
    assert_count_near(
        (hot_key_rows.shuffle_position <= len(products) / 2).sum(),
        len(hot_key_rows) / 2,
    )


def test_heavily_duplicated_rows_get_unique_keys_across_multiple_tasks(spark):
    duplicates_df = spark.range(80_001).select(
        lit("same").alias("a"), lit(None).cast("string").alias("b")
    )
    keyed_df = sampling_operators.with_row_key(
        duplicates_df.union(make_df(spark, [(None, "same")], "a string, b string"))
    )
    rows = to_pandas(keyed_df.withColumn("task", spark_partition_id()))
    assert rows[sampling_operators.ROW_KEY_COL].nunique() == len(rows) == 80_002
    assert rows.task.value_counts().max() <= 40_001


def test_train_eval_split_has_exact_sizes_and_is_unbiased_by_id_or_label(
    result_of, medium_dir
):
    split = result_of(sampling.train_eval_split).sort_values("loan_id")
    assert list(split.loan_id) == sorted(
        set(stored(medium_dir, "loan_book").dropna(subset="default_flag").loan_id)
    )
    assert (split.split == "train").sum() == len(split) * 7 // 10
    for subset in (split[split.default_flag == 1], split[: len(split) // 2]):
        assert_count_near((subset.split == "eval").sum(), 0.3 * len(subset))


def test_train_eval_split_writes_train_eval_and_answer_key(spark, tiny_dir, tmp_path):
    split = to_pandas(sampling.train_eval_split(spark, tiny_dir, str(tmp_path)))
    train_set, eval_set, answer_key = (
        pd.DataFrame(read_csv_folder(tmp_path / f"{name}.csv"))
        for name in ("train", "eval", "answer_key")
    )
    assert list(eval_set.columns) == ["loan_id"]
    assert (
        list(train_set.columns)
        == list(answer_key.columns)
        == ["loan_id", "days_to_early_default", "default_flag"]
    )
    assert sorted(train_set.loan_id) == sorted(split.loan_id[split.split == "train"])
    assert (
        sorted(answer_key.loan_id)
        == sorted(eval_set.loan_id)
        == sorted(split.loan_id[split.split == "eval"])
    )


def test_id_with_conflicting_labels_is_assigned_to_one_split(spark):
    df = make_df(
        spark,
        [(key, label) for key in range(90) for label in (0, 1, 1)],
        "key int, label int",
    )
    assigned = to_pandas(sampling_operators.assign_train_eval(df, "key", ["label"]))
    assert assigned.split.value_counts().to_dict() == {"train": 63 * 2, "eval": 27 * 2}
    assert (assigned.groupby("key").split.nunique() == 1).all()


@pytest.mark.parametrize(
    ("rows", "sizes"),
    [
        (1, {"test": 1}),
        (11, {"train": 8, "eval": 1, "test": 2}),
        (100, {"train": 80, "eval": 10, "test": 10}),
    ],
)
def test_three_way_split_rounds_holdout_sizes_up(spark, rows, sizes):
    assert (
        Counter(
            to_pandas(sampling_operators.three_way_split(spark.range(rows), "id")).split
        )
        == sizes
    )


def test_three_way_split_is_unbiased_by_label(result_of):
    split = result_of(sampling.three_way_split)
    assert split.transaction_id.is_unique
    for name, count in Counter(split.split[split.is_fraud == 1]).items():
        assert_count_near(
            count, split.is_fraud.sum() * (0.8 if name == "train" else 0.1)
        )


def test_inject_nulls_matches_expected_rate_and_preserves_keys(result_of, medium_dir):
    before, after, changed = diff_against_source(
        result_of(faults.inject_nulls), medium_dir, "bank_customers"
    )
    assert not changed.customer_id.any()
    assert not (changed & after.notna()).any(axis=None)
    for name in before.columns[1:]:
        assert_count_near(changed[name].sum(), before[name].count() * 0.01085)


def test_inject_row_nulls_changes_only_the_reported_column(result_of, medium_dir):
    result = result_of(faults.inject_row_nulls).sort_values("row_no")
    _, after, changed = diff_against_source(
        result.drop(columns="nulled_column"), medium_dir, "digital_activity"
    )
    for name in after.columns[1:]:
        is_nulled = (result.nulled_column == name).to_numpy()
        assert after[name][is_nulled].isna().all()
        assert not changed[name][~is_nulled].any()
        assert_count_near(is_nulled.sum(), len(result) * 0.05 / 4)


@pytest.mark.parametrize(
    ("column", "value"), [("product_type", "credit_card"), ("status", "active")]
)
def test_case_noise_applies_five_equally_likely_edits(result_of, column, value):
    noisy = result_of(faults.inject_case_noise)
    assert noisy[column].isna().equals(noisy[f"noisy_{column}"].isna())
    variant_counts = Counter(noisy[f"noisy_{column}"][noisy[column] == value])
    variants = {value.upper(), value.title(), f" {value}", f"{value} "}
    assert set(variant_counts) == variants | {value}
    for variant in variants:
        assert_count_near(variant_counts[variant], variant_counts.total() * 0.02)


def test_inject_whitespace_adds_one_leading_and_one_trailing_space(
    result_of, medium_dir
):
    before, after, changed = diff_against_source(
        result_of(faults.inject_whitespace), medium_dir, "bank_customers"
    )
    for name in before.columns[1:]:
        assert after[name][changed[name]].equals(
            " " + before[name][changed[name]] + " "
        )
        assert_count_near(changed[name].sum(), before[name].count() * 0.05)


def test_outliers_are_ten_standard_deviations_from_mean(result_of, medium_dir):
    before, after, changed = diff_against_source(
        result_of(faults.inject_outliers), medium_dir, "digital_activity"
    )
    for name in DIGITAL_COUNTERS:
        z_scores = (after[name][changed[name]] - before[name].mean()) / before[
            name
        ].std()
        assert np.allclose(z_scores.abs(), 10, rtol=1e-8)
        for tail_mask in (z_scores > 0, z_scores < 0):
            assert_count_near(tail_mask.sum(), len(before) * 0.0025)


def test_inject_outliers_skips_column_with_single_value(spark):
    df = make_df(spark, [(1, 5.0), (2, None)], "key int, v double")
    result_df = fault_operators.inject_outliers(df, Draws("key"), ["v"], rate=1)
    assert sorted(result_df.collect()) == [(1, 5.0), (2, None)]


def test_outliers_keep_precision_with_large_mean_and_small_variance(spark):
    df = make_df(
        spark, [(key, 1e12 + key % 2) for key in range(100)], "key int, v double"
    )
    outliers = set(
        to_pandas(fault_operators.inject_outliers(df, Draws("key"), ["v"], rate=1)).v
    )
    assert outliers == {
        1e12 + 0.5 + sign * 10 * statistics.stdev([0, 1] * 50) for sign in (1, -1)
    }


@pytest.mark.parametrize("partitions", [1, 7])
def test_moments_are_exact_for_values_of_any_magnitude(spark, partitions):
    rng = np.random.default_rng(12)
    mixed = (rng.normal(size=500) * 10.0 ** rng.integers(-12, 12, 500)).tolist()
    extreme = [
        0.0,
        5e-324,
        -2.2e-308,
        1.7e308,
        -1e308,
        4.0,
        math.nextafter(4.0, 0),
    ] * 50
    rows = [(a, b, None) for a, b in zip(mixed, [*extreme, *[None, math.nan] * 75])]
    moments = compute_exact_moments(
        make_df(spark, rows, "a double, b double, c int", partitions), ["a", "b", "c"]
    )
    expected = {
        name: (statistics.mean(values), statistics.stdev(values))
        for name, values in (("a", mixed), ("b", extreme))
    }
    assert moments == (500, expected)


@pytest.mark.parametrize("values", [(0.0, 5e305, 1e306), (-1e308, 0.0, 1e308)])
def test_equal_width_binning_handles_extreme_values(spark, values):
    df = make_df(spark, [(value,) for value in values], "v double")
    (column_range,) = compute_column_ranges(df, "v")
    mapped_df = df.orderBy("v").select(
        column_range.to_int_range(300, 850),
        column_range.to_categories(["low", "mid", "high"]),
    )
    assert mapped_df.collect() == [(300, "low"), (575, "mid"), (850, "high")]


def test_inject_duplicates_adds_exact_number_of_identical_rows(result_of, medium_dir):
    result = result_of(faults.inject_duplicates)
    source = stored(medium_dir, "digital_activity")
    assert len(result) == len(source) + len(source) // 100
    _, _, changed = diff_against_source(
        result.drop(columns="copy_no").drop_duplicates(), medium_dir, "digital_activity"
    )
    assert not changed.any(axis=None)
    duplicates = result[result.copy_no > 0]
    assert_count_near(
        (duplicates.row_no < source.row_no.median()).sum(), len(duplicates) / 2
    )


def test_duplicates_are_sampled_with_replacement(spark):
    num_rows, rate = 20_000, 0.5
    duplicated_df = fault_operators.inject_duplicates(
        spark.range(num_rows), Draws("id"), rate
    )
    result = to_pandas(duplicated_df).sort_values(["id", "copy_no"])
    assert (result.copy_no == result.groupby("id").cumcount()).all()
    histogram = Counter(result.groupby("id").copy_no.max())
    for num_copies in range(4):
        assert_count_near(
            histogram[num_copies],
            num_rows * math.exp(-rate) * rate**num_copies / math.factorial(num_copies),
        )


def test_inject_messiness_duplicates_rows_after_modifying_values(result_of, medium_dir):
    result = result_of(faults.inject_messiness)
    assert sorted(result.shuffle_position) == list(range(1, len(result) + 1))
    deduplicated = result.drop(columns="shuffle_position").drop_duplicates()
    before, after, changed = diff_against_source(
        deduplicated, medium_dir, "bank_customers"
    )
    assert len(result) == len(before) + len(before) // 100
    assert not (changed & after.isna()).any(axis=None)
    modified_columns = {
        "first_name",
        "last_name",
        "email",
        "city",
        "state",
        "annual_income",
        "credit_score",
    }
    assert set(changed.columns[changed.any()]) == modified_columns
    assert abs(result.shuffle_position.corr(result.row_no)) < 0.03


def test_orphans_get_new_unique_ids(result_of):
    result = result_of(faults.inject_orphans)
    orphan_ids = result.customer_id[result.customer_id != result.original_customer_id]
    assert_count_near(len(orphan_ids), len(result) * 0.005)
    assert orphan_ids.is_unique
    assert orphan_ids.str.fullmatch(r"ORPHAN-[1-9]\d{2,4}-[1-9]\d{4,5}").all()


def test_orphan_ids_do_not_collide_with_parent_or_original_keys(spark):
    def orphan_all_rows(df, parents_df):
        return fault_operators.inject_orphans(
            df, Draws("id"), "holder", parents_df, rate=1
        )

    accounts_df = spark.range(40).withColumn("holder", lit("C1"))
    first = orphan_all_rows(accounts_df, accounts_df)
    second = orphan_all_rows(first, first.where("id < 20"))
    third = to_pandas(
        orphan_all_rows(accounts_df, first.union(second.where("id < 10")))
    )
    assert not set(to_pandas(first).holder) & (
        set(to_pandas(second).holder) | set(third.holder)
    )
    assert len(set(to_pandas(second).holder) & set(third.holder)) == 30
    assert third.holder.is_unique
    assert sorted(third.id) == list(range(40))


def test_spec_dataset_matches_specified_domains_and_rates(result_of):
    table = result_of(generation.spec_dataset)
    assert sorted(table.row_id) == list(range(len(table)))
    assert (table.order_amount.min(), table.order_amount.max()) == (10, 499)
    assert (table.account_months.min(), table.account_months.max()) == (0, 119)
    assert set(table.channel.dropna()) == {"app", "store", "web"}
    assert set(table.event_label) == {"legit", "fraud"}
    assert_count_near((table.event_label == "fraud").sum(), len(table) * 0.108)
    assert table.isna().sum(axis=1).max() == 1
    assert_count_near(table.isna().any(axis=1).sum(), len(table) * 0.05)


def test_classification_table_has_seven_informative_features(result_of):
    table = result_of(generation.classification_table)
    assert sorted(table.row_id) == list(range(len(table)))
    assert np.linalg.matrix_rank(table.filter(like="x")) == 7
    assert_count_near(table.label.sum(), len(table) * 0.362)
    assert (
        abs(table.label.corr(table.row_id))
        < 0.03
        < 0.1
        < table.filter(like="x").corrwith(table.label).abs().max()
    )


def test_regression_table_has_noisy_linear_target(result_of):
    table = result_of(generation.regression_table)
    features = table.filter(like="x")
    tolerance = 5 / math.sqrt(len(table))
    assert np.abs(features.mean()).max() < tolerance
    assert np.abs(features.std() - 1).max() < tolerance
    assert np.abs(features.corr() - np.eye(10)).max(axis=None) < tolerance
    weights = np.linalg.lstsq(features, table.target)[0]
    assert -30 * tolerance < weights.min() < weights.max() < 100 + 30 * tolerance
    assert (table.target - features @ weights).std() == pytest.approx(
        30, abs=30 * tolerance
    )


def test_generated_ids_are_unique_and_uniformly_distributed(result_of):
    ids = result_of(generation.generate_ids)
    assert ids.new_id.is_unique
    id_parts = ids.new_id.str.extract(r"^C(\d+)-(\d+)$").astype(int)
    for column, bounds in zip(id_parts, [(100, 99_999), (10_000, 999_999)]):
        assert abs(id_parts[column].corr(ids.row_no)) < 0.03
        for count in np.histogram(id_parts[column], 10, bounds)[0]:
            assert_count_near(count, len(ids) / 10)


def test_generated_ids_are_independent_of_key_range(spark):
    def collect_ids(max_key):
        keys_df = make_df(spark, [(key,) for key in [*range(200), max_key]], "key long")
        return (
            sampling_operators.generate_ids(keys_df, "key", "id")
            .orderBy("key")
            .select("id")
            .collect()
        )

    assert collect_ids(10**9) == collect_ids(10**12)


def test_value_pools_have_expected_sizes_values_and_formats(spark, small_dir):
    pools = dict(
        list(to_pandas(generation.value_pools(spark, small_dir)).groupby("pool"))
    )
    customers = stored(small_dir, "bank_customers")
    text_columns = customers[["first_name", "last_name", "city", "state"]]
    source_values = {
        name: set(values.dropna().str.strip()) - {""}
        for name, values in text_columns.items()
    }
    assert all(
        sorted(pool.pool_index) == list(range(len(pool))) for pool in pools.values()
    )
    assert sorted(pools.pop("states").pool_value) == sorted(
        {state.upper() for state in source_values["state"]}
    )
    for name, column, size in zip(
        ("first_names", "last_names", "cities"), source_values, (10_000, 10_000, 5_000)
    ):
        sampled = pools.pop(name).pool_value
        cardinality = len(source_values[column])
        assert len(sampled) == size and set(sampled) <= source_values[column]
        assert_count_near(
            sampled.nunique(), cardinality * (1 - (1 - 1 / cardinality) ** size)
        )
    formats = {
        "companies": (10_000, r"\S.*"),
        "emails": (10_000, r"fake_\S+@\S+"),
        "phones": (10_000, r"\(555\)[1-9]\d\d-[1-9]\d{3}"),
        "street_addresses": (5_000, r"\d+ .+ Fake St\."),
    }
    assert pools.keys() == formats.keys()
    for name, (size, pattern) in formats.items():
        values = pools[name].pool_value
        assert (
            len(values) == size
            and values.nunique() >= size / 2
            and values.str.fullmatch(pattern).all()
        )


def test_empty_source_produces_only_synthetic_pools(spark, empty_dir):
    sizes = (
        to_pandas(generation.value_pools(spark, empty_dir, {"emails": 3}))
        .pool.value_counts()
        .to_dict()
    )
    assert sizes == {
        "companies": 10_000,
        "emails": 3,
        "phones": 10_000,
        "street_addresses": 5_000,
    }


def test_pool_values_are_sampled_uniformly_regardless_of_frequency(
    result_of, medium_dir
):
    sampled = result_of(generation.sample_pool)
    customers = stored(medium_dir, "bank_customers")
    assert sorted(sampled.customer_id) == sorted(set(customers.customer_id))
    for name in generation.POOLED_COLUMNS:
        assert set(sampled[name]) <= set(customers[name].dropna())
    state_counts = Counter(sampled.state)
    for state in set(customers.state.dropna()):
        assert_count_near(state_counts[state], len(sampled) / customers.state.nunique())
    assert sampled.date_of_birth.between(dt.date(1945, 1, 1), dt.date(2007, 1, 1)).all()
    assert sampled.account_open_date.between(
        dt.date(2010, 1, 1), dt.date(2025, 6, 1)
    ).all()


def test_large_pool_join_matches_broadcast_and_empty_pools_yield_null(spark):
    pools_df = make_df(
        spark, [(f"v{i}", None) for i in range(50)], "filled string, empty string"
    )
    broadcast_result = sampling_operators.sample_pools(
        spark.range(200), pools_df, Draws("id")
    ).toArrow()
    with settings(spark, LARGE_DATA_SETTINGS):
        assert_tables_equal(
            sampling_operators.sample_pools(
                spark.range(200), pools_df, Draws("id")
            ).toArrow(),
            broadcast_result,
        )
    assert (
        broadcast_result["filled"].null_count,
        broadcast_result["empty"].null_count,
    ) == (0, 200)


def test_identity_columns_are_recognizably_synthetic(result_of):
    table = result_of(generation.identity_columns)
    patterns = {
        "fake_id": r"[1-9]\d{1,2}-[1-9]\d{3,4}",
        "email": r"fake_\S+@example\.\w+",
        "full_name": r"fake_\w+ \w+",
        "phone": r"\(555\)[1-9]\d\d - [1-9]\d{3}",
        "address": r"\d+ \w+ Fake St\.",
    }
    for name, pattern in patterns.items():
        assert table[name].str.fullmatch(pattern).all()
        assert table[name][:200].nunique() > 150
    assert set(table.blank) == {""}


def test_expand_products_assigns_first_n_product_types_per_customer(
    result_of, medium_dir
):
    accounts = result_of(generation.expand_products)
    products_by_customer = stored(medium_dir, "bank_products").groupby("customer_id")
    assert accounts.account_id.is_unique
    assert accounts.notna().all(axis=None)
    accounts_by_customer = accounts.groupby("customer_id")
    assert list(accounts_by_customer.product_type.agg(set)) == [
        set(PRODUCT_TYPES[:count]) for count in products_by_customer.size()
    ]
    assert np.allclose(
        accounts_by_customer.balance_signal.first(),
        products_by_customer.balance.mean().fillna(0).clip(500, 150_000),
        rtol=1e-12,
    )
    assert_count_near(
        (accounts.balance / accounts.balance_signal).between(0.7, 1.3).sum(),
        len(accounts) * 0.6827,
    )
    assert_count_near((accounts.status == "closed").sum(), len(accounts) * 0.15)
    assert accounts.balance.min() == 0
    assert (accounts.open_date.min(), accounts.open_date.max()) == (
        dt.date(2012, 1, 1),
        dt.date(2025, 11, 1),
    )
