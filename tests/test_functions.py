"""Tests for column expressions, checked against hand-computed values and plain Python."""

import csv
import datetime as dt
import io
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, transform

from leadlight.functions import identities, numbers, text
from leadlight.functions.columns import map_values
from leadlight.functions.draws import Draws
from leadlight.sources.literals import create_literal_df
from tests.support import assert_count_near, to_pandas

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)


def apply(spark, expression, values, data_type="string"):
    """Evaluate the expression on a column named ``v`` holding the given values and return the results."""
    df = create_literal_df(spark, [(value,) for value in values], f"v {data_type}")
    return df.select(expression).toArrow().column(0).to_pylist()


def assert_expression_results(spark, expression, cases, data_type="string"):
    assert dict(zip(cases, apply(spark, expression, cases, data_type))) == cases


@pytest.mark.parametrize("usual", [(), ("qa", "a b")])
def test_normalize_category_strips_only_leading_and_trailing_unicode_whitespace(
    spark, usual
):
    padded = "\N{EM SPACE}\N{IDEOGRAPHIC SPACE}\tQa\xa0\r\n\x85"
    cases = {
        padded: "qa",
        "qa": "qa",
        " A B ": "a b",
        " \n": "",
        "ÉPARGNE": "épargne",
        None: None,
    }
    assert_expression_results(spark, text.normalize_category("v", usual), cases)


def test_title_case_matches_python(spark):
    words = [
        "credit_card",
        "AUTO LOAN",
        "épargne-ÉTÉ",
        "o'neil 3rd",
        " x",
        "",
        "a\U0001f600b",
        "ßa",
    ]
    assert_expression_results(
        spark,
        text.title_case("v"),
        {word: word.title() for word in words} | {None: None},
    )


def test_parse_date_accepts_only_valid_dates_in_exact_format(spark):
    invalid_inputs = [
        "2023-02-29",
        "0000-01-01",
        "2020-1-05",
        "2020-01-05\n",
        " 2020-01-05",
        "2020-01-05T00",
        "2020",
        "",
        None,
    ]
    assert_expression_results(
        spark,
        text.parse_date("v"),
        {"2024-02-29": dt.date(2024, 2, 29)} | dict.fromkeys(invalid_inputs),
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    valid_cases = {
        " 1.5 ": 1.5,
        "+.5": 0.5,
        "-2.": -2.0,
        "1E-3": 0.001,
        "712.0": 712.0,
        "1.7e308": 1.7e308,
    }
    invalid_inputs = [
        "inf",
        "Infinity",
        "NaN",
        "1e999",
        "-1e999",
        "7d",
        "1f",
        "0x1p3",
        "45%",
        "1,5",
        ".",
        "1e",
        "\t1",
        "",
        None,
    ]
    assert_expression_results(
        spark, text.parse_number("v"), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_null_markers_must_match_exactly(spark):
    unchanged_cases = {word: word for word in ("Null", "Nan", " NA ", "na")}
    assert_expression_results(
        spark,
        text.null_if_missing("v"),
        unchanged_cases | dict.fromkeys(text.NULL_MARKERS),
    )


@few_examples
@given(
    st.lists(
        st.lists(st.text(',"a \\é', max_size=6), min_size=2, max_size=5),
        min_size=20,
        max_size=40,
    )
)
def test_split_csv_line_round_trips_csv_writer_output(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    assert (
        apply(
            spark,
            transform(text.split_csv_line("v"), text.unquote),
            buffer.getvalue().splitlines(),
        )
        == rows
    )


def test_split_csv_line_handles_very_long_quoted_field(spark):
    line = 'id,"' + 'a,""' * 200_000 + '",0.5'
    assert apply(spark, transform(text.split_csv_line("v"), text.unquote), [line]) == [
        ["id", 'a,"' * 200_000, "0.5"]
    ]


def test_bucketize_includes_upper_bound(spark):
    cases = {
        0.0: None,
        10.0: "young",
        25.0: "young",
        25.3: "old",
        40.0: "old",
        40.1: None,
        None: None,
    }
    assert_expression_results(
        spark, numbers.bucketize("v", [0, 25, 40], ["young", "old"]), cases, "double"
    )


def test_equal_width_bin_includes_upper_bound_and_minimum(spark):
    assert_expression_results(
        spark,
        numbers.equal_width_bin("v", 0, 10, 4),
        {0: 1, 2.5: 1, 5: 2, 7.5: 3, 10: 4, None: None},
        "double",
    )
    assert apply(
        spark, numbers.equal_width_bin("v", 0, 551, 551), range(1, 552), "double"
    ) == list(range(1, 552))


@pytest.mark.parametrize(("bins", "middle"), [(4, 2), (551, 276), (1000, 500)])
def test_equal_width_bin_assigns_constant_column_to_middle_bin(spark, bins, middle):
    assert_expression_results(
        spark,
        numbers.equal_width_bin("v", 3, 3, bins),
        {3: middle, None: None},
        "double",
    )


def test_floored_ratio_propagates_null_denominator(spark):
    assert_expression_results(
        spark,
        numbers.floored_ratio(lit(2), "v", 0.1),
        {4: 0.5, 0: 20.0, -3: 20.0, None: None},
        "double",
    )


def test_round_scaled_rounds_half_to_even(spark):
    assert_expression_results(
        spark,
        numbers.round_scaled("v", 2),
        {0.125: 0.12, 0.375: 0.38, 0.545: 0.55, None: None},
        "double",
    )


def test_map_values_uses_default_for_unmapped_values(spark):
    assert_expression_results(
        spark,
        map_values("v", {"branch": 0, "phone": 1}, -1),
        {"phone": 1, "kiosk": -1, None: -1},
    )


def test_keyed_random_samples_follow_expected_distributions_and_are_independent(spark):
    rng, sample_size = Draws("id"), 50_000
    start_date = dt.date(2024, 2, 28)
    end_date = dt.date(2024, 3, 1)
    columns = {
        "uniform": rng.about("a").uniform(),
        "other_topic": rng.about("b").uniform(),
        "other_seed": Draws("id", 7).about("a").uniform(),
        "normal": rng.normal(),
        "day": rng.about("day").day(start_date, end_date),
        "status": rng.about("status").choice(
            ["active", "never", "closed"], [0.85, 0, 0.15]
        ),
    }
    sample_pdf = to_pandas(spark.range(sample_size).withColumns(columns))
    for count in np.histogram(sample_pdf.uniform, bins=20, range=(0, 1))[0]:
        assert_count_near(count, sample_size / 20)
    assert_count_near((sample_pdf.normal.abs() > 2).sum(), sample_size * 0.0455)
    assert sorted(set(sample_pdf.day)) == [start_date, dt.date(2024, 2, 29), end_date]
    assert set(sample_pdf.status) == {"active", "closed"}
    assert_count_near((sample_pdf.status == "closed").sum(), sample_size * 0.15)
    assert (
        np.abs(
            sample_pdf.drop(columns=["day", "status"]).corr().to_numpy() - np.eye(5)
        ).max()
        < 0.02
    )


def test_bank_ids_are_unique_at_both_ends_of_range(spark):
    indexes_df = spark.range(200_000).union(
        spark.range(identities.ID_CAPACITY - 200_000, identities.ID_CAPACITY)
    )
    ids = to_pandas(
        indexes_df.select(
            identities.generate_bank_id("id", "C", Draws("id")).alias("id")
        )
    ).id
    assert ids.is_unique
    id_parts = ids.str.extract(r"^C([1-9]\d*)-([1-9]\d*)$").astype(int)
    assert id_parts[0].between(100, 99_998).all()
    assert id_parts[1].between(10_000, 999_998).all()


def test_generate_bank_id_raises_when_capacity_is_exceeded(spark):
    with pytest.raises(SparkRuntimeException, match="bank ids"):
        spark.range(1).select(
            identities.generate_bank_id(
                col("id") + identities.ID_CAPACITY, "C", Draws("id")
            )
        ).collect()


def test_all_generators_return_strings(spark):
    generated_df = spark.range(1).select(
        *[
            generator(Draws("id")).alias(name)
            for name, generator in identities.GENERATORS.items()
        ]
    )
    row = generated_df.first()
    assert all(isinstance(value, str) for value in row)
    assert re.fullmatch(r"\w+ \w+", row.company)
