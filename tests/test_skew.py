"""Test that shuffle partitions stay balanced when one hot key accounts for a third of each skewed table."""

import contextlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import ArrayIndexOutOfBoundsException
from pyspark.sql.pandas.types import to_arrow_schema

from leadlight.operators.ordering import get_top_n_rows
from leadlight.plans import (
    campaign,
    cleaning,
    evaluation,
    faults,
    features,
    profiling,
    sampling,
    scoring,
)
from leadlight.sources.schemas import SCHEMAS
from tests.support import (
    LARGE_DATA_SETTINGS,
    map_concurrently,
    settings,
    stored,
    watching_shuffles,
)

PARTITIONS = 12
SKEWED_FILE = "amber_otters/product_recommendation.csv"
JOBS = [
    scoring.score_teams,
    campaign.ranked_customers,
    evaluation.campaign_quality_by_state,
    features.product_stats,
    cleaning.clean_products,
    profiling.dataset_summary,
    sampling.shuffle_rows,
    faults.inject_messiness,
]


@pytest.fixture(scope="module")
def skewed_dir(small_dir, tmp_path_factory):
    """Write the sample tables as multiple files, growing selected tables by 50% with synthetic rows for one customer."""
    data_dir = tmp_path_factory.mktemp("skewed")
    rng = np.random.default_rng(9)
    hot_key = stored(small_dir, "bank_products").customer_id.mode()[0]
    for name in SCHEMAS:
        table = stored(small_dir, name)
        if name in (
            "bank_customers",
            "bank_products",
            "digital_activity",
            "campaign_scores",
            "submission_lines",
        ):
            count = len(table) // 2
            row_numbers, scores = 10**9 + np.arange(count), rng.random(count)
            hot_rows = table[:count].assign(
                customer_id=hot_key,
                row_no=row_numbers,
                line_no=row_numbers,
                adoption_probability=scores,
            )
            hot_rows = hot_rows.assign(
                file_path=SKEWED_FILE,
                line_text=[f"{hot_key},{score}" for score in scores],
            )
            table = pd.concat([table, hot_rows[table.columns]])
        (data_dir / f"{name}.parquet").mkdir()
        for part in range(PARTITIONS * 2):
            partition = pa.Table.from_pandas(
                table[part :: PARTITIONS * 2], to_arrow_schema(SCHEMAS[name]), False
            )
            pq.write_table(partition, data_dir / f"{name}.parquet" / f"{part}.parquet")
    return str(data_dir)


def bytes_per_task(outputs):
    """Return the shuffle read bytes of each reduce task, allowing for shuffles with fewer than PARTITIONS tasks."""
    sizes = []
    with contextlib.suppress(ArrayIndexOutOfBoundsException):
        for task in range(PARTITIONS):
            sizes.append(sum(output.getSizeForBlock(task) for output in outputs))
    return sizes


def test_shuffle_partitions_stay_balanced_with_hot_key(spark, skewed_dir):
    conf_overrides = {
        "spark.sql.files.maxPartitionBytes": "4m",
        "spark.sql.shuffle.partitions": str(PARTITIONS),
        "spark.leadlight.join.hotKeyRows": "300",
    }
    with settings(spark, LARGE_DATA_SETTINGS | conf_overrides), watching_shuffles(
        spark
    ) as shuffles:
        for future in map_concurrently(
            lambda job: job(spark, skewed_dir).toArrow(), JOBS
        ).values():
            assert future.result().num_rows > 0
    partition_sizes = [
        sizes
        for sizes in map(bytes_per_task, shuffles.values())
        if sum(sizes) > 100_000
    ]
    assert len(partition_sizes) > 10
    assert [sizes for sizes in partition_sizes if max(sizes) > 0.25 * sum(sizes)] == []


def test_format_audit_partitions_stay_balanced_with_hot_key(spark, skewed_dir):
    # Broadcast the file listing so that only the shuffles by ID remain.
    conf_overrides = {
        "spark.sql.shuffle.partitions": str(PARTITIONS),
        "spark.leadlight.join.hotKeyRows": "300",
        "spark.leadlight.join.maxSummaryBytes": str(1 << 20),
    }
    with settings(spark, LARGE_DATA_SETTINGS | conf_overrides), watching_shuffles(
        spark
    ) as shuffles:
        assert scoring.submission_format_audit(spark, skewed_dir).toArrow().num_rows > 0
    partition_sizes = [
        sizes
        for sizes in map(bytes_per_task, shuffles.values())
        if sum(sizes) > 100_000
    ]
    assert partition_sizes and all(
        max(sizes) <= 0.25 * sum(sizes) for sizes in partition_sizes
    )


def test_top_n_shuffle_size_is_independent_of_group_size(spark):
    def measure_top_n_shuffle_bytes(num_rows):
        df = spark.range(num_rows, numPartitions=24).selectExpr(
            "id % 3 AS team", "xxhash64(id) AS score"
        )
        with watching_shuffles(spark) as shuffles:
            assert (
                get_top_n_rows(df, ["score"], 1000, "rank", ["team"]).toArrow().num_rows
                == 3000
            )
        return sum(sum(bytes_per_task(outputs)) for outputs in shuffles.values())

    assert (
        0
        < measure_top_n_shuffle_bytes(1_000_000)
        < 1.2 * measure_top_n_shuffle_bytes(100_000)
    )
