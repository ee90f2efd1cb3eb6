"""Helpers for building small tables and comparing results."""

import contextlib
import csv
import datetime as dt
import itertools
import math
import threading
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import ArrayIndexOutOfBoundsException
from pyspark.sql.pandas.types import to_arrow_schema

from leadlight.sources.literals import create_literal_df
from leadlight.sources.schemas import SCHEMAS

# Disable broadcast joins and partition coalescing, and treat every duplicate key as a hot key.
LARGE_DATA_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.leadlight.join.smallInputBytes": "0",
    "spark.leadlight.join.maxSummaryBytes": "0",
    "spark.leadlight.join.hotKeyRows": "2",
}


@contextlib.contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def map_concurrently(func, items):
    """Apply a function to each item in a thread pool and return the completed futures, keyed by item.

    Jobs on small tables mostly wait for the scheduler, so they benefit from running concurrently.
    """
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {item: pool.submit(func, item) for item in items}


@contextlib.contextmanager
def watching_shuffles(spark, lose_an_output=False):
    """Collect the map outputs of each new shuffle as it completes, optionally unregistering one to simulate its loss."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event = threading.Event()
    outputs_by_shuffle = {}

    def get_shuffle_ids():
        return {
            int(shuffle_id)
            for shuffle_id in tracker.shuffleStatuses().keys().mkString(" ").split()
        }

    def poll_shuffles(existing_ids):
        is_final_poll = False
        while not is_final_poll:
            is_final_poll = stop_event.wait(0.02)
            for shuffle_id in (
                get_shuffle_ids() - existing_ids - set(outputs_by_shuffle)
            ):
                with contextlib.suppress(Py4JJavaError):
                    status = tracker.shuffleStatuses().apply(shuffle_id)
                    if status.findMissingPartitions().isEmpty() and (
                        map_outputs := list(status.mapStatuses())
                    ):
                        outputs_by_shuffle[shuffle_id] = map_outputs
                        if lose_an_output:
                            tracker.unregisterMapOutput(
                                shuffle_id, 0, map_outputs[0].location()
                            )

    polling_thread = threading.Thread(target=poll_shuffles, args=[get_shuffle_ids()])
    polling_thread.start()
    try:
        yield outputs_by_shuffle
    finally:
        stop_event.set()
        polling_thread.join()


@contextlib.contextmanager
def recording_plans(spark):
    """Collect the node descriptions from the final physical plan of every query run inside the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()

    def get_latest_execution_id():
        listener_bus.waitUntilEmpty()
        count = status_store.executionsCount()
        return (
            status_store.executionsList(count - 1, 1).head().executionId()
            if count
            else -1
        )

    node_descriptions = []
    previous_execution_id = get_latest_execution_id()
    yield node_descriptions
    for execution_id in range(previous_execution_id + 1, get_latest_execution_id() + 1):
        plan_nodes = status_store.planGraph(execution_id).allNodes()
        node_descriptions += [
            plan_nodes.apply(index).desc() for index in range(plan_nodes.size())
        ]


def measure_shuffle_bytes(df):
    """Return the total shuffle bytes written while computing a DataFrame, accurate to within 10%."""
    with watching_shuffles(df.sparkSession) as outputs_by_shuffle:
        df.toArrow()
    total_bytes = 0
    for map_output in itertools.chain(*outputs_by_shuffle.values()):
        with contextlib.suppress(ArrayIndexOutOfBoundsException):
            for reduce_id in itertools.count():
                total_bytes += map_output.getSizeForBlock(reduce_id)
    return total_bytes


def write_files(directory, contents):
    for name, text in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def write_tables(directory, **tables):
    """Write every input table as Parquet. Rows are dicts; omitted columns are null and omitted tables are empty."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            list(tables.get(name, [])), to_arrow_schema(schema)
        )
        pq.write_table(table, Path(directory) / f"{name}.parquet")
    return str(directory)


def run_sql(directory, sql):
    """Run DuckDB SQL over the Parquet tables in a directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{directory}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def stored(directory, table_name):
    """Read an input table as a pandas DataFrame."""
    return pq.read_table(f"{directory}/{table_name}.parquet").to_pandas()


def make_df(spark, rows, schema, partitions=3):
    """Create a DataFrame from tuples, spread over the given number of partitions."""
    return create_literal_df(spark, rows, schema).repartition(partitions)


def to_pandas(df):
    return df.toArrow().to_pandas()


def collect_records(df):
    return df.toArrow().to_pylist()


def collect_by_key(df, key):
    rows = collect_records(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def read_csv_folder(path):
    """Read a directory of CSV part files with headers, in file name order, using Python's standard CSV reader."""
    rows = []
    for part_file in sorted(Path(path).glob("part-*")):
        with part_file.open(newline="", encoding="utf-8") as handle:
            rows.extend(csv.DictReader(handle))
    return rows


def assert_tables_equal(actual, expected, tolerance=1e-9):
    """Assert that two Arrow tables have the same column names, types and rows, ignoring row order."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        for name in actual_row:
            if isinstance(actual_row[name], float) and isinstance(
                expected_row[name], float
            ):
                is_equal = math.isclose(
                    actual_row[name],
                    expected_row[name],
                    rel_tol=tolerance,
                    abs_tol=tolerance,
                )
            else:
                is_equal = actual_row[name] == expected_row[name]
            assert is_equal, f"{name} differs:\n{actual_row}\n{expected_row}"


def assert_count_near(count, expected):
    """Assert that a random count is within about five standard deviations of its expected value."""
    assert abs(count - expected) <= 5 + 5 * math.sqrt(
        expected
    ), f"{count} is far from {expected}"


def _column_types(table):
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sorted_rows(table):
    # Sort by non-float columns first so that rounding error cannot change which rows are compared.
    sort_columns = [
        field.name
        for field in sorted(
            table.schema, key=lambda field: pa.types.is_floating(field.type)
        )
    ]

    def to_sort_key(value):
        if isinstance(value, dt.datetime):
            return value.timestamp()
        return float(f"{value:.7g}") if isinstance(value, float) else value

    return sorted(
        table.to_pylist(),
        key=lambda row: [
            (row[name] is None, to_sort_key(row[name])) for name in sort_columns
        ],
    )
