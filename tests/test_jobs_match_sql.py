"""Tests that each exact job matches its reference SQL on typical, edge-case and empty inputs."""

import pytest

from tests.exact_jobs import SQL_BY_JOB
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_tables_equal,
    map_concurrently,
    run_sql,
    settings,
)

SETTINGS_BY_INPUT = {
    "small_dir": {},
    "awkward_dir": {**LARGE_DATA_SETTINGS, "spark.sql.session.timeZone": "Asia/Tokyo"},
    "empty_dir": {},
}


@pytest.fixture(scope="module", params=SETTINGS_BY_INPUT)
def finished(request, spark):
    data_dir = request.getfixturevalue(request.param)
    with settings(spark, SETTINGS_BY_INPUT[request.param]):
        return data_dir, map_concurrently(
            lambda job: job(spark, data_dir).toArrow(), reversed(SQL_BY_JOB)
        )


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(finished, job):
    data_dir, futures = finished
    assert_tables_equal(futures[job].result(), run_sql(data_dir, SQL_BY_JOB[job]))
