"""Every job with an expected-result SQL file returns exactly the rows of that SQL on DuckDB."""

import pytest

from taskgrid import jobs, sql, testing


@pytest.mark.parametrize("name", sql.names())
def test_job_matches_expected_sql(spark, sf001, name):
    result = getattr(jobs, name)(spark, sf001)
    assert testing.compare(result, sql.load(name), sf001) is None
