"""Compare each job with its reference SQL: columns, types, rows, and row order if the SQL has an ORDER BY."""

import re

import pytest

from opsmart.jobs import all_jobs
from opsmart.statements import get_sql_statement
from tests.support.ahead import run_ahead
from tests.support.lakes import run_sql
from tests.support.spark import (
    MULTI_PARTITION_SETTINGS,
    to_multiset,
    configured,
    to_tuples,
)

JOBS_WITH_SQL = {
    name: job for name, job in all_jobs().items() if get_sql_statement(job)
}


@pytest.fixture(scope="module", params=["sample_lake", "dirty_lake", "empty_lake"])
def job_results(request, spark):
    """Yield a lake and each job's result on it. The dirty lake runs with multiple partitions."""
    lake = request.getfixturevalue(request.param)
    session = spark.newSession()
    with (
        configured(
            session, MULTI_PARTITION_SETTINGS if request.param == "dirty_lake" else {}
        ),
        run_ahead(
            request, lambda name: JOBS_WITH_SQL[name](session, lake).toArrow()
        ) as results,
    ):
        yield lake, results


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(job_results, sample_lake, name):
    (lake, results), statement = job_results, get_sql_statement(JOBS_WITH_SQL[name])
    result = results[name].result()
    expected = run_sql(lake, statement)

    assert result.column_names == expected.column_names
    assert result.schema.types == expected.schema.types
    if re.search(r"^ORDER BY", statement, re.MULTILINE):
        assert to_tuples(result) == to_tuples(expected)
    else:
        assert to_multiset(result) == to_multiset(expected)
    assert result.num_rows or lake != sample_lake
