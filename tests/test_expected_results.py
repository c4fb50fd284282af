"""Tests that compare each built-in job with its reference SQL on sample, edge-case and empty exports."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from mailstrata.model.silver import TABLES
from mailstrata.queries.catalog import JOBS
from mailstrata.queries.expected import get_expected_sql, has_expected_sql
from tests.support import assert_matches_statement

CONTENT_KEYS = {"created_id", *(table.key for table in TABLES)}
FILE_COUNT_COLUMNS = {"files_before", "files_after"}


@pytest.fixture(scope="module")
def outcomes(request, spark, exports):
    """Run the selected cases concurrently and yield their futures; small serial jobs would leave most cores idle."""

    def run_case(job: str, export: str) -> None:
        result_df = JOBS[job](spark, exports[export])
        if has_expected_sql(job):
            assert_matches_statement(
                result_df,
                exports[export],
                get_expected_sql(job),
                CONTENT_KEYS | FILE_COUNT_COLUMNS,
            )
        else:
            result_df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(spark.sparkContext.defaultParallelism)
    yield {
        (case["job"], case["export"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("export", ["sample", "odd", "empty"])
@pytest.mark.parametrize("job", [job for job in JOBS if has_expected_sql(job)])
def test_job_matches_expected_sql(outcomes, job, export):
    outcomes[job, export].result()


@pytest.mark.parametrize("export", ["odd", "empty"])
@pytest.mark.parametrize("job", [job for job in JOBS if not has_expected_sql(job)])
def test_job_without_expected_sql_runs_successfully(outcomes, job, export):
    outcomes[job, export].result()
