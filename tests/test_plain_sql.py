"""Tests that each job with a SQL equivalent matches its DuckDB result and has a scalable plan."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from martwright.catalog import get_batch_jobs
from martwright.plain_sql import get_plain_sql
from tests.support import assert_matches_sql, assert_scalable_plan, sample_data_dir

JOBS_WITH_SQL = {
    name: job for name, job in get_batch_jobs().items() if get_plain_sql(job)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, large_spark, awkward_dir, empty_dir):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    inputs = {
        "supplied": (spark, sample_data_dir("sf0.01")),
        "awkward": (large_spark, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def run_comparison(job_name: str, dataset: str) -> None:
        job, (session, data_dir) = JOBS_WITH_SQL[job_name], inputs[dataset]
        result_df = job(session, data_dir)
        assert_matches_sql(result_df, get_plain_sql(job), data_dir)
        assert_scalable_plan(result_df)

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_comparison, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["supplied", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
