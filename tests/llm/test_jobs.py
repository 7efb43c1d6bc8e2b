"""Tests that the corpus jobs match their reference SQL and run from the CLI."""

import duckdb
import pytest

from martwright import catalog, cli
from martwright.llm import jobs
from martwright.plain_sql import get_plain_sql
from tests.support import assert_same_rows, name_of, collect_sorted, sample_data_dir


@pytest.mark.parametrize(
    "job", [jobs.line_dedup, jobs.benchmark_decontamination], ids=name_of
)
def test_job_matches_reference_sql(spark, job):
    data_dir = sample_data_dir("sf0.001")
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        assert_same_rows(
            collect_sorted(job(spark, data_dir)),
            connection.sql(get_plain_sql(job)).fetchall(),
        )


def test_cli_exposes_all_ten_jobs(spark, tmp_path):
    available_jobs = catalog.discover_jobs(jobs).values()
    cli.main(
        ["token_counts", sample_data_dir("sf0.001"), "--save", f"{tmp_path}/out"],
        available_jobs,
    )
    assert (
        len(available_jobs) == 10
        and spark.read.parquet(f"{tmp_path}/out").count() == 200
    )
