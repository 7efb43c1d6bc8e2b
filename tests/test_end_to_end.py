"""End-to-end CLI tests for the jobs that load CSV exports into stored tables."""

import shutil

import pytest

from martwright import catalog, cli
from martwright.plain_sql import get_plain_sql
from martwright.sources.exports import export_sources
from martwright.sources.raw_tables import RawTables
from martwright.sources.schemas import ORDER_REVIEWS, RECORD_SOURCES, SOURCE_SCHEMAS
from martwright.sources.stored import read_table
from tests.support import assert_matches_sql, sample_data_dir

JOBS = catalog.get_batch_jobs()


@pytest.fixture(scope="module")
def data_dir() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="module")
def exports(spark, data_dir, tmp_path_factory) -> str:
    export_dir = str(tmp_path_factory.mktemp("exports"))
    export_sources(spark, RawTables.at(spark, data_dir), export_dir)
    return export_dir


def test_invalid_review_timestamp_fails_build_before_writing(spark, exports, tmp_path):
    # The corrupt review is synthetic.
    shutil.copytree(
        exports, tmp_path / "in", ignore=shutil.ignore_patterns("*reviews*")
    )
    header = ",".join(SOURCE_SCHEMAS[ORDER_REVIEWS].names)
    (tmp_path / "in" / "order_reviews.csv").write_text(
        f"{header}\nr,o,5,,,,yesterday-ish\n"
    )
    with pytest.raises(Exception, match="review_answer_timestamp holds no valid"):
        cli.main(["build_star_schema", f"{tmp_path}/in", f"{tmp_path}/star"])
    assert not (tmp_path / "star").exists()


def test_stored_profiles_match_landed_tables(spark, exports, tmp_path):
    cli.main(["land_exports", exports, f"{tmp_path}/raw"])
    cli.main(["profile_all_sources", exports, f"{tmp_path}/profiles"])
    for source in RECORD_SOURCES:
        query = get_plain_sql(JOBS[source.replace("raw_", "profile_")])
        report_df = read_table(spark, f"{tmp_path}/profiles/{source}/report")
        assert_matches_sql(report_df, query, f"{tmp_path}/raw")
        assert (
            read_table(spark, f"{tmp_path}/profiles/{source}/first_rows").count() == 5
        )


def test_optional_job_parameters_become_cli_options(spark, data_dir, capsys):
    options = ["--table", "raw_products", "--column", "product_weight_g", "--bins", "3"]
    cli.main(["histogram", data_dir, *options])
    assert capsys.readouterr().out.count("product_weight_g") == 3


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in [*JOBS, *catalog.STREAMING_JOBS])
