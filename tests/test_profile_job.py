"""Tests for the scratch space usage of the end-to-end profiling job."""

import random
from unittest import mock

from martwright.operators import profiling
from martwright.plans.profile import jobs
from martwright.sources.folders import HadoopFolder
from martwright.sources.schemas import CUSTOMERS, SELLERS, SOURCE_SCHEMAS
from martwright.sources.stored import read_table
from tests.support import collect_sorted


def test_profiling_uses_less_scratch_space_than_source_csv(
    spark, tmp_path, scratch_dir, monkeypatch
):
    monkeypatch.setattr(jobs, "SPECS", {SELLERS: jobs.SPECS[SELLERS]})
    rng = random.Random(0)
    records = [f"{rng.randbytes(16).hex()},1000,town,AA" for _ in range(20_000)]
    csv_text = "\n".join([",".join(SOURCE_SCHEMAS[SELLERS].names), *records])
    (tmp_path / "sellers.csv").write_text(csv_text)
    scratch = HadoopFolder(spark, str(scratch_dir))
    initial_size = scratch.size()

    overview_df = jobs.profile_all_sources(spark, str(tmp_path), f"{tmp_path}/out")
    assert collect_sorted(overview_df.where("is_unique"), "column_name", "n_rows") == [
        ("seller_id", 20_000)
    ]
    assert scratch.size() - initial_size < 0.75 * len(csv_text)


def test_ids_are_counted_at_most_once_for_report_and_overview(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(jobs, "SPECS", {CUSTOMERS: jobs.SPECS[CUSTOMERS]})
    records = [f"c{i},p{i // 2},1000,town,AA" for i in range(10)]
    csv_text = "\n".join([",".join(SOURCE_SCHEMAS[CUSTOMERS].names), *records])
    (tmp_path / "customers.csv").write_text(csv_text)

    with mock.patch.object(
        profiling, "tally_values", wraps=profiling.tally_values
    ) as tally_spy:
        overview_df = jobs.profile_all_sources(spark, str(tmp_path), f"{tmp_path}/out")
    report_df = read_table(spark, f"{tmp_path}/out/{CUSTOMERS}/report")
    assert collect_sorted(report_df.where("section = 'unique'")) == [
        ("unique", "customer_id", "is_unique", 1, None),
        ("unique", "customer_unique_id", "is_unique", 0, None),
    ]
    assert collect_sorted(overview_df.where("is_unique"), "column_name") == [
        ("customer_id",)
    ]
    assert sum("customer_id" in call.args[1] for call in tally_spy.call_args_list) <= 1
