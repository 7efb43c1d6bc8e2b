"""Tests that stored rows are filtered by a key bitset without being shuffled or copied."""

import pyarrow.parquet as pq

from martwright.plain_sql import get_plain_sql
from martwright.plans.incremental.star import maintain_star_schema
from martwright.sources.stored import IndexedTable
from tests.support import assert_matches_sql, make_df, sum_plan_metric, collect_sorted


def test_bitset_filter_returns_all_rows_per_key_without_shuffle(large_spark, tmp_path):
    table = IndexedTable(large_spark, str(tmp_path), ["k"], gathered=False)
    table.hash_bits, table.selection_words = 2, 4
    keys = [None, *range(2000)]
    table.replace(
        make_df(large_spark, "k long, v int", [(k, v) for k in keys for v in (1, 2)])
    )

    filtered_df = table.rows_covering(
        make_df(large_spark, "k int", [(k,) for k in keys[:20]])
    )
    rows = collect_sorted(filtered_df)
    matched_keys = list(dict.fromkeys(key for key, _ in rows))
    assert matched_keys[:20] == keys[:20] and 20 < len(matched_keys) < 400
    assert rows == [(key, value) for key in matched_keys for value in (1, 2)]
    assert sum_plan_metric(filtered_df, "Exchange", "shuffleRecordsWritten") == 0


def test_selective_lookup_prunes_scan_of_unclustered_table(spark, tmp_path):
    table = IndexedTable(spark, str(tmp_path), ["id"], gathered=False)
    table.replace(spark.range(1_000_000, numPartitions=4))
    filtered_df = table.rows_covering(spark.range(5))
    assert collect_sorted(filtered_df)[:5] == collect_sorted(spark.range(5))
    assert sum_plan_metric(filtered_df, "Scan parquet", "numOutputRows") < 100_000


def test_star_schema_handles_hash_collisions_without_copying_items(
    spark, awkward_dir, tmp_path, scratch_dir, monkeypatch
):
    monkeypatch.setattr(IndexedTable, "hash_bits", 2)
    monkeypatch.setattr(IndexedTable, "selection_words", 4)

    result_df = maintain_star_schema(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(result_df, get_plain_sql(maintain_star_schema), awkward_dir)
    part_files = list(scratch_dir.rglob("part-*.parquet"))
    assert part_files and not any(
        "price" in pq.read_schema(file).names for file in part_files
    )
