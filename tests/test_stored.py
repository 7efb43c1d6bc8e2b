"""Tests that stored tables handle failed writes, replayed batches and concurrent writers."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from martwright.sources.stored import (
    IndexedTable,
    KeyedTable,
    PartitionedTable,
    StoredTable,
    read_table,
)
from tests.support import make_df, sum_plan_metric, collect_sorted


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    failing_df = spark.range(100, numPartitions=4).where(
        F.assert_true(F.col("id") < 90).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        table.replace(failing_df)
    assert collect_sorted(read_table(spark, str(tmp_path))) == [(0,), (1,), (2,)]


def test_replace_keeps_previous_snapshot_readable(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.where("id > 0"))
    assert (collect_sorted(snapshot_df), collect_sorted(table.read())) == (
        [(0,), (1,)],
        [(1,)],
    )
    (unused_folder,) = table.unused_folders()
    assert spark.read.parquet(unused_folder).count() == 2


def test_append_skips_replayed_batches(spark, tmp_path):
    for batch_id in (0, 1, 1, 0):
        StoredTable(spark, str(tmp_path)).append(
            spark.range(batch_id, batch_id + 1), batch_id
        )
    assert collect_sorted(read_table(spark, str(tmp_path))) == [(0,), (1,)]


def test_appends_are_compacted_without_losing_rows(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.max_folders = 3
    for batch_id in [*range(8), 7]:
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert collect_sorted(table.read()) == collect_sorted(spark.range(8))
    assert len(table.version.folders) <= 3


def test_concurrent_writer_fails_on_commit_conflict(spark, tmp_path):
    writer = StoredTable(spark, str(tmp_path))
    stale_writer = StoredTable(spark, str(tmp_path))
    writer.append(spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.append(spark.range(5))
    assert read_table(spark, str(tmp_path)).count() == 1


def test_read_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No table"):
        read_table(spark, str(tmp_path))


def test_append_rejects_missing_column(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(make_df(spark, "a int, b int", [(1, 2)]))
    with pytest.raises(Exception, match="`b`"):
        table.append(make_df(spark, "a int", [(1,)]))


@pytest.mark.parametrize(
    "base_rows", [3, 50_000], ids=["into the base", "among themselves"]
)
def test_upserts_replace_all_rows_per_key_and_are_compacted(spark, tmp_path, base_rows):
    table = KeyedTable(spark, str(tmp_path), ["k"])
    table.max_folders = 3
    table.replace(
        spark.range(base_rows).select(F.col("id").alias("k"), F.lit("base").alias("v"))
    )
    for updates in (
        [(1, "a"), (1, "b"), (None, "a")],
        [(2, "c"), (None, "d")],
        [(1, "e")],
        [],
    ):
        table.upsert(make_df(spark, "k long, v string", updates).coalesce(1))

    current_df = read_table(spark, str(tmp_path))
    assert collect_sorted(current_df.where("v != 'base'")) == [
        (None, "d"),
        (1, "e"),
        (2, "c"),
    ]
    assert current_df.count() == base_rows + 1
    assert len(table.version.folders) == (2 if base_rows == 3 else 3)


def test_replace_partitions_overwrites_only_listed_partitions(spark, tmp_path):
    january, february, march = (date(2018, month, 1) for month in (1, 2, 3))
    table = PartitionedTable(spark, str(tmp_path), "month")
    table.replace(
        make_df(spark, "month date, n int", [(january, 1), (february, 2), (None, 3)])
    )
    january_files = table.read_partitions([january]).inputFiles()

    replacement_df = make_df(spark, "month date, n int", [(march, 2), (march, 3)])
    table.replace_partitions(replacement_df, [february, march, None])
    assert collect_sorted(read_table(spark, str(tmp_path))) == [
        (january, 1),
        (march, 2),
        (march, 3),
    ]
    assert table.read_partitions([january]).inputFiles() == january_files


@pytest.mark.parametrize(
    ("kind", "notes"), [(IndexedTable, ["new", "old"]), (KeyedTable, ["new"])]
)
def test_selective_lookup_prunes_scan_of_large_table(spark, tmp_path, kind, notes):
    table = kind(spark, str(tmp_path), ["id"])
    table.row_group_bytes = 1 << 16
    table.replace(spark.range(1_000_000).withColumn("note", F.lit("old")))
    table.append(make_df(spark, "id bigint, note string", [(7, "new"), (None, "null")]))

    matched_df = table.rows_for(
        make_df(spark, "id int", [(7,), (7,), (None,), *[(-n,) for n in range(1, 12)]])
    )
    assert collect_sorted(matched_df) == [
        (None, "null"),
        *[(7, note) for note in notes],
    ]
    assert sum_plan_metric(matched_df, "Scan parquet", "numOutputRows") < 150_000
    assert table.rows_for(spark.range(8, 500_008)).count() == 500_000
