"""Tests that sorting preserves all rows and values while keeping the shuffle size small."""

import random
from datetime import datetime
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.sql import functions as F

from martwright.operators import sorting
from martwright.sources import csv_files
from tests.support import make_df, sum_plan_metric, collect_sorted


@pytest.mark.parametrize(
    "gathered_bytes", [1, 1 << 20], ids=["batch by batch", "all at once"]
)
def test_sort_orders_rows_across_partitions(spark, monkeypatch, gathered_bytes):
    monkeypatch.setattr(sorting, "_GATHERED_BYTES", gathered_bytes)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    keys = [None, -(2**63), *range(-50, 50), 50, 50, *range(2**63 - 40, 2**63)]
    ts = datetime(2017, 10, 15, 0, 30, 0, 250)
    expected = [(f"é{key}" if key else None, key, Decimal("1.05"), ts) for key in keys]
    schema = "`a.b` string, n bigint, price decimal(18,2), at timestamp_ntz"
    df = make_df(session, schema, expected).repartition(3)

    sorted_df = sorting.sort_by_integer_key(df, "n", rows_per_part=30)
    assert [tuple(row) for row in sorted_df.collect()] == expected
    assert sorted_df.dtypes == df.dtypes
    assert len(set(collect_sorted(sorted_df.select(F.spark_partition_id())))) > 3


@pytest.mark.parametrize(
    "keys", [[], [None] * 5, [7] * 5], ids=["no rows", "nulls", "one key"]
)
def test_sort_handles_empty_input_and_identical_keys(spark, keys):
    df = make_df(spark, "n bigint", [(key,) for key in keys])
    assert [
        row.n for row in sorting.sort_by_integer_key(df, "n", rows_per_part=2).collect()
    ] == keys


def test_sort_preserves_string_bytes(spark):
    # The invalid UTF-8 is synthetic test data.
    df = spark.range(2).withColumn("text", F.lit(b"a\xff").cast("string"))
    bytes_df = sorting.sort_by_integer_key(df, "id").select(
        F.col("text").cast("binary")
    )
    assert collect_sorted(bytes_df) == [(b"a\xff",)] * 2


def test_csv_export_sort_shuffles_fewer_bytes_than_raw_text(spark, tmp_path):
    rng = random.Random(0)
    records = [(n, rng.randbytes(16).hex()) for n in rng.sample(range(20_000), 20_000)]
    with mock.patch.object(csv_files, "_write_parts") as mock_write:
        csv_files.write_csv(
            make_df(spark, "row_seq bigint, id string", records), f"{tmp_path}/out"
        )
    sorted_df = mock_write.call_args.args[0]
    assert [tuple(row) for row in sorted_df.collect()] == sorted(records)
    assert (
        0
        < sum_plan_metric(sorted_df, "Exchange", "shuffleBytesWritten")
        < 0.8 * 32 * len(records)
    )
