"""Tests that exports preserve row order and are written and read without unnecessary copies."""

import random
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martwright.sources import csv_files
from martwright.sources.exports import export_sources, load_sources
from martwright.sources.folders import HadoopFolder
from martwright.sources.raw_tables import RawTables, table_path
from martwright.sources.scans import pin_file_splits
from martwright.sources.schemas import ROW_SEQ, SELLERS
from tests.support import make_raw_table, collect_sorted


@pytest.mark.parametrize(
    ("files", "is_shuffled"),
    [
        (
            [[], [9, 7, 8], [2, 1], *[[n] for n in range(30, 9, -1)], [3, 6, 4, 5]],
            False,
        ),
        ([[1, 4, 5], [2, 3, 6]], True),
    ],
    ids=["apart", "interleaved"],
)
def test_export_shuffles_only_when_file_ranges_overlap(
    spark, tmp_path, files, is_shuffled
):
    table_dir = Path(table_path(str(tmp_path), SELLERS))
    table_dir.mkdir()
    for file_index, row_seqs in enumerate(files):
        rows = [
            {ROW_SEQ: n, "seller_id": str(n), "seller_city": "two\nlines"}
            for n in row_seqs
        ]
        pq.write_table(
            make_raw_table(SELLERS, rows), table_dir / f"{file_index}.parquet"
        )

    raw = RawTables.at(spark, str(tmp_path))
    export_dir = f"{tmp_path}/out"
    with mock.patch.object(
        csv_files, "write_csv", wraps=csv_files.write_csv
    ) as sorted_write_spy:
        export_sources(spark, raw, export_dir, [SELLERS], compression="gzip")
    loaded = collect_sorted(
        load_sources(spark, export_dir, [SELLERS])[SELLERS], ROW_SEQ, "seller_id"
    )
    assert [int(seller_id) for _, seller_id in loaded] == sorted(
        n for file in files for n in file
    )
    assert sorted_write_spy.called == is_shuffled


def test_read_csv_does_not_materialize_input_lines(spark, tmp_path, scratch_dir):
    rng = random.Random(0)
    text = "id\n" + "".join(f"x{rng.randbytes(16).hex()}\n" for _ in range(20_000))
    (tmp_path / "ids.csv").write_text(text)
    scratch = HadoopFolder(spark, str(scratch_dir))
    size_before = scratch.size()
    assert csv_files.read_csv(spark, f"{tmp_path}/ids.csv").count() == 20_000
    assert scratch.size() - size_before < len(text) / 20


def test_pinned_scan_preserves_splits_and_bytes_after_config_change(spark, tmp_path):
    # The invalid UTF-8 is synthetic.
    lines = [b"%04d\xff" % i for i in range(1000)]
    (tmp_path / "lines.txt").write_bytes(b"\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    pinned_df = pin_file_splits(session.read.text(f"{tmp_path}/lines.txt"))

    def collect_with_partition_id() -> list[tuple]:
        return collect_sorted(
            pinned_df.select(F.col("value").cast("binary"), F.spark_partition_id())
        )

    baseline = collect_with_partition_id()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    assert (
        collect_with_partition_id() == baseline
        and [line for line, _ in baseline] == lines
    )
    assert len({partition_id for _, partition_id in baseline}) > 1
