"""Read and write the CSV exports of the marketplace's nine source tables."""

import re
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from martwright.concurrency import map_concurrently
from martwright.sources.csv_files import copy_as_csv, read_csv
from martwright.sources.folders import HadoopFolder
from martwright.sources.raw_tables import RawTables, table_path
from martwright.sources.scans import one_piece_per_task
from martwright.sources.schemas import SOURCE_SCHEMAS
from martwright.workspace import PARQUET_CODEC

ALL_SOURCES = tuple(SOURCE_SCHEMAS)


def load_sources(
    spark: SparkSession, input_dir: str, table_names: Sequence[str] = ALL_SOURCES
) -> dict[str, DataFrame]:
    """Load the exports in ``input_dir`` by table name, with declared schemas and in source order.

    An export is a CSV file, or a directory of them, whose name ends with its table name:
    ``orders.csv``, ``raw_orders``, ``orders.csv.gz`` and ``shop_orders_dataset.csv`` all match
    ``raw_orders``. A missing or ambiguous export raises before anything is read.
    """
    entries = HadoopFolder(spark, input_dir).names()
    paths = {name: _find_export(input_dir, entries, name) for name in table_names}
    tables = map_concurrently(
        spark,
        lambda name: read_csv(spark, paths[name], SOURCE_SCHEMAS[name]),
        table_names,
    )
    return dict(zip(table_names, tables, strict=True))


def land_sources(
    spark: SparkSession,
    input_dir: str,
    data_dir: str,
    table_names: Sequence[str] = ALL_SOURCES,
) -> RawTables:
    """Load the exports in ``input_dir`` and write them as new Parquet tables in ``data_dir``.

    The CSV is parsed and validated once, and downstream jobs read only the columns they need.
    """
    tables = load_sources(spark, input_dir, table_names)

    def write_table(name: str) -> None:
        tables[name].write.parquet(
            table_path(data_dir, name), compression=PARQUET_CODEC
        )

    map_concurrently(spark, write_table, table_names)
    return RawTables.at(spark, data_dir)


def export_sources(
    spark: SparkSession,
    raw: RawTables,
    output_dir: str,
    table_names: Sequence[str] = ALL_SOURCES,
    compression: str | None = None,
) -> None:
    """Write raw tables to ``output_dir`` as new exports that ``load_sources`` can read."""

    def export_table(name: str) -> None:
        copy_as_csv(raw[name], f"{output_dir}/{name}.csv", compression)

    with one_piece_per_task(spark):
        map_concurrently(spark, export_table, table_names)


def _find_export(input_dir: str, entries: Collection[str], name: str) -> str:
    pattern = re.compile(
        rf"(.*_)?{name.removeprefix('raw_')}(_dataset)?(\.csv(\.gz|\.bz2)?)?"
    )
    matches = [entry for entry in entries if pattern.fullmatch(entry)]
    if not matches:
        raise FileNotFoundError(f"{input_dir} holds no export for {name}.")
    if len(matches) > 1:
        raise ValueError(
            f"{input_dir} holds several exports for {name}: {', '.join(matches)}."
        )
    return f"{input_dir}/{matches[0]}"
