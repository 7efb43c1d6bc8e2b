"""Helpers to build small test tables and compare results."""

import math
import os
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.plain_sql import SHARED_CTES_PATH, with_ctes
from martwright.sources.folders import HadoopFolder
from martwright.sources.raw_tables import table_path
from martwright.sources.schemas import ROW_SEQ, TABLE_SCHEMAS

# Disable broadcast joins and partition coalescing so small tables are planned like large ones.
# The time zone has a daylight saving gap: the first hour of 2017-10-15 does not exist.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.session.timeZone": "America/Sao_Paulo",
}

_SPARK_TYPE_NAMES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def make_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from ``rows``, with ``schema`` as a DDL string or ``StructType``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_raw_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build raw table ``name``. Omitted columns are null; ``row_seq`` defaults to input order."""
    records = [{ROW_SEQ: 100 * index, **row} for index, row in enumerate(rows, start=1)]
    return pa.Table.from_pylist(records, to_arrow_schema(TABLE_SCHEMAS[name]))


def write_raw_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all raw tables to ``data_dir`` and return its path. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_raw_table(name, tables.get(name, [])), table_path(str(data_dir), name)
        )
    return str(data_dir)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df``, or only the given ``columns``, as sorted tuples with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(
        zip(*[column.to_pylist() for column in table.columns], strict=True)
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort ``rows`` with nulls first. Floats are compared last, as they may differ slightly."""

    def sort_key(row: tuple) -> tuple:
        exact = [
            (0,) if cell is None or isinstance(cell, float) else (1, cell)
            for cell in row
        ]
        floats = [
            cell if math.isfinite(cell) else 0
            for cell in row
            if isinstance(cell, float)
        ]
        return (
            exact,
            [cell is not None for cell in row],
            [float(f"{x:.9g}") for x in floats],
        )

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, in any order and within floating-point tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each raw table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(table_path(data_dir, name))
        files = path / "*.parquet" if path.is_dir() else path
        if path.exists():
            connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def query_duckdb(data_dir: str, query: str) -> list[tuple]:
    """Run ``query`` in DuckDB and return its rows. It may use the CTEs shared by all jobs."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(with_ctes(SHARED_CTES_PATH, query)).fetchall()


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` has the same schema and rows as the result of ``query`` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        types = [
            _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        schema = list(zip(expected.columns, types, strict=True))
        assert df.dtypes == schema, f"{df.dtypes} != {schema}"
        assert_same_rows(collect_sorted(df), expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df``, which is the final AQE plan once it has executed."""
    plan = df._jdf.queryExecution().executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.executedPlan()
    return plan.toString()


def sum_plan_metric(df: DataFrame, node_prefix: str, metric: str) -> int:
    """Sum ``metric`` over plan nodes whose name starts with ``node_prefix``. Run ``df`` first."""

    def visit(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return visit(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return visit(node.plan())
        value = (
            node.metrics().apply(metric).value()
            if node.nodeName().startswith(node_prefix)
            else 0
        )
        return value + sum(
            visit(node.children().apply(i)) for i in range(node.children().size())
        )

    return visit(df._jdf.queryExecution().executedPlan())


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert the plan has no cross joins, row-wise Python UDFs or single-partition windows."""
    pattern = r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Window .*\n.*\n.*\n.*SinglePartition"
    assert not re.findall(pattern, get_physical_plan(df))


def name_of(parameter: object) -> str | None:
    """Return the parameter's ``__name__``, if any, for use as a pytest ID."""
    return getattr(parameter, "__name__", None)


class Stop(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping_at(table: str, version: int, published: bool = False) -> Iterator[None]:
    """Raise ``Stop`` just before publishing ``version`` of ``table``, or after if ``published``."""
    publish_text = HadoopFolder.publish_text

    def publish_or_crash(folder: HadoopFolder, name: str, text: str) -> None:
        should_crash = (
            Path(folder.path).parent.name == table and int(Path(name).stem) == version
        )
        if published or not should_crash:
            publish_text(folder, name, text)
        if should_crash:
            raise Stop

    with mock.patch.object(HadoopFolder, "publish_text", publish_or_crash):
        yield


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
