"""Helpers for creating, combining and reshaping DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from martwright.functions import column_named
from martwright.functions.numbers import nan_as_null


def literal_table(spark: SparkSession, **columns: Iterable) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so Spark knows its exact size."""
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any query plan."""
    return spark.createDataFrame([], schema).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_labels(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend a literal string column per label to identify the source of rows in a union."""
    return df.select(*[F.lit(value).alias(name) for name, value in labels.items()], "*")


def stack_columns(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    as_type: str | None = None,
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value``, dropping null values.

    The ``keep`` columns are retained as identifiers. If ``columns`` have different types, pass
    ``as_type`` to cast them to a common type.
    """
    if as_type:
        df = df.withColumns(
            {name: column_named(name).cast(as_type) for name in columns}
        )
    unpivoted = df.unpivot(
        list(keep), list(map(column_named, columns)), "column_name", "value"
    )
    return unpivoted.where(F.col("value").isNotNull())


def unstack_columns(
    df: DataFrame, columns: Sequence[str], value_col: str, keep: Sequence[str]
) -> DataFrame:
    """Reverse ``stack_columns``: pivot ``value_col`` into ``columns``, grouped by ``keep``."""
    pivot_exprs = [
        F.when(F.col("column_name") == name, F.col(value_col)) for name in columns
    ]
    return df.groupBy(*keep).agg(*map(F.max, pivot_exprs)).toDF(*keep, *columns)


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [
        f.name for f in df.schema if isinstance(f.dataType, DoubleType | FloatType)
    ]
    replacements = {name: nan_as_null(column_named(name)) for name in float_cols}
    return df.withColumns(replacements) if replacements else df


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    return df.where(
        reduce(lambda a, b: a & b, [F.col(name).isNotNull() for name in columns])
    )
