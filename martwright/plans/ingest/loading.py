"""Control totals for reconciling a load against the source system."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StringType, TimestampNTZType

from martwright.operators.profiling import aggregate_per_column
from martwright.operators.reshape import with_labels, union_all
from martwright.sources.exports import ALL_SOURCES, land_sources
from martwright.sources.schemas import ROW_SEQ


def land_exports(spark: SparkSession, input_dir: str, data_dir: str) -> DataFrame:
    """Load the nine CSV exports into the raw tables that all jobs read; return control totals."""
    raw = land_sources(spark, input_dir, data_dir)
    return compute_load_totals({name: raw[name] for name in ALL_SOURCES})


def compute_load_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute control totals, with one row per ``table_name`` and source column.

    The totals are ``n_rows``, ``nulls`` and, depending on the data type, ``text_chars`` (excluding
    CR and LF, which a load may normalize), ``num_sum`` or ``max_ts``.
    """
    return union_all(
        with_labels(_compute_column_totals(df.drop(ROW_SEQ)), table_name=name)
        for name, df in tables.items()
    )


def _compute_column_totals(df: DataFrame) -> DataFrame:
    def restrict_to_type(
        input_type: type, result_type: str, aggregate: Callable[[str], Column]
    ) -> Callable:
        def aggregate_or_null(name: str) -> Column:
            type_matches = isinstance(df.schema[name].dataType, input_type)
            return (aggregate(name) if type_matches else F.lit(None)).cast(result_type)

        return aggregate_or_null

    def count_characters(name: str) -> Column:
        return F.sum(F.length(F.translate(name, "\r\n", "")))

    def sum_numeric(name: str) -> Column:
        # Cast integers to decimal so that large sums do not overflow.
        is_integer = isinstance(df.schema[name].dataType, IntegralType)
        return F.sum(F.col(name).cast("decimal(20,0)") if is_integer else name)

    return aggregate_per_column(
        df,
        df.columns,
        n_rows=lambda name: F.count("*"),
        nulls=lambda name: F.count("*") - F.count(name),
        text_chars=restrict_to_type(StringType, "bigint", count_characters),
        num_sum=restrict_to_type(NumericType, "double", sum_numeric),
        max_ts=restrict_to_type(TimestampNTZType, "timestamp_ntz", F.max),
    )
