"""Individual profiling checks on a single raw table, for when a full report is not needed.

Each check defaults to the table and columns it is most commonly run on.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.numbers import volume
from martwright.operators import profiling, reshape
from martwright.operators.histogram import histograms
from martwright.operators.previews import PREVIEW_ROWS, preview
from martwright.plans.profile.specs import SPECS
from martwright.sources.raw_tables import RawTables
from martwright.sources.schemas import (
    CUSTOMERS,
    GEOLOCATION,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    ORDER_TIMESTAMP_COLUMNS,
    ORDERS,
    PRODUCT_SIZE_COLUMNS,
    PRODUCTS,
    PURCHASED_AT,
    ROW_SEQ,
)


def table_shape(
    spark: SparkSession, data_dir: str, table: str = ORDER_ITEMS
) -> DataFrame:
    """Count a table's rows and source columns."""
    return profiling.table_shape(_read_source_rows(spark, data_dir, table))


def schema_info(spark: SparkSession, data_dir: str, table: str = PRODUCTS) -> DataFrame:
    """Return the position, data type and non-null count of each column."""
    return profiling.schema_info(_read_source_rows(spark, data_dir, table))


def null_counts(
    spark: SparkSession, data_dir: str, table: str = ORDER_REVIEWS
) -> DataFrame:
    """Count the null and non-null values in each column."""
    return profiling.null_counts(_read_source_rows(spark, data_dir, table))


def describe_numeric(
    spark: SparkSession, data_dir: str, table: str = ORDER_ITEMS
) -> DataFrame:
    """Return the count, mean, stddev, min, max and exact quartiles of each numeric column."""
    return profiling.describe_numeric(_read_source_rows(spark, data_dir, table))


def describe_categorical(
    spark: SparkSession, data_dir: str, table: str = ORDERS
) -> DataFrame:
    """Return the non-null count, distinct count and most frequent value of each column."""
    return profiling.describe_categorical(_read_source_rows(spark, data_dir, table))


def head_rows(
    spark: SparkSession, data_dir: str, table: str = ORDERS, n: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``n`` rows of a table in source order."""
    return preview(RawTables.at(spark, data_dir)[table], ROW_SEQ, n)


def is_unique(spark: SparkSession, data_dir: str, table: str = CUSTOMERS) -> DataFrame:
    """Check each column for uniqueness, treating null as a value."""
    df = _read_source_rows(spark, data_dir, table)
    return profiling.uniqueness(df, df.columns)


def duplicate_key_count(
    spark: SparkSession,
    data_dir: str,
    table: str = GEOLOCATION,
    columns: Sequence[str] = SPECS[GEOLOCATION].composite_key,
) -> DataFrame:
    """Count duplicate rows by ``columns``, excluding first occurrences; nulls compare equal."""
    counts = profiling.key_counts(_read_source_rows(spark, data_dir, table), [columns])
    return counts.select("key_columns", F.col("extra_rows").alias("duplicates"))


def value_counts(
    spark: SparkSession,
    data_dir: str,
    table: str = ORDER_PAYMENTS,
    column: str = "payment_type",
) -> DataFrame:
    """Count the occurrences of each non-null value in a column."""
    return profiling.value_counts(_read_source_rows(spark, data_dir, table), [column])


def sort_by_frequency(
    spark: SparkSession,
    data_dir: str,
    table: str = CUSTOMERS,
    column: str = "customer_city",
) -> DataFrame:
    """Rank a column's values by descending count, breaking ties by ascending value."""
    return profiling.rank_frequencies(
        _read_source_rows(spark, data_dir, table), [column]
    )


def sort_by_value(
    spark: SparkSession,
    data_dir: str,
    table: str = ORDER_REVIEWS,
    column: str = "review_score",
) -> DataFrame:
    """Return a column's value counts, ranked by ascending value."""
    return profiling.rank_frequencies(
        _read_source_rows(spark, data_dir, table), [column], by_value=[column]
    )


def global_min_max(
    spark: SparkSession, data_dir: str, table: str = ORDERS, column: str = PURCHASED_AT
) -> DataFrame:
    """Return the minimum and maximum of a column."""
    df = _read_source_rows(spark, data_dir, table)
    return profiling.aggregate_per_column(
        df, [column], min_value=F.min, max_value=F.max
    )


def date_range(
    spark: SparkSession,
    data_dir: str,
    table: str = ORDERS,
    columns: Sequence[str] = SPECS[ORDERS].date_range,
) -> DataFrame:
    """Return the earliest and latest timestamps across all of ``columns``."""
    return profiling.date_range(_read_source_rows(spark, data_dir, table), columns)


def histogram(
    spark: SparkSession,
    data_dir: str,
    table: str = ORDER_ITEMS,
    column: str = "price",
    bins: int = 50,
) -> DataFrame:
    """Compute an equal-width histogram of a numeric column."""
    return histograms(_read_source_rows(spark, data_dir, table), {column: bins})


def drop_nulls(
    spark: SparkSession,
    data_dir: str,
    table: str = PRODUCTS,
    column: str = "product_weight_g",
) -> DataFrame:
    """Drop rows where ``column`` is null or NaN, leaving the rows used for its statistics."""
    return reshape.drop_nulls(
        reshape.replace_nan_with_null(RawTables.at(spark, data_dir)[table]), column
    )


def stack_columns(
    spark: SparkSession,
    data_dir: str,
    table: str = ORDER_REVIEWS,
    columns: Sequence[str] = SPECS[ORDER_REVIEWS].date_range,
) -> DataFrame:
    """Unpivot columns of the same type into a single column, dropping nulls."""
    return reshape.stack_columns(
        RawTables.at(spark, data_dir)[table], columns, keep=[ROW_SEQ]
    )


def stack_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the five order timestamp columns into one row per milestone."""
    orders = RawTables.at(spark, data_dir).orders
    return reshape.stack_columns(
        orders, ORDER_TIMESTAMP_COLUMNS, keep=[ROW_SEQ, "order_id"]
    )


def product_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product row's volume in cubic centimetres, or null if a dimension is missing."""
    products = RawTables.at(spark, data_dir).products
    return products.select(
        ROW_SEQ, "product_id", volume(*PRODUCT_SIZE_COLUMNS).alias("volume")
    )


def _read_source_rows(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return RawTables.at(spark, data_dir).source_rows(table)
