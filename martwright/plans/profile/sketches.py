"""Single-pass, fixed-memory estimates for initial profiling of very large tables."""

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.profiling import numeric_columns
from martwright.operators.quantiles import QUARTILES
from martwright.operators.reshape import with_labels, union_all
from martwright.operators.sketches import (
    estimate_distinct,
    estimate_quantiles,
    estimate_heavy_hitters,
)
from martwright.sources.raw_tables import RawTables
from martwright.sources.schemas import (
    CUSTOMERS,
    GEOLOCATION,
    ORDER_ITEMS,
    RECORD_SOURCES,
)

# Join and grouping keys where a dominant value would cause data skew.
HEAVY_HITTER_COLUMNS = {
    ORDER_ITEMS: ("seller_id", "product_id"),
    CUSTOMERS: ("customer_unique_id",),
    GEOLOCATION: ("geolocation_zip_code_prefix",),
}
HEAVY_HITTER_THRESHOLD = 0.003


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact min and max and approximate quartiles of every numeric source column."""
    raw = RawTables.at(spark, data_dir)
    sources = {name: raw.source_rows(name) for name in RECORD_SOURCES}
    return union_all(
        with_labels(estimate_quantiles(df, **QUARTILES), table_name=name)
        for name, df in sources.items()
        if numeric_columns(df)
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every source column to screen for candidate keys."""
    raw = RawTables.at(spark, data_dir)
    return union_all(
        with_labels(estimate_distinct(raw.source_rows(name)), table_name=name)
        for name in RECORD_SOURCES
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sellers, products, customers and zip prefixes covering about 0.3% of a table or more."""
    raw = RawTables.at(spark, data_dir)
    return union_all(
        estimate_heavy_hitters(raw[name].select(*keys), HEAVY_HITTER_THRESHOLD)
        for name, keys in HEAVY_HITTER_COLUMNS.items()
    )
