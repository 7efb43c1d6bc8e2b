"""Profiling jobs for each source, plus a job that profiles all eight CSV exports.

A profile consists of three tables under ``<output_dir>/<source>/``: ``report``, ``column_types``
and ``first_rows``. The jobs that read CSV files also write ``histograms`` with their bin edges and
``frequencies`` in display order. Rerunning a job overwrites its tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.concurrency import map_concurrently
from martwright.operators.grouping import summarize
from martwright.operators.profiling import column_overview
from martwright.operators.reshape import with_labels, union_all
from martwright.plans.profile.report import get_chart_builders, profile_table
from martwright.plans.profile.specs import SPECS
from martwright.sources import schemas
from martwright.sources.exports import land_sources
from martwright.sources.raw_tables import RawTables
from martwright.sources.stored import write_output_tables
from martwright.workspace import materialize, resolve_output_dir, new_scratch_path


def profile_all_sources(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Write a profile for each of the eight CSV exports and return an overview of their columns."""
    raw = land_sources(
        spark, input_dir, new_scratch_path(spark, "landed"), tuple(SPECS)
    )

    def write_profile(source: str) -> DataFrame:
        source_df, spec = raw[source], SPECS[source]
        overview_df = materialize(column_overview(raw.source_rows(source)))
        builders = profile_table(source_df, spec, overview_df) | get_chart_builders(
            source_df, spec
        )
        write_output_tables(spark, f"{output_dir}/{source}", builders)
        return with_labels(overview_df, table_name=source)

    return union_all(map_concurrently(spark, write_profile, SPECS))


def publish_profile_charts(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Write only the ``histograms`` and ``frequencies`` chart tables for the eight CSV exports.

    Returns one row per chart with its size and highest bar. Ties go to the first bar.
    """
    raw = land_sources(
        spark, input_dir, new_scratch_path(spark, "landed"), tuple(SPECS)
    )

    def write_charts(source: str) -> DataFrame:
        written_tables = write_output_tables(
            spark,
            f"{output_dir}/{source}",
            get_chart_builders(raw[source], SPECS[source]),
        )
        return with_labels(union_all(written_tables.values()), table_name=source)

    bar_height = F.coalesce("n_values", "n_rows")
    bar_position = F.coalesce("position", "bin")
    bar_struct = F.struct(
        bar_position.alias("peak_position"),
        bar_height.alias("peak_count"),
        F.col("bin_lo").alias("peak_lo"),
        F.col("bin_hi").alias("peak_hi"),
        F.col("value").alias("peak_value"),
    )
    chart_kind = (
        F.when(F.isnull("bin"), "frequency").otherwise("histogram").alias("kind")
    )
    charts_df = summarize(
        union_all(map_concurrently(spark, write_charts, SPECS)),
        ["table_name", "column_name", chart_kind],
        n_bars=F.count("*"),
        n_values=F.sum(bar_height),
        peak=F.min_by(bar_struct, F.struct(-bar_height, bar_position)),
    )
    return charts_df.select("*", "peak.*").drop("peak")


def profile_source(
    spark: SparkSession, data_dir: str, source: str, output_dir: str | None = None
) -> DataFrame:
    """Write the report, column types and first rows of one raw table, and return the report."""
    builders = profile_table(RawTables.at(spark, data_dir)[source], SPECS[source])
    profile_dir = resolve_output_dir(spark, output_dir, "profile")
    return write_output_tables(spark, f"{profile_dir}/{source}", builders)["report"]


def profile_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the orders: nulls, most frequent values, id uniqueness, statuses and date range."""
    return profile_source(spark, data_dir, schemas.ORDERS, output_dir)


def profile_order_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the items: nulls, statistics, key checks, and price and freight histograms."""
    return profile_source(spark, data_dir, schemas.ORDER_ITEMS, output_dir)


def profile_order_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the payments: nulls, statistics, key checks, payment types and two histograms."""
    return profile_source(spark, data_dir, schemas.ORDER_PAYMENTS, output_dir)


def profile_order_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the reviews: nulls, score statistics and counts, key checks and date range."""
    return profile_source(spark, data_dir, schemas.ORDER_REVIEWS, output_dir)


def profile_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the products: nulls, statistics, id uniqueness, categories and four histograms."""
    return profile_source(spark, data_dir, schemas.PRODUCTS, output_dir)


def profile_sellers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the sellers: nulls, zip prefix statistics, id uniqueness, cities and states."""
    return profile_source(spark, data_dir, schemas.SELLERS, output_dir)


def profile_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the customers: nulls, zip prefix statistics, both ids' uniqueness, cities, states."""
    return profile_source(spark, data_dir, schemas.CUSTOMERS, output_dir)


def profile_geolocation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the geolocation data: nulls, coordinate statistics, duplicates, cities and states."""
    return profile_source(spark, data_dir, schemas.GEOLOCATION, output_dir)
