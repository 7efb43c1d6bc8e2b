"""End-to-end job that builds and writes the star schema from a directory of CSV exports."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.grouping import summarize
from martwright.operators.reshape import with_labels, union_all
from martwright.plans.model import tables
from martwright.sources.exports import land_sources
from martwright.sources.raw_tables import RawTables
from martwright.sources.stored import write_output_tables
from martwright.workspace import new_scratch_path

logger = logging.getLogger(__name__)


def build_star_schema(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Build seven star schema tables in ``output_dir`` from the nine CSV exports in ``input_dir``.

    Returns control totals for the written tables (see ``compute_control_totals``). A value that
    cannot be parsed as its declared type fails the job before any table changes. Reruns, including
    after an interruption, replace each table atomically.
    """
    raw = land_sources(spark, input_dir, new_scratch_path(spark, "landed"))
    star_tables = write_star_schema(spark, raw, output_dir)
    report = {"row_counts": row_counts(raw, star_tables["fact_order_items"])}
    written_reports = write_output_tables(spark, f"{output_dir}/reports", report)
    logger.info("Row counts: %s", written_reports["row_counts"].first().asDict())
    return compute_control_totals(star_tables)


def write_star_schema(
    spark: SparkSession, raw: RawTables, output_dir: str
) -> dict[str, DataFrame]:
    """Write the seven tables and return them keyed by name.

    Each stage reads the persisted output of earlier stages, which avoids recomputation and ensures
    referential integrity between the fact table and its dimensions.
    """
    independent_tables = {
        "geolocation_cleaned": tables.location_lookup(raw.geolocation),
        "dim_products": tables.build_product_dimension(raw.products, raw.translation),
        "payments_agg": tables.payment_totals(raw.order_payments),
        "latest_review_scores": tables.review_scores(raw.order_reviews),
    }
    star_tables = write_output_tables(spark, output_dir, independent_tables)

    geocoded_dimensions = {
        "dim_customers": tables.build_customer_dimension(
            raw.customers, star_tables["geolocation_cleaned"]
        ),
        "dim_sellers": tables.build_seller_dimension(
            raw.sellers, star_tables["geolocation_cleaned"]
        ),
    }
    star_tables |= write_output_tables(spark, output_dir, geocoded_dimensions)

    fact = tables.build_item_fact(
        raw.order_items,
        raw.orders,
        customers=star_tables["dim_customers"],
        sellers=star_tables["dim_sellers"],
        products=star_tables["dim_products"],
        payments=star_tables["payments_agg"],
        scores=star_tables["latest_review_scores"],
    )
    return star_tables | write_output_tables(
        spark, output_dir, {"fact_order_items": fact}
    )


def row_counts(raw: RawTables, fact: DataFrame) -> DataFrame:
    """Return one row of ``item_rows``, ``order_rows`` and ``fact_rows`` to detect join fan-out."""
    inputs = {"item_rows": raw.order_items, "order_rows": raw.orders, "fact_rows": fact}
    tagged = union_all(
        df.select(F.lit(name).alias("table")) for name, df in inputs.items()
    )
    return summarize(
        tagged, [], **{name: F.count_if(F.col("table") == name) for name in inputs}
    )


def compute_control_totals(star_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``n_rows``, ``n_columns``, ``null_cells`` and ``key_sum`` per ``table_name``."""
    return union_all(
        with_labels(_compute_table_totals(df), table_name=name)
        for name, df in star_tables.items()
    )


def _compute_table_totals(df: DataFrame) -> DataFrame:
    key_names = [name for name in tables.SURROGATE_KEYS if name in df.columns]
    keys = [F.col(name).cast("decimal(28,0)") for name in key_names]
    return summarize(
        df,
        [],
        n_rows=F.count("*"),
        n_columns=F.lit(len(df.columns)),
        null_cells=F.count("*") * len(df.columns) - sum(map(F.count, df.columns)),
        key_sum=sum((F.zeroifnull(F.sum(key)) for key in keys), F.lit(0)).cast(
            "decimal(38,0)"
        ),
    )
