"""Referentially consistent sampling of the order tables, for exploration."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.grouping import summarize
from martwright.operators.joins import having_match
from martwright.operators.reshape import with_labels, union_all
from martwright.sources.raw_tables import RawTables
from martwright.sources.schemas import (
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    ORDERS,
)
from martwright.sources.stored import write_output_tables
from martwright.workspace import resolve_output_dir

_ROW_COUNT_SOURCES = {
    "n_order_rows": ORDERS,
    "n_items": ORDER_ITEMS,
    "n_payments": ORDER_PAYMENTS,
    "n_reviews": ORDER_REVIEWS,
}


def sample_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = 0.1,
) -> DataFrame:
    """Write a deterministic sample of the orders with all their items, payments and reviews.

    Returns each sampled order's row counts in the four output tables. Sampling hashes only the id,
    so it is stable across reruns and data growth, and each table is filtered before any shuffle.
    """
    raw = RawTables.at(spark, data_dir)
    samples = {
        name: raw[name].where(_is_sampled(fraction))
        for name in _ROW_COUNT_SOURCES.values()
    }
    sampled_ids_df = samples[ORDERS].select("order_id").distinct()
    for name in (ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS):
        samples[name] = having_match(samples[name], sampled_ids_df, "order_id")

    written_tables = write_output_tables(
        spark, resolve_output_dir(spark, output_dir, "sample"), samples
    )
    order_ids_df = union_all(
        with_labels(df.select("order_id"), table=name)
        for name, df in written_tables.items()
    )
    aggregations = {
        alias: F.count_if(F.col("table") == name)
        for alias, name in _ROW_COUNT_SOURCES.items()
    }
    return summarize(order_ids_df, ["order_id"], **aggregations)


def _is_sampled(fraction: float) -> Column:
    normalized_hash = F.shiftrightunsigned(F.xxhash64("order_id"), 11) / 2**53
    return F.col("order_id").isNotNull() & (normalized_hash < fraction)
