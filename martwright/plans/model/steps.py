"""Individual transformation steps of the model, each applied to a full table.

Use these to inspect intermediate results when debugging a value in the star schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.numbers import money_sum
from martwright.operators.grouping import (
    keep_first,
    summarize_non_null_keys,
    with_group_measures,
)
from martwright.operators.joins import (
    lookup,
    pair_up,
    translate,
    add_placeholder_parents,
)
from martwright.operators.numbering import with_position
from martwright.operators.ordered import running_count, scan
from martwright.plans.model import tables
from martwright.sources.raw_tables import RawTables
from martwright.sources.schemas import (
    ANSWERED_AT,
    CATEGORY,
    CUSTOMER_ADDRESS,
    DELIVERED_AT,
    ORDERS,
    PURCHASED_AT,
    ROW_SEQ,
)


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each order row's purchase and delivery timestamps, pruning unused columns."""
    orders = RawTables.at(spark, data_dir).orders
    return orders.select(ROW_SEQ, "order_id", PURCHASED_AT, DELIVERED_AT)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the two misspelled product columns."""
    return RawTables.at(spark, data_dir).products.withColumnsRenamed(
        tables.COLUMN_RENAMES
    )


def assign_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``item_total`` (price plus freight) to each item; it is null if either input is null."""
    items = RawTables.at(spark, data_dir).order_items
    return items.withColumn("item_total", F.col("price") + F.col("freight_value"))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the location points; nulls compare equal."""
    points = tables.select_location_points(RawTables.at(spark, data_dir).geolocation)
    return points.drop(ROW_SEQ).distinct()


def group_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's centroid without deduplicating, to show the bias from duplicates."""
    points = tables.select_location_points(RawTables.at(spark, data_dir).geolocation)
    return summarize_non_null_keys(
        points, tables.LOCATION_COLUMNS, lat=F.avg("lat"), lng=F.avg("lng")
    )


def sort_by_group_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a row number, ``position``, to the location lookup by zip prefix, city and state."""
    locations = tables.location_lookup(RawTables.at(spark, data_dir).geolocation)
    return scan(locations, [], tables.LOCATION_COLUMNS, position=running_count())


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer row its source position as a surrogate key, before deduplication."""
    return with_position(
        RawTables.at(spark, data_dir).customers, ROW_SEQ, "customer_key"
    )


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by customer id, keeping the entire first row; null ids form one group."""
    return keep_first(RawTables.at(spark, data_dir).customers, ["customer_id"], ROW_SEQ)


def join_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add coordinates to each customer row by exact match on zip prefix, city and state."""
    raw = RawTables.at(spark, data_dir)
    locations = tables.location_lookup(raw.geolocation)
    return tables.with_coordinates(raw.customers, CUSTOMER_ADDRESS, locations)


def build_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last translation of each category with its product row count."""
    raw = RawTables.at(spark, data_dir)
    counts = summarize_non_null_keys(raw.products, [CATEGORY], n_products=F.count("*"))
    return (
        tables.build_category_lookup(raw.translation)
        .join(counts, CATEGORY, "left")
        .fillna(0)
    )


def translate_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate each product's category to English, leaving unmapped categories unchanged."""
    raw = RawTables.at(spark, data_dir)
    return translate(
        raw.products, CATEGORY, tables.build_category_lookup(raw.translation)
    )


def group_sum_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total payment value and maximum instalment count per payment type."""
    return summarize_non_null_keys(
        RawTables.at(spark, data_dir).order_payments,
        ["payment_type"],
        total_payment_value=money_sum("payment_value"),
        payment_installments=F.max("payment_installments"),
    )


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average all review scores per order, to show the effect of follow-up reviews."""
    reviews = RawTables.at(spark, data_dir).order_reviews
    return summarize_non_null_keys(
        reviews, ["order_id"], mean_review_score=F.avg("review_score")
    )


def group_max_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``latest_answer``, the order's latest answer timestamp, to each review."""
    reviews = RawTables.at(spark, data_dir).order_reviews
    return with_group_measures(reviews, ["order_id"], latest_answer=F.max(ANSWERED_AT))


def filter_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to the reviews at each order's latest answer timestamp, which determine its score."""
    reviews = group_max_window(spark, data_dir)
    return reviews.where(F.col(ANSWERED_AT) == F.col("latest_answer")).drop(
        "latest_answer"
    )


def join_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join items to orders with null-safe equality; duplicate order rows fan out the items."""
    raw = RawTables.at(spark, data_dir)
    orders = add_placeholder_parents(
        raw.source_rows(ORDERS), raw.order_items, "order_id"
    )
    return pair_up(raw.order_items, orders, "order_id", match_nulls=True)


def lookup_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the seller's surrogate key to each item, or null for an unknown seller."""
    raw = RawTables.at(spark, data_dir)
    return tables.with_surrogate_key(
        raw.order_items, tables.build_key_map(raw.sellers, "seller"), "seller"
    )


def join_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the order-level payment total and instalment count to each item."""
    raw = RawTables.at(spark, data_dir)
    return lookup(
        raw.order_items, tables.payment_totals(raw.order_payments), "order_id"
    )
