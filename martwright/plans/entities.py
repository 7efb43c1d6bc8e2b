"""Shared entity definitions for orders, customers, sellers, products and persons.

The source exports do not enforce primary keys, so an id may appear more than once with different
values. Deduplication keeps the first row in source order and drops rows with a null id. Strings
are compared exactly, without normalization.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.geo import great_circle_km
from martwright.operators.grouping import keep_first
from martwright.operators.joins import lookup, pair_up, translate
from martwright.operators.reshape import drop_nulls
from martwright.plans.model.tables import (
    build_category_lookup,
    location_lookup,
    with_coordinates,
)
from martwright.sources.raw_tables import RawTables
from martwright.sources.schemas import (
    CATEGORY,
    CUSTOMER_ADDRESS,
    PURCHASED_AT,
    ROW_SEQ,
    SELLER_ADDRESS,
)

# A customer id is issued per order; this column identifies the same person across orders.
PERSON_KEY = "customer_unique_id"
# Review scores at or below this threshold count as complaints.
LOW_SCORE = 2


def first_rows(df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate by ``id_col``, keeping the first row per non-null id, and drop ``row_seq``."""
    return keep_first(drop_nulls(df, id_col), [id_col], ROW_SEQ).drop(ROW_SEQ)


def orders(raw: RawTables) -> DataFrame:
    """Return one row per order, regardless of status."""
    return first_rows(raw.orders, "order_id")


def customers(raw: RawTables) -> DataFrame:
    """Return one row per customer id."""
    return first_rows(raw.customers, "customer_id")


def sellers(raw: RawTables) -> DataFrame:
    """Return one row per seller, with its initial address."""
    return first_rows(raw.sellers, "seller_id")


def products(raw: RawTables) -> DataFrame:
    """Return one row per product, with its untranslated category."""
    return first_rows(raw.products, "product_id")


def product_categories(raw: RawTables) -> DataFrame:
    """Return each ``product_id`` with its ``category``, translated to English where available."""
    untranslated = products(raw).select("product_id", F.col(CATEGORY).alias("category"))
    return translate(untranslated, "category", build_category_lookup(raw.translation))


def orders_with_customer(raw: RawTables) -> DataFrame:
    """Return all orders with the customer's person id and address, null for unmatched customers."""
    return lookup(orders(raw), customers(raw), "customer_id")


def person_orders(raw: RawTables) -> DataFrame:
    """Join orders to customers, keeping those with both a person id and a purchase timestamp."""
    valid_orders = drop_nulls(orders(raw), PURCHASED_AT, "customer_id")
    return pair_up(valid_orders, drop_nulls(customers(raw), PERSON_KEY), "customer_id")


def items_with_route(raw: RawTables) -> DataFrame:
    """Enrich each item with its order, seller and customer addresses, and their ``distance_km``."""
    locations = location_lookup(raw.geolocation)
    origins = with_coordinates(
        sellers(raw), SELLER_ADDRESS, locations, prefix="seller_"
    )
    destinations = with_coordinates(
        customers(raw), CUSTOMER_ADDRESS, locations, prefix="customer_"
    )
    items = lookup(raw.order_items, origins, "seller_id")
    items = lookup(items, lookup(orders(raw), destinations, "customer_id"), "order_id")
    distance = great_circle_km(
        "seller_lat", "seller_lng", "customer_lat", "customer_lng"
    )
    return items.withColumn("distance_km", distance)
