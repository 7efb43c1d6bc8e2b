"""DataFrame transformations that build the star schema tables from the raw tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.numbers import money_sum
from martwright.operators.grouping import (
    keep_first,
    keep_last,
    summarize_non_null_keys,
    summarize_latest,
)
from martwright.operators.joins import (
    lookup,
    pair_up,
    translate,
    add_placeholder_parents,
)
from martwright.operators.numbering import with_position
from martwright.operators.reshape import stack_columns, replace_nan_with_null
from martwright.operators.temporal import build_date_spine
from martwright.sources.schemas import (
    ANSWERED_AT,
    CATEGORY,
    CUSTOMER_ADDRESS,
    ORDER_ITEMS,
    ORDER_TIMESTAMP_COLUMNS,
    ORDERS,
    ROW_SEQ,
    SELLER_ADDRESS,
    SOURCE_SCHEMAS,
)

LOCATION_COLUMNS = ("zip_code_prefix", "city", "state")
SURROGATE_KEYS = ("customer_key", "seller_key", "product_key")
ORDER_MEASURES = ("total_payment_value", "payment_installments", "average_review_score")
ITEM_FACT_COLUMNS = (
    *SOURCE_SCHEMAS[ORDER_ITEMS].names,
    *(name for name in SOURCE_SCHEMAS[ORDERS].names if name != "order_id"),
    *SURROGATE_KEYS,
    *ORDER_MEASURES,
)

# The product export's misspelled column names and their corrections.
COLUMN_RENAMES = {
    "product_name_lenght": "product_name_length",
    "product_description_lenght": "product_description_length",
}


def select_location_points(geolocation: DataFrame) -> DataFrame:
    """Strip the ``geolocation_`` column prefix and replace NaN with null, keeping duplicates."""
    short_names = [name.removeprefix("geolocation_") for name in geolocation.columns]
    return replace_nan_with_null(geolocation.toDF(*short_names))


def location_lookup(geolocation: DataFrame) -> DataFrame:
    """Compute the mean ``lat`` and ``lng`` per zip prefix, city and state, excluding null keys.

    Points are deduplicated first so that duplicates do not bias the mean.
    """
    points = select_location_points(geolocation).drop(ROW_SEQ).distinct()
    return summarize_non_null_keys(
        points, LOCATION_COLUMNS, lat=F.avg("lat"), lng=F.avg("lng")
    )


def with_coordinates(
    df: DataFrame,
    address_columns: Sequence[str],
    locations: DataFrame,
    prefix: str = "",
) -> DataFrame:
    """Add ``lat`` and ``lng`` by joining on ``address_columns`` (zip prefix, city and state).

    All three must match exactly; otherwise the coordinates are null. ``prefix`` is prepended to the
    names of the added columns.
    """
    coordinates = locations.withColumnsRenamed(
        {"lat": f"{prefix}lat", "lng": f"{prefix}lng"}
    )
    return lookup(
        df, coordinates, dict(zip(address_columns, LOCATION_COLUMNS, strict=True))
    )


def members(source: DataFrame, entity: str) -> DataFrame:
    """Keep the first row per ``<entity>_id`` and prepend the surrogate key ``<entity>_key``.

    Null ids form one group. The key is the row's source position before deduplication, so the ids
    a, a, b get the keys 1 and 3.
    """
    key = f"{entity}_key"
    deduplicated = keep_first(
        with_position(source, ROW_SEQ, key), [f"{entity}_id"], key
    )
    return deduplicated.select(
        key, *[name for name in source.columns if name != ROW_SEQ]
    )


def build_key_map(source: DataFrame, entity: str) -> DataFrame:
    """Map natural keys to surrogate keys, which is all a fact table needs from a dimension."""
    return members(source.select(ROW_SEQ, f"{entity}_id"), entity)


def build_customer_dimension(customers: DataFrame, locations: DataFrame) -> DataFrame:
    """Build one row per customer id (not per person), with a surrogate key and coordinates."""
    return with_coordinates(members(customers, "customer"), CUSTOMER_ADDRESS, locations)


def build_seller_dimension(sellers: DataFrame, locations: DataFrame) -> DataFrame:
    """Build one row per seller id, with a surrogate key and coordinates."""
    return with_coordinates(members(sellers, "seller"), SELLER_ADDRESS, locations)


def build_category_lookup(translation: DataFrame) -> DataFrame:
    """Map categories to their English names, keeping the last entry per category."""
    return keep_last(translation, [CATEGORY], ROW_SEQ).drop(ROW_SEQ)


def build_product_dimension(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Build one row per product id with a surrogate key, corrected column names and English category."""
    renamed = members(products, "product").withColumnsRenamed(COLUMN_RENAMES)
    return translate(renamed, CATEGORY, build_category_lookup(translation))


def build_date_dimension(orders: DataFrame) -> DataFrame:
    """Build one row per day from the earliest to the latest order timestamp, keyed as yyyyMMdd."""
    days = build_date_spine(
        stack_columns(orders, ORDER_TIMESTAMP_COLUMNS, as_type="date"), "value"
    ).toDF("date")
    year = F.year("date")
    month = F.month("date")
    weekday = F.weekday("date") + 1
    return days.select(
        (year * 10_000 + month * 100 + F.day("date")).alias("date_key"),
        "date",
        year.alias("year"),
        F.quarter("date").alias("quarter"),
        month.alias("month"),
        F.date_sub("date", weekday - 1).alias("week_start"),
        weekday.alias("iso_weekday"),
        (weekday >= 6).alias("is_weekend"),
    )


def payment_aggregates() -> dict[str, Column]:
    """Return aggregate expressions for an order's payment total and maximum instalment count."""
    return {
        "total_payment_value": money_sum("payment_value"),
        "payment_installments": F.max("payment_installments"),
    }


def payment_totals(payments: DataFrame) -> DataFrame:
    """Compute ``payment_aggregates`` per order id, including duplicate rows."""
    return summarize_non_null_keys(payments, ["order_id"], **payment_aggregates())


def review_scores(reviews: DataFrame) -> DataFrame:
    """Compute each order's ``average_review_score`` over reviews at its latest answer timestamp."""
    score = F.avg("review_score")
    latest = summarize_latest(
        reviews, ["order_id"], ANSWERED_AT, average_review_score=score
    )
    return latest.drop(ANSWERED_AT)


def with_surrogate_key(df: DataFrame, dimension: DataFrame, entity: str) -> DataFrame:
    """Add ``<entity>_key`` from the dimension using a null-safe join on ``<entity>_id``."""
    natural_key = f"{entity}_id"
    return lookup(
        df,
        dimension.select(natural_key, f"{entity}_key"),
        natural_key,
        match_nulls=True,
    )


def build_item_fact(
    items: DataFrame,
    orders: DataFrame,
    *,
    customers: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    payments: DataFrame,
    scores: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build the item fact table with order columns, three dimension keys, payments and score.

    Duplicate order rows fan out their items. Orphan items still get their payments and review
    score. These order-level measures repeat on every item, so they must not be summed at this
    grain. ``keep`` lists additional item or order columns to pass through.

    Order-level data is joined before the items, so the wide fact rows are produced by the final
    join and are never shuffled.
    """
    measures = payments.join(scores, "order_id", "full")
    orders = add_placeholder_parents(orders.drop(ROW_SEQ), items, "order_id")
    orders = with_surrogate_key(
        lookup(orders, measures, "order_id"), customers, "customer"
    )
    items = with_surrogate_key(
        with_surrogate_key(items, sellers, "seller"), products, "product"
    )
    return pair_up(items, orders, "order_id", match_nulls=True).select(
        *ITEM_FACT_COLUMNS, *keep
    )


def build_order_fact(
    orders: DataFrame,
    items: DataFrame,
    *,
    customers: DataFrame,
    payments: DataFrame,
    scores: DataFrame,
) -> DataFrame:
    """Build the order fact table, whose measures can be summed. ``orders`` must have unique ids."""
    item_measures = {
        "n_items": F.count("*"),
        "n_sellers": F.count_distinct("seller_id"),
        "price_total": money_sum("price"),
        "freight_total": money_sum("freight_value"),
    }
    # Every input has one row per order, so plain joins can reuse the upstream shuffle partitioning.
    for agg_df in (
        summarize_non_null_keys(items, ["order_id"], **item_measures),
        payments,
        scores,
    ):
        orders = orders.join(agg_df, "order_id", "left")
    return with_surrogate_key(orders, customers, "customer").select(
        "order_id",
        "customer_key",
        "order_status",
        "order_purchase_timestamp",
        *[F.zeroifnull(name).alias(name) for name in item_measures],
        *ORDER_MEASURES,
    )
