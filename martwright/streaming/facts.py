"""Streaming joins that incrementally append their results to stored tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.concurrency import map_concurrently
from martwright.functions.times import SECONDS_PER_DAY, hours_between, seconds_between
from martwright.operators.joins import pair_up, add_placeholder_parents
from martwright.operators.reshape import drop_nulls, union_all
from martwright.plans.model.tables import (
    SURROGATE_KEYS,
    build_key_map,
    with_surrogate_key,
)
from martwright.sources.raw_tables import RawTables
from martwright.sources.schemas import (
    ANSWERED_AT,
    ORDER_ITEMS,
    ORDER_REVIEWS,
    ORDERS,
    PURCHASED_AT,
    ROW_SEQ,
)
from martwright.sources.stored import IndexedTable, StoredTable
from martwright.streaming.runner import (
    DEFAULT_OPTIONS,
    StreamOptions,
    read_file_stream,
    run_stream,
)
from martwright.workspace import checkpointed, materialize

# A review matches an order only if it is answered within this many days after the purchase.
REVIEW_WINDOW_DAYS = 30


def append_item_facts(
    spark: SparkSession,
    inbox: str,
    data_dir: str,
    output_dir: str,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Append incoming items to ``fact_items``, enriched with order data and three dimension keys.

    Orders and dimensions come from the raw tables in ``data_dir``. Their key maps are computed and
    stored once, before the stream starts, so each batch reads only the rows it references.
    """
    raw = RawTables.at(spark, data_dir)
    orders = raw.orders.withColumnRenamed(ROW_SEQ, "order_row_seq")
    orders = orders.select(
        "order_row_seq", "order_id", "customer_id", "order_status", PURCHASED_AT
    )
    customers = materialize(build_key_map(raw.customers, "customer"))
    # An orphan item has no customer ID, so it maps to the dimension member with a null ID.
    (null_customer_key,) = (
        customers.where(F.isnull("customer_id")).agg(F.max("customer_key")).first()
    )
    customer_key = F.when(F.isnull("order_row_seq"), null_customer_key).otherwise(
        F.col("customer_key")
    )
    lookup_dfs = {
        "order": with_surrogate_key(orders, customers, "customer").drop("customer_id"),
        "seller": build_key_map(raw.sellers, "seller"),
        "product": build_key_map(raw.products, "product"),
    }
    lookup_tables = {
        name: IndexedTable(spark, f"{output_dir}/key_maps/{name}", [f"{name}_id"])
        for name in lookup_dfs
    }
    map_concurrently(
        spark, lambda name: lookup_tables[name].replace(lookup_dfs[name]), lookup_tables
    )

    items = read_file_stream(spark, inbox, ORDER_ITEMS, options)
    table = StoredTable(spark, f"{output_dir}/fact_items")
    table.declare(_build_item_facts(items, lookup_dfs).schema)

    def process_batch(new_items: DataFrame, batch_id: int) -> None:
        matched_dfs = map_concurrently(
            spark, lambda name: lookup_tables[name].rows_for(new_items), lookup_tables
        )
        batch_lookups = dict(zip(lookup_tables, matched_dfs, strict=True))
        batch_orders = add_placeholder_parents(
            checkpointed(batch_lookups["order"]), new_items, "order_id"
        )
        batch_lookups["order"] = batch_orders.withColumn("customer_key", customer_key)
        table.append(_build_item_facts(new_items, batch_lookups), batch_id)

    run_stream(items, process_batch, f"{table.path}/progress", options)
    return table.read()


def _build_item_facts(
    items: DataFrame, lookup_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    items = with_surrogate_key(
        with_surrogate_key(items, lookup_dfs["seller"], "seller"),
        lookup_dfs["product"],
        "product",
    )
    return pair_up(items, lookup_dfs["order"], "order_id", match_nulls=True).select(
        F.col(ROW_SEQ).alias("item_row_seq"),
        "order_row_seq",
        "order_id",
        "order_item_id",
        "price",
        "freight_value",
        "order_status",
        PURCHASED_AT,
        *SURROGATE_KEYS,
    )


def match_reviews_to_orders(
    spark: SparkSession,
    order_inbox: str,
    review_inbox: str,
    output_dir: str,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Join order rows to reviews answered within 30 days and append them to ``matched_reviews``.

    Either side may arrive first, with unbounded delay, so no rows can be evicted. Both sides are
    therefore stored as narrow tables instead of join state, which also lets Spark split a skewed
    order key. Each match is emitted by the batch that delivers the later of its two rows, and a
    batch reads only the stored rows for its own order IDs.
    """
    orders = read_file_stream(spark, order_inbox, ORDERS, options)
    orders = drop_nulls(orders, "order_id", PURCHASED_AT).select(
        F.col(ROW_SEQ).alias("order_row_seq"), "order_id", PURCHASED_AT
    )
    reviews = read_file_stream(spark, review_inbox, ORDER_REVIEWS, options)
    reviews = drop_nulls(reviews, "order_id", ANSWERED_AT).select(
        F.col(ROW_SEQ).alias("review_row_seq"), "order_id", "review_score", ANSWERED_AT
    )

    matches = StoredTable(spark, f"{output_dir}/matched_reviews")
    seen_orders = IndexedTable(spark, f"{output_dir}/seen_orders", ["order_id"])
    seen_reviews = IndexedTable(spark, f"{output_dir}/seen_reviews", ["order_id"])
    matches.declare(_join_order_reviews(orders, reviews).schema)
    seen_orders.declare(orders.schema)
    seen_reviews.declare(reviews.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_orders = drop_nulls(batch_df, "order_row_seq").select(*orders.columns)
        new_reviews = drop_nulls(batch_df, "review_row_seq").select(*reviews.columns)
        new_order_matches = _join_order_reviews(
            new_orders, seen_reviews.rows_for(new_orders).union(new_reviews)
        )
        seen_order_matches = _join_order_reviews(
            seen_orders.rows_for(new_reviews), new_reviews
        )
        # Commit matches first, so the seen tables hold only earlier batches whenever the join runs.
        matches.append(new_order_matches.union(seen_order_matches), batch_id)
        rows_by_table = {seen_orders: new_orders, seen_reviews: new_reviews}
        map_concurrently(
            spark,
            lambda table: table.append(rows_by_table[table], batch_id),
            rows_by_table,
        )

    run_stream(
        union_all([orders, reviews]), process_batch, f"{matches.path}/progress", options
    )
    return matches.read()


def _join_order_reviews(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    is_within_window = seconds_between(PURCHASED_AT, ANSWERED_AT).between(
        0, REVIEW_WINDOW_DAYS * SECONDS_PER_DAY
    )
    joined_df = pair_up(orders, reviews, "order_id").where(is_within_window)
    return joined_df.select(
        "order_row_seq",
        "review_row_seq",
        "order_id",
        "review_score",
        hours_between(PURCHASED_AT, ANSWERED_AT).alias("hours_to_review"),
    )
