"""Aggregate tables that are incrementally updated as new rows arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.numbers import safe_divide
from martwright.operators.grouping import (
    summarize,
    summarize_non_null_keys,
    summarize_latest,
)
from martwright.operators.joins import lookup
from martwright.operators.reshape import drop_nulls, union_all
from martwright.plans.incremental.feeds import revision
from martwright.plans.model.tables import (
    LOCATION_COLUMNS,
    select_location_points,
    payment_aggregates,
)
from martwright.sources.schemas import (
    ANSWERED_AT,
    GEOLOCATION,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    ORDER_UPDATES,
    ORDERS,
    PURCHASED_AT,
    ROW_SEQ,
    SOURCE_SCHEMAS,
    UPDATE_SEQ,
    UPDATED_AT,
)
from martwright.sources.stored import KeyedTable
from martwright.streaming.runner import (
    DEFAULT_OPTIONS,
    StreamOptions,
    read_file_stream,
    deduplicate_stream,
    upsert_stream,
    run_stream,
)

_REVIEW_AGGREGATE_COLUMNS = ("n_reviews", "n_scores", "score_sum")


def maintain_payment_totals(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Maintain each order's payment count, total and maximum instalments in ``payments_agg``."""
    payments = read_file_stream(spark, inbox, ORDER_PAYMENTS, options)
    totals = summarize_non_null_keys(
        payments, ["order_id"], n_payments=F.count("*"), **payment_aggregates()
    )
    table = KeyedTable(spark, f"{output_dir}/payments_agg", ["order_id"])
    return upsert_stream(totals, table, options)


def maintain_locations(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Maintain the count and mean of each location's distinct points in ``geolocation_cleaned``."""
    points = select_location_points(
        read_file_stream(spark, inbox, GEOLOCATION, options)
    ).drop(ROW_SEQ)
    # The state store compares keys as bytes, so add 0 to normalize -0.0 to 0.0.
    points = points.withColumns({axis: F.col(axis) + 0.0 for axis in ("lat", "lng")})
    locations = summarize(
        deduplicate_stream(drop_nulls(points, *LOCATION_COLUMNS)),
        LOCATION_COLUMNS,
        n_points=F.count("*"),
        lat=F.avg("lat"),
        lng=F.avg("lng"),
    )
    table = KeyedTable(spark, f"{output_dir}/geolocation_cleaned", LOCATION_COLUMNS)
    return upsert_stream(locations, table, options)


def maintain_order_state(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Maintain each order's latest update and distinct update count in ``order_state``."""
    updates = drop_nulls(
        read_file_stream(spark, inbox, ORDER_UPDATES, options), "order_id"
    )
    update_struct = F.struct(*SOURCE_SCHEMAS[ORDERS].names, UPDATED_AT, UPDATE_SEQ)
    orders = summarize(
        deduplicate_stream(updates, UPDATE_SEQ),
        ["order_id"],
        latest=F.max_by(update_struct, revision()),
        n_updates=F.count("*"),
    )
    table = KeyedTable(spark, f"{output_dir}/order_state", ["order_id"])
    return upsert_stream(orders.select("latest.*", "n_updates"), table, options)


def maintain_hourly_orders(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Maintain row and distinct order counts per wall-clock purchase hour in ``hourly_orders``."""
    orders = drop_nulls(
        read_file_stream(spark, inbox, ORDERS, options), "order_id", PURCHASED_AT
    )
    orders = orders.select(F.window(PURCHASED_AT, "1 hour").alias("hour"), "order_id")
    orders = orders.select("hour.start", "order_id").toDF("window_start", "order_id")
    # Streaming does not support distinct aggregations, so count first occurrences instead.
    flagged_orders = union_all(
        [
            orders.withColumn("is_row", F.lit(True)),
            deduplicate_stream(orders).withColumn("is_first", F.lit(True)),
        ]
    )
    window_end = (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end")
    hourly_counts = summarize(
        flagged_orders,
        ["window_start", window_end],
        n_rows=F.count("is_row"),
        n_orders=F.count("is_first"),
    )
    table = KeyedTable(spark, f"{output_dir}/hourly_orders", ["window_start"])
    return upsert_stream(hourly_counts, table, options)


def maintain_review_scores(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Maintain the mean score of each order's latest reviews in ``latest_review_scores``.

    A newer review replaces the stored aggregate, one with the same timestamp is added to it, and an
    older one is ignored. The aggregates are the only state, so superseded reviews need no storage.
    """
    reviews = read_file_stream(spark, inbox, ORDER_REVIEWS, options)
    table = KeyedTable(spark, f"{output_dir}/latest_review_scores", ["order_id"])
    table.declare(_aggregate_latest_reviews(reviews).schema)

    def process_batch(batch_reviews: DataFrame, batch_id: int) -> None:
        table.upsert(
            _merge_review_aggregates(_aggregate_latest_reviews(batch_reviews), table),
            batch_id,
        )

    run_stream(reviews, process_batch, f"{table.path}/progress", options)
    average_score = safe_divide("score_sum", "n_scores").alias("average_review_score")
    return table.read().select("order_id", "answered_at", "n_reviews", average_score)


def _aggregate_latest_reviews(reviews: DataFrame) -> DataFrame:
    return summarize_latest(
        reviews.withColumnRenamed(ANSWERED_AT, "answered_at"),
        ["order_id"],
        "answered_at",
        n_reviews=F.count("*"),
        n_scores=F.count("review_score"),
        score_sum=F.zeroifnull(F.sum(F.col("review_score").cast("double"))),
    )


def _merge_review_aggregates(incoming_df: DataFrame, table: KeyedTable) -> DataFrame:
    """Drop stale incoming aggregates and add in the stored totals where timestamps are equal."""
    stored_df = table.rows_for(incoming_df).select(
        "order_id", F.struct("*").alias("stored")
    )
    answered_at = F.col("answered_at")
    stored_answered_at = F.col("stored.answered_at")
    totals = {
        name: F.col(name)
        + F.when(answered_at == stored_answered_at, F.col("stored")[name]).otherwise(0)
        for name in _REVIEW_AGGREGATE_COLUMNS
    }
    is_current = stored_answered_at.isNull() | (answered_at >= stored_answered_at)
    return (
        lookup(incoming_df, stored_df, "order_id").where(is_current).withColumns(totals)
    )
