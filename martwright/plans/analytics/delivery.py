"""Delivery reports: fulfillment funnel, backlog, routes and distances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.geo import has_finite_coordinates
from martwright.functions.numbers import money_sum, safe_divide
from martwright.functions.times import (
    calendar_days_between,
    day_of,
    days_between,
    hours_between,
    month_of,
)
from martwright.operators.grouping import summarize
from martwright.operators.joins import lookup, pair_up
from martwright.operators.nearest import with_nearest
from martwright.operators.ordered import running_sum, scan
from martwright.operators.quantiles import exact_quantiles, ranked_quantile, with_ranks
from martwright.operators.reshape import drop_nulls, stack_columns, unstack_columns
from martwright.operators.temporal import build_date_spine
from martwright.plans import entities
from martwright.plans.model.tables import location_lookup, with_coordinates
from martwright.sources.raw_tables import RawTables
from martwright.sources.schemas import (
    APPROVED_AT,
    CUSTOMER_ADDRESS,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    SELLER_ADDRESS,
    SHIPPED_AT,
)
from martwright.workspace import checkpointed, materialize

# The statuses of orders that will never be delivered.
ABANDONED_STATUSES = ("canceled", "out_of_stock")

FUNNEL_STAGES = {
    "median_approval_hours": (PURCHASED_AT, APPROVED_AT),
    "median_handling_hours": (APPROVED_AT, SHIPPED_AT),
    "median_transit_hours": (SHIPPED_AT, DELIVERED_AT),
}


def order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order counts per milestone and exact median hours per stage, by purchase month.

    Negative durations are excluded from the medians.
    """
    orders = entities.orders(RawTables.at(spark, data_dir)).withColumns(
        {
            "purchase_month": month_of(PURCHASED_AT),
            **{
                name: hours_between(start, end)
                for name, (start, end) in FUNNEL_STAGES.items()
            },
        }
    )
    milestone_counts = summarize(
        orders,
        ["purchase_month"],
        n_orders=F.count("*"),
        n_approved=F.count(APPROVED_AT),
        n_shipped=F.count(SHIPPED_AT),
        n_delivered=F.count(DELIVERED_AT),
    )
    durations = stack_columns(orders, list(FUNNEL_STAGES), keep=["purchase_month"])
    durations = durations.where(F.col("value") >= 0)
    medians = exact_quantiles(
        durations, ["purchase_month", "column_name"], "value", median=0.5
    )
    medians = unstack_columns(
        medians, list(FUNNEL_STAGES), "median", keep=["purchase_month"]
    )
    return lookup(milestone_counts, medians, "purchase_month", match_nulls=True)


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders opened and closed each day, and those open or overdue at end of day.

    Each order emits events only for its state transitions. The backlog is a running total over a
    date spine, so the cost per order does not depend on how long it stays open.
    """
    orders = drop_nulls(entities.orders(RawTables.at(spark, data_dir)), PURCHASED_AT)
    status = F.col("order_status")
    orders = orders.where(status.isNull() | ~status.isin(*ABANDONED_STATUSES))

    open_date = day_of(PURCHASED_AT)
    close_date = F.when(
        F.isnotnull(DELIVERED_AT), F.greatest(open_date, day_of(DELIVERED_AT))
    )
    overdue_date = F.greatest(open_date, F.date_add(day_of(ESTIMATED_DELIVERY_AT), 1))
    is_late = F.isnotnull(ESTIMATED_DELIVERY_AT) & (
        close_date.isNull() | (overdue_date < close_date)
    )
    events = {
        "n_opened": open_date,
        "n_closed": close_date,
        "n_fallen_due": F.when(is_late, overdue_date),
        "n_closed_overdue": F.when(is_late, close_date),
    }
    unpivoted = stack_columns(orders.withColumns(events), list(events))
    aggs = {name: F.count_if(F.col("column_name") == name) for name in events}
    daily_counts = checkpointed(
        summarize(unpivoted, [F.col("value").alias("backlog_date")], **aggs)
    )

    date_spine = build_date_spine(
        daily_counts.where(F.col("n_opened") + F.col("n_closed") > 0), "backlog_date"
    )
    return scan(
        date_spine.join(daily_counts, "backlog_date", "left").fillna(0),
        [],
        ["backlog_date"],
        n_open=running_sum(F.col("n_opened") - F.col("n_closed")),
        n_overdue=running_sum(F.col("n_fallen_due") - F.col("n_closed_overdue")),
    ).drop("n_fallen_due", "n_closed_overdue")


def delivery_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median and 90th percentile of delivery days, and the late share, between two states.

    The unit is a shipment: one seller's part of one delivered order.
    """
    raw = RawTables.at(spark, data_dir)
    deliveries = entities.orders_with_customer(raw).select(
        "order_id",
        "customer_state",
        days_between(PURCHASED_AT, DELIVERED_AT).alias("days"),
        (calendar_days_between(ESTIMATED_DELIVERY_AT, DELIVERED_AT) > 0).alias(
            "is_late"
        ),
    )
    shipments = drop_nulls(raw.order_items, "order_id", "seller_id").select(
        "order_id", "seller_id"
    )
    shipments = lookup(shipments.distinct(), entities.sellers(raw), "seller_id")
    shipments = pair_up(shipments, deliveries.where(F.col("days") >= 0), "order_id")

    route_cols = ["seller_state", "customer_state"]
    duration_counts = summarize(
        shipments,
        [*route_cols, "days"],
        n=F.count("*"),
        n_late=F.count_if("is_late"),
        n_promised=F.count("is_late"),
    )
    return summarize(
        with_ranks(duration_counts, route_cols, "days", "n"),
        route_cols,
        n_shipments=F.sum("n"),
        mean_days=F.sum(F.col("days") * F.col("n")) / F.sum("n"),
        median_days=ranked_quantile("days", 0.5),
        p90_days=ranked_quantile("days", 0.9),
        late_share=safe_divide(F.sum("n_late"), F.sum("n_promised")),
    )


def freight_by_distance(
    spark: SparkSession, data_dir: str, band_km: int = 100
) -> DataFrame:
    """Aggregate freight and prices by seller-to-customer distance band (null if unknown)."""
    items = entities.items_with_route(RawTables.at(spark, data_dir))
    band = (F.floor(F.col("distance_km") / band_km) * band_km).cast("int")
    return summarize(
        items,
        [band.alias("band_km")],
        n_items=F.count("*"),
        mean_freight=safe_divide(F.sum("freight_value"), F.count("freight_value")),
        freight_total=money_sum("freight_value"),
        price_total=money_sum("price"),
    )


def nearest_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest geocoded seller for each geocoded customer, with no distance limit."""
    raw = RawTables.at(spark, data_dir)
    # Materialize once so an address resolves to identical coordinates for customers and sellers.
    locations = materialize(
        location_lookup(raw.geolocation).where(has_finite_coordinates())
    )
    customers = with_coordinates(entities.customers(raw), CUSTOMER_ADDRESS, locations)
    sellers = with_coordinates(entities.sellers(raw), SELLER_ADDRESS, locations)
    nearest = with_nearest(
        drop_nulls(customers, "lat"), drop_nulls(sellers, "lat"), "seller_id"
    )
    return nearest.select("customer_id", "seller_id", "distance_km")
