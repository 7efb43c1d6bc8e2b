"""Sales and payment reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.numbers import MONEY_TOTAL, money_sum, safe_divide
from martwright.functions.times import day_of, month_of
from martwright.operators.allocation import allocate
from martwright.operators.grouping import (
    summarize,
    summarize_non_null_keys,
    top_per_group,
)
from martwright.operators.joins import lookup
from martwright.operators.ordered import group_sum, scan
from martwright.operators.reshape import drop_nulls
from martwright.plans import entities
from martwright.plans.model.tables import payment_totals
from martwright.sources.raw_tables import RawTables
from martwright.sources.schemas import PURCHASED_AT, ROW_SEQ


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of items, orders, revenue and freight by month, customer state and category.

    ``rollup_level`` is a bitmask of the rolled-up dimensions (month = 4, state = 2, category = 1),
    which distinguishes subtotal nulls from missing values.

    An order has one month and one state, so order counts are additive across those dimensions.
    Counting each order once per category and once overall avoids a distinct count over eight
    copies of the items.
    """
    raw = RawTables.at(spark, data_dir)
    items = lookup(raw.order_items, entities.product_categories(raw), "product_id")
    group_cols = ["order_id", "category"]
    order_totals = items.groupingSets([group_cols, ["order_id"]], *group_cols).agg(
        F.grouping("category").alias("all_categories"),
        F.count("*").alias("n_items"),
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"),
    )
    orders = entities.orders_with_customer(raw).select(
        "order_id", month_of(PURCHASED_AT).alias("purchase_month"), "customer_state"
    )

    month = ["purchase_month"]
    state = ["customer_state"]
    category = ["category", "all_categories"]
    base_totals = summarize(
        lookup(order_totals, orders, "order_id"),
        month + state + category,
        n_items=F.sum("n_items"),
        n_orders=F.count("order_id"),
        revenue=F.sum("revenue"),
        freight=F.sum("freight"),
    )
    grouping_sets = [dims + category for dims in (month + state, month, state, [])]
    rollup_level = (
        4 * F.grouping(*month) + 2 * F.grouping(*state) + F.col("all_categories")
    )
    cube = base_totals.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        rollup_level.cast("int").alias("rollup_level"),
        F.sum("n_items").alias("n_items"),
        F.sum("n_orders").alias("n_orders"),
        money_sum("revenue").alias("revenue"),
        money_sum("freight").alias("freight"),
    )
    return cube.select(
        "rollup_level",
        *month,
        *state,
        "category",
        "n_items",
        "n_orders",
        "revenue",
        "freight"
    )


def daily_sales_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue by state, rolling 7- and 28-day totals and week-over-week change."""
    raw = RawTables.at(spark, data_dir)
    orders = drop_nulls(entities.orders_with_customer(raw), PURCHASED_AT).select(
        "order_id", "customer_state", day_of(PURCHASED_AT).alias("purchase_date")
    )
    order_totals = summarize(
        raw.order_items, ["order_id"], n_items=F.count("*"), price=F.sum("price")
    )
    daily_sales = summarize(
        order_totals.join(orders, "order_id"),
        ["customer_state", "purchase_date"],
        n_items=F.sum("n_items"),
        revenue=money_sum("price"),
    )
    # Each state has at most one row per day, so window partitions stay small.
    window = Window.partitionBy("customer_state").orderBy(F.unix_date("purchase_date"))

    def sum_revenue(start_offset: int, end_offset: int) -> Column:
        return F.zeroifnull(
            F.sum("revenue").over(window.rangeBetween(start_offset, end_offset))
        )

    rolling = {
        "revenue_7d": sum_revenue(-6, 0),
        "revenue_28d": sum_revenue(-27, 0),
        "weekly_change": sum_revenue(-6, 0) - sum_revenue(-13, -7),
    }
    return daily_sales.withColumns(
        {name: expr.cast(MONEY_TOTAL) for name, expr in rolling.items()}
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return each category's top ``n`` products by revenue, with their share of its revenue."""
    raw = RawTables.at(spark, data_dir)
    sales = summarize_non_null_keys(
        raw.order_items,
        ["product_id"],
        n_items=F.count("*"),
        revenue=money_sum("price"),
    )
    products = sales.join(entities.product_categories(raw), "product_id", "left")
    top_products = top_per_group(
        products, ["category"], [F.desc("revenue"), "product_id"], n
    )
    category_totals = summarize(
        products, ["category"], category_revenue=F.sum("revenue")
    )
    return lookup(top_products, category_totals, "category", match_nulls=True).select(
        "category",
        "position",
        "product_id",
        "n_items",
        "revenue",
        safe_divide("revenue", "category_revenue").alias("revenue_share"),
    )


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by purchase month and type, with each type's share of the monthly total."""
    raw = RawTables.at(spark, data_dir)
    months = entities.orders(raw).select(
        "order_id", month_of(PURCHASED_AT).alias("purchase_month")
    )
    mix = summarize(
        lookup(raw.order_payments, months, "order_id"),
        ["purchase_month", "payment_type"],
        n_payments=F.count("*"),
        n_orders=F.count_distinct("order_id"),
        paid_total=money_sum("payment_value"),
        mean_installments=F.avg("payment_installments"),
    )
    mix = scan(
        mix, ["purchase_month"], ["payment_type"], month_total=group_sum("paid_total")
    )
    return mix.withColumn("paid_share", safe_divide("paid_total", "month_total")).drop(
        "month_total"
    )


def allocate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each order's payments to its items pro rata by price plus freight, exact to the cent.

    Unlike the order totals repeated on each row of the item fact table, ``allocated_value`` can be
    summed by product or seller.
    """
    raw = RawTables.at(spark, data_dir)
    totals = payment_totals(raw.order_payments).select(
        "order_id", "total_payment_value"
    )
    weight = F.greatest(F.zeroifnull("price") + F.zeroifnull("freight_value"), F.lit(0))
    return allocate(
        raw.order_items, totals, "order_id", weight, ROW_SEQ, "allocated_value"
    )
