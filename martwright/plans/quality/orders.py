"""Data quality checks for orders and their consistency with items and payments."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.numbers import MONEY_TOTAL, money_sum
from martwright.operators.grouping import summarize, summarize_non_null_keys
from martwright.operators.joins import lookup
from martwright.operators.reshape import union_all
from martwright.sources.raw_tables import RawTables
from martwright.sources.schemas import (
    APPROVED_AT,
    DELIVERED_AT,
    PURCHASED_AT,
    ROW_SEQ,
    SHIPPED_AT,
)
from martwright.sources.stored import write_output_tables
from martwright.workspace import checkpointed, resolve_output_dir


def validate_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate orders and write them to the ``accepted`` and ``quarantine`` tables.

    Returns one row per quarantined row and violated rule.
    """
    raw = RawTables.at(spark, data_dir)
    validated = checkpointed(with_rule_violations(raw.orders, raw.customers))
    is_valid = F.size("rules") == 0
    outputs = {
        "accepted": validated.where(is_valid).drop("rules"),
        "quarantine": validated.where(~is_valid),
    }
    stored = write_output_tables(
        spark, resolve_output_dir(spark, output_dir, "validated-orders"), outputs
    )
    return stored["quarantine"].select(
        ROW_SEQ, F.explode("rules").alias("rule"), "order_id"
    )


def with_rule_violations(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add a ``rules`` column listing the validation rules that each order row violates."""
    id_stats = summarize_non_null_keys(
        orders, ["order_id"], first_row=F.min(ROW_SEQ), n_rows=F.count("*")
    )
    known_customers = (
        customers.select("customer_id").distinct().withColumn("is_known", F.lit(True))
    )
    joined = lookup(orders, id_stats.where(F.col("n_rows") > 1), "order_id")
    joined = lookup(joined, known_customers, "customer_id")
    rules = {
        "null_id": F.isnull("order_id"),
        "repeated_id": F.col("first_row") < F.col(ROW_SEQ),
        "unknown_customer": F.isnull("is_known"),
        "no_purchase_time": F.isnull(PURCHASED_AT),
        "times_out_of_order": _is_out_of_order(
            PURCHASED_AT, APPROVED_AT, SHIPPED_AT, DELIVERED_AT
        ),
        "delivered_without_time": (F.col("order_status") == "delivered")
        & F.isnull(DELIVERED_AT),
    }
    violations = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in rules.items()])
    )
    return joined.select(*orders.columns, violations.alias("rules"))


def _is_out_of_order(*timestamp_columns: str) -> Column:
    non_null_timestamps = F.array_compact(F.array(*timestamp_columns))
    return non_null_timestamps != F.sort_array(non_null_timestamps)


def fact_grain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row audit of the item fact table's grain and payment overcounting from fan-out.

    The fact table is never built: its row count is derived from the item and order counts per ID.
    """
    raw = RawTables.at(spark, data_dir)
    combined = union_all(
        [
            raw.order_items.select("order_id", F.lit(True).alias("is_item")),
            raw.orders.select("order_id", F.lit(True).alias("is_order")),
            raw.order_payments.select("order_id", "payment_value"),
        ]
    )
    order_stats = summarize(
        combined,
        ["order_id"],
        n_items=F.count("is_item"),
        n_orders=F.count("is_order"),
        paid=F.sum("payment_value"),
    )
    n_items = F.col("n_items")
    n_orders = F.col("n_orders")
    n_fact_rows = n_items * F.greatest(n_orders, F.lit(1))
    paid_with_id = F.when(F.col("order_id").isNotNull(), F.col("paid"))

    def sum_or_zero(column: Column) -> Column:
        return F.zeroifnull(F.sum(column))

    return summarize(
        order_stats,
        [],
        item_rows=sum_or_zero(n_items),
        order_rows=sum_or_zero(n_orders),
        fact_rows=sum_or_zero(n_fact_rows),
        multiplied_items=sum_or_zero(F.when(n_orders > 1, n_items)),
        items_without_order=sum_or_zero(F.when(n_orders == 0, n_items)),
        orders_without_items=sum_or_zero(F.when(n_items == 0, n_orders)),
        grain_kept=sum_or_zero(n_fact_rows) == sum_or_zero(n_items),
        source_payment_total=money_sum("paid"),
        covered_payment_total=money_sum(F.when(n_items > 0, paid_with_id)),
        naive_payment_total=money_sum(paid_with_id * n_fact_rows),
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's item total with its payments and check they are numbered 1 to n."""
    raw = RawTables.at(spark, data_dir)
    items_total = money_sum(F.zeroifnull("price") + F.zeroifnull("freight_value"))
    payment_seq = F.col("payment_sequential")
    n_payments = F.count("*")
    sequence_ok = (
        (F.count_distinct(payment_seq) == n_payments)
        & (F.min(payment_seq) == 1)
        & (F.max(payment_seq) == n_payments)
    )
    order_totals = summarize_non_null_keys(
        raw.order_items, ["order_id"], items_total=items_total
    )
    payments = summarize_non_null_keys(
        raw.order_payments,
        ["order_id"],
        paid_total=money_sum("payment_value"),
        sequence_ok=sequence_ok,
    )
    difference = F.col("paid_total") - F.col("items_total")
    outcome = (
        F.when(F.isnull("items_total"), "no_items")
        .when(F.isnull("paid_total"), "no_payments")
        .when(difference > 0, "overpaid")
        .when(difference < 0, "underpaid")
        .otherwise("balanced")
    )
    return order_totals.join(payments, "order_id", "full").select(
        "order_id",
        "items_total",
        "paid_total",
        difference.cast(MONEY_TOTAL).alias("difference"),
        outcome.alias("outcome"),
        "sequence_ok",
    )
