"""Seller performance and revenue concentration reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.numbers import MONEY_TOTAL, money_sum, safe_divide
from martwright.operators.grouping import summarize, summarize_non_null_keys
from martwright.operators.joins import lookup
from martwright.operators.ordered import group_sum, running_count, running_sum, scan
from martwright.operators.reshape import drop_nulls
from martwright.plans import entities
from martwright.plans.model.tables import review_scores
from martwright.sources.raw_tables import RawTables
from martwright.sources.schemas import SHIPPED_AT


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's sales, share of items shipped late and mean review score.

    An order's score is counted once per seller, regardless of how many items the seller supplied.
    """
    raw = RawTables.at(spark, data_dir)
    items = drop_nulls(raw.order_items, "seller_id")
    orders = entities.orders(raw).join(
        review_scores(raw.order_reviews), "order_id", "full"
    )
    is_late = F.col(SHIPPED_AT) > F.col("shipping_limit_date")
    shipments = summarize(
        lookup(items, orders, "order_id"),
        ["seller_id", "order_id"],
        n_items=F.count("*"),
        revenue=F.sum("price"),
        n_late=F.count_if(is_late),
        n_timed=F.count(is_late),
        score=F.max("average_review_score"),
    )
    sellers = summarize(
        shipments,
        ["seller_id"],
        n_items=F.sum("n_items"),
        n_orders=F.count("order_id"),
        revenue=money_sum("revenue"),
        late_handover_share=safe_divide(F.sum("n_late"), F.sum("n_timed")),
        mean_review_score=F.avg("score"),
    )
    product_counts = summarize(
        items, ["seller_id"], n_products=F.count_distinct("product_id")
    )
    return sellers.join(product_counts, "seller_id").select(
        "seller_id",
        "n_items",
        "n_orders",
        "n_products",
        "revenue",
        "late_handover_share",
        "mean_review_score",
    )


def seller_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers by descending revenue, with cumulative revenue and its share of the total."""
    items = RawTables.at(spark, data_dir).order_items
    ranked = scan(
        summarize_non_null_keys(items, ["seller_id"], revenue=money_sum("price")),
        [],
        [-F.col("revenue"), "seller_id"],
        position=running_count(),
        so_far=running_sum("revenue"),
        in_all=group_sum("revenue"),
    )
    return ranked.select(
        "seller_id",
        "position",
        "revenue",
        F.col("so_far").cast(MONEY_TOTAL).alias("cumulative_revenue"),
        safe_divide("so_far", "in_all").alias("cumulative_share"),
    )
