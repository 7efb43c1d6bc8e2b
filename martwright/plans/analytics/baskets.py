"""Market basket analysis of products and categories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.baskets import find_cooccurrence_edges, find_cooccurring_pairs
from martwright.operators.components import with_component
from martwright.operators.grouping import summarize, with_group_measures
from martwright.operators.itemsets import frequent_itemsets
from martwright.operators.joins import lookup, pair_up
from martwright.operators.reshape import drop_nulls
from martwright.plans import entities
from martwright.sources.raw_tables import RawTables
from martwright.sources.schemas import CATEGORY
from martwright.workspace import materialize

# Minimum support for a frequent category set, as an order count and as a fraction (1/N) of orders.
MIN_ORDERS = 3
MIN_SUPPORT_DENOMINATOR = 1_000


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their lift."""
    basket_items = _members(RawTables.at(spark, data_dir).order_items, "product_id")
    n_orders = basket_items.agg(F.count_distinct("basket")).scalar()
    item_counts = summarize(basket_items, ["item"], n=F.count("*"))

    pairs = find_cooccurring_pairs(basket_items).toDF(
        "product_a", "product_b", "n_both"
    )
    pairs = lookup(pairs, item_counts.toDF("product_a", "n_a"), "product_a")
    pairs = lookup(pairs, item_counts.toDF("product_b", "n_b"), "product_b")
    expected_count = F.col("n_a").cast("double") * F.col("n_b") / n_orders
    return pairs.withColumn("lift", F.col("n_both") / expected_count)


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sold product to its connected component in the graph of repeated co-purchases."""
    items = RawTables.at(spark, data_dir).order_items
    products = drop_nulls(items, "product_id").select("product_id").distinct()
    edges = find_cooccurrence_edges(_members(items, "product_id"))
    components = with_component(products, "product_id", edges, "group_id")
    return with_group_measures(components, ["group_id"], group_size=F.count("*"))


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category sets that appear in at least 3 orders and have at least 0.1% support.

    Infrequent categories are pruned before the baskets are built. This caps each basket at 1,000
    times the average basket size, regardless of how many rows its order has.
    """
    raw = RawTables.at(spark, data_dir)
    basket_items = _members(
        pair_up(raw.order_items, entities.products(raw), "product_id"), CATEGORY
    )
    n_orders = basket_items.select("basket").distinct().count()
    min_orders = max(MIN_ORDERS, -(-n_orders // MIN_SUPPORT_DENOMINATOR))

    return frequent_itemsets(basket_items, min_orders).select(
        F.col("items").alias("categories"),
        F.size("items").alias("set_size"),
        F.col("n_baskets").alias("n_orders"),
        F.try_divide("n_baskets", F.lit(n_orders)).alias("support"),
    )


def _members(items: DataFrame, item_col: str) -> DataFrame:
    """Return the distinct non-null (``order_id``, ``item_col``) pairs as ``basket, item``."""
    pairs = drop_nulls(items, "order_id", item_col).select("order_id", item_col)
    return materialize(pairs.toDF("basket", "item").distinct())
