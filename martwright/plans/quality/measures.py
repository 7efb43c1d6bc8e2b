"""Check prices and freight for outliers, drift and correlation with product attributes."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.numbers import safe_divide, volume
from martwright.functions.times import month_of
from martwright.operators.grouping import summarize, summarize_non_null_keys
from martwright.operators.joins import lookup, pair_up
from martwright.operators.ordered import group_sum, running_sum, scan
from martwright.operators.quantiles import exact_quantiles
from martwright.operators.reshape import drop_nulls, literal_table, stack_columns
from martwright.plans import entities
from martwright.sources.raw_tables import RawTables
from martwright.sources.schemas import (
    CATEGORY,
    PRODUCT_SIZE_COLUMNS,
    PURCHASED_AT,
    ROW_SEQ,
)

# A price is an outlier if it is more than this many interquartile ranges below Q1 or above Q3.
IQR_MULTIPLIER = 3

CORRELATION_COLUMNS = (
    "price",
    "freight_value",
    "product_weight_g",
    "volume",
    "product_photos_qty",
    "product_description_lenght",
)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that are price outliers in their category, with its exact quartiles."""
    raw = RawTables.at(spark, data_dir)
    items_df = lookup(
        drop_nulls(raw.order_items, "price"), entities.products(raw), "product_id"
    )
    items_df = items_df.select(ROW_SEQ, "product_id", CATEGORY, "price")
    quartiles_df = exact_quantiles(items_df, [CATEGORY], "price", q1=0.25, q3=0.75)

    margin = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    return (
        lookup(items_df, quartiles_df, CATEGORY, match_nulls=True)
        .where(~F.col("price").between(F.col("q1") - margin, F.col("q3") + margin))
        .withColumns({name: F.col(name).cast("double") for name in ("q1", "q3")})
    )


def monthly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the price and freight distributions.

    ``ks_distance`` is the exact Kolmogorov-Smirnov distance between the two months' amounts. It is
    null if the previous month has no values.
    """
    raw = RawTables.at(spark, data_dir)
    order_months_df = entities.orders(raw).select(
        "order_id", month_of(PURCHASED_AT).alias("month")
    )
    items_df = pair_up(raw.order_items, order_months_df, "order_id")
    amounts_df = stack_columns(items_df, ["price", "freight_value"], keep=["month"])
    counts_df = summarize_non_null_keys(
        amounts_df, ["column_name", "month", "value"], n=F.count("*")
    )

    # Emit each count twice: once for its own month and once as the next month's baseline.
    month = F.col("month")
    n = F.col("n")
    zero = F.lit(0).cast("long")
    stacked_counts = F.stack(F.lit(2), month, n, zero, F.add_months(month, 1), zero, n)
    group_keys = ["column_name", "purchase_month"]
    comparison_df = summarize(
        counts_df.select(
            "column_name",
            "value",
            stacked_counts.alias("purchase_month", "now", "before"),
        ),
        [*group_keys, "value"],
        now=F.sum("now"),
        before=F.sum("before"),
    )
    cumulative_df = scan(
        comparison_df,
        group_keys,
        ["value"],
        now_so_far=running_sum("now"),
        now_in_all=group_sum("now"),
        before_so_far=running_sum("before"),
        before_in_all=group_sum("before"),
    )
    cdf_diff = safe_divide("now_so_far", "now_in_all") - safe_divide(
        "before_so_far", "before_in_all"
    )
    return summarize(
        cumulative_df,
        group_keys,
        n_values=F.sum("now"),
        mean_value=safe_divide(F.sum(F.col("value") * F.col("now")), F.sum("now")),
        ks_distance=F.max(F.abs(cdf_diff)),
    ).where(F.col("n_values") > 0)


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for each pair of item and product measures.

    Each pair uses only items with both values. The result is null if either measure is constant.
    """
    raw = RawTables.at(spark, data_dir)
    products_df = entities.products(raw).withColumn(
        "volume", volume(*PRODUCT_SIZE_COLUMNS)
    )
    items_df = lookup(raw.order_items, products_df, "product_id")
    items_df = items_df.select(
        *[F.col(name).cast("double") for name in CORRELATION_COLUMNS]
    )

    pairs = list(combinations(CORRELATION_COLUMNS, 2))
    stack_args = [
        arg for pair_id, (a, b) in enumerate(pairs) for arg in (F.lit(pair_id), a, b)
    ]
    observations_df = items_df.select(
        F.stack(F.lit(len(pairs)), *stack_args).alias("pair", "a", "b")
    )
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    coefficient = F.try_divide(
        F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")
    )
    correlations_df = summarize(
        drop_nulls(observations_df, "a", "b"),
        ["pair"],
        n_pairs=F.count("*"),
        correlation=F.when(both_vary, coefficient),
    )

    names_a, names_b = zip(*pairs, strict=True)
    pairs_df = literal_table(
        spark, pair=range(len(pairs)), measure_a=names_a, measure_b=names_b
    )
    return pairs_df.join(correlations_df, "pair", "left").select(
        "measure_a",
        "measure_b",
        F.zeroifnull("n_pairs").alias("n_pairs"),
        "correlation",
    )
