"""Row-level lineage from the source tables to the star schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.grouping import keep_first, summarize
from martwright.operators.joins import lookup, pair_up, add_placeholder_parents
from martwright.operators.reshape import with_labels, union_all
from martwright.plans.model.tables import LOCATION_COLUMNS, select_location_points
from martwright.sources import schemas
from martwright.sources.raw_tables import RawTables
from martwright.sources.schemas import (
    ANSWERED_AT,
    CATEGORY,
    CUSTOMER_ADDRESS,
    ROW_SEQ,
    SELLER_ADDRESS,
)
from martwright.workspace import materialize


def trace_row_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source row's lineage status (``fate``) and its number of dependent fact rows.

    A row is ``incomplete`` if a value the model needs for grouping is null, ``repeat`` if it
    duplicates an earlier id or point, ``superseded`` if a later review or translation replaces it,
    and ``kept`` otherwise.

    Counts are derived without building the fact table: each order contributes its item count
    multiplied by its order row count.
    """
    raw = RawTables.at(spark, data_dir)
    order_key = ["order_id"]
    orders_df = add_placeholder_parents(
        raw.orders.select(*order_key, "customer_id"), raw.order_items, "order_id"
    )
    order_counts_df = pair_up(
        summarize(orders_df, order_key, n_orders=F.count("*")),
        summarize(raw.order_items, order_key, n_items=F.count("*")),
        order_key,
        match_nulls=True,
    )
    order_counts_df = materialize(order_counts_df)

    # In orders_df and items_df, n is the number of fact rows that each row contributes to.
    orders_df = pair_up(
        orders_df,
        order_counts_df.withColumnRenamed("n_items", "n"),
        order_key,
        match_nulls=True,
    )
    orders_df = materialize(
        _with_dimension_columns(
            orders_df, raw.customers, "customer_id", CUSTOMER_ADDRESS, LOCATION_COLUMNS
        )
    )
    items_df = raw.order_items.select(*order_key, "seller_id", "product_id")
    items_df = pair_up(
        items_df,
        order_counts_df.withColumnRenamed("n_orders", "n"),
        order_key,
        match_nulls=True,
    )
    items_df = _with_dimension_columns(
        items_df, raw.sellers, "seller_id", SELLER_ADDRESS, LOCATION_COLUMNS
    )
    items_df = materialize(
        _with_dimension_columns(
            items_df, raw.products, "product_id", [CATEGORY], [CATEGORY]
        )
    )
    fact_counts_df = order_counts_df.withColumn(
        "n", F.col("n_orders") * F.col("n_items")
    )

    def trace_dimension(
        source_df: DataFrame, references_df: DataFrame, natural_key: str
    ) -> DataFrame:
        status = _lineage_status([], "repeat", ROW_SEQ)
        return _build_lineage_rows(
            _with_group_survivor(source_df, [natural_key], F.min(ROW_SEQ)),
            status,
            references_df,
            [natural_key],
        )

    points_df = _with_group_survivor(
        select_location_points(raw.geolocation),
        [*LOCATION_COLUMNS, "lat", "lng"],
        F.min(ROW_SEQ),
    )
    reviews_df = _with_group_survivor(raw.order_reviews, order_key, F.max(ANSWERED_AT))
    review_status = _lineage_status(
        [*order_key, ANSWERED_AT], "superseded", ANSWERED_AT
    )
    translations_df = _with_group_survivor(raw.translation, [CATEGORY], F.max(ROW_SEQ))
    lineage_by_source = {
        schemas.ORDERS: _build_lineage_rows(
            raw.orders, _lineage_status([]), order_counts_df, order_key, "n_items"
        ),
        schemas.ORDER_ITEMS: _build_lineage_rows(
            raw.order_items, _lineage_status([]), order_counts_df, order_key, "n_orders"
        ),
        schemas.ORDER_PAYMENTS: _build_lineage_rows(
            raw.order_payments, _lineage_status(order_key), fact_counts_df, order_key
        ),
        schemas.ORDER_REVIEWS: _build_lineage_rows(
            reviews_df, review_status, fact_counts_df, order_key
        ),
        schemas.CUSTOMERS: trace_dimension(raw.customers, orders_df, "customer_id"),
        schemas.SELLERS: trace_dimension(raw.sellers, items_df, "seller_id"),
        schemas.PRODUCTS: trace_dimension(raw.products, items_df, "product_id"),
        schemas.GEOLOCATION: _build_lineage_rows(
            points_df,
            _lineage_status(LOCATION_COLUMNS, "repeat"),
            _count_location_references(orders_df, items_df),
            LOCATION_COLUMNS,
        ),
        schemas.TRANSLATION: _build_lineage_rows(
            translations_df,
            _lineage_status([CATEGORY], "superseded"),
            items_df,
            [CATEGORY],
        ),
    }
    return union_all(
        with_labels(df, table_name=name) for name, df in lineage_by_source.items()
    )


def _with_dimension_columns(
    df: DataFrame,
    source_df: DataFrame,
    natural_key: str,
    columns: Sequence[str],
    aliases: Sequence[str],
) -> DataFrame:
    """Look up dimension ``columns`` by ``natural_key`` and add them to ``df`` as ``aliases``."""
    dimension_df = (
        keep_first(source_df, [natural_key], ROW_SEQ)
        .select(natural_key, *columns)
        .toDF(natural_key, *aliases)
    )
    return lookup(df, dimension_df, natural_key, match_nulls=True)


def _count_location_references(orders_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Return rows whose ``n`` sums to each location's fact row count, by customer or seller."""
    keys = ["order_id", *LOCATION_COLUMNS]
    buyers_df = summarize(orders_df, keys, n_buyers=F.count("*"))
    sellers_df = summarize(items_df, keys, n_sellers=F.count("*"))
    overlap_df = pair_up(buyers_df, sellers_df, keys, match_nulls=True)
    overlap_correction_df = overlap_df.withColumn(
        "n", -F.col("n_buyers") * F.col("n_sellers")
    )
    return union_all(
        df.select(*LOCATION_COLUMNS, "n")
        for df in (orders_df, items_df, overlap_correction_df)
    )


def _with_group_survivor(
    df: DataFrame, keys: Sequence[str], survivor_expr: Column
) -> DataFrame:
    return lookup(df, summarize(df, keys, winner=survivor_expr), keys, match_nulls=True)


def _lineage_status(
    required_columns: Sequence[str],
    duplicate_status: str | None = None,
    rank_column: str = ROW_SEQ,
) -> Column:
    """Return ``incomplete`` if a required column is null, ``duplicate_status`` for non-survivors.

    A non-survivor's ``rank_column`` differs from its ``winner`` column. Other rows are ``kept``.
    """
    status_cases = [F.when(F.isnull(name), "incomplete") for name in required_columns]
    if duplicate_status:
        status_cases.append(
            F.when(F.col(rank_column) != F.col("winner"), duplicate_status)
        )
    return F.coalesce(*status_cases, F.lit("kept"))


def _build_lineage_rows(
    df: DataFrame,
    status: Column,
    references_df: DataFrame,
    keys: Sequence[str],
    count_column: str = "n",
) -> DataFrame:
    reference_counts_df = summarize(references_df, keys, n_uses=F.sum(count_column))
    n_fact_rows = F.when(status == "kept", F.zeroifnull("n_uses")).otherwise(0)
    return lookup(df, reference_counts_df, keys, match_nulls=True).select(
        ROW_SEQ, status.alias("fate"), n_fact_rows.alias("n_fact_rows")
    )
