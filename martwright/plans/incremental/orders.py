"""Apply the order change feed to the current orders table and the month-partitioned item fact."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from martwright.functions.numbers import money_sum
from martwright.functions.times import month_of
from martwright.operators.grouping import summarize
from martwright.operators.joins import having_match, lookup, pair_up
from martwright.operators.ordered import lag, scan
from martwright.operators.reshape import drop_nulls
from martwright.plans import entities
from martwright.plans.incremental.feeds import (
    DEFAULT_N_BATCHES,
    with_null_update_columns,
    process_new_updates,
    revision,
    get_latest_updates,
)
from martwright.sources.raw_tables import RawTables
from martwright.sources.schemas import (
    ORDERS,
    PURCHASED_AT,
    SOURCE_SCHEMAS,
    TEXT,
    TIMESTAMP,
    UPDATE_SEQ,
    UPDATED_AT,
)
from martwright.sources.stored import KeyedTable, PartitionedTable
from martwright.workspace import materialize, resolve_output_dir

ORDER_COLUMNS = SOURCE_SCHEMAS[ORDERS].names
MONTH_COLUMN = "purchase_month"


def merge_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = DEFAULT_N_BATCHES,
) -> DataFrame:
    """Merge the order change feed into the ``current_orders`` table and return that table.

    ``outcome`` is ``inserted``, ``changed`` or ``unchanged`` relative to the order's first raw row.
    """
    raw = RawTables.at(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir, "merged-orders")
    table = KeyedTable(spark, f"{base_dir}/current_orders", ["order_id"])
    if not table.exists():
        table.replace(build_initial_orders(entities.orders(raw)))
    process_new_updates(
        raw.order_updates, table, n_batches, partial(merge_order_updates, table)
    )
    return table.read().select(*ORDER_COLUMNS, UPDATED_AT, "outcome")


def build_initial_orders(orders: DataFrame) -> DataFrame:
    """Build the initial ``current_orders``. ``original`` is null until an order is updated."""
    null_original = F.lit(None).cast(SOURCE_SCHEMAS[ORDERS])
    return with_null_update_columns(orders).withColumns(
        {"original": null_original, "outcome": F.lit("unchanged")}
    )


def merge_order_updates(table: KeyedTable, updates: DataFrame) -> None:
    """Upsert ``updates`` that are newer than the stored row. Batches may arrive out of order."""
    latest_updates = get_latest_updates(updates, "order_id")
    order_struct = F.struct(*ORDER_COLUMNS)
    existing = table.rows_for(latest_updates).select(
        "order_id",
        revision().alias("stored_revision"),
        F.when(F.isnull(UPDATED_AT), order_struct)
        .otherwise(F.col("original"))
        .alias("original"),
    )
    is_newer = F.isnull("stored_revision") | (revision() > F.col("stored_revision"))
    outcome = (
        F.when(F.isnull("original"), "inserted")
        .when(order_struct == F.col("original"), "unchanged")
        .otherwise("changed")
    )
    table.upsert(
        lookup(latest_updates, existing, "order_id")
        .where(is_newer)
        .withColumn("outcome", outcome)
    )


def order_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per field changed by an update, with its old and new values.

    Each order's distinct updates are applied chronologically, starting from its first raw row, or
    from nulls if it has none. Values go in the ``_text`` or ``_ts`` columns depending on their data
    type.
    """
    raw = RawTables.at(spark, data_dir)
    updates = drop_nulls(raw.order_updates, "order_id").distinct()
    updated_orders = having_match(
        raw.orders, updates.select("order_id").distinct(), "order_id"
    )
    versions = with_null_update_columns(
        entities.first_rows(updated_orders, "order_id")
    ).unionByName(updates)
    previous_version = lag(F.struct(*ORDER_COLUMNS))
    transitions = scan(
        versions, ["order_id"], [UPDATED_AT, UPDATE_SEQ], old=previous_version
    )

    def build_change_struct(field: StructField) -> Column:
        value_columns = [
            (
                value if field.dataType == data_type else F.lit(None).cast(data_type)
            ).alias(f"{prefix}_{suffix}")
            for suffix, data_type in (("text", TEXT), ("ts", TIMESTAMP))
            for prefix, value in (
                ("old", F.col("old")[field.name]),
                ("new", F.col(field.name)),
            )
        ]
        return F.struct(
            F.lit(field.name).alias("column_name"),
            "order_id",
            UPDATED_AT,
            *value_columns,
        )

    changes = [
        build_change_struct(field)
        for field in SOURCE_SCHEMAS[ORDERS]
        if field.name != "order_id"
    ]
    unpivoted = drop_nulls(transitions, UPDATE_SEQ).select(
        UPDATE_SEQ, F.inline(F.array(*changes))
    )
    return unpivoted.where(
        ~(F.equal_null("old_text", "new_text") & F.equal_null("old_ts", "new_ts"))
    )


def refresh_fact_months(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = DEFAULT_N_BATCHES,
) -> DataFrame:
    """Apply the order change feed to ``items_by_month``, overwriting only affected partitions.

    Returns item totals by month and order status, including how many items have an updated order
    and how many moved in from another month. The narrow ``order_months`` index maps each order to
    the partitions holding its items, so a refresh also reads only the affected partitions.
    """
    raw = RawTables.at(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir, "refreshed-fact")
    table = PartitionedTable(spark, f"{base_dir}/items_by_month", MONTH_COLUMN)
    if not table.exists():
        table.replace(build_initial_fact(raw.order_items, entities.orders(raw)))
    index = KeyedTable(spark, f"{base_dir}/order_months", ["order_id"])
    if not index.exists():
        index.replace(_build_order_month_index(table.read()))
    process_new_updates(
        raw.order_updates, table, n_batches, partial(refresh_months, table, index)
    )
    return summarize(
        table.read(),
        [MONTH_COLUMN, "order_status"],
        n_items=F.count("*"),
        price_total=money_sum("price"),
        n_updated=F.count(UPDATED_AT),
        n_moved_in=F.count_if(~F.col(MONTH_COLUMN).eqNullSafe(F.col("starting_month"))),
    )


def build_initial_fact(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Build the initial ``items_by_month``: one row per item, with its order and purchase month."""
    fact = with_null_update_columns(lookup(items, orders, "order_id"))
    return fact.withColumns(
        {name: month_of(PURCHASED_AT) for name in ("starting_month", MONTH_COLUMN)}
    )


def refresh_months(
    table: PartitionedTable, index: KeyedTable, updates: DataFrame
) -> None:
    """Overwrite the month partitions where ``updates`` change an item or move one in or out."""
    update_columns = [*ORDER_COLUMNS, UPDATED_AT, UPDATE_SEQ, MONTH_COLUMN]
    latest_updates = get_latest_updates(updates, "order_id").withColumn(
        MONTH_COLUMN, month_of(PURCHASED_AT)
    )
    update_struct = F.struct(*update_columns, revision().alias("revision")).alias(
        "update"
    )
    index_entries = index.rows_for(updates)
    changes = pair_up(
        latest_updates.select("order_id", update_struct), index_entries, "order_id"
    )
    changes = materialize(changes.where(F.col("update.revision") > F.col("revision")))
    new_month = F.array(f"update.{MONTH_COLUMN}")
    affected_months = F.array_union("months", new_month)
    # Safe to collect to the driver: the number of distinct months is bounded.
    months = [
        month
        for (month,) in changes.select(F.explode(affected_months)).distinct().collect()
    ]
    if not months:
        return

    # Index both the old and new months while items move, so a rerun finds them after a failure.
    index.upsert(changes.withColumn("months", affected_months))
    is_newer = F.col("update.revision") > revision()
    refreshed = lookup(table.read_partitions(months), changes, "order_id").withColumns(
        {
            name: F.when(is_newer, F.col("update")[name]).otherwise(F.col(name))
            for name in update_columns
        }
    )
    table.replace_partitions(refreshed, months)
    index.upsert(
        changes.withColumns({"months": new_month, "revision": F.col("update.revision")})
    )


def _build_order_month_index(fact: DataFrame) -> DataFrame:
    """Map each ``order_id`` to the ``months`` that may hold its items, and their ``revision``."""
    orders = drop_nulls(fact, "order_id").select(
        "order_id", MONTH_COLUMN, UPDATED_AT, UPDATE_SEQ
    )
    months = F.array(MONTH_COLUMN).alias("months")
    return orders.distinct().select("order_id", months, revision().alias("revision"))
