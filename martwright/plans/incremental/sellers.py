"""Sellers as a slowly changing dimension: SCD Type 1, SCD Type 2 and point-in-time lookups."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.grouping import keep_last, summarize_non_null_keys
from martwright.operators.joins import anti_join, lookup, pair_up
from martwright.operators.reshape import drop_nulls, union_all
from martwright.operators.surrogate_keys import assign_surrogate_keys
from martwright.operators.temporal import lookup_as_of, build_scd2_history
from martwright.plans import entities
from martwright.plans.incremental.feeds import (
    DEFAULT_N_BATCHES,
    with_null_update_columns,
    process_new_updates,
    revision,
    get_latest_updates,
)
from martwright.plans.model.tables import (
    location_lookup,
    build_seller_dimension,
    with_coordinates,
)
from martwright.sources.raw_tables import RawTables
from martwright.sources.schemas import (
    PURCHASED_AT,
    ROW_SEQ,
    SELLER_ADDRESS,
    UPDATE_SEQ,
    UPDATED_AT,
)
from martwright.sources.stored import IndexedTable, KeyedTable
from martwright.workspace import checkpointed, materialize, resolve_output_dir


def merge_dim_sellers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = DEFAULT_N_BATCHES,
) -> DataFrame:
    """Overwrite changed addresses in ``current_sellers`` (SCD Type 1) and return the dimension.

    Surrogate keys never change, and new sellers get the next keys in arrival order.
    """
    raw = RawTables.at(spark, data_dir)
    locations = checkpointed(location_lookup(raw.geolocation))
    base_dir = resolve_output_dir(spark, output_dir, "merged-sellers")
    table = KeyedTable(spark, f"{base_dir}/current_sellers", ["seller_id"])
    if not table.exists():
        table.replace(
            with_null_update_columns(build_seller_dimension(raw.sellers, locations))
        )
    merge_batch = partial(merge_seller_updates, table, locations=locations)
    process_new_updates(raw.seller_updates, table, n_batches, merge_batch)
    return table.read().drop(UPDATED_AT, UPDATE_SEQ)


def merge_seller_updates(
    table: KeyedTable, updates: DataFrame, locations: DataFrame
) -> None:
    """Insert new sellers from ``updates`` and apply addresses newer than the stored ones."""
    first_seen = summarize_non_null_keys(
        updates, ["seller_id"], first_seq=F.min(UPDATE_SEQ)
    )
    latest_updates = materialize(
        get_latest_updates(updates, "seller_id").join(first_seen, "seller_id")
    )

    existing = table.rows_for(latest_updates)
    existing = existing.select(
        "seller_id", "seller_key", revision().alias("stored_revision")
    )
    updated_sellers = pair_up(latest_updates, existing, "seller_id").where(
        revision() > F.col("stored_revision")
    )
    new_sellers = assign_surrogate_keys(
        latest_updates, table.read(), "seller_id", "seller_key", "first_seq"
    )
    table.upsert(
        with_coordinates(
            union_all([updated_sellers, new_sellers]), SELLER_ADDRESS, locations
        )
    )


def seller_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = DEFAULT_N_BATCHES,
) -> DataFrame:
    """Merge seller address changes into the SCD Type 2 table ``seller_history`` and return it.

    The companion table ``seller_entries`` logs every address ever reported. A no-op update creates
    no version, but must create one if a late-arriving update is inserted just before it.
    """
    raw = RawTables.at(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir, "seller-history")
    entries = IndexedTable(spark, f"{base_dir}/seller_entries", ["seller_id"])
    history = KeyedTable(spark, f"{base_dir}/seller_history", ["seller_id"])
    if not history.exists():
        entries.replace(with_null_update_columns(entities.sellers(raw)))
        history.replace(_build_initial_versions(entries.read()))
    merge_batch = partial(merge_into_history, entries, history)
    process_new_updates(raw.seller_updates, history, n_batches, merge_batch)
    return history.read()


def merge_into_history(
    entries: IndexedTable, history: KeyedTable, updates: DataFrame
) -> None:
    """Append ``updates`` to ``entries`` and rebuild the history of the affected sellers only."""
    updates = keep_last(
        drop_nulls(updates, "seller_id"), ["seller_id", UPDATED_AT], UPDATE_SEQ
    )
    existing = materialize(entries.rows_for(updates))
    entries.append(anti_join(updates, existing.select(UPDATE_SEQ), UPDATE_SEQ))

    affected_entries = keep_last(
        existing.unionByName(updates), ["seller_id", UPDATED_AT], UPDATE_SEQ
    )
    history.upsert(
        build_scd2_history(affected_entries, "seller_id", UPDATED_AT, SELLER_ADDRESS)
    )


def _build_initial_versions(sellers: DataFrame) -> DataFrame:
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    return sellers.select(
        "seller_id",
        F.lit(1).cast("long").alias("version"),
        *SELLER_ADDRESS,
        null_timestamp.alias("valid_from"),
        null_timestamp.alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def items_seller_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every item with its seller's address as of the purchase time.

    ``address_source`` is ``update``, ``opening`` (the initial address, not yet updated) or ``none``.
    """
    raw = RawTables.at(spark, data_dir)
    purchase_times = entities.orders(raw).select(
        "order_id", F.col(PURCHASED_AT).alias("purchased_at")
    )
    items = lookup(
        raw.order_items.select(ROW_SEQ, "order_id", "seller_id"),
        purchase_times,
        "order_id",
    )
    items_with_updates = lookup_as_of(
        items,
        keep_last(raw.seller_updates, ["seller_id", UPDATED_AT], UPDATE_SEQ),
        "seller_id",
        event_order=("purchased_at", ROW_SEQ),
        change_order=(UPDATED_AT, UPDATE_SEQ),
        name="update",
    )
    initial_addresses = entities.sellers(raw).select(
        "seller_id", F.struct(*SELLER_ADDRESS).alias("opening")
    )
    has_update = F.isnotnull("update")
    address_columns = [
        F.when(has_update, F.col("update")[name])
        .otherwise(F.col("opening")[name])
        .alias(name)
        for name in SELLER_ADDRESS
    ]
    address_source = (
        F.when(has_update, "update")
        .when(F.isnotnull("opening"), "opening")
        .otherwise("none")
    )
    return lookup(items_with_updates, initial_addresses, "seller_id").select(
        *items.columns, *address_columns, address_source.alias("address_source")
    )
