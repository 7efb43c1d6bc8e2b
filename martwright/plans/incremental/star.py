"""Incrementally maintain the star schema as loads arrive from any of the nine sources.

Each load is first appended to indexed logs, which can be read by key without a full scan. Every
affected location, dimension member and order is then recomputed from the logs with the same logic
as a full build. Offsets are committed only at the end, so an interrupted run merely repeats some
work.

Recomputing a key is idempotent. Rows are therefore filtered with a bitset of their keys, which
allows false positives but avoids shuffling the stored tables.
"""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.concurrency import map_concurrently
from martwright.operators.grouping import keep_first
from martwright.operators.joins import lookup, translate
from martwright.operators.numbering import with_position
from martwright.operators.reshape import empty_table, union_all
from martwright.plans.incremental.feeds import DEFAULT_N_BATCHES, split_into_batches
from martwright.plans.model import tables
from martwright.plans.model.tables import LOCATION_COLUMNS
from martwright.sources.folders import HadoopFolder
from martwright.sources.raw_tables import RawTables
from martwright.sources.schemas import (
    CATEGORY,
    CUSTOMER_ADDRESS,
    CUSTOMERS,
    GEOLOCATION,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    ORDERS,
    PRODUCTS,
    ROW_SEQ,
    SELLER_ADDRESS,
    SELLERS,
    SOURCE_SCHEMAS,
    TABLE_SCHEMAS,
    TRANSLATION,
)
from martwright.sources.stored import IndexedTable, KeyedTable
from martwright.workspace import materialize, resolve_output_dir

_GEOLOCATION_ADDRESS = tuple(f"geolocation_{name}" for name in LOCATION_COLUMNS)
_ORDER_SOURCES = (ORDERS, ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS)
_EXCLUDED_COLUMNS = ("review_comment_title", "review_comment_message")
_ENTITY_BY_SOURCE = {CUSTOMERS: "customer", SELLERS: "seller", PRODUCTS: "product"}
_LOG_KEYS = {
    **dict.fromkeys(_ORDER_SOURCES, ("order_id",)),
    **{source: (f"{entity}_id",) for source, entity in _ENTITY_BY_SOURCE.items()},
    GEOLOCATION: _GEOLOCATION_ADDRESS,
    TRANSLATION: (CATEGORY,),
}
# For each dimension, the lookup source that enriches it and the join keys.
_ENRICHMENT_LOOKUPS = {
    CUSTOMERS: (GEOLOCATION, CUSTOMER_ADDRESS),
    SELLERS: (GEOLOCATION, SELLER_ADDRESS),
    PRODUCTS: (TRANSLATION, (CATEGORY,)),
}
# For each dimension, the order source that holds a foreign key to it.
_REFERENCED_BY = {CUSTOMERS: ORDERS, SELLERS: ORDER_ITEMS, PRODUCTS: ORDER_ITEMS}
_TABLE_KEYS = {
    "geolocation_cleaned": LOCATION_COLUMNS,
    **{f"dim_{entity}s": (f"{entity}_id",) for entity in _ENTITY_BY_SOURCE.values()},
    **dict.fromkeys(
        ["payments_agg", "latest_review_scores", "fact_order_items"], ("order_id",)
    ),
}


def maintain_star_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = DEFAULT_N_BATCHES,
) -> DataFrame:
    """Load new rows from the nine raw tables into the star schema in ``n_batches`` batches.

    Returns the fact table enriched with the category and coordinates from its dimensions.
    """
    raw = RawTables.at(spark, data_dir)
    star = IncrementalStarSchema(
        spark, resolve_output_dir(spark, output_dir, "maintained-star")
    )
    batches_per_source = map_concurrently(
        spark,
        lambda source: split_into_batches(raw[source], ROW_SEQ, n_batches),
        SOURCE_SCHEMAS,
    )
    for i in range(n_batches):
        source_batches = zip(SOURCE_SCHEMAS, batches_per_source, strict=True)
        star.apply(
            {
                source: batches[i]
                for source, batches in source_batches
                if i < len(batches)
            }
        )

    fact = star.tables["fact_order_items"].read()
    output_columns = [
        "item_row_seq",
        "order_row_seq",
        "order_id",
        "order_status",
        "price",
    ]
    fact = fact.select(*output_columns, *tables.SURROGATE_KEYS, *tables.ORDER_MEASURES)
    fact = lookup(
        fact,
        star.tables["dim_products"].read().select("product_key", CATEGORY),
        "product_key",
    )
    for entity in ("customer", "seller"):
        column_names = [f"{entity}_{suffix}" for suffix in ("key", "lat", "lng")]
        coordinates = (
            star.tables[f"dim_{entity}s"].read().select(column_names[0], "lat", "lng")
        )
        fact = lookup(fact, coordinates.toDF(*column_names), column_names[0])
    return fact


class IncrementalStarSchema:
    """The seven star schema ``tables``, stored alongside the source logs they are derived from."""

    def __init__(self, spark: SparkSession, base_dir: str):
        def open_log(name: str, keys: tuple[str, ...]) -> IndexedTable:
            return IndexedTable(spark, f"{base_dir}/logs/{name}", keys, gathered=False)

        self.spark = spark
        self.tables = {
            name: KeyedTable(spark, f"{base_dir}/{name}", keys, gathered=False)
            for name, keys in _TABLE_KEYS.items()
        }
        self._logs = {
            source: open_log(source, keys) for source, keys in _LOG_KEYS.items()
        }
        # Reverse indexes: map a row of the first source to the dependent keys of the second.
        self._links = {}
        for source, (lookup_source, join_keys) in _ENRICHMENT_LOOKUPS.items():
            self._links[lookup_source, source] = open_log(
                f"{lookup_source}_to_{source}", join_keys
            )
            self._links[source, _REFERENCED_BY[source]] = open_log(
                f"{source}_to_orders", _LOG_KEYS[source]
            )
        self._progress = HadoopFolder(spark, f"{base_dir}/logs/modelled")

    def apply(self, batch: Mapping[str, DataFrame]) -> None:
        """Update the tables from ``batch``, which maps a subset of the sources to their next rows.

        Rows at or before a source's last logged ``row_seq`` are treated as replays and skipped.
        """
        map_concurrently(
            self.spark, lambda source: self._log(source, batch.get(source)), self._logs
        )
        commit_files = self._progress.names()
        committed_offsets = (
            json.loads(self._progress.read_text(commit_files[-1]))
            if commit_files
            else {}
        )
        log_offsets = {source: log.version.batch for source, log in self._logs.items()}
        if log_offsets != committed_offsets:
            self._model(
                {
                    s: _filter_after_offset(log.read(), committed_offsets.get(s))
                    for s, log in self._logs.items()
                }
            )
            self._progress.publish_text(
                f"{len(commit_files):010d}.json", json.dumps(log_offsets)
            )

    def _log(self, source: str, df: DataFrame | None) -> None:
        df = empty_table(self.spark, TABLE_SCHEMAS[source]) if df is None else df
        max_row_seq = df.agg(F.max(ROW_SEQ)).first()[0]

        def get_new_rows(log: IndexedTable) -> DataFrame:
            return _filter_after_offset(df, log.version and log.version.batch).drop(
                *_EXCLUDED_COLUMNS
            )

        source_log = self._logs[source]
        new_rows_by_log = {source_log: get_new_rows(source_log)}
        if source in _ENTITY_BY_SOURCE:
            key = f"{_ENTITY_BY_SOURCE[source]}_key"
            n_existing = source_log.read().count() if source_log.exists() else 0
            numbered = with_position(get_new_rows(source_log), ROW_SEQ, key)
            new_rows_by_log[source_log] = numbered.select(
                (F.col(key) + n_existing).alias(key), *df.columns
            )
        for (_, dependent_source), link in self._links.items():
            if dependent_source == source:
                new_rows_by_log[link] = get_new_rows(link).select(
                    *link.keys, *source_log.keys
                )
        for log, new_rows in new_rows_by_log.items():
            log.declare(new_rows.schema)
            if max_row_seq is not None:
                log.append(new_rows, batch=max_row_seq)

    def _model(self, new_rows: Mapping[str, DataFrame]) -> None:
        aggregations = {
            "geolocation_cleaned": (GEOLOCATION, tables.location_lookup),
            "payments_agg": (ORDER_PAYMENTS, tables.payment_totals),
            "latest_review_scores": (ORDER_REVIEWS, tables.review_scores),
        }

        def refresh_aggregate(name: str) -> None:
            source, aggregate = aggregations[name]
            self.tables[name].upsert(
                aggregate(self._logs[source].rows_covering(new_rows[source]))
            )

        map_concurrently(self.spark, refresh_aggregate, aggregations)
        dependent_orders = map_concurrently(
            self.spark,
            lambda source: self._members(source, new_rows),
            _ENTITY_BY_SOURCE,
        )
        affected_orders = [
            *dependent_orders,
            *(new_rows[source] for source in _ORDER_SOURCES),
        ]
        self._facts(union_all(df.select("order_id") for df in affected_orders))

    def _members(self, source: str, new_rows: Mapping[str, DataFrame]) -> DataFrame:
        """Upsert the affected dimension members and return the orders that reference new ones."""
        log, (lookup_source, join_keys) = (
            self._logs[source],
            _ENRICHMENT_LOOKUPS[source],
        )
        changed_keys = (
            new_rows[lookup_source].select(*_LOG_KEYS[lookup_source]).toDF(*join_keys)
        )
        affected_ids = union_all(
            [
                new_rows[source],
                self._links[lookup_source, source].rows_covering(changed_keys),
            ]
        )
        members = materialize(
            keep_first(log.rows_covering(affected_ids), log.keys, ROW_SEQ)
        )
        if source == PRODUCTS:
            category_lookup = tables.build_category_lookup(
                self._logs[TRANSLATION].rows_covering(members)
            )
            enriched = translate(
                members.withColumnsRenamed(tables.COLUMN_RENAMES),
                CATEGORY,
                category_lookup,
            )
        else:
            locations = self.tables["geolocation_cleaned"].rows_covering(
                members.select(*join_keys).toDF(*LOCATION_COLUMNS)
            )
            enriched = tables.with_coordinates(members, join_keys, locations)
        self.tables[f"dim_{_ENTITY_BY_SOURCE[source]}s"].upsert(enriched.drop(ROW_SEQ))

        new_members = members.where(
            F.col(ROW_SEQ) >= new_rows[source].agg(F.min(ROW_SEQ)).scalar()
        )
        dependent_orders = self._links[source, _REFERENCED_BY[source]].rows_covering(
            new_members
        )
        # Orphaned items (no order) reference the null-ID customer, which is inserted at most once.
        fact = self.tables["fact_order_items"]
        if (
            source == CUSTOMERS
            and fact.exists()
            and new_members.where("customer_id IS NULL").count()
        ):
            dependent_orders = union_all(
                [dependent_orders, fact.read().where(F.isnull("order_row_seq"))]
            )
        return dependent_orders

    def _facts(self, order_ids: DataFrame) -> None:
        order_tables = [self._logs[ORDER_ITEMS], self._logs[ORDERS]]
        order_tables += [
            self.tables["payments_agg"],
            self.tables["latest_review_scores"],
        ]
        # Use the same key filter for all four tables so that every selected order is complete.
        key_filter = self._logs[ORDER_ITEMS].selection(order_ids)
        items, orders, payments, scores = (
            table.rows_covering(key_filter) for table in order_tables
        )
        # Orphaned items (no order) reference the null-ID customer.
        null_customer = self.spark.range(1).select(
            F.lit(None).cast("string").alias("customer_id")
        )
        referencing_rows = {
            "customers": union_all([orders, null_customer]),
            "sellers": items,
            "products": items,
        }
        dimensions = map_concurrently(
            self.spark,
            lambda name: self.tables[f"dim_{name}"].rows_covering(
                referencing_rows[name]
            ),
            referencing_rows,
        )
        fact = tables.build_item_fact(
            items.withColumnRenamed(ROW_SEQ, "item_row_seq"),
            orders.withColumnRenamed(ROW_SEQ, "order_row_seq"),
            **dict(zip(referencing_rows, dimensions, strict=True)),
            payments=payments,
            scores=scores,
            keep=("item_row_seq", "order_row_seq"),
        )
        self.tables["fact_order_items"].upsert(fact)


def _filter_after_offset(df: DataFrame, offset: int | None) -> DataFrame:
    return df if offset is None else df.where(F.col(ROW_SEQ) > offset)
