"""Persistent mappings from natural keys to surrogate keys. Entries are never removed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.concurrency import map_concurrently
from martwright.operators.grouping import keep_first, summarize_non_null_keys
from martwright.operators.joins import having_match, lookup, pair_up
from martwright.operators.numbering import with_position
from martwright.operators.reshape import drop_nulls, union_all
from martwright.operators.surrogate_keys import assign_surrogate_keys
from martwright.plans.entities import PERSON_KEY
from martwright.plans.incremental.feeds import DEFAULT_N_BATCHES, split_into_batches
from martwright.plans.model.tables import build_key_map
from martwright.sources.raw_tables import RawTables
from martwright.sources.schemas import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    ROW_SEQ,
    SELLERS,
)
from martwright.sources.stored import KeyedTable, StoredTable
from martwright.workspace import checkpointed, materialize, resolve_output_dir

# Maps each dimension to its source table and the fact table that references it.
DIMENSION_TABLES = {
    "customer": (CUSTOMERS, ORDERS),
    "seller": (SELLERS, ORDER_ITEMS),
    "product": (PRODUCTS, ORDER_ITEMS),
}


def stable_customer_keys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = DEFAULT_N_BATCHES,
) -> DataFrame:
    """Extend the ``customer_keys`` and ``person_keys`` tables and return customers with both keys.

    Unlike the dimension's positional keys, these keys are gapless and stable across reloads.
    """
    base_dir = resolve_output_dir(spark, output_dir, "stable-keys")
    customers = StoredTable(spark, f"{base_dir}/customer_keys")
    persons = StoredTable(spark, f"{base_dir}/person_keys")
    raw_customers = RawTables.at(spark, data_dir).customers
    for batch in split_into_batches(raw_customers, ROW_SEQ, n_batches) or [
        raw_customers
    ]:
        register_customer_keys(customers, persons, batch)
    keys = lookup(customers.read(), persons.read(), PERSON_KEY)
    return keys.select("customer_id", "customer_key", PERSON_KEY, "person_key")


def register_customer_keys(
    customers: StoredTable, persons: StoredTable, batch: DataFrame
) -> None:
    """Assign the next surrogate keys to the new customer ids and persons in ``batch``."""
    key_map_args = [
        (
            customers,
            batch.select(ROW_SEQ, "customer_id", PERSON_KEY),
            "customer_id",
            "customer_key",
        ),
        (persons, batch.select(ROW_SEQ, PERSON_KEY), PERSON_KEY, "person_key"),
    ]
    map_concurrently(
        batch.sparkSession, lambda args: extend_key_map(*args), key_map_args
    )


def extend_key_map(
    key_map: StoredTable, df: DataFrame, natural_key: str, surrogate_key: str
) -> None:
    """Append the first row of each new non-null ``natural_key``, assigning it a ``surrogate_key``."""
    candidates = keep_first(drop_nulls(df, natural_key), [natural_key], ROW_SEQ)
    if key_map.exists():
        new_keys = assign_surrogate_keys(
            materialize(candidates), key_map.read(), natural_key, surrogate_key, ROW_SEQ
        )
    else:
        new_keys = with_position(candidates, ROW_SEQ, surrogate_key)
    key_map.append(new_keys.drop(ROW_SEQ))


def inferred_members(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create inferred members for ids referenced by orders or items but missing from a dimension.

    Inferred members are appended to the ``<dimension>_key_map`` table with ``is_inferred`` set.
    Returns those whose dimension row is still missing, with their reference counts. When a
    late-arriving dimension row is loaded, the id keeps its surrogate key and the flag is cleared.
    """
    raw = RawTables.at(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir, "key-maps")

    def infer_members(dimension: str) -> DataFrame:
        source, fact = (raw[name] for name in DIMENSION_TABLES[dimension])
        natural_key = f"{dimension}_id"
        key_map = KeyedTable(spark, f"{base_dir}/{dimension}_key_map", [natural_key])
        if not key_map.exists():
            key_map.replace(
                build_key_map(source, dimension).withColumn("is_inferred", F.lit(False))
            )
        else:
            members = source.select(
                ROW_SEQ, natural_key, F.lit(False).alias("is_inferred")
            )
            extend_key_map(key_map, members, natural_key, f"{dimension}_key")
            inferred = key_map.read().where("is_inferred")
            resolved = having_match(
                inferred, source.select(natural_key).distinct(), natural_key
            )
            key_map.upsert(resolved.withColumn("is_inferred", F.lit(False)))

        references = summarize_non_null_keys(
            fact, [natural_key], row_seq=F.min(ROW_SEQ), n_references=F.count("*")
        )
        missing = checkpointed(
            references.join(
                source.select(natural_key).distinct(), natural_key, "left_anti"
            )
        )
        new_keys = assign_surrogate_keys(
            missing, key_map.read(), natural_key, f"{dimension}_key", ROW_SEQ
        )
        key_map.append(new_keys.withColumn("is_inferred", F.lit(True)))
        return pair_up(
            missing, key_map.read().where("is_inferred"), natural_key
        ).select(
            F.lit(dimension).alias("dimension"),
            F.col(natural_key).alias("natural_id"),
            F.col(f"{dimension}_key").alias("surrogate_key"),
            "n_references",
        )

    return union_all(map_concurrently(spark, infer_members, DIMENSION_TABLES))
