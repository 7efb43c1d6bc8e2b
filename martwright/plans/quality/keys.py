"""Key uniqueness and referential integrity checks for the source tables."""

from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.concurrency import map_concurrently
from martwright.operators.grouping import summarize
from martwright.operators.joins import having_match, pair_up
from martwright.operators.profiling import key_counts
from martwright.operators.reshape import with_labels, literal_table, union_all
from martwright.sources.raw_tables import RawTables
from martwright.sources.schemas import (
    CATEGORY,
    CUSTOMERS,
    GEOLOCATION,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    ORDERS,
    PRODUCTS,
    ROW_SEQ,
    SELLERS,
    TRANSLATION,
)
from martwright.workspace import materialize


class ForeignKey(NamedTuple):
    """A column of a child table whose values should occur in a column of a parent table."""

    child: str
    child_column: str
    parent: str
    parent_column: str


FOREIGN_KEYS = (
    ForeignKey(ORDER_ITEMS, "order_id", ORDERS, "order_id"),
    ForeignKey(ORDER_PAYMENTS, "order_id", ORDERS, "order_id"),
    ForeignKey(ORDER_REVIEWS, "order_id", ORDERS, "order_id"),
    ForeignKey(ORDERS, "customer_id", CUSTOMERS, "customer_id"),
    ForeignKey(ORDER_ITEMS, "product_id", PRODUCTS, "product_id"),
    ForeignKey(ORDER_ITEMS, "seller_id", SELLERS, "seller_id"),
    ForeignKey(
        CUSTOMERS,
        "customer_zip_code_prefix",
        GEOLOCATION,
        "geolocation_zip_code_prefix",
    ),
    ForeignKey(
        SELLERS, "seller_zip_code_prefix", GEOLOCATION, "geolocation_zip_code_prefix"
    ),
    ForeignKey(PRODUCTS, CATEGORY, TRANSLATION, CATEGORY),
)

# The columns expected to uniquely identify a row in each source.
EXPECTED_UNIQUE_KEYS = {
    ORDERS: ("order_id",),
    ORDER_ITEMS: ("order_id", "order_item_id", "product_id", "seller_id"),
    ORDER_PAYMENTS: ("order_id", "payment_sequential"),
    ORDER_REVIEWS: ("review_id", "order_id"),
    PRODUCTS: ("product_id",),
    SELLERS: ("seller_id",),
    CUSTOMERS: ("customer_id",),
}

# The columns to search for candidate keys, for sources with multiple id columns.
ID_COLUMNS = {
    ORDER_ITEMS: EXPECTED_UNIQUE_KEYS[ORDER_ITEMS],
    ORDER_PAYMENTS: EXPECTED_UNIQUE_KEYS[ORDER_PAYMENTS],
    ORDER_REVIEWS: EXPECTED_UNIQUE_KEYS[ORDER_REVIEWS],
    CUSTOMERS: ("customer_id", "customer_unique_id"),
}
NEAR_UNIQUE_PERCENT = 99


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned child rows and unreferenced parent keys for each foreign key.

    Both sides are counted per value in one aggregation, which avoids join skew on hot keys.
    """
    raw = RawTables.at(spark, data_dir)
    key_values_df = union_all(
        raw[table].select(
            F.lit(fk_index).alias("relationship"),
            F.col(column).cast("string").alias("value"),
            F.lit(is_child).alias("is_child"),
        )
        for fk_index, fk in enumerate(FOREIGN_KEYS)
        for table, column, is_child in (
            (fk.child, fk.child_column, True),
            (fk.parent, fk.parent_column, False),
        )
    )
    value_counts_df = summarize(
        key_values_df,
        ["relationship", "value"],
        n_children=F.count_if("is_child"),
        has_parent=F.bool_or(~F.col("is_child")),
    )
    child_count = F.col("n_children")
    is_null = F.col("value").isNull()
    is_orphan = ~is_null & ~F.col("has_parent")
    aggregations = {
        "child_rows": F.sum(child_count),
        "null_rows": F.sum(F.when(is_null, child_count)),
        "orphan_rows": F.sum(F.when(is_orphan, child_count)),
        "orphan_values": F.count_if(is_orphan),
        "unused_parents": F.count_if(~is_null & (child_count == 0)),
    }
    # List all relationships so that each gets a row even when both of its tables are empty.
    relationships_df = literal_table(
        spark,
        relationship=range(len(FOREIGN_KEYS)),
        child_table=[fk.child for fk in FOREIGN_KEYS],
        parent_table=[fk.parent for fk in FOREIGN_KEYS],
    )
    totals_df = summarize(value_counts_df, ["relationship"], **aggregations)
    return relationships_df.join(totals_df, "relationship", "left").select(
        "child_table",
        "parent_table",
        *[F.zeroifnull(name).alias(name) for name in aggregations]
    )


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row that repeats a key, with the columns that differ from the key's first row.

    ``differing_columns`` is empty for an exact duplicate.
    """
    raw = RawTables.at(spark, data_dir)

    def find_conflicts(table: str) -> DataFrame:
        keys = EXPECTED_UNIQUE_KEYS[table]
        return with_labels(
            _find_duplicate_rows(_find_duplicate_candidates(raw[table], keys), keys),
            table_name=table,
        )

    return union_all(map_concurrently(spark, find_conflicts, EXPECTED_UNIQUE_KEYS))


def _find_duplicate_candidates(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Return rows with a duplicate key hash. Finding them shuffles only eight bytes per row."""
    hashed_df = df.withColumn("key_hash", F.xxhash64(*keys))
    duplicate_hashes_df = summarize(hashed_df, ["key_hash"], n=F.count("*")).where(
        F.col("n") > 1
    )
    return having_match(hashed_df, materialize(duplicate_hashes_df), "key_hash").drop(
        "key_hash"
    )


def _find_duplicate_rows(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    non_key_columns = [name for name in df.columns if name not in (ROW_SEQ, *keys)]
    first_rows_df = summarize(
        df, keys, first=F.min(F.struct(ROW_SEQ, *non_key_columns))
    )
    differences = [
        F.when(~F.col(name).eqNullSafe(F.col("first")[name]), name)
        for name in non_key_columns
    ]
    return (
        pair_up(df, first_rows_df, keys, match_nulls=True)
        .withColumn("first_row_seq", F.col("first")[ROW_SEQ])
        .where(F.col(ROW_SEQ) != F.col("first_row_seq"))
        .select(
            ROW_SEQ,
            "first_row_seq",
            F.concat_ws(",", *differences).alias("differing_columns"),
        )
    )


def discover_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the uniqueness of each combination of a source's id columns.

    A near key is at least 99% unique. It is minimal if no proper subset is also a near key.
    """
    raw = RawTables.at(spark, data_dir)

    def profile_candidate_keys(table: str) -> DataFrame:
        columns = ID_COLUMNS[table]
        subsets = [
            key for n in range(len(columns)) for key in combinations(columns, n + 1)
        ]
        return with_labels(key_counts(raw[table], subsets), table_name=table)

    is_near_key = F.col("n_distinct") * 100 >= F.col("n_rows") * NEAR_UNIQUE_PERCENT
    key_columns = F.split("key_columns", ",")
    near_keys = F.collect_list(F.when(is_near_key, key_columns)).over(
        Window.partitionBy("table_name")
    )
    subset_keys = F.filter(
        "near_keys", lambda near_key: F.size(F.array_except(near_key, key_columns)) == 0
    )
    return (
        union_all(map(profile_candidate_keys, ID_COLUMNS))
        .withColumn("near_keys", near_keys)
        .select(
            "table_name",
            "key_columns",
            "n_rows",
            "n_distinct",
            F.col("is_unique").alias("is_key"),
            is_near_key.alias("is_near_key"),
            (is_near_key & (F.size(subset_keys) == 1)).alias("is_minimal"),
        )
    )
