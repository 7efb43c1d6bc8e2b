"""Infer foreign keys and functional dependencies from source values, ahead of data modeling."""

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.concurrency import map_concurrently
from martwright.functions.numbers import safe_divide
from martwright.operators.dependencies import determinant_groups
from martwright.operators.grouping import summarize
from martwright.operators.reshape import (
    with_labels,
    literal_table,
    stack_columns,
    union_all,
)
from martwright.sources.raw_tables import RawTables
from martwright.sources.schemas import INTEGER, RECORD_SOURCES, SOURCE_SCHEMAS, TEXT


def discover_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find text or integer column pairs across sources that share values, in both directions.

    A likely foreign key has a high ``containment`` of child values in the parent column and a high
    ``parent_uniqueness``. Collecting the columns that contain each value avoids pairwise joins.
    """
    raw = RawTables.at(spark, data_dir)
    unpivoted_df = union_all(
        with_labels(
            stack_columns(raw[table], columns).withColumnRenamed("value", value_column),
            table_name=table,
        )
        for table, schema in SOURCE_SCHEMAS.items()
        for value_column, data_type in (("text", TEXT), ("number", INTEGER))
        if (columns := [field.name for field in schema if field.dataType == data_type])
    )
    child = F.struct("table_name", "column_name").alias("child")
    counts_df = summarize(unpivoted_df, ["text", "number", child], n=F.count("*"))
    inverted_index_df = summarize(
        counts_df, ["text", "number"], holders=F.collect_list(F.struct("child", "n"))
    )
    cooccurrences_df = inverted_index_df.select(
        F.inline("holders"), F.col("holders.child").alias("parents")
    )
    pairs_df = summarize(
        cooccurrences_df.withColumn("parent", F.explode("parents")),
        ["child", "parent"],
        shared_values=F.count("*"),
        matched_rows=F.sum("n"),
    )

    def get_column_total(side: str, metric: str) -> Column:
        # A column's totals come from the row that pairs it with itself.
        self_pair_value = F.when(F.col("child") == F.col("parent"), F.col(metric))
        return F.max(self_pair_value).over(Window.partitionBy(side))

    return pairs_df.select(
        F.col("child.table_name").alias("child_table"),
        F.col("child.column_name").alias("child_column"),
        F.col("parent.table_name").alias("parent_table"),
        F.col("parent.column_name").alias("parent_column"),
        get_column_total("child", "shared_values").alias("child_values"),
        get_column_total("parent", "shared_values").alias("parent_values"),
        "shared_values",
        safe_divide("shared_values", get_column_total("child", "shared_values")).alias(
            "containment"
        ),
        "matched_rows",
        safe_divide(
            get_column_total("parent", "shared_values"),
            get_column_total("parent", "matched_rows"),
        ).alias("parent_uniqueness"),
    ).where(F.col("child_table") != F.col("parent_table"))


def discover_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the functional dependency of each column pair in a source, where both are non-null.

    ``n_violations`` is the minimum number of rows to remove so that each ``determinant`` value maps
    to a single ``dependent`` value. ``strength`` is the fraction of rows that would remain.
    """
    raw = RawTables.at(spark, data_dir)
    column_pairs = [
        (table, *pair)
        for table in RECORD_SOURCES
        for pair in permutations(SOURCE_SCHEMAS[table].names, 2)
    ]
    pair_ids = {pair: pair_id for pair_id, pair in enumerate(column_pairs)}

    def build_determinant_groups(table: str) -> DataFrame:
        table_pair_ids = {
            (lhs, rhs): pair_id
            for (source, lhs, rhs), pair_id in pair_ids.items()
            if source == table
        }
        return determinant_groups(raw.source_rows(table), table_pair_ids)

    groups_df = union_all(
        map_concurrently(spark, build_determinant_groups, RECORD_SOURCES)
    )
    aggregations = {
        "n_rows": F.sum("n"),
        "n_groups": F.count("*"),
        "n_conflicts": F.count_if(F.col("most") < F.col("n")),
        "n_violations": F.sum(F.col("n") - F.col("most")),
    }
    labels = dict(
        zip(["table_name", "determinant", "dependent"], zip(*column_pairs), strict=True)
    )
    return (
        literal_table(spark, pair=range(len(column_pairs)), **labels)
        .join(summarize(groups_df, ["pair"], **aggregations), "pair", "left")
        .fillna(0, list(aggregations))
        .select(
            *labels,
            *aggregations,
            (1 - safe_divide("n_violations", "n_rows")).alias("strength"),
        )
    )
