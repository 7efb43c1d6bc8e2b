"""Exact value-pair counts for all column pairs, without shuffling each row once per pair.

Rows are repartitioned by each column in turn, carrying only the columns not yet used as the
partition key. The key's pairs with those columns are then counted within each partition. Rows with
a hot value would skew a single task, so they skip the repartition and are aggregated per pair.

Estimates determine the column order and the hot values, but never affect the counts.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from martwright.operators.grouping import summarize, summarize_non_null_keys
from martwright.operators.reshape import (
    drop_nulls,
    stack_columns,
    union_all,
    replace_nan_with_null,
)

_DIGEST_LENGTH = 64
_SAMPLE_ROWS = 20_000
_HOT_VALUE_FRACTION = 0.002
_MIN_ROWS_PER_TASK = 100_000


def determinant_groups(
    df: DataFrame, pair_ids: Mapping[tuple[str, str], int]
) -> DataFrame:
    """Return one row per ordered column ``pair`` and value of its determinant (first) column.

    ``n`` is the value's row count, and ``most`` is the count of its most frequent dependent value.
    ``pair_ids`` maps every ordered pair of column names to its id. Only rows where both columns are
    non-null are counted, and NaN is treated as null.
    """
    df = replace_nan_with_null(df).select(*map(_comparison_key, df.schema))
    n_rows, columns = _rank_columns_by_size(df)
    hot_hashes = _find_hot_value_hashes(df, n_rows)
    # Set the partition count explicitly, because Spark would base it on rows, not exploded pairs.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = min(n_partitions, 2 + n_rows // _MIN_ROWS_PER_TASK)

    def explode_pairs(
        keyed_df: DataFrame, key_col: str, other_cols: Sequence[str]
    ) -> DataFrame:
        pair_structs = [
            F.struct(
                F.lit(pair_ids[key_col, other_col]).alias("forwards"),
                F.lit(pair_ids[other_col, key_col]).alias("backwards"),
                F.col(other_col).cast("string").alias("other"),
            )
            for other_col in other_cols
        ]
        return keyed_df.select("_lead", F.inline(F.array(*pair_structs)))

    final_counts = []
    partial_counts = []
    hot_pairs = []
    for index, key_col in enumerate(columns[:-1]):
        other_cols = columns[index + 1 :]
        keyed_df = drop_nulls(df, key_col).withColumn(
            "_lead", F.col(key_col).cast("string")
        )
        if hot_hashes[key_col]:
            is_hot = F.xxhash64(key_col).isin(hot_hashes[key_col])
            hot_pairs.append(explode_pairs(keyed_df.where(is_hot), key_col, other_cols))
            keyed_df = keyed_df.where(~is_hot)
        # Count each value pair in its key's partition, then reuse the count for both directions.
        partitioned_df = keyed_df.select("_lead", *other_cols).repartition(
            n_partitions, "_lead"
        )
        counts = _count_value_pairs(explode_pairs(partitioned_df, key_col, other_cols))
        final_counts.append(
            _aggregate_by_determinant(
                counts.withColumnsRenamed({"forwards": "pair", "_lead": "value"})
            )
        )
        partial_counts.append(
            counts.select("backwards", "other", "n").toDF("pair", "value", "n")
        )
    if hot_pairs:
        both_directions = F.stack(F.lit(2), "forwards", "_lead", "backwards", "other")
        partial_counts.append(
            _count_value_pairs(union_all(hot_pairs)).select(
                both_directions.alias("pair", "value"), "n"
            )
        )
    return union_all(
        [*final_counts, _aggregate_by_determinant(union_all(partial_counts))]
    )


def _count_value_pairs(pairs: DataFrame) -> DataFrame:
    return summarize_non_null_keys(pairs, pairs.columns, n=F.count("*"))


def _aggregate_by_determinant(counts: DataFrame) -> DataFrame:
    return summarize(counts, ["pair", "value"], n=F.sum("n"), most=F.max("n")).drop(
        "value"
    )


def _rank_columns_by_size(df: DataFrame) -> tuple[int, list[str]]:
    """Return the row count and the columns by descending estimated size of their distinct values."""
    sizes = [
        F.approx_count_distinct(name)
        * (F.avg(F.octet_length(name)) if dtype == "string" else 8)
        for name, dtype in df.dtypes
    ]
    n_rows, *sizes = df.agg(F.count("*"), *map(F.zeroifnull, sizes)).first()
    return n_rows, [name for _, name in sorted(zip(sizes, df.columns), reverse=True)]


def _find_hot_value_hashes(df: DataFrame, n_rows: int) -> dict[str, list[int]]:
    """Return the hashes of values whose sampled frequency exceeds ``_HOT_VALUE_FRACTION``.

    The threshold limits the result to a few hundred hashes per column.
    """
    sample = df.sample(min(1.0, _SAMPLE_ROWS / max(n_rows, 1)), seed=0)
    hashes = sample.select(
        *[F.when(F.isnotnull(name), F.xxhash64(name)) for name in df.columns]
    )
    counts = _count_value_pairs(stack_columns(hashes.toDF(*df.columns), df.columns))
    threshold = max(1, _HOT_VALUE_FRACTION * min(n_rows, _SAMPLE_ROWS))
    hot_hashes = defaultdict(list)
    for name, value_hash, _ in counts.where(F.col("n") > threshold).collect():
        hot_hashes[name].append(value_hash)
    return hot_hashes


def _comparison_key(field: StructField) -> Column:
    """Return a compact key whose string form matches for equal values. Long strings use SHA-256."""
    value = F.col(field.name)
    if isinstance(field.dataType, StringType):
        value = F.when(F.octet_length(value) < _DIGEST_LENGTH, value).otherwise(
            F.sha2(value, 256)
        )
    elif isinstance(field.dataType, DoubleType):
        value = F.when(value == 0, 0.0).otherwise(value)
    return value.alias(field.name)
