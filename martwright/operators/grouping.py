"""Per-key aggregation and deduplication. Every operator reduces hot keys before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions import ColumnOrName
from martwright.operators.joins import lookup
from martwright.operators.reshape import drop_nulls


def summarize(
    df: DataFrame, keys: Sequence[ColumnOrName], **measures: Column
) -> DataFrame:
    """Group by ``keys`` and compute the named ``measures``. Null is treated as a regular key value.

    With no keys, the result is a single row, even if ``df`` is empty.
    """
    return df.groupBy(*keys).agg(
        *[measure.alias(name) for name, measure in measures.items()]
    )


def summarize_non_null_keys(
    df: DataFrame, keys: Sequence[str], **measures: Column
) -> DataFrame:
    """Aggregate like ``summarize``, excluding rows with a null key."""
    return summarize(drop_nulls(df, *keys), keys, **measures)


def summarize_latest(
    df: DataFrame, keys: Sequence[str], time_col: str, **measures: Column
) -> DataFrame:
    """Return each key's latest ``time_col`` and the ``measures`` over all rows tied at that time.

    Rows with a null key or time are ignored.
    """
    measures_by_time = summarize_non_null_keys(df, [*keys, time_col], **measures)
    latest_measures = {name: F.max_by(name, time_col) for name in measures}
    return summarize(
        measures_by_time, keys, **{time_col: F.max(time_col)}, **latest_measures
    )


def with_group_measures(
    df: DataFrame, keys: Sequence[str], **measures: Column
) -> DataFrame:
    """Add each group's ``measures`` to its rows. Rows with a null key get null measures.

    A window aggregate would give the same result, but would move each group into a single task.
    """
    return lookup(df, summarize_non_null_keys(df, keys, **measures), keys)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, ranked from 1. Null keys form one group.

    Spark plans this filter as a window group limit before and after the shuffle, so each task emits
    at most ``n`` rows per key, even for hot keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def keep_first(
    df: DataFrame, keys: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``. Null keys form one group."""
    return top_per_group(df, keys, order_by, 1, "_number").drop("_number")


def keep_last(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last row by ``order_by``. Null keys form one group."""
    return keep_first(df, keys, *[F.desc(name) for name in order_by])
