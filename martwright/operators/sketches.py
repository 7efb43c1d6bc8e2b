"""Approximate column statistics from single-pass, fixed-memory sketches. Nulls and NaN are ignored.

Each task builds a sketch of its own rows. A sketch can take hundreds of kilobytes and a large table
has hundreds of thousands of tasks, so sketches are merged in two stages instead of in one task.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.numbers import distinct_sketch
from martwright.operators.grouping import summarize
from martwright.operators.profiling import numeric_columns
from martwright.operators.reshape import literal_table, replace_nan_with_null

# Number of intermediate sketches produced by the first merge stage.
MERGE_GROUPS = 512
# Keeps the quantile rank error below 0.02% of the column's value count with high probability.
QUANTILE_SKETCH_SIZE = 16_384
# This many counters keep the frequency error below 0.03% of the column's value count.
MAX_TRACKED_VALUES = 12_000


class _MergeableAggregate(NamedTuple):
    """A partial aggregate paired with the aggregate that merges its results."""

    build: Callable[[Column], Column]
    merge: Callable[[Column], Column]


def estimate_quantiles(df: DataFrame, **probabilities: float) -> DataFrame:
    """Estimate the named quantiles of each numeric column.

    Returns ``column_name, n_values, min_value``, the quantiles and ``max_value``. The count,
    minimum and maximum are exact, and each quantile is an actual value from its column.
    """
    numeric_df = df.select(
        *[F.col(name).cast("double") for name in numeric_columns(df)]
    )
    sketch_df = _sketch_columns(
        numeric_df,
        min_value=_MergeableAggregate(F.min, F.min),
        max_value=_MergeableAggregate(F.max, F.max),
        sketch=_MergeableAggregate(
            lambda values: F.kll_sketch_agg_double(values, QUANTILE_SKETCH_SIZE),
            lambda sketches: F.kll_merge_agg_double(sketches, QUANTILE_SKETCH_SIZE),
        ),
    )
    non_empty_sketch = F.when(F.col("n_values") > 0, F.col("sketch"))
    quantiles = [
        F.kll_sketch_get_quantile_double(non_empty_sketch, F.lit(probability)).alias(
            name
        )
        for name, probability in probabilities.items()
    ]
    return _ensure_row_per_column(sketch_df, numeric_df).select(
        "column_name", "n_values", "min_value", *quantiles, "max_value"
    )


def estimate_distinct(df: DataFrame) -> DataFrame:
    """Return ``column_name``, the exact ``non_null`` count and ``approx_distinct`` per column."""
    sketch_df = _sketch_columns(
        df, sketch=_MergeableAggregate(distinct_sketch, F.hll_union_agg)
    )
    estimate = F.least(F.hll_sketch_estimate("sketch"), "n_values")
    return _ensure_row_per_column(sketch_df, df).select(
        "column_name",
        F.col("n_values").alias("non_null"),
        estimate.alias("approx_distinct"),
    )


def estimate_heavy_hitters(df: DataFrame, min_support: float) -> DataFrame:
    """Find each column's values with an estimated relative frequency of at least ``min_support``.

    Returns ``column_name``, ``value`` as a string, ``approx_rows`` and the column's ``n_values``.
    """
    max_tracked = F.lit(MAX_TRACKED_VALUES)
    top_k_agg = _MergeableAggregate(
        lambda values: F.call_function(
            "approx_top_k_accumulate", values.cast("string"), max_tracked
        ),
        lambda sketches: F.call_function("approx_top_k_combine", sketches, max_tracked),
    )
    # Overestimation cannot double the number of values that reach the threshold, so none is lost.
    top_k = F.call_function(
        "approx_top_k_estimate", "sketch", F.lit(int(2 / min_support))
    )
    candidates = _sketch_columns(df, sketch=top_k_agg).select(
        "column_name", F.inline(top_k).alias("value", "approx_rows"), "n_values"
    )
    return candidates.where(
        F.isnotnull("value") & (F.col("approx_rows") >= min_support * F.col("n_values"))
    )


def _sketch_columns(df: DataFrame, **measures: _MergeableAggregate) -> DataFrame:
    """Return one row per ``column_name`` with its ``n_values`` and the named ``measures``."""
    measures["n_values"] = _MergeableAggregate(F.count, F.sum)

    def build_partial_aggs(column: str) -> Column:
        aggs = [
            measure.build(F.col(column)).alias(name)
            for name, measure in measures.items()
        ]
        return F.struct(F.lit(column).alias("column_name"), *aggs)

    grouped = replace_nan_with_null(df).withColumn(
        "_group", F.spark_partition_id() % MERGE_GROUPS
    )
    partial_df = summarize(
        grouped, ["_group"], columns=F.array(*map(build_partial_aggs, df.columns))
    )
    merge_aggs = {
        name: measure.merge(F.col(name)) for name, measure in measures.items()
    }
    return summarize(
        partial_df.select(F.inline("columns")), ["column_name"], **merge_aggs
    )


def _ensure_row_per_column(sketch_df: DataFrame, df: DataFrame) -> DataFrame:
    """Ensure ``sketch_df`` has a row for each column of ``df``, even if ``df`` is empty."""
    column_names_df = literal_table(df.sparkSession, column_name=df.columns)
    return column_names_df.join(sketch_df, "column_name", "left").fillna(
        0, ["n_values"]
    )
