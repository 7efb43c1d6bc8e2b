"""Skew-tolerant window functions for ordered groups that may be too large for one task.

A standard window processes each group in a single task. ``scan`` instead range-partitions the rows
by group and order, so a hot group is spread over many evenly sized partitions (slices). Windows run
within each partition. The few groups that span a partition boundary are then corrected by a carry:
the contribution of the group's other partitions, computed from one summary row per partition.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from martwright.functions import ColumnOrName, as_column
from martwright.operators.grouping import summarize
from martwright.operators.joins import lookup
from martwright.workspace import checkpointed

_SLICE = "_slice"
_WHOLE_TABLE = "_whole_table"


@dataclass(frozen=True)
class Measure:
    """The expressions that compute one output column of ``scan``."""

    # Computes the partition-local result, given a window over the partition's rows.
    within: Callable[[WindowSpec], Column]
    # Aggregates a partition into its summary, given a struct of the sort keys.
    summary: Callable[[Column], Column]
    # Computes a partition's carry, given the summaries and a window over the group's partitions.
    carry: Callable[[Column, WindowSpec], Column]
    # Combines the partition-local result with the carry, which may be null.
    combine: Callable[[Column, Column], Column]


def running_sum(value: ColumnOrName) -> Measure:
    """Sum ``value`` up to and including the current row, treating nulls as 0."""
    return Measure(
        within=lambda window: F.sum(value).over(_cumulative_window(window, 0)),
        summary=lambda order: F.sum(value),
        carry=lambda total, window: F.sum(total).over(_cumulative_window(window, -1)),
        combine=_add_carry,
    )


def running_count() -> Measure:
    """Number the rows of each group, starting at 1."""
    return running_sum(F.lit(1))


def group_sum(value: ColumnOrName) -> Measure:
    """Sum ``value`` over the entire group, treating nulls as 0."""
    return Measure(
        within=lambda window: F.sum(value).over(
            _cumulative_window(window, Window.unboundedFollowing)
        ),
        summary=lambda order: F.sum(value),
        carry=lambda total, window: F.sum(total).over(
            _cumulative_window(window, Window.unboundedFollowing)
        ),
        combine=lambda within, carry: F.coalesce(carry, within, F.lit(0)),
    )


def group_extreme(
    agg_func: Callable[[ColumnOrName], Column], value: ColumnOrName
) -> Measure:
    """Apply ``agg_func`` (``F.min`` or ``F.max``) to ``value`` over the entire group."""
    return Measure(
        within=lambda window: agg_func(value).over(
            _cumulative_window(window, Window.unboundedFollowing)
        ),
        summary=lambda order: agg_func(value),
        carry=lambda extrema, window: agg_func(extrema).over(
            _cumulative_window(window, Window.unboundedFollowing)
        ),
        combine=lambda within, carry: F.coalesce(carry, within),
    )


def lag(value: ColumnOrName) -> Measure:
    """Get ``value`` from the previous row, or null for the first row of a group."""
    return _shift_measure(value, F.lag, F.max_by)


def following(value: ColumnOrName) -> Measure:
    """Get ``value`` from the next row (lead), or null for the last row of a group."""
    return _shift_measure(value, F.lead, F.min_by)


def last_non_null(value: ColumnOrName) -> Measure:
    """Forward-fill ``value`` with the last non-null value at or before the current row."""
    value = as_column(value)
    return Measure(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _cumulative_window(window, 0)
        ),
        summary=lambda order: F.max_by(value, F.when(value.isNotNull(), order)),
        carry=lambda last, window: F.last(last, ignorenulls=True).over(
            _cumulative_window(window, -1)
        ),
        combine=F.coalesce,
    )


def scan(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnOrName],
    **measures: Measure,
) -> DataFrame:
    """Add the named ``measures`` to ``df``, computed per ``group`` in ascending ``order``.

    If ``group`` is empty, the whole table is one group. Null is a valid group key. ``order`` must
    be unique within each group. Negate a numeric column to sort it in descending order.

    The input is checkpointed eagerly, because range partitioning samples its boundaries and would
    choose different ones if recomputed.
    """
    input_cols = df.columns
    if not group:
        df = df.withColumn(_WHOLE_TABLE, F.lit(True))
        group = [_WHOLE_TABLE]
    partitioned = df.repartitionByRange(*group, *order).withColumn(
        _SLICE, F.spark_partition_id()
    )
    partitioned = checkpointed(partitioned)
    # Checkpointing preserves partition order, so only the last partition is read.
    n_partitions = 1 + max(
        (row[_SLICE] for row in partitioned.select(_SLICE).tail(1)), default=0
    )

    result = partitioned
    if n_partitions > 1:
        # Each partition moves intact to its own task, which is far cheaper than a hash shuffle.
        result = partitioned.repartitionById(n_partitions, _SLICE)
        carries = _compute_carries(partitioned, group, order, measures)
        result = lookup(
            result, F.broadcast(carries), [_SLICE, *group], match_nulls=True
        )

    window = Window.partitionBy(_SLICE, *group).orderBy(*order)

    def build_column(name: str, measure: Measure) -> Column:
        carry = F.col(f"_carry_{name}") if n_partitions > 1 else F.lit(None)
        return measure.combine(measure.within(window), carry).alias(name)

    return result.select(
        *input_cols,
        *[build_column(name, measure) for name, measure in measures.items()],
    )


def _compute_carries(
    partitioned: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnOrName],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Compute the carries for the first and last group of each partition.

    No other group can span a partition boundary. The result has at most two rows per shuffle
    partition regardless of the data, so it is safe to broadcast.
    """
    group_key = F.struct(*group)
    if list(group) != [_WHOLE_TABLE]:
        bounds = summarize(
            partitioned, [_SLICE], _first=F.min(group_key), _last=F.max(group_key)
        )
        is_boundary_group = (group_key == F.col("_first")) | (
            group_key == F.col("_last")
        )
        partitioned = partitioned.join(F.broadcast(bounds), _SLICE).where(
            is_boundary_group
        )
    summaries = summarize(
        partitioned,
        [_SLICE, *group],
        **{
            name: measure.summary(F.struct(*order))
            for name, measure in measures.items()
        },
    )
    window = Window.partitionBy(*group).orderBy(_SLICE)
    carries = [
        measure.carry(F.col(name), window).alias(f"_carry_{name}")
        for name, measure in measures.items()
    ]
    return summaries.select(_SLICE, *group, *carries)


def _shift_measure(
    value: ColumnOrName, shift_func: Callable, boundary_agg: Callable
) -> Measure:
    # The struct distinguishes an adjacent null value from having no adjacent row in the partition.
    wrapped = F.struct(as_column(value).alias("value"))
    return Measure(
        within=lambda window: shift_func(wrapped).over(window),
        summary=lambda order: boundary_agg(wrapped, order),
        carry=lambda boundary_value, window: shift_func(boundary_value).over(window),
        combine=lambda within, carry: F.coalesce(within, carry)["value"],
    )


def _cumulative_window(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _add_carry(within: Column, carry: Column) -> Column:
    return F.zeroifnull(within) + F.zeroifnull(carry)
