"""Exact quantiles for groups of any size."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.grouping import summarize
from martwright.operators.ordered import Measure, group_sum, running_sum, scan
from martwright.operators.reshape import drop_nulls

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Columns added by ``with_ranks``: the group's total count and the inclusive cumulative count.
GROUP_SIZE = "_group_size"
_CUMULATIVE_COUNT = "_through"


def exact_quantiles(
    df: DataFrame, group: Sequence[str], value: str, **probabilities: float
) -> DataFrame:
    """Compute exact quantiles of ``value`` per group, with one column per named probability.

    Groups with no non-null value are omitted. Quantiles use linear interpolation, so the quartiles
    of 1, 2, 3, 4 are 1.75, 2.5 and 3.25. Double inputs return doubles; integer and decimal inputs
    return exact decimals. Probabilities are rounded to six decimal places.

    Spark's ``percentile`` holds all of a group's distinct values in one task's memory. This instead
    computes value counts and finds the target ranks with a distributed cumulative count.
    """
    counts = summarize(drop_nulls(df, value), [*group, value], _n=F.count("*"))
    quantiles = {
        name: ranked_quantile(value, probability)
        for name, probability in probabilities.items()
    }
    return summarize(with_ranks(counts, group, value, "_n"), group, **quantiles)


def with_ranks(
    counts: DataFrame,
    group: Sequence[str],
    value: str,
    count_col: str,
    **measures: Measure,
) -> DataFrame:
    """Add the cumulative count and group size required by ``ranked_quantile``.

    ``count_col`` holds the frequency of each ``value`` in its group. Any additional ``measures``
    are computed in the same scan.
    """
    rank_measures = {
        _CUMULATIVE_COUNT: running_sum(count_col),
        GROUP_SIZE: group_sum(count_col),
    }
    return scan(counts, group, [value], **rank_measures, **measures)


def ranked_quantile(value: str, probability: float) -> Column:
    """Build an aggregate for the exact quantile of ``value`` over the output of ``with_ranks``."""
    value = F.col(value)
    cumulative_count = F.col(_CUMULATIVE_COUNT)
    # Ranks are zero-based and scaled by the denominator, so each row needs only integer arithmetic.
    decimal_probability = Decimal(f"{probability:.6f}")
    numerator, denominator = decimal_probability.as_integer_ratio()
    scaled_rank = (F.col(GROUP_SIZE) - 1) * numerator
    lower = F.min(F.when(cumulative_count * denominator > scaled_rank, value))
    upper = F.min(F.when((cumulative_count - 1) * denominator >= scaled_rank, value))
    weight = (F.max(GROUP_SIZE) - 1) * F.lit(decimal_probability) % 1
    # Skip interpolation when the bounds are equal, because infinity minus infinity is NaN.
    return F.when(lower == upper, lower).otherwise(lower + (upper - lower) * weight)
