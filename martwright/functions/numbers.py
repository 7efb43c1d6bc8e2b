"""Numeric expressions for monetary amounts, ratios, missing values and counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions import ColumnOrName, as_column

MONEY_TOTAL = "decimal(28,2)"
# A sketch with 2 ** 14 registers uses at most 16 KB and has a standard error of 0.8%.
SKETCH_BITS = 14


def money_sum(amount: ColumnOrName) -> Column:
    """Aggregate: return the exact sum of non-null amounts, or 0 if there are none."""
    return F.zeroifnull(F.sum(amount)).cast(MONEY_TOTAL)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def fraction_true(condition: ColumnOrName) -> Column:
    """Aggregate: return the fraction of rows where ``condition`` is true, ignoring nulls."""
    return F.avg(as_column(condition).cast("int"))


def most_frequent(value: str, count: str) -> Column:
    """Aggregate: return the ``value`` with the highest ``count``, choosing the smallest on ties."""
    return F.min_by(value, F.struct(-F.col(count), value))


def nan_as_null(value: ColumnOrName) -> Column:
    """Replace NaN with null so it does not propagate through ``avg`` and ``max``."""
    return F.when(~F.isnan(value), as_column(value))


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < float("inf")


def finite_double(value: ColumnOrName) -> Column:
    """Cast ``value`` to double, replacing NaN and infinities with null."""
    value = as_column(value).cast("double")
    return F.when(is_finite(value), value)


def volume(length: ColumnOrName, height: ColumnOrName, width: ColumnOrName) -> Column:
    """Return a box's volume as a double to avoid overflow, or null if any dimension is null."""
    return as_column(length).cast("double") * as_column(height) * as_column(width)


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate: build a mergeable HyperLogLog sketch from non-null values of any type."""
    hashed = F.when(as_column(value).isNotNull(), F.xxhash64(value))
    return F.hll_sketch_agg(hashed, SKETCH_BITS)
