"""Equal-width histograms as DataFrames."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions import column_named
from martwright.functions.numbers import finite_double, is_finite
from martwright.operators.grouping import summarize
from martwright.operators.reshape import stack_columns, union_all


def histograms(df: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Count finite values in equal-width bins. ``bins`` maps each column to its number of bins.

    Returns ``column_name, bin, bin_lo, bin_hi, n_values``, including empty bins. Bins span the
    column's minimum to its maximum, and only the last bin includes its upper edge. The range of a
    constant column is padded by 0.5 on each side, and a column with no values spans 0 to 1.

    Makes two passes, one for the ranges and one for the counts, and shuffles only aggregates.
    """
    finite_cols = {name: finite_double(column_named(name)) for name in bins}
    range_structs = [
        F.struct(
            F.lit(name).alias("column_name"), F.min(x).alias("lo"), F.max(x).alias("hi")
        )
        for name, x in finite_cols.items()
    ]
    ranges = df.agg(F.array(*range_structs).alias("extremes")).select(
        F.inline("extremes")
    )
    values = stack_columns(df, list(bins), as_type="double").withColumn("n", F.lit(1))
    # There is only one range per column, so the ranges are safe to broadcast.
    values = values.join(F.broadcast(ranges), "column_name")
    return histograms_from_counts(union_all([values, ranges]), bins)


def histograms_from_counts(counts: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Compute ``histograms`` from the count ``n`` of each ``column_name`` and ``value``.

    Every row must include its column's finite minimum and maximum as ``lo`` and ``hi``. Each column
    needs a row with a null value, which is replicated to all bins to preserve the empty ones.
    """
    n_bins_by_column = F.create_map(
        *[F.lit(part) for entry in bins.items() for part in entry]
    )
    padding = F.when(F.col("lo") == F.col("hi"), 0.5).otherwise(0.0)
    bin_spec = {
        "n_bins": F.try_element_at(n_bins_by_column, "column_name"),
        "lo": F.coalesce(F.col("lo") - padding, F.lit(0.0)),
        "hi": F.coalesce(F.col("hi") + padding, F.lit(1.0)),
    }
    is_included = F.col("column_name").isin(list(bins)) & (
        F.isnull("value") | is_finite("value")
    )
    values = counts.where(is_included).withColumns(bin_spec)
    values = values.withColumn("width", (F.col("hi") - F.col("lo")) / F.col("n_bins"))

    bin_index = F.col("bin")
    last_bin = F.col("n_bins") - 1
    target_bins = F.when(F.isnull("value"), F.sequence(F.lit(0), last_bin)).otherwise(
        F.array(bin_index)
    )
    binned = _with_bin(values, max(bins.values())).withColumn(
        "bin", F.explode(target_bins)
    )
    n_values = F.zeroifnull(F.sum("n"))
    return summarize(
        binned, ["column_name", *bin_spec, "width", "bin"], n_values=n_values
    ).select(
        "column_name",
        "bin",
        _lower_edge(bin_index).alias("bin_lo"),
        F.when(bin_index < last_bin, _lower_edge(bin_index + 1))
        .otherwise(F.col("hi"))
        .alias("bin_hi"),
        "n_values",
    )


def _with_bin(values: DataFrame, max_bins: int) -> DataFrame:
    """Add ``bin``, the last bin whose lower edge is at most the value, using binary search.

    Dividing by the bin width instead would assign some values on a bin edge to the wrong bin.
    """
    bin_index = F.col("bin")
    n_bins = F.col("n_bins")
    value = F.col("value")
    values = values.withColumn("bin", F.lit(0))
    for power in reversed(range((max_bins - 1).bit_length())):
        candidate = bin_index + 2**power
        can_advance = (candidate < n_bins) & (_lower_edge(candidate) <= value)
        values = values.withColumn(
            "bin", F.when(can_advance, candidate).otherwise(bin_index)
        )
    return values


def _lower_edge(bin_index: Column) -> Column:
    return bin_index * F.col("width") + F.col("lo")
