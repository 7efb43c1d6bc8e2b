"""Column profiling. Profiles are returned as DataFrames and never printed."""

from collections.abc import Callable, Collection, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, NumericType, TimestampNTZType

from martwright.functions import column_named
from martwright.functions.numbers import finite_double
from martwright.functions.times import format_time
from martwright.operators.grouping import summarize
from martwright.operators.ordered import group_extreme, group_sum, running_count, scan
from martwright.operators.quantiles import (
    GROUP_SIZE,
    QUARTILES,
    ranked_quantile,
    with_ranks,
)
from martwright.operators.reshape import (
    literal_table,
    stack_columns,
    union_all,
    replace_nan_with_null,
)

# The first pass of ``uniqueness`` samples one out of this many hash buckets.
_HASH_BUCKETS = 32


def numeric_columns(rows: DataFrame) -> list[str]:
    """Return the names of the numeric columns. Timestamps are not considered numeric."""
    return [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]


def aggregate_per_column(
    rows: DataFrame, columns: Sequence[str], **measures: Callable[[str], Column]
) -> DataFrame:
    """Compute the named ``measures`` in a single pass, returning one row per ``column_name``.

    Each measure maps a column name to an aggregate expression, which must have the same type for
    every column. NaN is treated as null.
    """
    summaries = [
        F.struct(
            F.lit(column).alias("column_name"),
            *[measure(column).alias(name) for name, measure in measures.items()],
        )
        for column in columns
    ]
    return (
        replace_nan_with_null(rows)
        .agg(F.array(*summaries).alias("columns"))
        .select(F.inline("columns"))
    )


def table_shape(rows: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_columns``."""
    return summarize(rows, [], n_rows=F.count("*"), n_columns=F.lit(len(rows.columns)))


def column_types(rows: DataFrame) -> DataFrame:
    """Return ``column_name, position, data_type`` for each column without reading any data."""
    names, types = zip(*rows.dtypes, strict=True)
    positions = np.arange(1, len(names) + 1, dtype=np.int32)
    schema_df = literal_table(
        rows.sparkSession, column_name=names, position=positions, data_type=types
    )
    return schema_df.coalesce(1)


def null_counts(rows: DataFrame) -> DataFrame:
    """Return ``column_name, non_null, nulls`` for each column."""
    return aggregate_per_column(
        rows,
        rows.columns,
        non_null=_count_non_null,
        nulls=lambda name: F.count("*") - _count_non_null(name),
    )


def null_patterns(rows: DataFrame) -> DataFrame:
    """Return ``n_rows`` per combination of ``null_columns`` (comma-separated, empty if none)."""
    null_columns = F.concat_ws(
        ",", *[F.when(column_named(name).isNull(), name) for name in rows.columns]
    )
    return summarize(
        replace_nan_with_null(rows),
        [null_columns.alias("null_columns")],
        n_rows=F.count("*"),
    )


def schema_info(rows: DataFrame) -> DataFrame:
    """Return ``column_name, position, data_type, non_null`` for each column."""
    return aggregate_per_column(
        rows, rows.columns, **_schema_measures(rows), non_null=_count_non_null
    )


def column_overview(rows: DataFrame) -> DataFrame:
    """Return ``schema_info`` plus the table shape and each column's ``nulls`` and ``is_unique``."""
    n_rows = F.count("*")
    n_columns = F.lit(len(rows.columns))
    profile = aggregate_per_column(
        rows,
        rows.columns,
        **_schema_measures(rows),
        n_rows=lambda name: n_rows,
        n_columns=lambda name: n_columns,
        non_null=_count_non_null,
    )
    profile = profile.withColumn("nulls", F.col("n_rows") - F.col("non_null"))
    return profile.join(uniqueness(rows, rows.columns), "column_name")


def _column_names_table(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return literal_table(rows.sparkSession, column_name=columns).coalesce(1)


def _count_non_null(name: str) -> Column:
    return F.count(column_named(name))


def _schema_measures(rows: DataFrame) -> dict[str, Callable[[str], Column]]:
    return {
        "position": lambda name: F.lit(rows.columns.index(name) + 1),
        "data_type": lambda name: F.lit(rows.schema[name].dataType.simpleString()),
    }


def describe(rows: DataFrame) -> DataFrame:
    """Return numeric summary statistics, or categorical ones if no column is numeric."""
    return (
        describe_numeric(rows) if numeric_columns(rows) else describe_categorical(rows)
    )


def describe_numeric(rows: DataFrame) -> DataFrame:
    """Return ``column_name, count, mean, std, min, p25, p50, p75, max`` per numeric column.

    Nulls and NaN are ignored. ``std`` is the sample standard deviation and the quartiles are exact.
    The table is scanned once to compute value counts, from which all statistics are derived.
    """
    columns = numeric_columns(rows)
    if not columns:
        raise ValueError(f"None of the columns {rows.columns} is numeric.")
    return describe_ranked(rank_numeric_values(rows, columns))


def rank_numeric_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count and rank each distinct ``value`` of numeric ``columns`` for statistics and histograms."""
    values = stack_columns(replace_nan_with_null(rows), columns, as_type="double")
    # Add a null placeholder per column so that columns without values still appear in the result.
    values = union_all([values, _column_names_table(rows, columns)])
    return with_ranks(
        summarize(values, ["column_name", "value"], n=F.count("value")),
        ["column_name"],
        "value",
        "n",
        value_sum=group_sum(F.col("value") * F.col("n")),
        lo=group_extreme(F.min, finite_double("value")),
        hi=group_extreme(F.max, finite_double("value")),
    )


def describe_ranked(ranked: DataFrame) -> DataFrame:
    """Compute the ``describe_numeric`` statistics from the output of ``rank_numeric_values``."""
    value, n = F.col("value"), F.col("n")
    # Use a constant column's value as its mean, so floating-point error cannot make std non-zero.
    mean = F.when(n == F.col(GROUP_SIZE), value).otherwise(
        F.col("value_sum") / F.col(GROUP_SIZE)
    )
    return summarize(
        ranked,
        ["column_name"],
        count=F.sum(n),
        mean=F.max_by(mean, n),
        std=F.sqrt(F.try_divide(F.sum(n * F.pow(value - mean, 2)), F.sum(n) - 1)),
        min=F.min(value),
        **{
            name: ranked_quantile("value", probability)
            for name, probability in QUARTILES.items()
        },
        max=F.max(value),
    )


def describe_categorical(rows: DataFrame) -> DataFrame:
    """Return ``column_name, count, n_unique, top, freq`` for each column, ignoring nulls.

    ``top`` is the mode as a string, with ties broken by the smallest value. ``freq`` is its count.
    """
    return summarize(
        tally_values(rows, rows.columns), ["column_name"], **frequency_measures(rows)
    )


def frequency_measures(rows: DataFrame) -> dict[str, Column]:
    """Build the ``describe_categorical`` aggregates to apply to ``tally_values`` of ``rows``."""
    frequency = F.when(F.col("has_value"), F.col("n_rows"))
    mode = F.min_by("text", F.when(F.col("has_value"), F.struct(-frequency, "typed")))
    timestamp_cols = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, TimestampNTZType)
    ]
    return {
        "count": F.zeroifnull(F.sum(frequency)),
        "n_unique": F.count(frequency),
        "top": F.when(
            F.col("column_name").isin(timestamp_cols), format_time(mode)
        ).otherwise(mode),
        "freq": F.max(frequency),
    }


def tally_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` per ``column_name`` and distinct value, using one scan and one shuffle.

    Each column has one row for null and NaN, even if its count is 0; it is the only row where
    ``has_value`` is false. ``typed`` is a sort key that preserves the ordering of the column's
    original type, and ``text`` is the value cast to a string.
    """
    return _count_cells(_unpivot_by_type(rows, columns), columns)


def _unpivot_by_type(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and one value column (slot) per data type."""
    dtypes = {name: rows.schema[name].dataType for name in columns}
    slot_by_type = {
        dtype: f"slot_{index}"
        for index, dtype in enumerate(dict.fromkeys(dtypes.values()))
    }
    null_slots = {
        dtype: F.lit(None).cast(dtype).alias(slot)
        for dtype, slot in slot_by_type.items()
    }

    def build_cell(name: str) -> Column:
        value_slot = {
            dtypes[name]: column_named(name).alias(slot_by_type[dtypes[name]])
        }
        return F.struct(
            F.lit(name).alias("column_name"), *(null_slots | value_slot).values()
        )

    return replace_nan_with_null(rows).select(
        F.inline(F.array(*map(build_cell, dtypes)))
    )


def _count_cells(cells: DataFrame, columns: Sequence[str]) -> DataFrame:
    slot_cols = cells.columns[1:]
    placeholders = _column_names_table(cells, list(dict.fromkeys(columns)))
    cells = union_all([cells.withColumn("seen", F.lit(1)), placeholders])
    return summarize(cells, ["column_name", *slot_cols], n_rows=F.count("seen")).select(
        "column_name",
        F.struct(*slot_cols).alias("typed"),
        F.coalesce(*[F.col(slot).cast("string") for slot in slot_cols]).alias("text"),
        _has_value(slot_cols).alias("has_value"),
        "n_rows",
    )


def _has_value(slot_cols: Sequence[str]) -> Column:
    return F.greatest(F.lit(False), *map(F.isnotnull, slot_cols))


def key_counts(rows: DataFrame, keys: Sequence[Sequence[str]]) -> DataFrame:
    """Check the uniqueness of candidate ``keys``, each a sequence of column names.

    Returns ``key_columns`` (comma-separated), ``n_rows``, ``n_distinct``, ``extra_rows``
    (duplicates after the first occurrence) and ``is_unique``. Nulls compare equal, so two nulls are
    duplicates. All keys share one scan and one shuffle of partially aggregated counts.
    """
    columns = list(dict.fromkeys(name for key in keys for name in key))
    occurrences = (
        replace_nan_with_null(rows)
        .groupingSets(
            [list(map(column_named, key)) for key in keys], *map(column_named, columns)
        )
        .agg(F.grouping_id().alias("_left_out"), F.count("*").alias("_n"))
    )

    def build_key_stats(key: Sequence[str]) -> Column:
        grouping_id = sum(
            1 << bit for bit, name in enumerate(reversed(columns)) if name not in key
        )
        frequency = F.when(F.col("_left_out") == grouping_id, F.col("_n"))
        return F.struct(
            F.lit(",".join(key)).alias("key_columns"),
            F.zeroifnull(F.sum(frequency)).alias("n_rows"),
            F.count(frequency).alias("n_distinct"),
        )

    n_duplicates = F.col("n_rows") - F.col("n_distinct")
    return (
        occurrences.agg(F.array(*[build_key_stats(key) for key in keys]).alias("keys"))
        .select(F.inline("keys"))
        .withColumns({"extra_rows": n_duplicates, "is_unique": n_duplicates == 0})
    )


def uniqueness(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Check each of ``columns`` for duplicates, returning ``column_name`` and ``is_unique``.

    Nulls compare equal, so two nulls are duplicates.

    A single duplicate rules a column out. The first pass checks only nulls and one hash bucket,
    since equal values share a bucket regardless of their partition. The second pass counts all
    values of the remaining columns, so the result is exact and only those are fully shuffled.
    """
    cells = _unpivot_by_type(rows, columns)
    slot_cols = cells.columns[1:]
    hashable_cols = [
        slot
        for slot in slot_cols
        if isinstance(cells.schema[slot].dataType, AtomicType)
    ]
    in_sample = (
        F.xxhash64(F.lit(0), *hashable_cols) % _HASH_BUCKETS == 0
    ) | ~_has_value(slot_cols)
    sample_duplicates = _count_cells(cells.where(in_sample), columns).where(
        F.col("n_rows") > 1
    )
    non_unique_cols = sample_duplicates.agg(F.collect_set("column_name")).scalar()
    known_non_unique = F.array_contains(non_unique_cols, F.col("column_name"))
    max_counts = summarize(
        _count_cells(cells.where(~known_non_unique), columns),
        ["column_name"],
        n=F.max("n_rows"),
    )
    is_unique = F.when(known_non_unique, False).otherwise(F.col("n") < 2)
    return max_counts.select("column_name", is_unique.alias("is_unique"))


def value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name, value, n_rows`` for each distinct non-null value, cast to a string."""
    return _count_non_null_values(rows, columns).select(
        "column_name", "value", "n_rows"
    )


def rank_frequencies(
    rows: DataFrame, columns: Sequence[str], by_value: Collection[str] = ()
) -> DataFrame:
    """Return ``value_counts`` with each value's display ``position`` within its column.

    Values are sorted by descending count, then by ascending value in the column's original type.
    Columns listed in ``by_value`` are sorted by ascending value only.
    """
    frequency_desc = F.when(
        ~F.col("column_name").isin(list(by_value)), -F.col("n_rows")
    )
    counts = _count_non_null_values(rows, columns)
    ranked = scan(
        counts, ["column_name"], [frequency_desc, "typed"], position=running_count()
    )
    return ranked.select("column_name", "value", "n_rows", "position")


def _count_non_null_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        tally_values(rows, columns)
        .where("has_value")
        .withColumnRenamed("text", "value")
    )


def date_range(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with ``min_ts`` and ``max_ts`` across all ``columns``, ignoring nulls."""
    return summarize(
        stack_columns(rows, columns), [], min_ts=F.min("value"), max_ts=F.max("value")
    )
