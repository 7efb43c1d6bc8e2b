"""The profile of any one table."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.concurrency import map_concurrently
from martwright.functions import ColumnOrName, as_column, column_named
from martwright.functions.numbers import nan_as_null
from martwright.functions.times import format_time
from martwright.operators import profiling
from martwright.operators.grouping import summarize
from martwright.operators.histogram import histograms, histograms_from_counts
from martwright.operators.previews import preview
from martwright.operators.reshape import union_all, replace_nan_with_null
from martwright.plans.profile.specs import ProfileSpec
from martwright.sources.schemas import ROW_SEQ


def profile_table(
    table: DataFrame, spec: ProfileSpec, overview: DataFrame | None = None
) -> dict[str, Callable[[], DataFrame]]:
    """How to make the three parts of a profile: ``report``, ``column_types`` and ``first_rows``.

    ``table`` carries ``row_seq``, which orders the first rows and is not itself profiled.
    ``overview`` is passed on to ``table_report``.
    """
    rows = table.drop(ROW_SEQ)
    return {
        "report": lambda: build_table_report(rows, spec, overview),
        "column_types": lambda: profiling.column_types(rows),
        "first_rows": lambda: preview(table, ROW_SEQ),
    }


def get_chart_builders(
    rows: DataFrame, spec: ProfileSpec
) -> dict[str, Callable[[], DataFrame]]:
    """How to make ``histograms`` with bin edges and ``frequencies`` in order, if there are any."""
    charts = {}
    if spec.histograms:
        charts["histograms"] = lambda: build_spec_histograms(rows, spec)
    if spec.counts:
        by_value = spec.counts_by_value
        charts["frequencies"] = lambda: profiling.rank_frequencies(
            rows, spec.counts, by_value
        )
    return charts


def build_table_report(
    rows: DataFrame, spec: ProfileSpec, overview: DataFrame | None = None
) -> DataFrame:
    """All figures about ``rows`` as ``section, column_name, metric, value_num, value_text``.

    Every table gets the sections ``info`` and ``describe``. The ``spec`` adds ``unique``,
    ``duplicates``, ``counts``, ``range`` and ``histogram``. However many it asks for, the table is
    read three times at most: for totals, to count equal values, and to sort its numbers.

    A caller that has the ``column_overview`` of ``rows`` passes it as ``overview``. The section
    ``unique`` is then taken from it, and those columns are not counted a second time.
    """
    rows = replace_nan_with_null(rows)
    numbers = profiling.numeric_columns(rows)
    parts = [lambda: _build_summary_sections(rows, spec)]
    if overview is not None:
        verdicts = _build_unique_section(overview, spec.unique)
        parts.append(lambda: verdicts)
        spec = replace(spec, unique=())
    if numbers or spec.histograms:
        parts.append(lambda: _build_distribution_sections(rows, spec, numbers))
    if spec.unique or spec.counts or spec.composite_key or not numbers:
        parts.append(
            lambda: _build_frequency_sections(
                rows, spec, described=[] if numbers else rows.columns
            )
        )
    # Sorting the numbers starts jobs of its own, which the other parts need not wait for.
    return union_all(map_concurrently(rows.sparkSession, lambda make: make(), parts))


def build_spec_histograms(rows: DataFrame, spec: ProfileSpec) -> DataFrame:
    """The histograms that ``spec`` asks for, with their bin edges."""
    return histograms(_with_derived_columns(rows, spec), spec.histograms)


def _with_derived_columns(rows: DataFrame, spec: ProfileSpec) -> DataFrame:
    return rows.withColumns(
        {name: expression() for name, expression in spec.derived.items()}
    )


def _build_summary_sections(rows: DataFrame, spec: ProfileSpec) -> DataFrame:
    """The sections ``info`` and ``range``."""
    figures = []
    for name in rows.columns:
        non_null = F.count(column_named(name))
        figures.append(_metric_struct("info", F.lit(name), "non_null", non_null))
        figures.append(
            _metric_struct("info", F.lit(name), "nulls", F.count("*") - non_null)
        )
    if spec.date_range:
        subject = F.lit(",".join(spec.date_range))
        for metric, own, overall in (
            ("min", F.min, F.array_min),
            ("max", F.max, F.array_max),
        ):
            end = overall(
                F.array(*[own(column_named(name)) for name in spec.date_range])
            )
            figures.append(
                _metric_struct("range", subject, metric, text=format_time(end))
            )
    return rows.agg(F.array(*figures).alias("figures")).select(F.inline("figures"))


def _build_unique_section(overview: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The section ``unique`` for ``columns``, from a ``column_overview``."""
    subject = F.col("column_name")
    figure = _metric_struct("unique", subject, "is_unique", "is_unique")
    return overview.where(subject.isin(list(columns))).select(F.inline(F.array(figure)))


def _build_frequency_sections(
    rows: DataFrame, spec: ProfileSpec, described: Sequence[str]
) -> DataFrame:
    """The sections ``unique``, ``duplicates`` and ``counts``, and ``describe`` for non-numbers."""
    columns = [*described, *spec.unique, *spec.counts]
    key = ",".join(spec.composite_key)
    if len(spec.composite_key) > 1:
        rows = rows.withColumn(key, F.struct(*map(column_named, spec.composite_key)))
    counts = profiling.tally_values(rows, [*columns, key] if key else columns)

    # Every value counts towards its column, and a listed one also forms a group of its own.
    subject = F.col("column_name")
    listed = F.col("listed")
    is_listed = subject.isin(list(spec.counts)) & F.isnotnull("text")
    groups = F.when(is_listed, F.array(F.lit(None), "text")).otherwise(
        F.array(F.lit(None))
    )
    measures = profiling.frequency_measures(rows)
    summaries = summarize(
        counts.withColumn("listed", F.explode(groups)),
        ["column_name", "listed"],
        **measures,
        extra_rows=F.sum(F.greatest(F.col("n_rows") - 1, F.lit(0))),
    )

    def about(
        names: Sequence[str], section: str, metric: str, **value: ColumnOrName
    ) -> Column:
        applies = listed.isNull() & subject.isin(list(names))
        return F.when(applies, _metric_struct(section, subject, metric, **value))

    figures = [
        F.when(listed.isNotNull(), _metric_struct("counts", subject, listed, "count")),
        about(spec.unique, "unique", "is_unique", number=F.col("extra_rows") == 0),
        about([key] if key else [], "duplicates", "extra_rows", number="extra_rows"),
    ]
    if described:
        figures.append(about(described, "describe", "top", text="top"))
        figures += [
            about(described, "describe", m, number=m) for m in measures if m != "top"
        ]
    return summaries.select(F.inline(F.array(*figures))).where(F.isnotnull("section"))


def _build_distribution_sections(
    rows: DataFrame, spec: ProfileSpec, numbers: Sequence[str]
) -> DataFrame:
    """The sections ``describe``, for ``numbers``, and ``histogram``."""
    columns = list(dict.fromkeys([*numbers, *spec.histograms]))
    ranked = profiling.rank_numeric_values(_with_derived_columns(rows, spec), columns)
    subject = F.col("column_name")
    statistics = profiling.describe_ranked(ranked).where(subject.isin(list(numbers)))
    figures = [
        _metric_struct("describe", subject, name, name)
        for name in statistics.columns[1:]
    ]
    parts = [statistics.select(F.inline(F.array(*figures)))]
    if spec.histograms:
        figure = _metric_struct(
            "histogram", subject, F.col("bin").cast("string"), "n_values"
        )
        parts.append(
            histograms_from_counts(ranked, spec.histograms).select(
                F.inline(F.array(figure))
            )
        )
    return union_all(parts)


def _metric_struct(
    section: str,
    subject: Column,
    metric: Column | str,
    number: ColumnOrName | None = None,
    text: ColumnOrName | None = None,
) -> Column:
    """One row of the report, as a struct."""
    return F.struct(
        F.lit(section).alias("section"),
        subject.alias("column_name"),
        F.lit(metric).alias("metric"),
        nan_as_null(F.lit(as_column(number)).cast("double")).alias("value_num"),
        F.lit(as_column(text)).cast("string").alias("value_text"),
    )
