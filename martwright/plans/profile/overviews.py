"""Profiling results combined across all sources for display or charting."""

from pyspark.sql import DataFrame, SparkSession

from martwright.operators import profiling
from martwright.operators.previews import as_cells, preview
from martwright.operators.reshape import with_labels, union_all
from martwright.plans.profile.report import build_spec_histograms
from martwright.plans.profile.specs import SPECS
from martwright.sources.raw_tables import RawTables
from martwright.sources.schemas import ROW_SEQ


def preview_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each source in source order, unpivoted to one row per cell."""
    raw = RawTables.at(spark, data_dir)
    return union_all(
        with_labels(
            as_cells(preview(raw[source], ROW_SEQ), ["position"]), table_name=source
        )
        for source in SPECS
    )


def ranked_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles' ten frequency tables in full, with each value's display position."""
    raw = RawTables.at(spark, data_dir)
    combined_df = union_all(
        raw[source].select(*spec.counts)
        for source, spec in SPECS.items()
        if spec.counts
    )
    columns = [name for spec in SPECS.values() for name in spec.counts]
    value_sorted_columns = [
        name for spec in SPECS.values() for name in spec.counts_by_value
    ]
    return profiling.rank_frequencies(combined_df, columns, value_sorted_columns)


def source_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles' eight histograms with their bin edges, including empty bins."""
    raw = RawTables.at(spark, data_dir)
    return union_all(
        build_spec_histograms(raw[source], spec)
        for source, spec in SPECS.items()
        if spec.histograms
    )


def null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns of each source are null together, to help identify common causes."""
    raw = RawTables.at(spark, data_dir)
    return union_all(
        with_labels(profiling.null_patterns(raw.source_rows(source)), table_name=source)
        for source in SPECS
    )
