"""Profile CSV exports that have no declared schema."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.concurrency import map_concurrently
from martwright.operators import profiling
from martwright.operators.grouping import summarize
from martwright.operators.previews import preview
from martwright.operators.reshape import with_labels, union_all
from martwright.sources.csv_files import read_csv
from martwright.sources.folders import HadoopFolder
from martwright.sources.schemas import ROW_SEQ
from martwright.sources.stored import write_output_tables
from martwright.workspace import materialize

# Maps each numeric statistic to its column name in the report.
_STATISTICS = {
    "mean": "mean",
    "std": "std",
    "min": "min_value",
    "p25": "p25",
    "p50": "p50",
    "p75": "p75",
    "max": "max_value",
}


def profile_undeclared_csv(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Write ``report`` and ``first_rows`` for every CSV export in a folder and return the reports.

    Each file or subfolder is one export, named without its extension. Column names come from the
    header and types are inferred from all values. A malformed record fails the job before any
    output is written.
    """
    entries = HadoopFolder(spark, input_dir).names()
    export_paths = {
        re.sub(r"\.csv(\.\w+)?$", "", entry): f"{input_dir}/{entry}"
        for entry in entries
    }
    if len(export_paths) < len(entries) or not HadoopFolder(spark, input_dir).exists():
        raise ValueError(
            f"{input_dir} must be a folder of exports with different names."
        )
    sources = map_concurrently(
        spark, lambda path: materialize(read_csv(spark, path)), export_paths.values()
    )
    sources = dict(zip(export_paths, sources, strict=True))

    def write_profile(name: str) -> DataFrame:
        df = sources[name]
        output_tables = {
            "report": build_column_report(df.drop(ROW_SEQ)),
            "first_rows": preview(df, ROW_SEQ),
        }
        written_tables = write_output_tables(
            spark, f"{output_dir}/{name}", output_tables
        )
        return with_labels(written_tables["report"], source_name=name)

    if not sources:
        return with_labels(
            build_column_report(spark.sql("SELECT '' AS text")), source_name=""
        ).limit(0)
    return union_all(map_concurrently(spark, write_profile, sources))


def build_column_report(df: DataFrame) -> DataFrame:
    """Return per-column counts, with statistics for numeric columns and the mode for the rest."""
    counts_df = summarize(
        profiling.tally_values(df, df.columns),
        ["column_name"],
        **profiling.frequency_measures(df),
        n_rows=F.sum("n_rows"),
        is_unique=F.max("n_rows") < 2,
    )
    report_df = profiling.column_types(df).join(counts_df, "column_name")
    if numeric_columns := profiling.numeric_columns(df):
        report_df = report_df.join(
            profiling.describe_numeric(df).drop("count"), "column_name", "left"
        )
    else:
        report_df = report_df.withColumns(
            dict.fromkeys(_STATISTICS, F.lit(None).cast("double"))
        )
    is_non_numeric = ~F.col("column_name").isin(numeric_columns)
    return report_df.select(
        "column_name",
        "position",
        F.col("data_type").alias("inferred_type"),
        F.col("count").alias("non_null"),
        (F.col("n_rows") - F.col("count")).alias("nulls"),
        "n_unique",
        "is_unique",
        *[F.col(statistic).alias(name) for statistic, name in _STATISTICS.items()],
        *[F.when(is_non_numeric, F.col(name)).alias(name) for name in ("top", "freq")],
    )
