"""Streaming ingestion of raw CSV records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.grouping import summarize
from martwright.operators.reshape import union_all
from martwright.sources.csv_records import RecordTables
from martwright.sources.schemas import CSV_RECORDS
from martwright.streaming.runner import (
    DEFAULT_OPTIONS,
    StreamOptions,
    read_file_stream,
    run_stream,
)


def ingest_records(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Append incoming records to one typed table per source, quarantining invalid records.

    Returns ``n_accepted``, ``n_rejected`` and ``null_fields`` (nulls in accepted rows) for each
    ``source_name``, computed from the stored tables.
    """
    tables = RecordTables(spark, output_dir)
    tables.declare()
    records = read_file_stream(spark, inbox, CSV_RECORDS, options)
    run_stream(records, tables.append, f"{output_dir}/progress", options)

    def count_nulls_per_row(source: str, df: DataFrame) -> DataFrame:
        n_nulls = sum(F.isnull(name).cast("int") for name in df.columns)
        return df.select(F.lit(source).alias("source_name"), n_nulls.alias("n_nulls"))

    null_count_dfs = [
        count_nulls_per_row(source, table.read())
        for source, table in tables.typed.items()
    ]
    return summarize(
        union_all(
            [*null_count_dfs, tables.quarantine.read().select("source_name", "reason")]
        ),
        ["source_name"],
        n_accepted=F.count("n_nulls"),
        n_rejected=F.count("reason"),
        null_fields=F.zeroifnull(F.sum("n_nulls")),
    )
