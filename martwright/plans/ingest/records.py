"""Jobs that parse and validate the table of raw CSV records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.csv_text import is_null_token, parse_value
from martwright.operators.type_inference import infer_types
from martwright.sources.csv_records import (
    RecordTables,
    get_accepted_rows,
    validate_records,
    filter_well_formed,
)
from martwright.sources.raw_tables import RawTables
from martwright.sources.schemas import (
    ORDER_REVIEWS,
    ORDERS,
    ROW_SEQ,
    SOURCE_SCHEMAS,
    TIMESTAMP,
)
from martwright.workspace import resolve_output_dir


def csv_scan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid reviews as typed rows, preserving commas, quotes and line breaks in comments."""
    validated = validate_records(
        _read_source_records(spark, data_dir, ORDER_REVIEWS), (ORDER_REVIEWS,)
    )
    return get_accepted_rows(validated, ORDER_REVIEWS)


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each source field's type, ignoring the declared schema, and report the evidence."""
    records = filter_well_formed(RawTables.at(spark, data_dir).csv_records)
    field_values = records.select(
        "source_name", F.posexplode("fields").alias("index", "text")
    )
    field_values = field_values.withColumn("position", F.col("index") + 1)
    return infer_types(field_values, ["source_name", "position"], "text")


def csv_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid records to one typed table per source and return the quarantined records."""
    tables = RecordTables(
        spark, resolve_output_dir(spark, output_dir, "checked-records")
    )
    tables.replace(RawTables.at(spark, data_dir).csv_records)
    return tables.quarantine.read()


def parse_timestamps(
    spark: SparkSession,
    data_dir: str,
    source: str = ORDER_REVIEWS,
    strict: bool = False,
) -> DataFrame:
    """Parse every timestamp field in the well-formed records of ``source`` (reviews by default).

    Returns ``row_seq, column_name, raw_text, parsed, status``. The status is ``ok``, ``missing``
    for a null token, or ``invalid``. With ``strict``, invalid text fails the job instead.
    """
    timestamp_fields = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.get("fields", index).alias("raw_text"),
        )
        for index, field in enumerate(SOURCE_SCHEMAS[source])
        if field.dataType == TIMESTAMP
    ]
    status = (
        F.when(F.col("parsed").isNotNull(), "ok")
        .when(is_null_token("raw_text"), "missing")
        .otherwise("invalid")
    )
    timestamps = (
        filter_well_formed(_read_source_records(spark, data_dir, source))
        .select(ROW_SEQ, F.inline(F.array(*timestamp_fields)))
        .withColumn("parsed", parse_value("raw_text", TIMESTAMP))
        .withColumn("status", status)
    )
    return timestamps.where(_fail_if_invalid()) if strict else timestamps


def parse_order_timestamps(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse each order record's five timestamps, distinguishing missing from invalid values."""
    return parse_timestamps(spark, data_dir, ORDERS, strict)


def _read_source_records(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    return RawTables.at(spark, data_dir).csv_records.where(
        F.col("source_name") == source
    )


def _fail_if_invalid() -> Column:
    """Return a predicate that is true or raises. Used as a filter, it survives column pruning."""
    error_message = F.format_string(
        "Record %d: %s holds no valid time: %s", ROW_SEQ, "column_name", "raw_text"
    )
    return F.assert_true(F.col("status") != "invalid", error_message).isNull()
