"""Parse and validate CSV records that arrive one per row, as ``source_name`` and ``record_text``.

All transformations are row-level and need no shuffle, so they work for both batch and streaming.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.concurrency import map_concurrently
from martwright.functions.csv_text import parse_value, split_record, token_as_null
from martwright.sources.schemas import (
    QUARANTINE_SCHEMA,
    RECORD_SOURCES,
    ROW_SEQ,
    SOURCE_SCHEMAS,
    TABLE_SCHEMAS,
    TEXT,
)
from martwright.sources.stored import StoredTable
from martwright.workspace import materialize

QUARANTINE = "quarantine"


def filter_well_formed(records: DataFrame) -> DataFrame:
    """Add ``fields`` and keep records with valid quoting and their source's field count."""
    return _with_fields(records).where(F.size("fields") == _expected_field_count())


def validate_records(
    records: DataFrame, sources: tuple[str, ...] = RECORD_SOURCES
) -> DataFrame:
    """Add each record's parsed ``fields``, with null tokens as null, and any rejection ``reason``.

    The reason is the first match among ``unknown_source``, ``bad_quoting``, ``field_count`` and
    ``bad_value``. For ``bad_value``, ``column_name`` is the leftmost column with an invalid value.
    ``destination`` is the name of the record's target table.
    """
    source = F.col("source_name")
    fields = F.col("fields")
    field_count_ok = F.size(fields) == _expected_field_count()
    invalid_column = F.coalesce(
        *[F.when(source == name, _first_invalid_field(name)) for name in sources]
    )
    reason = (
        F.when(source.isNull() | ~source.isin(*sources), "unknown_source")
        .when(fields.isNull(), "bad_quoting")
        .when(~field_count_ok, "field_count")
        .when(F.col("column_name").isNotNull(), "bad_value")
    )
    return (
        _with_fields(records, null_tokens=True)
        .withColumn("column_name", F.when(field_count_ok, invalid_column))
        .withColumn("reason", reason)
        .withColumn(
            "destination", F.when(F.isnull("reason"), source).otherwise(QUARANTINE)
        )
    )


def get_accepted_rows(validated: DataFrame, source: str) -> DataFrame:
    """Return the valid records for ``source`` as ``row_seq`` plus typed columns."""
    columns = [
        parse_value(F.col("fields")[index], field.dataType).alias(field.name)
        for index, field in enumerate(SOURCE_SCHEMAS[source])
    ]
    return validated.where(F.col("destination") == source).select(ROW_SEQ, *columns)


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return the records that failed validation, with their original text and rejection reason."""
    return validated.where(F.col("destination") == QUARANTINE).select(
        *QUARANTINE_SCHEMA.names
    )


class RecordTables:
    """Target tables: one ``typed`` table per source and a ``quarantine`` for rejected records."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.typed = {
            source: StoredTable(spark, f"{base_dir}/{source}")
            for source in RECORD_SOURCES
        }
        self.quarantine = StoredTable(spark, f"{base_dir}/{QUARANTINE}")

    def declare(self) -> None:
        """Create an empty table for each target that does not exist yet."""
        for source, table in self.typed.items():
            table.declare(TABLE_SCHEMAS[source])
        self.quarantine.declare(QUARANTINE_SCHEMA)

    def replace(self, records: DataFrame) -> None:
        """Overwrite the tables with ``records``.

        Records are parsed once into a staging table, and each write reads only its own partition.
        """
        text_if_rejected = F.when(F.isnotnull("reason"), F.col("record_text"))
        validated = validate_records(records).withColumn(
            "record_text", text_if_rejected
        )
        rows_by_table = self._contents(
            materialize(validated, partition_by="destination")
        )
        map_concurrently(
            self.spark, lambda table: table.replace(rows_by_table[table]), rows_by_table
        )

    def append(self, records: DataFrame, batch: int) -> None:
        """Append a micro-batch idempotently, skipping tables that already contain ``batch``."""
        # Cache to parse once for all nine writes; partitions lost with an executor are recomputed.
        validated = validate_records(records).persist()
        try:
            rows_by_table = self._contents(validated)
            map_concurrently(
                self.spark,
                lambda table: table.append(rows_by_table[table], batch),
                rows_by_table,
            )
        finally:
            validated.unpersist()

    def _contents(self, validated: DataFrame) -> dict[StoredTable, DataFrame]:
        accepted = {
            table: get_accepted_rows(validated, source)
            for source, table in self.typed.items()
        }
        return accepted | {self.quarantine: get_rejected_records(validated)}


def _with_fields(records: DataFrame, null_tokens: bool = False) -> DataFrame:
    fields = split_record("record_text")
    if null_tokens:
        fields = F.transform(fields, token_as_null)
    # A generator blocks predicate pushdown, so filters reuse the fields instead of parsing again.
    return records.withColumn("fields", F.explode(F.array(fields)))


def _expected_field_count() -> Column:
    field_counts = [
        F.lit(item)
        for name in RECORD_SOURCES
        for item in (name, len(SOURCE_SCHEMAS[name]))
    ]
    return F.try_element_at(F.create_map(*field_counts), "source_name")


def _first_invalid_field(source: str) -> Column:
    invalid_field_names = []
    for index, field in enumerate(SOURCE_SCHEMAS[source]):
        if field.dataType != TEXT:
            raw_value = F.get("fields", index)
            is_invalid = (
                raw_value.isNotNull() & parse_value(raw_value, field.dataType).isNull()
            )
            invalid_field_names.append(F.when(is_invalid, field.name))
    return F.coalesce(*invalid_field_names)
